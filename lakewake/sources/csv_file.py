"""Read a CSV file as numbered lines, with one task per input split."""

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from lakewake.small_tables import collect_bounded, create_local_df


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read one file of single-line records as ``line_no`` and ``line_text``. The header is line 0.

    An initial pass counts the lines per split to compute each split's first line number. Splits
    are always read in file order, so the numbering is deterministic across task retries.
    """
    lines_df = spark.read.text(path).selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start",
        "monotonically_increasing_id() AS counter",
        "value AS line_text",
    )
    split_stats_df = lines_df.groupBy("file_path", "file_block_start").agg(
        expr("min(counter) AS first_counter"), expr("count(*) AS lines")
    )
    splits = sorted(collect_bounded(split_stats_df, "file splits"))
    if len({split.file_path for split in splits}) > 1:
        raise ValueError(f"{path} holds several files, but progress is kept for one")

    first_line_numbers = accumulate((split.lines for split in splits), initial=0)
    line_offsets = [
        (split.file_block_start, first_line_no - split.first_counter)
        for split, first_line_no in zip(splits, first_line_numbers, strict=False)
    ]
    offsets_df = broadcast(
        create_local_df(spark, line_offsets, "file_block_start bigint, shift bigint")
    )
    joined_df = lines_df.join(offsets_df, "file_block_start")
    return joined_df.selectExpr("counter + shift AS line_no", "line_text")
