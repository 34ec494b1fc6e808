"""Count tokens per document in flat, unindexed token files.

Each file contains only fixed-width token ids, with an end-of-document id after each document. Files
are split into blocks that are scanned in parallel. The start offset and ordinal of a block's first
document depend on earlier blocks, so both come from a prefix scan over one summary row per block.
"""

import re
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from lakewake import storage

BLOCK_TOKENS = 2**22

_DOCUMENT_END_BATCH_SIZE = 2**16
_DOCUMENT_END_SCHEMA = "path string, block bigint, rank bigint, previous_end bigint, end_at bigint, terminated boolean"


def list_token_files(spark: SparkSession, path: str) -> DataFrame:
    """List the ``path`` and byte ``length`` of files in a directory or glob without opening them."""
    return spark.read.format("binaryFile").load(path).select("path", "length")


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for a Spark path, which unlike a URI is not escaped."""
    uri_prefix = re.match(r"[\w+.-]+:(//[^/]*)?", path)
    if uri_prefix:
        path = re.sub("^s3[an]:", "s3:", uri_prefix[0]) + quote(
            path[uri_prefix.end() :]
        )
    return FileSystem.from_uri(path)


def count_tokens(
    files_df: DataFrame,
    end_id: int,
    layout: DTypeLike = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Count tokens per document in the files listed in ``files_df`` (``path``, byte ``length``).

    Each output row has the ``path``, the document's zero-based ``ordinal`` in that file, its
    ``start`` token offset and ``n_tokens``, which excludes ``end_id``. Tasks read byte ranges
    through Arrow, so files can be any size but must be on a filesystem that Arrow supports.

    Consecutive end ids produce a document of 0 tokens, and a document may span any number of
    blocks. Tokens after the last end id form a document that is not ``terminated``; trailing bytes
    that do not form a complete id are ignored. An empty file, or a null path or length, produces no
    rows. Duplicate paths are counted once. Other columns are ignored.
    """
    layout = np.dtype(layout)
    if not 0 <= end_id <= np.iinfo(layout).max or block_tokens < 1:
        raise ValueError(
            "end_id must fit the layout, and block_tokens must be positive"
        )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                yield from _scan_block(
                    **block, size=block_tokens, layout=layout, end_id=end_id
                )

    # Block rows are tiny, so without an explicit count Spark would coalesce them into one partition.
    n_partitions = int(files_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks_df = (
        files_df.groupBy("path")
        .agg(expr(f"max(length) DIV {layout.itemsize} AS file_tokens"))
        .filter("path IS NOT NULL AND file_tokens > 0")
        .withColumn(
            "block", expr(f"explode(sequence(0, file_tokens - 1, {block_tokens}))")
        )
        .repartition(n_partitions, "path", "block")
    )
    doc_ends_df = storage.save_table(
        blocks_df.mapInArrow(scan_partition, _DOCUMENT_END_SCHEMA), "document_ends"
    )

    preceding_blocks = (
        Window.partitionBy("path")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets_df = (
        doc_ends_df.groupBy("path", "block")
        .agg(count("*").alias("documents"), F.max("end_at").alias("last_end"))
        .select(
            "path",
            "block",
            F.sum("documents").over(preceding_blocks).alias("documents_before"),
            F.max("last_end").over(preceding_blocks).alias("end_before"),
        )
    )
    return (
        doc_ends_df.join(block_offsets_df, ["path", "block"])
        .withColumn("start", expr("coalesce(previous_end, end_before, -1) + 1"))
        .selectExpr(
            "path",
            "coalesce(documents_before, 0) + rank AS ordinal",
            "start",
            "end_at - start AS n_tokens",
            "terminated",
        )
    )


def _scan_block(
    path: str, file_tokens: int, block: int, size: int, layout: np.dtype, end_id: int
) -> Iterator[pa.RecordBatch]:
    """Yield the document ends found in the ``size`` tokens starting at token offset ``block``."""
    size = min(size, file_tokens - block)
    filesystem, file_path = resolve_filesystem(path)
    with filesystem.open_input_file(file_path) as file:
        ids = np.frombuffer(
            file.read_at(size * layout.itemsize, block * layout.itemsize), layout
        )
    if len(ids) != size:
        raise OSError(f"{path} is shorter than listed")

    doc_ends = block + np.flatnonzero(ids == end_id)
    if block + size == file_tokens and ids[-1] != end_id:
        doc_ends = np.append(doc_ends, file_tokens)
    for batch_start in range(0, len(doc_ends), _DOCUMENT_END_BATCH_SIZE):
        rank = np.arange(
            batch_start, min(batch_start + _DOCUMENT_END_BATCH_SIZE, len(doc_ends))
        )
        yield pa.record_batch(
            {
                "path": pa.repeat(path, len(rank)),
                "block": pa.repeat(block, len(rank)),
                "rank": rank,
                "previous_end": pa.array(doc_ends[rank - 1], mask=rank == 0),
                "end_at": doc_ends[rank],
                "terminated": doc_ends[rank] < file_tokens,
            }
        )
