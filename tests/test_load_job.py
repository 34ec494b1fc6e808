import pytest
from lakewake.schemas import CSV_LINE, SOURCE_ROW, UPDATE_REQUEST
from lakewake.small_tables import create_local_df
from lakewake.sources.csv_file import read_csv_lines
from lakewake.sources.source_store import LoadPosition, SourceStore
from tests.support.rows import csv_line, values


def lines(spark, count, malformed_lines=()):
    texts = [
        "cut short" if i in malformed_lines else csv_line(i)
        for i in range(1, count + 1)
    ]
    return create_local_df(spark, enumerate(["header", *texts]), CSV_LINE)


def test_rows_are_not_committed_when_later_write_fails(spark, folder):
    store = SourceStore(spark, folder)
    failing_df = spark.range(1).selectExpr(
        "id AS line_no", "string(raise_error('full')) AS reason"
    )
    with pytest.raises(Exception, match="full"):
        store.commit_load(
            spark.range(3), failing_df, LoadPosition(0, 1), LoadPosition(3, 4)
        )
    assert store.rows().isEmpty() and store.read("progress").isEmpty()


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    texts = ["" if i % 50 == 7 else f"é {i}" * (i % 5 + 1) for i in range(2000)]
    (tmp_path / "events.csv").write_text("\r\n".join(texts))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "3000")

    lines_df = read_csv_lines(session, str(tmp_path / "events.csv"))
    assert lines_df.rdd.getNumPartitions() > 10
    assert values(lines_df, "line_no", "line_text") == list(enumerate(texts))
    assert values(lines_df.filter("line_text = ''"), "line_no") == list(
        range(7, 2000, 50)
    )
