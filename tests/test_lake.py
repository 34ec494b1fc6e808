import os
import shutil
from datetime import date, timedelta

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from lakewake import storage
from lakewake.jobs import maintenance
from lakewake.jobs.derived import CurrentState, DailyTotals
from lakewake.jobs.star_schema import find_unmatched_products, write_star_schema
from lakewake.schemas import DATED_LAKE_ROW, LAKE_ROW
from lakewake.sources.journal import ConcurrentChange
from lakewake.sources.lake import LakeTable
from tests.support.rows import NOON, change, make_df, local, values

NEXT_DAY = NOON + timedelta(days=1)
CHANGES = [
    change(0, 1),
    change(1, 2, event_time=NEXT_DAY),
    change(2, 1, "d", event_time=None),
]


def list_data_files(lake):
    return sorted(local(lake.location).rglob("*.parquet"))


def offsets(lake):
    return values(lake.read(), "kafka_offset")


def append(lake, *changes):
    lake.create()
    lake.append(make_df(lake.spark, LAKE_ROW, changes))


def test_table_is_external_snappy_compressed_and_partitioned_by_date(spark, lake):
    append(lake, *CHANGES)
    assert spark.catalog.getTable(lake.name).tableType == "EXTERNAL"
    assert lake.read().schema.simpleString() == DATED_LAKE_ROW.simpleString()
    assert set(lake.days()) == {"2024-03-01", "2024-03-02", None}
    assert all(path.name.endswith(".snappy.parquet") for path in list_data_files(lake))


@pytest.mark.parametrize(
    ("since", "wanted"),
    [(200, [3, 3, 4]), (50, [0, 2, 3, 3, 4]), (350, [0, 2, 3, 3, 4])],
)
def test_read_back_skips_older_files_unless_clocks_are_skewed(
    spark, lake, since, wanted
):
    append(lake, *CHANGES)
    old_files = list_data_files(lake)
    new_mtimes = iter([300, 400])
    new_rows = [change(3, 3), change(3, 3), change(4, 4, event_time=None)]
    written = lake.append(make_df(spark, LAKE_ROW, new_rows))
    for path in list_data_files(lake):
        os.utime(path, (0, 100 if path in old_files else next(new_mtimes)))

    df = lake.read_back(written, since)
    assert df.columns == DATED_LAKE_ROW.names
    assert values(df, "kafka_offset") == wanted


def test_date_filter_prunes_partitions(lake):
    append(lake, *CHANGES)
    # Corrupt the files in the other partitions so that the query fails if it scans them.
    for path in list_data_files(lake)[1:]:
        path.write_text("not a Parquet file")
    first_day_df = lake.sql(
        "SELECT * FROM f_events WHERE date BETWEEN '2024-02-28' AND '2024-03-01'"
    )
    assert values(first_day_df, "kafka_offset") == [0]


@pytest.mark.parametrize("compacted", [False, True])
def test_append_does_not_commit_orphaned_files_from_killed_writer(lake, compacted):
    append(lake, *CHANGES[:1] * (1 + compacted))
    maintenance.compact(lake)
    # Output from a completed task stays in this directory until the job commits.
    task_dir = (
        local(lake.location) / "_temporary/0/task_1_0001_m_000000/date=2024-03-02"
    )
    task_dir.mkdir(parents=True)
    shutil.copyfile(list_data_files(lake)[0], task_dir / "part-0.parquet")

    append(lake, CHANGES[1])
    assert offsets(lake) == [0, 1]


def test_compacted_partition_accepts_appends_and_survives_table_recreation(spark, lake):
    append(lake, *CHANGES)
    append(lake, *CHANGES[::2])
    assert set(maintenance.compact(lake).days) == {"2024-03-01", None}
    assert len(list_data_files(lake)) == 3
    assert maintenance.compact(lake).days == []

    append(
        lake,
        change(3, 3),
        change(4, 4, event_time=NEXT_DAY),
        change(5, 5, event_time=None),
    )
    assert offsets(lake) == [0, 1, 2, 3, 4, 5]
    spark.sql(f"DROP TABLE {lake.name}")
    lake.create()
    assert offsets(lake) == [0, 1, 2, 3, 4, 5]


@pytest.mark.parametrize("renames", [0, 1, 2, 5])
def test_compaction_interrupted_during_partition_swap_loses_no_data(
    lake, monkeypatch, renames
):
    append(lake, *CHANGES, *CHANGES)
    original_rename = storage.rename
    renamed_paths = []

    def fail_after_n_renames(spark, path, target):
        if path.startswith(lake.location) and "/date=" in path:
            if len(renamed_paths) == renames:
                raise OSError("the store went away")
            renamed_paths.append(path)
        original_rename(spark, path, target)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(storage, "rename", fail_after_n_renames)
        maintenance.compact(lake)
    assert offsets(lake) == [0, 1, 2]
    append(lake, change(3, 3, event_time=NEXT_DAY))
    assert offsets(lake) == [0, 1, 2, 3]


def test_concurrent_append_aborts_partition_rewrite(lake):
    append(lake, *CHANGES)

    def rewrite_while_ingesting(df):
        append(lake, change(3, 3))
        return df.filter("kafka_offset = 0")

    with pytest.raises(ConcurrentChange):
        lake.replace_days(["2024-03-01"], rewrite_while_ingesting)
    assert offsets(lake) == [0, 1, 2, 3]


def test_retention_drops_only_expired_partitions_and_respects_dry_run(lake):
    append(lake, *CHANGES)
    files_before = list_data_files(lake)
    cutoff = date(2024, 3, 2)
    assert maintenance.drop_expired(lake, cutoff, dry_run=True).days == ["2024-03-01"]
    assert (offsets(lake), list_data_files(lake)) == ([0, 1, 2], files_before)

    assert maintenance.drop_expired(lake, cutoff).leftover_folders == []
    assert (offsets(lake), list_data_files(lake)) == ([1, 2], files_before[1:])
    assert maintenance.drop_expired(lake, cutoff).days == []


@pytest.fixture
def foreign(spark, lake, tmp_path):
    """Return a lake table whose directories appear to have been created by another process."""
    append(lake, *CHANGES)
    lake_copy = LakeTable(
        spark, str(tmp_path / "it's a warehouse"), f"{lake.database}_copy"
    )
    shutil.copytree(local(lake.location), local(lake_copy.location))
    lake_copy.create()
    return lake_copy


def test_files_from_another_process_are_reported_but_not_deleted(foreign):
    report = maintenance.drop_expired(foreign, date(2024, 3, 2))
    (leftover_dir,) = report.leftover_folders
    assert [path.name for path in local(leftover_dir).iterdir()] == ["date=2024-03-01"]
    assert (offsets(foreign), len(list_data_files(foreign))) == ([1, 2], 3)
    assert maintenance.purge_deleted(foreign).leftover_folders == [leftover_dir]


def test_duckdb_and_spark_read_same_rows_after_maintenance_and_append(spark, foreign):
    append(foreign, *CHANGES)
    maintenance.compact(foreign)
    maintenance.purge_deleted(foreign)
    append(foreign, change(3, 3), change(4, 4, event_time=NEXT_DAY))

    duckdb_relation = duckdb.read_parquet(f"{local(foreign.location)}/date=*/*.parquet")
    assert (
        sorted(duckdb_relation.df()["kafka_offset"]) == offsets(foreign) == [1, 2, 3, 4]
    )
    assert values(spark.read.parquet(foreign.location), "kafka_offset") == [1, 2, 3, 4]


def test_add_columns_is_metadata_only_and_survives_compaction_and_table_recreation(
    spark, lake
):
    append(lake, *CHANGES)
    files_before = list_data_files(lake)
    for _ in range(2):
        lake.add_columns(StructType.fromDDL("quantity int"))
    assert list_data_files(lake) == files_before
    with pytest.raises(ValueError, match="different column quantity"):
        lake.add_columns(StructType.fromDDL("quantity string"))

    lake.append(make_df(spark, lake.columns(), [change(3, 3, quantity=7)]))
    maintenance.compact(lake)
    spark.sql(f"DROP TABLE {lake.name}")
    lake.create()
    assert values(lake.read(), "quantity") == [None, None, None, 7]
    ddl = lake.hive_declaration()
    assert ddl.startswith("CREATE EXTERNAL TABLE") and "`quantity` INT" in ddl
    assert "`event_time` TIMESTAMP," in ddl and "STORED AS PARQUET" in ddl


def test_fact_table_has_all_current_rows_and_invalid_dimension_is_detected(
    spark, folder
):
    changes = [
        *CHANGES,
        change(3, 3, event_time=None, product_id=5),
        change(4, 4, product_id=6),
    ]
    database = storage.unique_name("star")
    star_schema = write_star_schema(make_df(spark, LAKE_ROW, changes), folder, database)
    facts_df, products_df = map(spark.table, star_schema)
    assert values(facts_df, "id", "date") == [
        (2, NEXT_DAY.date()),
        (3, None),
        (4, NOON.date()),
    ]
    assert spark.sql(f"SHOW PARTITIONS {star_schema.facts}").count() == 3
    invalid_products_df = products_df.union(products_df).filter("product_id = 5")
    assert values(
        find_unmatched_products(facts_df, invalid_products_df), "product_id"
    ) == [5, 6]


def test_table_recreation_and_late_rows_do_not_restore_dropped_files(spark, foreign):
    def recreate_table():
        spark.sql(f"DROP TABLE {foreign.name}")
        foreign.create()

    maintenance.drop_expired(foreign, date(2024, 3, 2))
    recreate_table()
    assert (offsets(foreign), set(foreign.days())) == ([1, 2], {"2024-03-02", None})
    append(foreign, change(3, 3))
    assert offsets(foreign) == [1, 2, 3]
    recreate_table()
    assert offsets(foreign) == [1, 2, 3]


@pytest.mark.parametrize("copies", [2, 100])
def test_large_partition_is_compacted_into_multiple_sorted_files(
    tiny_slices, folder, copies
):
    lake = LakeTable(tiny_slices, folder, storage.unique_name("shop"))
    changes = [change(offset, offset) for offset in range(60)]
    for rows in (changes[40:], changes[20:40], changes[:20], changes[:1] * copies):
        append(lake, *rows)

    maintenance.compact(lake, rows_per_file=25)
    offsets_per_file = [
        pq.ParquetFile(path).read()["kafka_offset"].to_pylist()
        for path in list_data_files(lake)
    ]
    assert len(offsets_per_file) == 3 and all(
        actual == sorted(actual) for actual in offsets_per_file
    )
    assert offsets(lake) == list(range(60))


def test_purge_physically_removes_deleted_rows_without_rewriting_other_partitions(lake):
    append(lake, *CHANGES)
    files_before = list_data_files(lake)
    assert maintenance.purge_deleted(lake).days == ["2024-03-01"]
    assert list_data_files(lake) == files_before[1:]
    offsets_per_file = [
        pq.ParquetFile(path).read()["kafka_offset"].to_pylist()
        for path in files_before[1:]
    ]
    assert offsets_per_file == [[1], [2]]
    assert offsets(lake) == [1, 2]
    assert maintenance.purge_deleted(lake).days == []


def test_stale_and_duplicate_changes_do_not_affect_state_or_totals(spark, folder):
    state = CurrentState(spark, f"{folder}/state")
    totals = DailyTotals(spark, f"{folder}/totals")
    inserts = [change(0, 1, price=5.0), change(1, 2, price=7.0)]
    later_changes = [
        change(5, 1, "d", event_time=None),
        change(6, 2, "u", price=1.5, event_time=NEXT_DAY),
    ]
    for changes in (inserts, later_changes, inserts + later_changes[1:]):
        state.merge(make_df(spark, LAKE_ROW, changes))
        totals.apply(make_df(spark, LAKE_ROW, changes))
    assert values(state.read(), "id", "price") == [(2, 1.5)]
    assert values(totals.read(), "date", "events", "amount") == [
        (NEXT_DAY.date(), 1, 1.5)
    ]
