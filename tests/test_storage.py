import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.types import StructType

from lakewake import storage
from lakewake.concurrency import run_concurrently
from lakewake.small_tables import collect_bounded, create_local_df
from lakewake.sources.journal import ConcurrentChange, Journal
from lakewake.sources.versioned import KeyedTable, VersionedTables
from tests.support.rows import values


def test_new_folders_are_created_under_shared_folder(spark):
    shared_path = storage.qualify_path(spark, storage.shared_folder(spark))
    assert storage.create_unique_folder(spark, "trial").startswith(
        f"{shared_path}/trial_"
    )


def test_only_owned_folders_are_deleted_or_overwritten(spark, folder, tmp_path):
    (tmp_path / "kept").write_text("made by someone else")
    external_path = storage.qualify_path(spark, str(tmp_path))
    owned_path = storage.create_unique_folder(spark, "inner", external_path)

    assert not storage.discard(spark, external_path)
    assert not storage.discard(spark, f"{owned_path}/..")
    with pytest.raises(AnalysisException):
        storage.write_rows(spark.range(1), external_path, replace=True)
    with pytest.raises(PermissionError):
        storage.rename(spark, external_path, f"{folder}/taken")
    assert storage.discard(spark, owned_path)
    assert [path.name for path in tmp_path.iterdir()] == ["kept"]


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), "numbers", limit=3)) == 3
    with pytest.raises(ValueError, match="more than 3 numbers"):
        collect_bounded(spark.range(4), "numbers", limit=3)


def test_journal_reads_latest_entry_and_rejects_concurrent_writes(spark, folder):
    assert Journal(spark, folder).entry == {}
    for number in range(10):
        Journal(spark, folder).add({"number": number})
        assert Journal(spark, folder).entry == {"number": number}

    first_writer = Journal(spark, folder)
    second_writer = Journal(spark, folder)
    first_writer.amend(by="first")
    with pytest.raises(ConcurrentChange):
        second_writer.amend(by="second")
    assert Journal(spark, folder).entry == {"number": 9, "by": "first"}


def test_failed_transaction_leaves_tables_unchanged(spark, folder):
    tables = VersionedTables(
        spark, folder, dict.fromkeys("ab", StructType.fromDDL("id bigint"))
    )
    with tables.transaction() as txn:
        txn.append("a", spark.range(2))
    with pytest.raises(KeyboardInterrupt), tables.transaction() as txn:
        txn.replace("a", spark.range(5))
        txn.append("b", spark.range(5))
        raise KeyboardInterrupt
    assert (values(tables.read("a"), "id"), values(tables.read("b"), "id")) == (
        [0, 1],
        [],
    )


def test_upserts_keep_highest_version_without_rewriting_base_files(spark, folder):
    schema = StructType.fromDDL("key bigint, version bigint")
    table = KeyedTable(spark, folder, schema, ["key"], ["version"])
    table.merge(spark.range(0, 1000, 1, 1).selectExpr("id AS key", "5L AS version"))
    base_files = set(table.read().inputFiles())
    for version in range(12):
        table.merge(
            create_local_df(
                spark, [(0, version), (version + 1, version)], schema
            ).coalesce(1)
        )

    files = set(table.read().inputFiles())
    assert base_files < files and len(files) <= 8
    updates = {0: 11} | {version + 1: version for version in range(6, 12)}
    assert (
        dict(values(table.read(), "key", "version"))
        == dict.fromkeys(range(1000), 5) | updates
    )


def test_concurrent_actions_all_finish_before_error_is_raised(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(5).count) == [3, 5]
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
