import pytest

from lakewake.cli import main
from lakewake.commands import EXIT_CLEANUP_INCOMPLETE
from lakewake.operators.state import reconcile
from lakewake.schemas import POSITION
from lakewake.sources.source_store import SourceStore
from tests.support import expected
from tests.support.rows import assert_same_rows, csv_line, collect_dicts, values


def run(command: str) -> int:
    return main(command.split())


@pytest.fixture
def data_dir(dataset_named):
    return dataset_named("empty").folder


@pytest.fixture(autouse=True)
def keep_the_test_session(spark, monkeypatch):
    monkeypatch.setattr("lakewake.cli.build_session", lambda *args: spark)


def test_ingests_csv_into_lake_end_to_end(spark, tmp_path, data_dir, capsys):
    (tmp_path / "events.csv").write_text(
        "\n".join(["header", *map(csv_line, range(120))])
    )
    source_args = f"--source {tmp_path}/source"
    topic_args = (
        f"--topic-folder {tmp_path}/topic --registry {data_dir}/schema_registry.parquet"
    )
    lake_args = f"--warehouse {tmp_path}/warehouse --database shop_from_commands"

    assert (
        run(f"load {tmp_path}/events.csv {source_args} --batch-size 50 --max-batches 2")
        == 0
    )
    run(f"snapshot {source_args} {topic_args}")
    run(f"ingest {topic_args} {lake_args}")
    assert spark.table("shop_from_commands.f_events").count() == 100

    run(f"update {source_args} --rows 3 --seed 1")
    run(f"snapshot {source_args} {topic_args}")
    run(f"stream {topic_args} {lake_args} --once --max-per-batch 1")
    assert run(f"ingest {topic_args} {lake_args}") == 0
    for maintenance_command in ("compact", "purge", "retain --keep-from 2020-01-01"):
        assert run(f"{maintenance_command} {lake_args}") == EXIT_CLEANUP_INCOMPLETE
    main(["migrate", "currency string", *lake_args.split()])
    run(f"declaration {lake_args}")
    assert "`currency` STRING" in capsys.readouterr().out
    query = "SELECT count(*) || ' rows, ' || count_if(price <> 10) || ' updated' FROM f_events"
    main(["sql", query, *lake_args.split()])
    assert "200 rows, 3 updated" in capsys.readouterr().out


def test_strict_load_exits_with_error_on_malformed_line(tmp_path):
    (tmp_path / "events.csv").write_text("header\ncut short")
    assert run(f"load {tmp_path}/events.csv --source {tmp_path}/source --strict") == 1


def test_runs_plan_by_name(spark, tmp_path, data_dir):
    run(f"plan resume_offsets --data-dir {data_dir} --output {tmp_path}/result")
    assert values(spark.read.parquet(f"{tmp_path}/result"), "start_offset") == [-2] * 6


def test_plan_accepts_only_declared_parameters(spark, tmp_path, dataset_named):
    sample_command = (
        f"plan sample_source_rows --data-dir {dataset_named('sf0.001').folder}"
    )
    run(f"{sample_command} --set size=3 --output {tmp_path}/result")
    assert spark.read.parquet(f"{tmp_path}/result").count() == 3
    with pytest.raises(SystemExit, match="takes .*seed.*size"):
        run(f"{sample_command} --set rows=3")


def test_envelopes_are_published_ingested_recovered_and_reported(
    spark, tmp_path, data_dir, dataset_named
):
    envelopes_path = f"{dataset_named('sf0.001').folder}/change_envelopes.parquet"
    registry_args = f"--registry {data_dir}/schema_registry.parquet"
    topic_args = f"--topic-folder {tmp_path}/topic {registry_args}"
    lake_args = f"--warehouse {tmp_path}/warehouse --database shop_from_envelopes"
    publish_command = (
        f"publish {envelopes_path} {topic_args} --quarantine {tmp_path}/unused"
    )

    run(publish_command)
    run(f"{publish_command} --schema-id 5")
    run(f"ingest {topic_args} {lake_args}")
    run(f"recover {registry_args} {lake_args} --output {tmp_path}/recovered")
    run(f"report current_state {lake_args} --output {tmp_path}/state")

    lake_df = spark.table("shop_from_envelopes.f_events").drop("date")
    # Schema 5 has no brand field, and duplicate envelopes are recovered only once.
    recoverable_df = lake_df.drop("brand", *POSITION).distinct()
    recovered_df = spark.read.parquet(f"{tmp_path}/recovered").select(
        *recoverable_df.columns
    )
    assert 0 < recovered_df.count() < lake_df.count()
    assert_same_rows(collect_dicts(recovered_df), collect_dicts(recoverable_df))
    assert_same_rows(
        collect_dicts(spark.read.parquet(f"{tmp_path}/state")),
        expected.live(collect_dicts(lake_df)),
    )


def test_repair_backfills_missed_changes_into_lake(spark, tmp_path, caplog):
    (tmp_path / "events.csv").write_text(
        "\n".join(["header", *map(csv_line, range(5))])
    )
    source_args = f"--source {tmp_path}/source"
    registry_args = f"--registry {tmp_path}/registry"
    topic_args = f"--topic-folder {tmp_path}/topic {registry_args}"
    lake_args = f"--warehouse {tmp_path}/warehouse --database shop_with_drift"
    run(f"register {registry_args}")
    run(f"load {tmp_path}/events.csv {source_args}")
    assert run(f"snapshot {source_args} {topic_args} --schema-id 8") == 1
    assert "no schema with id 8" in caplog.text
    run(f"snapshot {source_args} {topic_args}")
    run(f"ingest {topic_args} {lake_args}")

    run(f"reset {source_args}")
    run(f"load {tmp_path}/events.csv {source_args} --batch-size 3 --max-batches 1")
    run(f"update {source_args} --rows 1 --seed 1")
    run(f"repair {source_args} {topic_args} {lake_args}")
    run(f"ingest {topic_args} {lake_args}")
    lake_df = spark.table("shop_with_drift.f_events")
    assert values(lake_df, "op") == [*"dd", *"rrrrr", "u"]
    assert reconcile(SourceStore(spark, f"{tmp_path}/source").rows(), lake_df).isEmpty()


def test_lag_command_fails_only_when_slot_lag_exceeds_limit(dataset_named):
    samples_path = f"{dataset_named('sf0.001').folder}/slot_samples.parquet"
    assert (run(f"lag {samples_path}"), run(f"lag {samples_path} --limit {2**62}")) == (
        1,
        0,
    )


@pytest.mark.parametrize("command", ["plan", "report"])
def test_help_describes_available_plans_and_reports(command, capsys):
    with pytest.raises(SystemExit):
        run(f"{command} --help")
    assert "current_state\n    Rebuild the source table" in capsys.readouterr().out
