"""Test late-arriving data and batch replays, one micro-batch at a time."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from lakewake import storage
from lakewake.jobs.ingest import IngestJob, IngestRun, Outputs
from lakewake.schemas import CSV_LINE, LAKE_ROW, MESSAGE, SLOT_SAMPLE
from lakewake.small_tables import create_local_df
from lakewake.sources.topics import FolderTopic, TableTopic
from lakewake.streaming.landing import (
    BatchCounts,
    StreamingCsvLoad,
    StreamingDedup,
    StreamingIngest,
)
from lakewake.streaming.monitors import LagEpisodes
from lakewake.streaming.replay import replay_parquet, replay
from lakewake.streaming.shop import CartPurchases, SlidingRevenue, UserVisits
from tests.support import wire
from tests.support.rows import (
    NOON,
    change,
    csv_line,
    make_df,
    encode_insert,
    local,
    make_message,
    values,
)


def minutes_after_noon(minutes):
    return NOON + timedelta(minutes=minutes)


def count_written_rows(folder):
    return sum(
        pq.read_metadata(path).num_rows for path in local(folder).rglob("*.parquet")
    )


@pytest.fixture
def deliver(spark):
    """Return a function that runs a job on new rows; ``twice`` simulates a crash and replay."""
    input_dir = storage.create_unique_folder(spark, "inbox")

    def run_batch(job, schema, rows, twice=False):
        storage.write_rows(make_df(spark, schema, rows).coalesce(1), input_dir)
        stream_df = spark.readStream.schema(schema).parquet(input_dir)
        job.run(stream_df, state_partitions=2)
        if twice:
            commits_dir = local(job.folder) / "checkpoint" / "commits"
            last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]"))
            for path in commits_dir.glob(f"*{last_batch_id}*"):
                path.unlink()
            job.run(stream_df)
        return job.result()

    return run_batch


def test_batch_replay_is_idempotent_for_all_routes(folder, lake, registry, deliver):
    outputs = Outputs.under(folder, lake)
    job = StreamingIngest(folder, registry, outputs)
    # Synthetic messages, one per route.
    payloads = [encode_insert(1), wire.header(3), None, wire.header(7)]
    deliver(
        job, MESSAGE, [make_message(*args) for args in enumerate(payloads)], twice=True
    )

    assert job.last_batch == BatchCounts(0, lake=1, dlq=1, unreadable=1, undecodable=1)
    routes = values(outputs.stored_positions(), "kafka_offset", "route")
    assert routes == list(enumerate(["lake", "dlq", "unreadable", "undecodable"]))


def test_switching_from_scheduled_job_to_stream_writes_no_duplicates(
    spark, folder, lake, registry, deliver
):
    outputs = Outputs.under(folder, lake)
    processed = [make_message(0, encode_insert(1)), make_message(1, wire.header(3))]
    IngestJob(
        TableTopic(make_df(spark, MESSAGE, processed)), registry, outputs, folder
    ).run()
    deliver(
        StreamingIngest(folder, registry, outputs),
        MESSAGE,
        [*processed, make_message(2, encode_insert(2))],
    )
    routes = values(outputs.stored_positions(), "kafka_offset", "route")
    assert routes == list(enumerate(["lake", "dlq", "lake"]))


def test_scheduled_job_and_stream_can_alternate_after_interrupted_run(
    spark, folder, lake, registry, deliver
):
    outputs = Outputs.under(folder, lake)
    routes = ["lake", "dlq", "unreadable", "undecodable"]
    # Synthetic messages, one per route in each run.
    payloads = [encode_insert(1), wire.header(3), None, wire.header(7)] * 4
    messages = [make_message(*args) for args in enumerate(payloads)]

    def make_scheduled_job(message_count):
        topic = TableTopic(make_df(spark, MESSAGE, messages[:message_count]))
        return IngestJob(topic, registry, outputs, f"{folder}/job", lease_seconds=0)

    partial_run = IngestRun(make_scheduled_job(4))
    for step in (
        partial_run.retrieve,
        partial_run.validate,
        partial_run.create_table,
        partial_run.populate,
    ):
        step()
    deliver(StreamingIngest(folder, registry, outputs), MESSAGE, messages[:8])
    assert [make_scheduled_job(12).run().landing.landed for _ in range(2)] == [0, 1]
    deliver(StreamingIngest(folder, registry, outputs), MESSAGE, messages[8:])
    stored_routes = values(outputs.stored_positions(), "kafka_offset", "route")
    assert stored_routes == list(enumerate(routes * 4))


def test_scheduled_job_skips_no_offsets_when_stream_is_ahead(
    spark, folder, lake, registry, deliver
):
    outputs = Outputs.under(folder, lake)
    messages = [make_message(i, encode_insert(i)) for i in range(3)]
    deliver(
        StreamingIngest(folder, registry, outputs, in_order=False),
        MESSAGE,
        messages[1:2],
    )
    IngestJob(
        TableTopic(make_df(spark, MESSAGE, messages)), registry, outputs, folder
    ).run()
    assert values(outputs.stored_positions(), "kafka_offset") == [0, 1, 2]


def test_processing_time_trigger_sends_each_dead_letter_once(
    spark, folder, lake, registry
):
    topic, dlq_topic = (
        FolderTopic(spark, f"{folder}/{name}", name, 1) for name in ("topic", "dlq")
    )
    storage.ensure_folder(spark, topic.folder)
    job = StreamingIngest(folder, registry, Outputs.under(folder, lake, dlq_topic))
    query = job.start(topic.read_stream(job.start_offsets()), every="200 milliseconds")
    try:
        for offset in range(2):
            topic.append(
                make_df(spark, MESSAGE, [make_message(offset, wire.header(3))])
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert values(dlq_topic.messages(), "kafka_offset") == [0, 1]


def test_dedup_stores_seen_offsets_as_bitmaps(spark, folder, deliver):
    job = StreamingDedup(spark, folder)
    late_offsets = [5, 63, 63, 640, 2**40]
    deliver(job, LAKE_ROW, [change(offset, 1) for offset in range(640) if offset != 63])
    deduped_df = deliver(
        job, LAKE_ROW, [change(offset, 1) for offset in late_offsets], twice=True
    )
    assert values(deduped_df, "kafka_offset") == [*range(641), 2**40]
    assert count_written_rows(f"{folder}/tables/seen") == 10 + 3


def test_single_event_for_user_with_many_sessions_writes_one_row(
    spark, folder, deliver
):
    job = UserVisits(spark, folder)
    hourly_events = [
        change(i, i, user_id=1, event_time=minutes_after_noon(60 * i))
        for i in range(5_000)
    ]
    deliver(job, LAKE_ROW, hourly_events)
    sessions_df = deliver(
        job, LAKE_ROW, [change(0, -1, user_id=1, event_time=minutes_after_noon(61))]
    )
    assert (sessions_df.count(), count_written_rows(f"{folder}/visits")) == (
        5_000,
        5_001,
    )


def test_new_sample_extends_lag_episode_without_scanning_earlier_days(
    spark, folder, deliver
):
    slot_state = {
        "slot_name": "slot",
        "current_wal_lsn": "2/0",
        "confirmed_flush_lsn": "1/0",
    }
    *earlier_samples, last_sample = (
        {**slot_state, "sampled_at": minutes_after_noon(1440 * day)} for day in range(5)
    )
    job = LagEpisodes(spark, folder)
    deliver(job, SLOT_SAMPLE, earlier_samples)
    # Corrupt the stored samples so that any attempt to read them fails.
    for path in local(folder).glob("readings/*/*.parquet"):
        path.write_text("not a Parquet file")
    assert values(
        deliver(job, SLOT_SAMPLE, [last_sample]), "started_at", "samples"
    ) == [(minutes_after_noon(0), 5)]


def test_cart_purchase_join_spreads_hot_key_across_tasks(spark, folder, deliver):
    event_types = enumerate(["cart"] * 50 + ["purchase"] * 2)
    events = [
        change(i, i, event_type=event_type, user_id=1, product_id=1)
        for i, event_type in event_types
    ]
    pairs_df = deliver(CartPurchases(spark, folder), LAKE_ROW, events)
    rows_per_task = values(pairs_df.groupBy("_metadata.file_name").count(), "count")
    assert (
        len(rows_per_task) == 2
        and sum(rows_per_task) == pairs_df.distinct().count() == 100
    )


def test_late_event_merges_two_sessions(spark, folder, deliver):
    def make_events(*minutes):
        return [
            change(minute, minute, user_id=1, event_time=minutes_after_noon(minute))
            for minute in minutes
        ]

    job = UserVisits(spark, folder)
    columns = ("started_at", "ended_at", "events")
    sessions_df = deliver(job, LAKE_ROW, make_events(0, 60, 90))
    assert values(sessions_df, *columns) == [
        (minutes_after_noon(0), minutes_after_noon(0), 1),
        (minutes_after_noon(60), minutes_after_noon(90), 2),
    ]
    sessions_df = deliver(job, LAKE_ROW, make_events(30, 60, 121), twice=True)
    assert values(sessions_df, *columns) == [
        (minutes_after_noon(0), minutes_after_noon(90), 4),
        (minutes_after_noon(121), minutes_after_noon(121), 1),
    ]


def test_late_sample_splits_lag_episode(spark, folder, deliver):
    def make_sample(minute, lag_bytes):
        lsns = {"current_wal_lsn": f"1/{lag_bytes:X}", "confirmed_flush_lsn": "1/0"}
        return {"slot_name": "slot", "sampled_at": minutes_after_noon(minute), **lsns}

    threshold = 100 * 2**20
    job = LagEpisodes(spark, folder)
    columns = ("started_at", "recovered_at", "peak_lag_bytes")
    episodes_df = deliver(
        job, SLOT_SAMPLE, [make_sample(1, threshold + 1), make_sample(3, threshold + 3)]
    )
    assert values(episodes_df, *columns) == [
        (minutes_after_noon(1), None, threshold + 3)
    ]
    episodes_df = deliver(
        job,
        SLOT_SAMPLE,
        [make_sample(2, threshold), make_sample(0, threshold + 2)],
        twice=True,
    )
    assert values(episodes_df, *columns) == [
        (minutes_after_noon(0), minutes_after_noon(2), threshold + 2),
        (minutes_after_noon(3), None, threshold + 3),
    ]


def test_replayed_batch_or_duplicate_insert_does_not_double_count_revenue(
    spark, folder, deliver
):
    def make_purchases(*prices):
        return [
            change(i, i, event_type="purchase", price=price)
            for i, price in enumerate(prices)
        ]

    job = SlidingRevenue(spark, folder)
    deliver(job, LAKE_ROW, make_purchases(2.5, 0.0, float("nan")))
    windows_df = deliver(
        job, LAKE_ROW, make_purchases(2.5, -0.0, float("nan"), 1.0), twice=True
    )
    assert values(windows_df, "window_start", "purchases", "revenue") == [
        (minutes_after_noon(start), 4, 3.5) for start in (-45, -30, -15, 0)
    ]


def test_batch_replay_is_idempotent_for_csv_load(spark, folder, deliver):
    job = StreamingCsvLoad(spark, folder)
    lines = [
        {"line_no": i, "line_text": text}
        for i, text in enumerate(["", csv_line(1), ""])
    ]
    assert values(deliver(job, CSV_LINE, lines, twice=True), "id") == [1]
    assert values(job.rejects(), "line_no") == [2]


def test_batches_respect_row_limit_for_single_input_file(spark, folder):
    lines_df = create_local_df(
        spark, [(i, csv_line(i)) for i in range(1, 8)], CSV_LINE
    ).coalesce(1)
    job = StreamingCsvLoad(spark, folder)
    loaded_df = replay(lines_df, job, portions=1, arrival="line_no", rows_per_batch=3)
    assert values(loaded_df, "id") == list(range(1, 8))
    batch_dirs = local(folder).glob("tables/events/part*")
    assert sorted(count_written_rows(str(batch_dir)) for batch_dir in batch_dirs) == [
        1,
        3,
        3,
    ]


def test_replay_reads_multi_file_table_in_multiple_batches(spark, folder):
    table_path = storage.create_unique_folder(spark, "table")
    for minute in (0, 60, 30):
        event = change(minute, minute, user_id=1, event_time=minutes_after_noon(minute))
        storage.write_rows(make_df(spark, LAKE_ROW, [event]), table_path)
    sessions_df = replay_parquet(
        table_path, LAKE_ROW, UserVisits(spark, folder), max_bytes_per_batch=1
    )
    assert values(sessions_df, "started_at", "ended_at", "events") == [
        (minutes_after_noon(0), minutes_after_noon(60), 3)
    ]
    assert len(list(local(folder).glob("checkpoint/commits/[0-9]"))) == 3
