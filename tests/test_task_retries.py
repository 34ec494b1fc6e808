"""Retrying a task that failed partway through must not change counts or write duplicate rows."""

from lakewake.jobs.ingest import IngestJob, Outputs
from lakewake.schemas import CSV_LINE, MESSAGE
from lakewake.sources.staging import RouteCounts
from lakewake.sources.topics import TableTopic
from tests.support import wire
from tests.support.rows import (
    make_df,
    encode_insert,
    make_message,
    fail_first_task_attempt,
    values,
)


def test_ingest_writes_and_counts_each_message_once_on_task_retry(
    spark, folder, lake, registry
):
    # Synthetic messages: two valid, one with a different schema and one with a null value.
    payloads = [encode_insert(1), wire.header(3), encode_insert(2, days_later=1), None]
    messages_df = make_df(
        spark, MESSAGE, (make_message(*args) for args in enumerate(payloads))
    )
    outputs = Outputs.under(folder, lake)
    report = IngestJob(
        TableTopic(fail_first_task_attempt(messages_df)), registry, outputs, folder
    ).run()

    assert report.routes == RouteCounts(
        4, valid_count=2, dlq_count=1, unreadable_count=1
    )
    routes = values(outputs.stored_positions(), "kafka_offset", "route")
    assert routes == list(enumerate(["lake", "dlq", "lake", "unreadable"]))
