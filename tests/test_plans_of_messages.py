"""Test plans that decode or encode messages against row-by-row reference implementations."""

from collections import Counter
from datetime import date, datetime

import pytest

from lakewake.plans import health, ingest, lake, live, source, state, streams
from tests.support import expected, wire
from tests.support.expected import group_rows, position
from tests.support.rows import assert_same_rows, comparable, collect_dicts, drop_columns

VALUE_SUBJECT = "cdc.public.f_events-value"


def extract_rows(messages):
    return [message["row"] for message in messages if message["row"]]


def summarize_offsets(messages, *keys):
    return [
        {
            **dict(zip(keys, key, strict=True)),
            "messages": len(group),
            "first_offset": min(message["kafka_offset"] for message in group),
            "last_offset": max(message["kafka_offset"] for message in group),
        }
        for key, group in group_rows(messages, *keys).items()
    ]


def get_rows_with_schema_id(messages, schemas):
    decoded = (
        (message, expected.decode_lake_row(message, schemas)) for message in messages
    )
    return [
        {**row, "schema_id": wire.schema_id(message["msg_value"])}
        for message, row in decoded
        if row
    ]


@pytest.mark.parametrize("plan", [ingest.ingest_topic_to_lake])
def test_run_ingests_valid_pending_messages(dataset, result):
    assert_same_rows(result, extract_rows(dataset.pending))


@pytest.mark.parametrize(
    "plan", [ingest.populate_from_staging, streams.stream_ingest_to_lake]
)
def test_initial_load_ingests_all_valid_messages(dataset, result):
    assert_same_rows(result, extract_rows(dataset.messages))


@pytest.mark.parametrize("plan", [ingest.ingest_first_run])
def test_two_triggers_ingest_each_row_exactly_once(dataset, result):
    expected_rows = [
        {
            "date": date,
            "row_count": len(rows),
            "ids": len({row["id"] for row in rows}),
            "duplicate_rows": 0,
            "price_total": expected.sum_prices(row["price"] for row in rows),
        }
        for date, rows in group_rows(extract_rows(dataset.messages), "date").items()
    ]
    assert_same_rows(result, expected_rows)


def assign_messages_to_runs(dataset):
    """Tag each pending message with the number of the first of three runs to cover its offset."""
    max_offsets_per_run = [
        dict(
            sorted(
                position(message)
                for message in dataset.messages
                if message["msg_time"] < cutoff
            )
        )
        for cutoff in (datetime(2024, 3, 8), datetime(2024, 3, 11), datetime.max)
    ]

    def find_first_run(message):
        partition, offset = position(message)
        return next(
            run_no
            for run_no, max_offsets in enumerate(max_offsets_per_run, 1)
            if offset <= max_offsets.get(partition, -1)
        )

    return [
        {**message, "run_no": find_first_run(message)} for message in dataset.pending
    ]


@pytest.mark.parametrize("plan", [ingest.ingest_successive_runs])
def test_each_message_is_processed_by_first_run_covering_its_offset(dataset, result):
    messages = assign_messages_to_runs(dataset)
    assert_same_rows(
        result, summarize_offsets(messages, "run_no", "kafka_partition", "route")
    )


@pytest.mark.parametrize("plan", [ingest.ingest_stream_handover])
def test_handover_between_batch_and_streaming_produces_no_duplicates(dataset, result):
    expected_rows = [
        (*position(message), message["route"], message["run_no"], 1)
        for message in assign_messages_to_runs(dataset)
    ]
    assert sorted(tuple(row.values()) for row in result) == sorted(expected_rows)


@pytest.mark.parametrize("plan", [ingest.lake_schema_migration])
def test_schema_migration_preserves_existing_rows_and_ingests_all_versions(
    dataset, result
):
    schemas = dataset.schemas(VALUE_SUBJECT)
    added_columns = ("currency", "quantity", "is_gift")
    expected_rows = [
        expected.dated(row) | dict.fromkeys(added_columns)
        for row in dataset.table("lake_events")
    ]
    for message in dataset.pending:
        if row := expected.decode_lake_row(message, schemas):
            record = wire.decode(
                schemas[wire.schema_id(message["msg_value"])], message["msg_value"][5:]
            )
            expected_rows.append(
                row | {name: record.get(name) for name in added_columns}
            )
    assert_same_rows(result, expected_rows)
    assert all(list(row)[-4:] == [*added_columns, "date"] for row in result[:1])


@pytest.mark.parametrize("plan", [lake.share_lake_after_upkeep])
def test_new_table_reads_all_remaining_rows_after_maintenance_and_ingest(
    dataset, result
):
    lake_rows = {
        position(row): expected.dated(row) for row in dataset.table("lake_events")
    }.values()
    active_ids = {row["id"] for row in expected.live(lake_rows)}
    latest_positions = set(
        map(position, expected.live({**row, "op": None} for row in lake_rows))
    )
    unpurged_rows = [
        row
        for row in lake_rows
        if row["id"] in active_ids or position(row) in latest_positions
    ]
    retained_rows = [
        row for row in unpurged_rows if (row["date"] or date.max) >= date(2024, 2, 15)
    ]
    assert_same_rows(result, retained_rows + extract_rows(dataset.pending))


@pytest.mark.parametrize("plan", [ingest.ingest_restart_after_stop])
def test_restart_stores_each_pending_message_exactly_once(dataset, result):
    stored = {position(row): (row["route"], row["copies"]) for row in result}
    assert stored == {
        position(message): (message["route"], 1) for message in dataset.pending
    }


@pytest.mark.parametrize("plan", [live.live_broker_ingest])
def test_live_ingest_route_counts_match_pending_messages(dataset, result):
    counts = {(row["kafka_partition"], row["route"]): row["messages"] for row in result}
    assert counts == Counter(
        (message["kafka_partition"], message["route"]) for message in dataset.pending
    )


@pytest.mark.parametrize("plan", [ingest.replay_guard_backfill])
def test_backfill_adds_exactly_the_missing_rows(dataset, result):
    stored_positions = set(map(position, dataset.table("lake_events")))
    missing_rows = [
        row
        for row in extract_rows(dataset.messages)
        if position(row) not in stored_positions
    ]
    assert_same_rows(result, missing_rows)


@pytest.mark.parametrize("plan", [ingest.strict_frame_quarantine])
def test_quarantine_reason_is_first_failed_validation_rule(dataset, result):
    registered_schemas = dataset.schemas()

    def validate_frame(message):
        value = message["msg_value"]
        schema_id = wire.schema_id(message["msg_value"])
        if value is None:
            return None, "null_value", None
        rules = {
            "too_short": schema_id is None,
            "bad_magic": value[:1] != b"\x00",
            "unknown_schema": schema_id not in registered_schemas,
            "other_schema": schema_id != 7,
            "undecodable": message["row"] is None,
        }
        return (
            schema_id,
            next((name for name, failed in rules.items() if failed), None),
            len(value),
        )

    validations = [
        (position(message), *validate_frame(message)) for message in dataset.messages
    ]
    actual = [
        (position(row), row["schema_id"], row["reason"], row["value_bytes"])
        for row in result
    ]
    assert Counter(actual) == Counter(entry for entry in validations if entry[2])


@pytest.mark.parametrize("plan", [ingest.decode_evolved_schemas])
def test_all_registered_schema_versions_are_decoded_by_field_name(dataset, result):
    assert_same_rows(
        result,
        get_rows_with_schema_id(dataset.messages, dataset.schemas(VALUE_SUBJECT)),
    )


@pytest.mark.parametrize("plan", [ingest.dead_letter_replay])
def test_replay_recovers_first_occurrence_of_each_dead_letter(dataset, result):
    message_groups = group_rows(
        dataset.table("dead_letters"), "msg_key", "msg_value"
    ).values()
    deduplicated = [min(group, key=position) for group in message_groups]
    assert_same_rows(
        result, get_rows_with_schema_id(deduplicated, dataset.schemas(VALUE_SUBJECT))
    )


@pytest.mark.parametrize("plan", [state.merge_changes_into_state])
def test_incremental_merge_matches_full_rebuild(dataset, result):
    changes = dataset.table("lake_events") + drop_columns(
        extract_rows(dataset.pending), "date"
    )
    assert_same_rows(result, expected.live(changes))


@pytest.mark.parametrize("plan", [streams.stream_upsert_current_state])
def test_streaming_upserts_match_full_rebuild(dataset, result):
    assert_same_rows(
        result, drop_columns(expected.live(extract_rows(dataset.messages)), "date")
    )


@pytest.mark.parametrize("plan", [source.publish_changes_to_topic])
def test_published_messages_are_framed_partitioned_by_key_and_ordered(dataset, result):
    schemas, expected_messages = dataset.schemas(), []
    for change_event in dataset.table("change_envelopes"):
        envelope = change_event["envelope"] or {}
        image = envelope.get("before" if envelope.get("op") == "d" else "after") or {}
        is_included = (change_event["source_schema"], change_event["source_table"]) == (
            "public",
            "f_events",
        )
        if (
            is_included
            and envelope.get("op") in set("crud")
            and image.get("id") is not None
        ):
            record = {**image, "__op": envelope["op"], "__ts_ms": envelope["ts_ms"]}
            record["event_time"] = image["event_time"] and expected.to_epoch_micros(
                image["event_time"]
            )
            key, value = (
                wire.header(schema_id) + wire.encode(schemas[schema_id], record)
                for schema_id in (6, 7)
            )
            expected_messages.append(
                {
                    "record_no": change_event["record_no"],
                    "topic": "cdc.public.f_events",
                    "key_hex": key.hex().upper(),
                    "value_hex": value.hex().upper(),
                }
            )
    assert_same_rows(
        drop_columns(result, "kafka_partition", "kafka_offset"), expected_messages
    )

    rows_by_key = group_rows(result, "key_hex")
    assert all(
        len(group_rows(rows, "kafka_partition")) == 1 for rows in rows_by_key.values()
    )
    for partition, rows in group_rows(result, "kafka_partition").items():
        sorted_rows = sorted(rows, key=lambda row: row["record_no"])
        assert 0 <= partition < 6
        assert [row["kafka_offset"] for row in sorted_rows] == list(range(len(rows)))
        assert len(group_rows(rows, "key_hex")) == pytest.approx(
            len(rows_by_key) / 6, rel=0.25, abs=12
        )


@pytest.mark.parametrize("plan", [source.csv_to_lake_end_to_end])
def test_csv_rows_are_ingested_without_data_loss(dataset, result):
    expected_rows = [
        expected.dated(
            {**row, "price": row["price"] and float(row["price"]), "op": "c"}
        )
        for row in dataset.csv_rows()
    ]
    assert_same_rows(
        drop_columns(result, "ts_ms", "kafka_partition", "kafka_offset"), expected_rows
    )
    assert len(set(map(position, result))) == len(result)
    assert all(row["ts_ms"] and 0 <= row["kafka_partition"] < 6 for row in result)


@pytest.mark.parametrize("plan", [source.update_to_lake_end_to_end])
def test_each_updated_row_is_ingested_exactly_once(spark, dataset, result):
    updated_rows = collect_dicts(
        source.bulk_update_source(spark, dataset.folder).filter("updates_applied > 0")
    )
    expected_rows = [
        expected.dated(
            {**row, "price": row["price"] and float(row["price"]), "op": "u"}
        )
        for row in drop_columns(updated_rows, "updates_applied")
    ]
    assert_same_rows(
        drop_columns(result, "ts_ms", "kafka_partition", "kafka_offset"), expected_rows
    )


@pytest.mark.parametrize("plan", [health.message_key_audit])
def test_key_audit_reports_missing_unreadable_and_mismatched_keys(dataset, result):
    key_schema, faults = dataset.schemas()[6], {}
    for message in (message for message in dataset.messages if message["row"]):
        key = message["msg_key"]
        row_id = message["row"]["id"]
        record = wire.schema_id(key) == 6 and wire.decode(key_schema, key[5:])
        if not record:
            faults[position(message)] = (
                row_id,
                None,
                "no_key" if key is None else "unreadable_key",
            )
        elif record["id"] != row_id:
            faults[position(message)] = row_id, record["id"], "other_row"
    assert len(result) == len(faults)
    assert {
        position(row): (row["id"], row["key_id"], row["fault"]) for row in result
    } == faults


@pytest.mark.parametrize("plan", [health.delivery_audit])
def test_delivery_audit_accounts_for_all_valid_messages(dataset, result):
    stored = {
        position(row): expected.dated(row) for row in dataset.table("lake_events")
    }
    pending_positions = set(map(position, dataset.pending))

    def get_delivery_status(row):
        if position(row) in stored:
            return (
                "landed"
                if comparable(stored[position(row)]) == comparable(row)
                else "altered"
            )
        return "pending" if position(row) in pending_positions else "lost"

    rows_with_status = (
        {**row, "status": get_delivery_status(row)}
        for row in extract_rows(dataset.messages)
    )
    assert_same_rows(
        result, summarize_offsets(rows_with_status, "kafka_partition", "status")
    )
