import random
from datetime import timedelta
from itertools import pairwise

from lakewake.feed import SHOP_EVENTS
from lakewake.operators.audits import find_offset_gaps, resent_changes
from lakewake.operators.changes import repairs
from lakewake.operators.messages import find_key_errors
from lakewake.operators.monitoring import daily_throughput
from lakewake.schemas import LAKE_ROW, MESSAGE, SLOT_SAMPLE, SOURCE_ROW
from lakewake.small_tables import create_local_df
from tests.support import wire
from tests.support.rows import (
    NOON,
    change,
    make_df,
    encode_insert,
    make_message,
    values,
)


def positions(spark, offsets):
    rows = [(0, offset) for offset in offsets]
    return create_local_df(spark, rows, "kafka_partition int, kafka_offset bigint")


def test_offset_gaps_are_exact_within_and_across_bitmasks(spark):
    rng = random.Random(3)
    boundary_case_offsets = set(range(512)) - {64, 191, 255, 256, *range(320, 384)}
    lake_offsets = sorted(
        boundary_case_offsets | set(rng.sample(range(512, 1024), 300)) | {2**63 - 2}
    )
    topic_offsets = {*range(256, 384), *rng.sample(range(512, 1100), 300)}
    expected = [
        (low + 1, high - 1, sum(low < offset < high for offset in topic_offsets))
        for low, high in pairwise(lake_offsets)
        if high - low > 1
    ]
    gaps_df = find_offset_gaps(
        positions(spark, lake_offsets), positions(spark, topic_offsets)
    )
    assert values(gaps_df, "gap_start", "gap_end", "still_in_topic") == expected


def test_resent_changes_requires_all_values_to_match(spark):
    lake_rows = [
        *(change(offset, 1, ts_ms=None, brand="a") for offset in (0, 1, 1, 2)),
        change(3, 1, ts_ms=None, category_code="a"),
        *[change(4, 2)] * 2,
    ]
    resent_df = resent_changes(make_df(spark, LAKE_ROW, lake_rows))
    assert values(resent_df, "id", "kafka_offset", "positions") == [(1, 0, 3)]


def test_daily_throughput_includes_overnight_deltas_and_sums_to_total(spark):
    readings = [
        *(("daily", 24 * day, 100 * day, 90 * day) for day in range(3)),
        *[
            ("overnight", 0, 0, 0),
            ("overnight", 11, 500, 0),
            ("overnight", 13, 500, 500),
        ],
        *[("silent", 0, 0, 0), ("silent", 24, 70, None), ("silent", 72, 80, 60)],
    ]
    samples = [
        (
            slot,
            NOON + timedelta(hours=hour),
            *(None if lsn is None else f"0/{lsn:X}" for lsn in lsns),
        )
        for slot, hour, *lsns in readings
    ]
    throughput_df = daily_throughput(
        create_local_df(spark, samples, SLOT_SAMPLE)
    ).orderBy("slot_name", "date")
    assert [
        (row.written_bytes, row.confirmed_bytes) for row in throughput_df.collect()
    ] == [
        *[(0, 0), (100, 90), (100, 90)],
        *[(500, 0), (0, 500)],
        *[(0, 0), (70, None), (10, 60)],
    ]


def test_future_timestamp_advances_repair_timestamp_only_for_same_id(spark):
    lake_rows = [
        change(0, 1, ts_ms=9_000),
        change(1, 2),
        change(2, 3, "d", ts_ms=5_000),
    ]
    source_df = make_df(spark, SOURCE_ROW, [{"id": row_id} for row_id in (1, 2, 3, 4)])
    repairs_df = repairs(source_df, make_df(spark, LAKE_ROW, lake_rows), ts_ms=100)
    expected = [(1, "u", 9_001), (2, "u", 100), (3, "c", 5_001), (4, "c", 100)]
    assert values(repairs_df, "id", "op", "ts_ms") == expected


def test_message_key_must_decode_and_match_row_id_in_value(spark):
    # Synthetic keys: one valid key, then one for each error type.
    keys = [
        wire.encode_framed_record(6, {"id": 1}),
        None,
        wire.header(6),
        wire.encode_framed_record(6, {"id": 2}),
    ]
    messages = [
        make_message(offset, encode_insert(1), msg_key=key)
        for offset, key in enumerate(keys)
    ]
    messages_df = make_df(
        spark, MESSAGE, [*messages, make_message(9, None, msg_key=None)]
    )
    errors_df = find_key_errors(messages_df, SHOP_EVENTS, wire.SCHEMAS)
    assert values(errors_df, "kafka_offset", "key_id", "fault") == [
        (1, None, "no_key"),
        (2, None, "unreadable_key"),
        (3, 2, "other_row"),
    ]
