import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr

from lakewake.operators import ordered, skew
from lakewake.operators.skew import (
    SLICE,
    SLICE_ROWS_SETTING,
    salted_join,
    slice_hot_groups,
)
from lakewake.operators.updates import (
    apply_requests,
    generate_update_requests,
    sample_rows,
)
from lakewake.schemas import EVENT_TYPES, SOURCE_ROW, UPDATE_REQUEST
from lakewake.small_tables import create_local_df
from tests.support.expected import round_to_cents, group_rows
from tests.support.rows import (
    assert_same_rows,
    collect_dicts,
    make_df,
    plan_text,
    values,
)


@pytest.fixture(scope="module")
def skewed(tiny_slices):
    """Return rows with two hot keys (one null) and many ties and nulls in the first sort column."""
    rng = random.Random(4)
    keys = [None] * 15 + ["hot"] * 15 + [str(i) for i in range(30)]
    rows = [
        (
            rng.choice(keys),
            rng.choice([None, 1, 1, 2]),
            serial,
            rng.choice([None, *range(99)]),
        )
        for serial in range(400)
    ]
    return create_local_df(
        tiny_slices, rows, "key string, time int, serial int, amount int"
    )


def test_sliced_scans_match_unsliced_scans(skewed):
    groups = ordered.OrderedGroups.of(skewed.union(skewed), ["key"], ["time", "serial"])
    assert groups.sliced
    scanned = groups.without_copies().scan(
        previous=ordered.previous_row("serial"),
        next=ordered.next_row("serial"),
        large=ordered.running_count(expr("amount > 50")),
        record=ordered.preceding_max("amount"),
        total=ordered.group_aggregate(F.sum, "amount"),
    )

    expected = []
    for rows in group_rows(collect_dicts(skewed), "key").values():
        rows.sort(key=lambda row: (row["time"] or 0, row["serial"]))
        neighbors = [None, *({"serial": row["serial"]} for row in rows), None]
        amounts = [
            (i, row["amount"])
            for i, row in enumerate(rows)
            if row["amount"] is not None
        ]
        for row_index, row in enumerate(rows):
            window_values = {
                "previous": neighbors[row_index],
                "next": neighbors[row_index + 2],
                "large": sum(amount > 50 for i, amount in amounts if i <= row_index),
                "record": max(
                    (amount for i, amount in amounts if i < row_index), default=None
                ),
                "total": sum(amount for _, amount in amounts) if amounts else None,
            }
            expected.append(row | window_values)
    assert group_rows(collect_dicts(scanned.rows), "serial") == group_rows(
        expected, "serial"
    )


def test_hot_group_is_split_into_balanced_contiguous_slices(spark):
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_SETTING, "2000")
    df = session.range(300_000).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "0 AS time", "id"
    )
    sliced_df = slice_hot_groups(df, ["key"], ["time", "id"])

    cold, *hot = sorted(
        sliced_df.groupBy(SLICE).agg(F.min("id"), F.max("id"), count("*")).collect()
    )
    assert cold[3] == 200_000
    assert len(hot) >= 40 and max(size for *_, size in hot) < 5_000
    assert all(prev[2] < curr[1] for prev, curr in zip(hot, hot[1:], strict=False))


def test_filter_on_many_slices_does_not_duplicate_slice_lookup(tiny_slices):
    df = tiny_slices.range(8_000).selectExpr("0 AS key", "id")
    last_slices_df = slice_hot_groups(df, ["key"], ["id"]).filter(f"{SLICE} > 998")
    assert plan_text(last_slices_df).count("element_at") <= 12
    assert values(last_slices_df, "id") == list(range(7_984, 8_000))


def test_all_hot_groups_are_sliced_regardless_of_count_and_size(
    tiny_slices, monkeypatch
):
    df = tiny_slices.range(3_000).selectExpr("if(id % 3 = 0, -1, id % 50) AS key", "id")
    with monkeypatch.context() as patch:
        patch.setattr(skew, "FAN_OUT", 8)
        patch.setattr(skew, "MAX_BROADCAST_ENTRIES", 20)
        sliced_df = slice_hot_groups(df, ["key"], ["id"])
    slices = sliced_df.groupBy("key", SLICE).agg(F.min("id"), F.max("id"), count("*"))
    slices = sorted(slices.collect())

    assert sum(size for *_, size in slices) == 3_000
    assert all(slice_id > 0 and size < 32 for _, slice_id, *_, size in slices)
    assert all(
        a[0] != b[0] or a[3] < b[2] for a, b in zip(slices, slices[1:], strict=False)
    )


def test_sliced_scans_read_their_input_only_twice(tiny_slices):
    rows_read = tiny_slices.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = tiny_slices.range(200).selectExpr("id % 2 AS key", "id")
    groups = ordered.OrderedGroups.of(
        df.mapInArrow(count_rows, df.schema), ["key"], ["id"]
    )
    scanned = groups.without_copies().scan(before=ordered.previous_row("id"))
    assert len(scanned.scan(after=ordered.next_row("id")).rows.collect()) == 200
    assert rows_read.value == 400


def test_slicing_is_skipped_without_hot_groups(spark):
    assert (
        slice_hot_groups(
            spark.range(1000).selectExpr("id", "1 AS key"), ["key"], ["id"]
        )
        is None
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, how):
    lookup_rows = [("hot", 1), ("hot", 2), ("3", 3), (None, 4), ("absent", 5)]
    lookup_df = create_local_df(
        skewed.sparkSession, lookup_rows, "key string, label int"
    )
    assert_same_rows(
        collect_dicts(salted_join(skewed, lookup_df, ["key"], how)),
        collect_dicts(skewed.join(lookup_df, "key", how)),
    )


def test_hot_key_in_small_table_is_salted_only_if_row_count_is_known(spark):
    skewed_df = spark.range(3_000).selectExpr("if(id % 3 = 0, 0, id) AS id")
    lookup_df = spark.range(10)
    assert "_salt" in plan_text(salted_join(skewed_df, lookup_df, ["id"], count=3_000))
    assert "_salt" not in plan_text(salted_join(skewed_df, lookup_df, ["id"]))


def test_row_numbers_are_consecutive_for_sparse_sort_values(tiny_slices):
    numbers = [-(2**63), 2**63 - 1, *range(-20, 60), *range(1000, 3000, 70)]
    df = create_local_df(tiny_slices, [(number,) for number in numbers], "value bigint")
    numbered_df = ordered.number_rows(df.repartition(5), "value", "place", first=10)
    assert values(numbered_df, "place", "value") == list(enumerate(sorted(numbers), 10))


def test_rows_are_numbered_per_group_when_group_count_exceeds_block_size(tiny_slices):
    df = tiny_slices.range(200).selectExpr("id", "int(id % 20) AS series")
    numbered_df = ordered.number_rows(df, "id", "place", first=0, within=("series", 20))
    assert values(numbered_df, "id", "place") == [(i, i // 20) for i in range(200)]


def test_sample_depends_on_seed_but_not_on_order_or_partitioning(spark):
    df = spark.range(5000)
    sampled_ids = values(sample_rows(df, 100, seed=1), "id")
    assert sampled_ids == values(
        sample_rows(df.orderBy(desc("id")).repartition(3), 100, 1), "id"
    )
    assert sampled_ids != values(sample_rows(df, 100, seed=2), "id")


def test_random_requests_cover_all_factors_and_event_types(spark):
    requests_df = generate_update_requests(spark.range(80_000), size=60_000, seed=1)
    factors = values(requests_df.select("price_factor").distinct(), "price_factor")
    assert factors == [Decimal(step) / 10_000 for step in range(8_500, 11_501)]
    assert values(requests_df.select("event_type").distinct(), "event_type") == sorted(
        EVENT_TYPES
    )


def test_long_update_sequence_short_circuits_when_price_converges(tiny_slices):
    factors = [Decimal("1.1500" if i % 9 == 8 else "0.8500") for i in range(3000)]
    requests = [(i, 1 + i % 2, factor, f"type {i}") for i, factor in enumerate(factors)]
    price = Decimal("0.40")
    df = make_df(
        tiny_slices, SOURCE_ROW, [{"id": 1, "price": price}, {"id": 2}, {"id": 3}]
    )
    updated_df = apply_requests(
        df, create_local_df(tiny_slices, requests, UPDATE_REQUEST)
    )

    for factor in factors[::2]:
        price = round_to_cents(price * factor)
    assert values(updated_df, "id", "price", "event_type", "updates_applied") == [
        (1, price, "type 2998", 1500),
        (2, None, "type 2999", 1500),
        (3, None, None, 0),
    ]


def test_long_update_sequence_short_circuits_when_price_would_overflow(tiny_slices):
    requests = [(i, 1, Decimal("1.1000"), f"type {i}") for i in range(1500)]
    df = make_df(tiny_slices, SOURCE_ROW, [{"id": 1, "price": Decimal(80_000_000)}])
    updated_df = apply_requests(
        df, create_local_df(tiny_slices, requests, UPDATE_REQUEST)
    )
    assert values(updated_df, "price", "event_type", "updates_applied") == [
        (96_800_000, "type 1", 2)
    ]
