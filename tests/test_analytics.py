"""Test the graph, market basket and model code on data shapes the shared datasets do not cover."""

from datetime import date
from fractions import Fraction
from itertools import combinations
from math import comb

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from lakewake import storage
from lakewake.analytics.baskets import frequent_sets
from lakewake.analytics.conversion import score_carts
from lakewake.analytics.estimates import find_heavy_hitters
from lakewake.analytics.navigation import page_rank, propagate_scores
from lakewake.analytics.segments import segment_users
from lakewake.operators.components import connected_components
from lakewake.operators.skew import SLICE_ROWS_SETTING
from lakewake.operators.state import live_rows
from lakewake.schemas import CHANGE_ORDER
from lakewake.small_tables import create_local_df
from lakewake.sources.tables import read_table
from lakewake.storage import save_table
from tests.support.rows import plan_text, values


def test_connected_components_merges_long_chains_and_large_stars_across_partitions(
    spark, folder
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set(SLICE_ROWS_SETTING, "4")
    chain_df = session.range(999).selectExpr("id AS node", "id + 1 AS other")
    star_df = session.range(2001, 5000).selectExpr("id", "2000L")
    components = connected_components(chain_df.union(star_df), folder).groupBy("leader")
    summary_df = components.agg(F.min("node").alias("first"), count("*").alias("size"))
    assert values(summary_df, "first", "size") == [(0, 1000), (2000, 3000)]


def test_page_rank_is_unchanged_by_hot_key_salting(spark, tiny_slices):
    edges = [(0, target, target) for target in range(1, 200)] + [(1, 0, 1)]
    edges += [(product, product, 0) for product in range(2, 200)]
    schema = "product_id bigint, target bigint, weight bigint"
    unsalted_scores, salted_scores = (
        dict(page_rank(create_local_df(session, edges, schema), iterations=3).collect())
        for session in (spark, tiny_slices)
    )
    assert salted_scores == pytest.approx(unsalted_scores, rel=1e-12)
    assert sum(unsalted_scores.values()) == pytest.approx(1)


def test_propagate_scores_avoids_broadcasts_and_edge_shuffles(spark):
    products_df = spark.range(100).toDF("product_id")
    edges_df = products_df.selectExpr(
        "*", "0 AS salt", "0L AS target", "1D AS share", "1 AS target_salts"
    )
    with storage.bucketed_table(edges_df, 3, "product_id", "salt") as bucketed_df:
        plan = plan_text(
            propagate_scores(
                products_df.selectExpr("*", "1 AS salts", "1D AS score"), bucketed_df
            )
        )
    assert (
        "Bucketed: true" in plan
        and "Broadcast" not in plan
        and plan.count("Exchange") == 2
    )


def test_frequent_sets_handles_more_large_baskets_than_fit_in_one_bitmask(spark):
    large_df = spark.range(70 * 500).selectExpr(
        "string(id DIV 500) AS basket", "id % 500 product_id"
    )
    small_df = spark.range(500).selectExpr("'small ' || (id DIV 4)", "id")
    result_df = (
        frequent_sets(large_df.union(small_df), min_baskets=71)
        .groupBy("set_size", "baskets")
        .count()
    )
    expected = [(size, 71, 125 * comb(4, size)) for size in (2, 3, 4)]
    assert values(result_df, "set_size", "baskets", "count") == expected


def test_frequent_sets_counts_huge_basket_without_enumerating_subsets(spark):
    small_df = spark.range(3000).selectExpr(
        "string(id DIV 3) AS basket", "id AS product_id"
    )
    huge_df = spark.range(3000).selectExpr("'huge'", "id")
    result_df = frequent_sets(
        small_df.union(huge_df), min_baskets=1, min_share=Fraction(1, 1000)
    )
    triples = (range(start, start + 3) for start in range(0, 3000, 3))
    itemsets = (
        itemset
        for triple in triples
        for size in (2, 3)
        for itemset in combinations(triple, size)
    )
    expected = sorted(
        (",".join(map(str, itemset)), len(itemset), 2) for itemset in itemsets
    )
    assert values(result_df, "products", "set_size", "baskets") == expected


def test_frequent_sets_enumerates_large_identical_baskets_in_blocks(spark):
    baskets_df = spark.range(600).selectExpr(
        "explode(array('a', 'b')) AS basket", "id AS product_id"
    )
    result_df = frequent_sets(baskets_df, max_size=2).filter("baskets = 2")
    assert result_df.count() == result_df.distinct().count() == 600 * 599 // 2


def test_frequent_sets_enumerates_duplicate_baskets_once(spark):
    duplicates_df = spark.range(200_000).selectExpr(
        "string(id DIV 20) AS basket", "id % 20 AS product_id"
    )
    result_df = frequent_sets(duplicates_df).groupBy("set_size", "baskets").count()
    expected = [(size, 10_000, comb(20, size)) for size in (2, 3, 4)]
    assert values(result_df, "set_size", "baskets", "count") == expected


def test_finds_heavy_hitters_when_cardinality_far_exceeds_sketch_capacity(spark):
    key_expr = (
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 201 = 1 THEN -2 ELSE id END AS key"
    )
    df = spark.range(400_000).selectExpr(key_expr)
    ((_, value, estimate),) = find_heavy_hitters(df, ["key"]).collect()
    assert (value, estimate) == (-1, pytest.approx(4000, abs=400))


def test_outlier_user_does_not_form_singleton_segment(spark):
    typical_users_df = spark.range(20_000).selectExpr(
        "id", "if(id < 300, id, id % 8) + 1 AS events"
    )
    outlier_df = spark.range(-1, 0).selectExpr("id", "100000 AS events")
    events_df = typical_users_df.union(outlier_df).selectExpr(
        "id AS user_id", "explode(sequence(1, events)) step"
    )
    changes_df = events_df.selectExpr(
        "user_id * 1000000 + step AS id",
        "user_id",
        "'view' AS event_type",
        "'c' AS op",
        *(f"0 AS {name}" for name in CHANGE_ORDER),
    )
    sizes = values(segment_users(changes_df).groupBy("segment").count(), "count")
    assert len(sizes) == 5 and min(sizes) > 1 and max(sizes) < sum(sizes) / 2


def test_cart_scores_have_no_leakage_from_future_events(spark, dataset_named):
    changes_df = read_table(spark, dataset_named("sf0.01").folder, "lake_events")
    events_df = save_table(live_rows(changes_df), "events")
    full_scores, truncated_scores = (
        dict(values(score_carts(history_df, date(2024, 2, 28)), "id", "probability"))
        for history_df in (
            events_df,
            events_df.filter("event_time < TIMESTAMP_NTZ '2024-03-01 18:00'"),
        )
    )
    assert len(full_scores) > len(truncated_scores) > 20
    assert truncated_scores == pytest.approx(
        {cart_id: full_scores[cart_id] for cart_id in truncated_scores}, rel=1e-6
    )
