"""Recommendations of unseen products, based on category affinity and popularity."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, row_number

from lakewake import storage
from lakewake.operators.ordered import OrderedGroups, running_count, group_aggregate
from lakewake.operators.skew import salted_join
from lakewake.operators.state import live_rows

# The global popularity prior counts as this many products in a user's own history.
_GLOBAL_PRIOR_WEIGHT = 5
_GLOBAL_CATEGORY = "all"
_RANKS_PER_BLOCK = 1_000


def recommend(changes: DataFrame, cutoff_date: date, top_n: int = 10) -> DataFrame:
    """Recommend the ``top_n`` unseen products per user, based on events before ``cutoff_date``.

    The model assumes a user picks a category (``shelf``), then a product in proportion to its
    popularity within it. Each category is weighted by how many of its products the user has seen,
    and a global category covers the whole catalog. If a user has seen k products in a category, the
    best unseen ones must rank within its first k + ``top_n``, so the result is exact without
    scoring every user-product pair.
    """
    is_before_cutoff = f"event_time < TIMESTAMP_NTZ '{cutoff_date}'"
    training_filter = (
        f"{is_before_cutoff} AND user_id IS NOT NULL AND product_id IS NOT NULL"
    )
    events = live_rows(
        changes, "user_id", "product_id", "category_id", where=training_filter
    )
    pairs = events.groupBy("user_id", "product_id").agg(
        expr("min(category_id) AS category_id")
    )
    interactions = storage.save_table(pairs, "seen_products")
    products = storage.save_table(_compute_product_popularity(interactions), "products")
    affinities = storage.save_table(
        _compute_category_affinities(interactions, products, top_n), "tastes"
    )

    last_rank = f"least(first_rank + {_RANKS_PER_BLOCK - 1}, seen + {top_n})"
    candidate_ranks = affinities.withColumn(
        "rank", expr(f"explode(sequence(first_rank, {last_rank}))")
    )
    user_affinity = f"if(shelf = '{_GLOBAL_CATEGORY}', 0, seen / shelf_users)"
    score = f"users * ({user_affinity} + {_GLOBAL_PRIOR_WEIGHT} / {max(interactions.count(), 1)})"
    rank_window = Window.partitionBy("user_id").orderBy(desc("score"), "product_id")
    return (
        salted_join(
            candidate_ranks, _rank_products_by_category(products), ["shelf", "rank"]
        )
        .groupBy("user_id", "product_id")
        .agg(expr(f"max({score}) AS score"))
        .join(interactions, ["user_id", "product_id"], "left_anti")
        .select("user_id", row_number().over(rank_window).alias("place"), "product_id")
        .filter(f"place <= {top_n}")
    )


def _compute_product_popularity(interactions: DataFrame) -> DataFrame:
    """Compute each product's user count and its most frequent category."""
    return (
        interactions.groupBy(
            "product_id", expr("coalesce(string(category_id), 'none') AS category")
        )
        .count()
        .groupBy("product_id")
        .agg(
            expr("sum(count) users"),
            expr("max(struct(count, category)).category category"),
        )
    )


def _explode_categories(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "shelf", expr(f"explode(array(category, '{_GLOBAL_CATEGORY}'))")
    )


def _rank_products_by_category(products: DataFrame) -> DataFrame:
    """Rank products by descending user count, within each category and globally."""
    category_products = _explode_categories(products).withColumn(
        "rarity", -col("users")
    )
    ranked = OrderedGroups.of(
        category_products, ["shelf"], ["rarity", "product_id"]
    ).scan(rank=running_count(lit(True)), shelf_users=group_aggregate(F.sum, "users"))
    return ranked.rows.select("shelf", "rank", "product_id", "users", "shelf_users")


def _compute_category_affinities(
    interactions: DataFrame, products: DataFrame, top_n: int
) -> DataFrame:
    """Count seen products per user and category, emitting one row per block of candidate ranks."""
    block_starts = f"explode(sequence(1, seen + {top_n}, {_RANKS_PER_BLOCK}))"
    return (
        _explode_categories(salted_join(interactions, products, ["product_id"]))
        .groupBy("user_id", "shelf")
        .agg(expr("count(*) AS seen"))
        .withColumn("first_rank", expr(block_starts))
        .repartition("user_id", "first_rank")
    )
