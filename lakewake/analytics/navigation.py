"""Product centrality (PageRank) in the graph of consecutive product views."""

import math

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, expr, lit

from lakewake import storage
from lakewake.analytics.journeys import EVENT_ORDER, JOURNEY_FILTER, JOURNEY_KEY
from lakewake.operators.ordered import OrderedGroups, next_row
from lakewake.operators.skew import salted_join, target_rows_per_slice
from lakewake.operators.state import live_rows

_EDGE_JOIN_KEY = ("product_id", "salt")
_SLICES_PER_BUCKET = 20
# Spark's limit on the number of buckets per table.
_MAX_BUCKETS = 100_000


def view_transitions(changes: DataFrame) -> DataFrame:
    """Count transitions (``weight``) from each viewed product to the next one viewed (``target``).

    A view not followed by a different product becomes a zero-weight self-loop, so every viewed
    product appears in the result.
    """
    is_view = f"{JOURNEY_FILTER} AND event_type = 'view'"
    views = live_rows(changes, *JOURNEY_KEY, "event_time", where=is_view)
    return (
        OrderedGroups.of(
            views, ["user_session"], EVENT_ORDER, like=changes.filter(is_view)
        )
        .scan(next=next_row("product_id"))
        .rows.selectExpr(
            "product_id", "coalesce(next.product_id, product_id) AS target"
        )
        .groupBy("product_id", "target")
        .agg(expr("count_if(product_id <> target) AS weight"))
    )


def page_rank(
    transitions: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank for products, redistributing dangling nodes' scores uniformly.

    Edges are salted and bucketed once, so each iteration shuffles only the scores.
    """
    spark = transitions.sparkSession
    with storage.scratch_folder(spark, "page_rank") as scratch_dir:
        edges, edge_metrics = storage.save_table_with_metrics(
            transitions, "transitions", scratch_dir
        )
        outgoing_totals = edges.groupBy("product_id").agg(
            expr("sum(weight) AS outgoing"),
            expr(f"int(ceil(count(*) / {target_rows_per_slice(spark)})) AS salts"),
        )
        products, product_metrics = storage.save_table_with_metrics(
            outgoing_totals, "products", scratch_dir
        )
        num_products = max(product_metrics["rows"], 1)
        scores = products.select(
            "product_id", "salts", lit(1 / num_products).alias("score")
        )

        num_buckets = math.ceil(
            max(edge_metrics["rows"], 1)
            / (_SLICES_PER_BUCKET * target_rows_per_slice(spark))
        )
        normalized_edges = _normalize_edge_weights(edges, products)
        with storage.bucketed_table(
            normalized_edges, min(num_buckets, _MAX_BUCKETS), *_EDGE_JOIN_KEY
        ) as bucketed_edges:
            for _ in range(iterations):
                observation = Observation()
                contributions = storage.checkpoint(
                    propagate_scores(scores, bucketed_edges).observe(
                        observation, expr("nvl(sum(amount), 0) AS total")
                    )
                )
                # Scores sum to 1, so any mass not propagated along an edge is spread uniformly.
                base_score = (1 - damping * observation.get["total"]) / num_products
                scores = contributions.withColumn(
                    "score", damping * col("amount") + base_score
                )
        scores = scores.select("product_id", "score")
        return scores if iterations else storage.checkpoint(scores)


def propagate_scores(scores: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each product's total incoming score (``amount``) and its salt count (``salts``)."""
    salted_scores = scores.selectExpr(
        "product_id", "score", "explode(sequence(0, salts - 1)) AS salt"
    )
    return (
        edges.join(salted_scores.hint("shuffle_hash"), list(_EDGE_JOIN_KEY))
        .groupBy(col("target").alias("product_id"))
        .agg(expr("sum(score * share) AS amount"), expr("max(target_salts) AS salts"))
    )


def _normalize_edge_weights(edges: DataFrame, products: DataFrame) -> DataFrame:
    """Normalize each product's outgoing edge weights and add a zero-weight self-loop per product.

    The self-loop keeps the product in the scores and carries its salt count between iterations.
    """
    normalized_edges = salted_join(
        edges.filter("weight > 0"), products, ["product_id"]
    ).selectExpr(
        "product_id",
        "pmod(hash(target), salts) AS salt",
        "target",
        "weight / outgoing AS share",
        "0 AS target_salts",
    )
    return normalized_edges.union(
        products.selectExpr("product_id", "0", "product_id", "0D", "salts")
    )
