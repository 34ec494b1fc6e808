"""Assign every row to a near-duplicate cluster, given the edges between distinct contents."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from lakewake import storage
from lakewake.operators.components import connected_components
from lakewake.operators.skew import salted_join


def assign_component_ids(
    members_df: DataFrame,
    num_members: int,
    nodes_df: DataFrame,
    edges_df: DataFrame,
    scratch_dir: str,
) -> DataFrame:
    """Join each member to its node's columns and the minimum id in its connected component.

    ``members_df`` has ``num_members`` rows, each with an ``id`` and a content ``digest``, which is
    null if the row cannot match any other. ``nodes_df`` has one ``node`` id per digest, and
    ``edges_df`` connects ``node`` to ``other``. The result adds ``component_id`` and
    ``first_digest``, the digest of the row with that id. It does not depend on ``scratch_dir``.
    """
    components_df = nodes_df.join(
        connected_components(edges_df, scratch_dir), "node", "left"
    )
    components_df = components_df.withColumn("leader", coalesce("leader", "node")).drop(
        "node"
    )
    labeled_df = storage.save_table(
        salted_join(members_df, components_df, ["digest"], "left", count=num_members),
        "classes",
    )
    representatives_df = (
        labeled_df.filter("leader IS NOT NULL")
        .groupBy("leader")
        .agg(expr("min(struct(id IS NULL, id, digest)) AS first"))
    )
    return salted_join(
        labeled_df, representatives_df, ["leader"], "left", count=num_members
    ).selectExpr(
        *labeled_df.drop("leader").columns,
        "coalesce(first.id, id) AS component_id",
        "first.digest AS first_digest",
    )
