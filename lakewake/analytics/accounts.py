"""Identity resolution for user accounts that share sessions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from lakewake import storage
from lakewake.operators.components import connected_components
from lakewake.operators.ordered import OrderedGroups, group_aggregate
from lakewake.operators.state import live_rows


def linked_groups(changes: DataFrame) -> DataFrame:
    """Link users by shared sessions and return each user's group id (lowest user id) and size."""
    session_expr = "nullif(user_session, '') AS user_session"
    events = live_rows(changes, "user_id", session_expr, where="user_id IS NOT NULL")
    with storage.scratch_folder(changes.sparkSession, "linked_users") as scratch_dir:
        user_sessions = storage.save_table(
            events.drop("id").distinct(), "logins", scratch_dir
        )
        # Linking each user to the session's lowest user id gives the same components as all pairs.
        edges = (
            OrderedGroups.of(user_sessions.dropna(), ["user_session"], ["user_id"])
            .scan(other=group_aggregate(F.min, "user_id"))
            .rows.selectExpr("user_id AS node", "other")
        )
        users = user_sessions.selectExpr("user_id AS node").distinct()
        labeled_users = users.join(
            connected_components(edges, scratch_dir), "node", "left"
        ).selectExpr("node AS user_id", "coalesce(leader, node) AS leader")
        user_groups = storage.save_table(labeled_users, "user_groups")
    return (
        OrderedGroups.of(user_groups, ["leader"], ["user_id"])
        .scan(
            group_id=group_aggregate(F.min, "user_id"),
            group_size=group_aggregate(F.sum, lit(1)),
        )
        .rows.drop("leader")
    )
