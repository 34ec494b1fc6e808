"""Session and view-to-purchase funnel analytics over the change log's current rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from lakewake.functions.money import sum_money
from lakewake.operators.ordered import (
    OrderedGroups,
    preceding_max,
    running_count,
    group_aggregate,
)
from lakewake.operators.state import live_rows

SESSION_FILTER = "event_time IS NOT NULL AND user_session <> ''"
JOURNEY_FILTER = f"{SESSION_FILTER} AND product_id IS NOT NULL"

# A journey consists of all events for one product in one session.
JOURNEY_KEY = ("user_session", "product_id")
EVENT_ORDER = ("event_time", "id")
_EVENT_ORDER_STRUCT = f"struct({', '.join(EVENT_ORDER)})"


def session_summaries(changes: DataFrame) -> DataFrame:
    """Aggregate events into one row per session, attributed to its first non-null user id."""
    columns = (*JOURNEY_KEY, "event_time", "event_type", "user_id", "price")
    return (
        live_rows(changes, *columns, where=SESSION_FILTER)
        .groupBy("user_session")
        .agg(
            expr(
                f"min_by(user_id, nvl2(user_id, {_EVENT_ORDER_STRUCT}, NULL)) AS user_id"
            ),
            expr("min(event_time) AS started_at"),
            expr("max(event_time) AS ended_at"),
            expr("count(*) AS events"),
            expr("count(DISTINCT product_id) AS products"),
            expr("count_if(event_type = 'purchase') AS purchases"),
            sum_money("price", where="event_type = 'purchase'").alias("revenue"),
        )
    )


def brand_funnel(changes: DataFrame) -> DataFrame:
    """Count journeys per brand that reach each funnel step in order: view, cart, purchase."""

    def order_key_for(event_type: str) -> Column:
        return expr(f"if(event_type = '{event_type}', {_EVENT_ORDER_STRUCT}, NULL)")

    funnel_filter = f"{JOURNEY_FILTER} AND event_type IN ('view', 'cart', 'purchase')"
    events = live_rows(
        changes, *JOURNEY_KEY, "event_time", "event_type", "brand", where=funnel_filter
    )
    is_cart_after_view = f"event_type = 'cart' AND {_EVENT_ORDER_STRUCT} > first_view"
    return (
        OrderedGroups.of(
            events, JOURNEY_KEY, EVENT_ORDER, like=changes.filter(funnel_filter)
        )
        .scan(
            first_view=group_aggregate(F.min, order_key_for("view")),
            last_purchase=group_aggregate(F.max, order_key_for("purchase")),
        )
        .rows.filter("first_view IS NOT NULL")
        .groupBy(*JOURNEY_KEY)
        .agg(
            expr(f"max(if({_EVENT_ORDER_STRUCT} = first_view, brand, NULL)) AS brand"),
            expr(f"bool_or({is_cart_after_view}) AS carted"),
            expr(
                f"bool_or({is_cart_after_view} AND {_EVENT_ORDER_STRUCT} < last_purchase) AS purchased"
            ),
        )
        .groupBy("brand")
        .agg(
            expr("count(*) AS viewed"),
            expr("count_if(carted) AS carted"),
            expr("count_if(purchased) AS purchased"),
        )
    )


def left_in_cart(changes: DataFrame) -> DataFrame:
    """Find abandoned carts: journeys whose last non-view event is an add-to-cart."""
    event_filter = (
        f"{JOURNEY_FILTER} AND event_type IN ('cart', 'purchase', 'remove_from_cart')"
    )
    detail_columns = ("event_type", "user_id", "price")
    return (
        live_rows(
            changes, *JOURNEY_KEY, "event_time", *detail_columns, where=event_filter
        )
        .groupBy(*JOURNEY_KEY)
        .agg(F.max(struct(*EVENT_ORDER, *detail_columns)).alias("last"))
        .filter("last.event_type = 'cart'")
        .selectExpr(
            *JOURNEY_KEY,
            "last.id",
            "last.user_id",
            "last.price",
            "last.event_time carted_at",
        )
    )


def purchases_with_last_view(changes: DataFrame) -> DataFrame:
    """Match each purchase to the user's latest view of that product at or before purchase time.

    The as-of join is a single ordered pass over views and purchases, avoiding a pairwise join.
    """
    keys = ("user_id", "product_id")
    is_valid_view = (
        "user_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL"
    )
    event_filter = f"is_purchase OR (event_type = 'view' AND {is_valid_view})"
    flagged = changes.withColumn("is_purchase", expr("event_type = 'purchase'"))
    events = live_rows(
        flagged, *keys, "event_time", "is_purchase", "price", where=event_filter
    )
    sort_keys = ("event_time", "is_purchase", "id")
    return (
        OrderedGroups.of(events, keys, sort_keys, like=flagged.filter(event_filter))
        .scan(
            view=preceding_max(
                expr("if(is_purchase, NULL, struct(event_time, id, price))")
            )
        )
        .rows.filter("is_purchase")
        .selectExpr(
            "id AS purchase_id",
            "event_time AS purchased_at",
            "price AS paid_price",
            "view.id AS view_id",
            "view.event_time AS viewed_at",
            "view.price AS viewed_price",
        )
    )


def merge_activity_intervals(
    intervals: DataFrame, gap_minutes: int, keys: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Sessionize activity by merging each user's intervals that are at most ``gap_minutes`` apart.

    Input and output have the ``keys`` columns, ``started_at``, ``ended_at`` and ``events``. The
    input also needs ``origin``, a tiebreaker for intervals with the same start time.
    """
    is_new_visit = (
        f"reached IS NULL OR started_at - reached > INTERVAL {gap_minutes} MINUTES"
    )
    return (
        OrderedGroups.of(intervals, keys, ["started_at", "origin"])
        .scan(reached=preceding_max("ended_at"))
        .scan(visit_no=running_count(expr(is_new_visit)))
        .rows.groupBy(*keys, "visit_no")
        .agg(
            expr("min(started_at) AS started_at"),
            expr("max(ended_at) AS ended_at"),
            expr("sum(events) AS events"),
        )
        .drop("visit_no")
    )
