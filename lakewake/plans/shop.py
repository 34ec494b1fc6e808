"""Analytics plans on the lake: reports, user journeys, approximate aggregates and ML models.

Approximate aggregates read the full change log. All other plans read the current state, so updated
events are counted once and deleted events are excluded.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lakewake import storage
from lakewake.analytics import (
    accounts,
    baskets,
    conversion,
    estimates,
    journeys,
    navigation,
    recommendations,
    reports,
    segments,
)
from lakewake.sources.tables import read_table

LEARN_BEFORE = date(2024, 2, 28)
KEY_COLUMNS = ("id", "user_id", "product_id", "category_id")


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lake_events")


def daily_event_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily event counts by type, distinct users and sessions, and revenue."""
    return reports.daily_summary(_changes(spark, data_dir))


def category_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up purchases, buyers and revenue to every level of the category hierarchy.

    A purchase in ``a.b`` counts toward ``a.b``, ``a`` and the root, whose path is empty.
    """
    return reports.category_rollup(_changes(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten products by revenue in each category, breaking ties by lowest id."""
    return reports.top_products(_changes(spark, data_dir))


def weekly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention, with users grouped into cohorts by their first active week.

    Weeks start on Monday, and any event type counts as activity.
    """
    return reports.cohort_retention(_changes(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each session's user, time range, event and product counts, and revenue.

    A session with multiple users is attributed to the first user seen.
    """
    return journeys.session_summaries(_changes(spark, data_dir))


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the view, cart and purchase conversion funnel for each brand.

    Each product viewed in a session counts once. Steps must occur in order: a cart event counts
    only after the view, and a purchase only after that cart event.
    """
    return journeys.brand_funnel(_changes(spark, data_dir))


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each session's abandoned cart items as candidates for a reminder.

    These are cart events with no later purchase or removal of the product in the same session.
    """
    return journeys.left_in_cart(_changes(spark, data_dir))


def purchase_last_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each purchase to the user's latest view of the product, across sessions.

    This allows the paid price to be compared with the displayed price. Purchases with no matching
    view are kept.
    """
    return journeys.purchases_with_last_view(_changes(spark, data_dir))


def approx_rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and rolling seven-day active users from one small stored sketch per date.

    Sketches are mergeable, so the seven-day estimate does not require rescanning the events.
    """
    sketches = estimates.daily_user_sketches(_changes(spark, data_dir))
    return estimates.rolling_active_users(storage.save_table(sketches, "user_sketches"))


def approx_capture_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily median and tail latency from event time to capture time for inserts.

    This measures the feed's lag upstream of ingestion.
    """
    return estimates.capture_lag_quantiles(_changes(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the row, user, product and category ids that account for at least 1% of the change log.

    These hot keys would cause data skew in a plain join or window.
    """
    return estimates.find_heavy_hitters(_changes(spark, data_dir), KEY_COLUMNS)


def linked_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of accounts linked by shared sessions.

    A component likely represents one person or household. Returns each user with the minimum user
    id and size of their component.
    """
    return accounts.linked_groups(_changes(spark, data_dir))


def product_navigation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by their centrality in user navigation paths.

    The score is PageRank over a graph whose edges are consecutive views within a session.
    """
    return navigation.page_rank(navigation.view_transitions(_changes(spark, data_dir)))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four products bought together, as bundle candidates.

    Minimum support is two sessions or 0.01% of sessions with a purchase, whichever is greater.
    """
    return baskets.frequent_sets(baskets.purchase_baskets(_changes(spark, data_dir)))


def cart_conversion_model(
    spark: SparkSession,
    data_dir: str,
    learn_before: date = LEARN_BEFORE,
    category_buckets: int = conversion.CATEGORY_BUCKETS,
) -> DataFrame:
    """Predict whether a product just added to a cart will be purchased in the same session.

    The model is trained on cart events before ``learn_before``. Returns every later cart event with
    its predicted probability and actual outcome for evaluation. Categories are hashed into
    ``category_buckets`` features.
    """
    return conversion.score_carts(
        _changes(spark, data_dir), learn_before, category_buckets
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, learn_before: date = LEARN_BEFORE
) -> DataFrame:
    """Recommend the top ten unseen products for each user, ranked best first.

    Only events before ``learn_before`` are used, leaving later events as a holdout for evaluation.
    """
    return recommendations.recommend(_changes(spark, data_dir), learn_before)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by their view, cart and purchase counts.

    Returns each user's three counts and segment. Segment numbers are unordered labels.
    """
    return segments.segment_users(_changes(spark, data_dir))
