"""User segmentation by view, cart and purchase counts."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, lit, log1p

from lakewake import storage
from lakewake.concurrency import run_concurrently
from lakewake.operators.state import live_rows

_ACTIVITY_EVENT_TYPES = {"views": "view", "carts": "cart", "purchases": "purchase"}
# Average number of rows each distinct point is split into.
_ROWS_PER_POINT = 20


def segment_users(changes: DataFrame, segments: int = 5, starts: int = 3) -> DataFrame:
    """Return each user's activity counts and ``segment``, from k-means on the log-scaled counts.

    Most users share the same few counts, so the model is fitted on distinct points weighted by user
    count. Of ``starts`` random initializations, the one with the lowest squared error is kept.
    """
    events = live_rows(changes, "user_id", "event_type", where="user_id IS NOT NULL")
    counts = (
        expr(f"count_if(event_type = '{event_type}') {name}")
        for name, event_type in _ACTIVITY_EVENT_TYPES.items()
    )
    user_activity = storage.save_table(
        events.groupBy("user_id").agg(*counts), "user_activity"
    )
    features = array_to_vector(array(*map(log1p, _ACTIVITY_EVENT_TYPES))).alias(
        "features"
    )

    points = storage.checkpoint(
        _weighted_points(user_activity).select(features, "weight")
    )
    if points.isEmpty():
        return user_activity.withColumn("segment", lit(0))

    kmeans = KMeans(k=segments, weightCol="weight", predictionCol="segment", maxIter=50)
    fit_tasks = (
        partial(kmeans.copy({kmeans.seed: seed}).fit, points) for seed in range(starts)
    )
    models = run_concurrently(changes.sparkSession, *fit_tasks)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(user_activity.select("*", features)).drop("features")


def _weighted_points(user_activity: DataFrame) -> DataFrame:
    """Return the distinct activity points, with weights that sum to each point's user count.

    Spark ignores weights when initializing centroids and could waste one on a single outlier
    account. To compensate, common points are split into multiple rows that share the weight.
    """
    point_counts = user_activity.groupBy(*_ACTIVITY_EVENT_TYPES).count()
    num_points, num_users = point_counts.selectExpr(
        "count(*)", "coalesce(sum(count), 0)"
    ).first()
    users_per_row = max(1, num_users // max(_ROWS_PER_POINT * num_points, 1))
    return (
        point_counts.sortWithinPartitions(*_ACTIVITY_EVENT_TYPES)
        .withColumn("parts", expr(f"int(ceil(count / {users_per_row}))"))
        .withColumn("weight", expr("explode(array_repeat(count / parts, parts))"))
    )
