"""Cart-to-purchase conversion prediction."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit, pmod, when

from lakewake import storage
from lakewake.analytics.journeys import JOURNEY_FILTER, JOURNEY_KEY
from lakewake.operators.ordered import OrderedGroups, running_count, group_aggregate
from lakewake.operators.state import live_rows

_FEATURE_EXPRESSIONS = {
    "log_price": "if(price BETWEEN 0 AND 1e8, log1p(price), 0)",
    "price_unknown": "if(price BETWEEN 0 AND 1e8, 0, 1)",
    "viewed_first": "if(journey_views > 0, 1, 0)",
    "user_carts": "nvl2(user_id, ln(user_carts), 0)",
    "user_conversion": "nvl2(user_id, ln((user_purchases + 1) / (user_carts + 1)), ln(0.5))",
}
CATEGORY_BUCKETS = 4096
# The L2 penalty does not scale with the training set size, so it mainly shrinks rare categories.
_PRIOR_STRENGTH = 10.0


def score_carts(
    changes: DataFrame, cutoff_date: date, category_buckets: int = CATEGORY_BUCKETS
) -> DataFrame:
    """Return the outcome and purchase probability of each cart event from ``cutoff_date`` onward.

    A logistic regression is trained on earlier cart events, using only data from before the cutoff
    to avoid leakage. Categories are hashed into ``category_buckets`` buckets to bound the model
    size. Colliding categories share a coefficient, so use far more buckets than there are
    high-traffic categories.
    """
    cutoff_expr = f"TIMESTAMP_NTZ '{cutoff_date}'"
    carts = storage.save_table(
        _build_cart_features(changes, cutoff_expr), "cart_features"
    )
    carts = carts.withColumn(
        "category_bucket", pmod(F.hash("category_id"), category_buckets)
    )
    training_set = carts.filter("is_earlier").withColumn(
        "label", F.expr("double(bought_earlier)")
    )
    scoring_set = carts.filter("NOT is_earlier")

    num_examples, num_positives = training_set.selectExpr(
        "count(*)", "count_if(bought_earlier)"
    ).first()
    if num_positives in (0, num_examples):
        return scoring_set.select(
            "id",
            "bought",
            lit((num_positives + 1) / (num_examples + 2)).alias("probability"),
        )

    stages = [
        OneHotEncoder(inputCol="category_bucket", outputCol="category", dropLast=False),
        VectorAssembler(
            inputCols=[*_FEATURE_EXPRESSIONS, "category"], outputCol="features"
        ),
        LogisticRegression(
            regParam=_PRIOR_STRENGTH / num_examples, standardization=False, tol=1e-4
        ),
    ]
    model = Pipeline(stages=stages).fit(training_set).stages[-1]
    return scoring_set.select(
        "id", "bought", _probability_expr(model).alias("probability")
    )


def _probability_expr(model: LogisticRegressionModel) -> Column:
    """Convert the model to a column expression, so scoring uses codegen and serializes no model."""
    weights = [f"{weight!r}D" for weight in model.coefficients.toArray().tolist()]
    terms = [
        f"{name} * {weight}"
        for name, weight in zip(_FEATURE_EXPRESSIONS, weights, strict=False)
    ]
    terms.append(
        f"nvl(get(array({', '.join(weights[len(_FEATURE_EXPRESSIONS) :])}), category_bucket), 0)"
    )
    return 1 / (1 + exp(-model.intercept - F.expr(" + ".join(terms))))


def _build_cart_features(changes: DataFrame, cutoff_expr: str) -> DataFrame:
    """Build labels and point-in-time features for each cart event."""

    def is_event_type(event_type: str) -> Column:
        return col("event_type") == event_type

    # Break timestamp ties in funnel order: view, cart, purchase.
    with_stage = changes.withColumn(
        "stage", F.expr("array_position(array('view', 'cart', 'purchase'), event_type)")
    )
    funnel_filter = f"{JOURNEY_FILTER} AND stage > 0"
    sort_keys = ("event_time", "stage", "id")
    columns = (
        *JOURNEY_KEY,
        "event_time",
        "stage",
        "event_type",
        "user_id",
        "category_id",
        "price",
    )
    funnel_changes = with_stage.filter(funnel_filter)

    purchase_time = when(is_event_type("purchase"), col("event_time"))
    is_before_cutoff = F.expr(f"event_time < {cutoff_expr}")
    by_journey = OrderedGroups.of(
        live_rows(with_stage, *columns, where=funnel_filter),
        JOURNEY_KEY,
        sort_keys,
        funnel_changes,
    )
    carts_and_purchases = by_journey.scan(
        journey_views=running_count(is_event_type("view")),
        last_purchase=group_aggregate(F.max, purchase_time),
        last_earlier_purchase=group_aggregate(
            F.max, when(is_before_cutoff, purchase_time)
        ),
    ).rows.filter(~is_event_type("view"))

    by_user = OrderedGroups.of(
        carts_and_purchases,
        ["user_id"],
        sort_keys,
        funnel_changes.filter(~is_event_type("view")),
    )
    carts = by_user.scan(
        user_carts=running_count(is_event_type("cart")),
        user_purchases=running_count(is_event_type("purchase")),
    ).rows.filter(is_event_type("cart"))
    return carts.selectExpr(
        "id",
        f"event_time < {cutoff_expr} AS is_earlier",
        "(last_purchase >= event_time) IS TRUE AS bought",
        "(last_earlier_purchase >= event_time) IS TRUE AS bought_earlier",
        "category_id",
        *(f"double({expr}) AS {name}" for name, expr in _FEATURE_EXPRESSIONS.items()),
    )
