"""Check approximations against exact values, graphs against brute force, models on holdout data."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import islice, pairwise

import numpy as np
import pytest

from lakewake.plans import shop
from tests.support.expected import EPOCH, dated, group_rows, to_epoch_micros, position

CUTOFF = datetime(2024, 2, 28)


def drop_incomplete_rows(rows, *columns):
    return [
        row for row in rows if all(row[column] not in (None, "") for column in columns)
    ]


def get_journey_events(dataset, event_type):
    rows = drop_incomplete_rows(
        dataset.live_rows, "event_time", "product_id", "user_session"
    )
    return [row for row in rows if row["event_type"] == event_type]


def area_under_roc(rows):
    negatives = sorted(row["probability"] for row in rows if not row["bought"])
    positives = [row["probability"] for row in rows if row["bought"]]
    u_statistic = (
        sum(bisect_left(negatives, p) + bisect_right(negatives, p) for p in positives)
        / 2
    )
    return u_statistic / (len(positives) * len(negatives))


def group_products_by_user(dataset, earlier):
    products = defaultdict(set)
    for row in drop_incomplete_rows(
        dataset.live_rows, "user_id", "product_id", "event_time"
    ):
        if (row["event_time"] < CUTOFF) == earlier:
            products[row["user_id"]].add(row["product_id"])
    return products


@pytest.mark.parametrize("plan", [shop.approx_rolling_active_users])
def test_active_user_estimates_are_within_tolerance(dataset, result):
    rows = map(
        dated,
        drop_incomplete_rows(dataset.table("lake_events"), "user_id", "event_time"),
    )
    users = {
        day: set(group_rows(events, "user_id"))
        for day, events in group_rows(rows, "date").items()
    }
    assert sorted(row["date"] for row in result) == sorted(users)
    for row in result:
        weekly_users = set().union(
            *(users.get(row["date"] - timedelta(days), ()) for days in range(7))
        )
        assert row["daily_users"] == pytest.approx(
            len(users[row["date"]]), rel=0.05, abs=2
        )
        assert row["weekly_users"] == pytest.approx(len(weekly_users), rel=0.05, abs=2)


@pytest.mark.parametrize("plan", [shop.approx_capture_lag_quantiles])
def test_lag_quantiles_are_observed_values_within_rank_tolerance(dataset, result):
    lags = defaultdict(list)
    unique_inserts = {
        position(row): row for row in dataset.table("lake_events") if row["op"] == "c"
    }
    for row in drop_incomplete_rows(unique_inserts.values(), "event_time", "ts_ms"):
        day = (EPOCH + timedelta(milliseconds=row["ts_ms"])).date()
        lags[day].append(row["ts_ms"] - to_epoch_micros(row["event_time"]) // 1000)

    assert sorted(row["capture_date"] for row in result) == sorted(lags)
    for row in result:
        sorted_lags = sorted(lags[row["capture_date"]])
        assert row["inserts"] == len(sorted_lags)
        for percentile in (50, 95, 99):
            lag = row[f"p{percentile}_ms"]
            assert lag in sorted_lags
            assert (
                bisect_left(sorted_lags, lag)
                <= (percentile + 0.5) / 100 * len(sorted_lags) + 1
            )
            assert (
                bisect_right(sorted_lags, lag)
                >= (percentile - 0.5) / 100 * len(sorted_lags) - 1
            )


@pytest.mark.parametrize("plan", [shop.approx_hot_keys])
def test_hot_keys_include_all_frequent_values_and_no_rare_ones(dataset, result):
    rows = dataset.table("lake_events")
    counts = Counter(
        (name, row[name])
        for row in rows
        for name in shop.KEY_COLUMNS
        if row[name] is not None
    )
    estimates = {
        (row["key_column"], row["key_value"]): row["estimated_rows"] for row in result
    }
    assert {
        key for key, count in counts.items() if count >= 0.01 * len(rows)
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert counts[key] >= 0.005 * len(rows)
        assert abs(estimate - counts[key]) <= max(1, 0.0025 * len(rows))


@pytest.mark.parametrize("plan", [shop.linked_user_groups])
def test_user_groups_match_connected_components_of_shared_sessions(dataset, result):
    user_events = drop_incomplete_rows(dataset.live_rows, "user_id")
    groups = {row["user_id"]: {row["user_id"]} for row in user_events}
    for rows in group_rows(
        drop_incomplete_rows(user_events, "user_session"), "user_session"
    ).values():
        if len(users := group_rows(rows, "user_id")) > 1:
            merged = set().union(*(groups[user] for user in users))
            groups.update(dict.fromkeys(merged, merged))

    actual = sorted(
        (row["user_id"], row["group_id"], row["group_size"]) for row in result
    )
    assert actual == sorted(
        (user, min(group), len(group)) for user, group in groups.items()
    )


@pytest.mark.parametrize("plan", [shop.product_navigation_rank])
def test_navigation_rank_matches_twenty_pagerank_iterations(dataset, result):
    views = sorted(
        get_journey_events(dataset, "view"),
        key=lambda row: (row["event_time"], row["id"]),
    )
    weights = {row["product_id"]: Counter() for row in views}
    for session in group_rows(views, "user_session").values():
        for src, dst in pairwise(row["product_id"] for row in session):
            if src != dst:
                weights[src][dst] += 1

    scores = {product: 1 / len(weights) for product in weights}
    for _ in range(20):
        dangling_mass = sum(
            score for product, score in scores.items() if not weights[product]
        )
        contribs = {product: dangling_mass / len(weights) for product in weights}
        for product, targets in weights.items():
            for target, weight in targets.items():
                contribs[target] += scores[product] * weight / targets.total()
        scores = {
            product: 0.15 / len(weights) + 0.85 * mass
            for product, mass in contribs.items()
        }

    assert len(result) == len(scores)
    assert {row["product_id"]: row["score"] for row in result} == pytest.approx(
        scores, rel=1e-9
    )


@pytest.mark.parametrize("plan", [shop.cart_conversion_model])
def test_every_holdout_cart_has_label_and_probability(dataset, result):
    purchases = group_rows(
        get_journey_events(dataset, "purchase"), "user_session", "product_id"
    )

    def is_converted(cart):
        matching_purchases = purchases.get(
            (cart["user_session"], cart["product_id"]), []
        )
        return any(
            purchase["event_time"] >= cart["event_time"]
            for purchase in matching_purchases
        )

    carts = [
        cart
        for cart in get_journey_events(dataset, "cart")
        if cart["event_time"] >= CUTOFF
    ]
    labels = sorted((row["id"], row["bought"]) for row in result)
    assert labels == sorted((cart["id"], is_converted(cart)) for cart in carts)
    assert all(0 <= row["probability"] <= 1 for row in result)


@pytest.mark.parametrize(("plan", "tables"), [(shop.cart_conversion_model, "sf0.1")])
def test_cart_model_meets_holdout_auc_and_calibration_thresholds(result):
    assert area_under_roc(result) >= 0.65
    assert abs(np.mean([row["probability"] - row["bought"] for row in result])) <= 0.04


@pytest.mark.parametrize("plan", [shop.product_recommendations])
def test_recommends_up_to_ten_unseen_products_per_user(dataset, result):
    seen = group_products_by_user(dataset, earlier=True)
    catalogue = set().union(*seen.values())
    recommendations = group_rows(result, "user_id")
    assert recommendations.keys() <= seen.keys()
    for user, products in seen.items():
        unseen = catalogue - products
        ranks = sorted(row["place"] for row in recommendations[user])
        assert ranks == list(range(1, min(10, len(unseen)) + 1))
        assert len(
            unseen.intersection(group_rows(recommendations[user], "product_id"))
        ) == len(ranks)


@pytest.mark.parametrize(("plan", "tables"), [(shop.product_recommendations, "sf0.1")])
def test_recommendation_hit_rate_exceeds_twice_the_popularity_baseline(dataset, result):
    seen = group_products_by_user(dataset, earlier=True)
    holdout = group_products_by_user(dataset, earlier=False)
    user_counts = Counter(product for products in seen.values() for product in products)
    popular = sorted(user_counts, key=lambda product: (-user_counts[product], product))

    def recommend_popular(user):
        return islice((product for product in popular if product not in seen[user]), 10)

    hits = {
        row["user_id"] for row in result if row["product_id"] in holdout[row["user_id"]]
    }
    assert len(hits) > 2 * sum(
        not holdout[user].isdisjoint(recommend_popular(user)) for user in seen
    )


@pytest.mark.parametrize("plan", [shop.user_segments])
def test_segments_have_low_variance_and_assign_most_users_to_nearest_centroid(
    dataset, result
):
    by_user = group_rows(drop_incomplete_rows(dataset.live_rows, "user_id"), "user_id")
    event_counts = {
        user: Counter(row["event_type"] for row in rows)
        for user, rows in by_user.items()
    }
    activity = [
        (row["user_id"], row["views"], row["carts"], row["purchases"]) for row in result
    ]
    assert sorted(activity) == sorted(
        (user, count["view"], count["cart"], count["purchase"])
        for user, count in event_counts.items()
    )
    assert {row["segment"] for row in result} <= set(range(5))
    if result:
        points = np.log1p(np.array(activity)[:, 1:])
        _, labels = np.unique([row["segment"] for row in result], return_inverse=True)
        centroids = np.array(
            [points[labels == segment].mean(axis=0) for segment in np.unique(labels)]
        )
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assert (distances.argmin(axis=1) == labels).mean() >= 0.9
        assert ((points - centroids[labels]) ** 2).sum() <= 0.3 * (
            (points - points.mean(0)) ** 2
        ).sum()
