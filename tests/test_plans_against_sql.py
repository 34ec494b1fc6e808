"""Test that each plan with a DuckDB reference query matches its columns, types and rows."""

import importlib
import importlib.util

import duckdb
import pytest

from lakewake import storage
from lakewake.plans import streams_sql
from lakewake.plans.catalog import PLANS
from lakewake.sources.tables import TABLE_SCHEMAS, read_table
from lakewake.streaming.monitors import LagEpisodes, RouteRates
from lakewake.streaming.replay import replay
from lakewake.streaming.shop import CartPurchases, SlidingRevenue, UserVisits
from tests.support.rows import assert_same_rows


def get_plan_sql(plan) -> str | None:
    module_name = f"{plan.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), plan.__name__.upper(), None)


def make_plan_with_restarts(job_class, table_name):
    """Build a plan that replays a table in batches, restarting the streaming job for each."""

    def plan(spark, data_dir):
        job = job_class(spark, storage.create_unique_folder(spark, "test"))
        return replay(read_table(spark, data_dir, table_name), job)

    plan.__name__ = f"{job_class.__name__}_with_restarts"
    return plan


SQL_BY_PLAN = {
    plan: get_plan_sql(plan) for plan in PLANS.values() if get_plan_sql(plan)
} | {
    make_plan_with_restarts(
        RouteRates, "topic_messages"
    ): streams_sql.STREAM_ROUTE_RATES,
    make_plan_with_restarts(
        LagEpisodes, "slot_samples"
    ): streams_sql.STREAM_LAG_EPISODES,
    make_plan_with_restarts(
        SlidingRevenue, "lake_events"
    ): streams_sql.STREAM_SLIDING_REVENUE,
    make_plan_with_restarts(
        UserVisits, "lake_events"
    ): streams_sql.STREAM_USER_SESSIONS,
    make_plan_with_restarts(
        CartPurchases, "lake_events"
    ): streams_sql.STREAM_CART_PURCHASE_JOIN,
}


@pytest.mark.parametrize("plan", SQL_BY_PLAN)
def test_plan_matches_sql(plan, dataset, result_table):
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{dataset.folder}/{name}.parquet").create_view(
                name
            )
        expected = connection.sql(SQL_BY_PLAN[plan]).to_arrow_table()

    assert result_table.column_names == expected.column_names
    assert result_table.schema.types == expected.schema.types
    assert_same_rows(result_table.to_pylist(), expected.to_pylist())
