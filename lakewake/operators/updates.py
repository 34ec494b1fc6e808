"""Sample random source rows and update their price and event type."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, lit, xxhash64

from lakewake.operators.skew import SLICE, slice_hot_groups
from lakewake.schemas import EVENT_TYPES
from lakewake.storage import checkpoint, save_table

# Random price factors range from 0.85 to 1.15, with four decimal places.
_MIN_PRICE_FACTOR = "0.8500"
_MAX_PRICE_FACTOR = "1.1500"
_PRICE_FACTOR_STEP = "0.0001"


def sample_rows(df: DataFrame, size: int, seed: int) -> DataFrame:
    """Return a uniform sample of exactly ``size`` rows, or all rows if there are fewer.

    The sample depends only on the seed and the unique ``id``, not on row order or partitioning.
    """
    return df.orderBy(xxhash64(lit(seed), "id"), "id").limit(size)


def generate_update_requests(source: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample ``size`` rows and generate a request for each, with a random factor and event type."""
    num_factors = (
        f"int(({_MAX_PRICE_FACTOR} - {_MIN_PRICE_FACTOR}) / {_PRICE_FACTOR_STEP}) + 1"
    )
    factor = f"{_MIN_PRICE_FACTOR} + {_PRICE_FACTOR_STEP} * pmod(xxhash64('factor', {seed}, id), {num_factors})"
    type_index = expr(f"int(pmod(xxhash64('type', {seed}, id), {len(EVENT_TYPES)}))")
    return sample_rows(source.select("id"), size, seed).select(
        expr("id AS request_id"),
        "id",
        expr(f"CAST({factor} AS decimal(5,4)) AS price_factor"),
        get(lit(list(EVENT_TYPES)), type_index).alias("event_type"),
    )


def apply_requests(df: DataFrame, requests: DataFrame) -> DataFrame:
    """Apply update requests in ``request_id`` order, counting them in ``updates_applied``.

    A request multiplies the price, rounds it to cents and sets the event type; it is skipped if
    the price would overflow. Because of the rounding, a row's requests must be applied
    sequentially. They are batched into runs of bounded length, and a row with several runs
    needs one pass per run.
    """
    df = df.withColumn("updates_applied", expr("0L"))
    sliced = slice_hot_groups(requests, ["id"], ["request_id"])
    if sliced is None:
        return _apply_run(df, _pack_runs(requests, "id"))

    runs = save_table(_pack_runs(sliced, "id", SLICE), "update_runs")
    hot_runs = runs.filter(f"{SLICE} > 0")
    hot_ids = hot_runs.select("id").distinct()
    non_hot_df = _apply_run(
        df.join(hot_ids, "id", "left_anti"), runs.filter(f"{SLICE} = 0")
    )
    return non_hot_df.unionByName(
        _apply_in_passes(df.join(hot_ids, "id", "left_semi"), hot_runs)
    )


def _scaled_price_sql(price: str, factor: str) -> str:
    return f"try_cast(round({price} * {factor}, 2) AS decimal(10,2))"


def _pack_runs(requests: DataFrame, *keys: str) -> DataFrame:
    return requests.groupBy(*keys).agg(
        expr(
            "sort_array(collect_list(struct(request_id, price_factor, event_type))) AS steps"
        ),
        expr("count(*) AS step_count"),
        expr("min(price_factor) AS least_factor"),
        expr("max(price_factor) AS greatest_factor"),
        expr("max_by(event_type, request_id) AS last_type"),
    )


def _apply_run(df: DataFrame, runs: DataFrame) -> DataFrame:
    """Apply each row's run of requests, if any. ``runs`` must have at most one run per id."""
    new_price = _scaled_price_sql("row.price", "step.price_factor")
    initial = "struct(price, event_type, updates_applied)"
    updated = f"struct({new_price}, step.event_type, row.updates_applied + 1)"
    schema = "struct<price: decimal(10,2), event_type: string, updates_applied: bigint>"
    merge = f"if(row.price IS NULL OR {new_price} IS NOT NULL, CAST({updated} AS {schema}), row)"
    result = f"coalesce(aggregate(steps, CAST({initial} AS {schema}), (row, step) -> {merge}), {initial})"
    updated_columns = {
        name: col(f"result.{name}")
        for name in ("price", "event_type", "updates_applied")
    }
    return (
        df.join(runs.select("id", "steps"), "id", "left")
        .withColumn("result", expr(result))
        .withColumns(updated_columns)
        .select(*df.columns)
    )


def _apply_in_passes(df: DataFrame, runs: DataFrame) -> DataFrame:
    """Apply one run per pass to the hot ids, stopping once no remaining request can change a price.

    Long sequences converge early: repeated rounding reduces a price to a few cents, where no
    factor changes it, or the price grows until every further request overflows and is skipped.
    """
    min_price, max_price = (
        _scaled_price_sql("price", factor)
        for factor in ("least_factor", "greatest_factor")
    )
    price_unchanged = f"{min_price} <=> price AND {max_price} <=> price"
    all_skipped = f"step_count IS NULL OR (least_factor > 0 AND {min_price} IS NULL)"
    run_no_col = expr(f"row_number() OVER (PARTITION BY id ORDER BY {SLICE}) AS run_no")
    run_numbers = checkpoint(runs.select("id", SLICE, run_no_col))
    runs = runs.join(run_numbers, ["id", SLICE])
    max_run_no = run_numbers.agg(F.max("run_no")).first()[0] or 0
    for run_no in range(1, max_run_no + 1):
        df = checkpoint(_apply_run(df, runs.filter(f"run_no = {run_no}")))
        remaining_runs = runs.filter(f"run_no > {run_no}").groupBy("id")
        remaining_stats = remaining_runs.agg(
            expr("sum(step_count) AS step_count"),
            expr("min(least_factor) AS least_factor"),
            expr("max(greatest_factor) AS greatest_factor"),
            expr("max_by(last_type, run_no) AS last_type"),
        )
        pending = df.join(remaining_stats, "id", "left")
        if pending.filter(f"NOT ({price_unchanged} OR {all_skipped})").isEmpty():
            applies_remaining = f"step_count > 0 AND {price_unchanged}"
            final_columns = {
                "event_type": expr(f"if({applies_remaining}, last_type, event_type)"),
                "updates_applied": expr(
                    f"updates_applied + if({applies_remaining}, step_count, 0)"
                ),
            }
            return pending.withColumns(final_columns).select(*df.columns)
    return df
