"""Frequent itemset mining over products purchased in the same session."""

from fractions import Fraction
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    desc,
    expr,
    lit,
    row_number,
    struct,
    xxhash64,
)

from lakewake import storage
from lakewake.operators.skew import salted_join
from lakewake.operators.state import live_rows

# An itemset is keyed by its highest product id (last) and a prefix listing the other ids.
_ITEMSET_KEY = ["prefix", "last"]
# Baskets with more products than this have so many subsets that we avoid enumerating them.
_LARGE_BASKET_THRESHOLD = 16
# Approximate number of itemsets per block in the candidate generation self-join.
_ITEMSETS_PER_BLOCK = 256


def purchase_baskets(changes: DataFrame) -> DataFrame:
    """Return the distinct products purchased in each session."""
    purchase_filter = (
        "event_type = 'purchase' AND user_session <> '' AND product_id IS NOT NULL"
    )
    purchases = live_rows(
        changes, "user_session AS basket", "product_id", where=purchase_filter
    )
    return purchases.drop("id").distinct()


def frequent_sets(
    baskets: DataFrame,
    max_size: int = 4,
    min_baskets: int = 2,
    min_share: Fraction = Fraction(1, 10_000),
) -> DataFrame:
    """Find all frequent itemsets of two to ``max_size`` products, with exact support counts.

    Itemsets grow one product at a time by joining two frequent itemsets from the same basket that
    differ only in their last product. Candidates are counted as they are generated, and only
    frequent ones are materialized. The largest baskets are excluded from candidate generation.
    This is safe because their number is below the minimum support, so every frequent itemset also
    occurs in another basket. Their contribution to a candidate's support is computed from bitmaps.
    """
    with storage.scratch_folder(baskets.sparkSession, "frequent_sets") as scratch_dir:
        items = storage.save_table(baskets, "items", scratch_dir)
        min_support = max(
            min_baskets, ceil(items.select("basket").distinct().count() * min_share)
        )
        frequent_items = (
            items.groupBy("product_id").count().filter(f"count >= {min_support}")
        )
        items = salted_join(items, frequent_items, ["product_id"], "left_semi")
        items = storage.save_table(items, "popular_items", scratch_dir)
        classified_baskets, metrics = storage.save_table_with_metrics(
            _classify_baskets(items, min_support),
            "roles",
            scratch_dir,
            set_aside="count(place)",
        )
        basket_items = salted_join(items, classified_baskets, ["basket"]).selectExpr(
            "*", "'' prefix", "product_id last"
        )
        occurrences = basket_items.filter("place IS NULL").select(
            "basket", *_ITEMSET_KEY, "copies"
        )
        itemset_bitmaps = product_bitmaps = None
        if metrics["set_aside"]:
            itemset_bitmaps = product_bitmaps = storage.save_table(
                _build_basket_bitmaps(basket_items), "masks", scratch_dir
            )

        frequent_by_size = []
        for _ in range(2, max_size + 1):
            candidates = _extend_itemsets(
                storage.save_table(occurrences, "parents", scratch_dir)
            )
            counts = _count(candidates, itemset_bitmaps, product_bitmaps).filter(
                f"baskets >= {min_support}"
            )
            frequent, metrics = storage.save_table_with_metrics(counts, "product_sets")
            frequent_by_size.append(frequent)
            if not metrics["rows"]:
                break
            occurrences = salted_join(
                _append_added_item(candidates), frequent, _ITEMSET_KEY, "left_semi"
            )
            itemset_bitmaps = itemset_bitmaps and frequent.selectExpr(
                *_ITEMSET_KEY, "inline(masks)"
            )

    return reduce(DataFrame.union, frequent_by_size).selectExpr(
        "concat(prefix, last) AS products",
        "regexp_count(prefix, ',') + 1 AS set_size",
        "baskets",
    )


def _classify_baskets(items: DataFrame, min_support: int) -> DataFrame:
    """Rank the oversized baskets by size in ``place`` and deduplicate the remaining baskets.

    Duplicates are identified by a 128-bit hash of their contents and counted in ``copies``.
    """
    content_hashes = (bit_xor(xxhash64(lit(seed), "product_id")) for seed in (1, 2))
    baskets = (
        items.groupBy("basket")
        .agg(count("*").alias("size"), struct(*content_hashes).alias("contents"))
        .filter("size > 1")
    )
    size_order = [desc("size"), "basket"]
    largest = (
        baskets.filter(f"size > {_LARGE_BASKET_THRESHOLD}")
        .orderBy(*size_order)
        .limit(min_support - 1)
    )
    size_rank = row_number().over(Window.orderBy(*size_order))
    oversized = largest.select("basket", size_rank.alias("place"))
    deduplicated = (
        baskets.join(oversized, "basket", "left_anti")
        .groupBy("size", "contents")
        .agg(expr("min(basket) AS basket"), expr("count(*) AS copies"))
    )
    return deduplicated.select("basket", "copies").unionByName(
        oversized, allowMissingColumns=True
    )


def _build_basket_bitmaps(basket_items: DataFrame) -> DataFrame:
    """Build a membership bitmap (``mask``) per product and ``word`` of 64 oversized baskets."""
    by_word = basket_items.filter("place IS NOT NULL").groupBy(
        *_ITEMSET_KEY, expr("place DIV 64 AS word")
    )
    return by_word.agg(expr("bit_or(1L << place % 64) AS mask"))


def _count(
    candidates: DataFrame,
    itemset_bitmaps: DataFrame | None,
    product_bitmaps: DataFrame | None,
) -> DataFrame:
    """Compute each candidate's support (``baskets``), plus ``masks`` if oversized baskets exist."""
    counts = candidates.groupBy(*_ITEMSET_KEY, "added").agg(
        expr("sum(copies) AS baskets")
    )
    if itemset_bitmaps is None:
        return _append_added_item(counts)
    added_bitmaps = product_bitmaps.selectExpr(
        "last AS added", "word", "mask AS added_mask"
    )
    intersection = "mask & added_mask"
    return _append_added_item(
        counts.join(itemset_bitmaps, _ITEMSET_KEY, "left")
        .join(added_bitmaps, ["added", "word"], "left")
        .groupBy(*_ITEMSET_KEY, "added")
        .agg(
            expr(f"max(baskets) + nvl(sum(bit_count({intersection})), 0) AS baskets"),
            expr(
                f"collect_list(struct(word, {intersection} AS mask)) FILTER (WHERE {intersection} <> 0) masks"
            ),
        )
    )


def _append_added_item(candidates: DataFrame) -> DataFrame:
    """Append the ``added`` product to the itemset key."""
    key_columns = {"prefix": expr("concat(prefix, last, ',')"), "last": col("added")}
    return candidates.withColumns(key_columns).drop("added")


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Pair each itemset with every higher product id (``added``) sharing its basket and prefix.

    Large groups are split into blocks to spread the self-join across tasks.
    """
    group_keys = ["basket", "prefix"]
    block_counts = (
        itemsets.groupBy(*group_keys)
        .count()
        .filter("count > 1")
        .selectExpr(*group_keys, f"int(ceil(count / {_ITEMSETS_PER_BLOCK})) AS blocks")
    )
    joinable = salted_join(itemsets, block_counts, group_keys)
    left = joinable.selectExpr(*itemsets.columns, "pmod(hash(last), blocks) AS block")
    right = joinable.selectExpr(
        *group_keys, "explode(sequence(0, blocks - 1)) block", "last AS added"
    )
    pairs = left.repartition(*group_keys, "block").join(right, [*group_keys, "block"])
    return pairs.filter("last < added").drop("block")
