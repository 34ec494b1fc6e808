"""Filtering URLs by explicit rules and by a learned tree of path templates for each host.

1. Numbers and long hexadecimal ids in a path become ``{n}`` and ``{id}``.
2. A segment that few pages of its host have at that depth is a variable, and becomes ``*``.
3. Sibling branches whose labels do not differ significantly from the others' merge into ``*``.
4. A template's purity is its share of good labels, smoothed towards that of its host, which in
   turn is smoothed towards a prior. Impure templates are blocked.

All of it is built-in expressions. Pages are counted per distinct path first, all depths of the
tree are handled at once, and every statistic is an aggregation, so no host meets in one task.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    concat,
    count_if,
    expr,
    length,
    lit,
    lower,
    named_struct,
    regexp_count,
    regexp_extract,
    regexp_replace,
    split,
    translate,
    when,
)

from lakewake import storage
from lakewake.operators.skew import salted_join

ALLOW, BLOCK = "allow", "block"

# Words that mark gambling, pill, adult and link-farm pages.
SPAM_WORDS = (
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
)

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_PATH_KEY = ["host", "shape"]


class Rule(NamedTuple):
    """A verdict for a host and its subdomains, on the paths that start with ``path``."""

    host: str
    path: str
    verdict: str


@dataclass(frozen=True)
class TreeSettings:
    # A segment that fewer pages have is a variable.
    min_support: int = 5
    # At this depth all the rest of a path is one segment, so a crawler trap costs linear work.
    max_depth: int = 32
    # A branch stays apart if its share of bad labels is this many standard errors from the rest's.
    max_z_score: float = 2.0
    # The purity expected of an unknown host, and how many labels that expectation counts for.
    prior_purity: float = 0.9
    prior_labels: float = 5.0
    min_purity: float = 0.5


def looks_like_spam(html: Column | str, words: Sequence[str] = SPAM_WORDS) -> Column:
    """A weak label: the visible text has one of ``words``, or is a tenth or more symbols.

    It is often wrong about one page; the tree acts only on many. Null gives null.
    """
    hidden = r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*>|&#?\w+;"
    visible = regexp_replace(html, hidden, " ")
    noisy = 10 * regexp_count(visible, lit(r"[#*$%&|!]")) > length(visible)
    return noisy | arrays_overlap(split(lower(visible), r"\P{L}+"), lit(list(words)))


def classify_urls(
    pages: DataFrame,
    bad: Column,
    rules: Sequence[Rule] = (),
    settings: TreeSettings | None = None,
    *,
    page_id: str = "page_id",
    url: str = "url",
) -> DataFrame:
    """Allow or block each page. ``bad`` is its label, and null for a page without one.

    A row has ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity``.
    The longest fitting rule decides, of equally long ones the first; without a rule the template's
    purity does, and one exactly at the limit is allowed.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z in lower case, and the
    path from there to ``?`` or ``#``, whatever its length. Both are empty if the URL is null or has
    no ``://``. Every row is returned and counts as evidence, even if its id is null or repeated.
    No rows give no rows. Other columns are read only by ``bad``.
    """
    settings = settings or TreeSettings()
    address = coalesce(col(url), lit(""))
    host, path = (
        regexp_extract(address, _HOST_AND_PATH_PATTERN, part) for part in (1, 2)
    )
    without_ids = regexp_replace(path, r"[0-9a-fA-F][0-9a-fA-F-]{15,}", "{id}")
    parsed = pages.select(
        col(page_id).alias("page_id"),
        translate(host, _UPPER_CASE, _UPPER_CASE.lower()).alias("host"),
        path.alias("path"),
        regexp_replace(without_ids, "[0-9]+", "{n}").alias("shape"),
        bad.cast("boolean").alias("bad"),
    )
    parsed = storage.save_table(parsed, "urls")
    paths = parsed.groupBy(*_PATH_KEY).agg(
        F.count("*").alias("pages"),
        F.count("bad").alias("labels"),
        count_if("bad").alias("bad"),
    )
    with storage.scratch_folder(pages.sparkSession, "url_tree") as scratch:
        for step in (_generalise_variables, _merge_similar_branches, _score_templates):
            paths = step(storage.save_table(paths, "paths", scratch), settings)
        rated = storage.save_table(paths, "url_templates")

    learned = when(col("purity") < settings.min_purity, BLOCK).otherwise(ALLOW)
    return (
        salted_join(parsed, rated, _PATH_KEY)
        .withColumn("rule", _match_longest_rule(rules))
        .withColumns(
            {"rule": col("rule.name"), "verdict": coalesce("rule.verdict", learned)}
        )
        .select("page_id", "host", "path", "rule", "verdict", "template", "purity")
    )


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    fitting = [
        when(
            concat(lit("."), "host").endswith(f".{rule.host}")
            & col("path").startswith(rule.path),
            named_struct(
                *map(lit, ["name", rule.host + rule.path, "verdict", rule.verdict])
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(*fitting, lit(None).cast("struct<name string, verdict string>"))


def _with_totals(
    rows: DataFrame, keys: Sequence[str], name: str, *counts: str
) -> DataFrame:
    """Add ``name_count`` for each of ``counts``: its sum over the rows with the same ``keys``."""
    totals = rows.groupBy(*keys).agg(
        *(F.sum(count).alias(f"{name}_{count}") for count in counts)
    )
    return salted_join(rows, totals, keys)


def _label_counts(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.sum("labels").alias("labels"), F.sum("bad").alias("bad")
    )


def _rebuild_paths(steps: DataFrame, stays: str) -> DataFrame:
    """Collect each path's steps again, with a wildcard for each segment unless it ``stays``."""
    step = f"struct(depth, if({stays}, segment, '*') AS segment)"
    segments = expr(f"sort_array(collect_list({step})).segment AS segments")
    return steps.groupBy(*_PATH_KEY, "labels", "bad").agg(segments)


def _generalise_variables(paths: DataFrame, settings: TreeSettings) -> DataFrame:
    segments = f"split(btrim(shape, '/'), '/', {settings.max_depth})"
    steps = paths.selectExpr("*", f"posexplode({segments}) AS (depth, segment)")
    steps = _with_totals(steps, ["host", "depth", "segment"], "segment", "pages")
    return _rebuild_paths(steps, f"segment_pages >= {settings.min_support}")


def _merge_similar_branches(paths: DataFrame, settings: TreeSettings) -> DataFrame:
    steps = (
        paths.selectExpr("*", "posexplode(segments) AS (depth, segment)")
        .withColumn("parent", expr("xxhash64(host, depth, slice(segments, 1, depth))"))
        .drop("segments")
    )
    branches = _label_counts(steps, ["parent", "segment"]).withColumn(
        "branches", lit(1)
    )
    # The two-proportion z-test of a branch against its siblings; null if it cannot tell.
    rate = "try_divide(parent_bad, parent_labels)"
    variance = f"{rate} * (1 - {rate}) * labels * try_divide(parent_labels - labels, parent_labels)"
    z_score = f"try_divide(abs(bad - labels * {rate}), sqrt({variance}))"
    tested = _with_totals(
        branches, ["parent"], "parent", "labels", "bad", "branches"
    ).selectExpr(
        "parent",
        "segment",
        f"parent_branches = 1 OR {z_score} > {settings.max_z_score} AS apart",
    )
    return _rebuild_paths(salted_join(steps, tested, ["parent", "segment"]), "apart")


def _score_templates(paths: DataFrame, settings: TreeSettings) -> DataFrame:
    def smoothed(prefix: str, towards: str | float) -> str:
        good = f"{prefix}labels - {prefix}bad"
        weight = f"double({settings.prior_labels})"
        return f"({good} + {weight} * {towards}) / ({prefix}labels + {weight})"

    named = paths.withColumn("template", expr("concat('/', array_join(segments, '/'))"))
    templates = _label_counts(named, ["host", "template"])
    purity = smoothed("", smoothed("host_", settings.prior_purity))
    rated = _with_totals(templates, ["host"], "host", "labels", "bad").selectExpr(
        "host", "template", f"{purity} AS purity"
    )
    return salted_join(
        named.select(*_PATH_KEY, "template"), rated, ["host", "template"]
    )
