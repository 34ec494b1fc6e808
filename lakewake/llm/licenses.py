"""Licence notice detection using the Dice coefficient of word bigrams.

A notice is usually a small part of a document, so templates are compared with *passages*: the whole
text and each of its paragraphs, lines and sentences. Two lossless prefilters run first:

- keyword filter: a text or passage must contain at least one prefilter word, or it cannot share
  enough bigrams with any template;
- length filter: sets of sizes a and b cannot score above ``2 min(a, b) / (a + b)``, so only
  templates close to the passage's size are scored.

The scan is a single expression of built-in functions and requires no shuffle.
"""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    array_remove,
    arrays_overlap,
    col,
    concat,
    from_json,
    get,
    least,
    lit,
    lower,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from lakewake.llm.license_templates import TEMPLATES, LicenseTemplate

# Spelling variants mapped to their canonical form.
_SPELLING_REPLACEMENTS = {
    "licenc": "licens",
    "non-commercial": "noncommercial",
    "&": " and ",
}
# Delimiter patterns for paragraphs, lines and sentences.
_PASSAGE_BREAKS = (r"\n[^\p{L}\p{N}\n]*\n", r"\n", r"[.!?]\s")


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_dice: float = 0.85,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, best ``license`` and ``dice`` score, and all ``matches``.

    A passage matches only its best template, and only with a score of at least ``min_dice``.
    ``matches`` holds the ``license``, ``dice`` and normalised ``passage`` of each match, in
    descending order of score. Ties go to the licence that sorts first. Scoring ignores case,
    punctuation and whitespace.

    Texts are never truncated. If nothing matches, as with null or empty text, ``license`` and
    ``dice`` are null and ``matches`` is empty. Every row is returned, even with a null or duplicate
    id. Empty input gives empty output. Other columns are ignored.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    prepared_templates = _prepare_templates(docs.sparkSession, templates)
    prefilter_words = _typed_literal(
        _select_prefilter_words(
            [entry["bigrams"] for entry in prepared_templates], min_dice
        ),
        "array<string>",
    )
    template_array = _typed_literal(
        prepared_templates, "array<struct<license string, bigrams array<string>>>"
    )

    def find_best_match(words: Column) -> Column:
        def match_templates(bigrams: Column) -> Column:
            def compute_dice(overlap: Column, template: Column) -> Column:
                return 2 * overlap / (size(bigrams) + size(template["bigrams"]))

            def passes_length_filter(template: Column) -> Column:
                max_overlap = least(size(bigrams), size(template["bigrams"]))
                return compute_dice(max_overlap, template) >= min_dice

            def score_template(template: Column) -> Column:
                overlap = size(array_intersect(bigrams, template["bigrams"]))
                sort_key = -compute_dice(overlap, template)
                return struct(
                    sort_key.alias("rank"), template["license"].alias("license")
                )

            return array_min(
                transform(
                    F.filter(template_array, passes_length_filter), score_template
                )
            )

        best_match = _bind_once(_bigrams(words), match_templates)
        return struct(best_match.alias("best"), words.alias("words"))

    def format_match(match: Column) -> Column:
        return struct(
            match["best"]["license"].alias("license"),
            (-match["best"]["rank"]).alias("dice"),
            array_join(match["words"], " ").alias("passage"),
        )

    full_text = col("text")
    passages = concat(
        array(full_text), *(split(full_text, pattern) for pattern in _PASSAGE_BREAKS)
    )
    candidates = F.filter(
        transform(array_distinct(passages), _words),
        lambda words: arrays_overlap(words, prefilter_words),
    )
    raw_matches = F.filter(
        transform(candidates, find_best_match),
        lambda match: -match["best"]["rank"] >= min_dice,
    )
    matches = array_distinct(transform(sort_array(raw_matches), format_match))
    matches = when(
        arrays_overlap(_words(full_text), prefilter_words), matches
    ).otherwise(array())
    return (
        docs.select(col(doc_id).alias("doc_id"), col(text).alias("text"))
        .select("doc_id", matches.alias("matches"))
        .withColumn("best", get("matches", 0))
        .select("doc_id", "best.license", "best.dice", "matches")
    )


def _words(text: Column) -> Column:
    text = lower(text)
    for variant, canonical in _SPELLING_REPLACEMENTS.items():
        text = replace(text, lit(variant), lit(canonical))
    return array_remove(split(text, r"[^\p{L}\p{N}]+"), "")


def _bigrams(words: Column) -> Column:
    """Return the distinct pairs of adjacent words."""
    next_words = F.slice(words, 2, size(words))
    pairs = zip_with(
        words, next_words, lambda word, next_word: concat(word, lit(" "), next_word)
    )
    return array_distinct(array_compact(pairs))


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), func)[0]


def _typed_literal(value: list, schema: str) -> Column:
    return from_json(lit(json.dumps(value)), schema)


def _prepare_templates(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> list[dict]:
    """Extract bigrams from templates of two or more words, normalised the same way as documents."""
    texts = _typed_literal([template.text for template in templates], "array<string>")
    [template_bigrams] = (
        spark.range(1).select(transform(transform(texts, _words), _bigrams)).first()
    )
    pairs = zip(templates, template_bigrams, strict=True)
    return [
        {"license": template.license, "bigrams": bigrams}
        for template, bigrams in pairs
        if bigrams
    ]


def _select_prefilter_words(
    template_bigrams: Sequence[Sequence[str]], min_dice: float
) -> list[str]:
    """Select words such that every match contains at least one.

    Long words are preferred because they tend to be rare.
    """
    prefilter_words: set[str] = set()
    for bigrams in sorted(template_bigrams, key=len):
        uncovered = [bigram.split() for bigram in bigrams]
        while True:
            uncovered = [
                words for words in uncovered if prefilter_words.isdisjoint(words)
            ]
            if 2 * len(uncovered) / (len(uncovered) + len(bigrams)) < min_dice:
                break
            prefilter_words.add(
                max((word for words in uncovered for word in words), key=len)
            )
    return sorted(prefilter_words)
