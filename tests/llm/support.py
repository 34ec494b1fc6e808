"""Synthetic test documents and helpers for computing expected results."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from lakewake.small_tables import create_local_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
CLASHING_NAMES = (
    "id node digest key size document language part ids matches host path position epoch target "
    "score kept vector toxic terms offset component_id a.b"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed: int, n_words: int, alphabet: str = "aeinorst") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 7))) for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def texts_table(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_local_df(spark, enumerate(texts), "doc_id bigint, text string")


def edge_case_documents() -> list[dict]:
    """Return documents covering nulls in each column, blank or long texts, and duplicate rows/IDs."""
    long_text = random_text(1, 120_000)
    rows = [
        (0, None, "en", "a"),
        (1, "", "en", "a"),
        (2, " \t\r\n\x0b\x0c", None, None),
        (3, "12 + 34 = 46", "en", "b"),
        (
            4,
            "İstanbul ΟΔΟΣ 漢字 😀 e\u0301.\u00a0it's\u2003x\x00y <|endoftext|> #1!",
            "xx",
            "é",
        ),
        (5, long_text, "en", "a"),
        (6, apply_random_edits(long_text, 1, 40), "en", None),
        (7, "ab" * 5_000, "en", "b"),
        *[(8, random_text(2, 80), "en", "b")] * 2,
        (8, random_text(3, 80), None, "b"),
        (None, random_text(2, 80).upper(), "en", None),
        *[(None, random_text(4, 80), "en", "a")] * 2,
        (9, "x", "en", "a"),
    ]
    return [
        dict(zip(("doc_id", "text", "lang", "source"), row, strict=True))
        for row in rows
    ]


def min_component_ids(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list:
    """Return the minimum ID in each row's connected component. ``edges`` are row index pairs."""
    components = [{row} for row in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for row in merged:
                components[row] = merged
    return [
        min({ids[row] for row in component} - {None}, default=None)
        for component in components
    ]
