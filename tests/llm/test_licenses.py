import random
import re

import pytest

from lakewake.llm.license_templates import TEMPLATES, LicenseTemplate
from lakewake.llm.licenses import scan_licenses
from lakewake.llm.queries import document_licenses
from tests.llm.support import apply_random_edits, random_text, texts_table
from tests.support.rows import collect_dicts, plan_text, values


def word_bigrams(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:], strict=False))


def brute_force_template_matches(text, min_dice):
    references = [
        (template.license, word_bigrams(template.text)) for template in TEMPLATES
    ]
    separators = (r"\n[^\w\n]*\n", r"\n", r"[.!?]\s")
    matches = set()
    for passage in {
        text,
        *(part for sep in separators for part in re.split(sep, text)),
    }:
        bigrams = word_bigrams(passage)
        neg_dice, name = min(
            (-2 * len(bigrams & ref) / (len(bigrams) + len(ref)), name)
            for name, ref in references
        )
        if -neg_dice >= min_dice:
            matches.add((name, -neg_dice))
    return matches


@pytest.mark.parametrize("min_dice", [0.5, 0.85])
def test_pruning_preserves_all_matches(spark, min_dice):
    rng, texts = random.Random(0), []
    for seed, template in enumerate(TEMPLATES * 2):
        notice = apply_random_edits(template.text, seed, rng.randrange(3)).split()[
            rng.randrange(3) :
        ]
        separator = rng.choice(["\n", ". ", "\n\n", " "])
        prefix = random_text(seed, rng.randrange(4))
        texts.append(separator.join([prefix, " ".join(notice), random_text(seed, 2)]))
    result = collect_dicts(
        scan_licenses(texts_table(spark, texts), min_dice=min_dice).orderBy("doc_id")
    )
    actual = [
        {(match["license"], match["dice"]) for match in row["matches"]}
        for row in result
    ]
    assert actual == [brute_force_template_matches(text, min_dice) for text in texts]
    assert 20 < sum(map(bool, actual)) < len(texts)


def test_query_detects_notices_without_python_udf_or_shuffle(spark, corpus):
    license_by_phrase = {
        "MIT License": "MIT",
        "Apache License": "Apache-2.0",
        "General Public License": "GPL-3.0",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
    }
    expected = [
        (
            doc["doc_id"],
            min(
                (
                    license_by_phrase[phrase]
                    for phrase in license_by_phrase
                    if phrase in doc["text"]
                ),
                default=None,
            ),
        )
        for doc in corpus.table("documents")
    ]
    result = document_licenses(spark, corpus.folder)
    assert not re.search("Python|Arrow|Pandas|Exchange", plan_text(result))
    assert values(result, "doc_id", "license") == expected


def test_detects_wrapped_header_and_second_notice_at_end_of_long_text(spark):
    header = "# This Source Code Form is subject to the\n# terms of the MOZILLA PUBLIC LICENCE, v. 2.0."
    text = f"{random_text(1, 100_000)}. All rights reserved.\n#\n{header}\n#\n# {random_text(2, 20)}"
    (row,) = collect_dicts(scan_licenses(texts_table(spark, [text])))
    matches = [(match["license"], match["dice"]) for match in row["matches"]]
    assert matches[:2] == [("LicenseRef-All-Rights-Reserved", 1), ("MPL-2.0", 1)]


def test_breaks_ties_by_license_name(spark):
    templates = [
        LicenseTemplate("b", "free for all"),
        LicenseTemplate("a", "Free for all!"),
        LicenseTemplate("c", ""),
    ]
    result = scan_licenses(texts_table(spark, ["free, for all"]), templates)
    assert values(result, "license", "dice") == [("a", 1)]


def test_handles_edge_cases_and_empty_input(odd_docs):
    actual = values(scan_licenses(odd_docs), "doc_id", "license", "dice", "matches")
    assert actual == [(doc_id, None, None, []) for doc_id in values(odd_docs, "doc_id")]
    assert scan_licenses(odd_docs.limit(0)).isEmpty()
