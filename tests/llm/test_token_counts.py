import random

import numpy as np
import pytest

from lakewake.llm.token_counts import count_tokens, list_token_files
from lakewake.small_tables import create_local_df
from tests.support.rows import values

END = 257
COLUMNS = ("ordinal", "start", "n_tokens", "terminated")


def expected_document_spans(ids):
    spans, start = [], 0
    for position, token in enumerate(ids):
        if token == END:
            spans.append((len(spans), start, position - start, True))
            start = position + 1
    return spans + [(len(spans), start, len(ids) - start, False)] * (start < len(ids))


@pytest.mark.parametrize(
    ("layout", "block_tokens"), [("<u2", 1), ("<u2", 7), (">u4", 4096)]
)
def test_counts_match_sequential_scan(spark, tmp_path, layout, block_tokens):
    # Adjacent token IDs 256 and 1 contain the byte pattern of END at an unaligned offset.
    rng = random.Random(1)
    files = {
        "mixed 100%": rng.choices([256, 1, 9, END], k=500) + [END],
        "long": [5] * 300 + [END, END] + [6] * 40,
        "no_end": [7] * 14,
        "only_ends": [END] * 14,
        "empty": [],
    }
    for name, ids in files.items():
        np.array(ids, layout).tofile(tmp_path / name)
    counts = count_tokens(
        list_token_files(spark, str(tmp_path)), END, layout, block_tokens
    )
    expected = [
        (f"file:{tmp_path}/{name}", *row)
        for name, ids in files.items()
        for row in expected_document_spans(ids)
    ]
    assert values(counts, "path", *COLUMNS) == sorted(expected)


def test_handles_many_documents_per_block(spark, tmp_path):
    np.tile(np.array([3, END], "<u2"), 150_000).tofile(tmp_path / "ids")
    counts = count_tokens(list_token_files(spark, str(tmp_path)), END)
    assert (
        counts.filter("n_tokens = 1 AND start = 2 * ordinal").distinct().count()
        == 150_000
    )


def test_handles_edge_case_listings_and_empty_input(spark, tmp_path):
    path = tmp_path / "cut"
    # Deliberately truncate the file in the middle of a token ID.
    path.write_bytes(np.array([4, END, 5], "<u2").tobytes()[:-1])
    listing = [
        (str(path), 5, "x"),
        (str(path), 5, "y"),
        (None, 5, "x"),
        ("absent", None, "x"),
    ]
    files = create_local_df(spark, listing, "path string, length bigint, block string")
    assert values(count_tokens(files, END), *COLUMNS) == [(0, 0, 1, True)]
    assert count_tokens(files.limit(0), END).isEmpty()
    with pytest.raises(ValueError, match="fit the layout"):
        count_tokens(files, 2**16)
