import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lakewake.llm import packing
from lakewake.llm.packing import assemble_sequences, pack_documents
from lakewake.llm.queries import packed_pieces
from lakewake.llm.tokenizing import Encoder, Vocabulary, load_word_vocabulary
from tests.llm.expected import unpack_sequences
from tests.llm.support import edge_case_documents, random_text, texts_table
from tests.support.rows import (
    assert_same_rows,
    collect_dicts,
    local,
    fail_first_task_attempt,
    values,
)


def encode_texts(vocabulary, texts):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 2] for encoding in encodings]


@pytest.mark.parametrize("specials_as_text", [False, True])
def test_per_word_encoding_matches_full_text_encoding(specials_as_text):
    vocabulary = load_word_vocabulary(specials_as_text=specials_as_text)
    encoder = Encoder(vocabulary)
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    tokenizer.encode_special_tokens = specials_as_text
    edge_cases = st.sampled_from(
        [*"aZΣİ.,!'s1 \n\t\u00a0\u0301\x1c", "<|endoftext|>", "'ll"]
    )
    texts = st.lists(edge_cases | st.text(max_size=2), max_size=30).map("".join)

    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    @given(st.lists(texts, min_size=1, max_size=4))
    def assert_encodings_match(batch):
        [(_, ids, offsets)] = encoder.documents(pa.array(batch), 2)
        actual = [part.tolist() for part in np.split(ids, offsets[1:-1])]
        assert actual == [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in batch
        ]

    assert_encodings_match()


def test_query_assigns_each_token_to_exactly_one_piece(spark, corpus):
    docs = corpus.table("documents")
    expected, global_offset = [], 0
    for doc, ids in zip(
        docs,
        encode_texts(load_word_vocabulary(), (d["text"] for d in docs)),
        strict=True,
    ):
        split_points = sorted(
            {0, len(ids), *range(-global_offset % 4096, len(ids), 4096)}
        )
        for start, end in zip(split_points, split_points[1:], strict=False):
            checksum = zlib.crc32(np.array(ids[start:end], "<u4").tobytes())
            position = divmod(global_offset + start, 4096)
            expected.append(
                (doc["doc_id"], start, end - start, checksum, len(ids), *position)
            )
        global_offset += len(ids)
    result = packed_pieces(spark, corpus.folder)
    assert values(result, *result.columns) == sorted(expected)


def test_pieces_are_unchanged_when_offsets_exceed_broadcast_limit(
    spark, monkeypatch, capsys
):
    docs = texts_table(spark, (random_text(seed, 30) for seed in range(40)))
    expected = collect_dicts(pack_documents(docs, load_word_vocabulary(), 2, 64))
    monkeypatch.setattr(packing, "_MAX_BROADCAST_BYTES", 0)
    pieces = pack_documents(docs, load_word_vocabulary(), 2, 64)
    pieces.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert_same_rows(collect_dicts(pieces), expected)


def test_edge_cases_round_trip_and_empty_input_yields_no_pieces(odd_docs):
    vocabulary = load_word_vocabulary()
    docs = edge_case_documents()
    encoded = encode_texts(vocabulary, (doc["text"] for doc in docs))
    expected = [
        {"doc_id": d["doc_id"], "ids": tuple(ids)}
        for d, ids in zip(docs, encoded, strict=True)
    ]
    assert_same_rows(
        unpack_sequences(pack_documents(odd_docs, vocabulary, 2), 4096), expected
    )
    assert pack_documents(odd_docs.limit(0), vocabulary, 2).isEmpty()


def test_preserves_sort_order_with_whitespace_preserving_tokenizer(spark):
    definition = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(
        "utf-8"
    )
    vocabulary = Vocabulary(definition)
    texts = [random_text(seed, seed) + "\n" for seed in range(30)]
    docs = texts_table(spark, texts).orderBy("doc_id", ascending=False)
    unpacked = unpack_sequences(pack_documents(docs, vocabulary, 2, length=16), 16)
    assert [list(doc["ids"]) for doc in unpacked] == encode_texts(
        vocabulary, reversed(texts)
    )


def test_task_retries_cause_no_gaps_or_duplicates(spark):
    docs = fail_first_task_attempt(
        texts_table(spark, (random_text(seed, 9) for seed in range(20)))
    )
    unpacked = unpack_sequences(
        pack_documents(docs, load_word_vocabulary(), 2, length=64), 64
    )
    assert [doc["doc_id"] for doc in unpacked] == list(range(20))


def test_packs_files_in_name_order_regardless_of_size(spark, folder):
    for doc_id in range(24):
        table = pa.table(
            {"doc_id": [doc_id], "text": [random_text(doc_id, 20 * doc_id)]}
        )
        pq.write_table(table, local(folder) / f"part-{99_990 + doc_id}.parquet")
    docs = spark.read.parquet(folder)
    pieces = pack_documents(docs, load_word_vocabulary(), 2, file_order=True)
    assert [doc["doc_id"] for doc in unpack_sequences(pieces, 4096)] == list(range(24))


@pytest.mark.parametrize(("last_words", "tail"), [(4, "aa|00000"), (5, "aaa|")])
def test_pads_last_sequence_unless_length_is_power_of_two(spark, last_words, tail):
    vocabulary = load_word_vocabulary()
    pieces = pack_documents(
        texts_table(spark, ["a " * 5, "a " * last_words]), vocabulary, 2, 8
    )
    first, last = collect_dicts(
        assemble_sequences(pieces, pad_id=0, length=8).orderBy("sequence_id")
    )
    char_by_token_id = {encode_texts(vocabulary, "a")[0][0]: "a", 2: "|", 0: "0"}
    decoded = [
        "".join(map(char_by_token_id.get, np.frombuffer(row["ids"], "<u4")))
        for row in (first, last)
    ]
    assert decoded == ["aaaaa|aa", tail]
    assert first["boundaries"] == [
        {"offset": 0, "length": 6, "doc_id": 0, "start": 0},
        {"offset": 6, "length": 2, "doc_id": 1, "start": 0},
    ]
