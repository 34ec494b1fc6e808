"""Pack documents into training sequences by concatenating them and splitting at a fixed length.

Only the last sequence needs padding. The first pass stores each document's token ids with its
offset within its partition. A prefix sum over the partition totals then gives each document its
global offset, and the second pass splits it without shuffling any tokens. A shuffle is needed only
when there are too many partitions (several hundred thousand) to broadcast their offsets.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    input_file_block_start,
    input_file_name,
    lit,
    regexp_replace,
    transform,
)

from lakewake import storage
from lakewake.llm.arrays import to_binary
from lakewake.llm.text import sanitize_text
from lakewake.llm.tokenizing import Encoder, Vocabulary

SEQUENCE_LENGTH = 4096
ID_LAYOUT = np.dtype("<u4")

_MAX_BROADCAST_BYTES = 2**26
_PART = ["file", "byte", "partition"]


def pack_documents(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    length: int = SEQUENCE_LENGTH,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    file_order: bool = False,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and pack into sequences of ``length`` tokens.

    Returns one row per piece, the part of a document that falls in one sequence. Its columns are
    ``doc_id``, ``start`` (token offset in the document), ``length``, ``ids`` (little-endian
    uint32), ``doc_tokens``, ``sequence_id`` and ``offset`` (token offset in the sequence).

    Documents are packed in DataFrame order. Spark assigns files to partitions by size, so set
    ``file_order`` to preserve file name order when ``docs_df`` is read directly from files.

    A null or empty text yields only ``end_id``, and a long text spans as many sequences as needed.
    Every row is packed, even if its id is null or duplicated. Empty input produces no pieces. Other
    columns are ignored.
    """
    if length < 1:
        raise ValueError("length must be positive")
    encoded_df = _encode(docs_df, vocabulary, end_id, doc_id, text, file_order)
    tokens_df = storage.save_table(encoded_df, "token_ids")

    # One row per partition, or per file split within a partition. Spark has already planned a task
    # for each of them, so the row count is bounded by what it already holds in memory.
    totals_df = tokens_df.groupBy(*_PART).agg(
        F.sum("doc_tokens").alias("tokens"), F.min("local_offset").alias("first")
    )
    running_window = Window.orderBy(_natural_sort_key("file"), *_PART).rowsBetween(
        Window.unboundedPreceding, 0
    )
    shift = F.sum("tokens").over(running_window) - col("tokens") - col("first")
    shifts_df, metrics = storage.save_table_with_metrics(
        totals_df.select(*_PART, shift.alias("shift")),
        "shifts",
        size="sum(octet_length(file) + 48)",
    )
    can_broadcast = (metrics["size"] or 0) <= _MAX_BROADCAST_BYTES

    id_bytes = ID_LAYOUT.itemsize
    sequence_ids_sql = (
        f"sequence(begins DIV {length}, (begins + doc_tokens - 1) DIV {length})"
    )
    return (
        tokens_df.join(
            shifts_df.hint("broadcast" if can_broadcast else "shuffle_hash"), _PART
        )
        .withColumn("begins", expr("local_offset + shift"))
        .withColumn("sequence_id", expr(f"explode({sequence_ids_sql})"))
        .withColumn("start", expr(f"greatest(sequence_id * {length} - begins, 0)"))
        .withColumn("offset", expr(f"begins + start - sequence_id * {length}"))
        .withColumn("length", expr(f"least(doc_tokens - start, {length} - offset)"))
        .withColumn(
            "ids", expr(f"substring(ids, {id_bytes} * start + 1, {id_bytes} * length)")
        )
        .select(
            "doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"
        )
    )


def assemble_sequences(
    pieces_df: DataFrame, pad_id: int, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Concatenate pieces into one row per sequence, with ``ids``, ``n_tokens`` and ``boundaries``.

    ``boundaries`` records the position of each document piece, for attention masking. A short
    sequence is padded to ``length`` with ``pad_id``, unless its length is a power of two.
    """
    pad_hex = np.array(pad_id, ID_LAYOUT).tobytes().hex()
    pad_count_sql = f"if(bit_count(n_tokens) = 1, 0, int({length} - n_tokens))"
    ids_sql = "aggregate(pieces.ids, X'', (before, ids) -> concat(before, ids))"
    return (
        pieces_df.groupBy("sequence_id")
        .agg(
            expr(
                "sort_array(collect_list(struct(offset, length, doc_id, start, ids))) pieces"
            ),
            F.sum("length").alias("n_tokens"),
        )
        .select(
            "sequence_id",
            expr(
                f"concat({ids_sql}, unhex(repeat('{pad_hex}', {pad_count_sql}))) AS ids"
            ),
            "n_tokens",
            transform("pieces", lambda piece: piece.dropFields("ids")).alias(
                "boundaries"
            ),
        )
    )


def _natural_sort_key(name: str) -> Column:
    """Zero-pad the numbers in column ``name`` so that part-100000 sorts after part-99999."""
    padded = regexp_replace(name, "[0-9]+", "000000000$0")
    return regexp_replace(padded, "0*([0-9]{10,})", "$1")


def _encode(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    doc_id: str,
    text: str,
    file_order: bool,
) -> DataFrame:
    """Return each document's token ids, input split and token offset within its partition."""

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, token_offset = Encoder(vocabulary), 0
        for batch in batches:
            for rows, ids, offsets in encoder.documents(batch["text"], end_id):
                yield pa.record_batch(
                    {
                        **{
                            name: batch[name][rows]
                            for name in ("file", "byte", "doc_id")
                        },
                        "partition": pa.repeat(
                            TaskContext.get().partitionId(), len(offsets) - 1
                        ),
                        "local_offset": token_offset + offsets[:-1],
                        "doc_tokens": np.diff(offsets),
                        "ids": to_binary(ids.astype(ID_LAYOUT, copy=False), offsets),
                    }
                )
                token_offset += len(ids)

    input_df = docs_df.select(
        (input_file_name() if file_order else lit("")).alias("file"),
        (input_file_block_start() if file_order else lit(0)).alias("byte"),
        col(doc_id).alias("doc_id"),
        sanitize_text(text).alias("text"),
    )
    base_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in input_df.drop("text").dtypes
    )
    schema = f"{base_schema}, partition bigint, local_offset bigint, doc_tokens bigint, ids binary"
    return input_df.mapInArrow(encode_partition, schema)
