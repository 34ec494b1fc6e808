"""Queries that run the operators with production settings on the tables in a data directory.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html).
"""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, get

from lakewake import storage
from lakewake.llm.curriculum import MAX_SOURCES, Schedule, schedule_documents
from lakewake.llm.embedding_dedup import find_near_duplicate_vectors
from lakewake.llm.jaccard import cluster_near_duplicates
from lakewake.llm.language import identify_language, train_prototypes
from lakewake.llm.licenses import scan_licenses
from lakewake.llm.packing import pack_documents
from lakewake.llm.repetition import measure_repetition
from lakewake.llm.shingles import SimilarityConfig
from lakewake.llm.text import word_count
from lakewake.llm.tokenizing import load_word_vocabulary
from lakewake.llm.toxicity import train_toxicity_model, toxicity_score
from lakewake.llm.url_templates import (
    ALLOW,
    BLOCK,
    Rule,
    classify_urls,
    looks_like_spam,
)
from lakewake.small_tables import collect_bounded
from lakewake.sources.tables import table_path

END_OF_DOCUMENT = 2

MIX_BUDGET = 1.5
MIX_MAX_EPOCHS = 2
# Weights average 5, 2 and 1 over the run. High-weight sources dominate early, and low-weight
# sources ramp up towards the end.
MIX_SCHEDULES = ([(0, 6), (1, 4)], [(0, 2), (1, 2)], [(0, 0.5), (0.5, 0.5), (1, 2.5)])

URL_RULES = (
    Rule("org", "/", ALLOW),
    Rule("example.org", "/es/", BLOCK),
    Rule("example.org", "/en/1", BLOCK),
    Rule("com", "/fr/", ALLOW),
    Rule("com", "/de/", BLOCK),
)


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's repetition metrics and flag whether it passes the quality filter."""
    docs_df = _table(spark, data_dir, "documents")
    return docs_df.select("doc_id", measure_repetition("text").alias("found")).select(
        "doc_id", "found.*"
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings connected by cosine similarity >= 0.95, keeping the first per cluster."""
    return find_near_duplicate_vectors(
        _table(spark, data_dir, "embeddings"), threshold=0.95
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training."""
    docs_df = _table(spark, data_dir, "documents")
    prediction = identify_language(
        "text", train_prototypes(docs_df.filter(~_is_held_out()))
    )
    predictions_df = docs_df.select(
        "doc_id", _is_held_out().alias("held_out"), prediction.alias("found")
    )
    return predictions_df.select("doc_id", "held_out", "found.*")


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources to a budget of 1.5 times the corpus word count, using each document at most twice.

    Each row has the number of words ``taken`` from a document and its training ``positions``. Rows
    are ordered by first position.
    """
    docs_df = _table(spark, data_dir, "documents")
    sizes_df = docs_df.select("doc_id", "source", word_count("text").alias("size"))
    sizes_df = storage.save_table(sizes_df, "document_sizes")
    schedules = assign_schedules_round_robin(sizes_df)
    mix_df = schedule_documents(
        sizes_df, col("size"), schedules, MIX_BUDGET, MIX_MAX_EPOCHS
    )
    words_taken_sql = "size * size(positions) AS taken"
    return mix_df.selectExpr(
        "document.doc_id", "size", "source_size", "target", words_taken_sql, "positions"
    ).orderBy(get("positions", 0).asc_nulls_last(), "doc_id")


def shingle_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by Jaccard similarity >= 85% on four-word shingles."""
    docs_df = _table(spark, data_dir, "documents")
    return cluster_near_duplicates(
        docs_df, SimilarityConfig(shingle_words=4, percent=85)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by rule, falling back to the spam rate of its URL template."""
    return classify_urls(
        _table(spark, data_dir, "pages"), looks_like_spam("html"), URL_RULES
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return each piece with its checksum."""
    docs_df = _table(spark, data_dir, "documents")
    pieces_df = pack_documents(
        docs_df, load_word_vocabulary(), END_OF_DOCUMENT, file_order=True
    )
    return pieces_df.withColumn("ids", crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document so that unusable text can be filtered out."""
    return scan_licenses(_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out 20% of the labels from training."""
    docs_df = _table(spark, data_dir, "documents")
    model = train_toxicity_model(
        docs_df, _table(spark, data_dir, "labels").filter(~_is_held_out())
    )
    score = toxicity_score("text", model)
    scored_df = docs_df.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", expr("int(score >= 0.5)"))


def assign_schedules_round_robin(docs_df: DataFrame) -> dict[str | None, Schedule]:
    """Assign ``MIX_SCHEDULES`` round-robin to the sources, sorted by code point with null last."""
    source_rows = collect_bounded(
        docs_df.select("source").distinct(), "sources", MAX_SOURCES
    )
    names = sorted(
        (name for (name,) in source_rows), key=lambda name: (name is None, name)
    )
    return dict(zip(names, cycle(MIX_SCHEDULES)))


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _is_held_out() -> Column:
    """Return whether a row is in the evaluation split. Rows with a null id are in neither split."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
