"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's output. Results are
materialized as Parquet in shared storage, so losing an executor does not recompute earlier stages.
Every stage except the last preserves its input columns, regardless of their names, and every stage
returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from lakewake import storage
from lakewake.llm.curriculum import schedule_documents, training_order
from lakewake.llm.jaccard import drop_near_duplicates
from lakewake.llm.language import identify_language, train_prototypes
from lakewake.llm.packing import pack_documents
from lakewake.llm.queries import (
    END_OF_DOCUMENT,
    MIX_BUDGET,
    MIX_MAX_EPOCHS,
    assign_schedules_round_robin,
)
from lakewake.llm.repetition import measure_repetition
from lakewake.llm.shingles import SimilarityConfig
from lakewake.llm.text import word_count
from lakewake.llm.tokenizing import load_word_vocabulary
from lakewake.session import build_session
from lakewake.sources.tables import table_path

# Cosine similarity is near 0 for unrelated profiles, and 0.3 or more for a few sentences in a
# known language.
MIN_LANGUAGE_SCORE = 0.2


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the language profiles trained on the ``lang`` column.

    Null texts and texts without letters are dropped. Unlabeled documents can pass, but if ``lang``
    is missing everywhere, no profiles are trained and all rows are dropped. Duplicate rows are
    kept or dropped together.
    """
    prediction = identify_language("text", train_prototypes(docs))
    return docs.filter(prediction["score"] >= MIN_LANGUAGE_SCORE)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short (including null or empty text) or too repetitive."""
    return docs.filter(measure_repetition("text")["kept"])


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the row with the lowest id (nulls last) in each cluster."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def mix_in_training_order(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample documents according to the source mix, at most twice each, in curriculum order.

    A null source is treated as a separate source. Texts without words are excluded.
    """
    schedules = assign_schedules_round_robin(docs)
    num_words = word_count("text")
    scheduled = schedule_documents(
        docs,
        num_words,
        schedules,
        MIX_BUDGET,
        MIX_MAX_EPOCHS,
        identity=("doc_id", "text"),
    )
    return training_order(scheduled).select("document.*")


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents, in file order, into chunks packed into sequences of 4,096 token ids.

    Duplicate rows are packed once per occurrence, and null text is treated as empty.
    """
    return pack_documents(
        docs, load_word_vocabulary(), END_OF_DOCUMENT, file_order=True
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("near_duplicates", keep_one_per_group),
    ("source_mixing", mix_in_training_order),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = storage.save_table(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument(
        "output", help="new folder in which to save the pieces as Parquet"
    )
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
