import pytest
from pyspark.sql.functions import lit

from lakewake.small_tables import create_local_df
from tests.llm.support import CLASHING_NAMES, DOCUMENT_SCHEMA, edge_case_documents


@pytest.fixture(scope="session")
def corpus(dataset_named):
    return dataset_named("sf0.01")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Return edge-case documents with extra columns that collide with operator column names."""
    docs = create_local_df(
        spark, [row.values() for row in edge_case_documents()], DOCUMENT_SCHEMA
    )
    return docs.withColumns(dict.fromkeys(CLASHING_NAMES, lit("extra"))).repartition(3)
