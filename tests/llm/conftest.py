import pytest
from pyspark.sql import DataFrame, SparkSession

from millwatch.sources.scratch import materialize
from tests.llm.corpus import documents, make_edge_case_rows, add_clashing_columns


@pytest.fixture(scope="session")
def odd_docs(spark: SparkSession) -> DataFrame:
    """Edge-case documents with extra columns that clash with internal names, in a session with small Arrow batches."""
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    return materialize(add_clashing_columns(documents(session, make_edge_case_rows())))


@pytest.fixture(scope="session")
def no_docs(spark: SparkSession) -> DataFrame:
    return materialize(documents(spark, []))
