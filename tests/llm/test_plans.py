"""Query plan tests for the corpus operators: shuffle counts and JVM-only execution."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from millwatch.llm import line_quality, mixing
from millwatch.llm.documents import row_key, join_source_rows
from millwatch.sources.scratch import materialize
from tests.comparing import get_query_plan
from tests.llm.corpus import documents, make_prose

ROWS = [(doc_id, make_prose(doc_id), f"source{doc_id % 2}") for doc_id in range(6)]


def test_join_source_rows_shuffles_each_side_once(beyond_broadcast):
    docs = materialize(documents(beyond_broadcast, ROWS))
    plan = get_query_plan(join_source_rows(materialize(docs.select(row_key())), docs))
    assert len(re.findall(r"\) Exchange\n", plan)) == 2


@pytest.mark.parametrize(
    "operator",
    [
        line_quality.clean,
        lambda docs: mixing.plan_mix(
            docs, mixing.round_robin_weights([2, 1])
        ).documents(),
    ],
    ids=["quality rules", "mixing"],
)
def test_plans_have_no_python_execution_or_cross_joins(spark, monkeypatch, operator):
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(get_query_plan(writer._df))
        original_write(writer, path)

    docs = materialize(documents(spark, ROWS))
    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    materialize(operator(docs))
    assert len(plans) > 2 and not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", "".join(plans)
    )
