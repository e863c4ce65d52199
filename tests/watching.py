"""Test spies for inspecting how a job distributes rows across tasks."""

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from millwatch.algorithms.ordering import Ordering
from millwatch.schemas import READINGS
from millwatch.streaming.batches import MicroBatch
from tests.comparing import values


def count_rows_per_task(df: DataFrame) -> list[int]:
    return values(
        df.selectExpr("spark_partition_id() AS task").groupBy("task").count(), "count"
    )


def spy_on_batches(monkeypatch: pytest.MonkeyPatch) -> list[int]:
    """Return a list that records the number of readings per task for each micro-batch."""
    counts, original_run = [], MicroBatch.run

    def count_and_run(batch: MicroBatch, step) -> None:
        counts.extend(count_rows_per_task(batch.rows(READINGS)))
        original_run(batch, step)

    monkeypatch.setattr(MicroBatch, "run", count_and_run)
    return counts


def spy_on_caches(
    monkeypatch: pytest.MonkeyPatch, spark: SparkSession
) -> list[list[str]]:
    """Return a list that records the column names of each persisted DataFrame."""
    df_class = type(spark.range(0))
    cached_columns = []
    original_persist = df_class.persist
    monkeypatch.setattr(
        df_class,
        "persist",
        lambda df: cached_columns.append(df.columns) or original_persist(df),
    )
    return cached_columns


def spy_on_sorts(monkeypatch: pytest.MonkeyPatch, spark: SparkSession) -> list[int]:
    """Return a list that records per-task row counts for each sortWithinPartitions call."""
    df_class = type(spark.range(0))
    counts = []
    original_sort = df_class.sortWithinPartitions

    def count_and_sort(df: DataFrame, *sort_columns) -> DataFrame:
        counts.extend(count_rows_per_task(df))
        return original_sort(df, *sort_columns)

    monkeypatch.setattr(df_class, "sortWithinPartitions", count_and_sort)
    return counts


def spy_on_partitioned_writes(monkeypatch: pytest.MonkeyPatch) -> set[str]:
    """Return a set that records 'sorted' or 'direct' for each partitioned write.

    Spark sorts before writing unless concurrent output file writers are enabled.
    """
    strategies = set()
    original_partition_by = DataFrameWriter.partitionBy

    def record_and_partition(writer: DataFrameWriter, *columns: str) -> DataFrameWriter:
        strategies.add(
            "direct"
            if int(writer._spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
            else "sorted"
        )
        return original_partition_by(writer, *columns)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", record_and_partition)
    return strategies


def spy_on_partitioned_write_tasks(monkeypatch: pytest.MonkeyPatch) -> list[int]:
    """Return a list that records per-task row counts for each partitioned write."""
    counts = []
    original_partition_by = DataFrameWriter.partitionBy

    def count_and_partition(writer: DataFrameWriter, *columns: str) -> DataFrameWriter:
        counts.extend(count_rows_per_task(writer._df))
        return original_partition_by(writer, *columns)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", count_and_partition)
    return counts


def spy_on_ordered_scans(
    monkeypatch: pytest.MonkeyPatch, spark: SparkSession
) -> list[int]:
    """Return a list that records per-task row counts for sorts used by window functions or recurrences."""
    counts = spy_on_sorts(monkeypatch, spark)
    original_preceding = Ordering.preceding

    def run_and_count(*args, **kwargs) -> DataFrame:
        result = original_preceding(*args, **kwargs)
        counts.extend(count_rows_per_task(result.localCheckpoint()))
        return result

    monkeypatch.setattr(Ordering, "preceding", run_and_count)
    return counts
