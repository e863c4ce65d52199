"""Batch and streaming readers for the input tables."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from millwatch.schemas import Table
from millwatch.session import TASK_INPUT_BYTES, clone_session
from millwatch.sources import jdbc, kafka


def table_path(data_dir: str, table: Table) -> str:
    """Return a table's path under `data_dir`. It may be a single Parquet file or a directory of them."""
    return f"{data_dir}/{table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table from a data directory or a `jdbc:` database using its declared schema.

    Timestamps without a time zone are interpreted as UTC, regardless of the session time zone.
    """
    if jdbc.is_jdbc_url(data_dir):
        return jdbc.conform_to_schema(
            jdbc.read_jdbc_table(spark, data_dir, table), table
        )
    return spark.read.schema(table.ddl).parquet(table_path(data_dir, table))


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    return [read_table(spark, data_dir, table) for table in tables]


def read_complete_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Like `read_table`, but raise if a declared column is missing from the files instead of filling it with nulls."""
    if not jdbc.is_jdbc_url(data_dir):
        actual_columns = spark.read.parquet(table_path(data_dir, table)).columns
        if missing := [name for name in table.columns if name not in actual_columns]:
            raise ValueError(f"{table.name} lacks the columns {', '.join(missing)}")
    return read_table(spark, data_dir, table)


def read_stream(
    spark: SparkSession, location: str, table: Table, max_files: int | None = None
) -> DataFrame:
    """Stream a table from a directory of Parquet files or from a `kafka://` topic.

    Files are read in small splits because jobs cache their micro-batches, and cached rows take ten times the space.
    Spark reads the split size from the source's session on every batch, so the source uses a dedicated session.
    """
    if kafka.is_kafka_url(location):
        return kafka.as_table(kafka.read_topic(spark, location), table)
    source_session = clone_session(
        spark, {"spark.sql.files.maxPartitionBytes": str(TASK_INPUT_BYTES.of(spark))}
    )
    reader = source_session.readStream.schema(table.ddl).option(
        "recursiveFileLookup", "true"
    )
    stream_df = (
        reader.option("maxFilesPerTrigger", max_files) if max_files else reader
    ).parquet(location)
    return _bind_stream_to_session(spark, stream_df)


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer prunes from any plan that uses it."""
    return (
        spark.range(0)
        .select([lit(None).cast(field.dataType).alias(field.name) for field in schema])
        .limit(0)
    )


def _bind_stream_to_session(spark: SparkSession, stream_df: DataFrame) -> DataFrame:
    """Rebind another session's stream to `spark`, so the query is visible to `spark.streams` and its listeners."""
    view_name = f"millwatch_{uuid.uuid4().hex}"
    stream_df.createGlobalTempView(view_name)
    try:
        return spark.readStream.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
