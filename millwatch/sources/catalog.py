"""Read and write catalog tables by name, in any format the catalog supports."""

from pyspark.sql import DataFrame, SparkSession

# Streamed tables are partitioned by the batch that wrote each row, which also corresponds to an arrival time range.
BATCH_COLUMN = "ingest_batch"


def append_batch(
    df: DataFrame, table_name: str, batch_name: str, table_format: str
) -> None:
    """Append a named batch, creating the table if needed. Rerunning a batch overwrites its partition."""
    spark = df.sparkSession
    columns_ddl = ", ".join(
        f"{name} {dtype}" for name, dtype in [*df.dtypes, (BATCH_COLUMN, "string")]
    )
    table_ddl = f"({columns_ddl}) USING {table_format} PARTITIONED BY ({BATCH_COLUMN})"
    spark.sql(f"CREATE TABLE IF NOT EXISTS IDENTIFIER(?) {table_ddl}", [table_name])
    target = f"IDENTIFIER(?) PARTITION ({BATCH_COLUMN} = '{batch_name}')"
    spark.sql(
        f"INSERT OVERWRITE {target} SELECT * FROM {{rows}}", [table_name], rows=df
    )


def refresh_and_read(spark: SparkSession, table_name: str) -> DataFrame:
    """Refresh and read a table so that writes from other sessions are visible."""
    spark.catalog.refreshTable(table_name)
    return spark.read.table(table_name)
