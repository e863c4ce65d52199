"""Read registry tables directly from a relational database using a `jdbc:` URL.

Requires the database's JDBC driver on the classpath.
"""

from pyspark.sql import DataFrame, SparkSession

from millwatch.schemas import Table

# Target IDs per partition and maximum connections for parallel reads of tables with numeric IDs.
IDS_PER_RANGE = 1_000_000
MAX_CONNECTIONS = 32

_PROPERTIES = {"preferTimestampNTZ": "true", "fetchsize": "10000"}


def is_jdbc_url(location: str) -> bool:
    return location.startswith("jdbc:")


def read_jdbc_table(spark: SparkSession, url: str, table: Table) -> DataFrame:
    """Read a table over JDBC, keeping the source database's schema."""
    partition_options = {}
    if table.columns.get("id") == "bigint":
        bounds_query = (
            f"(SELECT min(id) AS first_id, max(id) AS last_id FROM {table.name}) bounds"
        )
        partition_options = get_partition_options(
            *spark.read.jdbc(url, bounds_query).first()
        )
    return spark.read.jdbc(url, table.name, properties=_PROPERTIES, **partition_options)


def get_partition_options(min_id: int | None, max_id: int | None) -> dict:
    """Return the `spark.read.jdbc` arguments that partition an ID range across connections."""
    if min_id is None:
        return {}
    num_partitions = min((max_id - min_id) // IDS_PER_RANGE + 1, MAX_CONNECTIONS)
    return {
        "column": "id",
        "lowerBound": min_id,
        "upperBound": max_id,
        "numPartitions": num_partitions,
    }


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Cast database rows to the declared schema. Timestamps without a time zone are interpreted as UTC."""
    ntz_columns = {name for name, dtype in df.dtypes if dtype == "timestamp_ntz"}
    to_utc_template = "timestamp_micros(timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', {}))"
    return df.selectExpr(
        *[
            f"cast({to_utc_template.format(name) if name in ntz_columns else name} AS {dtype}) AS {name}"
            for name, dtype in table.columns.items()
        ]
    )
