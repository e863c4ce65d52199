"""Data lake jobs: archive loading, compaction and version expiry.

A raw lake holds unprocessed readings, partitioned by `ingest_date`. An enriched lake, written by the streaming jobs,
holds clamped and calibrated readings, partitioned by `event_date`.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, map_from_arrays

from millwatch.constants import MAX_FILE_BYTES
from millwatch.functions.times import utc_date
from millwatch.jobs.compaction import compact, get_partition_file_stats, segment_files
from millwatch.operators.enrichment import enrich, to_lake_rows
from millwatch.operators.readings import filter_usable
from millwatch.operators.registry import with_site
from millwatch.schemas import ASSETS, READINGS, SITES
from millwatch.sources.expiry import RetentionPolicy, expire_versions
from millwatch.sources.loads import get_load_name
from millwatch.sources.scratch import materialize
from millwatch.sources.tables import read_table, read_tables
from millwatch.sources.versioned import VersionedTable

_log = logging.getLogger(__name__)


def with_ingest_date(readings: DataFrame) -> DataFrame:
    return readings.withColumn("ingest_date", utc_date("ingest_ts"))


def load_raw(spark: SparkSession, data_dir: str, lake: str) -> None:
    """Idempotently append a data directory's archived readings to a raw lake."""
    readings = with_ingest_date(read_table(spark, data_dir, READINGS))
    table = VersionedTable(spark, lake, "ingest_date")
    table.append(
        readings.hint("rebalance", "ingest_date"),
        progress={get_load_name(data_dir, table): 0},
    )


def load_enriched(spark: SparkSession, data_dir: str, lake: str) -> None:
    """Calibrate a data directory's readings with its registry export and idempotently append to an enriched lake."""
    readings, assets, sites = read_tables(spark, data_dir, READINGS, ASSETS, SITES)
    enriched = to_lake_rows(with_site(enrich(filter_usable(readings), assets), sites))
    table = VersionedTable(spark, lake, "event_date")
    table.append(
        enriched.hint("rebalance", "event_date"),
        progress={get_load_name(data_dir, table): 0},
    )


def compact_lake(
    spark: SparkSession, lake: str, max_file_bytes: int = MAX_FILE_BYTES
) -> DataFrame:
    """Compact a lake and return row and file statistics per partition."""
    table = VersionedTable(spark, lake)
    stats_before = get_partition_file_stats(
        segment_files(table, table.latest().segments)
    )
    version = compact(table, max_file_bytes)
    stats_after = get_partition_file_stats(segment_files(table, version.segments))
    file_metrics = {
        "files_before": {
            partition: stats.count for partition, stats in stats_before.items()
        },
        "files_after": {
            partition: stats.count for partition, stats in stats_after.items()
        },
        "largest_file_bytes": {
            partition: stats.largest_bytes for partition, stats in stats_after.items()
        },
    }
    partition = col(version.partition_by).cast("string")
    report = (
        table.read(version)
        .groupBy(version.partition_by)
        .agg(
            expr("count(*) AS row_count"),
            expr("count(DISTINCT asset_id) AS asset_count"),
            expr("count_if(value IS NULL) AS null_value_count"),
            expr("min(record_id) AS min_record_id"),
            expr("max(record_id) AS max_record_id"),
        )
    )
    for name, by_partition in file_metrics.items():
        lookup = map_from_arrays(
            lit(list(by_partition)), lit(list(by_partition.values()))
        )
        report = report.withColumn(name, lookup.cast("map<string, bigint>")[partition])
    return report.withColumn(version.partition_by, partition)


def compact_table(
    spark: SparkSession, table: str, max_file_bytes: int = MAX_FILE_BYTES
) -> None:
    """Compact any versioned table that a stream appends to, such as the minute aggregates or the alert history."""
    compact(VersionedTable(spark, table), max_file_bytes)


def expire_lake(
    spark: SparkSession, lake: str, retention: RetentionPolicy = RetentionPolicy()
) -> DataFrame:
    """Expire the superseded versions of a lake or any other versioned table, and log the storage released.

    Each released path is recorded in the table's `cleanups` log with its file count and size. Returns each previously
    readable version with its row count and a `retained` flag. Fails if a retained version has lost rows.
    """
    table = VersionedTable(spark, lake)
    expired_through = table.expired_through()
    version_numbers = [
        number for number in table.version_numbers() if number > expired_through
    ]
    counts_before = materialize(_count_rows_by_version(table, version_numbers))
    cleanup = expire_versions(table, retention)
    _log.info(
        "%s: removed %d files of %d bytes",
        lake,
        cleanup.removed_files,
        cleanup.removed_bytes,
    )
    if cleanup.unused_paths:
        _log.warning(
            "%s: %d more paths of other programs are releasable",
            lake,
            len(cleanup.unused_paths),
        )

    is_retained = col("version_no") > table.expired_through()
    counts_after = _count_rows_by_version(
        table, sorted(set(version_numbers).difference(cleanup.expired_versions))
    )
    if not counts_before.filter(is_retained).subtract(counts_after).isEmpty():
        raise RuntimeError(f"a retained version of {lake} has lost rows")
    return counts_before.withColumn("retained", is_retained)


def _count_rows_by_version(
    table: VersionedTable, version_numbers: list[int]
) -> DataFrame:
    """Count the rows in each version, scanning shared segments only once."""
    history = table.history(version_numbers)
    counts = table.count_by_segment(
        [row.segment for row in history.select("segment").dropna().distinct().collect()]
    )
    by_version = history.join(counts, "segment", "left").groupBy(
        expr("number AS version_no"), "operation"
    )
    return by_version.agg(expr("nvl(sum(count), 0) AS row_count"))
