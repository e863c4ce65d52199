"""Compaction of the small files that frequent commits leave in a versioned table."""

import functools
import itertools
import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, xxhash64

from millwatch.algorithms.skew import repartition_by_group
from millwatch.concurrency import SideBySide
from millwatch.constants import MAX_FILE_BYTES
from millwatch.session import TASK_INPUT_BYTES
from millwatch.sources.scratch import create_scratch_folder, scratch_scope
from millwatch.sources.storage import Storage
from millwatch.sources.versioned import Version, VersionedTable, partition_of

# Fractions of the maximum file size: the rewrite target, and the small-file threshold for a segment's average file.
TARGET_FILE_SIZE_RATIO = 0.75
SMALL_FILE_SIZE_RATIO = 0.25

# Rewritten rows compress differently, so output files are measured and rewritten again if necessary.
MAX_REWRITES = 5

# Highly compressible rows need just as much memory to sort, so size estimates use at least this many bytes per row.
MIN_ROW_BYTES = 32

# Rows are sorted by these columns, where present, so that a query for one asset skips most row groups.
CLUSTERING_COLUMNS = ("asset_id", "metric_name", "event_ts")


class FileStats(NamedTuple):
    count: int
    total_bytes: int
    largest_bytes: int


def compact(
    table: VersionedTable,
    max_file_bytes: int = MAX_FILE_BYTES,
    rewrite_all: bool = False,
    settled: Iterable[str] = (),
) -> Version:
    """Compact all eligible partitions in one commit and return the resulting table version.

    File listing is skipped for partitions with only `settled` segments, i.e. those left by an earlier compaction.

    The rewritten rows are validated against the originals before the commit. Concurrent appends are allowed. An already
    compacted table gets no new version, unless `rewrite_all` forces well-sized files to be re-sorted too.
    """
    base = table.latest()
    candidate_segments = base.segments_in(
        set(map(partition_of, set(base.segments).difference(settled)))
    )
    layout = segment_files(table, candidate_segments)
    for attempt in range(MAX_REWRITES):
        segments_to_rewrite = (
            layout
            if rewrite_all and not attempt
            else _select_segments_to_compact(layout, max_file_bytes)
        )
        if not segments_to_rewrite:
            break
        staged_segments = _rewrite_segments(
            table, base, segments_to_rewrite, max_file_bytes
        )
        layout = {
            segment: stats
            for segment, stats in layout.items()
            if segment not in segments_to_rewrite
        }
        layout |= segment_files(table, staged_segments)
    if any(stats.largest_bytes > max_file_bytes for stats in layout.values()):
        raise ValueError(
            f"the rows of {table.location} do not fit into files of {max_file_bytes} bytes"
        )

    added_segments = sorted(layout.keys() - candidate_segments)
    removed_segments = sorted(candidate_segments - layout.keys())
    if not removed_segments:
        return base
    existing_df = table.read(base, removed_segments)
    if not _has_same_rows(existing_df, table.read(base, added_segments)):
        raise RuntimeError(
            f"compaction changed rows of {table.location}, so nothing was committed"
        )
    return table.commit("compact", existing_df.schema, added_segments, removed_segments)


def segment_files(
    table: VersionedTable, segments: Sequence[str]
) -> dict[str, FileStats]:
    """Return file statistics for each segment, using a Spark file listing that does not open the files."""
    if not segments:
        return {}
    files_df = table.list_files(table.folders(segments))
    stats_df = files_df.groupBy("segment").agg(
        F.count("*"), F.sum("length"), F.max("length")
    )
    return {segment: FileStats(*stats) for segment, *stats in stats_df.collect()}


def get_partition_file_stats(
    layout: dict[str, FileStats],
) -> dict[str | None, FileStats]:
    """Aggregate segment file statistics by partition."""
    stats_by_partition = defaultdict(list)
    for segment, stats in layout.items():
        stats_by_partition[partition_of(segment)].append(stats)
    return {
        partition: _merge_file_stats(stats)
        for partition, stats in stats_by_partition.items()
    }


def _merge_file_stats(parts: Iterable[FileStats]) -> FileStats:
    counts, total_sizes, max_sizes = zip(*parts)
    return FileStats(sum(counts), sum(total_sizes), max(max_sizes))


def _select_segments_to_compact(
    layout: dict[str, FileStats], limit: int
) -> dict[str, FileStats]:
    """Select segments in small partitions or with small or oversized files, if rewriting improves the file layout."""
    partition_stats = get_partition_file_stats(layout)
    candidates = {
        segment: stats
        for segment, stats in layout.items()
        if partition_stats[partition_of(segment)].total_bytes < limit / 2
        or stats.total_bytes < stats.count * limit * SMALL_FILE_SIZE_RATIO
        or stats.largest_bytes > limit
    }
    eligible_partitions = {
        partition
        for partition, stats in get_partition_file_stats(candidates).items()
        if stats.count > _estimate_file_count(stats, limit)
        or stats.largest_bytes > limit
    }
    return {
        segment: stats
        for segment, stats in candidates.items()
        if partition_of(segment) in eligible_partitions
    }


def _estimate_file_count(stats: FileStats, limit: int) -> int:
    return math.ceil(stats.total_bytes / (limit * TARGET_FILE_SIZE_RATIO)) + (
        stats.largest_bytes > limit
    )


def _rewrite_segments(
    table: VersionedTable,
    base: Version,
    segment_stats: dict[str, FileStats],
    limit: int,
) -> list[str]:
    """Rewrite and stage the given segments. Partitions whose files can each be sorted by one task share a Spark job."""

    def read_partitions(*partitions: str | None) -> DataFrame:
        return table.read(
            base,
            [
                segment
                for segment in segment_stats
                if partition_of(segment) in partitions
            ],
        )

    spark = table.spark
    small_partitions = {}
    futures = []
    row_counts = defaultdict(int)
    for segment, count in table.count_by_segment(list(segment_stats)).collect():
        row_counts[partition_of(segment)] += count
    with SideBySide(spark) as pool:
        for partition, stats in get_partition_file_stats(segment_stats).items():
            file_count = _estimate_file_count(stats, limit)
            estimated_bytes = max(
                stats.total_bytes, row_counts[partition] * MIN_ROW_BYTES
            )
            runs_per_file = math.ceil(
                estimated_bytes / TASK_INPUT_BYTES.of(spark) / max(file_count, 1)
            )
            if runs_per_file > 1:
                futures.append(
                    pool.start(
                        _stage_in_runs,
                        table,
                        read_partitions(partition),
                        file_count,
                        runs_per_file,
                    )
                )
            else:
                small_partitions[partition] = file_count
        if small_partitions:
            futures.append(
                pool.start(
                    table.stage,
                    _in_files(
                        read_partitions(*small_partitions),
                        base.partition_by,
                        small_partitions,
                    ),
                )
            )
    return [segment for future in futures for segment in future.result()]


def _stage_in_runs(
    table: VersionedTable, rows: DataFrame, file_count: int, runs_per_file: int
) -> list[str]:
    """Range-partition one table partition into short sorted runs, then concatenate the runs into staged files.

    Each write task only copies its runs sequentially, so no task holds an entire file's rows in memory.
    """
    spark = table.spark
    sort_cols = [
        *[name for name in CLUSTERING_COLUMNS if name in rows.columns],
        F.hash(*rows.columns),
    ]
    with scratch_scope(), SideBySide(
        spark, spark.sparkContext.defaultParallelism
    ) as pool:
        scratch_dir = create_scratch_folder(spark, "runs")
        sorted_df = rows.repartitionByRange(
            file_count * runs_per_file, *sort_cols
        ).sortWithinPartitions(*sort_cols)
        sorted_df.write.parquet(scratch_dir, compression="zstd")
        paths = [
            f"{scratch_dir}/{name}"
            for name in Storage(spark, scratch_dir).names(scratch_dir)
        ]
        run_dfs = [spark.read.schema(rows.schema).parquet(path) for path in paths]
        file_dfs = [
            functools.reduce(DataFrame.union, batch)
            for batch in itertools.batched(run_dfs, runs_per_file)
        ]
        futures = [pool.start(table.stage, file_df.coalesce(1)) for file_df in file_dfs]
    return [segment for future in futures for segment in future.result()]


def _in_files(
    rows: DataFrame, partition_by: str | None, file_counts: dict[str | None, int]
) -> DataFrame:
    """Repartition and sort rows for writing, range-partitioning by `CLUSTERING_COLUMNS` to minimize files per asset."""
    partition_col = col(partition_by).cast("string") if partition_by else lit("")
    sort_cols = [
        name for name in (partition_by, *CLUSTERING_COLUMNS) if name in rows.columns
    ]
    single_file_partitions = {
        value or "": 1 for value, count in file_counts.items() if count <= 1
    }
    partition_dfs = (
        [
            repartition_by_group(
                rows.filter(partition_col.isin(*single_file_partitions)),
                partition_col,
                single_file_partitions,
            )
        ]
        if single_file_partitions
        else []
    )
    partition_dfs += [
        rows.filter(partition_col == (value or "")).repartitionByRange(
            count, *sort_cols, F.hash(*rows.columns)
        )
        for value, count in file_counts.items()
        if count > 1
    ]
    repartitioned_df = functools.reduce(DataFrame.union, partition_dfs)
    return (
        repartitioned_df.sortWithinPartitions(*sort_cols)
        if sort_cols
        else repartitioned_df
    )


def _has_same_rows(before: DataFrame, after: DataFrame) -> bool:
    """Compare two DataFrames as multisets by row count and sum of row hashes, without shuffling the rows."""
    row_hash = (
        xxhash64(*before.columns, *map(isnull, before.columns))
        .cast("decimal(20, 0)")
        .alias("digest")
    )
    signed_hashes_df = before.select(row_hash, lit(1).alias("sign")).union(
        after.select(row_hash, lit(-1))
    )
    return not any(
        signed_hashes_df.selectExpr("sum(sign)", "sum(sign * digest)").first()
    )
