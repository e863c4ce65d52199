"""Partition ordered documents into contiguous shards, minimizing the size of the largest shard.

Groups of identical texts are never split. A binary search finds the smallest capacity at which greedy packing fits in
the requested number of shards. Packing inspects few group boundaries, so it runs on a sparse index and fetches only
the pages containing a split point: about sqrt(n) of the n boundaries per shard.
"""

import bisect
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, octet_length, sha2, struct, unhex

from millwatch.algorithms.joins import join_large
from millwatch.llm.documents import string_or_empty, row_key, join_source_rows
from millwatch.llm.offsets import (
    join_ranges,
    estimate_task_count,
    with_exclusive_prefix_sums,
)
from millwatch.sources.scratch import materialize

# Per-record overhead in bytes, in addition to the text.
RECORD_BYTES = 16


def assign_shards(
    docs: DataFrame, num_shards: int, carry: Sequence[Column] = ()
) -> DataFrame:
    """Return each document's `doc_id`, `row_key`, `size` in bytes, `shard`, consecutive `slot` and `carry` columns.

    Groups are ordered by their smallest `doc_id`, and documents within a group by `doc_id`, nulls first; hashes break
    ties. Null and empty texts form one group, and duplicate rows each get a slot. A group exceeding the capacity gets
    its own shard so that the others stay balanced. Shards are empty only if there are fewer groups than shards.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    size = (octet_length(string_or_empty()).cast("bigint") + RECORD_BYTES).alias("size")
    group_key = unhex(sha2(string_or_empty(), 256)).alias("group")
    doc_sizes = materialize(
        docs.select(
            row_key(), size, group_key, struct("doc_id", *carry).alias("carried")
        )
    )
    min_ids = materialize(
        doc_sizes.groupBy("group").agg(F.min("row_key.doc_id").alias("first_id"))
    )
    grouped = materialize(join_large(doc_sizes, min_ids, ["group"]))
    sort_keys = ["first_id", "group", "row_key"]
    doc_offsets = materialize(
        with_exclusive_prefix_sums(
            grouped,
            sort_keys,
            estimate_task_count(grouped),
            offset=col("size"),
            rank=lit(1),
        )
    )

    rows, total = doc_offsets.selectExpr("count(*)", "nvl(sum(size), 0)").first()
    start_aggs = [F.min(name).alias(name) for name in ("offset", "rank")]
    group_starts = materialize(
        doc_offsets.groupBy("group").agg(*start_aggs).drop("group")
    )
    ranges = _shard_ranges(
        group_starts,
        _BoundaryIndex(group_starts, rows, total).best_cuts(num_shards),
        num_shards,
        total,
    )
    assignments = join_ranges(doc_offsets, "offset", ranges, total)
    return assignments.selectExpr(
        "carried.*", "row_key", "size", "shard", "rank - first_rank AS slot"
    )


def write_shards(docs: DataFrame, num_shards: int, output_dir: str) -> None:
    """Write `shard`, `slot` and the document as the struct `row` to Parquet, partitioned by shard.

    A large shard is written by multiple tasks, each covering a range of slots.
    """
    sharded = join_source_rows(assign_shards(docs, num_shards), docs).select(
        "shard", "slot", "row"
    )
    ordered = sharded.repartitionByRange(
        estimate_task_count(docs), "shard", "slot"
    ).sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").parquet(output_dir)


class _BoundaryIndex:
    """Candidate split points as sorted intervals: one point per fetched boundary and one range per unfetched page."""

    def __init__(self, group_starts: DataFrame, rows: int, total: int):
        num_pages = math.isqrt(rows) + 1
        self._total = total
        self._starts = group_starts.selectExpr(
            "offset",
            f"rank div {num_pages} + offset div {total // num_pages + 1} AS page",
        )
        page_ranges = self._starts.groupBy("page").agg(F.min("offset"), F.max("offset"))
        self._keep(np.array([[-1], [total], [total]]), page_ranges)

    def best_cuts(self, num_shards: int) -> list[int]:
        """Return the start offset of each shard.

        An unfetched page is assumed to allow a split anywhere. Once packing at a capacity and at one byte less splits
        only at real boundaries, the former is known to fit and the latter not to, so the capacity is minimal.
        """
        while True:
            capacities = range(self._total + 1)
            capacity = bisect.bisect_left(
                capacities,
                self._total,
                key=lambda size: self._walk(size, num_shards)[-1],
            )
            splits = self._walk(capacity, num_shards)
            missing_pages = self._pages_around(
                [*splits, *self._walk(max(capacity - 1, 0), num_shards)]
            )
            if not missing_pages:
                return splits[:-1]
            fetched = self._starts.filter(col("page").isin(missing_pages)).selectExpr(
                "page", "offset", "offset AS last"
            )
            self._keep(
                self._intervals[:, ~np.isin(self._intervals[0], missing_pages)], fetched
            )

    def _walk(self, capacity: int, num_shards: int) -> list[int]:
        """Greedily pack shards with at least one group each. The capacity fits if the last split is the total size."""
        _, starts, ends = self._intervals
        splits = [0]
        while len(splits) <= num_shards and splits[-1] < self._total:
            limit = splits[-1] + max(capacity, 1)
            index = starts.searchsorted(limit, "right") - 1
            shard_end = min(limit, ends[index])
            splits.append(
                int(shard_end if shard_end > splits[-1] else starts[index + 1])
            )
        return splits

    def _pages_around(self, splits: Sequence[int]) -> list[int]:
        pages, starts, ends = self._intervals[
            :, self._intervals[1].searchsorted(splits, "right") - 1
        ]
        return np.unique(pages[starts < ends]).tolist()

    def _keep(self, existing: np.ndarray, new_df: DataFrame) -> None:
        intervals = np.hstack(
            [
                existing,
                np.array(
                    [column.to_numpy() for column in new_df.toArrow().columns], np.int64
                ),
            ]
        )
        self._intervals = np.ascontiguousarray(intervals[:, intervals[1].argsort()])


def _shard_ranges(
    group_starts: DataFrame, splits: list[int], num_shards: int, total: int
) -> DataFrame:
    """Build shard offset ranges. Shards left unused by packing each get a trailing group, which enlarges no shard."""
    if len(splits) < num_shards:
        trailing_offsets = {
            row.offset for row in group_starts.orderBy(desc("offset")).take(num_shards)
        }
        splits = sorted(
            splits
            + sorted(trailing_offsets.difference(splits), reverse=True)[
                : num_shards - len(splits)
            ]
        )
    rank_by_offset = dict(group_starts.filter(col("offset").isin(splits)).collect())
    columns = {
        "shard": np.arange(len(splits), dtype=np.int32),
        "range_start": np.array(splits, np.int64),
        "range_end": np.array([*splits, total][1:], np.int64),
        "first_rank": np.array([rank_by_offset[offset] for offset in splits], np.int64),
    }
    return group_starts.sparkSession.createDataFrame(pa.table(columns))
