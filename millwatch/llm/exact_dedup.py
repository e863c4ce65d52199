"""Exact deduplication using an extendible hash index on shared storage (Fagin et al., 1979).

Each text is keyed by its hash. The leading bits of the key select a directory slot, which points to a bucket, so each
bucket covers a key range. A bucket over capacity splits in two, and the directory doubles when a local depth exceeds
the global depth. Each bucket is processed by one task, which resolves hash collisions by chaining and byte comparison,
then writes the bucket's file.

Splitting cannot fix skew caused by duplicates of a single text. These hot keys are salted and pre-deduplicated with
the same comparison, so the bucket's task receives one representative per salt.
"""

import functools
import hashlib
import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    expr,
    lit,
    octet_length,
    pmod,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from millwatch.algorithms.joins import join_large
from millwatch.llm.documents import string_or_empty, row_key, row_struct
from millwatch.llm.offsets import estimate_task_count
from millwatch.sources.scratch import materialize, create_scratch_folder
from millwatch.sources.storage import Storage

KEY_BITS = 63
BUCKET_BYTES = 128 * 1024 * 1024
ENTRY_BYTES = 64

# These two limit the data collected and broadcast. A bucket that cannot split further overflows and is streamed.
MAX_DEPTH = 20
MAX_SALTED_KEYS = 65_536

# Extra splits allowed beyond what uniform data needs, so that one huge text cannot keep doubling the directory.
EXTRA_DEPTH = 3


@dataclass(frozen=True)
class Directory:
    """The local depth of each slot's bucket. A bucket of local depth d spans 2 ** (depth - d) adjacent slots."""

    local_depths: np.ndarray

    @property
    def depth(self) -> int:
        return len(self.local_depths).bit_length() - 1

    @property
    def buckets(self) -> np.ndarray:
        """The bucket ID of each slot, in key order."""
        spans = 1 << (self.depth - self.local_depths)
        return np.cumsum(np.arange(len(spans)) % spans == 0, dtype=np.int32) - 1

    def grown(self, range_bytes: np.ndarray, capacity: int) -> "Directory":
        """Return a directory with buckets split until they fit `capacity` or reach the maximum depth.

        `range_bytes` holds the sizes of equal-width key ranges, whose granularity sets the maximum depth.
        """
        directory = self
        max_depth = len(range_bytes).bit_length() - 1
        while True:
            depths = directory.local_depths
            buckets = directory.buckets
            bucket_sizes = np.bincount(
                buckets, range_bytes.reshape(len(depths), -1).sum(axis=1)
            )
            should_split = (bucket_sizes[buckets] > capacity) & (depths < max_depth)
            if not should_split.any():
                return directory
            new_depths = depths + should_split
            directory = Directory(
                new_depths.repeat(2)
                if new_depths.max() > directory.depth
                else new_depths
            )


class HashIndex:
    """A persisted index: a folder with `buckets`, `folded` (entries of salted keys) and `directory.json`."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self.folder = spark, folder
        metadata = json.loads(
            Storage(spark, folder).read_text(f"{folder}/directory.json")
        )
        self.directory = Directory(np.array(metadata["local_depths"]))
        self.key_bits = metadata["key_bits"]
        self._has_folded = metadata["has_folded"]
        self.entries = spark.read.parquet(f"{folder}/buckets")

    def survivors(self) -> DataFrame:
        """Read the inserted documents kept by deduplication, with all columns, directly from the bucket files."""
        return self.entries.filter("kept AND NOT inherited").select("row.*")

    def decisions(self) -> DataFrame:
        """Return one row per inserted document: `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256`."""
        members = self.entries.select(
            "key", "link", "row_key.doc_id", "kept", "inherited", "text_sha256"
        )
        if self._has_folded:
            duplicates = self._spark.read.parquet(f"{self.folder}/folded").filter(
                "NOT kept"
            )
            representatives = self.entries.select("key", "salt", "folded_link", "link")
            resolved = duplicates.withColumnRenamed("link", "folded_link").join(
                representatives, ["key", "salt", "folded_link"]
            )
            members = members.unionByName(
                resolved.withColumn("doc_id", col("row_key.doc_id")).select(
                    members.columns
                )
            )
        group_aggs = [
            expr("max(if(kept, doc_id, NULL)) AS keep_id"),
            expr("count(*) AS group_size"),
        ]
        joined = join_large(
            members,
            materialize(members.groupBy("key", "link").agg(*group_aggs)),
            ["key", "link"],
        )
        return joined.filter("NOT inherited").select(
            "doc_id", "keep_id", "group_size", "kept", "text_sha256"
        )


def build_index(
    docs: DataFrame,
    folder: str | None = None,
    base: HashIndex | None = None,
    bucket_bytes: int = BUCKET_BYTES,
    key_bits: int = KEY_BITS,
) -> HashIndex:
    """Index the documents in a new folder (scratch by default), keeping the largest `doc_id` for each distinct text.

    Texts are compared byte for byte, with null treated as empty. A null `doc_id` has the lowest priority. Exactly one
    of any tied or duplicate rows is kept, deterministically. `bucket_bytes` and `key_bits` do not affect the result.

    If `base` is given, the new index inherits its directory, key width and texts. An inherited document takes
    precedence over new duplicates and counts as one member of its group.
    """
    spark = docs.sparkSession
    folder = folder or create_scratch_folder(spark, "hash-index")
    key_bits = base.key_bits if base else key_bits
    key = shiftleft(
        shiftrightunsigned(xxhash64(string_or_empty()), 64 - key_bits),
        KEY_BITS - key_bits,
    )
    entries = docs.select(
        key.alias("key"), row_key(), row_struct(), lit(False).alias("inherited")
    )
    if base:
        inherited = base.entries.filter("kept").selectExpr(
            "key", "row_key", "row", "true AS inherited"
        )
        entries = entries.unionByName(inherited, allowMissingColumns=True)

    initial_directory = base.directory if base else Directory(np.zeros(1, np.int64))
    directory, salted_keys = _plan_buckets(entries, initial_directory, bucket_bytes)
    has_salted_keys = not salted_keys.isEmpty()
    if has_salted_keys:
        entries = _deduplicate_salted_entries(entries, salted_keys, f"{folder}/folded")
    _assign_chain_links(
        _repartition_by_bucket(entries, directory), ["key"]
    ).write.parquet(f"{folder}/buckets", compression="zstd")

    metadata = {
        "local_depths": directory.local_depths.tolist(),
        "key_bits": key_bits,
        "has_folded": has_salted_keys,
    }
    Storage(spark, folder).create_text(f"{folder}/directory.json", json.dumps(metadata))
    return HashIndex(spark, folder)


def _plan_buckets(
    entries: DataFrame, directory: Directory, bucket_bytes: int
) -> tuple[Directory, DataFrame]:
    """Return the resized directory and the hot keys with their number of `salts`, based on the bytes per key."""
    entry_size = octet_length(string_or_empty("row.text")).cast("bigint") + ENTRY_BYTES
    key_stats = materialize(
        entries.groupBy("key").agg(
            F.sum(entry_size).alias("bytes"), count("*").alias("copies")
        )
    )
    total_bytes = key_stats.agg(F.sum("bytes")).first()[0] or 0
    capacity = min(bucket_bytes, total_bytes // estimate_task_count(entries) + 1)

    bytes_per_salt = max(capacity // 2, total_bytes // MAX_SALTED_KEYS) + 1
    key_stats = key_stats.withColumn(
        "salts",
        expr(
            f"if(bytes > {bytes_per_salt} AND copies > 1, bytes div {bytes_per_salt} + 1, NULL)"
        ),
    )
    max_depth = min(
        MAX_DEPTH,
        max(directory.depth, (total_bytes // capacity).bit_length() + EXTRA_DEPTH),
    )
    estimated_bytes = expr("sum(least(bytes, (bytes div copies) * salts)) AS bytes")
    slot_stats = key_stats.groupBy(_slot(max_depth)).agg(estimated_bytes).toArrow()
    range_bytes = np.zeros(1 << max_depth, np.int64)
    range_bytes[slot_stats["slot"].to_numpy()] = slot_stats["bytes"].to_numpy()
    return directory.grown(range_bytes, capacity), key_stats.filter(
        "salts IS NOT NULL"
    ).select("key", "salts")


def _slot(depth: int) -> Column:
    return shiftright("key", KEY_BITS - depth).alias("slot")


def _deduplicate_salted_entries(
    entries: DataFrame, salted_keys: DataFrame, folder: str
) -> DataFrame:
    """Reduce salted keys to one representative per salt and text, recording the duplicates in `folder`."""
    joined = entries.join(broadcast(salted_keys), "key", "left")
    salted = joined.withColumn("salt", pmod(xxhash64("row_key"), "salts")).drop("salts")
    _assign_chain_links(
        salted.filter("salt IS NOT NULL").repartition("key", "salt"), ["key", "salt"]
    ).write.parquet(folder)
    deduplicated = entries.sparkSession.read.parquet(folder).filter("kept")
    representatives = deduplicated.selectExpr(*salted.columns, "link AS folded_link")
    return salted.filter("salt IS NULL").unionByName(
        representatives, allowMissingColumns=True
    )


def _repartition_by_bucket(entries: DataFrame, directory: Directory) -> DataFrame:
    buckets = directory.buckets
    bucket_lookup = entries.sparkSession.createDataFrame(
        pa.table({"slot": np.arange(len(buckets)), "bucket": buckets})
    )
    bucketed = (
        entries.select("*", _slot(directory.depth))
        .join(broadcast(bucket_lookup), "slot")
        .drop("slot")
    )
    return bucketed.repartitionById(int(buckets[-1]) + 1, "bucket")


def _assign_chain_links(entries: DataFrame, heads: Sequence[str]) -> DataFrame:
    """Add `link`, the position of each entry's text in its collision chain, and mark the first entry per link `kept`.

    Chains are built within each partition and keyed by the `heads` columns.
    """
    sorted_entries = entries.sortWithinPartitions(
        *heads, desc("inherited"), desc("row_key")
    )
    fields = [
        StructField(field.name, field.dataType) for field in entries.schema.toNullable()
    ]
    schema = StructType(
        [*fields, *StructType.fromDDL("link int, kept boolean, text_sha256 string")]
    )
    return sorted_entries.mapInArrow(
        functools.partial(_deduplicate_chains, heads=heads), schema
    )


def _deduplicate_chains(
    batches: Iterator[pa.RecordBatch], heads: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Flag duplicates and null out their `row`, holding only the current chain's distinct texts in memory."""
    current_key, chain, digests = None, [], []
    for batch in batches:
        links, keep_flags, hashes = [], [], []
        texts = batch["row"].field("text").cast(pa.large_binary()).fill_null(b"")
        for chain_key, scalar in zip(
            zip(*(batch[name].to_pylist() for name in heads)), texts
        ):
            if chain_key != current_key:
                current_key, chain, digests = chain_key, [], []
            text = scalar.as_py()
            link = next(
                (index for index, seen_text in enumerate(chain) if seen_text == text),
                len(chain),
            )
            keep_flags.append(link == len(chain))
            if keep_flags[-1]:
                chain.append(text)
                digests.append(hashlib.sha256(text).hexdigest())
            links.append(link)
            hashes.append(digests[link])
        is_kept = np.array(keep_flags, bool)
        columns = dict(zip(batch.column_names, batch.columns))
        columns["row"] = batch["row"].take(
            pa.array(np.arange(len(batch)), mask=~is_kept)
        )
        new_columns = {
            "link": pa.array(links, pa.int32()),
            "kept": is_kept,
            "text_sha256": pa.array(hashes, pa.string()),
        }
        yield pa.record_batch(columns | new_columns)
