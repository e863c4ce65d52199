"""Joins that broadcast the small side if its measured size allows, and otherwise handle skew by splitting hot keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, row_number

from millwatch.algorithms import skew
from millwatch.algorithms.bisection import with_upper_bound_index
from millwatch.algorithms.ordering import Ordering
from millwatch.session import MAX_BROADCAST_BYTES
from millwatch.sources.scratch import reusable
from millwatch.sources.sizes import estimate_input_bytes, is_small

MAX_SIZE_CACHE_ENTRIES = 1024

# Materializes a DataFrame so it can be reused without recomputation.
Materializer = Callable[[DataFrame], DataFrame]

_size_cache: dict[tuple, int] = {}


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    store: Materializer | None = None,
) -> DataFrame:
    """Join facts to a dimension table with a flat schema and at most one row per join key.

    If the dimension's measured size is within the broadcast limit, it is broadcast to avoid shuffling the facts.
    Otherwise the facts are scanned more than once, so pass `store` if they are expensive to compute.
    """
    dimension = reusable(dimension)
    if _is_broadcastable(dimension):
        return facts.join(broadcast(dimension), list(keys), how)
    left_df = facts if store is None else store(facts)
    # Deduplicating tells Spark the keys are unique, so it can eliminate the join in passes that only need fact columns.
    return join_large(left_df, dimension.dropDuplicates(list(keys)), keys, how)


def join_large(
    facts: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join facts to a table of any size that has at most one row per join key.

    Only the table rows for hot keys (at most `skew.MAX_SLICES`) are broadcast, which keeps the remaining shuffle balanced.
    """
    keys = list(keys)
    splits = skew.find_split_points(facts, keys)
    if not splits:
        return facts.join(table, keys, how)
    is_hot = skew.is_hot_key(keys, splits)
    hot_key_result = facts.filter(is_hot).join(
        broadcast(table.filter(is_hot)), keys, how
    )
    return facts.filter(~is_hot).join(table, keys, how).unionByName(hot_key_result)


def join_as_of(
    rows: DataFrame,
    versions: DataFrame,
    key: str,
    time_expr: str,
    valid_from: str,
    row_id: str,
    store: Materializer | None = None,
) -> DataFrame:
    """Add the non-key columns of the key's latest version with `valid_from` <= `time_expr`, or nulls if none matches.

    `time_expr` and `valid_from` are non-null integer SQL expressions; negate both for a forward as-of join.
    `versions` must have a flat schema and non-null keys, and be unique by key and `valid_from`. `row_id` is an integer
    tiebreaker that allows rows with the same key and time to be split across tasks.

    Versions within the broadcast limit are broadcast. Otherwise, or if `rows` is small, both sides are unioned and
    sorted. That scans a large input more than once, so pass `store` if `rows` is expensive to compute.
    """
    versions = reusable(versions)
    value_cols = ", ".join(name for name in versions.columns if name != key)
    version_structs = versions.selectExpr(
        key, f"bigint({valid_from}) AS _time", f"struct({value_cols}) AS _version"
    )
    max_versions = (
        None if is_small(rows) else _max_versions_if_broadcastable(versions, key)
    )
    if max_versions is None:
        left_df = rows if store is None or is_small(rows) else store(rows)
        joined = _join_as_of_sorted(left_df, version_structs, key, time_expr, row_id)
    else:
        joined = _join_as_of_broadcast(
            rows, version_structs, key, time_expr, max_versions
        )
    return joined.select(*rows.columns, "_version.*")


def _is_broadcastable(dimension: DataFrame) -> bool:
    """Return whether the dimension is within the broadcast limit.

    The size of a plan over unchanged files is cached across joins and micro-batches.
    """
    files = dimension.inputFiles()
    input_bytes = estimate_input_bytes(dimension)
    cache_key = (
        dimension.semanticHash(),
        dimension.schema.simpleString(),
        input_bytes,
        hash(tuple(files)),
    )
    if (size := _size_cache.get(cache_key)) is None:
        size = dimension.agg(F.sum(_row_bytes(dimension))).first()[0] or 0
        if len(_size_cache) >= MAX_SIZE_CACHE_ENTRIES:
            _size_cache.clear()
        if files and input_bytes is not None:
            _size_cache[cache_key] = size
    return size <= MAX_BROADCAST_BYTES.of(dimension.sparkSession)


def _max_versions_if_broadcastable(versions: DataFrame, key: str) -> int | None:
    """Return the maximum number of versions per key, or None if the table is too large to broadcast."""
    key_stats = versions.groupBy(key).agg(
        count("*").alias("count"), F.sum(_row_bytes(versions)).alias("bytes")
    )
    max_versions, size = (
        value or 0 for value in key_stats.selectExpr("max(count)", "sum(bytes)").first()
    )
    return (
        max_versions if size <= MAX_BROADCAST_BYTES.of(versions.sparkSession) else None
    )


def _join_as_of_broadcast(
    rows: DataFrame, versions: DataFrame, key: str, time_expr: str, max_versions: int
) -> DataFrame:
    """Broadcast the versions to avoid shuffling `rows`. Binary-search each key's times, then join on the version index."""
    version_number = row_number().over(Window.partitionBy(key).orderBy("_time"))
    version_times = versions.groupBy(key).agg(
        expr("sort_array(collect_list(_time)) AS _times")
    )
    with_times = rows.join(broadcast(version_times), key, "left")
    with_index = with_upper_bound_index(
        with_times, "_number", col("_times"), expr(time_expr), max_versions
    )
    return with_index.drop("_times").join(
        broadcast(versions.withColumn("_number", version_number)),
        [key, "_number"],
        "left",
    )


def _join_as_of_sorted(
    rows: DataFrame, versions: DataFrame, key: str, time_expr: str, row_id: str
) -> DataFrame:
    """Union and sort rows and versions, with versions first on ties, then forward-fill the latest version."""
    lookups = rows.selectExpr(
        "*", f"bigint({time_expr}) AS _time", "1L AS _side", f"bigint({row_id}) AS _tie"
    )
    combined = lookups.unionByName(
        versions.selectExpr("*", "0L AS _side", "0L AS _tie"), allowMissingColumns=True
    )
    ordering = Ordering.of(combined, [key], ["_time", "_side", "_tie"])
    filled = ordering.preceding(
        combined, maxima={"_latest": "if(_side = 0, struct(_time, _version), NULL)"}
    )
    return filled.filter("_side = 1").withColumn("_version", expr("_latest._version"))


def _row_bytes(rows: DataFrame) -> Column:
    """Estimate the size of a flat row in a hash table: a header, 8 bytes per column and the string data."""
    string_lengths = [
        f"coalesce(octet_length({name}), 0)"
        for name, dtype in rows.dtypes
        if dtype == "string"
    ]
    return expr(" + ".join([f"{48 + 8 * len(rows.columns)}L", *string_lengths]))
