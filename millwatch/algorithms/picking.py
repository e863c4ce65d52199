"""Deduplicate to one row per key using aggregation, so duplicates are combined before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from millwatch.algorithms.grouping import aggregate_sparse


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], sparse: bool = False
) -> DataFrame:
    """Return the last row per key. Set `sparse` to use `aggregate_sparse` for mostly unique keys; the result is the same."""
    return _select_per_key(df, keys, order, "max", sparse)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    return _select_per_key(df, keys, order, "min")


def _select_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: str,
    sparse: bool = False,
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in (*keys, *order)]
    agg_expr = expr(f"{agg_func}(struct({', '.join([*order, *value_cols])})) AS _row")
    deduplicated = (
        aggregate_sparse(df, keys, agg_expr)
        if sparse
        else df.groupBy(*keys).agg(agg_expr)
    )
    return deduplicated.selectExpr(
        *[name if name in keys else f"_row.{name}" for name in df.columns]
    )
