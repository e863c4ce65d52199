"""Helpers for comparing results as multisets of rows, against each other or a DuckDB reference query."""

import contextlib
import io
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

TOLERANCE = 1e-9


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return connect_duckdb(data_dir).execute(sql).fetchall()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that column names and rows match the DuckDB query result, and return the row count."""
    cursor = connect_duckdb(data_dir).execute(sql)
    assert result.columns == [column[0] for column in cursor.description]
    expected = cursor.fetchall()
    assert_same_rows(result, expected)
    return len(expected)


def submit_comparisons(
    request: pytest.FixtureRequest, compare: Callable
) -> Iterator[dict[str, Future]]:
    """Submit `compare` with the parameters of each selected test that uses the calling module-scoped fixture.

    Yields futures keyed by test name. Comparisons run concurrently because tiny inputs leave Spark mostly idle.
    """
    module_items = [
        item for item in request.session.items if item.module is request.module
    ]
    selected = [
        item for item in module_items if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {
            item.name: pool.submit(compare, **item.callspec.params) for item in selected
        }
        pool.shutdown(cancel_futures=True)


def values(df: DataFrame, expr: str, order_by: str | None = None) -> list:
    """Collect a SQL expression into a list, sorted by `order_by` if given and otherwise by value, nulls first."""
    pairs = df.selectExpr(expr, order_by or expr).collect()
    return [
        value
        for value, _ in sorted(pairs, key=lambda pair: (pair[1] is not None, pair[1]))
    ]


def get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, comparing floats within `TOLERANCE` and treating NaNs as equal."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"surplus {actual[len(expected) :][:3]}, missing {expected[len(actual) :][:3]}"


def _sort_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Sort rows with floats last in the sort key, so rounding errors cannot change which rows are compared."""

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            (math.isnan(value), value if value == value else 0)
            for value in row
            if isinstance(value, float)
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(
            got, wanted, rel_tol=TOLERANCE, abs_tol=TOLERANCE
        )
    return got == wanted
