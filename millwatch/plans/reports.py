"""Formatting helpers for query results."""

from pyspark.sql import DataFrame


def format_date_columns(df: DataFrame) -> DataFrame:
    """Format every date column as a YYYY-MM-DD string."""
    return df.selectExpr(
        *[
            f"string({name}) AS {name}" if dtype == "date" else name
            for name, dtype in df.dtypes
        ]
    )
