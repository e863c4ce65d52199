"""Binary search in an array column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, get, lit, when


def with_upper_bound_index(
    df: DataFrame, output_col: str, sorted_array: Column, value: Column, max_length: int
) -> DataFrame:
    """Add the number of elements in `sorted_array` that are <= `value`, or 0 if either is null.

    The array must have at most `max_length` elements. Each search step determines one bit of the index in a separate
    projection. A higher-order function would break whole-stage codegen and copy the array for each row.
    """
    df = df.withColumn(output_col, lit(0))
    for step in (1 << power for power in reversed(range(max_length.bit_length()))):
        should_advance = value >= get(sorted_array, expr(f"{output_col} | {step - 1}"))
        df = df.withColumn(
            output_col,
            col(output_col).bitwiseOR(when(should_advance, step).otherwise(0)),
        )
    # A single-row explode acts as an optimizer barrier: tracing the index back doubles in cost with each search step.
    return df.withColumn(output_col, explode(array(output_col)))
