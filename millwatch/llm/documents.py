"""Column expressions for documents, and helpers to join narrow result tables back to the source rows.

Operators work on narrow tables and only shuffle text at the end. `row_key` is the join key, and works even when
`doc_id` is null or duplicated. Source rows are packed into a single `row` struct to avoid column name collisions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract_all,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def string_or_empty(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def row_struct() -> Column:
    return struct("*").alias("row")


def row_key() -> Column:
    """Build a join key from `doc_id` and a hash of the whole row. Only duplicate rows share a key."""
    content_hash = xxhash64("text", to_json(struct("*").dropFields("text")))
    return struct("doc_id", content_hash.alias("content")).alias("row_key")


def join_source_rows(results: DataFrame, docs: DataFrame) -> DataFrame:
    """Join each result to its source `row` on `row_key`, deduplicating the source rows first to avoid fan-out."""
    # A stored key has nullable fields. Cast up front, as an implicit cast in the join would shuffle the text twice.
    join_key = row_key().cast(results.schema["row_key"].dataType).alias("row_key")
    return (
        docs.select(join_key, row_struct())
        .dropDuplicates(["row_key"])
        .join(results, "row_key")
    )


def replace_text(df: DataFrame, text: Column) -> DataFrame:
    """Unpack `row` with its text replaced. An integer `n_chars` column is recomputed where the text changed."""
    dtypes = {field.name: field.dataType for field in df.schema["row"].dataType}
    row = col("row").withField("text", col("new_text"))
    if isinstance(dtypes.get("n_chars"), IntegralType):
        unchanged = col("new_text").eqNullSafe(col("row.text"))
        length = F.length("new_text").cast(dtypes["n_chars"])
        row = row.withField(
            "n_chars", when(unchanged, col("row.n_chars")).otherwise(length)
        )
    return (
        df.select("row", text.alias("new_text"))
        .select(row.alias("row"))
        .select("row.*")
    )
