"""Builders for small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millwatch.llm.documents import WORD_PATTERN
from millwatch.llm.tables import DOCUMENTS
from millwatch.schemas import Table

SYLLABLES = ["ba", "ko", "mi", "ren", "tu", "sal", "vé", "no", "lix", "da", "ße", "or"]

# Column names that the operators use internally.
CLASHING_NAMES = (
    "row row_key key kept size start words lines host group shard slot offset rank fingerprint ids score link salt "
    "taken epoch spans new_text removed_lines part path turns draw toxic decoded _range with.dot"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two  WORDS ",
    "  leading, no-break and wide   spaces                                    ▁marked▁▁",
    "ÉCOLE école Straße İstanbul ΣΊΣΥΦΟΣ é ́e 漢字かな 🙂🧪 \U0010ffff",
    "<s> </s> <unk> <0x41> <|endoftext|> <|ENDOFTEXT|> a<|startoftext|>b it's I'LL 3.14, x.y,z!?",
    "nul\x00byte\x1c\x85 line\r\nline\r\n\n\nline # * $ % & | < >",
    "a" * 3000,
    "again and again " * 40,
]


def make_prose(seed: int, num_words: int = 80, words_per_line: int = 20) -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + words_per_line]).capitalize() + "."
        for start in range(0, num_words, words_per_line)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def make_edge_case_rows() -> list[tuple]:
    """Return `(doc_id, text, source)` rows covering nulls, duplicate texts, IDs and rows, and one very long text."""
    rows = [(i, make_prose(i, 40 + 7 * i), f"source{i % 3}") for i in range(40)]
    rows += [(100 + i, text, "odd") for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (200, make_prose(5, 75), None),
        (201, make_prose(5, 75), ""),
        (None, make_prose(5, 75), "source0"),
        (-7, None, None),
    ]
    rows += [
        (None, make_prose(300), None),
        (None, make_prose(301), "source1"),
        (3, make_prose(302), "source2"),
    ]
    return [*rows, rows[9], rows[9], (2**62, make_prose(303, 40_000), "source1")]


def table(spark: SparkSession, table_def: Table, rows: Iterable[Sequence]) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(table_def.ddl))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(
        spark,
        DOCUMENTS,
        [
            (doc_id, text, None, source, len(text or ""))
            for doc_id, text, source in rows
        ],
    )


def add_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit("mine").alias(name) for name in CLASHING_NAMES])
