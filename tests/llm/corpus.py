"""Helpers for building small document DataFrames. All text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that collide with the operators' internal columns, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = [
    "key",
    "row",
    "rank",
    "group",
    "draw",
    "count",
    "page",
    "content",
    "spans",
    "turn",
    "label",
    "a.b",
]

_SYLLABLES = ["ka", "lo", "mi", "ne", "su", "tra", "vé", "ör", "ix", "pu", "ße", "do"]


def generate_text(seed: int, word_count: int) -> str:
    """Generate sentences of random pseudo-words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(word_count)
    )
    return " ".join(
        word + rng.choice(["", "", "", "", "", "", ",", ".", ".\n"]) for word in words
    )


# Covers nulls in every column, empty and very long texts, ties, duplicate rows and a duplicate ID.
EDGE_CASE_ROWS = [
    (1, generate_text(1, 120), "a"),
    (1, generate_text(1, 120), "a"),
    (2, generate_text(1, 120), "b"),
    (2, generate_text(2, 90), None),
    (3, None, "a"),
    (4, "", "b"),
    (5, " \t\n\x0b\x0c\r", "b"),
    (None, generate_text(3, 70), "a"),
    (None, None, None),
    (-6, "😀 漢字 \x00 Ünï", "é"),
    (7, generate_text(4, 30_000), "a"),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of ``doc_id``, ``text`` and ``source``. ``source`` is null for rows with only two values."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    records = [dict(zip(schema.names, row, strict=False)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def create_edge_case_documents(
    spark: SparkSession, extra_rows: Iterable[tuple] = ()
) -> DataFrame:
    """Create a DataFrame of ``EDGE_CASE_ROWS`` and ``extra_rows``, adding the ``CONFLICTING_COLUMN_NAMES`` columns."""
    return documents(spark, [*EDGE_CASE_ROWS, *extra_rows]).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("mine"))
    )


def preserves_columns(result_df: DataFrame, rows: list, *added_columns: str) -> bool:
    """Return whether a result preserves the :func:`create_edge_case_documents` columns, followed by ``added_columns``."""
    values_unchanged = all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMN_NAMES
    )
    return values_unchanged and result_df.columns == [
        "doc_id",
        "text",
        "source",
        *CONFLICTING_COLUMN_NAMES,
        *added_columns,
    ]


def labels(spark: SparkSession, pairs: Iterable[tuple]) -> DataFrame:
    records = [{"doc_id": doc_id, "label": label} for doc_id, label in pairs]
    return spark.createDataFrame(
        pa.Table.from_pylist(
            records, pa.schema({"doc_id": pa.int64(), "label": pa.int32()})
        )
    )
