"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

DOCUMENT_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
    ]
)

# Internal and output column names used by the operators, plus one name that needs quoting.
CONFLICTING_COLUMNS = (
    "text_hash carried_0 has_text count index chunks removed runs data spans kept node root group "
    "size start draw stripe target score verdict host wrapper seed item term a.b"
).split()


def documents(spark: SparkSession, rows, partitions: int = 3) -> DataFrame:
    """Build a DataFrame from texts (with IDs from 0) or ``(doc_id, text, lang, source)`` tuples."""
    records = [
        row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)
    ]
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in records], DOCUMENT_SCHEMA
    )
    docs = spark.createDataFrame(table).withColumn(
        "n_chars", length("text").cast("long")
    )
    return docs.repartition(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *[lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMNS]
    )


def assert_preserves_conflicting_columns(
    result: DataFrame, *overwritten_cols: str
) -> None:
    assert len(set(result.columns)) == len(result.columns)
    for row in result.collect():
        for name in set(CONFLICTING_COLUMNS) - set(overwritten_cols):
            assert row[name] == f"own {name}"


def collect_by_doc_id(result: DataFrame, column: str) -> dict:
    return dict(result.select("doc_id", column).collect())


def random_words(
    count: int, seed: int, alphabet: str = string.ascii_lowercase
) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(4, 9))) for _ in range(count)]


def random_text(count: int, seed: int, alphabet: str = string.ascii_lowercase) -> str:
    return " ".join(random_words(count, seed, alphabet))


def words(text: str | None) -> list[str]:
    """Tokenize on ASCII whitespace, lowercasing only A-Z."""
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased)
