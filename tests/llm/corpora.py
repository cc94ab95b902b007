"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from goalcast.llm.corpus import SCHEMAS
from goalcast.sources.tables import create_small_df, table_path
from tests.support import data_dir, read_rows

Document = tuple[int | None, str | None]

CLASHING_NAMES = [
    "row",
    "key",
    "Spans",
    "score",
    "kept",
    "words",
    "start",
    "node",
    "length",
    "removed",
    "a.b",
    "parts",
]


def random_text(word_count: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioulmnrsté", k=rng.randint(2, 8)))
        for _ in range(word_count)
    )


def edge_case_documents(long_words: int = 20_000) -> list[Document]:
    """Return documents with nulls, empty and long texts, unusual whitespace and Unicode, and duplicate rows and IDs."""
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\n\x0b\x0c\r "),
        (-4, "One"),
        (-5, "ÉCOLE École \x00 😀 a\x1cb İ ﻿ K"),
        (-6, random_text(long_words, -6)),
        (-7, random_text(120, 700)),
        (-7, random_text(120, 700)),
        (-8, random_text(30, 800)),
        (-8, random_text(30, 801)),
        (None, random_text(40, 900)),
        (None, None),
    ]


def read_sample_documents() -> list[Document]:
    return [
        (row["doc_id"], row["text"])
        for row in read_rows(data_dir("sf0.001"), "documents")
    ]


def create_documents_df(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    return create_small_df(spark, rows, "doc_id long, text string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.lit("mine").alias(name) for name in CLASHING_NAMES])


def write_corpus(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write rows as Parquet tables under `folder`, filling missing trailing columns with nulls."""
    for table, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
        records = [dict(zip(schema.names, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), table_path(str(folder), table)
        )
    return str(folder)


def run_corpus_sql(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(table_path(folder, table)).create_view(table)
        return pa.table(connection.sql(sql))


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()
