"""Corpus table schemas and shared helpers for reading, extending and joining the tables."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goalcast.llm.expressions import named_struct
from goalcast.operators.sizing import broadcast_if_small
from goalcast.sources.scratch import materialize
from goalcast.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return the columns not in `names`, ignoring column name case. `names` must be lowercase."""
    excluded = set(names)
    return [
        F.col("`" + name.replace("`", "``") + "`")
        for name in df.columns
        if name.lower() not in excluded
    ]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as columns, replacing any of the same name. The struct is evaluated once per row."""
    field_names = df.select(struct_col).schema[0].dataType.names
    return df.select(*columns_except(df, field_names), F.inline(F.array(struct_col)))


def document_key() -> Column:
    """Return a compact, non-null join key that distinguishes different texts with the same doc_id."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key")


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return each document as a join `key` and a `row` struct, so its columns can't collide with an operator's."""
    return docs.select(document_key(), F.struct(*columns_except(docs, [])).alias("row"))


def unpack_rows(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Flatten the `row` struct back into columns and append `extra_columns`, replacing any of the same name."""
    field_names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_columns
    ]
    nested_df = df.select("row", named_struct(**extra_columns).alias("added"))
    return nested_df.select(
        *[nested_df["row"].getField(name).alias(name) for name in field_names],
        "added.*"
    )


def join_spans(docs: DataFrame, spans_df: DataFrame, how: str) -> DataFrame:
    """Join `to_keyed_rows(docs)` to a (key, spans) table, broadcasting it when small to avoid shuffling the texts."""
    spans_df = materialize(spans_df)
    num_entries = spans_df.agg(F.sum(1 + F.size("spans"))).first()[0] or 0
    return to_keyed_rows(docs).join(
        broadcast_if_small(spans_df, num_entries), "key", how
    )
