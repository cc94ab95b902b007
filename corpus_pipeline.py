"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory of the corpus tables. Its output is written to
Parquet and read back as the next stage's input, so losing an executor only reruns that executor's tasks. Every
stage handles empty input, nulls and duplicate rows, and all but the last pass extra columns through.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalcast.llm.corpus import read_corpus
from goalcast.llm.decontamination import drop_contaminated
from goalcast.llm.language_id import drop_unidentified, fit_language_model
from goalcast.llm.near_duplicates import drop_near_duplicates
from goalcast.llm.packing import tokenize_and_split, pack_pieces
from goalcast.llm.pii import default_span_model, redact_pii
from goalcast.sources.scratch import materialize


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters or have no identifiable language. The model is fit on `lang` labels."""
    return drop_unidentified(docs, fit_language_model(docs))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest doc_id in each cluster of exact or near duplicates (80% five-word shingle similarity)."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with an item in the `benchmark` table."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with tags and recompute `n_chars`."""
    redacted_df = redact_pii(docs, default_span_model(spark))
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per tokenized document chunk, with its token IDs and its position in a 1,024-token sequence."""
    return pack_pieces(tokenize_and_split(docs))


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", keep_uncontaminated),
    ("personal_data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
