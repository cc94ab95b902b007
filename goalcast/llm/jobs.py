"""Job entry points for the corpus operators. Like all other jobs, each reads Parquet and publishes atomically."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from goalcast.llm import (
    chat,
    decontamination,
    language_id,
    licenses,
    packing,
    pii,
    quality,
    repeats,
    sharding,
)
from goalcast.llm.content_parts import TokenExpansionVisitor
from goalcast.llm.minhash import MinHashConfig
from goalcast.llm.near_duplicates import drop_near_duplicates
from goalcast.llm.pii_model import fit_span_model
from goalcast.sources.tables import write_table
from goalcast.sources.versions import publishing


def _publish(df: DataFrame, output: str, table: str = "documents") -> DataFrame:
    with publishing(df.sparkSession, output) as folder:
        return write_table(df, f"{folder}/{table}.parquet")


def identify_languages(
    spark: SparkSession, documents: str, output: str, labelled: str | None = None
) -> DataFrame:
    """Add each document's predicted language, training on the `lang` column of `labelled` (default: `documents`)."""
    model = language_id.fit_language_model(spark.read.parquet(labelled or documents))
    return _publish(
        language_id.identify_languages(spark.read.parquet(documents), model), output
    )


def filter_quality(spark: SparkSession, documents: str, output: str) -> DataFrame:
    """Keep the documents that pass all quality rules."""
    return _publish(quality.drop_low_quality(spark.read.parquet(documents)), output)


def scan_licenses(spark: SparkSession, documents: str, output: str) -> DataFrame:
    """Label each document with the licence notices it contains."""
    return _publish(licenses.scan_licenses(spark.read.parquet(documents)), output)


def deduplicate(
    spark: SparkSession,
    documents: str,
    output: str,
    similarity: MinHashConfig = MinHashConfig(),
) -> DataFrame:
    """Keep one document from each cluster of exact and near duplicates."""
    return _publish(
        drop_near_duplicates(spark.read.parquet(documents), similarity), output
    )


def remove_repeats(
    spark: SparkSession, documents: str, output: str, length: int = repeats.REPEAT_BYTES
) -> DataFrame:
    """Remove duplicate substrings of at least `length` bytes from the texts and record their positions."""
    deduped_df = repeats.remove_repeats(spark.read.parquet(documents), length)
    return _publish(
        deduped_df.withColumn("text", deduped_df.kept_text).drop(
            "kept_text", "kept_bytes"
        ),
        output,
    )


def decontaminate(
    spark: SparkSession,
    documents: str,
    benchmark: str,
    output: str,
    spans_only: bool = False,
) -> DataFrame:
    """Drop documents that contain benchmark text, or remove only the contaminated spans if `spans_only` is set."""
    remove_fn = (
        decontamination.remove_contaminated_spans
        if spans_only
        else decontamination.drop_contaminated
    )
    return _publish(
        remove_fn(spark.read.parquet(documents), spark.read.parquet(benchmark)), output
    )


def redact(
    spark: SparkSession, documents: str, output: str, annotated: str | None = None
) -> DataFrame:
    """Replace PII with tags, using a model trained on the `annotated` texts (default: synthetic examples)."""
    model = (
        fit_span_model(spark.read.parquet(annotated))
        if annotated
        else pii.default_span_model(spark)
    )
    return _publish(pii.redact_pii(spark.read.parquet(documents), model), output)


def shard(
    spark: SparkSession,
    documents: str,
    output: str,
    shards: int = 40,
    links: str | None = None,
) -> DataFrame:
    """Write the documents to balanced shards, co-locating identical texts and any `links` (doc_id, other_id) pairs."""
    docs = spark.read.parquet(documents)
    assignment = sharding.assign_shards(
        docs, shards, spark.read.parquet(links) if links else None
    )
    with publishing(spark, output) as folder:
        return sharding.write_shards(docs, assignment, f"{folder}/documents.parquet")


def format_chats(
    spark: SparkSession,
    conversations: str,
    output: str,
    vocabulary: str | None = None,
    expansion: TokenExpansionVisitor = TokenExpansionVisitor(),
) -> DataFrame:
    """Format conversations as prompts with loss masks, attachment references and token counts."""
    formatted_df = chat.format_conversations(
        spark.read.parquet(conversations), expansion, vocabulary=vocabulary
    )
    return _publish(formatted_df, output, "conversations")


def pack(
    spark: SparkSession,
    documents: str,
    output: str,
    vocabulary: str | None = None,
    capacity: int = packing.SEQUENCE_TOKENS,
    end_id: int = packing.END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize the documents and pack them into training sequences of at most `capacity` tokens."""
    chunks_df = packing.tokenize_and_split(
        spark.read.parquet(documents), capacity, end_id, vocabulary
    )
    return _publish(
        packing.assemble_sequences(packing.pack_pieces(chunks_df, capacity)),
        output,
        "sequences",
    )


JOBS: dict[str, Callable] = {
    "identify-languages": identify_languages,
    "filter-quality": filter_quality,
    "scan-licenses": scan_licenses,
    "deduplicate": deduplicate,
    "remove-repeats": remove_repeats,
    "decontaminate": decontaminate,
    "redact": redact,
    "shard": shard,
    "format-chats": format_chats,
    "pack": pack,
}
