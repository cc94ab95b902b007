"""Predefined reports. Each applies one operator to a full table in a data directory and summarises the output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goalcast.llm.corpus import read_corpus, text_or_empty
from goalcast.llm.decontamination import find_contamination
from goalcast.llm.language_id import fit_language_model, identify_languages
from goalcast.llm.license_templates import BASE_TEMPLATES
from goalcast.llm.licenses import scan_licenses
from goalcast.llm.minhash import MinHashConfig
from goalcast.llm.near_duplicates import find_near_duplicate_groups
from goalcast.llm.packing import tokenize_and_split, pack_pieces
from goalcast.llm.pii import default_span_model, detect_pii
from goalcast.llm.pii_patterns import PII_KINDS
from goalcast.llm.quality import BASE_RULES, evaluate_quality
from goalcast.llm.repeats import remove_repeats
from goalcast.llm.sharding import assign_shards

SHARDS = 40
RECORD_OVERHEAD_BYTES = 16


def _digest(items: Column) -> Column:
    return F.sha2(F.array_join(items, ","), 256)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as kind:start:end, with counts and a digest of the strict pattern matches."""

    def format_spans(spans: Column) -> Column:
        return F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )

    def count_strict_spans(kind: str) -> Column:
        return F.size(F.filter(strict_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    strict_spans = F.filter("spans", lambda span: span["strict"])
    return detect_pii(read_corpus(spark, data_dir), default_span_model(spark)).select(
        "doc_id",
        *[count_strict_spans(kind).alias(f"n_{kind}") for kind in PII_KINDS],
        _digest(format_spans(strict_spans)).alias("base_sha256"),
        F.array_join(format_spans(F.col("spans")), ",").alias("spans"),
    )


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards, balancing row counts and co-locating identical texts.

    `law` names the balancing criterion. `grown_shard` is null because adding a shard would require a new layout.
    """
    return assign_shards(read_corpus(spark, data_dir), SHARDS).select(
        "doc_id",
        (F.col("text_bytes") + RECORD_OVERHEAD_BYTES).alias("size"),
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a third of the ids out of training to measure accuracy."""
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs = read_corpus(spark, data_dir).withColumn("held_out", is_held_out)
    model = fit_language_model(docs.filter(~F.col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "ambiguous"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component, using an 85% Jaccard threshold on five-word shingles."""
    return find_near_duplicate_groups(
        read_corpus(spark, data_dir), MinHashConfig(percent=85)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by duplicate 400-byte substrings, and hash the remaining bytes."""
    return remove_repeats(read_corpus(spark, data_dir)).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic measures, whether it is too short or repetitive, and whether it passes all rules."""
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    base_failed = F.array_contains(
        F.array(*[rule.rejects(F.col) for rule in BASE_RULES]), True
    )
    evaluated = evaluate_quality(read_corpus(spark, data_dir), report=measures)
    return evaluated.select(
        "doc_id", *measures, base_failed.alias("base_failed"), "kept"
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels and the positions of short MIT, Apache 2 and CC BY-NC mentions."""
    labels = F.lit([template.label for template in BASE_TEMPLATES])
    base_matches = F.filter(
        "places", lambda match: match["template"] < len(BASE_TEMPLATES)
    )
    base_labels = F.sort_array(
        F.array_distinct(
            F.transform(base_matches, lambda match: labels[match["template"]])
        )
    )
    return scan_licenses(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["start"]).cast("long").alias("first_word"),
        F.array_max(base_matches["start"]).cast("long").alias("last_word"),
        F.array_join(base_labels, ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarise the matching benchmark items."""
    contamination = find_contamination(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _digest(F.sort_array(F.col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        "contaminated",
    )


def sequence_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each tokenized document piece after packing into sequences of at most 1,024 tokens."""
    return pack_pieces(tokenize_and_split(read_corpus(spark, data_dir)).drop("ids"))


_LOWER_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_NORMALISED_WORDS = (
    rf"regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

NEAR_DUPLICATE_COMPONENTS_SQL = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents
), sets AS (
    SELECT doc_id, CASE WHEN len(words) = 0 THEN [] ELSE
        list_distinct([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))])
    END AS shingles FROM worded
), postings AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reachable AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT r.doc_id, l.other FROM reachable r JOIN links l ON l.doc_id = r.other
)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sets JOIN reachable USING (doc_id) GROUP BY doc_id
"""

BENCHMARK_OVERLAP_SQL = f"""
WITH worded AS MATERIALIZED (
    SELECT doc_id, {_NORMALISED_WORDS} AS words FROM documents
), windows AS (
    SELECT item_id, least(len(words), 10) AS length,
        unnest([array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]) AS wording
    FROM (SELECT item_id, {_NORMALISED_WORDS} AS words FROM benchmark) WHERE len(words) > 0
), places AS (
    SELECT doc_id, unnest(range(1, len(words) + 1)) AS start,
        unnest([array_to_string(words[i:i + length - 1], ' ') FOR i IN range(1, len(words) + 1)]) AS wording
    FROM (SELECT doc_id, words, unnest((SELECT list(DISTINCT length) FROM windows)) AS length FROM worded)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM (SELECT doc_id, item_id, unnest(range(start, start + length)) AS word FROM places JOIN windows USING (wording))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (doc_id)
"""
