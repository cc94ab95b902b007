"""Detect and remove benchmark contamination, so that a model isn't evaluated on its training data.

The benchmark's word windows (n-grams) are hashed and broadcast. Each document window is joined against them
map-side, hash matches are verified word by word, and only verified hits and one row per document are shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goalcast.llm.corpus import join_spans, text_or_empty
from goalcast.llm.expressions import (
    ASCII_SEPARATORS,
    span_gaps,
    index_range,
    let,
    matches,
    merge_spans,
    normalised_words,
    slice_array,
    named_struct,
    total_length,
)
from goalcast.sources.scratch import materialize

WINDOW_WORDS = 10
MAX_BROADCAST_BYTES = 256 << 20

_BLOCK_WORDS = 256
_WORD_OVERHEAD_BYTES = 16
_ROW_OVERHEAD_BYTES = 64


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return doc_id, text_hash, n_words, spans, n_hit, item_ids and contaminated for each row of `docs`.

    Words are compared with A-Z lowercased and ASCII punctuation removed. A window is `window` consecutive words of
    a benchmark item, or the whole item if it is shorter. `spans` are the merged word ranges (zero-based, end exclusive)
    covered by matching windows, `n_hit` is their total length and `item_ids` are the sorted ids of the matched items.
    If the benchmark's windows exceed `max_broadcast_bytes`, a sort-merge join is used instead, with the same result.

    Null or empty text has no words, in either table. Duplicate documents are each reported, and a null doc_id is
    preserved. Duplicate items count once; an item with a null id matches but isn't listed. Other columns are ignored.
    """
    index_df, lengths = _build_window_index(benchmark, window, max_broadcast_bytes)
    is_match = F.col("words") == F.col("item_words")
    is_first_window = (F.col("start") == 0) & (F.col("length") == lengths[0])
    # Keep each document's first window even if it doesn't match, so that one scan also reports clean documents.
    joined_df = (
        _document_windows(docs, lengths)
        .join(index_df, "window_hash", "left")
        .filter(is_match | is_first_window)
    )
    span = named_struct(start=F.col("start"), end=F.col("start") + F.size("item_words"))
    doc_cols = ["row_no", "doc_id", "text_hash", "n_words"]
    # Materialize the hits so that the nondeterministic row numbers are stable before they are used as a shuffle key.
    hits_df = materialize(
        joined_df.select(
            *doc_cols,
            F.when(is_match, named_struct(span=span, item=F.col("item_id"))).alias(
                "hit"
            ),
        )
    )
    per_doc_df = hits_df.groupBy(*doc_cols).agg(
        merge_spans(F.collect_set("hit.span")).alias("spans"),
        F.sort_array(F.collect_set("hit.item")).alias("item_ids"),
    )
    return per_doc_df.drop("row_no").withColumns(
        {"n_hit": total_length(F.col("spans")), "contaminated": F.size("spans") > 0}
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows of `docs` that contain a benchmark window. See `find_contamination` for nulls and duplicates."""
    return (
        _with_contamination_spans(docs, benchmark, window)
        .filter(F.col("spans").isNull())
        .select("row.*")
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Remove contaminated words and their trailing separators from `text`, preserving all rows and other columns."""
    text, spans = F.col("row.text"), F.col("spans")
    cleaned_text = F.when(spans.isNull(), text).otherwise(
        _remove_word_spans(text, spans)
    )
    annotated_df = _with_contamination_spans(docs, benchmark, window)
    return annotated_df.select(
        F.col("row").withField("text", cleaned_text).alias("row")
    ).select(F.inline(F.array("row")))


def _build_window_index(
    benchmark: DataFrame, window: int, max_broadcast_bytes: int
) -> tuple[DataFrame, list[int]]:
    """Return each item's distinct windows, with a join hint, and the distinct window lengths (at most `window`)."""
    windows = let(
        normalised_words(text_or_empty()),
        lambda words: F.transform(
            index_range(F.greatest(F.size(words) - window + 1, F.lit(1))),
            lambda i: slice_array(words, i, window),
        ),
    )
    index_df = materialize(
        benchmark.select("item_id", F.explode(windows).alias("item_words"))
        .filter(F.size("item_words") > 0)
        .distinct()
        .withColumn("window_hash", F.xxhash64("item_words"))
    )
    length = F.size("item_words")
    row_bytes = (
        F.octet_length(F.array_join("item_words", ""))
        + _WORD_OVERHEAD_BYTES * length
        + _ROW_OVERHEAD_BYTES
    )
    lengths, total_bytes = index_df.agg(F.collect_set(length), F.sum(row_bytes)).first()
    return index_df.hint(
        "broadcast" if (total_bytes or 0) <= max_broadcast_bytes else "merge"
    ), sorted(lengths) or [window]


def _document_windows(docs: DataFrame, lengths: list[int]) -> DataFrame:
    """Return one row per window start and length, using overlapping blocks to avoid copying the full text per row."""
    last_word_index = F.greatest(F.size("all_words") - 1, F.lit(0))
    last_offset = F.greatest(
        F.least(F.size("block") - lengths[0], F.lit(_BLOCK_WORDS - 1)), F.lit(0)
    )
    tokenized_df = docs.select(
        F.monotonically_increasing_id().alias("row_no"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        normalised_words(text_or_empty()).alias("all_words"),
    )
    return (
        tokenized_df.withColumn("n_words", F.size("all_words").cast("long"))
        .withColumn(
            "first",
            F.explode(F.sequence(F.lit(0), last_word_index, F.lit(_BLOCK_WORDS))),
        )
        .withColumn(
            "block",
            F.slice("all_words", F.col("first") + 1, _BLOCK_WORDS + lengths[-1] - 1),
        )
        .withColumn("offset", F.explode(F.sequence(F.lit(0), last_offset)))
        .withColumn("length", F.explode(F.lit(lengths)))
        .withColumn("words", F.slice("block", F.col("offset") + 1, F.col("length")))
        .withColumns(
            {
                "start": F.col("first") + F.col("offset"),
                "window_hash": F.xxhash64("words"),
            }
        )
        .drop("all_words", "block", "first", "offset")
    )


def _with_contamination_spans(
    docs: DataFrame, benchmark: DataFrame, window: int
) -> DataFrame:
    """Return each document as a `row` struct with its contaminated `spans`, which are null for clean documents."""
    contaminated_df = find_contamination(docs, benchmark, window).filter("contaminated")
    return join_spans(
        docs,
        contaminated_df.select(
            F.struct("doc_id", "text_hash").alias("key"), "spans"
        ).distinct(),
        "left",
    )


def _remove_word_spans(text: Column, spans: Column) -> Column:
    def exclude_spans(tokens: Column) -> Column:
        gaps = span_gaps(spans, F.size(tokens))
        return F.flatten(
            F.transform(
                gaps,
                lambda gap: slice_array(
                    tokens, gap["start"], gap["end"] - gap["start"]
                ),
            )
        )

    clean_tokens = let(
        matches(text, f"[^{ASCII_SEPARATORS}]+[{ASCII_SEPARATORS}]*"), exclude_spans
    )
    return F.concat(
        F.regexp_extract(text, f"^[{ASCII_SEPARATORS}]*", 0),
        F.array_join(clean_tokens, ""),
    )
