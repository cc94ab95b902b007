"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

Strict pattern matches are always redacted. Looser patterns generate additional, overlapping candidate spans, such as
a phone number without a country code or an address containing "[at]". Gradient-boosted trees score candidates by
format and context, and those that meet the calibrated threshold for their kind are included. All processing is
row-local and requires no shuffle.
"""

from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goalcast.llm.corpus import text_or_empty, with_struct_fields
from goalcast.llm.expressions import span_gaps, let, named_struct, prefix_scan
from goalcast.llm.pii_examples import generate_synthetic_examples
from goalcast.llm.pii_model import SpanModel, features, fit_span_model
from goalcast.llm.pii_patterns import (
    CANDIDATE_PATTERNS,
    PII_KINDS,
    STRICT_PATTERNS,
    find_all_pattern_matches,
    may_contain_pii,
)

_UTF32_BOM = "\ufeff".encode("utf-32-be")


@lru_cache(maxsize=1)
def default_span_model(spark: SparkSession) -> SpanModel:
    """Return a model trained on synthetic examples. It is corpus-independent, so it is fitted once per session."""
    return fit_span_model(generate_synthetic_examples(spark))


def detect_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add a `spans` array of (kind, start, end, strict, score), sorted by kind in `PII_KINDS` order, then by start.

    Offsets are zero-based code points with an exclusive end. Strict spans have score 1 and may overlap across kinds.
    Candidate spans nested in another span are dropped; for identical ranges, the highest-scoring one is kept.

    Detection depends only on each row's text, so duplicate rows and null ids pass through. Null text is treated as
    empty. An existing `spans` column is replaced.
    """

    def with_kind_name(span: Column) -> Column:
        return span.withField("kind", F.lit(list(PII_KINDS))[span["kind"]])

    return with_struct_fields(
        docs,
        named_struct(
            spans=F.transform(
                F.sort_array(_detect_spans(text_or_empty(), model)), with_kind_name
            )
        ),
    )


def redact_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each span that `detect_pii` finds in `text` with a tag such as `[EMAIL]`, keeping all rows.

    Nested spans do not get their own tag. Null text stays null, and other columns are unchanged.
    """
    text = F.col("text")

    def redact(spans: Column) -> Column:
        return F.when(F.size(spans) == 0, text).otherwise(
            _replace_spans_with_tags(text, spans)
        )

    return docs.withColumn(
        "text",
        let(
            _drop_nested_spans(
                _detect_spans(text_or_empty(), model), keep_strict=False
            ),
            redact,
        ),
    )


def _detect_spans(text: Column, model: SpanModel) -> Column:
    def to_span(match: Column, strict: bool, score: Column) -> Column:
        return named_struct(
            kind=match["kind"],
            start=match["start"],
            end=match["end"],
            strict=F.lit(strict),
            score=score,
        )

    strict_spans = F.transform(
        find_all_pattern_matches(text, STRICT_PATTERNS),
        lambda match: to_span(match, True, F.lit(1.0)),
    )
    scored_spans = F.transform(
        find_all_pattern_matches(text, CANDIDATE_PATTERNS),
        lambda match: to_span(match, False, let(features(match), model.score)),
    )
    accepted_spans = F.filter(
        scored_spans,
        lambda span: span["score"] >= F.lit(list(model.thresholds))[span["kind"]],
    )
    spans = _drop_nested_spans(F.concat(strict_spans, accepted_spans), keep_strict=True)
    return F.when(may_contain_pii(text), spans).otherwise(F.array())


def _drop_nested_spans(spans: Column, keep_strict: bool) -> Column:
    """Sort spans by start and drop those contained in an earlier span, except strict spans if `keep_strict` is set.

    Ties prefer longer spans, then strict spans, then higher scores.
    """

    def with_sort_key(span: Column) -> Column:
        return named_struct(
            start=span["start"],
            short=-span["end"],
            loose=~span["strict"],
            poor=-span["score"],
            span=span,
        )

    def drop_nested(sorted_spans: Column, max_ends: Column) -> Column:
        return F.filter(
            sorted_spans,
            lambda span, i: (i == 0)
            | (span["end"] > F.get(max_ends, i - 1))
            | (span["strict"] & keep_strict),
        )

    return let(
        F.sort_array(F.transform(spans, with_sort_key))["span"],
        lambda sorted_spans: let(
            prefix_scan(sorted_spans["end"], F.greatest),
            lambda max_ends: drop_nested(sorted_spans, max_ends),
        ),
    )


def _replace_spans_with_tags(text: Column, spans: Column) -> Column:
    """Replace each span with the tag for its kind.

    Slices are taken from UTF-32 bytes for constant-time indexing; each string slice would scan up to its offset.
    """
    tags = F.lit([f"[{kind.upper()}]" for kind in PII_KINDS])

    def build_segment(utf32: Column, gap: Column, span: Column) -> Column:
        gap_bytes = F.substring(
            utf32, 4 * gap["start"] + 1, 4 * (gap["end"] - gap["start"])
        )
        return F.concat_ws(
            "",
            F.decode(F.concat(F.lit(_UTF32_BOM), gap_bytes), "UTF-32"),
            tags[span["kind"]],
        )

    return let(
        F.encode(text, "UTF-32"),
        lambda utf32: F.array_join(
            F.zip_with(
                span_gaps(spans, F.length(text)),
                spans,
                lambda g, s: build_segment(utf32, g, s),
            ),
            "",
        ),
    )
