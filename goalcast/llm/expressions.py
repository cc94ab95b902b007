"""Column expressions over the words and arrays of one document. All are subquadratic in the document's length."""

import json
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"\x20\x09-\x0D"
# Every ASCII character that is neither a letter nor a digit.
ASCII_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once however often `body` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def named_struct(**fields: Column) -> Column:
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Convert a nested Python value to an expression that Catalyst constant-folds into a single literal."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def split_on_whitespace(text: Column) -> Column:
    """Split text on ASCII whitespace, preserving case and punctuation."""
    return _split_on_space(F.regexp_replace(text, r"[\x09-\x0D]", " "))


def normalised_words(text: Column) -> Column:
    """Split text on ASCII separators and lowercase A-Z. Non-ASCII letters keep their case."""
    separators = "".join(
        character for character in map(chr, range(128)) if not character.isalnum()
    )
    normalised = F.translate(
        text,
        string.ascii_uppercase + separators,
        string.ascii_lowercase + " " * len(separators),
    )
    return _split_on_space(normalised)


def _split_on_space(text: Column) -> Column:
    """Split on spaces and drop empty tokens. Splitting on a literal character is three times as fast as a regex."""
    return F.array_remove(F.split(text, " "), "")


def index_range(count: Column) -> Column:
    """Return the indices 0 to `count` - 1, or an empty array if `count` isn't positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def slice_array(items: Column, start: Column, count: Column | int) -> Column:
    """Return up to `count` items from zero-based `start`. In a lambda, Spark's `slice` copies the whole array per call."""
    return F.transform(
        index_range(F.least(F.lit(count), F.size(items) - start)),
        lambda i: items[start + i],
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, such as a cumulative sum, doubling the stride on each pass (Hillis-Steele)."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(
            acc,
            lambda value, i: F.when(i < stride, value).otherwise(
                combine(acc[i - stride], value)
            ),
        )

    return let(
        values,
        lambda items: F.aggregate(
            index_range(F.ceil(F.log2(F.size(items))).cast("int")), items, scan_step
        ),
    )


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans, given as an array of structs with `start` and an exclusive `end`."""

    def merge_sorted(sorted_spans: Column, max_ends: Column) -> Column:
        group_starts = F.filter(
            index_range(F.size(sorted_spans)),
            lambda i: (i == 0) | (sorted_spans[i]["start"] > F.get(max_ends, i - 1)),
        )
        return let(
            F.array_append(group_starts, F.size(sorted_spans)),
            lambda bounds: F.transform(
                index_range(F.size(bounds) - 1),
                lambda i: named_struct(
                    start=sorted_spans[bounds[i]]["start"],
                    end=max_ends[bounds[i + 1] - 1],
                ),
            ),
        )

    return let(
        F.sort_array(
            F.transform(
                spans, lambda span: named_struct(start=span["start"], end=span["end"])
            )
        ),
        lambda sorted_spans: let(
            prefix_scan(sorted_spans["end"], F.greatest),
            lambda max_ends: merge_sorted(sorted_spans, max_ends),
        ),
    )


def span_gaps(spans: Column, length: Column) -> Column:
    """Return the n + 1 gaps before, between and after n sorted spans, over the range 0 to `length`."""
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], length)
    return F.zip_with(
        starts,
        ends,
        lambda start, end: named_struct(start=start, end=F.greatest(start, end)),
    )


def total_length(spans: Column) -> Column:
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
