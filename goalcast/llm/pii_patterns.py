"""Regex patterns for PII: strict patterns whose matches are always accepted, and loose ones that generate candidates.

Quantifiers are possessive or bounded to avoid catastrophic backtracking and stack overflows on long inputs.
"""

from collections.abc import Callable
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from goalcast.llm.expressions import (
    index_range,
    let,
    matches,
    named_struct,
    prefix_scan,
)

PII_KINDS = ("email", "ip", "card", "phone")

_CONTEXT_CHARS = 32


@dataclass(frozen=True)
class Pattern:
    kind: str
    regex: str
    valid: Callable[[Column], Column] = lambda value: F.lit(True)


def extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def luhn_remainder(digits: Column) -> Column:
    """Return the Luhn checksum modulo 10, which is 0 if the check digit is valid."""

    def weight_digit(reversed_digits: Column, i: Column) -> Column:
        product = (F.ascii(F.substring(reversed_digits, i + 1, 1)) - ord("0")) * (
            1 + i % 2
        )
        return F.when(product > 9, product - 9).otherwise(product)

    def compute_checksum(reversed_digits: Column) -> Column:
        return F.aggregate(
            index_range(F.length(reversed_digits)),
            F.lit(0),
            lambda acc, i: acc + weight_digit(reversed_digits, i),
        )

    return let(F.reverse(digits), compute_checksum) % 10


def largest_number(value: Column) -> Column:
    return F.array_max(matches(value, "[0-9]+").cast("array<double>"))


def _is_valid_card_number(value: Column) -> Column:
    return let(
        extract_digits(value),
        lambda digits: F.length(digits).between(16, 19) & (luhn_remainder(digits) == 0),
    )


STRICT_PATTERNS = (
    Pattern(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    Pattern(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda value: largest_number(value) <= 255,
    ),
    Pattern("card", r"[0-9](?:[ -]?[0-9])++", _is_valid_card_number),
    Pattern(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(extract_digits(value)).between(8, 15),
    ),
)

_MAILBOX = r"(?<![\p{L}\w.%+-])[\p{L}\w.%+-]{1,64}+"
_DOMAIN_LABEL = r"[\w-]{1,63}+"
_AT = r"(?: ?@ ?| ?[\[(]at[\])] ?| at )"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?| dot )"
CANDIDATE_PATTERNS = (
    Pattern(
        "email", f"{_MAILBOX}{_AT}{_DOMAIN_LABEL}(?:{_DOT}{_DOMAIN_LABEL}){{1,5}}+"
    ),
    Pattern("ip", r"(?<![0-9])[0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3}(?![0-9])"),
    Pattern("ip", r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}"),
    Pattern("card", r"(?<![0-9])[0-9]{12,19}(?![0-9])"),
    Pattern("card", r"(?<![0-9])[0-9]{4}(?:[ .-][0-9]{3,6}){2,3}(?![0-9])"),
    Pattern("phone", r"(?<![0-9])\+?\(?[0-9](?:[ ()./-]{0,2}[0-9]){6,14}(?![0-9])"),
)


def may_contain_pii(text: Column) -> Column:
    """Apply a cheap prefilter so plain prose skips pattern matching. True for every text that any pattern matches."""
    return text.rlike(r"[0-9@:\[(]") | text.rlike(rf" at {_DOMAIN_LABEL}{_DOT}[\w-]")


def find_pattern_matches(text: Column, pattern: Pattern) -> Column:
    """Return the valid leftmost matches as structs of kind (index in `PII_KINDS`), start, end, value, before and after.

    Offsets are zero-based code points, computed from the cumulative lengths of the matches and the gaps between them.
    """

    def build_spans(values: Column, gaps: Column) -> Column:
        ends = prefix_scan(
            F.transform(values, lambda value, i: F.length(gaps[i]) + F.length(value)),
            add,
        )
        return F.transform(
            ends,
            lambda end, i: named_struct(
                kind=F.lit(PII_KINDS.index(pattern.kind)),
                start=end - F.length(values[i]),
                end=end,
                value=values[i],
                before=F.right(gaps[i], F.lit(_CONTEXT_CHARS)),
                after=F.left(gaps[i + 1], F.lit(_CONTEXT_CHARS)),
            ),
        )

    def locate_matches(values: Column) -> Column:
        return let(
            F.when(F.size(values) > 0, F.split(text, pattern.regex)),
            lambda gaps: build_spans(values, gaps),
        )

    return F.filter(
        let(matches(text, pattern.regex), locate_matches),
        lambda span: pattern.valid(span["value"]),
    )


def find_all_pattern_matches(text: Column, patterns: tuple[Pattern, ...]) -> Column:
    return F.concat(*[find_pattern_matches(text, pattern) for pattern in patterns])
