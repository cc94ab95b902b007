"""Rule-based quality filtering as a short-circuit cascade.

Each rule's cost and rejection rate are profiled on a sample, and the rules then run on all documents in descending
order of rejections per second. Evaluation stops at the first rule that rejects a document, so later measures are
never computed for it. Rule order affects the cost and which rule is reported, but never whether a document is kept.
"""

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goalcast.llm.corpus import text_or_empty, with_struct_fields
from goalcast.llm.expressions import (
    WHITE_SPACE,
    index_range,
    let,
    matches,
    normalised_words,
    named_struct,
    split_on_whitespace,
)
from goalcast.sources.scratch import cached

SAMPLE_ROWS = 2_000
REPEAT_WINDOW = 5
# Common English insults. A single match may be a quotation or a literal use, so the rule requires at least two.
INSULTS = "dumb idiot idiots imbecile loser losers moron morons pathetic scum stupid trash worthless".split()

_CLOCK_NOISE_SECONDS = 0.005


def _count_characters(text: Column, character_class: str) -> Column:
    return F.length(F.array_join(matches(text, f"{character_class}+"), ""))


def _non_blank_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]"))


def _count_duplicates(items: Column) -> Column:
    return F.size(items) - F.size(F.array_distinct(items))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once in the text. Skip the sort if there are none."""

    def duplicate_ngram_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                F.get(sorted_ngrams, i - 1)["window"],
                F.get(sorted_ngrams, i + 1)["window"],
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda total, count: total + count)

    def count_from_ngrams(ngrams: Column) -> Column:
        sorted_ngrams = F.sort_array(
            F.transform(ngrams, lambda ngram, i: named_struct(window=ngram, start=i))
        )
        return F.when(_count_duplicates(ngrams) == 0, 0).otherwise(
            let(let(sorted_ngrams, duplicate_ngram_starts), count_covered_words)
        )

    def ngram_at(i: Column) -> Column:
        return F.concat(
            words[i],
            *[
                part
                for k in range(1, REPEAT_WINDOW)
                for part in (F.lit(" "), words[i + k])
            ],
        )

    return let(
        F.transform(index_range(F.size(words) - REPEAT_WINDOW + 1), ngram_at),
        count_from_ngrams,
    )


# Measures available to rules, each computed from a text and its words.
MEASURES: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: F.size(words),
    "word_chars": lambda text, words: F.length(F.array_join(words, "")),
    "n_symbols": lambda text, words: _count_characters(text, "[#*$%&|<>]"),
    "n_digits": lambda text, words: _count_characters(text, "[0-9]"),
    "n_capitals": lambda text, words: _count_characters(text, r"\p{Lu}"),
    "n_lines": lambda text, words: F.size(_non_blank_lines(text)),
    "n_dup_lines": lambda text, words: let(_non_blank_lines(text), _count_duplicates),
    "n_repeat_words": lambda text, words: _count_repeated_words(words),
    "n_insults": lambda text, words: F.size(
        F.array_intersect(normalised_words(text), F.lit(INSULTS))
    ),
}

MeasureLookup = Callable[[str], Column]


@dataclass(frozen=True)
class Rule:
    """A named rejection predicate. `rejects` takes a function that looks up a measure by name."""

    name: str
    rejects: Callable[[MeasureLookup], Column]


@dataclass(frozen=True)
class RuleProfile:
    rule: Rule
    rejected_share: float
    seconds: float


BASE_RULES = (
    Rule("too_short", lambda measure: measure("n_words") < 10),
    Rule(
        "repeated_words",
        lambda measure: 100 * measure("n_repeat_words") > 20 * measure("n_words"),
    ),
)
RULES = (
    *BASE_RULES,
    Rule(
        "repeated_lines",
        lambda measure: 100 * measure("n_dup_lines") > 30 * measure("n_lines"),
    ),
    Rule("symbols", lambda measure: 10 * measure("n_symbols") > measure("n_words")),
    Rule("short_words", lambda measure: measure("word_chars") < 2 * measure("n_words")),
    Rule("long_words", lambda measure: measure("word_chars") > 20 * measure("n_words")),
    Rule("digits", lambda measure: 2 * measure("n_digits") > measure("word_chars")),
    Rule("shouting", lambda measure: 2 * measure("n_capitals") > measure("word_chars")),
    Rule("insults", lambda measure: measure("n_insults") >= 2),
)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add `kept`, `rejected_by` (the first rejecting rule, or null) and each measure named in `report`.

    Reported measures are precomputed for every document, so rules reuse them at no extra cost. About `sample_rows`
    documents are sampled to order the rules. Each row is evaluated on its text alone, so duplicate rows and null ids
    pass through. Null text is treated as empty, which is too short. Existing columns with these names are replaced.
    """
    return run_cascade(
        docs,
        [profile.rule for profile in profile_rules(docs, rules, report, sample_rows)],
        report,
    )


def run_cascade(
    docs: DataFrame, ordered_rules: Sequence[Rule], report: Sequence[str] = ()
) -> DataFrame:
    """Like `evaluate_quality`, but apply the rules in the given order, e.g. from an earlier profiling run."""

    def build_result(precomputed: Column) -> Column:
        reported_measures = {name: precomputed[name] for name in report}
        return let(
            _first_rejection(precomputed, ordered_rules, report),
            lambda rule_name: named_struct(
                **reported_measures, kept=rule_name.isNull(), rejected_by=rule_name
            ),
        )

    return with_struct_fields(docs, let(_precompute_measures(report), build_result))


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Return the rows of `docs` that pass every rule, unchanged."""
    ordered_rules = [
        profile.rule for profile in profile_rules(docs, rules, (), sample_rows)
    ]
    return docs.filter(
        let(
            _precompute_measures(()),
            lambda precomputed: _first_rejection(
                precomputed, ordered_rules, ()
            ).isNull(),
        )
    )


def profile_rules(
    docs: DataFrame,
    rules: Sequence[Rule],
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> list[RuleProfile]:
    """Return each rule's rejection rate and run time on a sample, sorted by descending rejections per second."""
    texts = docs.select("text")
    sample = texts.sample(min(1.0, sample_rows / max(texts.count(), 1)), seed=0)
    with cached(
        sample.select(_precompute_measures(report).alias("known")).hint("rebalance")
    ) as cached_sample:
        cached_sample.count()
        measure = _make_measure_lookup(F.col("known"), report)
        _, overhead = _profile_condition(cached_sample, F.size("known.words") > 0)
        trials = [
            (rule, *_profile_condition(cached_sample, rule.rejects(measure)))
            for rule in rules
        ]
    profiles = [
        RuleProfile(rule, rate, max(elapsed - overhead, _CLOCK_NOISE_SECONDS))
        for rule, rate, elapsed in trials
    ]
    return sorted(
        profiles,
        key=lambda profile: (
            -profile.rejected_share / profile.seconds,
            profile.seconds,
        ),
    )


def _profile_condition(sample: DataFrame, condition: Column) -> tuple[float, float]:
    """Return the fraction of rows matching `condition` and the seconds taken to evaluate it in one wave of tasks."""
    cores = sample.sparkSession.sparkContext.defaultParallelism
    match_rate = sample.coalesce(cores).agg(F.avg(F.when(condition, 1).otherwise(0)))
    start_time = time.perf_counter()
    return match_rate.collect()[0][0] or 0.0, time.perf_counter() - start_time


def _precompute_measures(report: Sequence[str]) -> Column:
    """Build the struct of text, words and reported measures computed for every document before any rule runs."""
    text = text_or_empty()
    return let(
        split_on_whitespace(text),
        lambda words: named_struct(
            text=text,
            words=words,
            **{name: MEASURES[name](text, words).cast("long") for name in report},
        ),
    )


def _make_measure_lookup(precomputed: Column, report: Sequence[str]) -> MeasureLookup:
    return lambda name: (
        precomputed[name]
        if name in report
        else MEASURES[name](precomputed["text"], precomputed["words"]).cast("long")
    )


def _first_rejection(
    precomputed: Column, rules: Sequence[Rule], report: Sequence[str]
) -> Column:
    """Return the first rejecting rule's name, or null. `coalesce` short-circuits, so later rules aren't evaluated."""
    measure = _make_measure_lookup(precomputed, report)
    return F.coalesce(
        *[F.when(rule.rejects(measure), rule.name) for rule in rules],
        F.lit(None).cast("string"),
    )
