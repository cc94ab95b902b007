"""Gradient-boosted trees that classify candidate spans as PII or non-PII based on format and context.

MLlib fits the trees on a bounded sample of annotated texts. The trees are then compiled into one CASE-based
expression, so candidates are scored within their document's row without a shuffle.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goalcast.llm.corpus import text_or_empty
from goalcast.llm.expressions import matches
from goalcast.llm.pii_patterns import (
    CANDIDATE_PATTERNS,
    PII_KINDS,
    extract_digits,
    find_all_pattern_matches,
    largest_number,
    luhn_remainder,
)
from goalcast.sources.scratch import materialize

MAX_EXAMPLES = 20_000
FALSE_NEGATIVE_COST = 3.0

# Context keywords that typically precede PII and non-PII values, respectively.
_PII_KEYWORDS = "amex call card client contact fax host ip mail mastercard mobile phone reach tel visa write"
_NON_PII_KEYWORDS = "build id invoice isbn item order price ref serial timestamp total tracking version visit"


@dataclass(frozen=True)
class Split:
    feature: int
    threshold: float
    low: "Split | float"
    high: "Split | float"


@dataclass(frozen=True)
class SpanModel:
    """A tree ensemble whose leaf values sum to a candidate's log odds, with a redaction threshold per PII kind."""

    trees: tuple[Split | float, ...]
    thresholds: tuple[float, ...] = (0.5,) * len(PII_KINDS)

    def score(self, values: Column) -> Column:
        """Return a score from 0 to 1 for a candidate's feature values (see `features`)."""

        def to_expr(node: Split | float) -> Column:
            if isinstance(node, float):
                return F.lit(node)
            return F.when(
                values[node.feature] <= node.threshold, to_expr(node.low)
            ).otherwise(to_expr(node.high))

        return 1 / (1 + F.exp(-sum(to_expr(tree) for tree in self.trees)))


def features(candidate: Column) -> Column:
    """Extract the model features of a candidate from `find_pattern_matches` as an array of doubles."""
    value = candidate["value"]
    before = F.lower(candidate["before"])
    after = candidate["after"]

    def preceded_by(keywords: str) -> Column:
        return before.rlike(
            rf"\b(?:{keywords.replace(' ', '|')})\b\W*(?:\w+\W+){{0,2}}$"
        )

    format_features = [
        *[candidate["kind"] == kind for kind in range(len(PII_KINDS))],
        *[
            F.size(matches(value, regex))
            for regex in ("[0-9]", "[0-9]+", "[A-Za-z]", "[.]", ":", "[ -]")
        ],
        F.length(F.regexp_extract(value, "[0-9]+", 0)),
        luhn_remainder(extract_digits(value)) == 0,
        F.coalesce(largest_number(value) <= 255, F.lit(False)),
        *[
            value.rlike(regex)
            for regex in (
                r"^[+(0]",
                r"@|[\[(]at| dot ",
                r"[a-z]{2}$",
                r"\b(?:19|20)[0-9]{2}\b",
            )
        ],
    ]
    context_features = [
        preceded_by(_PII_KEYWORDS),
        preceded_by(_NON_PII_KEYWORDS),
        before.rlike(r"\w\z") | after.rlike(r"^\w"),
    ]
    return F.array(
        *[feature.cast("double") for feature in format_features + context_features]
    )


def fit_span_model(
    annotated: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    miss_cost: float = FALSE_NEGATIVE_COST,
    num_trees: int = 10,
    max_depth: int = 5,
) -> SpanModel:
    """Fit a model on `text` and `spans` (kind, start, end), using at most `max_examples` texts sampled by hash.

    A candidate is labelled positive if it exactly matches an annotated span. A quarter of the texts are held out to
    calibrate a minimum-cost threshold per kind, where a false negative costs `miss_cost` times a false positive.
    """
    candidates = materialize(
        label_candidates(annotated.orderBy(F.xxhash64("text")).limit(max_examples))
    )
    train_df = candidates.filter("not held_out").select(
        "label", array_to_vector("values").alias("features")
    )
    if train_df.isEmpty():
        raise ValueError("the annotated texts hold no candidate spans to learn from")
    gbt_model = GBTClassifier(
        maxIter=num_trees,
        maxDepth=max_depth,
        stepSize=0.5,
        minInstancesPerNode=5,
        seed=0,
    ).fit(train_df)
    # MLlib's margin is half the log odds.
    weighted_trees = zip(gbt_model.trees, gbt_model.treeWeights)
    model = SpanModel(
        tuple(
            _parse_tree(iter(tree.toDebugString.splitlines()[1:]), 2 * w)
            for tree, w in weighted_trees
        )
    )
    scored = (
        candidates.filter("held_out")
        .select("kind", model.score(F.col("values")), "label")
        .collect()
    )
    by_kind = [
        [(score, label) for row_kind, score, label in scored if row_kind == kind]
        for kind in range(len(PII_KINDS))
    ]
    return SpanModel(
        model.trees,
        tuple(calibrate_threshold(predictions, miss_cost) for predictions in by_kind),
    )


def label_candidates(annotated: DataFrame) -> DataFrame:
    """Return each candidate's kind, feature `values` and `label`, and whether its text is `held_out`."""
    candidate = F.col("candidate")

    def matches_candidate(span: Column) -> Column:
        same_offsets = (span["start"] == candidate["start"]) & (
            span["end"] == candidate["end"]
        )
        return same_offsets & (
            span["kind"] == F.lit(list(PII_KINDS))[candidate["kind"]]
        )

    return annotated.withColumn(
        "candidate",
        F.explode(find_all_pattern_matches(text_or_empty(), CANDIDATE_PATTERNS)),
    ).select(
        candidate["kind"].alias("kind"),
        features(candidate).alias("values"),
        F.exists("spans", matches_candidate)
        .eqNullSafe(True)
        .cast("double")
        .alias("label"),
        (F.crc32("text") % 4 == 0).alias("held_out"),
    )


def calibrate_threshold(
    predictions: Sequence[tuple[float, float]], miss_cost: float
) -> float:
    """Return the minimum-cost threshold for (score, label) pairs, midway between adjacent scores, or 0.5 if empty."""
    ordered = [(0.0, 0.0), *sorted(predictions), (1.0, 1.0)]
    cost, candidates = 0.0, []
    for (score, label), (next_score, _) in zip(ordered, ordered[1:]):
        cost += miss_cost if label else -1
        if next_score > score:
            candidates.append((cost, (score + next_score) / 2))
    return min(candidates)[1]


def _parse_tree(lines: Iterator[str], weight: float) -> Split | float:
    """Parse a tree from MLlib's debug string: a leaf, or an `If` line, a subtree, an `Else` line and a subtree."""
    line = next(lines).strip()
    if line.startswith("Predict:"):
        return weight * float(line.removeprefix("Predict:"))
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left_subtree = _parse_tree(lines, weight)
    next(lines)
    return Split(
        int(feature), float(threshold), left_subtree, _parse_tree(lines, weight)
    )
