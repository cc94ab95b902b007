"""Tests for the data shuffled during feature computation."""

from pathlib import Path

from goalcast.operators.features import build_match_features
from tests.odd_rows import result
from tests.support import create_df


def test_shuffle_preserves_means_of_any_magnitude(spark):
    goals = [0, 40, 41, 2**31 - 1]
    rows = [
        result(2 * n + day, day, f"H{n}", f"A{n}", count, 1)
        for n, count in enumerate(goals)
        for day in (0, 1)
    ]
    feature_rows = (
        build_match_features(create_df(spark, "match_results", rows))
        .orderBy("match_id")
        .collect()
    )
    assert [row.home_scored_overall for row in feature_rows] == [
        mean for count in goals for mean in (None, count)
    ]
    assert [row.home_conceded_overall for row in feature_rows] == [None, 1] * len(goals)
