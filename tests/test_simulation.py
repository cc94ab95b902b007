"""Tests for how season simulation trials are partitioned across tasks."""

from pyspark.sql import functions as F

from goalcast.operators import simulation
from goalcast.operators.ordering import GROUP_LIMIT_SETTING
from goalcast.sources.scratch import materialize
from tests.odd_rows import make_round_robin_matches
from tests.support import assert_same_rows, create_df


def chances(spark, num_trials: int):
    season_df = create_df(spark, "match_results", make_round_robin_matches(2, teams=6))
    scores = {"home_team_score": F.lit(1.5), "away_team_score": F.lit(1.1)}
    forecasts_df = season_df.filter("match_id % 2 = 0").withColumns(scores)
    return materialize(
        simulation.simulate_season(
            season_df.filter("match_id % 2 = 1 OR match_id > 50"),
            forecasts_df,
            num_trials,
        )
    )


def test_shuffle_size_does_not_grow_with_trial_count(spark, shuffled):
    chances(spark, 20)
    baseline_shuffle_size = sum(shuffled)
    chances(spark, 1000)
    assert sum(shuffled) - baseline_shuffle_size < 1.1 * baseline_shuffle_size


def test_probabilities_are_independent_of_batching_and_partitioning(
    spark, configure, monkeypatch
):
    unbatched_df = chances(spark, 100)
    assert unbatched_df.filter("title_chance > 0 AND title_chance < 1").count() > 2
    monkeypatch.setattr(simulation, "_DRAWS_PER_TASK", 500)
    configure({GROUP_LIMIT_SETTING: 30})
    assert_same_rows(chances(spark, 100), unbatched_df)
