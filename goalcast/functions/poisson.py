"""Match outcome probabilities, modelling each side's goals as an independent Poisson variable."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from goalcast.functions.football import RESULT_CODES

MAX_EXPECTED_GOALS = 20


def _clamp_probability(value: Column) -> Column:
    return F.greatest(F.lit(0.0), F.least(value, F.lit(1.0)))


def result_probabilities(home_mean: Column, away_mean: Column) -> Column:
    """Return a struct of `home_chance`, `draw_chance` and `away_chance` for means from 0 to `MAX_EXPECTED_GOALS`.

    A single pass over the goal counts k sums P(one side scores exactly k and the other fewer), so the cost
    is linear in the number of counts and no scoreline matrix is built. The sum is truncated once the
    remaining tail probability is below 1e-15.
    """
    max_mean = F.greatest(home_mean, away_mean)
    num_steps = F.ceil(max_mean + 8 * F.sqrt(max_mean) + 11)

    def build_struct(**fields: Column) -> Column:
        return F.struct(*[value.alias(name) for name, value in fields.items()])

    def update_state(acc: Column, next_count: Column) -> Column:
        return build_struct(
            home_exactly=acc.home_exactly * home_mean / next_count,
            away_exactly=acc.away_exactly * away_mean / next_count,
            home_fewer=acc.home_fewer + acc.home_exactly,
            away_fewer=acc.away_fewer + acc.away_exactly,
            home=acc.home + acc.home_exactly * acc.away_fewer,
            draw=acc.draw + acc.home_exactly * acc.away_exactly,
            away=acc.away + acc.away_exactly * acc.home_fewer,
        )

    def finish(acc: Column) -> Column:
        return build_struct(
            **{
                f"{market}_chance": _clamp_probability(acc[market])
                for market in RESULT_CODES
            }
        )

    initial_sums = dict.fromkeys(
        ("home_fewer", "away_fewer", "home", "draw", "away"), F.lit(0.0)
    )
    initial_state = build_struct(
        home_exactly=F.exp(-home_mean), away_exactly=F.exp(-away_mean), **initial_sums
    )
    return F.aggregate(
        F.sequence(F.lit(1), num_steps), initial_state, update_state, finish
    )


def over_2_5_probability(home_mean: Column, away_mean: Column) -> Column:
    """Return the probability of three or more total goals. A sum of independent Poisson variables is also Poisson."""
    mean = home_mean + away_mean
    return _clamp_probability(1 - F.exp(-mean) * (1 + mean + mean * mean / 2))


def brier_score(probabilities: Column, result: Column) -> Column:
    """Return the summed squared error of a struct of three probabilities against the actual result; 0 is perfect."""
    return sum(
        (probabilities[f"{market}_chance"] - (result == code).cast("double")) ** 2
        for market, code in RESULT_CODES.items()
    )
