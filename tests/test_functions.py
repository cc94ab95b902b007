"""Tests for column expressions, checked against exact arithmetic and MLlib."""

import math
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest

from goalcast.functions.dates import parse_match_date
from goalcast.functions.numbers import round_score, rounded_ratio
from goalcast.functions.poisson import over_2_5_probability, result_probabilities
from goalcast.functions.splits import assign_fold, split_name
from goalcast.queries.encoding import train_test_split
from goalcast.sources.tables import create_small_df
from tests.odd_rows import BAD_DATES
from tests.support import data_dir, read_rows


def evaluate(spark, values, sql_type, expression) -> list:
    return [
        row[0]
        for row in create_small_df(spark, [(v,) for v in values], f"x {sql_type}")
        .select(expression)
        .collect()
    ]


def test_parses_only_valid_dates_with_two_or_four_digit_years(spark):
    valid_dates = {
        "31/08/2019": date(2019, 8, 31),
        "31/08/19": date(2019, 8, 31),
        "29/02/00": date(2000, 2, 29),
        "01/01/99": date(2099, 1, 1),
        "05/10/1582": date(1582, 10, 5),
        "01/01/0019": date(19, 1, 1),
    }
    invalid_dates = [
        *BAD_DATES,
        "29/02/1900",
        "01/13/19",
        "01/01/0000",
        "01/01/20190",
        "٠١/٠٨/١٩",
        "01-08-19",
    ]
    parsed = evaluate(
        spark, [*valid_dates, *invalid_dates], "string", parse_match_date("x")
    )
    assert parsed == [*valid_dates.values(), *[None] * len(invalid_dates)]


def test_rounded_ratio_rounds_exact_quotient_half_to_even(spark):
    pairs_df = spark.range(400 * 201).selectExpr(
        "id % 400 AS total", "id DIV 400 AS matches"
    )
    for total, count, ratio in pairs_df.withColumn(
        "ratio", rounded_ratio(pairs_df.total, pairs_df.matches)
    ).collect():
        assert ratio == (float(round(Fraction(total, count), 2)) if count else None)


def test_round_score_rounds_shortest_decimal_repr_half_up(spark):
    scores = [n / 1000 for n in range(-50, 4000, 5)]
    expected = [
        float(Decimal(repr(score)).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for score in scores
    ]
    assert (
        evaluate(spark, [*scores, math.nan, math.inf, None], "double", round_score("x"))
        == expected + [None] * 3
    )


def test_poisson_probabilities_match_sum_over_all_scorelines(spark):
    means = [0.0, 1e-9, 0.3, 1.5, 7.0, 20.0]
    df = create_small_df(
        spark,
        [(home, away) for home in means for away in means],
        "home double, away double",
    )
    actual_df = df.select(
        "*",
        result_probabilities(df.home, df.away),
        over_2_5_probability(df.home, df.away),
    )
    for home, away, result_probs, over_prob in actual_df.collect():
        home_pmf, away_pmf = (
            [math.exp(-mean) * mean**k / math.factorial(k) for k in range(100)]
            for mean in (home, away)
        )
        grid = [
            (h, a, home_pmf[h] * away_pmf[a]) for h in range(100) for a in range(100)
        ]
        expected = [
            sum(prob for h, a, prob in grid if (h > a) - (h < a) == sign)
            for sign in (1, 0, -1)
        ]
        assert list(result_probs) == pytest.approx(expected, abs=1e-13)
        assert over_prob == pytest.approx(
            sum(prob for h, a, prob in grid if h + a >= 3), abs=1e-13
        )
        assert all(0 <= prob <= 1 for prob in (*result_probs, over_prob))


def test_split_depends_only_on_key_and_seed(spark):
    def collect_splits(df, **options) -> dict:
        return dict(df.select("match_id", split_name(**options)).collect())

    matches_df = spark.range(5000).toDF("match_id")
    baseline = collect_splits(matches_df)
    assert (
        collect_splits(matches_df.where("match_id > 3000").repartition(5)).items()
        <= baseline.items()
    )
    assert collect_splits(matches_df, seed=1) != baseline
    names = list(
        collect_splits(
            matches_df, weights={"a": 2, "never": 0, "b": 1, "c": 1}
        ).values()
    )
    assert [names.count(name) for name in ("a", "never", "b", "c")] == pytest.approx(
        [2500, 0, 1250, 1250], rel=0.08
    )
    with pytest.raises(ValueError, match="weights"):
        split_name(weights={"train": -1, "test": 2})


def test_folds_are_balanced_within_training_split(spark):
    train_df = spark.range(20_000).toDF("match_id").where(split_name() == "train")
    fold_sizes = dict(train_df.groupBy(assign_fold(42, 3)).count().collect())
    assert fold_sizes == pytest.approx(dict.fromkeys(range(3), 14_000 / 3), rel=0.04)


def test_train_test_split_is_70_30_per_season_and_division(spark):
    splits_pdf = train_test_split(spark, data_dir("sf0.01")).toPandas()
    source_rows = read_rows(data_dir("sf0.01"), "training_matches")
    assert sorted(splits_pdf.match_id) == sorted(
        {row["match_id"] for row in source_rows}
    )
    for group in [
        splits_pdf,
        *(
            group
            for key in ("season", "division")
            for _, group in splits_pdf.groupby(key)
        ),
    ]:
        assert (
            abs((group.split_name == "train").sum() - 0.7 * len(group))
            <= 2.5 * math.sqrt(len(group)) + 1
        )
