"""Tests that approximate queries stay within their stated error bounds."""

import math
from bisect import bisect_left, bisect_right

from goalcast.columns import GOAL_AVERAGES
from goalcast.queries import evaluation, profiling, sql_parts
from tests.support import data_dir, read_rows, run_sql


def assert_near_quantile(
    value: float, sorted_values: list[float], quantile: float
) -> None:
    lower_rank = bisect_left(sorted_values, value)
    upper_rank = bisect_right(sorted_values, value)
    assert upper_rank > lower_rank
    assert (
        lower_rank <= (quantile + 0.001) * len(sorted_values) + 1
        and upper_rank >= (quantile - 0.001) * len(sorted_values) - 1
    )


def test_bin_edges(spark, odd_dir):
    for input_dir in (odd_dir, data_dir("sf0.01")):
        matches = {
            row["match_id"]: row for row in read_rows(input_dir, "training_matches")
        }.values()
        edges = {
            (row.feature_name, row.edge_no): row
            for row in profiling.feature_bin_edges(spark, input_dir).collect()
        }
        assert len(edges) == 16 * 31
        for name in GOAL_AVERAGES:
            values = sorted(
                row[name]
                for row in matches
                if row[name] is not None and math.isfinite(row[name])
            )
            for edge_no in range(1, 32):
                assert edges[name, edge_no].value_count == len(values)
                assert_near_quantile(
                    edges[name, edge_no].edge_value, values, edge_no / 32
                )


def test_error_quantiles(spark, odd_dir):
    exact_sql = f"""
        WITH {sql_parts.LABELLED_CTE}
        SELECT model_version, side, list_sort(list(abs(miss))) AS misses FROM labelled GROUP BY ALL"""
    for input_dir in (odd_dir, data_dir("sf0.1")):
        abs_errors = {
            (row["model_version"], row["side"]): row["misses"]
            for row in run_sql(input_dir, exact_sql).to_pylist()
        }
        rows = evaluation.error_quantiles(spark, input_dir).collect()
        percentiles = (50, 80, 90, 95, 99)
        assert sorted(row[:3] for row in rows) == sorted(
            (*key, percentile) for key in abs_errors for percentile in percentiles
        )
        for row in rows:
            assert row.match_count == len(abs_errors[row[:2]])
            assert_near_quantile(
                row.abs_error, abs_errors[row[:2]], row.percent_point / 100
            )


def test_team_counts(spark, odd_dir):
    exact_sql = """
        SELECT if(grouping(division) = 1, 'all', 'division') AS grain, division, min(season) AS first_season,
               max(season) AS last_season, count(DISTINCT team) AS team_count,
               count(DISTINCT (home_team, away_team)) FILTER (home_team || away_team IS NOT NULL) AS pairing_count
        FROM (SELECT *, unnest([home_team, away_team]) AS team FROM match_results) GROUP BY ROLLUP (division)"""
    for input_dir in (odd_dir, data_dir("sf0.1")):
        expected = {
            tuple(row.values())[:4]: row
            for row in run_sql(input_dir, exact_sql).to_pylist()
        }
        rows = profiling.approx_team_counts(spark, input_dir).collect()
        assert len(rows) == len(expected)
        for row in rows:
            for name in ("team_count", "pairing_count"):
                assert abs(row[name] - expected[row[:4]][name]) <= max(
                    2, 0.05 * expected[row[:4]][name]
                )
