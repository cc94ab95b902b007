"""Tests that physical plans stay efficient on large and skewed inputs."""

import re

import pytest
from pyspark.sql import DataFrame

from goalcast.operators.features import build_match_features, compute_promoted_flags
from goalcast.operators.ordering import GROUP_LIMIT_SETTING
from goalcast.operators.results import get_latest_updates
from goalcast.operators.vocabulary import index_column
from goalcast.queries import evaluation, features, ingest, scoring
from goalcast.sources.tables import read_table
from tests.support import data_dir


def final_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@pytest.fixture
def as_if_large(configure):
    """Simulate large tables by disabling automatic broadcast joins and scaling down the skew thresholds."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1000,
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1000,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.maxMetadataStringLength": 2000,
        }
    )


def test_history_uses_two_shuffles_one_sort_and_column_pruning(spark, as_if_large):
    plan = final_plan(features.form_overall(spark, data_dir("sf0.001")))
    assert plan.count("Exchange hashpartitioning") == 2 and plan.count("Sort [") == 1
    assert (
        "GreaterThanOrEqual(fthg,0)" in plan
        and "odds" not in plan
        and "sum(" not in plan
    )


def test_promotion_flags_join_materialized_summary_without_extra_shuffle(
    spark, as_if_large
):
    plan = final_plan(
        build_match_features(read_table(spark, data_dir("sf0.001"), "match_results"))
    )
    assert plan.count("match_results.parquet") == 1
    window_to_join = plan[plan.index("SortMergeJoin") : plan.index("Window")]
    assert "Exchange" not in window_to_join


@pytest.mark.parametrize(
    "query", [ingest.csv_scan, ingest.json_fixture_scan, scoring.request_validation]
)
def test_parsing_stays_in_the_jvm_and_shuffles_once(spark, as_if_large, query):
    plan = final_plan(query(spark, data_dir("sf0.001")))
    assert "Python" not in plan and plan.count("Exchange hashpartitioning") == 1
    assert not re.search(r"Filter .*(from_json|split\()", plan)


def test_largest_errors_apply_window_group_limit_before_shuffle(spark, as_if_large):
    assert re.search(
        r"WindowGroupLimit .*20, Partial",
        final_plan(evaluation.worst_misses(spark, data_dir("sf0.001"))),
    )


def test_joins_on_hot_team_key_use_skew_join(spark, as_if_large, configure):
    configure({GROUP_LIMIT_SETTING: 1000})
    results_df = spark.range(0, 12_000, 1, 8).selectExpr(
        "id AS match_id",
        "if(id % 10 = 0, 201819, 201920) AS season",
        "'VR3' AS division",
        "'01/08/19' AS match_date",
        "if(id % 5 > 0, 'TBC', string(id % 499)) AS home_team",
        "string(id % 991) AS away_team",
        "1 AS fthg",
        "0 AS ftag",
    )
    for df in (
        index_column(results_df, "home_team"),
        compute_promoted_flags(results_df),
        build_match_features(results_df),
    ):
        assert "SortMergeJoin(skew=true)" in final_plan(df)


def test_latest_updates_use_partial_aggregation_before_shuffle(spark, as_if_large):
    plan = final_plan(
        get_latest_updates(read_table(spark, data_dir("sf0.001"), "result_updates"))
    )
    (map_side_plan,) = plan.split("Exchange hashpartitioning")[1:]
    assert "partial_max_by" in map_side_plan.splitlines()[1]
