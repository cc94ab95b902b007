"""Streaming jobs that upsert result corrections and incrementally update each team's form."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from goalcast.columns import TEAM_SEASON_KEYS
from goalcast.functions.football import WIN_POINTS, points
from goalcast.functions.numbers import rounded_ratio
from goalcast.operators.history import RECENT_MATCHES
from goalcast.operators.results import explode_by_team, filter_played_matches
from goalcast.plans.results import merge_updates, open_results_table
from goalcast.sources.keyed_table import KeyedTable
from goalcast.streaming.runner import Pace, for_each_batch

_TOTAL_COLUMNS = ("match_count", "goals_for", "goals_against")
_MATCH_COLUMNS = ("match_date", "match_id", "scored", "conceded")
_SUMMARY_SCHEMA = (
    "division string, season int, team string, match_count bigint, goals_for bigint, goals_against bigint, "
    "latest array<struct<match_date: date, match_id: bigint, scored: int, conceded: int>>"
)


def start_result_upserts(
    spark: SparkSession,
    results: str,
    updates: str,
    output: str,
    checkpoint: str,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Upsert incoming corrections into the results table, initializing it from the raw results on the first run.

    The table tracks the update applied to each match, so late, duplicate and replayed updates are handled safely.
    """
    table = open_results_table(spark, results, output)
    update_stream = pace.read(spark, updates, "result_updates")
    return for_each_batch(
        update_stream, lambda batch, _: merge_updates(table, batch), checkpoint, pace
    )


def _summary_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, output, _SUMMARY_SCHEMA, keys=TEAM_SEASON_KEYS)


def _summarize_matches(matches: DataFrame) -> DataFrame:
    """Compute totals and the most recent matches per team and season. Both are reduced before the shuffle."""
    team_matches = explode_by_team(matches)
    totals = team_matches.groupBy(*TEAM_SEASON_KEYS).agg(
        F.count("*"), F.sum("scored"), F.sum("conceded")
    )
    recency_window = Window.partitionBy(*TEAM_SEASON_KEYS).orderBy(
        F.desc("match_date"), F.desc("match_id")
    )
    recent_matches = (
        team_matches.withColumn("age", F.row_number().over(recency_window))
        .filter(F.col("age") <= RECENT_MATCHES)
        .groupBy(*TEAM_SEASON_KEYS)
        .agg(F.collect_list(F.struct(*_MATCH_COLUMNS)).alias("latest"))
    )
    return totals.toDF(*TEAM_SEASON_KEYS, *_TOTAL_COLUMNS).join(
        recent_matches, list(TEAM_SEASON_KEYS)
    )


def _merge_summaries(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Merge each incoming summary with the existing one for the same team and season.

    The merge is order-independent, so late-arriving results do not require rescanning
    the rest of the season.
    """
    previous = existing.select(
        *TEAM_SEASON_KEYS, F.struct(*_TOTAL_COLUMNS, "latest").alias("known")
    )
    combined_matches = F.concat("latest", F.coalesce("known.latest", F.array()))
    return incoming.join(previous, list(TEAM_SEASON_KEYS), "left").select(
        *TEAM_SEASON_KEYS,
        *[
            (F.col(name) + F.zeroifnull(f"known.{name}")).alias(name)
            for name in _TOTAL_COLUMNS
        ],
        F.slice(F.sort_array(combined_matches, asc=False), 1, RECENT_MATCHES).alias(
            "latest"
        ),
    )


def start_team_form(
    spark: SparkSession, results: str, output: str, checkpoint: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Incrementally update each team's season summary. Results may arrive out of order."""
    table = _summary_table(spark, output)

    def upsert_summaries(matches: DataFrame, tag: str) -> None:
        if not table.has_merged(tag):
            table.merge(
                _merge_summaries(
                    _summarize_matches(matches),
                    table.read(near=explode_by_team(matches)),
                ),
                tag,
            )

    match_stream = filter_played_matches(
        pace.read(spark, results, "match_results")
    ).dropDuplicates(["match_id"])
    return for_each_batch(match_stream, upsert_summaries, checkpoint, pace)


def read_team_form(spark: SparkSession, output: str) -> DataFrame:
    """Return each team's current goal averages and form, the features for its next fixture."""
    recent_match_count = F.size("latest")

    def sum_array(values: Column) -> Column:
        return F.aggregate(
            values, F.lit(0).cast("bigint"), lambda acc, value: acc + value
        )

    recent_points = sum_array(
        F.transform("latest", lambda match: points(match["scored"], match["conceded"]))
    )
    return (
        _summary_table(spark, output)
        .read()
        .select(
            *TEAM_SEASON_KEYS,
            "match_count",
            F.col("latest")[0]["match_date"].alias("last_date"),
            rounded_ratio(F.col("goals_for"), F.col("match_count")).alias(
                "scored_overall"
            ),
            rounded_ratio(F.col("goals_against"), F.col("match_count")).alias(
                "conceded_overall"
            ),
            rounded_ratio(sum_array(F.col("latest.scored")), recent_match_count).alias(
                "scored_l3"
            ),
            rounded_ratio(
                sum_array(F.col("latest.conceded")), recent_match_count
            ).alias("conceded_l3"),
            rounded_ratio(recent_points, WIN_POINTS * recent_match_count).alias(
                "form_l3"
            ),
        )
    )
