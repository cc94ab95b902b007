"""Track each model's daily error metrics as predictions and match results arrive.

A prediction and its result can arrive in either order, with unbounded delay. A stream-stream join would keep both
streams in state indefinitely, with all predictions for a match in one task. Instead, scores and pending predictions
are stored in tables. Each micro-batch reads only its own matches' buckets, and Spark can split skewed joins.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from goalcast.columns import SIDES
from goalcast.functions.numbers import is_finite
from goalcast.operators.estimates import side_goals
from goalcast.sources import versions
from goalcast.sources.keyed_table import KeyedTable
from goalcast.sources.scratch import cached
from goalcast.sources.tables import create_small_df, union_all
from goalcast.streaming.runner import Pace, for_each_batch

_DAILY_KEYS = ("model_version", "side", "scored_day")
_SUM_COLUMNS = ("predictions", "matched", "squared_error", "absolute_error")
_DAILY_KEY_SCHEMA = "model_version string, side string, scored_day date"
_DAILY_SCHEMA = f"{_DAILY_KEY_SCHEMA}, predictions bigint, matched bigint, squared_error double, absolute_error double"
_PENDING_SCHEMA = (
    f"batch_id bigint, match_id bigint, {_DAILY_KEY_SCHEMA}, prediction double"
)


def _read_daily_sums(spark: SparkSession, output: str) -> DataFrame:
    published = versions.list_published(spark, f"{output}/errors")
    if not published:
        return create_small_df(spark, [], _DAILY_SCHEMA)
    return spark.read.schema(_DAILY_SCHEMA).parquet(f"{published[-1].folder}/daily")


def _commit_batch(spark: SparkSession, output: str, batch: DataFrame, tag: str) -> None:
    """Atomically publish a micro-batch's updated daily sums and pending-prediction changes, then merge the changes."""
    errors_path = f"{output}/errors"
    pending = KeyedTable(
        spark,
        f"{output}/waiting",
        _PENDING_SCHEMA,
        ("match_id", "batch_id", "side"),
        ("match_id",),
    )
    if not versions.has_tag(spark, errors_path, tag):
        scores = KeyedTable(
            spark,
            f"{output}/scores",
            "match_id bigint, fthg int, ftag int",
            keys=("match_id",),
        )
        error = F.col("error")
        is_new = F.col("is_new").isNotNull()
        with cached(
            _join_predictions_to_scores(batch, scores, pending)
        ) as joined, versions.publishing(spark, errors_path, tag) as folder:
            changes = joined.filter(is_new == error.isNull()).select(
                *pending.columns, (~is_new).alias("deleted")
            )
            changes.write.parquet(f"{folder}/waiting_changes")
            batch_sums = joined.groupBy(*_DAILY_KEYS).agg(
                F.count("is_new"), F.count(error), F.sum(error**2), F.sum(F.abs(error))
            )
            sums = _read_daily_sums(spark, output).unionByName(
                batch_sums.toDF(*_DAILY_KEYS, *_SUM_COLUMNS)
            )
            sums.groupBy(*_DAILY_KEYS).agg(
                *[F.sum(name).alias(name) for name in _SUM_COLUMNS]
            ).write.parquet(f"{folder}/daily")
    if not pending.has_merged(tag):
        pending.merge(
            spark.read.parquet(
                f"{versions.find_by_tag(spark, errors_path, tag).folder}/waiting_changes"
            ),
            tag,
        )


def _join_predictions_to_scores(
    batch: DataFrame, scores: KeyedTable, pending: KeyedTable
) -> DataFrame:
    """Upsert the batch's scores; return new and newly matched pending predictions with `error` (null if unmatched)."""
    new_scores = batch.filter(F.col("side").isNull()).select(*scores.columns).distinct()
    scores.merge(new_scores)
    new_predictions = batch.filter(F.col("side").isNotNull()).select(
        *pending.columns, F.lit(True).alias("is_new")
    )
    joined_dfs = [
        new_predictions.join(scores.read(near=new_predictions), "match_id", "left"),
        pending.read(near=new_scores).join(new_scores, "match_id"),
    ]
    return union_all(joined_dfs).withColumn("error", F.col("prediction") - side_goals())


def start_error_monitor(
    spark: SparkSession,
    estimates: str,
    results: str,
    output: str,
    checkpoint: str,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Start a streaming query that joins predictions to results and maintains each model's daily error totals."""
    predictions = (
        pace.read(spark, estimates, "goal_estimates")
        .filter(is_finite("prediction") & F.col("side").isin(*SIDES))
        .withColumn("scored_day", F.to_date("scored_at"))
        .select("batch_id", "match_id", *_DAILY_KEYS, "prediction")
        .dropDuplicates(["batch_id", "match_id", "side"])
    )
    scores = pace.read(spark, results, "match_results").select(
        "match_id", "fthg", "ftag"
    )
    events = union_all([predictions, scores])
    return for_each_batch(
        events,
        lambda batch, tag: _commit_batch(spark, output, batch, tag),
        checkpoint,
        pace,
    )


def read_daily_errors(spark: SparkSession, output: str) -> DataFrame:
    """Return matched and pending prediction counts, RMSE and MAE per model version, side and scoring day."""
    return _read_daily_sums(spark, output).select(
        *_DAILY_KEYS,
        F.col("matched").alias("matched_count"),
        (F.col("predictions") - F.col("matched")).alias("waiting_count"),
        F.sqrt(F.try_divide("squared_error", "matched")).alias("rmse"),
        F.try_divide("absolute_error", "matched").alias("mae"),
    )
