"""Ordered computations over skewed groups that may be too large for one task.

A window function sends each group to a single task. These operators instead range-partition the rows into
similarly sized *slices* along the sort order, so a large group spans many tasks. Each slice is processed
independently, and only small aggregates are passed between slices.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from goalcast.sources.scratch import checkpoint_rows

SLICE_COLUMN = "_slice"
GROUP_LIMIT_SETTING = "spark.goalcast.maxGroupRows"
DEFAULT_GROUP_LIMIT = 250_000

_MAX_LISTED_GROUPS = 1_000


def group_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a single task may process."""
    return int(spark.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT)))


def detect_skewed_groups(
    df: DataFrame, keys: Sequence[str], limit: int, weight: Column | int = 1
) -> Column | None:
    """Return a predicate matching every group with more than `limit` rows, or None if there are none.

    Each row counts as `weight` rows, and only counts per key hash are shuffled. The predicate can also match
    smaller groups on a hash collision, and matches all rows if there are too many skewed groups to list.
    """
    key_hash = F.xxhash64(*keys)
    counts = df.groupBy(key_hash).agg(F.sum(F.lit(weight)).alias("count"))
    skewed = counts.filter(F.col("count") > limit).take(_MAX_LISTED_GROUPS + 1)
    if not skewed:
        return None
    return (
        key_hash.isin([row[0] for row in skewed])
        if len(skewed) <= _MAX_LISTED_GROUPS
        else F.lit(True)
    )


def with_range_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add `SLICE_COLUMN`, a range partition ID that is non-decreasing along `order_by` within each group.

    Spark samples the data to choose range bounds, so the result is checkpointed to keep the slices stable
    across later uses and retries after executor loss.
    """
    return checkpoint_rows(
        df.repartitionByRange(*keys, *order_by).withColumn(
            SLICE_COLUMN, F.spark_partition_id()
        )
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add a per-group running total, including the current row, for each entry in `amounts`.

    Keys must not be null, and `order_by` must be unique within each group.
    """
    sliced = with_range_slices(df, keys, order_by)
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        sliced.groupBy(*keys, SLICE_COLUMN)
        .agg(*[F.sum(amount).alias(name) for name, amount in amounts.items()])
        .withColumn(
            "_carried",
            F.struct(
                *[F.sum(name).over(preceding_slices).alias(name) for name in amounts]
            ),
        )
        .withColumn("_continues", F.count("*").over(preceding_slices) > 0)
        .filter("_continues")
        .select(*keys, SLICE_COLUMN, "_carried")
    )
    slice_window = (
        Window.partitionBy(*keys, SLICE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.sum(amount).over(slice_window)
        + F.coalesce(F.col("_carried")[name], F.lit(0))
        for name, amount in amounts.items()
    }
    # Safe to broadcast: at most one group continues into each slice, so `offsets` has fewer rows than there are slices.
    return (
        sliced.join(F.broadcast(offsets), [*keys, SLICE_COLUMN], "left")
        .withColumns(totals)
        .drop(SLICE_COLUMN, "_carried")
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    name: str,
    start: int,
) -> DataFrame:
    """Number each group's rows from `start`, like `row_number` but without sending a whole group to one task."""
    numbered = with_running_totals(df, keys, order_by, {name: F.lit(1)})
    return numbered.withColumn(name, (F.col(name) + (start - 1)).cast("int"))


def preview(df: DataFrame, key: str, num_keys: int) -> DataFrame:
    """Return the distinct rows for the `num_keys` smallest keys, ranked in `row_no`. Ranking shuffles only the keys."""
    first_keys = df.select(key).distinct().orderBy(key).limit(num_keys)
    key_ranks = first_keys.agg(
        F.posexplode(F.sort_array(F.collect_list(key))).alias("place", key)
    )
    return df.join(
        F.broadcast(key_ranks.select(key, (F.col("place") + 1).alias("row_no"))), key
    ).distinct()
