"""Partitioning and join helpers for tables of ids and counts, which are far smaller than their source data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goalcast.sources.scratch import materialize

MAX_BROADCAST_IDS = 500_000

_ROWS_PER_TASK = 1_000_000
_BLOOM_FILTER_WORDS = 500_000


def resize_partitions(rows: DataFrame, expected_rows: int) -> DataFrame:
    """Coalesce to suit `expected_rows`, targeting at least one partition per core regardless of session partitions."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.coalesce(max(cores, expected_rows // _ROWS_PER_TASK))


def resize_and_materialize(rows: DataFrame, expected_rows: int) -> DataFrame:
    return materialize(resize_partitions(rows, expected_rows))


def broadcast_if_small(ids: DataFrame, at_most: int) -> DataFrame:
    """Add a broadcast hint to `ids` if its row count bound `at_most` is small enough. Otherwise joins shuffle it."""
    return (
        F.broadcast(resize_partitions(ids, at_most))
        if at_most <= MAX_BROADCAST_IDS
        else ids
    )


class BloomFilter:
    """A Bloom filter over join keys, used to avoid shuffling rows that cannot match.

    It has no false negatives and a few false positives. It is small enough to broadcast for any number of
    keys, but the false positive rate climbs beyond a few million keys.
    """

    def __init__(self, keys: DataFrame):
        word_index, bitmask = self._place(keys.columns)
        self._words = materialize(
            keys.groupBy(word_index.alias("_word")).agg(
                F.bit_or(bitmask).alias("_bits")
            )
        )

    @staticmethod
    def _place(columns: Sequence[str]) -> tuple[Column, Column]:
        hash_sql = f"xxhash64({', '.join(columns)})"
        bitmask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
            for shift in (40, 46, 52)
        )
        return F.expr(f"pmod({hash_sql}, {_BLOOM_FILTER_WORDS})"), F.expr(bitmask_sql)

    def _flag(self, rows: DataFrame, columns: Sequence[str], name: str) -> DataFrame:
        """Add a boolean column for whether `columns` pass the filter. Their types must match the key types."""
        word_index, bitmask = self._place(columns)
        joined_df = rows.join(
            F.broadcast(self._words), word_index == F.col("_word"), "left"
        )
        return joined_df.withColumn(
            name, F.col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
        ).drop("_word", "_bits")

    def mark(self, rows: DataFrame, name: str, *keys: Sequence[str]) -> DataFrame:
        """Add a boolean column for whether any of `keys`, each a list of columns, passes the filter."""
        flag_cols = [f"_through_{i}" for i in range(len(keys))]
        for columns, flag_col in zip(keys, flag_cols):
            rows = self._flag(rows, columns, flag_col)
        return rows.withColumn(name, F.expr(" OR ".join(flag_cols))).drop(*flag_cols)

    def split(
        self, rows: DataFrame, *keys: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Split into rows where any of `keys` passes the filter and the rest. Each output scans the input."""
        flagged_df = self.mark(rows, "_through", *keys)
        return flagged_df.filter("_through").drop("_through"), flagged_df.filter(
            "NOT _through"
        ).drop("_through")
