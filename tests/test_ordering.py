"""Tests for row numbers and running totals over groups that span many partitions."""

import random
from itertools import accumulate

from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F

from goalcast.operators.ordering import (
    SLICE_COLUMN,
    with_range_slices,
    with_row_number,
    with_running_totals,
)
from goalcast.operators.vocabulary import index_column
from goalcast.sources.tables import create_small_df
from tests.support import assert_same_rows

MANY_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.shuffle.partitions": 16,
}


def make_skewed_rows() -> list[tuple[str, int, int]]:
    rng = random.Random(1)
    sort_values = rng.sample(range(9999), 2000)
    return [
        (rng.choices("abcde", [1, 70, 1, 25, 3])[0], n, rng.randrange(-5, 50))
        for n in sort_values
    ]


def test_large_group_is_partitioned_evenly(spark, configure):
    configure(MANY_PARTITIONS_CONF)
    sliced_df = with_range_slices(
        create_small_df(spark, make_skewed_rows(), "key string, n int, amount int"),
        ["key"],
        ["n"],
    )
    assert (
        max(size for _, size in sliced_df.groupBy(SLICE_COLUMN).count().collect()) < 200
    )


def test_row_numbers_and_running_totals_continue_across_slices(spark, configure):
    configure(MANY_PARTITIONS_CONF)
    rows, expected = make_skewed_rows(), []
    for key in "abcde":
        group = sorted((row for row in rows if row[0] == key), reverse=True)
        for row_number, (row, total) in enumerate(
            zip(group, accumulate(row[2] for row in group)), start=1
        ):
            expected.append(
                dict(
                    zip(
                        ("key", "n", "amount", "total", "place"),
                        (*row, total, row_number),
                    )
                )
            )
    df = create_small_df(spark, rows, "key string, n int, amount int")
    totals_df = with_running_totals(
        df, ["key"], [F.desc("n")], {"total": F.col("amount")}
    )
    assert_same_rows(
        with_row_number(totals_df, ["key"], [F.desc("n")], "place", start=1), expected
    )


def test_row_numbers_are_stable_after_shuffle_output_loss(spark, configure):
    configure(MANY_PARTITIONS_CONF)
    df = with_row_number(
        create_small_df(spark, make_skewed_rows(), "key string, n int, amount int"),
        ["key"],
        ["n"],
        "place",
        1,
    )
    expected = sorted(df.collect())
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(df.collect()) == expected


def test_index_column_matches_mllib_string_indexer(spark, configure):
    configure(MANY_PARTITIONS_CONF)
    teams_df = spark.range(3000).selectExpr(
        "concat('team ', int(sqrt(id * 37 % 2001) * 9)) AS team"
    )
    mllib_df = (
        StringIndexer(inputCol="team", outputCol="expected")
        .fit(teams_df)
        .transform(teams_df)
    )
    indexed_pdf = index_column(mllib_df, "team").toPandas()
    assert (
        len(indexed_pdf) == 3000
        and (indexed_pdf.team_index == indexed_pdf.expected).all()
    )
