"""Jobs that clean the raw results feed and upsert corrections into the results table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalcast.columns import MATCH_COLUMNS
from goalcast.functions.dates import parse_match_date
from goalcast.operators.results import (
    classify_results,
    get_latest_updates,
    repair_entries,
)
from goalcast.sources.keyed_table import KeyedTable
from goalcast.sources.tables import RESULT_SCHEMA, read_with_schema, write_table
from goalcast.sources.versions import publishing


def clean_results(spark: SparkSession, results: str, output: str) -> DataFrame:
    """Split raw results into typed played matches and quarantined rows, and return their union.

    Writes `played` (partitioned by season) and `quarantine`, replacing any previous output.
    """
    classified_df = classify_results(read_with_schema(spark, results, "match_results"))
    is_played = F.col("status") == "played"
    with publishing(spark, output) as version_dir:
        played_df = write_table(
            classified_df.filter(is_played).distinct(),
            f"{version_dir}/played",
            ["season"],
        )
        quarantined_df = write_table(
            classified_df.filter(~is_played).distinct(), f"{version_dir}/quarantine"
        )
    return played_df.unionByName(quarantined_df)


def repair_results(spark: SparkSession, results: str, output: str) -> DataFrame:
    """Normalize team names, deduplicate matches and return the repaired results.

    Writes `results.parquet`, which any job can read in place of the raw results, and a `quarantine` table of invalid
    and superseded rows. Replaces any previous output.
    """
    entries = repair_entries(read_with_schema(spark, results, "match_results"))
    with publishing(spark, output) as version_dir:
        entries.filter(F.col("reason").isNotNull()).drop("entry_count").write.parquet(
            f"{version_dir}/quarantine"
        )
        repaired_df = write_table(
            entries.filter(F.col("reason").isNull()).drop("reason"),
            f"{version_dir}/results.parquet",
        )
    return repaired_df.select(*MATCH_COLUMNS, "respelled", "entry_count").withColumn(
        "match_date", parse_match_date("match_date")
    )


def get_results_table(spark: SparkSession, table_path: str) -> KeyedTable:
    """Return the results table. Voided matches remain as tombstones so that stale updates cannot restore them."""
    schema = (
        f"{RESULT_SCHEMA}, update_id bigint, issued_at timestamp_ntz, voided boolean"
    )
    return KeyedTable(spark, table_path, schema, keys=("match_id",))


def open_results_table(
    spark: SparkSession, results: str, table_path: str
) -> KeyedTable:
    """Return the results table, initializing it from the raw `results` if it does not exist."""
    table = get_results_table(spark, table_path)
    if not table.exists():
        default_metadata = {
            "update_id": F.lit(None).cast("bigint"),
            "issued_at": F.lit(None).cast("timestamp_ntz"),
            "voided": F.lit(False),
        }
        table.replace(
            read_with_schema(spark, results, "match_results")
            .select(*MATCH_COLUMNS)
            .distinct()
            .withColumns(default_metadata)
        )
    return table


def merge_updates(table: KeyedTable, updates: DataFrame) -> None:
    """Upsert each match's latest update if it is newer than the stored version. Idempotent and order-independent."""
    update_version = F.struct("issued_at", "update_id")
    previously_updated_df = table.read(near=updates).filter(
        F.col("update_id").isNotNull()
    )
    applied_versions = previously_updated_df.select(
        "match_id", update_version.alias("applied")
    )
    candidates = get_latest_updates(updates).join(applied_versions, "match_id", "left")
    table.merge(
        candidates.filter(
            F.col("applied").isNull() | (update_version > F.col("applied"))
        )
    )


def read_current_results(table: KeyedTable) -> DataFrame:
    """Return non-voided matches, each with its last applied `update_id`, if any."""
    return table.read().filter(~F.col("voided")).select(*MATCH_COLUMNS, "update_id")


def upsert_results(
    spark: SparkSession, results: str, updates: str, output: str
) -> DataFrame:
    """Upsert corrections, late results and voids into the results table, and return the current results.

    The first run initializes the table from the raw results. An interrupted run is safe to retry.
    """
    table = open_results_table(spark, results, output)
    merge_updates(table, read_with_schema(spark, updates, "result_updates"))
    return read_current_results(table)
