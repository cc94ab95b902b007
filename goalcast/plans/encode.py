"""Jobs that encode a match archive for use outside the training jobs, such as in a notebook."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalcast.columns import TEAM_COLUMNS
from goalcast.operators.vectors import (
    TEAM_INDEXES,
    build_base_examples,
    build_extended_examples,
    build_odds_examples,
    filter_unusable_matches,
)
from goalcast.operators.vocabulary import (
    index_matches,
    fit_model_vocabularies,
    with_division_index,
)
from goalcast.sources.model_store import load_model, save_vocabularies
from goalcast.sources.tables import read_with_schema, write_table
from goalcast.sources.versions import publishing


def build_vocabularies(spark: SparkSession, archive: str, output: str) -> DataFrame:
    """Fit the team, result and division vocabularies, replace any previous output and return the saved table."""
    with publishing(spark, output) as version_dir:
        return save_vocabularies(
            fit_model_vocabularies(
                read_with_schema(spark, archive, "training_matches")
            ),
            version_dir,
        )


def index_archive(spark: SparkSession, archive: str, output: str) -> DataFrame:
    """Encode teams, result and division as indexes, and return the indexed matches.

    Writes `indexed`, its `vocabularies`, and a `quarantine` table of rows missing a result or division.
    """
    matches = read_with_schema(spark, archive, "training_matches")
    reason = F.when(F.col("division").isNull(), "no_division").when(
        F.col("ftr").isNull(), "no_result"
    )
    with publishing(spark, output) as version_dir:
        vocabularies = save_vocabularies(fit_model_vocabularies(matches), version_dir)
        matches.filter(reason.isNotNull()).distinct().withColumn(
            "reason", reason
        ).write.parquet(f"{version_dir}/quarantine")
        labels_df = (
            matches.filter(reason.isNull())
            .select("match_id", *TEAM_COLUMNS, "ftr", "division")
            .distinct()
        )
        indexed_df = index_matches(labels_df, vocabularies).select(
            "match_id", *TEAM_INDEXES, "ftr_index", "division_index"
        )
        return write_table(indexed_df, f"{version_dir}/indexed")


def index_fixtures(
    spark: SparkSession, fixtures: str, model: str, output: str, unseen: str = "error"
) -> DataFrame:
    """Index each fixture's division with a saved model's vocabulary, and return the `indexed` table.

    An unseen division fails the job before anything is written, unless `unseen` is `skip` or `keep`.
    """
    fixtures_df = (
        read_with_schema(spark, fixtures, "upcoming_fixtures")
        .select("match_id", "division")
        .distinct()
    )
    indexed_df = with_division_index(
        fixtures_df, load_model(spark, model).vocabulary("division"), unseen
    )
    with publishing(spark, output) as version_dir:
        return write_table(indexed_df, f"{version_dir}/indexed")


def assemble_archive(spark: SparkSession, archive: str, output: str) -> DataFrame:
    """Build an example per usable match with both goal labels and 19 features, as columns and as a vector.

    Writes `examples`, the division vocabulary, and a `quarantine` table of unusable rows.
    """
    matches = read_with_schema(spark, archive, "training_matches")
    with publishing(spark, output) as version_dir:
        divisions = save_vocabularies(
            fit_model_vocabularies(matches, "division"), version_dir
        )
        filter_unusable_matches(matches).distinct().write.parquet(
            f"{version_dir}/quarantine"
        )
        return write_table(
            build_base_examples(matches, divisions), f"{version_dir}/examples"
        )


def assemble_extended(spark: SparkSession, archive: str, output: str) -> DataFrame:
    """Build the 25 extended features per match, including team indexes and form, as columns and as a vector.

    Writes `examples` and the team and division vocabularies.
    """
    matches = read_with_schema(spark, archive, "training_matches")
    with publishing(spark, output) as version_dir:
        vocabularies = save_vocabularies(
            fit_model_vocabularies(matches, "team", "division"), version_dir
        )
        return write_table(
            build_extended_examples(matches, vocabularies), f"{version_dir}/examples"
        )


def assemble_odds(
    spark: SparkSession, results: str, fixtures: str, output: str
) -> DataFrame:
    """Build an example per fixture with two team indexes and three odds, as columns and as a vector.

    Writes `examples` and the team vocabulary, which is fitted on the results.
    """
    with publishing(spark, output) as version_dir:
        teams = save_vocabularies(
            fit_model_vocabularies(
                read_with_schema(spark, results, "match_results"), "team"
            ),
            version_dir,
        )
        return write_table(
            build_odds_examples(
                read_with_schema(spark, fixtures, "upcoming_fixtures"), teams
            ),
            f"{version_dir}/examples",
        )
