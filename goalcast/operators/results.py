"""Validate, correct and deduplicate raw match results, and reshape them into per-team rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goalcast.columns import (
    GOAL_COLUMNS,
    LEAGUE_KEYS,
    MATCH_COLUMNS,
    OPPONENT,
    SIDES,
    TEAM_SEASON_KEYS,
    TEAM_COLUMNS,
)
from goalcast.functions.dates import parse_match_date
from goalcast.functions.football import has_score, has_two_teams, match_result
from goalcast.functions.reuse import with_pushdown_barrier
from goalcast.operators.sizing import BloomFilter
from goalcast.sources.scratch import materialize
from goalcast.sources.tables import union_all

# Whitespace characters, other than a plain space, that may differ between variants of a name.
_WHITESPACE_CHARS = "\t\r\n\u00a0"


def classify_results(results: DataFrame) -> DataFrame:
    """Parse `match_date`, derive `ftr` from the goals and assign each row a `status`.

    Statuses in order of precedence are `bad_date`, `bad_teams`, `bad_goals` and `played`. The raw values
    are kept as `date_text` and `ftr_text`, and `ftr_differs` flags a missing or incorrect result.
    """
    parsed = results.withColumnsRenamed(
        {"match_date": "date_text", "ftr": "ftr_text"}
    ).select(
        "*",
        with_pushdown_barrier(parse_match_date("date_text")).alias("match_date"),
        F.when(has_score(), match_result("fthg", "ftag")).alias("ftr"),
    )
    status = (
        F.when(F.col("match_date").isNull(), "bad_date")
        .when(~has_two_teams().eqNullSafe(True), "bad_teams")
        .when(F.col("ftr").isNull(), "bad_goals")
        .otherwise("played")
    )
    ftr_differs = F.col("ftr").isNotNull() & ~F.col("ftr").eqNullSafe(F.col("ftr_text"))
    return parsed.withColumns({"ftr_differs": ftr_differs, "status": status})


def filter_valid_fixtures(fixtures: DataFrame) -> DataFrame:
    """Parse `match_date` and keep rows with two different teams and a valid date."""
    parsed = fixtures.filter(has_two_teams()).withColumn(
        "match_date", with_pushdown_barrier(parse_match_date("match_date"))
    )
    return parsed.filter(F.col("match_date").isNotNull())


def filter_played_matches(results: DataFrame, *extra_columns: str) -> DataFrame:
    """Return valid fixtures that have a score, selecting only the match columns and `extra_columns`.

    Duplicates are kept so that callers can drop them in a shuffle they already need.
    """
    return filter_valid_fixtures(
        results.select(*MATCH_COLUMNS, *extra_columns).filter(has_score())
    )


def explode_by_team(matches: DataFrame) -> DataFrame:
    """Explode each match into one row per team, adding `at_home`, `team`, `opponent`, `scored` and `conceded`."""
    side_structs = [
        F.struct(
            F.lit(side == "home").alias("at_home"),
            F.col(f"{side}_team").alias("team"),
            F.col(f"{OPPONENT[side]}_team").alias("opponent"),
            F.col(GOAL_COLUMNS[side]).alias("scored"),
            F.col(GOAL_COLUMNS[OPPONENT[side]]).alias("conceded"),
        )
        for side in SIDES
    ]
    return matches.select("*", F.inline(F.array(*side_structs)))


def find_schedule_conflicts(results: DataFrame) -> DataFrame:
    """Find teams with more than one played match on the same day. `same_fixture` flags a likely duplicate entry."""
    team_matches = explode_by_team(filter_played_matches(results))
    keys = ["team", "match_date"]
    # The min and max IDs distinguish conflicts from duplicate rows, so only conflicts need deduplicating.
    id_ranges = team_matches.groupBy(*keys).agg(
        F.min("match_id").alias("first_match_id"),
        F.max("match_id").alias("last_match_id"),
    )
    conflicts = materialize(id_ranges.filter("first_match_id < last_match_id"))
    fixture_keys = ["division", "at_home", "opponent"]
    conflict_counts = (
        team_matches.join(conflicts, keys)
        .groupBy(*conflicts.columns)
        .agg(
            F.count_distinct("match_id").alias("match_count"),
            (F.count_distinct(*fixture_keys) == 1).alias("same_fixture"),
        )
    )
    return conflict_counts.select(
        *keys, "match_count", "first_match_id", "last_match_id", "same_fixture"
    )


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each match, by `issued_at` and then `update_id`, with a `voided` flag."""
    row = F.struct(
        *MATCH_COLUMNS,
        "update_id",
        "issued_at",
        (F.col("change_kind") == "void").alias("voided"),
    )
    latest = F.max_by(row, F.struct("issued_at", "update_id"))
    return updates.groupBy("match_id").agg(latest.alias("latest")).select("latest.*")


def find_team_name_variants(
    results: DataFrame, may_repeat: str | None = None
) -> DataFrame:
    """Find team names that differ only in case or whitespace from a more common name in the same league.

    Names are compared exactly everywhere else, so each variant splits its team's match history.
    If `may_repeat` names a column flagging possible duplicates, only flagged rows are shuffled for deduplication.
    """
    if may_repeat is None:
        matches = filter_played_matches(results).distinct()
        match_count = F.count("*")
    else:
        matches = filter_played_matches(results, may_repeat)
        maybe_duplicate = F.col(may_repeat)
        match_count = F.count_if(~maybe_duplicate) + F.count_distinct(
            F.when(maybe_duplicate, F.struct(*MATCH_COLUMNS))
        )
    name_counts = (
        explode_by_team(matches)
        .groupBy(*TEAM_SEASON_KEYS)
        .agg(match_count.alias("match_count"))
    )
    normalized_name = F.lower(
        F.trim(F.regexp_replace("team", f"[ {_WHITESPACE_CHARS}]+", " "))
    )
    spellings = materialize(name_counts.withColumn("plain", normalized_name))
    most_common_name = F.min_by("team", F.struct(-F.col("match_count"), "team"))
    canonical_names = spellings.groupBy(*LEAGUE_KEYS, "plain").agg(
        most_common_name.alias("usual_name"), F.max("match_count").alias("usual_count")
    )
    variants = spellings.join(canonical_names, [*LEAGUE_KEYS, "plain"]).filter(
        F.col("team") != F.col("usual_name")
    )
    return variants.select(
        *TEAM_SEASON_KEYS, "match_count", "usual_name", "usual_count"
    )


def repair_entries(results: DataFrame) -> DataFrame:
    """Deduplicate results, replace team name variants, and add `respelled`, `entry_count` and an exclusion `reason`.

    Rows with the same league, day and teams are entries for one match, and the latest received takes precedence.
    `reason` is `superseded` for earlier entries, a `classify_results` status for invalid rows, and null otherwise.

    Full rows are materialized and shuffled only if they are invalid, may contain a name variant, or may be
    duplicates. The rest are read directly from `results`, and filtering on a non-null `reason` skips that scan.
    """
    df = results.withColumn(
        "day", with_pushdown_barrier(parse_match_date("match_date"))
    )
    # The key uses normalized names, so duplicate entries can be found before name variants are replaced.
    df = df.withColumn(
        "key", F.xxhash64(*LEAGUE_KEYS, "day", *map(_normalize_team_name, TEAM_COLUMNS))
    )
    duplicate_filter = BloomFilter(
        df.groupBy("key").count().filter("count > 1").select("key")
    )
    df = duplicate_filter.mark(df, "shared", ["key"]).drop("key")
    variants = materialize(
        find_team_name_variants(df, may_repeat="shared").select(
            *TEAM_SEASON_KEYS, "usual_name"
        )
    )
    variant_filter = BloomFilter(variants.select(*TEAM_SEASON_KEYS))
    team_keys = [(*LEAGUE_KEYS, team) for team in TEAM_COLUMNS]
    flagged_df = variant_filter.mark(df, "misspelled", *team_keys)
    is_clean = ~F.col("shared") & ~F.col("misspelled") & _invalid_reason().isNull()

    suspect_df = materialize(flagged_df.filter(~is_clean).drop("misspelled"))
    entries = _replace_name_variants(
        *variant_filter.split(suspect_df, *team_keys), variants
    ).withColumn("reason", _invalid_reason())
    default_columns = [
        F.lit(False).alias("respelled"),
        F.lit(1).cast("bigint").alias("entry_count"),
    ]
    clean_df = flagged_df.filter(is_clean).select(*results.columns, *default_columns)
    return union_all(
        [
            materialize(_mark_superseded_entries(materialize(entries.distinct()))),
            clean_df,
        ]
    )


def _normalize_team_name(team: str) -> Column:
    """Lowercase a team name and remove whitespace so its variants match. A regular expression would be slower."""
    name = F.col(team)
    for char in _WHITESPACE_CHARS:
        name = F.replace(name, F.lit(char), F.lit(" "))
    return F.replace(F.lower(name), F.lit(" "))


def _invalid_reason() -> Column:
    """Return the reason a row is invalid, or null if it is valid. Requires the parsed `day` column."""
    has_team_names = F.col("home_team").rlike(r"[^\s\p{Z}]") & F.col("away_team").rlike(
        r"[^\s\p{Z}]"
    )
    return (
        F.when(F.col("day").isNull(), "bad_date")
        .when(~(has_two_teams() & has_team_names).eqNullSafe(True), "bad_teams")
        .when(~has_score().eqNullSafe(True), "bad_goals")
    )


def _replace_name_variants(
    df: DataFrame, passthrough_df: DataFrame, variants: DataFrame
) -> DataFrame:
    """Replace `variants` in `df` with canonical names, union with `passthrough_df`, and add a `respelled` flag."""
    canonical_columns = {column: f"usual_{column}" for column in TEAM_COLUMNS}
    for column in TEAM_COLUMNS:
        df = df.join(
            variants.toDF(*LEAGUE_KEYS, column, canonical_columns[column]),
            [*LEAGUE_KEYS, column],
            "left",
        )
    names = {
        column: F.coalesce(canonical_columns[column], column) for column in TEAM_COLUMNS
    }
    respelled_flag = {"respelled": F.coalesce(*canonical_columns.values()).isNotNull()}
    return (
        union_all([passthrough_df, df])
        .withColumns(names | respelled_flag)
        .drop(*canonical_columns.values())
    )


def _mark_superseded_entries(df: DataFrame) -> DataFrame:
    """Set `entry_count` on the latest valid entry for each match, and mark earlier valid entries as superseded.

    A row with `shared` set to false is the only entry for its match.
    """
    maybe_duplicate = F.col("shared")
    is_valid = F.col("reason").isNull()
    latest_entries = (
        df.filter(maybe_duplicate & is_valid)
        .groupBy(*LEAGUE_KEYS, "day", *TEAM_COLUMNS, "shared")
        .agg(
            F.max(F.struct("received_at", "match_id")).alias("last"),
            F.count("*").alias("entry_count"),
        )
    )
    joined = df.join(
        latest_entries.select("last.match_id", "shared", "entry_count"),
        ["match_id", "shared"],
        "left",
    )
    joined = joined.withColumn(
        "entry_count", F.when(maybe_duplicate, F.col("entry_count")).when(is_valid, 1)
    )
    reason = F.coalesce("reason", F.when(F.col("entry_count").isNull(), "superseded"))
    return joined.withColumn("reason", reason).drop("day", "shared")
