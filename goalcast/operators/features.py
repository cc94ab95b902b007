"""Derive the 22 pre-match features for played matches and upcoming fixtures from raw results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goalcast.columns import (
    FEATURES,
    GOAL_COLUMNS,
    LEAGUE_KEYS,
    MATCH_COLUMNS,
    SIDES,
    TEAM_SEASON_KEYS,
    TEAM_COLUMNS,
    home_away_columns,
)
from goalcast.functions.numbers import finite_or_null
from goalcast.operators.history import (
    MEASURES,
    RECENT_MATCHES,
    SCOPES,
    detect_skewed_teams,
    with_history,
)
from goalcast.operators.ordering import group_limit
from goalcast.operators.promotion import promoted_teams, season_entrants, with_promoted
from goalcast.operators.results import (
    explode_by_team,
    get_latest_updates,
    filter_played_matches,
    filter_valid_fixtures,
)
from goalcast.operators.sizing import BloomFilter
from goalcast.sources.scratch import materialize
from goalcast.sources.tables import union_all

# Supplied features are rounded to two decimals, so a larger difference can't be rounding error.
AUDIT_TOLERANCE = 0.005

_TEAM_ROW_COLUMNS = (
    "match_id",
    "match_date",
    "at_home",
    "scored",
    "conceded",
    *TEAM_SEASON_KEYS,
)
_TEAM_FEATURE_COLUMNS = (*MEASURES, "promoted")
_MEASURE_BITS = 12


def pivot_by_match(
    team_rows: DataFrame, measures: Sequence[str], keys: Sequence[str] = ("match_id",)
) -> DataFrame:
    """Pivot team rows to one row per match, with a `home_` and an `away_` column per measure."""
    is_side = {"home": "at_home", "away": "NOT at_home"}
    agg_exprs = [
        f"max(if({is_side[side]}, {name}, NULL)) AS {side}_{name}"
        for side in SIDES
        for name in measures
    ]
    return team_rows.groupBy(*keys).agg(*map(F.expr, agg_exprs))


def _to_team_rows(matches: DataFrame) -> DataFrame:
    """Explode matches into one row per team, dropping columns that are available from the opponent's row."""
    return explode_by_team(matches).select(*_TEAM_ROW_COLUMNS)


def _to_match_rows(
    team_rows: DataFrame, partition_key: Column | None = None
) -> DataFrame:
    """Pivot team feature rows back to match rows, partitioned by `partition_key`. A missing side stays null."""
    keys = [name for name in MATCH_COLUMNS if name not in TEAM_COLUMNS]
    if partition_key is not None:
        team_rows = team_rows.withColumn("_part", partition_key)
        keys = ["_part", *keys]
    goal_exprs = [
        "if(at_home, scored, conceded) AS fthg",
        "if(at_home, conceded, scored) AS ftag",
    ]
    repartitioned = _repartition_packed(team_rows, keys[0]).selectExpr("*", *goal_exprs)
    return pivot_by_match(repartitioned, ("team", *_TEAM_FEATURE_COLUMNS), keys).select(
        *MATCH_COLUMNS, *home_away_columns(*_TEAM_FEATURE_COLUMNS)
    )


def _repartition_packed(team_rows: DataFrame, key: str) -> DataFrame:
    """Repartition team feature rows by `key`, bit-packing five measures into each bigint for the shuffle.

    Each measure is a count or a whole number of hundredths, and null is encoded as 0. If any measure overflows
    its bit field, the row also carries its measures unpacked.
    """
    dtypes = dict(team_rows.dtypes)
    mask = 2**_MEASURE_BITS - 1
    fields_by_word = {}
    range_checks = []
    unpacked = {}
    for position, name in enumerate(_TEAM_FEATURE_COLUMNS):
        word, shift = f"_word_{position // 5}", position % 5 * _MEASURE_BITS
        scale = 100 if dtypes[name] == "double" else 1
        encoded = f"coalesce(bigint(rint({name} * {scale})) + 1, 0)"
        fields_by_word.setdefault(word, []).append(f"shiftleft({encoded}, {shift})")
        range_checks.append(f"{encoded} <= {mask}")
        decoded = f"(nullif(shiftright({word}, {shift}) & {mask}, 0) - 1) / {scale}"
        unpacked[name] = F.expr(
            f"if(_large IS NULL, {dtypes[name]}({decoded}), _large.{name})"
        )
    packed = {
        word: F.expr(" | ".join(fields)) for word, fields in fields_by_word.items()
    }
    packed["_large"] = F.when(
        ~F.expr(" AND ".join(range_checks)), F.struct(*_TEAM_FEATURE_COLUMNS)
    )
    return (
        team_rows.withColumns(packed)
        .drop(*_TEAM_FEATURE_COLUMNS)
        .repartition(key)
        .withColumns(unpacked)
        .drop(*packed)
    )


def _team_measure(measure: str) -> Column:
    """Select the measure's `home_` or `away_` column, according to the team row's side."""
    return F.when(F.col("at_home"), F.col(f"home_{measure}")).otherwise(
        F.col(f"away_{measure}")
    )


def compute_match_history(
    results: DataFrame, *measures: str, recent: int = RECENT_MATCHES
) -> DataFrame:
    """Return `match_id` and the requested history measures of both teams for each played match."""
    return pivot_by_match(
        with_history(
            explode_by_team(filter_played_matches(results)),
            detect_skewed_teams(explode_by_team(results)),
            recent,
        ),
        measures,
    )


def compute_promoted_flags(
    results: DataFrame, overrides: DataFrame | None = None
) -> DataFrame:
    """Return `match_id`, `home_promoted` and `away_promoted` for each played match."""
    team_rows = explode_by_team(filter_played_matches(results))
    return pivot_by_match(
        with_promoted(team_rows, promoted_teams(season_entrants(team_rows), overrides)),
        ["promoted"],
    )


def _build_team_features(
    results: DataFrame, fixtures: DataFrame | None, overrides: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Return the team rows with history and promotion features, and their `season_entrants`."""
    matches = filter_played_matches(results)
    if fixtures is not None:
        fixtures_without_goals = fixtures.select(
            *[name for name in MATCH_COLUMNS if name not in GOAL_COLUMNS.values()]
        )
        matches = union_all([matches, filter_valid_fixtures(fixtures_without_goals)])
    team_rows = _to_team_rows(matches)
    entrants = season_entrants(team_rows)
    histories = with_history(
        team_rows, detect_skewed_teams(entrants, F.col("appearances"))
    )
    return with_promoted(histories, promoted_teams(entrants, overrides)), entrants


def build_match_features(
    results: DataFrame,
    fixtures: DataFrame | None = None,
    overrides: DataFrame | None = None,
    partition_by: Sequence[Column | str] = (),
    num_uniform_groups: int | None = None,
) -> DataFrame:
    """Return each played match with its 22 features and both teams' prior match counts.

    Any `fixtures` are processed in the same pass and can be identified by their null goals. Matches with the same
    `partition_by` values, which may depend on match id and league, are colocated in as few partitions as their count
    allows, so a partitioned write needs no further shuffle. If `partition_by` yields a known number of evenly sized
    groups, as a hash of the id does, pass `num_uniform_groups` to avoid rescanning the results to size them.
    """
    team_rows, entrants = _build_team_features(results, fixtures, overrides)
    partition_key = None
    if partition_by:
        if num_uniform_groups:
            (team_row_count,) = entrants.agg(F.zeroifnull(F.sum("appearances"))).first()
            max_group_size = team_row_count // (len(SIDES) * num_uniform_groups)
        else:
            (max_group_size,) = (
                results.groupBy(*partition_by)
                .count()
                .agg(F.zeroifnull(F.max("count")))
                .first()
            )
        num_salt_buckets = 1 + max_group_size // group_limit(results.sparkSession)
        partition_key = F.hash(
            *partition_by, F.pmod(F.hash("match_id"), F.lit(num_salt_buckets))
        )
    return _to_match_rows(team_rows, partition_key)


def build_fixture_features(
    results: DataFrame, fixtures: DataFrame, overrides: DataFrame | None = None
) -> DataFrame:
    """Build the same features as `build_match_features` for fixtures only, as of the start of the match day."""
    team_rows, _ = _build_team_features(results, fixtures, overrides)
    return _to_match_rows(team_rows.filter(F.col("scored").isNull()))


def filter_by_min_history(
    features: DataFrame, min_prior: int = 3, min_venue_prior: int = 1
) -> DataFrame:
    """Keep matches where both teams have enough prior matches, overall and at their venue, for reliable features."""
    overall = F.least("home_prior_overall", "away_prior_overall")
    venue = F.least("home_prior_venue", "away_prior_venue")
    return features.filter((overall >= min_prior) & (venue >= min_venue_prior))


def compute_feature_changes(features: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute the change set from applying `updates` to the feature table of all played matches.

    Returns `match_id` with the row `before` and `after`, either of which may be null. Histories are
    recomputed only for the team-seasons that an updated match belongs or belonged to, or whose promotion
    flag has changed. Their opponents keep their stored values. Bloom filters select the affected rows
    before any shuffle; a false positive is simply recomputed to its existing values.

    The table is scanned twice: once to find the affected teams and once to fetch their matches.
    """
    latest_updates = materialize(get_latest_updates(updates))
    upserts = filter_played_matches(latest_updates.filter("NOT voided"))
    updated_id_filter = BloomFilter(latest_updates.select("match_id"))
    appearance_counts = _count_team_appearances(features, updated_id_filter)
    bloom_hits = appearance_counts.filter("suspect IS NOT NULL").select(
        "suspect.*", "appearances"
    )
    bloom_hits = materialize(
        bloom_hits.join(
            latest_updates.select("match_id", F.lit(True).alias("updated")),
            "match_id",
            "left",
        )
    )
    superseded = bloom_hits.filter("updated")
    false_positives = bloom_hits.filter("updated IS NULL")

    teams = _update_team_counts(appearance_counts, superseded, upserts)
    entrants = teams.filter("appearances > 0").withColumn("has_played", F.lit(True))
    promoted = materialize(promoted_teams(entrants))
    # A team without updated matches appears once if its promotion flag changed, and twice if it stays promoted.
    grouped_teams = union_all(
        [teams.filter("touched OR was_promoted"), promoted]
    ).groupBy(*TEAM_SEASON_KEYS)
    affected_flags = grouped_teams.agg(
        F.expr("bool_or(touched) OR count(*) = 1 AS affected")
    )
    affected_team_filter = BloomFilter(
        affected_flags.filter("affected").select(*TEAM_SEASON_KEYS)
    )

    affected_matches, _ = affected_team_filter.split(
        features, *[(*LEAGUE_KEYS, team) for team in TEAM_COLUMNS]
    )
    affected_matches = materialize(affected_matches)
    _, unchanged_matches = updated_id_filter.split(affected_matches, ["match_id"])
    matches = union_all(
        df.select(*MATCH_COLUMNS)
        for df in (unchanged_matches, false_positives, upserts)
    )
    affected_rows, _ = affected_team_filter.split(
        _to_team_rows(matches), TEAM_SEASON_KEYS
    )
    histories = with_history(
        affected_rows, detect_skewed_teams(entrants, F.col("appearances"))
    )
    row_struct = F.struct(*MATCH_COLUMNS, *FEATURES)
    recomputed = _to_match_rows(with_promoted(histories, promoted)).select(
        "match_id", row_struct.alias("fresh")
    )
    before = affected_matches.filter("match_id IS NOT NULL").select(
        "match_id", row_struct.alias("before")
    )
    candidates = recomputed.join(before, "match_id", "full")

    # A side that wasn't recomputed is entirely null in `fresh`, including its team name.
    use_stored = {
        name: f"fresh.{name.partition('_')[0]}_team IS NULL"
        for name in (*TEAM_COLUMNS, *FEATURES)
    }
    merge_exprs = [
        f"if({use_stored.get(name, False)}, before.{name}, fresh.{name}) AS {name}"
        for name in (*MATCH_COLUMNS, *FEATURES)
    ]
    after = F.when(F.col("fresh").isNotNull(), F.struct(*map(F.expr, merge_exprs)))
    changes = candidates.select("match_id", "before", after.alias("after"))
    return materialize(changes.filter(~F.col("before").eqNullSafe(F.col("after"))))


def _count_team_appearances(
    features: DataFrame, updated_id_filter: BloomFilter
) -> DataFrame:
    """Return each team-season's `appearances` count and `was_promoted` flag from the feature table.

    A match that passes `updated_id_filter` is counted in a separate row for its home team and stored in `suspect`.
    """
    team_rows = explode_by_team(
        updated_id_filter.mark(features, "is_suspect", ["match_id"])
    )
    bloom_hit = F.when(
        F.col("is_suspect") & F.col("at_home"), F.struct(*MATCH_COLUMNS)
    ).alias("suspect")
    aggs = [
        F.count("*").alias("appearances"),
        F.bool_or(_team_measure("promoted") == 1).alias("was_promoted"),
    ]
    return materialize(team_rows.groupBy(*TEAM_SEASON_KEYS, bloom_hit).agg(*aggs))


def _update_team_counts(
    appearance_counts: DataFrame, superseded: DataFrame, upserts: DataFrame
) -> DataFrame:
    """Return each team-season's `appearances` after the updates, with its `touched` and `was_promoted` flags."""
    deltas = [
        appearance_counts.selectExpr(
            *TEAM_SEASON_KEYS, "appearances AS step", "was_promoted"
        ),
        explode_by_team(superseded).selectExpr(
            *TEAM_SEASON_KEYS, "-appearances AS step", "true AS touched"
        ),
        explode_by_team(upserts).selectExpr(
            *TEAM_SEASON_KEYS, "1 AS step", "true AS touched"
        ),
    ]
    agg_exprs = [
        "sum(step) AS appearances",
        "bool_or(touched) AS touched",
        "bool_or(was_promoted) AS was_promoted",
    ]
    return materialize(
        union_all(deltas).groupBy(*TEAM_SEASON_KEYS).agg(*map(F.expr, agg_exprs))
    )


def audit_supplied_features(archive: DataFrame) -> DataFrame:
    """Return supplied form values and last-three means that differ from those recomputed from the archive.

    An archive omits the opening matches of a season, so a value is checked only if all three matches
    it depends on are present.
    """
    prior_column_by_measure = {
        measure: f"prior_{scope}"
        for scope in SCOPES
        for measure in (f"form_{scope}", f"scored_{scope}_l3", f"conceded_{scope}_l3")
    }
    supplied = F.array(
        *[finite_or_null(_team_measure(measure)) for measure in prior_column_by_measure]
    )
    team_rows = (
        explode_by_team(filter_played_matches(archive, *FEATURES))
        .withColumn("supplied", supplied)
        .drop(*FEATURES)
    )
    comparisons = [
        F.struct(
            F.when(F.col("at_home"), f"home_{measure}")
            .otherwise(f"away_{measure}")
            .alias("feature_name"),
            F.col("supplied")[index].alias("supplied_value"),
            F.when(F.col(prior_column) >= RECENT_MATCHES, F.col(measure)).alias(
                "expected_value"
            ),
        )
        for index, (measure, prior_column) in enumerate(prior_column_by_measure.items())
    ]
    abs_diff = F.abs(F.col("supplied_value") - F.col("expected_value"))
    return (
        with_history(team_rows, detect_skewed_teams(explode_by_team(archive)))
        .select("match_id", F.inline(F.array(*comparisons)))
        .filter(
            F.col("expected_value").isNotNull()
            & (abs_diff.isNull() | (abs_diff > AUDIT_TOLERANCE))
        )
    )
