"""Opponent-adjusted attack and defence ratings.

Within a division and season, a side's *base* rate is the league's mean home or away goals. The ratings satisfy

    attack  = (prior + goals scored)   / (prior + sum over matches of own base * opponent's defence)
    defence = (prior + goals conceded) / (prior + sum over matches of opponent's base * opponent's attack)

for all teams simultaneously. A rating of 1 is average, and the prior shrinks teams with few matches towards it.
When no equation's residual exceeds `TOLERANCE` times its prior term, each rating's relative error is at most
about `TOLERANCE`.
"""

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from goalcast.columns import LEAGUE_KEYS, SIDES, TEAM_SEASON_KEYS, TEAM_COLUMNS
from goalcast.functions.blobs import serialize_compressed, unpacked
from goalcast.operators.groups import (
    filter_named_teams,
    find_team_groups,
    with_team_values,
)
from goalcast.operators.ordering import group_limit, detect_skewed_groups
from goalcast.operators.results import explode_by_team, filter_played_matches
from goalcast.sources.scratch import cached, materialize

PRIOR_GOALS = 5.0
TOLERANCE = 0.001
MAX_ITERATIONS = 1_000
ANDERSON_HISTORY_SIZE = 10

_MAX_LOG_GOALS = 50.0
_SKEWED_TEAM_SPLITS = 4_096
_KEYS = list(TEAM_SEASON_KEYS)

# Pickle this module's functions by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def team_ratings(results: DataFrame) -> DataFrame:
    """Compute each team's `attack` and `defence` per division and season. Higher defence means more goals conceded.

    Teams are partitioned by competition group into *blocks* of bounded size. Each iteration solves every block's
    equations exactly, given an estimate of each denominator's external term (`outside`), then recomputes that term
    with one join. The next estimate is the combination of recent iterations that minimises the residual (Anderson
    acceleration). Only residual aggregates are collected to the driver. Each iteration shuffles one serialized
    value of equations per block, plus one row per team that has an opponent in another block.
    """
    teams, equations, cross_edges = _partition_into_blocks(
        materialize(_aggregate_pairings(filter_played_matches(results)))
    )
    empty_history = F.array().cast("array<array<double>>")
    state = teams.join(cross_edges, "number", "left_semi").select(
        "block", "number", "goals"
    )
    state = state.withColumns(
        {
            "outside": F.lit([PRIOR_GOALS] * 2),
            "errors": empty_history,
            "outcomes": empty_history,
        }
    )
    gram = np.empty((0, 0))
    with cached(cross_edges):
        for _ in range(MAX_ITERATIONS):
            rated_schema = state.withColumn(
                "ratings", F.col("outside")
            ).schema.toNullable()
            by_block = equations.groupBy("block").cogroup(state.groupBy("block"))
            rated = materialize(
                by_block.applyInArrow(_solve_block_ratings, rated_schema)
            )
            state = _with_residuals(
                rated.where(F.col("block").isNotNull()), cross_edges
            )
            residual = F.element_at("errors", -1)
            dot_aggs = [
                F.sum(sum(F.col("errors")[n][k] * residual[k] for k in (0, 1)))
                for n in range(len(gram) + 1)
            ]
            max_gap, *dot_products = state.agg(F.max("gap"), *dot_aggs).first()
            if max_gap is None or max_gap <= TOLERANCE * PRIOR_GOALS:
                rated_teams = teams.join(rated.select("number", "ratings"), "number")
                return rated_teams.selectExpr(
                    *_KEYS,
                    "match_count",
                    "ratings[0] AS attack",
                    "ratings[1] AS defence",
                )
            gram = _update_gram_matrix(gram, np.array(dot_products))
            state = _with_next_iterate(
                state.drop("gap", "ratings"), _compute_anderson_weights(gram)
            )
    raise ArithmeticError("the team ratings did not settle")


def _aggregate_pairings(matches: DataFrame) -> DataFrame:
    """Aggregate distinct matches into one row per team pair, with the name that sorts first as `home_team`.

    `hosted` and `visited` count that team's home and away matches. Deduplication and aggregation share one shuffle.
    A team with too many matches for one task is salted across tasks, so its pairings may span several rows.
    """
    is_first_home = F.col("home_team") < F.col("away_team")
    pairs = matches.select(
        "match_id",
        *LEAGUE_KEYS,
        F.least(*TEAM_COLUMNS).alias("home_team"),
        F.greatest(*TEAM_COLUMNS).alias("away_team"),
        F.when(is_first_home, F.col("fthg")).otherwise(F.col("ftag")).alias("fthg"),
        F.when(is_first_home, F.col("ftag")).otherwise(F.col("fthg")).alias("ftag"),
        is_first_home.alias("hosted"),
    )
    keys = [*LEAGUE_KEYS, "home_team"]
    if (
        is_skewed := detect_skewed_groups(
            pairs, keys, group_limit(matches.sparkSession)
        )
    ) is not None:
        pairs = pairs.withColumn(
            "part",
            F.when(
                is_skewed, F.pmod(F.xxhash64("match_id"), F.lit(_SKEWED_TEAM_SPLITS))
            ),
        )
        keys.append("part")
    aggs = [
        F.min("match_id").alias("match_id"),
        F.sum("fthg").alias("fthg"),
        F.sum("ftag").alias("ftag"),
    ]
    aggs.append(F.expr("sum(if(hosted, fthg, ftag)) AS host_goals"))
    counts = [
        F.count_if("hosted").alias("hosted"),
        F.count_if(~F.col("hosted")).alias("visited"),
    ]
    return (
        pairs.repartition(*keys)
        .distinct()
        .groupBy(*keys, "away_team")
        .agg(*aggs, *counts)
        .drop("part")
    )


def _partition_into_blocks(
    pairings: DataFrame,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the teams with a unique `number`, the serialized `equations` per `block`, and the cross-block edges.

    Throughout this module, value pairs are ordered [attack, defence].
    """
    spark = pairings.sparkSession
    match_count = F.sum(F.col("hosted") + F.col("visited"))
    home_goals = F.sum("host_goals")
    total_goals = F.sum(F.col("fthg") + F.col("ftag"))
    means = F.array(home_goals / match_count, (total_goals - home_goals) / match_count)
    leagues = materialize(
        pairings.groupBy(*LEAGUE_KEYS).agg(
            means.alias("means"), match_count.alias("matches")
        )
    )
    bases = F.array(
        *[
            F.col("hosted") * F.col("means")[k]
            + F.col("visited") * F.col("means")[1 - k]
            for k in (0, 1)
        ]
    )
    meetings = pairings.join(leagues, list(LEAGUE_KEYS)).select(
        *LEAGUE_KEYS, *TEAM_COLUMNS, bases.alias("bases")
    )
    goals = F.array(*[PRIOR_GOALS + F.sum(name) for name in ("scored", "conceded")])
    team_pairings = explode_by_team(pairings.dropna(subset=LEAGUE_KEYS))
    totals = team_pairings.groupBy(*_KEYS).agg(
        match_count.alias("match_count"), goals.alias("goals")
    )
    teams = materialize(
        totals.join(find_team_groups(filter_named_teams(pairings)), _KEYS, "left")
    )

    limit, (total_matches,) = (
        group_limit(spark),
        leagues.agg(F.zeroifnull(F.sum("matches"))).first(),
    )
    split_counts = materialize(
        teams.groupBy("group_id").agg(
            F.ceil(F.sum("match_count") / limit).alias("parts")
        )
    )
    split_hash = F.xxhash64(
        *LEAGUE_KEYS, "group_id", F.pmod(F.xxhash64("team"), "parts")
    )
    # Small groups share a block to avoid the overhead of many small UDF calls.
    num_blocks = max(spark.sparkContext.defaultParallelism, 8 * total_matches // limit)
    block_id = F.pmod(split_hash, F.lit(num_blocks)).alias("block")
    team_id = F.monotonically_increasing_id().alias("number")
    teams = materialize(
        teams.join(split_counts, "group_id", "left").select(
            *totals.columns, block_id, team_id
        )
    )

    for side in SIDES:
        meetings = with_team_values(
            meetings, teams.select(*_KEYS, "block", "number"), side
        )
    meetings = materialize(meetings.drop(*LEAGUE_KEYS, *TEAM_COLUMNS))
    within_block = (
        meetings.where("home_block = away_block")
        .drop("away_block")
        .groupBy("home_block")
    )
    by_block = (
        teams.select("block", "number", "goals").groupBy("block").cogroup(within_block)
    )
    cross_block = meetings.where("home_block != away_block")
    cross_edges = cross_block.select(
        "home_block", "home_number", "away_number", "bases"
    ).union(
        cross_block.select(
            "away_block", "away_number", "home_number", F.reverse("bases")
        )
    )
    equations = materialize(
        by_block.applyInArrow(_build_block_equations, "block bigint, equations binary")
    )
    return teams, equations, cross_edges.toDF("block", "number", "opponent", "bases")


def _to_pair_matrix(column: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(column).to_numpy().reshape(-1, 2)


def _build_block_equations(teams: pa.Table, meetings: pa.Table) -> pa.Table:
    """Serialize a block's team IDs and goals, along with each pairing's team indices and base rates."""
    teams, meetings = teams.sort_by("number"), meetings.sort_by(
        [(f"{side}_number", "ascending") for side in SIDES]
    )
    team_ids = teams["number"].to_numpy()
    indices = np.array(
        [
            np.searchsorted(team_ids, meetings[f"{side}_number"].to_numpy())
            for side in SIDES
        ],
        np.int32,
    )
    equations = serialize_compressed(
        (
            team_ids,
            _to_pair_matrix(teams["goals"]),
            indices,
            _to_pair_matrix(meetings["bases"]),
        )
    )
    return pa.table({"block": teams["block"][:1], "equations": [equations]})


def _solve_block_ratings(block: pa.Table, state: pa.Table) -> pa.Table:
    """Solve for the `ratings` of every team in a block. State columns are null for teams missing from `state`."""
    team_ids, goals, indices, bases = unpacked(block["equations"][0].as_py())
    external_terms = np.full(goals.shape, PRIOR_GOALS)
    external_terms[np.searchsorted(team_ids, state["number"].to_numpy())] = (
        _to_pair_matrix(state["outside"])
    )
    attack_idx = 2 * indices.ravel().astype(np.intp)
    defence_idx = 2 * indices[::-1].ravel().astype(np.intp) + 1
    ratings = _solve_newton(
        attack_idx, defence_idx, bases.T.ravel(), goals.ravel(), external_terms.ravel()
    )
    rated = state.take(pc.index_in(team_ids, state["number"].combine_chunks()))
    rated = rated.set_column(
        rated.column_names.index("number"), "number", pa.array(team_ids)
    )
    rated = rated.append_column(
        "ratings", pa.ListArray.from_arrays(2 * np.arange(len(team_ids) + 1), ratings)
    )
    return rated.cast(to_arrow_schema(from_arrow_schema(rated.schema).toNullable()))


def _solve_newton(
    attack_idx: np.ndarray,
    defence_idx: np.ndarray,
    bases: np.ndarray,
    actual: np.ndarray,
    external_terms: np.ndarray,
) -> np.ndarray:
    """Solve for a block's ratings with Newton's method in log space.

    `attack_idx`, `defence_idx` and `bases` describe each attack-defence matchup. `actual` and `external_terms`
    hold each rating's numerator and the constant part of its denominator.
    """
    size = len(actual)

    def sum_by_rating(
        attack_values: np.ndarray, defence_values: np.ndarray
    ) -> np.ndarray:
        return np.bincount(attack_idx, attack_values, size) + np.bincount(
            defence_idx, defence_values, size
        )

    ratings = np.ones(size)
    for _ in range(MAX_ITERATIONS):
        side_goals = bases * ratings[attack_idx] * ratings[defence_idx]
        expected = external_terms * ratings + sum_by_rating(side_goals, side_goals)
        # The second term allows for floating-point error, which only matters for extreme goal counts.
        if np.all(np.abs(actual - expected) <= TOLERANCE**2 * ratings + 1e-14 * actual):
            return ratings

        def apply_jacobian(delta: np.ndarray) -> np.ndarray:
            return expected * delta + sum_by_rating(
                side_goals * delta[defence_idx], side_goals * delta[attack_idx]
            )

        step = _solve_conjugate_gradient(
            apply_jacobian, actual - expected, diagonal=expected
        )
        ratings = ratings * np.exp(step / max(1.0, np.abs(step).max()))
    raise ArithmeticError("the team ratings did not settle")


def _solve_conjugate_gradient(
    matvec: Callable, rhs: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Solve `matvec(x) = rhs` to about three significant digits, using `diagonal` as a Jacobi preconditioner."""
    solution, residual = np.zeros(len(rhs)), rhs
    direction = residual / diagonal
    initial_sq_norm = sq_norm = residual @ direction
    for _ in range(MAX_ITERATIONS):
        product = matvec(direction)
        step_size = sq_norm / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        sq_norm, prev_sq_norm = residual @ (residual / diagonal), sq_norm
        if sq_norm <= 1e-6 * initial_sq_norm:
            break
        direction = residual / diagonal + sq_norm / prev_sq_norm * direction
    return solution


def _with_residuals(rated: DataFrame, cross_edges: DataFrame) -> DataFrame:
    """Recompute each team's external terms from the current ratings and compare them with `outside`.

    Appends their logarithms to `outcomes` and the weighted log residuals to `errors`. `gap` is the largest
    absolute difference.
    """
    opponents = rated.select(
        F.col("number").alias("opponent"), F.reverse("ratings").alias("against")
    )
    sums = [
        PRIOR_GOALS + F.sum(F.col("bases")[k] * F.col("against")[k]) for k in (0, 1)
    ]
    external_terms = (
        cross_edges.join(opponents, "opponent")
        .groupBy("number")
        .agg(F.array(*sums).alias("found"))
    )
    updated = F.coalesce("found", "outside")
    estimate = F.col("outside")
    residuals = [
        F.log(updated[k] / estimate[k]) * F.sqrt(F.col("goals")[k]) for k in (0, 1)
    ]
    new_columns = {
        "gap": F.greatest(*[F.abs(updated[k] - estimate[k]) for k in (0, 1)]),
        "errors": F.array_append("errors", F.array(*residuals)),
        "outcomes": F.array_append(
            "outcomes", F.array(*[F.log(updated[k]) for k in (0, 1)])
        ),
    }
    return (
        rated.join(external_terms, "number", "left")
        .withColumns(new_columns)
        .drop("found")
    )


def _with_next_iterate(state: DataFrame, weights: np.ndarray) -> DataFrame:
    trimmed = state.withColumns(
        {
            name: F.slice(name, -len(weights), len(weights))
            for name in ("errors", "outcomes")
        }
    )
    log_estimates = [
        sum(float(weight) * F.col("outcomes")[n][k] for n, weight in enumerate(weights))
        for k in (0, 1)
    ]
    estimates = [
        F.greatest(F.exp(F.least(x, F.lit(_MAX_LOG_GOALS))), F.lit(PRIOR_GOALS))
        for x in log_estimates
    ]
    return trimmed.withColumn("outside", F.array(*estimates))


def _update_gram_matrix(gram: np.ndarray, dot_products: np.ndarray) -> np.ndarray:
    """Extend the Gram matrix with the latest residual's dot products. Restart if its norm has more than doubled."""
    if len(gram) == 0 or dot_products[-1] > 4 * gram[-1, -1]:
        return dot_products[-1:, None]
    return np.block([[gram, dot_products[:-1, None]], [dot_products]])[
        -ANDERSON_HISTORY_SIZE:, -ANDERSON_HISTORY_SIZE:
    ]


def _compute_anderson_weights(gram: np.ndarray) -> np.ndarray:
    """Return the mixing weights, summing to 1, that minimise the combined residual given its Gram matrix."""
    scale = 1 / np.sqrt(np.diag(gram))
    weights = scale * np.linalg.solve(
        gram * np.outer(scale, scale) + 1e-13 * np.eye(len(scale)), scale
    )
    return weights / weights.sum()
