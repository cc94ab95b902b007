"""Score matches with a saved model. The forests are broadcast once, so applying them needs no shuffle."""

from collections.abc import Callable, Iterator
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from goalcast.columns import GOAL_COLUMNS, NUMERIC_FEATURES, MODEL_FEATURES, SIDES
from goalcast.functions.blobs import serialize_compressed, unpacked
from goalcast.functions.football import has_score
from goalcast.functions.numbers import all_finite, root_mean_square
from goalcast.functions.splits import DEFAULT_SEED, draw
from goalcast.operators.sizing import resize_partitions
from goalcast.operators.tree_walk import (
    NODE_BYTES,
    compute_feature_contributions,
    flatten,
    link_nodes,
    to_list_array,
    to_matrix,
    swapped_scores,
    predict_per_tree,
)
from goalcast.operators.vocabulary import division_index
from goalcast.sources.model_store import SavedModel

# Maximum model size per Python worker. Two forests of 18 full trees of depth 18 take about 600 MB.
MAX_MODEL_BYTES = 640 << 20

# Average size of the random groups within which feature values are permuted.
PERMUTATION_GROUP_ROWS = 2_000

# Maps each score component to the prefix of the features whose contributions it sums.
EFFECT_PREFIXES = {
    "division_effect": "division",
    "home_team_effect": "home_",
    "away_team_effect": "away_",
}


def _flatten_nodes(nodes: DataFrame, division_count: int) -> DataFrame:
    """Flatten the nodes into a few serialized `arrays` per `side`, within the tasks that read them."""

    def flatten_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for side in SIDES:
                if len(
                    side_nodes := pa.table(batch.filter(pc.equal(batch["side"], side)))
                ):
                    yield pa.record_batch(
                        {
                            "side": [side],
                            "arrays": [
                                serialize_compressed(
                                    flatten(side_nodes, division_count)
                                )
                            ],
                        }
                    )

    return nodes.mapInArrow(flatten_batches, "side string, arrays binary")


class Scorer:
    """Builds column expressions that apply a saved model.

    MLlib can only load forests from its own files and only returns their mean prediction. Traversing the node
    table also supports models exported as tables, and exposes individual trees and decision paths.
    Every expression takes arrays of the 19 features and returns a struct with a `home` and an `away`
    array, which are null when the features are null.
    """

    def __init__(self, model: SavedModel):
        self.divisions = model.divisions
        nodes = model.nodes.select(
            "side",
            "tree_no",
            "node_no",
            "prediction",
            "left_child",
            "right_child",
            "split_rule.*",
        )
        node_count, division_split_count = nodes.agg(
            F.count("*"), F.count_if(F.col("num_categories") != -1)
        ).first()
        model_bytes = (
            NODE_BYTES * node_count + len(self.divisions) * division_split_count
        )
        if model_bytes > MAX_MODEL_BYTES:
            raise ValueError(
                f"the model takes {model_bytes} bytes, which is too many to broadcast; use larger leaves"
            )
        chunks = _flatten_nodes(
            resize_partitions(nodes, node_count), max(len(self.divisions), 1)
        ).collect()
        blobs_by_side = {
            side: [chunk.arrays for chunk in chunks if chunk.side == side]
            for side in SIDES
        }
        if not all(blobs_by_side.values()):
            raise ValueError("scoring needs both a home and an away forest")
        forests = {
            side: link_nodes(map(unpacked, blobs))
            for side, blobs in blobs_by_side.items()
        }
        self._forests = nodes.sparkSession.sparkContext.broadcast(forests)

    def release(self) -> None:
        """Unpersist the broadcast forests on the executors. They are rebroadcast if the scorer is used again."""
        self._forests.unpersist()

    def features(self, division: Column, numeric_features: Column) -> Column:
        """Build the feature array. The division must be known and the 18 numeric features finite."""
        index = division_index(division, self.divisions).cast("double")
        return F.concat(F.array(index), numeric_features.cast("array<double>"))

    def _apply(self, walk: Callable[..., np.ndarray], *arrays: Column) -> Column:
        forests = self._forests

        @F.arrow_udf("home array<double>, away array<double>")
        def apply_forests(*batches: pa.Array) -> pa.Array:
            matrices = [to_matrix(batch, len(MODEL_FEATURES)) for batch in batches]
            outputs = [
                to_list_array(walk(forests.value[side], *matrices), like=batches[0])
                for side in SIDES
            ]
            return pa.StructArray.from_arrays(outputs, SIDES)

        return apply_forests(*arrays)

    def score_and_spread(self, features: Column) -> Column:
        """Return the mean and population standard deviation of the per-tree predictions."""

        def compute_mean_and_std(
            forest: SimpleNamespace, feature_matrix: np.ndarray
        ) -> np.ndarray:
            predictions = predict_per_tree(forest, feature_matrix)
            return np.column_stack(
                [sum(predictions) / len(predictions), predictions.std(axis=0)]
            )

        return self._apply(compute_mean_and_std, features)

    def scores_by_size(self, features: Column) -> Column:
        """Return the score at each forest size: the first tree, the first two trees, and so on."""

        def compute_cumulative_means(
            forest: SimpleNamespace, feature_matrix: np.ndarray
        ) -> np.ndarray:
            return predict_per_tree(forest, feature_matrix).cumsum(
                axis=0
            ).T / np.arange(1, len(forest.roots) + 1)

        return self._apply(compute_cumulative_means, features)

    def base_and_effects(self, features: Column) -> Column:
        """Return the mean root prediction followed by the effects in `EFFECT_PREFIXES`. They sum to the score."""
        effect_masks = [
            np.char.startswith(MODEL_FEATURES, prefix)
            for prefix in EFFECT_PREFIXES.values()
        ]

        def decompose_scores(
            forest: SimpleNamespace, feature_matrix: np.ndarray
        ) -> np.ndarray:
            contributions = compute_feature_contributions(forest, feature_matrix)
            base = np.full(len(feature_matrix), forest.prediction[forest.roots].mean())
            return np.column_stack(
                [base, *[contributions[:, mask].sum(axis=1) for mask in effect_masks]]
            )

        return self._apply(decompose_scores, features)

    def score_and_swaps(self, features: Column, donor: Column) -> Column:
        """Return the baseline score, followed by the score with each feature in turn replaced by the donor's value."""
        return self._apply(swapped_scores, features, donor)


def _prepare_scorable_matches(
    matches: DataFrame, scorer: Scorer, *extra_cols: str
) -> DataFrame:
    """Filter to matches with a known division and finite inputs, deduplicate them and assemble `features`."""
    valid_df = matches.filter(
        F.col("division").isin(scorer.divisions) & all_finite(*NUMERIC_FEATURES)
    )
    distinct_df = valid_df.select("match_id", *extra_cols, *MODEL_FEATURES).distinct()
    return distinct_df.select(
        "match_id",
        *extra_cols,
        scorer.features(F.col("division"), F.array(*NUMERIC_FEATURES)).alias(
            "features"
        ),
    )


def _unpivot_by_side(matches: DataFrame, scorer_output: Column) -> DataFrame:
    """Unpivot to one row per match and `side`, with that side's `goals` and its scorer output as `scores`."""
    side_structs = [
        F.struct(
            F.lit(side).alias("side"),
            F.col(goals_col).alias("goals"),
            F.col("walked")[side].alias("scores"),
        )
        for side, goals_col in GOAL_COLUMNS.items()
    ]
    return matches.withColumn("walked", scorer_output).select(
        F.inline(F.array(*side_structs))
    )


def score_matches(matches: DataFrame, scorer: Scorer) -> DataFrame:
    """Return each side's unrounded score and `spread` (standard deviation across trees) for every scorable match."""
    scored_df = _prepare_scorable_matches(matches, scorer).select(
        "match_id", scorer.score_and_spread(F.col("features")).alias("walked")
    )
    columns = [
        F.col("walked")[side][index].alias(f"{side}_{name}")
        for index, name in enumerate(["score", "spread"])
        for side in SIDES
    ]
    return scored_df.select("match_id", *columns)


def compute_forest_size_curve(matches: DataFrame, scorer: Scorer) -> DataFrame:
    """Compute the RMSE and MAE of each side's forest when only its first `tree_count` trees are used."""
    scorable_df = _prepare_scorable_matches(
        matches.filter(has_score()), scorer, *GOAL_COLUMNS.values()
    )
    sides_df = _unpivot_by_side(scorable_df, scorer.scores_by_size(F.col("features")))
    scores_df = sides_df.select(
        "side", "goals", F.posexplode("scores").alias("n", "score")
    )
    error = F.col("score") - F.col("goals")
    return scores_df.groupBy("side", (F.col("n") + 1).alias("tree_count")).agg(
        F.count("*").alias("match_count"),
        root_mean_square(error).alias("rmse"),
        F.avg(F.abs(error)).alias("mae"),
    )


def compute_permutation_importance(
    matches: DataFrame, scorer: Scorer, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute each side's baseline MSE, and its MSE with each feature in turn permuted across matches.

    Matches are randomly assigned to small groups, where each takes its replacement values from the next one (its
    donor). Every other match is then equally likely to be the donor, with one balanced shuffle and no global sort.
    """
    scorable_df = _prepare_scorable_matches(
        matches.filter(has_score()), scorer, *GOAL_COLUMNS.values()
    )
    group_count = max(
        1, scorable_df.select("match_id").distinct().count() // PERMUTATION_GROUP_ROWS
    )
    random_key = draw(seed, "donor")
    donor_window = Window.partitionBy(F.floor(random_key * group_count)).orderBy(
        random_key, "match_id"
    )
    paired_df = scorable_df.withColumn(
        "donor",
        F.coalesce(
            F.lead("features").over(donor_window),
            F.first("features").over(donor_window),
        ),
    )
    scores = F.col("scores")
    permuted_df = _unpivot_by_side(
        paired_df, scorer.score_and_swaps(F.col("features"), F.col("donor"))
    ).select(
        "side",
        "goals",
        scores[0].alias("base"),
        F.posexplode(F.slice(scores, 2, len(MODEL_FEATURES))).alias(
            "feature_index", "shuffled"
        ),
    )
    mse_exprs = [
        F.avg((F.col(name) - F.col("goals")) ** 2).alias(f"{name}_mse")
        for name in ("base", "shuffled")
    ]
    return permuted_df.groupBy("side", "feature_index").agg(
        F.count("*").alias("match_count"), *mse_exprs
    )
