"""Fitted forests backed by MLlib or a table of trees, with one interface for scoring, importances and saving."""

import json
import time
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from goalcast.functions.blobs import unpacked
from goalcast.operators.tree_walk import to_list_array, to_matrix, predict_per_tree
from goalcast.sources.tables import create_small_df

_NODE_FIELDS = (
    "tree_no int, node_no int, prediction double, impurity double, stats array<double>, node_rows bigint, "
    "gain double, left_child int, right_child int, feature_index int, left_values array<double>, num_categories int"
)
_MLLIB_NODE_EXPR = """struct(
    node_no AS id, prediction, impurity, stats AS impurityStats, node_rows AS rawCount, gain,
    left_child AS leftChild, right_child AS rightChild,
    struct(feature_index AS featureIndex, left_values AS leftCategoriesOrThreshold, num_categories AS numCategories)
    AS split
) AS nodeData"""


@dataclass(frozen=True)
class MllibForest:
    """A random forest fitted by MLlib."""

    model: RandomForestRegressionModel | RandomForestClassificationModel

    def score(self, df: DataFrame, features: Column, output_column: str) -> DataFrame:
        """Add the mean tree prediction for a feature array: a number, or a classifier's array of probabilities."""
        is_classifier = isinstance(self.model, RandomForestClassificationModel)
        score = vector_to_array("probability") if is_classifier else F.col("prediction")
        scored = self.model.transform(
            df.withColumn("features", array_to_vector(features))
        )
        return scored.select(*df.columns, score.alias(output_column))

    def importances(self) -> np.ndarray:
        """Return each feature's share of the impurity decrease, averaged over the trees."""
        return self.model.featureImportances.toArray()

    def save(self, path: str) -> None:
        self.model.save(path)

    def release(self) -> None:
        """Do nothing, as MLlib frees the executors' copies automatically."""


@dataclass(frozen=True, eq=False)
class TableForest:
    """A random forest stored as the table returned by `grow_trees`, for feature arrays of length `width`."""

    trees: DataFrame
    parameters: Mapping
    width: int
    classes: int

    @cached_property
    def _walks(self) -> Broadcast:
        serialized_trees = [
            bytes(blob)
            for _, blob in sorted(self.trees.select("tree_no", "walk").collect())
        ]
        return self.trees.sparkSession.sparkContext.broadcast(serialized_trees)

    def score(self, df: DataFrame, features: Column, output_column: str) -> DataFrame:
        broadcast_trees = self._walks
        num_features = self.width
        num_classes = self.classes

        @F.arrow_udf("array<double>" if num_classes else "double")
        def predict_forest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            trees = [unpacked(blob) for blob in broadcast_trees.value]
            for batch in batches:
                feature_matrix = to_matrix(batch, num_features)
                mean = sum(
                    predict_per_tree(tree, feature_matrix)[0] for tree in trees
                ) / len(trees)
                yield to_list_array(mean, like=batch) if num_classes else pa.array(mean)

        return df.withColumn(output_column, predict_forest(features))

    def importances(self) -> np.ndarray:
        totals = np.sum(
            [
                tree_importances
                for _, tree_importances in sorted(
                    self.trees.select("tree_no", "importances").collect()
                )
            ],
            axis=0,
        )
        return totals / (totals.sum() or 1)

    def save(self, path: str) -> None:
        """Write a regression forest in MLlib's format without collecting its nodes to the driver."""
        spark = self.trees.sparkSession
        schema = to_arrow_schema(StructType.fromDDL(_NODE_FIELDS))

        def deserialize_nodes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for blob in batch["nodes"]:
                    yield from unpacked(blob.as_py()).select(schema.names).cast(
                        schema
                    ).to_batches()

        def build_metadata(
            class_name: str, parameters: Mapping, **extra_fields: int
        ) -> str:
            header = {
                "class": f"org.apache.spark.ml.regression.{class_name}",
                "uid": f"{class_name}_{uuid.uuid4().hex[-12:]}",
            }
            header |= {
                "timestamp": int(time.time() * 1000),
                "sparkVersion": spark.version,
                "numFeatures": self.width,
            }
            header |= {
                "paramMap": {"impurity": "variance", **parameters},
                "defaultParamMap": {},
            }
            return json.dumps(header | extra_fields)

        nodes = self.trees.select("nodes").mapInArrow(deserialize_nodes, _NODE_FIELDS)
        nodes.selectExpr("tree_no AS treeID", _MLLIB_NODE_EXPR).write.parquet(
            f"{path}/data"
        )
        num_trees = self.parameters["numTrees"]
        tree_params = {
            name: self.parameters[name]
            for name in ("maxDepth", "maxBins", "minInstancesPerNode", "seed")
        }
        tree_metadata = [
            (tree_id, build_metadata("DecisionTreeRegressionModel", tree_params), 1.0)
            for tree_id in range(num_trees)
        ]
        tree_metadata = create_small_df(
            spark, tree_metadata, "treeID int, metadata string, weights double"
        )
        tree_metadata.coalesce(1).write.parquet(f"{path}/treesMetadata")
        forest_metadata = build_metadata(
            "RandomForestRegressionModel", self.parameters, numTrees=num_trees
        )
        create_small_df(spark, [(forest_metadata,)], "value string").coalesce(
            1
        ).write.text(f"{path}/metadata")

    def release(self) -> None:
        """Unpersist the broadcast trees on the executors. They are rebroadcast if the forest is used again."""
        self._walks.unpersist()


Forest = MllibForest | TableForest


def score_forests(
    df: DataFrame, features: Column, forests: Mapping[str, TableForest]
) -> DataFrame:
    """Add a prediction column per named regression forest, using one UDF so features are sent to Python only once."""
    broadcasts = {name: forest._walks for name, forest in forests.items()}
    (num_features,) = {forest.width for forest in forests.values()}

    @F.arrow_udf("array<double>")
    def predict_forests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        trees_by_forest = [
            [unpacked(blob) for blob in broadcast_trees.value]
            for broadcast_trees in broadcasts.values()
        ]
        for batch in batches:
            feature_matrix = to_matrix(batch, num_features)
            means = [
                sum(predict_per_tree(tree, feature_matrix)[0] for tree in trees)
                / len(trees)
                for trees in trees_by_forest
            ]
            yield to_list_array(np.column_stack(means), like=batch)

    scored = df.withColumn("_scores", predict_forests(features))
    return scored.withColumns(
        {name: F.col("_scores")[index] for index, name in enumerate(broadcasts)}
    ).drop("_scores")
