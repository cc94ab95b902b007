"""Model persistence: the two random forests that predict goals and the vocabularies they were trained with."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalcast.operators.forest_models import Forest
from goalcast.session import map_concurrently
from goalcast.sources import folders, versions
from goalcast.sources.tables import collect_at_most, read_table, table_path, union_all

# A forest needs one bin per division, so any trainable division vocabulary is far below this limit.
MAX_DIVISIONS = 10_000

# MLlib's storage schema for forest nodes.
_MLLIB_NODE_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, rawCount: bigint, gain: double, "
    "leftChild: int, rightChild: int, "
    "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)
_FOREST_DIVISIONS_FILE = "forest_divisions.json"
VOCABULARY_SCHEMA = (
    "vocabulary string, label string, label_index int, label_count bigint"
)


@dataclass(frozen=True)
class SavedModel:
    """A saved model, represented as two DataFrames.

    `nodes` has the `stored_trees` schema. `vocabularies` has one row per `vocabulary` and `label`
    with its `label_index`; it stays distributed because the number of teams grows with the data.
    """

    nodes: DataFrame
    vocabularies: DataFrame

    def vocabulary(self, name: str) -> DataFrame:
        return self.vocabularies.filter(F.col("vocabulary") == name)

    @cached_property
    def divisions(self) -> list[str]:
        """The division labels, ordered by label index."""
        sorted_divisions = self.vocabulary("division").orderBy("label_index")
        return [
            row.label
            for row in collect_at_most(sorted_divisions, MAX_DIVISIONS, "divisions")
        ]


def save_vocabularies(vocabularies: DataFrame, folder: str) -> DataFrame:
    """Save vocabularies to a model folder and return a DataFrame backed by the written files."""
    vocabularies.write.parquet(f"{folder}/vocabularies")
    return load_vocabularies(vocabularies.sparkSession, folder)


def load_vocabularies(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(VOCABULARY_SCHEMA).parquet(f"{folder}/vocabularies")


def save_forests(
    spark: SparkSession,
    forests: Mapping[str, Forest | RandomForestRegressionModel],
    divisions: Mapping[str, list[list[int]]],
    folder: str,
) -> None:
    """Save each side's forest in MLlib's native format, with its mapping from categories to division indexes."""
    map_concurrently(
        spark, lambda side: forests[side].save(f"{folder}/forests/{side}"), forests
    )
    folders.write_json(spark, f"{folder}/{_FOREST_DIVISIONS_FILE}", dict(divisions))


def load_forest_divisions(
    spark: SparkSession, folder: str, side: str
) -> list[list[int]] | None:
    """Load the division indexes for each of a forest's categories. None means categories are already the indexes."""
    path = f"{folder}/{_FOREST_DIVISIONS_FILE}"
    return (
        folders.read_json(spark, path).get(side)
        if folders.exists(spark, path)
        else None
    )


def load_forest(folder: str, side: str) -> RandomForestRegressionModel:
    return RandomForestRegressionModel.load(f"{folder}/forests/{side}")


def _read_nodes(spark: SparkSession, folder: str, side: str) -> DataFrame:
    left_values = F.col("nodeData.split.leftCategoriesOrThreshold")
    num_categories = F.col("nodeData.split.numCategories")
    divisions = load_forest_divisions(spark, folder, side) or []
    # A lambda makes Spark fall back from codegen to interpreted evaluation, so skip it for an identity mapping.
    if any(
        division_indexes != [category]
        for category, division_indexes in enumerate(divisions)
    ):
        divisions_by_category = F.lit(divisions).cast("array<array<double>>")
        left_indexes = F.flatten(
            F.transform(
                left_values,
                lambda category: divisions_by_category[category.cast("int")],
            )
        )
        left_values = F.when(num_categories == -1, left_values).otherwise(left_indexes)
    split_rule = F.struct(
        F.col("nodeData.split.featureIndex").alias("feature_index"),
        left_values.alias("left_values"),
        num_categories.alias("num_categories"),
    )
    mllib_nodes = spark.read.schema(_MLLIB_NODE_SCHEMA).parquet(
        f"{folder}/forests/{side}/data"
    )
    return mllib_nodes.withColumns(
        {"side": F.lit(side), "split_rule": split_rule}
    ).selectExpr(
        "side",
        "bigint(treeID) AS tree_no",
        "bigint(nodeData.id) AS node_no",
        "nodeData.prediction AS prediction",
        "nodeData.impurity AS impurity",
        "nodeData.rawCount AS node_rows",
        "nodeData.gain AS gain",
        "bigint(nodeData.leftChild) AS left_child",
        "bigint(nodeData.rightChild) AS right_child",
        "split_rule",
    )


def read_model_folder(spark: SparkSession, folder: str) -> SavedModel:
    """Read the model written by a training run, whether or not it has been published."""
    nodes = union_all(
        _read_nodes(spark, folder, side)
        for side in folders.list_folder(spark, f"{folder}/forests")
    )
    return SavedModel(nodes, load_vocabularies(spark, folder))


def load_model(spark: SparkSession, location: str) -> SavedModel:
    """Load the latest published model at `location`, falling back to `stored_trees` and `stored_labels`."""
    if versions.list_published(spark, location) or not folders.exists(
        spark, table_path(location, "stored_labels")
    ):
        return read_model_folder(spark, versions.get_latest(spark, location).folder)
    labels = read_table(spark, location, "stored_labels")
    vocabularies = labels.select(
        "vocabulary", F.posexplode("label_list").alias("label_index", "label")
    )
    return SavedModel(read_table(spark, location, "stored_trees"), vocabularies)
