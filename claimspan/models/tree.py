"""A decision tree classifier whose nodes can be exported as a DataFrame."""

from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast

from claimspan.models.training import Features, TrainingSet
from claimspan.operators.evaluation import SCORE
from claimspan.runtime import new_folder, create_small_dataframe
from claimspan.study import SEED

MIN_LEAF_ROWS = 7
DEFAULT_DEPTH = 5
# Nodes are collected to the driver and leaves are broadcast, so cap the tree at 2 ** 17 nodes.
DEPTH_LIMIT = 16

NODE_SCHEMA = (
    "node_id bigint, parent_id bigint, side string, split_feature string, threshold double,"
    " left_levels array<string>, node_rows bigint, node_positives bigint, row_share double"
)


@dataclass(frozen=True)
class Node:
    """A tree node. Rows go left if the feature is at most ``threshold`` or in ``left_levels``."""

    node_id: int
    node_rows: int
    node_positives: int
    children: tuple[int, ...] = ()
    split_feature: str | None = None
    threshold: float | None = None
    left_levels: list[str] | None = None


def _parse_node(row: Row, features: Features) -> Node:
    counts = [round(count) for count in row.impurityStats]
    node_stats = {
        "node_id": row.id,
        "node_rows": sum(counts),
        "node_positives": sum(counts[1:]),
    }
    if row.leftChild < 0:
        return Node(**node_stats)
    feature = features.names[row.split.featureIndex]
    split_values = row.split.leftCategoriesOrThreshold
    if feature in features.levels:
        levels = enumerate(features.levels[feature])
        split_rule = {
            "left_levels": [level for index, level in levels if index in split_values]
        }
    else:
        split_rule = {"threshold": split_values[0]}
    children = (row.leftChild, row.rightChild)
    return Node(**node_stats, children=children, split_feature=feature, **split_rule)


@dataclass(frozen=True)
class Tree:
    """A fitted decision tree. Nodes are numbered in preorder, so the root is node 0."""

    features: Features
    model: DecisionTreeClassificationModel
    nodes: Mapping[int, Node]

    @classmethod
    def fit(
        cls, training: TrainingSet, seed: int = SEED, depth: int = DEFAULT_DEPTH
    ) -> "Tree":
        """Fit a tree using Gini impurity and read its nodes back from the saved model."""
        if depth > DEPTH_LIMIT:
            raise ValueError(f"a readable tree is at most {DEPTH_LIMIT} levels deep")
        spark = training.rows.sparkSession
        features = training.features
        model = DecisionTreeClassifier(
            impurity="gini",
            maxDepth=depth,
            minInstancesPerNode=MIN_LEAF_ROWS,
            maxBins=features.tree_bins,
            leafCol="_leaf",
            seed=seed,
        ).fit(features.as_vectors(training.rows))
        model_path = new_folder(spark, "tree")
        model.save(model_path)
        nodes = [
            _parse_node(row, features)
            for row in spark.read.parquet(f"{model_path}/data").collect()
        ]
        return cls(features, model, {node.node_id: node for node in nodes})

    def score(self, df: DataFrame) -> DataFrame:
        """Add each row's leaf ID, leaf training counts and positive rate (``predict_score``)."""
        leaves = [node for _, node in sorted(self.nodes.items()) if not node.children]
        leaves_df = create_small_dataframe(
            df.sparkSession,
            [{"_leaf": index, **asdict(leaf)} for index, leaf in enumerate(leaves)],
            "_leaf double, node_id bigint, node_rows bigint, node_positives bigint",
        )
        predictions_df = self.model.transform(self.features.as_vectors(df))
        return predictions_df.join(broadcast(leaves_df), "_leaf", "left").selectExpr(
            *df.columns,
            "node_id AS leaf_id",
            "node_rows AS leaf_rows",
            "node_positives AS leaf_positives",
            f"node_positives / node_rows AS {SCORE}",
        )

    def node_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per node with its parent, side, split rule and share of training rows."""
        parent_links = {
            child: {"parent_id": node.node_id, "side": side}
            for node in self.nodes.values()
            for child, side in zip(node.children, ["left", "right"])
        }
        total = self.nodes[0].node_rows
        records = [
            {
                **asdict(node),
                **parent_links.get(node_id, {}),
                "row_share": node.node_rows / total,
            }
            for node_id, node in sorted(self.nodes.items())
        ]
        return create_small_dataframe(spark, records, NODE_SCHEMA)
