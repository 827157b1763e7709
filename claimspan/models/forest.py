"""Random forest regression on the 0/1 label, using the mean prediction as the score."""

from dataclasses import dataclass

from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from claimspan.models.training import Features, TrainingSet
from claimspan.operators.evaluation import SCORE
from claimspan.runtime import checkpoint, new_folder, create_small_dataframe
from claimspan.study import SEED

TREES = 500
CANDIDATES_PER_SPLIT = 6
MIN_LEAF_ROWS = 5
DEFAULT_DEPTH = 5


class _LazyForestModel(RandomForestRegressionModel):
    """A random forest model that creates the Python wrappers for its trees lazily.

    PySpark's own class creates them after every fit, which can take longer than training.
    """

    @property
    def trees(self) -> list[DecisionTreeRegressionModel]:
        return super().trees


class _LazyForestRegressor(RandomForestRegressor):
    def _create_model(self, java_model) -> _LazyForestModel:
        return _LazyForestModel(java_model)


@dataclass(frozen=True)
class Forest:
    """A fitted random forest."""

    features: Features
    model: RandomForestRegressionModel

    @classmethod
    def fit(
        cls,
        training: TrainingSet,
        seed: int = SEED,
        depth: int = DEFAULT_DEPTH,
        trees: int = TREES,
    ) -> "Forest":
        """Train all trees in one fit, each on its own bootstrap sample of the full training set.

        Node IDs are cached per row to avoid traversing every tree from the root at each depth.
        """
        features = training.features
        regressor = _LazyForestRegressor(
            numTrees=trees,
            bootstrap=True,
            featureSubsetStrategy=str(CANDIDATES_PER_SPLIT),
            minInstancesPerNode=MIN_LEAF_ROWS,
            maxDepth=depth,
            maxBins=features.tree_bins,
            cacheNodeIds=True,
            predictionCol=SCORE,
            seed=seed,
        )
        train_df = checkpoint(
            features.as_vectors(training.rows).select("label", "features")
        )
        return cls(features, regressor.fit(train_df))

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``predict_score``, the mean of the trees' predictions."""
        return self.model.transform(self.features.as_vectors(df)).selectExpr(
            *df.columns, SCORE
        )

    def nodes(self, spark: SparkSession) -> DataFrame:
        """Return the nodes of all trees by saving the model and reading back its Parquet data."""
        model_path = new_folder(spark, "forest")
        self.model.save(model_path)
        return (
            spark.read.parquet(f"{model_path}/data")
            .toDF("tree", "node")
            .select("tree", "node.*")
        )

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return each feature's share of the decrease in squared error, summed over all splits."""
        # Gain is per bootstrap row, so weight it by the node's row count (impurityStats[0]).
        weighted_gain = F.sum(col("gain") * col("impurityStats")[0])
        splits_df = self.nodes(spark).filter("leftChild >= 0")
        gains = dict(
            splits_df.groupBy("split.featureIndex").agg(weighted_gain).collect()
        )
        total_gain = sum(gains.values()) or 1
        shares = {
            name: gains.get(i, 0) / total_gain
            for i, name in enumerate(self.features.names)
        }
        ranked = sorted(shares.items(), key=lambda item: (-item[1], item[0]))
        records = [
            {"feature": feature, "importance": share, "importance_rank": rank}
            for rank, (feature, share) in enumerate(ranked, start=1)
        ]
        return create_small_dataframe(
            spark, records, "feature string, importance double, importance_rank int"
        )
