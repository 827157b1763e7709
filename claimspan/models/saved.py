"""Save and load tree and forest models for scoring in later sessions without the training data.

A saved model is a bundle containing a standard Spark ML ``PipelineModel``, which maps feature
columns to predictions, and a manifest listing the ordered features and their categorical levels.
"""

import re
from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.wrapper import JavaModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif, struct

from claimspan.models.forest import Forest
from claimspan.models.training import Features, settled_number
from claimspan.models.tree import Tree
from claimspan.operators.evaluation import SCORE
from claimspan.sources.bundles import Bundle
from claimspan.sources.csv_files import REPORT_NULL
from claimspan.sources.tables import require_columns

MODEL, PIPELINE = "model", "pipeline"


def _to_sql_literal(level: str) -> str:
    """Quote a level for SQL, escaping quotes, backslashes, variables and ``__THIS__``."""
    return (
        "'"
        + re.sub(r"['\\$]|_(?=_)", lambda match: f"\\u{ord(match[0]):04x}", level)
        + "'"
    )


def _build_preprocessing_stages(features: Features) -> list[Transformer]:
    """Build persistable stages that replicate ``Features.as_vectors`` and count unseen levels."""
    positions = [
        f"coalesce(array_position(array({', '.join(map(_to_sql_literal, levels))}), {name}), 0)"
        for name, levels in features.levels.items()
    ]
    exprs = [
        *(f"greatest({x} - 1, 0)" for x in positions),
        *map(settled_number, features.numbers),
    ]
    input_cols = [f"_{name}_input" for name in features.names]
    select_exprs = [f"{expr} AS {name}" for expr, name in zip(exprs, input_cols)]
    select_exprs.append(f"{' + '.join(f'int({x} = 0)' for x in positions)} AS _unseen")
    return [
        SQLTransformer(statement=f"SELECT *, {', '.join(select_exprs)} FROM __THIS__"),
        VectorAssembler(inputCols=input_cols, outputCol="features"),
    ]


def _cast_to_numeric(df: DataFrame, col_name: str) -> Column:
    """Cast a column to double, treating ``REPORT_NULL`` in string columns as null."""
    is_string = dict(df.dtypes)[col_name] == "string"
    value = nullif(col_name, lit(REPORT_NULL)) if is_string else col(col_name)
    return value.cast("double").alias(col_name)


def save_model(
    spark: SparkSession, predictor: Tree | Forest, folder: str, **facts
) -> str:
    """Save a new model version in ``folder`` with ``facts`` as metadata, and return its path.

    Earlier versions are retained. If the save is interrupted, the latest complete one stays active.
    """
    features = predictor.features
    pipeline = PipelineModel([*_build_preprocessing_stages(features), predictor.model])
    facts |= {"levels": features.levels, "numbers": list(features.numbers)}
    bundle = Bundle.publish(
        spark, folder, MODEL, lambda x: pipeline.save(f"{x}/{PIPELINE}"), facts
    )
    return bundle.root


@dataclass(frozen=True)
class SavedModel:
    """A model loaded from a bundle. Its scores are identical to those of the original model."""

    features: Features
    pipeline: Transformer

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "SavedModel":
        """Load a given version, or the latest in a folder, failing on missing or modified files.

        The stages stay in the JVM because PySpark's loader would create a wrapper for every tree.
        """
        bundle = Bundle.find(spark, folder, MODEL).verified()
        java_model = spark._jvm.org.apache.spark.ml.PipelineModel.load(
            f"{bundle.root}/{PIPELINE}"
        )
        return cls(
            Features(bundle.facts["levels"], bundle.facts["numbers"]),
            JavaModel(java_model),
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``unseen_levels`` and ``predict_score``, which depend only on each row's features.

        Null numeric values are imputed as 0. Null or unseen levels map to the feature's first level.
        """
        require_columns(df, self.features.names, "the table of features")
        input_df = df.select(
            struct("*").alias("_row"),
            *(col(name).cast("string") for name in self.features.levels),
            *(_cast_to_numeric(df, name) for name in self.features.numbers),
        )
        predictions_df = self.pipeline.transform(input_df)
        is_classifier = "probability" in predictions_df.columns
        score = vector_to_array("probability")[1] if is_classifier else col(SCORE)
        unseen_levels = col("_unseen").alias("unseen_levels")
        return predictions_df.select("_row.*", unseen_levels, score.alias(SCORE))
