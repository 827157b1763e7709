"""Train several model types on the earlier cohort and evaluate them on the later cohort."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit, xxhash64

from claimspan.functions.measures import exact_decimal, share_rounded_down
from claimspan.models.forest import Forest
from claimspan.models.logistic import Logistic
from claimspan.models.training import TrainingSet
from claimspan.models.tree import Tree
from claimspan.operators.encoding import split_label, temporal_split
from claimspan.operators.evaluation import SCORE, compute_metrics_at_shares, rank_scores
from claimspan.operators.keys import union_by_name
from claimspan.runtime import checkpoint, new_folder, run_concurrently
from claimspan.study import OUTREACH_FRACTION, SEED

METRICS = ("accuracy", "precision_at_k", "recall_at_k")


class Predictor(Protocol):
    """Scoring interface implemented by all fitted models."""

    def score(self, df: DataFrame) -> DataFrame:
        """Add the ``predict_score`` column."""


# Model name -> fit function taking a training set and a seed. Register new models here.
MODELS: dict[str, Callable[[TrainingSet, int], Predictor]] = {
    "LR": lambda training, seed: Logistic.fit(training),
    "DT": Tree.fit,
    "RF": Forest.fit,
}


def _cohort_sizes(df: DataFrame, by: Sequence[str]) -> DataFrame:
    return (
        df.withColumn("split", split_label())
        .groupBy(*by)
        .agg(
            expr("count_if(split = 'train') AS train_rows"),
            expr("count_if(split = 'train' AND label = 1) AS train_positives"),
            expr("count_if(split = 'test') AS test_rows"),
            expr("count_if(split = 'test' AND label = 1) AS positives"),
        )
    )


def _split_by_group(
    df: DataFrame, groups: Sequence[Mapping[str, str]]
) -> list[DataFrame]:
    """Return one DataFrame per group, using one partitioned write to avoid repeated full scans."""
    by, spark = list(groups[0]), df.sparkSession
    if not by:
        return [df]
    folder = new_folder(spark, "groups")
    keyed_df = df.withColumn("_group", xxhash64(*by))
    keyed_df.write.partitionBy("_group").parquet(folder)
    partitioned_df = spark.read.schema(keyed_df.schema).parquet(folder)
    group_keys = [xxhash64(*map(lit, group.values())) for group in groups]
    return [
        partitioned_df.filter(col("_group") == key).drop("_group") for key in group_keys
    ]


def _fit_and_score(
    df: DataFrame,
    groups: Sequence[Mapping[str, str]],
    numeric_cols: Sequence[str],
    models: Sequence[str],
    seed: int,
) -> DataFrame:
    """Fit each model once per group in a single bounded pool and union the scored test rows."""
    spark = df.sparkSession

    def prepare_datasets(group_df: DataFrame) -> tuple[TrainingSet, DataFrame]:
        train_df, test_df = temporal_split(group_df)
        return TrainingSet.of(train_df, numeric_cols), test_df

    def fit_and_score(
        model_name: str, training: TrainingSet, test_df: DataFrame
    ) -> DataFrame:
        scored_df = MODELS[model_name](training, seed).score(test_df)
        output_cols = [
            *groups[0],
            lit(model_name).alias("model"),
            "ssn_id",
            "label",
            SCORE,
        ]
        return checkpoint(scored_df.select(*output_cols))

    datasets = run_concurrently(
        spark, [partial(prepare_datasets, x) for x in _split_by_group(df, groups)]
    )
    fit_tasks = [
        partial(fit_and_score, name, *pair) for pair in datasets for name in models
    ]
    return union_by_name(run_concurrently(spark, fit_tasks))


def compare(
    df: DataFrame,
    numeric_cols: Sequence[str],
    models: Sequence[str] = tuple(MODELS),
    share: float = OUTREACH_FRACTION,
    seed: int = SEED,
    by: Sequence[str] = (),
) -> DataFrame:
    """Fit each model per group and return its accuracy, precision and recall at ``share``.

    ``by`` is intended for a few large groups, such as regions, since each runs its own distributed
    fits. Groups whose training data lacks either class are skipped and get null metrics.
    """
    if unknown := set(models) - set(MODELS):
        raise ValueError(
            f"unknown models {sorted(unknown)}; choose from {list(MODELS)}"
        )
    sizes_df = checkpoint(_cohort_sizes(df, by))
    report_df = sizes_df.select(
        *by,
        explode(lit(list(models))).alias("model"),
        "train_rows",
        "test_rows",
        "positives",
        share_rounded_down(col("test_rows"), exact_decimal(share)).alias("pop_at_k"),
    )
    eligible_df = sizes_df.filter("train_rows > 0 AND test_rows > 0")
    if by:
        eligible_df = eligible_df.filter("train_positives BETWEEN 1 AND train_rows - 1")
    groups = [{column: row[column] for column in by} for row in eligible_df.collect()]
    if not groups:
        return report_df.withColumns(dict.fromkeys(METRICS, lit(None).cast("double")))
    key_cols = [*by, "model"]
    ranked_df = rank_scores(
        _fit_and_score(df, groups, numeric_cols, models, seed), key_cols
    )
    metrics_df = compute_metrics_at_shares(ranked_df, [share], key_cols).select(
        *key_cols, *METRICS
    )
    return report_df.join(metrics_df, key_cols, "left")
