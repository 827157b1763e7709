"""Evaluation metrics for each model in the holdout scores table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import count

from claimspan.operators import evaluation
from claimspan.operators.evaluation import SCORE
from claimspan.sources.tables import HOLDOUT_SCORES, Source
from claimspan.study import OUTREACH_FRACTION, SCORE_THRESHOLD, SEED


def _read_ranked_scores(spark: SparkSession, source: Source) -> DataFrame:
    return evaluation.rank_scores(HOLDOUT_SCORES.read(spark, source))


def confusion_matrix(
    spark: SparkSession, source: Source, *, threshold: float = SCORE_THRESHOLD
) -> DataFrame:
    """Compute each model's confusion matrix and metrics, with each class as positive in turn."""
    scores = HOLDOUT_SCORES.read(spark, source)
    return evaluation.compute_confusion_matrices(
        scores, threshold, positive_classes=[0, 1]
    )


def threshold_sweep(
    spark: SparkSession,
    source: Source,
    *,
    percents: Sequence[int] = tuple(range(5, 100, 5))
) -> DataFrame:
    """Compute accuracy, precision and recall at each threshold, and flag the best threshold."""
    return evaluation.sweep_thresholds(HOLDOUT_SCORES.read(spark, source), percents)


def precision_recall_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Compute precision and recall at every population share for each model's ranking."""
    return evaluation.compute_precision_recall(_read_ranked_scores(spark, source))


def metrics_at_k(
    spark: SparkSession, source: Source, *, percents: Sequence[int] = (1, 5, 10, 20, 50)
) -> DataFrame:
    """Compute each model's precision, recall and accuracy when targeting the top k percent."""
    shares = [percent / 100 for percent in percents]
    return evaluation.compute_metrics_at_shares(
        _read_ranked_scores(spark, source), shares
    ).selectExpr(
        "model",
        "int(share * 100) AS k_pct",
        "pop_at_k",
        "precision_at_k",
        "recall_at_k",
        "threshold",
        "accuracy",
    )


def compare_baselines(
    spark: SparkSession,
    source: Source,
    *,
    share: float = OUTREACH_FRACTION,
    seed: int = SEED
) -> DataFrame:
    """Compare each model's precision with random-ranking and all-positive (slow exit) baselines."""
    return evaluation.compare_precision_to_baselines(
        _read_ranked_scores(spark, source), share, seed
    )


def outreach_list(
    spark: SparkSession, source: Source, *, share: float = OUTREACH_FRACTION
) -> DataFrame:
    """List the claimants each model selects for outreach, and how many models select each one."""
    selected = evaluation.filter_top_share(
        _read_ranked_scores(spark, source), share
    ).dropna(subset=SCORE)
    model_count = count("*").over(Window.partitionBy("ssn_id"))
    return selected.select(
        "model", "ssn_id", "rank", SCORE, model_count.alias("picked_by")
    )
