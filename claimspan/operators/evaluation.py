"""Evaluation metrics for models that predict long spells.

Every function takes rows with ``ssn_id``, ``label`` and ``predict_score``, and evaluates each
``by`` group independently. Label 1 is the positive class; null and NaN scores count as missing.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    expr,
    lit,
    row_number,
    try_divide,
)

from claimspan.functions.measures import (
    classify,
    exact_decimal,
    nan_to_null,
    share_rounded_down,
)
from claimspan.operators.keys import join_groups_null_safe
from claimspan.operators.ranking import with_rank, with_running_total
from claimspan.operators.sampling import sample_exact
from claimspan.runtime import broadcast_if_small
from claimspan.study import OUTREACH_FRACTION, SCORE_THRESHOLD, SEED

SCORE = "predict_score"
PER_MODEL = ("model",)

# Standard binary classification metrics. Division by zero returns null.
_METRIC_EXPRESSIONS = {
    "accuracy": "(tp + tn) / (tp + fp + tn + fn)",
    "sensitivity": "try_divide(tp, tp + fn)",
    "specificity": "try_divide(tn, tn + fp)",
    "ppv": "try_divide(tp, tp + fp)",
    "npv": "try_divide(tn, tn + fn)",
    "prevalence": "(tp + fn) / (tp + fp + tn + fn)",
    "balanced_accuracy": "(try_divide(tp, tp + fn) + try_divide(tn, tn + fp)) / 2",
    "kappa": "try_divide(2 * (double(tp) * tn - double(fp) * fn),"
    " double(tp + fp) * (fp + tn) + double(tp + fn) * (fn + tn))",
}


def _is_positive() -> Column:
    return col("label") == 1


def _drop_missing_scores(scores: DataFrame) -> DataFrame:
    return scores.filter(nan_to_null(SCORE).isNotNull())


def _top_share_size(share: Column) -> Column:
    return share_rounded_down(col("group_rows"), share)


def compute_confusion_matrices(
    scores: DataFrame,
    threshold: float = SCORE_THRESHOLD,
    positive_classes: Sequence[int] = (1,),
    by: Sequence[str] = PER_MODEL,
) -> DataFrame:
    """Compute confusion matrix counts and metrics for each class in ``positive_classes``."""
    grouped = _drop_missing_scores(scores).groupBy(
        *by,
        classify(col(SCORE), threshold).alias("predicted"),
        _is_positive().cast("int").alias("actual"),
    )
    return (
        grouped.count()
        .withColumn("positive_class", explode(lit(list(positive_classes))))
        .selectExpr(
            "*",
            "predicted = positive_class AS flagged",
            "predicted = actual AS correct",
        )
        .groupBy(*by, "positive_class")
        .agg(
            expr("sum(if(flagged AND correct, count, 0)) AS tp"),
            expr("sum(if(flagged AND NOT correct, count, 0)) AS fp"),
            expr("sum(if(NOT flagged AND correct, count, 0)) AS tn"),
            expr("sum(if(NOT flagged AND NOT correct, count, 0)) AS fn"),
        )
        .withColumns(
            {name: expr(formula) for name, formula in _METRIC_EXPRESSIONS.items()}
        )
    )


def sweep_thresholds(
    scores: DataFrame, threshold_pcts: Sequence[int], by: Sequence[str] = PER_MODEL
) -> DataFrame:
    """Compute accuracy, precision and recall at each threshold.

    ``is_best`` marks the most accurate threshold, choosing the lowest on ties. Rows are bucketed
    by the highest threshold they exceed, so all thresholds share one scan.
    """
    when_clauses = " ".join(
        f"WHEN {SCORE} > {percent / 100!r}D THEN {percent:d}"
        for percent in sorted(threshold_pcts, reverse=True)
    )
    buckets = _drop_missing_scores(scores).groupBy(
        *by,
        expr(f"CASE {when_clauses} END AS passed"),
        _is_positive().alias("positive"),
    )
    counts = (
        buckets.count()
        .withColumn("threshold_pct", explode(lit(list(threshold_pcts))))
        .withColumn("is_flagged", expr("coalesce(passed >= threshold_pct, false)"))
        .groupBy(*by, "threshold_pct")
        .agg(
            expr("sum(if(is_flagged, count, 0)) AS flagged"),
            expr("sum(if(is_flagged AND positive, count, 0)) AS hits"),
            expr("sum(if(is_flagged = positive, count, 0)) / sum(count) AS accuracy"),
            expr("sum(if(positive, count, 0)) AS positives"),
        )
    )
    accuracy_window = Window.partitionBy(*by).orderBy(desc("accuracy"), "threshold_pct")
    return counts.withColumns(
        {
            "precision": try_divide("hits", "flagged"),
            "recall": try_divide("hits", "positives"),
            "is_best": row_number().over(accuracy_window) == 1,
        }
    ).drop("positives")


def rank_scores(scores: DataFrame, by: Sequence[str] = PER_MODEL) -> DataFrame:
    """Rank by descending score, with missing scores last and ties broken by ``ssn_id``.

    This is the only sort that evaluation needs; the functions below all reuse its result.
    """
    cleaned = scores.withColumn(SCORE, nan_to_null(SCORE))
    return with_rank(cleaned, [desc_nulls_last(SCORE), "ssn_id"], by)


def compute_precision_recall(
    ranked: DataFrame, by: Sequence[str] = PER_MODEL
) -> DataFrame:
    """Compute cumulative ``hits``, precision, recall and population share ``k`` at each rank."""
    cumulative = with_running_total(
        ranked, _is_positive().cast("int"), "hits", "positives", by
    )
    return cumulative.selectExpr(
        *by,
        "ssn_id",
        "label",
        SCORE,
        "rank",
        "hits",
        "hits / rank AS precision",
        "try_divide(hits, positives) AS recall",
        "rank / group_rows AS k",
    )


def is_in_top_share(share: float) -> Column:
    """Return whether a row ranks in the top ``share`` of its group, rounding the cutoff down."""
    return col("rank") <= _top_share_size(exact_decimal(share))


def filter_top_share(ranked: DataFrame, share: float = OUTREACH_FRACTION) -> DataFrame:
    """Keep the top ``share`` of each group by rank. Ties at the cutoff do not add extra rows."""
    return ranked.filter(is_in_top_share(share))


def compute_metrics_at_shares(
    ranked: DataFrame, shares: Sequence[float], by: Sequence[str] = PER_MODEL
) -> DataFrame:
    """Compute precision, recall and accuracy when targeting each top ``share`` of a group.

    For accuracy, a row is predicted positive if its score is strictly above ``threshold``, the
    score of the last row in the top share.
    """
    with_cutoffs = ranked.withColumn(
        "share", explode(array(*map(exact_decimal, shares)))
    ).withColumn("pop_at_k", _top_share_size(col("share")))
    thresholds = with_cutoffs.filter("rank = pop_at_k").selectExpr(
        *by, "share", f"{SCORE} AS threshold"
    )
    predicted_positive = coalesce(col(SCORE) > col("threshold"), lit(False))
    return (
        join_groups_null_safe(
            with_cutoffs, broadcast_if_small(thresholds), [*by, "share"]
        )
        .groupBy(*by, "share", "pop_at_k", "threshold")
        .agg(
            count("*").alias("test_rows"),
            count_if(_is_positive()).alias("positives"),
            count_if(_is_positive() & expr("rank <= pop_at_k")).alias("hits"),
            count_if(_is_positive() == predicted_positive).alias("correct"),
        )
        .withColumns(
            {
                "accuracy": expr("if(threshold IS NULL, NULL, correct / test_rows)"),
                "precision_at_k": try_divide("hits", "pop_at_k"),
                "recall_at_k": expr(
                    "if(pop_at_k = 0, NULL, try_divide(hits, positives))"
                ),
            }
        )
        .drop("hits", "correct")
    )


def compare_precision_to_baselines(
    ranked: DataFrame,
    share: float = OUTREACH_FRACTION,
    seed: int = SEED,
    by: Sequence[str] = PER_MODEL,
) -> DataFrame:
    """Compare precision at ``share`` with the random-ranking and all-positive baselines."""
    decimal_share = exact_decimal(share)
    totals = (
        ranked.withColumn("pop_at_k", _top_share_size(decimal_share))
        .groupBy(*by, "pop_at_k")
        .agg(
            count_if(_is_positive() & expr("rank <= pop_at_k")).alias("hits"),
            avg(_is_positive().cast("int")).alias("all_slow_precision"),
        )
    )
    sample = sample_exact(
        ranked,
        "ssn_id",
        lambda row_count: share_rounded_down(row_count, decimal_share),
        seed,
        by,
    )
    random_baseline = sample.groupBy(
        *by, _top_share_size(decimal_share).alias("pop_at_k")
    ).agg(avg(_is_positive().cast("int")).alias("random_precision"))
    return join_groups_null_safe(totals, random_baseline, [*by, "pop_at_k"]).selectExpr(
        *by,
        "pop_at_k",
        "try_divide(hits, pop_at_k) AS model_precision",
        "random_precision",
        "all_slow_precision",
    )
