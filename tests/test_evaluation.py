"""Tests for evaluation metrics, using datasets small enough to verify by hand."""

import math

import pytest

from claimspan import plans
from claimspan.operators import evaluation
from claimspan.plans.definitions import build_sql_query
from claimspan.sources.tables import HOLDOUT_SCORES
from tests.support import make_table_df, rows, run_duckdb_sql, get_sample_data_dir


def make_scores_df(spark, *label_score_pairs):
    records = [
        {"ssn_id": ssn_id, "model": "m", "label": label, "predict_score": score}
        for ssn_id, (label, score) in enumerate(label_score_pairs)
    ]
    return make_table_df(spark, HOLDOUT_SCORES, records)


def test_switching_positive_class_swaps_sensitivity_and_specificity(spark):
    scored = make_scores_df(
        spark, (1, 0.9), (1, 0.8), (0, 0.1), (0, 0.2), (1, math.nan)
    )
    matrices = evaluation.compute_confusion_matrices(
        scored, 0.8, positive_classes=[0, 1]
    )
    assert rows(
        matrices, "positive_class", "sensitivity", "specificity", "accuracy", "kappa"
    ) == [
        (0, 1.0, 0.5, 0.75, 0.5),
        (1, 0.5, 1.0, 0.75, 0.5),
    ]


def test_kth_row_is_predicted_positive_for_precision_but_not_accuracy(spark):
    ranked = evaluation.rank_scores(
        make_scores_df(spark, (1, 0.9), (1, 0.5), (0, 0.5), (1, None))
    )
    metrics = evaluation.compute_metrics_at_shares(ranked, [0.1, 0.5, 1.0])
    assert rows(metrics, "pop_at_k", "precision_at_k", "threshold", "accuracy") == [
        (0, None, None, None),
        (2, 1.0, 0.5, 0.5),
        (4, 0.75, None, None),
    ]


def test_baselines_match_duckdb_and_random_precision_is_near_base_rate(
    spark, awkward_source
):
    for source in [get_sample_data_dir("sf0.1"), awkward_source]:
        expected = run_duckdb_sql(
            source,
            "SELECT model, count(*) // 10, avg((label = 1)::INT) FILTER (rank <= model_rows // 10),"
            f" avg((label = 1)::INT) FROM ({build_sql_query('ranked_scores')})"
            " GROUP BY model ORDER BY model",
        )
        actual = rows(plans.compare_baselines(spark, source))
        for row, expected_row in zip(
            actual, zip(*expected.to_pydict().values()), strict=True
        ):
            model, k, precision, random_precision, base_rate = row
            assert (model, k, precision, base_rate) == pytest.approx(expected_row)
            if k:
                assert random_precision * k == pytest.approx(
                    round(random_precision * k)
                )
                assert abs(random_precision - base_rate) <= 2.5 / math.sqrt(k)
            else:
                assert random_precision is None


def test_random_baseline_is_independent_of_scores_and_partitioning(spark):
    scored = HOLDOUT_SCORES.read(spark, get_sample_data_dir("sf0.01"))
    reversed_scores = scored.withColumn(
        "predict_score", -scored.predict_score
    ).repartition(5)

    def compute_random_precision(df):
        baselines = evaluation.compare_precision_to_baselines(
            evaluation.rank_scores(df)
        )
        return rows(baselines, "model", "random_precision")

    assert compute_random_precision(scored) == compute_random_precision(reversed_scores)
