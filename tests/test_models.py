"""Test models against brute-force reference fits on small datasets and on held-out accuracy."""

import math
from fractions import Fraction
from itertools import product
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql.functions import expr

from claimspan import plans, study
from claimspan.models import comparison, tree_size
from claimspan.models.forest import Forest
from claimspan.models.logistic import Logistic
from claimspan.models.permutation import permutation_importance
from claimspan.models.training import InsufficientTrainingDataError
from claimspan.models.tree import Tree
from claimspan.operators.cohorts import filter_entry_cohort
from claimspan.operators.features import CATEGORIES, FeatureSpec
from claimspan.plans.features.model_table import read_model_table
from claimspan.plans.prediction.entrants import score_entrants
from claimspan.runtime import run_concurrently, create_small_dataframe
from claimspan.sources.csv_files import write_reports
from claimspan.sources.tables import CLAIM_WEEKS
from tests.planted import (
    SCHEMA,
    compute_roc_auc,
    generate_labeled_records,
    make_training_set,
)
from tests.support import rows, get_sample_data_dir, read_report_lines


def build_design_matrix(pdf: pd.DataFrame, terms: list[str]) -> np.ndarray:
    def encode_term(term: str) -> np.ndarray:
        name, is_dummy, level = term.partition("=")
        return pdf[name] == level if is_dummy else pdf[name].fillna(0)

    return np.column_stack([np.ones(len(pdf)), *map(encode_term, terms[1:])]).astype(
        float
    )


def fit_reference_logistic_regression(
    pdf: pd.DataFrame, terms: list[str]
) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit the given terms by Newton's method and return estimates, standard errors and deviance."""
    design = build_design_matrix(pdf, terms)
    labels = pdf.label.to_numpy()
    estimates = np.zeros(len(terms))
    for _ in range(20):
        fitted = 1 / (1 + np.exp(-design @ estimates))
        covariance = np.linalg.inv(design.T * (fitted * (1 - fitted)) @ design)
        estimates += covariance @ design.T @ (labels - fitted)
    deviance = -2 * np.log(np.where(labels == 1, fitted, 1 - fitted)).sum()
    return estimates, np.sqrt(np.diag(covariance)), deviance


@pytest.fixture(scope="module")
def training(spark):
    return make_training_set(spark, generate_labeled_records(600))


@pytest.fixture(scope="module")
def saved_table(spark, tmp_path_factory):
    """Build the model table from the sf0.1 sample data and return job options pointing to it."""
    source = get_sample_data_dir("sf0.1")
    output_dir = tmp_path_factory.mktemp("features")
    plans.build_model_table(spark, source, str(output_dir))
    return {"source": source, "model_table": str(output_dir / "model_table")}


def test_coefficients_match_reference_newton_fit(spark, saved_table):
    actual_pdf = plans.logistic_coefficients(spark, **saved_table).toPandas()
    train_df = read_model_table(spark, saved_table["model_table"]).filter(
        "cohort = 'cohort1'"
    )
    estimates, std_errors, deviance = fit_reference_logistic_regression(
        train_df.toPandas(), list(actual_pdf.term)
    )
    assert list(actual_pdf.estimate) == pytest.approx(estimates, abs=1e-5)
    assert list(actual_pdf.std_error) == pytest.approx(std_errors, abs=1e-5)
    assert list(actual_pdf.z_value) == pytest.approx(estimates / std_errors, abs=1e-3)
    assert list(actual_pdf.aic) == pytest.approx(
        [deviance + 2 * len(actual_pdf)] * len(actual_pdf)
    )
    assert set(actual_pdf.train_rows) == {train_df.count()}
    assert "gender=Male" in set(actual_pdf.term) and "gender=Female" not in set(
        actual_pdf.term
    )


def test_binary_feature_coefficient_equals_log_odds_ratio(spark):
    observations = [("a", 1)] * 10 + [("a", 0)] * 30 + [("b", 1)] * 25 + [("b", 0)] * 15
    records = [
        {"ssn_id": person_id, "trade": trade, "label": label, "shift": "1"}
        for person_id, (trade, label) in enumerate(observations)
    ]
    coefficients_df = Logistic.fit(make_training_set(spark, records)).coefficients()
    slope = coefficients_df.filter("term = 'trade=b'").first()
    assert slope.estimate == pytest.approx(math.log(5))
    assert slope.std_error == pytest.approx(
        math.sqrt(1 / 10 + 1 / 30 + 1 / 25 + 1 / 15)
    )
    assert slope.p_value == pytest.approx(0.001019, abs=1e-6)


def test_constant_and_collinear_terms_are_reported_with_null_statistics(spark):
    records = [
        {**r, "shift": "2" if r["trade"] == "a" else "1", "y": 3.0}
        for r in generate_labeled_records(300)
    ]
    coefficients_df = Logistic.fit(make_training_set(spark, records)).coefficients()
    assert rows(coefficients_df.filter("estimate IS NULL"), "term") == [
        ("shift=2",),
        ("y",),
    ]
    assert (
        coefficients_df.filter(
            "p_value BETWEEN 0 AND 1 AND abs(aic - deviance - 10) < 1e-9"
        ).count()
        == 5
    )


def test_quasi_complete_separation_does_not_affect_other_coefficients(spark):
    records = generate_labeled_records(300)
    separated_records = [
        {**record, "trade": "z", "label": 1}
        for record in generate_labeled_records(305)[300:]
    ]
    actual_pdf = (
        Logistic.fit(make_training_set(spark, records + separated_records))
        .coefficients()
        .toPandas()
    )
    other_terms_pdf = actual_pdf[actual_pdf.term != "trade=z"]
    estimates, std_errors, _ = fit_reference_logistic_regression(
        pd.DataFrame(records), list(other_terms_pdf.term)
    )
    assert list(other_terms_pdf.estimate) == pytest.approx(estimates, abs=1e-5)
    assert list(other_terms_pdf.std_error) == pytest.approx(std_errors, abs=1e-5)
    assert actual_pdf.p_value[actual_pdf.term == "trade=z"].item() > 0.9


def test_unseen_level_is_scored_as_reference_level(spark, training):
    records = [
        {"ssn_id": 1, "trade": trade, "shift": "1", "x": 0.5} for trade in ["B", "new"]
    ]
    test_df = create_small_dataframe(spark, records, SCHEMA).withColumn(
        "n", training.features.unseen_levels()
    )
    reference, unseen = Logistic.fit(training).score(test_df).collect()
    assert reference.predict_score == unseen.predict_score
    assert (reference.n, unseen.n) == (0, 1)


DEGENERATE_ROWS = {
    "one row": generate_labeled_records(1),
    "only zeros": [{**record, "label": 0} for record in generate_labeled_records(30)],
    "only ones": [{**record, "label": 1} for record in generate_labeled_records(30)],
    "separated": [
        {**record, "label": int(record["x"] > 0)}
        for record in generate_labeled_records(60)
    ],
    "no variation": [
        {"ssn_id": i, "label": i % 2, "trade": "a", "shift": "1"} for i in range(20)
    ],
}


@pytest.mark.parametrize("case", DEGENERATE_ROWS)
def test_models_trained_on_degenerate_data_score_all_rows(spark, case):
    training = make_training_set(spark, DEGENERATE_ROWS[case])
    test_df = create_small_dataframe(
        spark,
        [*generate_labeled_records(20, seed=1), {"trade": "new", "shift": "new"}],
        SCHEMA,
    )
    logistic = Logistic.fit(training)
    forest = Forest.fit(training, trees=16)
    for model in [logistic, Tree.fit(training), forest]:
        assert (
            model.score(test_df).filter("predict_score BETWEEN 0 AND 1").count() == 21
        )
    assert logistic.coefficients().filter("NOT isnan(deviance)").count() >= 3
    assert sum(
        importance for (importance,) in rows(forest.importances(spark), "importance")
    ) in (
        0,
        pytest.approx(1),
    )


def test_fit_reports_non_convergence_at_iteration_limit(training, caplog):
    unconverged = Logistic.fit(training, max_passes=2)
    converged = Logistic.fit(training)
    assert caplog.text.count("has not converged") == 1
    assert [
        model.summary().first().converged for model in [unconverged, converged]
    ] == [False, True]


def test_complete_separation_converges_to_zero_deviance(spark):
    summary = (
        Logistic.fit(make_training_set(spark, DEGENERATE_ROWS["separated"]))
        .summary()
        .first()
    )
    assert summary.converged and summary.deviance < 1e-6


def test_fit_summary_is_saved_with_coefficients(spark, saved_table, tmp_path):
    summary = plans.logistic_fit_summary(
        spark, output=str(tmp_path), **saved_table
    ).first()
    train_df = read_model_table(spark, saved_table["model_table"]).filter(
        "cohort = 'cohort1'"
    )
    train_pdf = train_df.toPandas()
    terms = [
        line.split(",")[0]
        for line in read_report_lines(tmp_path / "logistic_coefficients")[1:]
    ]
    null_deviance, deviance = (
        fit_reference_logistic_regression(train_pdf, subset)[2]
        for subset in [terms[:1], terms]
    )
    n, k = len(train_pdf), len(terms)
    expected = [
        n,
        train_pdf.label.sum(),
        null_deviance,
        n - 1,
        k,
        n - k,
        deviance,
        deviance + 2 * k,
    ]
    assert summary[:-1] == pytest.approx(expected) and summary.converged
    assert deviance < 0.92 * null_deviance
    assert len(read_report_lines(tmp_path / "logistic_fit_summary")) == 2


@pytest.mark.parametrize(
    "job",
    [plans.logistic_fit_summary, plans.score_new_entrants, plans.model_release_package],
)
def test_model_jobs_return_no_rows_without_training_data(spark, empty_source, job):
    assert rows(job(spark, empty_source)) == []


def test_importance_is_the_decrease_in_squared_error_pooled_over_all_trees(
    spark, training
):
    forest = Forest.fit(training, depth=3, trees=6)
    nodes = {(node.tree, node.id): node for node in forest.nodes(spark).collect()}

    def compute_squared_error(tree_id: int, node_id: int) -> float:
        count, total, sum_of_squares = nodes[tree_id, node_id].impurityStats
        return sum_of_squares - total**2 / count

    decrease = dict.fromkeys(training.features.names, 0.0)
    for (tree_id, node_id), node in nodes.items():
        if node.leftChild >= 0:
            child_error = compute_squared_error(
                tree_id, node.leftChild
            ) + compute_squared_error(tree_id, node.rightChild)
            feature = training.features.names[node.split.featureIndex]
            decrease[feature] += compute_squared_error(tree_id, node_id) - child_error
    expected = {
        name: amount / sum(decrease.values()) for name, amount in decrease.items()
    }
    assert dict(
        rows(forest.importances(spark), "feature", "importance")
    ) == pytest.approx(expected)


def test_holdout_labels_do_not_leak_into_scores(spark, tmp_path):
    source = get_sample_data_dir("sf0.01")
    features_df = plans.build_model_table(spark, source, str(tmp_path))
    flipped_df = features_df.withColumn(
        "label", expr("if(cohort = 'cohort2', 1 - label, label)")
    )
    write_reports(spark, str(tmp_path), {"flipped": flipped_df})

    def run_on_both_tables(job, *columns: str) -> list[list[tuple]]:
        def run(table_name: str) -> list[tuple]:
            return rows(
                job(spark, source, model_table=str(tmp_path / table_name)), *columns
            )

        return run_concurrently(
            spark, [lambda: run("model_table"), lambda: run("flipped")]
        )

    for job in [plans.logistic_scores, plans.tree_scores, plans.forest_scores]:
        before, after = run_on_both_tables(job, "ssn_id", "predict_score")
        assert before == after
    before, after = run_on_both_tables(plans.compare_models, "model", "precision_at_k")
    assert [a[1] + b[1] for a, b in zip(before, after)] == pytest.approx([1, 1, 1])


def test_empty_training_set_raises_insufficient_data_error(spark):
    with pytest.raises(InsufficientTrainingDataError):
        make_training_set(spark, [])


def test_node_table_reproduces_counts_and_leaf_assignments(
    spark, saved_table, tmp_path
):
    nodes = plans.tree_nodes(spark, **saved_table).collect()
    features_pdf = (
        read_model_table(spark, saved_table["model_table"]).toPandas().fillna(0)
    )
    expected_leaves = []

    def traverse(node, node_pdf):
        train_pdf = node_pdf[node_pdf.cohort == "cohort1"]
        assert (node.node_rows, node.node_positives) == (
            len(train_pdf),
            train_pdf.label.sum(),
        )
        if node.split_feature is None:
            assert node.node_rows >= 7
            test_ids = node_pdf.ssn_id[node_pdf.cohort == "cohort2"]
            expected_leaves.extend(
                (i, node.node_id, train_pdf.label.mean()) for i in test_ids
            )
            return
        values = node_pdf[node.split_feature]
        is_categorical = node.split_feature in CATEGORIES
        left_mask = (
            values.isin(node.left_levels)
            if is_categorical
            else values <= node.threshold
        )
        for child in (other for other in nodes if other.parent_id == node.node_id):
            traverse(child, node_pdf[left_mask == (child.side == "left")])

    (root,) = [node for node in nodes if node.parent_id is None]
    traverse(root, features_pdf)
    scores_df = plans.tree_scores(spark, output=str(tmp_path), **saved_table)
    assert rows(scores_df, "ssn_id", "leaf_id", "predict_score") == sorted(
        expected_leaves
    )
    assert compute_roc_auc(scores_df) > 0.65

    ranked_rows = sorted(
        scores_df.collect(), key=lambda row: (-row.predict_score, row.ssn_id)
    )
    curve_pdf = pd.concat(
        map(pd.read_csv, (tmp_path / "tree_precision_recall").glob("*.csv"))
    )
    true_positives = np.cumsum([row.label for row in ranked_rows])
    assert list(curve_pdf.sort_values("rank").recall) == pytest.approx(
        true_positives / true_positives[-1]
    )
    assert "ssn_id" not in curve_pdf.columns


def test_pruning_finds_optimal_subtree_for_each_complexity_penalty(training):
    nodes = Tree.fit(training, depth=4).nodes

    def enumerate_subtrees(node) -> set[tuple[int, int]]:
        sizes_and_errors = {
            (0, min(node.node_positives, node.node_rows - node.node_positives))
        }
        if node.children:
            pairs = product(
                *(enumerate_subtrees(nodes[child]) for child in node.children)
            )
            sizes_and_errors |= {(1 + a[0] + b[0], a[1] + b[1]) for a, b in pairs}
        return sizes_and_errors

    pruning_path = tree_size.compute_pruning_path(nodes)
    assert len(pruning_path) > 2
    for alpha in (Fraction(step, 6) for step in range(1500)):
        best = min(
            enumerate_subtrees(nodes[0]), key=lambda s: (s[1] + alpha * s[0], s[0])
        )
        chosen = [subtree for min_alpha, subtree in pruning_path if min_alpha <= alpha][
            -1
        ]
        assert (len(chosen.splits), chosen.errors) == best


def test_cross_validation_detects_overfitting_on_random_labels(spark):
    rng = Random(8)
    noise_records = [
        {**record, "label": int(rng.random() < 0.4)}
        for record in generate_labeled_records(600)
    ]
    cv_results = tree_size.cross_validate_tree_sizes(
        make_training_set(spark, noise_records), folds=4
    ).collect()
    assert cv_results[-1].train_error < cv_results[0].train_error - 0.03
    assert cv_results[-1].cv_error > cv_results[-1].train_error + 0.05
    assert [row.n_splits for row in cv_results if row.is_chosen] == [0]


def test_cross_validation_retains_informative_splits(spark, saved_table):
    cv_results = (
        plans.tree_complexity(spark, **saved_table).orderBy("n_splits").collect()
    )
    train_errors = [row.train_error for row in cv_results]
    (chosen,) = [row for row in cv_results if row.is_chosen]
    assert (
        train_errors == sorted(set(train_errors), reverse=True)
        and cv_results[0].relative_error == 1
    )
    assert chosen.cv_error < cv_results[0].cv_error - 0.1
    assert "naics_maj_code_rv" in chosen.features_used


def test_logistic_scores_rank_holdout_cohort_and_write_reports(
    spark, saved_table, tmp_path
):
    scores_df = plans.logistic_scores(spark, output=str(tmp_path), **saved_table)
    assert compute_roc_auc(scores_df) > 0.72
    assert scores_df.filter("predict_label <> int(predict_score > 0.8)").isEmpty()
    _, *precisions = map(
        float, read_report_lines(tmp_path / "logistic_baselines")[1].split(",")
    )
    assert precisions[0] > max(precisions[1:])
    confusion_counts = read_report_lines(tmp_path / "logistic_confusion_matrix")[
        1
    ].split(",")[1:5]
    assert sum(map(int, confusion_counts)) == scores_df.count()


def test_forest_scores_rank_holdout_cohort(spark, saved_table):
    scores_df = plans.forest_scores(spark, **saved_table)
    assert compute_roc_auc(scores_df) > 0.72
    ranked_rows = sorted(
        scores_df.collect(), key=lambda row: (-row.predict_score, row.ssn_id)
    )
    assert [row.score_rank for row in ranked_rows] == list(
        range(1, len(ranked_rows) + 1)
    )


def test_forest_importance_ranks_signal_above_noise(spark, saved_table):
    ranks = dict(
        rows(
            plans.forest_importance(spark, **saved_table), "feature", "importance_rank"
        )
    )
    signal_ranks = [
        ranks[name] for name in ["naics_maj_code_rv", "age_scaled", "wages_2019_scaled"]
    ]
    assert sorted(ranks.values()) == list(range(1, 14))
    assert max(signal_ranks) < min(ranks["gender"], ranks["ethnicity"])


def test_node_id_caching_is_enabled_and_does_not_change_forest(spark):
    training = make_training_set(spark, generate_labeled_records(400))
    forest = Forest.fit(training, trees=20)
    assert forest.model.getCacheNodeIds()
    params = {
        param.name: value for param, value in forest.model.extractParamMap().items()
    }
    uncached_estimator = RandomForestRegressor(**{**params, "cacheNodeIds": False})
    uncached_forest = Forest(
        forest.features,
        uncached_estimator.fit(forest.features.as_vectors(training.rows)),
    )
    assert rows(forest.nodes(spark)) == rows(uncached_forest.nodes(spark))


def test_forest_depends_on_seed_but_not_row_order(spark):
    test_df = create_small_dataframe(
        spark, generate_labeled_records(50, seed=1), SCHEMA
    )
    records = generate_labeled_records(2000)
    training = make_training_set(spark, records)
    reordered = make_training_set(spark, records[::-1])
    forest = Forest.fit(training, seed=1, trees=20)
    assert forest.model.getNumTrees == 20
    assert rows(Forest.fit(reordered, seed=1, trees=20).score(test_df)) == rows(
        forest.score(test_df)
    )
    assert rows(Forest.fit(training, seed=2, trees=20).score(test_df)) != rows(
        forest.score(test_df)
    )


def test_permutation_increases_error_only_for_informative_features(
    spark, training, many_partitions
):
    model = Logistic.fit(training)
    test_df = create_small_dataframe(
        spark, generate_labeled_records(2000, seed=1), SCHEMA
    )
    importances = permutation_importance(
        model, test_df, training.features.names
    ).collect()
    increase = {row.feature: row.increase_pct for row in importances}
    assert min(increase["trade"], increase["x"]) > 0.2
    assert max(abs(increase["shift"]), abs(increase["y"])) < 0.03
    baseline_mse = (
        model.score(test_df).selectExpr("avg(pow(predict_score - label, 2))").first()[0]
    )
    assert importances[0].unshuffled_error == pytest.approx(baseline_mse)


def test_permutation_importance_does_not_rescore_unchanged_rows(spark):
    test_df = spark.range(10).selectExpr(
        "id AS ssn_id", "id AS label", "id AS x", "7 AS y"
    )
    scored_row_counts = []

    class SpyModel:
        def score(self, variants_df):
            scored_row_counts.append(variants_df.count())
            return variants_df.selectExpr("*", "x + 1.0D AS predict_score")

    errors = dict(
        rows(
            permutation_importance(SpyModel(), test_df, ["x", "y"]),
            "feature",
            "shuffled_error",
        )
    )
    assert scored_row_counts == [20]
    assert errors["y"] == 1 and errors["x"] > 1


def test_industry_has_highest_forest_permutation_importance(spark, saved_table):
    importances_df = plans.forest_permutation_importance(spark, **saved_table)
    assert rows(importances_df, "increase_pct", "feature")[-1][1] == "naics_maj_code_rv"


def test_precision_at_k_exceeds_base_rate_for_every_model(spark):
    metrics = plans.compare_models(spark, get_sample_data_dir("sf0.1")).collect()
    assert sorted(row.model for row in metrics) == ["DT", "LR", "RF"]
    for row in metrics:
        assert row.pop_at_k == row.test_rows // 10
        assert row.precision_at_k > row.positives / row.test_rows + 0.2
        assert row.recall_at_k == pytest.approx(
            row.precision_at_k * row.pop_at_k / row.positives
        )


def test_regional_comparison_matches_single_region_run(spark, tmp_path):
    source = get_sample_data_dir("sf0.1")
    options = {"models": ["LR", "DT"], "share": 0.2}
    regional_df = plans.regional_compare_models(spark, source, **options)
    plans.regional_model_table(spark, source, str(tmp_path), regions=["Uplands"])
    partition_path = str(tmp_path / "regional_model_tables" / "region=Uplands")
    single_region_df = plans.compare_models(
        spark, source, model_table=partition_path, **options
    )
    assert regional_df.count() == 5 * 2
    assert rows(
        regional_df.filter("region = 'Uplands'"), *single_region_df.columns
    ) == rows(single_region_df)


def test_single_class_region_is_reported_with_null_metrics(spark):
    levels = dict.fromkeys(CATEGORIES, "same")
    records = [
        {
            **record,
            **levels,
            "region": region,
            "cohort": cohort,
            "label": record["label"] * label_multiplier,
        }
        for region, label_multiplier in [("mixed", 1), ("all fast", 0)]
        for cohort in ["cohort1", "cohort2"]
        for record in generate_labeled_records(40)
    ]
    string_fields = ", ".join(
        f"{name} string" for name in ["region", "cohort", *CATEGORIES]
    )
    features_df = create_small_dataframe(spark, records, f"{SCHEMA}, {string_fields}")
    metrics_df = comparison.compare(features_df, ["x"], models=["LR"], by=["region"])
    actual_df = metrics_df.selectExpr(
        "region", "train_rows", "pop_at_k", "accuracy IS NULL"
    )
    assert rows(actual_df) == [("all fast", 40, 4, True), ("mixed", 40, 4, False)]


def test_saved_model_scores_new_entrants_using_first_week_features(spark, tmp_path):
    source = get_sample_data_dir("sf0.1")
    model_dir = str(tmp_path / "out")
    scored_rows = (
        plans.score_new_entrants(spark, source, model_dir)
        .orderBy("score_rank")
        .collect()
    )

    cohorts = {"cohort1": study.SPRING_ENTRY_WEEKS, "cohort2": study.LATEST_ENTRY_WEEKS}
    spec = FeatureSpec(cohorts, pay="first", impute_from="cohort1")
    pdf = (
        plans.build_model_table(spark, source, spec=spec).toPandas().set_index("ssn_id")
    )
    train_pdf = pdf[pdf.cohort == "cohort1"]
    entrants_pdf = pdf[pdf.cohort == "cohort2"]
    dummies = [
        f"{name}={level}"
        for name in CATEGORIES
        for level in sorted(set(train_pdf[name]))[1:]
    ]
    terms = ["(Intercept)", *dummies, *spec.scaled_numbers]
    ranked_pdf = entrants_pdf.loc[[row.ssn_id for row in scored_rows]]
    expected = 1 / (
        1
        + np.exp(
            -build_design_matrix(ranked_pdf, terms)
            @ fit_reference_logistic_regression(train_pdf, terms)[0]
        )
    )
    assert len(scored_rows) == len(entrants_pdf) > 20
    assert [row.predict_score for row in scored_rows] == pytest.approx(
        sorted(expected)[::-1], abs=1e-5
    )
    assert [row.predict_score for row in scored_rows] == pytest.approx(
        expected, abs=1e-5
    )
    assert [row.selected for row in scored_rows] == [
        n < len(scored_rows) // 10 for n in range(len(scored_rows))
    ]
    assert (
        len(read_report_lines(tmp_path / "out" / "selected_entrants"))
        == 1 + len(scored_rows) // 10
    )

    latest_cohort_df = filter_entry_cohort(
        CLAIM_WEEKS.read(spark, source), study.LATEST_ENTRY_WEEKS
    )
    first_week = "min(week_end_date) OVER (PARTITION BY ssn_id, county_fips_code)"
    modified_pay = expr(f"if(week_end_date > {first_week}, 7, total_pay)")
    modified_df = latest_cohort_df.withColumn("total_pay", modified_pay)
    modified_df.write.parquet(str(tmp_path / "later" / CLAIM_WEEKS.file_name))
    rescored_df = score_entrants(spark, [str(tmp_path / "later"), source], model_dir)
    original_scores = {row.ssn_id: row.predict_score for row in scored_rows}
    assert dict(rows(rescored_df, "ssn_id", "predict_score")) == pytest.approx(
        original_scores
    )
