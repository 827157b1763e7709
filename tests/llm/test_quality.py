"""Tests for the label model on votes of known accuracy and the scorer on held-out labels."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit, xxhash64

from claimspan.llm.heuristics import TextProfile
from claimspan.llm.linear import sample_texts
from claimspan.llm.quality import (
    MIN_STEPS,
    N_FEATURES,
    fit_label_model,
    fit_logistic,
    fit_quality_model,
    quality_features,
)
from claimspan.llm.queries import score_quality
from tests.llm.support import make_documents_df, generate_text, with_conflicting_columns
from tests.support import get_max_partition_rows, rows, get_sample_data_dir


def collect_scores(model, docs_df) -> list[tuple]:
    return rows(docs_df.select("doc_id", model.predict(col("text"))["score"]))


def test_label_model_recovers_accuracies_from_vote_agreement():
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.99, 0.9, 0.95, 0.6, 0.85])
    accuracy_on_bad = np.array([0.5, 0.9, 0.7, 0.55, 0.8])
    is_good = rng.random((200_000, 1)) < 0.7
    is_correct = rng.random((len(is_good), 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, 1, -1) * (
        rng.random(is_correct.shape) < 0.8
    )
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.01)
    assert model.right_on_good == pytest.approx(accuracy_on_good, abs=0.015)
    assert model.right_on_bad == pytest.approx(accuracy_on_bad, abs=0.015)


def test_word_features_are_square_roots_of_scaled_term_frequencies():
    texts = ["The cat saw the\nCAT and the dog", "", generate_text(0, 40)]
    for text, (columns, values) in zip(
        texts, quality_features(TextProfile(texts)).examples()
    ):
        counts = Counter(text.lower().split())
        expected = sorted(n / counts.total() / 3 for n in counts.values())
        assert sorted(values[columns < N_FEATURES // 3] ** 2) == pytest.approx(expected)


def test_gradient_descent_matches_newtons_method():
    rng = np.random.default_rng(0)
    design = np.column_stack([rng.normal(0, 0.5, (50, 3)), np.ones(50)])
    targets = 1 / (1 + np.exp(design @ [1, -2, 0, 1] + rng.normal(0, 1, 50)))
    newton_weights = np.zeros(4)
    for _ in range(20):
        fitted = 1 / (1 + np.exp(-design @ newton_weights))
        hessian = design.T * fitted * (1 - fitted) @ design
        newton_weights += np.linalg.solve(hessian, design.T @ (targets - fitted))
    weights = fit_logistic([(np.arange(3), row[:3]) for row in design], targets)
    assert weights[[0, 1, 2, -1]] == pytest.approx(newton_weights, abs=0.02)


def test_training_uses_all_examples_when_count_exceeds_min_steps():
    examples = [(np.array([n]), np.ones(1)) for n in range(2 * MIN_STEPS)]
    assert fit_logistic(examples, [0, 1] * MIN_STEPS)[: len(examples)].all()


def test_sampling_selects_lowest_hashes_and_stays_distributed(spark, many_partitions):
    docs_df = make_documents_df(spark, [(n, f"text {n % 900}") for n in range(2_000)])
    hashed_rows = rows(docs_df.select(xxhash64("text"), "text"))
    sorted_by_hash = sorted(
        {(text_hash % 2**64, text) for text_hash, text in hashed_rows}
    )
    sample_df = sample_texts(docs_df, 210, lit(900))
    assert rows(sample_df, "place", "text") == [
        (n, text) for n, (_, text) in enumerate(sorted_by_hash[:210])
    ]
    assert get_max_partition_rows(sample_df) < 60


def test_quality_job_agrees_with_held_out_labels(spark):
    data_dir = get_sample_data_dir("sf0.01")
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    scored_df = score_quality(spark, data_dir).join(labels_df, "doc_id")
    keep_rate_by_label = dict(
        rows(scored_df.groupBy("quality").agg(avg(col("keep").cast("int"))))
    )
    assert keep_rate_by_label[1] >= 0.98 and keep_rate_by_label[0] <= 0.1


def test_scorer_handles_edge_cases_long_texts_and_conflicting_columns(spark):
    clean_rows = [(n, generate_text(n, 100)) for n in range(60)]
    # Generate synthetic low-quality documents by corrupting clean text.
    corrupted_rows = [
        (n, generate_text(n, 100).replace(" ", ["### ", " | "][n % 2]))
        for n in range(60, 75)
    ]
    corrupted_tail_text = generate_text(0, 1_000) + generate_text(1, 80_000).replace(
        " ", " | "
    )
    edge_cases = [
        (80, None),
        (81, ""),
        (82, " \n"),
        (83, corrupted_tail_text),
        (84, generate_text(2, 80_000)),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark,
            [*clean_rows, *corrupted_rows, *edge_cases, clean_rows[0], (None, "Fine.")],
        )
    )
    scores = collect_scores(fit_quality_model(docs_df), docs_df)
    assert [doc_id for doc_id, score in scores if score >= 0.5] == [
        None,
        0,
        *range(60),
        84,
    ]
    assert [score for doc_id, score in scores if doc_id in (80, 81, 82)] == [0.0] * 3
    assert scores[1] == scores[2]


def test_scorer_trains_on_heavily_duplicated_corpus(spark):
    # Generate synthetic low-quality documents by corrupting clean text.
    texts = [
        generate_text(n, 40).replace(" ", " " if n < 12 else "### ") for n in range(16)
    ]
    model = fit_quality_model(
        make_documents_df(spark, enumerate(texts * 500)), training_texts=16
    )
    scores = collect_scores(model, make_documents_df(spark, enumerate(texts)))
    assert [doc_id for doc_id, score in scores if score >= 0.5] == [*range(12)]


def test_clean_corpus_scores_high_and_empty_corpus_yields_neutral_model(spark):
    docs_df = make_documents_df(
        spark, [(n, generate_text(n, 5 + 10 * n)) for n in range(30)]
    )
    assert (
        min(score for _, score in collect_scores(fit_quality_model(docs_df), docs_df))
        > 0.9
    )
    untrained_model = fit_quality_model(docs_df.limit(0))
    assert {score for _, score in collect_scores(untrained_model, docs_df)} == {0.5}
    assert collect_scores(untrained_model, docs_df.limit(0)) == []
