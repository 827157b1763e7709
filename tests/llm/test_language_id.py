"""Test language identification: holdout accuracy, the classifier hierarchy and edge cases."""

import re
from collections import Counter
from functools import reduce

import numpy as np
import pytest
from pyspark.sql.functions import array, col, inline, lit, when

from claimspan.llm.language_id import (
    FEATURE_BITS,
    N_FEATURES,
    LanguageModel,
    fit_language_model,
    fit_svm,
    letter_grams,
)
from claimspan.llm.queries import predict_languages
from claimspan.llm.tables import DOCUMENTS
from tests.llm.support import (
    SYLLABLES,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows, get_sample_data_dir


def collect_predictions(model, docs_df) -> list[tuple]:
    return rows(docs_df.select("doc_id", inline(array(model.predict(col("text"))))))


@pytest.fixture(scope="module")
def model(spark):
    labelled_rows = [
        (n, generate_text(n, 60, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 30)
    ]
    edge_case_rows = [
        (900, None, "en"),
        (901, "", "de"),
        (902, generate_text(0, 50), None),
        (None, "123", "fr"),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, labelled_rows + edge_case_rows + labelled_rows[:5])
    )
    return fit_language_model(docs_df, texts_per_language=20)


def test_features_are_square_roots_of_ngram_frequencies():
    def get_feature_index(ngram: str) -> int:
        ngram_hash = reduce(
            lambda acc, x: (acc + ord(x) + 1) * 0x9E3779B1 % 2**32, ngram, 0
        )
        return (len(ngram) - 1 << FEATURE_BITS) + (ngram_hash >> 32 - FEATURE_BITS)

    texts = ["Ab, 12 abé!", generate_text(0, 200, "de"), generate_text(1, 30, "xx")]
    for text, (indices, values) in zip(texts, letter_grams(texts).examples()):
        letters = re.sub(r"[\W\d_]+", "\0", f" {text.lower()} ")
        frequencies = Counter()
        for size in range(1, 5):
            for start in range(len(letters) - size + 1):
                frequencies[get_feature_index(letters[start : start + size])] += (
                    1 / (len(letters) - size + 1) / 4
                )
        assert dict(zip(indices.tolist(), values**2)) == pytest.approx(frequencies)


def test_coordinate_descent_matches_gradient_descent_weights():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(40, 5))
    features /= np.linalg.norm(features, axis=1, keepdims=True)
    labels = np.sign(features[:, 0] + rng.normal(0, 0.3, 40))
    expected_weights = np.zeros(5)
    for _ in range(20_000):
        hinge_loss = np.maximum(1 - labels * (features @ expected_weights), 0)
        expected_weights -= 0.002 * (
            expected_weights - 2 * 4.0 * (hinge_loss * labels) @ features
        )
    examples = [(np.arange(5), row) for row in features]
    weights = fit_svm(examples, labels, rng, cost=4.0, tolerance=1e-5)
    assert weights[:5] == pytest.approx(expected_weights, abs=1e-3)


def test_tie_resolves_to_first_language_code():
    families = [("de", "en"), ("fr",)]
    zero_weights = np.zeros(N_FEATURES)
    tied_model = LanguageModel(
        families, {tuple(families): zero_weights, (("de",), ("en",)): zero_weights}
    )
    assert [output.tolist() for output in tied_model.identify(["any text"])] == [
        ["de"],
        [0.25],
    ]


def test_trains_pairwise_svms_between_families_and_within_each_family(model):
    assert model.families == [("de", "en"), ("es", "fr"), ("xx",)]
    assert set(model.machines) == {
        (("de", "en"), ("es", "fr")),
        (("de", "en"), ("xx",)),
        (("es", "fr"), ("xx",)),
        (("de",), ("en",)),
        (("es",), ("fr",)),
    }


def test_distinguishes_related_languages_in_unseen_short_texts(model):
    languages = [*SYLLABLES] * 20
    predictions, scores = model.identify(
        [generate_text(1000 + n, 15, lang) for n, lang in enumerate(languages)]
    )
    assert list(predictions) == languages
    assert 0.5 < scores.min() and scores.max() <= 1


def test_texts_without_letters_are_undetermined_and_long_texts_are_not_truncated(
    spark, model
):
    mostly_french = generate_text(1, 2_000, "de") + generate_text(2, 150_000, "fr")
    uppercase_spanish = generate_text(3, 30, "es").upper()
    texts = [None, "", " \n", "12 + 3 = 15!", mostly_french, uppercase_spanish]
    predictions = collect_predictions(
        model, make_documents_df(spark, [*enumerate(texts), (5, uppercase_spanish)])
    )
    assert [row[1:] for row in predictions[:4]] == [("und", 0.0)] * 4
    assert [row[1] for row in predictions[4:]] == ["fr", "es", "es"]
    assert predictions[5] == predictions[6]


def test_learns_languages_from_heavily_duplicated_training_data(spark):
    originals = [
        (generate_text(n, 80, lang), lang) for n, lang in enumerate([*SYLLABLES] * 3)
    ]
    duplicated_rows = [(n, *original) for n, original in enumerate(originals * 300)]
    model = fit_language_model(
        make_documents_df(spark, duplicated_rows), texts_per_language=5
    )
    predictions, _ = model.identify(
        [generate_text(1_000, 60, lang) for lang in SYLLABLES]
    )
    assert list(predictions) == [*SYLLABLES]


def test_handles_single_language_null_label_and_empty_input(spark):
    docs_df = make_documents_df(spark, [(1, "some words", "en"), (2, "?", None)])
    assert collect_predictions(fit_language_model(docs_df), docs_df) == [
        (1, "en", 1.0),
        (2, "und", 0.0),
    ]
    empty_model = fit_language_model(docs_df.limit(0))
    assert collect_predictions(empty_model, docs_df) == [
        (1, "und", 0.0),
        (2, "und", 0.0),
    ]
    assert collect_predictions(empty_model, docs_df.limit(0)) == []


def test_holdout_predictions_are_accurate_without_label_leakage(spark, tmp_path):
    docs_df = DOCUMENTS.read(spark, get_sample_data_dir("sf0.01"))
    true_labels = dict(rows(docs_df, "doc_id", "lang"))
    predictions = rows(predict_languages(spark, get_sample_data_dir("sf0.01")))
    holdout = {
        doc_id: language
        for doc_id, is_holdout, language, _ in predictions
        if is_holdout
    }
    assert (
        sum(true_labels[doc_id] == lang for doc_id, lang in holdout.items())
        >= 0.98 * len(holdout)
        > 0
    )

    masked_lang = when(col("doc_id").isin(*holdout), "zz").otherwise(col("lang"))
    relabelled_df = docs_df.withColumns(
        {"lang": masked_lang, "source": lit("other")}
    ).repartition(3)
    relabelled_df.write.parquet(str(tmp_path / DOCUMENTS.file_name))
    assert rows(predict_languages(spark, str(tmp_path))) == predictions
