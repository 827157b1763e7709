"""Tests for the toxicity network: reference parity, gradient checks and held-out accuracy."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import array, avg, col, inline, when

from claimspan.llm import window_network
from claimspan.llm.queries import is_held_out, score_toxicity
from claimspan.llm.recurrent import Encoder
from claimspan.llm.tables import DOCUMENTS, LABELS
from claimspan.llm.toxic_passages import find_passages, redact, word_spans
from claimspan.llm.toxicity import fit_toxicity_model
from claimspan.llm.window_network import Inputs, Network, NetworkOutput, train
from claimspan.llm.word_windows import WINDOW_STRIDE, WINDOW_WORDS, Windows
from tests.llm.support import (
    make_documents_df,
    generate_text,
    make_partitioned_df,
    with_conflicting_columns,
)
from tests.support import rows, get_sample_data_dir

# Synthetic insults used as test data.
INSULTS = ["blorgh", "zaxxil", "grumpok", "vexmox"]


def generate_toxic_text(seed: int, n_words: int, insults=INSULTS) -> str:
    rng = random.Random(seed)
    words = generate_text(seed, n_words).split()
    for insult in rng.sample(insults, 2):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def make_random_network(texts: list[str]) -> tuple[Network, Inputs]:
    layout = Windows.of(texts)
    vocabulary = layout.keys_of(0)[::2]
    base_network = Network.untrained(len(vocabulary))
    network = base_network.over(
        np.random.default_rng(0).normal(0, 0.5, len(base_network.flat()))
    )
    network.embeddings[-1] = 0
    return network, Inputs.of(layout, vocabulary)


def compute_reference_encoding(
    weights: Encoder, vectors: list[np.ndarray]
) -> np.ndarray:
    def run_gru(direction: int, sequence: list[np.ndarray]) -> list[np.ndarray]:
        states = [np.zeros(weights.from_state.shape[-1])]
        bias = weights.bias[direction, :, 0]
        for vector in sequence:
            input_proj = np.split(weights.from_input[direction] @ vector + bias, 3)
            hidden_proj = np.split(weights.from_state[direction] @ states[-1], 3)
            reset, update = (
                1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate]))
                for gate in (0, 1)
            )
            states.append(
                update * states[-1]
                + (1 - update) * np.tanh(input_proj[2] + reset * hidden_proj[2])
            )
        return states[1:]

    outputs = np.hstack([run_gru(0, vectors), run_gru(1, vectors[::-1])[::-1]])
    attention = np.exp(np.tanh(outputs @ weights.to_key.T) @ weights.query)
    return attention @ outputs / attention.sum()


def decode_window_words(layout: Windows, window: int) -> list[str]:
    words = layout.words[layout.windows.only([window]).items()]
    code_points = (
        layout.character_keys[layout.spellings.only([word]).items()] for word in words
    )
    return ["".join(map(chr, word)) for word in code_points]


@pytest.mark.parametrize("n_words", [1, 48, 49, 80, 81, 1_000])
def test_windows_overlap_and_include_last_word(n_words):
    words = [f"w{n}" for n in range(n_words)]
    layout = Windows.of(["", " ".join(words), " ?! "])
    starts = range(0, max(n_words - WINDOW_WORDS + WINDOW_STRIDE, 1), WINDOW_STRIDE)
    assert layout.texts.lengths.tolist() == [0, len(starts), 0]
    actual = [decode_window_words(layout, window) for window in range(len(starts))]
    assert actual == [words[start : start + WINDOW_WORDS] for start in starts]
    assert actual[-1][-1] == words[-1]


def test_tokenizer_splits_long_words_without_truncation_and_keeps_inner_symbols():
    layout = Windows.of([f"«Bl*rgh!» {'語' * 45}"])
    assert decode_window_words(layout, 0) == ["bl*rgh", "語" * 20, "語" * 20, "語" * 5]


@pytest.mark.parametrize("blanks", ["  ", "\n\n", " \x1c", "\r\n", "\u3000" * 3])
def test_tokenizer_ignores_trailing_whitespace_in_chunk(blanks):
    assert Windows.of([f"word{blanks}"] * 2).windows.lengths.tolist() == [1, 1]
    assert Windows.of(["word", blanks]).texts.lengths.tolist() == [1, 0]


def test_packed_network_matches_reference_implementation():
    network, inputs = make_random_network(
        [generate_text(0, 100), "one", generate_text(1, 3_000, "fr")]
    )
    layout = inputs.layout
    embeddings = network.embeddings

    def embed_word(word: int) -> np.ndarray:
        (word_row,), char_rows = inputs.rows_of([word])
        return np.append(
            embeddings[word_row],
            compute_reference_encoding(network.speller, list(embeddings[char_rows])),
        )

    log_odds = NetworkOutput(network, inputs, layout.texts.items()).log_odds
    for window in [0, 1, 2, 3, 4, len(log_odds) - 1]:
        words = layout.words[layout.windows.only([window]).items()]
        pooled = compute_reference_encoding(
            network.reader, list(map(embed_word, words))
        )
        assert log_odds[window] == pytest.approx(
            np.append(pooled, 1) @ network.output, abs=1e-12
        )


def test_gradient_matches_finite_differences():
    network, inputs = make_random_network(
        [generate_text(0, 52), "a", generate_text(1, 5)]
    )
    windows = inputs.layout.texts.items()
    rng = np.random.default_rng(1)
    upstream_grad = rng.normal(size=len(windows))
    params = network.flat()
    gradient = (
        NetworkOutput(network, inputs, windows, keep=True)
        .backward(upstream_grad)
        .flat()
    )
    param_indices = network.over(np.arange(len(params)))
    for indices in [
        param_indices.embeddings[:-1],
        *param_indices.speller,
        *param_indices.reader,
        param_indices.output,
    ]:
        perturbation = np.zeros_like(params)
        perturbation[indices.ravel()] = rng.normal(0, 1e-6, indices.size)
        output_plus, output_minus = (
            NetworkOutput(network.over(params + delta), inputs, windows)
            for delta in (perturbation, -perturbation)
        )
        central_difference = (
            (output_plus.log_odds - output_minus.log_odds) @ upstream_grad / 2
        )
        assert gradient @ perturbation == pytest.approx(
            central_difference, rel=1e-5, abs=1e-14
        )


def test_training_uses_all_texts_regardless_of_corpus_size(monkeypatch):
    network, inputs = make_random_network([f"text {n}" for n in range(301)])
    seen_indices = set()
    monkeypatch.setattr(
        window_network,
        "_gradient",
        lambda _, __, texts, *rest: seen_indices.update(texts) or network,
    )
    for period in range(3):
        train(network, inputs, (np.arange(301) < 7).astype(int), period, 3, min_steps=5)
    assert seen_indices == set(range(301))


@pytest.fixture(scope="module")
def model(spark):
    inflected_insults = [
        insult + suffix for insult in INSULTS for suffix in ["", "s", "ed", "ing", "y"]
    ]
    texts = [
        (
            generate_toxic_text(n, 60, inflected_insults)
            if n % 3 == 0
            else generate_text(n, 60)
        )
        for n in range(450)
    ]
    texts += [texts[0]] * 200
    edge_cases = [(900, None), (901, ""), (None, "blorgh"), (1, texts[1])]
    label_rows = [(n, int(n % 3 == 0 or n >= 450)) for n in range(650)]
    label_rows += [(900, 1), (901, 1), (None, 0), (1, 0), (2, None), (4, 7), (5_000, 1)]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*enumerate(texts), *edge_cases])
    )
    labels_df = with_conflicting_columns(
        make_partitioned_df(spark, label_rows, "doc_id long, toxic int")
    )
    return fit_toxicity_model(docs_df, labels_df, shard_bytes=100_000)


def test_model_generalizes_to_unseen_texts_and_spellings(model):
    unseen_spellings = [f"{insult.upper()}ish!" for insult in INSULTS]
    assert (
        model.rate([generate_text(n, 90) for n in range(1_000, 1_050)])[0].max() < 0.5
    )
    assert (
        model.rate([generate_toxic_text(n, 90) for n in range(1_000, 1_050)])[0].min()
        > 0.5
    )
    assert (
        model.rate(
            [generate_toxic_text(n, 90, unseen_spellings) for n in range(1_000, 1_050)]
        )[0].min()
        > 0.5
    )


def test_model_handles_edge_cases_and_detects_toxicity_at_end_of_long_text(
    spark, model
):
    long_text = generate_text(0, 100_000)
    texts = [None, "", " \n?!", long_text, f"{long_text} blorgh zaxxil"]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*enumerate(texts), (4, texts[4])])
    )
    actual = rows(docs_df.select("doc_id", inline(array(model.predict(col("text"))))))
    assert actual[:3] == [(n, 0.0, 0, 0) for n in range(3)]
    assert actual[3][1] < 0.5 and actual[3][2:] == (3_125, 0)
    assert (
        actual[4][1] > 0.5
        and actual[4][2:] == (3_125, 1)
        and actual[5] == pytest.approx(actual[4])
    )
    assert rows(docs_df.limit(0).select(model.predict(col("text")))) == []
    assert model.rate(["", "..."])[0].tolist() == [0, 0]


def test_word_spans_match_network_tokenization():
    # Synthetic text designed to exercise tokenizer edge cases.
    whitespace = [
        chr(code_point) for code_point in range(0x3001) if chr(code_point).isspace()
    ]
    fragments = [*whitespace, *"«»!.*—\0\u200b\ufeff😀", "ab", "É", "語" * 21] * 2
    rng = random.Random(0)
    for _ in range(300):
        text = "".join(rng.choices(fragments, k=rng.randrange(30)))
        layout = Windows.of([text])
        expected = decode_window_words(layout, 0) if len(layout.words) else []
        assert [
            text[start : start + length].lower()
            for start, length in zip(*word_spans(text))
        ] == expected


def test_passages_merge_overlapping_independently_scored_toxic_windows(model):
    words = generate_text(7, 700).split()
    for position in [0, 200, 230, 698]:
        words[position : position + 2] = ["blorgh", "zaxxil"]
    words = [word.strip(".") for word in words]
    starts = range(0, len(words) - WINDOW_WORDS + WINDOW_STRIDE, WINDOW_STRIDE)
    window_scores, *_ = model.rate(
        [" ".join(words[start : start + WINDOW_WORDS]) for start in starts]
    )
    toxic_positions = {
        n
        for start, score in zip(starts, window_scores)
        if score >= 0.5
        for n in range(start, start + WINDOW_WORDS)
    }
    text = " ".join(words)
    clean_text_passages, passages = find_passages(model, [generate_text(8, 90), text])
    assert clean_text_passages == [] and len(passages) == 3
    passage_words = [
        word for start, end, _ in passages for word in text[start:end].split()
    ]
    assert passage_words == [
        word for n, word in enumerate(words) if n in toxic_positions
    ]
    assert max(score for *_, score in passages) == pytest.approx(
        window_scores.max(), abs=1e-5
    )


def test_redaction_masks_toxic_passages_and_preserves_other_texts(spark, model):
    long_text = generate_text(0, 100_000)
    texts = [
        None,
        "",
        " \n?!",
        long_text,
        "«Blorgh zaxxil!»",
        f"{long_text} blorgh zaxxil",
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, enumerate(texts)))
    result_df = docs_df.select(
        "doc_id", inline(array(redact(model, col("text"), mask="[…]")))
    )
    *clean_rows, short_toxic_row, long_toxic_row = result_df.orderBy("doc_id").collect()
    assert [(row.passages, row.text) for row in clean_rows] == [
        ([], text) for text in texts[:4]
    ]
    assert short_toxic_row.text == "«[…]!»" and [
        passage[:2] for passage in short_toxic_row.passages
    ] == [(1, 14)]
    ((start, end, _),) = long_toxic_row.passages
    assert end == len(texts[5]) and len(texts[5][start:].split()) <= WINDOW_WORDS
    assert long_toxic_row.text == f"{long_text[:start]}[…]"


def test_model_falls_back_to_class_prior_when_a_class_is_missing(spark):
    docs_df = make_documents_df(spark, [(1, "some words"), (2, "other words")])
    labels_df = make_partitioned_df(spark, [(1, 0), (2, 0)], "doc_id long, toxic int")
    assert fit_toxicity_model(docs_df, labels_df).rate(["any"])[0] == pytest.approx(
        [1 / 7]
    )
    assert fit_toxicity_model(docs_df.limit(0), labels_df).rate(["any"])[
        0
    ] == pytest.approx([1 / 3])


def test_toxicity_job_meets_held_out_recall_and_false_positive_targets(spark):
    data_dir = get_sample_data_dir("sf0.1")
    held_out_df = score_toxicity(spark, data_dir).filter("held_out")
    labelled_df = held_out_df.join(LABELS.read(spark, data_dir), "doc_id")
    flag_rate_by_label = dict(rows(labelled_df.groupBy("toxic").agg(avg("predicted"))))
    assert flag_rate_by_label[1] >= 0.85 and flag_rate_by_label[0] <= 0.01


def test_scores_are_independent_of_held_out_labels_and_metadata_columns(
    spark, tmp_path
):
    data_dir = get_sample_data_dir("sf0.001")
    flipped_label = when(is_held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    modified_dfs = {
        LABELS.file_name: LABELS.read(spark, data_dir).withColumn(
            "toxic", flipped_label
        ),
        DOCUMENTS.file_name: DOCUMENTS.read(spark, data_dir).drop("lang", "source"),
    }
    for file_name, df in modified_dfs.items():
        df.repartition(3).write.parquet(str(tmp_path / file_name))
    result_dfs = (
        score_toxicity(spark, input_dir) for input_dir in (data_dir, str(tmp_path))
    )
    before, after = (
        dict(rows(result_df, "doc_id", "score")) for result_df in result_dfs
    )
    assert after == pytest.approx(before, abs=1e-5)
