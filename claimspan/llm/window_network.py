"""The network that scores a window of words, and its per-task training loop on labelled texts.

A character-level bidirectional GRU with attention encodes each distinct word. Its output is
concatenated with the word embedding and fed to a second such GRU, which encodes the window
(Yang et al., 2016).
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from claimspan.llm.recurrent import Encoder, Encoding, sigmoid
from claimspan.llm.word_windows import Runs, Windows

EMBEDDING_SIZE = 8
SPELLER_STATE = 6
READER_STATE = 8
# Texts per class in each mini-batch, and the approximate number of windows to backpropagate.
STEP_TEXTS, STEP_WINDOWS = 4, 48
# Adam updates the dense weights. AdaGrad updates the embeddings, whose gradients are sparse.
WEIGHT_RATE = 0.01
MOMENTUM = 0.9
VARIANCE_MEMORY = 0.99
EMBEDDING_RATE, EMBEDDING_DAMPING = 1.0, 1e-6
# Fraction of words and n-grams treated as unknown in each step, for robustness to new spellings.
DROPOUT = 0.3


class Network(NamedTuple):
    """Model weights. ``embeddings`` has one row per known key, then a zero row for unknown keys."""

    embeddings: np.ndarray
    speller: Encoder
    reader: Encoder
    output: np.ndarray

    @classmethod
    def untrained(cls, vocabulary_size: int, seed: int = 0) -> "Network":
        """Initialise a network. Embeddings start at zero, so untrained keys have no effect."""
        rng = np.random.default_rng(seed)
        return cls(
            np.zeros((vocabulary_size + 1, EMBEDDING_SIZE), np.float32),
            Encoder.random(rng, EMBEDDING_SIZE, SPELLER_STATE),
            Encoder.random(rng, EMBEDDING_SIZE + 2 * SPELLER_STATE, READER_STATE),
            np.append(rng.normal(0, 0.5, 2 * READER_STATE), 0).astype(np.float32),
        )

    def flat(self) -> np.ndarray:
        """Flatten all weights into one vector, embeddings first."""
        return np.concatenate([array.ravel() for array in self._arrays()])

    def over(self, params: np.ndarray) -> "Network":
        """Return a network of the same shape whose weights are views into the flat ``params``."""
        arrays = self._arrays()
        slices = np.split(params, np.cumsum([array.size for array in arrays[:-1]]))
        embeddings, *layers, output = (
            s.reshape(a.shape) for s, a in zip(slices, arrays)
        )
        half = len(self.speller)
        return Network(
            embeddings, Encoder(*layers[:half]), Encoder(*layers[half:]), output
        )

    def _arrays(self) -> list[np.ndarray]:
        return [self.embeddings, *self.speller, *self.reader, self.output]


class Inputs(NamedTuple):
    """Windows, the embedding row indices of their keys, and a per-row ``is_known`` mask."""

    layout: Windows
    word_rows: np.ndarray
    context_rows: np.ndarray
    character_rows: np.ndarray
    is_known: np.ndarray

    @classmethod
    def of(cls, layout: Windows, vocabulary: np.ndarray) -> "Inputs":
        """Map keys to embedding rows. Out-of-vocabulary keys map to the extra final row."""
        known = pa.array(vocabulary)
        size = len(vocabulary)
        key_arrays = layout.word_keys, layout.context_keys, layout.character_keys
        rows = (
            pc.index_in(keys, known).fill_null(size).to_numpy() for keys in key_arrays
        )
        return cls(layout, *rows, np.arange(size + 1) < size)

    def rows_of(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return embedding rows for ``words`` and their characters, preferring known n-grams."""
        characters = self.layout.spellings.only(words).items()
        word = self.word_rows[words]
        context = self.context_rows[characters]
        return (
            np.where(self.is_known[word], word, len(self.is_known) - 1),
            np.where(self.is_known[context], context, self.character_rows[characters]),
        )


class NetworkOutput:
    """A forward pass that computes ``log_odds`` for the given windows."""

    def __init__(
        self, network: Network, inputs: Inputs, windows: np.ndarray, keep: bool = False
    ):
        layout = inputs.layout
        embeddings = network.embeddings
        words = layout.words_in(windows)
        runs = layout.windows.only(windows)
        spellings = Runs.adjoining(layout.spellings.lengths[words])
        self._network = network
        self._word_rows, character_rows = inputs.rows_of(words)
        self._spelled = Encoding(
            network.speller, embeddings, character_rows, spellings, keep
        )
        vectors = np.hstack([embeddings[self._word_rows], self._spelled.vectors])
        word_to_row = np.empty(len(inputs.word_rows), np.int32)
        word_to_row[words] = np.arange(len(words))
        rows = word_to_row[layout.words[runs.items()]]
        self._read = Encoding(
            network.reader, vectors, rows, Runs.adjoining(runs.lengths), keep
        )
        self.log_odds = self._read.vectors @ network.output[:-1] + network.output[-1]

    def backward(self, d_log_odds: np.ndarray) -> Network:
        """Backpropagate the gradient of ``log_odds`` to all weights. Requires ``keep=True``."""
        d_reader, d_words = self._read.backward(
            np.outer(d_log_odds, self._network.output[:-1])
        )
        d_speller, d_embeddings = self._spelled.backward(d_words[:, EMBEDDING_SIZE:])
        np.add.at(d_embeddings, self._word_rows, d_words[:, :EMBEDDING_SIZE])
        d_embeddings[-1] = 0
        d_output = np.append(d_log_odds @ self._read.vectors, d_log_odds.sum())
        return Network(d_embeddings, d_speller, d_reader, d_output)


def train(
    start: Network,
    inputs: Inputs,
    labels: np.ndarray,
    period: int,
    n_periods: int,
    min_steps: int,
) -> Network:
    """Run one of ``n_periods`` equal periods of gradient descent on text-level cross-entropy.

    Mini-batches are class-balanced. The periods total at least ``min_steps`` steps, or more if
    needed to cover every text. The second half of training disables dropout and decays the
    learning rates.
    """
    has_words = inputs.layout.texts.lengths > 0
    classes = [
        np.flatnonzero(has_words & (labels == label))
        for label in set(labels[has_words])
    ]
    n_steps = max(
        [min_steps, *(-(-len(text_ids) // STEP_TEXTS) for text_ids in classes)]
    )
    class_batches = [np.resize(text_ids, (n_steps, STEP_TEXTS)) for text_ids in classes]
    params = start.flat()
    rng = np.random.default_rng(period)
    network = start.over(params)
    weights = params[start.embeddings.size :]
    mean = np.zeros_like(weights)
    variance = np.zeros_like(weights)
    sum_sq = EMBEDDING_DAMPING
    steps = np.array_split(range(n_steps), n_periods)[period] if classes else []
    for t, step in enumerate(steps, 1):
        batch = np.concatenate([batches[step] for batches in class_batches])
        decay = min(2 * (1 - step / n_steps), 1)
        is_kept = inputs.is_known & (
            rng.random(len(inputs.is_known)) >= DROPOUT * (decay == 1)
        )
        gradient = _gradient(
            network, inputs._replace(is_known=is_kept), batch, labels[batch], rng
        )
        d_weights = gradient.flat()[start.embeddings.size :]
        mean += (d_weights - mean) * (1 - MOMENTUM) / (1 - MOMENTUM**t)
        variance += (
            (d_weights**2 - variance) * (1 - VARIANCE_MEMORY) / (1 - VARIANCE_MEMORY**t)
        )
        weights -= decay * WEIGHT_RATE * mean / (np.sqrt(variance) + 1e-8)
        sum_sq = sum_sq + (gradient.embeddings**2).sum(axis=1, keepdims=True)
        network.embeddings[:] -= (
            decay * EMBEDDING_RATE * gradient.embeddings / np.sqrt(sum_sq)
        )
    return network


def _gradient(
    network: Network,
    inputs: Inputs,
    text_ids: np.ndarray,
    labels: np.ndarray,
    rng: np.random.Generator,
) -> Network:
    """Estimate the mini-batch gradient, scoring each text by its highest-scoring window.

    A text's error is distributed over its windows in proportion to their odds. The forward pass
    covers all windows. The backward pass importance-samples them by error and reweights by inverse
    probability, so its memory use does not grow with text length.
    """
    windows = inputs.layout.texts.only(text_ids)
    window_ids, (offsets, counts) = windows.items(), Runs.adjoining(windows.lengths)
    log_odds = NetworkOutput(network, inputs, window_ids).log_odds.astype(float)
    max_log_odds = np.maximum.reduceat(log_odds, offsets)
    odds = np.exp(log_odds - np.repeat(max_log_odds, counts))
    per_text = (
        (sigmoid(max_log_odds) - labels)
        / np.add.reduceat(odds, offsets)
        / len(text_ids)
    )
    errors = odds * np.repeat(per_text, counts)
    sample_probs = np.minimum(
        STEP_WINDOWS * np.abs(errors) / (np.abs(errors).sum() or 1), 1
    )
    sampled = np.flatnonzero(rng.random(len(errors)) < sample_probs)
    output = NetworkOutput(network, inputs, window_ids[sampled], keep=True)
    return output.backward((errors[sampled] / sample_probs[sampled]).astype(np.float32))
