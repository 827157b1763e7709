"""A weakly supervised quality classifier that needs no manual labels.

Heuristic labellers vote on every document. Expectation-maximisation estimates each labeller's
accuracy from their agreement across the whole corpus (Dawid and Skene, 1979). The resulting
posterior probabilities are the soft labels of a logistic regression on hashed features, which
then scores whole texts, including those on which the labellers abstain.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit

from claimspan.llm.averaging import average_fits
from claimspan.llm.heuristics import (
    BAD,
    GOOD,
    LABELLERS,
    CharClass,
    Labeller,
    TextProfile,
)
from claimspan.llm.joins import group_round_robin
from claimspan.llm.linear import (
    Example,
    SparseRows,
    approx_distinct_texts,
    hashed_features,
    sample_texts,
)
from claimspan.llm.texts import iter_chunks, map_texts, splitmix64, iter_texts

FEATURE_BITS, FEATURE_KINDS = 16, 3
N_FEATURES = FEATURE_KINDS << FEATURE_BITS
# Vote patterns are aggregated on the executors; at most 3 ** 13 are collected to the driver.
MAX_LABELLERS = 13
POSTERIOR_TOLERANCE = 1e-8
# Each task trains on at most SHARD_TEXTS texts, in full epochs totalling at least MIN_STEPS steps.
SHARD_TEXTS, MIN_STEPS = 2_000, 30_000


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good text, and each labeller's accuracy on good and bad texts."""

    good_share: float
    right_on_good: np.ndarray
    right_on_bad: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that each text is good given its votes, ignoring abstentions."""
        good_weights = np.log(self.right_on_good / (1 - self.right_on_bad))
        bad_weights = np.log(self.right_on_bad / (1 - self.right_on_good))
        prior = np.log(self.good_share / (1 - self.good_share))
        return _sigmoid(
            prior + (votes == GOOD) @ good_weights - (votes == BAD) @ bad_weights
        )


def fit_label_model(patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit the label model by expectation-maximisation over distinct vote patterns and their counts.

    The initial model is a prior that most texts are good and that labellers rarely flag good texts.
    The prior also adds a few pseudo-counts, which stabilise the fit on a corpus with no bad texts.
    """
    n_labellers, prior_strength = patterns.shape[1], 4
    prior = model = LabelModel(
        0.8, np.full(n_labellers, 0.98), np.full(n_labellers, 0.4)
    )
    voted_good = patterns == GOOD
    voted_bad = patterns == BAD
    posterior = model.posterior(patterns)

    def estimate_rate(successes, trials, prior_rate):
        return (successes + prior_strength * prior_rate) / (trials + prior_strength)

    while True:
        good = counts * posterior
        bad = counts * (1 - posterior)
        model = LabelModel(
            estimate_rate(good.sum(), counts.sum(), prior.good_share),
            estimate_rate(
                good @ voted_good, good @ (voted_good | voted_bad), prior.right_on_good
            ),
            estimate_rate(
                bad @ voted_bad, bad @ (voted_good | voted_bad), prior.right_on_bad
            ),
        )
        previous = posterior
        posterior = model.posterior(patterns)
        if np.abs(posterior - previous).max(initial=0) < POSTERIOR_TOLERANCE:
            return model


def quality_features(profile: TextProfile) -> SparseRows:
    """Build hashed features from words, character-class trigrams and gaps between word repeats."""
    words = profile.words
    classes = profile.run_kind.astype(np.uint16)
    text_ids = profile.run_text
    trigrams = (classes[:-2] * len(CharClass) + classes[1:-1]) * len(
        CharClass
    ) + classes[2:]
    within_text = text_ids[:-2] == text_ids[2:]
    _, gap_bucket = np.frexp(profile.gaps * (profile.gaps < 16))
    tokens = [
        (words.text, words.hash),
        (text_ids[2:][within_text], splitmix64(trigrams[within_text])),
        (words.text, splitmix64(gap_bucket)),
    ]
    return hashed_features(len(profile.n_words), FEATURE_KINDS, [tokens], FEATURE_BITS)


@dataclass(frozen=True)
class QualityModel:
    """The labellers, their estimated accuracies, and the classifier weights (bias last)."""

    labellers: Sequence[Labeller]
    labels: LabelModel
    weights: np.ndarray

    def predict(self, text: Column) -> Column:
        """Return a struct of the classifier ``score`` and labellers' ``weak_label``, in [0, 1].

        Texts are never truncated. Null texts and texts with no words score 0 on both fields.
        Identical texts get identical results.
        """
        return map_texts(text, self.rate, "score double, weak_label double")

    def rate(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the score and weak label for each text in a chunk."""
        profile = TextProfile(texts)
        score = _sigmoid(quality_features(profile).dot(self.weights) + self.weights[-1])
        weak_label = self.labels.posterior(profile.votes(self.labellers))
        return score * (profile.n_words > 0), weak_label * (profile.n_words > 0)


def fit_quality_model(
    docs: DataFrame,
    text_column: str = "text",
    labellers: Sequence[Labeller] = LABELLERS,
    training_texts: int = 12_000,
) -> QualityModel:
    """Fit the label model on all documents and the classifier on ``training_texts`` of them.

    The sample is selected by text hash and deduplicated. It is sharded round-robin over as many
    tasks as its size requires; each task trains on its whole shard and the weights are averaged.
    Null and blank texts do not contribute to training, and other columns are ignored. An empty
    table yields a classifier that scores every text 0.5.
    """
    if not 1 <= len(labellers) <= MAX_LABELLERS:
        raise ValueError(f"there must be between 1 and {MAX_LABELLERS} labellers")
    texts = docs.select(col(text_column).alias("text")).dropna()
    votes_struct = map_texts(
        col("text"),
        lambda chunk: [list(TextProfile(chunk).votes(labellers))],
        "votes array<byte>",
    )
    by_votes = texts.withColumn("votes", votes_struct["votes"]).groupBy("votes")
    aggregates = count("*").alias("rows"), approx_distinct_texts().alias("texts")
    vote_stats = sorted(by_votes.agg(*aggregates).collect())
    patterns = np.array([row.votes for row in vote_stats]).reshape(
        len(vote_stats), len(labellers)
    )
    counts = np.array([row.rows for row in vote_stats])
    label_model = fit_label_model(patterns, counts)

    def fit_shard(shard: pa.Table) -> np.ndarray:
        examples, targets = [], []
        for chunk in iter_chunks(iter_texts(shard.sort_by("draw")["text"])):
            profile = TextProfile(chunk)
            examples += quality_features(profile).examples()
            targets += list(label_model.posterior(profile.votes(labellers)))
        return fit_logistic(examples, targets)

    n_distinct = sum(row.texts for row in vote_stats)
    sample = sample_texts(texts, training_texts, lit(n_distinct))
    n_shards = max(math.ceil(min(training_texts, n_distinct) / SHARD_TEXTS), 1)
    weights = average_fits(
        group_round_robin(sample, col("place") % n_shards), fit_shard, N_FEATURES + 1
    )
    return QualityModel(labellers, label_model, weights)


def fit_logistic(
    examples: Sequence[Example], targets: Sequence[float], learning_rate: float = 2.0
) -> np.ndarray:
    """Minimise soft-label cross-entropy using SGD with a linearly decaying learning rate."""
    weights = np.zeros(N_FEATURES + 1)
    n_epochs = math.ceil(MIN_STEPS / len(examples))
    order = np.tile(np.random.default_rng(0).permutation(len(examples)), n_epochs)
    for index, step_size in zip(
        order, np.linspace(learning_rate, 0, len(order), endpoint=False)
    ):
        columns, values = examples[index]
        if len(columns):
            error = targets[index] - _sigmoid(
                weights.take(columns) @ values + weights[-1]
            )
            weights[columns] += step_size * error * values
            weights[-1] += step_size * error
    return weights
