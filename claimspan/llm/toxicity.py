"""A toxicity classifier that scores overlapping windows of a text with a recurrent network.

Labels apply to whole texts, but toxicity usually comes from a few words. A text's score is
therefore its maximum window score, and training learns which windows and words are responsible.
Shards of the labelled sample are trained in parallel, with periodic weight averaging.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    greatest,
    lit,
    log,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from claimspan.llm.averaging import average_fits
from claimspan.llm.joins import group_round_robin
from claimspan.llm.shipping import SelfContainedBroadcast
from claimspan.llm.texts import map_texts, iter_texts
from claimspan.llm.window_network import Inputs, Network, NetworkOutput, train
from claimspan.llm.word_windows import Windows
from claimspan.operators.keys import union_by_name
from claimspan.runtime import checkpoint

CLEAN, TOXIC = 0, 1
# The character encoder runs once per distinct word per chunk, so chunks are larger than elsewhere.
CHUNK_CHARACTERS = 1 << 22
SHARD_BYTES = 1 << 22
TRAINING_PERIODS, MIN_STEPS = 3, 240
# A key gets an embedding if its document frequency reaches COMMON_SHARE, or if its likelihood-ratio
# statistic against the label is significant at p = 0.001. Rarer keys would overfit to single texts.
COMMON_SHARE = 0.1
MIN_ASSOCIATION = 10.83
MAX_VOCABULARY = 1 << 16


@dataclass(frozen=True)
class ToxicityModel:
    """The embedding vocabulary, the network, and the prior log odds of a toxic label.

    The network is trained on class-balanced batches, so ``prior`` is added to its output.
    Without a network, texts are scored with the prior alone.
    """

    vocabulary: np.ndarray
    network: Network | None
    prior: float

    def predict(self, text: Column) -> Column:
        """Return a struct of ``score`` (0 to 1), ``n_windows`` and ``toxic_windows``.

        Texts are never truncated. The score is the maximum window score, and windows scoring at
        least 0.5 count as toxic. Null texts and texts without words have no windows and score 0.
        A score depends only on its own text, up to float32 rounding.
        """
        model = SelfContainedBroadcast(SparkSession.active(), self)
        schema = "score double, n_windows long, toxic_windows long"
        return map_texts(
            text, lambda texts: model.value.rate(texts), schema, CHUNK_CHARACTERS
        )

    def rate(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the score, window count and toxic window count for each text in a chunk."""
        layout = Windows.of(texts)
        text_ids = np.repeat(np.arange(len(texts)), layout.texts.lengths)
        window_scores = self.window_scores(layout)
        scores = np.zeros(len(texts))
        toxic_text_ids = text_ids[window_scores >= 0.5]
        np.maximum.at(scores, text_ids, window_scores)
        return (
            scores,
            layout.texts.lengths,
            np.bincount(toxic_text_ids, minlength=len(texts)),
        )

    def window_scores(self, layout: Windows) -> np.ndarray:
        """Return a score from 0 to 1 for every window in ``layout``."""
        log_odds = np.full(len(layout.windows.starts), self.prior)
        if self.network:
            inputs = Inputs.of(layout, self.vocabulary)
            log_odds += NetworkOutput(
                self.network, inputs, np.arange(len(log_odds))
            ).log_odds
        return np.exp(-np.logaddexp(0, -log_odds))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    texts_per_label: int = 3_000,
    shard_bytes: int = SHARD_BYTES,
) -> ToxicityModel:
    """Train on the full text of at most ``texts_per_label`` documents per class.

    Documents are sampled by ID hash before any text is shuffled. Each task trains on about
    ``shard_bytes`` of the sample, and every sampled text is used. Rows with a null ID or text,
    labels other than 0 and 1, and extra columns are ignored. The sample is deduplicated by text
    and label. If either class is missing, as with empty input, no network is trained and the
    model predicts the smoothed fraction of toxic labels.
    """
    key = col(id_column).alias("id")
    label = col(label_column).cast("int")
    texts = docs.select(key, col(text_column).alias("text")).dropna()
    valid = (
        labels.filter(label.isin(CLEAN, TOXIC))
        .select(key, label.alias("label"))
        .distinct()
    )
    matched = checkpoint(valid.join(docs.select(key), "id", "left_semi"))
    counts = dict(matched.groupBy("label").count().collect())
    prior = math.log((counts.get(TOXIC, 0) + 0.5) / (counts.get(CLEAN, 0) + 1))

    by_hash = (
        matched.filter(col("label") == x).orderBy(xxhash64("id"))
        for x in (CLEAN, TOXIC)
    )
    sampled_labels = broadcast(
        union_by_name([ids.limit(texts_per_label) for ids in by_hash])
    )
    sample = checkpoint(
        texts.join(sampled_labels, "id").select("text", "label").distinct()
    )
    totals = count("*"), F.sum("label"), F.sum(octet_length("text"))
    n_texts, n_toxic, n_bytes = sample.agg(*totals).first()
    if not n_texts or n_toxic in (0, n_texts):
        return ToxicityModel(np.zeros(0, np.int64), None, prior)

    shard = pmod("draw", lit(n_bytes // shard_bytes + 1))
    shards = group_round_robin(
        sample.withColumn("draw", xxhash64("text", "label")), shard
    )
    vocabulary = _choose_vocabulary(shards, n_texts, n_toxic)
    network = Network.untrained(len(vocabulary))
    for period in range(TRAINING_PERIODS):
        network = _train_and_average(shards, vocabulary, network, period)
    return ToxicityModel(vocabulary, network, prior)


def _prepare_examples(shard: pa.Table) -> tuple[Windows, np.ndarray]:
    """Return a shard's windowed texts and labels, in an order independent of partitioning."""
    ordered = shard.sort_by("draw")
    return Windows.of(list(iter_texts(ordered["text"]))), ordered["label"].to_numpy()


def _choose_vocabulary(shards: GroupedData, n_texts: int, n_toxic: int) -> np.ndarray:
    """Select the word and character keys that are frequent or associated with a label."""

    def count_keys(shard: pa.Table) -> pa.Table:
        layout, labels = _prepare_examples(shard)
        keys = [layout.keys_of(text_id) for text_id in range(len(labels))]
        columns = {
            "key": np.concatenate(keys),
            "toxic": np.repeat(labels, list(map(len, keys))),
        }
        by_key = pa.table(columns).group_by("key", use_threads=False)
        return by_key.aggregate([("toxic", "sum"), ("toxic", "count")])

    def entropy(hits: Column, total: Column) -> Column:
        return -sum(
            when(n > 0, n * log(n / total)).otherwise(0) for n in (hits, total - hits)
        )

    per_shard = shards.applyInArrow(
        count_keys, "key long, toxic_sum long, toxic_count long"
    )
    toxic_freq = F.sum("toxic_sum")
    doc_freq = F.sum("toxic_count")
    cond_entropy = entropy(toxic_freq, doc_freq) + entropy(
        n_toxic - toxic_freq, n_texts - doc_freq
    )
    association = 2 * (entropy(lit(n_toxic), lit(n_texts)) - cond_entropy)
    key_score = greatest(
        association / MIN_ASSOCIATION, doc_freq / (COMMON_SHARE * n_texts)
    )
    candidates = (
        per_shard.groupBy("key").agg(key_score.alias("merit")).filter("merit >= 1")
    )
    top_keys = candidates.orderBy(desc("merit"), "key").limit(MAX_VOCABULARY).collect()
    return np.array(sorted(row.key for row in top_keys), np.int64)


def _train_and_average(
    shards: GroupedData, vocabulary: np.ndarray, network: Network, period: int
) -> Network:
    """Train each shard starting from ``network`` and average the fits, weighted by text count."""

    def train_shard(shard: pa.Table) -> np.ndarray:
        layout, labels = _prepare_examples(shard)
        inputs = Inputs.of(layout, vocabulary)
        return train(
            network, inputs, labels, period, TRAINING_PERIODS, MIN_STEPS
        ).flat()

    return network.over(
        average_fits(shards, train_shard, len(network.flat())).astype(np.float32)
    )
