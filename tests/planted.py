"""Synthetic training data with a known signal, and ROC AUC for evaluating models on it."""

import math
from random import Random

from claimspan.models.training import TrainingSet
from claimspan.runtime import create_small_dataframe

SCHEMA = "ssn_id bigint, label int, trade string, shift string, x double, y double"


def generate_labeled_records(num_records: int, seed: int = 6) -> list[dict]:
    """Generate records whose label depends on ``trade`` and ``x``, not ``shift`` or ``y``."""
    rng, records = Random(seed), []
    for person_id in range(num_records):
        trade, x = rng.choice("Bacd"), rng.gauss(0, 1)
        probability = 1 / (
            1 + math.exp(-x - {"B": -1, "a": 1.5, "c": -1, "d": 1}[trade])
        )
        noise = {"shift": rng.choice("12"), "y": rng.choice([None, rng.gauss(0, 1)])}
        label = int(rng.random() < probability)
        records.append(
            {"ssn_id": person_id, "label": label, "trade": trade, "x": x, **noise}
        )
    return records


def make_training_set(spark, records) -> TrainingSet:
    return TrainingSet.of(
        create_small_dataframe(spark, records, SCHEMA), ["x", "y"], ["trade", "shift"]
    )


def compute_roc_auc(scores_df) -> float:
    scores_pdf = scores_df.select("label", "predict_score").toPandas()
    positive_ranks = scores_pdf.predict_score.rank()[scores_pdf.label == 1]
    num_pos = len(positive_ranks)
    num_neg = len(scores_pdf) - len(positive_ranks)
    return (positive_ranks.sum() - num_pos * (num_pos + 1) / 2) / (num_pos * num_neg)
