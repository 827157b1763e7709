"""Save and load fitted models as numbered versions in a folder, for reuse across sessions.

Each version is a bundle with its arrays in Parquet and its settings in the manifest. It is
published atomically, contains no code, and is verified against the manifest before use. Pass a
version's path to load that version, or the folder's path to load the latest. The arrays have the
same size bounds as the models shipped to tasks.
"""

from collections.abc import Mapping
from typing import Any

import numpy as np
from pyspark.sql import SparkSession

from claimspan.llm import window_network, word_windows
from claimspan.llm.clustering import Clustering
from claimspan.llm.toxicity import ToxicityModel
from claimspan.llm.whitening import Centre, Whitening
from claimspan.runtime import create_small_dataframe
from claimspan.sources.bundles import Bundle

CLUSTERING = "clustering"
WHITENING = "whitening"
TOXICITY = "toxicity"
ARRAYS = "arrays.parquet"
ARRAY_SCHEMA = "name string, dtype string, shape array<int>, data binary"
# Saved toxicity network weights are only valid for these architecture hyperparameters.
NETWORK_DESIGN = {
    "window_words": word_windows.WINDOW_WORDS,
    "word_characters": word_windows.WORD_CHARACTERS,
    "character_context": word_windows.CHARACTER_CONTEXT,
    "embedding_size": window_network.EMBEDDING_SIZE,
    "speller_state": window_network.SPELLER_STATE,
    "reader_state": window_network.READER_STATE,
}


class WrongModel(ValueError):
    """Raised when a saved model is intact but is not of the expected kind or architecture."""


def _save(
    spark: SparkSession,
    folder: str,
    kind: str,
    facts: Mapping[str, Any],
    **arrays: np.ndarray,
) -> str:
    records = [
        {
            "name": name,
            "dtype": array.dtype.str,
            "shape": array.shape,
            "data": array.tobytes(),
        }
        for name, array in arrays.items()
    ]

    def write_arrays(staging_dir: str) -> None:
        create_small_dataframe(spark, records, ARRAY_SCHEMA).coalesce(1).write.parquet(
            f"{staging_dir}/{ARRAYS}"
        )

    return Bundle.publish(
        spark, folder, kind, write_arrays, {"kind": kind, **facts}
    ).root


def _load(
    spark: SparkSession, path: str, kind: str
) -> tuple[Mapping, dict[str, np.ndarray]]:
    bundle = Bundle.find(spark, path, kind).verified()
    if bundle.facts.get("kind") != kind:
        raise WrongModel(f"{bundle.root} is no {kind} model")
    rows = spark.read.schema(ARRAY_SCHEMA).parquet(f"{bundle.root}/{ARRAYS}").collect()
    return bundle.facts, {
        x.name: np.frombuffer(x.data, x.dtype).reshape(x.shape) for x in rows
    }


def save_clustering(
    spark: SparkSession, folder: str, model: Clustering, scale: int
) -> str:
    """Save the model and its integer vector ``scale`` as a new version and return its path."""
    return _save(spark, folder, CLUSTERING, {"scale": scale}, centroids=model.centroids)


def load_clustering(spark: SparkSession, path: str) -> tuple[Clustering, int]:
    """Load a clustering model and the scale of the integer vectors it applies to."""
    metadata, arrays = _load(spark, path, CLUSTERING)
    return Clustering(**arrays), metadata["scale"]


def save_whitening(
    spark: SparkSession, folder: str, model: Whitening, scale: int
) -> str:
    """Save as in ``save_clustering``. Exact sums may exceed 64 bits, so they go in the manifest."""
    metadata = {
        "scale": scale,
        "count": model.centre.count,
        "sums": model.centre.sums.tolist(),
    }
    arrays = {"variances": model.variances, "directions": model.directions}
    return _save(spark, folder, WHITENING, metadata, **arrays)


def load_whitening(spark: SparkSession, path: str) -> tuple[Whitening, int]:
    """Load a whitening model and the scale of the integer vectors it applies to."""
    metadata, arrays = _load(spark, path, WHITENING)
    centre = Centre(metadata["count"], np.array(metadata["sums"], object))
    return Whitening(centre, **arrays), metadata["scale"]


def save_toxicity_model(spark: SparkSession, folder: str, model: ToxicityModel) -> str:
    """Save the model as a new version and return its path. Words are stored only as hashes."""
    metadata = {"prior": model.prior, "design": NETWORK_DESIGN}
    weights = model.network.flat() if model.network else np.zeros(0, np.float32)
    return _save(
        spark, folder, TOXICITY, metadata, vocabulary=model.vocabulary, weights=weights
    )


def load_toxicity_model(spark: SparkSession, path: str) -> ToxicityModel:
    """Load a toxicity classifier, raising if it was trained with a different architecture."""
    metadata, arrays = _load(spark, path, TOXICITY)
    if metadata["design"] != NETWORK_DESIGN:
        raise WrongModel(f"{path} was trained for {metadata['design']}; train it again")
    vocabulary = arrays["vocabulary"]
    weights = arrays["weights"]
    network = window_network.Network.untrained(len(vocabulary))
    return ToxicityModel(
        vocabulary, network.over(weights) if len(weights) else None, metadata["prior"]
    )
