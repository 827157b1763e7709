"""Word n-gram sets, MinHash LSH band hashes, and banding selection for a target recall."""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from claimspan.llm.texts import splitmix64, positions_in_runs, run_starts, hash_words


class Banding(NamedTuple):
    """LSH parameters. Two sets are a candidate pair if all ``rows`` hashes match in any band."""

    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        """Return the probability that a pair with this Jaccard similarity shares a band."""
        return 1 - (1 - similarity**self.rows) ** self.bands


def choose_banding(threshold: float, recall: float, max_hashes: int) -> Banding:
    """Choose the longest bands (fewest false positives) that reach ``recall`` at ``threshold``."""
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if Banding(bands, rows).recall(threshold) >= recall:
                return Banding(bands, rows)
    required_hashes = math.ceil(math.log1p(-recall) / math.log1p(-threshold))
    raise ValueError(
        f"recall {recall} at {threshold} takes at least {required_hashes} hashes"
    )


def gram_sets(texts: Sequence[str], n: int) -> list[np.ndarray]:
    """Return each text's distinct, case-insensitive word n-grams as sorted 64-bit hashes.

    A text with fewer than ``n`` words yields a single n-gram; a text with no words yields none.
    """
    words = hash_words(texts)
    n_words = np.bincount(words.text, minlength=len(texts))
    n_grams = np.where(n_words >= n, n_words - n + 1, np.minimum(n_words, 1))
    starts = np.repeat(np.cumsum(n_words) - n_words, n_grams) + positions_in_runs(
        n_grams
    )
    lengths = np.repeat(np.minimum(n_words, n), n_grams)
    grams = np.zeros(len(starts), np.uint64)
    for offset in range(n):
        grams = splitmix64(
            grams + words.hash.take(starts + offset, mode="clip") * (offset < lengths)
        )
    sorted_grams = map(np.sort, np.split(grams, np.cumsum(n_grams)[:-1]))
    return [values[run_starts(values)] for values in sorted_grams]


def band_hashes(sets: Sequence[np.ndarray], banding: Banding) -> np.ndarray:
    """Return one hash per set and band, seeded with the band index. Empty sets get zeros."""
    sizes = np.array([len(values) for values in sets])
    starts = (np.cumsum(sizes) - sizes)[sizes > 0]
    grams = np.concatenate(sets).astype(np.uint32)
    factors = splitmix64(np.arange(banding.bands * banding.rows)).astype(
        np.uint32
    ) | np.uint32(1)
    signatures = np.array(
        [np.minimum.reduceat(grams * factor, starts) for factor in factors]
    )
    combined = splitmix64(np.arange(banding.bands))[:, None]
    for row in signatures.reshape(banding.rows, banding.bands, len(starts)):
        combined = splitmix64(combined + row)
    hashes = np.zeros((len(sets), banding.bands), np.int64)
    hashes[sizes > 0] = combined.view(np.int64).T
    return hashes


def intersection_sizes(
    sets: Sequence[np.ndarray], columns_per_chunk: int = 4_096
) -> np.ndarray:
    """Compute intersection sizes between different sets by multiplying 0/1 incidence matrices."""
    values = np.concatenate(sets)
    order = np.argsort(values)
    set_index = np.repeat(np.arange(len(sets)), [len(members) for members in sets])[
        order
    ]
    is_first = run_starts(values[order])
    is_shared = ~(is_first & np.roll(is_first, -1))
    set_index = set_index[is_shared]
    column = np.cumsum(is_first[is_shared]) - 1
    overlap_counts = np.zeros((len(sets), len(sets)), np.int32)
    for chunk_start in range(0, column.max(initial=-1) + 1, columns_per_chunk):
        low, high = np.searchsorted(
            column, [chunk_start, chunk_start + columns_per_chunk]
        )
        incidence = np.zeros(
            (len(sets), column[high - 1] - chunk_start + 1), np.float32
        )
        incidence[set_index[low:high], column[low:high] - chunk_start] = 1
        overlap_counts += (incidence @ incidence.T).astype(np.int32)
    return overlap_counts
