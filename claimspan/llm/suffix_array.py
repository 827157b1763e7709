"""Blockwise suffix sorting of one task's shard using a difference cover (Kärkkäinen, 2007).

Only a sample of the suffixes is ranked up front: those whose position, modulo the period, is in
the cover. For any two suffixes, some common offset smaller than the period maps both to sampled
positions. If they match up to that offset, one rank comparison determines their order, regardless
of the length of their common prefix. Buckets can therefore be sorted independently, and the full
suffix array is never held in memory.
"""

from collections.abc import Iterator
from itertools import product

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from claimspan.llm.texts import run_starts

# A perfect difference set: every residue modulo 31 is the difference of two of these.
PERIOD, COVER = 31, (0, 1, 3, 8, 12, 18)
BUCKET_SUFFIXES = 1 << 16


def _build_cover_offsets() -> np.ndarray:
    """Build a lookup table of offsets that shift each pair of residues into the cover."""
    offsets = np.zeros((PERIOD, PERIOD), np.intp)
    for offset, first, second in product(range(PERIOD), COVER, COVER):
        offsets[(first - offset) % PERIOD, (second - offset) % PERIOD] = offset
    return offsets


COVER_OFFSETS = _build_cover_offsets()


class SuffixSorter:
    """Sort the suffixes of a byte array using precomputed ranks of its difference cover sample."""

    def __init__(self, text: np.ndarray):
        self._length = len(text)
        self._windows = sliding_window_view(np.pad(text, (0, 2 * PERIOD)), PERIOD)
        self._place_in_cover = np.searchsorted(COVER, np.arange(PERIOD))
        self._ranks = self._rank_sample()

    def sorted_buckets(
        self, suffixes: np.ndarray, bucket_suffixes: int = BUCKET_SUFFIXES
    ) -> Iterator[np.ndarray]:
        """Yield the given suffixes in sorted order, one bucket at a time.

        Suffixes are range-partitioned on their first eight bytes, so equal prefixes share a bucket.
        """
        prefix_keys = self._windows[suffixes, :8].view(">u8").ravel().astype(np.uint64)
        splitters = np.unique(np.sort(prefix_keys)[bucket_suffixes::bucket_suffixes])
        bucket_ids = np.searchsorted(splitters, prefix_keys)
        for bucket_id in np.flatnonzero(np.bincount(bucket_ids)):
            yield self._sort(suffixes[bucket_ids == bucket_id])

    def _prefixes(self, suffixes: np.ndarray) -> np.ndarray:
        """Return the first ``PERIOD`` bytes of each suffix as strings that sort bytewise."""
        return self._windows[suffixes].view(f"S{PERIOD}").ravel()

    def _rank_sample(self) -> np.ndarray:
        """Rank sampled suffixes by their first ``PERIOD`` bytes, then break ties by prefix doubling.

        The sample extends past the end of the text, where later positions receive lower ranks.
        """
        sample = (
            np.arange(self._length // PERIOD + 2)[:, None] * PERIOD + COVER
        ).ravel()
        ranks = self._length - 1 - sample
        prefixes = self._prefixes(sample[sample < self._length])
        tied = np.argsort(prefixes, kind="stable")
        positions = np.arange(len(tied))
        is_run_start = run_starts(prefixes[tied])
        offset = len(COVER)
        while len(tied):
            ranks[tied] = np.maximum.accumulate(positions * is_run_start)
            still_tied = _non_singleton_mask(is_run_start)
            tied = tied[still_tied]
            positions = positions[still_tied]
            keys = (ranks[tied] << 32) + ranks[tied + offset]
            order = np.argsort(keys)
            tied = tied[order]
            is_run_start = run_starts(keys[order])
            offset = 2 * offset
        return ranks

    def _rank(self, sample_positions: np.ndarray) -> np.ndarray:
        period, residue = np.divmod(sample_positions, PERIOD)
        return self._ranks[period * len(COVER) + self._place_in_cover[residue]]

    def _sort(self, suffixes: np.ndarray) -> np.ndarray:
        """Sort by the first ``PERIOD`` bytes, then quicksort all tied groups at once by sample rank."""
        prefixes = self._prefixes(suffixes)
        order = np.argsort(prefixes, kind="stable")
        suffixes = suffixes[order]
        is_run_start = run_starts(prefixes[order])
        positions = np.arange(len(suffixes))
        while (still_tied := _non_singleton_mask(is_run_start)).any():
            positions = positions[still_tied]
            is_run_start = is_run_start[still_tied]
            tied = suffixes[positions]
            group_ids = np.cumsum(is_run_start) - 1
            starts = np.flatnonzero(is_run_start)
            pivot = tied[starts + np.diff(starts, append=len(tied)) // 2][group_ids]
            offset = COVER_OFFSETS[tied % PERIOD, pivot % PERIOD]
            keys = 3 * group_ids + np.sign(
                self._rank(tied + offset) - self._rank(pivot + offset)
            )
            order = np.argsort(keys, kind="stable")
            suffixes[positions], is_run_start = tied[order], run_starts(keys[order])
        return suffixes


def _non_singleton_mask(is_run_start: np.ndarray) -> np.ndarray:
    """Return a mask of the elements that belong to runs longer than one."""
    return ~(is_run_start & np.roll(is_run_start, -1))
