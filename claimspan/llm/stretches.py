"""Shuffle encoding for suffixes: a stretch is a run of consecutive suffixes that share an anchor.

Only a suffix's window, its prefix of the match length, is compared. The anchor is the window's
minimizer (the substring with the smallest hash), so equal windows have equal anchors and can be
partitioned by anchor. Adjacent windows usually share an anchor and are encoded together, which
costs about four bytes per suffix before compression, versus fifty for a standalone window.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from claimspan.llm.texts import splitmix64, positions_in_runs, run_starts

ANCHOR_BYTES = 16
MAX_MATCH_BYTES = 128
COLUMN_TYPES = (np.int64, np.int64, np.int32, np.uint8, np.uint8)


class Stretches(NamedTuple):
    """Columnar batch of stretches: source location, relative anchor offset and zero-padded bytes."""

    doc_id: np.ndarray
    version: np.ndarray
    offset: np.ndarray
    length: np.ndarray
    anchor: np.ndarray
    content: np.ndarray

    @classmethod
    def cut(
        cls, segments: Sequence[tuple[int, int, int, bytes]], match_bytes: int
    ) -> "Stretches":
        """Split (doc_id, version, offset, bytes) segments of at least one window into stretches."""
        doc_ids, versions, offsets, texts = zip(*segments)
        width = stretch_width(match_bytes)
        sizes = np.array([len(text) for text in texts])
        data = np.frombuffer(b"".join([*texts, bytes(width)]), np.uint8)
        segment_starts = np.cumsum(sizes) - sizes
        start_limits = np.cumsum(sizes) - match_bytes + 1
        anchors = _anchor_positions(data, match_bytes)
        is_start = run_starts(anchors)
        is_start[segment_starts] = is_start[start_limits] = True
        starts = np.flatnonzero(is_start)
        lengths = np.diff(starts, append=len(anchors)) + match_bytes - 1
        segment_ids = np.searchsorted(segment_starts, starts, "right") - 1
        in_bounds = starts < start_limits[segment_ids]
        starts = starts[in_bounds]
        lengths = lengths[in_bounds].astype(np.uint8)
        segment_ids = segment_ids[in_bounds]
        content = sliding_window_view(data, width)[starts]
        content *= np.arange(width, dtype=np.uint8) < lengths[:, None]
        return cls(
            np.array(doc_ids, np.int64)[segment_ids],
            np.array(versions, np.int64)[segment_ids],
            (starts + (np.array(offsets) - segment_starts)[segment_ids]).astype(
                np.int32
            ),
            lengths,
            (anchors[starts] - starts).astype(np.uint8),
            content,
        )

    @classmethod
    def join(cls, parts: Sequence["Stretches"]) -> "Stretches":
        """Concatenate batches of stretches."""
        return cls(*map(np.concatenate, zip(*parts)))

    def take(self, selection: np.ndarray) -> "Stretches":
        """Select stretches by boolean mask or index array."""
        return self._make(column[selection] for column in self)

    def pack(self) -> bytes:
        """Serialize and compress the batch, splitting numeric columns into byte planes."""
        planes = [
            column.view(np.uint8).reshape(len(column), -1).T for column in self[:-1]
        ]
        text = self.content[
            np.arange(self.content.shape[1], dtype=np.uint8) < self.length[:, None]
        ]
        header = zstandard.compress(np.concatenate(planes).tobytes(), 1)
        return (
            len(header).to_bytes(4, "little")
            + header
            + zstandard.compress(text.tobytes(), 2)
        )

    @classmethod
    def unpack(cls, payload: bytes, match_bytes: int) -> "Stretches":
        """Deserialize a payload produced by ``pack``."""
        text_start = 4 + int.from_bytes(payload[:4], "little")
        column_ends = np.cumsum([np.dtype(dtype).itemsize for dtype in COLUMN_TYPES])
        header = np.frombuffer(zstandard.decompress(payload[4:text_start]), np.uint8)
        planes = np.split(header.reshape(column_ends[-1], -1), column_ends[:-1])
        *source_columns, length, anchor = (
            plane.T.copy().view(dtype).ravel()
            for plane, dtype in zip(planes, COLUMN_TYPES)
        )
        content_mask = (
            np.arange(stretch_width(match_bytes), dtype=np.uint8) < length[:, None]
        )
        content = np.zeros(content_mask.shape, np.uint8)
        content[content_mask] = np.frombuffer(
            zstandard.decompress(payload[text_start:]), np.uint8
        )
        return cls(*source_columns, length, anchor, content)

    def substrings(self, rows: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
        """Return ``size`` bytes from each given row, beginning at its offset in ``starts``."""
        return sliding_window_view(self.content, size, axis=1)[rows, starts]

    def anchor_keys(self) -> np.ndarray:
        """Hash the anchor bytes of each stretch."""
        return hash_rows(
            self.substrings(np.arange(len(self.anchor)), self.anchor, ANCHOR_BYTES)
        )

    def single_windows(self, match_bytes: int) -> "Stretches":
        """Explode the batch into one stretch per window."""
        counts = self.length.astype(np.intp) - match_bytes + 1
        rows = np.repeat(np.arange(len(counts)), counts)
        starts = positions_in_runs(counts)
        content = np.zeros((len(rows), self.content.shape[1]), np.uint8)
        content[:, :match_bytes] = self.substrings(rows, starts, match_bytes)
        offsets = (self.offset[rows] + starts).astype(np.int32)
        anchors = (self.anchor[rows] - starts).astype(np.uint8)
        lengths = np.full(len(rows), match_bytes, np.uint8)
        doc_keys = self.doc_id[rows], self.version[rows]
        return self._make([*doc_keys, offsets, lengths, anchors, content])

    def spans(self, selection: np.ndarray) -> np.ndarray:
        """Merge the selected stretches into spans and return their ID, version, start and end."""
        doc_keys = np.column_stack([self.doc_id[selection], self.version[selection]])
        first_rows = min_by_group(
            factorise_rows(doc_keys.view(np.uint8)), np.arange(len(doc_keys))
        )
        start = self.offset[selection]
        key_rows, start, end = merge_spans(
            first_rows, start, start + self.length[selection]
        )
        return np.array([*doc_keys[key_rows].T, start, end])

    def earliest_copies(self) -> np.ndarray:
        """Return, for each stretch, the minimum document ID among identical stretches."""
        group_ids = factorise_rows(np.column_stack([self.content, self.length]))
        return min_by_group(group_ids, self.doc_id)

    def may_match(self, match_bytes: int) -> np.ndarray:
        """Return a mask of the stretches that could share a window with another document.

        At least half of a window's non-anchor bytes lie on one side of its anchor, so equal windows
        must match on the anchor plus that flank.
        """
        flank_bytes = (match_bytes - ANCHOR_BYTES + 1) // 2
        size = ANCHOR_BYTES + flank_bytes
        anchor = self.anchor.astype(np.intp)
        is_candidate = np.zeros(len(anchor), bool)
        for starts in [anchor - flank_bytes, anchor]:
            rows = np.flatnonzero((starts >= 0) & (starts + size <= self.length))
            group_ids = factorise_rows(self.substrings(rows, starts[rows], size))
            doc_id = self.doc_id[rows]
            duplicate_counts = np.bincount(
                group_ids, doc_id > min_by_group(group_ids, doc_id)
            )
            is_candidate[rows[duplicate_counts[group_ids] > 0]] = True
        return is_candidate


def stretch_width(match_bytes: int) -> int:
    """Return the maximum number of bytes spanned by windows that share an anchor."""
    return 2 * match_bytes - ANCHOR_BYTES


def hash_rows(rows: np.ndarray) -> np.ndarray:
    """Compute a non-negative 63-bit hash of each row of bytes."""
    words = np.pad(rows, [(0, 0), (0, -rows.shape[1] % 8)]).view(np.uint64)
    hashes = np.zeros(len(rows), np.uint64)
    for word in words.T:
        hashes = splitmix64(hashes + word)
    return (hashes >> np.uint64(1)).view(np.int64)


def factorise_rows(rows: np.ndarray) -> np.ndarray:
    """Dictionary-encode rows of bytes. Rows share a code if and only if they are equal."""
    buffers = [None, pa.py_buffer(rows.ravel())]
    values = pa.Array.from_buffers(pa.binary(rows.shape[1]), len(rows), buffers)
    return values.dictionary_encode().indices.to_numpy()


def min_by_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the minimum value of each element's group. Group IDs start at 0."""
    group_mins = np.full(len(values), np.iinfo(np.int64).max)
    np.minimum.at(group_mins, group_ids, values)
    return group_mins[group_ids]


def merge_spans(doc_id: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans within each document, sorted by document and start."""
    unique_ids, doc_indices = np.unique(doc_id, return_inverse=True)
    starts = np.sort((doc_indices << 32) + start)
    ends = np.sort((doc_indices << 32) + end)
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = starts[1:] > ends[:-1]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    return np.array([unique_ids[starts >> 32], starts & 0xFFFFFFFF, ends & 0xFFFFFFFF])


def _anchor_positions(data: np.ndarray, match_bytes: int) -> np.ndarray:
    """Return the anchor position of each sliding window, choosing the leftmost on ties."""
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)) * np.uint64(
        0x9E3779B97F4A7C15
    )
    keys = (words[:-8] ^ words[:-8] >> np.uint64(32)) * np.uint64(
        0xBF58476D1CE4E5B9
    ) + words[8:]
    keys &= np.uint64(0xFFFFFFFF00000000)
    keys |= np.arange(len(keys), dtype=np.uint64)
    n_covered = 1
    n_candidates = match_bytes - ANCHOR_BYTES + 1
    while n_covered < n_candidates:
        step = min(n_covered, n_candidates - n_covered)
        keys = np.minimum(keys[:-step], keys[step:])
        n_covered += step
    return keys.astype(np.uint32)
