"""Whole texts as NumPy arrays inside a task, a small chunk at a time."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

T = TypeVar("T")

CHUNK_SIZE = 1 << 18
ITEM_OVERHEAD = 64
# Large enough that a chunk of ordinary texts is read in one cut.
SLICE_SIZE = 2 * CHUNK_SIZE


def iter_chunks(
    items: Iterable[T], size: Callable[[T], int] = len, limit: int = CHUNK_SIZE
) -> Iterator[list[T]]:
    """Consecutive items in lists of about ``limit`` total size. No item is cut."""
    chunk, total = [], 0
    for item in items:
        chunk.append(item)
        total += size(item) + ITEM_OVERHEAD
        if total >= limit:
            yield chunk
            chunk, total = [], 0
    if chunk:
        yield chunk


def iter_bytes(column: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text; null is empty."""
    return (value.as_py() or b"" for value in column.cast(pa.large_binary()))


def iter_texts(column: pa.Array) -> Iterator[str]:
    """Each text; null is empty, and bytes that are not UTF-8 become U+FFFD."""
    return (value.decode("utf-8", "replace") for value in iter_bytes(column))


def map_texts(
    text: Column,
    compute: Callable[[list[str]], Sequence],
    schema: str,
    chunk_size: int = CHUNK_SIZE,
) -> Column:
    """A struct per text. ``compute`` turns a chunk of texts into one sequence per field."""
    struct = StructType.fromDDL(schema)
    result_type = to_arrow_type(struct)

    @arrow_udf(struct)
    def per_text(column: pa.Array) -> pa.Array:
        parts = [pa.array([], result_type)]
        for chunk in iter_chunks(iter_texts(column), limit=chunk_size):
            fields = [
                pa.array(v, field.type) for v, field in zip(compute(chunk), result_type)
            ]
            parts.append(pa.StructArray.from_arrays(fields, fields=list(result_type)))
        return pa.concat_arrays(parts)

    return per_text(text.cast("string"))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble integers into well-spread 64-bit hashes (the SplitMix64 finaliser)."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in [(30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)]:
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... within each of several consecutive runs of the given lengths."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Which values differ from their predecessor; the first always does."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


class Words(NamedTuple):
    """The words of a chunk in order: the number of their text, their length and their hash."""

    text: np.ndarray
    length: np.ndarray
    hash: np.ndarray


class Characters(NamedTuple):
    """Code points of texts side by side, each text between two spaces, and whose each one is."""

    points: np.ndarray
    text: np.ndarray

    @classmethod
    def in_cuts(
        cls, texts: Sequence[str], size: int = SLICE_SIZE
    ) -> Iterator["Characters"]:
        """All characters, ``size`` at a time, so that a very long text needs no larger arrays."""
        joined = f" {'  '.join(texts)} "
        bounds = np.cumsum([0, *(len(text) + 2 for text in texts)])
        numbers = np.arange(len(texts), dtype=np.int32)
        for start in range(0, len(joined), size):
            points = np.frombuffer(
                joined[start : start + size].encode("utf-32-le"), np.uint32
            )
            lengths = np.diff(bounds.clip(start, start + size))
            yield cls(points.astype(np.intp), np.repeat(numbers, lengths))

    def map(self, function: Callable[[str], int]) -> np.ndarray:
        """Apply ``function`` to every character, calling it once for each distinct one."""
        alphabet = np.flatnonzero(np.bincount(self.points))
        table = np.zeros(alphabet[-1] + 1, np.uint32)
        table[alphabet] = [function(chr(point)) for point in alphabet]
        return table[self.points]


def hash_words(texts: Sequence[str], cut_size: int = SLICE_SIZE) -> Words:
    """The runs between white space, hashed without regard to case.

    A hash is a sum over the word's characters and their places, so parts of a word add up.
    """
    parts = _word_parts(Characters.in_cuts(texts, cut_size))
    is_first, text, lengths, hashes = map(np.concatenate, zip(*parts))
    firsts = np.flatnonzero(is_first)
    return Words(
        text[firsts], np.add.reduceat(lengths, firsts), np.add.reduceat(hashes, firsts)
    )


def _word_parts(cuts: Iterable[Characters]) -> Iterator[tuple[np.ndarray, ...]]:
    """For the runs of each cut: whether they begin a word, their text, length and hash."""
    left_open = 0
    for cut in cuts:
        folded = cut.map(lambda char: 0 if char.isspace() else ord(char.lower()[0]) + 1)
        inside = folded > 0
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        starts = edges[::2]
        lengths = edges[1::2] - edges[::2]
        place = positions_in_runs(lengths)
        firsts = np.cumsum(lengths) - lengths
        if inside[0]:
            place[: lengths[0]] += left_open
        left_open = place[-1] + 1 if inside[-1] else 0
        hashes = np.add.reduceat(splitmix64(place << 32 | folded[inside]), firsts)
        yield place[firsts] == 0, cut.text[starts], lengths, hashes
