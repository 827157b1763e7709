"""Split full texts into overlapping word windows, with character features per distinct word."""

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from claimspan.llm.texts import splitmix64, positions_in_runs, run_starts

# The overlap guarantees that any 17 consecutive words share at least one window.
WINDOW_WORDS, WINDOW_STRIDE = 48, 32
# Maximum word length. Longer words, such as sentences in scripts without spaces, are split.
WORD_CHARACTERS = 20
# Character n-gram size: each character is looked up with the preceding ones in its word.
CHARACTER_CONTEXT = 5
PUNCTUATION = string.punctuation + "«»“”„‘’¿¡…–—"


class Runs(NamedTuple):
    """Contiguous ranges of an array, stored as start offsets and lengths."""

    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def adjoining(cls, lengths: np.ndarray) -> "Runs":
        """Create consecutive runs of the given lengths, starting at offset 0."""
        return cls(np.cumsum(lengths) - lengths, lengths)

    def only(self, indices: np.ndarray) -> "Runs":
        """Select runs by index."""
        return Runs(self.starts[indices], self.lengths[indices])

    def items(self) -> np.ndarray:
        """Return the array indices covered by the runs, in run order."""
        return np.repeat(self.starts, self.lengths) + positions_in_runs(self.lengths)

    def cut(self, length: int, stride: int) -> tuple["Runs", "Runs"]:
        """Return slices of at most ``length`` covering all runs, and each run's range of slices."""
        counts = (-((length - self.lengths) // stride)).clip(0) + (self.lengths > 0)
        offsets = positions_in_runs(counts) * stride
        lengths = np.minimum(np.repeat(self.lengths, counts) - offsets, length)
        return Runs(np.repeat(self.starts, counts) + offsets, lengths), Runs.adjoining(
            counts
        )


class Windows(NamedTuple):
    """Windowed texts: ``texts`` holds runs of ``windows``, which in turn holds runs of ``words``.

    Words are dictionary-encoded as indices into ``word_keys`` and ``spellings`` (character runs).
    Each character has a unigram key and an n-gram context key. Keys are hashes.
    """

    texts: Runs
    windows: Runs
    words: np.ndarray
    word_keys: np.ndarray
    spellings: Runs
    character_keys: np.ndarray
    context_keys: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> "Windows":
        """Build windows of lowercased, whitespace-split words with outer punctuation stripped."""
        lowered = pc.utf8_lower(pa.array(texts, pa.large_string()))
        # Trim first: Arrow's split can treat whitespace at the very end of an array as a word.
        split = pc.utf8_split_whitespace(pc.utf8_rtrim_whitespace(lowered))
        encoded = pc.utf8_trim(split.flatten(), PUNCTUATION).dictionary_encode()
        distinct = encoded.dictionary
        word_runs = Runs.adjoining(pc.utf8_length(distinct).to_numpy())
        spellings, parts = word_runs.cut(WORD_CHARACTERS, WORD_CHARACTERS)
        ordered_parts = parts.only(encoded.indices.to_numpy())
        offsets = np.concatenate([[0], np.cumsum(ordered_parts.lengths)])[
            split.offsets.to_numpy()
        ]
        windows, text_runs = Runs.adjoining(np.diff(offsets)).cut(
            WINDOW_WORDS, WINDOW_STRIDE
        )

        codepoints = np.frombuffer(
            "".join(distinct.to_pylist()).encode("utf-32-le"), np.uint32
        )
        pos = positions_in_runs(spellings.lengths)
        word_keys = np.add.reduceat(
            splitmix64((pos + 1) << 32 | codepoints), spellings.starts
        )
        char_fields = codepoints.astype(np.int64), _context_hashes(
            codepoints, pos
        ).view(np.int64)
        word_fields = ordered_parts.items(), word_keys.view(np.int64), spellings
        return cls(text_runs, windows, *word_fields, *char_fields)

    def words_in(self, windows: np.ndarray) -> np.ndarray:
        """Return the indices of the distinct words in the given windows."""
        is_present = np.zeros(len(self.word_keys), bool)
        is_present[self.words[self.windows.only(windows).items()]] = True
        return np.flatnonzero(is_present)

    def keys_of(self, text_id: int) -> np.ndarray:
        """Return the distinct word and character keys of one text."""
        words = self.words_in(self.texts.only([text_id]).items())
        characters = self.spellings.only(words).items()
        char_keys = self.character_keys[characters], self.context_keys[characters]
        keys = np.sort(np.concatenate([self.word_keys[words], *char_keys]))
        return keys[run_starts(keys)]


def _context_hashes(codepoints: np.ndarray, pos: np.ndarray) -> np.ndarray:
    """Hash the n-gram ending at each character, given its position ``pos`` within its word."""
    hashes = codepoints.astype(np.uint64)
    for lag in range(1, CHARACTER_CONTEXT):
        hashes *= np.uint64(0x110003)
        hashes += np.roll(codepoints, lag) * (pos >= lag)
    return splitmix64(hashes)
