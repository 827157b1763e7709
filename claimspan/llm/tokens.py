"""Token IDs and token counts for a published byte-level BPE vocabulary.

The tokenizer pre-tokenizes text with a regex and only merges within each piece. This module splits
texts at boundaries where that regex is guaranteed to split, so each distinct word is encoded once.
"""

import base64
import os
import re
from collections.abc import Sequence
from functools import cached_property
from itertools import cycle, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession

from claimspan.llm.texts import map_texts

FOLDER_SETTING = "TOKENIZER_DIR"
DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization regex that byte-level BPE vocabularies apply before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The regex matches a whitespace run as one piece (minus its last character if text follows), but
# very long runs overflow the tokenizer's stack, so they are split out here at the same boundaries.
# The separators 0x1C-0x1F are excluded because only Python treats them as whitespace.
_BLANK = r"[^\S\x1c-\x1f]"
_FILLED = r"[\S\x1c-\x1f]"
LONG_BLANK_PIECE = re.compile(rf"(?<!{_BLANK})({_BLANK}{{1000,}})(?!{_FILLED})")
LONG_WORD, ONE_PIECE_PATTERN = 1_000, r"(?s).+"
CHUNK_CHARACTERS = 1 << 22


def _guaranteed_boundaries(utf8: np.ndarray) -> np.ndarray:
    """Return a mask of byte offsets where the regex always splits, plus an entry for the end.

    It splits before a word's leading space, after a word's last letter, and after a single newline.
    Lead bytes 0xC2 and 0xE1-0xE3 are excluded because they may start non-ASCII whitespace.
    """
    is_ascii = utf8 < 0x80
    is_letter = (utf8 | 0x20) - ord("a") < 26
    is_nonspace = (utf8 > ord(" ")) & (utf8 != 0xC2) & (utf8 - 0xE1 > 2)
    splits = np.zeros(len(utf8) + 1, bool)
    splits[:-2] = (utf8[:-1] == ord(" ")) & is_nonspace[1:]
    splits[1:-1] |= is_letter[:-1] & ~is_letter[1:] & is_ascii[1:]
    splits[2:-1] |= (
        is_nonspace[:-2] & is_ascii[:-2] & (utf8[1:-1] == ord("\n")) & is_nonspace[2:]
    )
    return splits


class _Tokenizer:
    """Encodes texts in chunks. Each task loads the broadcast vocabulary once."""

    def __init__(self, vocabulary: str | Path | None):
        rank_file = Path(vocabulary or default_vocabulary()).read_bytes()
        self._rank_file = SparkSession.active().sparkContext.broadcast(rank_file)

    def counts(self, texts: Sequence[str]) -> list[np.ndarray]:
        tokens, indices, text_offsets = self._distinct_words(texts)
        cumsum = np.cumulative_sum(
            tokens.value_lengths().to_numpy()[indices], include_initial=True
        )
        return [np.diff(cumsum[text_offsets])]

    def ids(self, texts: Sequence[str]) -> list[list[np.ndarray]]:
        tokens, indices, text_offsets = self._distinct_words(texts)
        per_word = tokens.take(indices)
        return [
            [
                per_word[start:end].flatten().to_numpy()
                for start, end in pairwise(text_offsets)
            ]
        ]

    def _distinct_words(
        self, texts: Sequence[str]
    ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return tokens per distinct word, dictionary indices, and each text's word offset."""
        encoded = [text.encode() for text in texts]
        utf8 = pa.py_buffer(b"".join(encoded))
        text_starts = np.cumsum([0, *map(len, encoded)])
        splits = _guaranteed_boundaries(np.frombuffer(utf8, np.uint8))
        splits[text_starts] = True
        starts = np.flatnonzero(splits)
        words = pa.LargeStringArray.from_buffers(
            len(starts) - 1, pa.py_buffer(starts), utf8
        )
        dict_encoded = words.dictionary_encode()
        distinct = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        tokens = pa.array(
            map(self._encode, distinct), pa.list_(pa.int32()), size=len(distinct)
        )
        return tokens, dict_encoded.indices.to_numpy(), starts.searchsorted(text_starts)

    def _encode(self, word: str) -> list[int]:
        if len(word) < LONG_WORD:
            return self._splitting.encode_ordinary(word)
        parts = zip(
            cycle([self._splitting, self._unsplit]), LONG_BLANK_PIECE.split(word)
        )
        return [
            token
            for encoding, part in parts
            for token in encoding.encode_ordinary(part)
        ]

    @cached_property
    def _splitting(self) -> tiktoken.Encoding:
        return self._encoding(SPLIT_PATTERN)

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        return self._encoding(ONE_PIECE_PATTERN)

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        entries = map(bytes.split, self._rank_file.value.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        return tiktoken.Encoding(
            "bpe", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )


def default_vocabulary() -> Path:
    """Return the path of the default rank file under ``TOKENIZER_DIR``."""
    if FOLDER_SETTING not in os.environ:
        raise RuntimeError(
            f"pass a vocabulary file, or set {FOLDER_SETTING} to its folder"
        )
    return Path(os.environ[FOLDER_SETTING]) / DEFAULT_VOCABULARY


def token_ids(text: Column, vocabulary: str | Path | None = None) -> Column:
    """Return the full text's token IDs, matching the tokenizer exactly. Null text has no tokens.

    ``vocabulary`` is a tiktoken rank file. It only needs to exist on the driver.
    """
    return map_texts(
        text, _Tokenizer(vocabulary).ids, "ids array<int>", CHUNK_CHARACTERS
    )["ids"]


def token_count(text: Column, vocabulary: str | Path | None = None) -> Column:
    """Return the number of ``token_ids`` without transferring them from the Python worker."""
    return map_texts(text, _Tokenizer(vocabulary).counts, "n long", CHUNK_CHARACTERS)[
        "n"
    ]
