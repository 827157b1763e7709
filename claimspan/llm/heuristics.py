"""Heuristic labelling functions that vote on whether a text is prose. They overlap and are noisy."""

from collections.abc import Sequence
from enum import IntEnum
from typing import NamedTuple
from unicodedata import category

import numpy as np

from claimspan.llm.texts import (
    SLICE_SIZE,
    Characters,
    splitmix64,
    run_starts,
    hash_words,
)

GOOD, ABSTAIN, BAD = 1, 0, -1


class CharClass(IntEnum):
    """Character classes used to profile text."""

    SPACE, LOWER, UPPER, DIGIT, STOP, PAUSE, SHOUT, SYMBOL = range(8)


# Punctuation that ends a sentence, and punctuation that is common within a sentence.
SENTENCE_TERMINATORS = ".?…。？؟।"
INNER_PUNCTUATION = ",;:'\"()-–—‘’“”«»¿¡、，"


class Labeller(NamedTuple):
    """Votes GOOD if a measure is in range and BAD otherwise. Abstains below ``min_words`` words."""

    measure: str
    low: float
    high: float
    min_words: int


LABELLERS = (
    Labeller("symbols_per_word", 0, 0.25, 3),
    Labeller("letter_share", 0.8, 1, 8),
    Labeller("words_with_letters", 0.75, 1, 4),
    Labeller("upper_case_share", 0, 0.5, 4),
    Labeller("digit_share", 0, 0.3, 8),
    Labeller("exclamations_per_word", 0, 0.25, 4),
    Labeller("doubled_marks_per_word", 0, 0.25, 3),
    Labeller("stutter_share", 0, 0.25, 6),
    Labeller("recent_repeat_share", 0, 0.4, 10),
    Labeller("repeated_pair_share", 0, 0.75, 12),
    Labeller("mean_word_length", 2.5, 12, 12),
    Labeller("stops_per_word", 0.005, 0.5, 80),
)


def _classify_char(char: str) -> int:
    if char.isspace():
        return CharClass.SPACE
    if category(char)[0] in "LM":
        return CharClass.UPPER if char.isupper() else CharClass.LOWER
    if char.isdigit():
        return CharClass.DIGIT
    punctuation = {
        CharClass.STOP: SENTENCE_TERMINATORS,
        CharClass.PAUSE: INNER_PUNCTUATION,
        CharClass.SHOUT: "!！",
    }
    return next(
        (char_class for char_class, chars in punctuation.items() if char in chars),
        CharClass.SYMBOL,
    )


class TextProfile:
    """Word and ``CharClass`` statistics for a batch of texts, used to compute votes and features.

    Characters are processed one slice at a time, retaining only their counts, an is-letter flag for
    each non-whitespace character, and the class and text index of each run of the same class.
    """

    def __init__(self, texts: Sequence[str], slice_size: int = SLICE_SIZE):
        self.words = hash_words(texts, slice_size)
        self.gaps = _repeat_distances(self.words.text, self.words.hash)
        self.n_words = np.bincount(self.words.text, minlength=len(texts))
        self._by_kind = np.zeros(len(texts) * len(CharClass), np.intp)
        self._doubled_marks = np.zeros(len(texts), np.intp)
        parts, last_code_point = [], ord(" ")
        for chars in Characters.in_cuts(texts, slice_size):
            classes = chars.map(_classify_char).astype(np.uint8)
            is_doubled = (np.diff(chars.points, prepend=last_code_point) == 0) & (
                classes >= CharClass.PAUSE
            )
            self._by_kind += np.bincount(
                chars.text * len(CharClass) + classes, minlength=len(self._by_kind)
            )
            self._doubled_marks += np.bincount(
                chars.text[is_doubled], minlength=len(texts)
            )
            parts.append(
                (
                    classes[classes != CharClass.SPACE] <= CharClass.UPPER,
                    *_char_class_runs(classes, chars.text),
                )
            )
            last_code_point = chars.points[-1]
        self._is_letter, *runs = map(np.concatenate, zip(*parts))
        self.run_kind, self.run_text = _char_class_runs(*runs)

    def votes(self, labellers: Sequence[Labeller]) -> np.ndarray:
        """Return the vote matrix, with one row per text and one column per labeller."""
        measures = self._measures()
        columns = [
            np.where((low <= measures[name]) & (measures[name] <= high), GOOD, BAD)
            * (self.n_words >= min_words)
            for name, low, high, min_words in labellers
        ]
        return np.column_stack(columns).astype(np.int8)

    def _measures(self) -> dict[str, np.ndarray]:
        n_texts = len(self.n_words)
        counts = self._by_kind.reshape(n_texts, len(CharClass)).T
        n_letters = counts[CharClass.LOWER] + counts[CharClass.UPPER]
        n_non_space = np.maximum(counts.sum(axis=0) - counts[CharClass.SPACE], 1)
        n_words = np.maximum(self.n_words, 1)

        def share_of_words(mask: np.ndarray) -> np.ndarray:
            return np.bincount(self.words.text[mask], minlength=n_texts) / n_words

        word_starts = np.cumsum(self.words.length) - self.words.length
        has_letter = np.logical_or.reduceat(self._is_letter, word_starts)
        bigrams = splitmix64(self.words.hash) + np.roll(self.words.hash, 1)
        bigrams[np.diff(self.words.text, prepend=-1) > 0] = 0
        return {
            "symbols_per_word": counts[CharClass.SYMBOL] / n_words,
            "letter_share": n_letters / n_non_space,
            "words_with_letters": share_of_words(has_letter),
            "upper_case_share": counts[CharClass.UPPER] / np.maximum(n_letters, 1),
            "digit_share": counts[CharClass.DIGIT] / n_non_space,
            "exclamations_per_word": counts[CharClass.SHOUT] / n_words,
            "doubled_marks_per_word": self._doubled_marks / n_words,
            "stutter_share": share_of_words(self.gaps == 1),
            "recent_repeat_share": share_of_words((self.gaps > 0) & (self.gaps <= 4)),
            "repeated_pair_share": share_of_words(
                _repeat_distances(self.words.text, bigrams) > 0
            ),
            "mean_word_length": n_non_space / n_words,
            "stops_per_word": counts[CharClass.STOP] / n_words,
        }


def _char_class_runs(
    classes: np.ndarray, text_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the class and text index of each run of same-class characters within a text."""
    is_run_start = run_starts(classes) | run_starts(text_ids)
    return classes[is_run_start], text_ids[is_run_start]


def _repeat_distances(text_ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return each token's distance to its previous occurrence in the same text, or 0 if none."""
    order = np.argsort(hashes, kind="stable")
    current, previous = order[1:], order[:-1]
    distances = np.zeros(len(hashes), np.intp)
    is_repeat = (hashes[current] == hashes[previous]) & (
        text_ids[current] == text_ids[previous]
    )
    distances[current] = (current - previous) * is_repeat
    return distances
