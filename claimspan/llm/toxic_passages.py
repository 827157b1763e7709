"""Locate toxic passages so that long documents can be redacted instead of dropped."""

import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce

from claimspan.llm.shipping import SelfContainedBroadcast
from claimspan.llm.texts import map_texts
from claimspan.llm.toxicity import CHUNK_CHARACTERS, ToxicityModel
from claimspan.llm.word_windows import (
    PUNCTUATION,
    WINDOW_STRIDE,
    WINDOW_WORDS,
    WORD_CHARACTERS,
    Runs,
    Windows,
)

_EDGE = rf"[^\s{re.escape(PUNCTUATION)}]"
_WORD = re.compile(rf"{_EDGE}(?:\S*{_EDGE})?")


class Passage(NamedTuple):
    """A zero-based code point range ``[start, end)`` and its maximum window ``score``."""

    start: int
    end: int
    score: float


def word_spans(text: str) -> Runs:
    """Return the character span in the original text of each word passed to the network."""
    spans = np.fromiter(
        (match.span() for match in _WORD.finditer(text)), np.dtype((np.int64, 2))
    )
    parts, _ = Runs(spans[:, 0], spans[:, 1] - spans[:, 0]).cut(
        WORD_CHARACTERS, WORD_CHARACTERS
    )
    return parts


def find_passages(
    model: ToxicityModel, texts: Sequence[str], min_score: float = 0.5
) -> list[list[Passage]]:
    """Return each text's passages, merging consecutive windows scoring at least ``min_score``."""
    layout = Windows.of(texts)
    per_text = np.split(model.window_scores(layout), layout.texts.starts[1:])
    return [
        _merge_toxic_windows(text, scores, min_score)
        for text, scores in zip(texts, per_text)
    ]


def _merge_toxic_windows(
    text: str, scores: np.ndarray, min_score: float
) -> list[Passage]:
    is_toxic = scores >= min_score
    if not is_toxic.any():
        return []
    words = word_spans(text)
    word_ends = words.starts + words.lengths
    passages = []
    for first, stop in np.flatnonzero(np.diff(np.pad(is_toxic, 1))).reshape(-1, 2):
        last_word = min((stop - 1) * WINDOW_STRIDE + WINDOW_WORDS, len(word_ends)) - 1
        start = words.starts[first * WINDOW_STRIDE]
        end = word_ends[last_word]
        passages.append(Passage(int(start), int(end), float(scores[first:stop].max())))
    return passages


def _mask_passages(text: str, passages: Sequence[Passage], mask: str) -> str:
    clean_spans = zip(
        [0, *(x.end for x in passages)], [*(x.start for x in passages), len(text)]
    )
    return mask.join(text[start:end] for start, end in clean_spans)


def redact(
    model: ToxicityModel, text: Column, min_score: float = 0.5, mask: str = ""
) -> Column:
    """Return a struct of all toxic ``passages`` and the ``text`` with each replaced by ``mask``.

    Passages consist of whole windows, so they include a few dozen words of surrounding context.
    Null, empty and clean texts have no passages and are unchanged. Only modified texts are sent
    back from the Python worker.
    """
    broadcast = SelfContainedBroadcast(SparkSession.active(), model)

    def redact_chunk(texts: list[str]) -> tuple[list, list]:
        passages = find_passages(broadcast.value, texts, min_score)
        return passages, [
            _mask_passages(x, spans, mask) if spans else None
            for x, spans in zip(texts, passages)
        ]

    schema = (
        "passages array<struct<start: long, end: long, score: double>>, text string"
    )
    result = map_texts(text, redact_chunk, schema, CHUNK_CHARACTERS)
    return result.withField("text", coalesce(result["text"], text))
