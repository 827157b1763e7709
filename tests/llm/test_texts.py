"""Tests that text is processed in bounded splits and results do not depend on split boundaries."""

import tracemalloc

from hypothesis import given, settings
from hypothesis import strategies as st
from numpy.testing import assert_equal

from claimspan.llm.heuristics import LABELLERS, TextProfile
from claimspan.llm.language_id import letter_grams
from claimspan.llm.quality import quality_features
from claimspan.llm.texts import hash_words
from tests.llm.support import generate_text

CHUNKS = st.lists(st.text("abAÉ語7!,. \n\xa0\0", max_size=40), min_size=1, max_size=4)
SPLIT_SIZES = st.integers(1, 12)
DETERMINISTIC_SETTINGS = settings(deadline=None, derandomize=True, database=None)


@DETERMINISTIC_SETTINGS
@given(CHUNKS, SPLIT_SIZES)
def test_hash_words_matches_whitespace_tokenization(texts, split_size):
    words = hash_words(texts, split_size)
    expected = [
        (text_index, word)
        for text_index, text in enumerate(texts)
        for word in text.lower().split()
    ]
    assert list(zip(words.text, words.length)) == [
        (text_index, len(word)) for text_index, word in expected
    ]
    assert list(words.hash) == [hash_words([word]).hash[0] for _, word in expected]
    assert len(set(words.hash)) == len({word for _, word in expected})


@DETERMINISTIC_SETTINGS
@given(CHUNKS, SPLIT_SIZES)
def test_letter_grams_spanning_split_boundaries_are_counted_once(texts, split_size):
    assert_equal(letter_grams(texts, split_size), letter_grams(texts))


@DETERMINISTIC_SETTINGS
@given(CHUNKS, SPLIT_SIZES)
def test_votes_and_quality_features_are_independent_of_split_size(texts, split_size):
    split_profile = TextProfile(texts, split_size)
    unsplit_profile = TextProfile(texts)
    assert_equal(split_profile.votes(LABELLERS), unsplit_profile.votes(LABELLERS))
    assert_equal(quality_features(split_profile), quality_features(unsplit_profile))


def test_letter_grams_peak_memory_per_character_is_bounded():
    text = generate_text(0, 1_000) * 1_000
    tracemalloc.start()
    try:
        letter_grams([text])
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 16 * len(text)
