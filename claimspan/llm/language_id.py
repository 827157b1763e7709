"""Hierarchical language identification: predict the family, then the language within it.

Both stages use voting among one-vs-one linear SVMs over hashed character n-grams. A classifier that
only separates two closely related languages can devote all its weights to their differences, and
the second stage evaluates only the classifiers of the predicted family.

Voting returns a label even for a language that was not in the training data. ``KnownGrams`` detects
such texts by their high rate of out-of-vocabulary (OOV) n-grams.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, broadcast, col, create_map, lit

from claimspan.llm.joins import group_round_robin
from claimspan.llm.linear import (
    Example,
    SparseRows,
    Tokens,
    approx_distinct_texts,
    hashed_features,
    sample_texts,
)
from claimspan.llm.texts import (
    SLICE_SIZE,
    Characters,
    iter_chunks,
    map_texts,
    run_starts,
    iter_texts,
)
from claimspan.runtime import create_small_dataframe

UNDETERMINED = "und"
LONGEST_GRAM = 4
FEATURE_BITS = 14
N_FEATURES = LONGEST_GRAM << FEATURE_BITS
# At four bytes per weight, this caps the broadcast model at 256 MB.
MAX_CLASSIFIERS = 1_024
# Scales an SVM margin to log-odds: a margin of 1 corresponds to odds of 99 to 1.
MARGIN_LOG_ODDS = 4.6
KNOWN_GRAM_BITS = 24
# Additional OOV rate allowed for names, quotations and codes in a text.
FOREIGN_SHARE = 0.25
# By Hoeffding's bound, the OOV rate of n overlapping n-grams exceeds its mean by this / sqrt(n)
# with probability at most about 0.001.
CHANCE_EXCESS = 3.7

# Groups of closely related languages, by ISO 639-1 code.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "celtic": ("cy", "ga", "gd"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "tr", "uz"),
    "indo-iranian": ("bn", "fa", "hi", "mr", "ne", "ur"),
    "semitic": ("am", "ar", "he", "mt"),
    "austronesian": ("id", "ms", "tl"),
}

# One class of a pairwise classifier: the languages of a family, or a single language.
LanguageGroup = tuple[str, ...]


def letter_grams(texts: Sequence[str], slice_size: int = SLICE_SIZE) -> SparseRows:
    """Extract hashed n-gram features from lowercased texts, treating non-letters as separators."""
    return hashed_features(
        len(texts), LONGEST_GRAM, _iter_grams_by_slice(texts, slice_size), FEATURE_BITS
    )


def _iter_grams_by_slice(texts: Sequence[str], slice_size: int) -> Iterator[Tokens]:
    """Yield the n-grams that end in each slice, including those that start in the previous one."""
    has_letter = np.array([any(map(str.isalpha, text)) for text in texts])
    letters = np.zeros(0, np.uint32)
    text_ids = np.zeros(0, np.int32)
    for char_slice in Characters.in_cuts(texts, slice_size):
        overlap = min(len(letters), LONGEST_GRAM - 1)
        new_letters = char_slice.map(
            lambda char: ord(char.lower()[0]) if char.isalpha() else 0
        )
        letters = np.append(letters[-overlap:], new_letters)
        text_ids = np.append(text_ids[-overlap:], char_slice.text)
        is_letter = letters > 0
        keep_mask = (
            is_letter | run_starts(is_letter) | run_starts(text_ids)
        ) & has_letter[text_ids]
        letters = letters[keep_mask]
        text_ids = text_ids[keep_mask]
        ngrams = []
        hashes = np.zeros(len(letters) + 1, np.uint32)
        for offset in range(LONGEST_GRAM):
            hashes = (hashes[:-1] + letters[offset:] + np.uint32(1)) * np.uint32(
                0x9E3779B1
            )
            is_valid = text_ids[offset:] == text_ids[: len(hashes)]
            is_valid[: max(overlap - offset, 0)] = False
            ngrams.append((text_ids[offset:][is_valid], hashes[is_valid]))
        yield ngrams


@dataclass(frozen=True)
class LanguageModel:
    """Trained languages grouped by family, and the SVM weights for each pair of classes."""

    families: Sequence[LanguageGroup]
    machines: Mapping[tuple[LanguageGroup, LanguageGroup], np.ndarray]

    def predict(self, text: Column) -> Column:
        """Return a struct of ``lang_pred`` and its ``score`` in [0, 1], based on the full text.

        Null texts and texts without letters get ``und`` with score 0, as do all texts if the model
        has no languages. Predictions are deterministic, and ties go to the first language code.
        """
        return map_texts(text, self.identify, "lang_pred string, score double")

    def identify(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted language and score for each text in a chunk."""
        language = np.full(len(texts), UNDETERMINED, object)
        score = np.zeros(len(texts))
        if not self.families:
            return language, score
        features = letter_grams(texts)
        family, family_score = self._tournament(self.families, features)
        family[~features.filled()] = -1
        for family_index, members in enumerate(self.families):
            in_family = family == family_index
            predicted, language_score = self._tournament(
                _singleton_groups(members), features.only(in_family)
            )
            language[in_family] = np.array(members, object)[predicted]
            score[in_family] = family_score[in_family] * language_score
        return language, score

    def _tournament(
        self, classes: Sequence[LanguageGroup], features: SparseRows
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top-voted class and its minimum pairwise probability, which also breaks ties."""
        votes = np.zeros((len(classes), features.n_rows))
        min_prob = np.ones((len(classes), features.n_rows))
        for first, second in combinations(range(len(classes)), 2):
            margin = features.dot(self.machines[classes[first], classes[second]])
            prob = (1 + np.tanh(margin * MARGIN_LOG_ODDS / 2)) / 2
            votes[first] += margin >= 0
            votes[second] += margin < 0
            min_prob[first] = np.minimum(min_prob[first], prob)
            min_prob[second] = np.minimum(min_prob[second], 1 - prob)
        predicted = np.argmax(2 * votes + min_prob, axis=0)
        return predicted, min_prob[predicted, np.arange(features.n_rows)]


@dataclass(frozen=True)
class KnownGrams:
    """A vocabulary bitmap of the longest n-grams across all training languages.

    ``usual`` maps each language to the 99th percentile OOV rate of its held-out texts.
    """

    bitmap: np.ndarray
    usual: Mapping[str, float]

    def screen(self, model: LanguageModel, text: Column) -> Column:
        """Return the prediction and ``is_familiar``: whether the OOV rate fits that language.

        The flag is true when there is too little evidence: for texts of one or two words, texts
        without letters, and languages trained on a single text. It is also true for an unseen
        language that shares most of its n-grams with the training languages.
        """

        def screen_chunk(texts: Sequence[str]) -> tuple[np.ndarray, ...]:
            language, score = model.identify(texts)
            return language, score, self._are_familiar(texts, language)

        return map_texts(
            text, screen_chunk, "lang_pred string, score double, is_familiar boolean"
        )

    def _are_familiar(
        self, texts: Sequence[str], languages: Sequence[str]
    ) -> np.ndarray:
        n_total, n_oov = np.zeros((2, len(texts)))
        for *_, (text_ids, hashes) in _iter_grams_by_slice(texts, SLICE_SIZE):
            bit = hashes >> (32 - KNOWN_GRAM_BITS)
            is_oov = (self.bitmap[bit >> 3] >> (bit & 7)) & 1 == 0
            n_total += np.bincount(text_ids, minlength=len(texts))
            n_oov += np.bincount(text_ids[is_oov], minlength=len(texts))
        excess = n_oov - n_total * [
            self.usual.get(language, 1.0) for language in languages
        ]
        return excess <= np.maximum(
            FOREIGN_SHARE * n_total, CHANCE_EXCESS * np.sqrt(n_total)
        )


def fit_known_grams(
    labelled: DataFrame,
    text_column: str = "text",
    label_column: str = "lang",
    texts_per_language: int = 1_000,
) -> KnownGrams:
    """Build the n-gram vocabulary from the model's training sample, with one task per language."""
    languages, sample = _sample_languages(
        labelled, text_column, label_column, texts_per_language
    )
    language_index = array_position(
        lit(languages).cast("array<string>"), col("language")
    )
    schema = "language string, grams binary, usual double"
    vocabularies = group_round_robin(sample, language_index).applyInArrow(
        _collect_language_grams, schema
    )
    bitmap = np.zeros(1 << (KNOWN_GRAM_BITS - 3), np.uint8)
    oov_rates = {}
    for language, ngrams, oov_rate in vocabularies.collect():
        bit = np.frombuffer(ngrams, np.int32)
        np.bitwise_or.at(bitmap, bit >> 3, (1 << (bit & 7)).astype(np.uint8))
        oov_rates[language] = oov_rate
    return KnownGrams(bitmap, oov_rates)


def _collect_language_grams(sample: pa.Table) -> pa.Table:
    """Collect one language's n-grams and its 99th percentile leave-one-out OOV rate."""
    examples = []
    for chunk in iter_chunks(iter_texts(sample["text"])):
        longest_ngrams = (
            ngrams[-1:] for ngrams in _iter_grams_by_slice(chunk, SLICE_SIZE)
        )
        examples += hashed_features(
            len(chunk), 1, longest_ngrams, KNOWN_GRAM_BITS
        ).examples()
    vocab, doc_freq = np.unique(
        np.concatenate([indices for indices, _ in examples]), return_counts=True
    )
    oov_rates = [
        np.sum(values[doc_freq[vocab.searchsorted(indices)] == 1] ** 2)
        for indices, values in examples
    ]
    columns = {
        "grams": [vocab.tobytes()],
        "usual": [float(np.quantile(oov_rates, 0.99))],
    }
    return pa.table({"language": sample["language"][:1], **columns})


def fit_language_model(
    labelled: DataFrame,
    text_column: str = "text",
    label_column: str = "lang",
    texts_per_language: int = 1_000,
    families: Mapping[str, Sequence[str]] = FAMILIES,
) -> LanguageModel:
    """Train each pairwise SVM in its own task, on about ``texts_per_language`` texts per class.

    A family's quota is split evenly among its languages. Rows without a label or text are ignored,
    and texts are deduplicated. Sampling uses the text hash, so it is independent of other columns
    and of partitioning. A language not listed in ``families`` forms its own family. Empty or
    unlabelled input produces a model with no languages.
    """
    languages, sample = _sample_languages(
        labelled, text_column, label_column, texts_per_language
    )
    family_groups = _group_by_family(languages, families)
    pairs = [
        pair
        for classes in [family_groups, *map(_singleton_groups, family_groups)]
        for pair in combinations(classes, 2)
    ]
    if len(pairs) > MAX_CLASSIFIERS:
        raise ValueError(
            f"{label_column} needs over {MAX_CLASSIFIERS} machines; list more families"
        )
    if not pairs:
        return LanguageModel(family_groups, {})

    assignment_rows = [
        {"duel": pair_id, "language": language, "sign": sign, "relatives": len(group)}
        for pair_id, pair in enumerate(pairs)
        for sign, group in zip([1, -1], pair)
        for language in group
    ]
    schema = "duel int, language string, sign int, relatives int"
    assignments = broadcast(
        create_small_dataframe(labelled.sparkSession, assignment_rows, schema)
    )
    within_quota = col("place") * col("relatives") < texts_per_language
    by_pair = group_round_robin(
        sample.join(assignments, "language").filter(within_quota), col("duel")
    )
    trained = by_pair.applyInArrow(
        _train_pairwise_classifier, "duel int, weights binary"
    )
    classifiers = {
        pairs[pair_id]: np.frombuffer(weights, np.float32)
        for pair_id, weights in trained.collect()
    }
    return LanguageModel(family_groups, classifiers)


def _sample_languages(
    labelled: DataFrame, text_column: str, label_column: str, limit: int
) -> tuple[list[str], DataFrame]:
    """Return the sorted labels and a sample of texts stratified by ``language``."""
    df = labelled.select(
        col(label_column).cast("string").alias("language"),
        col(text_column).alias("text"),
    ).dropna()
    counts = dict(
        df.groupBy("language").agg(approx_distinct_texts()).take(MAX_CLASSIFIERS + 1)
    )
    if len(counts) > MAX_CLASSIFIERS:
        raise ValueError(f"{label_column} has over {MAX_CLASSIFIERS} languages")
    count_map = create_map(*(lit(item) for entry in counts.items() for item in entry))
    text_count = count_map.cast("map<string, bigint>")[col("language")]
    return sorted(counts), sample_texts(df, limit, text_count, ["language"])


def _group_by_family(
    languages: Sequence[str], families: Mapping[str, Sequence[str]]
) -> list[LanguageGroup]:
    family_by_language = {
        language: tuple(members)
        for members in families.values()
        for language in members
    }
    grouped: dict[LanguageGroup, list[str]] = {}
    for language in languages:
        grouped.setdefault(family_by_language.get(language, (language,)), []).append(
            language
        )
    return [tuple(members) for members in grouped.values()]


def _singleton_groups(languages: LanguageGroup) -> list[LanguageGroup]:
    return [(language,) for language in languages]


def _train_pairwise_classifier(sample: pa.Table) -> pa.Table:
    """Fit one pairwise SVM, augmenting the sample with a snippet of each text to handle short input."""
    sample = sample.sort_by([("draw", "ascending"), ("sign", "ascending")])
    rng = np.random.default_rng(0)
    texts = list(iter_texts(sample["text"]))
    texts += [_sample_snippet(text, rng) for text in texts]
    examples = [
        row for chunk in iter_chunks(texts) for row in letter_grams(chunk).examples()
    ]
    weights = fit_svm(examples, sample["sign"].to_pylist() * 2, rng)
    return pa.table({"duel": sample["duel"][:1], "weights": [weights.tobytes()]})


def _sample_snippet(text: str, rng: np.random.Generator) -> str:
    words = text.split()
    start = rng.integers(max(len(words), 1))
    return " ".join(words[start : start + rng.integers(2, 8)])


def fit_svm(
    examples: Sequence[Example],
    labels: Sequence[int],
    rng: np.random.Generator,
    cost: float = 4.0,
    tolerance: float = 0.05,
) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss by dual coordinate descent (Hsieh et al., 2008)."""
    weights = np.zeros(N_FEATURES, np.float32)
    duals = [0.0] * len(examples)
    ridge, max_step = 1 / (2 * cost), np.inf
    while max_step > tolerance:
        max_step = 0.0
        for index in rng.permutation(len(examples)):
            (columns, values), label, dual = (
                examples[index],
                labels[index],
                duals[index],
            )
            gradient = label * float(weights.take(columns) @ values) - 1 + ridge * dual
            step = max(-gradient / (1 + ridge), -dual)
            if step:
                duals[index] += step
                weights[columns] += label * step * values
                max_step = max(max_step, abs(step))
    return weights
