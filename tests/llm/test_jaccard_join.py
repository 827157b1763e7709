"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from claimspan.llm.components import component_roots
from claimspan.llm.jaccard_join import (
    SimilarityConfig,
    remove_near_duplicates,
    find_duplicate_clusters,
)
from claimspan.llm.minhash import band_hashes, choose_banding, gram_sets
from claimspan.llm.queries import join_similar_documents
from claimspan.llm.tables import DOCUMENTS
from tests.llm.support import (
    make_documents_df,
    generate_text,
    make_partitioned_df,
    with_conflicting_columns,
)
from tests.support import rows, get_sample_data_dir


def get_shingles(text: str | None) -> set:
    words = (text or "").lower().split()
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_jaccard_dedup(corpus: list[tuple]) -> list[tuple]:
    shingles = [get_shingles(text) for _, text in corpus]
    cluster_ids, degrees = [doc_id for doc_id, _ in corpus], [0] * len(corpus)
    for a, b in combinations(range(len(corpus)), 2):
        if shingles[a] and 5 * len(shingles[a] & shingles[b]) >= 4 * len(
            shingles[a] | shingles[b]
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            min_id, max_id = sorted([cluster_ids[a], cluster_ids[b]])
            cluster_ids = [min_id if x == max_id else x for x in cluster_ids]
    return sorted(zip((doc_id for doc_id, _ in corpus), cluster_ids, degrees))


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for edit in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{seed}x{edit}"
    return " ".join(words)


def generate_near_duplicates() -> list[tuple]:
    texts = [generate_text(seed, 120) for seed in range(30)]
    texts += [apply_random_edits(texts[0], seed, seed % 4) for seed in range(90)]
    for step in range(25):
        texts.append(apply_random_edits(texts[-1] if step else texts[1], 500 + step, 2))
    threshold_words = [f"w{n}" for n in range(14)]
    texts += [" ".join(threshold_words[:length]) for length in [14, 12]]
    texts += [
        texts[2].upper().replace(" ", "\n "),
        "two words",
        "two words",
        "two",
        None,
        None,
        "",
    ]
    return list(zip(random.Random(0).sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize("blocks", [{}, {"block_texts": 16, "block_grams": 1_500}])
def test_clusters_and_edge_counts_match_brute_force(spark, many_partitions, blocks):
    corpus = generate_near_duplicates()
    config = SimilarityConfig(**blocks)
    assert rows(
        find_duplicate_clusters(make_documents_df(spark, corpus), config)
    ) == brute_force_jaccard_dedup(corpus)


def test_handles_long_texts_duplicate_rows_null_ids_and_conflicting_columns(spark):
    long_text = generate_text(1, 80_000)
    corpus = [
        (7, long_text),
        (3, apply_random_edits(long_text, 1, 300)),
        (3, apply_random_edits(long_text, 1, 300)),
        (5, long_text[:9_000]),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*corpus, (None, long_text), (8, None)])
    )
    assert rows(find_duplicate_clusters(docs_df)) == [
        (None, None, 0),
        *brute_force_jaccard_dedup(corpus),
        (8, 8, 0),
    ]
    deduped_df = remove_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert rows(deduped_df, "doc_id", "version") == [
        (n, "mine") for n in [None, 3, 5, 8]
    ]


def test_duplicate_or_null_ids_do_not_cause_data_loss(spark):
    first_text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    shared_prefix = generate_text(3, 200)
    corpus = [
        (1, first_text),
        (2, f"{first_text} more"),
        (2, other_text),
        (3, f"{shared_prefix} a"),
        (3, f"{shared_prefix} b"),
    ]
    corpus += [(None, first_text, "en", "web"), (None, first_text, "en", "books")]
    deduped_df = remove_near_duplicates(make_documents_df(spark, corpus))
    *preserved_rows, retained_duplicate = rows(deduped_df, "doc_id", "text")
    assert preserved_rows == [
        (None, first_text),
        (None, first_text),
        (1, first_text),
        (2, other_text),
    ]
    assert retained_duplicate in corpus[3:5]


def test_empty_input_returns_no_clusters(spark):
    assert rows(find_duplicate_clusters(make_documents_df(spark, []))) == []


def test_banding_uses_longest_bands_that_meet_target_recall():
    banding = choose_banding(0.8, 0.9999, 192)
    assert banding == (31, 6)
    assert banding.recall(0.8) >= 0.9999 and banding.recall(0.3) < 0.03
    with pytest.raises(ValueError, match="at least 6 hashes"):
        choose_banding(0.8, 0.9999, 4)


def test_band_collision_rate_matches_theoretical_probability():
    word_lists = [[f"{pair}-{word}" for word in range(104)] for pair in range(500)]
    full_shingles, truncated_shingles = (
        gram_sets([" ".join(words[:n]) for words in word_lists], 5) for n in [104, 84]
    )
    banding = choose_banding(0.8, 0.9999, 192)
    collisions = band_hashes(full_shingles, banding) == band_hashes(
        truncated_shingles, banding
    )
    assert collisions.mean() == pytest.approx(0.8**6, abs=0.015)
    assert collisions.any(axis=1).all()


def test_finds_connected_components_of_shuffled_chain_and_star(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])]
    edges += [(300, leaf) for leaf in range(200, 250)]
    roots_df = component_roots(
        make_partitioned_df(spark, edges, "node long, lower long")
    )
    expected = [(n, 0) for n in range(1, 100)] + [
        (n, 200) for n in [*range(201, 250), 300]
    ]
    assert rows(roots_df) == expected


def test_job_matches_brute_force(spark):
    source = get_sample_data_dir("sf0.001")
    expected = brute_force_jaccard_dedup(
        rows(DOCUMENTS.read(spark, source), "doc_id", "text")
    )
    assert rows(join_similar_documents(spark, source)) == expected
    assert any(n_links for *_, n_links in expected)
