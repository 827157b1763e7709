"""Test hash-threshold sampling against a reference that sorts by the same hash."""

import random
from collections import Counter
from itertools import accumulate

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, shiftrightunsigned, xxhash64

from claimspan.llm.mixing import capped_targets, plan_mixture, word_count
from claimspan.llm.queries import mix_sources
from claimspan.llm.tables import DOCUMENTS
from tests.llm.support import (
    make_documents_df,
    make_partitioned_df,
    with_conflicting_columns,
)
from tests.support import rows


def test_redistributes_excess_until_no_source_exceeds_its_cap():
    sizes = {"a": 10, "b": 40, "c": 50, "d": 0}
    weights = {"a": 5, "b": 2, "c": 1, "d": 5}
    assert capped_targets(sizes, weights, 1.5, 2) == {"a": 20, "b": 80, "c": 50, "d": 0}
    assert capped_targets(sizes, {"c": 1}, 1.5, 2) == {"a": 0, "b": 0, "c": 100, "d": 0}


def test_threshold_sampling_matches_sort_and_samples_are_nested_across_budgets(
    spark, many_partitions
):
    rng = random.Random(0)
    sources = rng.choices(["hot", "mid", None], [8, 1, 1], k=30_000)
    corpus = [(n, source, rng.randint(1, 500)) for n, source in enumerate(sources)]
    docs_df = make_partitioned_df(
        spark, corpus, "doc_id long, source string, tokens long"
    )
    mixture = plan_mixture(
        docs_df, col("tokens"), {"hot": 5, "mid": 1, None: 0.5}, [0.3, 1.2]
    )
    sampling_hash = shiftrightunsigned(xxhash64(lit(0), "doc_id"), 4)
    sorted_rows = docs_df.orderBy(sampling_hash).collect()

    samples = {
        b: Counter(n for (n,) in rows(mixture.take(docs_df, b), "doc_id"))
        for b in [0.3, 1.2]
    }
    for quota in mixture.quotas:
        candidates = [row for row in sorted_rows if row.source == quota.source] * 2
        cumulative_tokens = [0, *accumulate(row.tokens for row in candidates)]
        cutoff = min(
            range(len(cumulative_tokens)),
            key=lambda n: (abs(cumulative_tokens[n] - quota.target), -n),
        )
        source_sample = {
            n: k for n, k in samples[quota.budget].items() if sources[n] == quota.source
        }
        assert source_sample == Counter(row.doc_id for row in candidates[:cutoff])
    assert samples[0.3] <= samples[1.2]


def test_includes_document_when_target_is_exactly_at_its_midpoint(spark):
    docs_df = make_partitioned_df(
        spark, [(n, "a") for n in range(4)], "doc_id long, source string"
    )
    mixture = plan_mixture(docs_df, lit(10), {"a": 1}, [0.374, 0.375])
    assert [mixture.take(docs_df, budget).count() for budget in (0.374, 0.375)] == [
        1,
        2,
    ]


def test_job_assigns_source_weights_in_code_point_order_with_nulls_last(
    spark, tmp_path
):
    ten_words = "one\ttwo\nthree\rfour\x0bfive  six sev\xa0en eight nine ten "
    corpus = [(n, ten_words, "en", ["Z", "a", "é", None][n % 4]) for n in range(40)]
    corpus += [(40, None, None, "a"), (41, "", None, "a")]
    make_documents_df(spark, corpus).write.parquet(str(tmp_path / DOCUMENTS.file_name))
    mixed_df = mix_sources(spark, str(tmp_path))
    totals_df = mixed_df.groupBy("source", "source_size", "target").agg(
        F.sum("taken"), count("*")
    )
    assert rows(totals_df) == [
        (None, 100, 200.0, 200, 10),
        ("Z", 100, 200.0, 200, 10),
        ("a", 100, 400 / 3, 130, 12),
        ("é", 100, 200 / 3, 70, 10),
    ]


def test_handles_edge_case_rows_long_texts_conflicting_columns_and_empty_input(spark):
    corpus = [
        (1, "w " * 500_000, None, "a"),
        (None, "w", None, "a"),
        (2, None, None, "b"),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, [*corpus, corpus[0]]))
    size_col = word_count(col("text"))
    weights = {"a": 1, "b": 1}
    mixed_df = plan_mixture(docs_df, size_col, weights, [2]).take(docs_df, 2)
    assert mixed_df.columns == docs_df.columns
    assert rows(mixed_df, "doc_id", "mix") == [(None, "mine")] * 2 + [(1, "mine")] * 4
    assert (
        rows(
            plan_mixture(docs_df.limit(0), size_col, weights).take(docs_df.limit(0), 1)
        )
        == []
    )
