"""Tests for suffix sorting and substring deduplication against brute-force implementations."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from claimspan.llm import suffix_routing
from claimspan.llm.queries import deduplicate_substrings
from claimspan.llm.stretches import Stretches
from claimspan.llm.suffix_array import COVER, PERIOD, SuffixSorter
from claimspan.llm.suffix_dedup import remove_repeated_substrings
from claimspan.llm.suffix_routing import Routing
from claimspan.llm.tables import DOCUMENTS
from tests.llm.support import make_documents_df, generate_text, with_conflicting_columns
from tests.support import rows, get_sample_data_dir


def brute_force_suffix_dedup(corpus: list[tuple], match_bytes: int = 50) -> list[tuple]:
    first_doc_by_window, results = {}, []
    for doc_id, text in sorted(corpus):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - match_bytes + 1):
            if (
                first_doc_by_window.setdefault(
                    data[start : start + match_bytes], doc_id
                )
                < doc_id
            ):
                duplicate_mask[start : start + match_bytes] = b"x" * match_bytes
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        spans = [run.span() for run in re.finditer(b"x+", duplicate_mask)]
        results.append((doc_id, len(data), spans, retained_bytes))
    return results


def generate_overlapping_corpus() -> list[tuple]:
    """Generate texts that share substrings with lengths around the match threshold."""
    rng = random.Random(0)
    texts = [generate_text(0, 80, "fr"), "ab" * 90, "\0" * 120]
    for seed in range(150):
        parts = []
        for part in range(rng.randint(1, 4)):
            source_text = rng.choice(texts)
            start = rng.randrange(len(source_text))
            parts.append(source_text[start : start + rng.randint(30, 140)])
            parts.append(generate_text(9 * seed + part, seed % 7))
        texts.append("".join(parts))
    return list(
        zip(rng.sample(range(-(2**40), 2**40), len(texts) + 9), texts + texts[:9])
    )


def test_difference_cover_generates_all_residues():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"\xff", b"\0" * 40, b"ab" * 45]), min_size=1
    )
)
def test_concatenated_buckets_equal_suffix_array(parts):
    text = b"".join(parts)
    sorter = SuffixSorter(np.frombuffer(text, np.uint8))
    buckets = list(sorter.sorted_buckets(np.arange(len(text)), bucket_suffixes=16))
    assert np.concatenate(buckets).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


def test_stretches_contain_each_window_once_after_pack_round_trip():
    segments = [
        (7, 0, 0, generate_text(0, 200).encode()),
        (-1, -(2**62), 1_000, b"z" * 50),
    ]
    stretches = Stretches.unpack(Stretches.cut(segments, 50).pack(), 50)
    windows = stretches.single_windows(50)
    origins = windows.doc_id, windows.version, windows.offset
    assert list(zip(*origins, map(bytes, windows.content[:, :50]))) == [
        (doc_id, version, offset + start, text[start : start + 50])
        for doc_id, version, offset, text in segments
        for start in range(len(text) - 49)
    ]


@pytest.mark.parametrize("match_bytes", [16, 50, 101])
def test_dedup_matches_brute_force_across_shards(spark, match_bytes):
    corpus = generate_overlapping_corpus()
    deduplicated_df = remove_repeated_substrings(
        make_documents_df(spark, corpus), match_bytes, shard_bytes=3_000
    )
    assert rows(deduplicated_df) == brute_force_suffix_dedup(corpus, match_bytes)


def test_dedup_matches_brute_force_with_relays_multiple_passes_and_hot_anchors(
    spark, monkeypatch
):
    for name, value in {"SAMPLE_EVERY": 1, "HOT_SAMPLE_COUNT": 5, "FAN_OUT": 4}.items():
        monkeypatch.setattr(suffix_routing, name, value)
    docs_df = make_documents_df(spark, corpus := generate_overlapping_corpus())
    routing = Routing.plan(docs_df.withColumn("version", lit(0)), 50, shard_bytes=1_000)
    assert routing.n_passes == 3 and len(routing.hot_anchors.value) > 10
    assert rows(
        remove_repeated_substrings(docs_df, shard_bytes=1_000)
    ) == brute_force_suffix_dedup(corpus)


def test_passage_shared_by_all_documents_causes_no_skew_or_extra_shuffle(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(suffix_routing, "SAMPLE_EVERY", 4)
    passage = generate_text(0, 7)
    corpus = [
        (n, f"{generate_text(n, 5)} {passage} {generate_text(-n, 5, 'de')}")
        for n in range(3_000)
    ]
    docs_df = make_documents_df(spark, corpus).withColumn("version", lit(0))
    routing = Routing.plan(docs_df, 50, shard_bytes=5_000)
    shard_sizes_df = routing.shards(docs_df, 0).applyInArrow(
        lambda shard_table: pa.table(
            {"size": [len(routing.unpack(shard_table).doc_id)]}
        ),
        "size long",
    )
    shard_sizes = [size for (size,) in rows(shard_sizes_df)]
    assert len(shard_sizes) > 50 and max(shard_sizes) < 2 * np.mean(shard_sizes)
    shard_sizes_df.explain()
    assert "ENSURE_REQUIREMENTS" not in capsys.readouterr().out


def test_dedup_handles_edge_cases_long_texts_conflicting_columns_and_empty_input(spark):
    long_text = generate_text(0, 90_000)
    periodic_text = "a" * 300_000
    corpus = [
        (1, long_text),
        (2, f"<{long_text}>"),
        (3, periodic_text),
        (4, periodic_text),
        (5, None),
        (6, ""),
    ]
    corpus += [(7, generate_text(1, 30))] * 2
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*corpus, (None, "a" * 60)])
    )
    expected = [(None, 60, [], b"a" * 60), *brute_force_suffix_dedup(corpus)]
    assert rows(remove_repeated_substrings(docs_df)) == expected
    assert rows(remove_repeated_substrings(docs_df.limit(0))) == []


def test_duplicate_spans_are_removed_per_text_when_doc_ids_collide(spark):
    corpus = [(doc_id % 20, text) for doc_id, text in generate_overlapping_corpus()]
    deduplicated_df = remove_repeated_substrings(
        make_documents_df(spark, corpus), shard_bytes=3_000
    )
    assert rows(deduplicated_df) == sorted(brute_force_suffix_dedup(corpus))


def test_dedup_job_reports_counts_and_hash_of_retained_bytes(spark):
    data_dir = get_sample_data_dir("sf0.001")
    expected = brute_force_suffix_dedup(
        rows(DOCUMENTS.read(spark, data_dir), "doc_id", "text")
    )
    assert rows(deduplicate_substrings(spark, data_dir)) == [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in expected
    ]
