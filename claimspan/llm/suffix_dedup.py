"""Exact substring deduplication across documents using suffix arrays.

Spark partitions all suffixes of the corpus so that those with the same first ``match_bytes`` bytes
land in the same shard (see ``suffix_routing``). Each shard builds its suffix array one bucket at a
time using a difference cover (see ``suffix_array``). Equal prefixes are then adjacent, and every
occurrence outside the document with the lowest ID is marked as a duplicate. Matches are always
determined by comparing bytes, never by hashes alone.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    lit,
    octet_length,
    struct,
    when,
    xxhash64,
)

from claimspan.llm.stretches import (
    ANCHOR_BYTES,
    MAX_MATCH_BYTES,
    Stretches,
    factorise_rows,
    merge_spans,
    min_by_group,
)
from claimspan.llm.suffix_array import SuffixSorter
from claimspan.llm.suffix_routing import KEY, Routing
from claimspan.llm.texts import iter_bytes, run_starts
from claimspan.operators.keys import union_by_name
from claimspan.runtime import broadcast_if_small, checkpoint

SHARD_BYTES = 2 << 20
SPAN_COLUMNS = [*KEY, "start", "end"]
SPAN_LIST = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def remove_repeated_substrings(
    docs: DataFrame,
    match_bytes: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove every ``match_bytes``-byte substring that also occurs in a document with a lower ID.

    Matching runs on the UTF-8 bytes of the original texts. Matches never cross document boundaries,
    and repeats within a single document are kept. Each output row has ``doc_id``, ``n_bytes``, the
    maximal ``removed`` spans (``start`` and exclusive ``end``) and the ``kept`` bytes. A span may
    split a multibyte character, so apply ``make_valid_utf8`` before using ``kept`` as text.

    Null text is treated as empty. Texts shorter than ``match_bytes`` and rows with a null ID are
    excluded from matching and kept intact. Rows that share an ID are not deduplicated against each
    other: all are returned, each evaluated on its own text. Other columns are ignored, and empty
    input yields an empty result.
    """
    if not ANCHOR_BYTES <= match_bytes <= MAX_MATCH_BYTES:
        raise ValueError(
            f"match_bytes must lie between {ANCHOR_BYTES} and {MAX_MATCH_BYTES}"
        )
    texts = _keyed_texts(docs, id_column, text_column)
    eligible_texts = texts.filter(
        col("doc_id").isNotNull() & (octet_length("text") >= match_bytes)
    )
    routing = Routing.plan(eligible_texts, match_bytes, shard_bytes)
    spans_by_pass = [
        _repeated_spans(eligible_texts, routing, pass_index)
        for pass_index in range(routing.n_passes)
    ]
    spans = union_by_name(spans_by_pass).repartition(*KEY)
    span_list = collect_list(struct("start", "end")).alias("spans")
    spans_by_doc = spans.groupBy(*KEY).agg(span_list)
    schema = "removed array<struct<start: int, end: int>>, kept binary"
    deduplicated = arrow_udf(_cut_spans, schema)("text", "spans").alias("cut")
    n_bytes = octet_length("text").cast("long").alias("n_bytes")
    joined = texts.join(spans_by_doc, KEY, "left")
    return joined.select("doc_id", n_bytes, deduplicated).select(
        "doc_id", "n_bytes", "cut.*"
    )


def _keyed_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Cast texts to binary and add a ``version`` that distinguishes texts with the same ID.

    Every stretch stores the version, so it is set to 0 for unique IDs to compress well.
    """
    texts = docs.select(
        col(id_column).cast("long").alias("doc_id"),
        coalesce(col(text_column).cast("binary"), lit(b"")).alias("text"),
    )
    duplicate_ids = broadcast_if_small(
        texts.groupBy("doc_id").count().filter("count > 1")
    )
    version = (
        when(col("count").isNull(), 0).otherwise(xxhash64("text")).alias("version")
    )
    return texts.join(duplicate_ids, "doc_id", "left").select("doc_id", version, "text")


def _repeated_spans(texts: DataFrame, routing: Routing, pass_index: int) -> DataFrame:
    """Return the key, ``start`` and ``end`` of one pass's duplicate spans, which may overlap."""
    shard_spans = routing.shards(texts, pass_index).applyInArrow(
        lambda records: _search_shard(records, routing),
        "doc_id long, version long, start int, end int",
    )
    spans = checkpoint(shard_spans)
    # The spans are checkpointed, so the suffix shuffle files can be deleted to free disk space.
    shard_spans.rdd.cleanShuffleDependencies(blocking=True)
    return spans


def _search_shard(records: pa.Table, routing: Routing) -> pa.Table:
    """Return a shard's duplicate spans, both those resolved upstream and those in its suffix array."""
    span_arrays = [
        np.frombuffer(spans, np.int64).reshape(4, -1)
        for spans in iter_bytes(records["spans"])
    ]
    if stretches := routing.unpack(records):
        candidates = stretches.take(stretches.may_match(routing.match_bytes))
        span_arrays.append(_find_duplicate_windows(candidates, routing.match_bytes))
    *key, start, end = np.concatenate(span_arrays, axis=1)
    return pa.table(
        [*key, start.astype(np.int32), end.astype(np.int32)], names=SPAN_COLUMNS
    )


def _find_duplicate_windows(stretches: Stretches, match_bytes: int) -> np.ndarray:
    """Find spans of windows that occur in an earlier document, sorting only distinct stretches."""
    group_ids = factorise_rows(np.column_stack([stretches.content, stretches.length]))
    _, first_rows = np.unique(group_ids, return_index=True)
    distinct_stretches = stretches._replace(
        doc_id=min_by_group(group_ids, stretches.doc_id)
    ).take(first_rows)
    min_ids = _min_doc_ids(distinct_stretches, match_bytes)
    rows = np.flatnonzero(min_ids.min(axis=1)[group_ids] < stretches.doc_id)
    is_duplicate = min_ids[group_ids[rows]] < stretches.doc_id[rows, None]
    # All windows in a stretch overlap, so its duplicate windows form a single span.
    start = is_duplicate.argmax(axis=1)
    stop = min_ids.shape[1] - is_duplicate[:, ::-1].argmax(axis=1)
    key = (stretches.doc_id[rows], stretches.version[rows])
    offset = stretches.offset[rows]
    return np.array([*key, offset + start, offset + stop + match_bytes - 1])


def _min_doc_ids(stretches: Stretches, match_bytes: int) -> np.ndarray:
    """Return, for each stretch and window, the minimum document ID among identical windows."""
    width = stretches.content.shape[1]
    is_window = np.arange(match_bytes, width + 1) <= stretches.length[:, None]
    min_ids = np.full(is_window.shape, np.iinfo(np.int64).max)
    row, start = np.nonzero(is_window)
    for bucket in SuffixSorter(stretches.content.ravel()).sorted_buckets(
        row * width + start
    ):
        row, start = np.divmod(bucket, width)
        windows = (
            stretches.substrings(row, start, match_bytes)
            .view(f"S{match_bytes}")
            .ravel()
        )
        group_ids = np.cumsum(run_starts(windows)) - 1
        min_ids[row, start] = min_by_group(group_ids, stretches.doc_id[row])
    return min_ids


def _cut_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    flat_spans = spans.flatten()
    columns = [
        spans.value_parent_indices(),
        flat_spans.field("start"),
        flat_spans.field("end"),
    ]
    row, start, end = merge_spans(*(column.to_numpy() for column in columns))
    bounds = np.searchsorted(row, np.arange(len(texts) + 1))
    removed_spans, cleaned_texts = [], []
    for text, low, high in zip(iter_bytes(texts), bounds, bounds[1:]):
        doc_spans = list(zip(start[low:high].tolist(), end[low:high].tolist()))
        offsets = [0, *(offset for span in doc_spans for offset in span), len(text)]
        removed_spans.append(doc_spans)
        cleaned_texts.append(
            b"".join(
                text[left:right] for left, right in zip(offsets[::2], offsets[1::2])
            )
        )
    fields = [pa.array(removed_spans, SPAN_LIST), pa.array(cleaned_texts, pa.binary())]
    return pa.StructArray.from_arrays(fields, ["removed", "kept"])
