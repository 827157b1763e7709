"""Build training batches that minimise padding for a given number of length buckets."""

from collections.abc import Mapping
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    greatest,
    lit,
    posexplode,
    raise_error,
    row_number,
    size,
    sort_array,
    struct,
    xxhash64,
)

from claimspan.operators.ranking import with_rank
from claimspan.runtime import checkpoint, create_small_dataframe

MAX_LENGTH = 4_096


def optimal_boundaries(histogram: Mapping[int, int], n_buckets: int) -> list[int]:
    """Return up to ``n_buckets`` bucket lengths that minimise total padding.

    Uses dynamic programming over the distinct lengths: an optimal split of the shortest ``end``
    lengths into ``k`` buckets extends an optimal split into ``k - 1`` buckets by one more. Ties go
    to the split whose longer buckets have the smallest lower bounds.
    """
    lengths = sorted(histogram)
    if len(lengths) <= n_buckets:
        return lengths
    prefix_counts = np.cumsum(
        [0, *(histogram[length] for length in lengths)], dtype=np.float64
    )
    min_cost = np.full((n_buckets + 1, len(lengths) + 1), np.inf)
    min_cost[0, 0] = 0
    best_split = np.zeros(min_cost.shape, np.int64)
    for end, length in enumerate(lengths, 1):
        costs = (
            min_cost[:-1, :end] + (prefix_counts[end] - prefix_counts[:end]) * length
        )
        min_cost[1:, end], best_split[1:, end] = costs.min(axis=1), costs.argmin(axis=1)
    boundaries, end = [], len(lengths)
    for buckets_left in range(n_buckets, 0, -1):
        boundaries.append(lengths[end - 1])
        end = best_split[buckets_left, end]
    return boundaries[::-1]


def pack_batches(
    docs: DataFrame,
    n_tokens: Column,
    max_length: int = MAX_LENGTH,
    n_buckets: int = 16,
    batch_tokens: int = 65_536,
    id_column: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Assign all tokens of every document to batches of at most ``batch_tokens`` tokens.

    Documents longer than ``max_length`` are split into consecutive chunks, which also bounds the
    histogram size. Returns one row per chunk: ``doc_id``, ``piece`` (the 0-based chunk index),
    ``token_start``, ``n_tokens``, ``bucket_length`` (the padded length), ``padding``, ``batch_id``
    and ``slot``. Each bucket uses as few batches as possible, filled round-robin in hash order.

    A document with a zero or null token count gets one row of length 0 with a null batch. Duplicate
    rows are each packed, into different batches if there are enough. Null ids are packed like any
    other id. Other columns are ignored. Empty input yields an empty result.
    """
    if not 1 <= max_length <= batch_tokens or n_buckets < 1:
        raise ValueError(
            "a batch must hold the longest sequence, and there must be a bucket"
        )
    total = greatest(n_tokens.cast("long"), lit(0))
    doc_sizes_df = checkpoint(
        docs.select(col(id_column).alias("doc_id"), total.alias("total"))
    )
    starts = expr(f"sequence(0L, greatest(total - 1, 0), {max_length})")
    chunks_df = doc_sizes_df.select(
        "*", posexplode(starts).alias("piece", "token_start")
    )
    chunks_df = chunks_df.withColumn(
        "n_tokens", expr(f"least(total - token_start, {max_length})")
    )
    histogram = dict(
        chunks_df.filter("n_tokens > 0").groupBy("n_tokens").count().collect()
    )
    buckets_df = create_small_dataframe(
        docs.sparkSession,
        _layout(histogram, optimal_boundaries(histogram, n_buckets), batch_tokens),
        "n_tokens long, bucket_length long, first_batch long, n_batches long",
    )
    bucketed_df = chunks_df.join(broadcast(buckets_df), "n_tokens")
    hashed_df = bucketed_df.withColumn("draw", xxhash64(lit(seed), "piece", "doc_id"))
    ranked_df = with_rank(
        hashed_df, ["draw", "doc_id", "piece", "total"], by=["bucket_length"]
    )
    return ranked_df.selectExpr(
        "doc_id",
        "piece",
        "token_start",
        "n_tokens",
        "bucket_length",
        "bucket_length - n_tokens AS padding",
        "first_batch + (rank - 1) % n_batches AS batch_id",
        "(rank - 1) div n_batches AS slot",
    )


def fill_batches(
    layout_df: DataFrame,
    docs: DataFrame,
    tokens: Column,
    pad_token: int,
    max_length: int = MAX_LENGTH,
    id_column: str = "doc_id",
) -> DataFrame:
    """Build padded training batches from ``docs`` and their layout from ``pack_batches``.

    Returns one row per ``batch_id``. ``input_ids`` holds one sequence per slot, padded to
    ``bucket_length``. ``pieces`` holds each sequence's ``doc_id``, ``piece`` and ``n_tokens``, from
    which an attention mask can be derived. Row size is bounded by batch size, not document length.

    Duplicate rows and rows with a null or shared id each fill their own slot. Documents without
    tokens are excluded, and other columns are ignored. The query fails if ``tokens`` cannot fill a
    slot because the layout was built from different texts or settings.
    """
    chunk_key = struct("doc_id", "piece", col("n_tokens").cast("int").alias("n_tokens"))

    def add_join_keys(df: DataFrame, *order_by: Column | str) -> DataFrame:
        copy_number = row_number().over(Window.partitionBy("origin").orderBy(*order_by))
        return df.withColumn("origin", chunk_key).withColumn("copy", copy_number)

    starts_sql = f"sequence(1, size(tokens), {max_length})"
    chunks_sql = f"if(size(tokens) > 0, transform({starts_sql}, at -> slice(tokens, at, {max_length})), NULL)"
    tokens_df = docs.select(col(id_column).alias("doc_id"), tokens.alias("tokens"))
    chunks_df = tokens_df.select(
        "doc_id", posexplode(expr(chunks_sql)).alias("piece", "ids")
    )
    keyed_chunks_df = add_join_keys(
        chunks_df.withColumn("n_tokens", size("ids")), "ids"
    )
    slots_df = add_join_keys(layout_df.dropna(subset="batch_id"), "batch_id", "slot")
    padded_ids = concat("ids", array_repeat(lit(pad_token), col("padding").cast("int")))
    sequence = coalesce(
        padded_ids, raise_error("the layout does not fit these documents' tokens")
    )
    sorted_slots = sort_array(
        collect_list(struct("slot", "origin", sequence.alias("ids")))
    )
    return (
        slots_df.join(
            keyed_chunks_df.select("origin", "copy", "ids"), ["origin", "copy"], "left"
        )
        .groupBy("batch_id", "bucket_length")
        .agg(sorted_slots.alias("slots"))
        .selectExpr(
            "batch_id",
            "bucket_length",
            "slots.ids AS input_ids",
            "slots.origin AS pieces",
        )
    )


def _layout(
    histogram: Mapping[int, int], boundaries: list[int], batch_tokens: int
) -> list[dict]:
    """Map each sequence length to its bucket and that bucket's range of batch ids."""
    records = [{"n_tokens": 0, "bucket_length": 0}]
    first_batch = 0
    for low, high in pairwise([0, *boundaries]):
        lengths = [length for length in histogram if low < length <= high]
        n_batches = -(-sum(map(histogram.get, lengths)) // (batch_tokens // high))
        bucket = {
            "bucket_length": high,
            "first_batch": first_batch,
            "n_batches": n_batches,
        }
        records += [{"n_tokens": length, **bucket} for length in lengths]
        first_batch += n_batches
    return records
