"""Key validation, Bloom filters, and joins on nullable, skewed or partition keys."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    broadcast,
    col,
    count,
    desc,
    expr,
    get,
    isnull,
    xxhash64,
)

from claimspan.runtime import MAX_BROADCAST_ROWS, checkpoint

HOT_KEY_ROWS = 100_000
# Maximum Bloom filter size in 64-bit words. Ten million keys give a 5% false positive rate.
BITMAP_WORDS = 1 << 20
# Bits set per key, all within one word. A row matches only if all of its bits are set.
BITS_PER_KEY = 3
# Words packed into each broadcast row, to amortise the per-row overhead of several words.
WORDS_PER_ROW = 16


class KeyViolationError(ValueError):
    """Raised when a key that must identify rows is duplicated or null."""


def find_key_violations(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return each key that is duplicated or contains a null, with its ``row_count``."""
    key_counts = df.groupBy(*key_cols).agg(count("*").alias("row_count"))
    return key_counts.filter(
        reduce(operator.or_, map(isnull, key_cols), col("row_count") > 1)
    )


def _is_unique_key(df: DataFrame, key_cols: Sequence[str], bitmap_col: str) -> bool:
    """Return whether the key is unique and non-null, packing 64 consecutive values per word."""
    ordinal = (
        f"unix_date({bitmap_col})"
        if dict(df.dtypes)[bitmap_col] == "date"
        else bitmap_col
    )
    other_cols = [column for column in key_cols if column != bitmap_col]
    words = df.groupBy(*other_cols, expr(f"shiftright({ordinal}, 6) AS _word")).agg(
        expr(
            f"count(*) <> bit_count(bit_or(shiftleft(1L, int({ordinal} & 63)))) AS _repeats"
        )
    )
    is_violation = reduce(
        operator.or_, map(isnull, [*other_cols, "_word"]), col("_repeats")
    )
    return words.filter(is_violation).count() == 0


def check_key(
    df: DataFrame, key_cols: Sequence[str], name: str, bitmap_col: str | None = None
) -> None:
    """Raise unless the key is unique and non-null. The message contains no personal identifiers.

    ``bitmap_col`` is an integer or date key column whose consecutive values are stored together.
    They are packed into bitmasks before the shuffle; the check remains exact.
    """
    if bitmap_col and _is_unique_key(df, key_cols, bitmap_col):
        return
    violation_count = find_key_violations(df, key_cols).count()
    if violation_count:
        raise KeyViolationError(
            f"{name}: {violation_count} values of ({', '.join(key_cols)}) are null or repeated"
        )


def join_groups_null_safe(
    df: DataFrame, groups: DataFrame, key_cols: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join each row to its group's row using null-safe equality on the join keys."""
    key_aliases = {key: f"_group_{key}" for key in key_cols}
    join_condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(groups.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def filter_to_matching_dates(
    df: DataFrame, reference_df: DataFrame, date_col: str
) -> DataFrame:
    """Return the rows of ``df`` whose ``date_col`` value occurs in ``reference_df``.

    The valid date range bounds the broadcast size, and Spark uses the dates for partition pruning.
    """
    dates = reference_df.select(date_col).filter(
        f"{date_col} BETWEEN DATE '0001-01-01' AND DATE '9999-12-31'"
    )
    return df.join(broadcast(dates.distinct()), date_col, "left_semi")


def _build_bloom_filter(
    keys_df: DataFrame, key_cols: Sequence[str], words: int
) -> tuple[DataFrame, Column]:
    """Return a broadcast Bloom filter of the keys and the join condition that tests membership."""
    key_hash = f"xxhash64({', '.join(key_cols)})"
    word_index = f"pmod(shiftright({key_hash}, {6 * BITS_PER_KEY}), {words})"
    row_index = expr(f"{word_index} div {WORDS_PER_ROW}")
    word_offset = expr(f"int({word_index} % {WORDS_PER_ROW})")
    bit_positions = (
        f"int(shiftright({key_hash}, {6 * n}) & 63)" for n in range(BITS_PER_KEY)
    )
    mask = expr(" | ".join(f"shiftleft(1L, {position})" for position in bit_positions))
    key_masks = keys_df.select(
        row_index.alias("_line"), word_offset.alias("_word"), mask.alias("_bits")
    )
    word_aggs = ", ".join(
        f"bit_or(if(_word = {n}, _bits, 0))" for n in range(WORDS_PER_ROW)
    )
    bitmap = key_masks.groupBy("_line").agg(expr(f"array({word_aggs}) AS _words"))
    unset_bits = mask.bitwiseAND(bitwise_not(get("_words", word_offset)))
    return broadcast(bitmap), (row_index == col("_line")) & (unset_bits == 0)


def bloom_filter_by_keys(
    df: DataFrame, keys_df: DataFrame, key_col: str, words: int = BITMAP_WORDS
) -> DataFrame:
    """Keep the rows whose key may occur in ``keys_df``, without shuffling ``df``.

    The Bloom filter holds at most ``words`` 64-bit words, which bounds the broadcast size. More
    keys only raise the false positive rate, so follow this with an exact join. The key must have
    the same type on both sides.
    """
    return df.join(*_build_bloom_filter(keys_df, [key_col], words), "left_semi")


def bloom_split_by_keys(
    df: DataFrame,
    keys_df: DataFrame,
    key_cols: Sequence[str],
    words: int = BITMAP_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """Like ``bloom_filter_by_keys`` for a composite key; return possible matches and non-matches."""
    bitmap, might_contain = _build_bloom_filter(keys_df, key_cols, words)
    return df.join(bitmap, might_contain, "left_semi"), df.join(
        bitmap, might_contain, "left_anti"
    )


def split_duplicate_candidates(
    df: DataFrame, key_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with duplicate keys (plus a few false positives) and the rest.

    Only key hashes are shuffled. ``df`` is read three times, so checkpoint it if it is expensive
    to compute.
    """
    hashed = df.withColumn("_hash", xxhash64(*key_cols))
    duplicate_hashes = hashed.groupBy("_hash").count().filter("count > 1")
    candidates, unique_rows = bloom_split_by_keys(hashed, duplicate_hashes, ["_hash"])
    return candidates.drop("_hash"), unique_rows.drop("_hash")


def left_join_skewed(
    df: DataFrame, lookup_df: DataFrame, key_col: str, hot_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Left-join a lookup table with one row per key, without shuffling a hot key into one task.

    Sampling detects the keys with roughly ``hot_rows`` rows or more. Their lookup rows are
    broadcast and only the other rows are shuffled; the result does not depend on the sample.
    ``df`` is read three times, so checkpoint it if it is expensive to compute.
    """
    min_sample_count = min(hot_rows, 100)
    sample_counts = (
        df.select(key_col)
        .sample(min_sample_count / hot_rows, seed=0)
        .groupBy(key_col)
        .count()
    )
    hot_key_counts = sample_counts.filter(col("count") >= min_sample_count).orderBy(
        desc("count")
    )
    hot_keys = broadcast(
        checkpoint(hot_key_counts.limit(MAX_BROADCAST_ROWS).select(key_col))
    )
    hot_lookup = broadcast(lookup_df.join(hot_keys, key_col, "left_semi"))
    return (
        df.join(hot_keys, key_col, "left_anti")
        .join(lookup_df, key_col, "left")
        .unionByName(
            df.join(hot_keys, key_col, "left_semi").join(hot_lookup, key_col, "left")
        )
    )


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
