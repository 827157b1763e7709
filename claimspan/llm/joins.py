"""Join helpers that handle key skew and avoid name collisions with user columns."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    pmod,
    posexplode,
    struct,
    xxhash64,
)

from claimspan.runtime import SHUFFLE_PARTITIONS_SETTING

SALT = "_salt"
MAX_SALT_WORDS = 16


def _salt_words(df: DataFrame) -> int:
    """Return the 64-bit words needed for one salt per shuffle partition, up to ``MAX_SALT_WORDS``."""
    n_partitions = int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS_SETTING))
    return min(math.ceil(n_partitions / 64), MAX_SALT_WORDS)


def _add_salt(df: DataFrame, salt_columns: Sequence[Column | str]) -> DataFrame:
    salt = pmod(xxhash64(*salt_columns), lit(64 * _salt_words(df)))
    return df.withColumn(SALT, salt.cast("int"))


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[Column | str],
    aggregates: Sequence[Column] = (),
    min_rows: int = 1,
) -> DataFrame:
    """Add per-group ``aggregates`` and ``group_rows`` to each row; drop groups under ``min_rows``.

    A window function would send each group to a single task. Instead, groups are pre-aggregated
    before the shuffle, along with a bitmask of the salts their rows use. The aggregates are then
    replicated only to those salts, so a two-row group needs at most two copies while a skewed
    group is spread across all salts. ``df`` is scanned twice.
    """
    salted = _add_salt(df, salt_columns)
    masks = [
        F.expr(f"bit_or(if({SALT} div 64 = {word}, shiftleft(1L, {SALT} % 64), 0L))")
        for word in range(_salt_words(df))
    ]
    set_bits = F.expr("filter(sequence(0, 63), bit -> getbit(_mask, bit) = 1)")
    group_totals = (
        salted.groupBy(*keys)
        .agg(count("*").alias("group_rows"), *aggregates, array(*masks).alias("_masks"))
        .filter(col("group_rows") >= min_rows)
        .select("*", posexplode("_masks").alias("_word", "_mask"))
        .filter("_mask != 0")
        .withColumn("_bit", explode(set_bits))
        .withColumn(SALT, F.expr("_word * 64 + _bit"))
        .drop("_masks", "_word", "_mask", "_bit")
    )
    return salted.join(group_totals, [*keys, SALT]).drop(SALT)


def salted_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[Column | str],
) -> DataFrame:
    """Left-join a lookup table with one row per key, salting on ``salt_columns`` to reduce skew."""
    salted = _add_salt(df, salt_columns)
    replicated_lookup = salted.select(*keys, SALT).distinct().join(lookup, list(keys))
    return salted.join(replicated_lookup, [*keys, SALT], "left").drop(SALT)


def group_round_robin(df: DataFrame, group_id: Column) -> GroupedData:
    """Group by ``group_id``, assigning groups to partitions round-robin instead of by hash.

    Groups should be similar in size and numbered from 0.
    """
    n_partitions = int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS_SETTING))
    assigned = df.withColumns(
        {"group": group_id, "partition": (group_id % n_partitions).cast("int")}
    )
    return assigned.repartitionById(n_partitions, "partition").groupBy(
        "partition", "group"
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def join_as_struct(
    left: DataFrame,
    right: DataFrame,
    keys: Mapping[str, Column],
    name: str,
    how: str = "left",
) -> DataFrame:
    """Join ``right`` as a single struct column ``name`` to avoid column name collisions.

    ``keys`` maps each join key in ``right`` to the expression on ``left`` that it must equal.
    """
    nested = right.select(struct("*").alias(name))
    return left.join(
        nested, [expr == col(name)[key] for key, expr in keys.items()], how
    )


def document_key(id_column: str, text_column: str) -> dict[str, Column]:
    """Return the composite document key: the id, plus a text hash to disambiguate duplicate ids."""
    return {"doc_id": col(id_column), "version": xxhash64(text_column)}


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression to its key in ``columns``, for use in ``select``."""
    return [column.alias(name) for name, column in columns.items()]
