"""Exact-size random sampling, deterministic for a seed regardless of row order or partitioning."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, shiftright, struct

from claimspan.functions.measures import exact_decimal, seeded_hash, share_rounded
from claimspan.operators.ranking import SLICE, assign_slices, compute_slice_offsets
from claimspan.runtime import broadcast_if_small, checkpoint
from claimspan.study import SAMPLE_FRACTION, SEED

# Hashes are uniformly distributed, so their top 12 bits split any group into 4,096 even slices.
SLICE_BITS = 12


def sample_exact(
    df: DataFrame,
    key: str,
    sample_size: Callable[[Column], Column],
    seed: int = SEED,
    by: Sequence[str] = (),
) -> DataFrame:
    """Randomly sample exactly ``sample_size(n)`` of each group's n rows. Keys must be unique.

    Rows in slices past the cutoff are dropped before they are shuffled or sorted.
    """
    key_hash = seeded_hash(seed, key)
    sliced = assign_slices(df, shiftright(key_hash, 64 - SLICE_BITS), by)
    quota = (sample_size(col("_total")) - col("_before")).alias("_places")
    slice_quotas = (
        compute_slice_offsets(sliced, lit(1), by)
        .select(SLICE, quota)
        .filter("_places > 0")
    )
    return (
        sliced.join(broadcast_if_small(slice_quotas), SLICE)
        .withColumn(
            "_place",
            row_number().over(Window.partitionBy(SLICE).orderBy(key_hash, key)),
        )
        .filter("_place <= _places")
        .select(*df.columns)
    )


def sample_people(
    panel: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SEED
) -> DataFrame:
    """Return a uniform sample of exactly ``fraction`` of the panel's distinct ``ssn_id`` values."""
    people = checkpoint(panel.select("ssn_id").distinct())
    return sample_exact(
        people, "ssn_id", lambda n: share_rounded(n, exact_decimal(fraction)), seed
    )


def is_sampled(sample_df: DataFrame, seed: int = SEED) -> Column:
    """Return a predicate matching the people that ``sample_people`` selected with this seed.

    Sampled people have the lowest hashes, so comparing against the sample's maximum replaces a
    join. This filters a panel of any size without a shuffle or a broadcast.
    """
    sort_key = struct(seeded_hash(seed, "ssn_id").alias("ticket"), "ssn_id")
    return sort_key <= sample_df.agg(F.max(sort_key)).scalar()
