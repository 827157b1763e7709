"""Means, shares and scores, with explicit handling of nulls, division by zero and rounding."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    floor,
    lit,
    nanvl,
    try_divide,
    when,
    xxhash64,
)


def mean(value: Column | str, skip_nulls: bool = False) -> Column:
    """Return the group mean. Any null input makes it null unless ``skip_nulls`` is set."""
    if skip_nulls:
        return avg(value)
    return when(F.count(value) == F.count("*"), avg(value))


def rounded_share(count: Column, total: Column, digits: int) -> Column:
    """Compute ``count / total`` using decimal arithmetic and half-even rounding."""
    ratio = try_divide(count.cast("decimal(18,0)"), total.cast("decimal(18,0)"))
    return bround(ratio, digits).cast("double")


def exact_decimal(share: float) -> Column:
    """Convert a share to a decimal literal, so that 0.29 * 100 is 29 rather than 28.999."""
    return lit(Decimal(str(share)))


def share_rounded_down(count: Column, share: Column) -> Column:
    """Return ``count * share`` rounded down to an integer."""
    return floor(count * share).cast("bigint")


def share_rounded(count: Column, share: Column) -> Column:
    """Return ``count * share`` rounded half-up to an integer."""
    return F.round(count * share).cast("bigint")


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, since Spark orders NaN above every number."""
    return nanvl(value, lit(None).cast("double"))


def classify(score: Column, threshold: float) -> Column:
    """Return 1 if the score is strictly above the threshold, else 0. Null and NaN give null."""
    return (nan_to_null(score) > threshold).cast("int")


def seeded_hash(seed: int, *key_columns: Column | str) -> Column:
    """Return a uniform 64-bit hash of the seed and key columns, independent of partitioning."""
    return xxhash64(lit(seed).cast("bigint"), *key_columns)
