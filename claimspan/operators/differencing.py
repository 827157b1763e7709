"""Detect differencing risk by comparing cell membership between releases.

Two individually safe releases can be subtracted from each other. If a cell's membership differs
by only a few people, the result discloses information about them, even if the count is unchanged.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, zeroifnull

from claimspan.operators.keys import union_by_name
from claimspan.operators.ranking import with_rank
from claimspan.runtime import broadcast_if_small
from claimspan.study import MIN_CELL_SIZE


def _diff_members(
    ranks: DataFrame,
    key: Sequence[str],
    before: DataFrame,
    after: DataFrame,
    unit: str,
    bit_agg: str,
) -> DataFrame:
    """Return the members added (``change`` = 1) or removed (-1) for each cell ``rank``.

    ``bit_agg`` names the bitwise aggregate that combines a person's repeated rows in ``before``.
    """
    tagged = [
        before.withColumn("is_after", lit(False)),
        after.withColumn("is_after", lit(True)),
    ]
    memberships = union_by_name(tagged).join(ranks, list(key))
    bitmaps = memberships.groupBy(unit, expr("rank - rank % 64 AS base")).agg(
        expr(f"{bit_agg}(if(is_after, 0, shiftleft(1L, int(rank % 64)))) AS earlier"),
        expr("bit_or(if(is_after, shiftleft(1L, int(rank % 64)), 0)) AS later"),
    )
    return (
        bitmaps.filter("earlier <> later")
        .withColumn("bit", expr("explode(sequence(0, 63))"))
        .filter("getbit(earlier ^ later, bit) = 1")
        .selectExpr("base + bit AS rank", unit, "2 * getbit(later, bit) - 1 AS change")
    )


def _with_differencing_risk(
    cells: DataFrame, key: Sequence[str], changes: DataFrame, min_units: int
) -> DataFrame:
    """Add change counts and an ``at_risk`` flag. Expects at most one change per person and cell."""
    change_counts = changes.groupBy(*key).agg(
        expr("count_if(change > 0) AS people_added"),
        expr("count_if(change < 0) AS people_removed"),
    )
    added = zeroifnull("people_added")
    removed = zeroifnull("people_removed")
    return cells.join(change_counts, list(key), "left").select(
        *cells.columns,
        added.alias("people_added"),
        removed.alias("people_removed"),
        (added + removed).between(1, min_units - 1).alias("at_risk"),
    )


def with_member_changes(
    cells: DataFrame,
    key: Sequence[str],
    before: DataFrame,
    after: DataFrame,
    min_units: int = MIN_CELL_SIZE,
    unit: str = "ssn_id",
) -> DataFrame:
    """Add ``people_added``, ``people_removed`` and ``at_risk`` to each cell.

    A cell is at risk if its total number of changes is nonzero but below ``min_units``.
    ``before`` and ``after`` list cell members by ``key`` and may contain duplicates. Keys not in
    ``cells`` are ignored.

    Each person's cells are packed into 64-bit bitmaps before the only large shuffle, which is
    keyed by person to avoid skew from large cells. Only the few bitmaps that differ are exploded.
    """
    ranked_cells = with_rank(cells, key).drop("group_rows")
    ranks = broadcast_if_small(ranked_cells.select(*key, "rank"))
    changes = _diff_members(ranks, key, before, after, unit, "bit_or")
    return _with_differencing_risk(ranked_cells, ["rank"], changes, min_units).drop(
        "rank"
    )


def compute_membership_deltas(
    cells: DataFrame,
    key: Sequence[str],
    change_log: DataFrame,
    members: DataFrame,
    unit: str = "ssn_id",
) -> DataFrame:
    """Compute additions (``change`` = 1) and removals (-1) that update each cell to ``members``.

    ``change_log`` holds all previous deltas. Additions and removals alternate, so a person with an
    odd number of changes is a current member. Keys not in ``cells`` are ignored in both inputs.
    """
    ranks = broadcast_if_small(with_rank(cells.select(*key), key).select(*key, "rank"))
    deltas = _diff_members(
        ranks, key, change_log.select(*key, unit), members, unit, "bit_xor"
    )
    return deltas.join(ranks, "rank").select(*key, unit, "change")


def with_changes_since(
    versions: DataFrame,
    key: Sequence[str],
    change_log: DataFrame,
    min_units: int = MIN_CELL_SIZE,
    unit: str = "ssn_id",
) -> DataFrame:
    """Compare each ``release`` of a cell to its latest membership, as in ``with_member_changes``.

    Each row in ``change_log`` records the ``release`` that produced it. Only changes after a
    version are aggregated, so a cell's initial members, which make up most of the rows, are never
    shuffled. A removal followed by a re-addition nets to zero.
    """
    version_key = [*key, "release"]
    later_changes = (
        change_log.withColumnRenamed("release", "changed_in")
        .join(broadcast_if_small(versions.select(*version_key)), list(key))
        .filter("changed_in > release")
    )
    net_changes = later_changes.groupBy(*version_key, unit).agg(
        F.sum("change").alias("change")
    )
    return _with_differencing_risk(versions, version_key, net_changes, min_units)
