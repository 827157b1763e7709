"""Export requests for two-way tables, including marginal totals where they are non-disclosive."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, least, lit, when

from claimspan.operators.cross_section import WEEK
from claimspan.operators.crosswalks import INDUSTRY
from claimspan.operators.disclosure import COUNT, select_cells_to_suppress
from claimspan.operators.keys import union_by_name
from claimspan.operators.recovery import (
    protect_recoverable_cells,
    compute_suppressed_cell_bounds,
)
from claimspan.plans.release.audits import WEEKLY_TABLE_LAYOUT
from claimspan.plans.release.exports import Export, write_exports
from claimspan.plans.release.tables import count_by_region_and_industry
from claimspan.runtime import checkpoint
from claimspan.sources.tables import Source
from claimspan.study import HOME_STATE_FIPS, MIN_CELL_SIZE, TREND_START

# A small cell must have at least four feasible counts, even when all margins are known.
MIN_RANGE = 3
_MARGINS = {"region_totals": "region", "industry_totals": INDUSTRY}


def _with_margin_status(cells: DataFrame, min_people: int) -> DataFrame:
    """Add ``margin_status``, releasing or withholding all of a week's margins together.

    A single suppressed margin could be derived from the others.
    """
    totals = (
        F.sum(COUNT).over(Window.partitionBy(WEEK, margin_col))
        for margin_col in _MARGINS.values()
    )
    is_safe = (col("status") != "exposed") & (least(*totals) >= min_people)
    is_week_safe = bool_and("is_safe").over(Window.partitionBy(WEEK))
    status = when(is_week_safe, "released").otherwise("withheld")
    return (
        cells.withColumn("is_safe", is_safe)
        .withColumn("margin_status", status)
        .drop("is_safe")
    )


def _build_export(name: str, counts: DataFrame, labels: list[str]) -> Export:
    support = counts.select(*labels, "status", COUNT)
    releasable = support.withColumn(
        COUNT, when(col("status") == "released", col(COUNT))
    )
    return Export(name, releasable, labels, [COUNT], [COUNT], support)


def publish_protected(
    counts: DataFrame, output: str | None, min_people: int, min_range: int
) -> DataFrame:
    """Publish claimant counts by week, region and industry. See ``protected_table_release``."""
    flagged = select_cells_to_suppress(
        counts, min_units=min_people, **WEEKLY_TABLE_LAYOUT
    )
    protected = protect_recoverable_cells(
        flagged, min_range=min_range, **WEEKLY_TABLE_LAYOUT
    )
    cells = checkpoint(_with_margin_status(protected, min_people))

    exports = [_build_export("cells", cells, [WEEK, *_MARGINS.values()])]
    for name, margin_col in _MARGINS.items():
        grouped = cells.groupBy(WEEK, margin_col, col("margin_status").alias("status"))
        exports.append(
            _build_export(
                name, grouped.agg(F.sum(COUNT).alias(COUNT)), [WEEK, margin_col]
            )
        )

    published_cells = cells.withColumn(
        "hidden_round", when(col("status") != "released", 0)
    )
    bounds = compute_suppressed_cell_bounds(
        published_cells, **WEEKLY_TABLE_LAYOUT
    ).drop("hidden_round")
    write_exports(
        counts.sparkSession, output, exports, min_people, {"hidden_ranges": bounds}
    )
    return union_by_name(
        [x.rows.select(lit(x.name).alias("export_name"), "*") for x in exports]
    )


def protected_table_release(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    min_people: int = MIN_CELL_SIZE,
    min_range: int = MIN_RANGE,
    since: date = TREND_START,
    state: str = HOME_STATE_FIPS,
) -> DataFrame:
    """Export weekly region-by-industry counts and totals, protecting small cells from inference.

    Cells are suppressed until the lower and upper bounds implied by the totals are at least
    ``min_range`` apart for each small cell. A week's totals are ``withheld`` if suppression cannot
    achieve this, or if any total is itself too small. The support output lists the bounds of every
    suppressed cell.

    Returns one row per cell and total with its ``status``. That column identifies small cells, so
    it is not exported.
    """
    counts = count_by_region_and_industry(spark, source, since, state)
    return publish_protected(counts, output, min_people, min_range)
