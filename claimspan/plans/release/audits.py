"""Disclosure audits for suppressed-cell recovery and differencing attacks between releases."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import bool_and, col, when

from claimspan.operators.cross_section import WEEK
from claimspan.operators.crosswalks import INDUSTRY
from claimspan.operators.differencing import with_member_changes
from claimspan.operators.disclosure import COUNT, select_cells_to_suppress
from claimspan.operators.keys import union_by_name
from claimspan.operators.recovery import (
    protect_recoverable_cells,
    compute_suppressed_cell_bounds,
)
from claimspan.plans.loading.claims import run_claims_load
from claimspan.plans.release.exports import CELL_KEY, Export, write_exports
from claimspan.plans.release.package import package_exports, get_released_numbers
from claimspan.plans.release.tables import count_by_region_and_industry
from claimspan.runtime import checkpoint, run_concurrently
from claimspan.sources.csv_files import write_reports
from claimspan.sources.tables import Source
from claimspan.sources.warehouse import Warehouse
from claimspan.study import HOME_STATE_FIPS, LOAD_DATE, MIN_CELL_SIZE, TREND_START

DIFFERENCING_AUDIT = "differencing_audit"
WEEKLY_TABLE_LAYOUT = {"table": [WEEK], "row": "region", "column": INDUSTRY}


def suppression_audit(
    spark: SparkSession,
    source: Source,
    *,
    min_people: int = MIN_CELL_SIZE,
    since: date = TREND_START,
    state: str = HOME_STATE_FIPS,
) -> DataFrame:
    """Compute bounds on suppressed weekly region-by-industry cells from the marginal totals.

    The result contains the true counts of suppressed cells, so it must not be released.
    """
    counts = count_by_region_and_industry(spark, source, since, state)
    cells = select_cells_to_suppress(
        counts, min_units=min_people, **WEEKLY_TABLE_LAYOUT
    )
    return compute_suppressed_cell_bounds(cells, **WEEKLY_TABLE_LAYOUT).select(
        WEEK,
        "region",
        INDUSTRY,
        "hidden_round",
        col(COUNT).alias("true_count"),
        "lowest_count",
        "highest_count",
        "recoverable",
        "by_sums_alone",
    )


def audited_suppression(
    spark: SparkSession,
    source: Source,
    *,
    min_people: int = MIN_CELL_SIZE,
    since: date = TREND_START,
    state: str = HOME_STATE_FIPS,
) -> DataFrame:
    """Return weekly region-by-industry counts with small cells protected against recovery.

    The protection holds even when all marginal totals are combined. ``margins_are_safe`` is false
    for weeks where suppression cannot achieve this.
    """
    counts = count_by_region_and_industry(spark, source, since, state)
    cells = select_cells_to_suppress(
        counts, min_units=min_people, **WEEKLY_TABLE_LAYOUT
    )
    margins_are_safe = bool_and(col("status") != "exposed").over(
        Window.partitionBy(WEEK)
    )
    return protect_recoverable_cells(cells, **WEEKLY_TABLE_LAYOUT).select(
        WEEK,
        "region",
        INDUSTRY,
        "status",
        when(col("status") == "released", col(COUNT)).alias(COUNT),
        margins_are_safe.alias("margins_are_safe"),
    )


def _audit_update(
    spark: SparkSession, before: Source, after: Source, min_people: int
) -> tuple[DataFrame, Sequence[Export]]:
    """Return the differencing audit of cells released by both panels, and the ``after`` exports."""
    tasks = [
        partial(package_exports, spark, source, min_people)
        for source in (before, after)
    ]
    panel_exports = run_concurrently(spark, tasks)
    before_df, after_df = (
        get_released_numbers(exports).selectExpr(
            *CELL_KEY, f"people AS people_{suffix}"
        )
        for exports, suffix in zip(panel_exports, ["before", "after"])
    )
    members = (
        union_by_name([export.cell_members() for export in exports])
        for exports in panel_exports
    )
    audit = with_member_changes(
        before_df.join(after_df, CELL_KEY), CELL_KEY, *members, min_people
    )
    return checkpoint(audit), panel_exports[1]


def _run_trial_load(spark: SparkSession, source: Source, load_date: date) -> Source:
    """Run the next load in a new directory and return its tables, leaving ``source`` unchanged."""
    warehouse = Warehouse(spark, source=source)
    run_claims_load(warehouse, load_date, by_week=False)
    return warehouse.as_source()


def audit_panels(
    spark: SparkSession,
    before: Source,
    after: Source,
    output: str | None = None,
    *,
    min_people: int = MIN_CELL_SIZE,
) -> DataFrame:
    """Flag cells released by both panels whose membership differs by too few people.

    ``before`` and ``after`` must each contain a panel and the crosswalks. The audit has no personal
    identifiers but contains small counts, so it is written to ``support/differencing_audit``.
    """
    audit, _ = _audit_update(spark, before, after, min_people)
    write_reports(
        spark, output, {f"support/{DIFFERENCING_AUDIT}": audit.orderBy(*CELL_KEY)}
    )
    return audit


def release_update(
    spark: SparkSession,
    before: Source,
    after: Source,
    output: str | None = None,
    *,
    min_people: int = MIN_CELL_SIZE,
) -> DataFrame:
    """Publish the ``after`` export request, omitting cells at risk of differencing with ``before``.

    Returns the released cells. The audit explaining the omissions is included in the request's
    supporting files.
    """
    audit, exports = _audit_update(spark, before, after, min_people)
    safe_exports = [export.without(audit.filter("at_risk")) for export in exports]
    write_exports(spark, output, safe_exports, min_people, {DIFFERENCING_AUDIT: audit})
    return get_released_numbers(safe_exports)


def release_differencing_audit(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    load_date: date = LOAD_DATE,
    min_people: int = MIN_CELL_SIZE,
) -> DataFrame:
    """Run a trial weekly load and audit the released cells for differencing risk."""
    after = _run_trial_load(spark, source, load_date)
    return audit_panels(spark, source, after, output, min_people=min_people)


def safe_release_update(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    load_date: date = LOAD_DATE,
    min_people: int = MIN_CELL_SIZE,
) -> DataFrame:
    """Run a trial weekly load and publish the updated export request, omitting at-risk cells."""
    after = _run_trial_load(spark, source, load_date)
    return release_update(spark, source, after, output, min_people=min_people)
