"""End-to-end weekly pipeline: load claims, publish the release and report revisions."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from claimspan.plans.loading.claims import run_claims_load
from claimspan.plans.release.exports import CELL_KEY, write_exports
from claimspan.plans.release.package import package_exports, get_released_numbers
from claimspan.runtime import checkpoint
from claimspan.sources.tables import Source, Table
from claimspan.sources.warehouse import Warehouse
from claimspan.study import LOAD_DATE, MIN_CELL_SIZE

# Differences within this tolerance are floating-point error caused by summation order.
REVISION_TOLERANCE = 1e-9

# Pre-load snapshot of the releasable values. It persists only if the run does not finish.
NUMBERS_BEFORE = Table(
    "numbers_before",
    {"export_name": "string", "cell": "string", "value": "double", "people": "bigint"},
)


def compare_releases(before: DataFrame, after: DataFrame) -> DataFrame:
    """Classify cells in either release as ``added``, ``withdrawn``, ``revised`` or ``unchanged``."""
    old = before.selectExpr(
        *CELL_KEY, "value AS value_before", "people AS people_before"
    )
    new = after.selectExpr(*CELL_KEY, "value AS value_after", "people AS people_after")
    status = (
        when(isnull("value_before"), "added")
        .when(isnull("value_after"), "withdrawn")
        .when(col("people_before") != col("people_after"), "revised")
        .when(
            F.abs(col("value_before") - col("value_after")) > REVISION_TOLERANCE,
            "revised",
        )
        .otherwise("unchanged")
    )
    joined = old.join(new, CELL_KEY, "full")
    return joined.select(
        *CELL_KEY, status.alias("status"), *joined.columns[len(CELL_KEY) :]
    )


def release_revisions(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    output: str | None = None,
    *,
    load_date: date = LOAD_DATE,
    min_people: int = MIN_CELL_SIZE,
) -> DataFrame:
    """Load new batches, rebuild the export request and report which released values changed.

    A snapshot is saved before the load and retained until the request is published, so a restart
    reuses the same baseline while the next run takes a new one. A difference between two releases
    can disclose an individual, so the revisions are written to ``support``.
    """
    store = Warehouse(spark, warehouse, source)
    build_exports = partial(package_exports, spark, store.as_source(), min_people)
    if not store.has(NUMBERS_BEFORE):
        store.replace(NUMBERS_BEFORE, get_released_numbers(build_exports()))
    run_claims_load(store, load_date)
    exports = build_exports()
    revisions = checkpoint(
        compare_releases(store.read(NUMBERS_BEFORE), get_released_numbers(exports))
    )
    write_exports(spark, output, exports, min_people, {"revisions": revisions})
    store.folder.set_aside(NUMBERS_BEFORE.file_name)
    return revisions
