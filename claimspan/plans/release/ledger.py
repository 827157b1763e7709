"""Track the membership of every released cell to prevent differencing attacks across releases.

Auditing against only the previous request is not enough. Recipients can retain every release, and
a cell suppressed last week may still differ by only a few people from the version released a month
ago. Historical panels are overwritten, so the ledger stores the data needed for the comparison.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when, zeroifnull

from claimspan.operators.differencing import (
    compute_membership_deltas,
    with_changes_since,
)
from claimspan.operators.keys import union_by_name
from claimspan.plans.release.audits import DIFFERENCING_AUDIT
from claimspan.plans.release.exports import (
    CELL_KEY,
    Export,
    check_exports,
    write_exports,
)
from claimspan.plans.release.package import package_exports, get_released_numbers
from claimspan.runtime import (
    broadcast_if_small,
    checkpoint,
    run_concurrently,
    checkpoint_to_parquet,
    create_small_dataframe,
)
from claimspan.sources.bundles import Bundle
from claimspan.sources.tables import Source, Table
from claimspan.study import MIN_CELL_SIZE

ENTRY = "entry"
# A single task reads an entire file to compute its checksum, so limit files to a few tens of MB.
FILE_ROWS = 4_000_000

_RELEASED_CELL_COLUMNS = {**dict.fromkeys(CELL_KEY, "string"), "release": "int"}
NUMBERS = Table("numbers", {**_RELEASED_CELL_COLUMNS, "people": "bigint"})
CHANGES = Table(
    "changes", {**_RELEASED_CELL_COLUMNS, "ssn_id": "bigint", "change": "int"}
)


class Ledger:
    """Append-only log of released cells (``NUMBERS``) and their membership deltas (``CHANGES``).

    Each release adds one entry. Full membership is stored only on a cell's first release, so the
    ledger grows with the volume of changes. It contains personal identifiers and must never leave
    the secure environment. Opening a ledger fails if an entry or file is missing or modified,
    since that would weaken every later audit. Only the complete loss of the most recent entries
    is undetectable.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self._root = spark, root
        entries = Bundle.series(spark, root, ENTRY)
        self._entries = run_concurrently(spark, [entry.verified for entry in entries])

    def read(self, table: Table) -> DataFrame:
        """Read ``NUMBERS`` or ``CHANGES`` across all ledger entries."""
        paths = [f"{entry.root}/{table.file_name}" for entry in self._entries]
        if not paths:
            return create_small_dataframe(self.spark, [], table.schema)
        return self.spark.read.schema(table.schema).parquet(*paths)

    def as_next(self, df: DataFrame) -> DataFrame:
        """Add a ``release`` column containing the next release number."""
        return df.withColumn("release", lit(len(self._entries) + 1))

    def record(self, cells: DataFrame, deltas: DataFrame) -> None:
        """Atomically append an entry containing ``cells`` and their matching membership deltas."""
        matched_deltas = deltas.join(
            broadcast_if_small(cells.select(*CELL_KEY)), CELL_KEY, "left_semi"
        )

        def write_entry(folder: str) -> None:
            for table, df in [(NUMBERS, cells), (CHANGES, matched_deltas)]:
                writer = self.as_next(df).select(*table.columns).write
                writer.option("maxRecordsPerFile", FILE_ROWS).parquet(
                    f"{folder}/{table.file_name}"
                )

        self._entries.append(
            Bundle.publish(self.spark, self._root, ENTRY, write_entry, {})
        )


def publish_tracked(
    ledger: Ledger, exports: Sequence[Export], output: str | None, min_people: int
) -> DataFrame:
    """Publish exports, omitting cells at risk of differencing with any release in the ledger.

    The ledger is written before the request, so it covers everything published even if a run fails
    partway. At worst it records an unpublished request, which can only cause extra suppression.
    """
    check_exports(exports, min_people)
    cells = checkpoint(get_released_numbers(exports))
    prior_deltas = ledger.read(CHANGES)
    members = union_by_name([export.cell_members() for export in exports])
    deltas = checkpoint_to_parquet(
        compute_membership_deltas(cells, CELL_KEY, prior_deltas, members), "changes"
    )

    prior_cells = ledger.read(NUMBERS).withColumnRenamed("people", "people_before")
    cell_versions = prior_cells.join(
        cells.selectExpr(*CELL_KEY, "people AS people_after"), CELL_KEY
    )
    all_deltas = union_by_name([prior_deltas, ledger.as_next(deltas)])
    audit = checkpoint(
        with_changes_since(cell_versions, CELL_KEY, all_deltas, min_people)
    )

    safe_exports = [export.without(audit.filter("at_risk")) for export in exports]
    ledger.record(get_released_numbers(safe_exports), deltas)
    write_exports(
        ledger.spark, output, safe_exports, min_people, {DIFFERENCING_AUDIT: audit}
    )
    return _build_release_decisions(cells, audit)


def _build_release_decisions(cells: DataFrame, audit: DataFrame) -> DataFrame:
    audit_summary = audit.groupBy(*CELL_KEY).agg(
        count("*").alias("earlier_releases"),
        F.max(when(col("at_risk"), col("release"))).alias("too_close_to"),
    )
    return cells.join(audit_summary, CELL_KEY, "left").select(
        *CELL_KEY,
        when(isnull("too_close_to"), col("value")).alias("value"),
        "people",
        zeroifnull("earlier_releases").alias("earlier_releases"),
        "too_close_to",
    )


def tracked_release(
    spark: SparkSession,
    source: Source,
    ledger: str,
    output: str | None = None,
    *,
    min_people: int = MIN_CELL_SIZE,
) -> DataFrame:
    """Publish the export request, omitting cells at risk of differencing with any prior release.

    ``ledger`` is the directory that stores the release history; use the same one for every run.
    Returns one row per cell that is safe in isolation. Suppressed cells have a null ``value``, and
    ``too_close_to`` is the latest release from which their membership differs by too few people.
    """
    exports = package_exports(spark, source, min_people)
    return publish_tracked(Ledger(spark, ledger), exports, output, min_people)
