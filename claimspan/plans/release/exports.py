"""Run final disclosure checks on exports and publish them as one versioned export request."""

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, isnotnull, lit

from claimspan.operators.keys import union_by_name
from claimspan.runtime import new_folder, create_small_dataframe
from claimspan.sources.bundles import Bundle
from claimspan.sources.csv_files import write_new_reports

REQUEST = "request"
# Composite key that uniquely identifies a released cell across all exports.
CELL_KEY = ["export_name", "cell"]

# Columns that identify a person or an employer.
IDENTIFIERS = frozenset(
    [
        "ssn",
        "ssn_id",
        "social_security_number",
        "id_number",
        "empr_no",
        "last_employer_name",
        "last_employer_account_number",
    ]
)


class UnsafeReleaseError(ValueError):
    """Raised when an export violates the disclosure rules."""


@dataclass(frozen=True)
class Export:
    """A table to be released.

    The export file contains the ``labels`` and ``values`` columns of ``rows``. In any row with a
    non-null value, each ``counts`` column must meet the threshold, and each ``counts_or_zero``
    column must meet it or be 0. ``support`` is written to a separate file as evidence for the
    disclosure reviewer. The optional ``members`` callable returns the ``labels`` and ``ssn_id``
    of each person included in the first ``counts`` column.
    """

    name: str
    rows: DataFrame
    labels: Sequence[str]
    values: Sequence[str]
    counts: Sequence[str]
    support: DataFrame
    counts_or_zero: Sequence[str] = ()
    members: Callable[[], DataFrame] | None = None

    def cell(self) -> list[Column]:
        """Build the ``CELL_KEY`` columns from the export name and label columns."""
        return [
            lit(self.name).alias(CELL_KEY[0]),
            concat_ws("|", *self.labels).alias(CELL_KEY[1]),
        ]

    def cell_members(self) -> DataFrame:
        """Return the ``CELL_KEY`` and ``ssn_id`` of each member with non-null labels."""
        return (
            self.members()
            .dropna(subset=list(self.labels))
            .select(*self.cell(), "ssn_id")
        )

    def without(self, cells: DataFrame) -> "Export":
        """Return a copy of the export excluding ``cells``. ``support`` is not filtered."""
        filtered = self.rows.select("*", *self.cell()).join(
            cells, CELL_KEY, "left_anti"
        )
        return replace(self, rows=filtered.drop(*CELL_KEY))

    def failing_rows(self, min_units: int) -> DataFrame:
        """Return rows that have a non-null value but fail the minimum cell size checks."""
        has_value = reduce(operator.or_, map(isnotnull, self.values))
        checks = [col(count_col) >= min_units for count_col in self.counts]
        checks += [
            ~col(count_col).between(1, min_units - 1)
            for count_col in self.counts_or_zero
        ]
        return self.rows.filter(
            has_value & ~reduce(operator.and_, checks).eqNullSafe(True)
        )


def check_exports(exports: Sequence[Export], min_units: int) -> None:
    """Raise ``UnsafeReleaseError`` if an export exposes an identifier or a small cell."""
    for export in exports:
        if identifier_cols := IDENTIFIERS.intersection(
            [*export.labels, *export.values]
        ):
            raise UnsafeReleaseError(
                f"{export.name} would show {', '.join(sorted(identifier_cols))}"
            )
    violations = [
        e.failing_rows(min_units).select(lit(e.name).alias("name")) for e in exports
    ]
    if violations and (
        names := sorted(
            row.name for row in union_by_name(violations).distinct().collect()
        )
    ):
        raise UnsafeReleaseError(
            f"{', '.join(names)} would show numbers behind fewer than {min_units}"
        )


def write_exports(
    spark: SparkSession,
    output: str | None,
    exports: Sequence[Export],
    min_units: int,
    extra_support: Mapping[str, DataFrame] | None = None,
) -> None:
    """Validate the exports and atomically publish them as the next request in ``output``.

    Nothing is published if any export fails. A request contains ``export/<name>`` and
    ``support/<name>`` for each export, plus a file manifest. Earlier requests are immutable, so
    the highest-numbered request is always complete.
    """
    check_exports(exports, min_units)
    support = {
        **{export.name: export.support for export in exports},
        **(extra_support or {}),
    }
    reports = {
        f"support/{name}": df.orderBy(*df.columns) for name, df in support.items()
    }
    for export in exports:
        export_df = export.rows.select(*export.labels, *export.values)
        reports[f"export/{export.name}"] = export_df.orderBy(*export.labels)
    metadata = {"threshold": min_units, "exports": [export.name for export in exports]}
    write = partial(write_new_reports, spark, reports)
    Bundle.publish(
        spark, output or new_folder(spark, "requests"), REQUEST, write, metadata
    )


def verify_request(spark: SparkSession, output: str) -> DataFrame:
    """Verify the files of a request, or the latest request in a directory, against its manifest."""
    file_states = Bundle.find(spark, output, REQUEST).file_states()
    records = [{"file": file, "state": state} for file, state in file_states.items()]
    return create_small_dataframe(spark, records, "file string, state string")
