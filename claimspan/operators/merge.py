"""Merge newly certified person-weeks into the stored panel."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    isnull,
    lit,
    struct,
    when,
)

from claimspan.operators.claims_feed import with_benefit_year
from claimspan.operators.cross_section import WEEK
from claimspan.operators.keys import (
    filter_to_matching_dates,
    bloom_split_by_keys,
    union_by_name,
)
from claimspan.runtime import broadcast_if_small, checkpoint
from claimspan.sources.tables import CLAIM_WEEKS

KEY = list(CLAIM_WEEKS.key)

# Broadcasts are built in driver memory. Each limit is about 10 MB of keys or full rows.
MAX_BROADCAST_KEYS = 200_000
MAX_BROADCAST_CORRECTIONS = 20_000


def to_panel_rows(
    claims: DataFrame, identities: DataFrame, occupations: DataFrame, load_date: date
) -> DataFrame:
    """Map conformed claims to the panel schema, adding IDs, standard occupations and load date."""
    return (
        with_benefit_year(claims)
        .join(identities.hint("merge"), "ssn", "left")
        .join(occupations, "system_occ_code", "left")
        .withColumns(
            {"mba_balance_orig": col("mba_balance"), "date_updated": lit(load_date)}
        )
        .selectExpr(*CLAIM_WEEKS.columns)
    )


def _join_stored(
    incoming: DataFrame, stored: DataFrame, how: str, *facts: str
) -> DataFrame:
    """Join on the key, adding a ``stored`` struct of ``certification_week`` and ``facts``."""
    stored_lookup = stored.select(
        *KEY, struct("certification_week", *facts).alias("stored")
    )
    # Force a sort-merge join: the planner underestimates a few compressed panel columns and
    # could otherwise broadcast them.
    return incoming.join(stored_lookup.hint("merge"), KEY, how)


def _is_stale() -> Column:
    return expr("coalesce(stored.certification_week > certification_week, false)")


@dataclass(frozen=True)
class Merge:
    """Upsert incoming rows, skipping those whose matching stored row was certified later.

    The ``overlap`` between incoming and stored rows is computed on the keys alone. It contains
    only corrections, so most stored rows need no shuffle.
    """

    incoming: DataFrame
    overlap: DataFrame
    overlap_rows: int

    @classmethod
    def of(
        cls, stored: DataFrame, incoming: DataFrame, carry: Sequence[str] = ()
    ) -> "Merge":
        """Build a merge by computing the overlap, including the stored rows' ``carry`` columns.

        Rows for weeks that are not stored yet cannot be corrections, so they skip the join.
        """
        if "load_action" not in stored.columns:
            stored = stored.withColumn("load_action", lit(None).cast("string"))
        same_day = col("stored.date_updated") == col("date_updated")
        action = coalesce(when(same_day, col("stored.load_action")), lit("replaced"))
        late_arrivals = filter_to_matching_dates(incoming, stored, WEEK)
        candidates, _ = bloom_split_by_keys(stored, late_arrivals, KEY)
        matched = _join_stored(
            late_arrivals, candidates, "inner", "date_updated", "load_action", *carry
        )
        overlap = matched.select(
            *KEY,
            when(_is_stale(), "stale").otherwise(action).alias("load_action"),
            *(f"stored.{column}" for column in carry),
        )
        overlap = checkpoint(overlap)
        overlap_rows = overlap.count()
        join_strategy = "broadcast" if overlap_rows <= MAX_BROADCAST_KEYS else "merge"
        return cls(incoming, overlap.hint(join_strategy), overlap_rows)

    @property
    def has_few_corrections(self) -> bool:
        """Whether ``corrected`` can broadcast the corrections as full rows."""
        return self.overlap_rows <= MAX_BROADCAST_CORRECTIONS

    def superseded(self) -> DataFrame:
        """Return the keys and ``carry`` columns of the stored rows being replaced."""
        return self.overlap.filter("load_action <> 'stale'")

    def kept(self, stored: DataFrame) -> DataFrame:
        """Return the rows of ``stored`` that are not superseded.

        If the overlap is too large to broadcast, only Bloom filter matches are shuffled.
        """
        superseded_keys = self.superseded()
        if self.overlap_rows <= MAX_BROADCAST_KEYS:
            return stored.join(superseded_keys, KEY, "left_anti")
        candidates, unmatched = bloom_split_by_keys(stored, superseded_keys, KEY)
        false_positives = candidates.join(superseded_keys, KEY, "left_anti")
        return unmatched.unionByName(
            false_positives.hint("rebalance", *CLAIM_WEEKS.partition_by)
        )

    def in_buckets(self, stored: DataFrame, num_buckets: int) -> DataFrame:
        """Union the ``kept`` and ``loaded`` rows when ``stored`` is bucketed by person.

        Loaded rows and superseded keys are repartitioned to match, so no stored row is shuffled.
        """
        person_col, week_col = KEY
        superseded_keys = (
            self.superseded().select(*KEY).repartition(num_buckets, person_col)
        )
        superseded_weeks = (
            superseded_keys.groupBy(person_col)
            .agg(collect_list(week_col).alias("_gone"))
            .hint("shuffle_hash")
        )
        is_retained = f"_gone IS NULL OR NOT array_contains(_gone, {week_col})"
        retained = (
            stored.join(superseded_weeks, person_col, "left")
            .filter(is_retained)
            .drop("_gone")
        )
        # Spark preserves bucketing across the union only if the named table is not the first input.
        return union_by_name(
            [self.loaded().repartition(num_buckets, person_col), retained]
        )

    def corrected(self, stored: DataFrame) -> DataFrame:
        """Return ``stored`` with each superseded row replaced in place by its incoming row.

        When the corrections can be broadcast, row order and partitioning are preserved,
        so a rewritten file remains a single file with the same range of person IDs.
        """
        updates = self.incoming.join(self.superseded().select(*KEY, "load_action"), KEY)
        update_structs = updates.select(*KEY, struct("*").alias("new"))
        corrections = broadcast_if_small(update_structs, MAX_BROADCAST_CORRECTIONS)
        select_exprs = [
            f"if(new IS NULL, {name}, new.{name}) AS {name}" for name in stored.columns
        ]
        return stored.join(corrections, KEY, "left").selectExpr(*select_exprs)

    def _beside_overlap(self, how: str) -> DataFrame:
        """Join the incoming rows to the overlap with a ``left`` or ``left_anti`` join.

        If the overlap is too large to broadcast, only Bloom filter matches are shuffled.
        """
        actions = self.overlap.select(*KEY, "load_action")
        if self.overlap_rows <= MAX_BROADCAST_KEYS:
            return self.incoming.join(actions, KEY, how)
        candidates, unmatched = bloom_split_by_keys(self.incoming, actions, KEY)
        return union_by_name([candidates.join(actions, KEY, how), unmatched])

    def inserted(self) -> DataFrame:
        """Return the incoming rows whose person-week is not stored yet."""
        return self._beside_overlap("left_anti").withColumn(
            "load_action", lit("inserted")
        )

    def loaded(self) -> DataFrame:
        """Return the incoming rows to upsert, excluding stale rows.

        ``load_action`` is ``inserted`` or ``replaced``, relative to the state of the panel
        before that day's loads, so reloading the same rows is idempotent.
        """
        with_actions = self._beside_overlap("left")
        return with_actions.fillna({"load_action": "inserted"}).filter(
            "load_action <> 'stale'"
        )


def classify_merge_outcomes(
    incoming: DataFrame, identities: DataFrame, stored: DataFrame
) -> DataFrame:
    """Add the ``outcome`` that a merge would have for each incoming row, and the ``stored_pay``.

    New people skip the panel join to avoid skew: a week's null IDs would hash to one partition.
    """
    outcome = (
        when(isnull("stored"), "new_week")
        .when(_is_stale(), "stale")
        .otherwise("replace")
    )
    known_person_rows = _join_stored(
        incoming.join(identities, "ssn"), stored, "left", "total_pay"
    ).select(
        *incoming.columns,
        outcome.alias("outcome"),
        col("stored.total_pay").alias("stored_pay"),
    )
    new_person_rows = incoming.join(identities, "ssn", "left_anti")
    return union_by_name(
        [known_person_rows, new_person_rows.withColumn("outcome", lit("new_person"))]
    )
