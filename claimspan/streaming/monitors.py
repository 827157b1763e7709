"""Streaming aggregations over the claim files, updated independently of the load job."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    current_timestamp,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from claimspan.functions.dates import split_consecutive_weeks
from claimspan.operators import claims_feed
from claimspan.operators.claims_feed import BATCH
from claimspan.operators.cross_section import WEEK
from claimspan.operators.keys import union_by_name
from claimspan.sources.change_log import ChangeLog
from claimspan.sources.tables import Table
from claimspan.sources.warehouse import Warehouse
from claimspan.streaming.inbox import ClaimsFileSource, run_available_now

BATCH_QUALITY = Table(
    "batch_quality",
    {
        "certification_week": "date",
        "row_count": "bigint",
        "unusable_rows": "bigint",
        "placeholder_rows": "bigint",
        "late_rows": "bigint",
        "max_lag_days": "int",
    },
)
_METRIC_COLUMNS = ["claimant_count", "recertified_count", "paid_count", "pay_sum"]
# ``delivery`` holds the last applied micro-batch ID, so that a retry does not double-count.
WEEKLY_COUNTS = Table(
    "weekly_counts",
    {WEEK: "date", **dict.fromkeys([*_METRIC_COLUMNS, "delivery"], "bigint")},
)
SPELL_CHANGES = Table(
    "spell_changes",
    {
        "ssn": "string",
        "spells": "array<struct<first_week: date, last_week: date, week_count: bigint>>",
    },
    key=("ssn",),
)


def stream_batch_quality(
    spark: SparkSession, inbox: ClaimsFileSource, warehouse: str
) -> DataFrame:
    """Count the invalid, placeholder and late-arriving rows per batch date.

    The streaming state is one row per batch date, so it needs few partitions and the whole result
    is overwritten on each micro-batch.
    """
    store = Warehouse(spark, warehouse)
    quality_df = claims_feed.summarize_batch_quality(inbox.records(spark))
    writer = quality_df.writeStream.outputMode("complete").foreachBatch(
        lambda batch_df, _: store.replace(BATCH_QUALITY, batch_df)
    )
    run_available_now(writer, store, "stream_batch_quality", state_partitions=2)
    return store.read_or_start(BATCH_QUALITY)


def _build_metric_contributions(versions: Column) -> list[Column]:
    """Return a person-week's contributions to ``_METRIC_COLUMNS``, given its certified versions."""
    latest = array_max(versions)
    earliest = array_min(versions)
    contributions = [
        latest.isNotNull(),
        latest[BATCH] > earliest[BATCH],
        latest["total_pay"].isNotNull(),
        latest["total_pay"],
    ]
    return [coalesce(value.cast("bigint"), lit(0)) for value in contributions]


def compute_person_week_deltas(certifications_df: DataFrame) -> DataFrame:
    """Compute the weekly metric deltas for each person-week updated by a micro-batch.

    The streaming state holds each person-week's few distinct versions. Duplicates are dropped
    first, so a replay adds no state and changes nothing. New versions get the micro-batch
    timestamp, which is stable across retries and distinguishes them from previous versions.
    """
    version = struct(BATCH, "total_pay", current_timestamp().alias("arrived"))
    versions_df = (
        certifications_df.dropDuplicates(["ssn", WEEK, BATCH, "total_pay"])
        .select("ssn", WEEK, version.alias("version"))
        .groupBy("ssn", WEEK)
        .agg(collect_list("version").alias("versions"))
    )
    previous_versions = F.filter(
        "versions", lambda x: x["arrived"] != current_timestamp()
    )
    metrics = zip(
        _METRIC_COLUMNS,
        _build_metric_contributions(col("versions")),
        _build_metric_contributions(previous_versions),
    )
    return versions_df.select(
        WEEK, *((new - old).alias(name) for name, new, old in metrics)
    )


def apply_changes(store: Warehouse, changes: DataFrame, delivery: int) -> None:
    """Add a micro-batch's deltas to the stored weekly totals, unless already applied."""
    totals_df = store.read_or_start(WEEKLY_COUNTS)
    last_batch_id = coalesce(totals_df.agg(F.max("delivery")).scalar(), lit(-1))
    updated_df = (
        union_by_name([totals_df, changes.filter(last_batch_id < delivery)])
        .groupBy(WEEK)
        .agg(*(F.sum(name).alias(name) for name in _METRIC_COLUMNS))
        .withColumn("delivery", lit(delivery).cast("bigint"))
    )
    pay_sum = when(col("paid_count") > 0, col("pay_sum"))
    store.replace(WEEKLY_COUNTS, updated_df.withColumn("pay_sum", pay_sum))


def stream_weekly_counts(
    spark: SparkSession,
    inbox: ClaimsFileSource,
    warehouse: str,
    *,
    state_partitions: int | None = None
) -> DataFrame:
    """Maintain weekly claimant counts and pay totals, with corrections replacing earlier amounts.

    Each micro-batch looks up only its own person-weeks in the streaming state and applies their
    deltas, so its cost does not grow with the history.
    """
    store = Warehouse(spark, warehouse)
    deltas_df = compute_person_week_deltas(
        claims_feed.extract_certifications(inbox.records(spark))
    )
    writer = deltas_df.writeStream.outputMode("update").foreachBatch(
        partial(apply_changes, store)
    )
    run_available_now(writer, store, "stream_weekly_counts", state_partitions)
    return store.read_or_start(WEEKLY_COUNTS).drop("paid_count", "delivery")


def stream_claimant_spells(
    spark: SparkSession,
    inbox: ClaimsFileSource,
    warehouse: str,
    *,
    state_partitions: int | None = None
) -> DataFrame:
    """Track each claimant's spells of consecutive benefit weeks. Late-arriving weeks fill gaps.

    The streaming state is each person's set of weeks, so it is bounded by the date range rather
    than the record count. Each micro-batch recomputes spells only for the affected claimants and
    appends them to a change log without reading other claimants' spells.
    """
    store = Warehouse(spark, warehouse)
    change_log = ChangeLog(store, SPELL_CHANGES)
    claimant_weeks_df = (
        claims_feed.extract_certifications(inbox.records(spark))
        .groupBy("ssn")
        .agg(sort_array(collect_set(WEEK)).alias("weeks"))
    )
    updates_df = claimant_weeks_df.select(
        "ssn", split_consecutive_weeks("weeks").alias("spells")
    )
    writer = updates_df.writeStream.outputMode("update").foreachBatch(change_log.add)
    run_available_now(writer, store, "stream_claimant_spells", state_partitions)
    return change_log.read().select("ssn", inline("spells"))
