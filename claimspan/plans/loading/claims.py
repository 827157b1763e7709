"""Weekly incremental load of the claims feed."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from claimspan.operators import claims_feed
from claimspan.operators.claims_feed import BATCH
from claimspan.operators.cross_section import WEEK
from claimspan.operators.keys import filter_to_matching_dates, union_by_name
from claimspan.operators.merge import Merge, to_panel_rows
from claimspan.plans.loading.people import register_delivery
from claimspan.runtime import (
    checkpoint,
    checkpoint_concurrently,
    checkpoint_to_parquet,
    session_setting,
)
from claimspan.sources.catalog import NamedWarehouse
from claimspan.sources.compaction import TASK_ROWS, compact_fragmented
from claimspan.sources.files import Folder
from claimspan.sources.tables import (
    CLAIM_WEEKS,
    CLAIMS_FEED,
    OCCUPATION_CODES,
    PERSON_IDS,
    Source,
    Table,
)
from claimspan.sources.warehouse import FILE_PATH_COL, Warehouse, collect_file_paths
from claimspan.study import LOAD_DATE

# Target table of the load. Rows from the initial panel have a null load_action.
PANEL = replace(CLAIM_WEEKS, columns={**CLAIM_WEEKS.columns, "load_action": "string"})
# Unpartitioned variant. Only subsequent loads need the week partitions.
FLAT_PANEL = replace(PANEL, partition_by=())

# Log of the batches merged into the panel. It cannot be derived from the panel: a batch whose rows
# have all been superseded no longer appears there and would be reloaded.
LOADED_BATCHES = Table("loaded_batches", {BATCH: "date", "loaded_by": "string"})

# Raw table written by ingestion, partitioned by batch so that a load can read only new batches.
RAW_CLAIMS = replace(
    CLAIMS_FEED, columns={**CLAIMS_FEED.columns, BATCH: "date"}, partition_by=(BATCH,)
)
REJECTED_CLAIMS = Table(
    "rejected_claims", {**RAW_CLAIMS.columns, "reason": "string"}, partition_by=(BATCH,)
)

SPLIT_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
MIN_SPLIT_BYTES = 4 << 20


def _build_batch_log_rows(df: DataFrame, loaded_by: str) -> DataFrame:
    batches = df.select(BATCH).dropna().distinct()
    return batches.withColumn("loaded_by", lit(loaded_by))


def read_loaded_batches(store: Warehouse) -> DataFrame:
    """Read the batch log, seeding it from the initial panel on first use."""
    if not store.has(LOADED_BATCHES):
        panel = store.read_or_start(CLAIM_WEEKS)
        store.replace(LOADED_BATCHES, _build_batch_log_rows(panel, "starting_panel"))
    return store.read(LOADED_BATCHES)


def read_batched_feed(spark: SparkSession, source: Source) -> DataFrame:
    """Read the feed with batch dates from the partition column, or parse them if it is absent."""
    feed = CLAIMS_FEED.read(spark, source)
    is_partitioned = BATCH in CLAIMS_FEED.stored_columns(spark, source)
    return (
        RAW_CLAIMS.read(spark, source)
        if is_partitioned
        else claims_feed.with_batch_date(feed)
    )


def _estimate_split_bytes(store: Warehouse, panel: DataFrame) -> int:
    """Estimate the split size in bytes for about ``TASK_ROWS`` rows of the initial panel."""
    path = CLAIM_WEEKS.find(store.spark, store.source)
    total_bytes = Folder(store.spark, path).size_of(".") if path else 0
    return max(
        total_bytes * TASK_ROWS // max(panel.count(), TASK_ROWS), MIN_SPLIT_BYTES
    )


def _create_partitioned_panel(store: Warehouse, incoming: DataFrame) -> None:
    """Create the week-partitioned panel from the initial panel and the incoming rows.

    Shuffled rows are many times larger than stored rows, so each task writes the rows it reads,
    existing or incoming, directly to their week partitions. This produces one file per task and
    week, which compaction can merge later.
    """
    panel = store.read_or_start(CLAIM_WEEKS)
    merge = Merge.of(panel, incoming)
    with session_setting(
        store.spark, SPLIT_BYTES_SETTING, _estimate_split_bytes(store, panel)
    ):
        store.replace(PANEL, union_by_name([merge.kept(panel), merge.loaded()]))


def _create_flat_panel(store: Warehouse, incoming: DataFrame) -> None:
    """Create an unpartitioned panel, keeping unchanged rows in order to preserve their compression.

    Partitioning by week would sort them and repeat each person's attributes in every week's files.
    """
    panel = store.read_or_start(CLAIM_WEEKS)
    merge = Merge.of(panel, incoming)
    store.replace(FLAT_PANEL, union_by_name([merge.kept(panel), merge.loaded()]))


def _build_upsert_rows(
    store: Warehouse, merge: Merge, files: Sequence[str]
) -> DataFrame:
    """Return the inserted rows plus the updated contents of the ``files`` with superseded rows."""
    if files and isinstance(store, NamedWarehouse):
        existing = (
            store.read_located(PANEL)
            .filter(col(FILE_PATH_COL).isin(*files))
            .drop(FILE_PATH_COL)
        )
        return merge.in_buckets(existing, store.buckets)
    if merge.has_few_corrections:
        corrected = [merge.corrected(store.read_files(PANEL, files))] if files else []
        return union_by_name([*corrected, merge.inserted().hint("rebalance", WEEK)])
    unchanged = merge.kept(store.read_files(PANEL, files))
    return union_by_name([unchanged, merge.loaded().hint("rebalance", WEEK)])


def merge_records(
    store: Warehouse,
    records: DataFrame,
    occupations: DataFrame,
    load_date: date,
    loaded_by: str,
    by_week: bool = True,
) -> None:
    """Upsert valid feed records into the panel. The records must include their batch date.

    The first load partitions the panel by week. Subsequent loads read the keys of the affected
    partitions, append new rows as new files, and rewrite only the files with replaced rows.
    Partitions with many small files are then compacted. ``by_week`` can be false if the panel
    will receive no further loads.

    IDs are written first, then the panel, then the batch log. Each step is idempotent, so a load
    that fails at any point can be rerun safely.
    """
    latest_records, batches = checkpoint_concurrently(
        claims_feed.conform_to_schema(claims_feed.deduplicate_records(records)),
        _build_batch_log_rows(records, loaded_by),
    )
    identities = register_delivery(store, latest_records)
    incoming = checkpoint_to_parquet(
        to_panel_rows(latest_records, identities, occupations, load_date), "incoming"
    )
    if store.has(PANEL):
        affected_partitions = filter_to_matching_dates(
            store.read_located(PANEL), latest_records, WEEK
        )
        merge = Merge.of(affected_partitions, incoming, carry=[FILE_PATH_COL])
        files = collect_file_paths(merge.superseded())
        upsert_rows = _build_upsert_rows(store, merge, files)
        compact_fragmented(store, PANEL, store.replace_files(PANEL, files, upsert_rows))
    elif by_week:
        _create_partitioned_panel(store, incoming)
    else:
        _create_flat_panel(store, incoming)
    store.append(LOADED_BATCHES, batches)


def run_claims_load(store: Warehouse, load_date: date, by_week: bool = True) -> None:
    """Read new batches in a single pass, quarantine invalid records and upsert the rest.

    If the quarantine table does not exist yet, it is backfilled from older batches. Records
    without a batch date are validated on every run.
    """
    feed = read_batched_feed(store.spark, store.source)
    occupations = OCCUPATION_CODES.read(store.spark, store.source)
    is_new = claims_feed.is_unloaded_batch(read_loaded_batches(store))
    should_process = (
        is_new if store.has(REJECTED_CLAIMS) else is_new | col("reason").isNotNull()
    )
    incoming = checkpoint(
        feed.withColumn("reason", claims_feed.rejection_reason()).filter(should_process)
    )
    store.replace_partitions(REJECTED_CLAIMS, incoming.filter("reason IS NOT NULL"))
    valid_records = incoming.filter("reason IS NULL")
    merge_records(store, valid_records, occupations, load_date, "weekly_load", by_week)


def load_action_on(load_date: date) -> Column:
    """Return the action applied to a panel row on ``load_date``: inserted, replaced or kept."""
    action_on_date = when(col("date_updated") == load_date, col("load_action"))
    return coalesce(action_on_date, lit("kept"))


def load_claims(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    *,
    load_date: date = LOAD_DATE,
) -> DataFrame:
    """Upsert new certification batches into the panel and extend the identity map.

    A new warehouse is seeded from the panel and map in ``source``, which is never modified.
    Returns every panel row whose person is in the identity map, with its load action.
    """
    store = Warehouse(spark, warehouse, source)
    run_claims_load(store, load_date)
    return (
        store.read(PANEL)
        .join(store.read(PERSON_IDS), "ssn_id")
        .select(
            "ssn",
            WEEK,
            "ssn_id",
            load_action_on(load_date).alias("action"),
            "certification_week",
            "byr_start_week",
            "county_fips_code",
            "occupation_major_code",
            "total_pay",
        )
    )
