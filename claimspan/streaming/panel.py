"""Streaming version of the weekly claims load."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from claimspan.operators import claims_feed
from claimspan.operators.claims_feed import BATCH
from claimspan.operators.keys import filter_to_matching_dates
from claimspan.plans.loading.claims import (
    PANEL,
    RAW_CLAIMS,
    REJECTED_CLAIMS,
    read_loaded_batches,
    merge_records,
)
from claimspan.runtime import broadcast_if_small, checkpoint, run_concurrently
from claimspan.sources.tables import OCCUPATION_CODES, PERSON_IDS, Source, Table
from claimspan.sources.warehouse import Warehouse
from claimspan.streaming.inbox import ClaimsFileSource, run_available_now
from claimspan.study import LOAD_DATE

log = logging.getLogger(__name__)

LOADED_BY = "stream"
PERSON_WEEK_KEY = ["social_security_number", "week_end_date"]

# Valid records in raw form. The panel stores only typed values, so when a person-week arrives
# again with the same batch date, deduplication is rerun against this table.
RECEIVED_CLAIMS = Table("received_claims", RAW_CLAIMS.columns, partition_by=(BATCH,))
REJECTED_DELIVERIES = Table(
    "rejected_deliveries",
    {**REJECTED_CLAIMS.columns, "delivery": "bigint"},
    partition_by=("delivery",),
)


def upsert_micro_batch(
    store: Warehouse,
    batch_df: DataFrame,
    occupations_df: DataFrame,
    batch_id: int,
    load_date: date,
) -> None:
    """Idempotently quarantine a micro-batch's rejected records and upsert its person-weeks."""
    batch_df = checkpoint(claims_feed.with_batch_date(batch_df))
    rejected_df = claims_feed.get_rejected_records(batch_df).withColumn(
        "delivery", lit(batch_id)
    )
    loaded_batches_df = read_loaded_batches(store).filter(col("loaded_by") != LOADED_BY)
    valid_df = claims_feed.filter_valid_records(batch_df).filter(
        claims_feed.is_unloaded_batch(loaded_batches_df)
    )
    _, _, person_weeks_df = run_concurrently(
        store.spark,
        [
            lambda: store.replace_partitions(REJECTED_DELIVERIES, rejected_df),
            lambda: store.append(RECEIVED_CLAIMS, valid_df),
            lambda: broadcast_if_small(
                valid_df.select(*PERSON_WEEK_KEY, BATCH).distinct()
            ),
        ],
    )
    received_df = filter_to_matching_dates(
        store.read(RECEIVED_CLAIMS), person_weeks_df, BATCH
    )
    candidates_df = received_df.join(
        person_weeks_df, [*PERSON_WEEK_KEY, BATCH], "left_semi"
    )
    merge_records(store, candidates_df, occupations_df, load_date, LOADED_BY)


def stream_weekly_load(
    spark: SparkSession,
    inbox: ClaimsFileSource,
    source: Source,
    warehouse: str,
    *,
    load_date: date = LOAD_DATE,
) -> DataFrame:
    """Upsert incoming claim files into the panel, and return its rows with a known person ID.

    The panel matches the output of ``load_claims`` regardless of file boundaries or arrival order.
    ``source`` provides the initial panel and person ID mapping. If it has no occupation
    crosswalk, loaded rows get a null occupation.
    """
    store = Warehouse(spark, warehouse, source)
    if not store.can_start(OCCUPATION_CODES):
        log.warning(
            "%s has no %s; occupations will be null", source, OCCUPATION_CODES.name
        )
    occupations_df = store.read_or_start(OCCUPATION_CODES)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert_micro_batch(store, batch_df, occupations_df, batch_id, load_date)

    run_available_now(
        inbox.records(spark).writeStream.foreachBatch(process_batch),
        store,
        "stream_weekly_load",
    )
    return (
        store.read_or_start(PANEL)
        .join(store.read_or_start(PERSON_IDS), "ssn_id")
        .select("ssn", "week_end_date", "ssn_id", "certification_week", "total_pay")
    )
