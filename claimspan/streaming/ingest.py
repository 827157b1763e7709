"""Append incoming files, unchanged, to the raw claims table."""

from pyspark.sql import DataFrame, SparkSession

from claimspan.operators.claims_feed import BATCH, with_batch_date
from claimspan.operators.profiling import compute_control_totals
from claimspan.plans.loading.claims import RAW_CLAIMS
from claimspan.sources.warehouse import Warehouse
from claimspan.streaming.inbox import ClaimsFileSource, run_available_now


def ingest_claim_files(
    spark: SparkSession, inbox: ClaimsFileSource, warehouse: str
) -> DataFrame:
    """Append each new file to the raw table exactly once, and return control totals per batch.

    The table is partitioned by batch date, so incremental loads read only unloaded batches.
    """
    store = Warehouse(spark, warehouse)
    raw_path = store.folder.path(RAW_CLAIMS.file_name)
    writer = (
        with_batch_date(inbox.records(spark))
        .writeStream.format("parquet")
        .partitionBy(BATCH)
    )
    run_available_now(writer.option("path", raw_path), store, "ingest_claim_files")
    ingested_df = spark.read.schema(RAW_CLAIMS.schema).parquet(raw_path)
    return compute_control_totals(ingested_df.drop(BATCH), ["week"])
