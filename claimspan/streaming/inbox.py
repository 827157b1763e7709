"""Streaming file source for the claims inbox folder."""

import threading
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from claimspan.runtime import SHUFFLE_PARTITIONS_SETTING
from claimspan.sources.csv_files import DELIVERY_READ_OPTIONS
from claimspan.sources.tables import CLAIMS_FEED
from claimspan.sources.warehouse import Warehouse

# By default Spark skips files over a week older than the newest; late files must still be read.
_MAX_FILE_AGE = "36500d"

_STREAM_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class ClaimsFileSource:
    """A folder of CSV or Parquet claim files. Files must be added atomically and never modified."""

    inbox_path: str
    file_format: str = "csv"
    files_per_batch: int | None = None

    def records(self, spark: SparkSession) -> DataFrame:
        """Return a streaming DataFrame of raw records with the feed's 32 string columns."""
        options = {"maxFileAge": _MAX_FILE_AGE, "recursiveFileLookup": True}
        if self.file_format == "csv":
            options |= DELIVERY_READ_OPTIONS
        if self.files_per_batch:
            options["maxFilesPerTrigger"] = self.files_per_batch
        reader = spark.readStream.format(self.file_format).schema(CLAIMS_FEED.schema)
        return reader.options(**options).load(self.inbox_path)


def run_available_now(
    writer: DataStreamWriter,
    store: Warehouse,
    job_name: str,
    state_partitions: int | None = None,
) -> None:
    """Run a stream from the job's last checkpoint until all available files are processed.

    A stream's state partition count is fixed by the session config at its first start, so
    ``state_partitions`` overrides that config only while the query is starting.
    """
    writer = writer.option(
        "checkpointLocation", store.folder.path(f"_progress/{job_name}")
    )
    conf = store.spark.conf
    with _STREAM_START_LOCK:
        original_partitions = conf.get(SHUFFLE_PARTITIONS_SETTING)
        conf.set(SHUFFLE_PARTITIONS_SETTING, state_partitions or original_partitions)
        try:
            query = writer.trigger(availableNow=True).start()
        finally:
            conf.set(SHUFFLE_PARTITIONS_SETTING, original_partitions)
    query.awaitTermination()
