"""Session-level helpers: shared storage, checkpoints, size-aware broadcasts, concurrent actions."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
MAX_BROADCAST_ROWS = 200_000
MAX_CONCURRENT_ACTIONS = 8

_SETTINGS_LOCK = threading.RLock()

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sketches by industry and month have a few hundred groups, too few for sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # Keep per-person streaming state on disk rather than on the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Listing a few years of weekly partitions on the driver is faster than launching a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # Let Spark clean up checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs run many small query plans, so reduce plan construction and codegen overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str = "claimspan") -> SparkSession.Builder:
    """Return a builder with the recommended settings. Jobs also run on any other session."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)


@contextmanager
def session_setting(spark: SparkSession, name: str, value: int | str) -> Iterator[None]:
    """Temporarily override a session config, holding a lock so that restoring it is thread-safe."""
    with _SETTINGS_LOCK:
        previous_value = spark.conf.get(name, None)
        spark.conf.set(name, value)
        try:
            yield
        finally:
            if previous_value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, previous_value)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="claimspan-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, for use as a default output location."""
    return f"{get_shared_folder(spark)}/claimspan/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_to_parquet(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``rows`` as Parquet: far smaller than a checkpoint, and allows column pruning."""
    path = new_folder(rows.sparkSession, prefix)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Checkpoint ``df`` and add a broadcast hint if it has at most ``max_rows`` rows.

    The planner cannot estimate an aggregate's size, and would shuffle the large side of the
    join before finding out. Above ``max_rows`` a sort-merge join hint is added instead, because
    the planner estimates size from the compressed source files and might still broadcast it.
    """
    checkpointed_df = checkpoint(df)
    return (
        broadcast(checkpointed_df)
        if checkpointed_df.count() <= max_rows
        else checkpointed_df.hint("merge")
    )


def repartition_across_cores(rows: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition across all cores before expensive work, as Spark sizes tasks by bytes alone."""
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))
    return rows.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism), *key_cols
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def checkpoint_concurrently(*dfs: DataFrame) -> list[DataFrame]:
    """Checkpoint independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, [partial(checkpoint, df) for df in dfs]
    )


def create_small_dataframe(
    spark: SparkSession, records: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from a few in-memory records, such as the terms of a fitted model."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(list(records), to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema)
