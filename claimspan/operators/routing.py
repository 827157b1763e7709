"""Repartition wide rows with a shuffle size close to their size in Parquet."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame

# Bytes of row data that a task buffers before compressing.
CHUNK_BYTES = 64 << 20


def repartition_columnar(
    df: DataFrame,
    num_partitions: int,
    partition_id: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Repartition like ``repartitionById``, but shuffle rows as compressed Parquet chunks.

    ``partition_id`` is each row's zero-based target partition and must not be null. Spark's
    row-based shuffle takes several times as many bytes for a table with many short code columns.
    """

    def compress_chunk(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = pa.Table.from_batches(batches).sort_by("_task")
        runs = np.unique(
            chunk["_task"].to_numpy(), return_index=True, return_counts=True
        )
        for target_id, start, length in zip(*runs):
            sink = pa.BufferOutputStream()
            partition = chunk.slice(start, length).drop_columns("_task")
            pq.write_table(partition, sink, compression="zstd", write_statistics=False)
            payload = pa.array([sink.getvalue().to_pybytes()], pa.binary())
            yield pa.record_batch(
                [pa.array([target_id], pa.int32()), payload], ["task", "parcel"]
            )

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= chunk_bytes:
                yield from compress_chunk(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield from compress_chunk(buffer)

    def deserialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for payload in batch["parcel"]:
                parquet_file = pq.ParquetFile(pa.BufferReader(payload.as_buffer()))
                yield from parquet_file.iter_batches(use_threads=False)

    keyed_df = df.withColumn("_task", partition_id.cast("int"))
    serialized_df = keyed_df.mapInArrow(serialize, "task int, parcel binary")
    return serialized_df.repartitionById(num_partitions, "task").mapInArrow(
        deserialize, df.schema
    )
