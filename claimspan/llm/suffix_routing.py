"""Partition all suffixes of a corpus into bounded-size shards, co-locating equal windows.

Stretches are shuffled as compressed records. Three techniques limit skew and cost at any scale.

- Map-side combine: each task deduplicates identical stretches before the shuffle and emits copies
  from later documents as resolved spans. A very common passage is shuffled once per input block.
- Hot key splitting: if an anchor occurs in many distinct contexts, its stretches are exploded and
  partitioned by window.
- Multi-stage shuffle: each task writes to at most ``FAN_OUT`` shard ranges, since its records would
  otherwise shrink to single stretches. With more shards, records are reshuffled into progressively
  narrower ranges. Each stage writes another copy to disk, so the anchors are then split into as
  many passes as there are shuffles.
"""

import math
from collections.abc import Generator, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, octet_length, pmod, xxhash64

from claimspan.llm.joins import group_round_robin
from claimspan.llm.stretches import Stretches, factorise_rows, hash_rows
from claimspan.llm.texts import CHUNK_SIZE, iter_bytes, iter_chunks, run_starts

KEY = ["doc_id", "version"]
BLOCK_STRETCHES = 300_000
FAN_OUT = 512
# An anchor is hot if it occurs in at least 64 distinct stretches in a 1-in-128 document sample.
# This only affects partitioning; the result is the same for any set of hot anchors.
SAMPLE_EVERY = 128
HOT_SAMPLE_COUNT = 64
MAX_HOT_ANCHORS = 1_000_000

# A shuffle record holds either stretches for the range starting at its shard, or resolved spans.
SHUFFLE_ARROW_SCHEMA = pa.schema(
    [("shard", pa.int64()), ("stretches", pa.binary()), ("spans", pa.binary())]
)
SHUFFLE_SCHEMA = "shard long, stretches binary, spans binary"
ShuffleBatches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class Routing:
    """Plan for sharding the suffixes of a DataFrame of ``doc_id``, ``version`` and ``text``."""

    match_bytes: int
    n_passes: int
    shards_per_pass: int
    hot_anchors: Broadcast

    @classmethod
    def plan(cls, texts: DataFrame, match_bytes: int, shard_bytes: int) -> "Routing":
        """Build a plan from the corpus size so each shard covers about ``shard_bytes`` of text."""
        n_shards = (
            texts.agg(F.sum(octet_length("text"))).first()[0] or 1
        ) / shard_bytes
        n_passes = max(math.ceil(math.log(n_shards, FAN_OUT)), 1)
        hot_anchors = texts.sparkSession.sparkContext.broadcast(
            _hot_anchors(texts, match_bytes)
        )
        return cls(match_bytes, n_passes, math.ceil(n_shards / n_passes), hot_anchors)

    def shards(self, texts: DataFrame, pass_index: int) -> GroupedData:
        """Return the shuffle records for one pass, grouped by shard."""
        fan_out = math.ceil(self.shards_per_pass ** (1 / self.n_passes))
        range_size = fan_out ** (self.n_passes - 1)
        records = texts.mapInArrow(
            partial(self._deal, pass_index, range_size), SHUFFLE_SCHEMA
        )
        while range_size > 1:
            # Salt each range across as many tasks as it has shards; any of them can take any record.
            salted_key = expr(
                f"shard - shard % {range_size} + pmod(xxhash64(stretches, spans), {range_size})"
            )
            range_size //= fan_out
            records = self._relayed(group_round_robin(records, salted_key), range_size)
        return group_round_robin(records, col("shard"))

    def unpack(self, records: pa.Table) -> Stretches | None:
        """Deserialize all stretches in the shuffle records, or return None if there are none."""
        payloads = records["stretches"].drop_null().to_pylist()
        parts = [Stretches.unpack(payload, self.match_bytes) for payload in payloads]
        return Stretches.join(parts) if parts else None

    def _deal(
        self, pass_index: int, range_size: int, batches: Iterator[pa.RecordBatch]
    ) -> ShuffleBatches:
        parts = _extract_stretches(batches, self.match_bytes)
        pass_parts = (
            part.take(part.anchor_keys() % self.n_passes == pass_index)
            for part in parts
        )
        for block in _batch_stretches(pass_parts):
            block = yield from self._combine(block)
            is_hot = np.isin(block.anchor_keys(), self.hot_anchors.value)
            yield self._parcels(block, range_size, np.flatnonzero(~is_hot))
            hot_rows = np.flatnonzero(is_hot)
            batch_size = BLOCK_STRETCHES // self.match_bytes
            for start in range(0, len(hot_rows), batch_size):
                hot_stretches = block.take(hot_rows[start : start + batch_size])
                yield from self._send(
                    hot_stretches.single_windows(self.match_bytes), range_size
                )

    def _relayed(self, grouped_records: GroupedData, range_size: int) -> DataFrame:
        def repartition_records(records: pa.Table) -> pa.Table:
            batches = (
                records.filter(records["spans"].is_valid())
                .select(SHUFFLE_ARROW_SCHEMA.names)
                .to_batches()
            )
            if stretches := self.unpack(records):
                batches += self._send(stretches, range_size)
            return pa.Table.from_batches(batches, SHUFFLE_ARROW_SCHEMA)

        return grouped_records.applyInArrow(repartition_records, SHUFFLE_SCHEMA)

    def _send(self, block: Stretches, range_size: int) -> ShuffleBatches:
        block = yield from self._combine(block)
        yield self._parcels(block, range_size, np.arange(len(block.doc_id)))

    def _combine(self, block: Stretches) -> Generator[pa.RecordBatch, None, Stretches]:
        """Yield spans for stretches that also occur under a lower ID in the block; return the rest."""
        is_duplicate = block.doc_id > block.earliest_copies()
        if is_duplicate.any():
            spans = block.spans(is_duplicate)
            arbitrary_shard = int(spans[:, 0].sum() % self.shards_per_pass)
            yield pa.record_batch(
                [[arbitrary_shard], [None], [spans.tobytes()]], SHUFFLE_ARROW_SCHEMA
            )
        return block.take(~is_duplicate)

    def _parcels(
        self, block: Stretches, range_size: int, rows: np.ndarray
    ) -> pa.RecordBatch:
        """Serialize the given rows into one shuffle record per range of ``range_size`` shards."""
        keys = block.anchor_keys()
        is_hot = np.isin(keys, self.hot_anchors.value)
        keys[is_hot] = hash_rows(block.content[is_hot, : self.match_bytes])
        ranges = keys // self.n_passes % self.shards_per_pass // range_size * range_size
        rows = rows[np.argsort(ranges[rows], kind="stable")]
        group_starts = np.flatnonzero(run_starts(ranges[rows]))
        payloads = [
            block.take(part).pack() for part in np.split(rows, group_starts)[1:]
        ]
        return pa.record_batch(
            [ranges[rows[group_starts]], payloads, [None] * len(payloads)],
            SHUFFLE_ARROW_SCHEMA,
        )


def _extract_stretches(
    batches: Iterator[pa.RecordBatch], match_bytes: int
) -> Iterator[Stretches]:
    """Extract stretches one chunk at a time, splitting long texts into overlapping segments."""
    segments = (
        (*key, offset, text[offset : offset + CHUNK_SIZE + match_bytes - 1])
        for batch in batches
        for *key, text in zip(
            *(batch[name].to_pylist() for name in KEY), iter_bytes(batch["text"])
        )
        for offset in range(0, len(text) - match_bytes + 1, CHUNK_SIZE)
    )
    chunks = iter_chunks(segments, lambda segment: len(segment[-1]))
    return (Stretches.cut(chunk, match_bytes) for chunk in chunks)


def _batch_stretches(parts: Iterator[Stretches]) -> Iterator[Stretches]:
    return map(
        Stretches.join,
        iter_chunks(parts, lambda part: len(part.doc_id), BLOCK_STRETCHES),
    )


def _hot_anchors(texts: DataFrame, match_bytes: int) -> np.ndarray:
    """Return the anchor keys likely to cause shard skew, estimated from a document sample."""

    def extract_anchor_keys(batches: Iterator[pa.RecordBatch]):
        for block in _batch_stretches(_extract_stretches(batches, match_bytes)):
            _, distinct_rows = np.unique(
                factorise_rows(block.content), return_index=True
            )
            yield pa.record_batch({"anchor": block.anchor_keys()[distinct_rows]})

    sample = texts.filter(pmod(xxhash64("doc_id"), lit(SAMPLE_EVERY)) == 0)
    anchors = sample.mapInArrow(extract_anchor_keys, "anchor long")
    counts = anchors.groupBy("anchor").count()
    hot_anchors = counts.filter(col("count") >= HOT_SAMPLE_COUNT).orderBy(
        desc("count"), "anchor"
    )
    return hot_anchors.limit(MAX_HOT_ANCHORS).toArrow()["anchor"].to_numpy()
