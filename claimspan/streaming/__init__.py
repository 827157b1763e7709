"""Streaming jobs that ingest claim files as they arrive in an inbox folder.

Each call processes the files that arrived since the previous call, then returns the current result.
Progress is checkpointed in the warehouse, so a job can be interrupted at any point and restarted.
Late data is never dropped, because corrections can arrive at any time.
"""

from claimspan.streaming.ingest import ingest_claim_files
from claimspan.streaming.monitors import (
    stream_batch_quality,
    stream_claimant_spells,
    stream_weekly_counts,
)
from claimspan.streaming.panel import stream_weekly_load

__all__ = [
    "ingest_claim_files",
    "stream_batch_quality",
    "stream_claimant_spells",
    "stream_weekly_counts",
    "stream_weekly_load",
]
