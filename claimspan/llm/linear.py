"""Feature hashing and bounded training samples shared by the two linear text classifiers."""

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    collect_set,
    posexplode,
    shiftrightunsigned,
    sort_array,
    xxhash64,
)

from claimspan.llm.texts import run_starts
from claimspan.runtime import checkpoint

Example = tuple[np.ndarray, np.ndarray]
# One (row indices, hashes) pair per token type, with an entry for every occurrence.
Tokens = Sequence[tuple[np.ndarray, np.ndarray]]
# Sorted, distinct flat indices of matrix cells, and the token count for each cell.
SparseCounts = tuple[np.ndarray, np.ndarray]


class SparseRows(NamedTuple):
    """A sparse matrix in COO format with one row per text. Entries are sorted by row."""

    n_rows: int
    row: np.ndarray
    column: np.ndarray
    value: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with ``weights``."""
        return np.bincount(self.row, weights[self.column] * self.value, self.n_rows)

    def filled(self) -> np.ndarray:
        """Return a boolean mask of the non-empty rows."""
        return np.bincount(self.row, minlength=self.n_rows) > 0

    def only(self, row_mask: np.ndarray) -> "SparseRows":
        """Return the rows selected by a boolean mask."""
        entry_mask = row_mask[self.row]
        new_rows = (np.cumsum(row_mask) - 1)[self.row[entry_mask]]
        return SparseRows(
            int(row_mask.sum()),
            new_rows,
            self.column[entry_mask],
            self.value[entry_mask],
        )

    def examples(self) -> list[Example]:
        """Return the column indices and values of each row."""
        row_offsets = np.searchsorted(self.row, np.arange(1, self.n_rows))
        return list(
            zip(np.split(self.column, row_offsets), np.split(self.value, row_offsets))
        )


def hashed_features(
    n_rows: int, n_token_types: int, chunks: Iterable[Tokens], bits: int
) -> SparseRows:
    """Build unit vectors of square-root term frequencies, counting tokens one chunk at a time.

    Each token type has equal weight and its own ``2 ** bits`` columns, indexed by the top bits of
    the hash. The square root prevents a few very frequent tokens from dominating.
    """
    n_features = n_token_types << bits
    cell_dtype = np.promote_types(np.min_scalar_type(n_rows * n_features), np.uint32)
    cells, counts = reduce(
        _merge_counts, (_count_tokens(tokens, bits, cell_dtype) for tokens in chunks)
    )
    totals = np.bincount(cells >> bits, counts)[cells >> bits] * n_token_types
    row = cells // n_features
    values = np.sqrt(counts / totals).astype(np.float32)
    return SparseRows(n_rows, row, (cells - row * n_features).astype(np.int32), values)


def _count_tokens(tokens: Tokens, bits: int, cell_dtype: np.dtype) -> SparseCounts:
    cells = np.concatenate(
        [
            (row.astype(cell_dtype) * len(tokens) + token_type) << bits
            | (hashes >> (8 * hashes.itemsize - bits)).astype(cell_dtype)
            for token_type, (row, hashes) in enumerate(tokens)
        ]
    )
    cells.sort()
    run_offsets = np.flatnonzero(run_starts(cells))
    return cells[run_offsets].astype(np.intp), np.diff(run_offsets, append=len(cells))


def _merge_counts(one: SparseCounts, other: SparseCounts) -> SparseCounts:
    cells, counts = map(np.concatenate, zip(one, other))
    unique_cells, inverse = np.unique(cells, return_inverse=True)
    return unique_cells, np.bincount(inverse, counts)


def approx_distinct_texts() -> Column:
    """Return an aggregate for the approximate distinct count of ``text``, for ``sample_texts``."""
    return approx_count_distinct("text", rsd=0.1)


def sample_texts(
    df: DataFrame, limit: int, distinct_count: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Sample up to ``limit`` distinct ``text`` values per group, keeping the lowest hashes.

    ``distinct_count`` is ``approx_distinct_texts`` for the row's group. It lets the scan prefilter
    each group to about twice the limit, so only those texts are shuffled. Duplicates share a hash,
    so prefiltering by row count could drop every text. Only a group's hashes, never its texts, are
    then collected in one task. ``draw`` holds the hash and ``place`` its 0-based rank in the group.
    """
    sample_hash = shiftrightunsigned(xxhash64("text"), 11) / float(1 << 53)
    filtered_df = df.filter(
        col("text").isNotNull() & (sample_hash * distinct_count <= 2 * limit)
    )
    distinct_df = checkpoint(
        filtered_df.select(*by, "text", sample_hash.alias("draw")).distinct()
    )
    lowest = F.slice(sort_array(collect_set("draw")), 1, limit).alias("lowest")
    ranked = posexplode("lowest").alias("place", "draw")
    return distinct_df.join(
        distinct_df.groupBy(*by).agg(lowest).select(*by, ranked), [*by, "draw"]
    )
