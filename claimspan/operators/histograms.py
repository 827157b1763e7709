"""Histograms that enforce a minimum cell size on every released bar. Inputs have one row per person."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    explode,
    floor,
    least,
    lit,
    map_from_entries,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
)

from claimspan.operators.disclosure import mask_small_cells
from claimspan.runtime import checkpoint
from claimspan.study import MIN_CELL_SIZE

# Adjacent bins are combined in blocks of 2 ** 8 = 256.
BLOCK_BITS = 8


def bin_scores(
    df: DataFrame, score_col: str, num_bins: int, by: Sequence[str] = ()
) -> DataFrame:
    """Count ``people`` in ``num_bins`` equal-width bins on [0, 1]. Unmasked, so unsafe to release."""
    in_range = col(score_col).between(0, 1)
    bin_index = when(
        in_range, least(floor(col(score_col) * num_bins), lit(num_bins - 1))
    )
    bin_counts = df.groupBy(
        *by, bin_index.otherwise(-1).cast("int").alias("bin")
    ).count()
    return (
        bin_counts.groupBy(*by)
        .agg(map_from_entries(collect_list(struct("bin", "count"))).alias("tally"))
        .withColumn("bin", explode(sequence(lit(0), lit(num_bins - 1))))
        .selectExpr(
            *by, "bin", f"bin / {num_bins:d} AS lower_edge", "tally[bin] AS people"
        )
        .fillna({"people": 0})
    )


def score_histogram(
    df: DataFrame,
    score_col: str,
    num_bins: int,
    by: Sequence[str] = (),
    min_people: int = MIN_CELL_SIZE,
) -> DataFrame:
    """Return the ``bin_scores`` histogram with empty and small bins masked identically."""
    return mask_small_cells(
        bin_scores(df, score_col, num_bins, by), min_units=min_people, count="people"
    )


def merge_sparse_bins(
    df: DataFrame, value_col: str, width: int, min_people: int = MIN_CELL_SIZE
) -> DataFrame:
    """Merge non-empty bins in ascending order until each bar has at least ``min_people``.

    Any remainder is merged into the last bar. Returns no bars if the total is below the threshold.
    """
    bin_index = floor(col(value_col) / width).cast("bigint").alias("bin")
    bins = checkpoint(
        df.dropna(subset=value_col).groupBy(bin_index).agg(count("*").alias("size"))
    )
    min_bin, max_bin = (
        bound or 0 for bound in bins.agg(F.min("bin"), F.max("bin")).first()
    )

    def add_bin(pending: Column) -> Column:
        bar_size = pending + col("size")
        return _make_merge_state(
            when(bar_size < min_people, bar_size).otherwise(0), bar_size >= min_people
        )

    steps = bins.withColumns(
        {
            "position": col("bin") - min_bin,
            "effect": _map_start_states(add_bin, min_people),
        }
    )
    assigned_bins = checkpoint(
        _with_prefix_state(steps, max_bin - min_bin, min_people).selectExpr(
            "bin",
            "size",
            "before.closed + 1 AS bar_number",
            "before.closed + effect[before.waiting].closed AS full_bars",
        )
    )
    last_bar = assigned_bins.agg(F.max("full_bars")).scalar()
    return (
        assigned_bins.withColumn(
            "bar_number", least("bar_number", last_bar).cast("int")
        )
        .filter("bar_number > 0")
        .groupBy("bar_number")
        .agg(
            (F.min("bin") * width).alias("lower_edge"),
            ((F.max("bin") + 1) * width).alias("upper_edge"),
            F.sum("size").alias("people"),
        )
    )


# The merge looks sequential but runs as a parallel prefix scan. Its only state is the number of
# people in the open bar (``waiting``, always below the threshold) and the number of completed bars
# (``closed``). Any run of bins therefore reduces to a small transition table (``effect``) with one
# end state per starting ``waiting`` value. Tables are composed block by block, so no task processes
# more than one block of bins.


def _make_merge_state(pending: Column, closed_bars: Column) -> Column:
    return struct(
        pending.cast("int").alias("waiting"), closed_bars.cast("bigint").alias("closed")
    )


def _map_start_states(
    transition_fn: Callable[[Column], Column], min_people: int
) -> Column:
    return transform(sequence(lit(0), lit(min_people - 1)), transition_fn)


def _apply_transitions(initial_state: Column, transitions: Column) -> Column:
    def apply_transition(acc: Column, transition: Column) -> Column:
        step = transition[acc["waiting"]]
        return _make_merge_state(step["waiting"], acc["closed"] + step["closed"])

    return aggregate(transitions, initial_state, apply_transition)


def _with_prefix_state(
    steps: DataFrame, last_position: int, min_people: int
) -> DataFrame:
    """Add ``before``, the state after applying all steps with a lower ``position``."""
    steps = steps.withColumn("block", shiftright("position", BLOCK_BITS))
    last_block = last_position >> BLOCK_BITS
    if last_block == 0:
        seeded_steps = steps.withColumn("before", _make_merge_state(lit(0), lit(0)))
    else:
        sorted_transitions = sort_array(collect_list(struct("position", "effect")))[
            "effect"
        ]
        blocks = steps.groupBy("block").agg(sorted_transitions.alias("effects"))
        block_transition = _map_start_states(
            lambda pending: _apply_transitions(
                _make_merge_state(pending, lit(0)), col("effects")
            ),
            min_people,
        )
        block_steps = blocks.select(
            col("block").alias("position"), block_transition.alias("effect")
        )
        block_start_states = _with_prefix_state(block_steps, last_block, min_people)
        seeded_steps = steps.join(
            block_start_states.selectExpr("position AS block", "before"), "block"
        )
    prefix_window = Window.partitionBy("block").orderBy("position")
    prefix_window = prefix_window.rowsBetween(Window.unboundedPreceding, -1)
    return seeded_steps.withColumn(
        "earlier", collect_list("effect").over(prefix_window)
    ).withColumn("before", _apply_transitions(col("before"), col("earlier")))
