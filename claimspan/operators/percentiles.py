"""Exact percentiles by selection, without fully sorting a group or holding it in memory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    floor,
    lit,
    log1p,
    map_from_entries,
    signum,
    struct,
)

from claimspan.functions.measures import nan_to_null
from claimspan.operators.ranking import SLICE, assign_slices, compute_slice_offsets
from claimspan.runtime import broadcast_if_small, checkpoint

# Values are binned into log-scale bands with a relative width of about 0.1%.
BANDS_PER_LOG_UNIT = 1000


def compute_exact_percentiles(
    df: DataFrame,
    value_col: str,
    probabilities: Sequence[float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return each group's ``value_count`` and a ``percentiles`` map from probability to value.

    Probability p interpolates linearly at position 1 + (n - 1)p of the n sorted non-null values.
    Equal values are pre-aggregated, so ties add no cost. Per-band counts then identify the few
    bands that contain the target positions, and only their values are sorted.
    """
    values = df.select(*by, nan_to_null(col(value_col).cast("double")).alias("_value"))
    value_counts = checkpoint(
        values.dropna(subset="_value").groupBy(*by, "_value").count()
    )
    band = floor(signum("_value") * log1p(F.abs("_value")) * BANDS_PER_LOG_UNIT)
    banded = assign_slices(value_counts, band, by)

    target_bands = (
        compute_slice_offsets(banded, col("count"), by)
        .withColumn("_share", explode(lit(sorted(map(float, set(probabilities))))))
        .withColumn("_index", expr("(_total - 1) * _share"))
        .filter("ceil(_index) >= _before AND floor(_index) < _before + _within")
    )
    band_window = Window.partitionBy(SLICE, "_share").orderBy("_value")
    candidates = banded.join(broadcast_if_small(target_bands), SLICE).withColumn(
        "_reached", col("_before") + F.sum("count").over(band_window)
    )
    interpolation_bounds = candidates.groupBy(*by, "_share", "_index", "_total").agg(
        expr("min(CASE WHEN _reached > floor(_index) THEN _value END) AS _low"),
        expr("min(CASE WHEN _reached > ceil(_index) THEN _value END) AS _high"),
    )
    percentile = expr("_low + (_index - floor(_index)) * (_high - _low)")
    return interpolation_bounds.groupBy(*by).agg(
        F.max("_total").alias("value_count"),
        map_from_entries(collect_list(struct("_share", percentile))).alias(
            "percentiles"
        ),
    )
