"""Data-parallel training with distributed parameter averaging."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def average_fits(
    shards: GroupedData, fit: Callable[[pa.Table], np.ndarray], n_weights: int
) -> np.ndarray:
    """Run ``fit`` on each shard and average the model weights, weighted by shard row count.

    Returns zeros if there are no shards. Only the aggregate is collected to the driver, regardless
    of the shard count. Sums use decimals, which are order-independent, so results are reproducible.
    """

    def fit_shard(shard: pa.Table) -> pa.Table:
        values = np.append(fit(shard), 1).astype(float) * len(shard)
        indices = np.flatnonzero(values)
        return pa.table({"place": indices, "value": values[indices]})

    weights_df = shards.applyInArrow(fit_shard, "place long, value double")
    total = F.sum(col("value").cast("decimal(18, 9)")).cast("double").alias("total")
    totals = weights_df.groupBy("place").agg(total).toArrow()
    sums = np.zeros(n_weights + 1)
    sums[totals["place"].to_numpy()] = totals["total"].to_numpy()
    return sums[:-1] / max(sums[-1], 1)
