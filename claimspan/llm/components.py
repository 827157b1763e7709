"""Distributed connected components, computed without collecting the graph to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, ifnull, least

from claimspan.llm.joins import salted_lookup
from claimspan.runtime import checkpoint


def component_roots(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    Each row of ``edges_df`` connects a ``node`` to a ``lower`` one. Roots are omitted from the
    output. Each iteration picks a node's smallest neighbour as its parent, points the node at its
    grandparent (pointer jumping) and reattaches its other edges to their endpoints' parents. This
    halves long paths and never increases the edge count.
    """
    edges_df = checkpoint(edges_df.select("node", "lower").distinct())
    while True:
        parents_df = edges_df.groupBy("node").agg(F.min("lower").alias("parent"))
        joined_df = salted_lookup(
            edges_df, parents_df.toDF("lower", "above"), ["lower"], ["node"]
        )
        src = expr("if(lower = parent, node, parent)")
        dst = ifnull("above", "lower")
        has_changed = col("above").isNotNull() | (col("lower") != col("parent"))
        updated_df = checkpoint(
            joined_df.join(parents_df, "node")
            .groupBy(
                greatest(src, dst).alias("node"),
                least(src, dst).alias("lower"),
            )
            .agg(F.max(has_changed).alias("has_moved"))
        )
        edges_df = updated_df.filter("node != lower").drop("has_moved")
        if not updated_df.filter("has_moved").count():
            return edges_df.withColumnRenamed("lower", "root")
