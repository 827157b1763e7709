"""Temporal train/test splitting of spells and dummy encoding of categorical features."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    map_from_entries,
    sort_array,
    struct,
    when,
)

from claimspan.operators.features import CATEGORIES
from claimspan.runtime import broadcast_if_small
from claimspan.study import TEST_COHORT, TRAIN_COHORT


def split_label(
    train_cohort: str = TRAIN_COHORT, test_cohort: str = TEST_COHORT
) -> Column:
    """Label a row ``train`` or ``test`` by its cohort, or null for any other cohort."""
    return when(col("cohort") == train_cohort, "train").when(
        col("cohort") == test_cohort, "test"
    )


def temporal_split(
    spells: DataFrame, train_cohort: str = TRAIN_COHORT, test_cohort: str = TEST_COHORT
) -> tuple[DataFrame, DataFrame]:
    """Split spells into a training set (earlier cohort) and a test set (later cohort)."""
    return spells.filter(col("cohort") == train_cohort), spells.filter(
        col("cohort") == test_cohort
    )


def unpivot_levels(
    df: DataFrame, variables: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``variables`` into ``variable`` and string ``level`` columns, keeping ``id_cols``."""
    as_strings = df.selectExpr(
        *id_cols, *(f"string({name}) AS {name}" for name in variables)
    )
    return as_strings.unpivot(list(id_cols), list(variables), "variable", "level")


def encode_dummies(
    spells: DataFrame, key: Sequence[str], categorical_cols: Sequence[str] = CATEGORIES
) -> DataFrame:
    """List each row's active dummy variables, using levels fitted on the training split.

    Each variable's first level is dropped as the reference level. A level not seen in training
    sets no dummy and is counted in ``unseen_levels``. ``spells`` is scanned twice.
    """
    train_levels = unpivot_levels(
        spells.filter("split = 'train'"), categorical_cols
    ).distinct()
    is_base = col("level") == F.min("level").over(Window.partitionBy("variable"))
    levels = broadcast_if_small(train_levels.withColumn("is_base", is_base))
    dummy_name = when(~col("is_base"), concat_ws("=", "variable", "level"))
    return (
        unpivot_levels(spells, categorical_cols, key)
        .join(levels, ["variable", "level"], "left")
        .groupBy(*key)
        .agg(
            sort_array(collect_list(dummy_name)).alias("ones"),
            count_if(isnull("is_base")).cast("int").alias("unseen_levels"),
        )
        .withColumn("dummy_total", levels.agg(count(dummy_name).cast("int")).scalar())
    )


def count_levels(spells: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Count each dummy's ``ones`` and ``zeros`` per ``split``, including levels absent from it."""
    counts = (
        unpivot_levels(spells, variables, ["split"])
        .groupBy("variable", "level", "split")
        .count()
    )
    level_counts = counts.groupBy("variable", "level").agg(
        map_from_entries(collect_list(struct("split", "count"))).alias("per_split")
    )
    split_counts = level_counts.select(
        explode(lit(["train", "test"])).alias("split"), "variable", "level", "per_split"
    ).withColumn("ones", expr("coalesce(per_split[split], 0)"))
    split_size = F.sum("ones").over(Window.partitionBy("split", "variable"))
    return (
        split_counts.withColumn("zeros", split_size - col("ones"))
        .filter("ones + zeros > 0")
        .drop("per_split")
    )


def variable_counts(spells: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Count non-null (``rows_with``) and null (``rows_without``) values per split and variable."""
    wide_counts = spells.groupBy("split").agg(
        count("*").alias("_rows"), *(count(name).alias(name) for name in variables)
    )
    long_counts = wide_counts.unpivot(
        ["split", "_rows"], list(variables), "variable", "rows_with"
    )
    return long_counts.selectExpr(
        "split", "variable", "rows_with", "_rows - rows_with AS rows_without"
    )
