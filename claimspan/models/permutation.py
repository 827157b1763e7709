"""Permutation importance: the increase in held-out error when a feature's values are shuffled."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    avg,
    col,
    explode,
    expr,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)

from claimspan.functions.measures import seeded_hash
from claimspan.models.comparison import Predictor
from claimspan.operators.evaluation import SCORE
from claimspan.operators.ranking import with_rank
from claimspan.runtime import checkpoint, repartition_across_cores
from claimspan.study import SEED


def permutation_importance(
    model: Predictor, df: DataFrame, features: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Compare the mean squared error after permuting each feature with the baseline error.

    Rows are randomly ordered and their values cyclically shifted by one row, so permuting all
    features takes one sort and one join. All variants of a row are then scored in one pass.
    The baseline score is reused wherever the permutation leaves a value unchanged.
    """
    ranked_df = with_rank(df, [seeded_hash(seed, "ssn_id"), "ssn_id"])
    shifted_df = ranked_df.select(
        expr("rank % group_rows + 1 AS rank"), struct(*features).alias("_lent")
    )
    permuted_cols = {
        x: expr(f"if(feature <=> '{x}', _lent.{x}, {x})") for x in features
    }
    variant_names = lit([*features, None])
    changed_exprs = [f"if(_lent.{x} <=> {x}, NULL, '{x}')" for x in features]
    variants_df = (
        repartition_across_cores(ranked_df, "rank")
        .join(shifted_df.hint("merge"), "rank")
        .withColumn(
            "_changed", expr(f"array_compact(array({', '.join(changed_exprs)}))")
        )
        .withColumn(
            "feature", explode(array_append("_changed", lit(None).cast("string")))
        )
        .withColumns(permuted_cols)
    )
    unchanged = array_except(variant_names, "_changed")
    covered_features = when(isnull("feature"), unchanged).otherwise(array("feature"))
    squared_error = ((col(SCORE) - col("label")) ** 2).alias("error")
    scored_df = model.score(variants_df).select(
        covered_features.alias("_for"), squared_error
    )
    by_feature = scored_df.select(explode("_for").alias("feature"), "error").groupBy(
        "feature"
    )
    mse_df = checkpoint(by_feature.agg(avg("error").alias("shuffled_error")))
    baseline_mse = mse_df.filter("feature IS NULL").select("shuffled_error").scalar()
    return (
        mse_df.dropna(subset="feature")
        .withColumn("unshuffled_error", baseline_mse)
        .withColumn(
            "increase_pct", try_divide("shuffled_error", "unshuffled_error") - 1
        )
    )
