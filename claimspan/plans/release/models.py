"""Build disclosure-safe model exports and the supporting counts required for their release."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    least,
    lit,
    min_by,
    try_divide,
    when,
)

from claimspan.models.logistic import INTERCEPT, Logistic
from claimspan.models.training import InsufficientTrainingDataError, TrainingSet
from claimspan.operators.disclosure import mask_small_cells
from claimspan.operators.encoding import (
    count_levels,
    split_label,
    temporal_split,
    variable_counts,
)
from claimspan.operators.evaluation import SCORE, is_in_top_share, rank_scores
from claimspan.operators.features import CATEGORIES, FeatureSpec
from claimspan.operators.histograms import bin_scores
from claimspan.operators.keys import union_by_name
from claimspan.plans.features.model_table import (
    build_spells_with_spending,
    prepare_spells,
)
from claimspan.plans.release.exports import Export, write_exports
from claimspan.runtime import (
    checkpoint,
    checkpoint_concurrently,
    run_concurrently,
    create_small_dataframe,
)
from claimspan.sources.tables import Source
from claimspan.study import MIN_CELL_SIZE

SCORE_BINS = 50
TOP_DECILE = 0.1
PACKAGE_SCHEMA = (
    "section string, split string, item string, rows_with bigint, rows_without bigint,"
    " people bigint, value double"
)

_STATISTICS = ["estimate", "std_error", "z_value", "p_value"]
_DUMMY_NAME_EXPR = "concat_ws('=', variable, level)"


def _count_dummies(spells: DataFrame) -> DataFrame:
    return count_levels(
        spells.withColumn("split", split_label()), [*CATEGORIES, "label"]
    )


def mask_unsafe_terms(
    terms: DataFrame, dummy_counts: DataFrame, min_people: int
) -> DataFrame:
    """Return each term's statistics and sample size (``people``), masking both for small samples.

    A dummy contrasts its level with the category's reference level, so its sample size is the
    minimum of its count of ones, its count of zeros and the reference level's count. The intercept
    represents all reference levels and uses the smallest of their counts. Numeric features use the
    training row count.
    """
    levels = dummy_counts.filter("split = 'train' AND ones > 0 AND variable <> 'label'")
    reference_count = min_by("ones", "level").over(Window.partitionBy("variable"))
    levels = levels.withColumn("base", reference_count)
    dummy_sizes = levels.selectExpr(
        f"{_DUMMY_NAME_EXPR} AS term", "least(ones, zeros, base) AS fewest"
    )
    intercept_size = levels.select(
        lit(INTERCEPT).alias("term"), F.min("base").alias("fewest")
    )
    terms_with_sizes = terms.join(
        dummy_sizes.union(intercept_size), "term", "left"
    ).select("term", *_STATISTICS, coalesce("fewest", "train_rows").alias("people"))
    return mask_small_cells(terms_with_sizes, _STATISTICS, min_people, count="people")


def _build_terms_export(
    name: str, fitted_model: Logistic, dummy_counts: DataFrame, min_people: int
) -> Export:
    masked = checkpoint(
        mask_unsafe_terms(fitted_model.coefficients(), dummy_counts, min_people)
    )
    return Export(name, masked, ["term"], _STATISTICS, ["people"], support=dummy_counts)


def _build_histogram_export(scores: DataFrame, min_people: int) -> Export:
    bins = checkpoint(bin_scores(scores, SCORE, SCORE_BINS, ["split"]))
    masked = mask_small_cells(bins, min_units=min_people, count="people")
    return Export(
        "score_histogram", masked, ["bin", "lower_edge"], ["people"], ["people"], bins
    )


def _build_precision_export(scores: DataFrame, min_people: int) -> Export:
    is_top_decile = is_in_top_share(TOP_DECILE)
    is_positive = col("label") == 1
    counts = checkpoint(
        rank_scores(scores, by=[])
        .groupBy("split")
        .agg(
            count_if(is_top_decile & is_positive).alias("hits"),
            count_if(is_top_decile).alias("covered"),
        )
    )
    false_positives = col("covered") - col("hits")
    supporting_count = when(~false_positives.between(1, min_people - 1), col("hits"))
    metrics = counts.withColumns(
        {
            "people": supporting_count,
            "misses": false_positives,
            "precision": try_divide("hits", "covered"),
        }
    )
    masked = mask_small_cells(metrics, ["precision"], min_people, count="people")
    return Export(
        "precision", masked, ["split"], ["precision"], ["people"], counts, ["misses"]
    )


def _build_supporting_counts(
    features_df: DataFrame, spec: FeatureSpec
) -> list[DataFrame]:
    """Return variable coverage counts and dummy counts for the train and test splits."""
    variables = ["label", *CATEGORIES, *spec.scaled_numbers]
    coverage_counts = variable_counts(
        features_df.withColumn("split", split_label()), variables
    )
    return checkpoint_concurrently(coverage_counts, _count_dummies(features_df))


def dummy_counts(
    spark: SparkSession,
    source: Source,
    *,
    min_people: int = MIN_CELL_SIZE,
    spec: FeatureSpec = FeatureSpec(),
) -> DataFrame:
    """Count each dummy variable's zeros and ones in both cohorts to support a model release."""
    counts = _count_dummies(build_spells_with_spending(spark, source, spec))
    return counts.withColumn("releasable", least("ones", "zeros") >= min_people)


def logistic_release(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    min_people: int = MIN_CELL_SIZE,
    spec: FeatureSpec = FeatureSpec(),
) -> DataFrame:
    """Export the logistic regression coefficients, masking terms below the minimum sample size."""
    features_df = prepare_spells(spark, source, spec).scaled(spec)
    train_df, _ = temporal_split(features_df)
    coverage_counts, level_counts = _build_supporting_counts(features_df, spec)
    fitted_model = Logistic.fit(TrainingSet.of(train_df, spec.scaled_numbers))
    export = _build_terms_export(
        "logistic_terms", fitted_model, level_counts, min_people
    )
    write_exports(
        spark, output, [export], min_people, {"variable_counts": coverage_counts}
    )
    return export.rows


def _build_model_exports(
    features_df: DataFrame, level_counts: DataFrame, spec: FeatureSpec, min_people: int
) -> list[Export]:
    """Build the coefficient, histogram and precision exports from a single fitted model.

    Returns an empty list if there are no training rows.
    """
    train_df, test_df = temporal_split(features_df)
    try:
        fitted_model = Logistic.fit(TrainingSet.of(train_df, spec.scaled_numbers))
    except InsufficientTrainingDataError:
        return []
    scored = fitted_model.score(test_df).select(
        split_label().alias("split"), "ssn_id", "label", SCORE
    )
    scores = checkpoint(scored)
    return run_concurrently(
        features_df.sparkSession,
        [
            lambda: _build_terms_export(
                "coefficients", fitted_model, level_counts, min_people
            ),
            lambda: _build_histogram_export(scores, min_people),
            lambda: _build_precision_export(scores, min_people),
        ],
    )


def model_release_package(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    min_people: int = MIN_CELL_SIZE,
    spec: FeatureSpec = FeatureSpec(),
) -> DataFrame:
    """Assemble a model's export request: coefficients, score histogram, precision and counts.

    Returns one row per exported value and per supporting count. Supporting counts are never masked.
    """
    features_df = prepare_spells(spark, source, spec).scaled(spec)
    coverage_counts, level_counts = _build_supporting_counts(features_df, spec)
    exports = _build_model_exports(features_df, level_counts, spec, min_people)
    write_exports(
        spark, output, exports, min_people, {"variable_counts": coverage_counts}
    )

    sections = {"variable_counts": coverage_counts, "dummy_counts": level_counts}
    sections |= {export.name: export.rows for export in exports}
    select_exprs = {
        "variable_counts": ["split", "variable AS item", "rows_with", "rows_without"],
        "dummy_counts": [
            "split",
            f"{_DUMMY_NAME_EXPR} AS item",
            "ones AS rows_with",
            "zeros AS rows_without",
        ],
        "coefficients": [
            "'train' AS split",
            "term AS item",
            "people",
            "estimate AS value",
        ],
        "score_histogram": ["split", "string(bin) AS item", "people"],
        "precision": ["split", "'top_tenth' AS item", "people", "precision AS value"],
    }
    section_dfs = [
        sections[name].selectExpr(f"'{name}' AS section", *select_exprs[name])
        for name in sections
    ]
    return union_by_name(
        [create_small_dataframe(spark, [], PACKAGE_SCHEMA), *section_dfs]
    )
