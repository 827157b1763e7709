"""Jobs to train, apply and explain logistic regression, decision tree and random forest models.

Each job builds the model table from ``source`` using ``spec``, unless ``model_table`` points to a
saved statewide or regional table. Labels from the later (test) cohort are never used for training.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from claimspan.functions.measures import classify
from claimspan.models import comparison, forest, logistic, tree, tree_size
from claimspan.models.forest import Forest
from claimspan.models.logistic import Logistic
from claimspan.models.permutation import permutation_importance
from claimspan.models.training import InsufficientTrainingDataError, TrainingSet
from claimspan.models.tree import Tree
from claimspan.operators import evaluation
from claimspan.operators.encoding import temporal_split
from claimspan.operators.evaluation import SCORE
from claimspan.operators.features import FeatureSpec
from claimspan.plans.features.model_table import (
    MODEL_TABLE,
    build_model_table,
    prepare_spells,
    read_model_table,
    build_regional_spells,
)
from claimspan.runtime import checkpoint, new_folder, create_small_dataframe
from claimspan.sources.csv_files import write_reports
from claimspan.sources.tables import Source
from claimspan.study import OUTREACH_FRACTION, SCORE_THRESHOLD, SEED


def prepare_train_test(
    spark: SparkSession, source: Source, spec: FeatureSpec, model_table: str | None
) -> tuple[TrainingSet, DataFrame]:
    """Return the earlier cohort as a training set and the later cohort as a test DataFrame."""
    if model_table:
        features_df = read_model_table(spark, model_table, spec)
    else:
        features_df = prepare_spells(spark, source, spec).scaled(spec)
    train_df, test_df = temporal_split(features_df)
    return TrainingSet.of(train_df, spec.scaled_numbers), test_df


def compare_models(
    spark: SparkSession,
    source: Source,
    *,
    models: Sequence[str] = tuple(comparison.MODELS),
    share: float = OUTREACH_FRACTION,
    seed: int = SEED,
    spec: FeatureSpec = FeatureSpec(),
    model_table: str | None = None,
) -> DataFrame:
    """Train the models on the saved model table and compare them at the outreach fraction."""
    if model_table is None:
        output = new_folder(spark, "features")
        build_model_table(spark, source, output, spec=spec)
        model_table = f"{output}/{MODEL_TABLE}"
    features_df = checkpoint(read_model_table(spark, model_table, spec))
    return comparison.compare(
        features_df, spec.scaled_numbers, models, share, seed
    ).drop("train_rows")


def regional_compare_models(
    spark: SparkSession,
    source: Source,
    *,
    models: Sequence[str] = tuple(comparison.MODELS),
    share: float = OUTREACH_FRACTION,
    seed: int = SEED,
    spec: FeatureSpec = FeatureSpec(),
    regions: Sequence[str] = (),
) -> DataFrame:
    """Train and compare the models separately for every region."""
    features_df = checkpoint(build_regional_spells(spark, source, spec, regions))
    return comparison.compare(
        features_df, spec.scaled_numbers, models, share, seed, by=["region"]
    )


def logistic_scores(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    threshold: float = SCORE_THRESHOLD,
    share: float = OUTREACH_FRACTION,
    seed: int = SEED,
    spec: FeatureSpec = FeatureSpec(),
    model_table: str | None = None,
) -> DataFrame:
    """Score and classify with logistic regression, and save the confusion matrix and baselines."""
    training, test_df = prepare_train_test(spark, source, spec, model_table)
    scores = checkpoint(
        Logistic.fit(training).score(test_df).select("ssn_id", "label", SCORE)
    )
    ranked = evaluation.rank_scores(scores, by=[])
    reports = {
        "logistic_confusion_matrix": evaluation.compute_confusion_matrices(
            scores, threshold, by=[]
        ),
        "logistic_baselines": evaluation.compare_precision_to_baselines(
            ranked, share, seed, by=[]
        ),
    }
    write_reports(spark, output, reports)
    return scores.withColumn("predict_label", classify(col(SCORE), threshold))


def logistic_coefficients(
    spark: SparkSession,
    source: Source,
    *,
    spec: FeatureSpec = FeatureSpec(),
    model_table: str | None = None,
) -> DataFrame:
    """Return the logistic regression coefficients and their significance statistics."""
    training, _ = prepare_train_test(spark, source, spec, model_table)
    return Logistic.fit(training).coefficients()


def logistic_fit_summary(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    spec: FeatureSpec = FeatureSpec(),
    model_table: str | None = None,
) -> DataFrame:
    """Report the regression's null and residual deviance, and save them with its coefficients.

    Returns an empty DataFrame and writes no files unless the training set contains both classes.
    """
    try:
        training, _ = prepare_train_test(spark, source, spec, model_table)
        fitted_model = Logistic.fit(training.with_both_labels())
    except InsufficientTrainingDataError:
        return create_small_dataframe(spark, [], logistic.SUMMARY_SCHEMA)
    summary = fitted_model.summary()
    reports = {
        "logistic_coefficients": fitted_model.coefficients(),
        "logistic_fit_summary": summary,
    }
    write_reports(spark, output, reports)
    return summary


def tree_scores(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    depth: int = tree.DEFAULT_DEPTH,
    seed: int = SEED,
    spec: FeatureSpec = FeatureSpec(),
    model_table: str | None = None,
) -> DataFrame:
    """Return decision tree scores with leaf statistics, and save the precision-recall curve."""
    training, test_df = prepare_train_test(spark, source, spec, model_table)
    scored = Tree.fit(training, seed, depth).score(test_df)
    scores = checkpoint(
        scored.select(
            "ssn_id", "label", "leaf_id", "leaf_rows", "leaf_positives", SCORE
        )
    )
    pr_curve = evaluation.compute_precision_recall(
        evaluation.rank_scores(scores, by=[]), by=[]
    )
    write_reports(spark, output, {"tree_precision_recall": pr_curve.drop("ssn_id")})
    return scores


def tree_nodes(
    spark: SparkSession,
    source: Source,
    *,
    depth: int = tree.DEFAULT_DEPTH,
    seed: int = SEED,
    spec: FeatureSpec = FeatureSpec(),
    model_table: str | None = None,
) -> DataFrame:
    """Return one row per decision tree node, with human-readable split conditions."""
    training, _ = prepare_train_test(spark, source, spec, model_table)
    return Tree.fit(training, seed, depth).node_table(spark)


def tree_complexity(
    spark: SparkSession,
    source: Source,
    *,
    folds: int = tree_size.FOLDS,
    depth: int = tree_size.UNPRUNED_DEPTH,
    seed: int = SEED,
    spec: FeatureSpec = FeatureSpec(),
    model_table: str | None = None,
) -> DataFrame:
    """Select the tree size using the training and cross-validation error per number of splits."""
    training, _ = prepare_train_test(spark, source, spec, model_table)
    return tree_size.cross_validate_tree_sizes(training, folds, seed, depth)


def forest_scores(
    spark: SparkSession,
    source: Source,
    *,
    depth: int = forest.DEFAULT_DEPTH,
    seed: int = SEED,
    spec: FeatureSpec = FeatureSpec(),
    model_table: str | None = None,
) -> DataFrame:
    """Score and rank the test cohort with a random forest of 500 trees."""
    training, test_df = prepare_train_test(spark, source, spec, model_table)
    scored = Forest.fit(training, seed, depth).score(test_df)
    scores = checkpoint(scored.select("ssn_id", "label", SCORE))
    return evaluation.rank_scores(scores, by=[]).selectExpr(
        *scores.columns, "rank AS score_rank"
    )


def forest_importance(
    spark: SparkSession,
    source: Source,
    *,
    depth: int = forest.DEFAULT_DEPTH,
    seed: int = SEED,
    spec: FeatureSpec = FeatureSpec(),
    model_table: str | None = None,
) -> DataFrame:
    """Rank the random forest's features by impurity-based importance."""
    training, _ = prepare_train_test(spark, source, spec, model_table)
    return Forest.fit(training, seed, depth).importances(spark)


def forest_permutation_importance(
    spark: SparkSession,
    source: Source,
    *,
    depth: int = forest.DEFAULT_DEPTH,
    seed: int = SEED,
    spec: FeatureSpec = FeatureSpec(),
    model_table: str | None = None,
) -> DataFrame:
    """Compute the increase in the random forest's test error when each feature is permuted."""
    training, test_df = prepare_train_test(spark, source, spec, model_table)
    return permutation_importance(
        Forest.fit(training, seed, depth), test_df, training.features.names, seed
    )
