"""Train and save decision tree and random forest models, then load them for batch scoring."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from claimspan.models.forest import Forest
from claimspan.models.saved import SavedModel, save_model
from claimspan.models.training import InsufficientTrainingDataError, TrainingSet
from claimspan.models.tree import Tree
from claimspan.operators.evaluation import SCORE, is_in_top_share, rank_scores
from claimspan.operators.features import FeatureSpec
from claimspan.operators.keys import union_by_name
from claimspan.plans.prediction.models import prepare_train_test
from claimspan.runtime import (
    checkpoint,
    new_folder,
    run_concurrently,
    create_small_dataframe,
)
from claimspan.sources.csv_files import read_csv_as_strings, write_reports
from claimspan.sources.tables import Source, require_columns
from claimspan.study import OUTREACH_FRACTION, SEED

MODEL_CLASSES = {"DT": Tree, "RF": Forest}
SCORES_SCHEMA = (
    "model string, ssn_id bigint, label int, unseen_levels int, score_before_save double,"
    f" {SCORE} double, score_rank bigint, selected boolean"
)


def _fit_and_save(
    training: TrainingSet, kind: str, folder: str, seed: int
) -> tuple[Tree | Forest, str]:
    fitted_model = MODEL_CLASSES[kind].fit(training, seed)
    metadata = {"model": kind, "seed": seed, "training_rows": training.size}
    return fitted_model, save_model(
        training.rows.sparkSession, fitted_model, f"{folder}/{kind}", **metadata
    )


def train_models(
    spark: SparkSession,
    source: Source,
    folder: str,
    *,
    models: Sequence[str] = tuple(MODEL_CLASSES),
    seed: int = SEED,
    spec: FeatureSpec = FeatureSpec(),
    model_table: str | None = None,
) -> DataFrame:
    """Fit the requested models on the earlier cohort and save each by name under ``folder``.

    Returns the path of each new model version. The cohort must contain both classes.
    """
    training = prepare_train_test(spark, source, spec, model_table)[
        0
    ].with_both_labels()
    results = run_concurrently(
        spark, [partial(_fit_and_save, training, kind, folder, seed) for kind in models]
    )
    model_paths = [
        {"model": kind, "saved_as": path} for kind, (_, path) in zip(models, results)
    ]
    return create_small_dataframe(spark, model_paths, "model string, saved_as string")


def score_and_select_top(
    model: str,
    features_df: DataFrame,
    share: float = OUTREACH_FRACTION,
    output: str | None = None,
) -> DataFrame:
    """Score ``features_df`` with a saved ``model``; write the scores and the top ``share`` of rows.

    Runs inference only, so no labels are required. Returns the non-feature columns plus
    ``unseen_levels``, ``predict_score``, ``score_rank`` and ``selected``. Ties are broken by
    ``ssn_id``.
    """
    require_columns(features_df, ["ssn_id"], "the table of features")
    loaded_model = SavedModel.load(features_df.sparkSession, model)
    scores = checkpoint(
        loaded_model.score(features_df).drop(*loaded_model.features.names)
    )
    ranked = rank_scores(scores, by=[]).select(
        *scores.columns,
        col("rank").alias("score_rank"),
        is_in_top_share(share).alias("selected"),
    )
    reports = {
        "scores": ranked.select(
            "ssn_id", "unseen_levels", SCORE, "score_rank", "selected"
        ),
        "selected": ranked.filter("selected").select("ssn_id", "score_rank"),
    }
    write_reports(features_df.sparkSession, output, reports)
    return ranked


def score_cohort(
    spark: SparkSession,
    model: str,
    features: str,
    output: str | None = None,
    *,
    cohort: str | None = None,
    share: float = OUTREACH_FRACTION,
) -> DataFrame:
    """Score a CSV feature table with a saved ``model`` and select the top ``share`` for outreach.

    ``features`` is the path to a saved model table or any file with the model's input columns. If
    it contains multiple cohorts, pass ``cohort`` to filter to one.
    """
    raw_df = read_csv_as_strings(spark, features)
    require_columns(raw_df, ["ssn_id", "cohort"] if cohort else ["ssn_id"], features)
    if cohort:
        raw_df = raw_df.filter(col("cohort") == cohort)
    features_df = raw_df.withColumn("ssn_id", col("ssn_id").cast("bigint"))
    return score_and_select_top(model, features_df, share, output)


def score_saved_models(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    share: float = OUTREACH_FRACTION,
    seed: int = SEED,
    spec: FeatureSpec = FeatureSpec(),
    model_table: str | None = None,
) -> DataFrame:
    """Train, save and reload the tree and forest models, then select claimants for outreach.

    ``score_before_save`` is the in-memory model's score, used to verify that serialisation is
    lossless. Returns an empty DataFrame unless the training cohort contains both classes.
    """
    output, empty_df = output or new_folder(spark, "models"), create_small_dataframe(
        spark, [], SCORES_SCHEMA
    )
    try:
        training, test_df = prepare_train_test(spark, source, spec, model_table)
        training.with_both_labels()
    except InsufficientTrainingDataError:
        return empty_df

    def fit_save_and_score(kind: str) -> DataFrame:
        fitted_model, model_path = _fit_and_save(training, kind, output, seed)
        scored = fitted_model.score(test_df).withColumnRenamed(
            SCORE, "score_before_save"
        )
        ranked = score_and_select_top(model_path, scored, share, f"{output}/{kind}")
        return ranked.withColumn("model", lit(kind)).select(*empty_df.columns)

    test_df = checkpoint(test_df.select("ssn_id", "label", *training.features.names))
    return union_by_name(
        run_concurrently(
            spark, [partial(fit_save_and_score, kind) for kind in MODEL_CLASSES]
        )
    )
