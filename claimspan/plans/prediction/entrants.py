"""Train a model on first-week features and use it to score new entrant cohorts."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from claimspan import study
from claimspan.models.logistic import Formula, Logistic
from claimspan.models.training import (
    Features,
    InsufficientTrainingDataError,
    TrainingSet,
)
from claimspan.operators.evaluation import SCORE, is_in_top_share, rank_scores
from claimspan.operators.features import FeatureSpec, standardize
from claimspan.plans.features.model_table import build_spells_with_spending
from claimspan.plans.inputs import with_annual_wages
from claimspan.runtime import checkpoint, new_folder, create_small_dataframe
from claimspan.sources.csv_files import write_reports
from claimspan.sources.tables import Source, Table
from claimspan.sources.warehouse import Warehouse

# Single-row table with all parameters needed for scoring. Contains no person-level data.
ENTRY_MODEL = Table(
    "entry_model",
    {
        "categories": "array<struct<name: string, levels: array<string>>>",
        "numbers": "array<string>",
        "weights": "array<double>",
        "wage_means": "array<struct<education: string, mean: double>>",
    },
)
SCORES_SCHEMA = (
    f"ssn_id bigint, byr_start_week date, unseen_levels int, {SCORE} double, score_rank bigint,"
    " selected boolean"
)
FIRST_WEEK_SPEC = FeatureSpec(pay="first")


def _build_entrant_features(
    spark: SparkSession, source: Source, spec: FeatureSpec, entry_weeks: Sequence[date]
) -> DataFrame:
    cohort_spec = replace(spec, cohorts={"entrants": entry_weeks})
    return with_annual_wages(
        build_spells_with_spending(spark, source, cohort_spec), source, spec.wage_year
    )


def _impute_and_standardize(
    entrants: DataFrame, spec: FeatureSpec, wage_means: Sequence[tuple]
) -> DataFrame:
    """Impute missing wages with the training means, then standardise within the cohort."""
    fill_exprs = [
        when(col("education") == education, mean) for education, mean in wage_means
    ]
    imputed = entrants.withColumn(
        spec.wages, coalesce(col(spec.wages).cast("double"), *fill_exprs)
    )
    return standardize(imputed, spec.numbers, ["cohort"])


def train_entry_model(
    spark: SparkSession,
    source: Source,
    model: str,
    *,
    entry_weeks: Sequence[date] = study.SPRING_ENTRY_WEEKS,
    spec: FeatureSpec = FIRST_WEEK_SPEC,
) -> DataFrame:
    """Fit a logistic regression on a historical cohort's first-week features.

    Saves the model to the ``model`` directory and returns the fit summary.
    """
    entrants = _build_entrant_features(spark, source, spec, entry_weeks)
    mean_wage = F.sum(spec.wages).cast("double") / count(spec.wages)
    earners = entrants.dropna(subset=spec.wages)
    wage_means = sorted(
        map(tuple, earners.groupBy("education").agg(mean_wage).collect())
    )
    training = TrainingSet.of(
        _impute_and_standardize(entrants, spec, wage_means), spec.scaled_numbers
    )
    fitted_model = Logistic.fit(training.with_both_labels())
    model_params = {
        "categories": list(training.features.levels.items()),
        "numbers": training.features.numbers,
        "weights": fitted_model.formula.weights,
        "wage_means": wage_means,
    }
    Warehouse(spark, model).replace(
        ENTRY_MODEL, create_small_dataframe(spark, [model_params], ENTRY_MODEL.schema)
    )
    return fitted_model.summary()


def score_entrants(
    spark: SparkSession,
    source: Source,
    model: str,
    output: str | None = None,
    *,
    entry_weeks: Sequence[date] = study.LATEST_ENTRY_WEEKS,
    share: float = study.OUTREACH_FRACTION,
    spec: FeatureSpec = FIRST_WEEK_SPEC,
) -> DataFrame:
    """Score a cohort with a saved ``model`` and write the scores and the outreach selection.

    Runs inference only, so no labels or training data are required. ``spec`` must match the one
    used for training.
    """
    model_params = ENTRY_MODEL.read(spark, model).first()
    formula = Formula(
        Features(dict(model_params.categories), model_params.numbers),
        model_params.weights,
    )
    entrants = _build_entrant_features(spark, source, spec, entry_weeks).drop("label")
    unseen_levels = formula.features.unseen_levels().alias("unseen_levels")
    scored = formula.score(
        _impute_and_standardize(entrants, spec, model_params.wage_means)
    )
    scores = checkpoint(scored.select("ssn_id", "byr_start_week", unseen_levels, SCORE))
    ranked = rank_scores(scores, by=[]).select(
        *scores.columns,
        col("rank").alias("score_rank"),
        is_in_top_share(share).alias("selected"),
    )
    selected = ranked.filter("selected").select("ssn_id", "score_rank")
    write_reports(
        spark, output, {"entrant_scores": ranked, "selected_entrants": selected}
    )
    return ranked


def score_new_entrants(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    entry_weeks: Sequence[date] = study.LATEST_ENTRY_WEEKS,
    share: float = study.OUTREACH_FRACTION,
) -> DataFrame:
    """Train and save the first-week model, then score the latest entrants to select for outreach.

    Returns an empty DataFrame unless the training cohort contains both classes.
    """
    output = output or new_folder(spark, "entrants")
    try:
        train_entry_model(spark, source, output)
    except InsufficientTrainingDataError:
        return create_small_dataframe(spark, [], SCORES_SCHEMA)
    return score_entrants(
        spark, source, output, output, entry_weeks=entry_weeks, share=share
    )
