"""Unpenalised logistic regression with dummy-coded categorical features and significance tests."""

import json
import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.ml.feature import Interaction, OneHotEncoder, VectorAssembler
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, expr, lit

from claimspan.models.training import Features, TrainingSet, index_column
from claimspan.operators.evaluation import SCORE
from claimspan.runtime import checkpoint, create_small_dataframe

log = logging.getLogger(__name__)

INTERCEPT = "(Intercept)"
COEFFICIENT_SCHEMA = (
    "term string, estimate double, std_error double, z_value double, p_value double,"
    " train_rows bigint, deviance double, aic double"
)
SUMMARY_SCHEMA = (
    "train_rows bigint, positives bigint, null_deviance double, df_null bigint,"
    " estimated_terms int, df_residual bigint, deviance double, aic double, converged boolean"
)

# A term is collinear if earlier terms explain all but this fraction of its sum of squares.
COLLINEARITY_TOLERANCE = 1e-10

# The fit has converged once a step's predicted relative decrease in deviance is below this value.
DEVIANCE_TOLERANCE = 1e-8
MAX_PASSES = 100


def _dummy_levels(features: Features) -> dict[str, Sequence[str]]:
    return {name: levels for name, levels in features.levels.items() if len(levels) > 1}


def term_names(features: Features) -> list[str | None]:
    """List the intercept, dummy and numeric terms, with None for each reference (first) level."""
    names = [INTERCEPT]
    for category, (_, *non_reference_levels) in _dummy_levels(features).items():
        names += [None, *(f"{category}={level}" for level in non_reference_levels)]
    return [*names, *features.numbers]


def with_terms(df: DataFrame, features: Features) -> DataFrame:
    """Add the sparse vector column ``terms``, in the order of ``term_names``."""
    encoded_df = features.indexed(df).withColumn("_one", lit(1.0))
    index_cols = [index_column(name) for name in _dummy_levels(features)]
    dummy_cols = [f"{index_col}_dummies" for index_col in index_cols]
    if index_cols:
        encoder = OneHotEncoder(
            inputCols=index_cols, outputCols=dummy_cols, dropLast=False
        )
        encoded_df = encoder.fit(encoded_df).transform(encoded_df)
    assembler = VectorAssembler(
        inputCols=["_one", *dummy_cols, *features.numbers], outputCol="terms"
    )
    return assembler.transform(encoded_df)


def gram_matrix(df: DataFrame, vector_col: str, size: int) -> np.ndarray:
    """Compute the ``size`` x ``size`` Gram matrix X'X of a vector column on the executors."""
    matrix = RowMatrix(
        MLUtils.convertVectorColumnsFromML(df.select(vector_col)), numCols=size
    )
    return matrix.computeGramianMatrix().toArray()


def independent_terms(gram: np.ndarray, candidates: Sequence[int]) -> list[int]:
    """Given X'X, return the indices of candidates that are linearly independent of earlier ones."""
    residual, independent = gram.copy(), []
    for term in candidates:
        if residual[term, term] > COLLINEARITY_TOLERANCE * gram[term, term]:
            independent.append(term)
            cholesky_col = residual[:, term] / math.sqrt(residual[term, term])
            residual -= np.outer(cholesky_col, cholesky_col)
    return independent


@dataclass(frozen=True)
class Formula:
    """Scoring parameters: one weight per entry of ``term_names``, with 0 for omitted terms."""

    features: Features
    weights: Sequence[float]

    def log_odds(self) -> Column:
        """Build the linear predictor expression for the output of ``Features.indexed``."""
        term_exprs, offset = ["w[0]"], 1
        for category, levels in _dummy_levels(self.features).items():
            term_exprs.append(f"w[{offset} + int({index_column(category)})]")
            offset += len(levels)
        for index, numeric_col in enumerate(self.features.numbers, offset):
            term_exprs.append(f"w[{index}] * {numeric_col}")
        # Bind the weights as one constant so they are not inlined and generated code can be reused.
        weights_sql = (
            f"from_json('{json.dumps([list(self.weights)])}', 'array<array<double>>')"
        )
        return expr(f"transform({weights_sql}, w -> {' + '.join(term_exprs)})[0]")

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``predict_score``, the probability of label 1."""
        probability = (1 / (1 + exp(-self.log_odds()))).alias(SCORE)
        return self.features.indexed(df).select(*df.columns, probability)


class _LikelihoodState(NamedTuple):
    """The deviance, log-likelihood gradient (``slope``) and information matrix at ``weights``."""

    weights: np.ndarray
    deviance: float
    slope: np.ndarray
    information: np.ndarray


def _make_likelihood_fn(
    training: TrainingSet,
) -> Callable[[np.ndarray], _LikelihoodState]:
    """Return a function that evaluates the likelihood at given weights in one pass over the data.

    Each row's terms are scaled by its standard deviation, and its Pearson and deviance residuals
    are appended. The Gram matrix of those vectors contains everything needed for a Newton step.
    """
    features = training.features
    encoded_df = checkpoint(with_terms(training.rows, features).drop(*features.levels))
    scaler = Interaction(inputCols=["_deviation", "terms"], outputCol="_scaled")
    assembler = VectorAssembler(
        inputCols=["_scaled", "_pearson", "_residual"], outputCol="_row"
    )

    def evaluate(weights: np.ndarray) -> _LikelihoodState:
        margin = Formula(features, weights.tolist()).log_odds() * expr("2 * label - 1")
        df = encoded_df.select("terms", "label", margin.alias("m")).selectExpr(
            "terms",
            "0.5 / cosh(greatest(m, -200) / 2) AS _deviation",
            "(2 * label - 1) * exp(-greatest(m, -200) / 2) AS _pearson",
            "sqrt(2 * (greatest(-m, 0) + log1p(exp(-abs(m))))) AS _residual",
        )
        gram = gram_matrix(
            assembler.transform(scaler.transform(df)), "_row", len(weights) + 2
        )
        return _LikelihoodState(
            weights, float(gram[-1, -1]), gram[-2, :-2], gram[:-2, :-2]
        )

    return evaluate


def _covariance(state: _LikelihoodState, estimated: Sequence[int]) -> np.ndarray:
    """Return the inverse of the information matrix for the estimated terms.

    Terms that separate the classes make the matrix nearly singular. Clipping its eigenvalues gives
    those terms very large variances without distorting the others.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(
        state.information[np.ix_(estimated, estimated)]
    )
    eigenvalue_floor = np.finfo(float).eps * max(eigenvalues[-1], 1)
    return eigenvectors / np.maximum(eigenvalues, eigenvalue_floor) @ eigenvectors.T


@dataclass(frozen=True)
class Logistic:
    """A fitted logistic regression. ``estimated`` holds the indices of the estimable terms."""

    training: TrainingSet
    estimated: Sequence[int]
    optimum: _LikelihoodState
    converged: bool

    @classmethod
    def fit(cls, training: TrainingSet, max_passes: int = MAX_PASSES) -> "Logistic":
        """Fit by maximum likelihood, after dropping constant and collinear terms.

        Uses Newton's method with a backtracking line search: a step that would increase the
        deviance is halved, which prevents overshooting under class separation. If the fit has not
        converged after ``max_passes``, logs a warning and returns the best fit so far with
        ``converged=False``.
        """
        names = term_names(training.features)
        evaluate = _make_likelihood_fn(training)
        best = evaluate(np.zeros(len(names)))
        candidates = [index for index, name in enumerate(names) if name]
        estimated = independent_terms(best.information, candidates)
        step_size = 1.0
        for _ in range(max_passes):
            step = np.zeros(len(names))
            step[estimated] = _covariance(best, estimated) @ best.slope[estimated]
            tolerance = DEVIANCE_TOLERANCE * (best.deviance + 1)
            has_converged = step @ best.slope < tolerance
            trial = evaluate(best.weights + step_size * step)
            if trial.deviance < best.deviance + tolerance:
                best, step_size = trial, 1.0
            else:
                step_size /= 2
            if has_converged:
                return cls(training, estimated, best, converged=True)
        log.warning(
            "the logistic regression has not converged after %d passes", max_passes
        )
        return cls(training, estimated, best, converged=False)

    @property
    def formula(self) -> Formula:
        """The fitted scoring formula, which holds no reference to the training data."""
        return Formula(self.training.features, self.optimum.weights.tolist())

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``predict_score``, the fitted probability of label 1."""
        return self.formula.score(df)

    def coefficients(self) -> DataFrame:
        """Return one row per term with its Wald test. Dropped terms have null statistics."""
        names = term_names(self.training.features)
        estimates = self.optimum.weights[self.estimated]
        std_errors = np.sqrt(np.diag(_covariance(self.optimum, self.estimated)))
        stats = {
            names[index]: {
                "estimate": estimate,
                "std_error": std_error,
                "z_value": estimate / std_error,
                "p_value": math.erfc(abs(estimate / std_error) / math.sqrt(2)),
            }
            for index, estimate, std_error in zip(self.estimated, estimates, std_errors)
        }
        records = [
            {"term": term, **stats.get(term, {}), **self._fit()}
            for term in names
            if term
        ]
        return create_small_dataframe(
            self.training.rows.sparkSession, records, COEFFICIENT_SCHEMA
        )

    def summary(self) -> DataFrame:
        """Return a one-row summary comparing the fit with the intercept-only model."""
        row_count = self.training.size
        positives = self.training.positives
        class_counts = [count for count in [positives, row_count - positives] if count]
        record = {
            **self._fit(),
            "positives": positives,
            "null_deviance": -2
            * sum(n * math.log(n / row_count) for n in class_counts),
            "df_null": row_count - 1,
            "estimated_terms": len(self.estimated),
            "df_residual": row_count - len(self.estimated),
            "converged": self.converged,
        }
        return create_small_dataframe(
            self.training.rows.sparkSession, [record], SUMMARY_SCHEMA
        )

    def _fit(self) -> dict[str, float]:
        deviance = self.optimum.deviance
        aic = deviance + 2 * len(self.estimated)
        return {"train_rows": self.training.size, "deviance": deviance, "aic": aic}
