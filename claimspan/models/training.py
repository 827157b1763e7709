"""Prepare training data for model fitting and learn the levels of its categorical features."""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, expr, from_json, greatest, lit

from claimspan.operators.encoding import unpivot_levels
from claimspan.operators.features import CATEGORIES, FeatureSpec
from claimspan.runtime import checkpoint

# Limits the levels collected to the driver, and hence the size of the regression's Gram matrices.
MAX_LEVELS = 4_000
MIN_TREE_BINS = 32

# Round numeric features so that trees never split on floating-point noise from summation order.
NUMBER_DIGITS = 9

# Keep partitions small because a forest stores 500 bootstrap weights per row. Split selection runs
# one task per partition regardless of row count, so a minimum is needed for parallelism.
PARTITION_ROWS = 50_000
MIN_PARTITIONS = 4


class InsufficientTrainingDataError(ValueError):
    """Raised when the training data is empty or contains only one class."""


def index_column(category: str) -> str:
    """Return the name of the level index column for a categorical feature."""
    return f"_{category}_index"


def settled_number(number: str) -> str:
    """Return a SQL expression that fills a numeric feature's nulls with 0 and rounds it."""
    return f"round(coalesce({number}, 0), {NUMBER_DIGITS})"


def _level_position(category: str, levels: Sequence[str]) -> Column:
    """Return the 1-based position of the row's level, or 0 if it was not seen in training."""
    known_levels = from_json(lit(json.dumps(list(levels))), "array<string>")
    return array_position(known_levels, col(category))


def _level_index(category: str, levels: Sequence[str]) -> Column:
    index = greatest(_level_position(category, levels) - 1.0, lit(0.0))
    nominal_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(levels)}}
    return index.alias(index_column(category), metadata=nominal_metadata)


@dataclass(frozen=True)
class Features:
    """Categorical features with their training levels in code point order, and numeric features."""

    levels: Mapping[str, Sequence[str]]
    numbers: Sequence[str]

    @property
    def names(self) -> list[str]:
        """The feature names, in the order used by ``as_vectors``."""
        return [*self.levels, *self.numbers]

    @property
    def tree_bins(self) -> int:
        """A ``maxBins`` value large enough for the highest-cardinality categorical feature."""
        return max(MIN_TREE_BINS, *map(len, self.levels.values()))

    @cached_property
    def _indexes(self) -> list[Column]:
        return [_level_index(name, levels) for name, levels in self.levels.items()]

    def unseen_levels(self) -> Column:
        """Count the categorical values in each row that were not seen in training."""
        positions = [
            _level_position(name, levels) for name, levels in self.levels.items()
        ]
        return sum((position == 0).cast("int") for position in positions)

    def indexed(self, df: DataFrame) -> DataFrame:
        """Impute and round numeric features, and add an ``index_column`` per categorical feature.

        Null numeric values are imputed as 0, the mean of a standardised feature. Levels not seen in
        training map to the feature's first level.
        """
        numeric_exprs = {name: expr(settled_number(name)) for name in self.numbers}
        return df.withColumns(numeric_exprs).select("*", *self._indexes)

    def as_vectors(self, df: DataFrame) -> DataFrame:
        """Add the ``features`` vector for trees, with one nominal entry per categorical feature."""
        input_cols = [*map(index_column, self.levels), *self.numbers]
        return VectorAssembler(inputCols=input_cols, outputCol="features").transform(
            self.indexed(df)
        )


@dataclass(frozen=True)
class TrainingSet:
    """Labelled rows, partitioned and sorted by ID so that seeded fits are reproducible."""

    rows: DataFrame
    features: Features
    size: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        numeric_cols: Sequence[str] = tuple(FeatureSpec().scaled_numbers),
        category_cols: Sequence[str] = CATEGORIES,
    ) -> "TrainingSet":
        """Learn the categorical levels in ``df`` and checkpoint its rows for iterative fitting."""
        counts_df = (
            unpivot_levels(df, category_cols).groupBy("variable", "level").count()
        )
        counts = counts_df.orderBy("level").limit(MAX_LEVELS + 1).collect()
        if not counts:
            raise InsufficientTrainingDataError("the training cohort has no rows")
        if len(counts) > MAX_LEVELS:
            raise ValueError(
                f"the categories have over {MAX_LEVELS} levels; group their codes"
            )
        levels = {
            c: [row.level for row in counts if row.variable == c] for c in category_cols
        }
        row_count = sum(row["count"] for row in counts) // len(category_cols)
        partitioned_df = (
            df.select(
                "ssn_id", col("label").cast("double"), *category_cols, *numeric_cols
            )
            .repartition(
                max(math.ceil(row_count / PARTITION_ROWS), MIN_PARTITIONS), "ssn_id"
            )
            .sortWithinPartitions("ssn_id")
        )
        return cls(
            checkpoint(partitioned_df), Features(levels, numeric_cols), row_count
        )

    @cached_property
    def positives(self) -> int:
        """The number of rows with label 1."""
        return self.rows.filter("label = 1").count()

    def with_both_labels(self) -> "TrainingSet":
        """Validate that both classes are present and return this training set."""
        if self.positives in (0, self.size):
            raise InsufficientTrainingDataError(
                "the training cohort has only one of the two labels"
            )
        return self
