"""Feature engineering: aggregate a cohort's claim weeks into one labelled row per spell.

A spell is a person's time in one cohort. Every function takes ``by``, additional grouping columns
(such as region) whose groups are treated as separate populations.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    datediff,
    expr,
    min_by,
    struct,
    try_divide,
    when,
)

from claimspan import study
from claimspan.functions.dates import age_at_entry, week_number
from claimspan.functions.measures import mean, rounded_share
from claimspan.functions.recodes import (
    DEMOGRAPHIC_CODES,
    EDUCATION_MODEL_LABELS,
    demographic_label,
    education_label,
    or_unknown,
)
from claimspan.operators.cross_section import WEEK
from claimspan.operators.crosswalks import INDUSTRY, attach_industry
from claimspan.operators.keys import join_groups_null_safe
from claimspan.operators.spending import spending_column
from claimspan.operators.wages import wages_column
from claimspan.runtime import broadcast_if_small

SPELL_KEY = ("ssn_id", "cohort")
CATEGORIES = (*DEMOGRAPHIC_CODES, "education", INDUSTRY, "occupation_code")

# A numeric feature with a range below this is treated as constant and cannot be standardised.
CONSTANT_TOLERANCE = 1e-9


@dataclass(frozen=True)
class FeatureSpec:
    """Configuration for building a model's feature table.

    By default, mean pay covers the same weeks as the label and missing wages are imputed from both
    cohorts; both leak future data into the features. To prevent this, set ``pay_weeks`` (or
    ``pay="first"``) and ``impute_from``. ``first_week`` keeps weeks before entry from counting
    toward a long spell.
    """

    cohorts: study.Cohorts = field(default_factory=lambda: study.COHORTS)
    horizon: int = study.HORIZON_WEEKS
    first_week: int | None = None
    pay: str = "mean"
    pay_weeks: int | None = None
    impute_from: str | None = None
    min_age: int = study.MIN_AGE
    industry_overrides: Mapping[str, str] = field(default_factory=dict)
    state: str = study.HOME_STATE_FIPS
    skip_counties: Sequence[str] = study.INCOMPLETE_DATA_COUNTIES
    lags: Sequence[int] = study.SPENDING_LAGS
    wage_year: int = study.BASE_YEAR

    @property
    def wages(self) -> str:
        """The name of the wage feature."""
        return wages_column(self.wage_year)

    @property
    def spending(self) -> list[str]:
        """The names of the spending features."""
        return [spending_column(lag) for lag in self.lags]

    @property
    def numbers(self) -> list[str]:
        """The names of the numeric features before scaling."""
        return ["age", "avg_total_pay", *self.spending, self.wages]

    @property
    def scaled_numbers(self) -> list[str]:
        """The names of the scaled numeric features used as model inputs."""
        return [f"{feature}_scaled" for feature in self.numbers]


def earliest_entry(by: Sequence[str] = ()) -> Column:
    """Return the earliest entry week across a spell's rows, which are sometimes inconsistent."""
    return F.min("byr_start_week").over(Window.partitionBy(*SPELL_KEY, *by))


def repair_entry_weeks(claims: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Set ``byr_start_week`` on every row of a spell to the spell's earliest entry week.

    Shuffles once, by person; downstream per-spell aggregations and per-person joins reuse that
    partitioning.
    """
    return claims.repartition("ssn_id").withColumn("byr_start_week", earliest_entry(by))


def _is_within_horizon(weeks: Column | int) -> Column:
    return datediff(WEEK, "byr_start_week") < 7 * weeks


def label_spells(
    repaired_claims: DataFrame,
    horizon: Column | int = study.HORIZON_WEEKS,
    by: Sequence[str] = (),
    first_week: int | None = None,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Count each spell's ``stay_weeks`` within the horizon; ``label`` is 1 if they span all of it."""
    eligible_weeks = repaired_claims.filter(_is_within_horizon(horizon))
    if first_week is not None:
        eligible_weeks = eligible_weeks.filter(week_number() >= first_week)
    return (
        eligible_weeks.groupBy(*SPELL_KEY, *by, "byr_start_week")
        .agg(count("*").alias("stay_weeks"), *also)
        .withColumn("label", (col("stay_weeks") >= horizon).cast("int"))
    )


def compute_label_distribution(
    spells: DataFrame, by: Sequence[str] = ("cohort",)
) -> DataFrame:
    """Count spells per group and label, with each label's share rounded to three decimals."""
    return (
        spells.groupBy(*by, "label")
        .agg(count("*").alias("freq"))
        .withColumn("cohort_pop", F.sum("freq").over(Window.partitionBy(*by)))
        .withColumn("share", rounded_share(col("freq"), col("cohort_pop"), 3))
    )


def build_spell_features(
    claims: DataFrame,
    industry_groups: DataFrame,
    spec: FeatureSpec = FeatureSpec(),
    by: Sequence[str] = (),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Build each spell's label, mean pay, and the recoded attributes of its first record.

    The ``carry`` columns are passed through unchanged from that record.
    """
    attributes = [*DEMOGRAPHIC_CODES, "education", "birth_date", "naics_code"]
    first_record = min_by(struct(*attributes, "occupation_major_code", *carry), WEEK)
    in_pay_window = _is_within_horizon(spec.pay_weeks or spec.horizon)
    is_pay_complete = bool_and(col("total_pay").isNotNull() | ~in_pay_window)
    mean_pay = when(
        is_pay_complete, mean(when(in_pay_window, col("total_pay")), skip_nulls=True)
    )
    pay = {"mean": mean_pay, "first": min_by("total_pay", WEEK).cast("double")}[
        spec.pay
    ]
    spells = label_spells(
        repair_entry_weeks(claims, by),
        spec.horizon,
        by,
        spec.first_week,
        also=[first_record.alias("first"), pay.alias("avg_total_pay")],
    )
    age = age_at_entry()
    return attach_industry(
        spells.select("*", "first.*"), industry_groups, spec.industry_overrides
    ).select(
        *by,
        *SPELL_KEY,
        "label",
        "byr_start_week",
        *(demographic_label(column).alias(column) for column in DEMOGRAPHIC_CODES),
        education_label(EDUCATION_MODEL_LABELS).alias("education"),
        or_unknown(INDUSTRY).alias(INDUSTRY),
        or_unknown("occupation_major_code").alias("occupation_code"),
        when(age < spec.min_age, spec.min_age).otherwise(age).alias("age"),
        "avg_total_pay",
        *carry,
    )


def impute_group_means(
    df: DataFrame, column: str, by: Sequence[str], fills: Mapping[str, Column]
) -> DataFrame:
    """Add copies of ``column`` with nulls imputed from the group mean.

    ``fills`` maps each output column name to a predicate selecting the rows used for its means.
    ``df`` is read twice, so checkpoint it if it is expensive to compute.
    """

    def group_mean(name: str, predicate: Column) -> Column:
        observed = when(predicate, col(column))
        return try_divide(F.sum(observed).cast("double"), count(observed)).alias(
            f"_mean_{name}"
        )

    means = df.groupBy(*by).agg(*(group_mean(*fill) for fill in fills.items()))
    imputed_cols = {
        name: coalesce(col(column).cast("double"), f"_mean_{name}") for name in fills
    }
    return (
        join_groups_null_safe(df, broadcast_if_small(means), by)
        .withColumns(imputed_cols)
        .drop(*(f"_mean_{name}" for name in fills))
    )


def standardize(df: DataFrame, columns: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Replace each column with ``<column>_scaled``, its within-group z-score (null if constant).

    Groups such as cohorts are few and very large, so their moments are aggregated and joined back;
    a window would process each group in a single task. ``df`` is read twice.
    """
    moments = df.groupBy(*by).agg(
        *(
            expr(
                f"struct(avg({x}) AS mean, CASE WHEN max({x}) - min({x}) >= {CONSTANT_TOLERANCE}"
                f" THEN stddev_samp({x}) END AS deviation) AS _{x}"
            )
            for x in columns
        )
    )
    return join_groups_null_safe(df, broadcast_if_small(moments), by).selectExpr(
        *(column for column in df.columns if column not in columns),
        *(f"({x} - _{x}.mean) / _{x}.deviation AS {x}_scaled" for x in columns),
    )
