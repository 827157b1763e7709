"""Labels for the agency's numeric codes, and bands for ages and employer sizes."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, substring, when

from claimspan.study import COHORTS, UNCLASSIFIED_INDUSTRIES, Cohorts

UNKNOWN = "Unknown"

# The agency's demographic codes for each label. Any other code maps to UNKNOWN.
DEMOGRAPHIC_CODES = {
    "gender": {"Male": [1], "Female": [2]},
    "race": {"White": [1], "African_American": [2], "Other_race": [3, 4, 6]},
    "ethnicity": {"Hispanic": [1], "Not_Hispanic": [2]},
    "disability": {"Disabled": [1], "Not_Disabled": [2]},
}

# The lowest code in each education group, and the group labels used in reports and models.
EDUCATION_FLOORS = (1, 14, 19, 21, 23)
EDUCATION_REPORT_LABELS = (
    "Less than HS graduate",
    "HS graduate to some college",
    "Associate's degree",
    "Bachelor's degree",
    "Master's degree or higher",
)
EDUCATION_MODEL_LABELS = (
    "Less_than_HS",
    "HS_graduate_or_some_college",
    "Associate",
    "Bachelor",
    "Master_or_higher",
)

# Each age band includes its lower edge and excludes its upper edge.
AGE_EDGES = (14, 25, 35, 45, 55, 65, 100)

# The minimum employee count of each employer size band.
EMPLOYER_SIZE_FLOORS = {1: "1-9", 10: "10-99", 100: "100+"}


def _first_match(
    rules: Iterable[tuple[Column, str]], default: str | None = None
) -> Column:
    return coalesce(
        *(when(condition, label) for condition, label in rules), lit(default)
    )


def _band(value: Column, floors: dict[int, str], default: str | None = None) -> Column:
    descending_floors = sorted(floors.items(), reverse=True)
    return _first_match(
        ((value >= floor, label) for floor, label in descending_floors), default
    )


def demographic_label(column: str) -> Column:
    """Map the gender, race, ethnicity or disability code in ``column`` to its label."""
    code = col(column)
    labels = DEMOGRAPHIC_CODES[column].items()
    return _first_match(((code.isin(codes), label) for label, codes in labels), UNKNOWN)


def education_label(labels: Sequence[str] = EDUCATION_REPORT_LABELS) -> Column:
    """Map the ``education`` code to its group label. Nulls and codes below 1 map to ``Other``."""
    return _band(
        col("education"), dict(zip(EDUCATION_FLOORS, labels, strict=True)), "Other"
    )


def age_band(age: Column, edges: Sequence[int] = AGE_EDGES) -> Column:
    """Return an age band label such as ``25-34``, or null if the age is out of range."""
    floors = {low: f"{low}-{high - 1}" for low, high in zip(edges, edges[1:])}
    return when(age < edges[-1], _band(age, floors))


def employer_size_band(employee_count: Column) -> Column:
    """Map an employee count to its employer size band."""
    return _band(employee_count, EMPLOYER_SIZE_FLOORS)


def cohort_label(cohorts: Cohorts = COHORTS) -> Column:
    """Return the cohort whose entry weeks include ``byr_start_week``, or ``other`` if none do."""
    entry = col("byr_start_week")
    return _first_match(
        ((entry.isin(*weeks), name) for name, weeks in cohorts.items()), "other"
    )


def or_unknown(code: Column | str) -> Column:
    """Replace a null code with ``Unknown``."""
    return coalesce(code, lit(UNKNOWN))


def industry_prefix() -> Column:
    """Extract the two-digit sector from ``naics_code``."""
    return substring("naics_code", 1, 2)


def is_classified(
    unclassified_codes: Sequence[str] = UNCLASSIFIED_INDUSTRIES,
) -> Column:
    """Check whether a row belongs in industry breakdowns. Rows with a null code are included."""
    return coalesce(~industry_prefix().isin(*unclassified_codes), lit(True))
