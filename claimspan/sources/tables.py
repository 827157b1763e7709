"""Table definitions: columns, keys and storage layout. Schemas are explicit, never inferred."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from claimspan.sources.csv_files import read_report
from claimspan.sources.files import Folder

# A folder of tables, or several searched in order (e.g. a warehouse, then the crosswalks).
Source = Sequence[str] | str


class MissingColumnsError(ValueError):
    """Raised when an input is missing columns from its declared schema."""


def require_columns(df: DataFrame, columns: Iterable[str], name: str) -> None:
    """Raise ``MissingColumnsError`` listing any required columns missing from ``df``."""
    actual_columns = set(df.columns)
    missing = [column for column in columns if column not in actual_columns]
    if missing:
        raise MissingColumnsError(
            f"{name} lacks the declared columns: {', '.join(missing)}"
        )


def resolve_source_folders(spark: SparkSession, source: Source) -> list[Folder]:
    """Return the folders of ``source`` in search order."""
    is_sequence = isinstance(source, Sequence) and not isinstance(source, str)
    return [Folder(spark, root) for root in (source if is_sequence else [source])]


@dataclass(frozen=True)
class Table:
    """Definition of a table stored as ``<name>.parquet``, with ``<name>.csv`` as a fallback."""

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    delivered: bool = False
    stored_as: str | None = None

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"`{column}` {sql_type}" for column, sql_type in self.columns.items()
        )

    @property
    def file_name(self) -> str:
        """The name of the table's Parquet file or folder."""
        return self.stored_as or f"{self.name}.parquet"

    def find(self, spark: SparkSession, source: Source) -> str | None:
        """Return the table's path in the first ``source`` folder that contains it, or None."""
        for folder in resolve_source_folders(spark, source):
            for name in [self.file_name, f"{self.name}.csv"]:
                if folder.holds(name):
                    return folder.path(name)
        return None

    def read(self, spark: SparkSession, source: Source) -> DataFrame:
        """Read the table from ``source``, with its columns in declared order."""
        path = self.find(spark, source)
        if path is None:
            raise FileNotFoundError(f"{source} holds no table {self.name}")
        if path.endswith(".csv"):
            return read_report(spark, path, self.schema)
        return self.read_parquet(spark, path)

    def stored_columns(self, spark: SparkSession, source: Source) -> list[str]:
        """Return the table's columns as stored in ``source``, including partition columns."""
        path = self.find(spark, source)
        return (
            list(self.columns)
            if path.endswith(".csv")
            else spark.read.parquet(path).columns
        )

    def read_parquet(self, spark: SparkSession, path: str) -> DataFrame:
        """Read Parquet files using this table's schema.

        Spark fills missing columns with nulls, so externally delivered files are validated first.
        """
        if self.delivered:
            require_columns(spark.read.parquet(path), self.columns, self.name)
        return spark.read.schema(self.schema).parquet(path).selectExpr(*self.columns)


# Raw weekly certification records from the agency: 32 string columns.
CLAIMS_FEED = Table(
    "claims_feed",
    dict.fromkeys(
        [
            "claimant_id_number",
            "social_security_number",
            "week_end_date",
            "claimant_birth_date",
            "gender",
            "race",
            "ethnic",
            "claimant_disability",
            "claimant_education_",
            "veteran_status",
            "claimant_county_resident",
            "claimant_state",
            "city",
            "zip_code",
            "industry",
            "standard_occupation_code",
            "last_employer_name",
            "last_employer_account_number",
            "date_filed",
            "benefit_year_end",
            "sub_program_type",
            "program_type",
            "claim_type",
            "payment_type",
            "certification_status",
            "total_pay",
            "weekly_benefit_amount",
            "earned_income",
            "max_benefit_amount",
            "mba_balance",
            "week",
            "last_payment_indicator",
        ],
        "string",
    ),
    delivered=True,
)

# A single quarterly wage file, and the union of a year's files tagged with each file's quarter.
WAGE_FILE = Table(
    "wage_file",
    {
        "ssn": "string",
        "empr_no": "string",
        "year": "int",
        "quarter": "int",
        "wage": "decimal(18,2)",
    },
    delivered=True,
)
WAGE_FEED = replace(
    WAGE_FILE, name="wage_feed", columns={**WAGE_FILE.columns, "file_quarter": "int"}
)

# The claims panel: one row per person and benefit week.
CLAIM_WEEKS = Table(
    "claim_weeks",
    {
        "ssn_id": "bigint",
        "week_end_date": "date",
        "certification_week": "date",
        "id_number": "bigint",
        "birth_date": "date",
        "gender": "int",
        "race": "int",
        "ethnicity": "int",
        "disability": "int",
        "education": "int",
        "veteran_status": "int",
        "county_fips_code": "string",
        "state": "string",
        "city": "string",
        "zip_code": "string",
        "naics_code": "string",
        "occupation_major_code": "string",
        "last_employer_name": "string",
        "last_employer_account_number": "string",
        "byr_start_date": "date",
        "byr_end_date": "date",
        "byr_start_week": "date",
        "program_type": "int",
        "sub_program_type": "int",
        "claim_type": "int",
        "payment_type": "int",
        "certification_status": "int",
        "date_filed": "date",
        "weekly_benefit_amount": "int",
        "max_benefit_amount": "int",
        "earned_income": "int",
        "total_pay": "int",
        "mba_balance_orig": "int",
        "last_payment_indicator": "int",
        "date_updated": "date",
    },
    key=("ssn_id", "week_end_date"),
    partition_by=("week_end_date",),
)

# Maps each person hash to an integer surrogate key. Shared by claims and wages.
PERSON_IDS = Table("person_ids", {"ssn_id": "bigint", "ssn": "string"}, key=("ssn_id",))

# Scored holdout sets submitted for evaluation.
HOLDOUT_SCORES = Table(
    "holdout_scores",
    {"ssn_id": "bigint", "model": "string", "label": "int", "predict_score": "double"},
    key=("model", "ssn_id"),
)

# Public county-level reference data and code crosswalks.
COUNTY_SPENDING = Table(
    "county_spending",
    {
        "county_fips": "bigint",
        "year": "int",
        "month": "int",
        "day": "int",
        "spend_all": "double",
    },
)
COUNTY_REGIONS = Table(
    "county_regions", {"fips": "bigint", "region": "string"}, key=("fips",)
)
COUNTY_LABOR = Table(
    "county_labor",
    {
        "fips": "string",
        "area_name": "string",
        "year": "int",
        "labor_force": "int",
        "employed": "int",
        "unemployed": "int",
    },
    key=("fips", "year"),
)
COUNTY_AREAS = Table(
    "county_areas",
    {
        "statefp": "string",
        "countyfp": "string",
        "name": "string",
        "intptlat": "string",
        "intptlon": "string",
        "geometry": "binary",
    },
    key=("statefp", "countyfp"),
)
INDUSTRY_GROUPS = Table(
    "industry_groups",
    {
        "naics_maj_code": "string",
        "naics_maj_code_rv": "string",
        "naics_maj_desc_rv": "string",
    },
    key=("naics_maj_code",),
)
OCCUPATION_CODES = Table(
    "occupation_codes",
    {"system_occ_code": "bigint", "occupation_major_code": "string"},
    key=("system_occ_code",),
)

SOURCE_TABLES = (
    CLAIMS_FEED,
    WAGE_FEED,
    CLAIM_WEEKS,
    PERSON_IDS,
    HOLDOUT_SCORES,
    COUNTY_SPENDING,
    COUNTY_REGIONS,
    COUNTY_LABOR,
    COUNTY_AREAS,
    INDUSTRY_GROUPS,
    OCCUPATION_CODES,
)
