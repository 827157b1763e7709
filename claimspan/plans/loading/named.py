"""Jobs that expose the warehouse as persistent catalog tables for analysts to query."""

import uuid
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, zeroifnull

from claimspan.operators.cross_section import WEEK, filter_weeks_since
from claimspan.operators.keys import union_by_name
from claimspan.operators.wages import wages_column
from claimspan.plans.loading.analysis import analysis_table, link_wages
from claimspan.plans.loading.claims import (
    LOADED_BATCHES,
    PANEL,
    REJECTED_CLAIMS,
    run_claims_load,
)
from claimspan.plans.loading.wages import QUARTER_WAGES, REJECTED_WAGES, run_wage_load
from claimspan.runtime import checkpoint, run_concurrently, create_small_dataframe
from claimspan.sources.catalog import NamedWarehouse
from claimspan.sources.files import Folder
from claimspan.sources.tables import CLAIM_WEEKS, PERSON_IDS, WAGE_FEED, Source
from claimspan.study import ANALYSIS_START, BASE_YEAR, LOAD_DATE

_COUNT_COLUMNS = ["row_count", "people", "mapped_people"]


def _build_named_warehouse(
    spark: SparkSession,
    schema: str,
    folder: str | None,
    year: int,
    source: Source = (),
    buckets: int | None = None,
) -> NamedWarehouse:
    person_tables = [PANEL, PERSON_IDS, QUARTER_WAGES, analysis_table(year)]
    audit_tables = [LOADED_BATCHES, REJECTED_CLAIMS, REJECTED_WAGES]
    store = NamedWarehouse(
        spark, schema, person_tables + audit_tables, folder, source, buckets
    )
    if store.has(analysis_table(year)):
        _define_annual_wages(store, year)
    return store


def _define_annual_wages(store: NamedWarehouse, year: int) -> None:
    view = wages_column(year)
    wages = store.qualified(QUARTER_WAGES.name)
    query = f"SELECT ssn_id, sum(wage) AS {view} FROM {wages} WHERE year = {year} GROUP BY ssn_id"
    store.define_view(view, query)


def open_warehouse(
    spark: SparkSession, schema: str, warehouse: str, *, year: int = BASE_YEAR
) -> NamedWarehouse:
    """Register the tables created by ``named_warehouse`` in this session (metadata only)."""
    if not Folder(spark, warehouse).holds(PANEL.file_name):
        raise FileNotFoundError(f"{warehouse} holds no table {PANEL.name}")
    return _build_named_warehouse(spark, schema, warehouse, year)


def query_warehouse(
    spark: SparkSession,
    schema: str,
    warehouse: str,
    query: str,
    *,
    year: int = BASE_YEAR,
) -> DataFrame:
    """Run a Spark SQL query over a warehouse's catalog tables, such as ``<schema>.analysis``."""
    open_warehouse(spark, schema, warehouse, year=year)
    return spark.sql(query)


def build_linked_claims(
    store: NamedWarehouse, since: date, year: int, build_date: date
) -> DataFrame:
    """Build the analysis table rows with a bucketed hash join, which needs no shuffle or sort."""
    annual_wages = store.spark.table(store.qualified(wages_column(year))).hint(
        "shuffle_hash"
    )
    return link_wages(
        filter_weeks_since(store.read(PANEL), since), annual_wages, build_date
    )


def compute_control_totals(store: NamedWarehouse, year: int) -> DataFrame:
    """Total each table's rows, people, mapped people and amounts, per period and for ``all``.

    Rows are pre-aggregated by person within each bucket, so only the totals are shuffled.
    Periods are cast to strings only after aggregation.
    """
    spark, wages = store.spark, wages_column(year)
    periods_and_amounts = {
        PANEL.name: (WEEK, "total_pay"),
        QUARTER_WAGES.name: ("quarter", "wage"),
        wages: (None, wages),
        analysis_table(year).name: (WEEK, wages),
    }
    label_exprs = {
        None: "'all'",
        WEEK: f"string({WEEK})",
        "quarter": "concat('Q', quarter)",
    }
    table_names = [
        x for x in periods_and_amounts if spark.catalog.tableExists(store.qualified(x))
    ]
    mapped_ids = (
        store.read(PERSON_IDS)
        .selectExpr("ssn_id", "1 AS mapped_people")
        .hint("shuffle_hash")
    )

    def aggregate_table(name: str, period: str | None) -> DataFrame:
        group_cols = [period] if period else []
        amount_col = periods_and_amounts[name][1]
        return (
            spark.table(store.qualified(name))
            .groupBy("ssn_id", *group_cols)
            .agg(F.count("*").alias("row_count"), F.sum(amount_col).alias("amount"))
            .join(mapped_ids, "ssn_id", "left")
            .withColumn("people", lit(1))
            .groupBy(*group_cols)
            .agg(
                *(F.sum(column).alias(column) for column in [*_COUNT_COLUMNS, "amount"])
            )
            .withColumns({"table_name": lit(name), "period": expr(label_exprs[period])})
            .drop(*group_cols)
        )

    placeholder_rows = [{"table_name": name, "period": "all"} for name in table_names]
    placeholders = create_small_dataframe(
        spark, placeholder_rows, "table_name string, period string"
    )
    counts = [zeroifnull(F.sum(count)).alias(count) for count in _COUNT_COLUMNS]
    amount_sum = F.sum("amount").cast("decimal(38,2)").alias("amount_sum")
    period_totals = [
        aggregate_table(x, period)
        for x in table_names
        if (period := periods_and_amounts[x][0])
    ]
    combined = union_by_name(
        [
            placeholders,
            *(aggregate_table(name, None) for name in table_names),
            *period_totals,
        ]
    )
    return combined.groupBy(*placeholders.columns).agg(*counts, amount_sum)


def named_warehouse(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    *,
    schema: str | None = None,
    load_date: date = LOAD_DATE,
    since: date = ANALYSIS_START,
    year: int = BASE_YEAR,
    buckets: int | None = None,
) -> DataFrame:
    """Create the catalog tables, load both feeds, join wages to claims, and report control totals.

    Missing tables are seeded from ``source`` and existing tables keep their rows, so the job is
    idempotent. Totals are read through the catalog at the ``created`` and ``loaded`` stages.
    If ``schema`` is omitted, a unique name is generated. Use ``open_warehouse`` to register the
    tables in a later session.
    """
    schema = schema or f"claims_{uuid.uuid4().hex}"
    store = _build_named_warehouse(spark, schema, warehouse, year, source, buckets)

    def snapshot_totals(stage: str) -> DataFrame:
        return checkpoint(
            compute_control_totals(store, year).select(lit(stage).alias("stage"), "*")
        )

    initial_tables = [CLAIM_WEEKS, PERSON_IDS, QUARTER_WAGES]
    run_concurrently(spark, [partial(store.ensure, table) for table in initial_tables])
    initial_totals = snapshot_totals("created")
    run_claims_load(store, load_date)
    run_wage_load(store, WAGE_FEED.read(spark, source), year, load_date)
    _define_annual_wages(store, year)
    store.replace(
        analysis_table(year), build_linked_claims(store, since, year, load_date)
    )
    return initial_totals.union(snapshot_totals("loaded"))
