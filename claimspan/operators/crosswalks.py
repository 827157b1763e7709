"""Lookup joins for regions, industry groups and county attributes.

Crosswalks are read from files, so the planner knows their size and broadcasts them automatically.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, substr, when

from claimspan.functions.parsing import parse_number
from claimspan.functions.recodes import industry_prefix, is_classified
from claimspan.study import HOME_STATE_FIPS, UNCLASSIFIED_INDUSTRIES

INDUSTRY = "naics_maj_code_rv"
INDUSTRY_NAME = "naics_maj_desc_rv"


def attach_region(
    claims: DataFrame, regions: DataFrame, state: str = HOME_STATE_FIPS
) -> DataFrame:
    """Add the ``region`` of each row's county, or null if the county is not in the crosswalk."""
    fips = col("fips").cast("string")
    region_lookup = regions.filter(fips.startswith(state)).select(
        substr(fips, lit(len(state) + 1)).alias("county_fips_code"), "region"
    )
    return claims.join(region_lookup, "county_fips_code", "left").selectExpr(
        *claims.columns, "region"
    )


def filter_to_regions(
    claims: DataFrame,
    regions: DataFrame,
    state: str = HOME_STATE_FIPS,
    include: Sequence[str] = (),
) -> DataFrame:
    """Add ``region`` and keep matched rows, limited to the regions in ``include`` if provided."""
    region_filter = (
        col("region").isin(*include) if include else col("region").isNotNull()
    )
    return attach_region(claims, regions, state).filter(region_filter)


def attach_industry(
    claims: DataFrame,
    industry_groups: DataFrame,
    overrides: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add each row's industry group, or null if unmatched. ``overrides`` maps sectors to groups."""
    sector_lookup = industry_groups.select(
        col("naics_maj_code").alias("_sector"), INDUSTRY
    )
    group_code = col(INDUSTRY)
    for sector, override in (overrides or {}).items():
        group_code = when(col("_sector") == sector, override).otherwise(group_code)
    joined = claims.withColumn("_sector", industry_prefix()).join(
        sector_lookup, "_sector", "left"
    )
    return joined.withColumn(INDUSTRY, group_code).drop("_sector")


def filter_to_industries(
    claims: DataFrame,
    industry_groups: DataFrame,
    unclassified: Sequence[str] = UNCLASSIFIED_INDUSTRIES,
) -> DataFrame:
    """Filter to rows with a classified industry and add their industry group."""
    return attach_industry(claims.filter(is_classified(unclassified)), industry_groups)


def expand_total_and_detail(
    df: DataFrame,
    total_level: str,
    detail_level: str,
    column: str,
    detail_filter: Column | None = None,
) -> DataFrame:
    """Emit each row at both ``total_level``, with ``column`` set to null, and ``detail_level``.

    Grouping by ``level`` and ``column`` then gives totals and subgroups from a single scan.
    """
    is_detail = col("level") == detail_level
    expanded = df.withColumn("level", explode(lit([total_level, detail_level])))
    if detail_filter is not None:
        expanded = expanded.filter(~is_detail | detail_filter)
    return expanded.withColumn(column, when(is_detail, col(column)))


def expand_state_and_industry(
    claims: DataFrame, industry_groups: DataFrame
) -> DataFrame:
    """Emit all rows at level ``state``, and classified rows again at level ``industry``."""
    enriched = attach_industry(claims, industry_groups)
    return expand_total_and_detail(
        enriched, "state", "industry", INDUSTRY, is_classified()
    )


def filter_to_level(report: DataFrame, level: str) -> DataFrame:
    """Filter a two-level report to one level and drop the ``level`` column."""
    return report.filter(col("level") == level).drop("level")


def attach_industry_name(report: DataFrame, industry_groups: DataFrame) -> DataFrame:
    """Add the name of each row's industry group."""
    name_lookup = industry_groups.groupBy(INDUSTRY).agg(
        F.min(INDUSTRY_NAME).alias(INDUSTRY_NAME)
    )
    return report.join(name_lookup, INDUSTRY, "left")


def attach_outline(
    counties: DataFrame, areas: DataFrame, state: str = HOME_STATE_FIPS
) -> DataFrame:
    """Add each county's name, label coordinates and boundary geometry for mapping."""
    boundaries = areas.filter(col("statefp") == state).select(
        col("countyfp").alias("county_fips_code"),
        "name",
        parse_number(col("intptlat")).alias("lat"),
        parse_number(col("intptlon")).alias("lon"),
        "geometry",
    )
    return counties.join(boundaries, "county_fips_code", "left")
