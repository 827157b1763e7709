"""Break claimants down by multiple dimensions in a single pass."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from claimspan.functions.dates import age_at_entry
from claimspan.functions.recodes import (
    DEMOGRAPHIC_CODES,
    age_band,
    demographic_label,
    education_label,
    is_classified,
    or_unknown,
)
from claimspan.operators.crosswalks import INDUSTRY

# Category expression for each dimension. A null category excludes the row from that dimension.
DIMENSIONS: dict[str, Callable[[], Column]] = {
    **{column: partial(demographic_label, column) for column in DEMOGRAPHIC_CODES},
    "age_band": lambda: age_band(age_at_entry()),
    "education": education_label,
    "occupation": lambda: or_unknown("occupation_major_code"),
    "industry": lambda: when(is_classified(), or_unknown(INDUSTRY)),
}
# Dimensions for charts and exports, which exclude rows without a named industry or region.
NAMED_GROUPS = DIMENSIONS | {
    "industry": lambda: when(is_classified(), col(INDUSTRY)),
    "region": lambda: col("region"),
}


def explode_dimensions(
    claims: DataFrame,
    dimensions: Sequence[str],
    keep: Sequence[str],
    category_exprs: Mapping[str, Callable[[], Column]] = DIMENSIONS,
) -> DataFrame:
    """Unpivot each row into one row per ``dimension``, with its ``category`` and ``keep`` columns.

    The industry and region dimensions require those columns to be joined beforehand.
    """
    if unknown := set(dimensions) - set(category_exprs):
        raise ValueError(
            f"unknown dimensions {sorted(unknown)}; choose from {list(category_exprs)}"
        )
    categories = [category_exprs[name]().alias(name) for name in dimensions]
    return (
        claims.select(*keep, *categories)
        .unpivot(list(keep), list(dimensions), "dimension", "category")
        .dropna(subset="category")
    )
