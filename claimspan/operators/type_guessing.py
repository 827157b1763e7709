"""Infer types for columns read as strings, and audit the data loss that inference would cause."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count,
    count_if,
    octet_length,
    posexplode,
    when,
    zeroifnull,
)
from pyspark.sql.types import DataType, DateType, IntegralType, NumericType, StructType

from claimspan.runtime import create_small_dataframe

# Strings that a reader without a schema cannot distinguish from null.
MISSING_TEXT = ("", "NA")
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
LEADING_ZERO_PATTERN = r"\A0[0-9]"
# Any integer of up to this many characters fits in 64 bits.
BIGINT_LENGTH = 18


def classify_data_type(data_type: DataType) -> str:
    """Classify a Spark data type as ``integer``, ``number``, ``date`` or ``text``."""
    kinds = {IntegralType: "integer", NumericType: "number", DateType: "date"}
    return next(
        (kind for base, kind in kinds.items() if isinstance(data_type, base)), "text"
    )


def _infer_value_kind(value: Column) -> Column:
    return (
        when(value.isNull() | value.isin(*MISSING_TEXT), None)
        .when(value.rlike(INTEGER_PATTERN), "integer")
        .when(value.rlike(NUMBER_PATTERN), "number")
        .when(value.rlike(DATE_PATTERN) & value.try_cast("date").isNotNull(), "date")
        .otherwise("text")
    )


def _rename_by_position(df: DataFrame) -> DataFrame:
    """Rename columns by position, since Spark may parse a header name as a nested field path."""
    return df.toDF(*(f"_{position}" for position in range(len(df.columns))))


def infer_column_kinds(df: DataFrame) -> DataFrame:
    """Infer the narrowest kind that fits all values of each string column, in one full scan.

    A column with no values is ``text``. ``missing_texts`` counts null markers and ``zero_led``
    counts values with a leading zero, such as ``031``. Values are aggregated before the shuffle.
    """
    renamed = _rename_by_position(df)
    value = col("value")
    values = renamed.select(
        posexplode(array(*renamed.columns)).alias("position", "value")
    )
    kind_stats = values.groupBy("position", _infer_value_kind(value).alias("kind")).agg(
        count("*").alias("row_count"),
        count_if(value.isin(*MISSING_TEXT)).alias("missing_texts"),
        count_if(value.startswith("0") & value.rlike(LEADING_ZERO_PATTERN)).alias(
            "zero_led"
        ),
        F.max(octet_length(value)).alias("longest"),
    )
    inferred_kind = (
        when(bool_and(col("kind") == "integer"), "integer")
        .when(bool_and(col("kind").isin("integer", "number")), "number")
        .when(bool_and(col("kind") == "date"), "date")
        .otherwise("text")
    )
    totals = [
        zeroifnull(F.sum(c)).alias(c)
        for c in ["row_count", "missing_texts", "zero_led"]
    ]
    names = [{"position": i, "column_name": name} for i, name in enumerate(df.columns)]
    return (
        create_small_dataframe(
            df.sparkSession, names, "position int, column_name string"
        )
        .join(kind_stats, "position", "left")
        .groupBy("position", "column_name")
        .agg(
            inferred_kind.alias("guessed_kind"),
            *totals,
            F.max("longest").alias("longest"),
        )
    )


def with_inferred_types(df: DataFrame) -> DataFrame:
    """Cast each column to its inferred type. Integers too long for 64 bits become doubles."""
    types = {"number": "double", "date": "date", "text": "string"}
    renamed, columns = _rename_by_position(df), []
    for stats in sorted(infer_column_kinds(df).collect()):
        value = renamed[stats.position]
        int_type = "bigint" if (stats.longest or 0) <= BIGINT_LENGTH else "double"
        typed = when(~value.isin(*MISSING_TEXT), value).cast(
            types.get(stats.guessed_kind, int_type)
        )
        columns.append(typed.alias(stats.column_name))
    return renamed.select(*columns)


def audit_type_inference(df: DataFrame, schema: StructType) -> DataFrame:
    """Compare each column's inferred and declared kinds, and count values inference would corrupt.

    For columns declared as text, ``lost_values`` counts values that would become null and
    ``altered_codes`` counts those that would lose a leading zero in a numeric cast. Columns
    missing from ``schema`` are never marked safe to infer.
    """
    kinds = [
        {"column_name": x.name, "declared_kind": classify_data_type(x.dataType)}
        for x in schema
    ]
    declared = create_small_dataframe(
        df.sparkSession, kinds, "column_name string, declared_kind string"
    )
    is_text = col("declared_kind") == "text"
    lost_count = when(is_text, col("missing_texts")).otherwise(0)
    becomes_numeric = is_text & col("guessed_kind").isin("integer", "number")
    kinds_match = col("declared_kind").eqNullSafe(col("guessed_kind"))
    return (
        infer_column_kinds(df)
        .join(declared, "column_name", "left")
        .select(
            "column_name",
            "declared_kind",
            "guessed_kind",
            "row_count",
            lost_count.alias("lost_values"),
            when(becomes_numeric, col("zero_led")).otherwise(0).alias("altered_codes"),
            (kinds_match & (lost_count == 0)).alias("safe_to_guess"),
        )
    )
