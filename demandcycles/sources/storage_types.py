"""Warehouse storage types: exact decimals and length-limited strings. Oversized values are never truncated."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructField,
)

from demandcycles.functions.measures import finite_or_null

# Storage types for floating-point numbers, integers and strings. Other types are stored unchanged.
FRACTION_TYPE = DecimalType(36, 15)
INTEGER_TYPE = DecimalType(18, 0)
MAX_TEXT_LENGTH = 600

# Exclusive upper bound on the absolute value of a storable floating-point number.
FRACTION_LIMIT = 10.0 ** (FRACTION_TYPE.precision - FRACTION_TYPE.scale)

# Field metadata keys for a string column's length limit: ours, and the one set by Spark's table readers.
_MAX_LENGTH_KEY = "max_length"
_DECLARED_TEXT_TYPE_KEY = "__CHAR_VARCHAR_TYPE_STRING"


def to_storage_types(df: DataFrame) -> DataFrame:
    """Cast every column to its storage type; NaN and infinities become null.

    A value that exceeds its storage type fails the job. Use :func:`split_storable` to quarantine such rows.
    """

    def cast_or_raise(field: StructField) -> Column:
        overflow_error = F.raise_error(
            f"a value of {field.name} does not fit its stored type"
        )
        cast_col = F.when(_exceeds_storage_type(field), overflow_error).otherwise(
            _cast_to_storage_type(field)
        )
        is_string = isinstance(field.dataType, StringType)
        return cast_col.alias(
            field.name, metadata={_MAX_LENGTH_KEY: MAX_TEXT_LENGTH} if is_string else {}
        )

    return df.select(*[cast_or_raise(field) for field in df.schema])


def split_storable(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into valid rows, cast to storage types, and uncast rejected rows with ``offending_columns``."""
    violations = [
        F.when(_exceeds_storage_type(field), field.name) for field in df.schema
    ]
    is_valid = F.coalesce(*violations).isNull()
    rejected_df = df.filter(~is_valid).withColumn(
        "offending_columns", F.array_compact(F.array(*violations))
    )
    return to_storage_types(df.filter(is_valid)), rejected_df


def column_named(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col(quote_identifier(name))


def quote_identifier(name: str) -> str:
    """Quote a column name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def get_max_text_length(field: StructField) -> int | None:
    """Return a column's character limit, if any, from its ``CHAR``/``VARCHAR`` type or this module's metadata."""
    type_match = re.fullmatch(
        r"(?:var)?char\((\d+)\)", field.metadata.get(_DECLARED_TEXT_TYPE_KEY, "")
    )
    return int(type_match[1]) if type_match else field.metadata.get(_MAX_LENGTH_KEY)


def column_definition(field: StructField) -> str:
    """Return a column's ``CREATE TABLE`` DDL, using ``VARCHAR`` for length-limited strings."""
    max_length = get_max_text_length(field)
    return f"{quote_identifier(field.name)} " + (
        f"VARCHAR({max_length})" if max_length else field.dataType.simpleString()
    )


def _cast_to_storage_type(field: StructField) -> Column:
    value = column_named(field.name)
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return finite_or_null(value).try_cast(FRACTION_TYPE)
    if isinstance(field.dataType, IntegralType):
        return value.try_cast(INTEGER_TYPE)
    return value


def _exceeds_storage_type(field: StructField) -> Column:
    value = column_named(field.name)
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return F.abs(finite_or_null(value)) >= FRACTION_LIMIT
    if isinstance(field.dataType, IntegralType):
        max_value = 10**INTEGER_TYPE.precision - 1
        return ~value.between(-max_value, max_value)
    if isinstance(field.dataType, StringType):
        # Byte length is already stored, so check it first and count characters only for the few long strings.
        return (F.octet_length(value) > MAX_TEXT_LENGTH) & (
            F.length(value) > MAX_TEXT_LENGTH
        )
    return F.lit(False)
