"""Declared schemas of the input tables, and helpers to validate and cast source data to them."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from demandcycles.functions.weeks import parse_week


class SchemaMismatchError(ValueError):
    """Raised when a source or a load does not match its declared schema."""


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_LEVELS = {"category_level_1": StringType(), "category_level_2": StringType()}
_FIGURE = {
    "shop_id": LongType(),
    "begin_of_week": DateType(),
    **_LEVELS,
    "qty": DoubleType(),
    "qty_capped": DoubleType(),
    "num_sold_items": LongType(),
    "num_instock_items": LongType(),
}

# The minimum source schema required by the weekly refresh.
CURVE_INPUT = _build_schema(
    begin_of_week=DateType(),
    **_LEVELS,
    qty_capped=DoubleType(),
    num_instock_items=LongType(),
)

DEMAND_FIGURES = _build_schema(**_FIGURE)
WEEKLY_DEMAND = _build_schema(**_FIGURE, loaded_at=TimestampNTZType())
DEMAND_RESTATEMENTS = _build_schema(
    restatement_id=LongType(),
    **_FIGURE,
    withdrawn=BooleanType(),
    issued_at=TimestampNTZType(),
)
DEMAND_EXTRACT = _build_schema(
    line_id=LongType(), file_name=StringType(), raw_line=StringType()
)
SKU_WEEKS = _build_schema(
    sku_id=LongType(),
    begin_of_week=DateType(),
    qty=DoubleType(),
    in_stock=BooleanType(),
    loaded_at=TimestampNTZType(),
)
SKU_CATALOG = _build_schema(
    sku_id=LongType(), sku_title=StringType(), **_LEVELS, qty_cap=DoubleType()
)
RECODE_RULES = _build_schema(
    rule_no=LongType(), match_text=StringType(), new_category=StringType()
)
CLUSTER_MAP = _build_schema(category_level=StringType(), cluster_name=StringType())


def cast_to_declared_types(
    rows: DataFrame,
    schema: StructType,
    source: str,
    required: Collection[str] | None = None,
) -> DataFrame:
    """Cast the columns in ``schema`` to their declared types, preserving all rows, other columns and fractions.

    Numeric columns accept any numeric type; a declared integer with a fractional source type becomes a double.
    Date columns accept timestamps or ``yyyy-MM-dd`` strings; other strings become null. Names are case-insensitive.
    Raises :class:`SchemaMismatchError` listing every incompatible type and every missing ``required``
    column. All declared columns are required by default.
    """
    source_types = {field.name.lower(): field.dataType for field in rows.schema}
    casts, errors = {}, []
    for field in schema:
        source_type = source_types.get(field.name)
        target_type = field.dataType
        if source_type is None:
            errors += (
                [f"column {field.name} is missing"]
                if required is None or field.name in required
                else []
            )
        elif _strip_timezone(source_type) == _strip_timezone(target_type):
            continue
        elif (
            value := _cast_losslessly(
                F.col(field.name), _strip_timezone(source_type), target_type
            )
        ) is not None:
            casts[field.name] = value
        else:
            errors.append(
                f"column {field.name} is {source_type.simpleString()}, not {target_type.simpleString()}"
            )
    if errors:
        raise SchemaMismatchError(f"{source}: {'; '.join(errors)}")
    return rows.withColumns(casts) if casts else rows


def _cast_losslessly(
    value: Column, source_type: DataType, target_type: DataType
) -> Column | None:
    match source_type, target_type:
        case (IntegralType() | DecimalType(scale=0), LongType()) | (
            TimestampNTZType(),
            DateType(),
        ):
            return value.cast(target_type)
        case NumericType(), NumericType():
            return value.cast("double")
        case StringType(), DateType():
            return parse_week(value)
    return None


def _strip_timezone(data_type: DataType) -> DataType:
    return TimestampNTZType() if isinstance(data_type, TimestampType) else data_type
