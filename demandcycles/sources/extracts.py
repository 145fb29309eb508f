"""Parse and validate CSV extracts from franchise shops.

Spark's CSV reader accepts stray quotes, padded numbers and missing fields, and does not report why a
line is malformed. The files are therefore read as text and strictly validated with built-in string
functions. A malformed line never fails the job; it is flagged in ``status`` instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StructField

from demandcycles.columns import MEASURE_COLUMNS, SHOP, WEEK
from demandcycles.functions.weeks import is_monday, parse_week
from demandcycles.sources.schemas import DEMAND_FIGURES

LINE = "raw_line"
LINE_SCHEMA = f"{LINE} string"

_HEADER_PREFIX = "SHOP_ID,"

# A field is either fully quoted, with embedded quotes doubled, or contains no commas or quotes.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
_NUMBER_PATTERNS = {
    LongType(): r"\A-?[0-9]+\z",
    DoubleType(): r"\A-?[0-9]+(?:\.[0-9]+)?\z",
}


def read_lines(
    spark: SparkSession, path: str, line_sep: str | None = None
) -> DataFrame:
    """Read the lines of all text files under ``path``. By default, any standard line separator is accepted."""
    return spark.read.schema(LINE_SCHEMA).text(
        path, lineSep=line_sep, recursiveFileLookup=True
    )


def filter_data_lines(lines_df: DataFrame) -> DataFrame:
    """Filter out empty lines and headers."""
    return lines_df.filter(
        (F.col(LINE) != "") & ~F.col(LINE).startswith(_HEADER_PREFIX)
    )


def parse_lines(lines_df: DataFrame, mondays_only: bool = False) -> DataFrame:
    """Parse and validate each ``raw_line``, skipping headers and empty lines. Supports streaming input.

    ``status`` is the first failed check among ``bad_fields``, ``bad_week``, ``bad_number`` and (with
    ``mondays_only``) ``not_monday``, or ``ok`` if all pass. Valid lines populate the typed columns, with
    null for empty fields. Invalid lines leave them null and are preserved unchanged in ``bad_line``.
    """
    line = F.col(LINE)
    column_names = DEMAND_FIGURES.names
    split_df = filter_data_lines(lines_df).select(LINE, _split(line).alias("fields"))
    unquoted_df = split_df.select(
        LINE,
        F.size("fields").eqNullSafe(len(column_names)).alias("well_formed"),
        *[
            _unquote(F.get("fields", position)).alias(f"{name}_text")
            for position, name in enumerate(column_names)
        ],
    )
    typed_df = unquoted_df.withColumns(
        {field.name: _cast_field(field) for field in DEMAND_FIGURES}
    )

    has_invalid_number = F.col(SHOP).isNull()
    for name in MEASURE_COLUMNS:
        has_invalid_number |= F.col(f"{name}_text").isNotNull() & F.col(name).isNull()
    status = (
        F.when(~F.col("well_formed"), "bad_fields")
        .when(F.col(WEEK).isNull(), "bad_week")
        .when(has_invalid_number, "bad_number")
        .when(F.lit(mondays_only) & ~is_monday(WEEK), "not_monday")
        .otherwise("ok")
    )
    is_valid = F.col("status") == "ok"
    return typed_df.withColumn("status", status).select(
        "status",
        *[F.when(is_valid, F.col(name)).alias(name) for name in column_names],
        F.when(~is_valid, line).alias("bad_line"),
    )


def select_valid_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the typed rows that passed validation in :func:`parse_lines`."""
    return parsed_df.filter(F.col("status") == "ok").select(*DEMAND_FIGURES.names)


def bad_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines rejected by :func:`parse_lines`, with the reason in ``status``."""
    return parsed_df.filter(F.col("status") != "ok").select("status", "bad_line")


def _split(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    has_valid_quoting = line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        has_valid_quoting, quoted_fields
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _cast_field(field: StructField) -> Column:
    text = F.col(f"{field.name}_text")
    if field.dataType == DateType():
        return parse_week(text)
    if field.dataType in _NUMBER_PATTERNS:
        return F.when(
            text.rlike(_NUMBER_PATTERNS[field.dataType]), text.try_cast(field.dataType)
        )
    return text
