"""Column expressions for text and whole rows, evaluated entirely in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are delimited by the six ASCII whitespace characters.
WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Struct column that holds the input row to avoid name collisions with an operator's working columns.
ROW_STRUCT_COLUMN = "row"


def null_to_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def split_words(text: Column | str) -> Column:
    """Split text into an array of words, preserving order."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    """Count the words in a text."""
    return F.size(split_words(text)).cast("long")


def null_safe_hash(*columns: Column | str) -> Column:
    """Hash the columns along with their null flags, so the position of a null affects the result."""
    return F.xxhash64(*columns, *(F.isnull(column) for column in columns))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it in a higher-order array function."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def wrap_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest each input row in a struct column alongside the given working columns."""
    return df.select(
        F.struct("*").alias(ROW_STRUCT_COLUMN),
        *(column.alias(name) for name, column in columns.items()),
    )


def unwrap_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Restore the rows nested by :func:`wrap_rows`, adding or replacing ``columns``."""
    row = F.col(ROW_STRUCT_COLUMN)
    for name, column in columns.items():
        row = row.withField(name, column)
    return df.select(row.alias(ROW_STRUCT_COLUMN)).select(f"{ROW_STRUCT_COLUMN}.*")
