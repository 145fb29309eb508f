"""The storage-independent interface for result tables."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from demandcycles.sources.schemas import SchemaMismatchError
from demandcycles.sources.storage_types import column_named, get_max_text_length


class Table(Protocol):
    """A table whose schema is set by the first load and enforced on later loads."""

    def create_if_absent(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table, creating it if needed. A failed load leaves existing data intact."""

    def read(self) -> DataFrame:
        """Read the table's current contents."""


def conform_to_schema(
    rows: DataFrame, schema: StructType, table_name: str
) -> DataFrame:
    """Reorder and cast the columns of ``rows`` to a table's schema, matching them by name.

    Missing or unknown columns raise :class:`SchemaMismatchError` immediately. A value that overflows
    its type or length limit fails the load at execution time.
    """
    actual_cols = {name.lower() for name in rows.columns}
    expected_cols = {name.lower() for name in schema.names}
    if actual_cols != expected_cols:
        missing = sorted(expected_cols - actual_cols)
        unknown = sorted(actual_cols - expected_cols)
        raise SchemaMismatchError(
            f"load of {table_name} refused: missing columns {missing}, unknown columns {unknown}"
        )
    for field in schema:
        if max_length := get_max_text_length(field):
            text = column_named(field.name)
            length_error = F.raise_error(
                f"a value of {field.name} is longer than {max_length} characters"
            )
            rows = rows.withColumn(
                field.name,
                F.when(F.length(text) > max_length, length_error).otherwise(text),
            )
    return rows.to(schema.toNullable())
