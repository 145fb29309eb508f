"""Shared test helpers for building small time series and comparing results against reference SQL."""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, time, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from demandcycles.operators.tiles import BLOCK_SIZE, Vectors
from demandcycles.sources.schemas import WEEKLY_DEMAND

FIRST_MONDAY = date(2016, 1, 4)

TABLES = (
    "weekly_demand",
    "demand_restatements",
    "demand_extract",
    "sku_weeks",
    "sku_catalog",
    "recode_rules",
    "cluster_map",
)


def get_data_dir(scale: str) -> str:
    """Return the warehouse directory for a scale factor under ``TEST_DATA_DIR``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def week(number: int, start: date = FIRST_MONDAY) -> date:
    """Return the Monday ``number`` weeks after ``start``."""
    return start + timedelta(weeks=int(number))


def make_series_df(
    spark: SparkSession, values: Mapping[str, Iterable], start: date = FIRST_MONDAY
) -> DataFrame:
    """Build a ``(name, begin_of_week, y)`` DataFrame, omitting weeks whose value is ``...``."""
    rows = [
        (name, week(week_number, start), None if y is None else float(y))
        for name, series in values.items()
        for week_number, y in enumerate(series)
        if y is not ...
    ]
    return spark.createDataFrame(rows, "name string, begin_of_week date, y double")


def make_demand_row(
    number: int, sales: float | None, stock: int | None = 1, **overrides
) -> tuple:
    """Build a demand row for week ``number``, loaded the following Monday; ``overrides`` replace column values."""
    loaded_at = datetime.combine(week(number + 1), time(3))
    sales = None if sales is None else float(sales)
    row = dict(
        zip(
            WEEKLY_DEMAND.names,
            (1, week(number), "Garden", "Pots", sales, sales, 1, stock, loaded_at),
        )
    )
    return tuple((row | overrides).values())


def make_seasonal_demand(n_weeks: int, **overrides) -> list[tuple]:
    """Build demand rows with a linear trend and sawtooth seasonality."""
    return [
        make_demand_row(n, 100 + 0.5 * n + n % 52, **overrides) for n in range(n_weeks)
    ]


def make_vectors(
    spark: SparkSession, matrices, block_size: int = BLOCK_SIZE, partitions: int = 2
) -> Vectors:
    """Build ``Vectors`` from a matrix or a dict of matrices keyed by ``team``, using the row index as ``id``."""
    is_grouped = isinstance(matrices, dict)
    rows = [
        (team, row_index, [float(value) for value in row])
        for team, matrix in (matrices if is_grouped else {"": matrices}).items()
        for row_index, row in enumerate(matrix)
    ]
    df = spark.createDataFrame(
        rows, "team string, id long, values array<double>"
    ).repartition(partitions)
    return Vectors.of(
        df if is_grouped else df.drop("team"),
        "id",
        ["team"] if is_grouped else [],
        block_size,
    )


def collect_series_values(df: DataFrame, column: str, key: str = "name") -> dict:
    """Collect ``column`` into one list per series, ordered by week."""
    values_by_key: dict = {}
    for row in sorted(df.collect(), key=lambda row: row["begin_of_week"]):
        values_by_key.setdefault(row[key], []).append(row[column])
    return values_by_key


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(conn.sql(sql))


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    """Assert that ``result`` has the same columns, types and rows as the SQL query's output."""
    assert_same_rows(result, run_sql(sql, data_dir))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both inputs contain the same rows in any order, with a rounding tolerance for doubles."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} instead of {_get_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    dtypes = _get_column_types(actual)
    sort_keys = sorted(
        (name for name in dtypes if dtypes[name] != "list"),
        key=lambda name: dtypes[name] == "double",
    )
    actual, expected = (_sort_table(table, sort_keys) for table in (actual, expected))
    for name, dtype in dtypes.items():
        actual_col = actual[name]
        expected_col = expected[name]
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"{name} is null in other rows"
        if dtype == "list":
            assert pc.list_value_length(actual_col).equals(
                pc.list_value_length(expected_col)
            ), f"{name} has other lengths"
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        if dtype in ("list", "double"):
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-7,
                err_msg=name,
            )
        else:
            assert actual_col.equals(expected_col), f"{name} differs"


def _get_column_types(table: pa.Table) -> dict[str, str]:
    return {
        field.name: "list" if pa.types.is_list(field.type) else str(field.type)
        for field in table.schema
    }


def _sort_table(table: pa.Table, sort_keys: Sequence[str]) -> pa.Table:
    return table.sort_by([(name, "ascending") for name in sort_keys])
