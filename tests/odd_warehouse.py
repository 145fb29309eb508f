"""Build a copy of the smallest test warehouse with synthetic edge-case rows appended."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import TABLES, get_data_dir, week

START_DATE = date(2018, 1, 1)
LAST_WEEK = 166


def _make_load_timestamp(week_number: int, delay_days: int = 7) -> datetime:
    return datetime.combine(
        week(week_number, START_DATE) + timedelta(days=delay_days), time(3)
    )


def _make_demand_rows() -> list[tuple]:
    rows = []
    for n in range(LAST_WEEK + 1):
        week_start = week(n, START_DATE)
        loaded_at = _make_load_timestamp(n)
        qty = float(10 + n % 52 // 4 + n * n % 7)
        rows += [
            (-1, week_start, None, None, qty, qty, 2, 4, loaded_at),
            (-1, week_start, "", "twin", 2 * qty, 2 * qty, 2, 8, loaded_at),
            (-1, week_start, "Flat", "Line", 3.0, 3.0, 1, 7, loaded_at),
            (
                -2,
                week_start,
                "Odd",
                "No Stock",
                qty,
                qty,
                1,
                0 if n == 40 else 5,
                loaded_at,
            ),
            (
                -3,
                week_start,
                "Odd",
                "Idle",
                *((0.0, 0.0, 0, 0) if n % 9 == 0 else (qty, qty + n % 3, 1, 2)),
                loaded_at,
            ),
        ]
    rows += [
        (
            -4,
            week(n, START_DATE),
            "Odd",
            "Young",
            1.0 + n,
            1.0 + n,
            1,
            3,
            _make_load_timestamp(n),
        )
        for n in range(103)
    ]
    rows += [
        (
            -5,
            week(n, START_DATE),
            "ÉTUI",
            "Advent",
            1.0 + n % 5,
            1.0,
            1,
            1 + n % 4,
            _make_load_timestamp(n, 400),
        )
        for n in range(104)
    ]
    rows += [
        (-6, None, "Odd", "Idle", 1.0, 1.0, 1, 1, _make_load_timestamp(3)),
        (-6, None, "Odd", "Idle", 1.0, 1.0, 1, 1, _make_load_timestamp(3)),
        (-6, date(2019, 1, 1), "Odd", "Idle", 1.0, 1.0, 1, 1, _make_load_timestamp(53)),
        (
            -6,
            date(2021, 3, 14),
            "Odd",
            "Idle",
            1.0,
            1.0,
            1,
            1,
            _make_load_timestamp(LAST_WEEK),
        ),
        (
            -6,
            date(2021, 3, 15),
            "Odd",
            "Idle",
            1.0,
            1.0,
            1,
            1,
            _make_load_timestamp(LAST_WEEK),
        ),
        (
            -7,
            week(47, START_DATE),
            "Odd",
            "Advent ",
            nan,
            inf,
            None,
            None,
            _make_load_timestamp(47),
        ),
        (
            -7,
            week(47, START_DATE),
            "Odd",
            "Advent ",
            nan,
            inf,
            None,
            None,
            _make_load_timestamp(47, 14),
        ),
        (
            -7,
            week(48, START_DATE),
            "odd",
            "advent",
            -inf,
            -9.0,
            0,
            2,
            _make_load_timestamp(48),
        ),
        (
            -7,
            week(49, START_DATE),
            "🧸" * 600,
            " " * 600,
            1e20,
            0.125,
            10**18 - 1,
            1,
            _make_load_timestamp(49),
        ),
        (-7, None, "x" * 601, None, 1e21, 1.0, -(10**18), 1, _make_load_timestamp(50)),
    ]
    return rows


def _make_sku_week_rows() -> list[tuple]:
    rows = []
    for n in range(LAST_WEEK + 1):
        week_start, loaded_at, seasonal_qty = (
            week(n, START_DATE),
            _make_load_timestamp(n),
            float(n % 52 // 3 + n * n % 5),
        )
        rows += [
            (sku, week_start, seasonal_qty, True, loaded_at) for sku in range(-9, -1)
        ]
        rows += [
            (-1, week_start, 0.1, None, loaded_at),
            (-10, week_start, seasonal_qty * (n % 4), n % 2 == 0, loaded_at),
        ]
    rows += [
        (
            -11,
            week(n, START_DATE),
            2.0 + n % 3,
            True,
            _make_load_timestamp(n, 500 if n == 9 else 7),
        )
        for n in (0, 9, 103)
    ]
    rows += [
        (-12, week(n, START_DATE), -5.0, False, _make_load_timestamp(n))
        for n in (0, 102)
    ]
    rows += [
        (-13, None, 1.0, True, _make_load_timestamp(0)),
        (-13, date(2020, 1, 1), None, True, _make_load_timestamp(105)),
    ]
    rows += [
        (-14, week(LAST_WEEK, START_DATE), qty, True, _make_load_timestamp(LAST_WEEK))
        for qty in (nan, inf, -inf, None, 4.0, 4.0)
    ]
    return rows


def _make_restatement_rows() -> list[tuple]:
    week_start = week(5, START_DATE)
    earlier_ts = _make_load_timestamp(6)
    later_ts = _make_load_timestamp(9)
    return [
        (3, -1, week_start, None, None, 1.0, nan, None, 9, False, later_ts),
        (3, -1, week_start, None, None, 1.0, nan, None, 9, False, later_ts),
        (2, -1, week_start, None, None, None, None, None, None, True, later_ts),
        (9, -1, week_start, None, None, 7.0, 7.0, 7, 7, False, earlier_ts),
        (4, -1, week_start, "", None, 5.0, 5.0, 5, 5, False, earlier_ts),
        (5, -1, week_start, "", "twin", None, None, None, None, True, later_ts),
        (
            6,
            -99,
            date(2019, 1, 1),
            "New",
            "Figure",
            None,
            None,
            None,
            None,
            True,
            later_ts,
        ),
    ]


_CSV_LINES = [
    '7,2019-03-04,"a ""b"", c",,1,"",2,3',
    '7,2019-03-04,a"b,,1,1,2,3',
    "7,2019-02-29,a,b,1,1,2,3",
    " ",
    ",,,,,,,",
]

EDGE_CASE_ROWS = {
    "weekly_demand": _make_demand_rows(),
    "demand_restatements": _make_restatement_rows(),
    "demand_extract": [
        (-line_number, "odd.csv", line)
        for line_number, line in enumerate(_CSV_LINES, start=1)
    ],
    "sku_weeks": _make_sku_week_rows(),
    "sku_catalog": [
        *[(sku, None, "Odd", "Idle", nan) for sku in range(-9, 0)],
        (-11, "", "Odd", "Advent", 2.5),
        (-14, None, None, "", -inf),
    ],
    "recode_rules": [(-1, "t_l", "Flat Goods")],
    "cluster_map": [
        ("_", "NAMELESS"),
        ("Odd_No Stock", "NO_STOCK"),
        ("Odd_Idle", "IDLE"),
        ("Odd_Young", "YOUNG"),
    ],
}


def write_edge_case_warehouse(output_dir: Path) -> str:
    """Write each table with its edge-case rows to ``output_dir`` and return the directory path."""
    for name in TABLES:
        table = pq.read_table(f"{get_data_dir('sf0.001')}/{name}.parquet")
        edge_cases = pa.Table.from_pylist(
            [dict(zip(table.column_names, row)) for row in EDGE_CASE_ROWS[name]],
            table.schema,
        )
        pq.write_table(
            pa.concat_tables([table, edge_cases]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
