"""Query tests on small synthetic datasets whose expected results can be calculated by hand."""

from datetime import datetime, time, timedelta
from math import inf, nan

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from demandcycles.plans.demand_model import build_model_inputs
from demandcycles.plans.snapshot import Snapshot
from demandcycles.queries import (
    clusters,
    curves,
    forecasts,
    inputs,
    sku_series,
    sums,
    weekly_job,
)
from demandcycles.sources import schemas
from tests.support import TABLES, make_demand_row, collect_sorted_rows, week

RUN_PARAMS = {"run_date": week(104) + timedelta(days=2)}
LOOKUPS = {
    "cluster_map": [("Garden_Pots", "POTS"), ("Garden_Old", "OLD")],
    "recode_rules": [(1, "tub", "Garden_Pots")],
}


@pytest.fixture
def folder_of(tmp_path):
    def write_tables(**tables):
        for name in TABLES:
            schema = to_arrow_schema(getattr(schemas, name.upper()))
            rows = [
                dict(zip(schema.names, row)) for row in (LOOKUPS | tables).get(name, [])
            ]
            pq.write_table(
                pa.Table.from_pylist(rows, schema), tmp_path / f"{name}.parquet"
            )
        return str(tmp_path)

    return write_tables


def near(*rows):
    return [
        tuple(
            pytest.approx(value, abs=1e-7) if isinstance(value, (int, float)) else value
            for value in row
        )
        for row in rows
    ]


def spiked(n_weeks=104, base=2, spike=52, **overrides):
    """Build demand rows with ``base`` sales per item, plus ``spike`` in week 10 of each 52-week cycle.

    With the defaults, the seasonal component is 51 in week 10 and -1 elsewhere, which smooths to 9.4 in weeks 8 to 12.
    """
    return [
        make_demand_row(n, base + spike * (n % 52 == 10), **overrides)
        for n in range(n_weeks)
    ]


def make_sku_row(sku, week_index, qty, in_stock=True):
    return (sku, week(week_index), qty, in_stock, datetime(2020, 1, 1))


def make_catalog_row(sku, category_level_2="Pots", cap=None):
    return (sku, None, "Garden", category_level_2, cap)


def test_quality_report_counts_each_issue_type(spark, folder_of):
    late_cutoff = datetime.combine(week(2), time())
    rows = [
        make_demand_row(0, nan, category_level_2=None, loaded_at=late_cutoff),
        make_demand_row(
            0, nan, category_level_2=None, loaded_at=late_cutoff - timedelta(seconds=1)
        ),
        make_demand_row(0, -inf, 0, begin_of_week=None),
        make_demand_row(0, -1, None, begin_of_week=week(104) + timedelta(days=1)),
        make_demand_row(104, 1, 0),
        make_demand_row(103, 0, 0, shop_id=2),
    ]
    report_df = inputs.demand_quality_report(
        spark, folder_of(weekly_demand=rows), **RUN_PARAMS
    )
    assert collect_sorted_rows(report_df) == [
        (1, 5, 1, 1, 2, 1, 4, 1, 1, 1),
        (2, 1, 0, 0, 0, 0, 0, 0, 0, 0),
    ]


@pytest.mark.parametrize(
    "levels",
    [
        [
            (None, None),
            ("", None),
            (None, ""),
            ("", ""),
            ("a", None),
            (None, "a"),
            ("A", None),
            ("a ", None),
        ],
        [
            ("Garden", "Pots 53605"),
            ("Garden", "Pots 117572"),
            ("Garden", None),
            (None, None),
        ],
        [],
    ],
    ids=["nulls and near twins", "texts with one hash", "no rows"],
)
def test_quality_report_counts_only_equal_rows_as_duplicates(spark, folder_of, levels):
    rows = [
        make_demand_row(
            0,
            sales,
            shop_id=None,
            category_level_1=level_1,
            category_level_2=level_2,
            loaded_at=None,
        )
        for level_1, level_2 in levels
        for sales in (0.0, -0.0, nan, nan, None, None, 1)
    ]
    report_df = inputs.demand_quality_report(
        spark, folder_of(weekly_demand=rows), **RUN_PARAMS
    )
    expected = [(None, len(rows), 3 * len(levels), 0)] if rows else []
    assert (
        collect_sorted_rows(report_df, "shop_id", "n_rows", "n_repeats", "n_late")
        == expected
    )


def test_cap_applies_to_weekly_total_per_sku(spark, folder_of):
    sunday_row = (1, week(0) + timedelta(days=6), 4.0, False, None)
    rows = [
        make_sku_row(1, 0, 4),
        sunday_row,
        make_sku_row(2, 0, 9, None),
        make_sku_row(3, 0, -2),
        make_sku_row(3, 0, inf),
        make_sku_row(1, 104, 1),
    ]
    rows += [
        make_sku_row(8, 0, 7),
        make_sku_row(9, 0, None, False),
        (1, None, 1.0, True, None),
    ]
    catalog = [
        make_catalog_row(1, cap=5),
        make_catalog_row(2, cap=nan),
        make_catalog_row(3, cap=1),
        (9, None, "", None, None),
    ]
    assert collect_sorted_rows(
        inputs.weekly_input_from_skus(
            spark, folder_of(sku_weeks=rows, sku_catalog=catalog), **RUN_PARAMS
        )
    ) == [
        (week(0), None, None, 7, 7, 1, 1),
        (week(0), "", None, 0, 0, 0, 0),
        (week(0), "Garden", "Pots", 8 + 9 - 2, 5 + 9 - 2, 2, 2),
    ]


def test_curve_feed_covers_every_sku_and_week_with_nulls_past_curve_end(
    spark, folder_of
):
    data_dir = folder_of(
        weekly_demand=spiked(),
        sku_catalog=[make_catalog_row(1, "TUBS"), make_catalog_row(2, None)],
    )
    feed_df = forecasts.sku_curve_feed(spark, data_dir, run_date=week(105))
    total_curve = {n: 9.4 if 8 <= n % 52 <= 12 else -1 for n in range(208)}
    cluster_curve = {n: 54 if n % 52 == 10 else 2 for n in range(208)}
    assert collect_sorted_rows(feed_df) == near(
        *[
            (1, week(n), "POTS", total_curve.get(n), cluster_curve.get(n))
            for n in range(105, 209)
        ],
        *[(2, week(n), None, total_curve.get(n), None) for n in range(105, 209)],
    )


def test_new_sku_forecast_scales_cluster_curve_using_in_stock_weeks(spark, folder_of):
    rows = [
        make_sku_row(1, 62, 20),
        make_sku_row(1, 62, 8, False),
        make_sku_row(1, 63, nan),
        make_sku_row(1, 64, 99, False),
        make_sku_row(1, 51, 99),
    ]
    rows += [
        make_sku_row(2, 70, 5, None),
        make_sku_row(3, 70, 5),
        make_sku_row(4, 70, 5),
        make_sku_row(5, 70, 5),
    ]
    demand = spiked() + spiked(base=0, spike=0, category_level_2="Old")
    catalog = [
        make_catalog_row(1),
        make_catalog_row(2),
        make_catalog_row(3, "Unmapped"),
        make_catalog_row(4, "Old"),
    ]
    result_df = forecasts.sku_forecast_from_cluster(
        spark,
        folder_of(weekly_demand=demand, sku_weeks=rows, sku_catalog=catalog),
        **RUN_PARAMS,
    )
    assert collect_sorted_rows(result_df) == near(
        *[(1, week(n), "POTS", 28 / 56, 27 if n == 114 else 1) for n in range(104, 156)]
    )


def test_deseasonalizing_subtracts_same_seasonal_component_for_every_shop(
    spark, folder_of
):
    other_shop_rows = [
        make_demand_row(10, 100, 1, shop_id=2),
        make_demand_row(10, 8, 1, shop_id=2),
        make_demand_row(20, None, 0, shop_id=2),
    ]
    data_dir = folder_of(weekly_demand=spiked() + other_shop_rows)
    actual = collect_sorted_rows(
        curves.deseasonalized_shop_demand(spark, data_dir, **RUN_PARAMS)
    )
    assert actual[103:] == near(
        (1, week(103), 2, 2, -1, 3),
        (2, week(10), 108, 54, 9.4, 44.6),
        (2, week(20), 0, None, -1, None),
    )
    assert collect_sorted_rows(
        curves.deseasonalized_shop_demand(spark, data_dir, run_date=week(1))
    ) == [(1, week(0), 2, 2, None, None)]


def test_peak_weeks_break_ties_by_earliest_week(spark, folder_of):
    rows = (
        spiked()
        + spiked(spike=0, category_level_2="Flat")
        + spiked(103, category_level_2="Young")
    )
    expected = [
        ("Flat", "peak", 104, 0),
        ("Flat", "trough", 104, 0),
        ("Pots", "peak", 112, 9.4),
        ("Pots", "trough", 104, -1),
    ]
    assert collect_sorted_rows(
        curves.category_peak_weeks(spark, folder_of(weekly_demand=rows), **RUN_PARAMS)
    ) == near(
        *[
            (f"Garden_{category}", kind, n + 1, week(first_week + n), value)
            for category, kind, first_week, value in expected
            for n in range(3)
        ]
    )


def test_growth_leaders_are_top_ten_per_category_with_ties_broken_by_lowest_sku_id(
    spark, folder_of
):
    slopes = {**dict.fromkeys(range(1, 12), 1), 12: 2, 20: -1, 30: 9}
    rows = [
        make_sku_row(sku, n, slope * n)
        for sku, slope in slopes.items()
        for n in range(104)
    ]
    rows += [make_sku_row(21, n, 9 * n) for n in range(-5, 103)] + [
        make_sku_row(22, 1, 1),
        make_sku_row(22, 103, 999),
    ]
    catalog = [make_catalog_row(sku) for sku in range(1, 13)] + [
        make_catalog_row(sku, None) for sku in (20, 21, 22)
    ]
    assert collect_sorted_rows(
        sku_series.trend_growth_leaders(
            spark, folder_of(sku_weeks=rows, sku_catalog=catalog), **RUN_PARAMS
        )
    ) == near(
        ("Garden_", 1, 20, -103, -52),
        ("Garden_Pots", 1, 12, 206, 104),
        *[("Garden_Pots", sku + 1, sku, 103, 52) for sku in range(1, 10)],
    )


def test_unmapped_category_suggestions_pick_first_of_most_correlated_clusters(
    spark, folder_of
):
    sales = {
        "Pots": (1, 3, 7),
        "Old": (3, 7, 15),
        "Up": (None, 1, 3),
        "Down": (7, 3, 1),
        "Flat": (3, 3, 3),
    }
    rows = [
        make_demand_row(104 + n, qty, category_level_2=category)
        for category in sales
        for n, qty in enumerate(sales[category])
        if qty
    ]
    data_dir = folder_of(
        weekly_demand=[*rows, make_demand_row(103, 500, category_level_2="Ended")]
    )
    assert collect_sorted_rows(
        clusters.unmapped_category_suggestions(spark, data_dir)
    ) == near(
        ("Garden_Down", 11, 11 / 60, "OLD", -1),
        ("Garden_Flat", 9, 9 / 60, None, None),
        ("Garden_Up", 4, 4 / 60, "OLD", 1),
    )


def test_restatements_that_remove_peak_flatten_total_curve(spark, folder_of):
    def make_restatement(restatement_id, week_index, sales, day, shop=1):
        return (
            restatement_id,
            shop,
            week(week_index),
            "Garden",
            "Pots",
            None,
            sales,
            None,
            1,
            sales is None,
            datetime(2019, 1, day),
        )

    rows = spiked() + [make_demand_row(30, 2, shop_id=2)]
    restatements = [
        make_restatement(1, 10, 2, 2),
        make_restatement(2, 10, 77, 1),
        make_restatement(3, 62, 77, 1),
        make_restatement(4, 62, 2, 1),
    ]
    restatements += [
        make_restatement(5, 30, 500, 1, shop=2),
        make_restatement(6, 30, None, 2, shop=2),
        restatements[0],
    ]
    result_df = weekly_job.restated_total_curve(
        spark,
        folder_of(weekly_demand=rows, demand_restatements=restatements),
        **RUN_PARAMS,
    )
    assert collect_sorted_rows(result_df) == near(
        *[(week(n), 0, -9.4 if 8 <= n % 52 <= 12 else 1) for n in range(208)]
    )


def test_shop_forecasts_are_reconciled_to_chain_forecast(spark, folder_of):
    # Shops 1 and 2 sell 2 and 6 per item. New shop 3 replaces shop 2, so the chain average stays at 4.
    rows = (
        spiked(spike=0)
        + spiked(103, 6, 0, shop_id=2)
        + [
            make_demand_row(103, 6, shop_id=3),
            make_demand_row(103, 0, 0, shop_id=4),
        ]
    )
    result_df = curves.reconciled_shop_forecasts(
        spark, folder_of(weekly_demand=rows), **RUN_PARAMS
    )
    assert collect_sorted_rows(result_df) == near(
        *[(1, "POTS", week(n), 1, True, 2, 4, 2 * 4 / 3) for n in range(104, 208)],
        *[(3, "POTS", week(n), 1, False, 4, 4, 4 * 4 / 3) for n in range(104, 208)],
    )


def test_sales_bridge_separates_demand_mix_and_range_effects(spark, folder_of):
    rows = [
        make_demand_row(0, 2, 1),
        make_demand_row(52, 9, 3),
        make_demand_row(0, 6, 1, shop_id=2),
        make_demand_row(52, 9, 1, shop_id=2),
    ]
    rows += [
        make_demand_row(52, 22, 1, category_level_2="New"),
        make_demand_row(1, 5, 1),
        make_demand_row(53, 7, 1, shop_id=2),
    ]
    rows += [make_demand_row(2, 5, 0), make_demand_row(54, 5, 1)]
    assert collect_sorted_rows(
        sums.sales_per_item_bridge(spark, folder_of(weekly_demand=rows))
    ) == near(
        ("cluster", "POTS", week(52), 2, 4.5 - 4, 2, -1.5, 0),
        ("cluster", "POTS", week(53), 0, 2, 0, 0, 2),
        ("total", "ALL", week(52), 2, 8 - 4, 2, -1.5, 3.5),
        ("total", "ALL", week(53), 0, 2, 0, 0, 2),
    )


@pytest.mark.parametrize(
    ("sold", "mapped"),
    [("Seeds", "Bulbs"), ("Pots 172372", "Bulbs"), ("Seeds", "Pots 172372")],
    ids=[
        "different hashes",
        "a sold category shares the hash",
        "a mapped category shares the hash",
    ],
)
def test_sales_bridge_handles_hash_collisions_nulls_and_duplicates(
    spark, folder_of, sold, mapped
):
    demand_values = [(0, 2, 1), (0, 2, 1), (52, 3, 1), (52, nan, None), (52, None, 0)]
    rows = [
        make_demand_row(*values, shop_id=None, category_level_2="Pots 137338")
        for values in demand_values
    ]
    rows += [
        make_demand_row(52, 6, shop_id=None, category_level_2=sold),
        make_demand_row(52, 7, begin_of_week=None),
    ]
    rows += [make_demand_row(52, 9, category_level_1=None, category_level_2=None)]
    mapping = [
        ("Garden_Pots 137338", "POTS"),
        *2 * [(f"Garden_{mapped}", "OTHER")],
        (None, "OTHER"),
    ]
    assert collect_sorted_rows(
        sums.sales_per_item_bridge(
            spark, folder_of(weekly_demand=rows, cluster_map=mapping)
        )
    ) == near(
        ("cluster", "POTS", week(52), 1, 3 - 2, 1, 0, 0),
        ("total", "ALL", week(52), 1, 6 - 2, 1, 0, 3),
    )


def test_sales_bridge_is_empty_for_empty_input(spark, folder_of):
    assert (
        collect_sorted_rows(
            sums.sales_per_item_bridge(spark, folder_of(cluster_map=[]))
        )
        == []
    )


def test_stockout_lost_sales_are_higher_in_seasonal_peak(spark, folder_of):
    rows = [
        make_sku_row(1, 40, 900),
        *[make_sku_row(1, n, 4) for n in range(41, 54)],
        make_sku_row(1, 53, None, False),
    ]
    rows += [
        make_sku_row(1, 61, 1, False),
        make_sku_row(1, 62, 0, False),
        make_sku_row(1, 63, 5, None),
        make_sku_row(1, 64, 9, False),
    ]
    rows += [
        make_sku_row(2, 0, 0, False),
        make_sku_row(2, 1, 3),
        make_sku_row(2, 62, 0, False),
        make_sku_row(2, 63, 1, False),
    ]
    data_dir = folder_of(
        weekly_demand=spiked(), sku_weeks=rows, sku_catalog=[make_catalog_row(1)]
    )
    assert collect_sorted_rows(
        forecasts.stockout_lost_sales(spark, data_dir, **RUN_PARAMS)
    ) == near(
        (1, week(61), 2, 1, True, 2 * (2 + 54), 111),
        (1, week(64), 1, 9, True, 4, 0),
        (2, week(0), 1, 0, False, None, None),
        (2, week(62), 2, 1, False, 6, 5),
    )


def test_best_model_forecast_selects_lowest_error_model_per_sku(spark, folder_of):
    # The holdout period covers weeks 156 to 168, which includes the cluster's peak in week 166.
    sales_by_sku = {
        1: {n: 3 for n in range(169)},
        2: {n: n % 52 - 1 for n in range(100, 169)},
        3: {n: 1 + 26 * (n == 166) for n in range(150, 169)},
        4: {n: 10 * n for n in range(169)},
        5: {165: 8},
    }
    rows = [
        make_sku_row(sku, week_index, qty)
        for sku, sales in sales_by_sku.items()
        for week_index, qty in sales.items()
    ]
    data_dir = folder_of(
        weekly_demand=spiked(169), sku_weeks=rows, sku_catalog=[make_catalog_row(3)]
    )
    actual = collect_sorted_rows(
        forecasts.sku_best_model_forecast(spark, data_dir, run_date=week(169))
    )
    forecast_weeks = range(169, 221)
    assert actual[:156] + actual[208:] == near(
        *[(1, week(n), "mean", 0, 3) for n in forecast_weeks],
        *[(2, week(n), "naive", 1 / 13, max(n % 52 - 1, 0)) for n in forecast_weeks],
        *[(3, week(n), "cluster", 0, 1 + 26 * (n == 218)) for n in forecast_weeks],
        *[(5, week(n), "mean", None, 2) for n in forecast_weeks],
    )
    assert [row[:2] for row in actual[156:208]] == [
        (4, week(n)) for n in forecast_weeks
    ] and actual[156][3] <= 130


def test_append_horizon_keeps_skus_with_insufficient_history(spark, folder_of):
    rows = [
        *[make_sku_row(1, week_index, 5) for week_index in range(104)],
        make_sku_row(2, 0, 1),
        make_sku_row(2, 2, 3),
    ]
    assert collect_sorted_rows(
        forecasts.append_horizon(spark, folder_of(sku_weeks=rows), **RUN_PARAMS)
    ) == near(
        *[(1, week(n), 5, n >= 104) for n in range(156)],
        *[(2, week(n), qty, False) for n, qty in enumerate((1, 0, 3))],
    )


def test_decomposition_starts_at_first_observed_week(spark, folder_of):
    result_df = curves.decompose(
        spark,
        folder_of(weekly_demand=[make_demand_row(n, np.e - 1) for n in range(-40, 64)]),
    )
    assert collect_sorted_rows(result_df) == near(
        *[(1, "POTS", week(n), 1, 1, 0, 0) for n in range(-40, 64)]
    )


def test_forecast_intervals_use_oldest_partial_year(spark, folder_of):
    rows = [
        make_sku_row(sku, n, 100 if (sku, n) == (2, 3) else 4)
        for sku in (1, 2)
        for n in range(10 + 104 + 26)
    ]
    result_df = forecasts.forecast_intervals(
        spark, folder_of(sku_weeks=rows), run_date=week(140)
    )
    constant_sku_intervals, outlier_sku_intervals = np.split(
        np.array(collect_sorted_rows(result_df, "sku_id", "range_low", "range_high")), 2
    )
    assert (
        np.allclose(constant_sku_intervals[:, 1:], 4, atol=1e-5)
        and (outlier_sku_intervals[:, 2] - outlier_sku_intervals[:, 1] > 1).all()
    )


def test_model_inputs_use_point_in_time_curves_for_each_quarterly_origin(
    spark, folder_of
):
    # Demand doubles in the last quarter; SKU 2 only has sales in the early weeks.
    demand = spiked(117, spike=0) + [
        make_demand_row(week_index, 4) for week_index in range(117, 130)
    ]
    rows = [
        *[make_sku_row(1, week_index, 5) for week_index in range(130)],
        *[make_sku_row(2, week_index, 5) for week_index in range(12, 30)],
    ]
    data_dir = folder_of(
        weekly_demand=demand, sku_weeks=rows, sku_catalog=[make_catalog_row(1)]
    )
    actual = collect_sorted_rows(
        build_model_inputs(Snapshot(spark, data_dir, week(130))),
        "sku_id",
        "origin",
        "cluster_curve",
    )
    assert [row[:2] for row in actual] == [
        *[(1, week(n)) for n in range(13, 131, 13)],
        (2, week(13)),
        (2, week(26)),
    ]
    assert (
        actual[6][2] is None
        and actual[8][2] == pytest.approx([2] * 65)
        and actual[9][2][-1] > 3
    )
