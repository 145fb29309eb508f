from dataclasses import replace
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandcycles.operators.holt_winters import DEFAULT_PARAM_GRID
from demandcycles.operators.smooth import CurveShape
from demandcycles.plans.backfill import BY_RUN_DATE, backfill, with_revisions
from demandcycles.plans.curves import (
    compare_fits,
    build_demand_curves,
    build_total_curves,
)
from demandcycles.plans.demand import shop_sums
from demandcycles.plans.refresh import (
    CLUSTERS,
    TOTAL,
    RefreshSettings,
    RefreshTargets,
    refresh,
)
from demandcycles.sources.catalog_table import CatalogTable
from demandcycles.sources.schemas import (
    CLUSTER_MAP,
    RECODE_RULES,
    WEEKLY_DEMAND,
    SchemaMismatchError,
)
from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_demand_row,
    collect_sorted_rows,
    make_seasonal_demand,
    week,
)

SETTINGS = RefreshSettings(run_date=week(110) + timedelta(days=2))


@pytest.fixture
def targets(spark):
    return RefreshTargets.fresh(spark)


@pytest.fixture(scope="module")
def lookups(spark):
    mapping = [
        ("Garden_Pots", "GARDEN"),
        ("Garden_Young", "YOUNG"),
        ("Never_Seen", "EMPTY"),
    ]
    return spark.createDataFrame(
        [(1, "planter", "Garden_Pots")], RECODE_RULES
    ), spark.createDataFrame(mapping, CLUSTER_MAP)


def test_refresh_writes_both_curves_quarantine_and_rejections(spark, targets, lookups):
    null_week_row = make_demand_row(3, 999, begin_of_week=None)
    tuesday_row = make_demand_row(3, 999, begin_of_week=date(2016, 1, 26))
    short_history_rows = [
        make_demand_row(n, 0, 0, category_level_2="Young") for n in range(5)
    ]
    rows = [
        *make_seasonal_demand(112, category_level_2="Planters"),
        *short_history_rows,
        null_week_row,
        null_week_row,
        tuesday_row,
    ]
    rows_read = spark.sparkContext.accumulator(0)

    def count_row(row):
        rows_read.add(1)
        return row

    demand_df = spark.createDataFrame(
        spark.sparkContext.parallelize(rows).map(count_row), WEEKLY_DEMAND
    )
    refresh(demand_df, targets, SETTINGS, *lookups)

    assert rows_read.value == len(rows)
    assert targets.total.read().dtypes == [
        ("begin_of_week", "date"),
        ("smooth_seasonality", "decimal(36,15)"),
    ]
    total_rows = collect_sorted_rows(targets.read_total())
    cluster_rows = collect_sorted_rows(targets.read_clusters())
    assert [row[0] for row in total_rows] == [
        week(n) for n in range(214)
    ] and total_rows[10][1] == pytest.approx(10 - 25.5)
    assert cluster_rows == [
        ("GARDEN", week(n), pytest.approx(100 + 0.5 * n + n % 52, rel=0.25))
        for n in range(214)
    ]
    assert collect_sorted_rows(targets.quarantine.read()) == [
        ("not_monday", *tuesday_row, 1),
        ("null_week", *null_week_row, 2),
    ]
    assert collect_sorted_rows(
        targets.rejections.read(), "curve", "cluster_name", "reason"
    ) == [("cluster", "YOUNG", "too_short")]


def test_interruption_between_writes_leaves_tables_intact_and_rerun_completes(
    spark, targets, lookups
):
    demand_df = spark.createDataFrame(make_seasonal_demand(110), WEEKLY_DEMAND)
    refresh(demand_df, targets, replace(SETTINGS, run_date=week(109)), *lookups)
    previous_rows = collect_sorted_rows(targets.read_clusters())

    def interrupt(curve):
        raise InterruptedError(curve)

    with pytest.raises(InterruptedError, match=TOTAL):
        refresh(demand_df, targets, SETTINGS, *lookups, after_write=interrupt)
    assert (
        targets.total.read().count() == 214
        and collect_sorted_rows(targets.read_clusters()) == previous_rows
        and len(previous_rows) == 213
    )
    refresh(demand_df, targets, SETTINGS, *lookups)
    assert collect_sorted_rows(targets.read_curves().groupBy("curve").count()) == [
        ("cluster", 214),
        ("total", 214),
    ]


def test_rejected_total_does_not_overwrite_stored_curve(spark, targets):
    settings = replace(SETTINGS, curves=(TOTAL,))
    rows = make_seasonal_demand(110)
    missing_week_df = spark.createDataFrame(rows[:50] + rows[51:], WEEKLY_DEMAND)
    refresh(missing_week_df, targets, settings)
    assert targets.read_total().isEmpty()
    refresh(spark.createDataFrame(rows, WEEKLY_DEMAND), targets, settings)
    refresh(missing_week_df, targets, settings)
    assert targets.read_total().count() == 214 and collect_sorted_rows(
        targets.rejections.read(), "reason"
    ) == [("gap",)]


def test_diverging_forecast_nulls_only_values_that_overflow_decimal(
    spark, targets, lookups
):
    exponential_rows = [
        make_demand_row(n, np.expm1(n / 4), category_level_2="Young")
        for n in range(110)
    ]
    refresh(
        spark.createDataFrame(
            make_seasonal_demand(110) + exponential_rows, WEEKLY_DEMAND
        ),
        targets,
        SETTINGS,
        *lookups
    )
    assert collect_sorted_rows(
        targets.read_clusters().groupBy("cluster_name").count()
    ) == [("GARDEN", 214), ("YOUNG", 214)]
    overflow_weeks = [week(n) for n in range(214) if np.expm1(n / 4) >= 1e21]
    assert collect_sorted_rows(
        targets.read_clusters().filter("seasonality IS NULL")
    ) == [("YOUNG", week_start, None) for week_start in overflow_weeks]
    rejections = collect_sorted_rows(
        targets.rejections.read(), "cluster_name", "reason", "first_week", "last_week"
    )
    assert rejections == [
        ("YOUNG", "out_of_range", week_start, week_start)
        for week_start in overflow_weeks
    ]


def test_refresh_stores_cluster_mapping_per_run_date(spark, targets, lookups):
    rows = [
        *make_seasonal_demand(110),
        make_demand_row(109, 1, category_level_2="Young"),
        make_demand_row(0, 1, category_level_2="X"),
    ]
    for week_index, years in ((110, 1), (109, 2), (110, 2)):
        settings = RefreshSettings(
            week(week_index), (CLUSTERS,), CurveShape(years), cluster_fit="grid"
        )
        refresh(spark.createDataFrame(rows, WEEKLY_DEMAND), targets, settings, *lookups)
    assert collect_sorted_rows(spark.table(targets.mappings.name)) == [
        (week(109), "Garden_Pots", "GARDEN", "static", 213),
        (week(110), "Garden_Pots", "GARDEN", "static", 214),
        (week(110), "Garden_Young", "YOUNG", "static", 0),
    ]
    assert spark.read.parquet(targets.clusters.location).count() == 214


def test_refresh_normalizes_numeric_and_date_types_across_sources(spark, targets):
    demand_df = spark.createDataFrame(
        make_seasonal_demand(110), WEEKLY_DEMAND
    ).withColumn("num_instock_items", F.lit(0.5))
    source_dtypes = [
        ("string", "float", "double"),
        ("timestamp", "decimal(36,15)", "float"),
        ("date", "double", "decimal(9,1)"),
    ]
    columns = ("begin_of_week", "qty_capped", "num_instock_items")
    source_dfs = [
        demand_df.filter(F.month(columns[0]) % 3 == i).withColumns(
            {name: F.col(name).cast(dtype) for name, dtype in zip(columns, dtypes)}
        )
        for i, dtypes in enumerate(source_dtypes)
    ]
    invalid_date_df = (
        source_dfs[0]
        .limit(1)
        .withColumn("begin_of_week", F.lit("last week"))
        .drop("shop_id")
    )
    refresh([*source_dfs, invalid_date_df], targets, replace(SETTINGS, curves=(TOTAL,)))
    assert_same_rows(
        targets.read_total(), build_total_curves(demand_df).rows.drop("is_future")
    )
    assert collect_sorted_rows(targets.quarantine.read(), "reason", "shop_id") == [
        ("null_week", None)
    ]


def test_refresh_validates_inputs_before_writing(spark, targets):
    demand_df = spark.createDataFrame([], WEEKLY_DEMAND)
    with pytest.raises(SchemaMismatchError, match="qty_capped is missing"):
        refresh(demand_df.drop("qty_capped"), targets, SETTINGS)
    with pytest.raises(SchemaMismatchError, match="qty_capped is string"):
        refresh(
            [demand_df, demand_df.withColumn("qty_capped", F.lit("1"))],
            targets,
            SETTINGS,
        )
    with pytest.raises(ValueError, match="need recode rules"):
        refresh(demand_df, targets, SETTINGS)
    assert not targets.quarantine.exists()


def test_total_and_demand_curves_handle_gaps_and_zero_stock_differently(spark):
    week_50_by_shop = {1: [], 2: [(0, 0)], 3: [(5, 0)], 4: [(10, 1), (10, 9)]}
    rows = [
        row
        for shop_id in week_50_by_shop
        for row in make_seasonal_demand(110, shop_id=shop_id)
        if row[1] != week(50)
    ]
    rows += [
        make_demand_row(50, *measures, shop_id=shop_id)
        for shop_id, replacements in week_50_by_shop.items()
        for measures in replacements
    ]
    sums_df = shop_sums(spark.createDataFrame(rows, WEEKLY_DEMAND), week(110))
    total_curves = build_total_curves(sums_df, ["shop_id"])
    demand_curves = build_demand_curves(sums_df, ["shop_id"], fit="grid")
    assert collect_sorted_rows(total_curves.rejected, "shop_id", "reason") == [
        (1, "gap"),
        (2, "bad_value"),
        (3, "bad_value"),
    ]
    assert collect_sorted_rows(demand_curves.rejected, "shop_id", "reason") == [
        (3, "bad_value")
    ]
    assert collect_sorted_rows(total_curves.rows.groupBy("shop_id").count()) == [
        (4, 214)
    ]
    assert collect_sorted_rows(demand_curves.rows.groupBy("shop_id").count()) == [
        (1, 214),
        (2, 214),
        (4, 214),
    ]


def test_demand_curves_honour_target_period_and_horizon(spark):
    sums_df = spark.createDataFrame(
        [make_demand_row(n, 10 + n + n % 4, 5) for n in range(12)], WEEKLY_DEMAND
    )
    curve_df = build_demand_curves(
        sums_df, ["shop_id"], "sales", CurveShape(years=3, period=4)
    ).rows
    np.testing.assert_allclose(
        [row[2] for row in collect_sorted_rows(curve_df)],
        [10 + n + n % 4 for n in range(24)],
    )


def test_fits_are_compared_on_holdout_year(spark):
    log_sales = 2 + 0.005 * np.arange(160) + np.arange(160) % 52 / 52
    actual_sales = np.expm1(log_sales) + 3 * (np.arange(160) >= 108)
    sums_df = spark.createDataFrame(
        [make_demand_row(n, sales) for n, sales in enumerate(actual_sales)],
        WEEKLY_DEMAND,
    )
    train = log_sales[:108]
    initial_state = brute_force.simple_initial_state(log_sales)
    fits = [
        brute_force.holt_winters(train, params, *initial_state, horizon=52)
        for params in DEFAULT_PARAM_GRID
    ]
    grid_forecast = np.expm1(
        min(fits, key=lambda fit: ((fit[:108] - train) ** 2).sum())[108:]
    )
    expected = (
        1,
        52,
        3,
        abs(grid_forecast - actual_sales[108:]).mean(),
        abs(actual_sales[56:108] - actual_sales[108:]).mean(),
    )
    assert collect_sorted_rows(
        compare_fits(sums_df, ["shop_id"], origin=week(108))
    ) == [pytest.approx(expected)]


def test_backfill_uses_point_in_time_data_and_writes_only_requested_partitions(spark):
    run_dates = [week(n) + timedelta(days=2) for n in (103, 104, 105)]
    midnight_row = make_demand_row(
        60, 500, loaded_at=datetime.combine(run_dates[1], datetime.min.time())
    )
    on_time_df = spark.createDataFrame(make_seasonal_demand(110), WEEKLY_DEMAND)
    demand_df = on_time_df.union(spark.createDataFrame([midnight_row], WEEKLY_DEMAND))
    table = CatalogTable.fresh(spark, "curves_by_run", BY_RUN_DATE)

    def summarize_runs():
        return collect_sorted_rows(
            with_revisions(table.read())
            .groupBy("run_date")
            .agg(F.count("*"), F.max(F.abs("revision")) > 1)
        )

    backfill(demand_df, table, run_dates[:2])
    initial_files = table.read().inputFiles()
    backfill(demand_df, table, run_dates, runs_per_load=1)
    assert summarize_runs() == [(run_dates[1], 208, None), (run_dates[2], 209, True)]
    backfill(on_time_df, table, run_dates[2:], redo=True)
    assert summarize_runs() == [(run_dates[1], 208, None), (run_dates[2], 209, False)]
    assert set(initial_files) < set(table.read().inputFiles())
    backfill(
        on_time_df.filter(F.col("begin_of_week") != week(50)),
        table,
        run_dates[2:],
        redo=True,
    )
    assert collect_sorted_rows(
        spark.read.parquet(table.location).groupBy("run_date").count()
    ) == [(run_dates[1], 208)]
    assert table.partitions() == set(map(str, run_dates))
