"""Check that the data held per task stays bounded as the input grows. All test data is synthetic."""

import re
from collections import Counter
from datetime import date, datetime
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from demandcycles import runtime
from demandcycles.columns import CATEGORY, CATEGORY_LEVEL_COLUMNS
from demandcycles.queries import (
    forecasts,
    inputs,
    sku_series,
    sku_similarity,
    sums,
    weekly_job,
    weekly_job_sql,
)
from demandcycles.sources import merge, schemas
from demandcycles.sources.folder_table import BY_YEAR, FolderTable
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_demand_row,
    collect_sorted_rows,
    week,
)

N_SERIES, N_WEEKS, TASK_ROWS = 12, 150, 100
START_DATE = week(-N_WEEKS, date(2021, 3, 15))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("series")
    levels = ("Pots", None)
    observations = [
        (key, n, float(5 + n % 52 * key % 13 + 90 * (n == 70)))
        for key in range(N_SERIES)
        for n in range(N_WEEKS)
    ]
    tables = {
        "sku_weeks": [
            (key, week(n, START_DATE), qty, n % 20 < 17, datetime(2021, 3, 15))
            for key, n, qty in observations
        ],
        "weekly_demand": [
            make_demand_row(
                n,
                qty,
                key,
                shop_id=key // 2,
                begin_of_week=week(n, START_DATE),
                category_level_2=levels[key % 2],
            )
            for key, n, qty in observations
        ],
        "demand_restatements": [
            (
                n,
                n % 7,
                week(n, START_DATE),
                "Garden",
                levels[n % 2],
                3.0,
                3.0,
                1,
                2,
                n % 9 == 0,
                datetime(2021, 3, 16),
            )
            for n in range(N_WEEKS)
        ],
        "sku_catalog": [
            (key, "Pot", "Garden", "Pots", None) for key in range(1, N_SERIES)
        ],
        "recode_rules": [(1, "pots", "Planters")],
        "cluster_map": [("Planters", "Spring")],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, getattr(schemas, name.upper())).write.parquet(
            f"{path}/{name}.parquet"
        )
    return str(path)


@pytest.fixture
def assert_spread(spark, folder, monkeypatch, capsys):
    def check(query, n_shuffles):
        """Assert that with small tasks the query returns the same rows and repartitions before any aggregate or sort."""
        expected = query(spark, folder).toArrow()
        monkeypatch.setattr(runtime, "ROWS_PER_TASK", TASK_ROWS)
        result_df = query(spark, folder)
        capsys.readouterr()
        result_df.explain("formatted")
        plan = capsys.readouterr().out
        operators = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
        assert not {"HashAggregate", "Sort"} & set(
            operators[: operators.index("Exchange")]
        )
        assert f", {N_SERIES * N_WEEKS // TASK_ROWS}), REPARTITION_BY_NUM" in plan
        assert operators.count("Exchange") == n_shuffles and expected.num_rows
        assert_same_rows(result_df, expected)

    return check


@pytest.fixture
def dealt_columns(spark, folder, monkeypatch, capsys):
    def get_shuffled_columns(query):
        """Return the input columns of the query's repartition shuffle."""
        monkeypatch.setattr(runtime, "ROWS_PER_TASK", TASK_ROWS)
        query(spark, folder).explain("formatted")
        (exchange_input,) = re.findall(
            r"Exchange\nInput (.*)\n.*REPARTITION_BY_NUM", capsys.readouterr().out
        )
        return set(re.findall(r"(\w+)#", exchange_input))

    return get_shuffled_columns


def test_stockout_detection_has_bounded_task_size(assert_spread):
    assert_spread(forecasts.stockout_lost_sales, n_shuffles=1)


def test_anomaly_detection_has_bounded_task_size(assert_spread):
    assert_spread(sku_series.residual_anomalies, n_shuffles=1)


def test_trend_growth_ranking_has_bounded_task_size(assert_spread):
    assert_spread(sku_series.trend_growth_leaders, n_shuffles=2)


def test_forecast_interval_estimation_has_bounded_task_size(assert_spread):
    assert_spread(forecasts.forecast_intervals, n_shuffles=2)


def test_sales_bridge_has_bounded_task_size(assert_spread):
    assert_spread(sums.sales_per_item_bridge, n_shuffles=2)


def test_sales_bridge_repartition_excludes_category_columns(dealt_columns):
    assert not {*CATEGORY_LEVEL_COLUMNS, CATEGORY} & dealt_columns(
        sums.sales_per_item_bridge
    )


def test_year_over_year_alignment_has_bounded_task_size(assert_spread):
    assert_spread(sums.align_year_over_year, n_shuffles=1)


def test_series_decomposition_has_bounded_task_size(assert_spread):
    assert_spread(sku_series.decompose_series, n_shuffles=1)


def test_seasonal_profile_clustering_has_bounded_task_size(spark, folder, monkeypatch):
    expected = sku_similarity.sku_profile_clusters(spark, folder).toArrow()
    kmeans_spy = Mock(wraps=sku_similarity.kmeans)
    monkeypatch.setattr(sku_similarity, "kmeans", kmeans_spy)
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", N_SERIES * N_WEEKS // 5)
    assert_same_rows(sku_similarity.sku_profile_clusters(spark, folder), expected)
    assert kmeans_spy.call_args.args[0].rdd.getNumPartitions() == 5


@pytest.mark.parametrize("n_words", [1, 1 << 20], ids=["full filter", "sparse filter"])
def test_removes_exactly_the_changed_keys_regardless_of_filter_saturation(
    spark, monkeypatch, n_words
):
    monkeypatch.setattr(merge, "FILTER_WORDS", n_words)
    rows = [
        (number, name) for number in (None, *range(200)) for name in (None, "", "a")
    ]
    existing_df = spark.createDataFrame(2 * rows, "number long, name string")
    changed_df = spark.createDataFrame(
        [*rows[::2], *rows[::4], (900, "new")], "number int, name string"
    )
    assert Counter(
        collect_sorted_rows(
            merge.without_keys(existing_df, changed_df, ["number", "name"])
        )
    ) == Counter(2 * rows[1::2])


def test_unchanged_rows_are_not_shuffled_when_changes_cannot_be_broadcast(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    existing_df = session.range(1000, numPartitions=4).withColumn(
        "task", F.floor(F.col("id") / 250)
    )
    unchanged_df = merge.without_keys(existing_df, session.range(0, 1000, 10), ["id"])
    partitions = unchanged_df.rdd.map(lambda row: row["task"]).glom().collect()
    assert partitions[:4] == [[partition_id] * 225 for partition_id in range(4)]


def record_max_concurrent_writers(method_name, spark, monkeypatch):
    """Patch a DataFrameWriter method and return a list recording each write's open-file limit before a task must sort."""
    original_write = getattr(DataFrameWriter, method_name)
    limits = []

    def record_and_write(*args, **kwargs):
        limits.append(int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")))
        original_write(*args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, method_name, record_and_write)
    return limits


def test_weeks_are_staged_by_year_without_a_sort(spark, folder, monkeypatch):
    limits = record_max_concurrent_writers("insertInto", spark, monkeypatch)
    assert inputs.read_complete_weeks(spark, folder).count() == N_SERIES * N_WEEKS
    assert (
        limits == [runtime.OPEN_FILES]
        and spark.conf.get(runtime.OPEN_FILES_SETTING, None) is None
    )


def test_restated_curve_matches_sql_when_aggregated_across_many_tasks(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", TASK_ROWS)
    without_keys_spy = Mock(wraps=merge.without_keys)
    monkeypatch.setattr(merge, "without_keys", without_keys_spy)
    curve = weekly_job.restated_total_curve(spark, folder).toArrow()
    assert_matches_sql(curve, weekly_job_sql.RESTATED_TOTAL_CURVE, folder)
    writer_task_ids = {
        re.search(r"part-(\d+)", path)[1]
        for path in without_keys_spy.call_args.args[0].inputFiles()
    }
    assert curve.num_rows and len(writer_task_ids) == N_SERIES * N_WEEKS // TASK_ROWS


def test_duplicate_detection_has_bounded_task_size(assert_spread):
    assert_spread(inputs.demand_quality_report, n_shuffles=2)


def test_duplicate_detection_repartition_excludes_category_and_timestamp_columns(
    dealt_columns,
):
    assert not {*CATEGORY_LEVEL_COLUMNS, "loaded_at"} & dealt_columns(
        inputs.demand_quality_report
    )


def test_seasonal_strength_has_bounded_task_size(assert_spread):
    assert_spread(sku_series.seasonal_strength, n_shuffles=1)


@pytest.mark.parametrize(
    "n_years", [3, 40], ids=["all files open", "more years than files"]
)
def test_loads_are_partitioned_by_year_with_concurrent_writers(
    spark, monkeypatch, n_years
):
    demand_df = spark.createDataFrame(
        [make_demand_row(53 * (n % n_years), n) for n in range(120)],
        schemas.WEEKLY_DEMAND,
    )
    table = FolderTable.fresh(spark, "loads", BY_YEAR)
    limits = record_max_concurrent_writers("parquet", spark, monkeypatch)
    table.replace(demand_df)
    assert limits == [runtime.OPEN_FILES] and len(table.partitions()) == n_years
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(demand_df)
