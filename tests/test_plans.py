"""Test behavior that affects cluster performance: predicate pushdown, shuffles, broadcast limits and checkpoints."""

import re
from pathlib import Path
from threading import Barrier
from types import SimpleNamespace

import pytest

from demandcycles.queries import categories, curves, forecasts, sku_series, sums
from demandcycles.runtime import (
    ScratchDir,
    broadcast_if_small,
    materialize,
    get_shared_folder,
    run_concurrently,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def steps(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, warehouse, plan_of):
    plan = plan_of(curves.total_curve_by_target(spark, warehouse))
    assert (
        "LessThan(begin_of_week,2021-03-15)" in plan and steps(plan).count("Scan") == 1
    )
    assert (
        "ReadSchema: struct<begin_of_week:date,qty_capped:double,num_instock_items:bigint>"
        in plan
    )


@pytest.mark.parametrize(
    ("query", "shuffles", "python_steps"),
    [
        (categories.normalize_categories, 0, 0),
        (sums.align_year_over_year, 1, 0),
        (sums.cluster_weekly_series, 2, 0),
        (sku_series.residual_anomalies, 2, 0),
        (sku_series.seasonal_strength, 2, 0),
        (forecasts.seasonal_naive_forecast, 2, 0),
        (forecasts.holt_winters_grid_fit, 2, 1),
        (forecasts.forecast_backtest, 2, 1),
    ],
)
def test_plan_pre_aggregates_and_has_expected_shuffle_count(
    spark, warehouse, plan_of, query, shuffles, python_steps
):
    nodes = steps(plan_of(query(spark, warehouse)))
    assert nodes.count("Exchange") == shuffles
    assert not shuffles or nodes[nodes.index("Exchange") - 1] == "HashAggregate"
    assert sum("Arrow" in node or "Python" in node for node in nodes) == python_steps
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(nodes)


def test_top_n_limit_is_applied_before_shuffle(spark, warehouse, plan_of):
    nodes = steps(plan_of(sku_series.trend_growth_leaders(spark, warehouse)))
    assert nodes[nodes.index("WindowGroupLimit") + 1] == "Exchange"


def test_broadcast_join_is_used_only_below_size_threshold(spark, plan_of):
    large_df = spark.range(10**9)
    lookup_df = spark.range(10**7).selectExpr("id % 100 AS id").distinct()
    assert "BroadcastHashJoin" in plan_of(
        large_df.join(broadcast_if_small(lookup_df), "id")
    )
    assert "BroadcastHashJoin" not in plan_of(
        large_df.join(broadcast_if_small(lookup_df, max_bytes=100), "id")
    )


def test_checkpoints_are_written_to_configured_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.rglob("rdd-*"))
    df = materialize(spark.range(3))
    assert (
        get_shared_folder(spark) == str(checkpoint_dir)
        and set(checkpoint_dir.rglob("rdd-*")) - existing_checkpoints
        and df.count() == 3
    )


def test_scratch_dir_cleanup_preserves_materialized_results(spark):
    with ScratchDir(spark, "test") as scratch:
        result_df = materialize(scratch.keep(spark.range(3)))
        assert any(Path(scratch.folder).rglob("*.parquet"))
    assert not Path(scratch.folder).exists() and result_df.count() == 3


def test_run_concurrently_overlaps_steps_and_preserves_order_and_local_properties(
    spark,
):
    context = spark.sparkContext
    barrier = Barrier(2, timeout=30)

    def run_step(step_id):
        barrier.wait()
        return step_id, context.getLocalProperty("team")

    context.setLocalProperty("team", "planning")
    assert run_concurrently(spark, lambda: run_step(1), lambda: run_step(2)) == [
        (1, "planning"),
        (2, "planning"),
    ]


def test_run_concurrently_reraises_after_remaining_steps_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[3,2,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    ("in_use", "is_reset"),
    [(None, True), ("file:/old/1f", True), ("hdfs://a/shared/1f", False)],
)
def test_configured_checkpoint_dir_overrides_previous_setting(in_use, is_reset):
    set_dir_calls = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: in_use,
        setCheckpointDir=set_dir_calls.append,
    )
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert (
        get_shared_folder(session) == "hdfs:///shared"
        and bool(set_dir_calls) == is_reset
    )
