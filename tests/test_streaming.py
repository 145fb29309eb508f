from dataclasses import replace
from datetime import date
from math import inf, nan
from pathlib import Path
from unittest.mock import Mock

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException

from demandcycles.operators.categories import MAX_INLINE_RULES
from demandcycles.operators.holt_winters import DEFAULT_SMOOTHING_PARAMS
from demandcycles.sources import merge
from demandcycles.sources.folder_table import (
    BY_WEEK,
    BY_YEAR,
    FolderTable,
    partition_by_hash,
)
from demandcycles.sources.schemas import (
    CLUSTER_MAP,
    DEMAND_RESTATEMENTS,
    RECODE_RULES,
    SKU_WEEKS,
    WEEKLY_DEMAND,
)
from demandcycles.streaming import demand, skus
from demandcycles.streaming.feed import LARGE_STATE_SETTINGS, Feed
from tests import brute_force
from tests.support import (
    make_demand_row,
    collect_sorted_rows,
    make_seasonal_demand,
    week,
)
from tests.test_upkeep import NEWER_RESTATEMENTS, OLDER_RESTATEMENTS

BY_SKU = partition_by_hash("sku_id", 4)


class FailAfterWriteTable(FolderTable):
    """A table that simulates a crash after a batch is written but before the checkpoint is committed."""

    def replace(self, *args, **kwargs):
        super().replace(*args, **kwargs)
        raise InterruptedError("died after writing")


@pytest.fixture
def feed(spark, tmp_path):
    return Feed(spark, f"{tmp_path}/inbox", f"{tmp_path}/progress")


@pytest.fixture
def table(spark, tmp_path):
    return lambda name, partitioning=None, kind=FolderTable: kind(
        spark, f"{tmp_path}/{name}", partitioning
    )


def append_to_feed(feed, rows, schema):
    feed.spark.createDataFrame(rows, schema).write.mode("append").parquet(feed.inbox)


def await_query_failure(query):
    with pytest.raises(StreamingQueryException, match="died after writing"):
        query.awaitTermination()


def sku_rows(sku, qty_by_week):
    return [
        (sku, week(week_idx), float(qty), True, None)
        for week_idx, qty in qty_by_week.items()
    ]


def test_ingest_is_exactly_once_after_failure_between_table_writes(feed, table):
    input_dir = Path(feed.inbox)
    input_dir.mkdir()
    # Synthetic records, two of which are intentionally invalid.
    (input_dir / "first.csv").write_text(
        "1,2019-03-04,a,b,,6,,2\n1,2019-03-05,a,b,,1,,1\ncut off\n"
    )
    await_query_failure(
        demand.start_extract_ingest(
            feed,
            table("rows", kind=FailAfterWriteTable),
            table("bad"),
            table("sums", BY_YEAR),
        )
    )
    (input_dir / "second.csv").write_text(
        "1,2019-03-04,a,b,,,,1\n2,2018-01-01,a,b,,5,,0\n"
    )
    demand.start_extract_ingest(
        feed, table("rows"), table("bad"), table("sums", BY_YEAR)
    ).awaitTermination()

    assert table("rows").read().count() == 3
    assert collect_sorted_rows(table("bad").read(), "status") == [
        ("bad_fields",),
        ("not_monday",),
    ]
    assert collect_sorted_rows(demand.read_ingested_sums(table("sums"))) == [
        (1, date(2019, 3, 4), 6, 3, 2, 2),
        (2, date(2018, 1, 1), 5, 0, 1, None),
    ]


@pytest.mark.parametrize("n_rules", [1, MAX_INLINE_RULES + 1])
def test_late_row_updates_cluster_week_after_restart(spark, feed, table, n_rules):
    rules = [(i, "pots" + "!" * i, "Planters") for i in range(n_rules)]
    lookups = spark.createDataFrame(rules, RECODE_RULES), spark.createDataFrame(
        [("Planters", "C")], CLUSTER_MAP
    )
    append_to_feed(
        feed,
        [
            make_demand_row(0, 4, 0),
            make_demand_row(200, 0, 0),
            make_demand_row(0, 9, category_level_2="Unmapped"),
        ],
        WEEKLY_DEMAND,
    )
    await_query_failure(
        demand.start_cluster_weekly(
            feed, *lookups, table("sums", BY_YEAR, FailAfterWriteTable)
        )
    )
    ratios = collect_sorted_rows(
        demand.read_cluster_weekly(table("sums")), "begin_of_week", "sales_norm"
    )
    assert ratios == [(week(0), None), (week(200), 0)]
    append_to_feed(feed, [make_demand_row(0, 2, 3)], WEEKLY_DEMAND)
    demand.start_cluster_weekly(feed, *lookups, table("sums")).awaitTermination()
    updated_rows = collect_sorted_rows(demand.read_cluster_weekly(table("sums")))
    assert updated_rows == [(1, "C", week(0), 6, 3, 2), (1, "C", week(200), 0, 0, 0)]


def test_curve_is_published_only_while_series_has_no_gaps(feed, table):
    rows, snapshots = make_seasonal_demand(110), []
    for batch in (rows[:50] + rows[51:105], rows[50:51], rows[107:]):
        append_to_feed(feed, batch, WEEKLY_DEMAND)
        demand.start_total_curve(
            feed, table("curve"), table("rejected"), week(109)
        ).awaitTermination()
        snapshots.append(
            (
                table("curve").read().count(),
                collect_sorted_rows(table("rejected").read(), "reason"),
            )
        )
    assert snapshots == [(0, [("gap",)]), (209, []), (0, [("gap",)])]


def test_stale_restatement_does_not_overwrite_newer_or_restore_deleted_rows(
    feed, table
):
    for batch in (
        OLDER_RESTATEMENTS[1:2] + NEWER_RESTATEMENTS[:1],
        NEWER_RESTATEMENTS,
        OLDER_RESTATEMENTS + NEWER_RESTATEMENTS[2:],
    ):
        append_to_feed(feed, batch, DEMAND_RESTATEMENTS)
        demand.start_restatement_upsert(
            feed, table("latest", BY_WEEK)
        ).awaitTermination()
    latest = collect_sorted_rows(
        table("latest").read(),
        "category_level_2",
        "qty_capped",
        "restatement_id",
        "n_versions",
    )
    assert latest == [(None, 20, 3, 2), ("New", 22, 5, 2)]


def test_models_update_with_new_and_late_arriving_weeks(feed, table, monkeypatch):
    monkeypatch.setattr(merge, "COMPACT_EVERY", 2)
    base_series = {week_idx: 5 + week_idx % 7 for week_idx in range(105)}
    batches = [
        {1: base_series, 2: base_series, 3: {0: 1}, 4: base_series, 5: {0: 1}},
        {1: {107: 9}, 2: {3: 50, 105: 1}, 3: {103: 2}},
        {1: {108: 3}, 2: {105: 1}},
    ]
    for batch_idx, batch in enumerate(batches):
        append_to_feed(
            feed,
            [
                row
                for sku, qty_by_week in batch.items()
                for row in sku_rows(sku, qty_by_week)
            ],
            SKU_WEEKS,
        )
        if batch_idx == 1:
            await_query_failure(
                skus.start_holt_winters(feed, table("models", kind=FailAfterWriteTable))
            )
        skus.start_holt_winters(feed, table("models")).awaitTermination()

    expected = []
    for sku, n_weeks in {1: 109, 2: 106, 3: 104, 4: 105}.items():
        y = [
            sum(batch.get(sku, {}).get(week_idx, 0) for batch in batches)
            for week_idx in range(n_weeks)
        ]
        next_forecast = brute_force.holt_winters(
            y, DEFAULT_SMOOTHING_PARAMS, *brute_force.simple_initial_state(y), horizon=1
        )[-1]
        expected.append((sku, n_weeks, week(n_weeks - 1), pytest.approx(next_forecast)))
    assert (
        collect_sorted_rows(
            skus.get_latest_models(table("models")),
            "sku_id",
            "n_weeks",
            "last_week",
            "next_forecast",
        )
        == expected
    )


def test_models_handle_edge_case_keys_and_quantities(feed, table):
    sku_ids = (None, -1, 7)
    quantities = [None, nan, inf, -inf, -2.5, 4.0, 4.0]
    rows = [
        (sku, week_start, qty, None, None)
        for sku in sku_ids
        for week_start in (week(0), week(103), None)
        for qty in quantities
    ]
    for batch in (rows, [], rows):
        append_to_feed(feed, batch, SKU_WEEKS)
        skus.start_holt_winters(feed, table("models")).awaitTermination()

    y = [11, *[0] * 102, 11]
    next_forecast = brute_force.holt_winters(
        y, DEFAULT_SMOOTHING_PARAMS, *brute_force.simple_initial_state(y), horizon=1
    )[-1]
    models = collect_sorted_rows(
        skus.get_latest_models(table("models")), "sku_id", "n_weeks", "next_forecast"
    )
    assert models == [(sku, 104, pytest.approx(next_forecast)) for sku in sku_ids]


def test_sales_state_update_avoids_per_column_access(monkeypatch):
    sku = 2**62 + 1
    state = Mock(exists=True, get=(11, [1.0, 2.0]))
    input_pdfs = [
        pd.DataFrame(
            {"sku_id": sku, "day": [4.0, 18.0, 4.0 + 7 * 103], "qty": [5.0, 0.5, 3.0]}
        )
    ]
    with monkeypatch.context() as patch:
        patch.setattr(
            pd.DataFrame,
            "__getitem__",
            Mock(side_effect=AssertionError("a column was taken out")),
        )
        (updated_pdf,) = skus._update_sales_state((sku,), iter(input_pdfs), state)

    expected_state = (4, [5.0, 1.0, 2.5, *[0.0] * 100, 3.0])
    state.update.assert_called_once_with(expected_state)
    assert (
        updated_pdf.dtypes == "object"
    ).all() and updated_pdf.to_numpy().tolist() == [[sku, *expected_state]]


def test_micro_batch_updates_only_skus_in_its_input(feed, table):
    weeks_by_sku = {sku: range(0 if sku < 20 else 100, 105) for sku in range(40)}
    append_to_feed(
        feed,
        [
            row
            for sku, weeks in weeks_by_sku.items()
            for row in sku_rows(sku, dict.fromkeys(weeks, 1))
        ],
        SKU_WEEKS,
    )
    skus.start_holt_winters(feed, table("models")).awaitTermination()
    files_before = set(table("models").read().inputFiles())

    append_to_feed(feed, sku_rows(0, {105: 1}) + sku_rows(39, {105: 1}), SKU_WEEKS)
    query = skus.start_holt_winters(feed, table("models"))
    query.awaitTermination()
    (state_metrics,) = query.lastProgress.stateOperators
    assert (
        query.lastProgress.numInputRows,
        state_metrics.numRowsUpdated,
        state_metrics.numRowsTotal,
    ) == (2, 2, 40)
    assert state_metrics.customMetrics["rocksdbGetCount"] < 10
    assert all(
        feed.spark.conf.get(conf_key, None) is None for conf_key in LARGE_STATE_SETTINGS
    )
    files_after = set(table("models").read().inputFiles())
    assert files_before < files_after and collect_sorted_rows(
        feed.spark.read.parquet(*files_after - files_before), "sku_id"
    ) == [(0,)]


def test_late_row_splits_or_closes_gap(feed, table):
    initial_batch = {1: [0, 6, 6], 2: [0, 2], 3: [4, 6, 50_000]}
    late_batch = {1: [2], 2: [1]}
    for batch in (initial_batch, late_batch):
        append_to_feed(
            feed,
            [
                row
                for sku, weeks in batch.items()
                for row in sku_rows(sku, dict.fromkeys(weeks, 0))
            ],
            SKU_WEEKS,
        )
        skus.start_series_gaps_stream(feed, table("gaps", BY_SKU)).awaitTermination()
    assert collect_sorted_rows(table("gaps").read()) == [
        (1, week(1), week(1), 1),
        (1, week(3), week(5), 3),
        (3, week(5), week(5), 1),
    ]


def test_stream_rejects_populated_table_when_checkpoint_is_missing(feed, table):
    append_to_feed(feed, sku_rows(1, {0: 1}), SKU_WEEKS)
    skus.start_series_gaps_stream(feed, table("gaps")).awaitTermination()
    with pytest.raises(RuntimeError, match="no record of them"):
        skus.start_series_gaps_stream(
            replace(feed, progress=f"{feed.progress}_new"), table("gaps")
        )
