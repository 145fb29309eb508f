from datetime import datetime
from pathlib import Path

import pytest

from demandcycles.plans.ingest import apply_incremental_load, stage_complete_weeks
from demandcycles.plans.restatements import (
    read_current_figures,
    merge_restatements,
    write_figures,
)
from demandcycles.sources.catalog_table import CatalogTable
from demandcycles.sources.folder_table import BY_YEAR, FolderTable, LoadId
from demandcycles.sources.schemas import (
    DEMAND_RESTATEMENTS,
    RECODE_RULES,
    WEEKLY_DEMAND,
)
from tests.support import (
    make_demand_row,
    collect_sorted_rows,
    make_seasonal_demand,
    week,
)


def make_restatement_row(restatement_id, category, day, sales):
    return (
        restatement_id,
        1,
        week(0),
        "Garden",
        category,
        None,
        sales,
        None,
        None,
        sales is None,
        datetime(2016, 2, day),
    )


OLDER_RESTATEMENTS = [
    make_restatement_row(9, None, 1, 10.0),
    make_restatement_row(1, "Gone", 1, 11.0),
    make_restatement_row(2, "New", 2, 12.0),
]
NEWER_RESTATEMENTS = [
    make_restatement_row(3, None, 2, 20.0),
    make_restatement_row(4, "Gone", 2, None),
    make_restatement_row(5, "New", 2, 22.0),
]


@pytest.mark.parametrize(
    "deliveries",
    [
        [OLDER_RESTATEMENTS, NEWER_RESTATEMENTS, NEWER_RESTATEMENTS],
        [NEWER_RESTATEMENTS + NEWER_RESTATEMENTS, OLDER_RESTATEMENTS],
    ],
    ids=["in_order", "reversed"],
)
def test_merge_keeps_latest_restatement_regardless_of_arrival_order(
    spark, tmp_path, deliveries
):
    table = FolderTable(spark, str(tmp_path), BY_YEAR)
    original_rows = [
        make_demand_row(0, 1, category_level_2=category)
        for category in (None, "", "", "Gone")
    ]
    write_figures(spark.createDataFrame(original_rows, WEEKLY_DEMAND), table)
    for batch in deliveries:
        merge_restatements(table, spark.createDataFrame(batch, DEMAND_RESTATEMENTS))
    assert collect_sorted_rows(
        read_current_figures(table),
        "category_level_2",
        "qty",
        "qty_capped",
        "restatement_id",
    ) == [
        (None, 0, 20, 3),
        ("", 2, 2, None),
        ("New", 0, 22, 5),
    ]


def test_incremental_loads_update_aggregates_exactly_once(spark, tmp_path):
    rules_df = spark.createDataFrame([(1, "pots", "Planters")], RECODE_RULES)
    loads = {
        "first": [make_demand_row(0, 1), make_demand_row(0, None)],
        "late": [make_demand_row(0, 4), make_demand_row(60, 8)],
        "empty": [],
    }
    for name in ("first", "late", "empty", "late"):
        table = FolderTable(spark, str(tmp_path), BY_YEAR)
        apply_incremental_load(
            table,
            spark.createDataFrame(loads[name], WEEKLY_DEMAND),
            rules_df,
            LoadId(name),
        )
    assert collect_sorted_rows(table.read()) == [
        ("Planters", week(0), 5, 3, 3, 2),
        ("Planters", week(60), 8, 1, 1, 1),
    ]


def test_restaging_overwrites_all_partitions_for_catalog_and_path_reads(spark):
    staging_table = CatalogTable.fresh(spark, "staged", partition_by="week_year")
    demand_df = spark.createDataFrame(make_seasonal_demand(60), WEEKLY_DEMAND)
    stage_complete_weeks(demand_df, staging_table, week(60))
    assert {path.name for path in Path(staging_table.location).glob("*=*")} == {
        "week_year=2016",
        "week_year=2017",
    }
    stage_complete_weeks(demand_df, staging_table, week(2))
    for df in (
        spark.table(staging_table.name),
        spark.read.parquet(staging_table.location),
    ):
        assert collect_sorted_rows(df, "begin_of_week", "week_year") == [
            (week(0), 2016),
            (week(1), 2016),
        ]
    with pytest.raises(FileExistsError):
        CatalogTable(spark, "intruder", location=staging_table.location).replace(
            demand_df
        )
