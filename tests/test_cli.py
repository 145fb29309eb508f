import json
from pathlib import Path
from urllib.parse import urlparse

import pytest

from demandcycles.cli import main
from demandcycles.sources.folder_table import FolderTable
from demandcycles.sources.schemas import SKU_WEEKS, WEEKLY_DEMAND
from tests.support import collect_sorted_rows, week


def test_list_prints_query_names_and_descriptions(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions["refresh_curves"].startswith("The weekly job")


def test_query_uses_run_date_and_writes_to_target(spark, warehouse, tmp_path):
    target = f"{tmp_path}/totals"
    main(
        [
            "query",
            "weekly_totals",
            "--warehouse",
            warehouse,
            "--run-date",
            "2016-01-13",
            "--target",
            target,
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(target))[-1][0] == week(0)


def test_refresh_reads_warehouse_and_writes_to_catalog(spark, warehouse):
    options = "--target-schema default --run-date 2021-03-17 --curves total --years 1"
    main(["refresh", "--warehouse", warehouse, *options.split()])
    assert spark.table("total_curve").count() == 315 + 52


def test_refresh_creates_schema_and_overwrites_curve_on_rerun(spark, warehouse):
    options = "--target-schema planning --run-date 2021-03-17 --curves total --years"
    for years in (2, 1):
        main(["refresh", "--warehouse", warehouse, *options.split(), str(years)])
        assert spark.table("planning.total_curve").count() == 315 + 52 * years


def test_refresh_fails_on_orphaned_table_files_without_deleting_them(spark, warehouse):
    table_dir = (
        Path(urlparse(spark.conf.get("spark.sql.warehouse.dir")).path)
        / "earlier.db"
        / "total_curve"
    )
    spark.range(3).write.parquet(str(table_dir))
    with pytest.raises(SystemExit, match="files of total_curve.*outlives the session"):
        main(["refresh", "--warehouse", warehouse, "--target-schema", "earlier"])
    assert spark.read.parquet(str(table_dir)).count() == 3


def test_stream_processes_available_input_and_stops(spark, tmp_path):
    spark.createDataFrame(
        [(1, week(n), 1.0, True, None) for n in (0, 2)], SKU_WEEKS
    ).write.parquet(f"{tmp_path}/inbox")
    main(
        [
            "stream",
            "series_gaps",
            "--inbox",
            f"{tmp_path}/inbox",
            "--target",
            f"{tmp_path}/out",
        ]
    )
    assert collect_sorted_rows(FolderTable(spark, f"{tmp_path}/out/gaps").read()) == [
        (1, week(1), week(1), 1)
    ]


def test_refresh_requires_input_source(spark, tmp_path):
    with pytest.raises(SystemExit, match="--warehouse"):
        main(["refresh", "--target", str(tmp_path)])
