import uuid
from datetime import date
from decimal import Decimal
from math import inf, nan
from pathlib import Path

import pytest
from demandcycles.sources.files import Folder
from demandcycles.sources.folder_table import (
    BY_YEAR,
    RETAINED_VERSIONS,
    FolderTable,
    LoadId,
)
from demandcycles.sources.merge import accumulate, upsert
from demandcycles.sources.schemas import CLUSTER_MAP, SchemaMismatchError
from demandcycles.sources.storage_types import split_storable, to_storage_types
from demandcycles.sources.warehouse import read_parquet
from tests.support import collect_sorted_rows, week

DAY = date(2021, 3, 8)


def make_storage_df(spark, *rows):
    return to_storage_types(
        spark.createDataFrame(rows, "d date, x double, n long, s string")
    )


def weekly(spark, *rows):
    return spark.createDataFrame(rows, "name string, begin_of_week date, n long")


def test_rows_exceeding_storage_type_limits_are_rejected(spark):
    valid_rows = [
        (0.123456789012345, 10**18 - 1, "🧸" * 600),
        (nan, None, ""),
        (-inf, 0, None),
    ]
    invalid_rows = [(1e21, 1, "a"), (1.0, -(2**63), "x" * 600 + " ")]
    df = spark.createDataFrame(
        valid_rows + invalid_rows, "x double, n long, `s.t` string"
    )
    accepted_df, rejected_df = split_storable(df)
    assert accepted_df.dtypes == [
        ("x", "decimal(36,15)"),
        ("n", "decimal(18,0)"),
        ("s.t", "string"),
    ]
    assert collect_sorted_rows(accepted_df) == [
        (None, None, ""),
        (None, 0, None),
        (Decimal("0.123456789012345"), *valid_rows[0][1:]),
    ]
    assert collect_sorted_rows(rejected_df) == [
        (*invalid_rows[1], ["n", "s.t"]),
        (*invalid_rows[0], ["x"]),
    ]
    with pytest.raises(Exception, match="does not fit its stored type"):
        to_storage_types(df).collect()


def test_schema_mismatch_error_names_missing_and_mistyped_columns(spark, tmp_path):
    spark.range(1).toDF("cluster_name").write.parquet(f"{tmp_path}/map")
    with pytest.raises(
        SchemaMismatchError,
        match="category_level is missing; column cluster_name is bigint, not string",
    ):
        read_parquet(spark, f"{tmp_path}/map", CLUSTER_MAP)


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    table = FolderTable(spark, str(tmp_path), BY_YEAR)
    table.replace(
        weekly(
            spark,
            ("a", week(0), 1),
            (None, week(60), 2),
            ("", week(60), 3),
            ("gone", week(120), 4),
            ("a", None, 5),
        )
    )
    unaffected_files = table.read({"2016"}).inputFiles()
    updates_df = weekly(
        spark, (None, week(60), 20), ("new", week(200), 6), ("a", None, 50)
    )
    upsert(
        table,
        updates_df,
        ["name", "begin_of_week"],
        changed=updates_df.union(weekly(spark, ("gone", week(120), 0))),
    )

    reopened = FolderTable(spark, str(tmp_path))
    assert collect_sorted_rows(reopened.read(), "name", "n") == [
        (None, 20),
        ("", 3),
        ("a", 1),
        ("a", 50),
        ("new", 6),
    ]
    assert (
        reopened.read({"2016"}).inputFiles() == unaffected_files
        and "2018" not in reopened.partitions()
    )


def test_accumulate_and_append_are_idempotent_per_load_id(spark, tmp_path):
    df = weekly(spark, ("a", week(0), 1))
    for load_id in (
        LoadId("feed", 0),
        LoadId("feed", 0),
        LoadId("feed", 1),
        LoadId("other"),
        LoadId("feed", 0),
    ):
        accumulate(
            FolderTable(spark, f"{tmp_path}/sums", BY_YEAR),
            df,
            ["name", "begin_of_week"],
            load_id,
        )
        FolderTable(spark, f"{tmp_path}/log").append(df, load_id)
    assert collect_sorted_rows(FolderTable(spark, f"{tmp_path}/sums").read()) == [
        ("a", week(0), 3)
    ]
    assert FolderTable(spark, f"{tmp_path}/log").read().count() == 3


def test_table_instance_cleans_up_only_its_own_expired_loads(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not the table's")
    FolderTable(spark, str(tmp_path)).replace(spark.range(1))
    (previous_run_dir,) = tmp_path.glob("table_load=*")
    table = FolderTable(spark, str(tmp_path))
    for _ in range(RETAINED_VERSIONS + 2):
        table.replace(spark.range(2))
    assert len(list(tmp_path.glob("table_load=*"))) == RETAINED_VERSIONS + 1
    assert (
        previous_run_dir in map(Path, table.superseded_folders())
        and (tmp_path / "notes.txt").exists()
    )
    assert table.read().count() == 2


def test_version_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("version", "première")
    with pytest.raises(FileExistsError):
        folder.publish_text("version", "second")
    assert folder.read_text("version") == "première"
    with pytest.raises(FileNotFoundError):
        FolderTable(spark, str(tmp_path)).read()
