from datetime import date, timedelta
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from demandcycles.operators import panel, series
from demandcycles.operators.ranking import running_total, top_n_per_group
from tests.support import (
    collect_series_values,
    collect_sorted_rows,
    make_series_df,
    week,
)

KEYS = ["name"]
SCHEMA = "name string, begin_of_week date, y double"


def test_aggregate_weekly_includes_duplicates_and_skips_non_finite_values(spark):
    rows = [
        ("a", week(0), y, n) for y, n in [(1.0, 2), (1.0, 2), (nan, None), (inf, 1)]
    ]
    rows += [("a", week(1), None, None), ("a", None, 9.0, 9)]
    sums_df = series.aggregate_weekly(
        spark.createDataFrame(rows, f"{SCHEMA}, n long"),
        KEYS,
        ["y", "n"],
        count_as="n_rows",
    )
    assert collect_sorted_rows(sums_df) == [
        ("a", week(0), 2.0, 5, 4),
        ("a", week(1), 0.0, 0, 1),
    ]


def test_filter_keeps_only_mondays_of_completed_weeks(spark):
    days = [week(0), week(1), week(1) + timedelta(days=1), week(2), week(3), None]
    df = spark.createDataFrame([("a", day, 1.0) for day in days], SCHEMA)
    filtered_df = series.filter_completed_weeks(
        df, run_date=week(3) + timedelta(days=6), since=week(1)
    )
    assert collect_sorted_rows(filtered_df, "begin_of_week") == [(week(1),), (week(2),)]


def test_gaps_are_filled_within_each_series_date_range(spark):
    filled_df = series.fill_week_gaps(
        make_series_df(spark, {"a": [..., 1, ..., ..., None], "b": [5]}), KEYS, ["y"]
    )
    assert collect_sorted_rows(filled_df) == [
        ("a", week(1), 0, 1.0, False),
        ("a", week(2), 1, 0.0, True),
        ("a", week(3), 2, 0.0, True),
        ("a", week(4), 3, None, False),
        ("b", week(0), 0, 5.0, False),
    ]


def test_pack_series_uses_series_date_range_or_explicit_calendar(spark):
    df = make_series_df(spark, {"a": [..., 3, ..., None, 1]}).repartition(3)
    assert collect_sorted_rows(series.pack_series(df, KEYS, "y")) == [
        ("a", week(1), [3, 0, None, 1])
    ]
    calendar = F.lit([week(n) for n in (0, 1, 3, 4, 9)])
    assert collect_sorted_rows(series.pack_series(df, KEYS, "y", calendar)) == [
        ("a", week(0), [0, 3, None, 1, 0])
    ]


@pytest.mark.parametrize("horizon", [0, 2, 3, 7])
def test_last_cycle_repeats_for_any_horizon(spark, horizon):
    extended_df = series.repeat_cycle(
        make_series_df(spark, {"a": [1, 2, 3, 4], "short": [1, 2]}),
        KEYS,
        "y",
        horizon,
        period=3,
    )
    expected_values = [1, 2, 3, 4] + ([2, 3, 4] * 3)[:horizon]
    assert collect_sorted_rows(extended_df) == [
        ("a", week(n), max(n - 3, 0), y) for n, y in enumerate(expected_values)
    ]


def test_last_cycle_and_future_weeks_use_each_series_end_date(spark):
    df = make_series_df(spark, {"a": [1, 2, 3], "b": [4]})
    assert collect_series_values(series.get_last_cycle(df, KEYS, period=2), "y") == {
        "a": [2, 3],
        "b": [4],
    }
    bounds_df = series.get_series_bounds(df, KEYS)
    assert collect_series_values(
        series.explode_future_weeks(bounds_df, 2), "begin_of_week"
    ) == {
        "a": [week(3), week(4)],
        "b": [week(1), week(2)],
    }
    assert series.explode_future_weeks(bounds_df, 0).isEmpty()


def test_lagged_weeks_align_by_date(spark):
    aligned_df = series.align_lagged(
        make_series_df(spark, {"a": [1, ..., 3, 4]}), KEYS, "y", lag=2
    )
    assert collect_sorted_rows(aligned_df, "begin_of_week", "current", "lagged") == [
        (week(0), 1, None),
        (week(2), 3, 1),
        (week(3), 4, None),
        (week(4), None, 3),
        (week(5), None, 4),
    ]


@pytest.fixture(scope="module")
def faulty(spark):
    """Return one series per validation status, named after that status. Assumes a two-week period."""
    valid_values = [1, 2, 3, -4]
    df = make_series_df(
        spark,
        {
            "ok": valid_values,
            "too_short": valid_values[:3],
            "bad_value": [*valid_values, inf],
            "gap": [*valid_values, ..., 5],
            "repeated_week": valid_values,
            "bad_date": valid_values,
        },
    )
    invalid_rows = [
        ("repeated_week", week(0), 1.0),
        ("bad_date", date(2016, 1, 5), 1.0),
        ("bad_date", None, nan),
    ]
    return df.union(spark.createDataFrame(invalid_rows, SCHEMA))


def test_check_series_reports_first_failed_check_per_series(faulty):
    results_by_name = {
        row.name: row
        for row in series.check_series(faulty, KEYS, "y", period=2).collect()
    }
    assert len(results_by_name) == 6 and all(
        row.status == name for name, row in results_by_name.items()
    )
    assert tuple(results_by_name["bad_date"])[1:-1] == (week(0), week(3), 4, 0, 0, 2, 1)


def test_series_is_accepted_or_rejected_with_reason(faulty):
    rejected = collect_sorted_rows(
        series.rejected_series(faulty, KEYS, "y", period=2), "name", "reason"
    )
    assert len(rejected) == 5 and all(name == reason for name, reason in rejected)
    assert collect_series_values(
        series.filter_valid_series(faulty, KEYS, "y", period=2), "y"
    ) == {"ok": [1, 2, 3, -4]}
    assert ("gap",) not in collect_sorted_rows(
        series.rejected_series(faulty, KEYS, "y", period=2, allow_gaps=True), "name"
    )


def test_strict_validation_raises_on_invalid_series(faulty):
    with pytest.raises(Exception, match="rejected series: gap"):
        series.filter_valid_series(
            faulty.filter("name IN ('ok', 'gap')"), KEYS, "y", period=2, strict=True
        ).count()


def test_padding_adds_only_observed_weeks_to_selected_series(spark):
    df = make_series_df(spark, {"Advent": [..., 7], "other": [1, ..., ..., 2]})
    assert collect_sorted_rows(
        panel.pad_series(df, KEYS, ["y"], only=F.col("name") == "Advent")
    ) == [
        ("Advent", week(0), 0, True),
        ("Advent", week(1), 7, False),
        ("Advent", week(3), 0, True),
        ("other", week(0), 1, False),
        ("other", week(3), 2, False),
    ]


def test_z_scores_include_zero_filled_weeks_and_keep_constant_series(spark):
    df = make_series_df(spark, {"a": [4, ...], "flat": [0.1, 0.1]})
    standardized_df = panel.build_dense_panel(
        df, KEYS, "y", panel.observed_weeks(df)
    ).withColumn("z", panel.z_score(KEYS, "y"))
    assert collect_series_values(standardized_df, "z") == {"a": [1, -1], "flat": [0, 0]}


def test_pivot_keys_are_case_sensitive(spark):
    df = make_series_df(spark, {"tea": [1, ...], "Tea": [2, 3], "t.`a ": [..., 4]})
    wide_df, column_mapping_df = panel.pivot_panel(df, "name", "y")
    assert collect_sorted_rows(column_mapping_df, "column_name", "name") == list(
        zip(wide_df.columns[1:], ["Tea", "t.`a ", "tea"])
    )
    assert collect_sorted_rows(wide_df) == [(week(0), 2, 0, 1), (week(1), 3, 4, 0)]
    with pytest.raises(ValueError, match="more than 2 values"):
        panel.pivot_panel(df, "name", "y", max_columns=2)


def test_ranking_handles_skewed_groups(spark):
    df = spark.range(300).withColumn("team", F.least(F.col("id") % 7, F.lit(2)))
    ids_by_team = {
        team: [n for n in range(300) if min(n % 7, 2) == team] for team in range(3)
    }
    expected = [
        (team, rank, n)
        for team, ids in ids_by_team.items()
        for rank, n in enumerate(ids, start=1)
    ]
    assert (
        collect_sorted_rows(
            running_total(df, ["team"], ["id"], "place"), "team", "place", "id"
        )
        == expected
    )
    assert collect_sorted_rows(
        top_n_per_group(df, ["team"], ["id"], 2), "team", "place", "id"
    ) == [row for row in expected if row[1] <= 2]
    totals_df = running_total(df, ["team"], ["id"], "so_far", weight=F.col("id"))
    assert collect_sorted_rows(totals_df, "team", "so_far", "group_total") == [
        (team, sum(ids_by_team[team][:rank]), sum(ids_by_team[team]))
        for team, rank, _ in expected
    ]


def test_collapse_history_moves_older_rows_to_week_before_cutoff(spark):
    collapsed_df = series.collapse_history_before(
        make_series_df(spark, {"a": [1, 2, ..., ..., ..., 3]}), since=week(4)
    )
    assert collect_sorted_rows(series.aggregate_weekly(collapsed_df, KEYS, ["y"])) == [
        ("a", week(3), 3),
        ("a", week(5), 3),
    ]
