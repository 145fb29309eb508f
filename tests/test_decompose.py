from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandcycles.functions.weeks import DECEMBER, HOLIDAYS
from demandcycles.operators.decompose import (
    compute_component_strength,
    decompose,
    find_residual_outliers,
    build_seasonal_profiles,
)
from demandcycles.operators.smooth import (
    CurveShape,
    centered_mean,
    preserve_peak_values,
    build_seasonal_curve,
)
from tests import brute_force
from tests.support import (
    collect_series_values,
    collect_sorted_rows,
    make_series_df,
    week,
)

KEYS = ["name"]
WEEKS = np.arange(208)
TREND = 100 + 0.5 * WEEKS
SEASON = WEEKS % 52 - 25.5


def make_noisy_quadratic(length):
    return (
        np.random.default_rng(length).normal(size=length) * 5
        + 0.01 * np.arange(length) ** 2
    )


def test_decompose_recovers_linear_trend_and_seasonality_including_edges(spark):
    components_df = decompose(
        make_series_df(spark, {"a": TREND + SEASON}).drop("name"), [], "y"
    )
    _, trend, seasonal, resid = zip(
        *collect_sorted_rows(
            components_df, "begin_of_week", "trend", "seasonal", "resid"
        )
    )
    np.testing.assert_allclose(
        [trend, seasonal, resid], [TREND, SEASON, 0 * TREND], atol=1e-9
    )


@pytest.mark.parametrize("period", [52, 7, 4])
def test_decompose_matches_brute_force_on_nonlinear_series_of_varying_length(
    spark, period
):
    values = {
        f"n{n}": make_noisy_quadratic(n)
        for n in (2 * period, 2 * period + 1, 2 * period + 3, 4 * period - 1)
    }
    components_df = decompose(
        make_series_df(
            spark, {**values, "short": make_noisy_quadratic(2 * period - 1)}
        ),
        KEYS,
        "y",
        period,
    )
    actual = collect_series_values(
        components_df.withColumn("both", F.array("trend", "seasonal")), "both"
    )
    assert actual.keys() == values.keys()
    for name, y in values.items():
        np.testing.assert_allclose(
            np.transpose(actual[name]), brute_force.decompose(y, period), atol=1e-9
        )


def test_extreme_outlier_does_not_reduce_trend_precision_in_distant_weeks(spark):
    y = np.r_[1e22, make_noisy_quadratic(207)]
    trend = collect_series_values(
        decompose(make_series_df(spark, {"a": y}), KEYS, "y"), "trend"
    )["a"]
    np.testing.assert_allclose(trend, brute_force.decompose(y)[0], rtol=1e-9)


def test_smoothing_preserves_peak_and_edge_values(spark):
    raw = [0, 0, 0, 10, 20, 30, 0, -10, -5, 0, 0, 0, 0]
    df = make_series_df(spark, {"a": raw}, start=date(2019, 11, 11)).withColumn(
        "mean", centered_mean(KEYS, "y")
    )
    smoothed = [
        preserve_peak_values(F.col("y"), F.col("mean"), peak)
        for peak in (DECEMBER, HOLIDAYS)
    ]
    _, mean, december, holidays = zip(
        *collect_sorted_rows(df.select("begin_of_week", "mean", *smoothed))
    )
    assert mean == (None, None, 6, 12, 12, 10, 7, 3, -3, -3, -1, None, None)
    assert december == (0, 0, 6, 10, 20, 30, 0, -10, -3, -3, -1, 0, 0)
    assert holidays == (0, 0, 6, 10, 20, 30, 0, -10, -5, 0, 0, 0, 0)


def test_even_window_includes_extra_preceding_row_and_is_partitioned_by_series(spark):
    df = make_series_df(spark, {"a": [1, 2, 3, 4, 5], "b": [9, 9, 9]}).withColumn(
        "mean", centered_mean(KEYS, "y", 4)
    )
    assert collect_series_values(df, "mean") == {
        "a": [None, None, 2.5, 3.5, None],
        "b": [None] * 3,
    }


@pytest.mark.parametrize("years", [0, 1, 3])
def test_curve_is_smoothed_across_history_forecast_boundary(spark, years):
    y = make_noisy_quadratic(130)
    season = np.resize(brute_force.decompose(y)[1][:52], 130 + 52 * years)
    expected = [
        (
            season[n - 2 : n + 3].mean()
            if 2 <= n < len(season) - 2 and week(n).month != 12
            else season[n]
        )
        for n in range(len(season))
    ]
    curve_df = build_seasonal_curve(
        make_series_df(spark, {"a": y}), KEYS, "y", CurveShape(years)
    )
    _, week_starts, values, is_future = zip(*collect_sorted_rows(curve_df))
    assert (
        list(week_starts) == [week(n) for n in range(len(season))]
        and sum(is_future) == 52 * years
    )
    np.testing.assert_allclose(values, expected, atol=1e-9)


def test_curve_config_rejects_negative_years():
    with pytest.raises(ValueError):
        CurveShape(years=-1)


def test_component_strength_and_residual_outliers(spark):
    spiked = TREND + SEASON + 400 * (WEEKS == 100)
    components_df = decompose(
        make_series_df(
            spark, {"clean": TREND + SEASON, "flat": [0.1] * 104, "spiked": spiked}
        ),
        KEYS,
        "y",
    )
    clean, flat, noisy = collect_sorted_rows(
        compute_component_strength(components_df, KEYS)
    )
    assert clean[1:] == pytest.approx((208, 1, 1, 51))
    assert flat[2:4] == (None, None) and 0 < noisy[2] < 1
    outliers = collect_sorted_rows(
        find_residual_outliers(components_df, KEYS, threshold=6),
        "name",
        "begin_of_week",
        "direction",
    )
    assert outliers == [("spiked", week(100), "spike")]


def test_seasonal_profiles_are_date_aligned_and_standardized(spark):
    cycles = {
        "a": [1, 3, 1, 3],
        "later": [..., 70, 50, 70, 50],
        "flat": [2, 2, 2, 2],
        "partial": [1, 2, 3],
    }
    profiles_df = build_seasonal_profiles(
        make_series_df(spark, cycles), KEYS, "y", origin=week(8), period=4
    )
    assert collect_sorted_rows(profiles_df) == [
        (name, pytest.approx([-1, 1, -1, 1])) for name in ("a", "later")
    ]
