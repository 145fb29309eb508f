import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from demandcycles.operators import holt_winters, holt_winters_math
from demandcycles.operators.forecast_quality import backtest, forecast_with_intervals
from demandcycles.operators.holt_winters import (
    DEFAULT_PARAM_GRID,
    DEFAULT_SMOOTHING_PARAMS,
    SmoothingParams,
)
from demandcycles.operators.series import pack_series
from tests import brute_force
from tests.support import (
    assert_same_rows,
    collect_series_values,
    collect_sorted_rows,
    make_series_df,
    week,
)

KEYS = ["name"]


def make_packed_series(spark, values):
    return pack_series(make_series_df(spark, values), KEYS, "y")


def simulate_series(params, length, period, seed):
    """Simulate an additive Holt-Winters series with the given smoothing parameters and unit-variance noise."""
    rng = np.random.default_rng(seed)
    level = 50.0
    trend = 0.1
    season = list(rng.normal(size=period) * 5)
    values = []
    for noise in rng.normal(size=length):
        values.append(level + trend + season[0] + noise)
        level = level + trend + params[0] * noise
        trend = trend + params[0] * params[1] * noise
        season = [*season[1:], season[0] + params[2] * noise]
    return np.array(values)


def test_fit_and_forecast_match_hand_calculated_example(spark):
    models_df = holt_winters.fit_on_grid(
        make_packed_series(spark, {"a": [10, 20, 14, 24]}),
        [SmoothingParams(0.5, 0.5, 0.5)],
        2,
        keep_history=True,
    )
    (model,) = models_df.collect()
    assert (model.start_level, model.start_trend, model.start_season) == (
        15,
        2,
        [-5, 5],
    )
    assert (model.final_level, model.final_trend, model.final_season) == (
        20.203125,
        1.6171875,
        [-4.5625, 3.796875],
    )
    expected_forecast = [17.2578125, 27.234375, 20.4921875]
    assert collect_sorted_rows(holt_winters.forecast(models_df, KEYS, 3)) == [
        ("a", n + 1, week(4 + n), y) for n, y in enumerate(expected_forecast)
    ]
    assert collect_series_values(
        holt_winters.generate_predictions(models_df, KEYS, 3), "predicted"
    ) == {"a": [12, 22.5, 11.125, 23.90625, *expected_forecast]}


def test_grid_search_selects_best_params_for_series_of_varying_length(spark):
    values = {
        f"s{n}": simulate_series((n / 10, 0.1, 0.3), 8 + 13 * n, 4, seed=n)
        for n in range(7)
    }
    skipped = {"short": [1] * 7, "undefined": [1] * 9 + [None]}
    models_df = holt_winters.fit_on_grid(
        make_packed_series(spark, {**values, "flat": [3] * 9, **skipped}).coalesce(1),
        period=4,
    )
    models = {row.name: row for row in models_df.collect()}
    forecasts = collect_series_values(
        holt_winters.forecast(models_df, KEYS, 9), "forecast"
    )
    assert models.keys() == {*values, "flat"}
    assert (
        models["flat"].alpha,
        models["flat"].beta,
        models["flat"].gamma,
        models["flat"].sse,
    ) == (0.1, 0, 0.1, 0)
    for name, y in values.items():
        initial_state = brute_force.simple_initial_state(y, 4)
        predictions = {
            params: brute_force.holt_winters(y, params, *initial_state, horizon=9)
            for params in DEFAULT_PARAM_GRID
        }
        best_params = min(
            predictions, key=lambda params: ((y - predictions[params][:-9]) ** 2).sum()
        )
        assert (
            models[name].alpha,
            models[name].beta,
            models[name].gamma,
        ) == best_params
        np.testing.assert_allclose(
            forecasts[name], predictions[best_params][-9:], rtol=1e-10
        )


def test_grid_search_rejects_invalid_params(spark):
    with pytest.raises(ValueError):
        holt_winters.fit_on_grid(
            make_packed_series(spark, {"a": [1]}), [SmoothingParams(1.5, 0, 0)]
        )


@pytest.mark.parametrize(
    ("period", "lengths"), [(52, (104, 161, 315)), (4, (8, 60, 61, 200, 1500))]
)
def test_least_squares_sse_does_not_exceed_grid_search_minimum(spark, period, lengths):
    param_sets = [
        (0.0, 0.0, 0.0),
        (0.7, 0.4, 0.1),
        (0.1, 0.0, 0.9),
        (0.3, 0.3, 0.6),
        (0.25, 0.05, 0.35),
    ]
    values = {
        f"n{length}": simulate_series(true_params, length, period, seed=length)
        for true_params, length in zip(param_sets, lengths)
    }
    models = holt_winters.fit_least_squares(
        make_packed_series(spark, values), period
    ).collect()
    min_sse = dict(
        zip(values, brute_force.grid_search_min_sse(values.values(), period))
    )
    assert len(models) == len(values)
    for model in models:
        y = values[model.name]
        params = (model.alpha, model.beta, model.gamma)
        fitted = brute_force.holt_winters(
            y, params, model.start_level, model.start_trend, model.start_season
        )
        assert 0 <= model.beta <= model.alpha <= 1 - model.gamma <= 1
        assert model.sse == pytest.approx(((y - fitted) ** 2).sum(), rel=1e-8)
        assert model.sse <= min_sse[model.name] * (1 + 1e-7)


@settings(max_examples=20, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.integers(-50, 1000), min_size=6, max_size=24),
        min_size=1,
        max_size=3,
    )
)
def test_pruning_preserves_optimal_params(batch):
    batch = sorted(batch, key=len)
    lengths = np.array([len(values) for values in batch])
    y = np.array(
        [np.pad(values, (0, lengths[-1] - len(values))) for values in batch],
        dtype=float,
    ).T
    params, initial_state = holt_winters_math.least_squares(
        y, lengths, period=3, refinements=0
    )
    sse = holt_winters_math.sum_of_squares(
        holt_winters_math.run(y, lengths, params.T, initial_state)[0]
    )
    np.testing.assert_allclose(
        sse, brute_force.grid_search_min_sse(batch, period=3), rtol=1e-7, atol=1e-9
    )


def test_least_squares_extrapolates_noise_free_series(spark):
    pattern = 100 + 0.5 * np.arange(312) + np.arange(312) % 52
    models_df = holt_winters.fit_least_squares(
        make_packed_series(spark, {"a": pattern[:208], "flat": [1e9] * 208}),
        keep_history=True,
    )
    predicted = collect_series_values(
        holt_winters.generate_predictions(models_df, KEYS, 104), "predicted"
    )
    np.testing.assert_allclose(predicted["a"], pattern, atol=1e-7)
    assert predicted["flat"] == [1e9] * 312


def test_incremental_update_matches_full_refit(spark):
    df = make_series_df(
        spark,
        {
            "a": [1, 5, 2, 7, 3, 8, ..., 4, ..., 9],
            "b": [4, 1, 5, 2, 6, 1, 7],
            "ended": [1, 2, 3, 4],
        },
    )
    is_history = F.col("begin_of_week") < week(6)

    def fit(series_df):
        return holt_winters.fit_on_grid(
            pack_series(series_df, KEYS, "y"), [DEFAULT_SMOOTHING_PARAMS], period=2
        )

    updated_df = holt_winters.update_models(
        fit(df.filter(is_history)), df.filter(~is_history), KEYS, "y"
    )
    assert_same_rows(updated_df, fit(df.filter("name != 'ended'")))


def test_backtest_trains_only_on_data_before_origin(spark):
    y = simulate_series((0.3, 0, 0.2), 15, 4, seed=1)
    metrics_df = backtest(
        make_packed_series(spark, {"a": y}),
        KEYS,
        [week(7), week(8), week(12), week(13)],
        horizon=3,
        period=4,
    )
    expected = []
    for origin in (8, 12):
        train, actual = y[:origin], y[origin : origin + 3]
        errors = (
            brute_force.holt_winters(
                train,
                DEFAULT_SMOOTHING_PARAMS,
                *brute_force.simple_initial_state(train, 4),
                3,
            )[-3:]
            - actual
        )
        metrics = (
            actual.sum(),
            abs(errors).mean(),
            abs(train[-4:-1] - actual).mean(),
            errors.mean(),
        )
        expected.append(("a", week(origin), *map(pytest.approx, metrics)))
    assert collect_sorted_rows(metrics_df) == expected


def test_prediction_intervals_achieve_nominal_coverage_on_holdout(spark):
    rng = np.random.default_rng(0)
    counts = {
        f"s{n}": rng.poisson(
            (10 + 4 * n) * (1.2 + np.sin(np.arange(186) * 2 * np.pi / 52))
        )
        for n in range(40)
    }
    history = {name: y[:160] for name, y in counts.items()} | {
        "returns": [-1] * 104,
        "short": [1] * 103,
    }
    intervals_df = forecast_with_intervals(
        make_series_df(spark, history), KEYS, "y", horizon=26
    )
    intervals = collect_series_values(
        intervals_df.withColumn(
            "range", F.array("range_low", "forecast", "range_high")
        ),
        "range",
    )
    assert (
        intervals.pop("returns") == [[0, 0, 0]] * 26
        and intervals.keys() == counts.keys()
    )
    low, forecast, high = np.concatenate([intervals[name] for name in counts]).T
    actual = np.concatenate([y[160:] for y in counts.values()])
    assert ((0 <= low) & (low <= forecast) & (forecast <= high)).all()
    assert 0.75 < ((low <= actual) & (actual <= high)).mean() < 0.85
