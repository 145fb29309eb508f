"""Undamped Holt-Winters models with additive trend and seasonality, for any number of series.

The input has one row per series, as produced by :func:`demandcycles.operators.series.pack_series`.
The recurrence is sequential in time and inefficient as a Spark expression, so it runs in numpy,
vectorized over Arrow batches of series. Fitted values and forecasts are expanded in native Spark.

A *model* row holds the keys, ``last_week``, ``n_weeks``, the three smoothing parameters, ``sse``, and
the initial (``start_``) and final (``final_``) level, trend and seasonal terms. In both seasonal
arrays, the first element applies to the next week.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcycles.columns import WEEK
from demandcycles.functions.weeks import WEEKS_PER_YEAR, add_weeks, weeks_between
from demandcycles.operators import holt_winters_math as math
from demandcycles.operators.arrays import (
    Columns,
    get_column_ddl,
    list_lengths,
    to_list_array,
    to_matrix,
)
from demandcycles.operators.series import explode_future_weeks, pack_series
from demandcycles.runtime import get_parallelism


class SmoothingParams(NamedTuple):
    """Smoothing parameters for the level, trend and seasonal components."""

    alpha: float
    beta: float
    gamma: float


DEFAULT_SMOOTHING_PARAMS = SmoothingParams(alpha=0.3, beta=0.05, gamma=0.2)
DEFAULT_PARAM_GRID = tuple(
    map(
        SmoothingParams._make,
        itertools.product((0.1, 0.3, 0.5), (0.0, 0.05, 0.1), (0.1, 0.3, 0.5)),
    )
)

_STATE_SCHEMA = ("level double", "trend double", "season array<double>")
_FINAL_SCHEMA = [*(f"final_{part}" for part in _STATE_SCHEMA), "sse double"]
_MODEL_SCHEMA = [
    *(f"{name} double" for name in SmoothingParams._fields),
    *(f"start_{part}" for part in _STATE_SCHEMA),
    *_FINAL_SCHEMA,
]

# Number of matrix cells (series x weeks) that a task processes per chunk.
_CHUNK_CELLS = 2**18

_Estimator = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, math.State]]


def fit_on_grid(
    packed: DataFrame,
    grid: Iterable[SmoothingParams] = DEFAULT_PARAM_GRID,
    period: int = WEEKS_PER_YEAR,
    keep_history: bool = False,
) -> DataFrame:
    """Fit each series by grid search, initializing its state from the first two periods.

    Selects the lowest SSE rounded to six decimals and breaks ties by the smaller parameters, so the
    result is deterministic. Pass a single-entry ``grid`` to fit with fixed parameters.
    """
    candidates = np.array(sorted(grid), dtype=float)
    if candidates.size == 0 or not ((candidates >= 0) & (candidates <= 1)).all():
        raise ValueError(
            "the grid needs at least one entry, and all weights between 0 and 1"
        )

    def estimate(y: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, math.State]:
        initial_state = math.estimate_initial_state(y, period)
        return (
            math.grid_search_params(y, lengths, candidates, initial_state),
            initial_state,
        )

    return _fit(_filter_fittable_series(packed, period), estimate, keep_history)


def fit_least_squares(
    packed: DataFrame,
    period: int = WEEKS_PER_YEAR,
    refinements: int = 2,
    keep_history: bool = False,
) -> DataFrame:
    """Jointly estimate smoothing parameters and initial states, with 0 <= beta <= alpha <= 1 - gamma <= 1.

    Each fit is at least as good as the best on a grid with step 0.1, and every refinement halves
    that step. Series of equal length share most of the computation, so they are partitioned by
    length, with a salt to avoid skew when most series have the same length.
    """
    sort_keys = [
        F.size("values"),
        F.xxhash64(*[name for name in packed.columns if name != "values"]),
    ]
    n_partitions = get_parallelism(packed.sparkSession)
    partitioned = _filter_fittable_series(packed, period).repartition(
        n_partitions, sort_keys[0], F.pmod(sort_keys[1], F.lit((n_partitions + 1) // 2))
    )
    return _fit(
        partitioned.sortWithinPartitions(*sort_keys),
        lambda y, lengths: math.least_squares(y, lengths, period, refinements),
        keep_history,
    )


def update_models(
    models: DataFrame, series: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Incrementally update models with new weeks, without their history. Only updated models are returned.

    All weeks in ``series`` must be after the model's ``last_week``; gaps are filled with 0.
    """
    gap_padding = F.array_repeat(
        F.lit(0.0), weeks_between("last_week", "first_week") - 1
    )
    with_new_values = (
        models.join(pack_series(series, keys, value), list(keys))
        .withColumn("values", F.concat(gap_padding, "values"))
        .withColumn("last_week", add_weeks("last_week", F.size("values")))
        .withColumn("n_weeks", F.col("n_weeks") + F.size("values"))
    )

    def update_chunk(
        chunk: pa.RecordBatch, y: np.ndarray, lengths: np.ndarray
    ) -> Columns:
        params = np.array([chunk[name] for name in SmoothingParams._fields])
        level, trend, season = (chunk[f"final_{part}"] for part in math.State._fields)
        previous_state = math.State(
            level.to_numpy(), trend.to_numpy(), to_matrix(season).T
        )
        errors, final_state = math.run(y, lengths, params, previous_state)
        return {
            **_state_columns("final", final_state),
            "sse": chunk["sse"].to_numpy() + math.sum_of_squares(errors),
        }

    passthrough_cols = [
        name
        for name in models.columns
        if name != "sse" and not name.startswith("final_")
    ]
    return _map_series(
        with_new_values, passthrough_cols, update_chunk, _FINAL_SCHEMA
    ).select(*models.columns)


def predicted(horizon: Column | int) -> Column:
    """Return a model row's forecast for ``horizon`` weeks after its last week."""
    horizon = F.lit(horizon)
    seasonal_term = F.get("final_season", (horizon - 1) % F.size("final_season"))
    return F.col("final_level") + horizon * F.col("final_trend") + seasonal_term


def forecast(models: DataFrame, keys: Sequence[str], horizon: int) -> DataFrame:
    """Return one ``forecast`` per model for each of the ``horizon`` weeks after its last week."""
    return explode_future_weeks(models, horizon).select(
        *keys, "horizon", WEEK, predicted(F.col("horizon")).alias("forecast")
    )


def generate_predictions(
    models: DataFrame, keys: Sequence[str], horizon: int = 0
) -> DataFrame:
    """Return ``observed`` and one-step-ahead ``predicted`` values, followed by ``horizon`` forecasts.

    The models must have been fitted with ``keep_history``. ``is_future`` marks the forecasts.
    """
    week_no = F.col("week_no")
    steps_ahead = week_no - F.size("fitted") + 1
    return models.withColumn(
        "week_no", F.explode(F.sequence(F.lit(0), F.size("fitted") + horizon - 1))
    ).select(
        *keys,
        add_weeks("last_week", steps_ahead).alias(WEEK),
        F.get("values", week_no).alias("observed"),
        F.when(steps_ahead > 0, predicted(steps_ahead))
        .otherwise(F.get("fitted", week_no))
        .alias("predicted"),
        (steps_ahead > 0).alias("is_future"),
    )


def _filter_fittable_series(packed: DataFrame, period: int) -> DataFrame:
    """Keep series that span at least two periods and contain no nulls."""
    return packed.filter(
        F.size(F.array_compact("values"))
        >= F.greatest(F.size("values"), F.lit(2 * period))
    )


def _fit(packed: DataFrame, estimator: _Estimator, keep_history: bool) -> DataFrame:
    def fit_chunk(_: pa.RecordBatch, y: np.ndarray, lengths: np.ndarray) -> Columns:
        params, initial_state = estimator(y, lengths)
        errors, final_state = math.run(y, lengths, params.T, initial_state)
        return {
            **dict(zip(SmoothingParams._fields, params.T)),
            **_state_columns("start", initial_state),
            **_state_columns("final", final_state),
            "sse": math.sum_of_squares(errors),
            **(
                {"fitted": to_list_array((y - errors).T, lengths)}
                if keep_history
                else {}
            ),
        }

    with_metadata = packed.withColumns(
        {
            "last_week": add_weeks("first_week", F.size("values") - 1),
            "n_weeks": F.size("values").cast("long"),
        }
    ).drop("first_week")
    passthrough_cols = [
        name for name in with_metadata.columns if keep_history or name != "values"
    ]
    return _map_series(
        with_metadata,
        passthrough_cols,
        fit_chunk,
        _MODEL_SCHEMA + (["fitted array<double>"] if keep_history else []),
    )


def _map_series(
    packed: DataFrame,
    passthrough_cols: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray, np.ndarray], Columns],
    schema: Sequence[str],
) -> DataFrame:
    """Apply ``func`` to chunks of similar-length series, sorted by length and passed as a weeks x series matrix."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_lengths = list_lengths(batch["values"])
            remaining = np.argsort(all_lengths, kind="stable")
            while remaining.size:
                max_length = all_lengths[remaining[-1]]
                chunk_size = np.clip(
                    _CHUNK_CELLS // max_length,
                    1,
                    np.count_nonzero(4 * all_lengths[remaining] > max_length),
                )
                remaining, chunk_indices = (
                    remaining[:-chunk_size],
                    remaining[-chunk_size:],
                )
                chunk = batch.take(chunk_indices)
                # Unstable parameters may overflow on long series; they are rejected when errors are compared.
                with np.errstate(over="ignore", invalid="ignore"):
                    result = func(
                        chunk,
                        np.ascontiguousarray(to_matrix(chunk["values"]).T),
                        all_lengths[chunk_indices],
                    )
                yield pa.record_batch(
                    {**{name: chunk[name] for name in passthrough_cols}, **result}
                )

    return packed.mapInArrow(
        process_batches,
        ", ".join([*get_column_ddl(packed, *passthrough_cols), *schema]),
    )


def _state_columns(prefix: str, state: math.State) -> Columns:
    level, trend, season = state
    return {
        f"{prefix}_level": level,
        f"{prefix}_trend": trend,
        f"{prefix}_season": to_list_array(season.T),
    }
