"""Additive Holt-Winters smoothing (Winters 1960), vectorised over the series in one task.

``y`` has shape ``(n_weeks, n_series)``, with shorter series padded at the end. The weekly update is::

    error  = y - (level + trend + seasonal)
    level    += trend + alpha * error
    trend    += alpha * beta * error
    seasonal += gamma * error
"""

from __future__ import annotations

import itertools
from typing import NamedTuple

import numpy as np

# Number of (parameter set, series) pairs evaluated per batch; sized to fit the CPU cache.
_MAX_PARALLEL_FITS = 4096

# Step size of the initial parameter grid in the least-squares search.
_COARSE_STEP = 0.1

# Fits whose parameters amplify errors by more than this factor are too imprecise to use for pruning.
_MAX_GROWTH = 1e3


class State(NamedTuple):
    """Level, trend and seasonal components for a batch of series; ``season[0]`` applies to the next week."""

    level: np.ndarray
    trend: np.ndarray
    season: np.ndarray


def estimate_initial_state(y: np.ndarray, period: int) -> State:
    """Estimate the initial state from the first two seasonal periods."""
    level = y[:period].mean(axis=0)
    return State(
        level,
        (y[period : 2 * period].mean(axis=0) - level) / period,
        y[:period] - level,
    )


def run(
    y: np.ndarray, lengths: np.ndarray, params: np.ndarray, initial: State
) -> tuple[np.ndarray, State]:
    """Return the one-step-ahead forecast errors and the final state.

    ``params`` is ``(alpha, beta, gamma)``, broadcast over the series.
    """
    alpha, beta, gamma = params
    period = len(initial.season)
    min_length = lengths.min()
    zeros = np.zeros(np.broadcast_shapes(y.shape[1:], alpha.shape))
    level = initial.level + zeros
    trend = initial.trend + zeros
    season = np.stack([seasonal + zeros for seasonal in initial.season])
    level_gain = alpha + zeros
    trend_gain = alpha * beta + zeros
    seasonal_gain = gamma + zeros
    errors = np.empty((len(y), *zeros.shape))
    for week, error in enumerate(errors):
        seasonal = season[week % period]
        level += trend if week < min_length else trend * (week < lengths)
        np.subtract(y[week], level + seasonal, out=error)
        if week >= min_length:
            error *= week < lengths
        level += level_gain * error
        trend += trend_gain * error
        seasonal += seasonal_gain * error
    next_season_idx = (
        np.add.outer(np.arange(period), np.broadcast_to(lengths, zeros.shape)) % period
    )
    return errors, State(
        level, trend, np.take_along_axis(season, next_season_idx, axis=0)
    )


def sum_of_squares(errors: np.ndarray) -> np.ndarray:
    """Return the sum of squared errors (SSE) along the time axis."""
    return np.einsum("t...,t...->...", errors, errors)


def grid_search_params(
    y: np.ndarray, lengths: np.ndarray, grid: np.ndarray, initial: State
) -> np.ndarray:
    """Return the row of ``grid`` with the lowest SSE for each series.

    SSE is rounded to six decimals, and ties go to the first row.
    """
    if len(grid) == 1:
        return grid.repeat(len(lengths), axis=0)
    batches = np.array_split(
        grid, min(len(grid), 1 + len(grid) * len(lengths) // _MAX_PARALLEL_FITS)
    )
    sse = np.concatenate(
        [
            sum_of_squares(run(y, lengths, batch.T[:, :, None], initial)[0])
            for batch in batches
        ]
    )
    return grid[np.nan_to_num(sse, nan=np.inf).round(6).argmin(axis=0)]


def least_squares(
    y: np.ndarray, lengths: np.ndarray, period: int, refinements: int
) -> tuple[np.ndarray, State]:
    """Fit smoothing parameters and initial states by minimising SSE. Series must be sorted by length.

    Branch and bound finds the exact optimum among the admissible parameters on the coarse grid. Each
    refinement then halves the step and evaluates the neighbours of each series' best parameters.
    """
    (n_weeks, n_series), first_values = y.shape, y[0]
    best_params = np.zeros((n_series, 3))
    best_states = np.zeros((n_series, period + 1))
    best_sse = np.full(n_series, np.inf)
    weeks = np.arange(n_weeks)
    spectra = np.fft.rfft(
        np.vstack([(y - first_values).T, weeks % period == 0, weeks + 1]),
        128 * (n_weeks // 64 + 1),
    )

    def evaluate_candidates(candidates: np.ndarray, search_mask: np.ndarray) -> None:
        impulse_responses = run(
            weeks == 0,
            np.array(n_weeks),
            candidates.T,
            State(0.0, 0.0, np.zeros(period)),
        )[0].T
        noise = _noise_spectra(candidates, n_weeks, period)
        lower_bounds = np.where(search_mask, 0.0, np.inf)
        for i, (candidate, impulse_response) in enumerate(
            zip(candidates, impulse_responses)
        ):
            active_idx = np.flatnonzero(lower_bounds[:, i] < best_sse)
            if not active_idx.size:
                continue
            errors = np.fft.irfft(
                spectra[[*active_idx, -2, -1]]
                * np.fft.rfft(impulse_response, 2 * spectra.shape[1] - 2)
            )
            sse, states = _solve_initial_states(
                errors[:, :n_weeks], lengths[active_idx], period
            )
            improved = sse < best_sse[active_idx]
            improved_idx = active_idx[improved]
            (
                best_params[improved_idx],
                best_states[improved_idx],
                best_sse[improved_idx],
            ) = (candidate, states[improved], sse[improved] * (1 - 1e-9) - 1e-15)
            if np.abs(impulse_response).max() < _MAX_GROWTH:
                new_bounds = np.outer(sse, (noise[i] / noise[i:]).min(axis=1))
                lower_bounds[active_idx, i:] = np.fmax(
                    lower_bounds[active_idx, i:], new_bounds
                )

    # Try level-only parameters first, as they usually fit best, then large ones, which give the tightest bounds.
    grid = np.array(
        list(
            itertools.product(
                np.linspace(1, 0, round(1 / _COARSE_STEP) + 1).round(12), repeat=3
            )
        )
    )
    grid = grid[_is_admissible(grid)]
    level_only = ~grid[:, 1:].any(axis=1)
    evaluate_candidates(
        np.concatenate([grid[level_only][::-1], grid[~level_only]]),
        np.ones((n_series, len(grid)), bool),
    )
    for refinement in range(1, refinements + 1):
        neighbors = (
            best_params[:, None]
            + np.vstack([np.eye(3), -np.eye(3)]) * _COARSE_STEP / 2**refinement
        ).round(12)
        candidates = np.unique(neighbors[_is_admissible(neighbors)], axis=0)
        evaluate_candidates(
            candidates, (neighbors[:, :, None] == candidates).all(axis=3).any(axis=1)
        )

    # Clip so that the parameter constraints hold despite floating-point error (1 - 0.9 is just below 0.1).
    best_params[:, :2] = np.minimum(best_params[:, :2], 1 - best_params[:, 2:])
    seasonals = best_states[:, :period].T
    return best_params, State(
        first_values + seasonals.mean(axis=0),
        best_states[:, period],
        seasonals - seasonals.mean(axis=0),
    )


def _solve_initial_states(
    errors: np.ndarray, lengths: np.ndarray, period: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each series' minimum SSE and optimal initial seasonal terms and trend for one parameter set.

    ``errors`` holds the forecast errors from a zero initial state: one row per series, then one for a
    periodic impulse and one for a linear trend. Errors are linear in the initial state, so the series
    rows are regressed on the last two, with the impulse row lagged once per seasonal term. All series
    share the same design matrix.
    """
    lagged = np.lib.stride_tricks.sliding_window_view(
        np.pad(errors[-2], (period - 1, 0)), period
    )[:, ::-1]
    design = np.column_stack([lagged, errors[-1]])
    is_observed = np.arange(len(design)) < lengths[:, None]
    states = np.where(is_observed, errors[:-2], 0.0) @ design
    gram = 0.0
    prev_length = 0
    ridge = 1 + 1e-13 * np.eye(period + 1)
    for length, start, count in zip(
        *np.unique(lengths, return_index=True, return_counts=True)
    ):
        gram = gram + design[prev_length:length].T @ design[prev_length:length]
        prev_length = length
        states[start : start + count] = np.linalg.solve(
            gram * ridge, states[start : start + count].T
        ).T
    return (
        sum_of_squares(np.where(is_observed, errors[:-2] - states @ design.T, 0.0).T),
        states,
    )


def _noise_spectra(params: np.ndarray, n_weeks: int, period: int) -> np.ndarray:
    """Compute the noise power spectrum implied by each parameter set.

    The minimum SSE is a generalised least-squares residual under that noise model. If spectrum A is at
    least ``k`` times spectrum B at every frequency, B's SSE is therefore at least ``k`` times A's.
    """
    n_fft = period * (n_weeks // period + 1)
    lag = np.exp(2j * np.pi * (np.arange(n_fft // 2 + 1) + 0.5) / n_fft)
    alpha, beta, gamma = params.T[:, :, None]
    return (
        np.abs(
            1
            + alpha * lag / (1 - lag) * (1 + beta / (1 - lag))
            + gamma * lag**period / (1 - lag**period)
        )
        ** 2
    )


def _is_admissible(params: np.ndarray) -> np.ndarray:
    alpha, beta, gamma = np.moveaxis(params, -1, 0)
    return (beta >= 0) & (beta <= alpha) & (gamma >= 0) & (alpha + gamma <= 1)
