"""Brute-force reference implementations of the models, for one series at a time. They share no code with the library."""

from __future__ import annotations

import itertools

import numpy as np


def decompose(y, period=52):
    """Return the trend and seasonal components of an additive decomposition."""
    y, half_period = np.asarray(y, dtype=float), period // 2
    kernel = np.ones(period) if period % 2 else np.r_[0.5, np.ones(period - 1), 0.5]
    moving_avg = np.convolve(y, kernel / period, mode="valid")
    positions = np.arange(half_period, len(y) - half_period)
    head_fit = np.polyfit(positions[:-1][:period], moving_avg[:-1][:period], 1)
    tail_fit = np.polyfit(positions[:-1][-period:], moving_avg[:-1][-period:], 1)
    trend = np.r_[
        np.polyval(head_fit, range(half_period)),
        moving_avg,
        np.polyval(tail_fit, range(len(y) - half_period, len(y))),
    ]
    seasonal_means = np.array(
        [(y - trend)[phase::period].mean() for phase in range(period)]
    )
    return trend, np.resize(seasonal_means - seasonal_means.mean(), len(y))


def holt_winters(y, smoothing_params, level, trend, seasonal, horizon=0):
    """Return one-step-ahead predictions followed by forecasts. Pass arrays as the state to run several at once."""
    alpha, beta, gamma = smoothing_params
    seasonal, predictions = list(seasonal), []
    for value in [*y, *[None] * horizon]:
        seasonal_term = seasonal.pop(0)
        predictions.append(level + trend + seasonal_term)
        error = 0.0 if value is None else value - predictions[-1]
        level = level + trend + alpha * error
        trend = trend + alpha * beta * error
        seasonal.append(seasonal_term + gamma * error)
    return np.array(predictions)


def simple_initial_state(y, period=52):
    level = np.mean(y[:period])
    return (
        level,
        (np.mean(y[period : 2 * period]) - level) / period,
        np.asarray(y[:period]) - level,
    )


def grid_search_min_sse(series, period=52):
    """Return each series' minimum SSE over all initial states and admissible smoothing parameters in steps of 0.1."""
    max_length = max(map(len, series))
    basis = np.eye(period + 2)
    y = np.array(
        [
            np.pad(np.asarray(values, dtype=float), (0, max_length - len(values)))
            for values in series
        ]
    ).T
    lengths = np.array([len(values) for values in series])
    min_sse = np.full(len(series), np.inf)
    zero_state = np.zeros((period + 2, len(series)))
    for alpha, beta, gamma in itertools.product(range(11), repeat=3):
        if beta <= alpha <= 10 - gamma:
            smoothing_params = (alpha / 10, beta / 10, gamma / 10)
            residuals = y - holt_winters(
                y, smoothing_params, zero_state[0], zero_state[1], zero_state[2:]
            )
            design = holt_winters(
                np.zeros(max_length), smoothing_params, basis[0], basis[1], basis[2:]
            )[:, 1:]
            for length in set(lengths):
                q = np.linalg.qr(design[:length])[0]
                target = residuals[:length, lengths == length]
                sse = ((target - q @ (q.T @ target)) ** 2).sum(axis=0)
                min_sse[lengths == length] = np.minimum(min_sse[lengths == length], sse)
    return min_sse


def distance_matrix(series):
    """Return the pairwise correlation distances between the rows of a matrix."""
    return np.sqrt(2 * (1 - np.corrcoef(series).round(13)).clip(0)).reshape(
        len(series), len(series)
    )


def ward(names, points):
    """Return the Ward linkage merges as ``(left, right, height, size)`` and the clusterings keyed by cluster count."""
    points_by_name = dict(zip(names, np.asarray(points, dtype=float)))
    clusters = {name: [name] for name in sorted(names)}
    merges = []
    cuts = {len(clusters): [[name] for name in clusters]}
    while len(clusters) > 1:
        centroids = {
            name: np.mean([points_by_name[member] for member in members], axis=0)
            for name, members in clusters.items()
        }
        heights = {
            (a, b): np.sqrt(2 / (1 / len(clusters[a]) + 1 / len(clusters[b])))
            * np.linalg.norm(centroids[a] - centroids[b])
            for a, b in itertools.combinations(clusters, 2)
        }
        left, right = min(heights, key=lambda pair: (round(heights[pair], 9), pair))
        clusters[left] = clusters[left] + clusters.pop(right)
        merges.append((left, right, heights[left, right], len(clusters[left])))
        cuts[len(clusters)] = [sorted(members) for members in clusters.values()]
    return merges, cuts


def assign_cluster_ids(cuts, n_clusters):
    """Map each name to its 1-based cluster ID, cutting the dendrogram into at most ``n_clusters`` clusters."""
    clusters = cuts[min(n_clusters, max(cuts))]
    return {
        name: cluster_id
        for cluster_id, members in enumerate(clusters, start=1)
        for name in members
    }


def silhouette(distances, labels):
    labels, scores = np.asarray(labels), []
    for row, label in zip(distances, labels):
        n_other_members = (labels == label).sum() - 1
        intra_dist = row[labels == label].sum() / max(n_other_members, 1)
        nearest_dist = min(
            row[labels == other_label].mean() for other_label in set(labels) - {label}
        )
        scores.append(
            (nearest_dist - intra_dist) / max(intra_dist, nearest_dist)
            if n_other_members and max(intra_dist, nearest_dist)
            else 0.0
        )
    return np.mean(scores)


def components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in component_by_node.items()}
