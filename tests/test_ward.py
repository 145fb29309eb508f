import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from demandcycles.operators.similarity import compute_silhouette_scores
from demandcycles.operators.ward import (
    MAX_TASK_POINTS,
    agglomerate,
    find_nearest_partners,
    build_correlation_tree,
    build_ward_tree,
)
from tests import brute_force
from tests.support import collect_sorted_rows, make_vectors


def to_expected_steps(merges):
    return [
        (step, *merge[:2], pytest.approx(merge[2], abs=1e-7), merge[3])
        for step, merge in enumerate(merges, start=1)
    ]


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 3), st.integers(0, 3)), min_size=1, max_size=12)
)
def test_merge_ties_on_a_lattice_are_broken_by_id(points):
    merges = agglomerate(np.array(points) / 3, np.ones(len(points)))
    expected, _ = brute_force.ward(range(len(points)), np.array(points) / 3)
    assert [
        (step, *merge) for step, merge in enumerate(merges, start=1)
    ] == to_expected_steps(expected)


@pytest.mark.parametrize(
    "max_task_points", [MAX_TASK_POINTS, 3], ids=["one_task", "passes"]
)
def test_tree_cut_uses_merge_height_not_discovery_order(spark, max_task_points):
    tree = build_ward_tree(
        make_vectors(spark, [[0], [1], [3], [100], [110]]), max_task_points
    )
    assert collect_sorted_rows(tree.merges()) == to_expected_steps(
        [(0, 1, 1, 2), (0, 2, 2.88675135, 3), (3, 4, 10, 2), (0, 3, 160.59970942, 5)]
    )
    assert collect_sorted_rows(tree.cut(3), "id", "cluster_no", "n_members") == [
        (0, 1, 3),
        (1, 1, 3),
        (2, 1, 3),
        (3, 2, 1),
        (4, 3, 1),
    ]


@pytest.mark.parametrize(
    "max_task_points", [MAX_TASK_POINTS, 20], ids=["one_task", "passes"]
)
def test_tree_matches_greedy_reference_for_each_group(spark, max_task_points):
    rng = np.random.default_rng(5)
    points_with_duplicates = rng.permutation(
        np.vstack([rng.normal(size=(40, 3)), np.ones((20, 3))])
    )
    groups = {
        "large": points_with_duplicates,
        "single": rng.normal(size=(1, 3)),
        "small": rng.normal(size=(3, 3)),
    }
    tree = build_ward_tree(make_vectors(spark, groups, block_size=16), max_task_points)
    expected_merges, expected_cuts = [], []
    for group, points in groups.items():
        merges, cuts = brute_force.ward(range(len(points)), points)
        expected_merges += [(group, *step) for step in to_expected_steps(merges)]
        for n_clusters in (2, 8):
            cluster_ids = brute_force.assign_cluster_ids(cuts, n_clusters)
            expected_cuts += [
                (group, n_clusters, key, cluster_ids[key]) for key in range(len(points))
            ]
    assert collect_sorted_rows(tree.merges()) == expected_merges
    assert (
        collect_sorted_rows(tree.cut(2, 8), "team", "n_clusters", "id", "cluster_no")
        == expected_cuts
    )


@pytest.mark.parametrize(
    "max_task_points", [MAX_TASK_POINTS, 18], ids=["one_task", "passes"]
)
def test_correlation_tree_and_scores_match_distance_matrix_reference(
    spark, max_task_points
):
    series = np.random.default_rng(2).normal(size=(24, 10))
    distances = brute_force.distance_matrix(series)
    merges, cuts = brute_force.ward(range(24), distances)
    vectors = make_vectors(spark, series, block_size=10)
    tree = build_correlation_tree(vectors, max_task_points)
    assert collect_sorted_rows(tree.merges()) == to_expected_steps(merges)

    expected_wcss = sum(
        ((distances[members] - distances[members].mean(axis=0)) ** 2).sum()
        for members in cuts[4]
    )
    assert collect_sorted_rows(tree.within_squares(4)) == [
        (4, pytest.approx(expected_wcss))
    ]
    scores_df = (
        compute_silhouette_scores(vectors, tree.cut(4, 15))
        .groupBy("n_clusters")
        .avg("silhouette")
    )
    labels = {
        n: [brute_force.assign_cluster_ids(cuts, n)[key] for key in range(24)]
        for n in (4, 15)
    }
    assert collect_sorted_rows(scores_df) == [
        (n, pytest.approx(brute_force.silhouette(distances, labels[n])))
        for n in (4, 15)
    ]


def test_chain_with_one_merge_per_pass_does_not_slow_query_planning(spark):
    points = 3.0 ** np.arange(17)[:, None] / 1000
    tree = build_ward_tree(make_vectors(spark, points), max_task_points=1)
    assert collect_sorted_rows(tree.merges(), "step", "left_name", "right_name") == [
        (n, 0, n) for n in range(1, 17)
    ]


def test_nearest_neighbor_is_recomputed_only_when_missing():
    clusters = pa.table(
        {
            "id": [1, 2, 3],
            "values": [[0.0], [4.0], [5.0]],
            "size": [1, 1, 1],
            "partner": [2, None, 2],
        }
    )
    assert pa.table(find_nearest_partners(clusters, clusters, "id")).to_pylist() == [
        {"id": 2, "found": 3, "cost": 1.0}
    ]


def test_empty_input_returns_empty_tree(spark):
    tree = build_ward_tree(make_vectors(spark, []))
    assert tree.merges().isEmpty() and tree.cut(8).isEmpty()
