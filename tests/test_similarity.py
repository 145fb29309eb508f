import numpy as np
import pytest

from demandcycles.operators import similarity, tiles
from demandcycles.operators.components import connected_components
from demandcycles.operators.neighbors import approx_top_correlated
from demandcycles.operators.tiles import BLOCK_SIZE
from tests import brute_force
from tests.support import collect_sorted_rows, make_series_df, make_vectors

parametrize_block_size = pytest.mark.parametrize(
    "block_size", [BLOCK_SIZE, 12], ids=["one_tile", "many_tiles"]
)


@pytest.fixture(scope="module")
def skewed():
    """Return two tiny groups and one large group with one-third duplicates and a chain of correlated series."""
    rng = np.random.default_rng(7)
    angles = np.arange(20)[:, None] * 0.25
    chain = np.cos(angles) * [1, -1, 0, 0, 0, 0, 0, 0] + np.sin(angles) * [
        0,
        0,
        1,
        -1,
        0,
        0,
        0,
        0,
    ]
    duplicates = np.tile(rng.normal(size=8), (25, 1))
    duplicates[:3] = duplicates[:3] * 2 + 1
    large_group = rng.permutation(
        np.vstack([chain, duplicates, rng.normal(size=(30, 8))])
    )
    return {
        "large": large_group,
        "pair": rng.normal(size=(2, 8)),
        "alone": rng.normal(size=(1, 8)),
    }


def test_vectors_align_on_observed_weeks_per_group(spark):
    df = make_series_df(
        spark, {"a1": [1, ..., ..., 4], "a2": [..., 2], "b1": [..., ..., 3]}
    )
    vectors = similarity.build_aligned_vectors(
        df.selectExpr("*", "left(name, 1) AS shop"), "name", "y", ["shop"]
    )
    assert collect_sorted_rows(vectors) == [
        ("a", "a1", [1, 0, 4]),
        ("a", "a2", [0, 2, 0]),
        ("b", "b1", [3]),
    ]


@pytest.mark.parametrize("block_size", [BLOCK_SIZE, 1])
def test_each_pair_appears_once_and_constant_series_has_null_correlation(
    spark, block_size
):
    matrix = [[1, 2, 3, 4], [12, 14, 16, 18], [4, 3, 2, 1], [1, -1, -1, 1], [0.1] * 4]
    pairs = collect_sorted_rows(
        similarity.compute_pairwise_correlations(
            make_vectors(spark, matrix, block_size)
        )
    )
    assert [pair[:2] for pair in pairs] == [
        (a, b) for a in range(5) for b in range(a + 1, 5)
    ]
    assert [pair[2] for pair in pairs] == pytest.approx(
        [1, -1, 0, None, -1, 0, None, 0, None, None]
    )


@parametrize_block_size
def test_top_correlated_is_exact_and_breaks_ties_by_lowest_key(
    spark, skewed, block_size
):
    expected = []
    for group, matrix in sorted(skewed.items()):
        for key, row in enumerate(np.atleast_2d(np.corrcoef(matrix))):
            top_neighbors = sorted(
                set(range(len(row))) - {key},
                key=lambda neighbor: (-round(row[neighbor], 9), neighbor),
            )[:3]
            expected += [
                (group, key, rank, neighbor, pytest.approx(row[neighbor]))
                for rank, neighbor in enumerate(top_neighbors, 1)
            ]
    result_df = similarity.top_correlated(
        make_vectors(spark, skewed, block_size), places=3
    )
    assert (
        collect_sorted_rows(
            result_df, "team", "id", "place", "neighbor_id", "correlation"
        )
        == expected
    )


@parametrize_block_size
def test_correlation_groups_are_transitive(spark, skewed, block_size):
    expected = []
    for group, matrix in sorted(skewed.items()):
        component_ids = brute_force.components(
            range(len(matrix)), np.argwhere(np.atleast_2d(np.corrcoef(matrix)) >= 0.9)
        )
        expected += [
            (group, key, root, list(component_ids.values()).count(root))
            for key, root in component_ids.items()
        ]
    assert (
        collect_sorted_rows(
            similarity.find_correlation_groups(
                make_vectors(spark, skewed, block_size), 0.9
            )
        )
        == expected
    )


@pytest.mark.parametrize("threshold", [0.9, 0.9999])
def test_distant_tiles_are_pruned_without_losing_edges(spark, monkeypatch, threshold):
    original_paired_files = tiles._paired_files
    counts = []

    def spy_paired_files(blocks_df, *args):
        counts.extend(
            [blocks_df.count(), original_paired_files(blocks_df, *args).count()]
        )
        return original_paired_files(blocks_df, *args)

    # Place tight clusters of series on an arc, with adjacent clusters correlated just above or below the threshold.
    steps = np.full((6, 30), 1e-4)
    steps[:, 0] = np.arccos(threshold + np.array([0, 1, -1, 1, 1, -1]) * 1e-8)
    angles = np.cumsum(steps)[:, None]
    matrix = np.cos(angles) * [1, -1, 0, 0] + np.sin(angles) * [0, 0, 1, -1]
    monkeypatch.setattr(tiles, "_paired_files", spy_paired_files)
    result_df = similarity.find_correlation_groups(
        make_vectors(spark, matrix, block_size=10), threshold
    )
    assert [row[1:] for row in collect_sorted_rows(result_df)] == [(0, 60)] * 60 + [
        (60, 90)
    ] * 90 + [(150, 30)] * 30
    n_blocks, n_tiles = counts
    assert n_blocks == 18 and n_tiles < 0.85 * n_blocks * (n_blocks + 1) / 2


def test_banding_handles_groups_with_different_vector_lengths_and_constant_mean(spark):
    increasing_vectors = np.arange(1.0, 9)[:, None] * [1, 2, 4]
    random_vectors = np.random.default_rng(5).normal(size=(40, 4)) + 9
    component_ids = brute_force.components(
        range(40), np.argwhere(np.corrcoef(random_vectors) >= 0.9)
    )
    result_df = similarity.find_correlation_groups(
        make_vectors(
            spark,
            {
                "a": np.vstack([increasing_vectors, -increasing_vectors]),
                "b": random_vectors,
            },
            5,
        )
    )
    expected = [("a", key, key // 8 * 8) for key in range(16)] + [
        ("b", *pair) for pair in sorted(component_ids.items())
    ]
    assert collect_sorted_rows(result_df, "team", "id", "group_id") == expected


def test_connected_components_contracts_graph_exceeding_task_limit(spark):
    chain = np.random.default_rng(0).permutation(80).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *[(200, leaf) for leaf in range(100, 140)],
        (300, 300),
        (302, 301),
        (301, 302),
    ]
    result_df = connected_components(
        spark.createDataFrame(edges, "node long, other long"), max_task_links=30
    )
    assert dict(
        collect_sorted_rows(result_df, "node", "component")
    ) == brute_force.components({node for edge in edges for node in edge}, edges)


def test_best_pattern_is_scored_on_each_series_observed_weeks(spark):
    patterns = {
        "rise": [1, 2, 3, 3, 3],
        "rise too": [2, 4, 6, 6, 6],
        "late": [0, 0, 0, 1, 1],
    }
    series = {
        "up": [5, 6, 7],
        "down": [3, 2, 1],
        "step": [..., ..., 1, 2],
        "flat": [1, 1, 1],
        "none": [..., ..., ..., 1, 2],
    }
    patterns_df = make_series_df(spark, patterns).withColumnRenamed("name", "pattern")
    assert collect_sorted_rows(
        similarity.find_best_pattern(
            make_series_df(spark, series), "name", patterns_df, "pattern", "y"
        )
    ) == [
        ("down", "rise", pytest.approx(-1), 3, False),
        ("flat", None, None, 3, True),
        ("none", None, None, 2, False),
        ("step", "late", pytest.approx(1), 2, False),
        ("up", "rise", pytest.approx(1), 3, False),
    ]


def test_approximate_search_has_high_recall_and_is_deterministic(spark):
    rng = np.random.default_rng(3)
    patterns = rng.normal(size=(12, 40))[rng.integers(12, size=1500)]
    matrix = patterns + rng.normal(size=(1500, 40)) * rng.uniform(0.3, 3, (1500, 1))
    matrix[:250] = matrix[0]
    matrix[250:600] = matrix[250] + rng.normal(size=(350, 40)) * 1e-7
    exact_correlations = np.corrcoef(matrix) - 3 * np.eye(len(matrix))

    def run_search(n_partitions):
        vectors = make_vectors(spark, matrix, block_size=200, partitions=n_partitions)
        return collect_sorted_rows(
            approx_top_correlated(vectors, cell_size=33),
            "id",
            "place",
            "neighbor_id",
            "correlation",
        )

    actual = run_search(2)
    keys, ranks, neighbors, correlations = (
        np.reshape(column, (-1, 5)) for column in zip(*actual)
    )
    assert (keys == np.arange(1500)[:, None]).all() and (ranks == [1, 2, 3, 4, 5]).all()
    assert (
        all(len(set(row)) == 5 for row in neighbors)
        and (np.diff(correlations) <= 1e-9).all()
    )
    np.testing.assert_allclose(
        correlations, exact_correlations[keys, neighbors], atol=1e-9
    )
    assert (correlations >= -np.sort(-exact_correlations)[:, :5] - 0.02).mean() >= 0.9
    assert [row[:3] for row in run_search(5)] == [row[:3] for row in actual]


@pytest.mark.parametrize("count", [0, 1, 2, 5])
def test_approximate_search_returns_all_neighbors_for_small_inputs(spark, count):
    result_df = approx_top_correlated(
        make_vectors(spark, np.random.default_rng(count).normal(size=(count, 9)))
    )
    assert collect_sorted_rows(result_df, "id", "neighbor_id") == [
        (a, b) for a in range(count) for b in range(count) if a != b
    ]
