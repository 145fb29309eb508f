import numpy as np

from demandcycles.operators.kmeans import kmeans
from tests.support import collect_sorted_rows, make_vectors


def cluster(spark, points, n_clusters, partitions=2):
    result = kmeans(
        make_vectors(spark, points, partitions=partitions).rows, "id", n_clusters
    )
    return collect_sorted_rows(result.members), dict(collect_sorted_rows(result.means))


def test_assigns_points_to_nearest_centroid_regardless_of_partitioning(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(5, 6))[rng.integers(5, size=600)] * 1.5 + rng.normal(
        size=(600, 6)
    )
    assignments, centroids = cluster(spark, points, 5)
    _, labels, distances = map(np.array, zip(*assignments))
    expected_centroids = np.array(
        [points[labels == cluster_id].mean(axis=0) for cluster_id in range(1, 6)]
    )
    centroid_distances = np.linalg.norm(points[:, None] - expected_centroids, axis=2)
    np.testing.assert_allclose(list(centroids.values()), expected_centroids, atol=1e-12)
    np.testing.assert_allclose(
        distances, centroid_distances[np.arange(600), labels - 1]
    )
    assert (centroid_distances.argmin(axis=1) + 1 == labels).mean() >= 0.995
    assert [row[1] for row in cluster(spark, points, 5, partitions=7)[0]] == list(
        labels
    )


def test_no_empty_clusters_after_degenerate_initialization(spark):
    collinear_points = [[1, 1]] * 20 + [[2, 2], [3, 3], [9, 9]]
    assignments, _ = cluster(spark, collinear_points, 4)
    assert (
        len({row[1] for row in assignments}) == 4
        and len({row[1] for row in assignments[:20]}) == 1
    )


def test_fewer_distinct_points_than_clusters(spark):
    assignments, centroids = cluster(spark, [[1, 0], [1, 0], [0, 1]], 8)
    assert len(centroids) == 2 and [row[2] for row in assignments] == [0, 0, 0]
    assert cluster(spark, [], 8) == ([], {})
