from math import inf, nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandcycles.llm import queries, queries_sql
from demandcycles.llm.grid_join import (
    N_AXES,
    N_SCREEN_AXES,
    find_candidate_block_pairs,
    iter_candidate_interval_pairs,
    iter_neighbor_points,
    find_embedding_duplicates,
    compute_principal_axes,
)
from tests import brute_force
from tests.llm.corpus import COLLIDING_COLUMNS
from tests.support import assert_matches_sql, get_data_dir, collect_sorted_rows


def embeddings(spark, rows):
    rows = [
        (vec_id, vector and [x if x is None else float(x) for x in vector], label)
        for vec_id, vector, label in rows
    ]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    return df.withColumns(
        {name: F.lit("theirs") for name in [*COLLIDING_COLUMNS, "values", "n_links"]}
    )


@pytest.mark.parametrize(
    ("block_size", "leaf_size"), [(2048, 16), (10, 4)], ids=["one_block", "many_blocks"]
)
def test_links_and_groups_match_brute_force(spark, block_size, leaf_size):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(600, 12)) * 0.7 ** np.arange(12)
    vectors[:100], vectors[100:200] = (
        vectors[0],
        vectors[100] + rng.normal(size=(100, 12)) * 0.01,
    )
    vectors = rng.permutation(vectors)
    labels = rng.choice(3, 600, p=[0.8, 0.15, 0.05])
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(600, dtype=bool)
    )
    roots = brute_force.components(range(600), np.argwhere(np.triu(adjacency)))

    rows = zip(range(600), vectors.tolist(), labels.tolist())
    result_df = find_embedding_duplicates(
        embeddings(spark, rows), block_size=block_size, leaf_size=leaf_size
    )
    assert collect_sorted_rows(result_df) == [
        (i, adjacency[i].sum(), roots[i], roots[i] == i) for i in range(600)
    ]


def test_invalid_vectors_have_no_links_and_threshold_is_inclusive(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, nan], [1, inf]]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1, 0], None),
        (21, [1, 0], None),
        (22, [1, 0, 0], 1),
        (23, [1, 0], 2),
        (24, [1] * 5000, 1),
    ]
    rows += [
        (31, [1e200, 0], 1),
        (30, [1e-200, 0], 1),
        (32, [1, 0], 1),
        (32, [1, 0], 1),
        (None, [1, 0], 1),
    ]
    rows += [(40, [1, 0, 0, 0], 1), (41, [1, 1, 1, 1], 1)]
    assert collect_sorted_rows(
        find_embedding_duplicates(embeddings(spark, rows), min_cosine=0.5)
    ) == [
        (None, 4, 30, False),
        *[(vec_id, 0, vec_id, True) for vec_id in [*range(12), *range(20, 25)]],
        *[(vec_id, 4, 30, vec_id == 30) for vec_id in (30, 31, 32, 32)],
        (40, 1, 40, True),
        (41, 1, 40, False),
    ]


def test_prunes_distant_blocks_and_intervals(spark):
    padding = [0.0] * (N_AXES - 1)
    bounding_boxes = [
        (1, i, f"{i:02}", [i + 0.0, *padding], [i + 0.8, *padding]) for i in range(40)
    ]
    blocks_df = spark.createDataFrame(
        bounding_boxes,
        "group long, position long, file string, low array<double>, high array<double>",
    )
    expected = [
        (f"{left:02}", f"{right:02}")
        for left in range(40)
        for right in (left, left + 1)
        if right < 40
    ]
    assert (
        collect_sorted_rows(find_candidate_block_pairs(blocks_df, epsilon=0.3))
        == expected
    )
    assert (
        len(
            list(
                iter_candidate_interval_pairs(
                    np.arange(64.0)[:, None], range(64), range(64), 1.5, leaf_size=4
                )
            )
        )
        == 16 + 15
    )


def test_prefilter_keeps_only_points_with_a_neighbor():
    points = (
        np.random.default_rng(1)
        .normal(0, 0.125, (400, N_SCREEN_AXES))
        .astype(np.float32)
    )
    points[333] = points[7] + 0.01
    candidates = iter_neighbor_points(
        points, range(400), range(400), epsilon=0.3, leaf_size=64
    )
    assert [sorted([*left, *right]) for left, right in candidates] == [[7, 333]]


@pytest.mark.parametrize("width", [N_SCREEN_AXES, 200])
def test_cosines_near_threshold_use_double_precision(spark, width):
    rng, rows = np.random.default_rng(2), []
    for pair_id in range(200):
        base, orthogonal = np.linalg.qr(rng.normal(size=(width, 2)))[0].T
        cosine = 0.93 + (1e-12 if pair_id % 2 else -1e-12)
        rotated = cosine * base + np.sqrt(1 - cosine**2) * orthogonal
        rows += [
            (2 * pair_id, base.tolist(), 1),
            (2 * pair_id + 1, rotated.tolist(), 1),
        ]
    result_df = find_embedding_duplicates(
        embeddings(spark, rows), block_size=90, leaf_size=16
    )
    assert collect_sorted_rows(result_df, "vec_id", "n_links") == [
        (i, i // 2 % 2) for i in range(400)
    ]


def test_first_principal_axis_has_max_variance(spark):
    points_df = spark.createDataFrame(
        [([1.0, 0.01 * (n % 2), 0.1 * n],) for n in range(-5, 6)],
        "values array<double>",
    )
    axes = compute_principal_axes(points_df)
    assert abs(axes[2, 0]) > 0.99 and np.allclose(axes.T @ axes, np.eye(N_AXES))


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_duplicates(embeddings(spark, [])).isEmpty()


def test_embedding_groups_match_sql_on_sample_data(spark):
    data_dir = get_data_dir("sf0.001")
    assert_matches_sql(
        queries.embedding_groups(spark, data_dir),
        queries_sql.EMBEDDING_GROUPS_SQL,
        data_dir,
    )
