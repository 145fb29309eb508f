import numpy as np
import pytest
from pyspark.sql import functions as F

from demandcycles.llm import queries
from demandcycles.llm.mixing import mix_sources, repeat_rows, compute_source_targets
from demandcycles.llm.text import word_count
from tests.llm.corpus import (
    assert_preserves_columns,
    documents,
    in_order,
    make_edge_case_documents,
    load_sample_rows,
    words_of,
)
from tests.support import get_data_dir, collect_sorted_rows


def reference_targets(source_sizes):
    sorted_sources = sorted(
        source_sizes, key=lambda source: (source is None, source or "")
    )
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        remaining_budget = 1.5 * sum(source_sizes.values()) - sum(targets.values())
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source
            for source in allocations
            if allocations[source] > 2 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            del weights[source]


def assert_meets_targets(rows, largest_step):
    """Assert each source is within tolerance of its target. Rows are ``(source, size, source_size, target, copies)``."""
    rows_by_source = {
        source: [row for row in rows if row[0] == source] for source, *_ in rows
    }
    source_sizes = {
        source: sum(row[1] for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in reference_targets(source_sizes).items():
        source_rows = rows_by_source[source]
        assert all(
            row[2:4] == (source_sizes[source], pytest.approx(target))
            and 0 <= row[4] <= 2
            for row in source_rows
        )
        assert (
            abs(sum(row[1] * row[4] for row in source_rows) - target)
            <= largest_step * max(row[1] for row in source_rows) / 2
        )


def test_each_source_is_within_half_a_document_of_target(spark):
    mix_df = queries.source_mix(spark, get_data_dir("sf0.01")).cache()
    assert_meets_targets(
        collect_sorted_rows(
            mix_df, "source", "size", "source_size", "target", "copies"
        ),
        largest_step=1,
    )
    expected_sizes = [
        (row["doc_id"], len(words_of(row["text"])))
        for row in load_sample_rows("documents", "sf0.01")
    ]
    assert collect_sorted_rows(
        mix_df.filter("taken = size * copies"), "doc_id", "size"
    ) == sorted(expected_sizes)


def test_mixes_and_repeats_edge_case_rows(spark):
    rows = [
        *make_edge_case_documents(),
        (1, None, "en", "no words"),
        (2, "a b", "en", "～"),
        (3, "c " * 9000, "en", "🧸"),
    ]
    mix_df = mix_sources(documents(spark, rows), word_count("text")).cache()
    assert_preserves_columns(
        mix_df, "size", "source_size", "target", "inclusion", "copies"
    )
    assert_meets_targets(
        collect_sorted_rows(
            mix_df, "source", "size", "source_size", "target", "copies"
        ),
        largest_step=2,
    )
    actual = collect_sorted_rows(mix_df, "doc_id", "text", "copies")
    assert [row[:2] for row in actual] == in_order(row[:2] for row in rows)
    assert collect_sorted_rows(repeat_rows(mix_df), "doc_id", "text", "copies") == [
        row for row in actual for _ in range(row[2])
    ]


def test_sampling_matches_inclusion_probabilities_regardless_of_partitioning(spark):
    docs_df = spark.range(6000).selectExpr(
        "id AS doc_id", "'web' AS source", "array(1, 4, 100)[id % 3] AS size"
    )
    mixes = [
        collect_sorted_rows(
            mix_sources(
                docs_df.repartition(n),
                F.col("size"),
                budget_share=102.55 / 105,
                length_bias=1,
            )
        )
        for n in (1, 5)
    ]
    assert mixes[0] == mixes[1]
    inclusion_probs, mean_copies = (
        np.array([row[-2:] for row in mixes[0]]).T.reshape(2, -1, 3).mean(axis=1)
    )
    np.testing.assert_allclose(inclusion_probs, [0.15, 0.6, 1])
    np.testing.assert_allclose(mean_copies, inclusion_probs, atol=0.025)


def test_weighted_targets_redistribute_budget_from_capped_sources(spark):
    sources_df = spark.createDataFrame(
        [("a", 10), ("b", 60), (None, 130), ("c", 100)],
        "source string, source_size long",
    )
    weights_df = spark.createDataFrame(
        [("a", 1.0), ("b", 0.5), ("b", 0.5), (None, 1.0)],
        "source string, weight double",
    )
    for budget_share, expected in ((1, 160), (9, 260)):
        actual = collect_sorted_rows(
            compute_source_targets(sources_df, weights_df, budget_share, max_copies=2),
            "source",
            "target",
        )
        assert actual == [(None, expected), ("a", 20), ("b", 120), ("c", 0)]


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(documents(spark, []), word_count("text")).isEmpty()
