import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from demandcycles.llm import jaccard_join, queries, queries_sql, shingles
from demandcycles.llm.components import find_component_roots
from demandcycles.llm.jaccard_join import (
    BLOCK_VOLUME,
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
    tile_links,
)
from tests import brute_force
from tests.llm.corpus import (
    assert_preserves_columns,
    documents,
    in_order,
    ascii_lower,
    make_edge_case_documents,
    generate_text,
    words_of,
)
from tests.support import assert_matches_sql, get_data_dir, collect_sorted_rows


def literal_set(text, n_words=5):
    words = words_of(ascii_lower(text))
    return {
        tuple(words[start : start + n_words])
        for start in range(max(len(words) - n_words, 0) + 1)
    } - {()}


def reference_groups(texts, config):
    shingle_sets = [literal_set(text, config.n_words) for text in texts]
    links = [
        (left_id, right_id)
        for (left_id, left_set), (right_id, right_set) in itertools.combinations(
            enumerate(shingle_sets), 2
        )
        if left_set
        and 100 * len(left_set & right_set)
        >= config.percent * len(left_set | right_set)
    ]
    roots = brute_force.components(range(len(texts)), links)
    n_links = Counter(itertools.chain(*links))
    return [
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id], n_links[doc_id])
        for doc_id in range(len(texts))
    ]


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize(
    "block_volume", [BLOCK_VOLUME, 3000], ids=["one_block", "many_blocks"]
)
def test_groups_match_brute_force_for_duplicates_chains_and_shared_passages(
    spark, block_volume
):
    rng = random.Random(1)
    base_text = generate_text(100, "base")
    passage = generate_text(60, "passage")
    chain_words = generate_text(400, "chain").split()
    texts = [base_text] * 30 + [
        apply_random_edits(base_text, rng.randint(1, 4), rng) for _ in range(90)
    ]
    texts += [
        apply_random_edits(generate_text(80, "no centre"), rng.randint(1, 2), rng)
        for _ in range(40)
    ]
    texts += [f"{passage} {generate_text(i, i)}" for i in range(3, 40)]
    texts += [
        " ".join(chain_words[start : start + 74])
        for start in [*range(0, 200, 10), *range(201, 300, 11)]
    ]
    texts += [generate_text(50, i) for i in range(20)] + [
        "a b",
        "A\tB",
        "b a",
        "a b c d",
        "a b c d e",
        "É",
        "é",
    ]
    rng.shuffle(texts)
    result_df = find_near_duplicate_groups(
        documents(spark, enumerate(texts)), block_volume=block_volume, count_links=True
    )
    assert collect_sorted_rows(result_df) == reference_groups(texts, SimilarityConfig())


def test_finds_all_links_when_all_tokens_are_frequent(spark):
    texts = [generate_text(4 + i % 9, i, vocabulary=30) for i in range(300)]
    config = SimilarityConfig(1, 55, 4)
    expected = reference_groups(texts, config)
    assert (
        collect_sorted_rows(
            find_near_duplicate_groups(
                documents(spark, enumerate(texts)), config, 4000, True
            )
        )
        == expected
    )
    assert 100 < len({component_id for _, _, component_id, _ in expected}) < 280


def test_large_near_duplicate_group_resolves_in_one_round(spark, monkeypatch):
    rng = random.Random(2)
    original_open_tiles = jaccard_join._open_tiles
    tile_counts = []

    def spy_open_tiles(entries):
        tile_counts.append(original_open_tiles(entries).count())
        return original_open_tiles(entries)

    monkeypatch.setattr(jaccard_join, "_open_tiles", spy_open_tiles)
    texts = [apply_random_edits(generate_text(150, "base"), 1, rng) for _ in range(300)]
    result_df = find_near_duplicate_groups(
        documents(spark, enumerate(texts)), block_volume=4000
    )
    assert set(collect_sorted_rows(result_df, "component_id")) == {
        (0,)
    } and tile_counts == [0]


def test_extra_token_orderings_prune_candidates_before_verification(monkeypatch):
    original_overlaps = jaccard_join._overlaps
    verified_counts = {}
    shingle_sets = [[0, *range(100 * i + 1, 100 * i + 40)] for i in range(40)]
    tile = pa.table(
        {
            "root": range(40),
            "side": [0] * 40,
            "shingles": shingle_sets,
            "prefix": [[0]] * 40,
        }
    )
    for n_orders in (1, 3):

        def spy_overlaps(tokens, set_ids, *args, n_orders=n_orders):
            verified_counts[n_orders] = len(set(set_ids))
            return original_overlaps(tokens, set_ids, *args)

        monkeypatch.setattr(jaccard_join, "_overlaps", spy_overlaps)
        assert len(tile_links(tile, SimilarityConfig(n_orders=n_orders))) == 0
    assert verified_counts[1] == 40 and verified_counts[3] < 10


def test_groups_edge_case_rows_and_keeps_one_per_group(spark):
    rows = make_edge_case_documents()
    duplicates = [
        (None, rows[6][1]),
        (5000, rows[6][1] + " more"),
        (5001, "ONE"),
        (5002, rows[10][1]),
    ]
    docs_df = documents(spark, rows + duplicates)
    duplicate_roots = {
        (None, rows[6][1]): 1006,
        (None, rows[10][1]): 5002,
        duplicates[1]: 1006,
        duplicates[2]: 1003,
    }
    assert collect_sorted_rows(find_near_duplicate_groups(docs_df)) == in_order(
        (row[0], len(literal_set(row[1])), duplicate_roots.get(row[:2], row[0]))
        for row in rows + duplicates
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert_preserves_columns(deduplicated_df)
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == in_order(
        {row[:2] for row in rows + duplicates} - set(duplicate_roots)
    )


def test_counts_shared_shingles_within_and_across_tasks(spark, monkeypatch):
    texts = [f"{generate_text(30, i % 8)} {generate_text(i, i + 9)}" for i in range(14)]
    shingle_sets = list(map(literal_set, texts))
    expected = [
        len(
            current
            & set().union(*(other for other in shingle_sets if other is not current))
        )
        for current in shingle_sets
    ]
    monkeypatch.setattr(shingles, "MAX_HELD_BYTES", 0)
    session = spark.newSession()
    for batch_size in (2, 100):
        session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_size)
        docs_df = documents(session, enumerate(texts + texts[6:8] * 3)).selectExpr(
            "xxhash64(text) AS content", "text"
        )
        counts_df = shingles.count_shared_shingles(
            docs_df, 5, n_shingles=500, bucket_shingles=80
        )
        assert collect_sorted_rows(counts_df, "n_shared") == sorted(
            (count,) for count in expected if count
        )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_finds_connected_components_spanning_partitions(spark):
    chain = np.random.default_rng(0).permutation(150).tolist()
    links = [
        *zip(chain, chain[1:]),
        *[(900, leaf) for leaf in range(200, 400)],
        (500, 500),
        (-2, -1),
        (-1, -2),
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    result_df = find_component_roots(
        session.createDataFrame(links, "node long, root long")
    )
    roots = brute_force.components({node for link in links for node in link}, links)
    assert collect_sorted_rows(result_df) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_document_groups_match_sql_on_sample_data(spark):
    data_dir = get_data_dir("sf0.01")
    assert_matches_sql(
        queries.document_groups(spark, data_dir),
        queries_sql.DOCUMENT_GROUPS_SQL,
        data_dir,
    )
