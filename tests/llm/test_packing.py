import math
import os
import time
import tracemalloc
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from demandcycles.llm import batches, packing, queries, retrieval
from demandcycles.llm.bm25 import (
    TERM_BITS,
    CorpusStatistics,
    Queries,
    ShardIndex,
    Terms,
)
from demandcycles.llm.packing import assemble_sequences, fill_windows, pack_by_retrieval
from tests.llm.corpus import (
    documents,
    in_order,
    make_edge_case_documents,
    generate_text,
    load_sample_rows,
    get_vocabulary_path,
)
from tests.support import get_data_dir, collect_sorted_rows


def sequence_lengths(pieces):
    """The length of every sequence, having checked that its pieces leave no gap."""
    lengths = Counter()
    for sequence, offset, length in collect_sorted_rows(
        pieces, "sequence_id", "offset", "length"
    ):
        assert offset == lengths[sequence] and length > 0
        lengths[sequence] += length
    return lengths


def test_a_shard_scores_by_the_bm25_of_the_whole_corpus(spark):
    texts = [
        f"{generate_text(5 + number, number, vocabulary=12)} {generate_text(9, number, vocabulary=400)}"
        for number in range(60)
    ] + [""]
    counts = [Counter(text.split()) for text in texts]
    mean_length = np.mean([words.total() for words in counts])

    def weight(term, words):
        n_with = sum(term in other for other in counts)
        damping = 1.2 * (0.25 + 0.75 * words.total() / mean_length)
        return (
            math.log(1 + (len(texts) - n_with + 0.5) / (n_with + 0.5))
            * words[term]
            * 2.2
            / (words[term] + damping)
        )

    index = ShardIndex.of(
        pa.chunked_array([texts[10:30], texts[30:]]),
        CorpusStatistics.of(documents(spark, enumerate(texts))),
    )
    for seed in (0, 31, 50):
        expected = [
            sum(weight(term, words) for term in counts[10 + seed])
            for words in counts[10:]
        ]
        terms, bounds = index.terms_of(np.array([seed]))
        [[scores]] = index.scores(
            Queries.of(terms, np.diff(bounds)), [(0, 1)], np.ones(51, bool)
        )
        np.testing.assert_allclose(scores, expected, rtol=1e-5)


def test_millions_of_matches_of_rare_terms_are_scored_without_holding_them_all(spark):
    # Made-up texts of 250 different words each, so that all weights of a term are its inverse frequency.
    random = np.random.default_rng(0)
    words = np.array([random.choice(8000, 250, replace=False) for _ in range(1500)])
    texts = [" ".join(f"w{word}" for word in row) for row in words]
    index = ShardIndex.of(
        pa.chunked_array([texts]),
        CorpusStatistics.of(documents(spark, enumerate(texts))),
    )
    terms, bounds = index.terms_of(np.arange(400))

    tracemalloc.start()
    [scores] = index.scores(
        Queries.of(terms, np.diff(bounds)), [(0, 400)], np.ones(1500, bool)
    )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    holds = np.zeros((1500, len(index.terms)), np.float32)
    holds[index.docs, np.repeat(np.arange(len(index.terms)), index.lengths)] = 1
    np.testing.assert_allclose(scores, holds[:400] * index.idf @ holds.T, rtol=1e-5)
    assert peak < 35e6


@pytest.mark.parametrize("depth", [1, 7, 150])
def test_only_scores_that_can_be_among_the_best_become_hits(monkeypatch, depth):
    as_hits, sizes = retrieval._hits, []
    monkeypatch.setattr(
        retrieval,
        "_hits",
        lambda scores, docs: sizes.append(scores.size) or as_hits(scores, docs),
    )
    random = np.random.default_rng(0)
    best = retrieval.BestHits(9, depth)
    scores = random.integers(0, 200, (9, 6000)).astype(np.float32)
    for docs in np.split(
        random.permutation(6000), [0, 3, *range(100, 6000, 100), 6000]
    ):
        best.add_scores(scores[:, docs], docs)
    np.testing.assert_array_equal(
        best.documents(), np.argsort(-scores, kind="stable")[:, :depth]
    )
    assert sum(sizes) < scores.size / 5


@pytest.mark.parametrize(
    "hits_per_search", [1 << 22, 900], ids=["one search", "many searches"]
)
def test_windows_hold_the_best_unused_neighbours_of_the_whole_corpus(
    spark, monkeypatch, hits_per_search
):
    monkeypatch.setattr(packing, "HITS_PER_SEARCH", hits_per_search)
    monkeypatch.setattr(packing, "FIRST_DEPTH", 8)
    texts = [
        generate_text(20 + number % 30, number, vocabulary=3000)
        for number in range(120)
    ]
    counts = [Counter(text.split()) for text in texts]
    matrix = np.array(
        [[words[term] for words in counts] for term in set().union(*counts)]
    ).T
    n_with = (matrix > 0).sum(axis=0)
    sizes = matrix.sum(axis=1, keepdims=True)
    idf = np.log(1 + (len(texts) - n_with + 0.5) / (n_with + 0.5))
    scores = (matrix > 0) @ (
        idf * matrix * 2.2 / (matrix + 1.2 * (0.25 + 0.75 * sizes / sizes.mean()))
    ).T

    pieces = pack_by_retrieval(
        documents(spark, enumerate(texts)),
        get_vocabulary_path(),
        2,
        2048,
        shard_bytes=3000,
    )
    unused = set(range(len(texts)))
    for _, offset, doc_id in collect_sorted_rows(
        pieces, "sequence_id", "offset", "doc_id"
    ):
        if offset == 0:
            seed = doc_id
        else:
            assert scores[seed, doc_id] == pytest.approx(
                scores[seed, list(unused)].max(), rel=1e-5
            )
        unused.discard(doc_id)
    assert not unused


@pytest.mark.parametrize(
    ("n_languages", "scores_per_group", "group_sizes"),
    [(1, 1 << 22, [300]), (3, 1 << 22, [100, 100, 100]), (1, 1000, [150, 150])],
    ids=["one language", "three languages", "little room"],
)
def test_seeds_are_scored_by_language_and_find_the_best_of_all_languages(
    spark, monkeypatch, tmp_path, n_languages, scores_per_group, group_sizes
):
    # Made-up languages with a word ending each. All use the same rare words, and each pair of texts shares a passage.
    texts = [
        f"{generate_text(40 + number % 30, number, vocabulary=60)} ".replace(
            " ", f"{number % n_languages} "
        )
        + generate_text(20, f"passage {number // 2}")
        for number in range(600)
    ]
    counts = [Counter(text.split()) for text in texts]
    vocabulary = sorted(set().union(*counts))
    matrix = np.array([[words[term] for words in counts] for term in vocabulary]).T
    # Document frequencies are counted per hashed slot, and a few of these words share one.
    slots = (Terms.of(pa.array(vocabulary)).hashes >> (64 - TERM_BITS)).astype(int)
    n_with = np.bincount(slots, (matrix > 0).sum(axis=0))[slots]
    sizes = matrix.sum(axis=1, keepdims=True)
    idf = np.log(1 + (len(texts) - n_with + 0.5) / (n_with + 0.5))
    scores = (matrix > 0) @ (
        idf * matrix * 2.2 / (matrix + 1.2 * (0.25 + 0.75 * sizes / sizes.mean()))
    ).T

    statistics = CorpusStatistics.of(documents(spark, enumerate(texts)))
    bounds = np.arange(0, 601, 200)
    shards = [
        ShardIndex.of(pa.chunked_array([texts[first : first + 200]]), statistics)
        for first in bounds[:-1]
    ]
    index = retrieval.CorpusIndex(
        spark, str(tmp_path), [shard.store(str(tmp_path)) for shard in shards], bounds
    )
    queries_of, seen = Queries.of, []
    monkeypatch.setattr(
        Queries,
        "of",
        lambda terms, lengths: seen.append(len(lengths)) or queries_of(terms, lengths),
    )
    monkeypatch.setattr(retrieval, "SCORES_PER_GROUP", scores_per_group)

    seeds = np.arange(0, 600, 2)
    depths = np.repeat([10, 40, 250], 100)
    unused = np.arange(600) % 2 == 1
    for seed, depth, found in zip(
        seeds, depths, index.neighbours(seeds, depths, unused), strict=True
    ):
        assert unused[found].all() and len(set(found)) == depth
        np.testing.assert_allclose(
            scores[seed, found], np.sort(scores[seed, unused])[::-1][:depth], rtol=1e-5
        )
    assert seen == group_sizes


def test_the_search_starts_no_second_set_of_python_workers(
    spark, monkeypatch, tmp_path
):
    def noting_its_daemon(method):
        def noted(*arguments):
            (tmp_path / f"{method.__name__}.{os.getppid()}").touch()
            return method(*arguments)

        return noted

    for name in ("store", "terms_of", "scores"):
        monkeypatch.setattr(
            ShardIndex, name, noting_its_daemon(getattr(ShardIndex, name))
        )
    docs = documents(
        spark, [(number, generate_text(30, number)) for number in range(40)]
    )
    pack_by_retrieval(docs, get_vocabulary_path(), 2, window=256, shard_bytes=3000)
    assert {path.stem for path in tmp_path.iterdir()} == {"store", "terms_of", "scores"}
    assert len({path.suffix for path in tmp_path.iterdir()}) == 1


def test_workers_hand_back_freed_memory_after_indexing_searching_and_cutting(
    spark, monkeypatch, tmp_path
):
    def noting(function):
        def noted(*arguments):
            with open(tmp_path / str(os.getpid()), "a") as calls:
                print(function.__name__, file=calls)
            return function(*arguments)

        return noted

    for owner, name in [
        (ShardIndex, "store"),
        (ShardIndex, "scores"),
        (packing, "pack"),
        (batches, "release_memory"),
    ]:
        monkeypatch.setattr(owner, name, noting(getattr(owner, name)))
    docs = documents(
        spark, [(number, generate_text(30, number)) for number in range(40)]
    )
    pack_by_retrieval(
        docs, get_vocabulary_path(), 2, window=256, shard_bytes=3000
    ).collect()
    workers = [path.read_text().split() for path in tmp_path.iterdir()]
    turns = {
        (one, other)
        for calls in workers
        for one, other in zip(calls, [*calls[1:], "idle"])
        if one != other
    }
    assert {turn for turn in turns if turn[0] != "release_memory"} == {
        (name, "release_memory") for name in ("store", "scores", "pack")
    }


@pytest.mark.parametrize(
    ("n_terms", "depth"), [(2000, 4), (20, 1500)], ids=["long seeds", "deep search"]
)
def test_the_process_that_starts_a_search_holds_few_of_its_terms_and_hits(
    spark, monkeypatch, tmp_path, n_terms, depth
):
    # A made-up index of 1,500 texts with the same terms, in which a higher number means a lower score.
    docs = np.arange(1500, dtype=np.uint16)
    terms = np.arange(n_terms, dtype=np.uint64) << TERM_BITS
    postings = np.tile(docs, n_terms)
    idf = np.ones(n_terms, np.float32)
    damping = docs.astype(np.float32)
    shard = ShardIndex(
        terms, idf, np.full(n_terms, 1500), postings, np.ones_like(postings), damping
    )
    index = retrieval.CorpusIndex(
        spark, str(tmp_path), [shard.store(str(tmp_path))], np.array([0, 1500])
    )
    monkeypatch.setattr(retrieval, "SCORES_PER_GROUP", 500 * 1500)

    tracemalloc.start()
    found = index.neighbours(np.arange(1500), np.full(1500, depth), np.ones(1500, bool))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    np.testing.assert_array_equal(found, np.tile(np.arange(depth), (1500, 1)))
    assert peak < 32e6


def test_the_shuffles_and_queries_of_a_packing_do_not_pile_up_on_disk(spark):
    blocks = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    folders = list(map(Path, blocks.localDirsString()))
    shared = Path(spark.conf.get("spark.checkpoint.dir"))

    def working_files():
        return {
            *(path for folder in folders for path in folder.glob("*/shuffle_*")),
            *shared.glob("search-*"),
        }

    docs = spark.createDataFrame(
        [(number, generate_text(30, number)) for number in range(40)],
        "doc_id long, text string",
    )
    before = working_files()
    pack_by_retrieval(docs, get_vocabulary_path(), 2, window=256, shard_bytes=3000)
    deadline = time.monotonic() + 10
    while working_files() - before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not working_files() - before


def test_a_search_looks_up_only_the_terms_of_unused_documents(
    spark, monkeypatch, tmp_path
):
    # Made-up texts with one word in common, and 50 or more of their own.
    texts = [
        " ".join(["common", *(f"w{number}x{word}" for word in range(50 + number))])
        for number in range(30)
    ]
    statistics = CorpusStatistics.of(documents(spark, enumerate(texts)))
    bounds = np.arange(0, 31, 10)
    shards = [
        ShardIndex.of(pa.chunked_array([texts[first : first + 10]]), statistics)
        for first in bounds[:-1]
    ]
    index = retrieval.CorpusIndex(
        spark, str(tmp_path), [shard.store(str(tmp_path)) for shard in shards], bounds
    )
    scores = ShardIndex.scores

    def noting_its_terms(shard, *arguments):
        (tmp_path / f"{len(shard.terms)}.terms").touch()
        return scores(shard, *arguments)

    monkeypatch.setattr(ShardIndex, "scores", noting_its_terms)
    [found] = index.neighbours(
        np.array([15]), np.array([3]), np.isin(np.arange(30), [2, 7, 25])
    )
    assert found.tolist() == [2, 7, 25]
    assert {int(path.stem) for path in tmp_path.glob("*.terms")} == {
        1 + 52 + 57,
        1 + 75,
    }


def make_search_stub(scores):
    def search(seeds, depths, unused):
        ranked = (np.argsort(-np.array(scores[seed]), kind="stable") for seed in seeds)
        return [docs[unused[docs]][:depth] for docs, depth in zip(ranked, depths)]

    return search


def test_chains_that_want_the_same_neighbours_each_get_the_best_that_are_left(
    monkeypatch,
):
    monkeypatch.setattr(packing, "HITS_PER_SEARCH", 50)
    monkeypatch.setattr(packing, "FIRST_DEPTH", 2)
    random = np.random.default_rng(0)
    scores = random.random((300, 300)) + 20 * random.random(300)
    lengths = random.integers(1, 30, 300)
    seeds, left = {}, lengths.copy()
    for pieces in fill_windows(
        lengths, range(300), make_search_stub(scores), window=25, n_chains=12
    ):
        for doc, _, length, sequence, offset in pieces:
            seed = seeds.setdefault(sequence, doc)
            assert offset == 0 or scores[seed, doc] == scores[seed, left > 0].max()
            left[doc] -= length
    assert not left.any()


def test_the_best_unused_neighbours_fill_a_window_and_the_rest_seeds_the_next():
    scores = {0: [9, 9, 1, 5, 5, 2], 4: [9, 1, 2, 9, 9, 3]}
    pieces = fill_windows(
        [3, 3, 2, 4, 15, 1],
        "aabcde",
        make_search_stub(defaultdict(lambda: [0] * 6, scores)),
        window=10,
    )
    assert sum(pieces, []) == [
        (0, 0, 3, 0, 0),
        (3, 0, 4, 0, 3),
        (4, 0, 3, 0, 7),
        (4, 3, 10, 1, 0),
        (4, 13, 2, 2, 0),
        (5, 0, 1, 2, 2),
        (2, 0, 2, 2, 3),
        (1, 0, 3, 2, 5),
    ]


def test_every_id_of_odd_and_repeated_rows_lies_in_one_piece(spark):
    rows = (
        make_edge_case_documents()
        + [(number, generate_text(number, number)) for number in range(60)]
        + [(7, generate_text(50, 7))] * 150
    )
    pieces = pack_by_retrieval(
        documents(spark, rows), get_vocabulary_path(), 2, window=128, shard_bytes=4000
    ).cache()
    lengths, joined = sequence_lengths(pieces), {}
    assert max(lengths.values()) == 128 and np.mean(list(lengths.values())) > 0.95 * 128

    for row_no, start, doc_id, doc_tokens, ids in collect_sorted_rows(
        pieces, "row_no", "start", "doc_id", "doc_tokens", "token_ids"
    ):
        so_far = joined.setdefault((row_no, doc_id, doc_tokens), [])
        assert start == len(so_far)
        so_far += np.frombuffer(ids, "<u4").tolist()
    encode = Tokenizer.from_file(get_vocabulary_path()).encode
    expected = [
        (row[0], [*encode(row[1] or "", add_special_tokens=False).ids, 2])
        for row in rows
    ]
    assert in_order(
        (doc_id, ids) for (_, doc_id, n), ids in joined.items() if n == len(ids)
    ) == in_order(expected)

    sequences = collect_sorted_rows(
        assemble_sequences(pieces, pad_id=70_000, window=128),
        "sequence_id",
        "token_ids",
    )
    padding = {
        sequence: (np.frombuffer(ids, "<u4") == 70_000).tolist()
        for sequence, ids in sequences
    }
    assert padding == {
        sequence: [False] * length + [True] * (128 - length)
        for sequence, length in lengths.items()
    }


def test_sequences_keep_to_a_topic_whatever_the_partitioning(spark):
    rows = [
        (
            number,
            generate_text(20, number, vocabulary=25).replace(
                " ", "xyzwvuts"[number % 8] + " "
            ),
        )
        for number in range(800)
    ]
    packings = [
        collect_sorted_rows(
            pack_by_retrieval(
                documents(spark, rows, n), get_vocabulary_path(), 2, 256, 40_000
            ),
            "sequence_id",
            "offset",
            "doc_id",
        )
        for n in (1, 3)
    ]
    assert packings[0] == packings[1]
    neighbours = [
        (one, other)
        for one, other in zip(packings[0], packings[0][1:])
        if one[0] == other[0]
    ]
    assert np.mean([one[2] % 8 == other[2] % 8 for one, other in neighbours]) > 0.85


def test_a_large_group_of_copies_is_spread_over_shards(spark):
    docs = documents(
        spark,
        [
            (number, generate_text(20, number if number % 2 else 0))
            for number in range(2000)
        ],
    )
    statistics = CorpusStatistics.of(docs)
    tenth = F.floor(
        10
        * statistics.position(F.col("text"), F.xxhash64("doc_id"))
        / statistics.n_bytes
    )
    assert all(
        140 < count < 260
        for _, count in collect_sorted_rows(docs.groupBy(tenth).count())
    )


def test_no_documents_give_no_pieces(spark):
    assert pack_by_retrieval(documents(spark, []), get_vocabulary_path(), 2).isEmpty()


def test_the_checksums_are_those_of_the_tokenizers_ids(spark):
    encode = Tokenizer.from_file(get_vocabulary_path()).encode
    ids = {
        row["doc_id"]: [*encode(row["text"], add_special_tokens=False).ids, 2]
        for row in load_sample_rows("documents")
    }
    pieces = queries.packed_pieces(spark, get_data_dir("sf0.001")).cache()
    for doc_id, start, length, checksum in collect_sorted_rows(
        pieces, "doc_id", "start", "length", "ids_crc32"
    ):
        assert checksum == zlib.crc32(
            np.array(ids[doc_id][start : start + length], "<u4").tobytes()
        )
    lengths = sequence_lengths(pieces)
    total = sum(map(len, ids.values()))
    assert lengths.total() == total and len(lengths) == math.ceil(total / 4096)
