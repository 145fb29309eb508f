"""Exact BM25 search over a corpus: seed batches are scored against every shard and their top-k hits are merged.

The search uses Arrow functions to reuse the Python workers that built the index. RDD functions would start
a separate worker pool, and each executor would keep both pools alive, including during subsequent jobs.

Seed terms and queries are exchanged as files in the shared folder, because collecting and broadcasting them
would keep several copies in driver memory. The driver builds queries for one group at a time and collects
only the indices of the top documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from demandcycles.llm.batches import (
    Batches,
    concat_row_chunks,
    release_memory,
    releasing_memory,
    row_sums,
    get_run_offsets,
    spans_to_indices,
)
from demandcycles.llm.bm25 import Queries, ShardIndex, group_by_vocabulary
from demandcycles.runtime import ScratchDir
from demandcycles.sources.files import Folder
from demandcycles.sources.task_files import read_arrays, write_arrays

SEEDS_PER_STEP = 256
# Approximate limit on scores per seed group and shard, since they are all held in memory at once.
SCORES_PER_GROUP = 1 << 22
# A hit packs the score (high bits) and the inverted document index (low bits), so larger values rank higher.
NUMBER_BITS = 33
NUMBER_MASK = np.uint64((1 << NUMBER_BITS) - 1)

# Each step's hit matrix has one row per seed. After merging, it contains only document indices.
HITS = "step long, hits binary"


@dataclass(frozen=True)
class CorpusIndex:
    """Index shards ``names`` stored in ``folder``; shard ``i`` has documents ``bounds[i]`` to ``bounds[i + 1] - 1``."""

    spark: SparkSession
    folder: str
    names: list[str]
    bounds: np.ndarray

    def neighbours(
        self, seeds: np.ndarray, depths: np.ndarray, unused_mask: np.ndarray
    ) -> list[np.ndarray]:
        """Return the top ``depths[i]`` unused documents for each seed ``i``, in descending score order.

        Seeds with the same depth should be contiguous. Ties are broken by document index. Seeds that share a
        vocabulary are scored together to reduce computation; each is still scored against every document.
        """
        with ScratchDir(self.spark, "search") as scratch:
            query_folder = Folder(self.spark, scratch.folder).address
            groups, query_files = zip(*self._groups(seeds, unused_mask, query_folder))
            release_memory()
            rankings = self._ranked(
                query_folder,
                query_files,
                [depths[group] for group in groups],
                unused_mask,
            )
        return [rankings[i] for i in np.argsort(np.concatenate(groups))]

    def _ranked(
        self,
        query_folder: str,
        query_files: tuple[str, ...],
        depths: list[np.ndarray],
        unused_mask: np.ndarray,
    ) -> list[np.ndarray]:
        """Return the top unused documents for each stored query, in group order."""
        folder = self.folder
        names = self.names
        bounds = self.bounds
        step_ranges = list(map(_get_step_ranges, depths))
        index_dtype = np.min_scalar_type(bounds[-1])
        shapes = [
            (end - start, group[start])
            for group, ranges in zip(depths, step_ranges)
            for start, end in ranges
        ]
        mask_broadcast = self.spark.sparkContext.broadcast(np.packbits(unused_mask))

        def init_top_k() -> list[BestHits]:
            return [BestHits(*shape) for shape in shapes]

        def iter_step_scores(
            index: ShardIndex, groups: list[Queries]
        ) -> Iterator[np.ndarray]:
            for queries, ranges in zip(groups, step_ranges):
                yield from index.scores(queries, ranges)

        @releasing_memory
        def search_shards(batches: Batches) -> Batches:
            is_unused = np.unpackbits(mask_broadcast.value).view(bool)
            top_k = init_top_k()
            groups = [Queries.load(query_folder, name) for name in query_files]
            for shard in _ids(batches):
                mask = is_unused[bounds[shard] : bounds[shard + 1]]
                if not mask.any():
                    continue
                index = ShardIndex.load(folder, names[shard]).only(mask)
                docs = bounds[shard] + np.flatnonzero(mask)
                for step, scores in enumerate(iter_step_scores(index, groups)):
                    top_k[step].add_scores(scores, docs)
            return _hits_to_batches(map(BestHits.hits, top_k))

        @releasing_memory
        def merge_hits(batches: Batches) -> Batches:
            top_k = init_top_k()
            for batch in batches:
                for step, hits in zip(batch["step"].to_pylist(), batch["hits"]):
                    top_k[step].add(np.frombuffer(hits.as_py(), np.uint64))
            return _hits_to_batches(
                hits.documents().astype(index_dtype) for hits in top_k
            )

        try:
            task_hits_df = self._numbers(len(names)).mapInArrow(search_shards, HITS)
            hits_by_step = dict(
                task_hits_df.repartition("step").mapInArrow(merge_hits, HITS).collect()
            )
        finally:
            mask_broadcast.destroy()
        doc_indices = (
            np.frombuffer(hits_by_step.get(step, b""), index_dtype)
            for step in range(len(shapes))
        )
        return [
            row
            for indices, (n_seeds, _) in zip(doc_indices, shapes)
            for row in indices.reshape(n_seeds, -1)
        ]

    def _numbers(self, count: int) -> DataFrame:
        return self.spark.range(
            count, numPartitions=min(count, self.spark.sparkContext.defaultParallelism)
        )

    def _groups(
        self, seeds: np.ndarray, unused_mask: np.ndarray, query_folder: str
    ) -> Iterator[tuple[np.ndarray, str]]:
        """Group seeds for scoring, write each group's queries, and yield its seed positions and query file name."""
        terms = self._terms(seeds, query_folder)
        max_seeds = max(
            SEEDS_PER_STEP,
            SCORES_PER_GROUP
            // row_sums(unused_mask, self.bounds, np.int32).max(initial=1),
        )
        for vocab_group in group_by_vocabulary(terms):
            for group in np.array_split(
                vocab_group, math.ceil(len(vocab_group) / max_seeds)
            ):
                group_terms = [terms[i] for i in group]
                yield group, Queries.of(
                    np.concatenate(group_terms), np.array(list(map(len, group_terms)))
                ).store(query_folder)

    def _terms(self, seeds: np.ndarray, query_folder: str) -> list[np.ndarray]:
        folder, sorted_seeds = self.folder, np.sort(seeds)
        shards = zip(
            self.names,
            self.bounds,
            np.split(sorted_seeds, np.searchsorted(sorted_seeds, self.bounds[1:-1])),
        )
        lookups = [(name, offset, docs) for name, offset, docs in shards if docs.size]

        def store_terms(batches: Batches) -> Batches:
            task_lookups = [lookups[i] for i in _ids(batches)]
            terms, bounds = concat_row_chunks(
                ShardIndex.load(folder, name).terms_of(docs - offset)
                for name, offset, docs in task_lookups
            )
            arrays = {
                "seeds": np.concatenate([docs for *_, docs in task_lookups]),
                "terms": terms,
                "bounds": bounds,
            }
            yield pa.record_batch({"name": [write_arrays(query_folder, arrays)]})

        terms_by_seed = {}
        for (name,) in (
            self._numbers(len(lookups)).mapInArrow(store_terms, "name string").collect()
        ):
            docs, terms, bounds = read_arrays(query_folder, name)
            terms_by_seed.update(zip(docs.tolist(), np.split(terms, bounds[1:-1])))
        return [terms_by_seed[seed] for seed in seeds]


class BestHits:
    """Tracks the top ``depth`` hits for each seed in a batch."""

    def __init__(self, n_seeds: int, depth: int) -> None:
        self._n_seeds, self._depth = n_seeds, depth
        self._parts = [np.zeros((n_seeds, 0), np.uint64)]
        self._floors = None

    def add_scores(self, scores: np.ndarray, docs: np.ndarray) -> None:
        """Add each seed's scores for ``docs``, skipping those below its top-k threshold once one is set."""
        if self._floors is None:
            self.add(_hits(scores, docs))
            return
        seeds, columns = np.divmod(np.flatnonzero(scores >= self._floors), len(docs))
        counts = np.bincount(seeds, minlength=self._n_seeds)
        # Pad shorter rows with zeros, which rank below every hit.
        hits = np.zeros((self._n_seeds, counts.max()), np.uint64)
        hits[seeds, spans_to_indices(0, counts)] = _hits(
            scores[seeds, columns], docs[columns]
        )
        self.add(hits)

    def add(self, hits: np.ndarray) -> None:
        """Buffer the same number of hits for each seed, pruning once the buffer exceeds ``depth`` by over 25%."""
        self._parts.append(hits.reshape(self._n_seeds, -1))
        if 4 * sum(part.shape[1] for part in self._parts) > 5 * self._depth:
            self._parts = [top_hits := self.hits()]
            self._floors = (
                (top_hits.min(axis=1, keepdims=True) >> NUMBER_BITS)
                .astype(np.uint32)
                .view(np.float32)
            )

    def hits(self) -> np.ndarray:
        """Return each seed's top hits, unsorted."""
        hits = np.hstack(self._parts)
        if hits.shape[1] > self._depth:
            hits.partition(-self._depth, axis=1)
        return hits[:, -self._depth :].copy()

    def documents(self) -> np.ndarray:
        """Return each seed's top document indices, in descending score order."""
        return (np.sort(~self.hits()) & NUMBER_MASK).view(np.int64)


def _get_step_ranges(depths: np.ndarray) -> list[tuple[int, int]]:
    return list(
        pairwise(
            np.union1d(
                get_run_offsets(depths), np.arange(0, len(depths), SEEDS_PER_STEP)
            )
        )
    )


def _ids(batches: Batches) -> Iterator[int]:
    return (row_id for batch in batches for row_id in batch["id"].to_pylist())


def _hits(scores: np.ndarray, docs: np.ndarray) -> np.ndarray:
    hits = np.left_shift(scores.view(np.uint32), NUMBER_BITS, dtype=np.uint64)
    hits |= NUMBER_MASK - docs.astype(np.uint64)
    return hits


def _hits_to_batches(hits_by_step: Iterable[np.ndarray]) -> Batches:
    for step, hits in enumerate(hits_by_step):
        if hits.size:
            yield pa.record_batch({"step": [step], "hits": [hits.tobytes()]})
