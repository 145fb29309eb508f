"""Build word shingle sets and count the shingles each text shares with other texts."""

from __future__ import annotations

import math
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcycles.llm.batches import (
    Batches,
    lengths_to_offsets,
    distinct,
    pack,
    get_run_offsets,
    iter_sorted_groups,
    spans_to_indices,
    iter_text_chunks,
    unpack,
)
from demandcycles.llm.hashing import GOLDEN, KeyTable, WordSpans, mix64
from demandcycles.runtime import get_parallelism

# Bytes of text a task processes per chunk, and the target number of shingles per bucket.
DEALT_BYTES = 4 << 20
BUCKET_SHINGLES = 1 << 20
BUCKETS_PER_TASK = 16
MAX_HELD_BYTES = 16 << 20

# Sentinels for a shingle known to occur in multiple texts: its owner, and the fingerprint those texts emit for it.
SEVERAL = 0
KNOWN_SHARED = 0


def build_shingle_sets(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct word n-gram hashes, with offsets.

    A text with at least one word but fewer than ``n_words`` produces a single shingle.
    """
    words = WordSpans.of(pc.ascii_lower(texts))
    word_counts = np.diff(words.bounds)
    padding = n_words - 1
    padded_offsets = lengths_to_offsets(word_counts + padding)
    padded_hashes = np.zeros(padded_offsets[-1] + padding, np.uint64)
    padded_hashes[spans_to_indices(padded_offsets[:-1], word_counts)] = words.hashes()
    ngram_hashes = padded_hashes[: padded_offsets[-1]]
    for shift in range(1, n_words):
        ngram_hashes = (
            ngram_hashes * GOLDEN + padded_hashes[shift : shift + len(ngram_hashes)]
        )

    n_ngrams = np.maximum(word_counts - padding, word_counts > 0)
    shingles = mix64(ngram_hashes[spans_to_indices(padded_offsets[:-1], n_ngrams)])
    offsets = lengths_to_offsets(n_ngrams)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_first = np.zeros(len(shingles) + 1, bool)
    is_first[get_run_offsets(shingles)] = is_first[offsets] = True
    distinct_indices = np.flatnonzero(is_first[:-1])
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def count_shared_shingles(
    texts_df: DataFrame,
    n_words: int,
    n_shingles: int,
    bucket_shingles: int = BUCKET_SHINGLES,
) -> DataFrame:
    """Count the shingles shared with other texts (``n_shared``) for each ``content``, a hash of ``text``.

    Texts with no shared shingles are omitted. All ``n_shingles`` shingles are shuffled as packed 32-bit
    fingerprints in size-bounded buckets. Hash collisions and duplicate texts can inflate the count, so it
    is an upper bound. A shingle repeated within a task's chunk is emitted once, and buckets are aggregated
    incrementally, so frequent passages neither skew buckets nor increase memory use.
    """
    n_buckets = max(1, math.ceil(n_shingles / bucket_shingles))
    n_tasks = min(
        n_buckets,
        max(get_parallelism(texts_df.sparkSession), n_buckets // BUCKETS_PER_TASK),
    )

    def pack_by_bucket(
        hashes: np.ndarray, owners: np.ndarray, values: np.ndarray
    ) -> pa.RecordBatch:
        buckets = ((hashes.view(np.uint64) >> 32) * n_buckets >> 32).astype(
            np.min_scalar_type(n_buckets)
        )
        order = np.argsort(buckets, kind="stable")
        offsets = get_run_offsets(buckets[order])
        columns = {
            "owners": pack(owners[order], offsets),
            "values": pack(values.astype(np.uint32)[order], offsets),
        }
        return pa.record_batch(
            {"bucket": buckets[order[offsets[:-1]]].astype(np.int32), **columns}
        )

    def emit_fingerprints(batches: Batches) -> Batches:
        for chunk in iter_text_chunks(batches, DEALT_BYTES):
            content_hashes, first_indices = np.unique(
                chunk["content"].to_numpy(), return_index=True
            )
            shingles, offsets = build_shingle_sets(
                chunk["text"].take(first_indices), n_words
            )
            sorted_shingles = np.sort(shingles)
            repeated = distinct(
                sorted_shingles[1:][sorted_shingles[1:] == sorted_shingles[:-1]]
            )
            is_unique = KeyTable.of(repeated).find(shingles) < 0
            owners = np.repeat(content_hashes, np.diff(offsets))
            sentinels = owners.view(np.uint64) >> 32 << 32 | KNOWN_SHARED
            shingles = np.append(np.where(is_unique, shingles, sentinels), repeated)
            yield pack_by_bucket(
                shingles, np.append(owners, np.full(len(repeated), SEVERAL)), shingles
            )

    def count_shared_fingerprints(batches: Batches) -> Batches:
        chunks = iter_sorted_groups(batches, "bucket", MAX_HELD_BYTES)
        for _, bucket_chunks in groupby(chunks, lambda chunk: chunk["bucket"][0]):
            fingerprints = np.uint32([KNOWN_SHARED])
            owners = np.int64([SEVERAL])
            for chunk in bucket_chunks:
                fingerprints = np.append(
                    fingerprints, unpack(chunk["values"], np.uint32)
                )
                fingerprints, owners, shared_owners = _resolve_shingle_owners(
                    fingerprints, np.append(owners, unpack(chunk["owners"], np.int64))
                )
                shared_owners, counts = np.unique(
                    shared_owners[shared_owners != SEVERAL], return_counts=True
                )
                yield pack_by_bucket(shared_owners, shared_owners, counts)

    def sum_partial_counts(batches: Batches) -> Batches:
        for bucket in iter_sorted_groups(batches, "bucket"):
            owners, owner_indices = np.unique(
                unpack(bucket["owners"], np.int64), return_inverse=True
            )
            counts = np.bincount(owner_indices, unpack(bucket["values"], np.uint32))
            yield pa.record_batch(
                {"content": owners, "n_shared": counts.astype(np.int64)}
            )

    df = texts_df.select("content", "text")
    for stage in (emit_fingerprints, count_shared_fingerprints):
        bucketed_df = df.mapInArrow(stage, "bucket int, owners binary, values binary")
        df = bucketed_df.repartitionById(
            n_tasks, F.col("bucket") % n_tasks
        ).sortWithinPartitions("bucket")
    return df.mapInArrow(sum_partial_counts, "content long, n_shared long")


def _resolve_shingle_owners(
    fingerprints: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return distinct fingerprints, each one's owner (``SEVERAL`` if shared), and all owners of shared fingerprints."""
    entries = np.sort(
        fingerprints.astype(np.uint64) << 32
        | np.arange(len(fingerprints), dtype=np.uint64)
    )
    fingerprints = (entries >> 32).astype(np.uint32)
    owners = owners[entries.astype(np.uint32)]
    offsets = get_run_offsets(fingerprints)
    min_owners = np.minimum.reduceat(owners, offsets[:-1])
    max_owners = np.maximum.reduceat(owners, offsets[:-1])
    is_shared = min_owners != max_owners
    return (
        fingerprints[offsets[:-1]],
        np.where(is_shared, SEVERAL, min_owners),
        owners[np.repeat(is_shared, np.diff(offsets))],
    )
