"""Pack lexically related documents into training sequences (based on Staniszewski et al. 2023)."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcycles.llm.batches import (
    Batches,
    lengths_to_offsets,
    concat_row_chunks,
    pack,
    release_memory,
    releasing_memory,
    iter_sorted_groups,
    spans_to_indices,
    iter_text_chunks,
    unpack,
    limit_arrow_batch_size,
)
from demandcycles.llm.bm25 import CorpusStatistics, ShardIndex
from demandcycles.llm.retrieval import CorpusIndex
from demandcycles.llm.text import null_safe_hash
from demandcycles.llm.tokens import SharedTokenizer
from demandcycles.runtime import (
    ScratchDir,
    new_shared_path,
    eager_shuffle_cleanup,
    get_parallelism,
)
from demandcycles.sources.files import Folder
from demandcycles.sources.task_files import resolve_filesystem

WINDOW = 4096
SHARD_BYTES = 4 << 20
SHARDS_PER_TASK = 32

# Sequences are filled in interleaved chains. Only the last sequence of a chain can be partially filled.
SEQUENCES_PER_CHAIN = 32
MAX_CHAINS = 4096
# Initial top-k per seed, and the total hit budget per search. Seeds that need more neighbours search again.
FIRST_DEPTH = 256
HITS_PER_SEARCH = 1 << 22

# Maps (seeds, retrieval depths, unused-document mask) to each seed's top unused documents, best match first.
Search = Callable[[np.ndarray, np.ndarray, np.ndarray], Sequence[np.ndarray]]
Segment = tuple[int, int, int, int, int]

PLACES = ("row_no", "start", "length", "sequence_id", "offset")
PIECES = (
    "doc_id long, row_no long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "token_ids binary"
)


def pack_by_retrieval(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = WINDOW,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and pack them into sequences of ``window`` tokens.

    Each sequence starts with a seed document and is filled with the seed's top unused BM25 neighbours
    from the whole corpus. A document that overflows is split, and its remainder seeds the next sequence.
    Many such chains of sequences are interleaved. Every sequence is full except the last of each chain.

    The index is sharded at about ``shard_bytes`` of text per shard, and every seed queries all shards.
    The search is exact, so compute cost is quadratic in corpus size. The driver assigns neighbours to
    sequences and holds each document's length, key and state, but no text. The result is backed by a
    new directory under ``spark.checkpoint.dir``.

    The output has one row per segment. ``start`` and ``length`` locate it within its document of
    ``doc_tokens`` tokens, and ``sequence_id`` and ``offset`` locate it within its sequence. ``token_ids``
    is encoded as little-endian uint32. Sequence IDs are unique but not consecutive.

    Null or empty text produces only ``end_id``, and long documents span multiple sequences. Score ties
    are broken by index order, which is independent of partitioning. Duplicate rows are each packed with
    their own ``row_no`` and share a sequence only when no other documents remain. Null IDs are
    preserved. Empty input returns no rows, and other columns are ignored.
    """
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    with eager_shuffle_cleanup(spark):
        tokenizer = SharedTokenizer.load(spark, tokenizer_path)
        statistics = CorpusStatistics.of(docs)
    if not statistics.n_bytes:
        return spark.createDataFrame([], PIECES)
    scratch = ScratchDir(spark, "index")
    output_dir = Folder(spark, new_shared_path(spark, "packing")).address
    index_dir = Folder(spark, scratch.folder).address

    def write_tokens(shard: pa.Table) -> tuple[str, np.ndarray]:
        token_ids, token_offsets = concat_row_chunks(
            tokenizer.encoder().encode(texts, end_id) for texts in shard["text"].chunks
        )
        tokens = pa.table(
            {
                "doc_id": shard["doc_id"],
                "ids": pa.LargeListArray.from_arrays(token_offsets, token_ids),
            }
        )
        return _write_part(f"{output_dir}/tokens", tokens), np.diff(
            token_offsets
        ).astype(np.uint32)

    @releasing_memory
    def write_shards(batches: Batches) -> Batches:
        # Only a large number of duplicate rows can make a shard oversized, in which case it is written in parts.
        for part, shard in enumerate(
            iter_sorted_groups(iter_text_chunks(batches), "shard", 3 * shard_bytes)
        ):
            token_file, lengths = write_tokens(shard)
            release_memory()
            index_file = ShardIndex.of(shard["text"], statistics).store(index_dir)
            release_memory()
            yield pa.record_batch(
                {
                    "shard": [shard["shard"][0].as_py()],
                    "part": [part],
                    "index": [index_file],
                    "tokens": [token_file],
                    "lengths": [lengths.tobytes()],
                    "keys": [shard["key"].to_numpy().tobytes()],
                }
            )

    rows = docs.select(
        F.col("doc_id").cast("long"),
        "text",
        null_safe_hash("doc_id", "text").alias("key"),
    )
    rows = rows.withColumn(
        "shard", F.floor(statistics.position(F.col("text"), F.col("key")) / shard_bytes)
    )
    n_shards = max(1, math.ceil(statistics.n_bytes / shard_bytes))
    n_tasks = min(n_shards, max(get_parallelism(spark), n_shards // SHARDS_PER_TASK))
    partitioned = rows.repartitionById(
        n_tasks, (F.col("shard") % n_tasks).cast("int")
    ).sortWithinPartitions("shard", "key")
    release_memory()
    with scratch, eager_shuffle_cleanup(spark):
        schema = "shard long, part long, index string, tokens string, lengths binary, keys binary"
        shards = partitioned.mapInArrow(write_shards, schema).toArrow()
        shards = shards.sort_by([("shard", "ascending"), ("part", "ascending")])
        lengths = unpack(shards["lengths"], np.uint32)
        keys = unpack(shards["keys"], np.int64)
        shard_offsets = lengths_to_offsets(
            [part.as_buffer().size // keys.itemsize for part in shards["keys"]]
        )
        shards = shards.select(["index", "tokens"]).to_pydict()
        index = CorpusIndex(spark, index_dir, shards["index"], shard_offsets)
        n_chains = min(
            max(1, int(lengths.sum()) // (window * SEQUENCES_PER_CHAIN)), MAX_CHAINS
        )
        for segments in fill_windows(lengths, keys, index.neighbours, window, n_chains):
            placements = dict(zip(PLACES, np.array(segments, np.int64).T))
            placements["shard"] = (
                np.searchsorted(shard_offsets, placements["row_no"], "right") - 1
            )
            _write_part(f"{output_dir}/places", pa.table(placements))
    release_memory()
    return _with_token_ids(
        spark.read.parquet(f"{output_dir}/places"),
        shards["tokens"],
        shard_offsets,
        n_tasks,
    )


def assemble_sequences(
    segments: DataFrame, pad_id: int, window: int = WINDOW
) -> DataFrame:
    """Return one row per sequence, with ordered ``doc_ids``, ``n_tokens`` and ``token_ids`` padded to ``window``."""
    sorted_segments = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    sequences = segments.groupBy("sequence_id").agg(
        sorted_segments.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    concatenated = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, token_ids: F.concat(acc, token_ids)
    )
    padded = F.call_function(
        "rpad", concatenated, F.lit(4 * window), F.lit(pad_id.to_bytes(4, "little"))
    )
    return sequences.select(
        "sequence_id",
        F.col("pieces.doc_id").alias("doc_ids"),
        "n_tokens",
        padded.alias("token_ids"),
    )


def fill_windows(
    lengths: Sequence[int],
    keys: Sequence[int],
    search: Search,
    window: int,
    n_chains: int = 1,
) -> Iterator[list[Segment]]:
    """Yield a list of (document, start, length, sequence, offset) segments per search round.

    Sequences are filled greedily with the seed's top unused document. Equal ``keys`` identify duplicate
    rows. A chain that exhausts its retrieved neighbours waits for the next round and retrieves more.
    """
    unused = np.ones(len(lengths), bool)
    n_chains = min(n_chains, len(lengths))
    chains, segments = [
        _OpenSequence(chain_id << 32) for chain_id in range(n_chains)
    ], []

    def assign_document(chain: _OpenSequence, doc: int) -> None:
        unused[doc] = False
        segments.extend(chain.add(doc, int(lengths[doc]), keys[doc], window))

    def extend_chain(
        chain: _OpenSequence, neighbours: dict[int, np.ndarray], n_searched: int
    ) -> None:
        while not chain.offset or chain.seed in neighbours:
            if not chain.offset:
                if not unused[doc := int(unused.argmax())]:
                    return
            else:
                candidates = neighbours[chain.seed][unused[neighbours[chain.seed]]]
                doc = next(
                    (doc for doc in candidates if keys[doc] not in chain.held), None
                )
                if doc is None:
                    if len(neighbours[chain.seed]) < n_searched or not candidates.size:
                        chain.depth = min(4 * chain.depth, len(lengths))
                        return
                    doc = candidates[0]
            assign_document(chain, int(doc))

    for chain_id, chain in enumerate(chains):
        assign_document(chain, chain_id * len(lengths) // n_chains)
    while n_unused := int(unused.sum()):
        depths = _select_next_seeds(chains, unused, n_unused)
        neighbours = (
            dict(zip(depths, search(*np.array(list(depths.items())).T, unused)))
            if depths
            else {}
        )
        for chain in chains:
            extend_chain(chain, neighbours, n_unused)
        if segments:
            yield segments
            segments = []
    if segments:
        yield segments


@dataclass
class _OpenSequence:
    """State of a chain's current sequence: its write offset, its seed and the keys of its documents."""

    sequence: int
    offset: int = 0
    seed: int = -1
    depth: int = 0
    held: set = field(default_factory=set)

    def add(self, doc: int, n_tokens: int, key: int, window: int) -> Iterator[Segment]:
        start = 0
        while start < n_tokens:
            length = min(n_tokens - start, window - self.offset)
            yield doc, start, length, self.sequence, self.offset
            if self.offset == 0:
                self.seed, self.depth, self.held = doc, FIRST_DEPTH, set()
            start += length
            self.sequence, self.offset = divmod(
                self.sequence * window + self.offset + length, window
            )
        self.held.add(key)


def _select_next_seeds(
    chains: Sequence[_OpenSequence], unused: np.ndarray, n_unused: int
) -> dict[int, int]:
    """Return ``{seed: depth}`` for the next search. The final search also includes every possible future seed."""
    pending_chains = sorted(
        (chain for chain in chains if chain.offset), key=lambda chain: chain.depth
    )
    if (len(pending_chains) + n_unused) * n_unused <= HITS_PER_SEARCH:
        return dict.fromkeys(
            [
                *(chain.seed for chain in pending_chains),
                *np.flatnonzero(unused).tolist(),
            ],
            n_unused,
        )
    depths = [min(chain.depth, n_unused) for chain in pending_chains]
    n_seeds = max(1, np.searchsorted(np.cumsum(depths), HITS_PER_SEARCH, "right"))
    return {chain.seed: depth for chain, depth in zip(pending_chains[:n_seeds], depths)}


def _write_part(output_dir: str, rows: pa.Table) -> str:
    """Write rows to a new Parquet file and return its full path."""
    (filesystem, path), filename = (
        resolve_filesystem(output_dir),
        f"{uuid.uuid4().hex}.parquet",
    )
    filesystem.create_dir(path)
    pq.write_table(
        rows, f"{path}/{filename}", filesystem=filesystem, compression="zstd"
    )
    return f"{output_dir}/{filename}"


def _with_token_ids(
    places: DataFrame,
    token_files: Sequence[str],
    shard_offsets: np.ndarray,
    n_tasks: int,
) -> DataFrame:
    """Return the segments in ``places`` with their token IDs, sliced from each shard's token file."""

    @releasing_memory
    def slice_tokens(batches: Batches) -> Batches:
        for segments in iter_sorted_groups(batches, "shard"):
            shard = segments["shard"][0].as_py()
            filesystem, path = resolve_filesystem(token_files[shard])
            with pq.ParquetFile(path, filesystem=filesystem) as parquet_file:
                doc_ids, token_ids = (
                    column.combine_chunks()
                    for column in parquet_file.read(use_threads=False).columns
                )
            row_no, start, length, sequence_id, offset = (
                segments[name].to_numpy() for name in PLACES
            )
            row_in_shard = row_no - shard_offsets[shard]
            token_offsets = token_ids.offsets.to_numpy()
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(row_in_shard),
                    "row_no": row_no,
                    "start": start,
                    "length": length,
                    "doc_tokens": np.diff(token_offsets)[row_in_shard],
                    "sequence_id": sequence_id,
                    "offset": offset,
                    "token_ids": pack(
                        token_ids.values.to_numpy()[
                            spans_to_indices(
                                token_offsets[row_in_shard] + start, length
                            )
                        ],
                        lengths_to_offsets(length),
                    ),
                }
            )

    partitioned = places.repartitionById(
        n_tasks, (F.col("shard") % n_tasks).cast("int")
    )
    return partitioned.sortWithinPartitions("shard", "row_no", "start").mapInArrow(
        slice_tokens, PIECES
    )
