"""Exact Jaccard join on word shingles, with prefix filtering under multiple global orderings (Rong et al. 2013).

Under any global token ordering, two sets can reach the threshold only if their prefixes share a token.
The first ordering puts rare tokens first, and its prefixes form the inverted index used to generate
candidates. The other orderings are pseudo-random. A pair is verified only if its prefixes overlap under
every ordering.

Pairs are never materialized. Sets that share a posting list are compared in blocks of bounded size, and
tasks return spanning forests. The first pass compares each set within its block and with the pivot (the
most central set) of its longest posting list, which connects a group of near-duplicates in linear time.
The second pass compares all blocks that still share a token across components, so every match is either
found directly or implied transitively.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcycles.llm.batches import (
    Batches,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    get_run_offsets,
    iter_sorted_groups,
    spans_to_indices,
    iter_text_chunks,
    limit_arrow_batch_size,
)
from demandcycles.llm.components import (
    EDGE_SCHEMA,
    find_component_roots,
    with_component_ids,
)
from demandcycles.llm.hashing import mix64
from demandcycles.llm.shingles import count_shared_shingles, build_shingle_sets
from demandcycles.llm.text import (
    ROW_STRUCT_COLUMN,
    null_safe_hash,
    unwrap_rows,
    wrap_rows,
)
from demandcycles.operators.arrays import list_lengths
from demandcycles.operators.components import union_roots
from demandcycles.operators.ranking import top_n_per_group
from demandcycles.runtime import (
    ScratchDir,
    broadcast_if_small,
    materialize,
    get_parallelism,
)

# Target block size in shingles. Each set counts as its own size plus a fixed overhead of SET_VOLUME.
BLOCK_VOLUME = 1 << 18
SET_VOLUME = 256
# The first pass relies on the pivots, so it uses smaller blocks that are cheaper to self-join.
FIRST_ROUND_SHARE = 1 / 4
# A component is large if it fills more than this fraction of a block.
LARGE_SHARE = 1 / 8
TOKENS_PER_PRODUCT = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria: sets of ``n_words``-word shingles match if their Jaccard similarity is at least ``percent``%."""

    n_words: int = 5
    percent: int = 75
    n_orders: int = 3

    def __post_init__(self) -> None:
        if self.n_words < 1 or self.n_orders < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a similarity needs at least one word, one order and a percentage from 1 to 100"
            )

    def in_prefix(self, position, size):
        """Check whether a set can match without sharing any token before ``position``. Accepts arrays or columns."""
        return 100 * (size - position) >= self.percent * size

    def links(self, overlap, size, other_size):
        """Check whether sets with these sizes and this overlap meet the threshold. Accepts arrays or columns."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_volume: int = BLOCK_VOLUME,
    count_links: bool = False,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id`` (smallest id in its connected component).

    Words are compared after ASCII lowercasing, and a text shorter than one shingle counts as one shingle.
    Null texts and texts without words match nothing. The threshold is inclusive. Rows with duplicate ids
    are each compared by their own text. A row with a null id can match, but never supplies a component id.

    ``count_links`` adds ``n_links``, the number of rows that each row matches directly. This requires
    verifying every near-duplicate pair, so the compute cost is quadratic in the size of the largest group.
    """
    columns = [
        "doc_id",
        "n_shingles",
        "component_id",
        *(["n_links"] if count_links else []),
    ]
    return _assign_duplicate_groups(docs, similarity, block_volume, count_links).select(
        *columns
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_volume: int = BLOCK_VOLUME,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from :func:`find_near_duplicate_groups`.

    The row with the smallest id is kept, with ties broken by content. Rows without words are
    deduplicated only when both id and text are equal.
    """
    rows = (
        _assign_duplicate_groups(docs, similarity, block_volume)
        .groupBy("key", "doc_id", "root")
        .agg(F.count("*").alias("n_rows"))
    )
    first_row = F.min(F.struct(F.isnull("doc_id"), "doc_id", "key", "n_rows")).alias(
        "first"
    )
    canonical = materialize(
        rows.groupBy(F.coalesce("root", "key"))
        .agg(first_row)
        .select("first.key", "first.n_rows")
    )

    # Most rows pass through unchanged, so join the texts only against the keys to drop or deduplicate.
    keyed = wrap_rows(docs, key=_row_key())
    excluded_keys = rows.select("key").join(
        canonical.filter(F.col("n_rows") == 1), "key", "left_anti"
    )
    duplicates = keyed.join(
        broadcast_if_small(canonical.filter(F.col("n_rows") > 1)), "key", "left_semi"
    )
    deduplicated = top_n_per_group(
        duplicates, ["key"], [F.to_json(ROW_STRUCT_COLUMN)], 1
    ).drop("place")
    return unwrap_rows(
        keyed.join(broadcast_if_small(excluded_keys), "key", "left_anti").unionByName(
            deduplicated
        )
    )


def _assign_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig,
    block_volume: int,
    count_links: bool = False,
) -> DataFrame:
    limit_arrow_batch_size(docs.sparkSession)
    keys = _row_key().alias("key"), null_safe_hash("text").alias("content")
    texts = docs.select(F.col("doc_id").cast("long"), *keys, "text")
    with ScratchDir(docs.sparkSession, "jaccard-join") as scratch:
        rows = scratch.keep(_with_shingle_sets(texts, similarity, keep_shingles=False))
        candidates = texts.join(
            broadcast_if_small(_find_candidate_keys(texts, rows, similarity)),
            "key",
            "left_semi",
        )
        sets = _with_shingle_sets(
            candidates, similarity, keep_shingles=True
        ).withColumnRenamed("n_shingles", "size")
        sets = scratch.keep(
            sets.select("node", "size", "shingles").dropDuplicates(["node"])
        )

        blocked_join = _BlockedJoin(sets, similarity, block_volume, scratch)
        counts = (
            blocked_join.link_counts(
                rows.groupBy("node").agg(F.count("*").alias("weight"))
            )
            if count_links
            else None
        )
        return materialize(
            with_component_ids(
                rows.drop("content"), blocked_join.roots(), "doc_id", counts
            )
        )


def _row_key() -> Column:
    return null_safe_hash("doc_id", "text")


def _with_shingle_sets(
    texts: DataFrame, similarity: SimilarityConfig, keep_shingles: bool
) -> DataFrame:
    """Compute each row's shingle set size and fingerprint (``node``). Identical sets share a fingerprint."""

    def shingle_partition(batches: Batches) -> Batches:
        for chunk in iter_text_chunks(batches):
            shingles, offsets = build_shingle_sets(chunk["text"], similarity.n_words)
            sizes = np.diff(offsets)
            nodes = row_sums(shingles, offsets, np.uint64).view(np.int64)
            columns = {name: chunk[name] for name in ("doc_id", "key", "content")}
            columns |= {"n_shingles": sizes, "node": pa.array(nodes, mask=sizes == 0)}
            if keep_shingles:
                columns["shingles"] = pa.ListArray.from_arrays(
                    offsets.astype(np.int32), shingles.view(np.int64)
                )
            yield pa.record_batch(columns)

    schema = "doc_id long, key long, content long, n_shingles long, node long"
    return texts.mapInArrow(
        shingle_partition,
        f"{schema}, shingles array<long>" if keep_shingles else schema,
    )


def _find_candidate_keys(
    texts: DataFrame, rows: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return one ``key`` per set that may have a match. Most sets are pruned: their prefix has no shared shingles."""
    shared_counts = count_shared_shingles(
        texts, similarity.n_words, rows.agg(F.sum("n_shingles")).first()[0] or 0
    )
    distinct_sets = (
        rows.dropna(subset="node")
        .groupBy("node", "n_shingles")
        .agg(F.min(F.struct("key", "content")).alias(ROW_STRUCT_COLUMN))
    )
    sets = distinct_sets.select("n_shingles", f"{ROW_STRUCT_COLUMN}.*").join(
        shared_counts, "content"
    )
    return sets.filter(
        similarity.in_prefix(
            F.col("n_shingles") - F.col("n_shared"), F.col("n_shingles")
        )
    ).select("key")


def _build_prefix_index(
    sets: DataFrame, similarity: SimilarityConfig, scratch: ScratchDir
) -> DataFrame:
    """Build the inverted index (``token``, ``node``, ``size``, ``length``, ``pivot``) of the rare-first prefixes.

    ``length`` is the length of the token's posting list, and ``pivot`` is the set in it with the fewest rarer tokens.
    """
    tokens = sets.select("node", "size", F.explode("shingles").alias("token"))
    shared_tokens = (
        tokens.groupBy("token")
        .agg(F.count("*").alias("frequency"))
        .filter(F.col("frequency") > 1)
    )
    sorted_tokens = F.sort_array(F.collect_list(F.struct("frequency", "token")))[
        "token"
    ]
    ranked = (
        tokens.join(scratch.keep(shared_tokens), "token")
        .groupBy("node", "size")
        .agg(sorted_tokens.alias("shared"))
    )
    entries = ranked.select(
        "node",
        "size",
        F.size("shared").alias("n_shared"),
        F.posexplode("shared").alias("rank", "token"),
    )
    entries = entries.select(
        "token",
        "node",
        "size",
        (F.col("size") - F.col("n_shared") + F.col("rank")).alias("position"),
    )
    entries = scratch.keep(
        entries.filter(similarity.in_prefix(F.col("position"), F.col("size")))
    )

    posting_stats = entries.groupBy("token").agg(
        F.count("*").alias("length"),
        F.min("size").alias("min_size"),
        F.min(F.struct("position", "node"))["node"].alias("pivot"),
    )
    # Positional filter: if this is a pair's first shared token, the tokens from here on must reach the threshold.
    can_match = similarity.links(
        F.col("size") - F.col("position"), F.col("size"), F.col("min_size")
    )
    index = entries.join(
        scratch.keep(posting_stats.filter(F.col("length") > 1)), "token"
    ).filter(can_match)
    return scratch.keep(index.drop("position", "min_size"))


class _BlockedJoin:
    """Compares candidate sets from the prefix index in blocks. A *tile* is a single block or a pair of blocks."""

    def __init__(
        self,
        sets: DataFrame,
        similarity: SimilarityConfig,
        block_volume: int,
        scratch: ScratchDir,
    ) -> None:
        self._sets = sets
        self._similarity = similarity
        self._block_volume = block_volume
        self._scratch = scratch
        self._index = _build_prefix_index(sets, similarity, scratch)
        # A set's initial blocking key (``family``) is its longest posting list, which near-duplicates usually share.
        longest = F.max(F.struct("length", "token", "pivot"))
        members = self._index.groupBy(
            "node", (F.col("size") + SET_VOLUME).alias("volume")
        ).agg(
            longest["token"].alias("family"),
            longest["pivot"].alias("pivot"),
            F.collect_list("token").alias("prefix"),
        )
        self._members = scratch.keep(members)

    def roots(self) -> DataFrame:
        """Run both passes and return the connected component roots of all matched sets."""
        node_and_pivot = F.explode(F.array("node", "pivot")).alias("node")
        blocks = _assign_blocks(self._members, FIRST_ROUND_SHARE * self._block_volume)
        assignments = blocks.select(
            F.col("block").alias("tile"), node_and_pivot
        ).distinct()
        assignments = assignments.withColumns({"side": F.lit(0), "root": F.col("node")})
        roots = find_component_roots(
            self._compare(assignments, tile_links, EDGE_SCHEMA)
        )

        # Give each large component its own blocking key, as its blocks need not be compared with each other.
        with_roots = self._members.select("node", "family", "volume").join(
            roots, "node", "left"
        )
        with_roots = materialize(
            with_roots.withColumn("root", F.coalesce("root", "node"))
        )
        components = with_roots.groupBy("root").agg(
            (F.sum("volume") > LARGE_SHARE * self._block_volume).alias("is_large")
        )
        blocking_key = F.when(F.col("is_large"), F.col("root")).otherwise(
            F.col("family")
        )
        flagged = with_roots.join(
            broadcast_if_small(components.filter("is_large")), "root", "left"
        )
        assignments = self._open_seats(flagged.withColumn("family", blocking_key))
        return (
            roots
            if assignments.isEmpty()
            else find_component_roots(
                roots.union(self._compare(assignments, tile_links, EDGE_SCHEMA))
            )
        )

    def link_counts(self, weights: DataFrame) -> DataFrame:
        """Count matches (``n_links``) per node, where each node represents ``weight`` rows that match each other."""
        assignments = self._open_seats(
            self._members.withColumn("root", F.col("node"))
        ).join(weights, "node")
        counts = self._compare(assignments, tile_link_counts, "node long, n_links long")
        counts = counts.union(weights.select("node", F.col("weight") - 1))
        return counts.groupBy("node").agg(F.sum("n_links").alias("n_links"))

    def _open_seats(self, members: DataFrame) -> DataFrame:
        """Assign nodes to each ``side`` of every tile that may contain a match between different components."""
        blocks = materialize(
            _assign_blocks(members, self._block_volume).select(
                "node", "root", "family", "block"
            )
        )
        tiles = materialize(
            _open_tiles(self._index.select("token", "node").join(blocks, "node"))
        )
        sides = F.posexplode(
            F.array_distinct(F.array("left_block", "right_block"))
        ).alias("side", "block")
        assignments = tiles.select(
            F.xxhash64("left_block", "right_block").alias("tile"), sides
        ).join(blocks, "block")
        return assignments.select("tile", "side", "node", "root")

    def _compare(
        self, assignments: DataFrame, compare_tile: Callable, schema: str
    ) -> DataFrame:
        similarity = self._similarity

        def compare_partition(batches: Batches) -> Batches:
            return (
                compare_tile(tile, similarity)
                for tile in iter_sorted_groups(batches, "tile")
            )

        tile_sets = assignments.join(
            self._members.select("node", "prefix"), "node"
        ).join(self._sets.drop("size"), "node")
        tiles = tile_sets.repartition(
            get_parallelism(assignments.sparkSession), "tile"
        ).sortWithinPartitions("tile")
        return self._scratch.keep(tiles.mapInArrow(compare_partition, schema))


def _assign_blocks(members: DataFrame, block_volume: float) -> DataFrame:
    """Add a ``block`` column by hash-partitioning each ``family`` into as many blocks as its volume requires."""
    block_counts = members.groupBy("family").agg(
        F.ceil(F.sum("volume") / block_volume).alias("n_blocks")
    )
    with_counts = members.join(
        broadcast_if_small(block_counts.filter(F.col("n_blocks") > 1)), "family", "left"
    )
    return with_counts.withColumn(
        "block", F.xxhash64("family", F.pmod(F.xxhash64("node"), "n_blocks"))
    )


def _open_tiles(entries: DataFrame) -> DataFrame:
    """Return the block pairs that share a token whose sets, across both families, still span multiple components."""
    by_block = entries.groupBy("token", "family", "block").agg(
        F.min("root").alias("low"), F.max("root").alias("high")
    )
    by_block = materialize(by_block)
    by_family = by_block.groupBy("token", "family").agg(
        F.min("low").alias("low"), F.max("high").alias("high")
    )

    def prefix_columns(rows: DataFrame, side: str) -> DataFrame:
        return rows.withColumnsRenamed(
            {name: f"{side}_{name}" for name in rows.columns if name != "token"}
        )

    pairs = prefix_columns(by_family, "left").join(
        prefix_columns(by_family, "right"), "token"
    )
    spans_components = F.least("left_low", "right_low") < F.greatest(
        "left_high", "right_high"
    )
    pairs = pairs.filter(
        spans_components & (F.col("left_family") <= F.col("right_family"))
    )
    for side in ("left", "right"):
        pairs = pairs.join(
            prefix_columns(by_block.drop("low", "high"), side),
            ["token", f"{side}_family"],
        )
    block_cols = "left_block", "right_block"
    return pairs.select(
        F.least(*block_cols).alias(block_cols[0]),
        F.greatest(*block_cols).alias(block_cols[1]),
    ).distinct()


def tile_links(tile: pa.Table, similarity: SimilarityConfig) -> pa.RecordBatch:
    """Return a spanning forest of the matches between a tile's two sides, or within a single-block tile."""
    roots = tile["root"].to_numpy()
    merged_roots = roots[
        union_roots(np.arange(len(tile)), *_find_similar_pairs(tile, similarity))
    ]
    return pa.record_batch(
        {
            "node": roots[merged_roots != roots],
            "root": merged_roots[merged_roots != roots],
        }
    )


def tile_link_counts(tile: pa.Table, similarity: SimilarityConfig) -> pa.RecordBatch:
    """Return the total ``weight`` of each node's matches within a tile."""
    src, dst = _find_similar_pairs(tile, similarity)
    n_links = np.zeros(len(tile), np.int64)
    np.add.at(
        n_links, np.append(src, dst), tile["weight"].to_numpy()[np.append(dst, src)]
    )
    return pa.record_batch({"node": tile["node"].to_numpy(), "n_links": n_links})


def _find_similar_pairs(
    tile: pa.Table, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices of matching pairs with different roots: prefix-filter under every ordering, then verify."""
    roots = tile["root"].to_numpy()
    sides = tile["side"].to_numpy()
    sizes = list_lengths(tile["shingles"]).astype(int)
    left = np.flatnonzero(sides == 0)
    right = np.flatnonzero(sides == sides.max())
    shingles = np.asarray(pc.list_flatten(tile["shingles"])).view(np.uint64)
    offsets = lengths_to_offsets(sizes)
    owners = offsets_to_row_indices(offsets)

    prefix_entries = np.asarray(
        pc.list_flatten(tile["prefix"])
    ), offsets_to_row_indices(lengths_to_offsets(list_lengths(tile["prefix"])))
    is_candidate = (np.not_equal if sides.any() else np.less).outer(
        roots[left], roots[right]
    )
    is_candidate &= _overlaps(*prefix_entries, left, right) > 0
    in_prefix = similarity.in_prefix(spans_to_indices(0, sizes), sizes[owners])
    for seed in range(1, similarity.n_orders):
        ranks = mix64(shingles + np.uint64(seed))
        for set_ranks in np.split(ranks, offsets[1:-1]):
            set_ranks.sort()
        is_candidate &= _overlaps(ranks[in_prefix], owners[in_prefix], left, right) > 0

    has_candidate = np.zeros(len(tile), bool)
    has_candidate[left[is_candidate.any(axis=1)]] = has_candidate[
        right[is_candidate.any(axis=0)]
    ] = True
    overlaps = _overlaps(
        shingles[has_candidate[owners]], owners[has_candidate[owners]], left, right
    )
    left_idx, right_idx = np.nonzero(
        is_candidate & similarity.links(overlaps, sizes[left, None], sizes[right])
    )
    return left[left_idx], right[right_idx]


def _overlaps(
    tokens: np.ndarray, owners: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count shared tokens per (left, right) row pair with incidence matrix products; ``owners`` maps tokens to rows."""
    order = np.argsort(tokens)
    run_offsets = get_run_offsets(tokens[order])
    is_shared = np.diff(run_offsets) > 1
    counts = np.diff(run_offsets)[is_shared]
    rows = owners[order[spans_to_indices(run_offsets[:-1][is_shared], counts)]]
    offsets = lengths_to_offsets(counts)

    overlaps = np.zeros((len(left), len(right)))
    for start in range(0, len(counts), TOKENS_PER_PRODUCT):
        chunk_offsets = offsets[start : start + TOKENS_PER_PRODUCT + 1]
        incidence = np.zeros(
            (max(left[-1], right[-1]) + 1, len(chunk_offsets) - 1), np.float32
        )
        incidence[
            rows[chunk_offsets[0] : chunk_offsets[-1]],
            offsets_to_row_indices(chunk_offsets),
        ] = 1
        overlaps += incidence[left] @ incidence[right].T
    return overlaps
