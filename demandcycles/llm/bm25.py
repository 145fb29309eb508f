"""A BM25 index (Robertson and Zaragoza 2009), sharded by document similarity, with corpus-wide statistics."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcycles.llm.batches import (
    Batches,
    lengths_to_offsets,
    concat_row_chunks,
    narrowed,
    offsets_to_row_indices,
    get_row_byte_sizes,
    row_sums,
    get_run_offsets,
    spans_to_indices,
    sum_partition_vectors,
    iter_text_chunks,
)
from demandcycles.llm.hashing import SPACE_OR_PUNCTUATION, WordSpans
from demandcycles.sources.task_files import read_arrays, write_arrays

# Standard BM25 parameters: k1 controls term frequency saturation and b controls length normalization.
BM25_K1 = 1.2
BM25_B = 0.75

# Number of hash bits used to index the fixed-size term and topic count tables.
TERM_BITS = 20
TOPIC_BITS = 18
# A posting is encoded as a term hash with its low bits replaced by the document index.
DOCUMENT_BITS = 24
# Terms that match more than this fraction of query-document pairs are cheaper to score with a dense matrix product.
DENSE_PAIR_SHARE = 1 / 256
# Batch sizes that bound memory use: terms per dense matrix product, and matches per sparse accumulation.
TERMS_PER_PRODUCT = 1024
MATCHES_PER_SUM = 1 << 17

# Cluster queries on this many of their most frequent terms. Smaller or more similar groups are not worth separating.
PROFILE_TERMS = 256
MIN_GROUP_SIZE = 32
SIMILAR_COSINE_THRESHOLD = 0.5
SPLIT_PASSES = 8


class Terms(NamedTuple):
    """Token hashes and per-document offsets for a batch of texts, ignoring ASCII case and punctuation."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Terms:
        """Tokenize each text in full and hash the tokens."""
        words = WordSpans.of(pc.ascii_lower(texts), SPACE_OR_PUNCTUATION)
        return cls(words.hashes(), words.bounds)

    def postings(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the term, document index and term frequency of each posting, sorted by term."""
        entries = np.sort(
            self.hashes >> DOCUMENT_BITS << DOCUMENT_BITS
            | offsets_to_row_indices(self.bounds).view(np.uint64)
        )
        run_offsets = get_run_offsets(entries)
        entries = entries[run_offsets[:-1]]
        return (
            entries >> DOCUMENT_BITS,
            (entries & ((1 << DOCUMENT_BITS) - 1)).view(np.int64),
            np.diff(run_offsets),
        )

    def topics(self) -> np.ndarray:
        """Return each document's topic, a MinHash bucket. Collision probability tracks Jaccard similarity."""
        has_terms = np.diff(self.bounds) > 0
        topics = np.zeros(len(has_terms), np.int64)
        topics[has_terms] = np.minimum.reduceat(
            self.hashes, self.bounds[:-1][has_terms]
        ) & ((1 << TOPIC_BITS) - 1)
        return topics


@dataclass(frozen=True)
class CorpusStatistics:
    """Fixed-size corpus statistics: inverse document frequencies, mean document length and bytes per topic."""

    tables: Broadcast
    mean_length: float
    n_bytes: int

    @classmethod
    def of(cls, docs: DataFrame) -> CorpusStatistics:
        """Compute statistics over the ``text`` column of all documents."""
        section_ends = np.cumsum([1 << TERM_BITS, 1 << TOPIC_BITS, 2])

        def compute_partition_counts(batches: Batches) -> np.ndarray:
            counts = np.zeros(section_ends[-1], np.int64)
            doc_freqs, topic_bytes, totals = np.split(counts, section_ends[:-1])
            for chunk in iter_text_chunks(batches):
                terms = Terms.of(chunk["text"])
                np.add.at(doc_freqs, _slots(terms.postings()[0]), 1)
                np.add.at(
                    topic_bytes, terms.topics(), get_row_byte_sizes(chunk["text"])
                )
                totals += len(chunk), len(terms.hashes)
            return counts

        counts = sum_partition_vectors(
            docs.select("text"), compute_partition_counts, section_ends[-1]
        )
        doc_freqs, topic_bytes, (n_docs, n_terms) = np.split(counts, section_ends[:-1])
        idf = np.log1p((np.maximum(n_docs - doc_freqs, 0) + 0.5) / (doc_freqs + 0.5))
        tables = {
            "idf": idf.astype(np.float32),
            "topic_bounds": lengths_to_offsets(topic_bytes.astype(np.int64)),
        }
        broadcast_tables = docs.sparkSession.sparkContext.broadcast(tables)
        return cls(
            broadcast_tables,
            float(max(n_terms, 1) / max(n_docs, 1)),
            int(topic_bytes.sum()),
        )

    def position(self, text: Column, salt: Column) -> Column:
        """Return a document's approximate byte offset in the corpus when ordered by topic.

        The ``salt`` hash determines the offset within the topic. Equal-width offset ranges therefore
        hold similar amounts of text, even with skewed topics or many duplicates.
        """

        @F.arrow_udf("long")
        def position(texts: pa.Array, salts: pa.Array) -> pa.Array:
            chunks = iter_text_chunks([pa.record_batch({"text": texts})])
            topics = np.concatenate(
                [Terms.of(chunk["text"]).topics() for chunk in chunks]
            )
            offsets = self.tables.value["topic_bounds"]
            return pa.array(
                offsets[topics]
                + salts.to_numpy()
                % np.maximum(offsets[topics + 1] - offsets[topics], 1)
            )

        return position(text, salt)


class Queries(NamedTuple):
    """Inverted index over ``size`` queries. Sorted ``terms[i]`` has ``lengths[i]`` query indices in ``askers``."""

    terms: np.ndarray
    lengths: np.ndarray
    askers: np.ndarray
    byte_bounds: np.ndarray
    size: int

    @classmethod
    def of(cls, terms: np.ndarray, lengths: np.ndarray) -> Queries:
        """Build the index from each query's distinct terms, concatenated in query order."""
        query_indices = np.repeat(narrowed(np.arange(len(lengths))), lengths)
        entries = terms << DOCUMENT_BITS
        entries |= query_indices
        entries.sort()
        np.bitwise_and(entries, (1 << DOCUMENT_BITS) - 1, out=query_indices)
        entries >>= DOCUMENT_BITS
        term_offsets = get_run_offsets(entries)
        return cls(
            entries[term_offsets[:-1]],
            narrowed(np.diff(term_offsets)),
            query_indices,
            term_offsets * query_indices.itemsize,
            len(lengths),
        )

    @classmethod
    def load(cls, folder: str, name: str) -> Queries:
        """Load a query index written by :meth:`store`."""
        *arrays, size = read_arrays(folder, name)
        return cls(*arrays, size.item())

    def store(self, folder: str) -> str:
        """Write the query index to a new file and return the file name."""
        return write_arrays(folder, self._asdict() | {"size": np.array([self.size])})

    def cells(self, term_indices: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
        """Return flat matrix indices for the queries containing each term, given its row and one column per query."""
        # Arrow copies each posting list as one binary value, several times faster than gathering individual indices.
        buffers = [None, pa.py_buffer(self.byte_bounds), pa.py_buffer(self.askers)]
        query_buffer = (
            pa.Array.from_buffers(pa.large_binary(), len(self.terms), buffers)
            .take(term_indices)
            .buffers()[2]
        )
        flat_indices = np.repeat(
            row_indices * self.size, self.lengths.take(term_indices)
        )
        flat_indices += np.frombuffer(
            query_buffer, self.askers.dtype, len(flat_indices)
        )
        return flat_indices


class ShardIndex(NamedTuple):
    """Inverted index over all terms in a shard. ``terms[i]`` has ``lengths[i]`` postings in ``docs`` and ``counts``."""

    terms: np.ndarray
    idf: np.ndarray
    lengths: np.ndarray
    docs: np.ndarray
    counts: np.ndarray
    damping: np.ndarray

    @classmethod
    def of(cls, texts: pa.ChunkedArray, statistics: CorpusStatistics) -> ShardIndex:
        """Build the index from the full text of each document."""
        tokens = Terms(*concat_row_chunks(map(Terms.of, texts.chunks)))
        terms, doc_indices, term_freqs = tokens.postings()
        term_offsets = get_run_offsets(terms)
        terms = terms[term_offsets[:-1]]
        length_norms = BM25_K1 * (
            1 - BM25_B + BM25_B * np.diff(tokens.bounds) / statistics.mean_length
        )
        idf = statistics.tables.value["idf"][_slots(terms)]
        return cls(
            terms,
            idf,
            *map(narrowed, (np.diff(term_offsets), doc_indices, term_freqs)),
            length_norms.astype(np.float32),
        )

    @classmethod
    def load(cls, folder: str, name: str) -> ShardIndex:
        """Load an index written by :meth:`store`."""
        return cls(*read_arrays(folder, name))

    def store(self, folder: str) -> str:
        """Write the index to a new file and return the file name."""
        return write_arrays(folder, self._asdict())

    def terms_of(self, doc_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each given document's distinct terms, with offsets. ``doc_indices`` must be in ascending order."""
        is_selected = np.zeros(len(self.damping), bool)
        is_selected[doc_indices] = True
        posting_indices = np.flatnonzero(is_selected.take(self.docs))
        terms = np.repeat(self.terms, self.lengths)[posting_indices]
        posting_docs = self.docs[posting_indices]
        return terms[np.argsort(posting_docs, kind="stable")], lengths_to_offsets(
            np.bincount(posting_docs, minlength=len(is_selected))[doc_indices]
        )

    def only(self, doc_mask: np.ndarray) -> ShardIndex:
        """Filter the index to the documents in ``doc_mask``, renumbering them without changing their scores."""
        posting_mask = doc_mask.take(self.docs)
        lengths = row_sums(
            posting_mask, lengths_to_offsets(self.lengths), self.lengths.dtype
        )
        term_indices = np.flatnonzero(lengths)
        posting_indices = np.flatnonzero(posting_mask)
        doc_indices = (
            (np.cumsum(doc_mask) - doc_mask)
            .astype(self.docs.dtype)
            .take(self.docs.take(posting_indices))
        )
        term_arrays = (
            values.take(term_indices) for values in (self.terms, self.idf, lengths)
        )
        return ShardIndex(
            *term_arrays,
            doc_indices,
            self.counts.take(posting_indices),
            self.damping[doc_mask],
        )

    def scores(
        self,
        queries: Queries,
        query_ranges: Iterable[tuple[int, int]],
        doc_mask: np.ndarray | None = None,
    ) -> Iterator[np.ndarray]:
        """Return a query-by-document score matrix for each query range, optionally restricted to ``doc_mask``.

        Terms and documents with many matches use a dense matrix product; other matches are accumulated
        individually. Similar queries make the dense product smaller and let it cover more of the matches.
        """
        index = self if doc_mask is None else self.only(doc_mask)
        scores = np.zeros((len(index.damping), queries.size), np.float32)
        postings = index._postings(queries.terms)
        is_dense_doc, is_dense_posting = postings.dense_part(queries, len(scores))
        scores[is_dense_doc] = postings.only(np.flatnonzero(is_dense_posting)).product(
            queries, is_dense_doc
        )
        sparse_indices = np.flatnonzero(~is_dense_posting)
        postings.only(
            sparse_indices[
                np.argsort(narrowed(postings.docs[sparse_indices]), kind="stable")
            ]
        ).add_to(scores, queries)
        return (scores[:, start:end].T for start, end in query_ranges)

    def _postings(self, query_terms: np.ndarray) -> _Postings:
        query_term_indices = np.searchsorted(query_terms, self.terms)
        matched_indices = (
            np.flatnonzero(
                query_terms.take(query_term_indices, mode="clip") == self.terms
            )
            if query_terms.size
            else query_term_indices[:0]
        )
        lengths = self.lengths[matched_indices].astype(np.intp)
        posting_indices = spans_to_indices(
            lengths_to_offsets(self.lengths)[matched_indices], lengths
        )
        doc_indices = self.docs.take(posting_indices).astype(np.intp)
        term_freqs = self.counts.take(posting_indices).astype(np.float32)
        weights = (
            np.repeat(self.idf[matched_indices], lengths)
            * term_freqs
            * (BM25_K1 + 1)
            / (term_freqs + self.damping.take(doc_indices))
        )
        return _Postings(
            np.repeat(query_term_indices[matched_indices], lengths),
            doc_indices,
            weights,
        )


class _Postings(NamedTuple):
    """Postings with their BM25 weights. ``terms`` holds indices into the query vocabulary."""

    terms: np.ndarray
    docs: np.ndarray
    weights: np.ndarray

    def only(self, indices: np.ndarray) -> _Postings:
        """Return the postings at the given indices."""
        return _Postings(*(values.take(indices) for values in self))

    def dense_part(
        self, queries: Queries, n_docs: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of the documents, and the postings within them, that are cheaper to score by matrix product."""
        gains = queries.lengths / (DENSE_PAIR_SHARE * queries.size)
        is_dense_term = gains * np.bincount(self.terms, minlength=len(gains)) > n_docs
        is_dense_doc = (
            np.bincount(self.docs, (gains * is_dense_term).take(self.terms), n_docs)
            > is_dense_term.sum()
        )
        in_dense_doc = is_dense_doc.take(self.docs)
        is_dense_term = (
            gains * np.bincount(self.terms, in_dense_doc, len(gains))
            > is_dense_doc.sum()
        )
        return is_dense_doc, in_dense_doc & is_dense_term.take(self.terms)

    def product(self, queries: Queries, is_dense_doc: np.ndarray) -> np.ndarray:
        """Sum weights per dense document and query. Postings must belong to those documents and be sorted by term."""
        term_offsets = get_run_offsets(self.terms)
        row_indices = (np.cumsum(is_dense_doc) - 1).take(self.docs)
        scores = np.zeros((is_dense_doc.sum(), queries.size), np.float32)
        for start in range(0, len(term_offsets) - 1, TERMS_PER_PRODUCT):
            block_offsets = term_offsets[start : start + TERMS_PER_PRODUCT + 1]
            block = slice(block_offsets[0], block_offsets[-1])
            weights, query_indicators = (
                np.zeros((len(block_offsets) - 1, width), np.float32)
                for width in scores.shape
            )
            weights.ravel()[
                offsets_to_row_indices(block_offsets) * len(scores) + row_indices[block]
            ] = self.weights[block]
            query_indicators.ravel()[
                queries.cells(
                    self.terms[block_offsets[:-1]], np.arange(len(query_indicators))
                )
            ] = 1
            scores += weights.T @ query_indicators
        return scores

    def add_to(self, scores: np.ndarray, queries: Queries) -> None:
        """Add weights to the document-by-query ``scores`` in place. Sort postings by document for cache locality."""
        query_counts = queries.lengths.take(self.terms)
        for start, end in pairwise(
            get_run_offsets(lengths_to_offsets(query_counts)[:-1] // MATCHES_PER_SUM)
        ):
            flat_indices = queries.cells(self.terms[start:end], self.docs[start:end])
            np.add.at(
                scores.ravel(),
                flat_indices,
                np.repeat(self.weights[start:end], query_counts[start:end]),
            )


def group_by_vocabulary(queries: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Cluster queries, given as term arrays, by vocabulary (e.g. by language) and return each group's query indices.

    Groups are recursively bisected at their mean while the two sides are large and dissimilar enough. The initial
    split uses the highest-variance term, and each refinement pass splits along the axis between the two centroids.
    """
    query_counts = np.zeros(1 << TERM_BITS, np.int32)
    for terms in queries:
        query_counts[_slots(terms)] += 1
    # Terms outside the top PROFILE_TERMS map to a final overflow column, which is dropped.
    slot_to_column = np.full(len(query_counts), PROFILE_TERMS, np.int32)
    slot_to_column[np.argsort(query_counts, kind="stable")[-PROFILE_TERMS:]] = (
        np.arange(PROFILE_TERMS)
    )
    term_vectors = np.array(
        [
            np.bincount(slot_to_column[_slots(terms)], minlength=PROFILE_TERMS + 1)[:-1]
            for terms in queries
        ]
    )
    term_vectors = term_vectors / np.maximum(
        np.linalg.norm(term_vectors, axis=1, keepdims=True), 1
    )

    def bisect_group(group: np.ndarray) -> list[np.ndarray]:
        centred = term_vectors[group] - term_vectors[group].mean(axis=0)
        is_above_mean = centred[:, centred.var(axis=0).argmax()] > 0
        for _ in range(SPLIT_PASSES):
            is_above_mean = (
                np.einsum("qt,t->q", centred, centred[is_above_mean].sum(axis=0)) > 0
            )
        subgroups = group[is_above_mean], group[~is_above_mean]
        left_sum, right_sum = (
            term_vectors[subgroup].sum(axis=0) for subgroup in subgroups
        )
        if min(
            map(len, subgroups)
        ) < MIN_GROUP_SIZE or left_sum @ right_sum >= SIMILAR_COSINE_THRESHOLD * np.sqrt(
            (left_sum @ left_sum) * (right_sum @ right_sum)
        ):
            return [group]
        return [leaf for subgroup in subgroups for leaf in bisect_group(subgroup)]

    return bisect_group(np.arange(len(queries)))


def _slots(terms: np.ndarray) -> np.ndarray:
    return (terms >> (64 - DOCUMENT_BITS - TERM_BITS)).view(np.int64)
