"""A convolutional text classifier (Kim 2014) over hashed word embeddings, implemented in NumPy.

Each word is hashed into several slots. Two hashes cover the full word, so a single collision cannot make
two words indistinguishable; the rest cover its prefixes, to recognise unseen forms of a known stem. Word
vectors have a static channel (each slot's log odds ratio between the classes) and a learned channel.
Convolution filters of several widths are followed by max-over-time pooling and a logistic output layer.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from demandcycles.llm.batches import (
    lengths_to_offsets,
    offsets_to_row_indices,
    get_run_offsets,
    spans_to_indices,
)
from demandcycles.llm.hashing import SPACE_OR_PUNCTUATION, WordSpans, mix64

SLOT_BITS = 21
EMBEDDING_BITS = 16
EMBEDDING_SIZE = 4
STEM_BYTES = (4, 5)
N_SLOTS = 2 + len(STEM_BYTES)

WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
WINDOWS_PER_STEP = 1 << 14

# Pseudocount, in texts, that smooths each slot's class distribution towards the overall class prior.
PRIOR_TEXTS = 4.0
TEXTS_PER_STEP = 32
LEARNING_RATE = 0.02
EMBEDDING_SCALE = 0.05
EMBEDDING_RATE = 0.3
WEIGHT_DECAY = 0.001


def hash_words_to_slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of hash slots per word, with per-text offsets. Case and ASCII punctuation are ignored."""
    words = WordSpans.of(pc.ascii_lower(texts), SPACE_OR_PUNCTUATION)
    word_hashes = words.hashes()
    hashes = [
        word_hashes,
        word_hashes >> 32,
        *(mix64(words.hashes(length) + np.uint64(length)) for length in STEM_BYTES),
    ]
    return (
        np.stack([h.astype(np.int32) & ((1 << SLOT_BITS) - 1) for h in hashes], axis=1),
        words.bounds,
    )


@dataclass
class TextNetwork:
    """Text CNN weights. ``filters`` has one matrix per position of the widest window; narrower ones are zero-padded."""

    evidence: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        slots: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        steps: int,
        seed: int = 0,
    ) -> TextNetwork:
        """Train on :func:`hash_words_to_slots` output and 0/1 labels. If a class is missing, all scores are equal."""
        rng = np.random.default_rng(seed)
        positive_rate = (labels.sum() + 1) / (len(labels) + 2)
        counts = np.zeros((2, 1 << SLOT_BITS), np.float32)
        for label, (start, end) in zip(labels, pairwise(offsets)):
            counts[label, slots[start:end]] += 1

        filter_mask = (
            np.arange(max(WIDTHS))[:, None] < np.repeat(WIDTHS, FILTERS_PER_WIDTH)
        )[:, :, None]
        filters = filter_mask * rng.normal(
            0, 0.15, (*filter_mask.shape[:2], N_SLOTS + EMBEDDING_SIZE)
        )
        network = cls(
            evidence=_log_odds_ratio(counts, positive_rate),
            embeddings=rng.normal(
                0, EMBEDDING_SCALE, (1 << EMBEDDING_BITS, EMBEDDING_SIZE)
            ).astype(np.float32),
            filters=filters.astype(np.float32),
            filter_biases=np.zeros(filters.shape[1], np.float32),
            weights=np.zeros(filters.shape[1], np.float32),
            bias=np.float32([np.log(positive_rate / (1 - positive_rate))]),
        )
        if len(set(labels)) < 2:
            return network

        optimizer = _Adam(
            [network.filters, network.filter_biases, network.weights, network.bias]
        )
        for step in range(steps):
            batch_indices = rng.integers(len(labels), size=TEXTS_PER_STEP)
            lengths = np.diff(offsets)[batch_indices]
            batch_slots = slots[spans_to_indices(offsets[batch_indices], lengths)]
            # Use leave-one-out counts to avoid target leakage: texts scored at inference are not in the counts either.
            self_counts = (
                np.repeat(labels[batch_indices], lengths)[:, None]
                == np.arange(2)[:, None, None]
            )
            log_odds = _log_odds_ratio(
                counts.take(batch_slots, axis=1) - self_counts, positive_rate
            )
            gradients = network._learn_embeddings(
                batch_slots,
                log_odds,
                lengths_to_offsets(lengths),
                labels[batch_indices],
            )
            gradients[0] *= filter_mask
            optimizer.step(gradients, LEARNING_RATE * (1 - step / steps))
        return network

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each full text. Windows are processed in chunks to limit memory."""
        slots, offsets = hash_words_to_slots(texts)
        vectors, positions = self._laid_out(slots, self.evidence.take(slots), offsets)
        pooled = np.zeros((len(self.weights), len(texts)), np.float32)
        text_indices = offsets_to_row_indices(offsets)
        for start in range(0, len(positions), WINDOWS_PER_STEP):
            chunk = slice(start, start + WINDOWS_PER_STEP)
            starts = get_run_offsets(text_indices[chunk])[:-1]
            chunk_max = np.maximum.reduceat(
                self._responses(_gather_windows(vectors, positions[chunk])),
                starts,
                axis=1,
            )
            pooled[:, text_indices[chunk][starts]] = np.maximum(
                pooled[:, text_indices[chunk][starts]], chunk_max
            )
        # Treat a text with no words as a single unknown word with a zero vector.
        pooled[:, np.diff(offsets) == 0] = self.filter_biases.clip(0)[:, None]
        return self._probability(pooled.T)

    def _laid_out(
        self, slots: np.ndarray, log_odds: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return word vectors and their positions, zero-padding after each text so no window spans two texts."""
        positions = np.arange(len(slots)) + max(WIDTHS) * offsets_to_row_indices(
            offsets
        )
        vectors = np.zeros(
            (len(slots) + max(WIDTHS) * len(offsets), N_SLOTS + EMBEDDING_SIZE),
            np.float32,
        )
        word_embeddings = sum(
            self.embeddings.take(indices, axis=0)
            for indices in _get_embedding_indices(slots).T
        )
        vectors[positions] = np.hstack([log_odds, word_embeddings])
        return vectors, positions

    def _responses(self, windows: np.ndarray) -> np.ndarray:
        return np.hstack(self.filters) @ windows.T + self.filter_biases[:, None]

    def _probability(self, pooled: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh(
            (pooled.astype(float) @ self.weights + self.bias) / 2
        )

    def _learn_embeddings(
        self,
        slots: np.ndarray,
        log_odds: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
    ) -> list[np.ndarray]:
        """Apply one SGD step to the embeddings and return the log loss gradients for the other parameters."""
        vectors, positions = self._laid_out(slots, log_odds, offsets)
        windows = _gather_windows(vectors, positions)
        responses = self._responses(windows)
        max_indices, pooled = np.zeros((2, len(labels), len(self.weights)))
        for text_idx, (start, end) in enumerate(pairwise(offsets)):
            if end > start:
                max_indices[text_idx] = start + responses[:, start:end].argmax(axis=1)
                pooled[text_idx] = responses[:, start:end].max(axis=1).clip(0)

        # Max pooling backpropagates only through each filter's argmax window.
        grad_logits = (self._probability(pooled) - labels) / len(labels)
        text_idx, filter_idx = np.nonzero(pooled)
        max_indices = max_indices[text_idx, filter_idx].astype(int)
        grad_pooled = grad_logits[text_idx] * self.weights[filter_idx]
        grad_filters = WEIGHT_DECAY * self.filters
        grad_vectors = np.zeros_like(vectors)
        for shift, matrix in enumerate(self.filters):
            np.add.at(
                grad_filters[shift],
                filter_idx,
                grad_pooled[:, None] * vectors[positions[max_indices] + shift],
            )
            np.add.at(
                grad_vectors,
                positions[max_indices] + shift,
                grad_pooled[:, None] * matrix[filter_idx],
            )

        update_indices = np.flatnonzero(grad_vectors[positions, -1])
        updates = (
            -EMBEDDING_RATE * grad_vectors[positions[update_indices], None, N_SLOTS:]
        )
        np.add.at(
            self.embeddings, _get_embedding_indices(slots[update_indices]), updates
        )
        grad_weights = grad_logits @ pooled + WEIGHT_DECAY * self.weights
        return [
            grad_filters,
            np.bincount(filter_idx, grad_pooled, len(self.weights)),
            grad_weights,
            grad_logits.sum(keepdims=True),
        ]


class _Adam:
    """Adam optimiser (Kingma and Ba 2015) with default hyperparameters. Updates parameters in place."""

    def __init__(self, params: list[np.ndarray]) -> None:
        self._states = [
            (param, np.zeros(param.shape), np.zeros(param.shape)) for param in params
        ]
        self._n_steps = 0

    def step(self, gradients: list[np.ndarray], learning_rate: float) -> None:
        self._n_steps += 1
        for (param, first_moment, second_moment), gradient in zip(
            self._states, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= (
                learning_rate
                * first_moment
                / (1 - 0.9**self._n_steps)
                / (np.sqrt(second_moment / (1 - 0.999**self._n_steps)) + 1e-8)
            )


def _log_odds_ratio(counts: np.ndarray, positive_rate: float) -> np.ndarray:
    """Compute each slot's smoothed log odds ratio from per-class document frequencies; unseen slots get 0."""
    prior = np.float32([1 - positive_rate, positive_rate]) * PRIOR_TEXTS
    return np.log((1 + counts[1] / prior[1]) / (1 + counts[0] / prior[0]))


def _get_embedding_indices(slots: np.ndarray) -> np.ndarray:
    return slots >> (SLOT_BITS - EMBEDDING_BITS)


def _gather_windows(vectors: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the concatenated vectors of the widest window starting at each position."""
    dim = vectors.shape[1]
    return np.lib.stride_tricks.sliding_window_view(vectors.ravel(), max(WIDTHS) * dim)[
        ::dim
    ][positions]
