"""Vectorized 64-bit word hashing for Arrow strings, and a vectorized hash table that maps such keys to indices."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from demandcycles.llm.batches import lengths_to_offsets, pack, spans_to_indices
from demandcycles.llm.text import WHITE_SPACE

SPACE_OR_PUNCTUATION = WHITE_SPACE + string.punctuation

# The increment and the two multipliers of the SplitMix64 generator (Steele, Lea and Flood 2014).
GOLDEN, FIRST_MULTIPLIER, SECOND_MULTIPLIER = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)
LOW_BYTE_MASKS = np.uint64([256**count - 1 for count in range(9)])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * FIRST_MULTIPLIER
    values = (values ^ (values >> 27)) * SECOND_MULTIPLIER
    return values ^ (values >> 31)


def concat_text_bytes(texts: pa.Array, separator: bytes) -> tuple[bytes, np.ndarray]:
    """Concatenate texts with one ``separator`` before each and eight at the end; return bytes and separator offsets."""
    empty = pa.scalar(b"", pa.large_binary())
    texts = texts.cast(pa.large_binary()).fill_null(empty)
    _, offsets, data = pc.binary_join_element_wise(
        empty, texts, pa.scalar(separator, pa.large_binary())
    ).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
    return b"".join([data[: offsets[-1]], 8 * separator]), offsets


def byte_windows(data: bytes) -> np.ndarray:
    """Return a zero-copy view of every sliding 8-byte window as a little-endian integer."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


@dataclass(frozen=True)
class WordSpans:
    """Tokenized texts stored as byte spans of ``data``; text ``i`` has words ``bounds[i]`` to ``bounds[i + 1] - 1``."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: str = WHITE_SPACE) -> WordSpans:
        """Split texts on the ASCII characters in ``separators``, which must include the space character."""
        data, offsets = concat_text_bytes(texts, b" ")
        in_word = np.frombuffer(
            data.translate(bytes(chr(code) not in separators for code in range(256))),
            bool,
        )
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = boundaries[::2] + 1
        return cls(
            data,
            starts,
            boundaries[1::2] - boundaries[::2],
            np.searchsorted(starts, offsets),
        )

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Hash each word, or only its first ``prefix_bytes`` bytes if given."""
        lengths = (
            self.lengths
            if prefix_bytes is None
            else np.minimum(self.lengths, prefix_bytes)
        )
        windows = byte_windows(self.data)
        hashes = (
            mix64(windows[self.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.view(np.uint64) * GOLDEN
        )

        long_words = np.flatnonzero(lengths > 8)
        n_chunks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_chunks)
        offsets = 8 * spans_to_indices(1, n_chunks)
        chunks = (
            windows[self.starts[word_idx] + offsets]
            & LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        )
        np.add.at(hashes, word_idx, mix64(mix64(chunks) + offsets.view(np.uint64)))
        return hashes

    def spelled(self, selection: np.ndarray) -> pa.Array:
        """Return the selected words as an Arrow string array."""
        lengths = self.lengths[selection]
        word_bytes = np.frombuffer(self.data, np.uint8)[
            spans_to_indices(self.starts[selection], lengths)
        ]
        return pack(word_bytes, lengths_to_offsets(lengths)).view(pa.string())


class KeyTable:
    """A linear-probing hash table that maps up to ``capacity`` uint64 keys to indices in insertion order."""

    def __init__(self, capacity: int) -> None:
        bits = (2 * capacity + 1).bit_length()
        self.capacity, self.size = capacity, 0
        self._keys = np.zeros(capacity + 1, np.uint64)
        self._slots = np.full(1 << bits, -1, np.int32)
        self._shift = 64 - bits

    @classmethod
    def of(cls, keys: np.ndarray) -> KeyTable:
        """Build a table filled to capacity with the given distinct keys."""
        table = cls(len(keys))
        table.add(keys)
        return table

    @property
    def keys(self) -> np.ndarray:
        """The keys in insertion order."""
        return self._keys[: self.size]

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each key, or -1 if it is missing."""
        slots = self._home(keys)
        indices = self._slots[slots].astype(np.int64)
        pending = np.flatnonzero((self._keys[indices] != keys) & (indices >= 0))
        slots = slots[pending]
        while pending.size:
            slots = (slots + 1) & (len(self._slots) - 1)
            indices[pending] = probed = self._slots[slots]
            is_collision = (self._keys[probed] != keys[pending]) & (probed >= 0)
            pending = pending[is_collision]
            slots = slots[is_collision]
        return indices

    def add(self, keys: np.ndarray) -> None:
        """Insert keys and assign them the next indices. Keys must be distinct and not already in the table."""
        indices = self.size + np.arange(len(keys))
        slots = self._home(keys)
        self._keys[indices] = keys
        self.size += len(keys)
        while indices.size:
            is_free = self._slots[slots] < 0
            self._slots[slots[is_free]] = indices[is_free]
            is_collision = self._slots[slots] != indices
            indices = indices[is_collision]
            slots = (slots[is_collision] + 1) & (len(self._slots) - 1)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * GOLDEN) >> self._shift).view(np.int64)
