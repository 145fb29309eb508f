"""Encode full texts as token IDs using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import os
import string
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from demandcycles.llm.batches import lengths_to_offsets, spans_to_indices
from demandcycles.llm.hashing import KeyTable, WordSpans
from demandcycles.llm.text import WHITE_SPACE

# Per-worker cache capacity, in words and average token IDs per word. The cache is reset when full.
MAX_CACHED_WORDS = 2_000_000
CACHE_IDS_PER_WORD = 8
TEXTS_PER_CALL = 256

# Matches letters that lowercase to a single character, followed by optional punctuation.
PLAIN_WORD_PATTERN = r"^([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&)-/:;?]*)$"


@dataclass(frozen=True)
class SharedTokenizer:
    """A tokenizer definition broadcast once to each worker, so executors do not need a local copy of the file."""

    state: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SharedTokenizer:
        """Read the tokenizer file at ``path`` on the driver and broadcast it."""
        return cls(
            spark.sparkContext.broadcast(
                {"definition": Path(path).read_text(encoding="utf-8")}
            )
        )

    def encoder(self) -> Encoder:
        """Return this worker's encoder, cached in its copy of the broadcast value for reuse across tasks."""
        state = self.state.value
        if "encoder" not in state:
            state["encoder"] = Encoder(state["definition"])
        return state["encoder"]


class Encoder:
    """Produces the same IDs as the underlying tokenizer, without added special tokens, truncation or padding.

    Tokenizers that ignore case and whitespace encode each word independently. These are detected with probe
    texts and then called only for words missing from the cache, which is about ten times as fast.
    """

    def __init__(self, definition: str, memo_words: int = MAX_CACHED_WORDS) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.highest_id = max(self._tokenizer.get_vocab().values())
        self._id_type = np.min_scalar_type(self.highest_id)
        self._memo_words = memo_words
        self._forget(memo_words)

        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        separators = [
            *WHITE_SPACE,
            *string.punctuation,
            "...",
            "  ",
            "\n\n",
            *added_tokens,
        ]
        probes = pa.array(
            [
                f"{sep} It's Été{sep} in the{sep}US{sep} of 1984 wxqzkv"
                for sep in separators
            ]
        )
        self.goes_by_word = all(
            map(np.array_equal, self._by_word(probes), self._by_text(probes))
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated uint32 token IDs and per-text offsets, with ``end_id`` appended to each text."""
        ids, lengths = (
            self._by_word(texts) if self.goes_by_word else self._by_text(texts)
        )
        return np.insert(
            ids.astype("<u4"), np.cumsum(lengths), end_id
        ), lengths_to_offsets(lengths + 1)

    def _by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = [
            (text or b"").decode(errors="replace")
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        batches = (
            texts[start : start + TEXTS_PER_CALL]
            for start in range(0, len(texts), TEXTS_PER_CALL)
        )
        encode = self._tokenizer.encode_batch_fast
        return self._flat(
            [
                encoding.ids
                for batch in batches
                for encoding in encode(batch, add_special_tokens=False)
            ]
        )

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = WordSpans.of(texts)
        # Each new word adds at most three cache entries: the word itself, its letters and its punctuation.
        max_new_entries = 3 * len(words.starts)
        n_ids = self._bounds[self._known.size]
        if (
            self._known.size + max_new_entries > self._known.capacity
            or n_ids > CACHE_IDS_PER_WORD * self._memo_words
        ):
            self._forget(max(self._memo_words, max_new_entries))
        return self._recall(words)

    def _recall(self, words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
        hashes = words.hashes()
        cache_indices = self._known.find(hashes)
        cache_misses = np.flatnonzero(cache_indices < 0)
        if cache_misses.size:
            new_hashes, first_indices = np.unique(
                hashes[cache_misses], return_index=True
            )
            self._learn(new_hashes, words.spelled(cache_misses[first_indices]))
            cache_indices[cache_misses] = self._known.find(hashes[cache_misses])
        starts = self._bounds[cache_indices]
        lengths = self._bounds[cache_indices + 1] - starts
        return self._ids[spans_to_indices(starts, lengths)], np.diff(
            lengths_to_offsets(lengths)[words.bounds]
        )

    def _learn(self, hashes: np.ndarray, words: pa.Array) -> None:
        """Tokenize and cache new words.

        Lowercase ASCII words skip normalization and pre-tokenization. Composites such as ``Word,`` reuse
        the cache entries for ``word`` and ``,``.
        """
        parts = pc.ascii_rtrim(
            pc.replace_substring_regex(
                pc.ascii_lower(words), PLAIN_WORD_PATTERN, r"\1 \2"
            ),
            " ",
        )
        is_ascii_lower = np.asarray(pc.match_substring_regex(words, "^[a-z]+$"))
        is_composite = np.asarray(
            pc.and_(
                pc.match_substring_regex(words, PLAIN_WORD_PATTERN),
                pc.not_equal(parts, words),
            )
        )
        is_other = ~(is_ascii_lower | is_composite)

        tokenize = self._tokenizer.model.tokenize
        ascii_lower_ids = [
            [token.id for token in tokenize(word)]
            for word in words.filter(is_ascii_lower).to_pylist()
        ]
        self._remember(hashes[is_ascii_lower], *self._flat(ascii_lower_ids))
        self._remember(hashes[is_other], *self._by_text(words.filter(is_other)))
        if is_composite.any():
            self._remember(
                hashes[is_composite],
                *self._recall(WordSpans.of(parts.filter(is_composite))),
            )

    def _remember(
        self, hashes: np.ndarray, ids: np.ndarray, lengths: np.ndarray
    ) -> None:
        start = self._known.size
        offsets = self._bounds[start] + lengths_to_offsets(lengths)
        if offsets[-1] > len(self._ids):
            self._ids = np.pad(self._ids, (0, offsets[-1]))
        self._ids[offsets[0] : offsets[-1]] = ids
        self._bounds[start : start + len(offsets)] = offsets
        self._known.add(hashes)

    def _forget(self, capacity: int) -> None:
        self._known, self._bounds = KeyTable(capacity), np.zeros(capacity + 1, np.int64)
        self._ids = np.zeros(0, self._id_type)

    def _flat(self, id_lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        return np.fromiter(chain.from_iterable(id_lists), self._id_type), np.fromiter(
            map(len, id_lists), np.int64
        )
