"""Prediction by partial matching (PPM; Cleary and Witten 1984) as a pretrained corpus language model.

Each byte is predicted from its longest context. If the byte was never observed in that context, the
model applies an escape probability and backs off to the next shorter context, excluding bytes already
ruled out. After the empty context, it falls back to a uniform distribution over the remaining bytes.

The context trie is stored as one DataFrame per depth, with one row per (context, next byte) pair.
``key`` packs those bytes, with the oldest in the least significant position. Each node has at most 256
children and at most 256 longer contexts, so there are no hot grouping or join keys.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandcycles.llm.hashing import LOW_BYTE_MASKS, byte_windows, concat_text_bytes
from demandcycles.llm.language_models import LanguageModel

ORDER = 5
MAX_ORDER = 6
# This byte never occurs in UTF-8, so it serves as both initial context padding and the end-of-text symbol.
BOUNDARY = b"\xff"
N_SYMBOLS = 256

# (symbol count, escape count) increments for the first occurrence of a byte:
# method C (Moffat 1990) and method D (Howard 1993).
ESCAPE_METHODS = {"C": (1.0, 1.0), "D": (0.5, 0.5)}


def ppm_model(order: int = ORDER, escape_method: str = "D") -> LanguageModel:
    """Build a PPM model of ASCII-lowercased UTF-8 bytes plus an end-of-text symbol, with ``order`` bytes of context."""
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order must lie between 1 and {MAX_ORDER}")
    initial_count, escape_count = ESCAPE_METHODS[escape_method]

    def extract_ngram_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = concat_text_bytes(pc.ascii_lower(texts), order * BOUNDARY)
        overrun_indices = offsets[1:, None] - np.arange(1, order)
        keys = np.delete(
            byte_windows(data)[: offsets[-1]] & LOW_BYTE_MASKS[order + 1],
            overrun_indices.ravel(),
        )
        return keys, offsets - (order - 1) * np.arange(len(offsets))

    def estimate_log_probs(counts: DataFrame) -> DataFrame:
        return (
            _with_probability(counts, order, initial_count, escape_count)
            .withColumn("log10_p", F.log10("p"))
            .drop("p")
        )

    return LanguageModel(extract_ngram_keys, estimate_log_probs)


def bits_per_byte(scores: Column) -> Column:
    """Convert a document's :func:`ppm_model` scores to bits per predicted byte."""
    return -scores["log10_p"] * math.log2(10) / scores["n_pieces"]


def _with_probability(
    counts: DataFrame, depth: int, initial_count: float, escape_count: float
) -> DataFrame:
    """Add ``p``, the probability of each row's byte given its ``depth``-byte context, including backoff."""
    is_seen = F.col("n_train") > 0
    if depth == 0:
        with_backoff = counts.withColumn("shorter_p", F.lit(1 / N_SYMBOLS))
    else:
        # Update exclusion: a shorter context counts a byte only on escape, so once per longer context.
        suffix = F.shiftright("key", 8)
        lower_order = counts.groupBy(suffix.alias("key")).agg(
            F.count_if(is_seen).alias("n_train")
        )
        lower_order = _with_probability(
            lower_order, depth - 1, initial_count, escape_count
        )
        lower_order = lower_order.select(
            F.col("key").alias("suffix"), F.col("p").alias("shorter_p")
        )
        with_backoff = counts.withColumn("suffix", suffix).join(lower_order, "suffix")

    context_window = Window.partitionBy(F.col("key").bitwiseAND(256**depth - 1))
    count = F.when(is_seen, F.col("n_train") - 1 + initial_count)
    escapes = escape_count * F.count(count).over(context_window)
    total = F.sum(count).over(context_window) + escapes
    # Exclude bytes seen in this context from the lower-order distribution and renormalise the rest.
    unseen_mass = 1 - F.sum(F.when(is_seen, F.col("shorter_p"))).over(context_window)
    backoff_prob = escapes / total * F.try_divide("shorter_p", unseen_mass)
    return with_backoff.select(
        *counts.columns, F.coalesce(count / total, backoff_prob, "shorter_p").alias("p")
    )
