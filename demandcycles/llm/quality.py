"""Quality filters with adaptive thresholds per language and source, using only native DataFrame operations.

Each document's signals are compared with the quartiles for its language and source. Quartiles are
estimated from log-bucketed sketches (Masson, Rim and Lee 2019), which merge by summing counts. This
allows map-side aggregation before the shuffle, lets source sketches roll up to language and corpus
level, and makes the thresholds independent of partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandcycles.llm.text import (
    WHITE_SPACE,
    null_safe_hash,
    evaluate_once,
    null_to_empty,
    unwrap_rows,
    split_words,
    wrap_rows,
)
from demandcycles.runtime import broadcast_if_small, materialize

# The two fixed rules: a minimum word count and a maximum percentage of words in repeated n-grams.
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOL_PATTERN = "[#*$%&|<>]"

# Sketch quantiles have about 1% relative error. Values up to MIN_SKETCH_VALUE are treated as 0.
BUCKET_GROWTH = 1.02
MIN_SKETCH_VALUE = 1e-4

MIN_GROUP_DOCUMENTS = 100
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class OutlierFence:
    """A Tukey fence that allows values up to ``reach`` interquartile ranges (IQRs) beyond the group's quartiles.

    The IQR is floored at ``min_spread`` because it can be zero: some signals have the same value for
    most documents, and duplicate documents have the same value for every signal.
    """

    min_spread: float
    reach: float = 4.0
    has_lower_limit: bool = False


DEFAULT_FENCES: Mapping[str, OutlierFence] = MappingProxyType(
    {
        "word_length": OutlierFence(0.6, has_lower_limit=True),
        "symbol_share": OutlierFence(0.01),
        "capital_share": OutlierFence(0.06),
        "dup_line_share": OutlierFence(0.125),
        "stutter_share": OutlierFence(0.04),
    }
)


def evaluate_quality(
    docs: DataFrame,
    passthrough_columns: Sequence[Column | str] = ("doc_id",),
    fences: Mapping[str, OutlierFence] = DEFAULT_FENCES,
    min_group_documents: int = MIN_GROUP_DOCUMENTS,
) -> DataFrame:
    """Return ``passthrough_columns``, ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and ``outliers`` per document.

    ``base_failed`` flags documents that fail a fixed rule, including those with null or empty text.
    Thresholds are computed from the remaining documents without deduplication, and ``outliers`` lists
    their out-of-range signals. Bounds are inclusive. A (language, source) group with fewer than
    ``min_group_documents`` falls back to language thresholds, then to corpus thresholds if the language
    is also too small.

    A null language or source forms its own group, and null IDs are preserved. Long texts are never
    truncated. Empty input returns no rows. Columns outside ``passthrough_columns`` are ignored,
    regardless of their names.
    """
    doc_signals = materialize(compute_quality_signals(docs, passthrough_columns))
    thresholds = compute_adaptive_thresholds(
        build_signal_sketches(doc_signals), fences, min_group_documents
    )
    thresholds = thresholds.groupBy(
        null_safe_hash("lang", "source").alias("group")
    ).agg(
        F.sort_array(F.collect_list(F.struct("signal", "low", "high"))).alias("limits")
    )
    with_thresholds = doc_signals.withColumn(
        "group", null_safe_hash("lang", "source")
    ).join(broadcast_if_small(thresholds), "group", "left")

    violations = F.filter(
        "limits",
        lambda threshold: ~F.col("signals")[threshold["signal"]].between(
            threshold["low"], threshold["high"]
        ),
    )
    outliers = F.when(
        ~F.col("base_failed") & F.col("limits").isNotNull(), violations["signal"]
    ).otherwise(F.array())
    passes_filters = ~F.col("base_failed") & (F.size(outliers) == 0)
    return with_thresholds.select(
        "carried.*",
        *COUNT_COLUMNS,
        "base_failed",
        passes_filters.alias("kept"),
        outliers.alias("outliers"),
    )


def drop_low_quality(
    docs: DataFrame,
    fences: Mapping[str, OutlierFence] = DEFAULT_FENCES,
    min_group_documents: int = MIN_GROUP_DOCUMENTS,
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, preserving duplicates and all columns."""
    join_key = null_safe_hash("doc_id", "lang", "source", "text")
    rejected = evaluate_quality(
        docs, [join_key.alias("key")], fences, min_group_documents
    ).filter(~F.col("kept"))
    return unwrap_rows(
        wrap_rows(docs, key=join_key).join(
            broadcast_if_small(rejected.select("key").distinct()), "key", "anti"
        )
    )


def compute_quality_signals(
    docs: DataFrame, passthrough_columns: Sequence[Column | str] = ("doc_id",)
) -> DataFrame:
    """Compute each document's counts, ``base_failed`` flag and ``signals`` map in one pass, without a shuffle."""
    counts = evaluate_once(
        split_words("text"),
        lambda words: _compute_text_counts(null_to_empty("text"), words),
    )
    doc_counts = docs.select(
        F.struct(*passthrough_columns).alias("carried"),
        "lang",
        "source",
        F.inline(F.array(counts)),
    )

    def safe_divide(numerator: str, denominator: str) -> Column:
        return F.col(numerator) / F.greatest(denominator, F.lit(1))

    signals = {
        "word_length": safe_divide("word_chars", "n_words"),
        "symbol_share": safe_divide("n_symbols", "word_chars"),
        "capital_share": safe_divide("n_capitals", "word_chars"),
        "dup_line_share": safe_divide("n_dup_lines", "n_lines"),
        "stutter_share": safe_divide("n_stutters", "n_words"),
    }
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )
    signal_map = F.map_from_arrays(F.lit(list(signals)), F.array(*signals.values()))
    return doc_counts.select(
        "carried",
        "lang",
        "source",
        *COUNT_COLUMNS,
        base_failed.alias("base_failed"),
        signal_map.alias("signals"),
    )


def build_signal_sketches(doc_signals: DataFrame) -> DataFrame:
    """Build quantile sketches as (``lang``, ``source``, ``signal``, ``bucket``, ``count``) rows, mergeable by union."""
    values = doc_signals.filter(~F.col("base_failed")).select(
        "lang", "source", F.explode("signals").alias("signal", "value")
    )
    bucket = F.ceil(
        F.log(F.greatest(F.col("value") / MIN_SKETCH_VALUE, F.lit(1.0)))
        / math.log(BUCKET_GROWTH)
    )
    return values.groupBy("lang", "source", "signal", bucket.alias("bucket")).count()


def compute_adaptive_thresholds(
    sketches: DataFrame,
    fences: Mapping[str, OutlierFence] = DEFAULT_FENCES,
    min_group_documents: int = MIN_GROUP_DOCUMENTS,
) -> DataFrame:
    """Compute ``low`` and ``high`` thresholds per ``lang`` and ``source`` for each ``signal`` in ``fences``."""
    source_keys, language_keys, corpus_keys = (
        ["signal", "bucket", *group] for group in (["lang", "source"], ["lang"], [])
    )
    merged = sketches.groupingSets(
        [source_keys, language_keys, corpus_keys], *source_keys
    ).agg(
        F.sum("count").alias("count"),
        (F.grouping("lang") + F.grouping("source")).alias("level"),
    )
    level = F.col("level")
    quartiles = materialize(
        estimate_quartiles(merged, ["level", "lang", "source", "signal"])
    )
    reliable_quartiles = F.when(
        (F.col("n_values") >= min_group_documents) | (level == 2),
        F.struct("lower", "upper"),
    )
    quartiles = quartiles.withColumns(
        {"trusted": reliable_quartiles, "language": null_safe_hash("lang")}
    )

    language_quartiles = quartiles.filter(level == 1).select(
        "signal", "language", F.col("trusted").alias("of_language")
    )
    corpus_quartiles = quartiles.filter(level == 2).select(
        "signal", F.col("trusted").alias("of_corpus")
    )
    effective_quartiles = F.coalesce("trusted", "of_language", "of_corpus")

    def compute_bounds(fence: OutlierFence) -> Column:
        margin = fence.reach * F.greatest(
            effective_quartiles["upper"] - effective_quartiles["lower"],
            F.lit(fence.min_spread),
        )
        low = (
            effective_quartiles["lower"] - margin
            if fence.has_lower_limit
            else F.lit(-math.inf)
        )
        return F.struct(
            low.alias("low"), (effective_quartiles["upper"] + margin).alias("high")
        )

    bounds = F.coalesce(
        *(
            F.when(F.col("signal") == signal, compute_bounds(fence))
            for signal, fence in fences.items()
        )
    )
    return (
        quartiles.filter((level == 0) & F.col("signal").isin(*fences))
        .join(language_quartiles, ["signal", "language"])
        .join(F.broadcast(corpus_quartiles), "signal")
        .select(
            "lang",
            "source",
            "signal",
            bounds["low"].alias("low"),
            bounds["high"].alias("high"),
        )
    )


def estimate_quartiles(sketches: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Return ``n_values`` and the ``lower`` and ``upper`` quartiles per sketch (at most a few hundred rows each)."""
    sketch_window = Window.partitionBy(*group_columns)
    ranked = sketches.withColumn(
        "rank",
        F.sum("count").over(sketch_window.orderBy("bucket"))
        / F.sum("count").over(sketch_window),
    )
    bucket_midpoint = F.when(
        F.col("bucket") > 0,
        MIN_SKETCH_VALUE * F.pow(BUCKET_GROWTH, F.col("bucket") - 0.5),
    ).otherwise(0.0)
    return ranked.groupBy(*group_columns).agg(
        F.sum("count").alias("n_values"),
        F.min(F.when(F.col("rank") >= 0.25, bucket_midpoint)).alias("lower"),
        F.min(F.when(F.col("rank") >= 0.75, bucket_midpoint)).alias("upper"),
    )


def _compute_text_counts(text: Column, words: Column) -> Column:
    def build_counts_struct(lines: Column, hashes: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.char_length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_stutters": F.size(
                F.filter(
                    hashes, lambda word, position: word == F.get(hashes, position + 1)
                )
            ),
            "n_repeat_words": F.when(
                F.size(words) > REPEAT_WINDOW,
                evaluate_once(_hash_ngrams(hashes), _count_repeated_ngram_words),
            ).otherwise(0),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    lines = F.filter(
        F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != ""
    )
    hashes = F.transform(words, lambda word: F.xxhash64(word))
    return evaluate_once(
        lines,
        lambda lines: evaluate_once(
            hashes, lambda hashes: build_counts_struct(lines, hashes)
        ),
    )


def _hash_ngrams(hashes: Column) -> Column:
    """Hash every n-gram of ``REPEAT_WINDOW`` words."""
    starts = F.sequence(F.lit(1), F.size(hashes) - (REPEAT_WINDOW - 1))
    return F.transform(
        starts, lambda start: F.xxhash64(F.slice(hashes, start, REPEAT_WINDOW))
    )


def _count_repeated_ngram_words(windows: Column) -> Column:
    """Count the words covered by repeated n-grams. The hashes are sorted so that duplicates are adjacent."""

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return entry["window"].isin(
                F.get(sorted_entries, index - 1)["window"],
                F.get(sorted_entries, index + 1)["window"],
            )

        return F.sort_array(F.filter(sorted_entries, is_duplicate)["first"])

    def count_covered_words(starts: Column) -> Column:
        non_overlapping_lengths = F.transform(
            starts,
            lambda start, index: F.least(
                F.get(starts, index + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(
            non_overlapping_lengths, F.lit(0), lambda total, count: total + count
        )

    entries = F.transform(
        windows,
        lambda ngram_hash, start: F.struct(
            ngram_hash.alias("window"), start.alias("first")
        ),
    )
    all_distinct = F.size(F.array_distinct(windows)) == F.size(windows)
    return F.when(all_distinct, 0).otherwise(
        evaluate_once(
            evaluate_once(F.sort_array(entries), find_duplicate_starts),
            count_covered_words,
        )
    )
