"""Toxicity scoring with a convolutional classifier and per-language thresholds."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcycles.llm.batches import (
    lengths_to_offsets,
    iter_text_chunks,
    limit_arrow_batch_size,
)
from demandcycles.llm.shingles import build_shingle_sets
from demandcycles.llm.text import null_safe_hash, null_to_empty
from demandcycles.llm.text_network import N_SLOTS, TextNetwork, hash_words_to_slots
from demandcycles.operators.ranking import running_total
from demandcycles.runtime import broadcast_if_small, materialize, run_concurrently

# Per-class limits on the number of labelled texts and bytes used for training.
MAX_CLASS_EXAMPLES = 16_384
MAX_CLASS_BYTES = 16 << 20
TRAINING_STEPS = 400

# Cross-validation folds for threshold calibration. Each fold is scored by a network trained on the others.
CALIBRATION_FOLDS = 8
DEFAULT_THRESHOLD = 0.7
MIN_CALIBRATION_EXAMPLES = 10
SCORE_BINS = 100


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_class_examples: int = MAX_CLASS_EXAMPLES,
    max_class_bytes: int = MAX_CLASS_BYTES,
    steps: int = TRAINING_STEPS,
) -> DataFrame:
    """Score each document for toxicity and flag those at or above their language's threshold.

    Returns one row per document with ``doc_id``, ``score``, ``threshold`` and ``flagged``. The score
    is between 0 and 1 and depends only on the full text.

    ``labels`` has ``doc_id`` and ``toxic``. Null labels and ids are ignored, and an id with conflicting
    labels is treated as toxic. The network is trained on a deduplicated sample, capped per class by
    ``max_class_examples`` and ``max_class_bytes``. Sampling is hash-based, so it is deterministic.
    Thresholds are calibrated on all labelled rows, each scored by a network not trained on its text.

    Null and empty texts get the score of a text with no evidence, and duplicate rows get equal scores.
    If either class has no labels, every score is the smoothed fraction of toxic labels.
    """
    is_toxic = F.max((F.col("toxic").cast("int") > 0).cast("int")).alias("toxic")
    labels = materialize(
        labels.select("doc_id", "toxic").dropna().groupBy("doc_id").agg(is_toxic)
    )

    sample = sample_training_data(docs, labels, max_class_examples, max_class_bytes)
    spark = docs.sparkSession
    network, out_of_fold_scores = run_concurrently(
        spark,
        lambda: fit_network(sample, steps),
        lambda: compute_out_of_fold_scores(spark, sample, steps),
    )
    content_hash = F.xxhash64(null_to_empty("text")).alias("content")
    score = score_with_network(docs, network).alias("score")
    scored = materialize(
        docs.select(
            "doc_id", null_safe_hash("lang").alias("language"), content_hash, score
        )
    )

    examples = scored.join(labels, "doc_id").join(
        F.broadcast(out_of_fold_scores), "content", "left"
    )
    examples = examples.withColumn("score", F.coalesce("unseen_score", "score"))
    thresholds = broadcast_if_small(calibrated_thresholds(examples))
    threshold = F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD))
    is_flagged = F.col("score") >= threshold
    with_thresholds = scored.join(thresholds, "language", "left")
    return with_thresholds.select(
        "doc_id", "score", threshold.alias("threshold"), is_flagged.alias("flagged")
    )


def sample_training_data(
    docs: DataFrame, labels: DataFrame, max_class_examples: int, max_class_bytes: int
) -> pa.Table:
    """Sample untruncated labelled texts (``text``, ``toxic``), applying both limits before any text is shuffled."""
    hashed_docs = docs.select("doc_id", null_to_empty("text").alias("text")).withColumn(
        "content", F.xxhash64("text")
    )
    doc_sizes = hashed_docs.select(
        "doc_id", "content", F.octet_length("text").alias("n_bytes")
    ).join(labels, "doc_id")
    candidates = doc_sizes.groupBy("content", "n_bytes").agg(
        F.max("toxic").alias("toxic")
    )
    # Count each text as at least the per-example byte budget, so one running total enforces both limits.
    byte_cost = F.greatest("n_bytes", F.lit(max_class_bytes / max_class_examples))
    ranked = running_total(
        candidates.filter(byte_cost <= max_class_bytes),
        ["toxic"],
        ["content"],
        "so_far",
        byte_cost,
    )
    selected = ranked.filter(F.col("so_far") <= max_class_bytes).select(
        "content", "toxic"
    )
    sample = (
        hashed_docs.join(F.broadcast(materialize(selected)), "content")
        .select("content", "text", "toxic")
        .distinct()
    )
    return sample.toArrow().sort_by("content")


def fit_network(sample: pa.Table, steps: int = TRAINING_STEPS) -> TextNetwork:
    """Fit on one text per group of near-duplicates, whose shared words would otherwise all look predictive."""
    slots = [np.zeros((0, N_SLOTS), np.int32)]
    lengths = []
    labels = []
    seen_signatures = set()
    for chunk in iter_text_chunks(sample.to_batches()):
        shingles, offsets = build_shingle_sets(chunk["text"], 5)
        is_new = []
        for label, text_shingles in zip(
            chunk["toxic"].to_pylist(), np.split(shingles, offsets[1:-1])
        ):
            # Near-duplicates very likely share their two lowest or two highest shingle hashes.
            signatures = {(label, *text_shingles[:2]), (label, *text_shingles[-2:])}
            is_new.append(seen_signatures.isdisjoint(signatures))
            seen_signatures |= signatures
        if any(is_new):
            deduplicated = chunk.filter(is_new)
            word_slots, word_offsets = hash_words_to_slots(deduplicated["text"])
            slots.append(word_slots)
            lengths.extend(np.diff(word_offsets))
            labels.extend(deduplicated["toxic"].to_pylist())
    return TextNetwork.fit(
        np.concatenate(slots),
        lengths_to_offsets(np.array(lengths, int)),
        np.array(labels, int),
        steps,
    )


def compute_out_of_fold_scores(
    spark: SparkSession, sample: pa.Table, steps: int = TRAINING_STEPS
) -> DataFrame:
    """Return the out-of-fold ``unseen_score`` for each ``content`` hash in the sample, using one task per fold."""
    folds = _assign_stratified_folds(sample)
    broadcast_sample = spark.sparkContext.broadcast(sample)

    def score_fold(fold: int) -> list[tuple[int, float]]:
        network = fit_network(broadcast_sample.value.filter(folds != fold), steps)
        holdout = broadcast_sample.value.filter(folds == fold)
        scores = np.concatenate(
            [
                network.scores(chunk["text"])
                for chunk in iter_text_chunks(holdout.to_batches())
            ]
        )
        return list(zip(holdout["content"].to_pylist(), scores.tolist()))

    fold_ids = np.unique(folds).tolist()
    scores = (
        spark.sparkContext.parallelize(fold_ids, max(1, len(fold_ids)))
        .flatMap(score_fold)
        .collect()
    )
    return spark.createDataFrame(scores, "content long, unseen_score double")


def _assign_stratified_folds(sample: pa.Table) -> np.ndarray:
    """Assign folds round-robin within each class, keeping near-duplicates together to prevent label leakage."""
    folds = []
    fold_by_signature = {}
    group_counts = Counter()
    for chunk in iter_text_chunks(sample.to_batches()):
        shingles, offsets = build_shingle_sets(chunk["text"], 5)
        for label, text_shingles in zip(
            chunk["toxic"].to_pylist(), np.split(shingles, offsets[1:-1])
        ):
            signatures = [tuple(text_shingles[:2]), tuple(text_shingles[-2:])]
            matched_folds = [
                fold_by_signature[signature]
                for signature in signatures
                if signature in fold_by_signature
            ]
            folds.append(
                matched_folds[0]
                if matched_folds
                else group_counts[label] % CALIBRATION_FOLDS
            )
            group_counts[label] += not matched_folds
            for signature in signatures:
                fold_by_signature.setdefault(signature, folds[-1])
    return np.array(folds, int)


def score_with_network(docs: DataFrame, network: TextNetwork) -> Column:
    """Return a column that scores ``text`` with the network, whose fixed-size weights are broadcast."""
    limit_arrow_batch_size(docs.sparkSession)
    weights = docs.sparkSession.sparkContext.broadcast(vars(network))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        chunks = iter_text_chunks([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate(
                [TextNetwork(**weights.value).scores(chunk["text"]) for chunk in chunks]
            )
        )

    return score("text")


def calibrated_thresholds(
    examples: DataFrame, min_examples: int = MIN_CALIBRATION_EXAMPLES
) -> DataFrame:
    """Return the ``threshold`` that maximizes F1 per language, given rows of (``language``, ``score``, ``toxic``).

    Thresholds are multiples of ``1 / SCORE_BINS``, and ties resolve to the median candidate.
    Languages with fewer than ``min_examples`` of either class are omitted.
    """
    bins = examples.groupBy(
        "language", F.floor(F.col("score") * SCORE_BINS).alias("bin")
    ).agg(F.sum("toxic").alias("n_toxic"), F.count("*").alias("n_examples"))
    n_toxic = F.sum("n_toxic")
    n_examples = F.sum("n_examples")
    is_flagged = (F.col("bin") >= F.col("cut")).cast("int")
    f1 = F.try_divide(
        2 * F.sum(is_flagged * F.col("n_toxic")),
        F.sum(is_flagged * F.col("n_examples")) + n_toxic,
    )
    candidates = (
        bins.withColumn("cut", F.explode(F.sequence(F.lit(1), F.lit(SCORE_BINS - 1))))
        .groupBy("language", "cut")
        .agg(f1.alias("f1"), F.least(n_toxic, n_examples - n_toxic).alias("n_rarer"))
        .filter(F.col("n_rarer") >= min_examples)
    )
    best = candidates.withColumn(
        "best", F.max("f1").over(Window.partitionBy("language"))
    ).filter(F.col("f1") == F.col("best"))
    return best.groupBy("language").agg(
        (F.percentile_approx("cut", 0.5) / SCORE_BINS).alias("threshold")
    )
