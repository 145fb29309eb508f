"""Document scoring with language models in which a text's log probability is a sum over its tokens.

A token is a word, or a byte with its context. A model's probability table grows with the corpus, so it
stays distributed. Only the most frequent tokens, up to a fixed limit, are broadcast; the rest are looked
up with a join. That join has no hot keys because the frequent tokens are excluded from it.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from demandcycles.llm.batches import (
    Batches,
    distinct,
    row_sums,
    iter_text_chunks,
    limit_arrow_batch_size,
)
from demandcycles.llm.hashing import KeyTable, WordSpans
from demandcycles.runtime import ScratchDir, materialize

MAX_SHARED_TOKENS = 500_000
# Maximum number of distinct tokens a task counts before flushing its partial counts.
MAX_COUNTED_TOKENS = 1_000_000
TOKENS_PER_STEP = 1 << 16

END_OF_TEXT = 0


@dataclass(frozen=True)
class LanguageModel:
    """A tokenizer that returns token keys and offsets, and an estimator that turns counts into probabilities.

    ``estimate`` receives one row (``key``, ``n_train``, ``n_all``) per distinct token in the corpus, with its
    counts in the training documents and in all documents. It adds a ``log10_p`` column.
    """

    pieces_of: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    estimate: Callable[[DataFrame], DataFrame]


def unigram_model() -> LanguageModel:
    """Build a unigram model over ASCII-lowercased words and an end-of-text token, with add-one smoothing."""

    def tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = WordSpans.of(pc.ascii_lower(texts))
        return np.insert(
            words.hashes(), words.bounds[1:], END_OF_TEXT
        ), words.bounds + np.arange(len(words.bounds))

    def estimate(counts: DataFrame) -> DataFrame:
        n_tokens, vocab_size = counts.agg(
            F.sum("n_train"), F.count_if(F.col("n_train") > 0)
        ).first()
        return counts.withColumn(
            "log10_p",
            F.log10((F.col("n_train") + 1) / ((n_tokens or 0) + vocab_size + 1)),
        )

    return LanguageModel(tokenize, estimate)


def score_documents(
    docs: DataFrame,
    is_training: Column,
    models: Mapping[str, LanguageModel],
    passthrough_cols: Sequence[Column | str] = ("doc_id",),
    max_broadcast_tokens: int = MAX_SHARED_TOKENS,
) -> DataFrame:
    """Train each model on the documents where ``is_training`` is true, and score all documents with it.

    Returns one row per document: ``passthrough_cols``, plus a struct named after each model with ``log10_p``,
    ``n_pieces`` (token count), ``n_known`` (tokens seen in training) and ``train_pieces`` (total training
    tokens). A null or empty text is scored on its end-of-text token alone. Duplicate rows are each used for
    training and each scored. With no training documents, the models fall back to their uniform base distribution.
    """
    limit_arrow_batch_size(docs.sparkSession)
    with ScratchDir(docs.sparkSession, "language-models") as scratch:
        frequent, rare, train_totals = {}, {}, {}
        for name, model in models.items():
            counts = scratch.keep(count_tokens(docs, is_training, model))
            token_probs = scratch.keep(model.estimate(counts))
            frequent[name], rare[name], train_totals[name] = _split(
                token_probs, max_broadcast_tokens
            )

        rows = docs.select(F.struct(*passthrough_cols).alias("carried"), "text")
        scored = _score_shared_tokens(
            rows, {name: model.pieces_of for name, model in models.items()}, frequent
        )
        scored = scratch.keep(
            scored.withColumn("row_no", F.monotonically_increasing_id())
        )

        result = scored
        for name in models:
            rare_tokens = scored.select(
                "row_no", F.explode(f"{name}.rare").alias("key")
            ).join(rare[name], "key")
            rare_scores = rare_tokens.groupBy("row_no").agg(
                F.sum("log10_p").alias("p"), F.count_if("known").alias("n")
            )
            total = F.struct(
                (F.col(f"{name}.log10_p") + F.zeroifnull("p")).alias("log10_p"),
                f"{name}.n_pieces",
                (F.col(f"{name}.n_known") + F.zeroifnull("n")).alias("n_known"),
                F.lit(train_totals[name]).cast("long").alias("train_pieces"),
            )
            result = (
                result.join(rare_scores, "row_no", "left")
                .withColumn(name, total)
                .drop("p", "n")
            )
        return materialize(result.select("carried.*", *models))


def count_tokens(
    docs: DataFrame,
    is_training: Column,
    model: LanguageModel,
    max_counted: int = MAX_COUNTED_TOKENS,
) -> DataFrame:
    """Return the counts ``n_train`` and ``n_all`` per token ``key``, pre-aggregating in tasks before the shuffle."""
    tokenize = model.pieces_of
    step = min(TOKENS_PER_STEP, max_counted)

    def counts_to_batches(table: KeyTable, counts: np.ndarray) -> Batches:
        n_other, n_train = counts.reshape(-1, 2)[: table.size].T
        rows = pa.table(
            {
                "key": table.keys.view(np.int64),
                "n_train": n_train,
                "n_all": n_other + n_train,
            }
        )
        return iter(rows.to_batches(TOKENS_PER_STEP))

    def count_partition(batches: Batches) -> Batches:
        table = KeyTable(max_counted)
        counts = np.zeros(2 * max_counted, np.int64)
        for chunk in iter_text_chunks(batches):
            all_keys, offsets = tokenize(chunk["text"])
            train_mask = np.repeat(np.asarray(chunk["trains"]), np.diff(offsets))
            for start in range(0, len(all_keys), step):
                if table.size + step > max_counted:
                    yield from counts_to_batches(table, counts)
                    table = KeyTable(max_counted)
                    counts = np.zeros_like(counts)
                keys = all_keys[start : start + step]
                indices = table.find(keys)
                missing = np.flatnonzero(indices < 0)
                table.add(distinct(keys[missing]))
                indices[missing] = table.find(keys[missing])
                np.add.at(counts, 2 * indices + train_mask[start : start + step], 1)
        yield from counts_to_batches(table, counts)

    rows = docs.select("text", F.coalesce(is_training, F.lit(False)).alias("trains"))
    partial_counts = rows.mapInArrow(
        count_partition, "key long, n_train long, n_all long"
    )
    return partial_counts.groupBy("key").agg(
        F.sum("n_train").alias("n_train"), F.sum("n_all").alias("n_all")
    )


def _split(
    token_probs: DataFrame, max_frequent: int
) -> tuple[list[np.ndarray], DataFrame, int]:
    """Return up to ``max_frequent`` top tokens as arrays, the rest as a DataFrame, and the training token count."""
    bucket = F.floor(4 * F.log2("n_all"))
    histogram = sorted(
        token_probs.groupBy(bucket).agg(F.count("*"), F.sum("n_train")).collect(),
        reverse=True,
    )
    cumulative = np.cumsum([n_tokens for _, n_tokens, _ in histogram])
    is_frequent = bucket > next(
        (row[0] for row, total in zip(histogram, cumulative) if total > max_frequent),
        -1,
    )

    columns = ["key", "log10_p", (F.col("n_train") > 0).alias("known")]
    frequent = [
        np.asarray(column)
        for column in token_probs.filter(is_frequent).select(*columns).toArrow().columns
    ]
    return (
        frequent,
        token_probs.filter(~is_frequent).select(*columns),
        sum(n_train for _, _, n_train in histogram),
    )


def _score_shared_tokens(
    docs: DataFrame, tokenizers: Mapping[str, Callable], frequent: Mapping[str, list]
) -> DataFrame:
    """Score each document on the broadcast frequent tokens, and return its remaining tokens in the ``rare`` array."""
    broadcast_tables = docs.sparkSession.sparkContext.broadcast(dict(frequent))

    def make_scorer(name: str) -> Callable[[pa.Array], pa.Array]:
        keys, log10_p, known = broadcast_tables.value[name]
        # Append sentinel entries for tokens that are not found (index -1).
        table, log10_p, known = (
            KeyTable.of(keys.view(np.uint64)),
            np.append(log10_p, 0),
            np.append(known, False),
        )

        def score_texts(texts: pa.Array) -> pa.Array:
            tokens, offsets = tokenizers[name](texts)
            token_chunks = np.array_split(tokens, 1 + len(tokens) // TOKENS_PER_STEP)
            indices = np.concatenate(
                [table.find(token_chunk) for token_chunk in token_chunks]
            )
            rare_positions = np.flatnonzero(indices < 0)
            rare_offsets = np.searchsorted(rare_positions, offsets).astype(np.int32)
            fields = {
                "log10_p": row_sums(log10_p[indices], offsets, float),
                "n_pieces": np.diff(offsets),
                "n_known": row_sums(known[indices], offsets, np.int64),
                "rare": pa.ListArray.from_arrays(
                    rare_offsets, tokens[rare_positions].view(np.int64)
                ),
            }
            return pa.record_batch(fields).to_struct_array()

        return score_texts

    def score_partition(batches: Batches) -> Batches:
        scorers = {name: make_scorer(name) for name in tokenizers}
        for chunk in iter_text_chunks(batches):
            yield pa.record_batch(
                {"carried": chunk["carried"]}
                | {name: scorers[name](chunk["text"]) for name in scorers}
            )

    schema = StructType([docs.schema["carried"]])
    for name in tokenizers:
        schema.add(
            name,
            DataType.fromDDL(
                "log10_p double, n_pieces long, n_known long, rare array<long>"
            ),
        )
    return docs.mapInArrow(score_partition, schema)
