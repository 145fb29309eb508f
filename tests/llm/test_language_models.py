import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandcycles.llm import queries
from demandcycles.llm.language_models import (
    count_tokens,
    score_documents,
    unigram_model,
)
from demandcycles.llm.ppm import ESCAPE_METHODS, ppm_model
from tests.llm.corpus import (
    documents,
    in_order,
    ascii_lower,
    make_edge_case_documents,
    generate_text,
    load_sample_rows,
    words_of,
)
from tests.support import get_data_dir, collect_sorted_rows


class ReferencePPM:
    """Textbook PPM model that trains one byte at a time and backs off to lower orders with symbol exclusion."""

    def __init__(self, texts, order, escape):
        self.order, (self.first_count, self.escape_count) = (
            order,
            ESCAPE_METHODS[escape],
        )
        self.trie = defaultdict(Counter)
        for text in texts:
            for contexts, symbol in self.steps(text):
                for context in contexts:
                    self.trie[context][symbol] += 1
                    if self.trie[context][symbol] > 1:
                        break

    def steps(self, text):
        data = b"\xff" * self.order + ascii_lower(text).encode() + b"\xff"
        for pos in range(self.order, len(data)):
            yield [data[start:pos] for start in range(pos - self.order, pos + 1)], data[
                pos
            ]

    def probability(self, contexts, symbol):
        prob, excluded = 1.0, set()
        for context_counts in filter(
            None, (self.trie.get(context) for context in contexts)
        ):
            counts = {
                byte: n - 1 + self.first_count
                for byte, n in context_counts.items()
                if byte not in excluded
            }
            escape_weight = self.escape_count * len(context_counts)
            prob /= sum(counts.values()) + escape_weight
            if symbol in counts:
                return prob * counts[symbol]
            prob, excluded = prob * escape_weight, excluded | set(context_counts)
        return prob / (256 - len(excluded))

    def log10_p(self, text):
        return sum(math.log10(self.probability(*step)) for step in self.steps(text))


def reference_unigram(train_counts, text):
    """Return the expected ``log10_p``, ``n_pieces``, ``n_known`` and ``train_pieces`` under the unigram model."""
    counts = [train_counts[token] for token in tokenize(text)]
    log10_p = sum(
        math.log10((count + 1) / (train_counts.total() + len(train_counts) + 1))
        for count in counts
    )
    return (
        pytest.approx(log10_p),
        len(counts),
        sum(map(bool, counts)),
        train_counts.total(),
    )


def tokenize(text):
    return [*words_of(ascii_lower(text)), None]


@pytest.mark.parametrize(
    ("order", "escape", "max_shared"),
    [(4, "D", 10**6), (2, "C", 20)],
    ids=["shared", "joined"],
)
def test_scores_match_reference_models(spark, order, escape, max_shared):
    rows = make_edge_case_documents() + [
        (i, generate_text(30, i, vocabulary=60).title()) for i in range(12)
    ]
    train_texts = [row[1] for row in rows if row[0] is not None and row[0] % 2]
    models = {"words": unigram_model(), "bytes": ppm_model(order, escape)}
    scores_df = score_documents(
        documents(spark, rows),
        F.col("doc_id") % 2 != 0,
        models,
        ["doc_id", "text"],
        max_shared,
    )

    ppm = ReferencePPM(train_texts, order, escape)
    counts = Counter(token for text in train_texts for token in tokenize(text))
    assert collect_sorted_rows(
        scores_df, "doc_id", "text", "bytes.log10_p", "words.*"
    ) == [
        (
            doc_id,
            text,
            pytest.approx(ppm.log10_p(text)),
            *reference_unigram(counts, text),
        )
        for doc_id, text in in_order(row[:2] for row in rows)
    ]
    contexts, _ = list(ppm.steps(train_texts[-1]))[9]
    assert sum(
        ppm.probability(contexts, symbol) for symbol in range(256)
    ) == pytest.approx(1)


def test_token_counts_are_correct_when_tasks_flush_early(spark):
    texts = [generate_text(40, i, vocabulary=90) for i in range(9)]
    counts_df = count_tokens(
        documents(spark, enumerate(texts)), F.lit(True), unigram_model(), max_counted=16
    )
    expected = Counter(token for text in texts for token in tokenize(text))
    assert collect_sorted_rows(counts_df, "n_train", "n_all") == sorted(
        (count, count) for count in expected.values()
    )


@pytest.mark.parametrize("rows", [[(1, "ab")], []], ids=["untrained", "empty"])
def test_untrained_model_assigns_uniform_byte_probabilities(spark, rows):
    scores_df = score_documents(
        documents(spark, rows),
        F.lit(False),
        {"words": unigram_model(), "bytes": ppm_model(1)},
    )
    assert collect_sorted_rows(scores_df, "words.log10_p", "bytes.log10_p") == [
        (0, pytest.approx(-3 * math.log10(256)))
    ] * len(rows)


def test_held_out_documents_compress_better_than_shuffled_text(spark):
    texts_by_id = {row["doc_id"]: row["text"] for row in load_sample_rows("documents")}
    held_out_ids = {
        doc_id for doc_id in texts_by_id if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    train_texts = [
        text for doc_id, text in texts_by_id.items() if doc_id not in held_out_ids
    ]
    counts = Counter(token for text in train_texts for token in tokenize(text))
    ppm = ReferencePPM(train_texts, 5, "D")
    scores_df = queries.document_likelihoods(spark, get_data_dir("sf0.001"))
    assert collect_sorted_rows(
        scores_df,
        "doc_id",
        "held_out",
        "base_score",
        "n_tokens",
        "n_known",
        "train_tokens",
    ) == [
        (doc_id, doc_id in held_out_ids, *reference_unigram(counts, text))
        for doc_id, text in sorted(texts_by_id.items())
    ]
    held_out_rows = collect_sorted_rows(
        scores_df.filter("held_out"), "doc_id", "score", "bits_per_byte"
    )
    assert np.median([bits for _, _, bits in held_out_rows]) < 3
    for doc_id, score, _ in held_out_rows[:5]:
        assert score == pytest.approx(ppm.log10_p(texts_by_id[doc_id]))
        assert (
            score
            > ppm.log10_p(
                "".join(
                    random.Random(0).sample(
                        texts_by_id[doc_id], len(texts_by_id[doc_id])
                    )
                )
            )
            / 1.5
        )
