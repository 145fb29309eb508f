import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from demandcycles.llm import queries, toxicity
from demandcycles.llm.text_network import TextNetwork, hash_words_to_slots
from demandcycles.llm.toxicity import (
    calibrated_thresholds,
    compute_out_of_fold_scores,
    score_toxicity,
    sample_training_data,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    generate_text,
    load_sample_rows,
)
from tests.support import get_data_dir, collect_sorted_rows

LABEL_SCHEMA = "doc_id long, toxic int"
# Made-up word used in the tests as a placeholder for an insult.
TOXIC_WORD = "grobnitz"


def test_wide_convolution_filters_learn_word_order():
    def make_text(seed):
        return f"{generate_text(6, seed, 40)} {['zip zap', 'zap zip'][seed % 2]} {generate_text(6, -seed, 40)}"

    labels = np.arange(400) % 2
    network = TextNetwork.fit(
        *hash_words_to_slots(pa.array(map(make_text, range(400)))), labels, steps=600
    )
    assert (
        (network.scores(pa.array(map(make_text, range(400, 800)))) > 0.5) == labels
    ).mean() > 0.95


def test_flags_toxic_word_at_any_position_and_scores_depend_only_on_text(spark):
    rows = [
        (
            i,
            f"{generate_text(30, i)} {TOXIC_WORD * (i % 4 == 0)} {generate_text(9, -i)}",
        )
        for i in range(400)
    ]
    labels = [(i, int(i % 4 == 0)) for i in range(400)] + [
        (None, 1),
        (1, None),
        (0, 0),
        (9999, 1),
    ]
    toxic_variants = [
        f"{EDGE_CASE_TEXTS[-1]} {TOXIC_WORD}",
        f"({TOXIC_WORD.upper()}!)",
        f"so {TOXIC_WORD}ers",
    ]
    unseen_rows = [
        (2000 + i, text, lang, lang)
        for i, text in enumerate(toxic_variants)
        for lang in ("en", None)
    ]
    docs_df = documents(spark, rows + make_edge_case_documents() + unseen_rows)
    scores = collect_sorted_rows(
        score_toxicity(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA), steps=200),
        "doc_id",
        "score",
        "flagged",
    )

    assert len(scores) == docs_df.count() and all(
        0 <= score <= 1 for _, score, _ in scores
    )
    score_by_id = {doc_id: score for doc_id, score, _ in scores}
    assert {doc_id for doc_id, _, flagged in scores if flagged} == {
        *range(0, 400, 4),
        2000,
        2001,
        2002,
    }
    assert (
        score_by_id[1000]
        == score_by_id[1001]
        == score_by_id[1002]
        < np.mean([toxic for _, toxic in labels[:400]])
    )
    assert [score for _, score, _ in scores[-6::2]] == pytest.approx(
        [score for _, score, _ in scores[-5::2]], abs=1e-9
    )


def test_training_sample_is_deduplicated_and_respects_count_and_byte_limits(spark):
    rows = [(i, f"{i % 50:010}" * (1 + 9 * (i % 2))) for i in range(200)]
    labels_df = spark.createDataFrame([(i, i % 2) for i in range(200)], LABEL_SCHEMA)
    sample = sample_training_data(
        documents(spark, rows), labels_df, max_class_examples=8, max_class_bytes=350
    )
    assert (
        sorted(sample["toxic"].to_pylist()) == [0] * 8 + [1] * 3
        and len(sample["text"].unique()) == 11
    )


def test_calibrated_thresholds_separate_classes_per_language(spark):
    language_specs = {1: (0.1, 0.3, 5), 2: (0.6, 1.0, 5), 3: (0.1, 0.9, 4)}
    rows = [
        (language, scores[toxic], toxic)
        for language, (*scores, n) in language_specs.items()
        for toxic in (0, 1)
        for _ in range(n)
    ]
    examples_df = spark.createDataFrame(rows, "language long, score double, toxic int")
    assert collect_sorted_rows(calibrated_thresholds(examples_df, min_examples=5)) == [
        (1, 0.2),
        (2, 0.8),
    ]


@pytest.mark.parametrize(
    "max_class_examples", [1000, 15], ids=["all fitted", "some fitted"]
)
def test_threshold_calibration_uses_all_labels(spark, monkeypatch, max_class_examples):
    rows = [
        (
            i,
            f"{generate_text(20, i)} {TOXIC_WORD * (i % 3 == 0)}",
            ["en", "de"][i % 2],
            "web",
        )
        for i in range(60)
    ]
    labels = [(i, int(i % 3 == 0)) for i in range(60)]
    calibration_inputs = []

    def record_calibration_input(examples_df):
        calibration_inputs.append(examples_df)
        return calibrated_thresholds(examples_df)

    monkeypatch.setattr(toxicity, "calibrated_thresholds", record_calibration_input)
    score_toxicity(
        documents(spark, rows),
        spark.createDataFrame(labels, LABEL_SCHEMA),
        max_class_examples,
        steps=30,
    )
    assert collect_sorted_rows(calibration_inputs[0], "doc_id", "toxic") == labels
    assert calibrated_thresholds(calibration_inputs[0]).count() == 2


def test_out_of_fold_scores_do_not_leak_own_or_near_duplicate_labels(spark):
    def score_near_duplicates(label):
        texts = [
            f"{generate_text(200, 0)} more",
            *(generate_text(200, i) for i in range(20)),
        ]
        sample = pa.table(
            {
                "content": range(21),
                "text": texts,
                "toxic": [1, label] + [0, 1] * 9 + [0],
            }
        )
        return collect_sorted_rows(compute_out_of_fold_scores(spark, sample, steps=10))[
            :2
        ]

    assert score_near_duplicates(0) == score_near_duplicates(1)


@pytest.mark.parametrize(
    "rows", [[(1, "a"), (2, None)], []], ids=["unlabelled", "empty"]
)
def test_returns_neutral_scores_without_labels(spark, rows):
    scores_df = score_toxicity(
        documents(spark, rows), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert collect_sorted_rows(scores_df) == [
        (doc_id, 0.5, 0.7, False) for doc_id, _ in rows
    ]


def test_classifies_held_out_documents_accurately_without_label_leakage(
    spark, tmp_path
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 3 == 1

    labels = {
        row["doc_id"]: row["toxic"] for row in load_sample_rows("labels", "sf0.01")
    }
    scores = collect_sorted_rows(
        queries.document_toxicity(spark, get_data_dir("sf0.01"))
    )
    assert (
        all(
            row[1] == is_held_out(row[0]) and row[3] == (row[2] >= 0.7)
            for row in scores
        )
        and len(scores) == 1000
    )
    y_true, y_pred = np.array(
        [(labels[row[0]], row[3]) for row in scores if row[1] and row[0] in labels]
    ).T
    assert y_pred[y_true == 1].mean() >= 0.65 and y_pred[y_true == 0].mean() <= 0.02

    flipped_labels = [
        {"doc_id": doc_id, "toxic": toxic ^ is_held_out(doc_id)}
        for doc_id, toxic in labels.items()
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    pq.write_table(
        pa.Table.from_pylist(load_sample_rows("documents", "sf0.01")),
        tmp_path / "documents.parquet",
    )
    assert (
        collect_sorted_rows(queries.document_toxicity(spark, str(tmp_path))) == scores
    )
