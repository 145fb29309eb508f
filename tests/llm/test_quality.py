import re
from collections import Counter

import numpy as np
import pytest

from demandcycles.llm import queries
from demandcycles.llm.quality import (
    COUNT_COLUMNS,
    drop_low_quality,
    compute_quality_signals,
    evaluate_quality,
    build_signal_sketches,
    estimate_quartiles,
)
from tests.llm.corpus import (
    assert_preserves_columns,
    documents,
    in_order,
    make_edge_case_documents,
    generate_text,
    load_sample_rows,
    words_of,
)
from tests.support import get_data_dir, collect_sorted_rows


def reference_counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def test_counts_match_reference_for_edge_cases_and_boundary_values(spark):
    passage = generate_text(9, "passage")
    texts = [
        generate_text(19, 1),
        generate_text(20, 2),
        "a " * 8,
        "a " * 9,
        "x\n \nx\n \nx \n\n#|<\nx\r\nx",
    ]
    texts += [
        f"{passage} {generate_text(n_filler_words, 3)} {passage}"
        for n_filler_words in (41, 42)
    ]
    rows = [*enumerate(texts), *make_edge_case_documents()]
    actual = collect_sorted_rows(
        evaluate_quality(documents(spark, rows)),
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        "kept",
    )
    assert [row[:-1] for row in actual] == in_order(
        (row[0], *reference_counts(row[1])) for row in rows
    )
    assert [row[0] for row in actual if row[-1]] == [None, -1, -1, -1, 1, 6, 1006]


def test_thresholds_are_per_source_with_fallback_for_small_groups(spark):
    def make_symbol_text(seed):
        return generate_text(60, seed).replace(" ", " #")

    rows = [(i, generate_text(60, i), "en", "news") for i in range(80)]
    rows += [(i, make_symbol_text(i), "en", "code") for i in range(100, 112)]
    rows += [(i, make_symbol_text(i), None, None) for i in range(200, 210)]
    valid_rows = [
        (300, make_symbol_text(1), None, "small"),
        (301, generate_text(60, 301), "fr", "small"),
    ]
    # Synthetic low-quality texts: symbols atypical for the source, all caps, repeated words and overlong words.
    low_quality_texts = [
        make_symbol_text(2),
        generate_text(60, 3).upper(),
        re.sub(r"(\w+)", r"\1 \1", generate_text(40, 4)),
        generate_text(60, 5).replace(" ", "qqqqqq "),
    ]
    invalid_rows = [
        (400 + i, text, "en", "news") for i, text in enumerate(low_quality_texts)
    ]
    invalid_rows += [
        (500, make_symbol_text(6), "en", "small"),
        (501, make_symbol_text(7), "fr", "small"),
        (0, None, "en", "news"),
    ]

    result_df = drop_low_quality(
        documents(spark, rows + valid_rows + valid_rows + invalid_rows),
        min_group_documents=10,
    )
    assert_preserves_columns(result_df)
    assert collect_sorted_rows(
        result_df, "doc_id", "text", "lang", "source"
    ) == in_order(rows + valid_rows + valid_rows)


def test_merged_sketches_estimate_overall_quartiles(spark):
    texts = [" ".join(f"{i:0{width}}" for i in range(20)) for width in range(2, 102)]
    sketch_dfs = [
        build_signal_sketches(
            compute_quality_signals(documents(spark, enumerate(subset)))
        )
        for subset in (texts[::2], texts[1::2])
    ]
    merged_df = sketch_dfs[0].union(sketch_dfs[1]).filter("signal = 'word_length'")
    expected = np.quantile(range(2, 102), [0.25, 0.75], method="inverted_cdf")
    assert collect_sorted_rows(
        estimate_quartiles(merged_df, ["signal"]), "n_values", "lower", "upper"
    ) == [pytest.approx((100, *expected), rel=0.011)]


def test_empty_input_returns_no_rows(spark):
    assert drop_low_quality(documents(spark, [])).isEmpty()


def test_quality_filter_matches_labels_and_signals_need_no_udf_or_shuffle(
    spark, capsys
):
    result_df = queries.document_quality(spark, get_data_dir("sf0.01"))
    actual = collect_sorted_rows(
        result_df, "doc_id", *COUNT_COLUMNS, "base_failed", "kept"
    )
    expected = [
        (row["doc_id"], *reference_counts(row["text"]))
        for row in load_sample_rows("documents", "sf0.01")
    ]
    assert [row[:-1] for row in actual] == sorted(expected)
    kept_by_id = {row[0]: row[-1] for row in actual if not row[-2]}
    labels = [
        row
        for row in load_sample_rows("labels", "sf0.01")
        if row["doc_id"] in kept_by_id
    ]
    assert (
        np.mean([kept_by_id[row["doc_id"]] for row in labels if row["quality"]]) >= 0.99
    )
    assert (
        np.mean([kept_by_id[row["doc_id"]] for row in labels if not row["quality"]])
        <= 0.2
    )

    compute_quality_signals(
        queries.read_table(spark, get_data_dir("sf0.01"), "documents")
    ).explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
