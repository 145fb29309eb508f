from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from demandcycles.llm.batches import iter_sorted_groups, iter_text_chunks
from demandcycles.llm.hashing import KeyTable, WordSpans
from demandcycles.llm.shingles import build_shingle_sets
from demandcycles.llm.tokens import Encoder
from tests.llm.corpus import EDGE_CASE_TEXTS, ascii_lower, get_vocabulary_path, words_of

deterministic_settings = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)

# Synthetic text fragments: characters that combine or change length when lowercased, contractions, special tokens.
TEXT_FRAGMENTS = [
    *"aBé É.,!'\t\n\x00\x1c\x85 ́̌JİΣß×7<|🧸",
    "'s",
    "word",
    "abcdefgh",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
    min_size=1,
    max_size=6,
)


@deterministic_settings
@given(TEXTS)
def test_word_spans_match_reference_and_hash_without_collisions(texts):
    spans = WordSpans.of(pa.array(["skipped", *texts], pa.string())[1:])
    words = spans.spelled(np.arange(len(spans.starts))).to_pylist()
    hashes = spans.hashes()
    assert [
        words[start:end] for start, end in zip(spans.bounds, spans.bounds[1:])
    ] == list(map(words_of, texts))
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


@deterministic_settings
@given(
    st.lists(st.text("aA b", max_size=24), min_size=1, max_size=5), st.integers(1, 5)
)
def test_shingle_overlaps_match_reference(texts, n_words):
    word_lists = [words_of(ascii_lower(text)) for text in texts]
    expected_sets = [
        {tuple(words[i : i + n_words]) for i in range(max(len(words) - n_words, 0) + 1)}
        - {()}
        for words in word_lists
    ]
    shingles, offsets = build_shingle_sets(pa.array(texts), n_words)
    actual_sets = np.split(shingles, offsets[1:-1])
    assert [np.isin(a, b).sum() for a in actual_sets for b in actual_sets] == [
        len(a & b) for a in expected_sets for b in expected_sets
    ]


@deterministic_settings
@given(
    st.lists(st.integers(0, 40) | st.integers(0, 2**64 - 1), unique=True),
    st.integers(0, 30),
)
def test_key_table_assigns_ids_in_insertion_order(keys, n_added):
    keys, n_added = np.array(keys, np.uint64), min(n_added, len(keys))
    table = KeyTable(n_added)
    table.add(keys[: n_added // 2])
    table.add(keys[n_added // 2 : n_added])
    assert table.find(keys).tolist() == [*range(n_added), *[-1] * (len(keys) - n_added)]


@pytest.mark.parametrize(
    ("name", "goes_by_word"),
    [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)],
)
def test_encoder_matches_tokenizer_despite_cache_eviction(name, goes_by_word):
    tokenizer = Tokenizer.from_file(get_vocabulary_path(name))
    encoder = Encoder(
        Path(get_vocabulary_path(name)).read_text(encoding="utf-8"), memo_words=200
    )
    assert encoder.goes_by_word == goes_by_word

    def assert_matches_tokenizer(texts):
        token_ids, offsets = encoder.encode(pa.array(texts, pa.string()), end_id=70_000)
        expected = [
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 70_000]
            for text in texts
        ]
        assert [
            sequence.tolist() for sequence in np.split(token_ids, offsets[1:-1])
        ] == expected

    deterministic_settings(given(TEXTS)(assert_matches_tokenizer))()
    assert_matches_tokenizer(EDGE_CASE_TEXTS)


def test_chunks_and_groups_respect_size_limit_and_preserve_rows():
    batch = pa.record_batch(
        {"group": [1, 1, 2, 2, 2], "text": ["a" * 500, None, "", "b", "c"]}
    )
    assert [len(chunk) for chunk in iter_text_chunks([batch, batch[:0]], 200)] == [
        1,
        1,
        3,
    ]
    batches = [batch[:1], batch[1:3], batch[3:]]
    assert [len(group) for group in iter_sorted_groups(iter(batches), "group")] == [
        2,
        3,
    ]
    assert [
        len(group)
        for group in iter_sorted_groups(iter(batches), "group", max_bytes=200)
    ] == [1, 1, 3]
