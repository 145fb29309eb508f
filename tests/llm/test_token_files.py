import gc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from demandcycles.llm import queries
from demandcycles.llm.token_files import (
    TokenSequences,
    read_documents,
    write_token_files,
)
from tests.llm.corpus import (
    documents,
    in_order,
    make_edge_case_documents,
    generate_text,
    load_sample_rows,
    get_vocabulary_path,
)
from tests.support import get_data_dir, collect_sorted_rows


@pytest.mark.parametrize(
    ("name", "end_id", "id_type"),
    [("word_bpe_49k.json", 0, "uint16"), ("byte_bpe_50k.json", 2**16, "uint32")],
)
def test_documents_and_sequences_round_trip(spark, tmp_path, name, end_id, id_type):
    rows = make_edge_case_documents() + [
        (i, generate_text(i, i) + "!") for i in range(40)
    ]
    output_dir = str(tmp_path / "token files")
    tokenizer = Tokenizer.from_file(get_vocabulary_path(name))
    write_token_files(
        documents(spark, rows),
        output_dir,
        get_vocabulary_path(name),
        end_id,
        sequence_length=8,
        n_files=3,
    )
    (tmp_path / "token files" / "tokens-000000-of-a-lost-task.arrows").write_bytes(
        b"cut off"
    )

    stored_rows = collect_sorted_rows(
        read_documents(spark, output_dir), "start", "doc_id", "token_ids"
    )
    actual = [
        (doc_id, np.frombuffer(ids, "<u4").tolist()) for _, doc_id, ids in stored_rows
    ]
    expected = [
        (
            row[0],
            [*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, end_id],
        )
        for row in rows
    ]
    assert in_order(actual) == in_order(expected)
    assert [row[:1] for row in actual] == in_order(row[:1] for row in rows)
    assert [row[0] for row in stored_rows] == np.cumsum(
        [0, *(len(ids) for _, ids in actual)]
    )[:-1].tolist()

    sequences = TokenSequences(output_dir)
    assert {(len(ids), len(mask), ids.dtype.name) for ids, mask in sequences} == {
        (8, 8, id_type)
    }
    assert [token_id for ids, mask in sequences for token_id in ids[mask]] == [
        token_id for _, ids in actual for token_id in ids
    ]
    assert sum(mask.false_count > 0 for _, mask in sequences) <= 3

    reopened_sequences = TokenSequences(output_dir)
    # Run garbage collection first so that leftover Arrow buffers are not freed during the measurement.
    gc.collect()
    bytes_before = pa.total_allocated_bytes()
    ids, _ = reopened_sequences[-1]
    assert (
        pa.total_allocated_bytes() == bytes_before
        and not ids.flags.owndata
        and not ids.flags.writeable
    )


def test_empty_input_writes_empty_dataset_that_cannot_be_overwritten(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), get_vocabulary_path(), 1)
    assert (
        read_documents(spark, str(tmp_path)).isEmpty()
        and len(TokenSequences(str(tmp_path))) == 0
    )
    with pytest.raises(Exception, match="already exists"):
        write_token_files(
            documents(spark, [(1, "a")]), str(tmp_path), get_vocabulary_path(), 1
        )


def test_index_checksums_match_tokenizer_output(spark):
    tokenizer = Tokenizer.from_file(get_vocabulary_path())
    expected = []
    start = 0
    for row in sorted(load_sample_rows("documents"), key=lambda row: row["doc_id"]):
        ids = np.array(
            [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 1], "<u4"
        )
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert (
        collect_sorted_rows(queries.token_file_index(spark, get_data_dir("sf0.001")))
        == expected
    )
