"""Store token IDs as fixed-length sequences in Arrow stream files that a trainer can memory-map.

A token folder contains one file per document ID range and a Parquet ``manifest`` table listing the
files. The manifest is written last, so a folder without one is incomplete. Within a file, documents
are packed across sequence boundaries, and only the last sequence is padded. Each row is one
sequence:

- ``input_ids``: a fixed-size list of the smallest unsigned integer type that fits the vocabulary;
- ``attention_mask``: a fixed-size list of booleans, false for padding;
- ``doc_ids`` and ``doc_ends``: the documents that end in the sequence and their exclusive end offsets.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcycles.llm.batches import (
    Batches,
    lengths_to_offsets,
    pack,
    iter_text_chunks,
    limit_arrow_batch_size,
)
from demandcycles.llm.text import null_safe_hash
from demandcycles.llm.tokens import Encoder, SharedTokenizer
from demandcycles.runtime import get_parallelism
from demandcycles.sources.files import Folder
from demandcycles.sources.task_files import (
    resolve_filesystem,
    new_stream_file,
    open_stream_file,
)

SEQUENCE_LENGTH = 4096
SEQUENCES_PER_BATCH = 256

MANIFEST = "manifest"
MANIFEST_SCHEMA = (
    "file_no long, file_name string, n_sequences long, n_tokens long, n_documents long"
)


def write_token_files(
    docs_df: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    pad_id: int = 0,
    sequence_length: int = SEQUENCE_LENGTH,
    n_files: int | None = None,
) -> None:
    """Tokenize and write all documents in ascending ``doc_id`` order, appending ``end_id`` to each.

    Null or empty texts produce only ``end_id``; long texts span as many sequences as needed. Null
    document IDs sort first. Rows with duplicate IDs are all written, ordered by text hash. Empty
    input produces an empty manifest, and extra columns are ignored. Fails if the folder already
    has a manifest.

    Each of up to ``n_files`` tasks (default: the shuffle partition count) streams one ID range to
    one file, a batch at a time.
    """
    spark = docs_df.sparkSession
    limit_arrow_batch_size(spark)
    tokenizer = SharedTokenizer.load(spark, tokenizer_path)
    address = Folder(spark, folder).address

    def write_partition(batches: Batches) -> Batches:
        sequences = _iter_sequence_batches(
            batches, tokenizer.encoder(), end_id, pad_id, sequence_length
        )
        if (first_batch := next(sequences, None)) is None:
            return
        entry = {
            "file_no": TaskContext.get().partitionId(),
            "file_name": "",
            "n_sequences": 0,
        }
        entry |= {"n_tokens": 0, "n_documents": 0}
        with new_stream_file(
            address, f"tokens-{entry['file_no']:06d}", first_batch.schema
        ) as (entry["file_name"], writer):
            for batch in itertools.chain([first_batch], sequences):
                writer.write_batch(batch)
                entry["n_sequences"] += len(batch)
                entry["n_tokens"] += batch["attention_mask"].values.true_count
                entry["n_documents"] += len(batch["doc_ids"].values)
        yield pa.RecordBatch.from_pylist([entry])

    sort_keys = ["doc_id", "tie"]
    keyed_df = docs_df.select(
        F.col("doc_id").cast("long"), "text", null_safe_hash("text").alias("tie")
    )
    sorted_df = keyed_df.repartitionByRange(
        n_files or get_parallelism(spark), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    sorted_df.mapInArrow(write_partition, MANIFEST_SCHEMA).write.parquet(
        f"{folder}/{MANIFEST}"
    )


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read a token folder as one row per document, with ``doc_id``, ``start`` and ``token_ids`` columns.

    ``start`` is the document's global token offset, excluding padding. ``token_ids`` holds its token IDs,
    including the end token, as little-endian unsigned 32-bit integers.
    """
    address = Folder(spark, folder).address

    def read_partition(batches: Batches) -> Batches:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from _iter_document_batches(
                    open_stream_file(address, entry["file_name"]), entry["start"]
                )

    manifest_df = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/{MANIFEST}")
    # An unpartitioned window is safe here because the manifest has only one row per file.
    start = F.sum("n_tokens").over(Window.orderBy("file_no")) - F.col("n_tokens")
    files_df = manifest_df.select("file_name", start.alias("start")).repartition(
        get_parallelism(spark)
    )
    return files_df.mapInArrow(
        read_partition, "doc_id long, start long, token_ids binary"
    )


class TokenSequences:
    """Random-access reader for the sequences in a token folder, for use in the training process."""

    def __init__(self, folder: str) -> None:
        filesystem, path = resolve_filesystem(folder)
        manifest = pq.read_table(f"{path}/{MANIFEST}", filesystem=filesystem).sort_by(
            "file_no"
        )
        self._folder = folder
        self._names = manifest["file_name"].to_pylist()
        self._bounds = lengths_to_offsets(manifest["n_sequences"].to_numpy())
        self._mapped: dict[int, list[pa.RecordBatch]] = {}

    def __len__(self) -> int:
        return int(self._bounds[-1])

    def __getitem__(self, number: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token IDs and attention mask. On a mounted disk, both are memory-mapped views."""
        number = range(len(self))[number]
        file_no = int(np.searchsorted(self._bounds, number, "right")) - 1
        if file_no not in self._mapped:
            self._mapped[file_no] = list(
                open_stream_file(self._folder, self._names[file_no])
            )
        batch_no, row = divmod(
            number - int(self._bounds[file_no]), len(self._mapped[file_no][0])
        )
        batch = self._mapped[file_no][batch_no]
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )


def _iter_sequence_batches(
    doc_batches: Batches, encoder: Encoder, end_id: int, pad_id: int, length: int
) -> Batches:
    """Tokenize and pack documents into full batches of sequences, then yield any remainder as a padded batch."""
    id_dtype = np.min_scalar_type(max(encoder.highest_id, end_id, pad_id))
    ids = np.zeros(0, id_dtype)
    doc_ends = np.zeros(0, np.int64)
    doc_ids = pa.array([], pa.int64())
    tokens_per_batch = length * SEQUENCES_PER_BATCH
    for chunk in iter_text_chunks(doc_batches):
        new_ids, offsets = encoder.encode(chunk["text"], end_id)
        doc_ends = np.append(doc_ends, len(ids) + offsets[1:])
        doc_ids = pa.concat_arrays([doc_ids, chunk["doc_id"]])
        ids = np.append(ids, new_ids.astype(id_dtype))
        while len(ids) >= tokens_per_batch:
            n_complete = np.searchsorted(doc_ends, tokens_per_batch, "right")
            yield _build_sequence_batch(
                ids[:tokens_per_batch],
                doc_ends[:n_complete],
                doc_ids[:n_complete],
                pad_id,
                length,
            )
            ids = ids[tokens_per_batch:]
            doc_ends = doc_ends[n_complete:] - tokens_per_batch
            doc_ids = doc_ids[n_complete:]
    if len(ids):
        yield _build_sequence_batch(ids, doc_ends, doc_ids, pad_id, length)


def _build_sequence_batch(
    ids: np.ndarray, doc_ends: np.ndarray, doc_ids: pa.Array, pad_id: int, length: int
) -> pa.RecordBatch:
    padded_ids = np.pad(ids, (0, -len(ids) % length), constant_values=pad_id)
    mask = np.pad(np.ones(len(ids), bool), (0, -len(ids) % length))
    offsets = np.searchsorted(
        doc_ends, np.arange(0, len(padded_ids) + 1, length), "right"
    ).astype(np.int32)
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(padded_ids, length),
            "attention_mask": pa.FixedSizeListArray.from_arrays(mask, length),
            "doc_ids": pa.ListArray.from_arrays(offsets, doc_ids),
            "doc_ends": pa.ListArray.from_arrays(
                offsets, ((doc_ends - 1) % length + 1).astype(np.int32)
            ),
        }
    )


def _iter_document_batches(sequences: Iterator[pa.RecordBatch], start: int) -> Batches:
    pending_ids: list[np.ndarray] = []
    for batch in sequences:
        n_pending = sum(map(len, pending_ids))
        pending_ids.append(
            batch["input_ids"]
            .flatten()
            .filter(batch["attention_mask"].flatten())
            .to_numpy()
        )
        row_indices = batch["doc_ends"].value_parent_indices().to_numpy()
        if len(row_indices):
            doc_ends = (
                n_pending
                + row_indices * batch["input_ids"].type.list_size
                + batch["doc_ends"].flatten().to_numpy()
            )
            ids = np.concatenate(pending_ids, dtype="<u4")
            offsets = np.append(0, doc_ends)
            token_ids = pack(ids[: doc_ends[-1]], offsets)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_ids"].flatten(),
                    "start": start + offsets[:-1],
                    "token_ids": token_ids,
                }
            )
            pending_ids = [ids[doc_ends[-1] :]]
            start = start + doc_ends[-1]
