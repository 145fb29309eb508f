"""Queries that run the corpus operators with production settings on a directory of Parquet tables.

Each query takes a SparkSession and the input directory ``sf_dir``, and processes the full table. Queries
that need a vocabulary file load it from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR``
environment variable. Output files are written to a new directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcycles.llm.grid_join import find_embedding_duplicates
from demandcycles.llm.jaccard_join import find_near_duplicate_groups
from demandcycles.llm.language_models import score_documents, unigram_model
from demandcycles.llm.line_dedup import (
    drop_boilerplate,
    extract_host,
    extract_visible_text,
)
from demandcycles.llm.mixing import mix_sources
from demandcycles.llm.packing import pack_by_retrieval
from demandcycles.llm.ppm import bits_per_byte, ppm_model
from demandcycles.llm.quality import evaluate_quality
from demandcycles.llm.sharding import write_shards
from demandcycles.llm.text import word_count
from demandcycles.llm.token_files import read_documents, write_token_files
from demandcycles.llm.toxicity import DEFAULT_THRESHOLD, score_toxicity
from demandcycles.runtime import materialize, new_shared_path

__all__ = [
    "document_toxicity",
    "packed_pieces",
    "document_likelihoods",
    "embedding_groups",
    "document_groups",
    "source_mix",
    "pages_without_boilerplate",
    "token_file_index",
    "document_shards",
    "document_quality",
]

VOCABULARY_FILE = "word_bpe_49k.json"
PACKING_END_ID = 2
TOKEN_FILE_END_ID = 1
N_SHARDS = 64


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score document toxicity and apply the fixed and per-language thresholds, holding out one of three folds."""
    held_out = _assign_fold(3) == 1
    labels = read_table(spark, sf_dir, "labels").filter(~held_out)
    scores = score_toxicity(read_table(spark, sf_dir, "documents"), labels)
    predicted = (F.col("score") >= DEFAULT_THRESHOLD).cast("int")
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "threshold",
        "flagged",
    )


def packed_pieces(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack related documents into 4,096-token sequences and return each segment's position and token checksum."""
    return pack_documents(read_table(spark, sf_dir, "documents"), tokenizer_dir).drop(
        "token_ids"
    )


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's log10 probability under the PPM and unigram models, holding out one of seven folds."""
    held_out = _assign_fold(7) == 2
    models = {"words": unigram_model(), "bytes": ppm_model()}
    scores = score_documents(read_table(spark, sf_dir, "documents"), ~held_out, models)
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("words.n_pieces").alias("n_tokens"),
        "words.n_known",
        F.col("words.train_pieces").alias("train_tokens"),
        F.col("words.log10_p").alias("base_score"),
        F.col("bytes.log10_p").alias("score"),
        bits_per_byte(F.col("bytes")).alias("bits_per_byte"),
    )


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Link same-label vectors with cosine similarity >= 0.93 and return their link counts and connected components."""
    return find_embedding_duplicates(read_table(spark, sf_dir, "embeddings"))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard similarity threshold of 0.75."""
    return find_near_duplicate_groups(read_table(spark, sf_dir, "documents"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words each document contributes to a mix of 150% of the corpus, with at most two copies each."""
    docs = read_table(spark, sf_dir, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    sampled_words = F.col("size") * F.col("copies")
    mix = mix_sources(doc_sizes, F.col("size"))
    return mix.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
        "inclusion",
    )


def pages_without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each web page's visible text and drop lines that appear on more than 2% of its host's pages."""
    pages = read_table(spark, sf_dir, "pages")
    texts = pages.select(
        "page_id",
        extract_host("url").alias("host"),
        extract_visible_text("html").alias("text"),
    )
    return drop_boilerplate(materialize(texts), site="host", id_column="page_id")


def token_file_index(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents as Arrow token files, and read back each one's offset, length and checksum."""
    output_dir = new_shared_path(spark, "token-files")
    write_token_files(
        read_table(spark, sf_dir, "documents"),
        output_dir,
        _get_vocabulary_path(tokenizer_dir),
        TOKEN_FILE_END_ID,
    )
    n_tokens = (F.octet_length("token_ids") / 4).cast("long")
    tokenized_docs = read_documents(spark, output_dir)
    return tokenized_docs.select(
        "doc_id",
        "start",
        n_tokens.alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"),
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents into 64 shards, and read back each one's slot, shard and checksum."""
    sharded_docs = write_shards(
        read_table(spark, sf_dir, "documents"),
        new_shared_path(spark, "shards"),
        N_SHARDS,
    )
    return sharded_docs.select(
        "doc_id", "slot", "shard", F.crc32("text").alias("text_crc32")
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality counts and whether it passes the thresholds for its language and source."""
    return evaluate_quality(read_table(spark, sf_dir, "documents"))


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the input directory."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents and return each segment with its token IDs and their checksum."""
    segments = pack_by_retrieval(
        docs, _get_vocabulary_path(tokenizer_dir), PACKING_END_ID
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "row_no",
        "token_ids",
    )


def _get_vocabulary_path(tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def _assign_fold(n_folds: int) -> Column:
    """Assign each document to a fold by the CRC32 of its ID. Null IDs go to fold 0."""
    return F.zeroifnull(F.crc32(F.col("doc_id").cast("string")) % n_folds)
