"""Queries that run the operators with production settings, as functions of ``(spark, data_dir)``.

``data_dir`` contains the ``documents``, ``labels``, ``embeddings`` and ``pages`` tables, each at
``<name>.parquet``, and is never written to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from stopclock.llm import mixing, quality
from stopclock.llm.crf import LinearChainCRF
from stopclock.llm.embedding_dedup import (
    EmbeddingDedupConfig,
    find_near_duplicate_vectors,
)
from stopclock.llm.line_windows import remove_repeated_windows
from stopclock.llm.minhash import MinHash, find_near_duplicate_groups
from stopclock.llm.neighbours import find_nearest_neighbours
from stopclock.llm.packing import pack
from stopclock.llm.page_diff import extract_main_text
from stopclock.llm.tokens import Vocabulary
from stopclock.llm.training_order import write_training_order
from stopclock.runtime.scratch import scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
SEQUENCE_TOKENS = 4096


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_quality_model(docs: DataFrame, labels: DataFrame) -> LinearChainCRF:
    """Train the quality model, excluding the labels of held-out documents."""
    return quality.fit(docs, labels.filter(~quality.held_out()))


def corpus_margins() -> list[mixing.Margin]:
    """Return the source, language and topic margins used to downweight the largest categories."""
    return [
        mixing.Margin("source", col("source")),
        mixing.Margin("lang", col("lang")),
        mixing.Margin("topic", mixing.vocabulary_topic(col("text"))),
    ]


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences and return each piece with its token ids and their checksum."""
    pieces = pack(docs, Vocabulary.load(TOKENIZER_FILE, EOS_TOKEN_ID), SEQUENCE_TOKENS)
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each vector whose id is divisible by 50, find the five nearest among all vectors."""
    vectors = table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % 50 == 0), k=5
    )


def training_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as shuffled binary shards to a scratch folder, and return the index."""
    docs = table(spark, data_dir, "documents")
    vocabulary = Vocabulary.load(TOKENIZER_FILE, EOS_TOKEN_ID)
    return write_training_order(
        docs, scratch_path(spark), vocabulary, "epoch-0", SEQUENCE_TOKENS
    )


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label matches (cosine similarity >= 0.93) and duplicate group."""
    return find_near_duplicate_vectors(
        table(spark, data_dir, "embeddings"), EmbeddingDedupConfig(threshold=0.93)
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents for a data mix balanced by source, language and topic."""
    docs = table(spark, data_dir, "documents")
    return mixing.calibrated_sample(
        docs, corpus_margins(), mixing.word_count(col("text"))
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    return extract_main_text(table(spark, data_dir, "pages"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    docs = table(spark, data_dir, "documents")
    scored = quality.score_documents(
        docs, train_quality_model(docs, table(spark, data_dir, "labels"))
    )
    return scored.select(
        "doc_id", quality.held_out().alias("held_out"), "score", "predicted"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed sequences."""
    return packed_pieces(table(spark, data_dir, "documents")).drop("ids")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the three-line windows that appear earlier in the corpus."""
    return remove_repeated_windows(table(spark, data_dir, "documents"))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs with word-bigram Jaccard similarity >= 0.8."""
    return find_near_duplicate_groups(
        table(spark, data_dir, "documents"), MinHash(shingle_words=2)
    )
