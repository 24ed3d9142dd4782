"""The text operators applied to the tables of a folder, with their usual settings.

Each function takes a session and a folder with ``documents.parquet``,
``labels.parquet``, ``embeddings.parquet`` and ``conversations.parquet``. Files of
tokenizers are looked up in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierflow.llm.centroid_clusters import cluster_vectors
from courierflow.llm.embedding_neighbours import near_duplicate_vectors
from courierflow.llm.katz import score_texts
from courierflow.llm.near_duplicates import near_duplicate_groups
from courierflow.llm.packing import pack_documents
from courierflow.llm.perspectives import rotate_perspectives
from courierflow.llm.piece_tokens import encode_pieces
from courierflow.llm.quality_classifier import classify_quality
from courierflow.llm.quality_rules import apply_rules
from courierflow.llm.repeated_lines import drop_repeated_lines
from courierflow.llm.repeated_passages import remove_repeats
from courierflow.llm.sharding import balanced_shards
from courierflow.llm.tables import read
from courierflow.llm.whitening import whiten


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every text; a seventh of the documents is held out."""
    held_out = F.expr("pmod(crc32(cast(cast(doc_id as string) as binary)), 7) = 2")
    return score_texts(read(spark, folder, "documents").select("doc_id", "text", held_out.alias("held_out")))


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation as each of its participants would continue it."""
    return rotate_perspectives(read(spark, folder, "conversations"))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the document rules."""
    return apply_rules(read(spark, folder, "documents"), read(spark, folder, "labels"), ["doc_id"])


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in sequences of 2048 tokens."""
    return pack_documents(read(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word runs."""
    return near_duplicate_groups(read(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards with equal numbers of documents that keep copies together."""
    return balanced_shards(read(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document under a model of trusted text, and verdict."""
    return classify_quality(read(spark, folder, "documents"), read(spark, folder, "labels"), ["doc_id", "lang"])


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that occur elsewhere."""
    found = remove_repeats(read(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "text")


def piece_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SentencePiece ids, with their number and checksum."""
    return encode_pieces(read(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"), ["doc_id"])


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors of one label that point nearly the same way."""
    return near_duplicate_vectors(read(spark, folder, "embeddings"))


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without lines that five documents hold."""
    found = drop_repeated_lines(read(spark, folder, "documents"), ["doc_id"])
    return found.select("doc_id", "n_lines", "n_dropped", "kept_sha256")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's uncorrelated components of unit variance, one row for each."""
    found = whiten(read(spark, folder, "embeddings").select("vec_id", "embedding"))
    pairs = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "pair")
    return found.select("vec_id", "n", "deviation", "identity_error", pairs).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "pair.whitened", "pair.explained", "identity_error"
    )


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every vector, its distance from the centroid and the totals."""
    found = cluster_vectors(read(spark, folder, "embeddings").select("vec_id", "embedding"))
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
