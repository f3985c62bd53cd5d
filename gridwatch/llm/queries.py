"""The operators of this package applied to whole tables of a data folder.

Each function takes (spark, folder) and returns one row per document, page,
vector or piece, made of the operator's result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwatch.llm import codebook, language_model, neardup, packing, pieces, quality, repeats, tokenfile, vectors, webarchive


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents, with the one to keep of each."""
    return neardup.near_duplicates(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return quality.quality(_table(spark, folder, "documents")).drop("clean_text")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of earlier ones."""
    return repeats.remove_repeats(_table(spark, folder, "documents")).drop("text")


def tokenised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place and checksum in token files written in doc_id order."""
    return tokenfile.checksums(
        tokenfile.write_tokens(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), end=2)
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The sequence and offset of every piece of every document."""
    return packing.pack(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate embeddings within each label."""
    return vectors.near_vectors(_table(spark, folder, "embeddings"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to web archives, then find each by its URL in the index and read it back."""
    captures = webarchive.write_archive(_table(spark, folder, "pages"))
    index = webarchive.build_index(captures)
    return webarchive.read_records(webarchive.lookup(captures.select("key"), index)).drop("payload")


def piece_encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's piece ids, and the digest of the text that they decode to."""
    model = tokenizer_file("piece_bpe_32k.model")
    decoded = pieces.decode(pieces.encode(_table(spark, folder, "documents"), model), model)
    return decoded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), F.sha2("text", 256).alias("decoded_sha256"))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log-probability by word counts and by the trained model."""
    return language_model.score_texts(_table(spark, folder, "documents"))


def coded_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's short code and what is lost by it."""
    return codebook.vector_codes(_table(spark, folder, "embeddings"))
