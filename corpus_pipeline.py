"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and works on what the one before it
kept. All but the last return the columns of the documents table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwatch.llm import neardup, packing, quality, queries, repeats
from gridwatch.llm.storage import Scratch


_OTHERS = "other_columns"


def _with_others(docs: DataFrame) -> DataFrame:
    """doc_id, text and all other columns as one, so that none can be taken for a column of an operator."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    return docs.select("doc_id", "text", F.struct(*others, F.lit(True).alias("_")).alias(_OTHERS))


def _documents(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``rows`` with the length of their new texts and the other columns again, in the order of ``columns``."""
    own = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": F.length("text").cast("long").alias("n_chars")}
    return rows.select(*[own.get(c, F.col(_OTHERS).getField(c).alias(c)) for c in columns])


def clean(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove poor lines, and documents that fail the quality rules."""
    rows = quality.quality(_with_others(docs), carry=(_OTHERS,)).where("kept")
    return _documents(rows.withColumnRenamed("clean_text", "text"), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates.

    Documents without a doc_id stay. Rows that repeat both doc_id and text count once.
    """
    kept = neardup.near_duplicates(docs).where("kept and doc_id is not null").select("doc_id").distinct()
    named = docs.join(kept.hint("shuffle_hash"), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return named.select(*docs.columns).union(docs.where("doc_id is null"))


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document has already."""
    return _documents(repeats.remove_repeats(_with_others(docs), carry=(_OTHERS,)), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return packing.pack(docs, queries.tokenizer_file("word_bpe_49k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", clean),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of ``folder``; each stage's result is a table on shared storage."""
    scratch = Scratch(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        docs = scratch.keep(stage(spark, docs, folder), f"stage-{i}")
    return docs
