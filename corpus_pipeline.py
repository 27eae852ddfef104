"""From raw documents to packed training sequences.

Each stage works on what the one before it kept; its result is written and read again,
so a lost executor never reaches back beyond the current stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marketlake.llm.near_texts import near_duplicates
from marketlake.llm.packing import pack_documents, with_lengths
from marketlake.llm.repetition import drop_repetitive
from marketlake.llm.toxicity import drop_toxic, train_toxicity
from marketlake.sources.tables import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a model learned from the folder's labels finds toxic."""
    return drop_toxic(docs, train_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet")))


def remove_repetitive(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are very short or mostly repeat themselves."""
    return drop_repetitive(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near-duplicates."""
    return docs.join(near_duplicates(docs).where("NOT kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every remaining document in training sequences."""
    return pack_documents(with_lengths(docs))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", remove_toxic),
    ("quality rules", remove_repetitive),
    ("near duplicates", remove_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
