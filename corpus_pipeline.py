"""From raw documents to packed training sequences.

Each stage takes what the one before it kept: toxic documents go, then exact and
near copies, secrets are masked, and the rest is tokenised and packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import digest_index, near_texts, packing, secrets, tables, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a classifier fitted on the labels doesn't call toxic."""
    return toxicity.without_toxic(docs, toxicity.training_labels(spark, folder))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return digest_index.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_texts.without_near_copies(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a mask in place of credentials."""
    masked = secrets.masked(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token ids, cut into pieces and placed in sequences of 2048."""
    cut = packing.pieces(docs.select("doc_id", "text"), tables.tokenizer_file("byte_bpe_50k.tiktoken"))
    return packing.pack(tables.stored(cut, "pieces"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to the documents in ``folder``, each to the stored result of the one before."""
    docs = tables.read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = tables.stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
