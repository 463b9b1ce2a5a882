"""From raw documents to packed training sequences.

Each stage takes what the one before it kept and returns a DataFrame; ``run``
writes every result as Parquet and reads it back for the next stage, so a lost
executor never costs more than the stage at hand.  All stages but the last keep
the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.langid import UNKNOWN, identify, train_tagger
from tidemark.llm.mixing import mixed_documents
from tidemark.llm.packing import pack_documents
from tidemark.llm.simhash import near_duplicates
from tidemark.llm.storage import materialize
from tidemark.llm.toxicity import train_toxicity
from tidemark.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score below 0.7 under a model of the labelled ones."""
    model = train_toxicity(docs, read_table(spark, data_dir, "labels"))
    return model.score(docs).where("score < 0.7").select("doc.*")


def drop_unidentified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with text in a language the network can name; NULL and letterless texts go.

    Where no document says its language, there is no network, and only NULL and letterless texts go.
    """
    tagger = train_tagger(docs)
    if tagger is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    rows = docs.select(F.struct("*").alias("doc"), identify("text", tagger).alias("found"))
    return rows.where(F.col("found.lang_pred") != UNKNOWN).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every near-duplicate group: that with the smallest id, or any if none has an id."""
    # Ids may be missing or shared by different texts, so rows are told apart by a key of their own.
    keyed = materialize(docs.withColumn("_key", F.monotonically_increasing_id()), "keyed")
    groups = near_duplicates(keyed.withColumn("doc_id", F.col("_key")).drop("_key"))
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "_row", "_key")
    first = (keyed.select("_key", "doc_id", F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"))
             .join(groups.select(F.col("doc_id").alias("_key"), "component_id"), "_key")
             .groupBy("component_id").agg(F.min_by("_key", rank).alias("_key")))
    return keyed.join(first, "_key", "left_semi").select(*[F.col(f"`{c}`") for c in docs.columns])


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training mix: sources repeated or cut to their target weights."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of at most 1024 ids: every piece with its ids and place."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unidentified),
    ("near duplicates", drop_near_duplicates),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
