"""Near-duplicates by SimHash and ball hashing.

A document's fingerprint has a bit set where over half of its shingle hashes
have it set.  Two 64-bit fingerprints that differ in at most r bits differ in at
most r // 2 bits in one of their two halves.  So each fingerprint emits, for
either half, every value within half the radius; the shuffle brings a variant
to the fingerprints that hold exactly that value, and the whole distance decides.
Copies share a fingerprint and are linked before, so only distinct ones meet.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.storage import materialize
from tidemark.sources.tables import read_table

HALF_BITS = 32


def simhash(text: str | None, shingle_words: int) -> int:
    """Fingerprint of a text, as a signed 64-bit integer; 0 without any word.

    Words are runs of bytes other than white space, A-Z in lower case; a text with
    fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line, count = b" ".join(words), max(1, len(words) - shingle_words + 1)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[:count].tolist()
    ends = ends[min(shingle_words, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[s:e], 42) for s, e in zip(starts, ends)], ">u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, count, 65_536):
        ones += np.unpackbits(hashes[at:at + 65_536].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > count).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, fingerprint) of every document; NULL text counts as empty."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return docs.select("doc_id", of("text").alias("fingerprint"))


def linked_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints that differ in at most ``max_bits`` bits; a pair may repeat."""
    flips = [sum(1 << b for b in bits) for n in range(max_bits // 2 + 1) for bits in combinations(range(HALF_BITS), n)]
    low, high = F.col("fingerprint").bitwiseAND(F.lit((1 << HALF_BITS) - 1)), F.shiftrightunsigned("fingerprint", HALF_BITS)
    halves = distinct.select("fingerprint", F.posexplode(F.array(low, high)).alias("half", "value"))
    variants = halves.select(
        F.col("fingerprint").alias("a"), "half",
        F.explode(F.transform(F.array(*[F.lit(f).cast("long") for f in flips]), lambda f: F.col("value").bitwiseXOR(f))).alias("value"))
    return variants.join(halves.withColumnRenamed("fingerprint", "b"), ["half", "value"]).where(
        (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)).select("a", "b")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) per document; component_id is the smallest doc_id reachable by links.

    Reads only doc_id and text.  Texts without words share fingerprint 0.
    """
    prints = materialize(fingerprints(docs, shingle_words), "fingerprints")
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct")
    roots = components(linked_fingerprints(distinct, max_bits))
    grouped = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left") \
        .withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = grouped.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def simhash_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint in hexadecimal and near-duplicate group of every document."""
    groups = near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
