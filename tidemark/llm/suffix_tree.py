"""Language-model scores from a probabilistic suffix tree over words.

The root of the tree is the add-one unigram distribution of all words.  Below it
stand contexts of one to ``DEPTH`` words.  A context keeps its own next-word
distribution, smoothed with that of its parent (the context without its oldest
word), where the two diverge; otherwise it speaks for its parent.  Each word is
predicted from the longest context the tree holds.

The tree is a table that grows with the corpus: every sequence seen ``least``
times is in it.  What a sequence adds to the log probability of a text does not
depend on the text, so a text's score is a sum over its sequences, found by join.
Sequences are known by 64-bit codes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.filters import code_filter, may_hold
from tidemark.llm.storage import Steps, fold, materialize, no_shuffle_files, text_slices
from tidemark.llm.words import per_text, split_words
from tidemark.sources.tables import read_table

DEPTH = 3
FILTER_BITS = 28  # 32 MB, whatever the corpus
PARTS, SHARES = 3, 4  # of the texts and of all codes, looked up one after the other: the disk holds the lookups of one
SLICE = 2 << 20  # bytes of text whose sequences a task holds at once
START, END = b" ", b"\n"  # stand before and after every text; white space never occurs in other words


@dataclass(frozen=True)
class SuffixTree:
    """``sequences`` has code, n, base, gain and backoff of every word and every frequent sequence.

    ``base`` is log10(n + 1) of a word and NULL for longer sequences.  ``gain`` is what the last word
    of the sequence gains over its prediction from shorter contexts, ``backoff`` what the sequence
    adds, as a context, to any next word; both in log10.
    """
    sequences: DataFrame
    total: int
    distinct: int


def word_codes(words: pa.Array) -> np.ndarray:
    return pd.util.hash_array(np.array([*words.to_pylist(), None], object)[:-1], categorize=False).view(np.int64)


def sequence_codes(context: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    """Codes of sequences from those without their last word and those without their first."""
    x = context.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + suffix.view(np.uint64)
    for factor in 0xBF58476D1CE4E5B9, 0x94D049BB133111EB:
        x = (x ^ (x >> np.uint64(31))) * np.uint64(factor)
    return (x ^ (x >> np.uint64(31))).view(np.int64)


def text_sequences(texts: pa.Array, depth: int = DEPTH) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Codes of the sequences of 1, 2, ... ``depth`` + 1 words that end at each place of all texts in one row.

    Also the number of places before each one in its text, and where each text begins.  A sequence
    of k words is whole if at least k - 1 places stand before its end.
    """
    words = split_words(texts, lower=True)
    names = word_codes(words.distinct)
    start, end = word_codes(pa.array([START, END]))
    text = np.arange(len(words.first) - 1)
    starts = words.first + 2 * np.arange(len(words.first))
    line = np.empty(starts[-1], np.int64)
    line[np.arange(len(words.codes)) + 2 * np.repeat(text, np.diff(words.first)) + 1] = names[words.codes]
    line[starts[:-1]], line[starts[1:] - 1] = start, end
    codes = [line]
    for _ in range(depth):
        codes.append(sequence_codes(np.roll(codes[-1], 1), codes[-1]))
    return codes, np.arange(len(line)) - np.repeat(starts[:-1], np.diff(starts)), starts


def sequence_counts(docs: DataFrame, shorter: DataFrame, k: int, least: int, steps: Steps) -> DataFrame:
    """(context, suffix, code, n) of all sequences of ``k`` + 1 words that ``docs`` (text) use ``least`` times.

    ``shorter`` has the code of every sequence of ``k`` words used as often.  What is used ``least``
    times has a front and a back that are, too, so a filter of the shorter sequences leaves most
    others out before any shuffle.  Those it lets through by chance are counted and dropped.
    """
    @F.arrow_udf("long")
    def joined(context: pa.Array, suffix: pa.Array) -> pa.Array:
        return pa.array(sequence_codes(context.to_numpy(), suffix.to_numpy()))

    with no_shuffle_files(docs.sparkSession):
        held = docs.sparkSession.sparkContext.broadcast(code_filter(shorter, "code", FILTER_BITS))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, size=SLICE):
            codes, before, _ = text_sequences(batch.column(0), k)
            ends = np.flatnonzero(before >= k)
            used = may_hold(held.value, codes[k - 1])
            ends = ends[used[ends] & used[ends - 1]]
            _, first, n = np.unique(codes[k][ends], return_index=True, return_counts=True)
            ends = ends[first]
            for at in range(0, len(ends), 100_000):
                some = ends[at:at + 100_000]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(codes[k - 1][some - 1]), pa.array(codes[k - 1][some]), pa.array(n[at:at + 100_000])],
                    ["context", "suffix", "n"])

    counts = steps.write(docs.select("text").mapInArrow(count, "context long, suffix long, n long")
                         # Dealt before they are grouped: few repeat within a task, whose memory a table of them would fill.
                         .repartition("context", "suffix")
                         .groupBy("context", "suffix").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
                         .withColumn("code", joined("context", "suffix")), "sequences")
    held.destroy()
    return counts


def train_tree(docs: DataFrame, counts: DataFrame, least: int = 2, divergence: float = 0.01) -> SuffixTree:
    """Tree of all word sequences that ``docs`` (text) use at least ``least`` times.

    ``counts`` is the written table (word, n) of the same texts.  A context diverges if the
    Kullback-Leibler divergence from its parent is at least ``divergence`` nats.
    """
    @F.arrow_udf("long")
    def coded(words: pa.Array) -> pa.Array:
        return pa.array(word_codes(words))

    steps = Steps(docs.sparkSession)
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("v")).first()
    nothing, unnamed = F.lit(0.0), F.lit(None).cast("double")
    words = counts.select(coded("word").alias("code"), "n", F.log10(F.col("n") + 1).alias("base"))
    starts = counts.where(F.col("word") == F.lit(END)).select(coded(F.lit(START)).alias("code"), "n", unnamed.alias("base"))
    level = steps.write(words.unionByName(starts).withColumn("gain", nothing).withColumn(
        "chance", (F.col("n") + 1) / (totals["n"] + totals["v"] + 1)), "words")
    parts = []
    same = Window.partitionBy("context")
    for k in range(1, DEPTH + 1):
        found = sequence_counts(docs, level.where(F.col("n") >= least), k, least, steps)
        # The parent stands for the uses of rare words and, once for each word held, for unseen ones.
        held = (found.join(level.select(F.col("code").alias("suffix"), "chance"), "suffix")
                .join(level.select(F.col("code").alias("context"), F.col("n").alias("uses")), "context")
                .withColumn("held", F.sum("n").over(same))
                .withColumn("rest", F.greatest(F.col("uses") - F.col("held"), F.lit(0)) + F.count(F.lit(1)).over(same))
                .withColumn("left", F.col("rest") / (F.col("held") + F.col("rest")))
                .withColumn("own", (F.col("n") + F.col("rest") * F.col("chance")) / (F.col("held") + F.col("rest")))
                .withColumn("apart", F.sum(F.col("own") * F.ln(F.col("own") / F.col("chance"))).over(same)
                            + F.col("left") * F.greatest(1 - F.sum("chance").over(same), nothing) * F.ln("left")))
        keeps = F.col("apart") >= divergence
        longer = steps.write(held.select(
            "code", "n", "context", unnamed.alias("base"), F.when(keeps, F.col("own")).otherwise(F.col("chance")).alias("chance"),
            F.when(keeps, F.log10(F.col("own") / F.col("chance") / F.col("left"))).otherwise(nothing).alias("gain"),
            F.when(keeps, F.log10("left")).otherwise(nothing).alias("backoff")), "level")
        steps.drop(found)
        backoffs = longer.where("backoff < 0").groupBy(F.col("context").alias("code")).agg(F.max("backoff").alias("backoff"))
        parts.append(steps.write(level.select("code", "n", "base", "gain").join(backoffs, "code", "left").fillna(0.0, ["backoff"]), "tree"))
        steps.drop(level)
        level = longer
    parts.append(level.select("code", "n", "base", "gain", nothing.alias("backoff")))
    return SuffixTree(reduce(DataFrame.unionByName, parts), totals["n"], totals["v"])


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n) over all texts of ``docs``; every text adds one end mark, the word ``\\n``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = split_words(batch.column(0), lower=True)
            n = np.bincount(words.codes, minlength=len(words.distinct))
            yield pa.RecordBatch.from_arrays(
                [pa.concat_arrays([words.distinct, pa.array([END], pa.large_binary())]).cast(pa.binary()),
                 pa.array(np.append(n, batch.num_rows))], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def most_used(sequences: DataFrame, most: int) -> pa.Table:
    """The most used sequences, at most ``most``."""
    step = F.floor(8 * F.log2(F.col("n") + 1))
    sizes = sequences.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect()  # a few hundred rows
    sums = np.cumsum([r["count"] for r in sizes])
    steps = [r["step"] for r, n in zip(sizes, sums) if n <= most]
    return sequences.where(step >= steps[-1] if steps else F.lit(False)).toArrow()


def text_scores(docs: DataFrame, tree: SuffixTree, in_place: int = 500_000) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): n_tokens, n_known, train_tokens, base_score and score.

    ``base_score`` is the log10 probability at the tree's root, ``score`` that of the whole tree.
    NULL texts are empty: they consist of their end.  Rows may share a ``doc_id`` or have none.
    The ``in_place`` most used sequences are looked up where the texts are, the tree's others by
    join, for a part of the texts and a share of all codes at a time.
    """
    steps = Steps(docs.sparkSession)
    value = (F.col("gain") + F.col("backoff")).alias("value")
    wanted = tree.sequences.select("code", "n", "base", value).where("base IS NOT NULL OR value != 0")
    with no_shuffle_files(docs.sparkSession):
        near, held = most_used(wanted, in_place), code_filter(wanted, "code", FILTER_BITS)
    names = pa.concat_arrays([pa.array([], pa.int64()), *near["code"].chunks])
    bases, values = (np.append(near[c].to_numpy(), 0.0) for c in ("base", "value"))  # the last stands for all others
    is_word = np.append(~np.isnan(bases[:-1]), False).astype(np.int64)
    shared = docs.sparkSession.sparkContext.broadcast(
        (names, np.nan_to_num(bases), values, is_word, held))

    lookups = [f"others_{share}" for share in range(SHARES)]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, bases, values, is_word, held = shared.value
        for batch in text_slices(batches, size=SLICE):
            codes, before, starts = text_sequences(batch.column(1))
            text, gain, rest = np.repeat(np.arange(batch.num_rows), np.diff(starts)), np.zeros(len(before)), []
            for k in range(DEPTH + 1):
                at = pc.fill_null(pc.index_in(pa.array(codes[k]), names), len(names)).to_numpy()
                gain += np.where(before >= k, values[at], 0.0)
                far = np.flatnonzero((before >= k) & (at == len(names)))
                rest.append(far[may_hold(held, codes[k][far])])
                if k == 0:
                    hits, logs = per_text(is_word[at], starts), per_text(bases[at], starts)
            owner = np.concatenate([text[far] for far in rest])
            others = np.concatenate([c[far] for c, far in zip(codes, rest)])
            lists = []
            for share in range(SHARES):
                mine = np.flatnonzero(others % SHARES == share)
                mine = mine[np.argsort(owner[mine], kind="stable")]
                bounds = np.searchsorted(owner[mine], np.arange(batch.num_rows + 1)).astype(np.int32)
                lists.append(pa.ListArray.from_arrays(pa.array(bounds), pa.array(others[mine])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(starts) - 1), pa.array(hits), pa.array(logs), pa.array(per_text(gain, starts)), *lists],
                ["doc_id", "n_tokens", "hits", "logs", "gain", *lookups])

    unseen = float(np.log10(tree.total + tree.distinct + 1))
    more = lambda name: F.coalesce(name, F.lit(0.0))
    base = F.col("logs") + more("more_logs") - F.col("n_tokens") * unseen
    schema = (f"doc_id {dict(docs.dtypes)['doc_id']}, n_tokens long, hits long, logs double, gain double, "
              + ", ".join(f"{name} array<long>" for name in lookups))
    scores = []
    for part in range(PARTS):
        texts = docs.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(PARTS)) == part)
        rows = steps.write(texts.select("doc_id", "text").mapInArrow(scored, schema).withColumn(
            "row", F.monotonically_increasing_id()), "lookups")
        sums = [steps.write(
            rows.select("row", F.explode(name).alias("code"))
            .join(wanted.where(F.pmod("code", F.lit(SHARES)) == share), "code").groupBy("row").agg(
                F.count("base").alias("more_hits"), F.sum("base").alias("more_logs"), F.sum("value").alias("more_gain")), "sums")
            for share, name in enumerate(lookups)]
        found = reduce(DataFrame.unionByName, sums).groupBy("row").agg(
            *[F.sum(name).alias(name) for name in ("more_hits", "more_logs", "more_gain")])
        scores.append(steps.write(rows.drop(*lookups).join(found, "row", "left").select(
            "doc_id", "n_tokens", (F.col("hits") + F.coalesce("more_hits", F.lit(0))).alias("n_known"),
            F.lit(tree.total).cast("long").alias("train_tokens"), base.alias("base_score"),
            (base + F.col("gain") + more("more_gain")).alias("score")), "scores"))
        for table in [rows, *sums]:
            steps.drop(table)
    shared.destroy()
    return reduce(DataFrame.unionByName, scores)


def scoring_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree and unigram scores of every document; a seventh of them, marked held_out, is kept from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    training = docs.where(fold("doc_id", 7) != 2)
    counts = materialize(word_counts(training), "words")
    scores = text_scores(docs, train_tree(training, counts))
    return scores.select("doc_id", (fold("doc_id", 7) == 2).alias("held_out"),
                         "n_tokens", "n_known", "train_tokens", "base_score", "score")
