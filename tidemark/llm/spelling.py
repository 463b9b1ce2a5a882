"""Spelling variants: words one edit apart, grouped under the commonest form.

Letters are hashed to a few symbols.  Every word yields the codes of all words of symbols
that one edit can make of its own, and these are joined with the codes of the vocabulary.
A filter of the codes in use keeps the others from being shuffled.  Pairs that meet are
compared letter by letter, so hashing adds comparisons and loses no pair.

Tables here grow with the vocabulary, so they are joined by merging: none is sent whole
through the driver, however well it packs on disk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.filters import code_filter, may_hold
from tidemark.llm.storage import materialize

SYMBOLS = 8
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(int(_BASE), -1, 1 << 64))
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, word): every run of Latin letters of every text, A-Z in lower case; NULL text has none."""
    runs = F.regexp_extract_all(F.translate("text", _UPPER, _LOWER), F.lit("[a-zÀ-ÿ]+"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def _mixed(codes: np.ndarray) -> np.ndarray:
    codes = codes * _BASE
    return codes ^ (codes >> np.uint64(32))


def _by_length(words: pa.Array, cells: int = 1 << 18) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and symbols (1 to ``SYMBOLS``) of words of one length at a time, about ``cells`` symbols together."""
    letters = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le", "replace"), np.uint32)
    symbols = (letters * np.uint32(2654435761) >> np.uint32(16)) % np.uint32(SYMBOLS) + np.uint32(1)
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    first = np.cumsum(lengths) - lengths
    for length in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == length)
        step = max(1, cells // max(1, length))
        for part in (rows[i:i + step] for i in range(0, len(rows), step)):
            yield part, symbols[first[part][:, None] + np.arange(length)].astype(np.uint64)


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(n, _BASE)), dtype=np.uint64)


def word_codes(symbols: np.ndarray) -> np.ndarray:
    """One code per row of symbols: a polynomial, so that the codes of edited words follow from its parts."""
    return _mixed((symbols * _powers(symbols.shape[1])[:-1]).sum(axis=1, dtype=np.uint64))


def neighbour_codes(symbols: np.ndarray) -> np.ndarray:
    """Codes of each row itself and of all that one deleted, replaced or inserted symbol makes of it."""
    rows, length = symbols.shape
    powers, new = _powers(length), np.arange(1, SYMBOLS + 1, dtype=np.uint64)
    front = np.zeros((rows, length + 1), np.uint64)
    np.cumsum(symbols * powers[:-1], axis=1, out=front[:, 1:])
    whole = front[:, -1:]
    deleted = front[:, :-1] + (whole - front[:, 1:]) * _BACK
    replaced = whole[:, :, None] + (new - symbols[:, :, None]) * powers[:-1, None]
    inserted = (front + (whole - front) * _BASE)[:, :, None] + new * powers[:, None]
    return _mixed(np.hstack([whole, deleted, replaced.reshape(rows, -1), inserted.reshape(rows, -1)]))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, near, near_n): all ordered pairs of words exactly one edit apart.

    ``vocabulary`` has distinct, non-empty words and their counts ``n``.
    """
    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.zeros(batch.num_rows, np.uint64)
            for rows, symbols in _by_length(batch.column("word")):
                codes[rows] = word_codes(symbols)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes.view(np.int64))], ["word", "n", "code"])

    words = materialize(vocabulary.select("word", "n").mapInArrow(coded, "word string, n long, code long"), "vocabulary")
    held = words.sparkSession.sparkContext.broadcast(code_filter(words, "code"))  # 16 MB, whatever the vocabulary

    def variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, symbols in _by_length(batch.column("word")):
                codes = np.sort(neighbour_codes(symbols), axis=1)
                used = may_hold(held.value, codes)
                used[:, 1:] &= codes[:, 1:] != codes[:, :-1]
                at, _ = np.nonzero(used)
                yield pa.RecordBatch.from_arrays([batch.column("word").take(pa.array(rows[at])), pa.array(codes[used].view(np.int64))],
                                                 ["word", "code"])

    met = words.select("word").mapInArrow(variants, "word string, code long").join(
        words.select("code", F.col("word").alias("near"), F.col("n").alias("near_n")).hint("merge"), "code")
    return met.where(F.levenshtein("word", "near", 1) == 1).select("word", "near", "near_n")


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where the steps from word to form end.  Each pass doubles the reach of every word."""
    roots = materialize(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = materialize(roots.join(further.hint("merge"), "root", "left"), "roots")
        roots = joined.select("word", F.coalesce("next", "root").alias("root"))
        if not joined.where("next IS NOT NULL").limit(1).count():
            return roots


def spelling_variants(words: DataFrame, shortest: int = 5, least: int = 3, ratio: float = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each distinct word of ``words``, which has one row per use.

    Words count from ``shortest`` letters and ``least`` uses on; NULL words don't.  A word's
    form is its commonest near word (ties: the first by code points) if used at least
    ``ratio`` times as often, else NULL; its root is the last form reached from it, or itself.
    """
    counted = materialize(words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(
        (F.length("word") >= max(1, shortest)) & (F.col("n") >= least)), "words")
    near = near_words(counted).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    seen = materialize(counted.join(near.hint("merge"), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(-F.col("best.less") >= F.lit(ratio) * F.col("n"), F.struct(F.col("best.near").alias("form"), (-F.col("best.less")).alias("form_n"))).alias("to")),
        "variants")
    roots = last_forms(seen.where("to IS NOT NULL").select("word", "to.form"))
    return seen.join(roots.hint("merge"), "word", "left").select(
        "word", "to.form", F.coalesce("root", "word").alias("root"), "n", "n_near", "to.form_n")
