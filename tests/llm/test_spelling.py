"""Spelling variants against comparing every pair of words."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm import spelling
from tidemark.llm.filters import code_filter, may_hold


def one_edit(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    short, long = sorted((a, b), key=len)
    if len(long) - len(short) > 1 or a == b:
        return False
    return any(short[:i] == long[:i] and short[i + (len(a) == len(b)):] == long[i + 1:] for i in range(len(long)))


def expected(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: f if f and counts[f] >= 2 * counts[w] else None for w, f in form.items()}

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_variants_match_comparing_all_pairs(spark):
    rng = random.Random(4)
    words = {"".join(rng.choices("abcéÀ", k=rng.choice([5, 6, 7]))) for _ in range(350)} | {"x" * 30_000, "x" * 30_001}
    counts = {w: rng.choice([3, 4, 7, 15, 40]) for w in sorted(words)} | {"chain": 3, "chaina": 6, "chainab": 12, "chaiab": 24}
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [("four",)] * 9 + [("seldom",)] * 2 + [(None,)] * 5
    got = spelling.spelling_variants(spark.createDataFrame(rows, "word string")).collect()
    assert len(got) == len(counts)
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in got} == expected(counts)


def test_no_words_give_no_rows(spark):
    docs = spark.createDataFrame([(1, None, 0), (2, "", 0), (3, " 12 ", 0)], "doc_id long, text string, word int")
    assert spelling.spelling_variants(spelling.letter_runs(docs)).collect() == []


def test_runs_lower_only_basic_letters(spark):
    docs = spark.createDataFrame([(1, "Élan VITAL-9 naïve×ÿ ĀB")], "doc_id long, text string")
    assert [r.word for r in spelling.letter_runs(docs).collect()] == ["Élan", "vital", "naïve×ÿ", "b"]


def test_filter_finds_every_code(spark):
    codes = spark.range(5_000).select(F.xxhash64("id").alias("code"))
    held = code_filter(codes, "code", bits=20)
    assert may_hold(held, np.array([r.code for r in codes.collect()])).all()
    others = np.array([r.code for r in spark.range(9_000, 19_000).select(F.xxhash64("id").alias("code")).collect()])
    assert may_hold(held, others).mean() < 0.02


def test_vocabulary_is_not_sent_through_the_driver(spark, capsys):
    words = spark.createDataFrame([("house",)] * 9 + [("hause",)] * 3, "word string")  # made-up words
    spelling.spelling_variants(words).explain()
    shown = capsys.readouterr().out
    assert "SortMergeJoin" in shown and "Broadcast" not in shown
