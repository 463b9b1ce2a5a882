"""Typed mappings of text: which values become numbers, and which are named as lost."""

from __future__ import annotations

import re

from tidemark.operators.mapping import apply_mapping

TEXTS = {"5": (5, 5.0), " -7 ": (-7, -7.0), "+3": (3, 3.0), "1.5": (None, 1.5), ".5e3": (None, 500.0), "2.": (None, 2.0), "": (None, None),
         " ": (None, None), None: (None, None), "9223372036854775807": (2**63 - 1, 2.0**63), "9223372036854775808": (None, 2.0**63),
         "1d": (None, None), "NaN": (None, None), "0x1f": (None, None), "1,5": (None, None), "5\n": (None, None), "é": (None, None)}


def test_text_becomes_a_number_only_if_it_is_one(spark):
    rows = spark.createDataFrame([(t, t, "x") for t in TEXTS], "`Unit A` string, b string, other string")
    mapping = [("unit a", "string", "A", "bigint"), ("B", "string", "b", "double"), ("b", "string", "text", "string"), ("no", "string", "no", "string")]
    got = apply_mapping(rows, mapping, case_sensitive=False, lost="lost").collect()
    assert {r.text: (r.A, r.b) for r in got} == TEXTS and {r.no for r in got} == {None}
    for r in got:
        assert r.lost == [n for n, v in (("A", r.A), ("b", r.b)) if v is None and r.text not in (None, "")]
