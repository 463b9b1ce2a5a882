"""Repairs of conversations against trying every edit; all turns here are made up."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache

from hypothesis import given, strategies as st

from tidemark.llm import turn_repair

COLUMNS = "conv_id long, turn long, role string, text string, place string"


def tried(rows: list[tuple[str, str]]) -> tuple[int, str]:
    """Least cost and its first audit by alphabet, from (initial, fault) per row."""
    @cache
    def best(i: int, last: str, inserted: int) -> tuple:
        new = "a" if last == "u" else "u"
        ways = [(0, "")] if i == len(rows) and last in ("", "a") else []
        if inserted < 2:
            ways.append(add(3, "I", best(i, new, inserted + 1)))
        if i < len(rows):
            initial, fault = rows[i]
            ways.append(add(4, "D", best(i + 1, last, 0)))
            if fault not in ("blank", "duplicate"):
                late = 3 * (fault == "truncated")
                ways.append(add(3 + late, "R", best(i + 1, new, 0)))
                if (last + initial) in ("s", "u", "su", "ua", "au"):
                    ways.append(add(late, "K", best(i + 1, initial, 0)))
        return min(ways, default=(10**6, ""))

    def add(cost: int, edit: str, rest: tuple) -> tuple:
        return cost + rest[0], edit + rest[1]

    return best(0, "", 0)


@given(st.lists(st.tuples(st.sampled_from("suaox"), st.sampled_from(["", "truncated", "blank"])), max_size=9))
def test_edits_are_the_cheapest_and_first(rows):
    symbols = ["x" if f == "blank" else (r if r in "sua" else "o").upper() if f else (r if r in "sua" else "o") for r, f in rows]
    cost, edits = turn_repair.cheapest_edits(symbols)
    assert (cost, "".join(e for e, _ in edits)) == tried(rows)


def test_long_runs_cost_what_their_turns_cost():
    for symbols in ("u" * 3_000, "x" * 3_000 + "u", "A" * 1_001):
        cost, edits = turn_repair.cheapest_edits(symbols)
        plain = turn_repair._END
        for symbol in reversed(symbols):
            plain = turn_repair._before(symbol, 1, plain)
        price = {"D": 4, "I": 3, "R": 3, "K": 0}
        late = sum(3 for s, (e, _) in zip(symbols, edits) if s.isupper() and "D" not in e)
        assert cost == plain[0] == sum(price[e] for both, _ in edits for e in both) + late
        assert re.fullmatch("(s?(ua)+)?", "".join(r for _, r in edits).replace("-", ""))


def expected(rows: list[tuple]) -> tuple:
    """All figures of one conversation, from its rows (turn, role, text)."""
    rows = sorted(((t, r, x) for t, r, x in rows), key=lambda r: [(v is not None, v) for v in r])
    seen, told = set(), []
    for _, role, text in rows:
        role, text = role or "", text or ""
        last = re.findall(r"[^\x20\x09-\x0D]", text)[-1:]
        fault = "blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last[0] not in ".!?" else ""
        seen.add((role, text))
        told.append((role[:1] or "-", fault))
    cost, audit = tried(told)
    left, lines, state = list(rows), [], ""
    for edit in audit:
        row = None if edit == "I" else left.pop(0)
        if edit == "D":
            continue
        state = (row[1] or "")[:1] if edit == "K" else "a" if state == "u" else "u"
        role = row[1] if edit == "K" else {"u": "user", "a": "assistant"}[state]
        lines.append(f"{role}:{row[2] if row else ''}")
    numbers = {t for t, _, _ in rows if t is not None}
    faults = [f for _, f in told]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
            sum(a + b not in ("su", "ua", "au") for (a, _), (b, _) in zip(told, told[1:])), cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_whole_conversations_match_a_plain_repair(spark):
    rng = random.Random(11)
    texts = ["Yes.", "No!", "cut off", "", None, " \n", "Käse? ", "long " * 4_000 + ".", "a:b\n."]
    talks = {i: [(rng.choice([None, 0, 1, 1, 2, 3, 5, 9]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None, ""]),
                  rng.choice(texts)) for _ in range(rng.randrange(1, 9))] for i in range(150)}
    talks[None] = [(0, "user", "Hi."), (1, "assistant", "Yes."), (1, "assistant", "Yes.")]
    rows = [(i, *turn, "clash") for i, talk in talks.items() for turn in talk]
    rng.shuffle(rows)
    got = turn_repair.repair_digests(spark.createDataFrame(rows, COLUMNS).repartition(5)).collect()
    assert len(got) == len(talks)
    assert {r.conv_id: tuple(r)[1:] for r in got} == {i: expected(talk) for i, talk in talks.items()}


def test_no_turns_give_no_rows(spark):
    assert turn_repair.repair_digests(spark.createDataFrame([], COLUMNS)).collect() == []
