"""Cheapest repairs of conversations with blank, repeated, cut-off or misplaced turns.

A repaired conversation has an optional system turn, then pairs of a user and an
assistant turn, or nothing at all.  Every turn becomes one symbol, its role and fault, and
each symbol a matrix that says what it costs to get from one role in the output to the
next.  Equal consecutive symbols collapse to runs, and a run is passed at once through the
matrix's powers of two, which are computed once.  From the costs ahead of each turn follow
the edits, in order.

Texts never come together by conversation for this: rows get their place in one global
order, and only symbols and places, a few bytes a turn, are gathered.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tidemark.llm.storage import materialize

REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3  # costs; keeping is free, CUT_OFF adds for each cut-off turn that stays
BLANK = r"\x20\x09-\x0D"

# States are the last role in the output: none yet, system, user, assistant.
_ROLES = "-sua"
_NEXT = (2, 2, 3, 2)  # the state a new role leads to: user, but assistant after user
_KEEPS = {("s", 0): 1, ("u", 0): 2, ("u", 1): 2, ("u", 3): 2, ("a", 2): 3}
_END = np.array([0, 2 * INSERT, INSERT, 0])  # cost of ending well from each state
_FAR = 1 << 40


def _then(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Min-plus product: cheapest way through both."""
    return np.minimum((first[:, :, None] + second[None]).min(axis=1), _FAR)


@lru_cache(maxsize=None)
def _power(symbol: str, k: int) -> np.ndarray:
    """Costs from state to state over 2**k turns of one symbol, inserted turns before them included.

    Symbols: x must go; s, u, a or o (any other role) is sound; upper case is cut off.
    """
    if k:
        return _then(_power(symbol, k - 1), _power(symbol, k - 1))
    inserted, passed = np.full((4, 4), _FAR), np.full((4, 4), _FAR)
    np.fill_diagonal(inserted, 0)
    np.fill_diagonal(passed, DELETE)
    for state, new in enumerate(_NEXT):
        inserted[state, new] = INSERT
        if symbol != "x":
            late = CUT_OFF if symbol.isupper() else 0
            passed[state, new] = min(passed[state, new], REROLE + late)
            if (symbol.lower(), state) in _KEEPS:
                kept = _KEEPS[symbol.lower(), state]
                passed[state, kept] = min(passed[state, kept], late)
    return _then(_then(inserted, inserted), passed)


def _before(symbol: str, length: int, ahead: np.ndarray) -> np.ndarray:
    """Cost from each state on to the end, ``length`` turns of one symbol before ``ahead``."""
    for k in range(length.bit_length()):
        if length >> k & 1:
            ahead = (_power(symbol, k) + ahead).min(axis=1)
    return ahead


@lru_cache(maxsize=1 << 16)
def _pass_turn(symbol: str, state: int, ahead: tuple[int, ...]) -> tuple[str, str, int]:
    """Edits that pass one turn at least cost (ties: first in the alphabet), the roles they leave, and the new state."""
    best = _before(symbol, 1, np.array(ahead))
    edits = roles = ""
    while True:
        new = _NEXT[state]
        kept = _KEEPS.get((symbol.lower(), state), 0)
        if best[state] == DELETE + ahead[state]:
            return edits + "D", roles + "-", state
        if best[state] == INSERT + best[new]:
            edits, roles, state = edits + "I", roles + _ROLES[new], new
        elif kept and best[state] == ahead[kept] + (CUT_OFF if symbol.isupper() else 0):
            return edits + "K", roles + _ROLES[kept], kept
        else:
            return edits + "R", roles + _ROLES[new], new


def cheapest_edits(symbols: Iterable[str]) -> tuple[int, list[tuple[str, str]]]:
    """Cost of the repair, and for each turn its edits and the role each edit leaves (-: none).

    Edits are K (keep), R (give another role), D (delete) and I (insert an empty turn);
    inserts stand with the turn they precede, at the end with the last one.
    """
    runs = [(symbol, sum(1 for _ in same)) for symbol, same in groupby(symbols)]
    ahead = [_END]
    for symbol, length in reversed(runs):
        ahead.append(_before(symbol, length, ahead[-1]))
    cost, state, passed = int(ahead.pop()[0]), 0, []
    for symbol, length in runs:
        end = ahead.pop()
        for left in reversed(range(length)):
            costs = _before(symbol, left, end)
            edits, roles, state = _pass_turn(symbol, state, tuple((costs - costs.min()).tolist()))
            passed.append((edits, roles))
    while passed and _END[state]:
        state = _NEXT[state]
        passed[-1] = passed[-1][0] + "I", passed[-1][1] + _ROLES[state]
    return cost, passed


def place_turns(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) with ``place``, which grows by conversation, turn, role and text (NULLs first).

    Ranges of that order split even a conversation that holds most rows.
    """
    order = ["conv_id", "turn", "role", "text"]
    return materialize(turns.select(*order).repartitionByRange(*order).sortWithinPartitions(*order)
                       .withColumn("place", F.monotonically_increasing_id()), "turns")


def turn_faults(placed: DataFrame) -> DataFrame:
    """(conv_id, place, turn, initial, fault): each turn's first fault of blank, duplicate and truncated, or NULL.

    A duplicate has the role and text of an earlier turn of its conversation.  NULL role
    or text counts as empty.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = placed.select("conv_id", "place", "turn", F.substring(role, 1, 1).alias("initial"),
                         F.sha2(F.concat(F.length(role), F.lit(":"), role, text), 256).alias("said"),
                         (~text.rlike(f"[^{BLANK}]")).alias("blank"), text.rlike(rf"[.!?][{BLANK}]*\z").alias("ended"))
    first = rows.groupBy("conv_id", "said").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    fault = (F.when(F.col("blank"), "blank").when(F.col("first").isNull(), "duplicate")
             .when(~F.col("ended"), "truncated"))
    return rows.join(first, "place", "left").select("conv_id", "place", "turn", "initial", fault.alias("fault"))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Faults and cheapest repair of every conversation, and its turns with their edits.

    The first table has one row per conv_id: gaps (missing turn numbers), blank, duplicate,
    truncated, illegal (neighbours that no repaired conversation has), cost and audit, the
    initials of all edits.  The second has conv_id, place, step, edit, role and text, in
    the order of place and step; rows whose edit is D are those deleted.  Rows without a
    conv_id make one conversation, whose conv_id is NULL.
    """
    placed = place_turns(turns)
    kind = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    symbol = F.when(F.col("fault") == "truncated", F.upper(kind)).when(F.col("fault").isNotNull(), "x").otherwise(kind)
    told = turn_faults(placed).groupBy("conv_id").agg(
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        (F.max("turn") - F.min("turn") + 1).alias("span"),
        F.array_sort(F.collect_list(F.struct("place", "turn", kind.alias("kind"), symbol.alias("symbol")))).alias("rows"))

    @F.pandas_udf("illegal long, cost long, audit string, edits array<struct<place: long, edits: string, roles: string>>")
    def repaired(places: pd.Series, kinds: pd.Series, symbols: pd.Series) -> pd.DataFrame:
        made = []
        for place, kind, row in zip(places, kinds, symbols):
            cost, edits = cheapest_edits(row)
            made.append((sum(a + b not in ("su", "ua", "au") for a, b in zip(kind, kind[1:])), cost, "".join(e for e, _ in edits),
                         [{"place": p, "edits": e, "roles": r} for p, (e, r) in zip(place, edits)]))
        return pd.DataFrame(made, columns=["illegal", "cost", "audit", "edits"])

    gaps = F.coalesce(F.col("span") - F.size(F.array_distinct(F.array_compact("rows.turn"))), F.lit(0)).cast("long")
    made = materialize(told.withColumn("made", repaired("rows.place", "rows.kind", "rows.symbol")).select(
        "conv_id", gaps.alias("gaps"), "blank", "duplicate", "truncated", "made.*"), "repairs")
    steps = made.select(F.explode("edits").alias("e")).select("e.*")
    edited = placed.join(steps, "place").select("*", F.posexplode(F.regexp_extract_all("edits", F.lit("[A-Z]"), F.lit(0))).alias("step", "edit"))
    role = (F.when(F.col("edit").isin("K", "D"), F.coalesce("role", F.lit("")))
            .when(F.substr("roles", F.col("step") + 1, F.lit(1)) == "u", "user").otherwise("assistant"))
    text = F.when(F.col("edit") == "I", "").otherwise(F.coalesce("text", F.lit("")))
    return (made.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"),
            edited.select("conv_id", "place", "step", "edit", role.alias("role"), text.alias("text")))


def conversation_hashes(repaired: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256): hash of each conversation's ``role:text`` lines, joined by line feeds.

    Lines stream through the hash in order, so no conversation is held in memory; the hash
    itself needs them in one task.
    """
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for conv_id, line in zip(batch.column("conv_id").to_pylist(), batch.column("line").to_pylist()):
                if digest is not None and conv_id == current:
                    digest.update(b"\n")
                else:
                    done += [(current, digest.hexdigest())] if digest else []
                    current, digest = conv_id, hashlib.sha256()
                digest.update(line.encode())
            yield rows(done)
        yield rows([(current, digest.hexdigest())] if digest else [])

    def rows(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], kind), pa.array([h for _, h in done], pa.string())],
                                          ["conv_id", "repaired_sha256"])

    lines = repaired.where("edit <> 'D'").select("conv_id", "place", "step", F.concat("role", F.lit(":"), "text").alias("line"))
    kind = to_arrow_type(lines.schema["conv_id"].dataType)
    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step").mapInArrow(
        hashed, f"conv_id {dict(lines.dtypes)['conv_id']}, repaired_sha256 string")


def repair_digests(turns: DataFrame) -> DataFrame:
    """The first table of ``repair_conversations`` with a hash of each repaired conversation (of nothing if it is empty)."""
    found, repaired = repair_conversations(turns)
    hashes = conversation_hashes(repaired).withColumnRenamed("conv_id", "of")
    return found.join(hashes, F.col("conv_id").eqNullSafe(F.col("of")), "left").drop("of").fillna(
        hashlib.sha256().hexdigest(), ["repaired_sha256"])
