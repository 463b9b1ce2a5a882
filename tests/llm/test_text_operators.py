"""Text operators against brute force, exact round trips and held-out rows, odd rows included."""

from __future__ import annotations

import contextlib
import io
import os
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, strategies as st
from pyspark.sql import functions as F

import corpus_pipeline
from tidemark.llm import langid, mixing, packing, reply_trees, simhash, suffix_tree, tokens, toxicity, wrappers
from tidemark.llm.components import components
from tidemark.llm.storage import text_slices
from tidemark.llm.words import split_words

DOCS = "doc_id long, text string, lang string, source string, size string"
ODD = [None, "", " \n ", "a", "one two", "x" * 50_000, "Käse  überall　hier   <|endoftext|>\n\n  end "]


def docs(spark, texts, source="s"):
    return spark.createDataFrame([(i, t, "en", source, "clash") for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


# ---------------------------------------------------------------- chat formatting

@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "a\nb", "<s>"]),
                          st.text() | st.lists(st.sampled_from([*reply_trees.CONTROLS, "\\", "<", "["])).map("".join))))
def test_formatted_turns_read_back(turns):
    made = reply_trees.format_turns(turns)
    assert reply_trees.read_turns(made.text) == turns
    assert [reply_trees.unescape(made.text[s:s + n]) for s, n in made.loss] == [t for r, t in turns if r == "assistant"]


def test_best_branch_of_a_reply_tree(spark):
    rows = [("t", 1, None, "user", "q", 0.0), ("t", 2, 1, "assistant", "bad", 1.0), ("t", 3, 1, "assistant", "good", 5.0),
            ("t", 4, 3, "user", None, 1.0), ("t", 4, 3, "user", None, 1.0), ("t", 8, 9, "user", "cycle", 9.0),
            ("t", 9, 8, "user", "cycle", 9.0), ("u", 7, 99, "user", "orphan", None)]  # made-up messages
    messages = spark.createDataFrame(rows, "tree_id string, message_id long, parent_id long, role string, text string, score double")
    got = {(r.tree_id, r.branch): reply_trees.read_turns(r.formatted)
           for r in reply_trees.format_conversations(messages, branches=2).collect()}
    assert got == {("t", 1): [("user", "q"), ("assistant", "good"), ("user", "")],
                   ("t", 2): [("user", "q"), ("assistant", "bad")], ("u", 1): [("user", "orphan")]}


# ---------------------------------------------------------------- packing

def test_packed_ids_are_whole(spark, ranks):
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(ranks.replace(".tiktoken", ".json"))
    plain.encode_special_tokens = True
    texts = ODD + ["word " * n for n in range(1, 2000, 97)]
    rows = packing.pack_documents(docs(spark, texts), ranks).collect()
    for i, text in enumerate(texts):
        ids = b"".join(bytes(r.ids) for r in sorted(rows, key=lambda r: r.start) if r.doc_id == i)
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text or "", add_special_tokens=False).ids + [0]
    held: dict[int, list] = {}
    for r in rows:
        held.setdefault(r.sequence_id, []).append((r.offset, r.length, r.padded_length))
    for pieces in held.values():
        ends = np.cumsum([n for _, n, _ in sorted(pieces)])
        assert [o for o, _, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= pieces[0][2] <= 1024 and len(pieces) <= 64


def test_large_batches_are_packed_in_parts(ranks):
    texts = [f"text {i} " + "some words " * 20_000 for i in range(50)]  # 11 MB in one batch
    batch = pa.RecordBatch.from_arrays([pa.array(range(50)), pa.array(texts), pa.array([0] * 50)], ["doc_id", "text", "loss_from"])
    schema = pa.schema([(c.split()[0], pa.binary() if c.endswith("binary") else pa.int64()) for c in packing.PIECES.split(", ")])
    with open(ranks, encoding="ascii") as lines:
        encoding = tokens.load_encoding(lines.read())
    made = list(packing.pack_batches(iter([batch]), encoding, packing.Packer(packing.Limits(), True, 0), 0, schema))
    assert len(made) == 4 and max(len(set(m["doc_id"].to_pylist())) for m in made[:-1]) < 25
    assert sum(sum(m["length"].to_pylist()) for m in made) == sum(len(encoding.encode_ordinary(t)) + 1 for t in texts)


def test_limits_hold_without_cutting():
    packer = packing.Packer(packing.Limits(100, 3, 30), cut=False, first_sequence=0)
    rng = np.random.default_rng(1)
    for i in range(500):
        size = int(rng.integers(1, 60))
        packer.add(i, np.arange(size), loss_from=max(0, size - int(rng.integers(0, 25))))
    packer.finish()
    sums: dict[int, np.ndarray] = {}
    for r in packer.rows:
        sums[r[6]] = sums.get(r[6], np.zeros(3)) + (r[2], 1, r[4])
    assert sorted(r[0] for r in packer.rows) == list(range(500))
    assert all((s <= (100, 3, 30)).all() for s in sums.values())


# ---------------------------------------------------------------- SimHash, components

def test_near_duplicates_match_brute_force(spark):
    rng = np.random.default_rng(5)
    base = [" ".join(f"w{x}" for x in rng.integers(0, 5000, 400)) for _ in range(12)]
    texts = base + [t.replace(t.split()[9], "changed") for t in base] + ODD + ODD
    got = {r.doc_id: r for r in simhash.near_duplicates(docs(spark, texts)).collect()}
    prints = [simhash.simhash(t, 3) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3:
                    root[i] = root[j] = min(root[i], root[j])
    assert [got[i].component_id for i in range(len(texts))] == root
    assert simhash.near_duplicates(docs(spark, [])).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.range(300).selectExpr("(id * 7) % 301 AS a", "((id + 1) * 7) % 301 AS b")
    assert {r.root for r in components(links).collect()} == {0}


# ---------------------------------------------------------------- mixing

def test_apportionment_matches_seat_by_seat(spark):
    weights = {"a": 53.0, "b": 24.0, "c": 23.0, "d": 0.0, None: 7.0}
    for seats in (0, 1, 7, 100):
        won = dict.fromkeys(weights, 0)
        for _ in range(seats):
            won[max(weights, key=lambda p: (weights[p] / (2 * won[p] + 1), p is not None, -ord(p or "z")))] += 1
        rows = spark.createDataFrame([(p, w, seats) for p, w in weights.items()], "party string, weight double, seats long")
        got = mixing.sainte_lague(rows, [], ["party"], "weight", "seats", "won").collect()
        assert {r.party: r.won for r in got} == won


def test_mix_comes_near_its_targets(spark):
    rows = docs(spark, ["w " * n for n in range(300)], "a").union(docs(spark, ODD + ["v " * 900], None))
    mixed = mixing.mix_sources(rows, mixing.word_count("text"), block_words=8).collect()
    assert len(mixed) == 300 + len(ODD) + 1 and all(0 <= r.taken <= 2 * r.size for r in mixed)
    for source in ("a", None):
        part = [r for r in mixed if r.doc.source == source]
        assert abs(sum(r.taken for r in part) - part[0].target) <= 8
    kept = mixing.mixed_documents(rows, block_words=8)
    assert kept.columns == rows.columns
    assert kept.select(F.sum(mixing.word_count("text"))).first()[0] == sum(r.taken for r in mixed)


def test_small_sources_reach_their_targets_in_many_shards(spark):
    rows = docs(spark, ["w " * (20 + i % 30) for i in range(90)], "small").union(docs(spark, ["v " * 40] * 900, "large"))
    mixed = mixing.mix_sources(rows, mixing.word_count("text"), weights=(1, 5), shard_rows=2).collect()
    for source in ("small", "large"):
        part = [r for r in mixed if r.doc.source == source]
        assert abs(sum(r.taken for r in part) - part[0].target) <= 32 and all(r.taken <= 2 * r.size for r in part)


# ---------------------------------------------------------------- models

def test_language_of_held_out_texts(spark):
    rng = np.random.default_rng(3)
    letters = {"xx": "abcde ", "yy": "vwxyz "}
    rows = [(i, "".join(rng.choice(list(letters[lang]), 300)), lang, "s", "") for i in range(120) for lang in [("xx", "yy")[i % 2]]]
    frame = spark.createDataFrame(rows, DOCS)
    tagger = langid.train_tagger(frame.where("doc_id < 80"))
    found = frame.where("doc_id >= 80").select("lang", langid.identify("text", tagger).alias("f")).collect()
    assert all(r.lang == r.f.lang_pred and 0.5 < r.f.score <= 1 for r in found)
    odd = docs(spark, [None, "", "12 !"]).select(langid.identify("text", tagger).alias("f")).collect()
    assert {(r.f.lang_pred, r.f.score) for r in odd} == {("und", 0.0)}
    assert langid.train_tagger(docs(spark, [None, ""])) is None


def test_toxicity_of_held_out_texts(spark):
    rng = np.random.default_rng(4)
    words = [f"{a}{b}" for a in ("ta", "lo", "mi", "re", "su") for b in ("ka", "no", "pel", "dar", "vin")]
    def text(i):  # made-up insults every third time
        line = list(rng.choice(words, 60))
        return " ".join(line + ["you", "idiot", "you", "worthless", "moron"] * (i % 3 == 0))
    frame = docs(spark, [text(i) for i in range(360)] + [None, ""])
    labels = spark.range(240).selectExpr("id AS doc_id", "int(id % 3 = 0) AS toxic")
    scores = {r.doc.doc_id: r.score for r in toxicity.train_toxicity(frame, labels).score(frame).collect()}
    assert len(scores) == 362 and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] >= 0.7) == (i % 3 == 0) for i in range(240, 360))
    assert toxicity.train_toxicity(frame, labels.limit(0)).score(frame).agg(F.max("score")).first()[0] == 0


def test_suffix_tree_is_a_distribution(spark):
    frame = docs(spark, ["a b c", "A b  c", "a b d", "x b e", "x b e", None, "b"] * 3 + ["rare b c"])
    counts = suffix_tree.materialize(suffix_tree.word_counts(frame), "words")
    tree = suffix_tree.train_tree(frame, counts, divergence=0.0)
    held = {r.code: r for r in tree.sequences.collect()}
    longest, before, _ = suffix_tree.text_sequences(pa.array(["a b c"]))
    assert longest[suffix_tree.DEPTH][before == suffix_tree.DEPTH][0] in held
    n = {r.word.decode(): r.n for r in counts.collect()}
    known = [w for w in n if w != "\n"]

    def chance(before):
        """Probabilities of every known word, an unknown one and the end after the words ``before``."""
        found = {}
        for word in [*known, "unseen", "\n"]:
            codes, places, _ = suffix_tree.text_sequences(pa.array([" ".join([*before, word])]))
            at = len(before) + 1
            gain = sum(held[c[at]].gain for k, c in enumerate(codes) if places[at] >= k and c[at] in held)
            gain += sum(held[c[at - 1]].backoff for k, c in enumerate(codes[:-1]) if places[at - 1] >= k and c[at - 1] in held)
            found[word] = (n.get(word, 0) + 1) / (tree.total + tree.distinct + 1) * 10.0 ** gain
        return found

    for before in [], ["a"], ["b"], ["a", "b"], ["x", "b"], ["rare", "b"], ["unseen"], ["x", "b", "e"]:
        assert np.isclose(sum(chance(before).values()), 1), before
    assert chance(["a", "b"])["c"] > chance(["b"])["c"] > chance(["x", "b"])["c"]
    assert np.isclose(chance(["rare", "b"])["c"], chance(["unseen", "b"])["c"])


def test_suffix_tree_keeps_rare_sequences_of_a_large_corpus(spark):
    filler = " ".join(f"w{i % 1000}" for i in range(100_000))
    frame = docs(spark, [filler] * 20 + ["w1 w700 w3"] * 3)  # 3 uses among two million words
    counts = suffix_tree.materialize(suffix_tree.word_counts(frame), "words")
    held = {r.code: r.n for r in suffix_tree.train_tree(frame, counts).sequences.collect()}
    codes, _, _ = suffix_tree.text_sequences(pa.array(["w1 w700 w3"]))
    assert [held.get(codes[k][3]) for k in (1, 2, 3)] == [3, 3, 3]


def test_suffix_tree_deals_sequences_before_grouping(spark):
    texts, words = spark.createDataFrame([("a b a b",)], "text string"), spark.createDataFrame([(1,)], "code long")
    planned = SimpleNamespace(write=lambda table, name: table)
    shown = io.StringIO()
    with contextlib.redirect_stdout(shown):
        suffix_tree.sequence_counts(texts, words, 1, 2, planned).explain()
    before, dealt, after = shown.getvalue().partition("Exchange hashpartitioning(context")
    assert "HashAggregate" in before and dealt and "HashAggregate" not in after


def test_suffix_tree_leaves_little_on_disk(spark, tmp_path, monkeypatch):
    rng = np.random.default_rng(3)
    frame = docs(spark, [" ".join(f"w{w}" for w in rng.zipf(1.3, 400) % 5000) for _ in range(300)])  # made-up words
    counts = suffix_tree.materialize(suffix_tree.word_counts(frame), "words")
    monkeypatch.setattr("tidemark.workspace.shared_root", lambda spark: str(tmp_path))

    def size():
        return sum(f.stat().st_size for f in tmp_path.rglob("*.parquet"))

    tree = suffix_tree.train_tree(frame, counts)
    held = sum(os.path.getsize(f.removeprefix("file://")) for f in tree.sequences.inputFiles())
    assert size() < 1.2 * held  # the tables it was made from are empty
    assert suffix_tree.text_scores(frame, tree, in_place=10).count() == 300
    assert size() < 1.4 * held


def test_suffix_tree_beats_its_root_on_held_out_texts(spark):
    rng = np.random.default_rng(1)
    follow = rng.integers(0, 200, (200, 3))  # made-up language: each word has three successors
    def text():
        words = [int(rng.integers(200))]
        while len(words) < 60:
            words.append(int(follow[words[-1], rng.integers(3)]))
        return " ".join(f"w{w}" for w in words)
    frame = docs(spark, [text() for _ in range(300)])
    training = frame.where("doc_id < 250")
    counts = suffix_tree.materialize(suffix_tree.word_counts(training), "words")
    rows = suffix_tree.text_scores(frame, suffix_tree.train_tree(training, counts)).where("doc_id >= 250").collect()
    assert len(rows) == 50 and all(r.score > r.base_score + 30 for r in rows)


def test_split_words_like_bytes_split():
    words = split_words(pa.array(ODD), lower=True)
    distinct = words.distinct.to_pylist()
    got = [[distinct[c] for c in words.codes[a:b]] for a, b in zip(words.first[:-1], words.first[1:])]
    assert got == [(t or "").encode().lower().split() for t in ODD]


@pytest.mark.parametrize("size", [1, 4, 100_000])
def test_text_slices_keep_every_row(size):
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(ODD))), pa.array(ODD)], ["doc_id", "text"])
    parts = list(text_slices([batch, batch.slice(2), batch.slice(0, 0)], size=size))
    assert sum((p["doc_id"].to_pylist() for p in parts), []) == [*range(len(ODD)), *range(2, len(ODD))]


@pytest.mark.parametrize("least, in_place", [(2, 500_000), (2, 0), (2, 4), (5, 500_000)])
def test_root_scores(spark, least, in_place):
    frame = docs(spark, ODD + ["one one three"])
    training = frame.where("doc_id < 6")
    counts = suffix_tree.materialize(suffix_tree.word_counts(training), "words")
    got = {r.doc_id: r for r in suffix_tree.text_scores(frame, suffix_tree.train_tree(training, counts, least), in_place).collect()}
    seen = [w for t in ODD[:6] for w in [*(t or "").lower().split(), "\n"]]
    last = ["one", "one", "three", "\n"]
    want = sum(np.log10((seen.count(w) + 1) / (len(seen) + len(set(seen)) + 1)) for w in last)
    assert np.isclose(got[7].base_score, want) and (got[7].n_tokens, got[7].n_known) == (4, 3)
    assert got[0].score == got[1].score == got[2].score < 0


def test_tree_without_training_texts(spark):
    frame = docs(spark, ODD)
    counts = suffix_tree.materialize(suffix_tree.word_counts(frame.limit(0)), "words")
    rows = suffix_tree.text_scores(frame, suffix_tree.train_tree(frame.limit(0), counts)).collect()
    assert len(rows) == len(ODD) and all(r.score == r.base_score == 0 and r.n_known == 0 for r in rows)


# ---------------------------------------------------------------- pages

def test_page_text_by_wrapper(spark):
    def page(body, tail="</html>"):
        return f"<html><head><title>t</title></head><body><nav><ul><li>menu</li><li>menu</li></ul></nav>{body}<footer>foot</footer>{tail}"
    html = [page(f"<article><h1>T{i}</h1>" + "<p>one &amp; <b>two</b>\n three</p>" * (i % 4 + 1) + "</article>") for i in range(8)]
    html += [None, "", "plain &lt;text", "<p unclosed", page("<article><p>a</p></article><div class='comments'><p>reply</p></div>", "")]
    rows = spark.createDataFrame([(i, "http://h.example/x", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in wrappers.extract_text(rows).collect()}
    assert all(got[i] == "\n".join([f"T{i}"] + ["one & two three"] * (i % 4 + 1)) for i in range(8))
    assert [got[i] for i in (8, 9, 10, 12)] == ["", "", "plain <text", "a"] and isinstance(got[11], str)


@pytest.mark.parametrize("page", [
    "<body class='has-sidebar'><article><p>text</p></article></body>",
    "<body class='sidebar'><p>text</p></body>",
    "<body><div id='page' class='no-sidebar'><p>text</p></div><div class='site-footer'>foot</div></body>",
    "<body><form><div class='widget'><main><div class='banner'><article><p>text</p></article></div></main></div></form></body>",
    "<body><main><p>text</p></main><aside><article>teaser</article></aside><div class='related'><article>more</article></div></body>",
    "<body><article><p>text</p></article><div id='comments'><article class='comment-body'>answer</article></div></body>",
])
def test_elements_around_the_article_are_no_frame(page):
    assert wrappers.main_text(wrappers.page_slots(page)[1], "") == "text"


@pytest.mark.parametrize("page", [
    "<head><meta charset=utf-8><title>t</title><script>'<div>'</script><body><p>text</p>",
    "<head><title>t</title><link rel=icon><p>text</p>",
    "<p><svg class='icon'/>text</p><svg><title>t</title><path d='M0'/></svg>",
    "<p><svg viewBox='0 0 1 1'>text</p>",
    "<button><p>text</p><button>press</button><select><option>one</select>",
    "<p>text</p><script>var unclosed = '<p>code</p>'",
])
def test_missing_end_tags_hide_no_text(page):
    assert wrappers.main_text(wrappers.page_slots(page)[1], "") == "text"


def test_unlabelled_documents_stay(spark):
    frame = docs(spark, ["one two", None, "12 !", "Käse"]).withColumn("lang", F.lit(None).cast("string"))
    assert sorted(r.text for r in corpus_pipeline.drop_unidentified(spark, frame, "").collect()) == ["Käse", "one two"]


def test_missing_and_shared_ids_lose_no_document(spark):
    texts = [" ".join(f"{name}{i}" for i in range(200)) for name in ("red", "green", "blue")]
    rows = [(None, texts[0]), (7, texts[1]), (7, texts[2]), (9, texts[2]), (7, texts[2])]
    frame = spark.createDataFrame([(i, t, "en", "s", "clash") for i, t in rows], DOCS)
    kept = corpus_pipeline.drop_near_duplicates(spark, frame, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted((i or 0, t) for i, t in rows[:3])


def test_prompts_bear_no_loss(spark, ranks):
    frame = docs(spark, ["word " * 20] * 30).withColumn("prompt", F.lit(15)).coalesce(1)
    rows = packing.pack_documents(frame, ranks, packing.Limits(100, 3, 30), loss_from="prompt").collect()
    assert sum(r.loss_tokens for r in rows) == sum(r.doc_tokens - 15 for r in rows if r.start == 0)
    sums: dict[int, int] = {}
    for r in rows:
        sums[r.sequence_id] = sums.get(r.sequence_id, 0) + r.loss_tokens
    assert max(sums.values()) <= 30 and len(sums) < sum(r.length for r in rows) / 30  # fewer than if prompts counted


def test_rows_that_share_an_id_are_scored_alone(spark):
    texts = ["a b c d", "a b", None, "c d a b", "a b c d", "x"] * 3
    frame = docs(spark, texts)
    tree = suffix_tree.train_tree(frame, suffix_tree.materialize(suffix_tree.word_counts(frame), "words"))
    alone = {r.doc_id: tuple(r)[1:] for r in suffix_tree.text_scores(frame, tree).collect()}
    for in_place in (0, 500_000):
        shared = suffix_tree.text_scores(frame.withColumn("doc_id", F.when(F.col("doc_id") % 2 == 0, 7)), tree, in_place).collect()
        assert sorted(np.round(tuple(r)[1:], 9).tolist() for r in shared) == sorted(np.round(v, 9).tolist() for v in alone.values())
