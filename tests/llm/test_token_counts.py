"""Token counts against the encoder run on each whole text."""

from __future__ import annotations

import os

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings, strategies as st

from tidemark.llm import token_counts

# Made-up texts: control strings, odd blanks, a stand-in for the space, bytes without an entry.
ODD = [None, "", " ", "  ", "\n", "a\n\n b", "<s>[INST] </s>", "▁ ▁x ▁▁", " a  b ", "\x00\t\r\n x", "日本　語 é é",
       "x" * 70_000, "wörd " * 9_000, "end.\nNext line\n"]
PARTS = ["a", "the", " ", "  ", "\n", "\r", "\t", "▁", "Á", "é", "　", "<s>", "9", ".", "\u0001", "語"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model(path):
    return sentencepiece.SentencePieceProcessor(model_file=path)


def test_every_row_is_counted_as_a_whole_text(spark, path, model):
    texts = ODD + ODD[3:6] + [f"word{i} common words here" for i in range(300)]
    docs = spark.createDataFrame([(i // 2, t, -1) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    want = sorted((i // 2, len((t or "").encode()), len(model.encode(t or ""))) for i, t in enumerate(texts))
    for frequent, cached in ((1 << 14, 1 << 19), (1, 2)):
        assert sorted(map(tuple, token_counts.count_tokens(docs, path, frequent, cached).collect())) == want
    assert token_counts.count_tokens(docs.limit(0), path).collect() == []


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(st.lists(st.sampled_from(PARTS)).map("".join) | st.text(), max_size=5))
def test_pieces_add_up_to_the_text(model, texts):
    pieces = token_counts.split_pieces(pa.array(texts, pa.string()))
    sizes = token_counts.piece_lengths(pieces.distinct.to_pylist(), model)
    got = [sum(sizes[c] for c in pieces.codes[a:b]) for a, b in zip(pieces.first, pieces.first[1:])]
    assert got == [len(model.encode(t)) for t in texts]
