"""Tokens per document under a sentence-piece vocabulary, looked up in two tiers.

A text is cut before spaces and line feeds into pieces that encode alike alone and in
place, since no entry of the vocabulary reaches across such a cut.  Pieces repeat, so most
need no encoding.  One pass over the corpus finds the commonest pieces; a table of their
token counts goes to every task.  A task looks its other pieces up in a cache that its
worker keeps, and encodes those that are missing there.  Texts never leave their task, and
neither table changes a count.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.storage import text_buffer, text_slices
from tidemark.llm.words import Words, per_text
from tidemark.sources.tables import read_table

_SPACE, _FEED = 0x20, 0x0A
_BLOCK = "▁"  # stands for a space inside vocabulary entries


def load_model(proto: bytes) -> sentencepiece.SentencePieceProcessor:
    """Encoder from a model file's bytes; raises if an entry reaches across the cuts made here."""
    model = sentencepiece.SentencePieceProcessor(model_proto=proto)
    entries = map(model.id_to_piece, range(model.vocab_size()))
    if any("\n" in e or _BLOCK in e.lstrip(_BLOCK) for e in entries) or len(model.encode("a  a ")) < 4:
        raise ValueError("the vocabulary joins words or drops spaces, so pieces can't be counted on their own")
    return model


def split_pieces(texts: pa.Array) -> Words:
    """Pieces of all texts (NULL: empty); each starts with a space or a line feed.

    The encoder puts a space before every text that isn't empty, and so does this.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    space, nothing = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
    led = pc.if_else(pc.equal(texts, nothing), texts, pc.binary_join_element_wise(space, texts, nothing))
    data, offsets = text_buffer(led)
    before = np.concatenate([np.zeros(1, np.uint8), data[:-1]])
    # 0x81 may end the character that stands for a space; not cutting there is always right.
    starts = (data == _FEED) | ((data == _SPACE) & (before != _SPACE) & (before != 0x81))
    starts[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    at = np.flatnonzero(starts)
    bounds = np.append(at, len(data)).astype(np.int64)
    coded = pa.Array.from_buffers(pa.large_binary(), len(at), [None, pa.py_buffer(bounds), pa.py_buffer(data)]).dictionary_encode()
    return Words(coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary, np.searchsorted(at, offsets))


def piece_lengths(pieces: list[bytes], model: sentencepiece.SentencePieceProcessor) -> list[int]:
    """Tokens of each piece in place: without the space that the encoder adds, which a piece may already have."""
    texts = [p.decode("utf-8", "replace") for p in pieces]
    coded = model.encode([t.removeprefix(" ") for t in texts], num_threads=1)
    return [len(ids) - 1 if t[0] == "\n" else max(len(ids), 1) for t, ids in zip(texts, coded)]


def common_pieces(docs: DataFrame, most: int) -> list[bytes]:
    """About the ``most`` commonest pieces of all texts.

    Every task counts its own and passes on its ``most`` commonest at most, so only these
    summaries are shuffled and the driver receives ``most`` rows.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for part in text_slices(batches):
            pieces = split_pieces(part.column("text"))
            uses = np.bincount(pieces.codes, minlength=len(pieces.distinct))
            top = np.argsort(-uses, kind="stable")[:most]
            seen.update(dict(zip(pieces.distinct.take(pa.array(top)).to_pylist(), uses[top].tolist())))
            if len(seen) > 8 * most:
                seen = Counter(dict(seen.most_common(most)))
        chosen = seen.most_common(most)
        yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in chosen], pa.binary()),
                                          pa.array([n for _, n in chosen], pa.int64())], ["piece", "n"])

    counted = docs.select("text").mapInArrow(count, "piece binary, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    return [bytes(r.piece) for r in counted.orderBy(F.col("n").desc(), "piece").limit(most).collect()]


_known: dict[bytes, int] = {}  # a worker's cache, kept from task to task
_model: list = []  # the model bytes that the cache belongs to, and their encoder


def _worker_model(proto: bytes) -> sentencepiece.SentencePieceProcessor:
    if not _model or _model[0] != proto:
        _known.clear()
        _model[:] = [proto, load_model(proto)]
    return _model[1]


def _looked_up(pieces: list[bytes], model: sentencepiece.SentencePieceProcessor, cached: int) -> list[int]:
    """Lengths from the worker's cache, which starts anew once it holds ``cached`` pieces."""
    missing = [p for p in pieces if p not in _known]
    if len(_known) + len(missing) > cached:
        _known.clear()
        missing = pieces
    _known.update(zip(missing, piece_lengths(missing, model)))
    return [_known[p] for p in pieces]


def count_tokens(docs: DataFrame, model_path: str, frequent: int = 1 << 14, cached: int = 1 << 19) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every row of ``docs`` (doc_id, text), repeated ids and NULL ids included.

    Tokens are those of the whole text without begin or end; strings that look like
    control tokens are ordinary text.  NULL text is empty and has none.  ``frequent``
    bounds the table that goes to all tasks, ``cached`` a worker's cache; neither changes
    a count.  A task holds about 4 MB of text, or one text.
    """
    with open(model_path, "rb") as file:
        proto = file.read()
    model = load_model(proto)
    docs = docs.select("doc_id", F.col("text").cast("string"))
    common = common_pieces(docs, frequent)
    context = docs.sparkSession.sparkContext
    shared = context.broadcast((proto, common, piece_lengths(common, model)))  # a model file and ``frequent`` pieces

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        proto, common, lengths = shared.value
        model = _worker_model(proto)
        table, lengths = pa.array(common, pa.large_binary()), np.array([*lengths, 0], np.int64)
        for part in text_slices(batches):
            pieces = split_pieces(part.column("text"))
            place = pc.index_in(pieces.distinct, value_set=table).fill_null(len(common)).to_numpy(zero_copy_only=False)
            sizes, rare = lengths[place], np.flatnonzero(place == len(common))
            sizes[rare] = _looked_up(pieces.distinct.take(pa.array(rare)).to_pylist(), model, cached)
            _, offsets = text_buffer(part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(offsets)), pa.array(per_text(sizes[pieces.codes], pieces.first))],
                ["doc_id", "n_bytes", "n_tokens"])

    return docs.mapInArrow(count, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long")


def token_report(spark: SparkSession, data_dir: str, model_path: str | None = None, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a context of ``limit`` tokens."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_table(spark, data_dir, "documents"), path).withColumn("over_limit", F.col("n_tokens") > limit)
