"""Byte-pair tokens of whole batches of texts."""

from __future__ import annotations

import base64
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken

from tidemark.llm.storage import text_buffer

#: Pre-tokenisation pattern of the byte-level vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_encoding(ranks: str) -> tiktoken.Encoding:
    """Encoding from the text of a rank file: a base64 token and its id per line."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})


@cache
def token_widths(encoding: tiktoken.Encoding) -> np.ndarray:
    """Bytes in each token, by id."""
    return np.array([len(t) for t in encoding.decode_tokens_bytes(range(encoding.max_token_value + 1))], np.int64)


def _solid(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the byte at each position surely ends a character that isn't white space: ASCII or a Latin-1 letter."""
    byte = data[at]
    return ((byte > 0x20) & (byte < 0x7F)) | ((byte >= 0x80) & (data[np.maximum(at - 1, 0)] == 0xC3))


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Offsets that cut every text into pieces which tokenise alike alone and in place.

    No token spans from a character that isn't white space to a space or line feed, so
    each such change starts a piece.
    """
    blanks = np.flatnonzero((data == 0x20) | (data == 0x0A))
    blanks = blanks[blanks > 0]
    starts = np.zeros(len(data), bool)
    starts[blanks[_solid(data, blanks - 1)]] = True
    starts[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    return np.flatnonzero(starts)


def encode_pieces(pieces: pa.LargeBinaryArray, encoding: tiktoken.Encoding) -> tuple[np.ndarray, np.ndarray]:
    """Ids of distinct pieces, end to end, and each one's number of ids.

    Pieces that start with a blank and end solid can stand in one long text, which is
    encoded at once; the lengths of its tokens tell where each piece ends.
    """
    offsets = np.frombuffer(pieces.buffers()[1], np.int64)[:len(pieces) + 1]
    data = np.frombuffer(pieces.buffers()[2], np.uint8)
    joins = np.isin(data[offsets[:-1]], (0x20, 0x0A)) & _solid(data, offsets[1:] - 1)
    together, alone = np.flatnonzero(joins), np.flatnonzero(~joins)
    line = pieces.take(pa.array(together))
    ids = encoding.encode_to_numpy(b"".join(line.to_pylist()).decode("utf-8", "replace"), disallowed_special=())
    widths = token_widths(encoding)
    ends = np.cumsum(offsets[together + 1] - offsets[together])
    counts = np.zeros(len(pieces) + 1, np.int64)
    counts[together] = np.diff(np.searchsorted(np.cumsum(widths[ids]), ends) + 1, prepend=0)
    others = [encoding.encode_ordinary(piece.decode("utf-8", "replace")) for piece in pieces.take(pa.array(alone)).to_pylist()]
    counts[alone] = [len(o) for o in others]
    firsts = np.zeros(len(pieces), np.int64)
    order = np.concatenate([together, alone])
    firsts[order] = np.cumsum(counts[order]) - counts[order]
    return np.concatenate([ids, np.array([i for o in others for i in o], np.uint32)]), np.stack([firsts, counts[:-1]])


def token_ids(texts: pa.Array, encoding: tiktoken.Encoding, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts, each followed by the id ``end``, and the offsets between texts.

    Words repeat, so every distinct piece of the batch is encoded once.  Strings that
    look like special tokens are ordinary text.
    """
    data, offsets = text_buffer(texts)
    starts = word_starts(data, offsets)
    bounds = np.append(starts, len(data)).astype(np.int64)
    coded = pa.Array.from_buffers(pa.large_binary(), len(starts),
                                  [None, pa.py_buffer(bounds), pa.py_buffer(data)]).dictionary_encode()
    table, (firsts, counts) = encode_pieces(coded.dictionary, encoding)
    # The end id closes every text: one more piece after the text's last one.
    firsts, counts, table = np.append(firsts, len(table)), np.append(counts, 1), np.append(table, np.uint32(end))
    text_ends = np.searchsorted(starts, offsets[1:])
    codes = np.insert(coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), text_ends, len(counts) - 1)
    counts = counts[codes]
    ends = np.cumsum(counts)
    ids = table[np.repeat(firsts[codes] - ends + counts, counts) + np.arange(counts.sum())]
    return ids, np.append(0, ends[text_ends + np.arange(len(text_ends))])
