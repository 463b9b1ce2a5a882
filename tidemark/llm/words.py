"""Words of a batch of texts as codes into their distinct values."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tidemark.llm.storage import text_buffer

_BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], np.uint8)


@dataclass(frozen=True)
class Words:
    """``codes[i]`` is the place of word i in ``distinct``; text t has the words from ``first[t]`` to ``first[t + 1]``."""
    codes: np.ndarray
    distinct: pa.LargeBinaryArray
    first: np.ndarray


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words (runs of bytes other than space and 0x09 to 0x0D) of every text; ``lower`` turns A-Z into a-z."""
    data, offsets = text_buffer(texts)
    blank = np.append(_BLANK[data], True)
    starts = ~blank[:-1]
    starts[1:] &= blank[:-2]
    inner = offsets[:-1][offsets[:-1] < len(data)]
    starts[inner] |= ~blank[inner]
    packed = data[~blank[:-1]]
    packed = _LOWER[packed] if lower else packed
    at = np.flatnonzero(starts)
    kept = np.cumsum(~blank[:-1]) - 1  # place of each byte once blanks are gone
    bounds = np.append(kept[at], len(packed)).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(at), [None, pa.py_buffer(bounds), pa.py_buffer(packed)])
    coded = words.dictionary_encode()
    return Words(coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary,
                 np.searchsorted(at, offsets))


def per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of a value per word over each text."""
    sums = np.concatenate([np.zeros(1, values.dtype if values.dtype.kind == "f" else np.int64), np.cumsum(values)])
    return sums[first[1:]] - sums[first[:-1]]
