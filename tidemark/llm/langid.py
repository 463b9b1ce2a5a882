"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads a window of bytes from both ends and labels every position;
a document's probabilities are the mean over all its positions.  It is trained
in numpy by backpropagation through time on windows from a bounded number of
documents per language, and labels whole texts window by window inside tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import fold, text_buffer
from tidemark.sources.tables import read_table

UNKNOWN = "und"


class GatedLayer:
    """One direction of the network; arrays are (units, windows) so that each gate is contiguous."""

    def __init__(self, hidden: int, rng: np.random.Generator):
        self.input = rng.normal(0, 0.3, (3 * hidden, 256)).astype(np.float32)  # update, reset, candidate
        self.state = rng.normal(0, 0.3, (3 * hidden, hidden)).astype(np.float32)

    @property
    def hidden(self) -> int:
        return self.state.shape[1]

    def step(self, column: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
        """State after one byte of every window, and what the way back needs."""
        n = self.hidden
        x, s = self.input.take(column, axis=1), self.state @ h
        gates = x[:2 * n]
        gates += s[:2 * n]
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        update, reset = gates[:n], gates[n:]
        new = x[2 * n:]
        new += reset * s[2 * n:]
        np.tanh(new, out=new)
        return new + update * (h - new), h, update, reset, new, s[2 * n:]

    def back(self, columns: np.ndarray, steps: list[tuple], grads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of both weight matrices from those of every state (time, units, windows)."""
        d_state, d_inputs, dh = np.zeros_like(self.state), [], np.zeros_like(grads[0])
        for (_, h, update, reset, new, s), grad in zip(reversed(steps), grads[::-1]):
            dh = dh + grad
            d_new = dh * (1 - update) * (1 - new * new)
            d_update = dh * (h - new) * update * (1 - update)
            d_reset = d_new * s * reset * (1 - reset)
            d_s = np.concatenate([d_update, d_reset, d_new * reset])
            d_inputs.append(np.concatenate([d_update, d_reset, d_new]))
            d_state += d_s @ h.T
            dh = dh * update + self.state.T @ d_s
        hot = np.zeros((256, columns.size), np.float32)
        hot[columns[::-1].reshape(-1), np.arange(columns.size)] = 1
        return np.concatenate(d_inputs, axis=1) @ hot.T, d_state


class ByteTagger:
    """Labels every byte of a window with language probabilities."""

    def __init__(self, languages: list[str], hidden: int = 8, window: int = 128, seed: int = 42):
        rng = np.random.default_rng(seed)
        self.languages, self.window = languages, window
        self.forward, self.backward = GatedLayer(hidden, rng), GatedLayer(hidden, rng)
        self.out = rng.normal(0, 0.3, (len(languages), 2 * hidden)).astype(np.float32)
        self.bias = np.zeros((len(languages), 1), np.float32)

    def _run(self, columns: np.ndarray) -> tuple[list[tuple], list[tuple]]:
        zero = np.zeros((self.forward.hidden, columns.shape[1]), np.float32)
        ahead, behind, h = [], [], zero
        for column in columns:
            ahead.append(self.forward.step(column, h))
            h = ahead[-1][0]
        h = zero
        for column in columns[::-1]:
            behind.append(self.backward.step(column, h))
            h = behind[-1][0]
        return ahead, behind

    def fit(self, windows: np.ndarray, labels: np.ndarray, steps: int = 400, batch: int = 256, rate: float = 0.01) -> None:
        """Adam on the mean cross-entropy of all positions; ``windows`` is (examples, bytes), labels are indices."""
        rng = np.random.default_rng(0)
        weights = [self.forward.input, self.forward.state, self.backward.input, self.backward.state, self.out, self.bias]
        first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        n = self.forward.hidden
        for t in range(1, steps + 1):
            pick = rng.integers(0, len(windows), batch)
            columns, want = np.ascontiguousarray(windows[pick].T), labels[pick]
            ahead, behind = self._run(columns)
            states = np.stack([np.concatenate([a[0], b[0]]) for a, b in zip(ahead, behind[::-1])])
            scores = self.out @ states + self.bias
            errors = np.exp(scores - scores.max(1, keepdims=True))
            errors /= errors.sum(1, keepdims=True)
            errors[:, want, np.arange(batch)] -= 1
            errors /= columns.size
            d_states = self.out.T @ errors
            grads = [*self.forward.back(columns, ahead, d_states[:, :n]),
                     *self.backward.back(columns[::-1], behind, d_states[::-1, n:]),
                     np.einsum("tcb,thb->ch", errors, states, optimize=True), errors.sum((0, 2))[:, None]]
            for w, g, m, v in zip(weights, grads, first, second):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= rate * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.99 ** t)) + 1e-7)

    def window_sums(self, columns: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Summed probabilities of the real positions of each window: (windows, languages)."""
        n, (size, lanes) = self.forward.hidden, columns.shape
        scores = np.empty((size, len(self.languages), lanes), np.float32)
        h = np.zeros((n, lanes), np.float32)
        for t in range(size):
            h = self.forward.step(columns[t], h)[0]
            np.matmul(self.out[:, :n], h, out=scores[t])
        h = np.zeros((n, lanes), np.float32)
        total = np.zeros((len(self.languages), lanes), np.float32)
        for t in reversed(range(size)):
            # Padding stands behind the text: it must not reach the states that read backwards.
            h = self.backward.step(columns[t], h)[0] * (t < lengths)
            p = np.exp(np.clip(scores[t] + self.out[:, n:] @ h + self.bias, -30, 30))
            total += p * ((t < lengths) / p.sum(0))
        return total.T

    def probabilities(self, data: np.ndarray, offsets: np.ndarray, lanes: int = 4096) -> np.ndarray:
        """Mean probabilities over all bytes of each text (texts, languages); zeros for an empty one."""
        sizes = np.diff(offsets)
        counts = -(-sizes // self.window)
        text = np.repeat(np.arange(len(sizes)), counts)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
        starts = offsets[text] + nth * self.window
        lengths = np.minimum(self.window, offsets[text + 1] - starts)
        sums = np.zeros((len(sizes), len(self.languages)))
        padded = np.append(data, np.zeros(self.window, np.uint8))
        for at in range(0, len(text), lanes):
            part = slice(at, at + lanes)
            columns = padded[np.arange(self.window)[:, None] + starts[part]]
            np.add.at(sums, text[part], self.window_sums(columns, lengths[part]))
        return sums / np.maximum(sizes, 1)[:, None]


def train_tagger(docs: DataFrame, per_language: int = 500, span: int = 512, **options) -> ByteTagger | None:
    """Fit on ``span`` characters from a seeded place in at most ``per_language`` documents of each language.

    ``docs`` needs doc_id, text and lang; rows without lang or letters are left out, and
    None is returned if none remain.
    """
    draw = F.xxhash64("doc_id", F.lit(7))
    start = F.pmod(draw, F.greatest(F.length("text") - span, F.lit(1))).cast("int") + 1
    sample = (
        docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
        .select("doc_id", "lang", F.substring("text", start, F.lit(span)).alias("part"), draw.alias("draw"))
        .withColumn("nth", F.row_number().over(Window.partitionBy("lang").orderBy("draw", "doc_id", "part")))
        .where(F.col("nth") <= per_language).orderBy("lang", "nth").toPandas()
    )
    if sample.empty:
        return None
    languages = sorted(sample["lang"].unique())
    tagger = ByteTagger(languages, **options)
    windows, labels = [], []
    for part, lang in zip(sample["part"], sample["lang"]):
        data = np.frombuffer(part.encode("utf-8", "replace"), np.uint8)
        data = np.resize(data, max(len(data), tagger.window))
        for at in range(0, len(data) - tagger.window + 1, tagger.window):
            windows.append(data[at:at + tagger.window])
            labels.append(languages.index(lang))
    # Languages weigh alike whatever their share.
    labels = np.array(labels)
    order = np.concatenate([np.resize(np.flatnonzero(labels == k), np.bincount(labels).max()) for k in range(len(languages))])
    tagger.fit(np.stack(windows)[order], labels[order])
    return tagger


def identify(text: str, tagger: ByteTagger | None) -> Column:
    """Column (lang_pred, score) of a text column: the language with the highest mean probability.

    NULL texts and texts without a letter, and all texts without a tagger, are ``und`` with score 0.
    """
    if tagger is None:
        return F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))

    @F.arrow_udf("lang_pred string, score double")
    def label(texts: pa.Array) -> pa.Array:
        p = tagger.probabilities(*text_buffer(texts))
        best = p.argmax(1)
        return pa.StructArray.from_arrays(
            [pa.array([tagger.languages[b] for b in best], pa.string()), pa.array(np.minimum(p.max(1), 1), pa.float64())],
            ["lang_pred", "score"])

    found = label.asNondeterministic()(F.coalesce(F.col(text), F.lit("")))
    unknown = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return F.when(F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)), found).otherwise(unknown)


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of them, marked held_out, is kept from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = fold("doc_id", 5) == 0
    tagger = train_tagger(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), identify("text", tagger).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")
