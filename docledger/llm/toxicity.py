"""Toxicity scores by a small bidirectional gated recurrent network.

Each word enters as three numbers: how much oftener toxic training texts hold
the word than others do, and the largest and the mean such figure among its
runs of four characters, which also speak for words never seen. The network
reads overlapping windows in both directions, attention pools its states, and a
text scores as its most toxic window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docledger.llm.text_arrays import ALPHANUMERIC, pieces, word_hashes, words
from docledger.sources.tables import shared_dir

WINDOW, STRIDE = 64, 32
WORD_BUCKETS, RUN_BUCKETS = 1 << 18, 1 << 18
INPUTS, HIDDEN = 3, 8
SAMPLE = 10_000
BATCH = 4096


class Features:
    """The words of a batch with their buckets and those of their four-character runs."""

    def __init__(self, column: pa.Array):
        self.found = found = words(column, ALPHANUMERIC)
        self.first = found.first
        self.word = (word_hashes(found) % np.uint64(WORD_BUCKETS)).astype(np.int64)
        padded = np.append(found.data, np.zeros(3, np.uint8)).astype(np.uint32)
        four = padded[:-3] | padded[1:-2] << 8 | padded[2:-1] << 16 | padded[3:] << 24
        self.run = ((four * np.uint32(2654435761)) >> np.uint32(14)).astype(np.int64)

    def inputs(self, by_word: np.ndarray, by_run: np.ndarray) -> np.ndarray:
        """The three inputs of every word."""
        out = np.zeros((len(self.word), INPUTS), np.float32)
        if len(self.word):
            out[:, 0] = by_word[self.word]
            runs = self.found.ends - self.found.starts - 3
            long = np.flatnonzero(runs > 0)
            edges = np.stack([self.found.starts[long], self.found.ends[long] - 3], axis=1).ravel()
            values = np.append(by_run[self.run], np.float32(0))
            if len(long):
                out[long, 1] = np.maximum.reduceat(values, edges)[::2]
                out[long, 2] = np.add.reduceat(values, edges)[::2] / runs[long]
        return out

    def presence(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The different word and run buckets of text ``k``."""
        a, b = self.first[k], self.first[k + 1]
        at = [np.arange(s, e - 3) for s, e in zip(self.found.starts[a:b].tolist(), self.found.ends[a:b].tolist(), strict=True) if e - s > 3]
        return np.unique(self.word[a:b]), np.unique(self.run[np.concatenate(at)]) if at else np.zeros(0, np.int64)


def windows(inputs: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping windows of all texts (step, window, input), which steps hold words, and each window's text."""
    sizes = np.diff(first)
    per_text = np.maximum(1, -(-np.maximum(0, sizes - (WINDOW - STRIDE)) // STRIDE))
    owner = np.repeat(np.arange(len(sizes)), per_text)
    start = first[:-1][owner] + STRIDE * (np.arange(len(owner)) - np.repeat(np.cumsum(per_text) - per_text, per_text))
    at = start[None] + np.arange(WINDOW)[:, None]
    there = at < first[1:][owner][None]
    padded = np.concatenate([inputs, np.zeros((1, INPUTS), np.float32)])
    return padded[np.where(there, at, len(inputs))], there.astype(np.float32), owner


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Network:
    """Two gated recurrent layers, one for each direction, with attention pooling."""

    def __init__(self, seed: int = 5):
        random, h = np.random.default_rng(seed), HIDDEN
        small = lambda *shape: (random.normal(size=shape) * 0.3).astype(np.float32)
        self.weights = {"attend": small(2 * h), "out": small(2 * h), "bias": np.zeros(1, np.float32)}
        for way in "fb":
            self.weights |= {f"in_{way}": small(INPUTS, 3 * h), f"again_{way}": small(h, 3 * h), f"plus_{way}": np.zeros(3 * h, np.float32)}

    def _read(self, x: np.ndarray, there: np.ndarray, way: str) -> tuple[np.ndarray, list[tuple]]:
        w_in, w_again, plus = (self.weights[f"{k}_{way}"] for k in ("in", "again", "plus"))
        h = HIDDEN
        state = np.zeros((x.shape[1], h), np.float32)
        states, kept = np.empty((*x.shape[:2], h), np.float32), []
        for t in range(len(x)) if way == "f" else range(len(x) - 1, -1, -1):
            now, again = x[t] @ w_in + plus, state @ w_again
            gates = _sigmoid(now[:, : 2 * h] + again[:, : 2 * h])
            stay, reset = gates[:, :h], gates[:, h:]
            new = np.tanh(now[:, 2 * h :] + reset * again[:, 2 * h :])
            kept.append((t, state, stay, reset, new, again[:, 2 * h :]))
            state = (stay * state + (1 - stay) * new) * there[t][:, None]
            states[t] = state
        return states, kept

    def _pooled(self, states: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pull = np.exp(np.clip(states @ self.weights["attend"], -30, 30)) * there
        share = pull / np.maximum(pull.sum(axis=0), 1e-9)
        return share, np.einsum("tb,tbh->bh", share, states)

    def score(self, x: np.ndarray, there: np.ndarray) -> np.ndarray:
        """Probability of toxicity of each window."""
        states = np.concatenate([self._read(x, there, way)[0] for way in "fb"], axis=2)
        return _sigmoid(self._pooled(states, there)[1] @ self.weights["out"] + self.weights["bias"])

    def gradients(self, x: np.ndarray, there: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross entropy, by back-propagation through time."""
        h, read = HIDDEN, {way: self._read(x, there, way) for way in "fb"}
        states = np.concatenate([read[way][0] for way in "fb"], axis=2)
        share, pooled = self._pooled(states, there)
        error = ((_sigmoid(pooled @ self.weights["out"] + self.weights["bias"]) - label) / len(label)).astype(np.float32)
        to_pooled = error[:, None] * self.weights["out"]
        to_share = np.einsum("bh,tbh->tb", to_pooled, states)
        to_pull = share * (to_share - (share * to_share).sum(axis=0))
        to_states = share[:, :, None] * to_pooled + to_pull[:, :, None] * self.weights["attend"]
        out = {"out": error @ pooled, "bias": error.sum(keepdims=True), "attend": np.einsum("tb,tbh->h", to_pull, states)}
        for way, side in (("f", slice(0, h)), ("b", slice(h, 2 * h))):
            w_again = self.weights[f"again_{way}"]
            g_in, g_again, g_plus = (np.zeros_like(self.weights[f"{k}_{way}"]) for k in ("in", "again", "plus"))
            later = np.zeros((x.shape[1], h), np.float32)
            for t, before, stay, reset, new, again in reversed(read[way][1]):
                down = (to_states[t][:, side] + later) * there[t][:, None]
                d_new = down * (1 - stay) * (1 - new**2)
                d_stay = down * (before - new) * stay * (1 - stay)
                d_reset = d_new * again * reset * (1 - reset)
                now, back = np.concatenate([d_stay, d_reset, d_new], axis=1), np.concatenate([d_stay, d_reset, d_new * reset], axis=1)
                g_in += x[t].T @ now
                g_again += before.T @ back
                g_plus += now.sum(axis=0)
                later = down * stay + back @ w_again.T
            out |= {f"in_{way}": g_in, f"again_{way}": g_again, f"plus_{way}": g_plus}
        return out

    def fit(self, x: np.ndarray, there: np.ndarray, label: np.ndarray, steps: int = 800, batch: int = 256, rate: float = 0.01) -> Network:
        """Adam over random batches of which an eighth is toxic."""
        random = np.random.default_rng(9)
        mean, square = ({k: np.zeros_like(w) for k, w in self.weights.items()} for _ in range(2))
        sides = [np.flatnonzero(label == v) for v in (0, 1)]
        if not all(map(len, sides)):  # nothing to tell apart: every text gets the one label's score
            self.weights["out"][:] = 0
            self.weights["bias"][:] = 4.0 if len(sides[1]) else -4.0
            return self
        for step in range(1, steps + 1):
            some = np.concatenate([random.choice(sides[0], batch - batch // 8), random.choice(sides[1], batch // 8)])
            for k, g in self.gradients(x[:, some], there[:, some], label[some]).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.999 * square[k] + 0.001 * g * g
                self.weights[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
        return self


def _excess(toxic: np.ndarray, other: np.ndarray, n_toxic: int, n_other: int) -> np.ndarray:
    """How far a bucket's toxic texts exceed what its frequency lets expect, in double standard deviations up to 4."""
    expected = (toxic + other) * n_toxic / max(1, n_toxic + n_other)
    return np.clip((toxic - expected) / np.sqrt(expected + 1) / 2, -4, 4).astype(np.float32)


def train(sample: DataFrame) -> tuple[np.ndarray, np.ndarray, Network]:
    """Word figures, run figures and network from ``sample`` (``text``, ``toxic``, ``half`` 0 or 1).

    Each half's windows are described by the other half's figures, so that the
    network meets words as it will meet those of new texts.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((4, WORD_BUCKETS + RUN_BUCKETS + 1), np.int64)
        for batch in batches:
            for piece in pieces(batch, "text"):
                features = Features(piece.column("text"))
                groups = 2 * piece.column("half").to_numpy() + piece.column("toxic").to_numpy()
                for k, group in enumerate(groups.tolist()):
                    word, run = features.presence(k)
                    total[group, word] += 1
                    total[group, WORD_BUCKETS + run] += 1
                    total[group, -1] += 1
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel()[at])], ["at", "n"])

    rows = sample.mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros((4, WORD_BUCKETS + RUN_BUCKETS + 1), np.int64)
    total.ravel()[rows["at"]] = rows["n"]
    split = lambda c: np.split(_excess(c[1, :-1], c[0, :-1], c[1, -1], c[0, -1]), [WORD_BUCKETS])
    figures = [split(total[2:]), split(total[:2])]
    sent = sample.sparkSession.sparkContext.broadcast(figures)

    def strongest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for half in (0, 1):
                part = batch.filter(pa.array(batch.column("half").to_numpy() == half))
                for piece in pieces(part, "text"):
                    features = Features(piece.column("text"))
                    x, there, owner = windows(features.inputs(*sent.value[half]), features.first)
                    order = np.lexsort((-np.maximum(x[:, :, 0], x[:, :, 1]).max(axis=0), owner))
                    best = order[np.flatnonzero(np.append(True, np.diff(owner[order])))]
                    raw = [np.append(x[:, k].ravel(), there[:, k]).astype(np.float32).tobytes() for k in best.tolist()]
                    yield pa.RecordBatch.from_arrays([piece.column("toxic"), pa.array(raw, pa.binary())], ["toxic", "window"])

    found = sample.mapInArrow(strongest, "toxic int, window binary").toPandas()
    flat = np.frombuffer(b"".join(found["window"]), np.float32).reshape(len(found), WINDOW * (INPUTS + 1))
    x = flat[:, : WINDOW * INPUTS].reshape(-1, WINDOW, INPUTS).transpose(1, 0, 2)
    return *split(total[:2] + total[2:]), Network().fit(x, flat[:, WINDOW * INPUTS :].T, found["toxic"].to_numpy(np.float32))


def score_toxicity(docs: DataFrame, labels: DataFrame, learns: Column, id: str = "doc_id", text: str = "text", limit: float = 0.7) -> DataFrame:
    """Add ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from ``limit`` up) to every row, without its text.

    ``labels`` has ``id`` and ``toxic``; rows where ``learns`` is true may be
    learned from. Training takes up to 10,000 toxic and 10,000 other texts,
    those with the lowest hashes, and copies of a text count once. Null and
    empty texts score as a window without words. All rows stay.
    """
    shared_dir(docs.sparkSession)
    usable = labels.where(learns & F.col(id).isNotNull() & F.col("toxic").isin(0, 1)).select(F.col(id).alias("known"), F.col("toxic").cast("int"))
    usable = usable.dropDuplicates(["known"])
    few = [usable.where(F.col("toxic") == v).orderBy(F.xxhash64("known"), "known").limit(SAMPLE) for v in (0, 1)]
    sample = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).join(F.broadcast(few[0].union(few[1])), F.col("id") == F.col("known"))
    sample = sample.where("text is not null").withColumn("key", F.xxhash64("text")).dropDuplicates(["key"])
    by_word, by_run, network = train(sample.select("text", "toxic", F.pmod("key", F.lit(2)).cast("int").alias("half")).checkpoint())
    sent = docs.sparkSession.sparkContext.broadcast((by_word, by_run, network))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_word, by_run, network = sent.value
        for batch in batches:
            for piece in pieces(batch, "text"):
                features = Features(piece.column("text"))
                x, there, owner = windows(features.inputs(by_word, by_run), features.first)
                scores = np.zeros(piece.num_rows)
                for a in range(0, len(owner), BATCH):
                    some = slice(a, a + BATCH)
                    np.maximum.at(scores, owner[some], network.score(x[:, some], there[:, some]))
                columns = [piece.column("id"), piece.column("held_out"), pa.array(scores), pa.array((scores >= limit).astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, [id, "held_out", "score", "predicted"])

    rows = docs.select(F.col(id).alias("id"), (~F.coalesce(learns, F.lit(False))).alias("held_out"), F.col(text).alias("text"))
    return rows.mapInArrow(scan, f"`{id}` {docs.schema[id].dataType.simpleString()}, held_out boolean, score double, predicted int")
