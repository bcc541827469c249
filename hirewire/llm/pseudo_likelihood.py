"""Scoring of documents by masked pseudo-likelihood.

A network predicts every byte of a text's UTF-8 from the eight on each side of
it, which reach into the neighbouring words.  The sum of the log-probabilities
of a document's bytes is its pseudo-log-likelihood; text unlike the corpus has a
low mean.

The network is trained in rounds, each with its share of the corpus: every task
goes on from the shared weights with all bytes of its texts, and the tasks'
results are averaged.  After the last round, every byte has been predicted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirewire.llm.batches import small
from hirewire.llm.hashing import chunks

SYMBOLS = 257
SIDE = 8
EMBED, HIDDEN = 12, 48
ROUNDS, BATCH, RATE = 4, 2048, 0.005
TASK_BYTES = 1 << 26
LEAST_BYTES = 1 << 22
AROUND = np.array([i for i in range(-SIDE, SIDE + 1) if i])


def symbols_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts plus one, with ``SIDE`` zeros around each text, and the positions of the bytes."""
    edge = np.zeros(SIDE, np.int16)
    parts = [edge]
    for text in texts:
        parts += [np.frombuffer(text, np.uint8).astype(np.int16) + np.int16(1), edge]
    symbols = np.concatenate(parts)
    return symbols, np.flatnonzero(symbols)


class Network:
    """Embeddings of the bytes around the middle, one hidden layer and a softmax over all bytes."""

    def __init__(self, weights: list[np.ndarray] | None = None):
        random = np.random.default_rng(0)
        shapes = [(SYMBOLS, EMBED), (2 * SIDE * EMBED, HIDDEN), (HIDDEN,), (HIDDEN, SYMBOLS), (SYMBOLS,)]
        self.weights = weights or [random.normal(0, 0.1, s).astype(np.float32) if len(s) > 1 else np.zeros(s, np.float32) for s in shapes]
        self.first, self.second = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights]
        self.step = 0

    def _forward(self, around: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        embed, w1, b1, w2, b2 = self.weights
        x = embed[around].reshape(len(around), -1)
        h = np.tanh(x @ w1 + b1)
        logits = h @ w2 + b2
        logits -= logits.max(axis=1, keepdims=True)
        return x, h, logits

    def log_probabilities(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Log-probability of the symbol at each position."""
        found = np.empty(len(at), np.float64)
        for i in range(0, len(at), BATCH):
            part = at[i : i + BATCH]
            logits = self._forward(symbols[part[:, None] + AROUND])[2]
            own = logits[np.arange(len(part)), symbols[part]]
            found[i : i + BATCH] = own - np.log(np.exp(logits, out=logits).sum(axis=1))
        return found

    def train(self, symbols: np.ndarray, at: np.ndarray) -> None:
        """Adam steps that go through all positions once, in random order."""
        at = np.random.default_rng(self.step).permutation(at)
        for i in range(0, len(at), BATCH):
            part = at[i : i + BATCH]
            self.step += 1
            rate = RATE * len(part) / BATCH
            for w, g, m, v in zip(self.weights, self._gradients(symbols[part[:, None] + AROUND], symbols[part]), self.first, self.second, strict=True):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= rate * (m / (1 - 0.9**self.step)) / (np.sqrt(v / (1 - 0.99**self.step)) + 1e-6)

    def _gradients(self, around: np.ndarray, middle: np.ndarray) -> list[np.ndarray]:
        _, w1, _, w2, _ = self.weights
        x, h, d2 = self._forward(around)
        np.exp(d2, out=d2)
        d2 /= d2.sum(axis=1, keepdims=True)
        d2[np.arange(len(middle)), middle] -= 1
        d2 /= len(middle)
        d1 = d2 @ w2.T * (1 - h * h)
        dx = (d1 @ w1.T).reshape(-1, EMBED)
        embed = np.stack([np.bincount(around.ravel(), dx[:, k], SYMBOLS) for k in range(EMBED)], axis=1).astype(np.float32)
        return [embed, x.T @ d1, d1.sum(axis=0), h.T @ d2, d2.sum(axis=0)]


def train(docs: DataFrame) -> Network:
    """Train a network on all bytes of all texts; ``docs`` needs ``text``.

    Texts are dealt evenly to the tasks, so that each sees a mixture of the
    corpus.  A corpus of less than ``LEAST_BYTES`` is gone through several times.
    """
    texts = docs.select("text").filter("text <> ''")
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = max(min(docs.sparkSession.sparkContext.defaultParallelism, total // BATCH), total // ROUNDS // TASK_BYTES, 1)
    passes = -(-LEAST_BYTES // max(total, LEAST_BYTES // 100))
    network = Network()
    for number in range(ROUNDS):
        weights = network.weights

        def go_on(batches: Iterator[pa.RecordBatch], weights=weights) -> Iterator[pa.RecordBatch]:
            own, n = Network([w.copy() for w in weights]), 0
            for batch in small(batches):
                for _, part in chunks(batch["text"].to_pylist()):
                    symbols, at = symbols_of(part)
                    n += len(at)
                    for _ in range(passes):
                        own.train(symbols, at)
            if n:
                flat = np.concatenate([w.ravel() for w in own.weights])
                yield pa.RecordBatch.from_arrays([pa.array([float(n)]), pa.array([flat.tobytes()])], ["n", "weights"])

        share = texts.filter(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == number).repartition(tasks)
        results = share.mapInArrow(go_on, "n double, weights binary").toPandas()
        if results.empty:
            continue
        flat = np.average(np.stack([np.frombuffer(w, np.float32) for w in results["weights"]]), axis=0, weights=results["n"]).astype(np.float32)
        parts = np.split(flat, np.cumsum([w.size for w in weights])[:-1])
        network = Network([p.reshape(w.shape) for p, w in zip(parts, weights, strict=True)])
    return network


def score(docs: DataFrame, network: Network) -> DataFrame:
    """Pseudo-log-likelihood of each document.

    ``docs`` needs ``doc_id`` and ``text``.  Returns ``doc_id``, ``n_chars``,
    ``log_likelihood`` (summed) and ``mean_log_likelihood`` (of a byte; 0 for null
    and empty texts, whose sum is 0 too), one row for each input row.
    """
    weights = network.weights

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Network(weights)
        for batch in small(batches):
            texts, total, size = batch["text"].to_pylist(), [], []
            for _, part in chunks(texts):
                symbols, at = symbols_of(part)
                ends = np.cumsum([0] + [len(t) for t in part])
                total.append(np.diff(np.concatenate(([0.0], np.cumsum(own.log_probabilities(symbols, at))))[ends]))
                size.append(np.diff(ends))
            total, size, n = np.concatenate(total), np.concatenate(size), [len(t or "") for t in texts]
            columns = [batch["doc_id"], pa.array(n, pa.int64()), pa.array(total), pa.array(total / np.maximum(size, 1))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_chars", "log_likelihood", "mean_log_likelihood"])

    return docs.select("doc_id", "text").mapInArrow(measure, "doc_id long, n_chars long, log_likelihood double, mean_log_likelihood double")
