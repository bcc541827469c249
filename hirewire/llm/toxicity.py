"""Classifier chains for toxic text.

Categories are predicted one after the other.  Each has a logistic model over
telling words and the shape of the text, and over the probabilities of all
categories before it.  A later model is trained on out-of-fold probabilities,
which are as uncertain as those it meets in new text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirewire.llm.batches import small
from hirewire.llm.hashing import NO_LETTERS, chunks, word_hashes

FOLDS = 5
PENALTY = 0.1
SHAPES = 3
_UPPER = np.isin(np.arange(256), range(65, 91))
_MARK = np.isin(np.arange(256), [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)])


def features(texts: list[str | None]) -> Iterator[tuple[np.ndarray, list[float]]]:
    """Distinct word hashes of each text; its shares of capitals, of marks and of repeated words."""
    for _, part in chunks(texts):
        words, edges = word_hashes(part, NO_LETTERS)
        for data, a, b in zip(part, edges[:-1], edges[1:], strict=True):
            distinct, counts = np.unique(words[a:b]), np.bincount(np.frombuffer(data, np.uint8), minlength=256)
            n = max(1, len(data))
            yield distinct, [counts[_UPPER].sum() / n, counts[_MARK].sum() / n, 1 - len(distinct) / max(1, b - a)]


@dataclass
class Chain:
    """``terms``: sorted hashes of the telling words; ``weights``: for each category those of the constant, the words,
    the shapes and the earlier categories."""

    categories: list[str]
    terms: np.ndarray
    weights: list[np.ndarray]

    def table(self, texts: Iterator[tuple[np.ndarray, list[float]]]) -> np.ndarray:
        """One row of inputs for each text."""
        rows = []
        for words, shape in texts:
            row = np.zeros(1 + len(self.terms) + SHAPES)
            row[0], row[-SHAPES:] = 1, shape
            at = np.searchsorted(words, self.terms)
            if len(words):
                row[1:-SHAPES] = words[np.minimum(at, len(words) - 1)] == self.terms
            rows.append(row)
        return np.array(rows)

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        """Probability of each category, one column each."""
        for weights in self.weights:
            inputs = np.column_stack([inputs, _sigmoid(inputs @ weights)])
        return inputs[:, inputs.shape[1] - len(self.weights) :]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def logistic(inputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights of a logistic model with a squared penalty on all but the constant, by Newton's method."""
    penalty = np.full(inputs.shape[1], PENALTY)
    penalty[0] = 1e-6
    weights = np.zeros(inputs.shape[1])
    for _ in range(50):
        p = _sigmoid(inputs @ weights)
        step = np.linalg.solve((inputs * (p * (1 - p))[:, None]).T @ inputs + np.diag(penalty), inputs.T @ (labels - p) - penalty * weights)
        weights += step * min(1, 5 / max(1e-12, np.abs(step).max()))
        if np.abs(step).max() < 1e-6:
            break
    return weights


def telling_words(words: list[np.ndarray], labels: np.ndarray, most: int) -> np.ndarray:
    """Words whose share among the texts differs most surely between the two labels of any category."""
    hashes, at = np.unique(np.concatenate([*words, np.empty(0, np.uint64)]), return_inverse=True)
    total = np.bincount(at, minlength=len(hashes))
    best = np.zeros(len(hashes))
    for label in labels.T:
        with_label = np.bincount(at, np.repeat(label, [len(w) for w in words]), minlength=len(hashes))
        share = label.mean()
        best = np.maximum(best, np.abs(with_label - total * share) / np.sqrt(total * share * (1 - share) + 1e-9))
    keep = np.flatnonzero((best > 5) & (total >= 5))  # five standard errors: beyond chance for any vocabulary
    return np.sort(hashes[keep[np.argsort(-best[keep], kind="stable")[:most]]])


def train(docs: DataFrame, labels: DataFrame, categories: Sequence[str], max_docs: int = 8000, max_terms: int = 300) -> Chain:
    """Learn a chain from labelled documents.

    ``labels`` has ``doc_id`` and a 0/1 column for each of ``categories``, which are
    learned in the given order; rows with a null label are left out.  At most
    ``max_docs`` labelled documents are used, chosen by a hash of ``doc_id``.
    Without any, the chain has no weights and knows no probabilities.
    """
    usable = labels.select("doc_id", *categories).dropna().join(docs.filter("text is not null").select("doc_id"), "doc_id")
    chosen = usable.orderBy(F.xxhash64("doc_id"), *usable.columns).limit(max_docs)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            found = list(features(batch["text"].to_pylist()))
            arrays = [pa.array([w.tobytes() for w, _ in found]), pa.array([x for _, x in found], pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["labels"], *arrays], ["doc_id", "labels", "words", "shape"])

    sample = (
        docs.select("doc_id", "text")
        .join(chosen.select("doc_id", F.array(*(F.col(c).cast("double") for c in categories)).alias("labels")), "doc_id")
        .mapInArrow(read, "doc_id long, labels array<double>, words binary, shape array<double>")
        .toPandas()
        .sort_values("doc_id", ignore_index=True)
    )
    if sample.empty:
        return Chain(list(categories), np.empty(0, np.uint64), [])
    words = [np.frombuffer(w, np.uint64) for w in sample["words"]]
    known = np.array(sample["labels"].tolist())
    chain = Chain(list(categories), telling_words(words, known, max_terms), [])
    inputs = chain.table(zip(words, sample["shape"], strict=True))
    fold = np.arange(len(inputs)) % FOLDS
    for label in known.T:
        apart = np.empty(len(inputs))
        for k in range(FOLDS):
            apart[fold == k] = _sigmoid(inputs[fold == k] @ logistic(inputs[fold != k], label[fold != k]))
        chain.weights.append(logistic(inputs, label))
        inputs = np.column_stack([inputs, apart])
    return chain


def score(docs: DataFrame, chain: Chain) -> DataFrame:
    """Probability of every category of the chain for each document.

    ``docs`` needs ``doc_id`` and ``text``.  Returns ``doc_id`` and one double
    column for each category, one row for each input row.  Null and empty texts
    are scored as texts without words.  All probabilities of a chain without weights are null.
    """
    if not chain.weights:
        return docs.select("doc_id", *(F.lit(None).cast("double").alias(c) for c in chain.categories))
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            found = shared.value.predict(shared.value.table(features(batch["text"].to_pylist())))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, found.T.copy())], ["doc_id", *chain.categories])

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, " + ", ".join(f"`{c}` double" for c in chain.categories))
