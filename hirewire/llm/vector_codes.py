"""Compressed vectors: each part of a vector becomes the number of the nearest entry of a codebook.

Components are whole numbers, and so are all distances and sums: the codes don't
depend on how the rows are dealt or in which order they are added.  The nearest
entry is found by a geometric near-neighbour access tree over the codebook.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirewire.llm.batches import small
from hirewire.session import ensure_checkpoint_dir

SCALE = 4096
ROUNDING = 1e-9  # relative error allowed for in distances, far above that of a square root


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distance of each point from each entry."""
    return np.stack([np.einsum("nd,nd->n", away, away) for away in (points - entry for entry in entries)], axis=1)


class NeighbourTree:
    """A tree over the entries of a codebook.

    A node's split points each have a child with the entries nearest to them, and
    know the smallest and largest distance from themselves to the entries of every
    child.  By these ranges a point's distance to one split point can rule out
    whole children.
    """

    def __init__(self, entries: np.ndarray, numbers: np.ndarray | None = None, n_splits: int = 4, leaf: int = 4) -> None:
        self.entries = entries
        self.numbers = np.arange(len(entries)) if numbers is None else numbers
        self.children: list[NeighbourTree] = []
        splits = self.far_apart(n_splits) if len(self.numbers) > leaf else self.numbers
        self.splits = splits
        rest = np.setdiff1d(self.numbers, splits)
        if not len(rest):
            return
        distances = np.sqrt(squared_distances(entries[rest], entries[splits]).astype(float))
        nearest = distances.argmin(axis=1)
        used = np.unique(nearest)
        self.children = [NeighbourTree(entries, rest[nearest == child], n_splits, leaf) for child in used]
        self.low = np.array([distances[nearest == child].min(axis=0) for child in used])
        self.high = np.array([distances[nearest == child].max(axis=0) for child in used])

    def far_apart(self, n: int) -> np.ndarray:
        """The first entry, and others that are each farthest from those chosen before."""
        chosen = [self.numbers[0]]
        nearest = squared_distances(self.entries[self.numbers], self.entries[chosen])[:, 0]
        for _ in range(n - 1):
            chosen.append(self.numbers[nearest.argmax()])
            nearest = np.minimum(nearest, squared_distances(self.entries[self.numbers], self.entries[chosen[-1:]])[:, 0])
        return np.unique(chosen)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest entry and squared distance from it for each point; of equally near ones the first."""
        best = np.full(len(points), np.iinfo(np.int64).max), np.full(len(points), len(self.entries))
        self.search(points, np.arange(len(points)), *best)
        return best[1], best[0]

    def search(self, points: np.ndarray, rows: np.ndarray, least: np.ndarray, number: np.ndarray) -> None:
        found = squared_distances(points[rows], self.entries[self.splits])
        first = found.argmin(axis=1)  # the splits are in ascending order
        its_distance, its_number = found[np.arange(len(rows)), first], self.splits[first]
        better = (its_distance < least[rows]) | (its_distance == least[rows]) & (its_number < number[rows])
        least[rows[better]], number[rows[better]] = its_distance[better], its_number[better]
        if not self.children:
            return
        distances = np.sqrt(found.astype(float))
        for child, low, high in zip(self.children, self.low, self.high, strict=True):
            # Any entry of the child is at least this far.  Only what is surely farther is left out, so ties stay.
            bound = np.maximum(distances - high, low - distances).max(axis=1)
            slack = ROUNDING * (distances.max(axis=1) + high.max())
            near = bound <= np.sqrt(least[rows].astype(float)) + slack
            if near.any():
                child.search(points, rows[near], least, number)


def whole_parts(vectors: pa.Array, n_parts: int) -> np.ndarray:
    """The vectors' components as whole numbers, by row, part and place."""
    flat = np.floor(vectors.flatten().to_numpy().astype(np.float64) * SCALE).astype(np.int64)
    return flat.reshape(len(vectors), n_parts, -1)


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector is there and holds finite numbers only."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.filter(F.col("embedding").isNotNull() & ~bad).select("vec_id", "embedding", "label")


def assign(parts: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entry numbers and squared distances, by row and part."""
    found = [NeighbourTree(codebook).nearest(parts[:, p]) for p, codebook in enumerate(codebooks)]
    return np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)


def moved(kept: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Every entry replaced by the mean of the parts nearest to it, rounded down; unused ones stay.

    A task sends one sum for each entry, so the driver's share doesn't grow with the rows.
    """
    n_parts, n_entries, width = codebooks.shape
    names = ["part", "entry", "n", *(f"s{i}" for i in range(width))]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_parts, n_entries, width + 1), np.int64)
        for batch in small(batches, 10_000):
            parts = whole_parts(batch["embedding"], n_parts)
            entries, _ = assign(parts, codebooks)
            for p in range(n_parts):
                np.add.at(total[p], entries[:, p], np.column_stack([np.ones(len(parts), np.int64), parts[:, p]]))
        p, e = np.nonzero(total[:, :, 0])
        yield pa.RecordBatch.from_arrays([pa.array(p), pa.array(e), *(pa.array(c) for c in total[p, e].T)], names)

    sums = kept.select("embedding").mapInArrow(add_up, ", ".join(f"{n} long" for n in names))
    found = sums.groupBy("part", "entry").agg(*(F.sum(n).alias(n) for n in names[2:])).toPandas().to_numpy(np.int64)
    changed = codebooks.copy()
    changed[found[:, 0], found[:, 1]] = found[:, 3:] // found[:, 2:3]
    return changed


def compress(vectors: DataFrame, n_parts: int = 8, n_entries: int = 16, rounds: int = 6) -> tuple[DataFrame, np.ndarray]:
    """Codes of vectors, and the codebooks (part, entry, place within the part) that they refer to.

    ``vectors`` needs ``vec_id``, ``embedding`` (as many components in each, a
    multiple of ``n_parts``) and ``label``.  Every component ``x`` becomes
    ``floor(4096 * x)``.  The codebooks start as the parts of the vectors with the
    smallest ``vec_id`` and are moved ``rounds`` times to the means of what is
    nearest to them.

    Returns ``vec_id``, ``code`` (two hex digits for each part), ``error`` (squared
    distances, summed over the parts) and ``label_error`` (summed over the rows of
    the same label; null is one).

    * Rows whose vector is null, or holds nulls or numbers that aren't finite, are left out.
    * Of rows with equal ``vec_id`` the smaller vector comes first; those without one come last.
    * Fewer rows than entries give as many entries as rows; no rows give no codes and empty codebooks.
    * Components must be below 100,000 in size, so that squared distances fit 64 bits.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    kept = usable(vectors)
    first = kept.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(n_entries).select("embedding").toArrow()
    codebooks = np.zeros((n_parts, 0, 0), np.int64)
    if len(first):
        codebooks = whole_parts(first["embedding"].combine_chunks(), n_parts).transpose(1, 0, 2)
        for _ in range(rounds):
            codebooks = moved(kept, codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches, 10_000):
            entries, errors = assign(whole_parts(batch["embedding"], n_parts), codebooks)
            codes = [row.tobytes().hex() for row in entries.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], pa.array(codes, pa.string()), pa.array(errors.sum(axis=1))], ["vec_id", "label", "code", "error"])

    codes = kept.mapInArrow(encode, f"vec_id long, label {vectors.schema['label'].dataType.simpleString()}, code string, error long").checkpoint()
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select("vec_id", "code", "error", "label_error"), codebooks


def digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all entries' components, in order of part, entry and place, as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
