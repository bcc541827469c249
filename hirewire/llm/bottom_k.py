"""Fingerprints of documents: the smallest hashes of their word windows.

A sketch holds the ``k`` smallest of the hashes of a text's distinct windows, in
ascending order.  The smallest of several sketches together are the sketch of the
texts together, so sketches of parts merge.  Comparing, merging and counting need
only built-in functions on arrays.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirewire.llm.hashing import chunks, mix, shingles, word_hashes

SIZE = 5
K = 128
RANGE = 2.0**63
PLACES = mix(np.arange(64, dtype=np.uint64), 12) | np.uint64(1)
RANGE_ROWS = 1000
MAX_RANGES = 100_000


def sketch_of(words: np.ndarray, size: int, k: int) -> np.ndarray:
    """The ``k`` smallest hashes of all windows of ``size`` words, and of the shorter windows at the text's start.

    By the latter, texts of a few words that begin alike have something in common.
    """
    starts = mix(np.cumsum(words[: size - 1] * PLACES[: len(words[: size - 1])]), 12)
    full = shingles(words, size)[:k] if len(words) >= size else words[:0]
    return (np.unique(np.concatenate([starts, full]))[:k] >> np.uint64(1)).view(np.int64)


def sketcher(size: int = SIZE, k: int = K) -> Callable[[Column], Column]:
    """A function that turns a column of texts into one of sketches.  Null, empty and blank texts have empty ones."""

    @F.arrow_udf("array<long>")
    def sketches(texts: pa.Array) -> pa.Array:
        found = []
        for _, part in chunks(texts.to_pylist()):
            words, edges = word_hashes(part)
            found += [sketch_of(words[a:b], size, k) for a, b in zip(edges[:-1], edges[1:], strict=True)]
        offsets = np.cumsum([0, *map(len, found)])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate([np.empty(0, np.int64), *found])))

    return sketches


def merged(a: Column, b: Column, k: int = K) -> Column:
    """Sketch of two texts, or sets of texts, together."""
    return F.slice(F.array_sort(F.array_union(a, b)), 1, k)


def merge_groups(sketches: DataFrame, keys: list[str], column: str = "sketch", k: int = K) -> DataFrame:
    """One sketch for all rows of each group, whatever its size: tasks first reduce what they hold to ``k`` hashes."""
    hashes = sketches.select(*keys, F.explode(column).alias(column)).distinct()
    smallest = F.row_number().over(Window.partitionBy(*keys).orderBy(column)).alias("_place")
    kept = hashes.select(*keys, column, smallest).filter(F.col("_place") <= k)
    return kept.groupBy(*keys).agg(F.array_sort(F.collect_list(column)).alias(column))


def resemblance(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of windows that two texts have in common, of all windows of both; exact below ``k`` windows.

    Two texts without windows are alike.
    """
    both = merged(a, b, k)
    common = F.size(F.array_intersect(both, F.array_intersect(a, b)))
    return F.when(F.size(both) == 0, 1.0).otherwise(common / F.size(both))


def distinct_windows(sketch: Column, k: int = K) -> Column:
    """Estimated number of distinct windows; exact below ``k``."""
    largest = F.element_at(sketch, -1)
    return F.when(F.size(sketch) < k, F.size(sketch).cast("double")).otherwise((k - 1) * RANGE / largest)


def containment(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of the windows of ``a`` that ``b`` has too.  A text without windows is contained in any."""
    common = resemblance(a, b, k) * distinct_windows(merged(a, b, k), k)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), common / distinct_windows(a, k)))


def as_text(sketch: Column) -> Column:
    """A sketch's hashes, joined by commas."""
    return F.array_join(sketch.cast("array<string>"), ",")


def with_next(docs: DataFrame, column: str, name: str) -> DataFrame:
    """Add, as ``name``, the value of ``column`` in the next row by descending ``doc_id``; after the last comes the first.

    The ids are cut into ranges.  A range's first row also goes to the range
    before it, so that every row meets the next one in its own task and each
    text is shuffled once.  Rows that repeat a ``doc_id`` are ordered by ``column``.
    A row without ``doc_id`` has no place in the order: its next value is null.
    """
    known = docs.select("doc_id").filter("doc_id is not null")
    n_ranges = min(known.count() // RANGE_ROWS + 1, MAX_RANGES)
    dealt = known.repartitionByRange(n_ranges, "doc_id").withColumn("_range", F.spark_partition_id())
    last = [row[0] for row in dealt.groupBy("_range").agg(F.max("doc_id")).select("max(doc_id)").collect()]
    bounds = np.sort(np.array(last or [0], np.int64))  # the largest id of each range

    @F.arrow_udf("array<int>")
    def ranges(doc_ids: pa.Array) -> pa.Array:
        """The id's range, and the one before it in descending order if the id is its range's first."""
        ids = doc_ids.to_numpy()
        own = bounds.searchsorted(ids)
        return pa.array([[a, (a + 1) % len(bounds)] if first else [a] for a, first in zip(own.tolist(), bounds[own] == ids, strict=True)], pa.list_(pa.int32()))

    placed = docs.filter("doc_id is not null").select("*", F.posexplode(ranges("doc_id")).alias("_guest", "_range"))
    order = Window.partitionBy("_range").orderBy("_guest", F.desc("doc_id"), column)
    following = placed.withColumn(name, F.lead(column).over(order)).filter("_guest = 0").drop("_guest", "_range")
    return following.unionByName(docs.filter("doc_id is null").withColumn(name, F.lit(None).cast(docs.schema[column].dataType)))
