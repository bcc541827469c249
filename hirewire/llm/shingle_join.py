"""Near-duplicate documents: an exact Jaccard join of word-shingle sets.

1. Documents with equal sets are one class, found by a 128-bit fingerprint.
2. Sets are dealt to cells.  The range of hashes is cut into more parts than two
   similar sets of a size range can have different members, so such sets agree
   in a whole part, and the hash of that part brings them together.
3. The smallest document of all that agree in a part heads them.  Pages of one
   template agree in many parts without being similar.  So the documents of a
   head that has many are dealt anew, by the rarest members of their sets, of
   which two similar sets share one and pages of a template none.
4. Small bitmaps tell which documents of a head have no similar one there; their
   texts aren't sent to it.
5. The documents of a head are joined by signature trees
   (:mod:`hirewire.llm.signature_tree`), in blocks and then pairs of blocks.
6. Links make connected components.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirewire.llm.batches import small
from hirewire.llm.components import connected_components
from hirewire.llm.hashing import chunks, mix, shingles, word_hashes
from hirewire.llm.signature_tree import connect_similar, required_overlap
from hirewire.session import ensure_checkpoint_dir

BLOCK_DOCS = 1000
PIVOTS = 16
SLOTS = 1 << 20
ID_SLOTS = 1 << 23
BOTH = np.uint64(3)


def shingle_sets(texts: list[str | None], size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    for _, part in chunks(texts):
        words, edges = word_hashes(part)
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            yield shingles(words[a:b], size)


def parity(members: np.ndarray) -> bytes:
    """Bitmap that tells at which places an odd number of members fall; there are two to four places for each member.

    Two sets differ in at least as many members as their bitmaps differ in bits.
    """
    n_bits = 1 << max(6, (2 * len(members) - 1).bit_length())
    places = np.bincount((members % np.uint64(n_bits)).astype(np.int64), minlength=n_bits)
    return np.packbits(places & 1).tobytes()


def with_possible_partner(sizes: np.ndarray, bitmaps: list[bytes], percent: int) -> np.ndarray:
    """Which sets may have a Jaccard similarity of ``percent`` % with another one, as far as their bitmaps tell.

    A longer bitmap is cut into pieces as long as the shorter one; taken together, they are the set's bitmap of that length.
    """
    widths = np.array([len(b) for b in bitmaps])
    found = np.zeros(len(sizes), bool)
    for width in np.unique(widths):
        at, bits = [], []
        for longer in np.unique(widths[(widths >= width) & (widths * percent < 200 * width)]):  # else the sizes differ too much
            at.append(np.flatnonzero(widths == longer))
            pieces = np.frombuffer(b"".join(bitmaps[i] for i in at[-1]), np.uint64).reshape(len(at[-1]), longer // width, width // 8)
            bits.append(np.bitwise_xor.reduce(pieces, axis=1))
        n_short, at, bits = len(at[0]), np.concatenate(at), np.concatenate(bits)
        for i in range(n_short):
            different = np.bitwise_count(bits[i + 1 :] ^ bits[i]).sum(axis=1, dtype=np.int64)
            near = different * (100 + percent) <= (sizes[at[i]] + sizes[at[i + 1 :]]) * (100 - percent)
            found[at[i + 1 :][near]] = True
            found[at[i]] |= near.any()
    return found


def fingerprints(docs: DataFrame, size: int) -> DataFrame:
    """Number of shingles, two independent sums of their hashes and their :func:`parity` for each document."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            sets = list(shingle_sets(batch["text"].to_pylist(), size))
            sums = [np.array([mix(s, k).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64) for k in (1, 2)]
            bitmaps = pa.array([parity(s) for s in sets], pa.binary())
            columns = [batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(sums[0]), pa.array(sums[1]), bitmaps]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "f1", "f2", "parity"])

    return docs.mapInArrow(measure, "doc_id long, n_shingles long, f1 long, f2 long, parity binary")


def size_ranges(percent: int = 130) -> Iterator[tuple[int, int]]:
    """Smallest and largest size of consecutive ranges of set sizes; the largest is at most ``percent`` % of the smallest."""
    low = 1
    while True:
        high = low * percent // 100
        yield low, high
        low = high + 1


@lru_cache(4096)
def partitions_of(n: int, percent: int) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """The ways in which a set of ``n`` hashes is cut into parts: one for each range that holds sizes of similar
    sets at least as large.  Each has the number of empty parts that a set can skip, and the parts' borders and salts.

    Two similar sets of which the larger has at most ``high`` members differ in at
    most ``2 * high * (100 - percent) / (100 + percent)`` of them.  With ``spare``
    more parts than that and one, they also agree in a part that isn't empty,
    unless both have more than ``spare`` empty ones.  Where similar sets are equal,
    there are no parts.
    """
    found = []
    for low, high in size_ranges():
        if percent * low > 100 * n:
            return found
        different = 2 * high * (100 - percent) // (100 + percent)
        if high >= n and different:
            spare = 1 + different // 16
            n_parts = different + 1 + spare
            salts = mix(np.arange(n_parts, dtype=np.uint64), low % 1000)
            found.append((spare, (np.arange(1, n_parts) * (2.0**64 / n_parts)).astype(np.uint64), salts))


def part_hashes(members: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of a set's parts, for every way of :func:`partitions_of`."""
    n, found = len(members), []
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(mix(members, 3), out=sums[1:])
    for spare, borders, salts in partitions_of(n, percent):
        edges = np.empty(len(borders) + 2, np.int64)
        edges[0], edges[-1] = 0, n
        edges[1:-1] = members.searchsorted(borders)
        hashes = np.diff(sums[edges]) + salts
        filled = edges[1:] > edges[:-1]
        found.append(hashes if len(filled) - np.count_nonzero(filled) > spare else hashes[filled])
    return mix(np.concatenate(found), 4) | BOTH if found else np.empty(0, np.uint64)


@lru_cache(4096)
def prefixes_of(n: int, percent: int) -> list[tuple[int, int, int]]:
    """How many of its rarest members a set of ``n`` compares with those of similar sets: for each range of their
    sizes a salt, the set's side (1 smaller, 2 larger, 3 both of one range) and the number.

    Of two sets with ``k`` common members, the ``n - k + 1`` first of each, in any
    order that both follow, have one in common.
    """
    own, found = next(low for low, high in size_ranges(105) if n <= high), []
    for low, high in size_ranges(105):
        if percent * low > 100 * n:
            return found
        if 100 * high >= percent * n:
            least = max(low, -(-percent * n // 100))
            found.append((min(low, own) * 1_000_003 + max(low, own), 3 if low == own else 1 if own < low else 2, n - required_overlap(n, least, percent) + 1))


def prefix_hashes(members: np.ndarray, percent: int, frequency: np.ndarray) -> np.ndarray:
    """Hashes of a set's rarest members, for every range of :func:`prefixes_of`."""
    if not len(members):
        return members
    rarest = members[np.lexsort((members, frequency[(members % np.uint64(SLOTS)).astype(np.int64)]))]
    found = [mix(rarest[:k] ^ mix(np.array([salt], np.uint64), 5), 6) & ~BOTH | np.uint64(side) for salt, side, k in prefixes_of(len(members), percent)]
    return np.concatenate(found)


def slot_frequencies(docs: DataFrame, size: int) -> np.ndarray:
    """In how many of the documents the shingles of each of ``SLOTS`` hash slots occur; any two shingles of one slot count together."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        for batch in small(batches):
            members = np.concatenate(list(shingle_sets(batch["text"].to_pylist(), size)))
            total += np.bincount((members % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], ["slot", "n"])

    found = docs.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    frequency = np.zeros(SLOTS, np.int64)
    frequency[found["slot"].to_numpy()] = found["n"].to_numpy()
    return frequency


def maybe_among(ids: DataFrame) -> Column:
    """Whether ``doc_id`` is in ``ids``, or its hash falls into the same slot as one that is.

    The slots are few enough for every task, so what surely isn't among the ids, or surely stays, needs no shuffle.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(ID_SLOTS))
    wanted = np.zeros(ID_SLOTS, bool)
    wanted[ids.select(slot.cast("int").alias("slot")).distinct().toArrow()["slot"].to_numpy()] = True
    shared = ids.sparkSession.sparkContext.broadcast(np.packbits(wanted))

    @F.arrow_udf("boolean")
    def known(slots: pa.Array) -> pa.Array:
        at = slots.to_numpy()
        return pa.array((shared.value[at >> 3] >> (7 - (at & 7)) & 1).astype(bool))

    return known(slot)


def rows_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is in ``ids``, and a few others (:func:`maybe_among`)."""
    return docs.filter(maybe_among(ids)).select("doc_id", "text")


def heads_by(docs: DataFrame, size: int, keys_of: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """``head`` and ``doc_id`` of documents whose sets share a key; the head is the smallest ``doc_id`` that does.

    The two lowest bits of a key say on which sides of it a set stands; documents all on one side don't meet.
    Of equal sets in one task only the first takes part, so copies don't pile up under a key.
    """

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in small(batches):
            keys, ids = [], []
            for doc_id, members in zip(batch["doc_id"].to_pylist(), shingle_sets(batch["text"].to_pylist(), size), strict=True):
                mark = (len(members), int(mix(members, 1).sum(dtype=np.uint64)), int(mix(members, 2).sum(dtype=np.uint64)))
                if mark not in seen:
                    seen.add(mark)
                    keys.append(keys_of(members))
                    ids.append(np.full(len(keys[-1]), doc_id))
            if keys:
                key = np.concatenate(keys)
                columns = [key >> np.uint64(16), key & BOTH, np.concatenate(ids)]  # 48 bits tell parts apart, and shuffle less than 62
                yield pa.RecordBatch.from_arrays([pa.array(x.astype(t)) for x, t in zip(columns, ("i8", "i1", "i8"), strict=True)], ["part", "side", "doc_id"])

    # The part is a column, not an expression, so that the three windows share one exchange.
    keys = docs.mapInArrow(emit, "part long, side byte, doc_id long")
    same = Window.partitionBy("part")
    return (
        keys.withColumn("head", F.min("doc_id").over(same))
        .withColumn("last", F.max("doc_id").over(same))
        .withColumn("sides", F.bit_or("side").over(same))
        .filter("head < last and sides = 3")
        .select("head", "doc_id")
        .distinct()
    )


def candidate_groups(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``head`` and ``doc_id``, so that any two similar documents, or equals of them, share a head.

    Heads of more than ``BLOCK_DOCS`` documents are replaced by those of rare shingles.
    """
    members = heads_by(docs, size, partial(part_hashes, percent=percent)).checkpoint()
    large = members.groupBy("head").count().filter(F.col("count") > BLOCK_DOCS).select("head").checkpoint()
    if not large.limit(1).count():
        return members
    crowd = rows_of(docs, members.join(large, "head", "left_semi"))
    shared = docs.sparkSession.sparkContext.broadcast(slot_frequencies(crowd, size))
    closer = heads_by(crowd, size, lambda members: prefix_hashes(members, percent, shared.value))
    return members.join(large, "head", "left_anti").unionByName(closer).distinct().checkpoint()


def possible_members(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The rows of ``members`` without documents that are similar to no other one of their head.

    Many documents share a phrase with others and nothing more.  The smallest document that is left becomes the head,
    so groups of which the same documents are left become one.  ``sets`` has the :func:`fingerprints`.  Heads of more than
    ``BLOCK_DOCS`` documents keep them all, so that no task holds more.
    """

    def choose(rows: pa.Table) -> pa.Table:
        near = with_possible_partner(rows["n_shingles"].to_numpy(), rows["parity"].to_pylist(), percent)
        ids = np.unique(rows["doc_id"].to_numpy()[near])
        return pa.table({"head": np.repeat(ids[:1], len(ids)), "doc_id": ids})

    counted = members.join(members.groupBy("head").agg(F.count("*").alias("n_docs")), "head")
    few = counted.filter(F.col("n_docs") <= BLOCK_DOCS).select("head", "doc_id").join(sets.select("doc_id", "n_shingles", "parity"), "doc_id")
    many = counted.filter(F.col("n_docs") > BLOCK_DOCS).select("head", "doc_id")
    return few.groupBy("head").applyInArrow(choose, "head long, doc_id long").unionByName(many).distinct()


def compressed(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the deflated text: a document goes to every head it has, and prose shrinks to half or less."""

    def deflate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            data = [zlib.compress(text.encode("utf-8", "replace"), 1) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(data, pa.binary())], ["doc_id", "deflated"])

    return docs.mapInArrow(deflate, "doc_id long, deflated binary")


def tree_links(members: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect the similar documents of each ``head`` and ``block``.

    ``members`` has ``doc_id`` and ``label``; documents with equal labels are known to be connected.
    """

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id", ignore_index=True)
        texts = [zlib.decompress(data).decode() for data in rows["deflated"]]
        group = connect_similar(list(shingle_sets(texts, size)), rows["label"].to_numpy(), percent)
        found = pd.DataFrame({"a": rows["doc_id"], "b": rows["doc_id"].to_numpy()[group]})
        return found[found["a"] != found["b"]]

    return members.join(compressed(docs), "doc_id").groupBy("head", "block").applyInPandas(link, "a long, b long")


def near_duplicate_components(docs: DataFrame, size: int = 4, percent: int = 85) -> DataFrame:
    """Connected components of documents whose shingle sets have a Jaccard similarity of ``percent`` % or more.

    ``docs`` needs ``doc_id`` and ``text``.  A set holds the distinct windows of
    ``size`` words; a text of fewer words is one window.  Returns ``doc_id``,
    ``n_shingles`` and ``component_id`` (smallest ``doc_id`` reachable by links,
    itself included), one row for each input row.

    * Null, empty and blank texts have empty sets and no links.
    * Rows that repeat a ``doc_id`` are one document with several texts: it has the links of them all.
    * A row without ``doc_id`` has no links and no component.

    A head with many documents is split into blocks that share the head itself and
    a few others.  What the blocks leave apart from the largest component is then
    compared with every block, a block at a time, so no link is lost and no task
    holds more than two blocks.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = texts.filter("doc_id is not null and text is not null")
    sets = fingerprints(texts, size).checkpoint()
    full = sets.filter("n_shingles > 0 and doc_id is not null")
    equal = full.join(full.groupBy("n_shingles", "f1", "f2").agg(F.min("doc_id").alias("b")), ["n_shingles", "f1", "f2"]).select(F.col("doc_id").alias("a"), "b")

    members = possible_members(candidate_groups(known, size, percent), full, percent).checkpoint()
    known = rows_of(known, members)
    counts = members.groupBy("head").agg(F.count("*").alias("n_docs"))
    members = members.join(counts, "head").withColumn("n_blocks", F.ceil(F.col("n_docs") / BLOCK_DOCS))
    members = members.withColumn("block", F.pmod(F.xxhash64("doc_id"), "n_blocks"))
    pivot = (F.col("doc_id") == F.col("head")) | (F.pmod(F.xxhash64("doc_id", F.lit(1)), "n_docs") < PIVOTS)
    everywhere = F.when(pivot, F.sequence(F.lit(0), F.col("n_blocks") - 1)).otherwise(F.array("block"))
    dealt = members.select("head", "doc_id", F.explode(everywhere).alias("block"), F.col("doc_id").alias("label"))
    links = equal.unionByName(tree_links(dealt, known, size, percent)).filter("a <> b").checkpoint()
    components = connected_components(links)

    split = members.filter("n_blocks > 1")
    if split.limit(1).count():
        labels = components.withColumnRenamed("node", "doc_id").withColumnRenamed("component", "label")
        labelled = split.join(labels, "doc_id", "left").withColumn("label", F.coalesce("label", "doc_id"))
        largest = labelled.groupBy("head", "label").count().groupBy("head").agg(F.max(F.struct("count", "label"))["label"].alias("main"))
        labelled = labelled.join(largest, "head").checkpoint()
        apart = labelled.filter("label <> main")
        shares = apart.groupBy("head").agg(F.ceil(F.count("*") / BLOCK_DOCS).alias("n_shares"))
        # Each share of those apart meets each block in a task of its own.
        share, block = F.explode(F.sequence(F.lit(0), F.col("n_shares") - 1)), F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
        visited = labelled.join(shares, "head").withColumn("share", share)
        visits = apart.join(shares, "head").withColumn("share", F.pmod(F.xxhash64("doc_id", F.lit(2)), "n_shares")).withColumn("block", block)
        columns = ["head", (F.col("share") * F.col("n_blocks") + F.col("block")).alias("block"), "doc_id", "label"]
        again = visited.select(columns).unionByName(visits.select(columns)).distinct()
        components = connected_components(links.unionByName(tree_links(again, known, size, percent)))

    return sets.join(components, sets["doc_id"] == components["node"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )
