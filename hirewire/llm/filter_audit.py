"""What filters remove alone, after one another and in every order.

Five filters look at a text: too short (A), repetitive (B), shouting (C), holding
symbols (D), and equal to the text of a smaller ``doc_id`` (E).  A document's
failures are a mask of five bits, and all figures follow from the number of
documents with each mask.

Equal texts are found by radix tries.  Texts are dealt out by a prefix that is
long enough for few texts to share it, so a task builds one small trie at a time.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
CAPITALS = bytes(range(65, 91))
SYMBOLS = b"#$%&*|"

FIRST_PREFIX = 8
CROWD_CHARS = 32 << 20  # characters of text that one trie may hold, unless they are copies
MAX_CROWDS = 1 << 20


class RadixTrie:
    """Texts as paths of a compressed trie.  A node is a list: its edge's text, its children by first byte, and the least id of the text that ends there."""

    def __init__(self) -> None:
        self.root: list = [b"", {}, None]

    def insert(self, text: bytes, number: int) -> list:
        """Put a text into the trie and return the node where it ends."""
        node, at = self.root, 0
        while at < len(text):
            child = node[1].get(text[at])
            if child is None:
                child = node[1][text[at]] = [text[at:], {}, None]
            elif not text.startswith(child[0], at):
                child = node[1][text[at]] = self.split(child, text, at)
            node, at = child, at + len(child[0])
        node[2] = number if node[2] is None else min(node[2], number)
        return node

    @staticmethod
    def split(node: list, text: bytes, at: int) -> list:
        """Cut a node's edge where it departs from the text; the new upper node is returned."""
        low, high = 1, len(node[0])  # the first byte is common, the whole edge is not
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if text.startswith(node[0][:middle], at) else (low, middle)
        upper = [node[0][:low], {node[0][low]: node}, None]
        node[0] = node[0][low:]
        return upper


def crowded_prefixes(docs: DataFrame) -> list[np.ndarray]:
    """Hashes of prefixes that too much text shares, for prefixes of 8, 64, 512 ... characters.

    Texts that end within a prefix are equal and can't be told apart by more of
    it.  The lists have ``MAX_CROWDS`` entries at most, as the limit grows with
    the corpus.
    """
    found, length = [], FIRST_PREFIX
    limit = None
    while True:
        size = F.char_length("text")
        groups = docs.filter(size > length).groupBy(F.xxhash64(F.left("text", F.lit(length))).alias("prefix")).agg(F.sum(size).alias("n"))
        if limit is None:
            groups = groups.checkpoint()
            limit = max(CROWD_CHARS, (groups.agg(F.sum("n")).first()[0] or 0) // MAX_CROWDS)
        crowded = groups.filter(F.col("n") > limit).select("prefix").toPandas()["prefix"].to_numpy(np.int64)
        if not len(crowded):
            return found
        found.append(np.sort(crowded))
        length *= 8


def telling_prefix(text: str, crowded: list[np.ndarray]) -> str:
    """The shortest prefix of a text that isn't crowded."""
    length = FIRST_PREFIX
    for hashes in crowded:
        value = np.uint64(xxhash.xxh64_intdigest(text[:length].encode(), 42)).astype(np.int64)  # as Spark's xxhash64
        i = hashes.searchsorted(value)
        if len(text) <= length or i == len(hashes) or hashes[i] != value:
            break
        length *= 8
    return text[:length]


def failures(text: bytes, n_chars: int) -> int:
    """Mask of the filters A to D that a text fails."""
    words = text.split()  # of bytes, at ASCII white space alone
    return (
        (len(words) < 100)
        | (100 * len(set(words)) < 80 * len(words)) << 1
        | (100 * (len(text) - len(text.translate(None, CAPITALS))) > 10 * n_chars) << 2
        | (len(text) != len(text.translate(None, SYMBOLS))) << 3
    )


def failure_masks(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` and ``mask`` of failed filters, one row for each document.

    A task sends a text on only if it hasn't met it with a smaller id.  Later
    copies are known as such; they travel without text and to any task.
    """
    texts = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    crowded = docs.sparkSession.sparkContext.broadcast(crowded_prefixes(texts))
    columns = ["doc_id", "part", "mask", "prefix", "copy", "text"]
    schema = pa.schema(list(zip(columns, [pa.int64(), pa.string(), pa.int32(), pa.string(), pa.int64(), pa.string()], strict=True)))

    def examine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, int] = {}
        for batch in batches:
            texts, rows = batch["text"].to_pylist(), []
            digests = [xxhash.xxh3_128_digest(t) for t in texts]
            ids = batch["doc_id"].to_pylist()
            for doc_id, digest in zip(ids, digests, strict=True):
                if doc_id is not None:
                    known[digest] = min(doc_id, known.get(digest, doc_id))
            for i, (doc_id, text, digest) in enumerate(zip(ids, texts, digests, strict=True)):
                mask = failures(text.encode(), len(text))
                copy = doc_id is not None and doc_id > known[digest]
                sent = doc_id is not None and not copy
                rows.append((mask | COPY * copy, telling_prefix(text, crowded.value), 0 if sent else 1 + i % 1000, text if sent else None))
            values = [pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), schema.types[2:], strict=True)] if rows else []
            if rows:
                yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), batch["part"], *values], schema=schema)

    def find_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prefix, trie, held = None, RadixTrie(), []

        def finished() -> pa.RecordBatch:
            masks = [mask | COPY * (end is not None and doc_id > end[2]) for doc_id, _, mask, end in held]
            return pa.RecordBatch.from_arrays([pa.array([r[0] for r in held], pa.int64()), pa.array([r[1] for r in held], pa.string()), pa.array(masks, pa.int32())], columns[:3])

        for batch in batches:
            for doc_id, part, mask, its_prefix, _, text in zip(*(batch[c].to_pylist() for c in columns), strict=True):
                if its_prefix != prefix and held:
                    yield finished()
                    trie, held = RadixTrie(), []
                prefix = its_prefix
                held.append((doc_id, part, mask, None if text is None else trie.insert(text.encode(), doc_id)))
        if held:
            yield finished()

    n_ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    examined = texts.mapInArrow(examine, "doc_id long, part string, mask int, prefix string, copy long, text string")
    dealt = examined.repartitionByRange(n_ranges, "prefix", "copy").sortWithinPartitions("prefix")
    return dealt.mapInArrow(find_copies, "doc_id long, part string, mask int")


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Figures of every filter at every step of all 120 orders, for each language.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``; ``labels`` needs ``doc_id``,
    ``quality`` and ``toxic``.  Returns ``part`` (the language; null becomes the
    empty string), ``filter_order``, ``step`` and counts of documents:

    * ``kept`` after the step, ``removed`` by it, and ``redundant``: failing its filter, but removed before;
    * ``unique_fails``: failing no other filter; ``good_lost`` and ``toxic_lost``: removed, with that label;
    * ``shapley``: removed by the filter, summed over all orders.

    A null text is empty.  A row without ``doc_id`` is no copy, has no copies and
    no labels.  Rows that repeat a ``doc_id`` count each, but aren't copies of one
    another; repeated labels hold if one row has them.  An empty table gives no rows.
    """
    known = labels.groupBy("doc_id").agg(F.max(F.expr("quality <=> 1")).alias("good"), F.max(F.expr("toxic <=> 1")).alias("toxic"))
    labelled = failure_masks(docs).join(known, "doc_id", "left")
    counts = labelled.groupBy("part", "mask", "good", "toxic").count()

    bit = {name: 1 << i for i, name in enumerate(FILTERS)}
    steps = F.array(*(
        F.struct(F.lit("".join(order)).alias("filter_order"), F.lit(i + 1).alias("step"), F.lit(bit[name]).alias("own"), F.lit(sum(bit[x] for x in order[:i])).alias("earlier"))
        for order in itertools.permutations(FILTERS)
        for i, name in enumerate(order)
    ))
    rows = counts.select("*", F.explode(steps).alias("s")).select("*", "s.*")
    fails, gone = F.col("mask").bitwiseAND(F.col("own")) > 0, F.col("mask").bitwiseAND(F.col("earlier")) > 0
    chosen = {
        "kept": ~fails & ~gone,
        "removed": fails & ~gone,
        "redundant": fails & gone,
        "unique_fails": F.col("mask") == F.col("own"),
        "good_lost": fails & ~gone & F.col("good"),
        "toxic_lost": fails & ~gone & F.col("toxic"),
    }
    sums = [F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name) for name, condition in chosen.items()]
    # Of the filters that a document fails, each comes first in an equal share of the 120 orders.
    share = F.when(fails, F.col("count") * F.expr("120 div bit_count(mask)")).otherwise(0)
    return rows.groupBy("part", "filter_order", "step").agg(*sums, F.sum(share).alias("shapley"))


FILTER_INTERACTIONS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text FROM documents
), words AS (
    SELECT *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM texts
), tests AS (
    SELECT doc_id, part, [
        len(words) < 100,
        100 * len(list_distinct(words)) < 80 * len(words),
        100 * len(regexp_replace(text, '[^A-Z]', '', 'g')) > 10 * len(text),
        regexp_matches(text, '[#$%&*|]'),
        coalesce(doc_id > min(doc_id) OVER (PARTITION BY text), false)
    ] AS fails FROM words
), labelled AS (
    SELECT part, fails, coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS toxic
    FROM tests LEFT JOIN labels USING (doc_id)
), filters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS name
), orders AS (
    SELECT a.name || b.name || c.name || d.name || e.name AS filter_order
    FROM filters a, filters b, filters c, filters d, filters e
    WHERE len(list_distinct([a.name, b.name, c.name, d.name, e.name])) = 5
), steps AS (
    SELECT filter_order, step, instr('ABCDE', substr(filter_order, step, 1)) AS own,
        [instr('ABCDE', x) FOR x IN string_split(filter_order, '')][1:step - 1] AS earlier
    FROM orders, (SELECT unnest([1, 2, 3, 4, 5]) AS step)
), groups AS (
    SELECT part, fails, good, toxic, count(*) AS n FROM labelled GROUP BY ALL
), judged AS (
    SELECT *, fails[own] AS fail, len([x FOR x IN earlier IF fails[x]]) > 0 AS gone, len([x FOR x IN fails IF x]) AS n_fails
    FROM groups, steps
), sums AS (
    SELECT part, filter_order, step, own,
        coalesce(sum(n) FILTER (NOT fail AND NOT gone), 0)::BIGINT AS kept,
        coalesce(sum(n) FILTER (fail AND NOT gone), 0)::BIGINT AS removed,
        coalesce(sum(n) FILTER (fail AND gone), 0)::BIGINT AS redundant,
        coalesce(sum(n) FILTER (fail AND n_fails = 1), 0)::BIGINT AS unique_fails,
        coalesce(sum(n) FILTER (fail AND NOT gone AND good), 0)::BIGINT AS good_lost,
        coalesce(sum(n) FILTER (fail AND NOT gone AND toxic), 0)::BIGINT AS toxic_lost
    FROM judged GROUP BY ALL
)
SELECT * EXCLUDE (own), sum(removed) OVER (PARTITION BY part, own)::BIGINT AS shapley FROM sums
"""
