"""Search of documents for passages of benchmark questions and answers.

Both sides are reduced to words: runs of ``0-9``, ``a-z`` (A-Z in lower case)
and characters outside ASCII.  The benchmark's words are numbered, and every
window of consecutive ones is one pattern of an Aho-Corasick automaton over
these numbers.  It reads a document once and reports all occurrences, however
they overlap.

An automaton takes up to two hundred bytes for each byte of benchmark.  So a large
benchmark is searched in parts, one after the other, and the passages that the
parts find in a document are merged.
"""

from __future__ import annotations

import string
import uuid
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirewire.llm.batches import small
from hirewire.session import ensure_checkpoint_dir

PART_BYTES = 2 << 20

_WORD_BYTES = bytes(range(0x30, 0x3A)) + bytes(range(0x61, 0x7B)) + bytes(range(0x80, 0x100))
_LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())
_NORMAL = bytes(b if (b := _LOWER[i]) in _WORD_BYTES else 0x20 for i in range(256))

PASSAGES = "array<struct<first: long, after: long, start: long, end: long>>"
_PASSAGE = pa.struct([(name, pa.int64()) for name in ("first", "after", "start", "end")])


def words_of(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8; none for null."""
    return text.encode("utf-8", "replace").translate(_NORMAL).split() if text else []


class Patterns:
    """The windows of ``size`` words of benchmark items (a shorter item is one window), ready to be searched for.

    A word's number is written as two characters of separate ranges, so that no
    node of the automaton has many branches and matches are whole words.
    """

    def __init__(self, items: list[tuple[int | None, str | None]], size: int) -> None:
        split = [(item, words_of(text)) for item, text in items]
        distinct = sorted({word for _, words in split for word in words})
        base = int(len(distinct) ** 0.5) + 1
        self.codes = {word: chr(1 + base + i // base) + chr(1 + i % base) for i, word in enumerate(distinct)}
        found: dict[str, list[int | None]] = {}
        for item, words in split:
            coded = "".join([self.codes[word] for word in words])
            for i in range(0, max(1, len(coded) - 2 * size + 1) if words else 0, 2):
                holders = found.setdefault(coded[i : i + 2 * size], [])
                if not holders or holders[-1] != item:
                    holders.append(item)
        self.automaton = ahocorasick.Automaton()
        while found:  # moved, not copied: there are about as many windows as words
            window, holders = found.popitem()
            self.automaton.add_word(window, (len(window) // 2, holders))
        self.automaton.make_automaton()

    def search(self, text: str | None) -> tuple[int, list[int], list[dict]]:
        """Number of words, items found, and passages as word numbers and code-point offsets, ends exclusive."""
        words = words_of(text)
        if not words or not self.codes:
            return len(words), [], []
        code = self.codes.get
        found = [(end // 2, *value) for end, value in self.automaton.iter("".join([code(word, "\0\0") for word in words]))]
        if not found:
            return len(words), [], []
        change = np.zeros(len(words) + 1, np.int64)
        ends = np.array([x[0] for x in found]) + 1
        np.add.at(change, ends - np.array([x[1] for x in found]), 1)
        np.add.at(change, ends, -1)
        edges = np.diff(np.concatenate(([0], np.cumsum(change)[:-1] > 0, [0])).astype(np.int8))
        passages = _passages(text, np.flatnonzero(edges > 0), np.flatnonzero(edges < 0))
        return len(words), sorted({i for x in found for i in x[2] if i is not None}), passages


def _passages(text: str, first: np.ndarray, after: np.ndarray) -> list[dict]:
    """The word ranges [first, after) with their code-point offsets in ``text``."""
    raw = text.encode("utf-8", "replace")
    data = np.frombuffer(raw.translate(_NORMAL), np.uint8) != 0x20
    edges = np.diff(np.concatenate(([0], data.astype(np.int8), [0])))
    starts, ends = np.flatnonzero(edges > 0), np.flatnonzero(edges < 0)
    points = np.concatenate(([0], np.cumsum((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80)))  # code points before a byte
    columns = first, after, points[starts[first]], points[ends[after - 1]]
    return [dict(zip(("first", "after", "start", "end"), map(int, x), strict=True)) for x in zip(*columns, strict=True)]


_ready: dict[str, Patterns] = {}


def patterns_of(name: str, items: Broadcast, size: int) -> Patterns:
    """The patterns of a part, built once in each Python worker and kept until it meets another part."""
    if name not in _ready:
        _ready.clear()
        _ready[name] = Patterns(items.value, size)
    return _ready[name]


def benchmark_parts(benchmark: DataFrame, part_bytes: int) -> Iterator[tuple[str, Broadcast]]:
    """A name and the distinct items of each part; a part holds about ``part_bytes`` of text, or one longer item."""
    items = benchmark.select("item_id", "text").filter("text is not null").distinct()
    n_parts = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // part_bytes)
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_parts))
    for number in range(n_parts):
        rows = items.filter(part == number).collect()
        yield uuid.uuid4().hex, benchmark.sparkSession.sparkContext.broadcast([(r.item_id, r.text) for r in rows])


def _search(docs: DataFrame, name: str, items: Broadcast, window: int) -> DataFrame:
    """``doc_id``, ``text_hash``, ``n_words``, ``items`` and ``passages`` of each document for one part of the benchmark."""
    columns = {"n_words": pa.int64(), "items": pa.list_(pa.int64()), "passages": pa.list_(_PASSAGE)}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = patterns_of(name, items, window)
        for batch in small(batches):
            found = zip(*map(patterns.search, batch["text"].to_pylist()), strict=True)
            arrays = [pa.array(x, t) for x, t in zip(found, columns.values(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_hash"], *arrays], ["doc_id", "text_hash", *columns])

    schema = f"doc_id long, text_hash long, n_words long, items array<long>, passages {PASSAGES}"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_hash")).mapInArrow(search, schema)


def merged(passages: list[dict]) -> list[dict]:
    """Passages in the order of the text, those that overlap or touch joined into one."""
    done: list[dict] = []
    for first, after, start, end in sorted((x["first"], x["after"], x["start"], x["end"]) for x in passages):
        if done and first <= done[-1]["after"]:
            done[-1]["after"], done[-1]["end"] = max(done[-1]["after"], after), max(done[-1]["end"], end)
        else:
            done.append({"first": first, "after": after, "start": start, "end": end})
    return done


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, part_bytes: int = PART_BYTES) -> DataFrame:
    """Mark what each document shares with a benchmark.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``; other columns are ignored.  Returns for each input row ``doc_id``,
    ``n_words``, ``n_hit`` (words inside any occurrence of a benchmark window),
    ``items`` (ids of the items with occurring windows, ascending) and ``spans``
    (merged hit passages as code-point offsets, end exclusive).

    * Null and wordless texts have no words and no hits; such items have no windows.
    * Items without an id are searched for too and never listed in ``items``.
    * Repeated documents or items give repeated rows, or the same windows once.
    * A worker holds the automaton of ``part_bytes`` of benchmark.  A larger
      benchmark takes one pass over the documents for each part, and gives the same rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    found = None
    for name, items in benchmark_parts(benchmark, part_bytes):
        if found is None:  # of the first part all rows are kept, of the others those with hits
            rows = found = _search(docs, name, items, window)
            continue
        if rows is found:
            rows = rows.checkpoint()
            found = rows.filter("size(passages) > 0")
        found = found.unionByName(_search(docs, name, items, window).filter("size(passages) > 0").checkpoint())
        items.unpersist()
    if rows is not found:
        key = ["doc_id", "text_hash"]
        hits = found.groupBy(key).agg(
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"), F.flatten(F.collect_set("passages")).alias("passages")
        )
        hits = hits.select("items", F.udf(merged, PASSAGES, useArrow=True)("passages").alias("passages"), *(F.col(k).alias(f"hit_{k}") for k in key))
        same = rows["doc_id"].eqNullSafe(hits["hit_doc_id"]) & (rows["text_hash"] == hits["hit_text_hash"])
        rows = rows.drop("items", "passages").join(hits, same, "left")
        rows = rows.withColumns({"items": F.coalesce("items", F.array().cast("array<long>")), "passages": F.coalesce("passages", F.array().cast(PASSAGES))})
    n_hit = F.aggregate("passages", F.lit(0).cast("long"), lambda n, x: n + x["after"] - x["first"])
    spans = F.transform("passages", lambda x: F.struct(x["start"].cast("int").alias("start"), x["end"].cast("int").alias("end")))
    return rows.select("doc_id", "n_words", n_hit.alias("n_hit"), "items", spans.alias("spans"))


def clean_documents(docs: DataFrame, benchmark: DataFrame, window: int = 10, part_bytes: int = PART_BYTES) -> DataFrame:
    """The rows of ``docs``, with all their columns, that share no window with the benchmark.

    Null and wordless texts stay, and so do rows without an id or with a repeated
    one, each judged by its own text.  An empty benchmark keeps all rows.
    """
    parts = benchmark_parts(benchmark, part_bytes)
    name, items = next(parts)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = patterns_of(name, items, window)
        for batch in small(batches):
            yield batch.filter(pa.array([not patterns.search(text)[2] for text in batch["text"].to_pylist()]))

    kept = docs.mapInArrow(keep, docs.schema)
    for other, more in parts:
        ensure_checkpoint_dir(docs.sparkSession)
        quoting = _search(docs, other, more, window).filter("size(passages) > 0").select("text_hash").distinct().checkpoint()
        kept = kept.join(quoting, F.xxhash64(kept["text"]) == quoting["text_hash"], "left_anti")
        more.unpersist()
    return kept
