"""Token ids in binary shard files.

Every id takes the fewest bits that hold the vocabulary's largest id.  A shard
file holds, one after the other:

* the packed ids, in blocks of ``BLOCK`` ids (the last may be shorter), each starting at a whole byte;
* the index: ``doc_id`` of each document (int64), the number of ids before each document and at the end
  (uint64, one more than there are documents), the byte offset of each block and of their end (uint64), and a bit
  for each document, least significant first, that is set if it has no ``doc_id``;
* the trailer: number of documents and of blocks (uint64 each), bits for each id (uint32) and ``MAGIC`` (uint32).

All numbers are little-endian.  The trailer leads to the index and the index to
the blocks, so any document is read without what lies before it, and a block is
unpacked by numpy at once.  Ids of a shard follow those of the shard before it.
"""

from __future__ import annotations

import re
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from hirewire.llm.batches import small

MAGIC = 0x53544943
BLOCK = 1 << 16
TRAILER = struct.Struct("<QQII")
#: An executor has several Python workers, which live on after a stage, and each keeps its own cache.
CACHE_WORDS = 700_000


def bits_for(vocab_size: int) -> int:
    """Bits that hold every id below ``vocab_size``."""
    return max(1, (vocab_size - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids as consecutive groups of ``bits`` bits, least significant first."""
    raw = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4)
    if bits % 8 == 0:
        return raw[:, : bits // 8].tobytes()
    return np.packbits(np.unpackbits(raw, axis=1, bitorder="little")[:, :bits], bitorder="little").tobytes()


def unpack(data: bytes, n: int, bits: int) -> np.ndarray:
    """The ``n`` ids that ``pack`` has packed."""
    raw = np.zeros((n, 4), np.uint8)
    if bits % 8 == 0:
        raw[:, : bits // 8] = np.frombuffer(data, np.uint8, n * bits // 8).reshape(n, bits // 8)
    else:
        each = np.unpackbits(np.frombuffer(data, np.uint8), count=n * bits, bitorder="little").reshape(n, bits)
        raw[:, : (bits + 7) // 8] = np.packbits(each, axis=1, bitorder="little")
    return raw.view("<u4").ravel()


LATIN = "".join(map(chr, [*range(0xC0, 0xD7), *range(0xD8, 0xF7), *range(0xF8, 0x100)]))


def _little(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordIds(dict):
    """Ids of words as little-endian 32-bit integers, found when first asked for.

    Most words are Latin letters with a few marks behind them.  Where the tokenizer
    lower-cases, splits these apart and works on bytes, which is tried on
    ``PROBES``, the letters go straight to its model.  All other words take its
    whole path.  Letters are kept here in lower case, as a word among the others,
    so that a large vocabulary isn't held twice in every Python worker.
    """

    PLAIN = re.compile(f"([A-Za-z{LATIN}]+)([!-&(-/:;=>?@[-`{{-~]*)")
    BYTES = {ord(c): ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(c)[0][0] for c in LATIN}
    PROBES = ("Word", "word,", "WORDS!!", "ab|", "Zebra.", "x?!", "It:", "don;", "Été,", "größe", "Ñandú.", "per%%%", "a***")

    def __init__(self, tokenizer: Tokenizer):
        super().__init__({"": b""})
        self.tokenizer = tokenizer
        self.direct = all(self._plain(*self.PLAIN.fullmatch(w).groups()) == self._whole(w) for w in self.PROBES)
        if not self.direct:  # what the probes have left here may be wrong
            self.clear()
            self[""] = b""

    def _whole(self, word: str) -> bytes:
        return _little(self.tokenizer.encode(word, add_special_tokens=False).ids)

    def _plain(self, letters: str, marks: str) -> bytes:
        stem = letters.lower()
        if (ids := self.get(stem)) is None:
            ids = self[stem] = _little([t.id for t in self.tokenizer.model.tokenize(stem.translate(self.BYTES))])
        if marks not in self:
            self[marks] = self._whole(marks)
        return ids + self[marks]

    def __missing__(self, word: str) -> bytes:
        plain = self.PLAIN.fullmatch(word) if self.direct else None
        ids = self[word] = self._plain(*plain.groups()) if plain else self._whole(word)
        return ids


class WordEncoder:
    """Encodes texts through a cache of words.

    No token reaches across a space or a line feed in tokenizers that split at
    white space and drop it, so a text's ids are those of its words.  A full cache
    starts anew, which bounds the memory.
    """

    def __init__(self, tokenizer: Tokenizer, end_id: int):
        self.tokenizer, self.end, self.words = tokenizer, np.uint32(end_id).astype("<u4").tobytes(), WordIds(tokenizer)

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a text and the end id; a null text is empty."""
        if len(self.words) > CACHE_WORDS:
            self.words = WordIds(self.tokenizer)
        words = text.replace("\n", " ").split(" ") if text else []
        return np.frombuffer(b"".join(map(self.words.__getitem__, words)) + self.end, "<u4")


@cache
def encoder_of(tokenizer_file: str, end_id: int) -> WordEncoder:
    """One encoder for each Python worker, so that its cache outlasts a task."""
    return WordEncoder(Tokenizer.from_file(tokenizer_file), end_id)


class ShardWriter:
    """Writes one shard file; memory holds one block of ids and the index."""

    def __init__(self, out: pa.NativeFile, bits: int):
        self.out, self.bits, self.rest, self.at = out, bits, np.empty(0, "<u4"), 0
        self.docs, self.starts, self.blocks = [], [0], [0]

    def add(self, doc_ids: list[int | None], ids: list[np.ndarray]) -> None:
        self.docs += doc_ids
        for x in ids:
            self.starts.append(self.starts[-1] + len(x))
        self.rest = np.concatenate([self.rest, *ids])
        whole = len(self.rest) // BLOCK * BLOCK
        for i in range(0, whole, BLOCK):
            self._block(self.rest[i : i + BLOCK])
        self.rest = self.rest[whole:]

    def _block(self, ids: np.ndarray) -> None:
        packed = pack(ids, self.bits)
        self.out.write(packed)
        self.blocks.append(self.blocks[-1] + len(packed))

    def close(self) -> None:
        if len(self.rest):
            self._block(self.rest)
        self.out.write(np.array([x or 0 for x in self.docs], "<i8").tobytes() + np.array(self.starts + self.blocks, "<u8").tobytes())
        self.out.write(np.packbits([x is None for x in self.docs], bitorder="little").tobytes())
        self.out.write(TRAILER.pack(len(self.docs), len(self.blocks) - 1, self.bits, MAGIC))
        self.out.close()


class ShardReader:
    """Random access to the documents of one shard file."""

    def __init__(self, source: pa.NativeFile):
        self.source = source
        size = source.size()
        n_docs, n_blocks, self.bits, magic = TRAILER.unpack(source.read_at(TRAILER.size, size - TRAILER.size))
        if magic != MAGIC:
            raise ValueError("not a token shard file")
        length = 8 * (n_docs + n_docs + 1 + n_blocks + 1) + (n_docs + 7) // 8
        index = source.read_at(length, size - TRAILER.size - length)
        self.doc_ids = np.frombuffer(index, "<i8", n_docs)
        self.starts = np.frombuffer(index, "<u8", n_docs + 1, 8 * n_docs).astype(np.int64)
        self.blocks = np.frombuffer(index, "<u8", n_blocks + 1, 8 * (2 * n_docs + 1)).astype(np.int64)
        flags = np.frombuffer(index, np.uint8, offset=8 * (2 * n_docs + n_blocks + 2))
        self.nameless = np.unpackbits(flags, count=n_docs, bitorder="little").astype(bool)
        self.held, self.ids = -1, np.empty(0, "<u4")

    def block(self, k: int) -> np.ndarray:
        if k != self.held:
            n = min(BLOCK, int(self.starts[-1]) - k * BLOCK)
            data = self.source.read_at(int(self.blocks[k + 1] - self.blocks[k]), int(self.blocks[k]))
            self.held, self.ids = k, unpack(data, n, self.bits)
        return self.ids

    def document(self, i: int) -> np.ndarray:
        """Ids of the ``i``-th document of the shard."""
        a, b = int(self.starts[i]), int(self.starts[i + 1])
        parts = [self.block(k)[max(0, a - k * BLOCK) : b - k * BLOCK] for k in range(a // BLOCK, (b - 1) // BLOCK + 1)] if b > a else []
        return np.concatenate(parts) if parts else np.empty(0, "<u4")


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder given as a path or as a URI."""
    return fs.FileSystem.from_uri(uri) if "://" in uri or uri.startswith("file:") else (fs.LocalFileSystem(), uri)


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 2) -> DataFrame:
    """Encode documents and write their ids in ascending ``doc_id`` order.

    ``docs`` needs ``doc_id`` and ``text``.  ``folder`` must be new and shared by
    all executors.  Each document ends with ``end_id``.  Returns the list of
    shards, also kept as Parquet in ``folder``: ``shard`` (position), ``path``,
    ``n_docs``, ``n_ids`` and ``first_id`` (ids in all shards before it).

    * A null or empty text gives the end id alone.
    * Rows that repeat a ``doc_id`` are written one after the other, ordered by text.
    * Rows without ``doc_id`` come last, ordered by text.
    * An empty table gives an empty list.

    A task that is run again writes a new file, and the list names the file of
    the attempt that was committed, so lost executors leave no gaps or repeats.
    """
    spark = docs.sparkSession

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, files, writer = encoder_of(tokenizer_file, end_id), open_folder(folder), None
        bits = bits_for(max(encoder.tokenizer.get_vocab_size(), end_id + 1))
        shard = TaskContext.get().partitionId()
        path = f"{files[1]}/ids/{shard:07d}-{uuid.uuid4().hex}.bits"
        for batch in small(batches):
            if writer is None:
                files[0].create_dir(f"{files[1]}/ids", recursive=True)
                writer = ShardWriter(files[0].open_output_stream(path), bits)
            writer.add(batch["doc_id"].to_pylist(), [encoder.encode(text) for text in batch["text"].to_pylist()])
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_pylist([{"shard": shard, "path": path, "n_docs": len(writer.docs), "n_ids": writer.starts[-1]}])

    by_id = F.col("doc_id").asc_nulls_last()
    ordered = docs.select("doc_id", "text").repartitionByRange(by_id).sortWithinPartitions(by_id, "text")
    ordered.mapInArrow(write, "shard long, path string, n_docs long, n_ids long").write.parquet(f"{folder}/shards")
    return list_shards(spark, folder)


def list_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shards written to ``folder``, with the number of ids before each."""
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row a file
    return spark.read.parquet(f"{folder}/shards").withColumn("first_id", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def map_documents(
    shards: DataFrame, folder: str, function: Callable[[np.ndarray], int], name: str
) -> DataFrame:
    """Read every document of the shards and apply ``function`` to its ids.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and the function's integer result as column ``name``.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), (name, pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with open_folder(folder)[0].open_input_file(row["path"]) as source:
                    shard = ShardReader(source)
                    results = [function(shard.document(i)) for i in range(len(shard.doc_ids))]
                columns = [row["first_id"] + shard.starts[:-1], np.diff(shard.starts), results]
                doc_ids = pa.array(shard.doc_ids, pa.int64(), mask=shard.nameless)
                yield pa.RecordBatch.from_arrays([doc_ids, *(pa.array(x, pa.int64()) for x in columns)], schema=schema)

    # With a stated number of partitions, adaptive execution doesn't merge the short list of shards into one task.
    return shards.repartitionByRange(max(1, shards.count()), "shard").mapInArrow(read, f"doc_id long, start long, n_tokens long, {name} long")


def crc32_of(ids: np.ndarray) -> int:
    """CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))
