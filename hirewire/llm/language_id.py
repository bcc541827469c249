"""Language identification by character language models.

Each language has an interpolated Kneser-Ney model of the characters of its
texts.  The models of all languages share one table for each order: the sorted
hashes of all n-grams seen in any language, beside their log-probabilities in
every language.  A text goes to the language that needs the fewest bits for each
of its characters, and is rejected when even that one needs too many.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirewire.llm.batches import small
from hirewire.llm.hashing import mix

UNKNOWN = "und"
ORDER = 4
DISCOUNT = 0.75
SPACE = 32
EVIDENCE = 20
SCORED = ["lang_pred", "score", "nats", "n_letters", "accepted"]
_MULTIPLIERS = mix(np.arange(8, dtype=np.uint64), 21) | np.uint64(1)


def _folding() -> np.ndarray:
    """For each code point its lower-case letter; a space for all that aren't letters."""
    table = np.full(0x110000, SPACE, np.uint32)
    for point in range(0x40000):  # no letter lies beyond
        if (c := chr(point)).isalpha():
            table[point] = ord(low) if len(low := c.lower()) == 1 else point
    return table


_table: list[np.ndarray] = []


def letters(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Folded characters of all texts, and where each text begins in them, with the end.

    A text is ``ORDER - 1`` spaces, the history of its first character, and then
    its words, each with one space behind it.
    """
    if not _table:
        _table.append(_folding())
    parts = [" " * (ORDER - 1) + (t or "") + " " for t in texts]
    folded = _table[0][np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), np.uint32)]
    starts = np.cumsum([0] + [len(p) for p in parts])
    keep = folded != SPACE
    keep[1:] |= keep[:-1].copy()
    for i in range(ORDER - 1):
        keep[starts[:-1] + i] = True
    return folded[keep], np.concatenate(([0], np.cumsum(keep)))[starts]


def gram_hashes(characters: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` characters that end at each position."""
    padded = np.concatenate((np.full(n - 1, SPACE, np.uint32), characters)).astype(np.uint64)
    hashes = np.zeros(len(characters), np.uint64)
    for i in range(n):
        hashes += padded[i : i + len(characters)] * _MULTIPLIERS[n - 1 - i]
    return mix(hashes, n)


@dataclass
class Models:
    """Models of all languages.  For each order from 1: ``grams``, sorted hashes; ``scores``, log-probabilities of
    their last character, one column a language; ``backoff``, log weights of lower orders after them.  ``limit``: for
    each language the most nats a character of an accepted text."""

    languages: list[str]
    grams: list[np.ndarray]
    scores: list[np.ndarray]
    backoff: list[np.ndarray]
    unseen: float
    limit: np.ndarray

    def log_probabilities(self, characters: np.ndarray) -> np.ndarray:
        """Log-probability of each character after those before it, one column a language."""
        hashes = [gram_hashes(characters, n + 1) for n in range(ORDER)]
        return self._order(len(self.grams), np.arange(len(characters)), hashes)

    def _order(self, n: int, at: np.ndarray, hashes: list[np.ndarray]) -> np.ndarray:
        if n == 0:
            return np.full((len(at), len(self.languages)), self.unseen, np.float32)
        row, seen = _find(self.grams[n - 1], hashes[n - 1][at])
        result = self.scores[n - 1][row]
        if not seen.all():
            left = at[~seen]
            lower = self._order(n - 1, left, hashes)
            if n > 1:
                row, known = _find(self.grams[n - 2], hashes[n - 2][left - 1])
                lower += self.backoff[n - 2][row] * known[:, None]
            result[~seen] = lower
        return result

    def cross_entropies(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Nats a character of each text in each language, and the text's number of characters (0: no letter)."""
        characters, starts = letters(texts)
        sums = np.zeros((len(characters) + 1, len(self.languages)))
        np.cumsum(self.log_probabilities(characters), axis=0, out=sums[1:])
        first, n = starts[:-1] + ORDER - 1, np.diff(starts) - ORDER + 1
        return (sums[first] - sums[starts[1:]]) / np.maximum(n, 1)[:, None], n

    def accept(self, nats: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Whether texts of ``n`` characters have letters and suit their likeliest language."""
        return (n > 0) & (nats.min(axis=1) <= self.limit[nats.argmin(axis=1)])


def _find(table: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    row = np.minimum(np.searchsorted(table, hashes), len(table) - 1)
    return row, table[row] == hashes


def count_grams(texts: list[str]) -> pd.Series:
    """How often each string of ``ORDER`` characters occurs."""
    characters, starts = letters(texts)
    scored = np.ones(len(characters), bool)
    for i in range(ORDER - 1):
        scored[starts[:-1] + i] = False
    _, first, counts = np.unique(gram_hashes(characters, ORDER)[scored], return_index=True, return_counts=True)
    ends = np.flatnonzero(scored)[first]
    points = np.stack([characters[ends - i] for i in range(ORDER - 1, -1, -1)], axis=1)
    return pd.Series(counts, [row.tobytes().decode("utf-32-le", "surrogatepass") for row in np.ascontiguousarray(points, "<u4")])


def fit(counts: dict[str, pd.Series]) -> Models:
    """Interpolated Kneser-Ney models from the counts of each language's strings of ``ORDER`` characters."""
    languages = sorted(counts)
    tables = [pd.DataFrame({x: counts[x] for x in languages}).fillna(0.0)]
    while len(tables) < ORDER:  # a shorter string counts once for each character seen before it
        tables.insert(0, (tables[0] > 0).groupby(tables[0].index.str[1:]).sum().astype(float))
    unseen = -np.log(len(tables[0]) + 1)
    lower, models = None, Models(languages, [], [], [], unseen, np.full(len(languages), np.inf))
    for n, table in enumerate(tables, 1):
        history = table.index.str[:-1]
        total, kinds = table.groupby(history).sum(), (table > 0).groupby(history).sum()
        weight = (DISCOUNT * kinds / total).where(total > 0, 1.0)
        below = np.exp(unseen) if lower is None else lower.loc[table.index.str[1:]].to_numpy()
        own = (table - DISCOUNT).clip(lower=0).to_numpy() / total.loc[history].clip(lower=1).to_numpy()
        lower = pd.DataFrame(own + weight.loc[history].to_numpy() * below, table.index, languages)
        if n > 1:
            models.backoff.append(np.log(weight.reindex(order).fillna(1.0)).to_numpy(np.float32))
        points = np.frombuffer("".join(table.index).encode("utf-32-le", "surrogatepass"), np.uint32)
        hashes = gram_hashes(points, n)[n - 1 :: n]
        by_hash = np.argsort(hashes)
        order = table.index[by_hash]
        models.grams.append(hashes[by_hash])
        models.scores.append(np.log(lower.to_numpy()[by_hash]).astype(np.float32))
    return models


def train(labelled: DataFrame, max_docs: int = 2000) -> Models:
    """Learn a model of every language in ``labelled`` (``doc_id``, ``text``, ``lang``).

    At most ``max_docs`` documents of each language are used, those with the
    smallest hashes of ``doc_id``; a fifth of them sets the language's limit for
    rejection.  Of rows that repeat a ``doc_id`` in a language, the first text counts.

    Without any labelled text, the only language is ``und``, which accepts every text with letters.

    Only hashes below a bound that about four times ``max_docs`` documents of
    the language keep are ranked, so no task ranks a whole language.
    """
    usable = labelled.filter("lang is not null and text is not null and doc_id is not null").select("doc_id", "text", "lang")
    sizes = usable.groupBy("lang").agg(F.count("*").alias("n_docs"))
    share = F.xxhash64("doc_id") / F.lit(2.0**64) + 0.5
    low = usable.select("doc_id", "lang").join(F.broadcast(sizes), "lang").filter(share * F.col("n_docs") <= 4 * max_docs)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = low.select("doc_id", "lang").distinct().withColumn("rank", rank).filter(F.col("rank") <= max_docs)
    # At most max_docs ids of each language: small enough for every task, so that the corpus isn't shuffled.
    sample = usable.join(F.broadcast(chosen), ["doc_id", "lang"]).groupBy("doc_id", "lang", "rank").agg(F.min("text").alias("text"))
    sample = sample.persist()
    grams = (
        sample.filter("rank % 5 <> 0 or rank < 5")
        .groupBy("lang")
        .applyInPandas(
            lambda rows: count_grams(rows["text"].tolist()).rename_axis("gram").reset_index(name="n").assign(lang=rows["lang"].iloc[0]),
            "lang string, gram string, n long",
        )
        .toPandas()
    )
    if grams.empty:
        sample.unpersist()
        return Models([UNKNOWN], [], [], [], 0.0, np.array([np.inf]))
    models = fit({lang: rows.set_index("gram")["n"] for lang, rows in grams.groupby("lang")})
    tried = held_out_nats(sample.filter("rank % 5 = 0 or rank < 5"), models)
    models.limit = limits(tried, models.languages)
    sample.unpersist()
    return models


def held_out_nats(docs: DataFrame, models: Models) -> pd.DataFrame:
    """For each language ``lang`` and model ``model``, the ``low``, ``middle`` and ``high`` nats a character of the texts."""
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            nats, n = shared.value.cross_entropies(batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays([batch["lang"], pa.array(n), pa.array(list(nats))], ["lang", "n", "nats"])

    each = docs.select("lang", "text").mapInArrow(measure, "lang string, n long, nats array<double>").filter(F.col("n") >= EVIDENCE)
    levels = F.percentile("nats", F.array(F.lit(0.05), F.lit(0.5), F.lit(0.95)))
    found = each.select("lang", F.posexplode("nats").alias("model", "nats")).groupBy("lang", "model").agg(levels.alias("levels"))
    return found.select("lang", "model", *(F.col("levels")[i].alias(x) for i, x in enumerate(("low", "middle", "high")))).toPandas()


def limits(tried: pd.DataFrame, languages: list[str]) -> np.ndarray:
    """For each language the most nats a character of an accepted text.

    That is what all but a twentieth of its held-out texts need, and a margin: as
    much again as these lie above the middle one, or a tenth, but at most half the
    way to the texts of the nearest other language.  A few wrong labels don't move
    it, nor do the letters of other languages.  A language without held-out texts
    has the widest limit of the others.
    """
    found = np.full(len(languages), np.nan)
    for i, language in enumerate(languages):
        under = tried[tried["model"] == i]
        own, others = under[under["lang"] == language], under[under["lang"] != language]
        if len(own):
            high = own["high"].iloc[0]
            margin = max(high - own["middle"].iloc[0], high / 10)
            found[i] = high + min([margin, *(x for x in (others["low"] - high) / 2 if x > 0)])
    return np.where(np.isnan(found), np.nanmax(found) if not np.isnan(found).all() else np.inf, found)


def score(docs: DataFrame, models: Models, extra: str | None = None) -> DataFrame:
    """Language of each document.

    ``docs`` needs ``doc_id`` and ``text``.  Returns ``doc_id``, ``lang_pred``,
    ``score``, ``nats`` (a character, in that language), ``n_letters`` (with the
    spaces between words) and ``accepted``, one row for each input row.

    * A null text or one without letters gets ``und``, the score 0, and isn't accepted.
    * ``score`` is the language's share of the evidence of ``EVIDENCE`` characters, or of all if there are fewer.
    * A text is rejected if it needs more nats a character than the language's own texts do; see :func:`limits`.
    * Equally likely languages: the first by name.
    """
    names = np.array(models.languages, object)
    shared = docs.sparkSession.sparkContext.broadcast(models)
    columns = ["doc_id", *([extra] if extra else [])]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            nats, n = shared.value.cross_entropies(batch["text"].to_pylist())
            best = nats.argmin(axis=1)
            least = nats[np.arange(len(n)), best]
            share = 1 / np.exp((least[:, None] - nats) * np.minimum(n, EVIDENCE)[:, None]).sum(axis=1)
            found = [np.where(n > 0, names[best], UNKNOWN), np.where((n > 0) & (names[best] != UNKNOWN), share, 0.0), least, n, shared.value.accept(nats, n)]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in columns), *map(pa.array, found)], [*columns, *SCORED])

    kinds = "doc_id long, " + (f"{extra} string, " if extra else "") + "lang_pred string, score double, nats double, n_letters long, accepted boolean"
    return docs.select(*columns, "text").mapInArrow(predict, kinds)


def accepted_documents(docs: DataFrame, models: Models) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose language is accepted."""
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            nats, n = shared.value.cross_entropies(batch["text"].to_pylist())
            yield batch.filter(pa.array(shared.value.accept(nats, n)))

    return docs.mapInArrow(keep, docs.schema)


def is_held_out(doc_id: Column) -> Column:
    """A fixed quarter of all documents, kept for measuring a model."""
    return F.crc32(doc_id.cast("string")) % 4 == 2
