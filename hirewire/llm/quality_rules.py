"""Quality rules: repetition, symbols, and divergence from the usual text of a language.

Every language gets two reference histograms from all its documents: of character
classes, and of its most common words beside all other words.  A document whose
own histogram lies far from the reference, by Jensen-Shannon distance (0: equal,
1: nothing in common), is not ordinary text of its language.  Short documents
have unreliable histograms and aren't judged by them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirewire.session import ensure_checkpoint_dir

BLANKS = r"[\x20\x09-\x0D]+"
STRIP = " \t\n\x0b\f\r"
SYMBOLS = r"[#*$%&|<>]"
#: Character classes.  White space is one more, and all other characters, mostly lower-case letters, another: the two
#: most frequent classes follow from lengths without a match for each character.
CLASSES = ["[A-Z]", r"[\p{L}&&[^a-zA-Z]]", "[0-9]", "[.,;:]", "[!?]", SYMBOLS]
#: Characters in none of ``CLASSES`` that make up most of many texts: dropped once, they aren't searched for every class.
PLAIN = r"[a-z\x20\x09-\x0D]+"
#: Enough for the words of the longest text that a row can hold.
POSITION_BITS = 31
MAX_BROADCAST_LANGUAGES = 1000


@dataclass(frozen=True)
class Limits:
    """What a kept document may have at most, and what it takes to judge it."""

    class_distance: float = 0.3
    word_distance: float = 0.45
    min_chars: int = 200
    min_words: int = 100
    min_reference_docs: int = 50
    common_words: int = 20


def words_of(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    stripped = F.btrim(text, F.lit(STRIP))
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(F.split(stripped, BLANKS))


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(STRIP)) != "")
    return F.size(lines) - F.size(F.array_distinct(lines))


def window_hashes(words: Column) -> Column:
    """Hashes of all windows of three words."""
    return F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)),
    )


def repeated_words(texts: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words in windows of three, given as ``windows``, that are found twice or more.

    Sorting brings equal windows together, which takes time in proportion to the
    text's length even where a few windows fill a long text.  First, one integer
    holds the upper bits of a window's hash and its position, and plain integers
    sort fast; only windows that agree in these bits are then compared in full.
    Each sorted array is a column of its own, since an expression inside a lambda
    is computed again for every element.
    """
    mask = (1 << POSITION_BITS) - 1

    def upper_equal(x: Column, y: Column) -> Column:
        return F.shiftrightunsigned(x.bitwiseXOR(y), POSITION_BITS) == 0

    def position(x: Column) -> Column:
        return x.bitwiseAND(F.lit(mask)).cast("int")

    packed = F.sort_array(F.transform("windows", lambda h, i: h.bitwiseAND(F.lit(~mask)).bitwiseOR(i.cast("long"))))
    near = F.filter("packed", lambda x, k: upper_equal(x, F.get("packed", k - 1)) | upper_equal(x, F.get("packed", k + 1)))
    placed = F.sort_array(F.transform("near", lambda x: F.struct(F.get("windows", position(x)).alias("h"), position(x).alias("i"))))
    twice = F.filter("placed", lambda x, k: (x["h"] == F.get("placed", k - 1)["h"]) | (x["h"] == F.get("placed", k + 1)["h"]))
    lengths = F.transform("starts", lambda p, k: F.least(F.lit(3), F.coalesce(F.get("starts", k + 1) - p, F.lit(3))))
    return (
        texts.withColumn("packed", packed)
        .withColumn("near", near)
        .withColumn("placed", placed)
        .withColumn("starts", F.sort_array(F.transform(twice, lambda x: x["i"])))
        .withColumn("n_repeat_words", F.coalesce(F.aggregate(lengths, F.lit(0), lambda a, b: a + b), F.lit(0)))
    )


def shares(counts: Column) -> Column:
    """A histogram's bins as shares of its sum; null if that is 0."""
    total = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
    return F.when(total > 0, F.zip_with(counts, F.array_repeat(total, F.size(counts)), lambda n, t: n / t))


def jensen_shannon(p: Column, q: Column) -> Column:
    """Distance of two histograms of shares with equal bins; null if either is null."""

    def part(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)

    terms = F.zip_with(p, q, lambda a, b: (part(a, b) + part(b, a)) / 2)
    distance = F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda a, b: a + b)))
    return F.when(p.isNotNull() & q.isNotNull(), distance)


def common_words(texts: DataFrame, n: int) -> DataFrame:
    """The ``n`` most frequent words of each language over all its texts, as array ``common``."""
    counts = texts.select("lang", F.explode(words_of(F.col("text"))).alias("word")).groupBy("lang", "word").agg(F.count("*").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    top = counts.withColumn("rank", rank).filter(F.col("rank") <= n)
    return top.groupBy("lang").agg(F.array_sort(F.collect_list("word")).alias("common"))


def count_classes(text: Column) -> Column:
    """Number of characters in each of ``CLASSES``.

    The text without ``PLAIN`` is a lambda's argument, so it is computed once and not for every class.
    """
    others = F.regexp_replace(text, PLAIN, "")
    return F.transform(F.array(others), lambda t: F.array(*(F.regexp_count(t, F.lit(c)).cast("double") for c in CLASSES)))[0]


def _count_common(common: Column) -> Column:
    """How often each common word occurs in column ``joined``, where each word has a space on either side."""

    def count(word: Column) -> Column:
        without = F.replace("joined", F.concat(F.lit(" "), word, F.lit(" ")), F.lit(""))
        return ((F.octet_length("joined") - F.octet_length(without)) / (F.octet_length(word) + 2)).cast("double")

    return F.transform(common, count)


def _with_rest(known: str, total: Column) -> Column:
    """Histogram ``known`` with one more bin for the rest of ``total``."""
    return F.concat(known, F.array(total - F.aggregate(known, F.lit(0.0), lambda a, b: a + b)))


def _sums(measured: DataFrame, column: str) -> DataFrame:
    """Histogram ``column`` summed over each language."""
    bins = measured.select("lang", F.posexplode(column).alias("bin", "n")).groupBy("lang", "bin").agg(F.sum("n").alias("n"))
    return bins.groupBy("lang").agg(F.transform(F.array_sort(F.collect_list(F.struct("bin", "n"))), lambda x: x["n"]).alias(f"usual_{column}"))


def judge(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Measure every document and decide whether to keep it.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``.  Returns one row for each
    input row: ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (under 50 words, or over
    half of them repeated), ``kept``, and the distances ``class_distance`` and
    ``word_distance``.

    * A null text is empty; it fails.
    * A null language is one of its own.
    * Languages of fewer than ``min_reference_docs`` documents have no reference and judge none.
    * Repeated rows are judged alike and count each time in the references.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select("doc_id", "lang", F.coalesce("text", F.lit("")).alias("text"))
    common = common_words(texts, limits.common_words).withColumn("longest", F.array_max(F.transform("common", F.octet_length))).checkpoint()
    small = F.broadcast if common.count() <= MAX_BROADCAST_LANGUAGES else lambda x: x
    text, words = F.col("text"), F.col("words")
    short = F.filter("words", lambda word: F.octet_length(word) <= F.col("longest"))  # the others are no common words
    split = (
        texts.join(small(common.withColumnRenamed("lang", "name")), F.col("lang").eqNullSafe(F.col("name")), "left")
        .withColumn("words", words_of(text))
        .withColumn("joined", F.concat(F.lit(" "), F.array_join(short, "  "), F.lit(" ")))
        .withColumn("windows", window_hashes(words))
        .withColumn("n_chars", F.length(text))
        .withColumn("word_chars", F.length(F.array_join("words", "")))
        .withColumn("known_classes", F.concat(count_classes(text), F.array((F.col("n_chars") - F.col("word_chars")).cast("double"))))
        .withColumn("known_words", _count_common(F.coalesce("common", F.array().cast("array<string>"))))
    )
    measured = (
        repeated_words(split)
        .select(
            "doc_id",
            "lang",
            F.size("words").cast("long").alias("n_words"),
            F.col("word_chars").cast("long").alias("word_chars"),
            F.col("known_classes")[len(CLASSES) - 1].cast("long").alias("n_symbols"),
            repeated_lines(text).cast("long").alias("n_dup_lines"),
            F.col("n_repeat_words").cast("long").alias("n_repeat_words"),
            _with_rest("known_classes", F.col("n_chars")).alias("classes"),
            _with_rest("known_words", F.size("words")).alias("common"),
        )
        .checkpoint()
    )
    sizes = measured.groupBy("lang").agg(F.count("*").alias("n_docs")).filter(F.col("n_docs") >= limits.min_reference_docs)
    usual = sizes
    for column in ("classes", "common"):
        sums = _sums(measured, column).withColumnRenamed("lang", "name")
        usual = usual.join(sums, F.col("lang").eqNullSafe(F.col("name"))).drop("name")
    usual = usual.withColumnRenamed("lang", "name").checkpoint()
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    strange = F.lit(False)
    for distance, least, size in (("class_distance", limits.min_chars, "word_chars"), ("word_distance", limits.min_words, "n_words")):
        strange |= F.coalesce(F.col(distance) > getattr(limits, distance), F.lit(False)) & (F.col(size) >= least)
    return (
        measured.join(small(usual), F.col("lang").eqNullSafe(F.col("name")), "left")
        .withColumn("class_distance", jensen_shannon(shares(F.col("classes")), shares(F.col("usual_classes"))))
        .withColumn("word_distance", jensen_shannon(shares(F.col("common")), shares(F.col("usual_common"))))
        .withColumn("base_failed", failed)
        .select(
            *("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"),
            (~F.col("base_failed") & ~strange).alias("kept"),
            "class_distance",
            "word_distance",
        )
    )
