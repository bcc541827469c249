"""Removal of personal data and of the words that give it away.

Patterns find the protected entities: e-mail addresses, IP addresses, payment
card and phone numbers.  A word near an entity discloses it if the word alone
makes the entity likely: the disclosure of entity ``c`` by term ``t`` is the share
of the term's occurrences in the corpus that stand near the entity, ``P(c | t)``.
It is taken at the lower end of its confidence interval, so that one meeting is no
proof, and it doesn't depend on the size of the corpus.  Terms of high disclosure
are removed wherever they stand, since they give the entity away without it, and
terms of medium disclosure are generalised.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirewire.session import ensure_checkpoint_dir

# Kinds in the order in which spans of equal start are listed.  Possessive repeats and the conditions on what
# stands before a match change no match; they keep the time in proportion to the text.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"
TERM = r"\p{L}{2,}+"
SPAN = "struct<start: int, kind: int, end: int>"
REACH = 100  # characters before and after an entity, within its line, whose words are near it
SLOTS = 1 << 18


def occurrences(text: Column, pattern: str, wanted: Callable[[Column], Column] | None = None) -> Column:
    """All matches, or those whose value is ``wanted``, left to right, as structs of ``start``, ``end`` (code points,
    end exclusive) and ``value``."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        found = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"))
        longer = F.concat(state["found"], F.array(found))
        return F.struct(end.alias("at"), (F.when(wanted(pair["value"]), longer).otherwise(state["found"]) if wanted else longer).alias("found"))

    none = F.array().cast("array<struct<start: int, end: int, value: string>>")
    pairs = F.filter(F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("value")), lambda p: p["value"].isNotNull())
    found = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("found")), add, lambda state: state["found"])
    return F.when(F.regexp_like(text, F.lit(pattern)), found).otherwise(none)


def _holds(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def entities(text: Column) -> Column:
    """Protected entities of a text, sorted: structs of ``start``, ``kind`` (position in ``PATTERNS``), ``end`` and ``value``."""
    needs = {"email": "@", "ip": ".", "phone": "+"}
    none = F.array().cast("array<struct<start: int, kind: int, end: int, value: string>>")
    found = []
    for number, (kind, pattern) in enumerate(PATTERNS.items()):
        spans = F.transform(
            occurrences(text, pattern, lambda value: _holds(kind, value)),
            lambda x: F.struct(x["start"], F.lit(number).alias("kind"), x["end"], x["value"]),
        )
        found.append(F.when(F.contains(text, F.lit(needs[kind])), spans).otherwise(none) if kind in needs else spans)
    return F.array_sort(F.concat(*found))


def _surroundings(text: Column, found: Column) -> Column:
    """Each entity's value with the terms near it, which are outside of all addresses and not cut off."""

    def of(entity: Column) -> Column:
        first = F.greatest(entity["start"] - REACH, F.lit(0))
        before = F.substring_index(F.substring(text, first + 1, entity["start"] - first), "\n", -1)
        after = F.substring_index(F.substring(text, entity["end"] + 1, F.lit(REACH)), "\n", 1)
        # A part that reaches as far as it may can begin or end within a word.
        before = F.when(F.length(before) < REACH, before).otherwise(F.regexp_replace(before, r"^[^\s]+", ""))
        after = F.when(F.length(after) < REACH, after).otherwise(F.regexp_replace(after, r"[^\s]+$", ""))
        near = F.concat(before, F.lit(" "), after)
        words = F.regexp_extract_all(F.lower(F.regexp_replace(near, PATTERNS["email"], " ")), F.lit(TERM), F.lit(0))
        return F.struct(F.lower(entity["value"]).alias("entity"), F.xxhash64(near).alias("line"), words.alias("terms"))

    return F.transform(found, of)


def lower_bound(share: Column, n: Column) -> Column:
    """Lower end of Wilson's confidence interval, one standard error wide, of a share observed ``n`` times."""
    return (share + 1 / (2 * n) - F.sqrt(share * (1 - share) / n + 1 / (4 * n * n))) / (1 + 1 / n)


def slots_of(terms: DataFrame) -> Callable[[Column], Column]:
    """A test that holds for all of the terms and few other words, of a fixed size whatever their number."""
    slot = F.pmod(F.xxhash64("term"), F.lit(SLOTS))
    bits = terms.select((slot / 64).cast("int").alias("place"), F.expr(f"shiftleft(1L, int(pmod(xxhash64(term), {SLOTS}) % 64))").alias("bit"))
    filled = {r["place"]: r["bits"] for r in bits.groupBy("place").agg(F.bit_or("bit").alias("bits")).collect()}
    known = F.split(F.lit(",".join(str(filled.get(i, 0)) for i in range(SLOTS // 64))), ",").cast("array<long>")

    def may_be(word: Column) -> Column:
        slot = F.pmod(F.xxhash64(F.lower(word)), F.lit(SLOTS))
        return F.getbit(F.get(known, (slot / 64).cast("int")), (slot % 64).cast("int")) == 1

    return may_be


def find_private_data(docs: DataFrame, generalise_at: float = 0.6, remove_at: float = 0.7) -> DataFrame:
    """Spans of each document that hold or disclose personal data.

    ``docs`` needs ``doc_id`` and ``text``.  Returns one row for each input row:
    ``doc_id``, ``version`` (a hash of the text), ``base`` (entities) and ``terms``
    (disclosing terms), both arrays of ``start``, ``kind`` and ``end``.  The kind of
    a term is 4 to be generalised and 5 to be removed.

    Copies of one line count once among the observations of ``P(c | t)``.  By default,
    a term that never occurs without the entity is generalised after two different
    lines and removed after three.

    * A null text is empty and has no spans.
    * Rows that repeat a ``doc_id`` are searched each by itself; rows without one have entities but no terms.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = (
        texts.withColumn("found", entities(F.col("text")))
        .select("doc_id", F.xxhash64("text").alias("version"), "found", F.when(F.size("found") > 0, _surroundings(F.col("text"), F.col("found"))).alias("near"))
        .checkpoint()
    )
    near = found.select(F.explode("near").alias("near")).select("near.entity", "near.line", F.explode("near.terms").alias("term"))
    words = texts.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(TERM), F.lit(0))).alias("term"))
    pairs = (
        near.groupBy("term", "entity", "line")
        .agg(F.count("*").alias("n"))
        .groupBy("term", "entity")
        .agg(F.sum("n").alias("together"), F.count("*").alias("lines"))
        .filter(lower_bound(F.lit(1.0), F.col("lines")) >= generalise_at)  # it would not do even if the term always met the entity
        .checkpoint()
    )
    asked = slots_of(pairs)
    counts = words.filter(asked(F.col("term"))).groupBy("term").agg(F.count("*").alias("n"))
    share = F.least(F.col("together") / F.col("n"), F.lit(1.0))
    telling = (
        pairs.join(counts, "term")
        .groupBy("term")
        .agg(F.max(lower_bound(share, F.col("lines") / share)).alias("disclosure"))
        .filter(F.col("disclosure") >= generalise_at)
        .select("term", F.when(F.col("disclosure") >= remove_at, 5).otherwise(4).alias("kind"))
        .checkpoint()
    )
    # Only words that may be telling leave their text, so no text is shuffled.
    may_tell = slots_of(telling)
    every_word = F.regexp_extract_all(F.col("text"), F.lit(TERM), F.lit(0))
    candidates = (
        texts.filter("doc_id is not null")
        .filter(F.exists(every_word, may_tell))
        .select("doc_id", F.xxhash64("text").alias("version"), F.explode(occurrences(F.col("text"), TERM, may_tell)).alias("t"))
        .select("doc_id", "version", "t.start", "t.end", F.lower("t.value").alias("term"))
    )
    terms = candidates.join(telling, "term").groupBy("doc_id", "version").agg(F.array_sort(F.collect_set(F.struct("start", "kind", "end"))).alias("terms"))
    base = F.transform("found", lambda x: F.struct(x["start"], x["kind"], x["end"]))
    outside = F.filter("terms", lambda t: ~F.exists("base", lambda e: (t["start"] < e["end"]) & (e["start"] < t["end"])))
    return found.select("doc_id", "version", base.alias("base")).join(terms, ["doc_id", "version"], "left").select(
        "doc_id", "version", "base", F.coalesce(outside, F.array().cast(f"array<{SPAN}>")).alias("terms")
    )


KINDS = [*PATTERNS, "term", "removed"]


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets, and removed terms by nothing.

    ``spans`` are sorted structs of ``start``, ``kind`` and ``end``; where they overlap, the first one counts and covers the others' rest.
    """

    def add(state: Column, span: Column) -> Column:
        kept = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        name = F.when(span["kind"] == len(KINDS) - 1, "").otherwise(F.concat(F.lit("["), F.element_at(F.array(*map(F.lit, KINDS)), span["kind"] + 1), F.lit("]")))
        mark = F.when(span["start"] >= state["at"], name).otherwise("")
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["out"], kept, mark).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(spans, start, add, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))


def sanitise(docs: DataFrame, **thresholds: float) -> DataFrame:
    """``doc_id`` and ``text`` without personal data and the terms that disclose it; see :func:`find_private_data`."""
    spans = find_private_data(docs, **thresholds).select("doc_id", "version", F.array_sort(F.concat("base", "terms")).alias("spans")).distinct()
    texts = docs.select("doc_id", "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("version")).alias("t")
    same = F.col("t.doc_id").eqNullSafe(F.col("s.doc_id")) & (F.col("t.version") == F.col("s.version"))
    return texts.join(spans.alias("s"), same, "left").select("t.doc_id", redact(F.col("text"), F.col("spans")).alias("text"))
