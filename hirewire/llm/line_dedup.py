"""Removal of lines that many documents share.

A line's key is the line without white space at its ends and with A-Z in lower
case.  Keys are compared as 128-bit hashes, so a shuffle moves a few bytes for
each line, whatever its length.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"


def line_key(line: Column) -> Column:
    """The text by which lines are compared."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), string.ascii_uppercase, string.ascii_lowercase)


def drop_shared_lines(docs: DataFrame, min_chars: int = 10, min_docs: int = 2) -> DataFrame:
    """Drop lines found in at least ``min_docs`` documents, except in the smallest ``doc_id`` that holds them.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id``, ``text`` (what is left), ``n_lines`` (before dropping) and
    ``n_dropped``, one row for each input row.

    * A null or empty text is one empty line.
    * Keys of fewer than ``min_chars`` code points are never dropped.
    * A line repeated only inside one document stays; the keeper keeps all its copies.
    * Rows that repeat a ``doc_id`` count as one document, and each is cleaned by itself.
    * A row without ``doc_id`` can't keep a line for others: it doesn't count, and nothing is dropped from it.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lines = (
        texts.filter("doc_id is not null")
        .select("doc_id", F.xxhash64("text").alias("version"), F.posexplode(F.split("text", "\n", -1)).alias("pos", "line"))
        .withColumn("line", line_key(F.col("line")))
        .filter(F.length("line") >= min_chars)
        .select("doc_id", "version", "pos", F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2"))
    )
    # distinct() spreads a frequent line over many tasks; the count then sums partial counts.
    shared = (
        lines.select("h1", "h2", "doc_id")
        .distinct()
        .groupBy("h1", "h2")
        .agg(F.count("*").alias("n_docs"), F.min("doc_id").alias("keeper"))
        .filter(F.col("n_docs") >= min_docs)
        .drop("n_docs")
    )
    dropped = (
        lines.join(shared, ["h1", "h2"])
        .filter("doc_id > keeper")
        .groupBy("doc_id", "version")
        .agg(F.collect_set("pos").alias("dropped"))
    )
    # array_except() hashes, so a text with very many dropped lines still takes time in proportion to its lines.
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    return (
        texts.withColumn("version", F.xxhash64("text"))
        .join(dropped, ["doc_id", "version"], "left")
        .withColumn("lines", F.split("text", "\n", -1))
        .select(
            "doc_id",
            F.when(F.col("dropped").isNull(), F.col("text"))
            .otherwise(F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n"))
            .alias("text"),
            F.size("lines").cast("long").alias("n_lines"),
            F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        )
    )
