"""Corpus jobs over the tables of a folder: each returns one row for every document.

The operators return texts, spans and files; these jobs report them as counts
and digests, which are small and can be compared between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirewire.llm import (
    bottom_k,
    decontaminate,
    filter_audit,
    language_id,
    line_dedup,
    mixing,
    private_data,
    pseudo_likelihood,
    quality_rules,
    shingle_join,
    token_files,
    toxicity,
    vector_codes,
)
from hirewire.session import ensure_checkpoint_dir, new_work_dir
from hirewire.sources.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"


def tokenizer_path() -> str:
    """The word tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)


def shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the lines it shares with earlier ones."""
    cleaned = line_dedup.drop_shared_lines(read_table(spark, root, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Which benchmark items each document quotes, and how many of its words they cover."""
    found = decontaminate.find_benchmark_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    ids = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(ids, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus as packed token ids and report each document as read back from the files."""
    folder = new_work_dir(spark, "token_ids")
    shards = token_files.write_token_files(read_table(spark, root, "documents"), tokenizer_path(), folder)
    return token_files.map_documents(shards, folder, token_files.crc32_of, "ids_crc32")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix of all sources at target weights takes from each document."""
    ensure_checkpoint_dir(spark)
    docs = read_table(spark, root, "documents")
    row_no = F.when(F.col("doc_id").isNull(), F.col("_metadata.row_index")).alias("row_no")
    sized = docs.select("doc_id", "source", mixing.count_words(F.col("text")).alias("size"), row_no).checkpoint()
    mixed = mixing.mix_sources(sized)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "rate")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return shingle_join.near_duplicate_components(read_table(spark, root, "documents"))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, learned from three quarters of those with a stated language."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = language_id.is_held_out(F.col("doc_id"))
    found = language_id.score(docs, language_id.train(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted", "nats")


def toxic_texts(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are toxic, learned from the labelled ones.

    The chain predicts first whether a text is of good quality and then whether it is toxic.
    """
    docs = read_table(spark, root, "documents")
    chain = toxicity.train(docs, read_table(spark, root, "labels"), ["quality", "toxic"])
    return toxicity.score(docs, chain).select("doc_id", (F.col("toxic") >= 0.5).alias("toxic"), F.col("toxic").alias("score"))


def text_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """How well each document's characters follow from those around them."""
    docs = read_table(spark, root, "documents")
    return pseudo_likelihood.score(docs, pseudo_likelihood.train(docs))


def private_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds personal data, or words that disclose it."""
    found = private_data.find_private_data(read_table(spark, root, "documents"))
    names = F.array(*(F.lit(k) for k in private_data.KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")

    counts = (F.size(F.filter("base", lambda s: s["kind"] == i)).cast("long").alias(f"n_{k}") for i, k in enumerate(private_data.PATTERNS))
    every = F.array_sort(F.concat("base", "terms"))
    return found.select("doc_id", *counts, F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(every).alias("spans"))


def text_quality(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are ordinary text of their language."""
    return quality_rules.judge(read_table(spark, root, "documents"))


def text_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Each document's fingerprint, and how it changes when the next document's start replaces half of the text.

    The next document is that of the next smaller ``doc_id``; the last is followed by the first.
    """
    docs = read_table(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sketches, n_chars = bottom_k.sketcher(), F.char_length("text")
    half = F.floor(n_chars / 2).cast("int")
    edited = F.concat(F.left("text", n_chars - half), F.left(F.coalesce("next_text", F.lit("")), half))
    pairs = bottom_k.with_next(docs, "text", "next_text").withColumn("edited", edited)
    found = pairs.select(
        "doc_id",
        n_chars.cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        *(sketches(c).alias(f"{c}_sketch") for c in ("text", "edited", "next_text")),
    )
    return found.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        bottom_k.as_text(F.col("text_sketch")).alias("fingerprint"),
        bottom_k.as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        bottom_k.resemblance(F.col("text_sketch"), F.col("edited_sketch")).alias("near_edited"),
        bottom_k.resemblance(F.col("text_sketch"), F.col("next_text_sketch")).alias("near_next"),
        bottom_k.distinct_windows(F.col("text_sketch")).alias("n_windows"),
    )


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What each filter removes, alone and after others, in every order of the filters and every language."""
    return filter_audit.audit(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def compressed_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The code of each embedding and what it loses."""
    codes, codebooks = vector_codes.compress(read_table(spark, root, "embeddings"))
    return codes.withColumn("codebooks_sha256", F.lit(vector_codes.digest(codebooks)))
