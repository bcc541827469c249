"""Prepares a text corpus for training a language model.

The stages run one after the other, each on all that the one before has kept:
texts in no known language go, one document of each group of near copies stays,
documents that quote the benchmark go, sources are mixed to their weights, and
the mix is written as token ids.

    python corpus_pipeline.py FOLDER

reads ``documents`` and ``benchmark`` below FOLDER.  The environment variable
TOKENIZER_DIR names the folder that holds the tokenizer.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirewire.llm import decontaminate, language_id, mixing, shingle_join, token_files
from hirewire.llm.queries import tokenizer_path
from hirewire.session import ensure_checkpoint_dir, new_work_dir
from hirewire.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop texts without letters and those unlike every language that the corpus states."""
    return language_id.accepted_documents(docs, language_id.train(docs))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and of rows with the same id that with the smallest text."""
    groups = shingle_join.near_duplicate_components(docs, size=5, percent=80)
    others = groups.filter("component_id <> doc_id").select("doc_id").distinct().checkpoint()
    doubtful = shingle_join.maybe_among(others)  # only their texts are shuffled
    kept = docs.filter(~doubtful).unionByName(docs.filter(doubtful).join(others, "doc_id", "left_anti").select(docs.columns))
    repeated = docs.groupBy("doc_id").count().filter("count > 1 and doc_id is not null").select("doc_id").checkpoint()
    if not repeated.limit(1).count():  # else the texts would be shuffled twice more for nothing
        return kept
    row = F.struct("text", F.struct(*docs.columns).alias("row"))
    once = kept.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(F.min(row).alias("least")).select("least.row.*")
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(once)


def drop_benchmark_quotes(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that share ten words in a row, or a whole shorter item, with the benchmark."""
    return decontaminate.clean_documents(docs, read_table(spark, root, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share of the words.

    ``docs`` is read from files: a row's file and its place there lead from its copies back to the text.
    """
    ensure_checkpoint_dir(spark)
    place = F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row_index")
    row_no = F.when(F.col("doc_id").isNull(), F.col("_metadata.row_index")).alias("row_no")
    sized = docs.select("doc_id", "source", mixing.count_words(F.col("text")).alias("size"), row_no, *place).checkpoint()
    copies = mixing.mix_sources(sized).filter("copies > 0").select("file", "row_index", "copies")
    mixed = docs.select(F.struct(*docs.columns).alias("document"), *place).join(copies, ["file", "row_index"])
    return mixed.withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("document.*")


def write_token_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Write the corpus as packed token ids; returns where each document lies, as read from the files."""
    folder = new_work_dir(spark, "corpus")
    shards = token_files.write_token_files(docs, tokenizer_path(), folder)
    return token_files.map_documents(shards, folder, token_files.crc32_of, "ids_crc32").withColumn("folder", F.lit(folder))


STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("benchmark", drop_benchmark_quotes),
    ("mix", mix_sources),
    ("token ids", write_token_ids),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared checkpoint folder and read by the next."""
    folder = new_work_dir(spark, "corpus_stages")
    docs = read_table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).show()
