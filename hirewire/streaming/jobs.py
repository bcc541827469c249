"""Structured Streaming jobs over the raw capture tables.

Every job reads its input as a file stream, keeps its progress in a
checkpoint folder and runs with ``availableNow`` (drain what is there, then
stop), so it can be scheduled like a batch job and resumed after a stop.

Results that are updated per key come from aggregates in Spark's state store.
Each micro-batch emits only the keys that it changed and writes them to a folder
of its own, so its cost follows the new rows, not the size of the result, and a
micro-batch replayed after a failure replaces its own rows.  A key's newest row
is its result.  No watermark is set, so no row is ever dropped as late.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from hirewire.functions import rules
from hirewire.functions.needles import required_literals
from hirewire.operators import postings
from hirewire.plans.incremental import MaintainedStore

# A resumed stream must also read files dated long before the newest one it has seen.
NO_MAX_FILE_AGE = "36500d"


def table_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table (a single file, a folder of files or a glob) as a file stream."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFileAge", NO_MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if any(ch in path for ch in "*?[{"):
        return reader.parquet(path)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())


def _run(query_builder, checkpoint: str) -> None:
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def write_changes(aggregated: DataFrame, table: str, checkpoint: str) -> None:
    """Write the keys that each micro-batch changed, with their new values, to ``<table>/batch_id=<n>``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")

    _run(aggregated.writeStream.outputMode("update").foreachBatch(write_batch), checkpoint)


def read_changes(aggregated: DataFrame, key: list[str], table: str) -> DataFrame:
    """The newest row of each key that :func:`write_changes` has written for ``aggregated``."""
    spark, values = aggregated.sparkSession, [c for c in aggregated.columns if c not in key]
    try:
        rows = spark.read.schema(StructType([*aggregated.schema, StructField("batch_id", LongType())])).parquet(table)
    except AnalysisException:  # no micro-batch yet
        return spark.createDataFrame([], aggregated.schema)
    newest = rows.groupBy(*key).agg(F.max_by(F.struct(*values), "batch_id").alias("_newest"))
    return newest.select(*[F.col(c) if c in key else F.col("_newest")[c].alias(c) for c in aggregated.columns])


def keep_changes(aggregated: DataFrame, key: list[str], work: str, name: str) -> DataFrame:
    """Run a keyed aggregate over all new input and return its result over all input so far."""
    write_changes(aggregated, f"{work}/{name}", f"{work}/_checkpoints/{name}")
    return read_changes(aggregated, key, f"{work}/{name}")


# ------------------------------------------------------------------ jobs ----


def first_seen(raw_stream: DataFrame) -> DataFrame:
    """Per posting key: least upload time, and least file among rows uploaded then."""
    keyed = raw_stream.where(F.col("as3_job_id").isNotNull())
    return keyed.groupBy("source_platform", F.col("as3_job_id").alias("external_job_id")).agg(
        F.min(F.struct("file_modification_time", "source_file")).alias("_first")
    ).select(
        "external_job_id",
        "source_platform",
        F.col("_first.file_modification_time").alias("first_uploaded"),
        F.col("_first.source_file").alias("first_file"),
    )


def run_first_seen(raw_stream: DataFrame, work: str) -> DataFrame:
    return keep_changes(first_seen(raw_stream), postings.KEY, work, "first_seen")


def keyed_rows(raw_stream: DataFrame, card_stream: DataFrame) -> DataFrame:
    """Both feeds reduced to feed, file, upload time and key."""
    return raw_stream.select(
        "source_platform", "source_file", "file_modification_time", F.col("as3_job_id").alias("_key")
    ).unionByName(
        card_stream.select("source_platform", "source_file", "file_modification_time", F.col("jobId").alias("_key"))
    )


def rows_per_file(raw_stream: DataFrame, card_stream: DataFrame) -> DataFrame:
    """Running rows and keyed rows per landed file of both feeds."""
    return keyed_rows(raw_stream, card_stream).groupBy("source_platform", "source_file").agg(
        F.count(F.lit(1)).alias("rows"), F.count("_key").alias("keyed_rows")
    )


def run_rows_per_file(raw_stream: DataFrame, card_stream: DataFrame, work: str) -> DataFrame:
    return keep_changes(rows_per_file(raw_stream, card_stream), ["source_platform", "source_file"], work, "rows_per_file")


def upload_hours(raw_stream: DataFrame, card_stream: DataFrame) -> DataFrame:
    """Rows per feed, one-hour upload window (aligned to UTC hours) and file; files are counted
    per hour afterwards from this keyed state, since a distinct count cannot be
    kept by a streaming aggregate directly."""
    rows = keyed_rows(raw_stream, card_stream)
    hour = F.window("file_modification_time", "1 hour")
    return rows.groupBy("source_platform", hour, "source_file").agg(F.count(F.lit(1)).alias("rows")).select(
        "source_platform", F.col("window.start").alias("window_start"), "source_file", "rows"
    )


def run_upload_window_counts(raw_stream: DataFrame, card_stream: DataFrame, work: str) -> DataFrame:
    key = ["source_platform", "window_start", "source_file"]
    per_file = keep_changes(upload_hours(raw_stream, card_stream), key, work, "upload_hours")
    return per_file.groupBy("source_platform", "window_start").agg(
        F.sum("rows").cast("long").alias("rows"), F.count(F.lit(1)).alias("files")
    )


def inline_terms(terms: DataFrame) -> list[tuple[str, str]]:
    """The dictionary as (term, pattern) pairs.  It is written by hand and doesn't grow with the data, so it is
    compiled into the stream's plan as literal patterns, each compiled once per task."""
    return [(r["canonical_term"], r["match_pattern"]) for r in terms.select("canonical_term", "match_pattern").collect()]


def mentioned_terms(text: Column, pairs: list[tuple[str, str]]) -> Column:
    """Sorted distinct terms whose pattern is found in ``text`` (literal
    patterns, each tried only when one of its required literals occurs)."""
    hits = []
    for term, pattern in pairs:
        cond = text.rlike(pattern)
        needles = required_literals(pattern)
        if needles:
            present = None
            for lit in needles:
                found = F.contains(text, F.lit(lit))
                present = found if present is None else present | found
            cond = present & cond
        hits.append(F.when(cond, F.lit(term)))
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*hits))))


def tag_rows(raw: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """Each raw row with the technologies it mentions; rows with none are dropped.

    The searched text is a column of its own, so that it is put together and
    lower-cased once for a row and not again for every pattern.
    The tagged row is wrapped in a zero-or-one element array and expanded with
    ``inline``: a plain ``where(size(terms) > 0)`` would be pushed below the
    projection and evaluate every pattern twice per row.
    """
    texts = raw.select("source_file", "id", "as3_job_id", rules.match_text("title", "description").alias("_text"))
    row = F.struct("source_file", "id", "as3_job_id", mentioned_terms(F.col("_text"), pairs).alias("terms"))
    return texts.select(F.inline(F.filter(F.array(row), lambda r: F.size(r["terms"]) > 0)))


class Search(NamedTuple):
    """A job seeker's saved search: postings of a role category (None: any) that mention all ``technologies``."""

    name: str
    job_category: str | None
    technologies: tuple[str, ...]


def matched_searches(searches: list[Search], found: Column) -> Column:
    """Names of the searches that a conformed capture matches; ``found`` holds the technologies it mentions."""
    category = rules.job_category("title")
    names = [
        F.when(
            (category == s.job_category if s.job_category else F.lit(True))
            & (F.size(F.array_except(F.array(*map(F.lit, s.technologies)), found)) == 0 if s.technologies else F.lit(True)),
            F.lit(s.name),
        )
        for s in searches
    ]
    return F.when(rules.is_relevant("title", category), F.array_compact(F.array(*names))).otherwise(F.array().cast("array<string>"))


def search_matches(raw_stream: DataFrame, terms: DataFrame, searches: list[Search]) -> DataFrame:
    """Per posting and upload time, the valid capture's title, employer and matching searches.

    Of captures uploaded at one moment, that which the dedup would choose is valid.
    """
    wanted = sorted({t for s in searches for t in s.technologies})
    pairs = inline_terms(terms.where(F.col("canonical_term").isin(wanted))) if wanted else []
    found = F.coalesce(mentioned_terms(F.col("_text"), pairs), F.array()) if pairs else F.array().cast("array<string>")
    captures = postings.conform_postings(raw_stream).where(F.col("external_job_id").isNotNull())
    order = [F.length("description").alias("_length"), *postings.TIE_BREAK]
    return (
        captures.withColumn("_text", rules.match_text("title", "description"))
        .withColumn("_found", found)
        .withColumn("searches", matched_searches(searches, F.col("_found")))
        .groupBy(*postings.KEY, F.col("_ingested_at").alias("uploaded_at"))
        .agg(F.max(F.struct(*order, "searches")).alias("_valid"))
        .select(*postings.KEY, "uploaded_at", "_valid.title", "_valid.employer", "_valid.searches")
    )


def run_search_alerts(raw_stream: DataFrame, terms: DataFrame, searches: list[Search], work: str) -> DataFrame:
    """One alert per search and posting, for the earliest upload at which the posting's valid capture matched.

    Alerts follow from the captures of all batches so far.  So a restart repeats
    none, and files that arrive out of order give the same alerts in the end.
    """
    valid = keep_changes(search_matches(raw_stream, terms, searches), [*postings.KEY, "uploaded_at"], work, "search_matches")
    matches = valid.withColumn("search", F.explode("searches"))
    first = F.min(F.struct("uploaded_at", "title", "employer")).alias("_first")
    return matches.groupBy("search", *postings.KEY).agg(first).select(
        "search", *postings.KEY, F.col("_first.uploaded_at").alias("alerted_at"), "_first.title", "_first.employer"
    )


def spread(batch: DataFrame) -> DataFrame:
    """Matching is CPU-bound: a micro-batch read as fewer partitions than the
    cluster has cores (a few small files) is spread round-robin first.  Large
    batches already arrive split into many partitions and are left alone, so
    at scale no row is shuffled for this."""
    cores = batch.sparkSession.sparkContext.defaultParallelism
    return batch.repartition(cores) if batch.rdd.getNumPartitions() < cores else batch


def run_tag_technologies(raw_stream: DataFrame, terms: DataFrame, work: str) -> DataFrame:
    """Append the tagged rows of every micro-batch to ``<work>/tagged_rows``.

    Each micro-batch writes its own ``batch_id=<n>`` folder with overwrite,
    so a replayed micro-batch replaces its own rows instead of adding them again.
    """
    pairs = inline_terms(terms)
    out = f"{work}/tagged_rows"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        tag_rows(spread(batch), pairs).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    _run(raw_stream.writeStream.foreachBatch(write_batch), f"{work}/_checkpoints/tag")
    spark = raw_stream.sparkSession
    try:
        return spark.read.parquet(out).drop("batch_id")
    except AnalysisException:
        return spark.createDataFrame([], "source_file string, id string, as3_job_id string, terms array<string>")


def run_merge_silver(raw_stream: DataFrame, work: str, template_raw: DataFrame) -> DataFrame:
    """Maintain the cleaned table from the raw stream, merging each micro-batch by key."""
    store = MaintainedStore(raw_stream.sparkSession, work, None, template_raw)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        store.merge(batch, batch_id)

    _run(raw_stream.writeStream.foreachBatch(write_batch), f"{work}/_checkpoints/merge_silver")
    return store.silver()


__all__ = [
    "Search",
    "first_seen",
    "run_first_seen",
    "run_merge_silver",
    "run_rows_per_file",
    "run_search_alerts",
    "run_tag_technologies",
    "run_upload_window_counts",
    "table_stream",
    "tag_rows",
]
