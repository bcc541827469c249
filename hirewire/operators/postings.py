"""Raw captures to the cleaned posting table.

The cleaned table holds one row per ``(source_platform, external_job_id)``:
the newest capture of each posting, enriched with dates, role category,
origin site and language, and restricted to relevant data roles.

Dedup is a ``row_number() = 1`` filter over a window per key.  Spark plans
it with a ``WindowGroupLimit`` on both sides of the shuffle: every input
task first keeps only its own best capture per key, so a hot key -- for
example the empty-string id, or one posting captured in every snapshot --
reaches the shuffle as at most one row per task and never lands whole in one
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirewire.functions import rules

KEY = ["source_platform", "external_job_id"]

# Columns of a conformed capture, shared by every feed shape.
CONFORMED_COLUMNS = [
    "external_job_id",
    "source_platform",
    "title",
    "employer",
    "description",
    "url",
    "location",
    "seniority_raw",
    "origin_site_raw",
    "date_raw",
    "source_file",
    "_ingested_at",
]

SILVER_COLUMNS = [
    "external_job_id",
    "source_platform",
    "title",
    "employer",
    "description",
    "url",
    "location",
    "seniority_raw",
    "origin_site_raw",
    "posted_date",
    "scraped_date",
    "source_file",
    "_ingested_at",
    "job_category",
    "origin_site",
    "capture_method",
    "language_guess",
]

# Tie-break columns after upload time and description length, all compared
# descending as text with nulls losing: source_file, url, then the raw record.
TIE_BREAK = [
    "source_file",
    "url",
    "record_id",
    "title",
    "employer",
    "description",
    "origin_site_raw",
    "date_raw",
    "location",
    "seniority_raw",
]


def conform_postings(raw: DataFrame) -> DataFrame:
    """Rename the posting-shaped raw feed to the conformed capture columns.

    ``as3_job_id`` becomes the key; the crawler's record number is kept as
    ``record_id`` only to break dedup ties.
    """
    return raw.select(
        F.col("as3_job_id").alias("external_job_id"),
        "source_platform",
        "title",
        F.col("company").alias("employer"),
        "description",
        "url",
        "location",
        F.col("level").alias("seniority_raw"),
        F.col("source").alias("origin_site_raw"),
        F.col("date").alias("date_raw"),
        "source_file",
        F.col("file_modification_time").alias("_ingested_at"),
        F.col("id").alias("record_id"),
    )


def conform_cards(cards: DataFrame) -> DataFrame:
    """Conform the search-card feed: title, employer and location are the
    first three lines of ``cardText``; fields a card lacks are null."""
    lines = F.split(F.col("cardText"), "\n")
    null = F.lit(None).cast("string")
    return cards.select(
        F.col("jobId").alias("external_job_id"),
        "source_platform",
        F.get(lines, 0).alias("title"),
        F.get(lines, 1).alias("employer"),
        "description",
        null.alias("url"),
        F.get(lines, 2).alias("location"),
        null.alias("seniority_raw"),
        null.alias("origin_site_raw"),
        null.alias("date_raw"),
        "source_file",
        F.col("file_modification_time").alias("_ingested_at"),
        null.alias("record_id"),
    )


def capture_order(order: list[Column] | None = None) -> list[Column]:
    """Sort order whose first row is the winning capture: newest upload, then
    longest description (null last), then the text tie-breaks, all descending
    with nulls losing."""
    head = order or [F.col("_ingested_at"), F.length("description")]
    return [c.desc_nulls_last() for c in [*head, *[F.col(c) for c in TIE_BREAK]]]


def latest_captures(conformed: DataFrame, order: list[Column] | None = None) -> DataFrame:
    """Winning capture per key, keeping ``record_id`` so later merges can
    compare candidates with the same tie-breaks."""
    w = Window.partitionBy(*KEY).orderBy(*capture_order(order))
    keyed = conformed.where(F.col("external_job_id").isNotNull())
    return (
        keyed.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .select(*CONFORMED_COLUMNS, "record_id")
    )


def dedup_latest(conformed: DataFrame, order: list[Column] | None = None) -> DataFrame:
    """Newest capture per ``(source_platform, external_job_id)``.

    Rows with a null key are dropped (the empty string is a valid key).  The
    ordering can be replaced, for example to prefer capture dates.
    """
    return latest_captures(conformed, order).select(*CONFORMED_COLUMNS)


def enrich(deduped: DataFrame, threshold: int = rules.DANISH_THRESHOLD) -> DataFrame:
    """Add parsed dates, role category, origin site, capture method, language
    and the keep decision (``_kept``) to winning captures."""
    return (
        deduped.withColumn("posted_date", rules.posted_date("date_raw"))
        .withColumn("scraped_date", rules.snapshot_date("source_file"))
        .withColumn("job_category", rules.job_category("title"))
        .withColumn("origin_site", rules.origin_site("origin_site_raw"))
        .withColumn("capture_method", rules.capture_method("origin_site_raw"))
        .withColumn("language_guess", rules.language_guess("description", threshold))
        .withColumn("_kept", rules.is_relevant("title", "job_category"))
    )


def keep_relevant(enriched: DataFrame) -> DataFrame:
    """Relevant roles only, projected to the cleaned-table columns."""
    return enriched.where(F.col("_kept")).select(*SILVER_COLUMNS)


def clean_postings(raw: DataFrame) -> DataFrame:
    """Cleaned posting table from posting-shaped raw captures.

    The relevance filter runs after dedup, so a posting whose newest title is
    irrelevant is absent even if an older capture was relevant.
    """
    return keep_relevant(enrich(dedup_latest(conform_postings(raw))))


def clean_multi_source(raw: DataFrame, cards: DataFrame) -> DataFrame:
    """One cleaned table from the posting feed and the search-card feed.

    Both shapes are conformed and stacked before dedup; keys of different
    feeds never merge because the feed tag is part of the key.
    """
    stacked = conform_postings(raw).unionByName(conform_cards(cards))
    return keep_relevant(enrich(dedup_latest(stacked)))
