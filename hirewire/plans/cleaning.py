"""Jobs over the raw layer: dedup, the cleaned table and raw-layer audits.

Each job takes a SparkSession and the folder holding the landed tables and
returns a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirewire.functions import rules
from hirewire.operators import audits, postings
from hirewire.plans.refresh import publish_ingest_report, publish_table
from hirewire.session import new_work_dir
from hirewire.sources import landing
from hirewire.sources.tables import CARD_POSTINGS, RAW_POSTINGS, read_table


def raw_postings(spark: SparkSession, root: str) -> DataFrame:
    """The landed posting-shaped captures under ``root``."""
    return read_table(spark, root, RAW_POSTINGS)


def enriched_postings(spark: SparkSession, root: str) -> DataFrame:
    """Winning captures with every derived column and the keep flag, before filtering."""
    return postings.enrich(postings.dedup_latest(postings.conform_postings(raw_postings(spark, root))))


def silver_postings(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned posting table."""
    return postings.clean_postings(raw_postings(spark, root))


def dedup_latest_postings(spark: SparkSession, root: str) -> DataFrame:
    """Newest capture per feed and job id, renamed, before classification."""
    return postings.dedup_latest(postings.conform_postings(raw_postings(spark, root)))


def build_silver_postings(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Cleaned posting table: newest capture per key, enriched, relevant roles only.

    The table is written once, to the ``target`` folder or to a new work folder
    without one, and published as the temporary view ``silver_postings``, so
    marts built from it do not repeat the dedup.
    """
    target = target or new_work_dir(spark, "silver")
    silver_postings(spark, root).write.mode("overwrite").parquet(target)
    silver = spark.read.parquet(target)
    silver.createOrReplaceTempView("silver_postings")
    return silver


def build_multi_source_silver(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned posting table over both the posting feed and the search-card feed."""
    return postings.clean_multi_source(raw_postings(spark, root), read_table(spark, root, CARD_POSTINGS))


def posted_date_parse_audit(spark: SparkSession, root: str) -> DataFrame:
    """How every distinct publication-date text parses, to find formats the date rule rejects."""
    return audits.posted_date_parse_audit(raw_postings(spark, root))


def snapshot_date_audit(spark: SparkSession, root: str) -> DataFrame:
    """Capture date read from each landed file's path, to find undated or doubly dated files."""
    return audits.snapshot_date_audit(raw_postings(spark, root))


def title_classification_audit(spark: SparkSession, root: str) -> DataFrame:
    """Role category and keep decision for every distinct raw title, to review the title rules."""
    return audits.title_classification_audit(raw_postings(spark, root))


def origin_site_audit(spark: SparkSession, root: str) -> DataFrame:
    """Normalised origin site and capture method for every distinct raw origin value."""
    return audits.origin_site_audit(raw_postings(spark, root))


def quarantine_keyless_rows(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Raw rows that cannot enter the cleaned table because they have no job id.

    They are written to ``warehouse/quarantine_keyless``, and their number to the ingest report.
    """
    warehouse = warehouse or new_work_dir(spark, "keyless")
    rows = publish_table(audits.keyless_rows(raw_postings(spark, root)), f"{warehouse}/quarantine_keyless")
    publish_ingest_report(rows, landing.read_quarantine(spark, warehouse), warehouse)
    return rows


def duplicate_records_in_files(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows delivered more than once, identical in every column (overlapping result pages)."""
    return audits.duplicate_records(raw_postings(spark, root))


def employer_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Employer names that differ only in case or spacing, which split one firm's trend counts."""
    return audits.employer_name_variants(raw_postings(spark, root))


def posting_capture_history(spark: SparkSession, root: str) -> DataFrame:
    """Per posting: captures, files, first and last capture date and upload, distinct titles."""
    return audits.capture_history(raw_postings(spark, root))


def snapshot_file_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file: rows, keyless rows, distinct postings and postings seen there first."""
    return audits.snapshot_file_profile(raw_postings(spark, root))


def new_postings_per_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and capture date: postings captured and postings captured for the first time."""
    return audits.new_postings_per_snapshot(raw_postings(spark, root))


def late_upload_report(spark: SparkSession, root: str) -> DataFrame:
    """Files uploaded after newer snapshots of their feed, whose postings can override fresher captures."""
    return audits.late_upload_report(raw_postings(spark, root))


def layer_counts(spark: SparkSession, root: str) -> DataFrame:
    """One-row volume summary of the raw and cleaned layers."""
    raw = raw_postings(spark, root)
    silver_rows = silver_postings(spark, root).select(F.count(F.lit(1))).scalar()
    return raw.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_distinct("source_file").alias("raw_files"),
        F.count_distinct("title").alias("distinct_titles"),
        F.count_if(F.col("as3_job_id").isNull()).alias("keyless_rows"),
        F.count_distinct("source_platform", "as3_job_id").alias("distinct_postings"),
    ).select("*", silver_rows.alias("silver_rows"))


def title_changes_on_recapture(spark: SparkSession, root: str) -> DataFrame:
    """Postings whose title changed between captures, and whether the newest
    title decided that they were dropped from the cleaned table."""
    raw = raw_postings(spark, root).where(F.col("as3_job_id").isNotNull() & F.col("title").isNotNull())
    titles = raw.select("source_platform", "as3_job_id", "title").dropDuplicates()
    per_key = (
        titles.withColumn("_kept", rules.is_relevant("title", rules.job_category("title")))
        .groupBy("source_platform", F.col("as3_job_id").alias("external_job_id"))
        .agg(F.count(F.lit(1)).alias("titles"), F.max("_kept").alias("any_title_kept"))
        .where(F.col("titles") >= 2)
    )
    latest = enriched_postings(spark, root).select(
        "source_platform", "external_job_id", F.col("title").alias("latest_title"), F.col("_kept").alias("latest_kept")
    )
    return per_key.join(latest, ["source_platform", "external_job_id"]).select(
        "external_job_id", "source_platform", "titles", "latest_title", "latest_kept", "any_title_kept"
    )
