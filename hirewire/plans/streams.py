"""Stream jobs over the landed tables, each run until it has read all files.

``work`` names a lasting folder on shared storage: a job that is given the same
folder again resumes there, reads only new files, however old their dates, and
returns the result over all files.  Without it, each run starts in a fresh
folder below the shared checkpoint folder.

``max_files`` bounds how many files each micro-batch reads (default: all
available files in one micro-batch); results do not depend on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirewire.session import new_work_dir
from hirewire.sources.tables import CARD_POSTINGS, RAW_POSTINGS, TECH_TERMS, read_table, table_path
from hirewire.streaming import jobs

DEFAULT_SEARCHES = [
    jobs.Search("lakehouse", "data_engineer", ("databricks", "python")),
    jobs.Search("modelling", None, ("dbt",)),
    jobs.Search("science", "data_scientist", ()),
]


def stream_first_seen_postings(spark: SparkSession, root: str, max_files: int | None = None, work: str | None = None) -> DataFrame:
    """When and in which file each posting was first uploaded, kept as per-key stream state."""
    raw = jobs.table_stream(spark, table_path(root, RAW_POSTINGS), max_files)
    return jobs.run_first_seen(raw, work or new_work_dir(spark, "first_seen"))


def stream_merge_silver(spark: SparkSession, root: str, max_files: int | None = None, work: str | None = None) -> DataFrame:
    """Cleaned posting table maintained from the raw stream, merged per micro-batch."""
    raw = jobs.table_stream(spark, table_path(root, RAW_POSTINGS), max_files)
    return jobs.run_merge_silver(raw, work or new_work_dir(spark, "stream_merge"), read_table(spark, root, RAW_POSTINGS))


def stream_rows_per_file(spark: SparkSession, root: str, max_files: int | None = None, work: str | None = None) -> DataFrame:
    """Running row counts per landed file of both feeds."""
    raw = jobs.table_stream(spark, table_path(root, RAW_POSTINGS), max_files)
    cards = jobs.table_stream(spark, table_path(root, CARD_POSTINGS), max_files)
    return jobs.run_rows_per_file(raw, cards, work or new_work_dir(spark, "rows_per_file"))


def stream_tag_technologies(spark: SparkSession, root: str, max_files: int | None = None, work: str | None = None) -> DataFrame:
    """Every arriving raw row tagged with the technologies it mentions."""
    raw = jobs.table_stream(spark, table_path(root, RAW_POSTINGS), max_files)
    return jobs.run_tag_technologies(raw, read_table(spark, root, TECH_TERMS), work or new_work_dir(spark, "tag"))


def stream_upload_window_counts(spark: SparkSession, root: str, max_files: int | None = None, work: str | None = None) -> DataFrame:
    """Hourly landed rows and files by upload time for both feeds."""
    raw = jobs.table_stream(spark, table_path(root, RAW_POSTINGS), max_files)
    cards = jobs.table_stream(spark, table_path(root, CARD_POSTINGS), max_files)
    return jobs.run_upload_window_counts(raw, cards, work or new_work_dir(spark, "upload_hours"))


def saved_search_alerts(
    spark: SparkSession,
    root: str,
    searches: list[jobs.Search] | None = None,
    max_files: int | None = None,
    work: str | None = None,
) -> DataFrame:
    """Alerts for saved searches, one per search and posting, from the moment at which it first matched.

    Changed searches need a new ``work`` folder, since postings read before were matched with the old ones.
    """
    raw = jobs.table_stream(spark, table_path(root, RAW_POSTINGS), max_files)
    searches = DEFAULT_SEARCHES if searches is None else searches
    return jobs.run_search_alerts(raw, read_table(spark, root, TECH_TERMS), searches, work or new_work_dir(spark, "search_alerts"))
