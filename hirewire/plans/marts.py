"""Jobs that build the four published marts and the technology long form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirewire.operators import marts
from hirewire.plans.cleaning import silver_postings
from hirewire.plans.refresh import publish_table
from hirewire.session import new_work_dir
from hirewire.sources.tables import TECH_TERMS, read_table


def _published(df: DataFrame, target: str | None) -> DataFrame:
    """The table that ``df`` replaces in full in the ``target`` folder, or in a new work folder without one."""
    return publish_table(df, target or new_work_dir(df.sparkSession, "marts"))


def tech_terms(spark: SparkSession, root: str) -> DataFrame:
    """The technology dictionary under ``root``."""
    return read_table(spark, root, TECH_TERMS)


def build_evaluation_feed(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The 14-column feed of cleaned postings polled by the job-fit evaluator."""
    return _published(marts.evaluation_feed(silver_postings(spark, root)), target)


def build_salary_postings(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Cleaned postings that disclose a pay range, with the raw range text."""
    return _published(marts.postings_with_salary(silver_postings(spark, root)), target)


def build_posting_technologies(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Per cleaned posting, the sorted dictionary technologies it mentions."""
    return _published(marts.posting_technologies(silver_postings(spark, root), tech_terms(spark, root)), target)


def build_posting_trends(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Monthly posting counts per employer and role category."""
    return _published(marts.posting_trends(silver_postings(spark, root)), target)


def match_posting_terms(spark: SparkSession, root: str) -> DataFrame:
    """One row per cleaned posting and dictionary term it mentions."""
    return marts.posting_terms(silver_postings(spark, root), tech_terms(spark, root)).select(
        "external_job_id", "source_platform", "scraped_date", "canonical_term"
    )


def salary_pattern_hits(spark: SparkSession, root: str) -> DataFrame:
    """What each pay-range pattern matches, per cleaned posting."""
    return marts.salary_pattern_hits(silver_postings(spark, root))
