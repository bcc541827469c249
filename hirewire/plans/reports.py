"""Analysis jobs over the cleaned table and the marts.

Parameters carry the defaults a daily user asks for; callers pass their own
month, reference date, cursor or term list.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirewire.functions import rules
from hirewire.operators import marts, reports
from hirewire.plans.cleaning import enriched_postings, raw_postings, silver_postings
from hirewire.plans.marts import tech_terms
from hirewire.sources.tables import CARD_POSTINGS, SCRAPE_FILES, read_table

DEFAULT_MONTH = dt.date(2026, 3, 1)
DEFAULT_AS_OF = dt.date(2026, 4, 15)
DEFAULT_CURSOR_DATE = dt.date(2026, 6, 30)
DEFAULT_CURSOR_TIME = dt.datetime(2026, 6, 30, tzinfo=dt.timezone.utc)
DEFAULT_TERMS = ("databricks", "python")


def _trends(spark: SparkSession, root: str) -> DataFrame:
    return marts.posting_trends(silver_postings(spark, root))


def _technologies(spark: SparkSession, root: str) -> DataFrame:
    return marts.posting_technologies(silver_postings(spark, root), tech_terms(spark, root))


def employer_month_totals(spark: SparkSession, root: str, month: dt.date = DEFAULT_MONTH) -> DataFrame:
    """Postings per employer in one publication month, summed over role categories."""
    return reports.employer_totals(_trends(spark, root), month)


def rank_employers_in_month(spark: SparkSession, root: str, month: dt.date = DEFAULT_MONTH) -> DataFrame:
    """Every employer of a month ranked by total postings; ties share a rank."""
    return reports.rank_employers(_trends(spark, root), month)


def trends_for_month(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Trend rows of the calendar month before ``as_of``."""
    return reports.trends_for_month(_trends(spark, root), as_of)


def top_employers_last_month(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    """Which employers posted the most data jobs last month: the ten largest totals."""
    return reports.top_employers_last_month(_trends(spark, root), as_of, k)


def employer_category_totals(spark: SparkSession, root: str) -> DataFrame:
    """Dated postings per employer and role category over the whole period."""
    return reports.employer_category_totals(_trends(spark, root))


def employer_month_growth(spark: SparkSession, root: str) -> DataFrame:
    """Month-over-month change of each employer's posting total."""
    return reports.employer_month_growth(_trends(spark, root))


def category_mix_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mix of role categories, with each category's share of the month."""
    return reports.category_mix_by_month(silver_postings(spark, root))


def language_mix_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly count of cleaned postings by guessed language."""
    return reports.language_mix_by_month(silver_postings(spark, root))


def seniority_mix_by_category(spark: SparkSession, root: str) -> DataFrame:
    """How stated seniority levels spread across role categories."""
    return reports.seniority_mix_by_category(silver_postings(spark, root))


def origin_site_mix(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned postings per origin job board and capture method, with shares."""
    return reports.origin_site_mix(silver_postings(spark, root))


def salary_disclosure_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of each role category's postings that disclose a pay range."""
    return reports.salary_disclosure_rate(silver_postings(spark, root))


def posting_age_at_capture(spark: SparkSession, root: str) -> DataFrame:
    """Days from publication to capture per origin site, to spot stale postings."""
    return reports.posting_age_at_capture(silver_postings(spark, root))


def language_score_profile(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of the Danish-letter score, to check the language threshold's margin."""
    return reports.language_score_profile(silver_postings(spark, root))


def undated_postings_report(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned postings left out of the trends because their date text does not parse."""
    return reports.undated_postings(enriched_postings(spark, root))


def approx_distinct_employers_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct employer spellings publishing each month."""
    return reports.approx_distinct_employers_by_month(silver_postings(spark, root))


def approx_description_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of description length per category."""
    return reports.approx_description_length_quantiles(silver_postings(spark, root))


def approx_distinct_keys_by_snapshot_month(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct posting keys per feed and capture month, over both raw feeds."""
    keys = raw_postings(spark, root).select("source_platform", F.col("as3_job_id").alias("_key"), "source_file").unionByName(
        read_table(spark, root, CARD_POSTINGS).select("source_platform", F.col("jobId").alias("_key"), "source_file")
    )
    dated = keys.withColumn("_scraped", rules.snapshot_date("source_file")).where(
        F.col("_key").isNotNull() & F.col("_scraped").isNotNull()
    )
    return dated.groupBy("source_platform", F.trunc("_scraped", "month").alias("month")).agg(
        F.approx_count_distinct("_key", rsd).alias("postings")
    )


def latest_postings(spark: SparkSession, root: str, n: int = 4) -> DataFrame:
    """The most recently published postings of the evaluation feed."""
    return reports.latest_postings(marts.evaluation_feed(silver_postings(spark, root)), n)


def poll_evaluation_feed(spark: SparkSession, root: str, cursor: dt.date = DEFAULT_CURSOR_DATE) -> DataFrame:
    """Evaluation-feed postings captured after the caller's date cursor."""
    return reports.poll_since(marts.evaluation_feed(silver_postings(spark, root)), cursor)


def poll_feed_by_upload_time(spark: SparkSession, root: str, cursor: dt.datetime = DEFAULT_CURSOR_TIME) -> DataFrame:
    """Evaluation-feed postings uploaded at or after the caller's timestamp cursor (inclusive)."""
    return reports.poll_by_upload_time(silver_postings(spark, root), cursor)


def term_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Number of cleaned postings mentioning each technology."""
    return reports.term_frequency(_technologies(spark, root))


def _carrying(spark: SparkSession, root: str, *carry: str) -> DataFrame:
    return marts.posting_technologies(silver_postings(spark, root), tech_terms(spark, root), carry)


def postings_with_all_terms(spark: SparkSession, root: str, terms: tuple[str, ...] = DEFAULT_TERMS) -> DataFrame:
    """Postings that mention every one of a set of technologies, with title and employer."""
    return reports.postings_with_all_terms(_carrying(spark, root, "title", "employer"), list(terms))


def technology_trends_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly count of postings mentioning each technology, by publication month."""
    return reports.technology_trends_monthly(_carrying(spark, root, "posted_date"))


def technology_pairs(spark: SparkSession, root: str) -> DataFrame:
    """How often two technologies are mentioned by the same posting."""
    return reports.technology_pairs(_technologies(spark, root))


def technology_share_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Share of each role category's postings that mention each technology."""
    tagged = marts.all_posting_technologies(silver_postings(spark, root), tech_terms(spark, root), ("job_category",))
    return reports.technology_share_by_category(tagged)


def employer_technology_profile(spark: SparkSession, root: str) -> DataFrame:
    """Which technologies each employer's postings mention, and how often."""
    return reports.employer_technology_profile(_carrying(spark, root, "employer"))


def freshness_check(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Age and status of each feed's newest landed file."""
    uploads = raw_postings(spark, root).select("source_platform", "file_modification_time").unionByName(
        read_table(spark, root, CARD_POSTINGS).select("source_platform", "file_modification_time")
    )
    return reports.freshness(uploads, as_of)


def list_pending_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Local snapshot files whose name has not landed for their feed."""
    landed = raw_postings(spark, root).select("source_platform", "source_file").unionByName(
        read_table(spark, root, CARD_POSTINGS).select("source_platform", "source_file")
    )
    return reports.pending_uploads(read_table(spark, root, SCRAPE_FILES), landed)
