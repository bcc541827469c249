"""Jobs that answer market questions from the published tables, list distinct
jobs, and follow postings and feeds through time."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirewire.functions.needles import required_literals
from hirewire.operators import market, marts, reports
from hirewire.operators.postings import KEY
from hirewire.plans import cleaning
from hirewire.plans.marts import tech_terms
from hirewire.plans.refresh import publish_table, rebuild
from hirewire.plans.versions import is_written
from hirewire.session import new_work_dir
from hirewire.sources.tables import CARD_POSTINGS, RAW_POSTINGS, read_table

DEFAULT_KNOWN = ("databricks", "python")
DEFAULT_GRACE_DAYS = 30
DEFAULT_SINCE = dt.date(2026, 1, 1)
PUBLISHED = {
    "silver": "silver",
    "salary": "marts/salary",
    "technologies": "marts/technologies",
    "trends": "marts/trends",
}


def published_tables(spark: SparkSession, root: str, warehouse: str | None = None) -> dict[str, DataFrame]:
    """The published tables below ``warehouse``; they are built there first if any is absent.

    Without ``warehouse`` they are built in a new work folder.
    """
    warehouse = warehouse or new_work_dir(spark, "published")
    if not all(is_written(spark, f"{warehouse}/{path}") for path in PUBLISHED.values()):
        rebuild(spark, cleaning.raw_postings(spark, root), tech_terms(spark, root), warehouse)
    return {name: spark.read.parquet(f"{warehouse}/{path}") for name, path in PUBLISHED.items()}


def monthly_market_report(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Monthly volume, employers, leading employer and technology, pay disclosure and language."""
    return market.monthly_market_report(**published_tables(spark, root, warehouse))


def standing_reports(silver: DataFrame, salary: DataFrame, technologies: DataFrame, trends: DataFrame) -> dict[str, DataFrame]:
    """All standing market reports, from the four published tables alone.

    Reports by technology take the posting's employer, date and category from
    narrow columns of the cleaned table.
    """
    details = silver.select(*KEY, "employer", "posted_date", "job_category")
    tagged = details.join(technologies, KEY, "left")
    mentions = tagged.where("mentioned_technologies is not null")
    none = F.array().cast("array<string>")
    every = tagged.withColumn("mentioned_technologies", F.coalesce("mentioned_technologies", none))
    return {
        "category_mix_by_month": reports.category_mix_by_month(silver),
        "employer_category_totals": reports.employer_category_totals(trends),
        "employer_month_growth": reports.employer_month_growth(trends),
        "employer_technology_profile": reports.employer_technology_profile(mentions),
        "language_mix_by_month": reports.language_mix_by_month(silver),
        "monthly_market_report": market.monthly_market_report(silver, salary, technologies, trends),
        "origin_site_mix": reports.origin_site_mix(silver),
        "posting_age_at_capture": reports.posting_age_at_capture(silver),
        "salary_disclosure_rate": reports.salary_disclosure_rate(silver),
        "seniority_mix_by_category": reports.seniority_mix_by_category(silver),
        "technology_pairs": reports.technology_pairs(technologies),
        "technology_share_by_category": reports.technology_share_by_category(every),
        "technology_trends_monthly": reports.technology_trends_monthly(mentions),
        "term_frequency": reports.term_frequency(technologies),
    }


def publish_market_reports(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Replace every standing report below ``warehouse/reports/market`` and return their numbers of rows.

    The raw layer is read only if the published tables don't exist yet.
    """
    warehouse = warehouse or new_work_dir(spark, "published")
    built = standing_reports(**published_tables(spark, root, warehouse))
    rows = [(name, publish_table(df, f"{warehouse}/reports/market/{name}").count()) for name, df in built.items()]
    return spark.createDataFrame(rows, "report string, rows long")


def posting_survival_curves(spark: SparkSession, root: str, grace: int = DEFAULT_GRACE_DAYS) -> DataFrame:
    """How long postings of each role category stay online."""
    return market.survival_curves(cleaning.silver_postings(spark, root), cleaning.raw_postings(spark, root), grace)


def skill_gap_ranking(spark: SparkSession, root: str, known: tuple[str, ...] = DEFAULT_KNOWN) -> DataFrame:
    """Which single further technology opens up most postings to someone who knows ``known``."""
    tagged = marts.posting_technologies(cleaning.silver_postings(spark, root), tech_terms(spark, root))
    return market.skill_gap_ranking(tagged, list(known))


def dictionary_candidates(spark: SparkSession, root: str, since: dt.date = DEFAULT_SINCE) -> DataFrame:
    """Words that the technology dictionary doesn't cover, with the growth of their share of postings."""
    patterns = tech_terms(spark, root).select("match_pattern").distinct().toLocalIterator()
    entries = [{"match_pattern": p, "_needles": required_literals(p)} for (p,) in patterns]
    terms = F.from_json(F.lit(json.dumps(entries)), "array<struct<match_pattern:string,_needles:array<string>>>")
    counts = market.uncovered_word_counts(cleaning.silver_postings(spark, root), terms, since)
    return market.dictionary_candidates(publish_table(counts, new_work_dir(spark, "uncovered_words")))


def distinct_jobs_across_feeds(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """One published listing of distinct jobs over both feeds, replaced in full in the ``target`` folder."""
    jobs = market.distinct_jobs(cleaning.build_multi_source_silver(spark, root))
    return publish_table(jobs, target or new_work_dir(spark, "distinct_jobs"))


def posting_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each posting with the time span it was valid."""
    return market.posting_versions(cleaning.raw_postings(spark, root))


def quality_drift_monitor(spark: SparkSession, root: str, threshold: float = 0.05) -> DataFrame:
    """How the share of missing values in each raw field changes from month to month."""
    feeds = {name: read_table(spark, root, name) for name in (RAW_POSTINGS, CARD_POSTINGS)}
    return market.missing_value_drift(feeds, threshold)
