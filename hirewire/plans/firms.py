"""Jobs about employers and feeds: canonical firms, repost clusters,
cross-feed coverage and numeric pay ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirewire.operators import employers, marts, salary
from hirewire.plans.cleaning import dedup_latest_postings, raw_postings, silver_postings
from hirewire.sources.tables import CARD_POSTINGS, read_table


def employer_spellings(spark: SparkSession, root: str) -> DataFrame:
    """Every employer spelling occurrence of both feeds."""
    lines = F.split(F.col("cardText"), "\n")
    return raw_postings(spark, root).select(F.col("company").alias("employer")).unionByName(
        read_table(spark, root, CARD_POSTINGS).select(F.get(lines, 1).alias("employer"))
    )


def employer_canonicalization(spark: SparkSession, root: str) -> DataFrame:
    """Every employer spelling of both feeds mapped to one canonical firm."""
    return employers.employer_canonicalization(employer_spellings(spark, root))


def canonical_employer_month_totals(spark: SparkSession, root: str) -> DataFrame:
    """Monthly dated postings per canonical firm."""
    trends = marts.posting_trends(silver_postings(spark, root))
    canonical = employers.employer_canonicalization(employer_spellings(spark, root))
    return employers.canonical_month_totals(trends, canonical)


def repost_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Groups of postings that look like reposts of one job: same employer and title, published close together."""
    return employers.repost_clusters(dedup_latest_postings(spark, root))


def cross_source_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How many search-card postings also appear among the main feed's crawled postings."""
    return employers.cross_source_coverage(raw_postings(spark, root), read_table(spark, root, CARD_POSTINGS))


def parse_salary_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Numeric lower and upper pay, currency and period of every disclosed pay range."""
    return salary.parse_salary_amounts(marts.postings_with_salary(silver_postings(spark, root)))


def salary_ranges_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Median pay per role category, currency and period."""
    silver = silver_postings(spark, root)
    return salary.ranges_by_category(salary.parse_salary_amounts(marts.postings_with_salary(silver)), silver)


def repost_aware_trends(spark: SparkSession, root: str) -> DataFrame:
    """Monthly posting counts per employer and role category that count each group of reposts once."""
    return employers.repost_aware_trends(silver_postings(spark, root), repost_clusters(spark, root))
