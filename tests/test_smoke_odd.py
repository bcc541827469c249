"""Jobs without reference SQL run on the odd tables (nulls, repeated rows and
keys) and return their documented columns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hirewire.functions import rules
from hirewire.plans import firms, reports, reviews
from hirewire.plans.cleaning import silver_postings

JOBS = [
    (reports.approx_distinct_keys_by_snapshot_month, ["source_platform", "month", "postings"]),
    (reports.approx_distinct_employers_by_month, ["posted_month", "employers"]),
    (reports.approx_description_length_quantiles, ["job_category", "postings", "p50", "p90", "p99"]),
    (reports.freshness_check, ["source_platform", "newest_upload", "age_hours", "status"]),
    (reviews.sample_postings_for_review, ["external_job_id", "source_platform", "job_category", "title"]),
    (firms.employer_canonicalization, ["employer", "employer_key", "canonical_employer", "variants", "rows", "firm_rows"]),
    (firms.cross_source_coverage, ["scope", "category", "card_postings", "matched_postings", "coverage"]),
    (firms.parse_salary_amounts, ["source_platform", "external_job_id", "salary_range_raw", "salary_min", "salary_max", "currency", "period"]),
    (firms.canonical_employer_month_totals, ["employer_key", "canonical_employer", "posted_month", "postings", "spellings"]),
    (firms.salary_ranges_by_category, ["job_category", "currency", "period", "postings", "median_min", "median_max"]),
]


@pytest.mark.parametrize("job,columns", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_runs_on_odd_tables(spark, odd, job, columns):
    df = job(spark, odd)
    assert df.columns == columns
    df.collect()


def test_approximate_distinct_counts_stay_within_five_percent(spark, odd, sf001):
    for root in (odd, sf001):
        approx = {r[0]: r[1] for r in reports.approx_distinct_employers_by_month(spark, root).collect()}
        silver = silver_postings(spark, root).where(F.col("posted_date").isNotNull() & F.col("employer").isNotNull())
        exact = {
            r[0]: r[1]
            for r in silver.groupBy(rules.month_start("posted_date")).agg(F.count_distinct("employer")).collect()
        }
        assert set(approx) == set(exact)
        assert all(abs(approx[m] - exact[m]) <= 0.05 * exact[m] for m in exact)
