"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

import pytest

from hirewire.operators import marts, quality
from hirewire.plans import cleaning, reports
from hirewire.plans.marts import tech_terms
from hirewire.streaming import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def trends(spark, root):
    return marts.posting_trends(cleaning.silver_postings(spark, root))


def technologies(spark, root):
    return marts.posting_technologies(cleaning.silver_postings(spark, root), tech_terms(spark, root))


@pytest.mark.parametrize(
    "job",
    [
        cleaning.silver_postings,
        technologies,
        trends,
        reports.technology_pairs,
        reports.employer_month_growth,
        reports.rank_employers_in_month,
        cleaning.snapshot_file_profile,
    ],
)
def test_no_python_and_no_cartesian_product(spark, sf001, job):
    text = plan(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "FlatMapGroupsInPandas"):
        assert node not in text


def test_dedup_limits_each_key_before_the_shuffle(spark, sf001):
    text = plan(cleaning.dedup_latest_postings(spark, sf001))
    assert text.count("WindowGroupLimit") == 2
    before_shuffle = text.split("Exchange hashpartitioning", 1)[1]
    assert "WindowGroupLimit" in before_shuffle


def test_key_filter_and_columns_reach_the_scan(spark, sf001):
    text = plan(trends(spark, sf001))
    assert "IsNotNull(as3_job_id)" in text


def test_dictionary_is_broadcast_and_postings_are_not_reshuffled(spark, sf001):
    tech = plan(technologies(spark, sf001))
    assert "BroadcastNestedLoopJoin" in tech and "BroadcastExchange" in tech
    assert tech.count("Exchange hashpartitioning") == 1


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan(reports.freshness_check(spark, sf001))
    assert "description" not in text


def test_review_sample_limits_each_category_before_the_shuffle(spark, sf001):
    from hirewire.plans import reviews

    text = plan(reviews.sample_postings_for_review(spark, sf001))
    assert text.count("WindowGroupLimit") >= 2


@pytest.mark.parametrize(
    "job",
    [reports.technology_share_by_category, reports.postings_with_all_terms, reports.employer_technology_profile],
)
def test_tag_reports_build_the_cleaned_table_once(spark, sf001, job):
    text = plan(job(spark, sf001))
    assert text.count("raw_postings.parquet") == 1


def test_row_checks_scan_their_table_once(spark, sf001):
    checks = [quality.Check("raw", "not_null", c) for c in ("id", "title", "company")]
    text = plan(quality.run_checks({"raw": cleaning.raw_postings(spark, sf001)}, checks))
    assert text.count("raw_postings.parquet") == 1


def test_tagging_lowers_each_text_once(spark, sf001):
    text = plan(jobs.tag_rows(cleaning.raw_postings(spark, sf001), [("python", r"\bpython\b"), ("sql", r"\bsql\b")]))
    assert text.count("lower(") == 1
