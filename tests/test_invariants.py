"""Counts that must add up across tables, on sf0.01 and the odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hirewire.plans import cleaning, marts, reports


@pytest.fixture(params=["sf001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def test_trend_counts_sum_to_dated_cleaned_postings(spark, root):
    silver = cleaning.build_silver_postings(spark, root)
    dated = silver.where(F.col("posted_date").isNotNull()).count()
    total = marts.build_posting_trends(spark, root).agg(F.sum("posting_count")).first()[0] or 0
    undated = reports.undated_postings_report(spark, root).count()
    assert total == dated and total + undated == silver.count()


def test_keyless_and_keyed_rows_make_up_the_raw_table(spark, root):
    raw = cleaning.raw_postings(spark, root)
    keyless = cleaning.quarantine_keyless_rows(spark, root)
    assert keyless.count() + raw.where(F.col("as3_job_id").isNotNull()).count() == raw.count()


def test_long_form_terms_group_into_the_technology_mart(spark, root):
    long_form = marts.match_posting_terms(spark, root)
    regrouped = long_form.groupBy("external_job_id", "source_platform", "scraped_date").agg(
        F.array_sort(F.collect_list("canonical_term")).alias("mentioned_technologies")
    )
    mart = marts.build_posting_technologies(spark, root).select(
        "external_job_id", "source_platform", "scraped_date", "mentioned_technologies"
    )
    assert sorted(regrouped.collect()) == sorted(mart.collect())


def test_category_shares_sum_to_one_per_month(spark, root):
    sums = reports.category_mix_by_month(spark, root).groupBy("posted_month").agg(F.sum("share").alias("s"))
    assert all(abs(r["s"] - 1.0) < 1e-9 for r in sums.collect())


def test_layer_counts_are_consistent(spark, root):
    row = cleaning.layer_counts(spark, root).first()
    assert row["silver_rows"] <= row["distinct_postings"] <= row["raw_rows"] - row["keyless_rows"]
