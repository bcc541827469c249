"""Values of jobs that have no reference SQL: bounds for the approximate ones, small worked cases for the others."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from hirewire.operators import employers, salary
from hirewire.operators.audits import duplicate_records
from hirewire.plans import cleaning, reports
from tests.conftest import data_root, raw_rows
from tests.oracle import duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_keys_lie_within_five_percent(spark, folder):
    root = os.path.join(data_root(), folder)
    exact = duck(root).sql("""
      WITH k AS (SELECT source_platform, as3_job_id AS k, source_file FROM raw_postings
                 UNION ALL SELECT source_platform, jobId, source_file FROM card_postings),
      d AS (SELECT *, try_strptime(regexp_extract(source_file, '\\d{4}-\\d{2}-\\d{2}'), '%Y-%m-%d')::DATE AS day FROM k)
      SELECT source_platform, date_trunc('month', day)::DATE, count(DISTINCT k) FROM d
      WHERE k IS NOT NULL AND day IS NOT NULL GROUP BY ALL""").fetchall()
    want = {(feed, month): n for feed, month, n in exact}
    got = {(r[0], r[1]): r[2] for r in reports.approx_distinct_keys_by_snapshot_month(spark, root).collect()}
    assert want and got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) <= 0.05 * want[k] for k in want)


def test_length_quantiles_lie_within_one_percent_of_their_rank(spark, sf001):
    lengths: dict[str, list[int]] = {}
    silver = cleaning.silver_postings(spark, sf001).where(F.col("description").isNotNull())
    for category, n in silver.select("job_category", F.length("description")).collect():
        lengths.setdefault(category, []).append(n)
    rows = reports.approx_description_length_quantiles(spark, sf001).collect()
    assert {r["job_category"]: r["postings"] for r in rows} == {c: len(v) for c, v in lengths.items()}
    for r in rows:
        values = sorted(lengths[r["job_category"]])
        for q, value in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            at = math.ceil(q * len(values))
            first, last = values.index(value) + 1, len(values) - values[::-1].index(value)
            assert first <= at + 0.01 * len(values) and last >= at - 0.01 * len(values)


def test_coverage_counts_each_card_once_overall(spark):
    main = raw_rows(spark, [
        {"as3_job_id": "1", "company": "Acme", "title": "Data Engineer"},
        {"as3_job_id": None, "company": "Beta", "title": "Analyst"},
    ])
    cards = spark.createDataFrame(
        [("data", "DATA  engineer\nacme\nAarhus", "a"), ("sql", "Data Engineer\nAcme\nAarhus", "a"),
         ("data", "Analyst\nBeta\nAarhus", "b"), ("data", "Data Engineer\nBeta\nAarhus", "c")],
        "category string, cardText string, jobId string",
    )
    rows = {(r[0], r[1]): tuple(r[2:]) for r in employers.cross_source_coverage(main, cards).collect()}
    assert rows == {
        ("category", "data"): (3, 1, 1 / 3), ("category", "sql"): (1, 1, 1.0), ("overall", None): (3, 1, 1 / 3),
    }


def test_month_totals_join_all_spellings_of_a_firm(spark):
    month = dt.datetime(2026, 3, 1)
    trends = spark.createDataFrame(
        [("Acme A/S", month, "x", 2), ("ACME", month, "y", 3), ("Beta", month, "x", 1), (None, month, "x", 4)],
        "employer string, posted_month timestamp, job_category string, posting_count long",
    )
    names = employers.employer_canonicalization(
        spark.createDataFrame([("Acme A/S",), ("Acme A/S",), ("ACME",), ("Beta",)], "employer string")
    )
    rows = {r[1]: (r[3], r[4]) for r in employers.canonical_month_totals(trends, names).collect()}
    assert rows == {"Acme A/S": (5, 2), "Beta": (1, 1), None: (4, 0)}


def test_median_pay_per_category_currency_and_period(spark):
    amounts = spark.createDataFrame(
        [("as3", str(i), low, low + 10, currency, "month")
         for i, (low, currency) in enumerate([(10, "DKK"), (20, "DKK"), (90, "DKK"), (5, "EUR"), (7, "DKK")])],
        "source_platform string, external_job_id string, salary_min int, salary_max int, currency string, period string",
    )
    silver = spark.createDataFrame(
        [("as3", str(i), "engineer" if i < 4 else "analyst") for i in range(5)],
        "source_platform string, external_job_id string, job_category string",
    )
    rows = {tuple(r) for r in salary.ranges_by_category(amounts, silver).collect()}
    assert rows == {
        ("engineer", "DKK", "month", 3, 20, 30), ("engineer", "EUR", "month", 1, 5, 15), ("analyst", "DKK", "month", 1, 7, 17),
    }


def test_equal_texts_in_other_columns_are_no_duplicate_record(spark):
    rows = [{"source_file": "f", "id": "1", "title": "a"}, {"source_file": "f", "id": "1", "company": "a"}]
    assert duplicate_records(raw_rows(spark, rows)).count() == 0
    assert [r["copies"] for r in duplicate_records(raw_rows(spark, rows + rows[:1])).collect()] == [2]
