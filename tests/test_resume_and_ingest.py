"""Streams that resume, landing files of changing shape, pay ranges, firm keys and repost-aware trends.
All postings and pay texts are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os
import time

import pytest

from hirewire.operators import employers, salary
from hirewire.plans import streams
from tests.conftest import raw_rows


def test_resumed_stream_reads_files_of_any_age(spark, tmp_path):
    folder = tmp_path / "raw_postings.parquet"

    def land(key: str, days_old: int) -> None:
        rows = raw_rows(spark, [{"as3_job_id": key, "source_platform": "as3", "source_file": key, "file_modification_time": dt.datetime(2026, 1, 1)}])
        before = set(folder.glob("*.parquet")) if folder.exists() else set()
        rows.coalesce(1).write.mode("append").parquet(str(folder))
        for file in set(folder.glob("*.parquet")) - before:
            os.utime(file, (time.time() - 86400 * days_old,) * 2)

    land("new", 0)
    work = str(tmp_path / "work")
    assert streams.stream_first_seen_postings(spark, str(tmp_path), work=work).count() == 1
    land("late", 30)
    found = streams.stream_first_seen_postings(spark, str(tmp_path), work=work).collect()
    assert {r.external_job_id for r in found} == {"new", "late"}


@pytest.mark.parametrize(
    ("text", "snippet", "expected"),
    [
        ("We pay $50-80K. Join us.", "$50-80K", (50000.0, 80000.0, None)),
        ("Pay is $50K-$80K, which we review together with all our colleagues in spring, per year.", "$50K-$80K", (50000.0, 80000.0, "year")),
        ("Pay is 40,000-45,000 DKK. Free lunch. Reviewed per year.", "40,000-45,000 DKK", (40000.0, 45000.0, None)),
    ],
)
def test_pay_amounts_and_period(spark, text, snippet, expected):
    df = spark.createDataFrame([("1", "as3", text, snippet)], "external_job_id string, source_platform string, description string, salary_range_raw string")
    row = salary.parse_salary_amounts(df).first()
    assert (row.salary_min, row.salary_max, row.period) == expected


def test_firm_keys_ignore_final_marks(spark):
    names = ["Berg & Co.", "Berg & Co", "Berg", "Acme Inc.", "Acme Inc", "acme"]
    df = spark.createDataFrame([(n,) for n in names], "name string").select(employers.firm_key("name").alias("k"))
    assert [r.k for r in df.collect()] == ["berg"] * 3 + ["acme"] * 3


def test_trends_count_reposts_once(spark):
    days = {"a": "2026-01-20", "b": "2026-02-10", "c": "2026-03-01", "d": "2026-02-11"}
    silver = spark.createDataFrame(
        [(k, "as3", "Berg", "Data", dt.date.fromisoformat(d)) for k, d in days.items()],
        "external_job_id string, source_platform string, employer string, job_category string, posted_date date",
    )
    clusters = spark.createDataFrame([(k, "as3", "a", 4) for k in "xabc"], "external_job_id string, source_platform string, cluster_id string, cluster_size long")
    rows = employers.repost_aware_trends(silver, clusters).collect()
    assert {(r.posted_month.month, r.posting_count) for r in rows} == {(1, 1), (2, 1)}
