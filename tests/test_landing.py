"""Landing files to the raw table: first load, rerun, new files, odd files.

All file contents below are made up for the test.
"""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from hirewire.plans import cleaning


def _write(folder, name, payload, mtime=None, raw_text=None):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(raw_text if raw_text is not None else json.dumps(payload, ensure_ascii=False))
    if mtime is not None:
        os.utime(path, (mtime, mtime))
    return path


def record(i, **kw):
    r = {"id": str(i), "title": "Data Engineer", "company": "Example A/S", "description": "python and sql",
         "url": f"u{i}", "source": "www.board.example (Crawler)", "date": "1 March 2026", "location": None,
         "level": None, "as3_job_id": f"J{i}"}
    r.update(kw)
    return r


@pytest.fixture()
def site(tmp_path):
    return str(tmp_path / "landing"), str(tmp_path / "warehouse")


def test_build_jobs_replace_published_tables_in_full(spark, sf001, tmp_path):
    from hirewire.plans import cleaning, marts

    target = str(tmp_path / "trends")
    first = marts.build_posting_trends(spark, sf001, target=target).count()
    again = marts.build_posting_trends(spark, sf001, target=target)
    assert again.count() == first
    silver = cleaning.build_silver_postings(spark, sf001, target=str(tmp_path / "silver"))
    assert spark.table("silver_postings").count() == silver.count()


def test_keyless_rows_get_a_table_and_are_counted(spark, sf001, tmp_path):
    rows = cleaning.quarantine_keyless_rows(spark, sf001, str(tmp_path))
    report = {r.check_name: r.failing for r in spark.read.parquet(f"{tmp_path}/reports/ingest").collect()}
    assert report == {"keyless_rows": spark.read.parquet(f"{tmp_path}/quarantine_keyless").count(), "corrupt_files": 0}
    assert report["keyless_rows"] == rows.count() > 0
