"""Dedup and cleaning on small made-up captures (invented postings, not real data)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from hirewire.operators import postings
from tests.conftest import raw_rows

T1 = dt.datetime(2026, 1, 2, 5, 0)
T2 = dt.datetime(2026, 1, 9, 5, 0)


def _dedup(spark, rows):
    out = postings.dedup_latest(postings.conform_postings(raw_rows(spark, rows)))
    return {(r["source_platform"], r["external_job_id"]): r.asDict() for r in out.collect()}


def base(**kw):
    row = {
        "id": "1",
        "title": "Data Engineer",
        "company": "Example A/S",
        "description": "python",
        "url": "u",
        "source": "www.board.example (Crawler)",
        "date": "1 January 2026",
        "as3_job_id": "J1",
        "source_platform": "as3",
        "source_file": "/landing/as3/scan_2026-01-01.json",
        "file_modification_time": T1,
    }
    row.update(kw)
    return row


def test_newest_upload_wins_even_for_an_older_snapshot(spark):
    got = _dedup(
        spark,
        [
            base(title="New", source_file="/landing/as3/scan_2026-01-08.json", file_modification_time=T1),
            base(title="Old", source_file="/landing/as3/scan_2025-12-01.json", file_modification_time=T2),
        ],
    )
    assert got[("as3", "J1")]["title"] == "Old"


def test_longer_description_breaks_upload_ties_and_null_is_lowest(spark):
    got = _dedup(
        spark,
        [base(description=None, title="A"), base(description="", title="B"), base(description="xy", title="C")],
    )
    assert got[("as3", "J1")]["title"] == "C"
    got = _dedup(spark, [base(description=None, title="A"), base(description="", title="B")])
    assert got[("as3", "J1")]["title"] == "B"


def test_remaining_ties_go_to_greatest_source_file_then_url(spark):
    got = _dedup(
        spark,
        [base(source_file="/landing/as3/a.json", url="z"), base(source_file="/landing/as3/b.json", url="a")],
    )
    assert got[("as3", "J1")]["source_file"] == "/landing/as3/b.json"
    got = _dedup(spark, [base(url="a"), base(url="b"), base(url=None)])
    assert got[("as3", "J1")]["url"] == "b"


def test_keys_compare_exactly_empty_string_is_a_key_null_is_dropped(spark):
    got = _dedup(spark, [base(as3_job_id=""), base(as3_job_id=None), base(as3_job_id=" J1"), base()])
    assert set(got) == {("as3", ""), ("as3", " J1"), ("as3", "J1")}


def test_exact_repeats_are_one_candidate_and_columns_are_renamed(spark):
    got = _dedup(spark, [base(), base(), base()])
    row = got[("as3", "J1")]
    assert row["employer"] == "Example A/S" and row["origin_site_raw"] == "www.board.example (Crawler)"
    assert row["date_raw"] == "1 January 2026" and row["_ingested_at"] == T1
    assert "id" not in row and "record_id" not in row


def test_dedup_ignores_input_order_and_is_idempotent(spark):
    rows = [base(id=str(i), description="x" * (i % 3), file_modification_time=T1 if i % 2 else T2) for i in range(12)]
    rows += [base(as3_job_id="J2", id=str(i), url=str(i)) for i in range(5)]
    df = raw_rows(spark, rows)
    once = postings.dedup_latest(postings.conform_postings(df))
    shuffled = postings.dedup_latest(postings.conform_postings(df.orderBy(F.rand(7)).repartition(5)))
    assert sorted(once.collect()) == sorted(shuffled.collect())
    again = postings.latest_captures(postings.latest_captures(postings.conform_postings(df)))
    assert sorted(again.select(*postings.CONFORMED_COLUMNS).collect()) == sorted(once.collect())


def test_filter_runs_after_dedup(spark):
    rows = [
        base(title="Data Engineer", file_modification_time=T1),
        base(title="Warehouse Operator", file_modification_time=T2),
    ]
    assert postings.clean_postings(raw_rows(spark, rows)).count() == 0


def test_silver_columns_and_values(spark):
    rows = [base(description="æøÆØ" * 3, title="  Senior Data Engineer ")]
    row = postings.clean_postings(raw_rows(spark, rows)).first().asDict()
    assert list(row) == postings.SILVER_COLUMNS
    assert row["title"] == "  Senior Data Engineer "
    assert row["posted_date"] == dt.date(2026, 1, 1) and row["scraped_date"] == dt.date(2026, 1, 1)
    assert row["job_category"] == "data_engineer" and row["language_guess"] == "danish"
    assert row["origin_site"] == "board.example" and row["capture_method"] == "Crawler"


def test_cards_conform_to_posting_shape_and_keys_of_feeds_never_merge(spark):
    cards = spark.createDataFrame(
        [
            ("data engineer", "Senior Data Engineer\nExample A/S\nAarhus\n1 week ago", "J1", "python", "linkedin",
             "/landing/linkedin/scan_2026-01-01.json", T1),
            ("bi developer", "Senior Data Engineer\nExample A/S\nAarhus\n1 week ago", "J1", "python", "linkedin",
             "/landing/linkedin/scan_2026-01-01.json", T1),
            ("data analyst", "Data Analyst", "J2", None, "linkedin", "/landing/linkedin/scan_2026-01-01.json", T1),
            ("data analyst", None, "J3", None, "linkedin", "/landing/linkedin/scan_2026-01-01.json", T1),
        ],
        "category string, cardText string, jobId string, description string, source_platform string, "
        "source_file string, file_modification_time timestamp",
    )
    out = postings.clean_multi_source(raw_rows(spark, [base()]), cards)
    got = {(r["source_platform"], r["external_job_id"]): r for r in out.collect()}
    assert set(got) == {("as3", "J1"), ("linkedin", "J1"), ("linkedin", "J2")}
    card = got[("linkedin", "J1")]
    assert (card["title"], card["employer"], card["location"]) == ("Senior Data Engineer", "Example A/S", "Aarhus")
    assert got[("linkedin", "J2")]["employer"] is None and card["posted_date"] is None
