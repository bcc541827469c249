"""Refreshes under readers, standing reports from published tables, and edits of the dictionary."""

from __future__ import annotations

import datetime as dt

import pytest

from hirewire.operators import market, postings
from hirewire.plans import reports, snapshots
from hirewire.plans.cleaning import raw_postings
from hirewire.plans.market import PUBLISHED, published_tables, standing_reports
from hirewire.plans.marts import tech_terms
from tests.conftest import raw_rows


def rows(df):
    return sorted(map(repr, df.select(*sorted(df.columns)).collect()))


def capture(key, day, title="Data Engineer", description="python"):
    """A made-up capture, uploaded and taken on the given day of 2026."""
    when = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=day)
    return {"as3_job_id": key, "title": title, "description": description, "source_platform": "as3", "source_file": f"/as3/{when:%Y-%m-%d}.json", "file_modification_time": when}


def test_readers_see_whole_refreshes_only(spark, tmp_path):
    terms = spark.createDataFrame([("python", "python")], "canonical_term string, match_pattern string")
    with pytest.raises(FileNotFoundError):
        snapshots.open_tables(spark, str(tmp_path))
    assert snapshots.refresh_tables(spark, raw_rows(spark, [capture("a", 0)]), terms, str(tmp_path)) == 1
    number, opened = snapshots.open_tables(spark, str(tmp_path))

    def stop(name):
        raise snapshots.BrokenOff

    more = raw_rows(spark, [capture("a", 0), capture("b", 1)])
    with pytest.raises(snapshots.BrokenOff):
        snapshots.refresh_tables(spark, more, terms, str(tmp_path), stop)
    assert snapshots.open_tables(spark, str(tmp_path))[0] == number == 1
    assert snapshots.refresh_tables(spark, more, terms, str(tmp_path)) == 3
    assert {df.count() for name, df in opened.items() if name in ("silver", "evaluation", "technologies")} == {1}
    assert snapshots.open_tables(spark, str(tmp_path))[1]["silver"].count() == 2


def test_standing_reports_equal_those_from_the_raw_layer(spark, sf001, tmp_path):
    tables = published_tables(spark, sf001, str(tmp_path))
    again = published_tables(spark, "/nowhere", str(tmp_path))  # the raw layer is out of reach
    assert set(again) == set(PUBLISHED)
    built = standing_reports(**tables)
    assert len(built) == 14
    for name in ("employer_technology_profile", "technology_share_by_category", "technology_trends_monthly", "origin_site_mix", "employer_month_growth"):
        assert rows(built[name]) == rows(getattr(reports, name)(spark, sf001)), name


def test_survival_counts_postings_that_may_still_be_online(spark):
    # 'a' ends after 10 days and 'b' at once; 'c' and 'd' were seen less than 30 days before the newest capture.
    seen = [("a", 0), ("a", 10), ("b", 0), ("c", 0), ("c", 80), ("d", 95), ("x", 100)]
    raw = raw_rows(spark, [capture(key, day, "Cook" if key == "x" else "Data Engineer") for key, day in seen])
    got = market.survival_curves(postings.clean_postings(raw), raw, 30).orderBy("days").collect()
    assert [tuple(r)[1:4] for r in got] == [(0, 4, 1), (10, 2, 1)]
    assert [r.online_share for r in got] == pytest.approx([0.75, 0.375])
