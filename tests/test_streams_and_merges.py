"""Stream jobs and incremental merges equal the batch results, whatever the
arrival order, micro-batch size, restarts or replays (made-up captures)."""

from __future__ import annotations

import datetime as dt
import os

from hirewire.operators import marts, postings
from hirewire.plans.incremental import MaintainedStore
from hirewire.streaming import jobs
from tests.conftest import raw_rows


def captures():
    base = dt.datetime(2026, 1, 1, 5)
    rows = []
    for i in range(30):
        rows.append(
            {
                "id": str(i),
                "title": ["Data Engineer", "Warehouse Operator", "BI Developer", None][i % 4],
                "company": "Example A/S",
                "description": ["python and spark", None, "sql, looker studio", ""][i % 4] + "" if i % 4 != 1 else None,
                "url": f"u{i % 7}",
                "source": "www.board.example (Crawler)",
                "date": "1 March 2026",
                "as3_job_id": [f"J{i % 9}", "", None][i % 3],
                "source_platform": "as3",
                "source_file": f"/landing/as3/scan_2026-01-{1 + i % 5:02d}.json",
                "file_modification_time": base + dt.timedelta(days=(i * 7) % 5),
            }
        )
    return rows + rows[:4]


def _write_files(spark, df, folder, parts):
    for i in range(parts):
        df.where(f"cast(id as int) % {parts} = {i}").coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i}")
    return folder


def _flat(folder):
    return [os.path.join(folder, d) for d in sorted(os.listdir(folder))]


def test_stream_merge_silver_equals_batch_with_small_batches_and_restart(spark, tmp_path):
    raw = raw_rows(spark, captures())
    expected = sorted(postings.clean_postings(raw).collect())
    src = str(tmp_path / "src")
    _write_files(spark, raw, src, 3)
    work = str(tmp_path / "work")
    first = jobs.table_stream(spark, f"{src}/part0", max_files_per_trigger=1)
    jobs.run_merge_silver(first, work, raw)
    stream = jobs.table_stream(spark, src + "/part*", max_files_per_trigger=1)
    got = jobs.run_merge_silver(stream, work + "_all", raw)
    assert sorted(got.collect()) == expected


def test_merge_batch_twice_is_a_no_op_and_two_batches_equal_full(spark, tmp_path, sf001):
    raw = raw_rows(spark, captures())
    terms = spark.read.parquet(os.path.join(sf001, "tech_terms.parquet"))
    store = MaintainedStore(spark, str(tmp_path / "m"), terms, raw)
    early = raw.where("file_modification_time < timestamp'2026-01-03 00:00:00'")
    late = raw.where("file_modification_time >= timestamp'2026-01-03 00:00:00'")
    store.merge(early, 1)
    store.merge(late, 2)
    after_two = sorted(store.silver().collect())
    store.merge(late, 3)
    assert sorted(store.silver().collect()) == after_two
    assert after_two == sorted(postings.clean_postings(raw).collect())
    full_tech = marts.posting_technologies(postings.clean_postings(raw), terms).select(*marts.TECHNOLOGY_COLUMNS)
    assert sorted(store.technologies().collect()) == sorted(full_tech.collect())


def test_first_seen_and_counts_survive_a_restart(spark, tmp_path):
    raw = raw_rows(spark, captures())
    src = str(tmp_path / "src")
    _write_files(spark, raw, src, 3)
    work = str(tmp_path / "work")
    jobs.run_first_seen(jobs.table_stream(spark, src + "/part*", max_files_per_trigger=1), work)
    got = jobs.run_first_seen(jobs.table_stream(spark, src + "/part*", max_files_per_trigger=1), work)
    keyed = [r for r in captures() if r["as3_job_id"] is not None]
    expected = {}
    for r in keyed:
        k = (r["as3_job_id"], r["source_platform"])
        cand = (r["file_modification_time"], r["source_file"])
        expected[k] = min(expected.get(k, cand), cand)
    assert {(r[0], r[1]): (r[2], r[3]) for r in got.collect()} == expected


def test_alerts_follow_the_valid_capture_and_survive_restarts(spark, tmp_path):
    """Captures made up for the test: files arrive out of order, one posting stops matching and matches again."""
    day = [dt.datetime(2026, 1, d) for d in range(1, 6)]
    shared = {"source_platform": "as3", "source_file": "f"}
    texts = [
        # id, posting, upload, title, description
        ("0", "A", day[2], "Data Engineer", "dbt"),
        ("1", "A", day[3], "Data Engineer", "no tools"),
        ("2", "A", day[4], "Senior Data Engineer", "dbt"),
        ("3", "A", day[1], "Data Engineer II", "dbt"),  # arrives late, and is beaten by the longer text of the same moment
        ("4", "A", day[1], "Data Engineer II", "a longer text without it"),
        ("5", "B", day[0], "Chef", "dbt"),
        ("6", None, day[0], "Data Engineer", "dbt"),
        ("7", "", day[0], "Data Scientist", None),
    ]
    names = ("id", "as3_job_id", "file_modification_time", "title", "description")
    raw = raw_rows(spark, [dict(zip(names, t, strict=True)) | shared for t in texts])
    terms = spark.createDataFrame([("dbt", r"\bdbt\b")], "canonical_term string, match_pattern string")
    searches = [jobs.Search("tools", None, ("dbt",)), jobs.Search("science", "data_scientist", ()), jobs.Search("unknown", None, ("zzz",))]
    src, work = str(tmp_path / "src"), str(tmp_path / "work")
    expected = {("tools", "A", day[2], "Data Engineer"), ("science", "", day[0], "Data Scientist")}
    for part in range(4):
        raw.where(f"cast(id as int) % 4 = {part}").coalesce(1).write.parquet(f"{src}/part{part}")
        stream = jobs.table_stream(spark, src + "/part*", max_files_per_trigger=1)
        alerts = jobs.run_search_alerts(stream, terms, searches, work)
    got = [(r.search, r.external_job_id, r.alerted_at, r.title) for r in alerts.collect()]
    assert len(got) == 2 and set(got) == expected


def test_a_micro_batch_writes_only_the_keys_it_changed(spark, tmp_path):
    raw = raw_rows(spark, captures())
    src, work = str(tmp_path / "src"), str(tmp_path / "work")
    raw.where("id <> '29'").coalesce(1).write.parquet(f"{src}/part0")
    jobs.run_first_seen(jobs.table_stream(spark, src + "/part*"), work)
    raw.where("id = '27'").coalesce(1).write.parquet(f"{src}/part1")
    jobs.run_first_seen(jobs.table_stream(spark, src + "/part*"), work)
    written = spark.read.parquet(f"{work}/first_seen")
    assert written.where("batch_id = 0").count() > 1 == written.where("batch_id = 1").count()


def test_upload_hours_and_rows_per_file(spark, tmp_path):
    raw = raw_rows(spark, captures())
    cards = spark.createDataFrame(
        [("c", "t", None, None, "linkedin", "/landing/linkedin/a.json", dt.datetime(2026, 1, 1, 5, 59, 59)),
         ("c", "t", "K1", None, "linkedin", "/landing/linkedin/a.json", dt.datetime(2026, 1, 1, 5, 59, 59))],
        "category string, cardText string, jobId string, description string, source_platform string, "
        "source_file string, file_modification_time timestamp",
    )
    src = str(tmp_path / "src")
    _write_files(spark, raw, src, 2)
    cards.write.parquet(str(tmp_path / "cards"))
    rs = jobs.table_stream(spark, src + "/part*", max_files_per_trigger=1)
    cs = jobs.table_stream(spark, str(tmp_path / "cards"))
    per_file = {(r[0], r[1]): (r[2], r[3]) for r in jobs.run_rows_per_file(rs, cs, str(tmp_path / "w1")).collect()}
    assert per_file[("linkedin", "/landing/linkedin/a.json")] == (2, 1)
    assert sum(v[0] for v in per_file.values()) == len(captures()) + 2
    rs = jobs.table_stream(spark, src + "/part*", max_files_per_trigger=1)
    cs = jobs.table_stream(spark, str(tmp_path / "cards"))
    hours = jobs.run_upload_window_counts(rs, cs, str(tmp_path / "w2")).collect()
    assert sum(r["rows"] for r in hours) == len(captures()) + 2
    linked = [r for r in hours if r["source_platform"] == "linkedin"]
    assert [(r["window_start"], r["rows"], r["files"]) for r in linked] == [(dt.datetime(2026, 1, 1, 5), 2, 1)]


def test_stream_tagging_matches_batch_tagging(spark, tmp_path, sf001):
    raw = raw_rows(spark, captures())
    terms = spark.read.parquet(os.path.join(sf001, "tech_terms.parquet"))
    raw.write.parquet(str(tmp_path / "raw"))
    got = jobs.run_tag_technologies(jobs.table_stream(spark, str(tmp_path / "raw")), terms, str(tmp_path / "w"))
    pairs = jobs.inline_terms(terms)
    import re

    expected = []
    for r in captures():
        if r["title"] is None or r["description"] is None:
            continue
        text = (r["title"] + " " + r["description"]).lower()
        found = sorted({t for t, p in pairs if re.search(p, text)})
        if found:
            expected.append((r["source_file"], r["id"], r["as3_job_id"], found))
    assert sorted((r[0], r[1], r[2], list(r[3])) for r in got.collect()) == sorted(expected)


def test_old_versions_written_in_this_run_are_removed(spark, tmp_path):
    raw = raw_rows(spark, captures())
    src = str(tmp_path / "src")
    _write_files(spark, raw, src, 4)
    work = str(tmp_path / "work")
    jobs.run_merge_silver(jobs.table_stream(spark, src + "/part*", max_files_per_trigger=1), work, raw)
    kept = sorted(d for d in os.listdir(f"{work}/silver") if d.startswith("v="))
    assert kept == ["v=2", "v=3"]
