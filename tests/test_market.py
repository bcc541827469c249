"""Market jobs: reference SQL at both scales, and uncovered words against a plain search of small texts."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from hirewire.operators import market
from hirewire.plans import cleaning, market as jobs, market_sql, marts
from tests.conftest import data_root
from tests.oracle import compare, duck

PAIRS = [
    (jobs.monthly_market_report, market_sql.MONTHLY_MARKET_REPORT),
    (jobs.skill_gap_ranking, market_sql.SKILL_GAP_RANKING),
    (jobs.distinct_jobs_across_feeds, market_sql.DISTINCT_JOBS),
    (jobs.posting_version_history, market_sql.POSTING_VERSIONS),
    (jobs.quality_drift_monitor, market_sql.MISSING_VALUE_DRIFT),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_job_matches_reference_sql(spark, folder, job, sql):
    root = os.path.join(data_root(), folder)
    ok, message = compare(job(spark, root), duck(root), sql)
    assert ok, message


def plain_uncovered(text: str, patterns: list[str]) -> set[str]:
    """Words of ``text`` with an occurrence that shares no character with any match."""
    covered = {i for p in patterns for m in re.finditer(p, text) for i in range(*m.span())}
    words = re.finditer(r"(?:[^\W_]|[+#])+", text)
    return {m[0] for m in words if re.search(r"[^\W\d_]", m[0]) and not covered & set(range(*m.span()))}


def test_uncovered_words_match_a_plain_search(spark):
    patterns = [r"\bdata\s?lake\b", r"lake house", r"\bsql\b", r"x*", r"\bc\b", r"script"]
    texts = [
        "data lake house and data mesh", "sql,sql sqlite c++ c# c", "typescript javascript java", "", "42 4k s3 +",
        "lake house lakehouse", "xx axb 😀sql😀 ærø", "sql", "data lakedata lake", "\ue000 plain",
    ]
    terms = F.array(
        *[F.struct(F.lit(p).alias("match_pattern"), F.lit(None).cast("array<string>").alias("_needles")) for p in patterns]
    )
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    found = rows.select("text", market.uncovered_words(F.translate("text", "\ue000\ue001", "  "), terms)).collect()
    assert {t: set(words) for t, words in found} == {t: plain_uncovered(t, patterns) for t in texts}


def test_dictionary_candidates_match_a_plain_count(spark, sf001):
    silver = [r for r in cleaning.silver_postings(spark, sf001).select("posted_date", "title", "description").collect()]
    patterns = [r[0] for r in marts.tech_terms(spark, sf001).select("match_pattern").collect()]
    since, totals, counts = dt.date(2026, 1, 1), [0, 0], {}
    for day, title, description in silver:
        if day and title is not None and description is not None:
            totals[day >= since] += 1
            for word in plain_uncovered(f"{title} {description}".lower(), patterns):
                counts.setdefault(word, [0, 0])[day >= since] += 1
    want = {w: (a, b, round(b / totals[1] - a / totals[0], 12)) for w, (a, b) in counts.items()}
    got = {w: (a, b, round(g, 12)) for w, a, b, g in jobs.dictionary_candidates(spark, sf001).collect()}
    assert got == want


def test_report_reuses_published_tables(spark, sf001, tmp_path):
    first = jobs.monthly_market_report(spark, sf001, str(tmp_path)).collect()
    written = {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*.parquet")}
    again = jobs.monthly_market_report(spark, sf001, str(tmp_path)).collect()
    assert sorted(first) == sorted(again)
    assert written == {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*.parquet")}
