"""Operators without reference SQL, checked against brute force on small
made-up rows, plus quality checks with planted faults."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest

from hirewire.operators import audits, employers, quality, reports, reviews, salary
from hirewire.operators.quality import Check


def test_dominance_count_matches_brute_force(spark):
    rng = random.Random(3)
    rows = [(g, rng.randint(0, 6), rng.randint(0, 6)) for g in ("a", "b") for _ in range(37)]
    df = spark.createDataFrame(rows, "g string, x long, y long")
    got = sorted(tuple(r) for r in audits.dominance_count(df, ["g"], "x", "y", "n").collect())
    want = sorted((g, x, y, sum(1 for h, x2, y2 in rows if h == g and x2 > x and y2 < y)) for g, x, y in rows)
    assert got == want


def _components(nodes, linked):
    parent = {n: n for n in nodes}

    def find(a):
        while parent[a] != a:
            a = parent[a]
        return a

    for a, b in itertools.combinations(nodes, 2):
        if linked(a, b):
            parent[find(a)] = find(b)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return groups.values()


def test_repost_clusters_match_brute_force_components(spark):
    rng = random.Random(5)
    base = dt.date(2026, 1, 1)
    rows = []
    for i in range(60):
        d = base + dt.timedelta(days=rng.choice([0, 10, 25, 29, 31, 45, 60, 62, 200]))
        rows.append(
            (
                f"J{i:03d}",
                "as3",
                rng.choice(["Example A/S", "example  a/s", None, "Other ApS"]),
                rng.choice(["Data Engineer", "DATA ENGINEER ", "Analyst"]),
                rng.choice([f"{d.day} {d.strftime('%B')} {d.year}", "unknown"]),
            )
        )
    df = spark.createDataFrame(rows, "external_job_id string, source_platform string, employer string, title string, date_raw string")
    got = {r["external_job_id"]: (r["cluster_id"], r["cluster_size"]) for r in employers.repost_clusters(df).collect()}

    def norm(s):
        return " ".join(s.lower().split()) if s is not None else None

    def parse(t):
        try:
            return dt.datetime.strptime(t, "%d %B %Y").date()
        except ValueError:
            return None

    nodes = [r for r in rows if r[2] is not None and parse(r[4]) is not None]
    comps = _components(
        nodes,
        lambda a, b: norm(a[2]) == norm(b[2]) and norm(a[3]) == norm(b[3]) and abs((parse(a[4]) - parse(b[4])).days) <= 30,
    )
    want = {}
    for comp in comps:
        if len(comp) >= 2:
            for n in comp:
                want[n[0]] = (min(m[0] for m in comp), len(comp))
    assert got == want


def test_rank_shares_ties_and_skips(spark):
    m = dt.datetime(2026, 3, 1)
    trends = spark.createDataFrame(
        [("A", m, "x", 5), ("B", m, "x", 3), ("B", m, "y", 2), ("C", m, "x", 1), (None, m, "x", 1), ("D", m, "x", 0)],
        "employer string, posted_month timestamp, job_category string, posting_count long",
    )
    got = {r["employer"]: (r["total"], r["rank"]) for r in reports.rank_employers(trends, dt.date(2026, 3, 9)).collect()}
    assert got == {"A": (5, 1), "B": (5, 1), "C": (1, 3), None: (1, 3), "D": (0, 5)}


def test_month_growth_crosses_year_boundary(spark):
    trends = spark.createDataFrame(
        [("A", dt.datetime(2025, 12, 1), "x", 4), ("A", dt.datetime(2026, 1, 1), "x", 6), ("A", dt.datetime(2026, 3, 1), "x", 1),
         (None, dt.datetime(2026, 1, 1), "x", 2)],
        "employer string, posted_month timestamp, job_category string, posting_count long",
    )
    got = {(r[0], r[1].month): (r[2], r[3], r[4]) for r in reports.employer_month_growth(trends).collect()}
    assert got == {("A", 12): (4, 0, 4), ("A", 1): (6, 4, 2), ("A", 3): (1, 0, 1), (None, 1): (2, 0, 2)}


def test_previous_month_of_january_is_december(spark):
    df = spark.createDataFrame([(1,)], "x int").select(reports.previous_month_of(dt.date(2026, 1, 20)).alias("m"))
    assert df.first()["m"] == dt.datetime(2025, 12, 1)


def test_review_sample_is_exact_per_category_and_repeatable(spark):
    silver = spark.createDataFrame(
        [(f"J{i}", "as3", ["a", "b", "c"][i % 3] if i < 40 else "c", f"t{i}") for i in range(60)],
        "external_job_id string, source_platform string, job_category string, title string",
    )
    reviewed = spark.createDataFrame([("as3", "J0"), ("as3", "J3"), ("as3", "J3")], "source_platform string, external_job_id string")
    one = reviews.review_sample(silver, reviewed, per_category=5, seed=11).collect()
    two = reviews.review_sample(silver, reviewed, per_category=5, seed=11).collect()
    other = reviews.review_sample(silver, reviewed, per_category=5, seed=12).collect()
    assert sorted(one) == sorted(two) and sorted(one) != sorted(other)
    counts = {}
    for r in one:
        counts[r["job_category"]] = counts.get(r["job_category"], 0) + 1
        assert r["external_job_id"] not in ("J0", "J3")
    assert counts == {"a": 5, "b": 5, "c": 5}
    small = reviews.review_sample(silver, reviewed, per_category=100).groupBy("job_category").count().collect()
    assert {r[0]: r[1] for r in small} == {"a": 12, "b": 13, "c": 33}


def test_label_conflicts_ignore_nulls(spark):
    rv = spark.createDataFrame(
        [("as3", "J1", "english", True, "other"), ("as3", "J1", None, False, "other"),
         ("as3", "J2", "danish", None, "data_engineer"), ("as3", "J2", "swedish", True, "data_analyst"),
         ("as3", "J3", "danish", True, None)],
        "source_platform string, external_job_id string, language_label string, relevant_label boolean, category_label string",
    )
    got = {r["external_job_id"]: (r["reviews"], list(r["fields"])) for r in reviews.label_conflicts(rv).collect()}
    assert got == {"J1": (2, ["relevant"]), "J2": (2, ["category", "language"])}


@pytest.mark.parametrize(
    "snippet,description,lo,hi,currency,period",
    [
        ("DKK 35,000 - 57,000 k", "Pay DKK 35,000 - 57,000 kr. per month", 35000.0, 57000.0, "DKK", "month"),
        ("DKK936.000,00---1.392.000,00 ", "Løn DKK936.000,00---1.392.000,00 årligt", 936000.0, 1392000.0, "DKK", "year"),
        ("$50K–$80K", "Range $50K–$80K per year", 50000.0, 80000.0, "USD", "year"),
        ("3700 EUR to 7400 EUR", "3700 EUR to 7400 EUR", 3700.0, 7400.0, "EUR", None),
        ("150 - 200 DKK", "150 - 200 DKK per hour", 150.0, 200.0, "DKK", "hour"),
    ],
)
def test_salary_amounts(spark, snippet, description, lo, hi, currency, period):
    df = spark.createDataFrame([("as3", "J1", snippet, description)], "source_platform string, external_job_id string, salary_range_raw string, description string")
    r = salary.parse_salary_amounts(df).first()
    assert (r["salary_min"], r["salary_max"], r["currency"], r["period"]) == (lo, hi, currency, period)


def test_firm_key_folds_spelling_variants(spark):
    names = ["Talentbro Staffing A/S", "TALENTBRO  Staffing A/S", "Talentbro Staffing", "Talentbro StaffingA/S", "Nordisk AB"]
    df = spark.createDataFrame([(n,) for n in names], "employer string")
    got = {r["employer"]: (r["employer_key"], r["canonical_employer"]) for r in employers.employer_canonicalization(df).collect()}
    assert {v[0] for k, v in got.items() if k.lower().startswith("talentbro")} == {"talentbro staffing"}
    assert got["Nordisk AB"][0] == "nordisk"


def test_quality_checks_count_planted_faults(spark):
    silver = spark.createDataFrame(
        [("J1", "as3", "data_engineer", "english"), (None, "as3", "astronaut", "danish"), ("J2", "as3", "other", "klingon")],
        "external_job_id string, source_platform string, job_category string, language_guess string",
    )
    evaluation = spark.createDataFrame(
        [("J1", "as3", "x", "english"), ("J1", "as3", None, "english"), ("J1", "linkedin", "x", None), (None, "as3", "x", "english"),
         (None, "as3", "x", "english")],
        "external_job_id string, source_platform string, job_category string, language_guess string",
    )
    checks = [
        Check("silver", "not_null", "external_job_id"),
        Check("silver", "accepted_values", "job_category", values=("data_engineer", "other")),
        Check("silver", "accepted_values", "language_guess", values=("danish", "english")),
        Check("evaluation", "not_null", "job_category"),
        Check("evaluation", "not_null", "language_guess"),
        Check("evaluation", "unique", "external_job_id", key=("source_platform", "external_job_id")),
    ]
    report = quality.run_checks({"silver": silver, "evaluation": evaluation}, checks)
    got = [tuple(r) for r in report.collect()]
    assert got == [
        ("silver", "not_null", "external_job_id", 1),
        ("silver", "accepted_values", "job_category", 1),
        ("silver", "accepted_values", "language_guess", 1),
        ("evaluation", "not_null", "job_category", 1),
        ("evaluation", "not_null", "language_guess", 1),
        ("evaluation", "unique", "external_job_id", 1),
    ]
    assert quality.failed(report)
    clean = quality.run_checks({"silver": silver.where("external_job_id = 'J1'")}, checks[:3])
    assert not quality.failed(clean)
