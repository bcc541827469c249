"""Table-driven cases for every row-level rule."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hirewire.functions import rules


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr("v").alias("r")).first()["r"]


TITLES = [
    ("Senior Data Engineer", "data_engineer", True),
    ("Data & Analytics Engineer", "data_engineer", True),
    ("data and analytics engineer", "data_engineer", True),
    ("Analytics Engineer", "data_engineer", True),
    ("ML Engineer", "ai_engineer", True),
    ("Machine Learning Engineer", "ai_engineer", True),
    ("AIEngineer", "ai_engineer", True),
    ("Lead Data Scientist", "data_scientist", True),
    ("Head of Data Science", "data_scientist", True),
    ("Business Intelligence Developer", "business_intelligence", True),
    ("BI Developer", "business_intelligence", True),
    ("Mobil-Developer", "other", False),
    ("Data Analyst", "data_analyst", True),
    ("Data Product Manager", "other", False),
    ("Data Project  Manager", "other", False),
    ("Data Steward", "other", True),
    ("Database Administrator", "other", False),
    ("Warehouse Operator", "other", False),
    ("Data Engineer", "other", True),
    ("Dataø Engineer", "other", False),
    ("BI Product Manager", "business_intelligence", True),
    ("", "other", False),
    (None, "other", False),
]


@pytest.mark.parametrize("title,category,kept", TITLES)
def test_title_rules(spark, title, category, kept):
    df = spark.createDataFrame([(title,)], "t string")
    cat = rules.job_category("t")
    row = df.select(cat.alias("c"), rules.is_relevant("t", cat).alias("k")).first()
    assert (row["c"], row["k"]) == (category, kept)


DATES = [
    ("7 March 2026", dt.date(2026, 3, 7)),
    ("07 march 2026", dt.date(2026, 3, 7)),
    ("7 MARCH 2026", dt.date(2026, 3, 7)),
    ("1 august 2026", dt.date(2026, 8, 1)),
    ("7 Mar 2026", None),
    ("7 marts 2026", None),
    ("31 February 2026", None),
    ("2026-03-07", None),
    (" 7 March 2026", None),
    ("7 March 2026 ", None),
    ("7  March 2026", None),
    ("007 March 2026", None),
    ("7 March 26", None),
    ("unknown", None),
    ("", None),
    (None, None),
]


@pytest.mark.parametrize("text,expected", DATES)
def test_posted_date(spark, text, expected):
    assert one(spark, rules.posted_date, text) == expected


SNAPSHOTS = [
    ("/landing/as3/jobmatch_2026-04-26_c00.json", dt.date(2026, 4, 26)),
    ("/landing/as3/jobmatch_2026-04-26_2026-01-01.json", dt.date(2026, 4, 26)),
    ("/landing/as3/jobmatch_2026-02-30_2026-01-01.json", None),
    ("/landing/as3/jobmatch_c00.json", None),
    ("/landing/2025-01-01/as3/scan_2026-04-26.json", dt.date(2025, 1, 1)),
]


@pytest.mark.parametrize("path,expected", SNAPSHOTS)
def test_snapshot_date(spark, path, expected):
    assert one(spark, rules.snapshot_date, path) == expected


ORIGINS = [
    ("www.jobnord.example (Crawler)", "jobnord.example", "Crawler"),
    ("WWW.Jobnord.example (API)", "www.jobnord.example", "API"),
    ("stillingsbasen.example (Websites)", "stillingsbasen.example", "Websites"),
    ("board.example () (Feed)", "board.example", "Feed"),
    ("board.example", "board.example", None),
    (" board.example ", " board.example ", None),
    (None, None, None),
]


@pytest.mark.parametrize("raw,site,method", ORIGINS)
def test_origin_and_capture_method(spark, raw, site, method):
    row = spark.createDataFrame([(raw,)], "v string").select(
        rules.origin_site("v").alias("s"), rules.capture_method("v").alias("m")
    ).first()
    assert (row["s"], row["m"]) == (site, method)


@pytest.mark.parametrize(
    "text,score,language",
    [
        ("æøÆØ" * 3, 12, "danish"),
        ("æø" * 4 + "å" * 20, 8, "english"),
        ("ä ö å " * 10, 0, "english"),
        ("", 0, "english"),
        (None, None, "english"),
    ],
)
def test_language(spark, text, score, language):
    row = spark.createDataFrame([(text,)], "v string").select(
        rules.danish_score("v").alias("s"), rules.language_guess("v").alias("g")
    ).first()
    assert (row["s"], row["g"]) == (score, language)


SALARIES = [
    ("Pay DKK 35,000 - 57,000 kr. monthly", "DKK 35,000 - 57,000 k"),
    ("Salary: 651,000 to 956,900 DKK per year", "651,000 to 956,900 DKK"),
    ("between 40.000 DKK - 55.000 DKK a month", "40.000 DKK - 55.000 DKK"),
    ("Range $50K–$80K.", "$50K–$80K"),
    ("first 100-200 EUR then DKK 500 - 600 later", "DKK 500 - 600 "),
    ("45000-52000 dkk per month", None),
    ("10 kr. per hour", None),
    ("no pay stated", None),
    (None, None),
]


@pytest.mark.parametrize("text,snippet", SALARIES)
def test_salary_range(spark, text, snippet):
    assert one(spark, rules.salary_range, text) == snippet


def test_salary_rank_beats_position(spark):
    text = "Budget 100 - 200 EUR, base SEK 40000 - 50000"
    assert one(spark, rules.salary_range, text) == "SEK 40000 - 50000"
    assert one(spark, lambda c: rules.salary_match(c, rules.SALARY_TRAILING), text) == "100 - 200 EUR"


@pytest.mark.parametrize(
    "name,folded",
    [
        ("  Talentbro  Staffing A/S ", "talentbro staffing a/s"),
        ("Talentbro\u00a0Staffing\u202fA/S", "talentbro staffing a/s"),
        ("TALENTBRO Staffing A/S", "talentbro staffing a/s"),
        ("Talentbro\tStaffing\nA/S", "talentbro staffing a/s"),
        ("TalentbroA/S", "talentbroa/s"),
    ],
)
def test_fold_name(spark, name, folded):
    assert one(spark, rules.fold_name, name) == folded


def test_match_text_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([("Data Engineer", None), (None, "python"), ("A", "B")], "t string, d string")
    got = [r[0] for r in df.select(rules.match_text("t", "d")).collect()]
    assert got == [None, None, "a b"]


def test_month_start_ignores_session_time_zone(spark):
    df = spark.createDataFrame([(dt.date(2026, 3, 17),)], "d date")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        micros = df.select(F.unix_micros(rules.month_start("d"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert micros == int(dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000


MORE_TITLES = [
    ("AI Engineer", "ai_engineer", True),
    ("Data Science Product Manager", "data_scientist", True),
    ("Power BI Consultant", "business_intelligence", True),
    ("BI Data Analyst", "business_intelligence", True),
    ("Data Scientist / Data Engineer", "data_engineer", True),
    ("Data Engineering Manager", "other", True),
    ("Technical Product Manager, Data Platform", "other", False),
    ("Business Analyst / Agile Coach, Digital, Data & IT", "other", True),
    ("Pricing Specialist that turns click data into the next price", "other", True),
    ("Business Analyst", "other", False),
    ("Programme Manager, Data", "other", True),
    ("GenAI Engineer", "other", False),
    ("Bi-lingual Support Agent", "business_intelligence", True),
    ("Project Manager, Data Migration", "other", False),
]


@pytest.mark.parametrize("title,category,kept", MORE_TITLES)
def test_more_title_rules(spark, title, category, kept):
    test_title_rules(spark, title, category, kept)


@pytest.mark.parametrize(
    "raw,site,method",
    [
        ("www.LinkedIn.dk", "linkedin.dk", None),
        ("Jobindex.dk (Direct)", "jobindex.dk", "Direct"),
        ("jobs.example () (A) (B)", "jobs.example", "A"),
    ],
)
def test_more_origins(spark, raw, site, method):
    test_origin_and_capture_method(spark, raw, site, method)


@pytest.mark.parametrize(
    "text,snippet,pattern",
    [
        ("DKK 800,000 - DKK 1,100,000", "DKK 800,000 - DKK 1,100,000", "leading"),
        ("DKK584.000,00---876.000,00", "DKK584.000,00---876.000,00", "leading"),
        ("3520 EUR to 5280 EUR", "3520 EUR to 5280 EUR", "per_number"),
        ("$120K–$150K", "$120K–$150K", "leading"),
        ("€50,000 - €60,000 yearly", "€50,000 - €60,000 ", "leading"),
        ("10 to 20 EUR or USD 30 - 40", "USD 30 - 40", "leading"),
        ("revenue of EUR 5 billion", None, None),
        ("dkk 100 - 200", None, None),
        ("45.000 - 55.000 kr.", None, None),
    ],
)
def test_salary_snippet_and_winning_pattern(spark, text, snippet, pattern):
    assert one(spark, rules.salary_range, text) == snippet
    if pattern is not None:
        chosen = dict(rules.SALARY_PATTERNS)[pattern]
        assert one(spark, lambda c: rules.salary_match(c, chosen), text) == snippet


def test_freshness_status_thresholds(spark):
    from hirewire.operators import reports

    as_of = dt.datetime(2026, 3, 10, 12, 0, tzinfo=dt.timezone.utc)
    uploads = spark.createDataFrame(
        [
            ("a", as_of.replace(tzinfo=None) - dt.timedelta(hours=25)),
            ("b", as_of.replace(tzinfo=None) - dt.timedelta(hours=27)),
            ("c", as_of.replace(tzinfo=None) - dt.timedelta(hours=51)),
            ("d", as_of.replace(tzinfo=None) + dt.timedelta(hours=3)),
        ],
        "source_platform string, file_modification_time timestamp",
    )
    got = {r["source_platform"]: (round(r["age_hours"], 6), r["status"]) for r in reports.freshness(uploads, as_of).collect()}
    assert got == {"a": (25.0, "pass"), "b": (27.0, "warn"), "c": (51.0, "error"), "d": (-3.0, "pass")}
