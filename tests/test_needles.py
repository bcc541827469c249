"""The literal prefilter never changes which terms match."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from hirewire.functions import rules
from hirewire.functions.needles import required_literals
from hirewire.operators import marts
from hirewire.plans.cleaning import silver_postings


@pytest.mark.parametrize(
    "pattern,literals",
    [
        (r"\bpython\b", ["python"]),
        (r"\bllms?\b|\blarge\s?language\s?models?\b", ["large", "llm"]),
        (r"\bgpt-?\d*\b|\bchatgpt\b", ["chatgpt", "gpt"]),
        (r"\bmongo(db)?\b", ["mongo"]),
        (r"\b(py)?spark\b", None),
        (r"\br\s(programming|language)\b|\brstudio\b", ["r", "rstudio"]),
        (r"\bci[/\s]?cd\b", ["ci"]),
        (r"\bnode\.js\b", ["node"]),
        (r"(?i)python", None),
        (r"a|", None),
        (r"ab{2}", ["a"]),
        (r"ab+", ["ab"]),
        (r"[|]x|y", None),
        (r"\Qa|b\E", None),
        ("", None),
    ],
)
def test_required_literals(pattern, literals):
    assert required_literals(pattern) == literals


def test_prefiltered_matching_equals_plain_matching(spark, sf001):
    silver = silver_postings(spark, sf001)
    terms = spark.read.parquet(os.path.join(sf001, "tech_terms.parquet"))
    text = silver.select("external_job_id", rules.match_text("title", "description").alias("_text"))
    plain = text.join(F.broadcast(terms), F.expr("_text rlike match_pattern")).select("external_job_id", "canonical_term")
    filtered = marts.match_terms(silver, terms, keep=["external_job_id"])
    assert sorted(plain.collect()) == sorted(filtered.collect())
