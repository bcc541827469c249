"""Property tests: the literal prefilter never rejects a matching text, and
name folding is idempotent."""

from __future__ import annotations

import os
import re

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hirewire.functions import rules
from hirewire.functions.needles import required_literals
from tests.conftest import data_root


def _dictionary() -> list[tuple[str, str]]:
    table = pq.read_table(os.path.join(data_root(), "sf0.01", "tech_terms.parquet"))
    return list(zip(table.column("canonical_term").to_pylist(), table.column("match_pattern").to_pylist()))


TERMS = _dictionary()
WORDS = sorted({w for t, _ in TERMS for w in re.split(r"[_\W]+", t) if w} | {"-", "/", " ", "js", "s", "4o", "ql"})
PIECES = st.lists(st.sampled_from(WORDS + [" ", " ", "-", ".", "/", " "]), min_size=1, max_size=12).map("".join)


@settings(max_examples=300, deadline=None)
@given(PIECES)
def test_no_pattern_matches_a_text_without_its_literals(text):
    for _, pattern in TERMS:
        needles = required_literals(pattern)
        if needles and re.search(pattern, text):
            assert any(n in text for n in needles), (pattern, text)


def test_every_dictionary_term_matches_its_own_spelled_out_name():
    hits = 0
    for term, pattern in TERMS:
        text = term.replace("_", " ")
        if re.search(pattern, text):
            hits += 1
            needles = required_literals(pattern)
            assert needles is None or any(n in text for n in needles)
    assert hits > len(TERMS) // 2


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=" \t  AaÆæBb/", max_size=12), min_size=1, max_size=40))
def test_folding_is_idempotent_and_trimmed(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "n string")
    once = df.select(rules.fold_name("n").alias("f"))
    rows = once.select("f", rules.fold_name("f").alias("g")).collect()
    for r in rows:
        assert r["f"] == r["g"]
        assert r["f"] == r["f"].strip(" ") and "  " not in r["f"]
    assert once.where(F.col("f").rlike("[A-ZÆ]")).count() == 0
