"""Fingerprints, the filter audit and vector codes against brute force, on small rows made up here."""

from __future__ import annotations

import collections
import hashlib
import itertools
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hirewire.llm import bottom_k, filter_audit, queries, vector_codes
from tests.oracle import compare, duck

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices("etaoinshr", k=r.randint(2, 6))) for _ in range(n))


LONG = prose(99, 30_000)
TEXTS = [None, "", " \n\t", "one", "Ünï 漢字 😀 x", "x" * 50_000, LONG, LONG, prose(1, 40), prose(1, 40) + " more", prose(2, 500), "a b " * 3000]


def written(rows, root: str, name: str) -> None:
    rows.write.parquet(f"{root}/{name}.parquet")


def documents(spark, texts, ids=None):
    """Documents with a column that clashes with names used inside the operators."""
    rows = [(i, t, ["en", "", None][i % 3] if i is not None else None, "own") for i, t in zip(ids or range(len(texts)), texts, strict=True)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, mask string")


def windows(text: str | None, size: int = bottom_k.SIZE) -> set[tuple[str, ...]]:
    words = [w.lower() if w.isascii() else w for w in WORD.findall(text or "")]
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} | {tuple(words[:n]) for n in range(1, min(size, len(words) + 1))}


def test_fingerprints_of_edited_texts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(bottom_k, "RANGE_ROWS", 4)  # several ranges
    ids = [i * 7 - 20 for i in range(len(TEXTS))]
    written(documents(spark, TEXTS, ids), str(tmp_path), "documents")
    got = {r.doc_id: r for r in queries.text_fingerprints(spark, str(tmp_path)).collect()}
    assert sorted(got) == ids
    for i, text in enumerate(TEXTS):
        text, following, row = text or "", TEXTS[i - 1] or "", got[ids[i]]
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        for other, near in ((edited, row.near_edited), (following, row.near_next)):
            a, b = windows(text), windows(other)
            true = len(a & b) / len(a | b) if a | b else 1.0
            assert near == pytest.approx(true, abs=1e-9 if len(a | b) < bottom_k.K else 0.2)
    assert got[ids[6]].fingerprint == got[ids[7]].fingerprint and got[ids[7]].near_next == 1


def test_rows_without_or_with_repeated_ids_have_fingerprints(spark, tmp_path):
    written(documents(spark, ["a b c", "d e f", "g h i", "g h i"], [None, 5, 5, 5]), str(tmp_path), "documents")
    got = queries.text_fingerprints(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id or 0, r.near_next) for r in got) == [(0, 0), (5, 0), (5, 0), (5, 1)]
    written(documents(spark, []), str(tmp_path / "none"), "documents")
    assert queries.text_fingerprints(spark, str(tmp_path / "none")).count() == 0


def test_sketches_merge_and_estimate(spark):
    words = prose(5, 6000).split()
    texts = [" ".join(words[:4000]), " ".join(words[2000:]), " ".join(words[2000:4000])]
    rows = documents(spark, texts).select("doc_id", bottom_k.sketcher()("text").alias("sketch"))
    a, b, c = (F.lit(r.sketch) for r in rows.orderBy("doc_id").collect())
    true = len(windows(texts[0]) & windows(texts[1])) / len(windows(texts[0]) | windows(texts[1]))
    found = spark.range(1).select(
        bottom_k.resemblance(a, b), bottom_k.containment(c, a), bottom_k.containment(a, c), bottom_k.distinct_windows(bottom_k.merged(a, b)), bottom_k.merged(a, b)
    ).first()
    assert found[:3] == pytest.approx([true, 1, 0.5], abs=0.2)
    assert found[3] == pytest.approx(len(windows(texts[0]) | windows(texts[1])), rel=0.3)
    group = bottom_k.merge_groups(rows.filter("doc_id < 2").withColumn("all", F.lit(1)), ["all"]).first()
    assert group.sketch == found[4]


@given(st.lists(st.text("ab", max_size=6), max_size=30))
@settings(max_examples=200, deadline=None)
def test_trie_holds_the_least_number_of_each_text(texts):
    trie, least = filter_audit.RadixTrie(), {}
    ends = [(text, trie.insert(text.encode(), n)) for n, text in sorted(enumerate(texts), reverse=True)]
    for n, text in enumerate(texts):
        least.setdefault(text, n)
    assert all(end[2] == least[text] for text, end in ends)


def test_filter_audit(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "CROWD_CHARS", 2000)  # so that prefixes are lengthened
    texts = [*TEXTS, *TEXTS[::-1], *(prose(7, 300) + f" {i % 4}" for i in range(12)), "SHOUT " * 120, prose(8, 150) + " $"]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 == 0), int(i % 3 == 0), "own") for i in range(0, len(texts), 2)] + [(None, 1, 1, "own")], "doc_id long, quality int, toxic int, mask string")
    want = collections.Counter()
    for i, text in enumerate(t or "" for t in texts):
        words = WORD.findall(text)
        fails = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": any((t or "") == text for t in texts[:i]),
        }
        part = ["en", "", ""][i % 3]
        for order in map("".join, itertools.permutations("ABCDE")):
            for step, name in enumerate(order, 1):
                gone, fail = any(fails[x] for x in order[: step - 1]), fails[name]
                lost = fail and not gone
                key = part, order, step
                want[key] += np.array([not fail and not gone, lost, fail and gone, sum(fails.values()) == 1 and fail, lost and i % 4 == 0, lost and i % 6 == 0], int)
                want[part, name] += int(lost)
    got = filter_audit.audit(docs, labels).collect()
    assert len(got) == 2 * 600
    for r in got:
        assert [r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost] == want[r.part, r.filter_order, r.step].tolist()
        assert r.shapley == want[r.part, r.filter_order[r.step - 1]]
    assert filter_audit.audit(docs.limit(0), labels).count() == 0


def test_copies_need_a_smaller_id(spark):
    docs = documents(spark, ["same", "same", "same", "same"], [None, None, 3, 3])
    assert {r.mask & filter_audit.COPY for r in filter_audit.failure_masks(docs).collect()} == {0}


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_filter_audit_matches_sql(spark, size):
    root = os.path.join(os.environ["TEST_DATA_DIR"], size)
    ok, message = compare(queries.filter_interactions(spark, root), duck(root), filter_audit.FILTER_INTERACTIONS)
    assert ok, message


def coded(rows, n_parts=8, n_entries=16, rounds=6):
    """Codes, errors and codebooks by plain loops over (vec_id, vector, label)."""
    rows = sorted((r for r in rows if r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1])), key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    width = len(rows[0][1]) // n_parts
    parts = [[[int(np.floor(4096 * x)) for x in r[1][p * width : (p + 1) * width]] for p in range(n_parts)] for r in rows]
    books = [[parts[i][p] for i in range(min(n_entries, len(rows)))] for p in range(n_parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry, strict=True)), e) for e, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = collections.defaultdict(list)
            for row in parts:
                groups[nearest(row[p], book)[1]].append(row[p])
            for e, members in groups.items():
                book[e] = [sum(c) // len(members) for c in zip(*members, strict=True)]
    found = [[nearest(row[p], books[p]) for p in range(n_parts)] for row in parts]
    return [(r[0], "".join(f"{e:02x}" for _, e in f), sum(d for d, _ in f), r[2]) for r, f in zip(rows, found, strict=True)], books


def test_vector_codes(spark):
    r = random.Random(3)
    vectors = [[round(r.gauss(0, 0.2), 2) for _ in range(16)] for _ in range(60)]
    rows = [(i * 3, v, [1, 2, None][i % 3], "own") for i, v in enumerate(vectors)]
    rows += [(200 + i, vectors[i], 1, "own") for i in range(10)] + [(7, vectors[0], 2, "own")] * 3 + [(None, vectors[5], 2, "own")]
    rows += [(-1, None, 1, "own"), (-2, [None] * 16, 1, "own"), (-3, [float("nan")] * 16, 1, "own"), (-4, [float("-inf")] * 16, None, "own")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, part string")
    codes, codebooks = vector_codes.compress(table)
    want, books = coded(rows)
    totals = collections.Counter()
    for _, _, error, label in want:
        totals[label] += error
    assert sorted(map(repr, map(tuple, codes.collect()))) == sorted(repr((i, code, error, totals[label])) for i, code, error, label in want)
    assert codebooks.tolist() == books
    few, codebooks = vector_codes.compress(table.filter("vec_id in (0, 3, 6)"))
    assert few.count() == 3 and codebooks.shape == (8, 3, 2)
    none, codebooks = vector_codes.compress(table.limit(0))
    assert none.count() == 0 and codebooks.size == 0


@given(st.integers(1, 60), st.integers(1, 6), st.integers(0, 2**32 - 1))
@settings(max_examples=100, deadline=None)
def test_tree_search_is_exact(n, spread, seed):
    r = np.random.default_rng(seed)
    entries, points = r.integers(-spread, spread, (n, 3)), r.integers(-2 * spread, 2 * spread, (200, 3))
    distances = vector_codes.squared_distances(points, entries)
    number, least = vector_codes.NeighbourTree(entries).nearest(points)
    assert (number == distances.argmin(axis=1)).all() and (least == distances.min(axis=1)).all()
