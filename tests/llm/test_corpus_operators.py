"""Corpus operators against brute force, exact round trips and held-out accuracy, on small rows made up here."""

from __future__ import annotations

import collections
import os
import random
import re
import string
import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hirewire.llm import (
    decontaminate,
    language_id,
    line_dedup,
    mixing,
    private_data,
    pseudo_likelihood,
    quality_rules,
    shingle_join,
    signature_tree,
    token_files,
    toxicity,
)
from hirewire.llm.queries import tokenizer_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
ODD = [None, "", " \t\n", "\n\n", "Ünï 漢字 😀", "x" * 50_000, "a b " * 3000]


def frame(spark, texts, **columns):
    """Documents with ids from 0, the given columns and one that clashes with names used inside the operators."""
    names = ["doc_id", "text", *columns, "size"]
    rows = [(i, t, *(c[i] for c in columns.values()), "own") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, ", ".join(f"{n} {'long' if n == 'doc_id' else 'string'}" for n in names))


def prose(seed: int, n: int, letters: str = "etaoinshr") -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices(letters, k=r.randint(2, 6))) for _ in range(n))


def test_shared_lines(spark):
    texts = ["A shared line\nown one here\nA shared line", " a SHARED line \nshort\nkeep this line", "short\na shared line", *ODD, "keep this line\nKEEP this line"]
    seen = collections.defaultdict(set)

    def key(line):
        return line.strip(" \t\n\x0b\f\r").translate(LOWER)

    for i, t in enumerate(texts):
        for line in (t or "").split("\n"):
            seen[key(line)].add(i)
    got = {r.doc_id: r for r in line_dedup.drop_shared_lines(frame(spark, texts)).collect()}
    for i, t in enumerate(texts):
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or len(seen[key(x)]) < 2 or min(seen[key(x)]) == i]
        assert (got[i].text, got[i].n_lines, got[i].n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))


def test_benchmark_passages(spark):
    item, short = prose(1, 25), "ünique Answer"
    texts = [f"x {item.upper()} y", "say: ünique,answer!", item.rsplit(" ", 16)[0], " ".join(item.split()[3:15]), prose(2, 200), *ODD]
    bench = spark.createDataFrame([(7, item), (12, short), (12, short), (3, None), (4, "??")], "item_id long, text string")
    found = {r.doc_id: r for r in decontaminate.find_benchmark_passages(frame(spark, texts), bench).collect()}
    assert [(found[i].n_hit, found[i].items) for i in range(5)] == [(25, [7]), (2, [12]), (0, []), (12, [7]), (0, [])]
    assert [texts[0][s.start : s.end] for s in found[0].spans] == [item.upper()]
    assert all(found[i].n_hit == 0 for i in range(5, len(texts)))
    kept = decontaminate.clean_documents(frame(spark, texts), bench)
    assert sorted(r.doc_id for r in kept.collect()) == [2, *range(4, len(texts))] and "size" in kept.columns


def test_benchmark_passages_equal_a_plain_search_whole_and_in_parts(spark):
    # Few different words, so that windows repeat, overlap and touch; made up for the test.
    rng = random.Random(5)
    texts = [*(" ".join(rng.choices(["a", "B", "é", "d4"], k=n)) for n in range(0, 160, 4)), *ODD, None]
    items = [(i % 17 or None, " ".join(rng.choices(["A", "b", "é", "d4"], k=rng.choice([0, 2, 4, 9])))) for i in range(40)]

    def plain(text: str | None) -> tuple[int, int, list[int]]:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hit, holders = set(), set()
        for item, question in items:
            wanted = question.lower().split()
            size = min(4, len(wanted))
            for i in range(len(wanted) - size + 1 if wanted else 0):
                at = [j for j in range(len(words) - size + 1) if words[j : j + size] == wanted[i : i + size]]
                hit.update(k for j in at for k in range(j, j + size))
                holders.update([item] if at and item else [])
        return len(words), len(hit), sorted(holders)

    docs, bench = frame(spark, texts), spark.createDataFrame(items, "item_id long, text string")
    whole = sorted(decontaminate.find_benchmark_passages(docs, bench, window=4).collect(), key=lambda r: r.doc_id)
    parts = sorted(decontaminate.find_benchmark_passages(docs, bench, window=4, part_bytes=150).collect(), key=lambda r: r.doc_id)
    assert whole == parts
    assert [(r.n_words, r.n_hit, r["items"]) for r in whole] == [plain(t) for t in texts]
    clean = [r.doc_id for r in whole if not r.n_hit]
    for part_bytes in (150, 1 << 20):
        assert sorted(r.doc_id for r in decontaminate.clean_documents(docs, bench, 4, part_bytes).collect()) == clean


@settings(deadline=None, max_examples=60)
@given(st.integers(1, 32), st.lists(st.integers(0, 2**32 - 1), max_size=70))
def test_packing_round_trip(bits, ids):
    ids = np.array(ids, "<u4") & np.uint32((1 << bits) - 1)
    packed = token_files.pack(ids, bits)
    assert len(packed) == -(-len(ids) * bits // 8)
    assert token_files.unpack(packed, len(ids), bits).tolist() == ids.tolist()


def test_word_ids_hold_the_letters_of_a_word_once():
    words = token_files.WordIds(Tokenizer.from_file(tokenizer_path()))
    ids = words["Quagga,"]
    held = len(words)
    assert ids.startswith(words["quagga"])
    assert len(words) == held


def test_token_files_hold_the_tokenizer_s_ids(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK", 64)
    texts = [*ODD, "It's 12,5 don't İx <|endoftext|>y Σας ẖ", prose(3, 300)]
    tokenizer = Tokenizer.from_file(tokenizer_path())
    expected = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for t in texts]
    shards = token_files.write_token_files(frame(spark, texts), tokenizer_path(), str(tmp_path / "out"))
    rows = token_files.map_documents(shards, str(tmp_path), token_files.crc32_of, "crc").orderBy("doc_id").collect()
    assert [r.n_tokens for r in rows] == [len(x) for x in expected]
    assert [r.start for r in rows] == [sum(map(len, expected[:i])) for i in range(len(expected))]
    assert [r.crc for r in rows] == [token_files.crc32_of(np.array(x)) for x in expected]
    nameless = spark.createDataFrame([(None, "b"), (7, "a"), (None, "a"), (0, "c")], "doc_id long, text string")
    shards = token_files.write_token_files(nameless, tokenizer_path(), str(tmp_path / "nameless"))
    rows = token_files.map_documents(shards, str(tmp_path / "nameless"), token_files.crc32_of, "crc").orderBy("start").collect()
    assert [r.doc_id for r in rows] == [0, 7, None, None] and rows[1].crc == rows[2].crc != rows[3].crc


def test_shards_are_read_in_many_tasks(spark, tmp_path):
    schema = "shard long, path string, n_docs long, n_ids long, first_id long"
    path = str(tmp_path / "one.bits")
    with open(path, "wb") as out:
        writer = token_files.ShardWriter(out, 8)
        writer.add([1], [np.array([5], "<u4")])
        writer.close()
    shards = spark.createDataFrame([(i, path, 1, 1, i) for i in range(40)], schema)
    tasks = token_files.map_documents(shards, str(tmp_path), int, "id").select(F.spark_partition_id()).distinct().count()
    assert tasks > 10


def test_nothing_to_learn_from(spark):
    docs = frame(spark, ["some words", None], lang=[None, None])
    for some in (docs, docs.limit(0)):
        rows = sorted(language_id.score(some, language_id.train(some)).collect())
        assert [(r.lang_pred, r.score, r.accepted) for r in rows] == [("und", 0, True), ("und", 0, False)][: some.count()]
        chain = toxicity.train(some, spark.createDataFrame([], "doc_id long, toxic int"), ["toxic"])
        assert [r.toxic for r in toxicity.score(some, chain).collect()] == [None, None][: some.count()]


def test_mix_meets_targets_and_repeats(spark):
    sources = [["a", "b", "c", "d", None][i % 5] for i in range(600)]
    docs = frame(spark, [prose(i, 1 + i % 90) if i % 50 else None for i in range(600)], source=sources)
    sized = docs.select("doc_id", "source", mixing.count_words(F.col("text")).alias("size"))
    rows = mixing.mix_sources(sized).collect()
    total, by_source = sum(r.size for r in rows), collections.defaultdict(list)
    for r in rows:
        by_source[r.source].append(r)
    assert abs(sum(x[0].target for x in by_source.values()) - 1.5 * total) < 1
    for own in by_source.values():
        assert own[0].target <= 2 * own[0].source_size + 1e-6
        assert abs(sum(r.copies * r.size for r in own) - own[0].target) <= 0.01 * own[0].target + 1
    assert {r.copies for r in rows} <= {0, 1, 2}
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, mixing.mix_sources(sized).collect()), key=str)
    assert mixing.mix_sources(sized.limit(0)).count() == 0


def test_mix_deals_rows_without_id_to_many_groups(spark, monkeypatch, tmp_path):
    import corpus_pipeline

    monkeypatch.setattr(mixing, "GROUP_ROWS", 10)
    spark.createDataFrame([(None, "a b c", "s")] * 400, "doc_id long, text string, source string").write.parquet(str(tmp_path / "docs"))
    groups, whole = [], mixing._whole_copies
    monkeypatch.setattr(mixing, "_whole_copies", lambda rows, cap: whole(groups.append(rows) or F.when(F.size(rows) < 40, rows), cap))
    mixed = corpus_pipeline.mix_sources(spark, spark.read.parquet(str(tmp_path / "docs")), "")
    assert groups and abs(mixed.count() - 600) <= 40 and {r.text for r in mixed.collect()} == {"a b c"}


def similar(a, b, percent):
    return 100 * len(a & b) >= percent * len(a | b) and bool(a and b)


def brute_groups(sets, percent):
    parent = list(range(len(sets)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(sets)):
        for j in range(i):
            if similar(sets[i], sets[j], percent):
                a, b = root(i), root(j)
                parent[max(a, b)] = min(a, b)
    return [root(i) for i in range(len(sets))]


def varied(seed, n_texts, n_words):
    """Chains of texts that each change a few words of an earlier one."""
    r, texts = random.Random(seed), [prose(seed + k, n_words).split() for k in range(4)]
    while len(texts) < n_texts:
        words = list(r.choice(texts))
        for _ in range(r.randint(0, 3)):
            words[r.randrange(len(words))] = f"new{r.random():.6f}"
        texts.append(words)
    return [" ".join(t) for t in texts]


@pytest.mark.parametrize("n_words", [12, 60, 300])
def test_signature_tree_finds_all_links(n_words):
    sets = list(shingle_join.shingle_sets(varied(n_words, 80, n_words), 4))
    got = signature_tree.connect_similar(sets, np.arange(len(sets)), 85)
    assert got.tolist() == brute_groups([set(s.tolist()) for s in sets], 85)


@pytest.mark.parametrize("block", [1000, 7])
def test_near_duplicates(spark, monkeypatch, block):
    monkeypatch.setattr(shingle_join, "BLOCK_DOCS", block)
    texts = [*varied(1, 60, 80), *varied(2, 40, 15), *ODD, "one two", "ONE two", "one two"]

    def shingles(t):
        words = WORD.findall((t or "").translate(LOWER))
        return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()

    sets = [shingles(t) for t in texts]
    rows = {r.doc_id: r for r in shingle_join.near_duplicate_components(frame(spark, texts)).collect()}
    assert [rows[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert [rows[i].component_id for i in range(len(texts))] == brute_groups(sets, 85)


def test_pages_of_one_template_are_not_candidates(spark):
    """Pages that share most of their words but aren't similar meet in no large group; copies among them are still found."""
    template = prose(7, 163)
    pages = [f"{template} {prose(100 + i, 40)}" for i in range(1500)]
    pages += [pages[i] + " end" for i in range(0, 1500, 100)]
    docs = frame(spark, pages)
    groups = shingle_join.candidate_groups(docs.select("doc_id", "text"), 4, 80).groupBy("head").count()
    assert groups.agg(F.max("count")).first()[0] < 100
    found = {r.doc_id: r.component_id for r in shingle_join.near_duplicate_components(docs, 4, 80).collect()}
    assert found == {i: i if i < 1500 else (i - 1500) * 100 for i in range(len(pages))}


def test_quality_measures_and_verdict(spark):
    texts = [prose(i, 120) for i in range(60)] + ["#% $$ &&& " * 90 + prose(99, 130).upper(), "same line here\n" * 40, *ODD]
    limits = quality_rules.Limits(min_reference_docs=5)
    rows = {r.doc_id: r for r in quality_rules.judge(frame(spark, texts, lang=["xx"] * (len(texts) - 1) + [None]), limits).collect()}
    for i, t in enumerate(texts):
        words, lines = WORD.findall(t or ""), [x for x in (t or "").split("\n") if WORD.search(x)]
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        counts = collections.Counter(windows)
        hit = {k + d for k, w in enumerate(windows) if counts[w] > 1 for d in range(3)}
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)), len(hit))
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (len(words) < 50 or 2 * len(hit) > len(words))
    assert all(rows[i].kept for i in range(60)) and not rows[60].kept and not rows[61].kept


def test_private_data(spark):
    """Addresses, numbers and names are made up for the test."""
    texts = [
        "mail a@b.c_d@e.f or x..y@z.q.",
        "😀 1.2.3.4.5.6.7.8 999.1.1.1",
        "4111 1111 1111 1111 +1 (234) 567-8901",
        *ODD,
        *(f"Zorblat {w} wrote to boss@x.org" for w in ("first", "second", "third")),
        *["who wrote to them first, second or third"] * 40,
    ]
    docs = frame(spark, texts)
    found = {r.doc_id: r for r in private_data.find_private_data(docs).collect()}
    cut = [[(list(private_data.PATTERNS)[s.kind], texts[i][s.start : s.end]) for s in found[i].base] for i in range(3)]
    assert cut == [
        [("email", "a@b.c"), ("email", "_d@e.f"), ("email", "x..y@z.q")],
        [("ip", "1.2.3.4"), ("ip", "5.6.7.8")],
        [("card", "4111 1111 1111 1111"), ("phone", "+1 (234) 567-8901")],
    ]
    clean = {r.doc_id: r.text for r in private_data.sanitise(docs).collect()}
    assert clean[3 + len(ODD)] == " first wrote to [email]"
    assert all(clean[i] == texts[i] for i in range(3 + len(ODD) + 3, len(texts)))


@pytest.mark.parametrize("others", [50, 2000])
def test_disclosing_terms_are_marked_wherever_they_stand(spark, others):
    """Names and addresses are made up for the test.  One meeting is no proof, however large the corpus."""
    met = [f"Quibbert {w}: q@x.org and more" for w in ("here", "there", "today", "now", "then", "later", "once", "twice")]
    texts = ["we met Quibbert there", "Plonk: p@x.org and more", "we met Plonk there", *met, *["we met here and there and more today"] * others]
    rows = {r.doc_id: r for r in private_data.find_private_data(frame(spark, texts)).collect()}
    marked = [[texts[i][s.start : s.end] for s in rows[i].terms] for i in range(len(texts))]
    assert marked == [["Quibbert"], [], [], *[["Quibbert"]] * 8, *[[]] * others]


def test_private_data_in_one_long_line(spark):
    """The addresses are made up for the test."""
    text = f"{prose(3, 100_000)} me@x.org {prose(4, 100_000)} 12 34 56 +1 234 567 8901"
    row = private_data.find_private_data(frame(spark, [text])).first()
    assert [text[s.start : s.end] for s in row.base] == ["me@x.org", "+1 234 567 8901"] and not row.terms


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_base_spans_equal_those_of_python(spark, size):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], size, "documents.parquet"))
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def luhn(digits):
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0

    def holds(kind, value):
        digits = re.sub("[^0-9]", "", value)
        return {"email": True, "ip": kind != "ip" or max(map(int, value.split("."))) <= 255, "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]

    def want(text):
        return sorted((m.start(), k, m.end()) for k, (kind, p) in enumerate(patterns.items()) for m in re.finditer(p, text or "") if holds(kind, m[0]))

    got = private_data.find_private_data(docs).select("doc_id", "version", "base").collect()
    texts = docs.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("version"), "text").collect()
    assert sorted((r.doc_id, r.version, [tuple(s) for s in r.base]) for r in got) == sorted((r.doc_id, r.version, want(r.text)) for r in texts)


def test_language_held_out_accuracy(spark):
    alphabets = {"en": "etaoinshrd", "xx": "ñáéoinlsqu", "yy": "кириланост"}
    names = [list(alphabets)[i % 3] for i in range(240)]
    docs = frame(spark, [prose(i, 30, alphabets[n]) for i, n in enumerate(names)], lang=names)
    models = language_id.train(docs.filter("doc_id < 180"))
    rows = language_id.score(docs.filter("doc_id >= 180"), models).collect()
    assert all(r.lang_pred == names[r.doc_id] and r.accepted and 0.9 < r.score <= 1 for r in rows)
    odd = {r.doc_id: r for r in language_id.score(frame(spark, [None, "12 !", "", "ψφχ ωδζ ψψφ"]), models).collect()}
    assert [odd[i].lang_pred for i in range(3)] == ["und"] * 3 and not odd[3].accepted
    assert language_id.accepted_documents(frame(spark, [None, prose(500, 30)]), models).count() == 1


def test_language_limit_is_independent_of_other_alphabets(spark):
    r = random.Random(5)
    texts = [prose(i, 60, "eeeettaaoinshr") for i in range(60)]
    wide = ["".join(r.choices([chr(0x4E00 + k) for k in range(5000)], k=200)) for _ in range(60)]
    docs = frame(spark, [*texts, *wide], lang=["en"] * 60 + ["zh"] * 60)
    alone, both = language_id.train(docs.filter("lang = 'en'")), language_id.train(docs)
    assert abs(alone.limit[0] - both.limit[0]) < 0.2
    unlike = frame(spark, [prose(900, 60, "etaoinshrqzxjkvwbpdlcumfyg")])
    assert language_id.accepted_documents(unlike, both).count() == 0


def test_language_sample_counts_repeated_rows_once(spark):
    docs = frame(spark, [prose(i, 30) for i in range(40)], lang=["en"] * 40)
    models, repeated = (language_id.train(d, max_docs=20) for d in (docs, docs.union(docs).union(docs.filter("doc_id = 3"))))
    assert all((a == b).all() for a, b in zip(models.scores, repeated.scores, strict=True))
    assert (models.limit == repeated.limit).all()


def test_toxicity_held_out(spark):
    """Words and labels are made up for the test."""
    bad = [i % 4 == 0 for i in range(600)]
    texts = [prose(i, 40) + (" BLARG! snorf, blarg" if b else "") for i, b in enumerate(bad)]
    labels = spark.createDataFrame([(i, i % 2, int(b)) for i, b in enumerate(bad[:400])], "doc_id long, other int, toxic int")
    chain = toxicity.train(frame(spark, texts), labels, ["other", "toxic"])
    rows = toxicity.score(frame(spark, [*texts, *ODD]), chain).filter("doc_id >= 400").collect()
    assert [r.toxic >= 0.5 for r in sorted(rows)] == bad[400:] + [False] * len(ODD)


@pytest.mark.parametrize("percent", [30, 80])
def test_bitmaps_leave_out_no_set_with_a_similar_one(percent):
    sets = [*shingle_join.shingle_sets([*varied(3, 40, 60), *(prose(i, 20 * i + 1) for i in range(12))], 4), np.empty(0, np.uint64)]
    found = shingle_join.with_possible_partner(np.array([len(s) for s in sets]), [shingle_join.parity(s) for s in sets], percent)
    for i, a in enumerate(sets):
        others = [b for j, b in enumerate(sets) if j != i and len(b)]
        if any(100 * len(np.intersect1d(a, b)) >= percent * len(np.union1d(a, b)) for b in others):
            assert found[i]
    assert percent < 80 or not found[45:52].any()


def test_texts_go_only_where_a_similar_one_may_be(spark, monkeypatch):
    """Documents that share a paragraph and nothing more aren't sent to a common head, and copies go to one head once."""
    shared = prose(500, 60)
    texts = [f"{prose(i, 140)} {shared}" for i in range(30)]
    texts.append(texts[7] + " end")
    sent, links = [], shingle_join.tree_links
    monkeypatch.setattr(shingle_join, "tree_links", lambda members, *rest: sent.append(members.select("head", "doc_id").collect()) or links(members, *rest))
    rows = {r.doc_id: r.component_id for r in shingle_join.near_duplicate_components(frame(spark, texts)).collect()}
    assert rows == {i: i for i in range(30)} | {30: 7}
    assert sorted(map(tuple, sent[0])) == [(7, 7), (7, 30)]


def test_slots_of_shingles_reach_the_driver_as_arrays(spark):
    """A million slots may be filled; as Python rows they would take half a gigabyte."""
    docs = spark.range(200).select(F.col("id").alias("doc_id"), F.expr("array_join(transform(sequence(1, 1000), i -> hex(xxhash64(id, i))), ' ')").alias("text"))
    tracemalloc.start()
    frequency = shingle_join.slot_frequencies(docs, 4)
    chosen = shingle_join.rows_of(docs, docs)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert frequency.sum() == 200 * 997 and chosen.count() == 200
    assert peak < 5 * frequency.nbytes


def test_pseudo_likelihood_prefers_the_corpus(spark):
    docs = frame(spark, [prose(i, 200) for i in range(40)])
    network = pseudo_likelihood.train(docs)
    jumbled = prose(1000, 200, "qzxjkvwbp")
    rows = {r.doc_id: r for r in pseudo_likelihood.score(frame(spark, [prose(2000, 200), jumbled, None, ""]), network).collect()}
    assert rows[0].mean_log_likelihood > rows[1].mean_log_likelihood + 1
    assert (rows[2].log_likelihood, rows[3].n_chars) == (0, 0)
    symbols, at = pseudo_likelihood.symbols_of([b"abc", b"", b"d"])
    assert rows[0].n_chars == len(prose(2000, 200)) and symbols[at].tolist() == [98, 99, 100, 101]


def test_pseudo_likelihood_tells_digits_and_word_order_apart(spark):
    texts = ["the 1111 red fox ran to the old den " * 5, "νέα λόγια " * 10] * 60
    network = pseudo_likelihood.train(frame(spark, texts))
    tried = [texts[0], texts[0].replace("1111", "7294"), "den old the to ran fox red 1111 the " * 5, texts[1], "έναλ όγαι " * 10]
    rows = {r.doc_id: r.mean_log_likelihood for r in pseudo_likelihood.score(frame(spark, tried), network).collect()}
    assert rows[0] > max(rows[1], rows[2]) + 0.3 and rows[3] > rows[4] + 0.3


def test_queries_and_pipeline_run(spark):
    """Every row of the smallest tables comes back, and each stage keeps the columns that the next one needs."""
    import corpus_pipeline

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    result = corpus_pipeline.run(spark, root)
    assert result.count() > 0
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, root).columns == docs.columns


def test_letters_of_all_planes_are_known():
    assert [len(language_id.letters([t])[0]) > language_id.ORDER for t in ["\U00030000", "\U000323AF", "\U0001F600", "7"]] == [True, True, False, False]


def test_character_classes_are_counted_without_plain_characters(spark):
    texts = ["", "all plain \t\n", "A1b2, c;D:e. Why?! No!", "Ünï ÀÉ 漢字 😀 ß", "x#*$%&|<>y ##", "{~^}\x0b\r_Z"]
    belongs = [
        lambda c: "A" <= c <= "Z",
        lambda c: c.isalpha() and not c.isascii(),
        lambda c: "0" <= c <= "9",
        lambda c: c in ".,;:",
        lambda c: c in "!?",
        lambda c: c in "#*$%&|<>",
    ]
    rows = frame(spark, texts).select("doc_id", quality_rules.count_classes(F.col("text")).alias("n")).orderBy("doc_id").collect()
    assert [r.n for r in rows] == [[sum(map(b, t)) for b in belongs] for t in texts]
