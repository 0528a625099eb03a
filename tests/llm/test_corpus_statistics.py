"""Phrases, source divergence and source mixing against brute-force versions on small random corpora."""

from __future__ import annotations

import random
import re
import time
from collections import Counter, defaultdict

import pytest

from lakeshift.llm.collocations import collocations
from lakeshift.llm.source_divergence import source_divergence
from lakeshift.llm.source_mixing import document_repeats, mix_documents, source_targets
from lakeshift.llm.tables import numbered

SCHEMA = "doc_id bigint, text string, lang string, source string, n int, size string, share int"


def _lower(text: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def _corpus(seed: int, n: int = 120) -> list[tuple]:
    """Made-up documents with repeated phrases, copies, odd white space and missing values."""
    rng = random.Random(seed)
    words = ["New", "york", "stock", "Exchange", "été", "É", "a", "b c", "x1y", "\x00", "data", "\U0001f600", "set"]
    rows = []
    for i in range(n):
        parts = []
        for _ in range(rng.choice([0, 1, 5, 40])):
            parts.append(rng.choice(["new York stock exchange", "data set", " ".join(rng.choices(words, k=3))]))
        text = "".join(p + rng.choice([" ", "  ", "\t", ". ", ",", "\n", "\r\n", "!?"]) for p in parts)
        rows.append([i, text, rng.choice(["en", "en", "de", None, ""]), rng.choice(["a", "b", "é", None, ""]), 1, "x", 2])
    rows += [[n + k, *rows[rng.randrange(10)][1:]] for k in range(30)]
    rows += [[n + 50, None, "en", "a", 1, None, None], [None, "data set " * 15, "fr", "only", 1, None, None], rows[3]]
    return [tuple(r) for r in rows]


def _collocations_by_hand(rows, least=10, most=3, per_lang=2000):
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", _lower(text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, most + 1):
                counts[lang].update(tuple(words[i: i + size]) for i in range(len(words) - size + 1))
    out = set()
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        kept = []
        for p, a in candidates.items():
            inside = any(
                len(q) > len(p) and 100 * b >= 50 * a and any(q[i: i + len(p)] == p for i in range(len(q)))
                for q, b in candidates.items()
            )
            if not inside:
                score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(kept)[:per_lang], 1):
            out.add((lang, rank, phrase.decode(), -a, l, r, total[lang], -score))
    return out


@pytest.mark.parametrize("seed,options", [(1, {}), (2, {"most_words": 4, "least_count": 3}), (3, {"per_lang": 5, "filter_bits": 9})])
def test_collocations_equal_counts_by_hand(spark, seed, options):
    rows = _corpus(seed)
    found = collocations(spark.createDataFrame(rows, SCHEMA), **options).drop("doc_id").collect()
    expected = _collocations_by_hand(rows, options.get("least_count", 10), options.get("most_words", 3), options.get("per_lang", 2000))
    assert len(expected) > 5
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_counting_phrases_leaves_no_shuffle_files(spark):
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: set(re.findall(r"shuffle_\d+_", files.getAllFiles().mkString(" ")))
    docs = spark.createDataFrame([(i, "one two three", "en") for i in range(20)], "doc_id bigint, text string, lang string")
    before = shuffled()
    collocations(docs)
    for _ in range(50):  # files are removed in the background
        if not shuffled() - before:
            break
        time.sleep(0.1)
    assert not shuffled() - before


def test_collocations_name_a_document_that_holds_them(spark):
    docs = spark.createDataFrame([(i, "fish and chips" if i > 3 else "none", "en") for i in range(20)], "doc_id long, text string, lang string")
    assert [(r.phrase, r.a, r.doc_id) for r in collocations(docs).collect()] == [("fish and chips", 16, 4)]


def _divergence_by_hand(rows, least=3, top=200):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", _lower(text or ""))
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = set()
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= least]
        groups = {s: c for (l, s), c in counts.items() if l == lang}
        whole = sum(groups.values(), Counter())

        def share(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 1) // (total + len(kept)) for t in kept}

        shares, q = {s: share(c) for s, c in groups.items()}, share(whole)
        gap = lambda a, b: (a - b) ** 2 // b
        for s, p in shares.items():
            pair = [(-sum(gap(p[t], o[t]) for t in kept), x.encode()) for x, o in shares.items() if x != s]
            term = [(-gap(p[t], q[t]), t.encode()) for t in kept if groups[s][t] and p[t] > q[t]]
            for part, items in (("pair", sorted(pair)), ("term", sorted(term)[:top])):
                out |= {(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)}
    return out


@pytest.mark.parametrize("seed,options", [(1, {}), (2, {"terms_per_source": 3}), (3, {"least_documents": 40}), (4, {"least_documents": 1000})])
def test_source_divergence_equals_dense_evaluation(spark, seed, options):
    rows = _corpus(seed)
    found = source_divergence(spark.createDataFrame(rows, SCHEMA), **options).collect()
    expected = _divergence_by_hand(rows, options.get("least_documents", 3), options.get("terms_per_source", 200))
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_shares_of_large_counts_are_exact(spark):
    from lakeshift.llm.source_divergence import _share

    count, total, kept = 123_456_789_012_345_678, 999_999_999_999_999_999, 7
    row = spark.createDataFrame([(count, total, kept)], "c long, t long, k long").select(_share("c", "t", "k")).first()
    assert row[0] == 1 + 10**9 * (count + 1) // (total + kept)


def _targets_by_hand(sizes, weights=(5, 2, 1), most=3):
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    total, full = sum(sizes.values()), set()
    while True:
        left = total - sum(most * sizes[s] for s in full)
        open_weight = sum(w for s, w in weight.items() if s not in full)
        target = {s: most * sizes[s] if s in full else left * w / open_weight for s, w in weight.items()}
        above = {s for s in sizes if s not in full and target[s] > most * sizes[s]}
        if not above:
            return target
        full |= above


def test_mix_reaches_targets(spark):
    rng = random.Random(5)
    size = {"a": 20, "b": 3000, "c": 900, "d": 100, None: 400, "é": 250, "": 700}
    rows = [(i, "w " * rng.choice([0, 3, 30, 200]), "en", rng.choices(list(size), size.values())[0], 1, "x", 2) for i in range(5000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    repeats = document_repeats(docs).collect()
    assert sorted(repeats) == sorted(document_repeats(docs.repartition(7)).collect())
    source_of = {r[0]: r[3] for r in rows}
    sizes, taken, target = Counter(), Counter(), {}
    for r in repeats:
        source = source_of[r.doc_id]
        sizes[source] += r.size
        taken[source] += r.taken
        target[source] = r.target
        assert r.taken == r.copies * r.size and r.copies <= 3
    expected = _targets_by_hand(sizes)
    assert {r.doc_id: r.source_size for r in repeats} == {r[0]: sizes[r[3]] for r in rows}
    for source in sizes:
        assert target[source] == pytest.approx(expected[source])
        assert abs(taken[source] - target[source]) <= 0.02 * target[source] + 200
    mixed = Counter(r.doc_id for r in mix_documents(docs).collect())
    assert mixed == +Counter({r.doc_id: r.copies for r in repeats})
    assert mix_documents(docs).columns == docs.columns


def test_targets_without_words(spark):
    sources = spark.createDataFrame([("a", 0, 5.0), ("b", 0, 2.0)], "source string, source_size long, weight double")
    assert [r.target for r in source_targets(sources).collect()] == [0, 0]


def test_empty_tables_give_empty_results(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for operator in (collocations, source_divergence, document_repeats, mix_documents):
        assert operator(empty).count() == 0
    assert numbered(empty, empty["doc_id"]).count() == 0


def test_rows_are_numbered_in_order(spark):
    rows = spark.range(5000).selectExpr("(id * 7919) % 5003 AS x").repartition(11)
    found = sorted(tuple(r) for r in numbered(rows, rows["x"]).collect())
    assert [n for _, n in found] == list(range(5000))
