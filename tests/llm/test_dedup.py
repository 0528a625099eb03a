"""Near-duplicate documents and vectors against brute force, on small random rows made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeshift.llm import text_dedup
from lakeshift.llm.embedding_dedup import caps, code_sizes, near_vectors, turns
from lakeshift.llm.tables import components, id_map, in_map, not_in_map
from lakeshift.llm.text_dedup import _rare_values, near_duplicates


def smallest_reachable(ids, links):
    found = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            found[a] = found[b] = min(found[a], found[b])
    return found


def shingles(text):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    return {tuple(words[i: i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}


def test_components_of_a_long_chain_a_star_and_a_loop(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 230)] + [(5, 5), (3, 4), (4, 3)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {**{i: 100 for i in range(100, 141)}, **{i: 7 for i in [7, *range(200, 230)]}, 3: 3, 4: 3}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(3))
    rows = [None, "", " \n", "one", "ONE", "a b c d", "a b c d e", "A b\tc d e", "a " * 400]
    for _ in range(12):
        base = [word() for _ in range(rng.choice([8, 60, 300, 900]))]
        for edits in (0, 0, 1, 3, 6, 20):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = word()
            rows.append(" ".join(copy))
    return rows


def test_documents_link_exactly_where_shingles_overlap(spark, texts):
    rows = [(i, t, 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, component bigint")  # a clashing name
    sets = [shingles(t) for t in texts]
    links = [
        (a, b) for a in range(len(sets)) for b in range(a)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    expected = smallest_reachable(range(len(sets)), links)
    found = near_duplicates(docs).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found} == {
        (i, len(s), expected[i], expected[i] == i) for i, s in enumerate(sets)
    }


def test_copies_with_text_added_link_with_their_originals(spark):
    rng = random.Random(8)
    rows, expected = [], {}
    for i in range(60):
        base = [str(rng.randrange(10**6)) for _ in range(rng.randrange(150, 351))]
        added = [str(rng.randrange(10**6)) for _ in range(int(len(base) * rng.uniform(0.1, 0.3)))]
        rows += [(2 * i, " ".join(base)), (2 * i + 1, " ".join(base + added))]
        a, b = shingles(rows[-2][1]), shingles(rows[-1][1])
        expected |= {2 * i: 2 * i, 2 * i + 1: 2 * i if 100 * len(a & b) >= 75 * len(a | b) else 2 * i + 1}
    found = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == expected


def test_values_are_dealt_out_once_for_counts_and_join(spark, scratch):
    row = "id bigint, n_shingles bigint, sketch array<bigint>, parity array<bigint>"
    spark.createDataFrame([(i, 3, [1, 2, 3 + i], [0] * 8) for i in range(9)], row).write.parquet(f"{scratch}/sketches")
    index = _rare_values(spark.read.parquet(f"{scratch}/sketches").where("id IS NOT NULL"))
    assert {(r.value, r.id) for r in index.collect()} <= {(v, i) for v in (1, 2) for i in range(9)}
    assert re.search(r"ReusedExchange \[id#\d+L?, value#", index._jdf.queryExecution().executedPlan().toString())


def test_texts_are_not_shuffled_to_compare_a_few_pairs(spark, texts, monkeypatch):
    plans = {}

    def written(df, label):
        plans[label] = df._jdf.queryExecution().executedPlan().toString()
        return text_dedup_written(df, label)

    text_dedup_written = text_dedup.written
    monkeypatch.setattr(text_dedup, "written", written)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if all tables were large
    try:
        near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "MapInArrow" in plans["shingle-sets"]
    assert not re.search(r"Exchange hashpartitioning\(id#", plans["shingle-sets"])


def test_bit_map_of_ids_misses_none_and_lets_few_others_pass(spark):
    rows = spark.range(-5000, 5000).union(spark.range(10))
    ids = id_map(spark.range(-5000, 5000, 7))
    passed = [r.id for r in in_map(rows, ids).collect()]
    wanted = [i for i in [*range(-5000, 5000), *range(10)] if (i + 5000) % 7 == 0]
    assert set(wanted) <= set(passed) and len(wanted) <= len(passed) <= len(wanted) + 10
    assert sorted(passed + [r.id for r in not_in_map(rows, ids).collect()]) == sorted([*range(-5000, 5000), *range(10)])


def test_documents_without_id_and_repeated_rows(spark):
    rows = [(None, "a b c d e f"), (None, "a b c d e f"), (2, "a b c d e f"), (2, "a b c d e f"), (5, "a b c d e f")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in found) == [(0, 0, True)] * 2 + [(2, 2, True)] * 2 + [(5, 2, False)]
    assert near_duplicates(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_vectors_link_exactly_within_a_label(spark):
    rng = np.random.default_rng(3)
    rows = []
    for _ in range(15):
        base = rng.standard_normal(24)
        for step in (0, 0, 0.02, 0.1, 0.15, 0.2, 0.25):
            rows.append(((base + step * rng.standard_normal(24)) * rng.choice([1, 3])).astype(np.float32).tolist())
    labels = [int(x) for x in rng.integers(0, 2, len(rows))]
    rows += [[0.0] * 24, [float("nan")] + [1.0] * 23, [None] + [1.0] * 23, None, [], [1.0], [2.0], [1.0] * 24, [1.0] * 24]
    labels += [0, 0, 0, 0, 0, 0, 0, None, None]
    table = spark.createDataFrame([(i, v, lab) for i, (v, lab) in enumerate(zip(rows, labels))], "vec_id bigint, embedding array<float>, label int")

    def cosine(a, b):
        if a is None or b is None or len(a) != len(b) or not len(a) or None in a or None in b:
            return -1
        a, b = (np.array(x, dtype=np.float32).astype(float) for x in (a, b))
        size = np.linalg.norm(a) * np.linalg.norm(b)
        return a @ b / size if np.isfinite(size) and size else -1

    links = [
        (i, j) for i in range(len(rows)) for j in range(i)
        if labels[i] is not None and labels[i] == labels[j] and cosine(rows[i], rows[j]) >= 0.98
    ]
    expected = smallest_reachable(range(len(rows)), links)
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(table).collect()}
    assert found == {i: (sum(i in pair for pair in links), expected[i], expected[i] == i) for i in range(len(rows))}
    assert near_vectors(table.where("false")).count() == 0
    assert near_vectors(table.withColumn("vec_id", F.lit(None).cast("bigint"))).where("n_links = 0 AND kept").count() == len(rows)


def test_caps_meet_for_vectors_at_the_limit():
    rng = np.random.default_rng(1)
    a, b = rng.standard_normal((2, 3000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(1, keepdims=True) * a
    b = 0.98 * a + np.sqrt(1 - 0.98**2) * b / np.linalg.norm(b, axis=1, keepdims=True)
    met = set()
    for turn in range(4):
        first, second = (set(zip(*(x.tolist() for x in caps(v, code_sizes(20_000), turn)))) for v in (a, b))
        met |= {row for row, _ in first & second}
    assert len(met) >= 2997


@pytest.mark.parametrize("n_vectors", [100_000, 1_000_000, 10_000_000])
def test_caps_meet_as_often_in_large_tables(n_vectors):
    rng = np.random.default_rng(5)
    a, b = rng.standard_normal((2, 1000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(1, keepdims=True) * a
    b = 0.98 * a + np.sqrt(1 - 0.98**2) * b / np.linalg.norm(b, axis=1, keepdims=True)
    sizes = code_sizes(n_vectors)
    apart = np.arange(1000)
    for turn in range(turns(sizes)):
        met = set()
        for rows in np.array_split(apart, len(apart) // 250 + 1):
            first, second = (set(zip(*(x.tolist() for x in caps(v[rows], sizes, turn)))) for v in (a, b))
            met |= {rows[row] for row, _ in first & second}
        apart = np.array([row for row in apart if row not in met], dtype=int)
        if not len(apart):
            break
    assert len(apart) <= 1
