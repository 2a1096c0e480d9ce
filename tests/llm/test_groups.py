"""Connected components, near duplicates of texts and vectors, against brute force."""

from __future__ import annotations

import re

import numpy as np
import pytest

from featurelane.llm.graph import connected_components
from featurelane.llm.minhash import near_duplicates
from featurelane.llm.vectors import near_duplicate_groups


def components(nodes, links):
    """The smallest node reachable from each."""
    parent = {n: n for n in nodes}

    def top(n):
        while parent[n] != n:
            n = parent[n]
        return n
    for a, b in links:
        low, high = sorted((top(a), top(b)))
        parent[high] = low
    return {n: top(n) for n in nodes}


@pytest.mark.parametrize("edges", [
    [], [(1, 1)], [(k, k + 1) for k in range(60)], [(k + 1, k) for k in range(0, 60, 3)], [(50, k) for k in range(50)],
    [tuple(e) for e in np.random.default_rng(5).integers(0, 80, (60, 2)).tolist()]])
def test_components(spark, edges):
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    real = [(a, b) for a, b in edges if a != b]
    assert {r["node"]: r["component"] for r in found} == components({n for e in real for n in e}, real)


def test_size_estimate_stays_short_over_many_turns(spark):
    found = connected_components(spark.range(500).selectExpr("id a", "id + 1 b"))
    assert found._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 1 << 500


def text_rows():
    """Invented texts: copies, texts with a few words changed, a chain, short and empty ones."""
    rng = np.random.default_rng(9)
    base = [f"w{n}" for n in rng.integers(0, 5000, 120)]
    rows = [(10, " ".join(base)), (11, " ".join(base).upper()), (12, "  " + "\n".join(base))]
    for k in range(25):
        changed = list(base)
        for place in rng.integers(0, 120, k // 2 + 1):
            changed[place] = f"x{rng.integers(0, 9999)}"
        rows.append((20 + k, " ".join(changed)))
    rows += [(50 + k, " ".join(f"v{n}" for n in range(4 * k, 4 * k + 100))) for k in range(8)]
    rows += [(1, None), (2, ""), (3, " \n"), (4, "one"), (5, "One"), (6, "one two"), (7, "one two"), (8, "two one"),
             (70, "again and again " * 8000), (71, "again and again " * 8000)]
    return rows


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_match_brute_force(spark, size):
    rows = text_rows()
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, kept string").repartition(3)
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = components(sets, links)
    found = near_duplicates(docs, size).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in found} == {
        i: (len(s), expected[i], expected[i] == i) for i, s in sets.items()}
    assert len(found) == len(rows)


def test_near_duplicates_of_odd_tables(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).collect() == []
    rows = near_duplicates(spark.createDataFrame([(None, "a b"), (3, "a b"), (3, "a b"), (5, "a b")], schema)).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0, r["kept"]) for r in rows) == [
        (0, 0, True), (3, 3, True), (3, 3, True), (5, 3, False)]


def vector_rows():
    """Vectors in clusters, scaled copies, and unusable ones."""
    rng = np.random.default_rng(4)
    rows = [(k, v.tolist()) for k, v in enumerate(rng.normal(size=(150, 8)))]
    near = rng.normal(size=8)
    rows += [(200 + k, (near + rng.normal(size=8) * 0.25).tolist()) for k in range(40)]
    rows += [(300, rows[0][1]), (301, [4 * x for x in rows[0][1]]), (302, None), (303, []), (304, [0.0] * 8),
             (305, [float("nan")] + [1.0] * 7), (306, [None] + [1.0] * 7), (307, [1e300] * 8), (308, [1.0] * 8), (309, [1.0] * 3)]
    return rows


@pytest.mark.parametrize("cell, block", [(4000, 2000), (20, 7)])
def test_vector_groups_match_brute_force(spark, monkeypatch, cell, block):
    monkeypatch.setattr("featurelane.llm.vectors.CELL", cell)
    monkeypatch.setattr("featurelane.llm.vectors.BLOCK", block)
    rows = vector_rows()
    units = {}
    for i, v in rows:
        good = v and None not in v and np.isfinite(v).all() and any(v)
        units[i] = np.array(v) / np.abs(v).max() / np.linalg.norm(np.array(v) / np.abs(v).max()) if good else None
    links = [(a, b) for a in units for b in units if a < b and units[a] is not None and units[b] is not None
             and len(units[a]) == len(units[b]) and units[a] @ units[b] >= 0.9]
    expected = components(units, links)
    found = near_duplicate_groups(spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, kept int"))
    assert {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in found.collect()} == {
        i: (sum(i in e for e in links), expected[i], expected[i] == i) for i in units}


def test_rows_that_share_an_id_are_vectors_of_their_own(spark):
    rows = [(1, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 0.1]), (3, [0.1, 1.0]), (0, [0.0, 9.0]), (4, [-1.0, 0.0])]
    found = near_duplicate_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((r["vec_id"], r["n_links"], r["component_id"], r["kept"]) for r in found) == [
        (0, 2, 0, True), (1, 1, 1, True), (1, 2, 0, False), (2, 1, 1, False), (3, 2, 0, False), (4, 0, 4, True)]


def test_vector_groups_of_an_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []
