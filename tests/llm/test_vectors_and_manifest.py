"""Exact search, whitening and the row manifest against plain computations."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from featurelane.llm import queries
from featurelane.llm.manifest import FIELDS, climb_manifest, row_digest, write_manifest
from featurelane.llm.search import top_matches
from featurelane.llm.whitening import whiten_vectors, whole_parts
from featurelane.session import new_work_dir

VECTORS = "vec_id long, embedding array<double>, query string"


def best_by_hand(rows, k, scale):
    """Top matches of every row whose id is even, by comparing all pairs."""
    usable = [(i, [int(np.floor(scale * c)) if abs(c) < 1e15 else int(c) * scale for c in v]) for i, v in rows
              if i is not None and v is not None and all(c is not None and np.isfinite(c) for c in v)]
    out = []
    for i, q in usable:
        if i % 2 == 0:
            scores = sorted((-max(-2**63 + 1, min(2**63 - 1, sum(a * b for a, b in zip(q, v)))), j)
                            for j, v in usable if j != i and len(v) == len(q))[:k]
            out += [(i, rank, j, -score) for rank, (score, j) in enumerate(scores, 1)]
    return sorted(out)


def test_search_equals_comparing_all_pairs(spark):
    random = np.random.default_rng(5)
    rows = [(i, random.integers(-3, 4, 4) / 8.0) for i in range(300)]           # few values, so many ties
    rows = [(i, v.tolist()) for i, v in rows] + [(300 + i, [0.25, 0.25, 0.5, -0.125]) for i in range(80)]
    rows += [(1000, None), (1002, [1.0, None, 0.0, 0.0]), (1004, [float("nan")] * 4), (1006, [float("inf")] + [0.0] * 3), (None, [9.0] * 4),
             (1008, [1.0, 2.0]), (1010, [0.5, 0.5]), (1012, []), (1013, []), (1014, [1.0] * 5), (1016, [1e12, -1e12, 3.0, 0.1]), (1018, [1e300] * 4)]
    df = spark.createDataFrame([(i, v, "x") for i, v in rows], VECTORS).repartition(40)       # more lists than one merge takes
    got = sorted(map(tuple, top_matches(df, df.where("vec_id % 2 = 0"), 5, 1024).collect()))
    assert got == best_by_hand(rows, 5, 1024)


def test_search_hands_out_queries_in_blocks(spark, monkeypatch):
    monkeypatch.setattr("featurelane.llm.search.QUERY_BYTES", 400)
    rows = [(i, [i % 7 / 4, i % 5 / 4, 1.0]) for i in range(90)]
    df = spark.createDataFrame([(i, v, "x") for i, v in rows], VECTORS)
    assert sorted(map(tuple, top_matches(df, df.where("vec_id % 2 = 0"), 3, 8).collect())) == best_by_hand(rows, 3, 8)


def test_search_in_an_empty_table_and_repeated_ids(spark):
    empty = spark.createDataFrame([], VECTORS)
    some = spark.createDataFrame([(2, [1.0], ""), (2, [3.0], ""), (5, [2.0], "")], VECTORS)
    assert top_matches(empty, empty).count() == 0 and top_matches(some, empty).count() == 0 and top_matches(empty, some).count() == 0
    assert sorted(map(tuple, top_matches(some, some, 9, 1).collect())) == [
        (2, 1, 5, 2), (2, 1, 5, 6), (5, 1, 2, 6), (5, 2, 2, 2)]


@pytest.mark.parametrize("count_copies", [False, True])
def test_whitening_equals_a_plain_fit(spark, count_copies):
    random = np.random.default_rng(8)
    base = random.normal(size=(60, 5)) @ random.normal(size=(5, 5))
    rows = [(i, v.tolist(), "") for i, v in enumerate(base)] + [(100 + i, base[3].tolist(), "") for i in range(40)]
    odd = [(900, None, ""), (901, [1.0, None, 2.0, 3.0, 4.0], ""), (902, [float("nan")] * 5, ""), (903, [], "")]
    df = spark.createDataFrame(rows + odd, VECTORS).select("vec_id", whole_parts(F.col("embedding"), 64, 1_000_000).alias("x"), F.lit(1).alias("n"))
    got = whiten_vectors(df, 3, count_copies).toPandas()
    x = {i: [int(np.floor(64 * c)) + 1_000_000 for c in v] for i, v, _ in rows}
    fit = np.array(list(x.values()) if count_copies else sorted({tuple(v) for v in x.values()}))
    n, total = len(fit), fit.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(got) == 3 * len(x) and set(got["n"]) == {n} and got["identity_error"].nunique() == 1 and got["identity_error"][0] < 1e-9
    for component in (1, 2, 3):
        part = got[got["component"] == component].set_index("vec_id")
        assert np.allclose(part["explained"], values[-component] / values.sum())
        want = (np.array([x[i] for i in part.index]) - total / n) @ directions[:, -component] / np.sqrt(values[-component])
        assert np.allclose(part["whitened"], want, atol=1e-7) or np.allclose(part["whitened"], -want, atol=1e-7)
        assert all(part["deviation"][i] == sum((n * a - int(b)) ** 2 for a, b in zip(x[i], total)) for i in part.index)


def test_whitening_of_tables_that_vary_little(spark):
    schema = "vec_id long, x array<long>"
    assert whiten_vectors(spark.createDataFrame([], schema)).count() == 0
    assert whiten_vectors(spark.createDataFrame([(1, [4, 4]), (2, [4, 4])], schema)).count() == 0
    flat = whiten_vectors(spark.createDataFrame([(1, [1, 7]), (2, [3, 7]), (3, [5]), (4, [9]), (5, [2**62]), (6, [-2**62])], schema)).toPandas()
    assert sorted(flat["vec_id"]) == [1, 2, 3, 4, 5, 6] and set(flat["component"]) == {1}
    assert np.allclose(np.abs(flat.set_index("vec_id")["whitened"][[1, 2]]), 1)
    assert flat.set_index("vec_id")["deviation"].isna()[5] and flat.set_index("vec_id")["deviation"][1] == 4


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def grown(nodes):
    """The digest above all nodes, and for each node its siblings with whether they stand before it."""
    ways, level = [[] for _ in nodes], [(node, [i]) for i, node in enumerate(nodes)]
    while len(level) > 1:
        above = []
        for k in range(0, len(level), 2):
            pair = level[k:k + 2]
            for own, other, before in ((0, 1, False), (1, 0, True)):
                if own < len(pair):
                    for leaf in pair[own][1]:
                        ways[leaf].append((pair[other][0] if other < len(pair) else "", before))
            above.append((h(*[node for node, _ in pair]), sum((leaves for _, leaves in pair), [])))
        level = above
    return level[0][0], ways


def proofs_by_hand(rows):
    """What each row of (doc_id, source, lang, n_chars, text) shows, with every seventh changed."""
    def leaf(row):
        return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])
    groups = {}
    for row in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(row[2], []).append(row)
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: grown([leaf(row) for row in groups[lang]]) for lang in order}
    root, upper = grown([trees[lang][0] for lang in order])
    out = {}
    for place, lang in enumerate(order):
        for row, way in zip(groups[lang], trees[lang][1]):
            way = way + upper[place]
            changed = zlib.crc32(str(row[0]).encode()) % 7 == 0 and row[3] is not None
            folded = leaf((*row[:3], row[3] + 1, row[4]) if changed else row)
            for sibling, before in way:
                folded = h(sibling, folded) if before else h(folded, sibling)
            out[row[0]] = (leaf(row), trees[lang][0], root, h(*[s for s, _ in way]), folded, folded == root)
            assert (folded == root) != changed
    return out


DOCUMENTS = "doc_id long, source string, lang string, n_chars int, text string"


@pytest.mark.parametrize("rows", [
    [(i * 3, f"s{i % 5}", ["en", None, "", "é", "zz"][min(4, i % 1500 // 300)] if i % 4 else "en", i, f"text {i} ü") for i in range(2600)],
    [(5, None, None, None, None)],
    [(1, "a", "x", 2147483647, ""), (2, "a", "x", None, "b"), (3, "a", "y", 0, "long " * 300_000)],
], ids=["many", "one", "few"])
def test_proofs_equal_a_tree_built_by_hand(spark, tmp_path, rows):
    spark.createDataFrame(rows, DOCUMENTS).repartition(3).withColumn("tree", F.lit("x")).write.parquet(f"{tmp_path}/documents.parquet")
    got = queries.document_proofs(spark, str(tmp_path))
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == proofs_by_hand(rows)


def test_manifest_of_no_rows_and_of_repeated_rows(spark):
    for rows in ([], [(None, "a", "x", 1, "t")] * 3 + [(1, "a", "x", 1, "t")] * 2):
        folder = new_work_dir(spark, "manifest")
        docs = spark.createDataFrame(rows, DOCUMENTS)
        write_manifest(docs.withColumn("leaf", row_digest(*FIELDS)), folder)
        got = climb_manifest(spark, folder).collect()
        assert len(got) == len(rows) and all(r.verified for r in got)


def test_vector_queries_read_the_whole_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    ids = {r.vec_id for r in spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id").collect()}
    found, whitened = queries.nearest_vectors(spark, folder), queries.whitened_vectors(spark, folder)
    assert found.dtypes == [("query_id", "bigint"), ("rank", "int"), ("vec_id", "bigint"), ("score", "bigint")]
    assert found.count() == 10 * sum(i % 100 == 0 for i in ids)
    assert dict(whitened.dtypes)["component"] == "int" and {r.vec_id for r in whitened.select("vec_id").distinct().collect()} == ids
