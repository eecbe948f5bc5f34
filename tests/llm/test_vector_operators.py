"""Neighbour search, whitening and resampling against plain versions, on small rows made for the tests."""

from __future__ import annotations

import hashlib
import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from equity_income.llm import batches, queries
from equity_income.llm.neighbours import search_neighbours
from equity_income.llm.resampling import resample_to_target
from equity_income.llm.whitening import whiten

VECTORS = "vec_id long, embedding array<float>, rank string, x string"


def random_vectors(n=700, width=6, seed=3):
    """Vectors of uneven length in a few groups, with copies and odd ones."""
    rng = np.random.default_rng(seed)
    found = (rng.normal(size=(n, width)) * 0.4 + rng.normal(size=(8, width))[rng.integers(0, 8, n)]).astype(np.float32)
    found[: n // 3] = found[0]
    rows = [(i, v.tolist(), "a", "b") for i, v in enumerate(found)]
    odd = [None, [0.0] * width, [1.0] * (width - 1) + [None], [1.0] * (width - 1) + [math.nan], [math.inf] * width, [1.0, 2.0], []]
    return found.astype(np.float64), rows + [(n + i, v, None, None) for i, v in enumerate(odd)]


@pytest.mark.parametrize("leaf_rows", [4096, 50])
def test_neighbours_are_those_of_all_pairs(spark, leaf_rows):
    x, rows = random_vectors()
    got = search_neighbours(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 5 == 0, k=7, leaf_rows=leaf_rows).collect()
    found, hits = {}, 0
    for r in sorted(got, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append(r.vec_id)
        assert r.rank == len(found[r.query_id]) and r.score == pytest.approx(float(x[r.query_id] @ x[r.vec_id]), rel=1e-12)
    assert sorted(found) == list(range(0, 700, 5))
    for query, ids in found.items():
        products = {i: round(float(x[query] @ x[i]), 10) for i in range(700) if i != query}
        want = sorted(products, key=lambda i: (-products[i], i))[:7]
        hits += len(set(ids) & set(want))
        if leaf_rows == 4096:
            assert ids == want
    assert hits >= 0.9 * 7 * len(found)


def test_neighbours_of_few_rows(spark):
    def search(rows):
        return sorted(tuple(r) for r in search_neighbours(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 2 == 0).collect())

    assert search([]) == []
    assert search([(2, [1.0], "", "")]) == []
    assert search([(2, [1.0], "", ""), (2, [1.0], "", ""), (3, [2.0], "", ""), (None, [9.0], "", "")]) == [(2, 1, 3, 2.0)]


def test_whitened_vectors_are_those_of_a_plain_computation(spark):
    x, rows = random_vectors()
    rows = [r for r in rows if r[0] != 701]  # a vector of zeros counts here
    got = sorted(whiten(spark.createDataFrame(rows, VECTORS), components=4).collect())
    grid = np.floor(x * 64).astype(np.int64) + 1_000_000
    distinct = np.unique(grid, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    covariance = (distinct - sums / n).T @ (distinct - sums / n) / n
    values, directions = np.linalg.eigh(covariance)
    want = (grid - sums / n) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert [(r.vec_id, r.component) for r in got] == [(i, c) for i in range(700) for c in range(1, 5)]
    whitened = np.array([r.whitened for r in got]).reshape(-1, 4)
    assert np.allclose(whitened * np.sign((whitened * want).sum(axis=0)), want, atol=1e-9)
    assert [r.deviation for r in got[::4]] == ((n * grid - sums) ** 2).sum(axis=1).tolist()
    assert all(r.n == n and r.identity_error < 1e-9 for r in got)
    assert [r.explained for r in got[:4]] == pytest.approx((values[::-1][:4] / values.sum()).tolist())


def test_whitening_without_spread(spark):
    assert whiten(spark.createDataFrame([], VECTORS)).collect() == []
    same = whiten(spark.createDataFrame([(1, [0.5, 0.5], "", ""), (1, [0.5, 0.5], "", "")], VECTORS)).collect()
    assert [(r.vec_id, r.n, r.deviation, r.whitened) for r in same] == [(1, 1, 0, None)] * 4
    flat = sorted(whiten(spark.createDataFrame([(1, [0.0, 1.0], "", ""), (2, [1.0, 1.0], "", "")], VECTORS)).collect())
    assert [None if r.whitened is None else abs(r.whitened) for r in flat] == [pytest.approx(1.0), None] * 2


def plain_resample(documents, target, percent, least_words):
    """The drawn documents by splitting and counting, without patterns."""
    def runs(text):
        words = "".join(c if c.isascii() and c.isalnum() or not c.isascii() else " " for c in (text or "")).split(" ")
        words = ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w) for w in words if w]
        return len(words), [zlib.crc32(r.encode()) % 10_000 for r in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]

    corpus, wanted = Counter(), Counter()
    for _, text in documents:
        corpus.update(runs(text)[1])
    for text in target:
        wanted.update(runs(text)[1])
    s_all, t_all, out = corpus.total() + 10_000, wanted.total() + 10_000, []
    for doc_id, text in documents:
        n, found = runs(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((corpus[b] + 1) * t_all))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        out.append((n >= least_words, doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    drawn = sorted((r for r in out if r[0]), key=lambda r: (-r[4], r[1]))
    ranks = {r[1]: i for i, r in enumerate(drawn[: percent * len(drawn) // 100], 1)}
    return sorted((*r[1:], ranks.get(r[1])) for r in out)


def test_resampling_equals_a_plain_count(spark, sf0001):
    rows = [(r.doc_id, r.text) for r in queries.table(spark, sf0001, "documents").collect()]
    # Made-up texts for the test: odd separators, letters outside ASCII, one very long text.
    rows += [(-1, None), (-2, ""), (-3, "--- !!"), (-4, "Ünï code\tA_b  C"), (-5, "word " * 200_000)]
    target = [r.text for r in queries.table(spark, sf0001, "benchmark").collect()]
    documents = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, score int, n_words string")
    got = resample_to_target(documents, spark.createDataFrame([(t,) for t in target], "text string"))
    assert sorted((tuple(r) for r in got.collect())) == plain_resample(rows, target, 25, 20)


def test_resampling_of_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    one = spark.createDataFrame([(1, "a b " * 20)], "doc_id long, text string")
    assert resample_to_target(empty, one).collect() == []
    assert [r["rank"] for r in resample_to_target(one, empty, percent=100).collect()] == [1]


def test_tables_of_many_tasks_are_added_up(spark, monkeypatch):
    monkeypatch.setattr(batches, "TASKS_TOGETHER", 3)
    tables = np.random.default_rng(1).integers(0, 200, (11, 500)).astype(np.uint8)

    def count(rows):
        for row in rows:
            for i in row["id"]:
                yield batches.count_chunks(tables[i])

    chunks = batches.map_batches(spark.range(11, numPartitions=11), count, "chunk int, counts binary")
    assert (batches.add_up(chunks, "u1") == tables.sum(axis=0, dtype=np.int64)).all()
    assert (batches.add_up(chunks, "u1", "u1") == np.minimum(tables.sum(axis=0, dtype=np.int64), 255)).all()
    assert len(batches.add_up(chunks.limit(0), "u1")) == 0
