"""Exact product search against all products, on made-up vectors of very different lengths."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from wakeline.llm import products

SCHEMA = "vec_id long, embedding array<double>, rank string"


def expected(rows, count=20):
    whole = {i: np.floor(64 * np.array(v, float)) for i, v, _ in rows if v is not None and None not in v and np.isfinite(v).all()}
    ids = np.array(sorted(whole))
    filled = np.zeros((len(ids), max(map(len, whole.values()), default=0)))
    for row, i in zip(filled, ids, strict=True):
        row[:len(whole[i])] = whole[i]
    best = []
    for k in np.flatnonzero(ids % 20 == 0):
        scores = filled @ filled[k]
        order = [j for j in np.lexsort((ids, -scores)) if j != k][:count]
        best += [(ids[k], rank, ids[j], scores[j]) for rank, j in enumerate(order, 1)]
    return sorted(best)


def made_up(lengths, size=8):
    pick = np.random.default_rng(5)
    rows = [(i, [float(x) for x in pick.normal(size=size) * pick.lognormal(sigma=lengths)], "x") for i in range(700)]
    copies = [(1000 + i, [0.9] * size, "x") for i in range(300)]
    odd = [[0.0] * size, None, [], [1.0, None], [float("nan")], [float("inf")], [0.5], [-3.0] * size]
    return rows + copies + [(2000 + 20 * i, v, None) for i, v in enumerate(odd)]


@pytest.mark.parametrize("lengths", [0.0, 1.5])
def test_highest_products_match_all_products(spark, monkeypatch, lengths):
    monkeypatch.setattr(products, "SLICE", 100)
    monkeypatch.setattr(products, "BLOCK_NUMBERS", 8 * 7)
    rows = made_up(lengths)
    found = products.highest_products(products.quantised(spark.createDataFrame(rows, SCHEMA)), F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, found.collect())) == expected(rows)


def test_sharp_buckets_keep_every_product_that_counts():
    pick = np.random.default_rng(6)
    centres = np.round(pick.normal(size=(20, 16)) * 64)
    vectors = centres[pick.integers(20, size=3000)] + pick.integers(-6, 7, size=(3000, 16))
    vectors = vectors[np.argsort(-np.linalg.norm(vectors, axis=1), kind="stable")]
    ids = pick.permutation(3000)
    queries = products.Queries(ids[::30], vectors[::30], np.full(100, -np.inf), 20)
    for a in range(0, 3000, 200):
        queries.meet(ids[a:a + 200], vectors[a:a + 200])
    scores = vectors[::30] @ vectors.T
    scores[ids[::30, None] == ids] = -np.inf
    assert (queries.partners == np.array([ids[np.lexsort((ids, -row))[:20]] for row in scores])).all()


def test_few_or_no_vectors(spark):
    rows = spark.createDataFrame(made_up(0.0)[:3], SCHEMA)
    few = products.highest_products(products.quantised(rows), F.col("vec_id") % 20 == 0).collect()
    assert [(r["query_id"], r["rank"]) for r in few] == [(0, 1), (0, 2)]
    assert products.highest_products(products.quantised(rows.limit(0)), F.lit(True)).collect() == []
