"""The search for the greatest inner products against computing all of them."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from dropdrain.llm import inner_product

SCHEMA = "vec_id long, embedding array<double>, score string"


def plain(rows, queries, k):
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows}
    return {
        (i, rank, j, score)
        for i in queries
        for rank, (score, j) in enumerate(sorted(
            ((sum(a * b for a, b in zip(whole[i], v, strict=True)), j) for j, v in whole.items() if j != i),
            key=lambda x: (-x[0], x[1]))[:k], 1)
    }


def test_equals_all_products(spark, monkeypatch):
    rng = random.Random(2)
    rows = [(i, [rng.gauss(0, 1) * (1 + i % 3) for _ in range(12)]) for i in range(700)]
    rows += [(i, rows[5][1]) for i in range(700, 760)]  # more equal vectors than results
    table = spark.createDataFrame([(i, v, "clash") for i, v in rows], SCHEMA)
    queries = table.filter("vec_id % 10 = 0")
    expected = plain(rows, range(0, 760, 10), 10)
    monkeypatch.setattr(inner_product, "_CELL_ROWS", 50)
    assert {tuple(r) for r in inner_product.greatest_products(table, queries).collect()} == expected
    monkeypatch.undo()
    assert {tuple(r) for r in inner_product.greatest_products(table, queries).collect()} == expected


def test_every_bound_keeps_the_best():
    rng = np.random.default_rng(4)
    for sign in (1, -1, 0):
        lists = rng.integers(-50, 50, (9, 400)).astype(float)
        lists = sign * np.abs(lists) if sign else lists
        query = rng.integers(-50, 50, 9).astype(float)
        scores = query @ lists
        for place in (-5, -100, -400):
            rows, found = inner_product.best_in_shard(query, lists, lists.max(axis=1), lists.min(axis=1), np.sort(scores)[place], 5)
            best = np.flatnonzero(scores >= np.sort(scores)[-5])
            assert set(rows) == set(best) and (found == scores[rows]).all()


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 2.0]), (0, [1.0, 2.0]), (1, None), (2, []), (3, [nan, 1.0]), (4, [inf, 1.0]), (5, [None, 1.0]),
            (6, [0.0, 0.0]), (7, [-1.0, 0.5]), (8, [1e300, 0.0]), (9, [1.0, 2.0, 3.0]), (None, [1.0, 1.0]), (10, [1.0, 2.0]), (10, [0.5, 9.0])]
    table = spark.createDataFrame([(*r, None) for r in rows], SCHEMA)
    found = inner_product.greatest_products(table, table.filter("vec_id = 0 or vec_id in (1, 2, 3, 9)")).orderBy("rank").collect()
    big = 1 << 26
    assert [tuple(r) for r in found] == [(0, 1, 8, 1024 * big), (0, 2, 10, 512 * 1024 + 9 * 2048 * 1024), (0, 3, 6, 0), (0, 4, 7, 0)]
    empty = table.limit(0)
    assert inner_product.greatest_products(empty, empty).count() == 0
    assert inner_product.greatest_products(table, empty).count() == 0
    assert inner_product.greatest_products(table.withColumn("label", F.lit(1)), table.filter("vec_id = 6"), k=1).count() == 1
