"""The search for near-duplicate texts stays small when texts share only frequent words."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from dropdrain.operators.similarity import signatures, similar_pairs


def test_frequent_words_make_few_candidates(spark):
    rng = random.Random(5)
    words = [f"w{n}" for n in range(500)]
    weights = [1 / (n + 1) for n in range(500)]
    sets = [(n, sorted(set(rng.choices(words, weights, k=60)))) for n in range(1000)]
    shared = signatures(spark.createDataFrame(sets, "set_id long, words array<string>")).groupBy("band", "band_hash").count()
    assert shared.agg(F.sum(F.expr("count * (count - 1) / 2"))).first()[0] < len(sets)

    texts = [("b", f"{n:04}", " ".join(s)) for n, s in sets]
    texts += [("c", k, " ".join([*reversed(t.split()[1:]), "new"])) for _, k, t in texts[:50]] + [("c", "copy", texts[60][2].upper())]
    found = {tuple(r) for r in similar_pairs(spark.createDataFrame(texts, "bucket string, key string, text string")).collect()}
    held = [(b, k, set(t.lower().split())) for b, k, t in texts]
    exact = {(*x[:2], *y[:2], len(x[2] & y[2]) / len(x[2] | y[2])) for n, x in enumerate(held) for y in held[n + 1:]}
    assert found == {p for p in exact if p[-1] >= 0.8}
