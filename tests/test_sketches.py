"""The exact lower median against sorting, including ties and tiny groups."""

from __future__ import annotations

import random

from dropdrain.operators.sketches import lower_median


def test_lower_median_is_exact(spark):
    rng = random.Random(7)
    rows = []
    expected = {}
    for g, n in (("one", 1), ("two", 2), ("ties", 400), ("big", 5000)):
        vals = [float(rng.randint(0, 50)) if g == "ties" else rng.random() for _ in range(n)]
        rows += [(g, x) for x in vals]
        expected[g] = (n, sorted(vals)[(n - 1) // 2])
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r.g: (r.n, r.median) for r in lower_median(df, ["g"], "x", accuracy=100).collect()}
    assert got == expected
