"""Exact order statistics per group without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def lower_median(df: DataFrame, keys: list[str], value: str, accuracy: int = 10000) -> DataFrame:
    """Per group: ``n`` and the exact lower median (0-based position floor((n-1)/2) in
    ascending order) of ``value``.

    A mergeable quantile sketch brackets the answer between two values whose ranks lie
    a few n/accuracy around the target; only the values inside the bracket are ranked,
    after counting those below it. Should the narrow bracket miss the target, a ten
    times wider one is used, and only if that misses too is the group ranked whole, so
    the answer is exact in every case.
    """
    d, wide = 3.0 / accuracy, 30.0 / accuracy
    probs = [max(0.5 - d, 0.0), min(0.5 + d, 1.0), max(0.5 - wide, 0.0), min(0.5 + wide, 1.0)]
    stats = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx(value, probs, accuracy).alias("b"),
    ).select(*keys, "n", F.floor((F.col("n") - 1) / 2).alias("k"),
             *[F.col("b")[i].alias(c) for i, c in enumerate(["lo1", "hi1", "lo2", "hi2"])])
    # Equal values are one row from here on, however many there are.
    counted = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("count"))
    tagged = counted.join(stats, keys)
    v = F.col(value)

    def total(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))

    def inside(lo, hi):
        return (v >= F.col(lo)) & (v <= F.col(hi))
    counts = tagged.groupBy(*keys).agg(
        total(v < F.col("lo1")).alias("below1"), total(inside("lo1", "hi1")).alias("in1"),
        total(v < F.col("lo2")).alias("below2"), total(inside("lo2", "hi2")).alias("in2"))

    def hits(below, within):
        return (F.col(below) <= F.col("k")) & (F.col("k") < F.col(below) + F.col(within))
    bounds = stats.join(counts, keys).select(
        *keys, "k",
        F.when(hits("below1", "in1"), F.col("lo1")).when(hits("below2", "in2"), F.col("lo2")).alias("lo"),
        F.when(hits("below1", "in1"), F.col("hi1")).when(hits("below2", "in2"), F.col("hi2")).alias("hi"),
        F.when(hits("below1", "in1"), F.col("below1")).when(hits("below2", "in2"), F.col("below2"))
        .otherwise(F.lit(0)).alias("below"))
    cand = counted.join(bounds, keys).filter(F.col("lo").isNull() | ((v >= F.col("lo")) & (v <= F.col("hi"))))
    return stats.select(*keys, "n").join(_at_position(cand, keys, value, F.col("k") - F.col("below")), keys)


def median_of_counts(counted: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per group, the lower median of values that come once each with their ``count``."""
    n = F.sum("count").over(Window.partitionBy(*keys))
    return _at_position(counted, keys, value, F.floor((n - 1) / 2))


def _at_position(counted: DataFrame, keys: list[str], value: str, position: Column) -> DataFrame:
    """Per group, as ``median``, the value at a 0-based position in ascending order."""
    upto = F.sum("count").over(Window.partitionBy(*keys).orderBy(value))
    return counted.withColumns({"upto": upto, "position": position}).filter(
        (F.col("position") < F.col("upto")) & (F.col("position") >= F.col("upto") - F.col("count"))).select(
        *keys, F.col(value).alias("median"))
