"""Exact search for the vectors with the greatest inner products.

Every component is a search term, and a shard of vectors keeps one posting list per
component. What a term can add to a score is bounded by the extremes of its list, so a
query splits its terms (MaxScore): the essential ones, without which no vector
can reach the scores found so far, are read for the whole shard; the lists of the others are
probed only for vectors that are still competitive. Vectors and queries meet in cells
of bounded size, and the best of all shards are merged per query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_CELL_ROWS = 4096
_PILOT_ROWS = 256
_PROBED_TERMS = 8
_LARGEST = 1 << 26


def _terms(scale: int) -> Column:
    """Components as whole numbers; null for vectors that take no part."""
    e = F.col("embedding").cast("array<double>")
    sound = F.forall(e, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size(e) > 0)
    whole = F.transform(e, lambda x: F.floor(F.greatest(F.least(x * scale, F.lit(float(_LARGEST))), F.lit(-float(_LARGEST)))))
    return F.when(sound, whole)


def _of_each_id(vectors: DataFrame, scale: int) -> DataFrame:
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), _terms(scale).alias("terms"))
    return rows.dropna().groupBy("id").agg(F.min("terms").alias("terms"))


def best_in_shard(query: np.ndarray, lists: np.ndarray, high: np.ndarray, low: np.ndarray, least: float, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(rows, scores) of at least the ``k`` best vectors of a shard, ties included.

    ``lists`` has a row per term, ``high`` and ``low`` their extremes; ``least`` is a score that ``k`` vectors reach.
    """
    bound = np.maximum(query * high, query * low)
    order = np.argsort(-bound)
    rest = np.append(np.cumsum(bound[order][::-1])[::-1], 0)
    # rest falls while bounds are positive; terms after the cut can't lift a vector to ``least`` on their own.
    cut = int(np.argmax(rest <= least)) if (rest <= least).any() else len(order)
    essential = order[:cut]
    scores = query[essential] @ lists[essential]
    rows = np.arange(lists.shape[1])
    for start in range(cut, len(order), _PROBED_TERMS):
        competitive = scores + rest[start] >= least
        rows, scores = rows[competitive], scores[competitive]
        probed = order[start:start + _PROBED_TERMS]
        scores = scores + query[probed] @ lists[np.ix_(probed, rows)]
    competitive = scores >= least
    rows, scores = rows[competitive], scores[competitive]
    if len(rows) > k:
        tied = scores >= np.partition(scores, -k)[-k]
        rows, scores = rows[tied], scores[tied]
    return rows, scores


def _matrix(table: pa.Table) -> np.ndarray:
    return table.column("terms").combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)


def _search(k: int):
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])

    def search(queries: pa.Table, shard: pa.Table) -> pa.Table:
        if not queries.num_rows or not shard.num_rows:
            return schema.empty_table()
        asked, vectors = _matrix(queries), _matrix(shard)
        # Sums below 2^53 are exact as doubles, which numpy multiplies much faster.
        kind = np.float64 if np.abs(asked).max() * np.abs(vectors).max() * asked.shape[1] < 1 << 53 else np.int64
        asked, lists = asked.astype(kind), np.ascontiguousarray(vectors.T.astype(kind))
        high, low = lists.max(axis=1), lists.min(axis=1)
        ids = shard.column("id").to_numpy()
        # One more than k, as a query may find itself.
        pilot = asked @ lists[:, :_PILOT_ROWS]
        least = np.partition(pilot, -k - 1, axis=1)[:, -k - 1] if pilot.shape[1] > k else np.full(len(asked), -np.inf)
        found = []
        for query_id, query, reached in zip(queries.column("id").to_pylist(), asked, least, strict=True):
            rows, scores = best_in_shard(query, lists, high, low, reached, k + 1)
            other = ids[rows] != query_id
            near, scores = ids[rows][other], scores[other]
            first = np.lexsort((near, -scores))[:k]
            found.append((np.full(len(first), query_id), near[first], scores[first].astype(np.int64)))
        return pa.table([np.concatenate(c) for c in zip(*found, strict=True)], schema=schema)

    return search


def greatest_products(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row of ``queries`` the ``k`` rows of ``vectors`` (both vec_id,
    embedding) with the greatest inner products, ties to the smaller vec_id; all if there are fewer.

    A component x counts as floor(``scale`` * x), at most 2^26 either way, and sums are exact. A vector is never
    its own result. Vectors that are null or empty or hold null or non-finite components, and rows without
    a vec_id, take no part. Of rows that share a vec_id, the one with the smallest vector counts.
    Only vectors of equal length are compared. Other columns are ignored.
    """
    rows, asked = _of_each_id(vectors, scale), _of_each_id(queries, scale)
    shards = max(1, -(-vectors.count() // _CELL_ROWS))
    blocks = max(1, -(-queries.count() // _CELL_ROWS))

    def dealt(side: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        return side.select(
            F.size("terms").alias("size"), F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other), "id", "terms").select("size", "block", "shard", "id", "terms")

    cell = ["size", "block", "shard"]
    found = (
        dealt(asked, "block", blocks, "shard", shards).groupBy(*cell)
        .cogroup(dealt(rows, "shard", shards, "block", blocks).groupBy(*cell))
        .applyInArrow(_search(k), "query_id long, vec_id long, score long")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
