"""Near-duplicate embeddings through a pivot permutation index.

Every vector is described by its nearest reference points (pivots). The inverted lists
are kept per set of three pivots instead of per single pivot, so that two vectors share a
list exactly when their descriptions have at least three pivots in common. Vectors of a
list are verified by cosine in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropdrain.llm.components import connected_components
from dropdrain.llm.groups import by_cell, comparable, deal, each_group, first_reachable
from dropdrain.session import materialize

PIVOTS = 512
DESCRIBED_BY = 6
SHARED = 3
_TOO_CLOSE = 0.8


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; scaled by the largest component first, so nothing overflows."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def spread_out(units: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` rows, each the farthest from those taken before it. Rows within
    ``_TOO_CLOSE`` of a taken one are left: several pivots inside one group of near-duplicates
    would be equally near to all of its members and describe them at random."""
    taken = [0]
    nearest = units @ units[0]
    while len(taken) < count:
        farthest = int(nearest.argmin())
        if nearest[farthest] > _TOO_CLOSE:
            break
        taken.append(farthest)
        nearest = np.maximum(nearest, units @ units[farthest])
    return units[taken]


def sample_pivots(vectors: DataFrame, count: int = PIVOTS) -> dict[int, np.ndarray]:
    """Up to ``count`` pivots by number of components, from a sample of eight times as many different
    vectors (those with the smallest hashes)."""
    rows = vectors.select("embedding").orderBy(F.xxhash64("embedding"), "embedding").limit(8 * count).collect()
    by_size: dict[int, list[list[float]]] = {}
    for row in rows:
        by_size.setdefault(len(row[0]), []).append(row[0])
    return {size: spread_out(_unit(np.array(found, dtype=np.float64)), count) for size, found in by_size.items()}


def describe(vectors: pd.Series, pivots: dict[int, np.ndarray]) -> pd.Series:
    """The ``DESCRIBED_BY`` nearest pivots of each vector, in ascending pivot number. A size
    that the sample lacks, or has too few of, is described by fixed random directions."""
    out: list[np.ndarray] = [np.empty(0, dtype=np.int32)] * len(vectors)
    sizes = vectors.map(len).to_numpy()
    for size in np.unique(sizes):
        points = pivots.get(int(size), np.empty((0, size)))
        if len(points) < DESCRIBED_BY:
            points = _unit(np.random.default_rng(size).standard_normal((PIVOTS, size)))
        where = np.flatnonzero(sizes == size)
        for part in np.array_split(where, len(where) // 2048 + 1):
            if len(part):
                near = _unit(np.stack(vectors.iloc[part]).astype(np.float64)) @ points.T
                nearest = np.argpartition(-near, DESCRIBED_BY - 1, axis=1)[:, :DESCRIBED_BY]
                for row, found in zip(part, np.sort(nearest, axis=1).astype(np.int32), strict=True):
                    out[row] = found
    return pd.Series(out)


def _first_meeting(described: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Pairs of rows whose first common list this is: no smaller pivot outside of ``key`` in common."""
    other = (described < key[-1]) & ~np.isin(described, key)
    marked = np.where(other, described, -1 - np.arange(described.size).reshape(described.shape))
    first = np.ones((len(described), len(described)), dtype=bool)
    for a in range(described.shape[1]):
        for b in range(described.shape[1]):
            if other[:, a].any() and other[:, b].any():
                first &= marked[:, a][:, None] != marked[:, b][None, :]
    return first


def _matrix(table: pa.Table, column: str) -> np.ndarray:
    return table.column(column).combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)


def _verify(min_cosine: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple[np.ndarray, ...]] = []

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out, strict=True)], ["id", "links", "root"])

        for cell in each_group(batches):
            unit = _unit(_matrix(cell, "embedding"))
            near = unit @ unit.T >= min_cosine
            near &= comparable(cell)
            if not near.any():
                continue
            ids = cell.column("id").to_numpy()
            counted = near & _first_meeting(_matrix(cell, "described"), np.array(cell.column("pivots")[0].as_py()))
            links = counted @ cell.column("copies").to_numpy()
            root = ids[first_reachable(near)]
            keep = (links > 0) | (root != ids)
            out.append((ids[keep], links[keep], root[keep]))
            if len(out) >= 1000:
                yield batch()
                out = []
        if out:
            yield batch()

    return compare


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = 0.98) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding, label).

    Vectors of one label with cosine >= ``min_cosine`` are linked; ``n_links`` counts the other
    rows linked directly, ``component_id`` is the smallest vec_id reachable over links and
    ``kept`` marks that row. Vectors that are null, empty or zero, hold null or non-finite
    components or have no label link with nothing. Equal vectors are compared once and
    counted as often as they occur. Vectors of different length are never linked. Other
    columns are ignored.
    """
    e = F.col("embedding")
    sound = (
        F.col("label").isNotNull() & F.col("vec_id").isNotNull()
        & F.forall(e, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(e, lambda x: x != 0)
    )
    rows = materialize(vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
        e.cast("array<double>").alias("embedding"),
        F.coalesce(sound, F.lit(False)).alias("sound")).withColumn(
            "same", F.when(F.col("sound"), F.xxhash64("label", "embedding"))))
    distinct = materialize(
        rows.filter("sound").groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))
    pivots = sample_pivots(distinct)
    describing = F.pandas_udf(lambda v: describe(v, pivots), "array<int>")
    described = materialize(distinct.withColumn("described", describing("embedding")))

    sets = F.array(*(F.array(*(F.element_at("described", i + 1) for i in chosen))
                     for chosen in combinations(range(DESCRIBED_BY), SHARED)))
    lists = described.select("id", "label", F.size("embedding").alias("size"), F.explode(sets).alias("pivots"))
    cells = deal(lists.select(F.struct("label", "size", "pivots").alias("key"), "id"))
    cells = cells.select(F.xxhash64("key").alias("key"), "low", "high", "part", "id", F.col("key.pivots").alias("pivots"))
    found = materialize(
        by_cell(cells.join(described.select("id", "embedding", "described", "copies"), "id"))
        .mapInArrow(_verify(min_cosine), "id long, links long, root long"))

    components = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = (
        described.select("id", "label", "embedding", "copies").join(links, "id", "left")
        .join(components.withColumnRenamed("node", "id"), "id", "left")
        .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                F.coalesce("component", "id").alias("component"))
    )
    linked = rows.filter("sound").join(classes, ["label", "embedding"]).select("vec_id", "links", "component")
    alone = rows.filter("not sound").select("vec_id", F.lit(0).cast("long").alias("links"), F.col("vec_id").alias("component"))
    return linked.unionByName(alone).select(
        "vec_id", F.col("links").alias("n_links"), F.col("component").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.col("component"), F.lit(True)).alias("kept"))
