"""Comparing rows that share a key, however many rows a key has.

``deal`` splits each key's rows into parts of bounded size and pairs the parts up in
cells, so any two rows of a key meet in a cell and no task needs a whole key.
``each_group`` walks the cells inside ``mapInArrow``; the comparison itself is numpy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELL = ["key", "low", "high"]


def deal(rows: DataFrame, part_rows: int = 1024) -> DataFrame:
    """(key, low, high, part, id) for the rows (key, id) of every key that at least two rows hold.

    A key with n rows gets ceil(n / part_rows) parts. The cell (low, high) holds the rows
    of these two parts, so each pair of rows of different parts meets in one cell, and
    each pair of one part in the cell (part, part).
    """
    counts = rows.groupBy("key").agg(F.ceil(F.count("*") / part_rows).alias("parts"), F.count("*").alias("held"))
    shared = rows.join(counts.filter("held > 1").drop("held"), "key")
    part = F.pmod(F.xxhash64("id"), F.col("parts"))
    return (
        shared.select("key", "id", part.alias("part"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
        .select("key", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "id")
    )


def by_cell(rows: DataFrame) -> DataFrame:
    """The rows of ``deal`` (with any further columns) so that each cell is contiguous in one task."""
    return rows.repartition(*CELL).sortWithinPartitions(*CELL, "id")


def each_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The cells of ``by_cell`` partitions one by one; a cell may span Arrow batches."""
    rest: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if rest is not None:
            table = pa.concat_tables([rest, table]).combine_chunks()
        if not table.num_rows:
            continue
        keys = [table.column(c).to_numpy() for c in CELL]
        changes = np.flatnonzero(np.logical_or.reduce([k[1:] != k[:-1] for k in keys])) + 1
        starts = np.concatenate([[0], changes])
        for start, end in zip(starts[:-1], starts[1:], strict=True):
            yield table.slice(start, end - start)
        rest = table.slice(starts[-1])
    if rest is not None and rest.num_rows:
        yield rest


def comparable(table: pa.Table) -> np.ndarray:
    """Which pairs (row, row) of a cell are this cell's to compare: see ``deal``."""
    n = table.num_rows
    if table.column("low")[0].as_py() == table.column("high")[0].as_py():
        return ~np.eye(n, dtype=bool)
    part = table.column("part").to_numpy()
    return part[:, None] != part[None, :]


def first_reachable(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the smallest row index it can reach."""
    label = np.arange(len(linked))
    while True:
        reach = np.where(linked, label[None, :], len(linked)).min(axis=1)
        new = np.minimum(label, reach)
        new = new[new]
        if (new == label).all():
            return label
        label = new
