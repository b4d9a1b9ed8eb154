"""Size-checked handling of small configuration tables.

Queues, crosswalk rules and archive fields are configuration: they are compiled into
Column expressions or held as local relations. A broadcast hint is only given after a
row-count check; larger tables are joined as the planner sees fit.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropdrain.config import MAX_CONFIG_ROWS


def collect_config(df: DataFrame) -> list:
    """All rows of a configuration table: one per queue, rule or field that someone set up."""
    return df.collect()


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_CONFIG_ROWS) -> DataFrame:
    """Hint a broadcast only when ``df`` holds at most ``max_rows`` rows; otherwise leave
    the join strategy to the planner, which then shuffles both sides."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def local_frame(spark, rows: list, schema) -> DataFrame:
    """Rows held by the driver as a JVM local relation (``LocalTableScan``), built through
    Arrow; a plain list would become a Python-backed RDD scan."""
    pdf = pd.DataFrame([tuple(r) for r in rows], columns=schema.names)
    return spark.createDataFrame(pdf, schema) if rows else spark.createDataFrame([], schema)


def local_config(df: DataFrame) -> DataFrame:
    """A configuration table as a local relation: collected once, so every later use is free."""
    return local_frame(df.sparkSession, collect_config(df), df.schema)


def column_values(df: DataFrame, column: str) -> list:
    """The distinct values of one column of a configuration table."""
    return sorted({r[0] for r in collect_config(df.select(column).distinct())})
