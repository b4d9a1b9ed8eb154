"""A text index of the catalog, so that a search reads what may match instead of every item.

The index is two Parquet tables: ``items``, partitioned by a hash of the identifier, and
``postings``, which lists under each run of three characters the items whose title or description
has it. A text that contains a term has all runs of the term, so looking these up never misses an
item; whether the term is really there is checked on the few items that remain.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dropdrain.functions.text import case_fold
from dropdrain.operators.catalog import meta_text
from dropdrain.session import materialize

RUN = 3


def character_runs(text: Column) -> Column:
    """Every run of three characters. The text is continued with spaces, so that a run also starts at
    its last two characters and terms of one or two characters can be looked up as beginnings of runs."""
    return F.array_distinct(F.regexp_extract_all(F.concat(text, F.lit(" " * (RUN - 1))), F.lit(f"(?s)(?=({'.' * RUN}))"), F.lit(1)))


def write_search_index(items: DataFrame, index: str, parts: int = 256) -> None:
    """Index catalog items in the new folder ``index``. ``parts`` is how finely the items can be read:
    a search reads the parts that hold a possible match."""
    part = F.pmod(F.xxhash64("identifier"), F.lit(parts)).cast("int")
    items.withColumn("part", part).repartition("part").write.partitionBy("part").parquet(f"{index}/items")
    text = case_fold(F.concat_ws("\n", meta_text("title"), meta_text("description")))
    postings = items.filter(F.col("metadata").isNotNull()).select(
        F.explode(character_runs(text)).alias("run"), "identifier", part.alias("part"))
    # By run and identifier: a run that most items have spreads over many files.
    postings.repartitionByRange("run", "identifier").sortWithinPartitions("run", "identifier").write.parquet(f"{index}/postings")


def _beginnings(spark: SparkSession, terms: str) -> list[str]:
    """The runs that every text with these terms has; of a shorter term, the beginning of one."""
    folded = spark.sql("SELECT 1").select(*[case_fold(F.lit(t)) for t in terms.split()]).first() if terms.split() else ()
    return sorted({t[i:i + RUN] for t in folded for i in range(max(1, len(t) - RUN + 1))})


def possible_matches(spark: SparkSession, index: str, terms: str) -> DataFrame:
    """The catalog items that may match ``terms``, all those that do among them."""
    items = spark.read.parquet(f"{index}/items")
    wanted = [F.startswith("run", F.lit(b)) for b in _beginnings(spark, terms)]
    if not wanted:
        return items.drop("part")
    found = spark.read.parquet(f"{index}/postings").filter(reduce(or_, wanted)).groupBy("part", "identifier").agg(
        reduce(and_, [F.bool_or(w) for w in wanted]).alias("all_runs")).filter("all_runs").drop("all_runs")
    found = materialize(found)
    parts = [r.part for r in found.select("part").distinct().collect()]  # at most as many as the index has
    same = (F.col("i.part") == F.col("f.part")) & F.col("i.identifier").eqNullSafe(F.col("f.identifier"))
    return items.filter(F.col("part").isin(parts)).alias("i").join(found.alias("f"), same, "left_semi").drop("part")
