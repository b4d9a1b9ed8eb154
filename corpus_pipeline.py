"""Preparing a training corpus: the stages from raw documents to shards.

Each stage takes (spark, docs, root), ``docs`` being what the stage before it kept and ``root`` the
folder of tables, and returns the documents that go on. ``run`` writes every stage's result as
Parquet and reads it back, so a stage never repeats the work of those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropdrain.llm import decontamination, language, mixing, sharding, simhash
from dropdrain.llm.queries import held_out, read
from dropdrain.session import materialize, work_path


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents without letters and those that fit two languages equally well."""
    return language.in_known_language(docs, language.train(docs.filter(~held_out())))


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one row of each group of near-duplicates, those whose fingerprints of 3-word shingles are
    linked by at most 3 differing bits: the row with the smallest doc_id, rows without one last.

    Rows are told apart by doc_id and text, so different texts under one doc_id are judged each
    on its own. Of rows equal in both, the one whose columns sort first stays."""
    keyed = docs.withColumn("row_key", F.xxhash64(F.col("doc_id").isNull(), "doc_id", F.col("text").isNull(), "text"))
    rows = materialize(keyed.groupBy("row_key").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("held")))
    groups = simhash.near_duplicates(keyed.select(F.col("row_key").alias("doc_id"), "text"), shingle_words=3, max_bits=3)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")).alias("first")
    chosen = groups.select(F.col("doc_id").alias("row_key"), "component_id").distinct().join(rows, "row_key").groupBy("component_id").agg(first)
    rows = materialize(rows.join(chosen.select("first.row_key", F.lit(True).alias("chosen")), "row_key", "left"))
    once = keyed.join(rows.filter("chosen is null or held > 1").select("row_key"), "row_key", "left_anti").select(*docs.columns)
    repeated = rows.filter("chosen and held > 1").select("row_key")
    if repeated.isEmpty():
        return once
    one = keyed.join(repeated, "row_key", "left_semi").groupBy("row_key").agg(F.min(F.struct(*docs.columns)).alias("row"))
    return once.unionByName(one.select("row.*"))


def without_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark table."""
    return decontamination.without_leaks(docs, read(spark, root, "benchmark"))


def mixed_by_source(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mixture by source weight takes them."""
    return mixing.mixed_documents(docs)


def sharded(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with the shard they belong to."""
    return sharding.place(docs)


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("decontamination", without_benchmark),
    ("mixture", mixed_by_source),
    ("sharding", sharded),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table; returns the sharded documents."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        path = work_path(spark, f"corpus-{name}")
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
