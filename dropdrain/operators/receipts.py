"""Operators over archive-sink receipts: completion per run, history and failures.

A receipt row is one response part of one delivery attempt. A run completed a
submission when it holds at least one part and no part reporting failure; a part
without a status counts as success.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropdrain.functions.text import strip_space

RECEIPT_KEY = ["run_id", "bucket", "sid"]


def run_completion(receipts: DataFrame, keys=RECEIPT_KEY, **more: Column) -> DataFrame:
    """Per ``keys``: ``parts`` (distinct non-null parts), ``failed_parts``, ``completed`` and any
    further aggregates by name. Repeated receipts change nothing."""
    return (
        receipts.groupBy(*keys)
        .agg(
            F.countDistinct("part").alias("parts"),
            F.count_if(F.col("ok") == F.lit(False)).alias("failed_parts"),
            F.min("responded_at").alias("first_response"),
            F.max("responded_at").alias("last_response"),
            *[aggregate.alias(name) for name, aggregate in more.items()],
        )
        .withColumn("completed", (F.col("parts") > 0) & (F.col("failed_parts") == 0))
    )


def completion_for_run(receipts: DataFrame, run: str) -> DataFrame:
    """(bucket, sid, parts, completed, last_response) for one run."""
    return run_completion(receipts.filter(F.col("run_id") == run)).drop("run_id")


def delivery_status(plan: DataFrame, receipts: DataFrame, run: str) -> DataFrame:
    """Per plan row: the run's distinct parts and whether the run completed it."""
    c = completion_for_run(receipts, run)
    return plan.select("bucket", "sid").join(c, ["bucket", "sid"], "left").select(
        "bucket", "sid",
        F.coalesce("parts", F.lit(0)).cast("bigint").alias("parts"),
        F.coalesce("completed", F.lit(False)).alias("completed"),
    )


def delivery_attempt_history(receipts: DataFrame) -> DataFrame:
    """Per (bucket, sid): runs attempted, runs that failed, first completing run, last run."""
    per_run = run_completion(receipts)
    return per_run.groupBy("bucket", "sid").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(~F.col("completed")).alias("failures"),
        F.min(F.when(F.col("completed"), F.col("run_id"))).alias("first_completed"),
        F.max("run_id").alias("last_run"),
    )


def error_class(error) -> F.Column:
    """Error text before its first ':' or '(', trimmed; the whole trimmed text otherwise."""
    return F.when(error.isNotNull(), strip_space(F.regexp_extract(error, r"(?s)^([^:(]*)", 1)))


def receipt_error_summary(receipts: DataFrame) -> DataFrame:
    """Failed responses grouped by run, status code and error class."""
    failed = receipts.filter(F.col("ok") == F.lit(False)).distinct()
    return (
        failed.withColumn("error_class", error_class(F.col("error")))
        .groupBy("run_id", "status_code", "error_class")
        .agg(F.count(F.lit(1)).alias("failures"), F.countDistinct("bucket", "sid").alias("submissions"))
    )


def run_throughput(receipts: DataFrame) -> DataFrame:
    """Per (run_id, bucket): submissions completed, others attempted, first and last response."""
    per_run = run_completion(receipts)
    return per_run.groupBy("run_id", "bucket").agg(
        F.count_if(F.col("completed")).alias("completed"),
        F.count_if(~F.col("completed")).alias("failed"),
        F.min("first_response").alias("first_response"),
        F.max("last_response").alias("last_response"),
    )


def completed_files(receipts: DataFrame) -> DataFrame:
    """Per completed (bucket, sid, identifier, file_name): the smallest completing run."""
    keys = ["run_id", "bucket", "sid", "identifier", "file_name"]
    per_run = run_completion(receipts, keys)
    return (
        per_run.filter("completed")
        .groupBy("bucket", "sid", "identifier", "file_name")
        .agg(F.min("run_id").alias("first_completed"))
    )


def first_completion(receipts: DataFrame) -> DataFrame:
    """Per (bucket, sid): the earliest response of its earliest completing run."""
    per_run = run_completion(receipts).filter("completed")
    return per_run.groupBy("bucket", "sid").agg(
        F.min_by("first_response", "run_id").alias("completed_at"))
