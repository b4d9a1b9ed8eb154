"""How the drop sites developed: daily backlog, the fate of every uploaded version, and
submissions that stay pending from run to run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropdrain.config import DEFAULT_INFIX
from dropdrain.functions.config_tables import column_values
from dropdrain.functions.keys import role_of, sid_of
from dropdrain.operators.events import dedupe_events, is_created
from dropdrain.operators.receipts import error_class, run_completion
from dropdrain.operators.sketches import median_of_counts
from dropdrain.session import materialize


def backlog_history(queues: DataFrame, events: DataFrame) -> DataFrame:
    """Per queue and UTC day, from the first to the last day with any event: the objects, bytes
    and submissions waiting at the end of the day.

    Each key keeps at most one row a day, its newest event by sequencer among those of that day.
    Such an event decides the key's state from its day until a day that brings a newer one. The
    starts and ends of these spans are summed as changes per day, so nothing is repeated for
    the days it waits, and running totals over the days give the backlog.
    """
    newest = F.max(F.struct("sequencer", "event_name", "size"))
    daily = materialize(
        dedupe_events(events).groupBy("bucket", "key", F.to_date("event_time").alias("day")).agg(newest.alias("e")))
    first, last = (daily.agg(f("day")).scalar() for f in (F.min, F.max))
    calendar = queues.select("bucket", F.explode(F.sequence(first, last)).alias("day"))

    # An event received late may be older, by sequencer, than one of an earlier day.
    newer = Window.partitionBy("bucket", "key").orderBy(F.col("e.sequencer").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    waits = (
        daily.filter(F.col("bucket").isin(column_values(queues, "bucket")))
        .withColumn("until", F.min("day").over(newer))
        .filter(is_created("e.event_name") & (F.col("until").isNull() | (F.col("day") < F.col("until"))))
    )
    size = F.coalesce("e.size", F.lit(0))
    edges = F.array(F.struct(F.col("day"), F.lit(1).alias("objects"), size.alias("bytes")),
                    F.struct(F.col("until").alias("day"), F.lit(-1).alias("objects"), (-size).alias("bytes")))
    per_sid = (
        waits.select("bucket", sid_of(F.col("key")).alias("sid"), F.inline(edges)).filter(F.col("day").isNotNull())
        .groupBy("bucket", "sid", "day").agg(F.sum("objects").alias("objects"), F.sum("bytes").alias("bytes"))
    )
    so_far = Window.partitionBy("bucket", "sid").orderBy("day")
    after = F.sum("objects").over(so_far)
    changes = (
        per_sid.withColumn("after", after)
        .withColumn("submissions", (F.col("after") > 0).cast("int") - (F.col("after") > F.col("objects")).cast("int"))
        .groupBy("bucket", "day").agg(*[F.sum(c).alias(c) for c in ("objects", "bytes", "submissions")])
    )
    by_day = Window.partitionBy("bucket").orderBy("day")
    return calendar.join(changes, ["bucket", "day"], "left").select(
        "bucket", "day",
        *[F.coalesce(F.sum(c).over(by_day), F.lit(0)).cast("bigint").alias(c) for c in ("objects", "bytes", "submissions")])


def delivery_ledger(queues: DataFrame, events: DataFrame, receipts: DataFrame, infix: str = DEFAULT_INFIX) -> DataFrame:
    """Every uploaded version of the root-level objects of the queues with its fate: delivered (by
    its first completing run), waiting, or replaced or removed before it was delivered.

    A run delivered a version when it completed the submission while the version was in place
    and, for a data file, sent that key. The runs of a submission are joined as one array, so a
    version stays one row however many runs there were.
    """
    root_level = dedupe_events(events).filter(
        F.col("bucket").isin(column_values(queues, "bucket")) & ~F.col("key").contains("/"))
    following = Window.partitionBy("bucket", "key").orderBy("sequencer", "event_id")
    versions = (
        root_level.withColumns({"valid_until": F.lead("event_time").over(following),
                                "next_event": F.lead("event_name").over(following)})
        .filter(is_created())
        .select("event_id", "bucket", "key", sid_of(F.col("key")).alias("sid"), role_of(F.col("key")).alias("role"),
                F.col("event_time").alias("valid_from"), "valid_until", "next_event")
    )
    prefix = F.concat("identifier", F.lit(infix))
    sent_key = F.when(F.col("file_name").startswith(prefix), F.expr("substr(file_name, length(identifier) + 1)"))
    runs = run_completion(receipts, sent=F.collect_set(sent_key)).filter("completed").groupBy("bucket", "sid").agg(
        F.collect_list(F.struct("run_id", "last_response", "sent")).alias("runs"))

    def delivered(run):
        return (
            (run["last_response"] >= F.col("valid_from"))
            & (F.col("valid_until").isNull() | (run["last_response"] < F.col("valid_until")))
            & ((F.col("role") == "package") | F.array_contains(run["sent"], F.concat(F.lit(infix), F.col("key"))))
        )

    delivered_run = F.array_min(F.transform(F.filter("runs", delivered), lambda run: run["run_id"]))
    fate = (
        F.when(F.col("delivered_run").isNotNull(), F.lit("delivered"))
        .when(F.col("valid_until").isNull(), F.lit("waiting"))
        .when(is_created("next_event"), F.lit("replaced")).otherwise(F.lit("removed"))
    )
    return versions.join(runs, ["bucket", "sid"], "left").withColumn("delivered_run", delivered_run).select(
        "event_id", "bucket", "key", "sid", "role", "valid_from", "valid_until", "delivered_run", fate.alias("fate"))


def pending_ages(outcomes: DataFrame) -> DataFrame:
    """Per queue and outcome of the latest run: the submissions still pending, and the lower median
    and greatest number of runs that saw them since they were last completed."""
    latest = outcomes.agg(F.max("run_id")).scalar()
    submission = Window.partitionBy("bucket", "sid")
    completed = F.max(F.when(F.col("outcome") == "completed", F.col("run_id"))).over(submission)
    ages = (
        outcomes.withColumn("completed", completed)
        .filter(F.col("completed").isNull() | (F.col("run_id") > F.col("completed")))
        .groupBy("bucket", "sid")
        .agg(F.countDistinct("run_id").alias("runs"), F.max(F.struct("run_id", "outcome")).alias("last"))
        .filter(F.col("last.run_id") == latest)
        .groupBy("bucket", F.col("last.outcome").alias("outcome"), "runs").agg(F.count(F.lit(1)).alias("count"))
    )
    keys = ["bucket", "outcome"]
    totals = ages.groupBy(*keys).agg(F.sum("count").alias("submissions"), F.max("runs").alias("max_runs"))
    return totals.join(median_of_counts(ages, keys, "runs"), keys).select(
        *keys, "submissions", F.col("median").alias("median_runs"), "max_runs")


def retry_backlog(receipts: DataFrame, objects: DataFrame) -> DataFrame:
    """Submissions still listed at root level whose delivery failed in two or more runs, the latest
    included, with the class of their last error."""
    error = F.max(F.when(~F.col("ok"), F.struct("responded_at", "error")))
    runs = run_completion(receipts, failure=error)
    failed = runs.groupBy("bucket", "sid").agg(
        F.count_if(~F.col("completed")).alias("failures"), F.max("run_id").alias("last_run"),
        F.max_by("completed", "run_id").alias("completed"),
        F.max(F.when(F.col("failure").isNotNull(), F.struct("run_id", "failure"))).alias("last"),
    ).filter((F.col("failures") >= 2) & ~F.col("completed"))
    listed = objects.filter(~F.col("key").contains("/")).select("bucket", sid_of(F.col("key")).alias("sid"))
    return failed.join(listed, ["bucket", "sid"], "left_semi").select(
        "bucket", "sid", "failures", "last_run", error_class(F.col("last.failure.error")).alias("last_error"))
