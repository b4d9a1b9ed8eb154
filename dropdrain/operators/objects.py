"""Operators over the object listing of the drop sites.

Input rows are object-store listing rows ``(bucket, key, size, modified, ...)``. A
listing may hold exact repeats; rows equal in (bucket, key) are copies of one object.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropdrain.config import DEFAULT_DEPLOYMENTS, DEFAULT_REPOS, LISTING_AS_OF
from dropdrain.functions.config_tables import broadcast_if_small, column_values, local_config
from dropdrain.functions.keys import directory_of, normalize_prefix, role_of, sid_of

OBJECT_COLUMNS = ["bucket", "key", "size", "modified"]
MICROS_PER_DAY = 86_400_000_000


def distinct_objects(objects: DataFrame) -> DataFrame:
    """One row per (bucket, key); repeated listing rows count once."""
    return objects.dropDuplicates(["bucket", "key"])


def queue_objects(objects: DataFrame, queues: DataFrame) -> DataFrame:
    """Objects whose bucket is a queue bucket (control buckets and others dropped), copies kept.

    The queue buckets are configuration, compiled into an ``IN`` filter that the scan
    pushes down (and that prunes partitions of a listing partitioned by bucket).
    """
    return objects.filter(F.col("bucket").isin(column_values(queues, "bucket")))


def listed_objects(objects: DataFrame, queues: DataFrame) -> DataFrame:
    """Distinct objects of the queue buckets."""
    return distinct_objects(queue_objects(objects, queues))


def select_queues(queues: DataFrame, repos=DEFAULT_REPOS, deployments=DEFAULT_DEPLOYMENTS) -> DataFrame:
    """Queues of the requested repositories and deployments, matched lower-cased on both sides."""
    repos = [r.lower() for r in repos]
    deployments = [d.lower() for d in deployments]
    return queues.filter(F.lower("repo").isin(repos) & F.lower("deployment").isin(deployments))


def route_objects(objects: DataFrame, queues: DataFrame, repos=DEFAULT_REPOS,
                  deployments=DEFAULT_DEPLOYMENTS) -> DataFrame:
    """Distinct objects of the selected queues, labelled with their repo and deployment."""
    selected = F.broadcast(select_queues(local_config(queues), repos, deployments).select(
        "bucket", "repo", "deployment"))
    return distinct_objects(objects.select(*OBJECT_COLUMNS).join(selected, "bucket"))


def queue_pause_state(objects: DataFrame, queues: DataFrame) -> DataFrame:
    """Every queue with ``paused``: true when some object in its control bucket has a key
    starting with its pause key (case-sensitive). Resume markers have no effect."""
    config = local_config(queues)
    q = F.broadcast(config.select("bucket", "control_bucket", "pause_key"))
    controls = column_values(config, "control_bucket")
    markers = objects.filter(F.col("bucket").isin(controls)).select(F.col("bucket").alias("control_bucket"), "key")
    hits = (
        markers.join(q, (markers.control_bucket == q.control_bucket) & markers.key.startswith(q.pause_key))
        .select(q.bucket).distinct()
        .withColumn("paused", F.lit(True))
    )
    # hits holds at most one row per configured queue, a size the collect above bounds.
    return config.join(F.broadcast(hits), "bucket", "left").withColumn(
        "paused", F.coalesce("paused", F.lit(False)))


def skip_paused(objects: DataFrame, queues: DataFrame, listing: DataFrame | None = None) -> DataFrame:
    """Objects of queue buckets whose queue is not paused. Markers are looked up in
    ``listing`` (the whole store listing, control buckets included), by default ``objects``."""
    markers = objects if listing is None else listing
    # One row per configured queue: the active buckets become a pushed-down IN filter.
    active = column_values(queue_pause_state(markers, queues).filter(~F.col("paused")), "bucket")
    return objects.filter(F.col("bucket").isin(active))


def filter_prefix(objects: DataFrame, prefix: str | None = "") -> DataFrame:
    """Keep keys whose directory equals ``prefix`` exactly (not recursive).

    ``None`` keeps everything, ``''`` keeps root-level keys only, and a prefix without a
    trailing '/' gets one. The ``startswith`` term lets the scan push the filter down.
    """
    prefix = normalize_prefix(prefix)
    if prefix is None:
        return objects
    key = F.col("key")
    if prefix == "":
        return objects.filter(~key.contains("/"))
    return objects.filter(key.startswith(prefix) & (directory_of(key) == F.lit(prefix)))


def classify_objects(objects: DataFrame) -> DataFrame:
    """Add ``directory``, ``sid`` (key minus last extension) and ``role`` to each object."""
    key = F.col("key")
    return objects.withColumns({"directory": directory_of(key), "sid": sid_of(key), "role": role_of(key)})


def _winner(role: str) -> Column:
    obj = F.struct(F.col("key").alias("key"), F.col("size").alias("size"), F.col("modified").alias("modified"))
    return F.min(F.when(F.col("role") == role, obj))


def pair_submissions(classified: DataFrame) -> DataFrame:
    """One row per (bucket, sid): the smallest package key and the smallest data-file key
    (UTF-8 byte order), their sizes and modification times, and the part count.

    Half-submissions are kept. Repeated listing rows do not change a minimum, so the
    input needs no de-duplication and the plan shuffles once, on (bucket, sid).
    """
    return (
        classified.groupBy("bucket", "sid")
        .agg(_winner("package").alias("p"), _winner("data_file").alias("d"))
        .select(
            "bucket", "sid",
            F.col("p.key").alias("package"), F.col("p.size").alias("package_size"),
            F.col("d.key").alias("data_file"), F.col("d.size").alias("data_size"),
            (F.col("p").isNotNull().cast("int") + F.col("d").isNotNull().cast("int")).alias("n_parts"),
            F.col("p.modified").alias("package_modified"), F.col("d.modified").alias("data_modified"),
        )
    )


def find_duplicates(classified: DataFrame) -> DataFrame:
    """Each key that lost its (bucket, sid, role) slot to a smaller key, with the winner.

    The rows are hash-partitioned once on (bucket, sid); the window and the removal of
    repeated listing rows both reuse that partitioning.
    """
    slot = Window.partitionBy("bucket", "sid", "role")
    return (
        classified.repartition("bucket", "sid")
        .withColumn("winner", F.min("key").over(slot))
        .filter(F.col("key") != F.col("winner"))
        .dropDuplicates(["bucket", "sid", "key"])
        .select("bucket", "key", "sid", "role", "winner")
    )


def default_prefix_pairs(queues: DataFrame) -> DataFrame:
    """Per queue: its pause key and resume key in the control bucket, and 'held/' in the queue bucket."""
    return (
        queues.select(F.col("control_bucket").alias("bucket"), F.col("pause_key").alias("prefix"))
        .unionByName(queues.select(F.col("control_bucket").alias("bucket"), F.col("resume_key").alias("prefix")))
        .unionByName(queues.select("bucket", F.lit("held/").alias("prefix")))
        .distinct()
    )


def count_by_prefix(objects: DataFrame, pairs: DataFrame) -> DataFrame:
    """For each distinct (bucket, prefix): the exact number of distinct objects in the bucket
    whose key starts with the raw prefix (recursive), and whether there is any.

    Each key is cut to the lengths that prefixes of its bucket have, and the cuts are looked up by
    equality. So an object costs one lookup per length, however many prefixes there are."""
    p = pairs.select("bucket", "prefix").distinct()
    lengths = p.groupBy("bucket").agg(F.collect_set(F.length("prefix")).alias("lengths"))
    fits = F.filter("lengths", lambda n: n <= F.length("key"))
    cuts = objects.select("bucket", "key").join(broadcast_if_small(lengths), "bucket").select(
        "bucket", "key", F.explode(F.transform(fits, lambda n: F.substring("key", F.lit(1), n))).alias("prefix"))
    # Match first, then count distinct keys among the matches: the listing is never
    # shuffled whole just to drop its repeated rows.
    counts = cuts.join(broadcast_if_small(p), ["bucket", "prefix"]).groupBy("bucket", "prefix").agg(
        F.countDistinct("key").alias("n"))
    return (
        p.join(counts, ["bucket", "prefix"], "left")
        .select("bucket", "prefix", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
        .withColumn("any", F.col("n") > 0)
    )


def held_submissions(classified: DataFrame) -> DataFrame:
    """Submissions in sub-directories: smallest key of each role per (bucket, directory, sid)
    and the number of distinct keys."""
    nested = classified.filter(F.col("directory") != "")
    return (
        nested.repartition("bucket", "sid")
        .dropDuplicates(["bucket", "sid", "key"])
        .groupBy("bucket", "sid", "directory")
        .agg(
            F.min(F.when(F.col("role") == "package", F.col("key"))).alias("package"),
            F.min(F.when(F.col("role") == "data_file", F.col("key"))).alias("data_file"),
            F.count(F.lit(1)).alias("objects"),
        )
        .select("bucket", "directory", "sid", "package", "data_file", "objects")
    )


def queue_backlog(objects: DataFrame, queues: DataFrame) -> DataFrame:
    """Per queue: distinct objects, bytes, submission ids, half-submissions and the oldest object.

    One shuffle on (bucket, sid) removes repeated rows and forms the per-submission
    partials; the per-bucket totals then combine map-side.
    """
    per_sid = (
        classify_objects(queue_objects(objects, queues))
        .repartition("bucket", "sid")
        .dropDuplicates(["bucket", "sid", "key"])
        .groupBy("bucket", "sid")
        .agg(
            F.count(F.lit(1)).alias("objects"),
            F.sum("size").alias("bytes"),
            F.min("modified").alias("oldest"),
            F.countDistinct("role").alias("roles"),
        )
    )
    per_bucket = per_sid.groupBy("bucket").agg(
        F.sum("objects").alias("objects"),
        F.sum("bytes").alias("bytes"),
        F.count(F.lit(1)).alias("submissions"),
        F.count_if(F.col("roles") == 1).alias("half_submissions"),
        F.min("oldest").alias("oldest"),
    )
    return queues.select("bucket").join(per_bucket, "bucket", "left").select(
        "bucket",
        F.coalesce("objects", F.lit(0)).cast("bigint").alias("objects"),
        F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes"),
        F.coalesce("submissions", F.lit(0)).cast("bigint").alias("submissions"),
        F.coalesce("half_submissions", F.lit(0)).cast("bigint").alias("half_submissions"),
        "oldest",
    )


def stale_half_submissions(pairs: DataFrame, as_of: datetime = LISTING_AS_OF, days: int = 7) -> DataFrame:
    """Half-submissions whose present key was modified more than ``days`` before ``as_of``,
    with their age in whole days."""
    present_pkg = F.col("package").isNotNull()
    modified = F.when(present_pkg, F.col("package_modified")).otherwise(F.col("data_modified"))
    age = F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros(modified)
    return (
        pairs.filter(F.col("n_parts") == 1)
        .withColumn("age_micros", age)
        .filter(F.col("age_micros") > F.lit(days * MICROS_PER_DAY))
        .select(
            "bucket", "sid",
            F.when(present_pkg, F.col("package")).otherwise(F.col("data_file")).alias("present"),
            F.when(present_pkg, F.lit("data_file")).otherwise(F.lit("package")).alias("missing"),
            F.floor(F.col("age_micros") / F.lit(MICROS_PER_DAY)).cast("bigint").alias("age_days"),
        )
    )


def object_size_quantiles(classified: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per bucket: the exact data-file count and approximate p50, p90 and p99 sizes.

    ``percentile_approx`` keeps a mergeable sketch per group, so a bucket holding a
    large share of all objects never gathers its sizes in one task; rank error is at
    most n / accuracy.
    """
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    return (
        classified.filter(F.col("role") == "data_file")
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("bucket", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def resubmitted_data_files(classified: DataFrame) -> DataFrame:
    """(etag, size) pairs of non-empty data files held by two or more distinct keys."""
    files = classified.filter((F.col("role") == "data_file") & (F.col("size") > 0))
    per_key = distinct_objects(files.select("bucket", "key", "sid", "etag", "size"))
    return (
        per_key.groupBy("etag", "size")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.countDistinct("bucket").alias("buckets"),
            F.countDistinct("bucket", "sid").alias("submissions"),
        )
        .filter(F.col("copies") >= 2)
        .select("etag", "size", "copies", "buckets", "submissions")
    )


def review_sample(pairs: DataFrame, k: int = 20, seed: int = 0) -> DataFrame:
    """Per bucket, min(k, n) submissions drawn uniformly without replacement.

    Each row gets a seeded hash as its random priority and the k smallest win. The
    ``row_number() <= k`` filter lets Spark keep only k rows per bucket in every map
    task before the shuffle, so a huge bucket never reaches one task whole.
    """
    priority = F.xxhash64(F.lit(seed), "bucket", "sid")
    w = Window.partitionBy("bucket").orderBy("priority", "sid")
    return (
        pairs.withColumn("priority", priority)
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("bucket", "sid", "package", "data_file")
    )


def pause_marker_audit(objects: DataFrame, queues: DataFrame) -> DataFrame:
    """Every control-bucket object that acts as a queue's pause or resume marker: any key
    starting with the configured key counts, so ``exact`` flags the markers named as
    configured and leaves stray ones (a '.bak' copy, a longer name) visible."""
    config = local_config(queues)
    controls = column_values(config, "control_bucket")
    objs = distinct_objects(objects.filter(F.col("bucket").isin(controls)).select(*OBJECT_COLUMNS))
    markers = config.select("bucket", "control_bucket", F.explode(F.array(
        F.struct(F.lit("pause").alias("marker"), F.col("pause_key").alias("marker_key")),
        F.struct(F.lit("resume").alias("marker"), F.col("resume_key").alias("marker_key")))).alias("m")).select(
        F.col("bucket").alias("queue"), "control_bucket", "m.marker", "m.marker_key")
    # One pair of rows per configured queue: bounded by the configuration check.
    m = F.broadcast(markers)
    hit = objs.join(m, (objs.bucket == m.control_bucket) & objs.key.startswith(m.marker_key))
    return hit.select(F.col("queue").alias("bucket"), "marker", F.col("key").alias("marker_key"),
                      (hit.key == m.marker_key).alias("exact"), "size", "modified")
