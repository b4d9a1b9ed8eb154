"""Jobs over the drop-site listing. Each takes a session and the folder holding the tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dropdrain.config import DEFAULT_DEPLOYMENTS, DEFAULT_REPOS, LISTING_AS_OF
from dropdrain.operators import objects as ob
from dropdrain.sources.tables import Tables


def listed(t: Tables) -> DataFrame:
    return ob.listed_objects(t.drop_objects, t.queues)


def root_classified(t: Tables, prefix: str | None = "") -> DataFrame:
    """Classified objects of the queue buckets in one directory, repeated rows kept
    (every consumer is insensitive to them or removes them itself)."""
    return ob.classify_objects(ob.filter_prefix(ob.queue_objects(t.drop_objects, t.queues), prefix))


def scan_objects(spark: SparkSession, root: str) -> DataFrame:
    """Every object of every bucket, drop sites and control buckets alike, once per (bucket, key)."""
    t = Tables(spark, root)
    return ob.distinct_objects(t.drop_objects.select(*ob.OBJECT_COLUMNS))


def route_objects(spark: SparkSession, root: str, repos=DEFAULT_REPOS,
                  deployments=DEFAULT_DEPLOYMENTS) -> DataFrame:
    """Objects of the requested repository and deployment queues (names matched after case
    folding), each labelled with its queue."""
    t = Tables(spark, root)
    return ob.route_objects(t.drop_objects, t.queues, repos, deployments)


def skip_paused(spark: SparkSession, root: str) -> DataFrame:
    """Objects of queue buckets whose queue is not paused; a queue is paused while any key
    in its control bucket starts with its pause key."""
    t = Tables(spark, root)
    return ob.skip_paused(listed(t), t.queues, t.drop_objects).select(*ob.OBJECT_COLUMNS)


def filter_prefix(spark: SparkSession, root: str, prefix: str | None = "") -> DataFrame:
    """Queue-bucket objects whose directory is exactly ``prefix`` ('' for root level, None
    for all); not recursive."""
    t = Tables(spark, root)
    return ob.filter_prefix(listed(t), prefix).select(*ob.OBJECT_COLUMNS)


def classify_objects(spark: SparkSession, root: str) -> DataFrame:
    """Every queue-bucket object with its directory, submission id (key minus last
    extension) and role (package or data file)."""
    t = Tables(spark, root)
    return ob.classify_objects(listed(t)).select("bucket", "key", "size", "directory", "sid", "role")


PAIR_COLUMNS = ["bucket", "sid", "package", "package_size", "data_file", "data_size", "n_parts"]


def pair_submissions(spark: SparkSession, root: str, prefix: str | None = "") -> DataFrame:
    """One row per (bucket, submission id) in a directory: the winning package and data file
    (smallest keys), their sizes and the part count."""
    t = Tables(spark, root)
    return ob.pair_submissions(root_classified(t, prefix)).select(*PAIR_COLUMNS)


def find_duplicates(spark: SparkSession, root: str, prefix: str | None = "") -> DataFrame:
    """Keys that lost their submission slot to a smaller key of the same role, with the
    winner; they are neither delivered nor deleted."""
    t = Tables(spark, root)
    return ob.find_duplicates(root_classified(t, prefix))


def count_by_prefix(spark: SparkSession, root: str, pairs: DataFrame | None = None) -> DataFrame:
    """For (bucket, prefix) pairs (by default each queue's pause key, resume key and
    'held/'), how many distinct objects start with the prefix."""
    t = Tables(spark, root)
    if pairs is None:
        pairs = ob.default_prefix_pairs(t.queues)
    return ob.count_by_prefix(t.drop_objects, pairs)


def held_submissions(spark: SparkSession, root: str) -> DataFrame:
    """Submissions parked in sub-directories, which a root-level drain never sees: winners
    per role and key count per directory."""
    t = Tables(spark, root)
    return ob.held_submissions(ob.classify_objects(ob.queue_objects(t.drop_objects, t.queues)))


def queue_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Per queue, what waits in its bucket: objects, bytes, submission ids, half-submissions
    and the oldest object."""
    t = Tables(spark, root)
    return ob.queue_backlog(t.drop_objects, t.queues)


def stale_half_submissions(spark: SparkSession, root: str, as_of: datetime = LISTING_AS_OF,
                           days: int = 7) -> DataFrame:
    """Root-level submissions missing one half for more than ``days`` before ``as_of``, with
    which half is missing and for how long."""
    t = Tables(spark, root)
    return ob.stale_half_submissions(ob.pair_submissions(root_classified(t)), as_of, days)


def object_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per queue, the exact data-file count and approximate p50, p90 and p99 sizes from a
    mergeable quantile sketch."""
    t = Tables(spark, root)
    return ob.object_size_quantiles(ob.classify_objects(listed(t)))


def resubmitted_data_files(spark: SparkSession, root: str) -> DataFrame:
    """Data files whose content (entity tag and size) is held by two or more keys, with how
    many buckets and submissions hold it."""
    t = Tables(spark, root)
    return ob.resubmitted_data_files(ob.classify_objects(ob.queue_objects(t.drop_objects, t.queues)))


def review_sample(spark: SparkSession, root: str, k: int = 20, seed: int = 0) -> DataFrame:
    """A seeded uniform sample of up to ``k`` root-level submissions per queue, for manual
    review of metadata quality."""
    t = Tables(spark, root)
    return ob.review_sample(ob.pair_submissions(root_classified(t)), k, seed)



def pause_marker_audit(spark: SparkSession, root: str) -> DataFrame:
    """Pause and resume markers of every queue, with whether each is named exactly as
    configured; any key starting with a pause key pauses its queue."""
    t = Tables(spark, root)
    return ob.pause_marker_audit(t.drop_objects, t.queues)

# Expected-result SQL (DuckDB, tables registered as views under their names) stating what
# each listing job returns; tests compare the jobs with it.

LISTED_OBJECTS_SQL = """
SELECT DISTINCT bucket, key, size, modified FROM drop_objects
WHERE bucket IN (SELECT bucket FROM queues)
"""

CLASSIFIED_OBJECTS_SQL = f"""
SELECT bucket, key, size, modified, etag,
       regexp_extract(key, '(?s)^(.*/)', 1) AS directory,
       regexp_replace(key, '(?s)\\.[^.]+$', '') AS sid,
       CASE WHEN suffix(key, '.xml') THEN 'package' ELSE 'data_file' END AS role
FROM (SELECT DISTINCT bucket, key, size, modified, etag FROM drop_objects
      WHERE bucket IN (SELECT bucket FROM queues))
"""

SCAN_OBJECTS_SQL = "SELECT DISTINCT bucket, key, size, modified FROM drop_objects"

ROUTE_OBJECTS_SQL = """
SELECT DISTINCT o.bucket, o.key, o.size, o.modified, q.repo, q.deployment
FROM drop_objects o JOIN queues q ON o.bucket = q.bucket
WHERE lower(q.repo) IN ('ar') AND lower(q.deployment) IN ('production', 'staging')
"""

SKIP_PAUSED_SQL = f"""
WITH listed AS ({LISTED_OBJECTS_SQL}),
paused AS (SELECT q.bucket FROM queues q WHERE EXISTS (
    SELECT 1 FROM drop_objects m WHERE m.bucket = q.control_bucket AND starts_with(m.key, q.pause_key)))
SELECT * FROM listed WHERE bucket NOT IN (SELECT bucket FROM paused)
"""

FILTER_PREFIX_SQL = f"SELECT * FROM ({LISTED_OBJECTS_SQL}) WHERE strpos(key, '/') = 0"

CLASSIFY_OBJECTS_SQL = f"SELECT bucket, key, size, directory, sid, role FROM ({CLASSIFIED_OBJECTS_SQL})"

PAIR_SUBMISSIONS_SQL = f"""
SELECT bucket, sid,
       min(key) FILTER (WHERE role = 'package') AS package,
       arg_min(size, key) FILTER (WHERE role = 'package') AS package_size,
       min(key) FILTER (WHERE role = 'data_file') AS data_file,
       arg_min(size, key) FILTER (WHERE role = 'data_file') AS data_size,
       (count(*) FILTER (WHERE role = 'package') > 0)::INT
         + (count(*) FILTER (WHERE role = 'data_file') > 0)::INT AS n_parts
FROM ({CLASSIFIED_OBJECTS_SQL}) WHERE directory = '' GROUP BY bucket, sid
"""

FIND_DUPLICATES_SQL = f"""
SELECT bucket, key, sid, role, min(key) OVER (PARTITION BY bucket, sid, role) AS winner
FROM ({CLASSIFIED_OBJECTS_SQL}) WHERE directory = '' QUALIFY key <> winner
"""

COUNT_BY_PREFIX_SQL = """
WITH pairs AS (
  SELECT control_bucket AS bucket, pause_key AS prefix FROM queues
  UNION SELECT control_bucket, resume_key FROM queues
  UNION SELECT bucket, 'held/' FROM queues),
objs AS (SELECT DISTINCT bucket, key FROM drop_objects)
SELECT p.bucket, p.prefix, count(o.key) AS n, count(o.key) > 0 AS any
FROM pairs p LEFT JOIN objs o ON o.bucket = p.bucket AND starts_with(o.key, p.prefix)
GROUP BY p.bucket, p.prefix
"""

HELD_SUBMISSIONS_SQL = f"""
SELECT bucket, directory, sid,
       min(key) FILTER (WHERE role = 'package') AS package,
       min(key) FILTER (WHERE role = 'data_file') AS data_file,
       count(*) AS objects
FROM ({CLASSIFIED_OBJECTS_SQL}) WHERE directory <> '' GROUP BY bucket, directory, sid
"""

QUEUE_BACKLOG_SQL = f"""
WITH c AS ({CLASSIFIED_OBJECTS_SQL}),
s AS (SELECT bucket, sid, count(DISTINCT role) AS roles FROM c GROUP BY bucket, sid),
b AS (SELECT bucket, count(*) AS objects, sum(size) AS bytes, min(modified) AS oldest FROM c GROUP BY bucket),
h AS (SELECT bucket, count(*) AS submissions, count(*) FILTER (WHERE roles = 1) AS half_submissions
      FROM s GROUP BY bucket)
SELECT q.bucket, coalesce(b.objects, 0) AS objects, coalesce(b.bytes, 0) AS bytes,
       coalesce(h.submissions, 0) AS submissions, coalesce(h.half_submissions, 0) AS half_submissions,
       b.oldest
FROM queues q LEFT JOIN b ON q.bucket = b.bucket LEFT JOIN h ON q.bucket = h.bucket
"""

STALE_HALF_SUBMISSIONS_SQL = f"""
WITH c AS ({CLASSIFIED_OBJECTS_SQL}),
p AS (SELECT bucket, sid, min(key) FILTER (WHERE role = 'package') AS package,
             arg_min(modified, key) FILTER (WHERE role = 'package') AS pm,
             min(key) FILTER (WHERE role = 'data_file') AS data_file,
             arg_min(modified, key) FILTER (WHERE role = 'data_file') AS dm
      FROM c WHERE directory = '' GROUP BY bucket, sid),
h AS (SELECT bucket, sid, coalesce(package, data_file) AS present,
             CASE WHEN package IS NULL THEN 'package' ELSE 'data_file' END AS missing,
             epoch_us(TIMESTAMPTZ '2026-05-01 00:00:00+00') - epoch_us(coalesce(pm, dm)) AS age
      FROM p WHERE (package IS NULL) <> (data_file IS NULL))
SELECT bucket, sid, present, missing, (age // 86400000000)::BIGINT AS age_days
FROM h WHERE age > 7 * 86400000000
"""

RESUBMITTED_DATA_FILES_SQL = f"""
SELECT etag, size, count(*) AS copies, count(DISTINCT bucket) AS buckets,
       count(DISTINCT (bucket, sid)) AS submissions
FROM ({CLASSIFIED_OBJECTS_SQL}) WHERE role = 'data_file' AND size > 0
GROUP BY etag, size HAVING count(*) >= 2
"""

PAUSE_MARKER_AUDIT_SQL = """
WITH m AS (
  SELECT bucket AS queue, control_bucket, 'pause' AS marker, pause_key AS configured FROM queues
  UNION ALL SELECT bucket, control_bucket, 'resume', resume_key FROM queues),
o AS (SELECT DISTINCT bucket, key, size, modified FROM drop_objects)
SELECT m.queue AS bucket, m.marker, o.key AS marker_key, o.key = m.configured AS exact, o.size, o.modified
FROM o JOIN m ON o.bucket = m.control_bucket AND starts_with(o.key, m.configured)
"""
