"""Jobs over bucket notifications and delivery receipts. Each takes a session and the
folder holding the tables."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropdrain.config import LISTING_AS_OF
from dropdrain.operators import events as ev
from dropdrain.operators import history as hs
from dropdrain.operators import receipts as rc
from dropdrain.operators.sketches import lower_median
from dropdrain.sources.tables import Tables


def sync_object_state(spark: SparkSession, root: str) -> DataFrame:
    """The current-object table implied by all notifications: per key, the newest event by
    sequencer, if it is a creation."""
    return ev.object_state(Tables(spark, root).object_events)


def late_event_report(spark: SparkSession, root: str, lateness: timedelta = timedelta(hours=1)) -> DataFrame:
    """Notifications first received more than ``lateness`` after the change they report."""
    return ev.late_events(Tables(spark, root).object_events, lateness)


def listing_event_reconciliation(spark: SparkSession, root: str, as_of: datetime = LISTING_AS_OF) -> DataFrame:
    """Keys where the listing snapshot and the notification state before it disagree."""
    t = Tables(spark, root)
    return ev.listing_event_reconciliation(t.drop_objects, t.object_events, as_of)


def overwritten_objects(spark: SparkSession, root: str) -> DataFrame:
    """Keys created more than once, with first and latest sizes."""
    return ev.overwritten_objects(Tables(spark, root).object_events)


def pause_intervals(spark: SparkSession, root: str) -> DataFrame:
    """The periods during which each queue had at least one pause marker."""
    t = Tables(spark, root)
    return ev.pause_intervals(t.queues, t.object_events)


def completion_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per queue, how long submissions waited from first arrival to completed delivery
    (lower median and maximum hours)."""
    t = Tables(spark, root)
    arrived = ev.arrivals(t.object_events)
    done = rc.first_completion(t.upload_receipts)
    # Elapsed seconds first, then hours: the usual way to state the difference.
    hours = (F.unix_micros("completed_at") - F.unix_micros("arrived_at")) / F.lit(1_000_000.0) / F.lit(3600.0)
    waits = arrived.join(done, ["bucket", "sid"]).select("bucket", hours.alias("hours"))
    med = lower_median(waits, ["bucket"], "hours")
    top = waits.groupBy("bucket").agg(F.max("hours").alias("max_hours"))
    return med.join(top, "bucket").select(
        "bucket", F.col("n").alias("completed"), F.col("median").alias("median_hours"), "max_hours")


def delivery_attempt_history(spark: SparkSession, root: str) -> DataFrame:
    """Per submission: delivery runs attempted, runs that failed, the first completing run
    and the last run."""
    return rc.delivery_attempt_history(Tables(spark, root).upload_receipts)


def receipt_error_summary(spark: SparkSession, root: str) -> DataFrame:
    """Failed responses grouped by run, status code and error class."""
    return rc.receipt_error_summary(Tables(spark, root).upload_receipts)


def run_throughput(spark: SparkSession, root: str) -> DataFrame:
    """Per run and queue: submissions completed and failed, first and last response."""
    return rc.run_throughput(Tables(spark, root).upload_receipts)


def delivered_missing_from_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Completed deliveries whose file the catalog does not list."""
    t = Tables(spark, root)
    files = t.catalog_files.select("identifier", F.col("name").alias("file_name"))
    return rc.completed_files(t.upload_receipts).join(files, ["identifier", "file_name"], "left_anti").select(
        "bucket", "sid", "identifier", "file_name", "first_completed")


def backlog_history(spark: SparkSession, root: str) -> DataFrame:
    """How the backlog of each queue developed: objects, bytes and submissions waiting at the end
    of each day."""
    t = Tables(spark, root)
    return hs.backlog_history(t.queues, t.object_events)


def delivery_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Every uploaded version of each package and data file: delivered, still waiting, or
    replaced or removed before it was delivered."""
    t = Tables(spark, root)
    return hs.delivery_ledger(t.queues, t.object_events, t.upload_receipts)


def pending_age_report(spark: SparkSession, root: str) -> DataFrame:
    """For how many drain runs submissions have stayed pending, per queue and outcome."""
    return hs.pending_ages(Tables(spark, root).run_outcomes)


def retry_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Submissions that failed in two or more runs and still wait, with their last error class."""
    t = Tables(spark, root)
    return hs.retry_backlog(t.upload_receipts, t.drop_objects)


# Expected-result SQL (DuckDB, tables registered as views under their names) stating what
# each job returns; tests compare the jobs with it.

_EVENTS_ONCE = """(SELECT event_id, bucket, key, event_name, size, etag, event_time, sequencer, received_at
  FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, sequencer DESC NULLS LAST,
          size DESC NULLS LAST, etag DESC NULLS LAST) AS delivery FROM object_events)
  WHERE delivery = 1)"""

SYNC_OBJECT_STATE_SQL = """
SELECT bucket, key, size, etag, event_time AS modified FROM (
  SELECT *, row_number() OVER (PARTITION BY bucket, key ORDER BY sequencer DESC NULLS LAST,
    event_name DESC NULLS LAST, size DESC NULLS LAST, etag DESC NULLS LAST, event_time DESC NULLS LAST) AS r
  FROM object_events)
WHERE r = 1 AND starts_with(event_name, 'ObjectCreated')
"""

LATE_EVENT_REPORT_SQL = f"""
SELECT event_id, bucket, key, event_name, event_time, received_at,
       ((epoch_us(received_at) - epoch_us(event_time)) // 1000000)::BIGINT AS delay_seconds
FROM {_EVENTS_ONCE} WHERE epoch_us(received_at) - epoch_us(event_time) > 3600000000
"""

LISTING_EVENT_RECONCILIATION_SQL = """
WITH s AS (SELECT bucket, key, size FROM (
    SELECT *, row_number() OVER (PARTITION BY bucket, key ORDER BY sequencer DESC) AS r
    FROM object_events WHERE event_time < TIMESTAMPTZ '2026-05-01 00:00:00+00')
  WHERE r = 1 AND starts_with(event_name, 'ObjectCreated')),
l AS (SELECT DISTINCT bucket, key, size FROM drop_objects)
SELECT coalesce(l.bucket, s.bucket) AS bucket, coalesce(l.key, s.key) AS key,
       CASE WHEN l.key IS NULL THEN 'only_events' WHEN s.key IS NULL THEN 'only_listed'
            ELSE 'size_differs' END AS status,
       l.size AS listed_size, s.size AS event_size
FROM l FULL OUTER JOIN s ON l.bucket = s.bucket AND l.key = s.key
WHERE l.key IS NULL OR s.key IS NULL OR l.size IS DISTINCT FROM s.size
"""

OVERWRITTEN_OBJECTS_SQL = """
WITH d AS (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, sequencer DESC NULLS LAST,
             size DESC NULLS LAST, etag DESC NULLS LAST) AS delivery FROM object_events),
e AS (SELECT * FROM d WHERE delivery = 1 AND starts_with(event_name, 'ObjectCreated'))
SELECT bucket, key, count(*) AS versions, arg_min({'v': size}, (sequencer, size IS NULL, size)).v AS first_size,
       arg_max({'v': size}, (sequencer, size, event_time)).v AS last_size,
       arg_max(event_time, (sequencer, size, event_time)) AS last_time
FROM e GROUP BY bucket, key HAVING count(*) >= 2
"""

_RUN_DONE = """(SELECT run_id, bucket, sid, count(DISTINCT part) > 0 AND count(*) FILTER (WHERE ok = false) = 0 AS done,
   min(responded_at) AS first_response, max(responded_at) AS last_response
   FROM (SELECT DISTINCT * FROM upload_receipts) GROUP BY run_id, bucket, sid)"""

DELIVERY_ATTEMPT_HISTORY_SQL = f"""
SELECT bucket, sid, count(*) AS attempts, count(*) FILTER (WHERE NOT done) AS failures,
       min(run_id) FILTER (WHERE done) AS first_completed, max(run_id) AS last_run
FROM {_RUN_DONE} GROUP BY bucket, sid
"""

RECEIPT_ERROR_SUMMARY_SQL = """
SELECT run_id, status_code,
       CASE WHEN error IS NULL THEN NULL ELSE trim(regexp_extract(error, '(?s)^([^:(]*)', 1)) END AS error_class,
       count(*) AS failures, count(DISTINCT (bucket, sid)) AS submissions
FROM (SELECT DISTINCT * FROM upload_receipts) WHERE ok = false
GROUP BY ALL
"""

RUN_THROUGHPUT_SQL = f"""
SELECT run_id, bucket, count(*) FILTER (WHERE done) AS completed, count(*) FILTER (WHERE NOT done) AS failed,
       min(first_response) AS first_response, max(last_response) AS last_response
FROM {_RUN_DONE} GROUP BY run_id, bucket
"""

DELIVERED_MISSING_FROM_CATALOG_SQL = """
WITH r AS (SELECT run_id, bucket, sid, identifier, file_name
           FROM (SELECT DISTINCT * FROM upload_receipts)
           GROUP BY ALL HAVING count(DISTINCT part) > 0 AND count(*) FILTER (WHERE ok = false) = 0)
SELECT bucket, sid, identifier, file_name, min(run_id) AS first_completed FROM r
WHERE NOT EXISTS (SELECT 1 FROM catalog_files f WHERE f.identifier = r.identifier AND f.name = r.file_name)
GROUP BY bucket, sid, identifier, file_name
"""

COMPLETION_LATENCY_SQL = f"""
WITH arr AS (
  SELECT bucket, regexp_replace(key, '(?s)\\.[^.]+$', '') AS sid, min(event_time) AS arrived
  FROM object_events WHERE starts_with(event_name, 'ObjectCreated') AND strpos(key, '/') = 0
  GROUP BY 1, 2),
comp AS (SELECT bucket, sid, arg_min(first_response, run_id) AS completed_at FROM {_RUN_DONE} WHERE done
         GROUP BY bucket, sid),
w AS (SELECT a.bucket, (epoch_us(c.completed_at) - epoch_us(a.arrived)) / 1e6 / 3600.0 AS hours
      FROM arr a JOIN comp c ON a.bucket = c.bucket AND a.sid = c.sid)
SELECT bucket, count(*) AS completed, quantile_disc(hours, 0.5) AS median_hours, max(hours) AS max_hours
FROM w GROUP BY bucket
"""

PAUSE_INTERVALS_SQL = f"""
WITH marks AS (
  SELECT q.bucket AS queue, e.key, e.event_time, e.sequencer,
         starts_with(e.event_name, 'ObjectCreated') AS after
  FROM {_EVENTS_ONCE} e JOIN queues q ON e.bucket = q.control_bucket AND starts_with(e.key, q.pause_key)),
d AS (SELECT *, after::INT - coalesce(lag(after) OVER (PARTITION BY queue, key ORDER BY sequencer), false)::INT
             AS delta FROM marks),
c AS (SELECT *, sum(delta) OVER (PARTITION BY queue ORDER BY event_time, sequencer, key
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS markers FROM d),
edges AS (SELECT *, markers - delta AS before FROM c
          WHERE (markers - delta = 0 AND markers > 0) OR (markers - delta > 0 AND markers = 0)),
n AS (SELECT *, sum((before = 0)::INT) OVER (PARTITION BY queue ORDER BY event_time, sequencer, key
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS interval_no
      FROM edges)
SELECT queue AS bucket, min(event_time) FILTER (WHERE before = 0) AS paused_from,
       min(event_time) FILTER (WHERE before > 0) AS paused_until
FROM n GROUP BY queue, interval_no
"""

_SID = "regexp_replace(key, '(?s)\\.[^.]+$', '')"

BACKLOG_HISTORY_SQL = f"""
WITH e AS (SELECT *, event_time::DATE AS day FROM {_EVENTS_ONCE}),
days AS (SELECT unnest(generate_series((SELECT min(day) FROM e), (SELECT max(day) FROM e), INTERVAL 1 DAY))::DATE AS day),
state AS (
  SELECT days.day, bucket, key, max({{'s': sequencer, 'name': event_name, 'size': size}}) AS newest FROM days JOIN e ON e.day <= days.day
  GROUP BY ALL),
waiting AS (SELECT day, bucket, {_SID} AS sid, newest.size FROM state WHERE starts_with(newest.name, 'ObjectCreated'))
SELECT q.bucket, days.day, count(w.sid) AS objects, coalesce(sum(w.size), 0) AS bytes, count(DISTINCT w.sid) AS submissions
FROM queues q CROSS JOIN days LEFT JOIN waiting w ON w.bucket = q.bucket AND w.day = days.day GROUP BY ALL
"""

DELIVERY_LEDGER_SQL = f"""
WITH e AS (
  SELECT *, {_SID} AS sid, CASE WHEN suffix(key, '.xml') THEN 'package' ELSE 'data_file' END AS role,
         lead(event_time) OVER w AS valid_until, lead(event_name) OVER w AS next_event
  FROM {_EVENTS_ONCE} WHERE bucket IN (SELECT bucket FROM queues) AND strpos(key, '/') = 0
  WINDOW w AS (PARTITION BY bucket, key ORDER BY sequencer, event_id)),
v AS (SELECT *, (
    SELECT min(r.run_id) FROM {_RUN_DONE} r
    WHERE r.done AND r.bucket = e.bucket AND r.sid = e.sid AND r.last_response >= e.event_time
      AND (e.valid_until IS NULL OR r.last_response < e.valid_until)
      AND (e.role = 'package' OR EXISTS (
        SELECT 1 FROM upload_receipts u WHERE u.run_id = r.run_id AND u.bucket = r.bucket AND u.sid = r.sid
          AND u.file_name = u.identifier || '_sub_' || e.key))) AS delivered_run
  FROM e WHERE starts_with(event_name, 'ObjectCreated'))
SELECT event_id, bucket, key, sid, role, event_time AS valid_from, valid_until, delivered_run,
       CASE WHEN delivered_run IS NOT NULL THEN 'delivered' WHEN valid_until IS NULL THEN 'waiting'
            WHEN starts_with(next_event, 'ObjectCreated') THEN 'replaced' ELSE 'removed' END AS fate
FROM v
"""

PENDING_AGE_REPORT_SQL = """
WITH o AS (SELECT DISTINCT * FROM run_outcomes),
p AS (SELECT * FROM o WHERE run_id = (SELECT max(run_id) FROM o) AND outcome <> 'completed'),
a AS (SELECT bucket, outcome, (
    SELECT count(*) FROM o WHERE o.bucket = p.bucket AND o.sid = p.sid AND o.run_id > coalesce((
      SELECT max(run_id) FROM o c WHERE c.bucket = p.bucket AND c.sid = p.sid AND c.outcome = 'completed'), '')) AS runs
  FROM p)
SELECT bucket, outcome, count(*) AS submissions, quantile_disc(runs, 0.5) AS median_runs, max(runs) AS max_runs
FROM a GROUP BY ALL
"""

RETRY_BACKLOG_SQL = f"""
WITH s AS (SELECT bucket, sid, count(*) FILTER (WHERE NOT done) AS failures, max(run_id) AS last_run,
                  arg_max(done, run_id) AS done FROM {_RUN_DONE} GROUP BY ALL),
err AS (SELECT bucket, sid, error FROM upload_receipts WHERE ok = false
        QUALIFY row_number() OVER (PARTITION BY bucket, sid
          ORDER BY run_id DESC, responded_at DESC, error DESC NULLS LAST) = 1)
SELECT s.bucket, s.sid, failures, last_run, trim(regexp_extract(error, '(?s)^([^:(]*)', 1)) AS last_error
FROM s LEFT JOIN err ON err.bucket = s.bucket AND err.sid = s.sid
WHERE failures >= 2 AND NOT done
  AND (s.bucket, s.sid) IN (SELECT (bucket, {_SID}) FROM drop_objects WHERE strpos(key, '/') = 0)
"""
