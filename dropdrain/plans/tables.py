"""Jobs that build durable tables and side-effect plans from the tables of one folder.

Each returns the rows the table would hold; ``dropdrain.plans.runner`` writes them as
versioned snapshots and performs the side effects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropdrain.config import DEFAULT_RUN
from dropdrain.operators import delivery as dv
from dropdrain.operators import objects as ob
from dropdrain.operators import packages as pk
from dropdrain.operators import reports as rp
from dropdrain.operators import tables as tb
from dropdrain.operators.metadata import Crosswalk, title_fields
from dropdrain.plans import drain as dr
from dropdrain.plans.metadata import load_packages_rows, ready_submissions, typed_packages
from dropdrain.sources.snapshots import current_version, read_snapshot, write_snapshot
from dropdrain.sources.tables import Tables


def load_object_listing(spark: SparkSession, root: str) -> DataFrame:
    """The clean listing: distinct rows that pass validation, one per (bucket, key)."""
    checked = tb.validate_listing(Tables(spark, root).drop_objects)
    return checked.filter(F.col("reason").isNull()).drop("reason")


def listing_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Distinct listing rows that fail validation, with the first reason."""
    checked = tb.validate_listing(Tables(spark, root).drop_objects)
    return checked.filter(F.col("reason").isNotNull())


def load_packages(spark: SparkSession, root: str) -> DataFrame:
    """The durable package metadata table: clean fields of readable, well-formed packages
    and one quarantine row per other package."""
    t = Tables(spark, root)
    return load_packages_rows(dr.session_described(t.spark, t.root))


def _planned_and_outcomes(t: Tables, run: str):
    planned = dr.session_planned(t.spark, t.root)
    return planned, dr.drain_outcomes(planned, t.upload_receipts, run)


def record_deliveries(spark: SparkSession, root: str, run: str = DEFAULT_RUN) -> DataFrame:
    """The new catalog file table with the run's completed deliveries inserted or replaced."""
    t = Tables(spark, root)
    titles = title_fields(t.archive_fields)
    outcomes = dr.drain_outcomes(dr.session_planned(t.spark, t.root, completed_in=run))
    done = outcomes.filter(F.col("outcome") == "completed").select(
        "identifier", "name", "bucket", "sid", F.col("data_size").alias("size"),
        F.col("last_response").alias("mtime"),
        tb.file_metadata_map(F.col("translated"), F.col("name"), titles).alias("metadata"))
    return tb.record_deliveries(t.catalog_files, done)


def update_title_metadata(spark: SparkSession, root: str, run: str = DEFAULT_RUN) -> DataFrame:
    """The new catalog item snapshot, as (identifier, field) rows, with the run's
    title-level fields upserted."""
    t = Tables(spark, root)
    _, outcomes = _planned_and_outcomes(t, run)
    updates = tb.title_updates(outcomes.filter(F.col("outcome") == "completed"), title_fields(t.archive_fields))
    return tb.update_title_rows(tb.catalog_rows(t.catalog_items), updates)


def purge_completed(spark: SparkSession, root: str, run: str = DEFAULT_RUN, dry_run: bool = False) -> DataFrame:
    """The guarded removal plan; ``dry_run`` changes no row, it only prevents deletion."""
    t = Tables(spark, root)
    _, outcomes = _planned_and_outcomes(t, run)
    return tb.guard_removals(rp.plan_removals(outcomes), t.drop_objects, t.object_events)


def purge_objects(spark: SparkSession, root: str, run: str = DEFAULT_RUN, dry_run: bool = False) -> DataFrame:
    """Outcome of purging the run's removal list from the listed store."""
    t = Tables(spark, root)
    _, outcomes = _planned_and_outcomes(t, run)
    return dv.purge_outcomes(rp.plan_removals(outcomes), t.drop_objects, dry_run)


def transfer_objects(spark: SparkSession, root: str, overwrite: bool = False) -> DataFrame:
    """Outcome of moving every 'held/' object back to its bucket's root."""
    t = Tables(spark, root)
    listed = ob.listed_objects(t.drop_objects, t.queues)
    return dv.transfer_outcomes(dv.held_manifest(listed), listed, overwrite)


# Writers: each call writes a new version of its tables and makes it current
# atomically, so readers see the old or the new snapshot and a rerun replaces it.

def write_object_listing(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Write the validated listing partitioned by bucket to ``out``/listing and the
    failing rows with their reason to ``out``/listing_quarantine."""
    checked = tb.validate_listing(Tables(spark, root).drop_objects)
    checked = spark.read.parquet(write_snapshot(checked, f"{out}/listing_checked"))
    return {
        "listing": write_snapshot(checked.filter(F.col("reason").isNull()).drop("reason"), f"{out}/listing", ["bucket"]),
        "quarantine": write_snapshot(checked.filter(F.col("reason").isNotNull()), f"{out}/listing_quarantine"),
    }


def write_package_metadata(spark: SparkSession, root: str, out: str, max_bytes: int | None = None) -> dict[str, str]:
    """Write the package metadata table to ``out``/packages, replacing earlier rows of the
    same (bucket, key). With ``max_bytes``, packages that are too large or declare a
    document type are first written to ``out``/package_quarantine and not parsed."""
    t = Tables(spark, root)
    latest = pk.latest_packages(t.sip_packages)
    paths = {}
    if max_bytes is not None:
        held = pk.oversize_package_quarantine(latest, max_bytes)
        paths["quarantine"] = write_snapshot(held, f"{out}/package_quarantine")
        latest = latest.join(spark.read.parquet(paths["quarantine"]).select("bucket", "key"), ["bucket", "key"],
                             "left_anti")
    rows = load_packages_rows(dr.describe(latest, Crosswalk.from_table(t.crosswalk)))
    table = f"{out}/packages"
    if current_version(table) is not None:
        # Keys fetched again lose their earlier rows, also when the new body has no fields or isn't parsed.
        fetched = t.sip_packages.select("bucket", "key").distinct()
        rows = read_snapshot(spark, table).join(fetched, ["bucket", "key"], "left_anti").unionByName(rows)
    paths["packages"] = write_snapshot(rows, table)
    return paths


def write_typed_packages(spark: SparkSession, root: str, out: str) -> str:
    """Write the packages as one wide table with a typed column per known field."""
    return write_snapshot(typed_packages(spark, root), f"{out}/typed_packages")


def write_catalog_files(spark: SparkSession, root: str, out: str, run: str = DEFAULT_RUN) -> str:
    """Write the catalog file table with the run's deliveries recorded, as a new snapshot."""
    return write_snapshot(record_deliveries(spark, root, run), f"{out}/catalog_files")


def write_catalog_items(spark: SparkSession, root: str, out: str, run: str = DEFAULT_RUN) -> str:
    """Write the catalog item snapshot with the run's title-level fields upserted."""
    return write_snapshot(
        tb.updated_items(Tables(spark, root).catalog_items, update_title_metadata(spark, root, run)), f"{out}/catalog_items")


def write_ready_plan(spark: SparkSession, root: str, out: str) -> str:
    """Write the dry-run plan of ready submissions as a table; nothing is sent or deleted."""
    return write_snapshot(ready_submissions(spark, root), f"{out}/ready")


# Expected-result SQL (DuckDB, tables registered as views under their names) stating what
# each job returns; tests compare the jobs with it.

TRANSFER_OBJECTS_SQL = """
WITH listed AS (SELECT DISTINCT bucket, key FROM drop_objects WHERE bucket IN (SELECT bucket FROM queues))
SELECT bucket AS src_bucket, key AS src_key, bucket AS dst_bucket, substr(key, 6) AS dst_key,
       NOT EXISTS (SELECT 1 FROM listed d WHERE d.bucket = l.bucket AND d.key = substr(l.key, 6)) AS ok
FROM listed l WHERE starts_with(key, 'held/') AND strpos(substr(key, 6), '/') = 0
"""

LOAD_OBJECT_LISTING_SQL = """
WITH d AS (SELECT DISTINCT bucket, key, size, modified, etag, storage_class FROM drop_objects),
c AS (SELECT *, count(*) OVER (PARTITION BY bucket, key) AS versions FROM d)
SELECT bucket, key, size, modified, etag, storage_class FROM c
WHERE bucket IS NOT NULL AND bucket <> '' AND key IS NOT NULL AND key <> '' AND size IS NOT NULL
  AND modified IS NOT NULL AND size >= 0 AND versions = 1
"""
