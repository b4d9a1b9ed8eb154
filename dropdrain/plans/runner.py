"""One drain run against a real store and archive, with every step's table written.

Order of effects: the listing is snapshotted once; the plan (with parsed and
translated metadata) is written, so later steps never re-parse; receipts are written
before anything is deleted and read back from storage to decide completion; title
updates, when enabled, are committed before the purge; the purge deletes only the
package and data file of completed submissions whose objects are unchanged since
they were listed. A dry run assumes that every upload succeeds: it sends and deletes
nothing, and reports what a run would.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropdrain.config import DEFAULT_DEPLOYMENTS, DEFAULT_INFIX, DEFAULT_REPOS
from dropdrain.functions.config_tables import collect_config
from dropdrain.operators import delivery as dv
from dropdrain.operators import objects as ob
from dropdrain.operators import packages as pk
from dropdrain.operators import reports as rp
from dropdrain.operators import submissions as sb
from dropdrain.operators import tables as tb
from dropdrain.operators.metadata import Transform, title_fields
from dropdrain.plans import drain as dr
from dropdrain.sources.listing import KeyPages, scan_store
from dropdrain.sources.snapshots import read_snapshot, write_snapshot
from dropdrain.sources.store import FileSystemStore
from dropdrain.sources.tables import Tables


@dataclass
class DrainRun:
    """Settings of one run. ``config_root`` holds the queues, crosswalk and archive_fields
    tables (and catalog_items when titles are updated); ``out_root`` receives the run's
    tables. ``lister`` lists stores that can return keys in order, which splits large buckets."""

    store_root: str
    archive: object
    config_root: str
    out_root: str
    run_id: str
    deleter: object = None
    repos: tuple = DEFAULT_REPOS
    deployments: tuple = DEFAULT_DEPLOYMENTS
    prefix: str | None = ""
    dry_run: bool = False
    update_titles: bool = False
    infix: str = DEFAULT_INFIX
    transforms: tuple[Transform, ...] = ()
    lister: KeyPages | None = None


def _listing(spark: SparkSession, run: DrainRun, queues: DataFrame) -> DataFrame:
    rows = collect_config(queues.select("bucket", "control_bucket"))
    buckets = sorted({r.bucket for r in rows} | {r.control_bucket for r in rows})
    path = write_snapshot(scan_store(spark, run.store_root, buckets, lister=run.lister), f"{run.out_root}/listing", ["bucket"])
    return spark.read.parquet(path)


def run_drain(spark: SparkSession, run: DrainRun) -> dict[str, DataFrame]:
    t = Tables(spark, run.config_root)
    store = FileSystemStore(run.store_root)
    queues = ob.select_queues(t.queues, run.repos, run.deployments)
    listing = _listing(spark, run, queues)

    inputs = dr.DrainInputs(queues, listing, None, t.crosswalk, t.archive_fields, transforms=run.transforms)
    pairs = dr.root_pairs(inputs, run.prefix).filter(F.col("package").isNotNull())
    inputs.packages = pk.fetch_packages(pairs.select("bucket", F.col("package").alias("key")), store)
    planned = dr.planned_submissions(inputs, run.infix, run.prefix)
    keep = ["bucket", "sid", "package", "package_size", "data_file", "data_size", "paused", "reject_reason",
            "identifier", "name", "file_metadata", "translated"]
    plan = spark.read.parquet(write_snapshot(planned.select(*keep), f"{run.out_root}/plan"))
    uploads = dr.upload_plan(plan)

    receipts_path = f"{run.out_root}/receipts"
    if not run.dry_run:
        dv.deliver_submissions(uploads, store, run.archive, run.run_id).write.mode("append").partitionBy(
            "run_id").parquet(receipts_path)
        receipts = spark.read.schema(dv.RECEIPT_SCHEMA).parquet(receipts_path)
        decided = dr.drain_outcomes(plan, receipts, run.run_id)
    else:
        receipts = spark.createDataFrame([], dv.RECEIPT_SCHEMA)
        decided = sb.drain_outcome(plan, uploads.select("bucket", "sid", F.lit(True).alias("completed")))

    outcomes = spark.read.parquet(write_snapshot(
        decided.select(*dr.DRAIN_COLUMNS, "package_size", "data_size",
                                                            "translated"),
        f"{run.out_root}/outcomes"))

    if run.update_titles and not run.dry_run:
        updates = tb.title_updates(outcomes.filter(F.col("outcome") == "completed"), title_fields(t.archive_fields))
        items = tb.updated_items(t.catalog_items, tb.update_title_rows(tb.catalog_rows(t.catalog_items), updates))
        write_snapshot(items, f"{run.out_root}/catalog_items")

    removals = rp.plan_removals(outcomes).join(
        listing.select("bucket", "key", "size", "modified"), ["bucket", "key"], "left")
    if run.dry_run or run.deleter is None:
        purged = removals.select("bucket", "key", F.lit(False).alias("deleted"))
    else:
        purged = dv.purge_objects(removals, run.deleter, store=store)
        purged = removals.select("bucket", "key").join(purged, ["bucket", "key"], "left").select(
            "bucket", "key", F.coalesce("deleted", F.lit(False)).alias("deleted"))
    purged = spark.read.parquet(write_snapshot(purged, f"{run.out_root}/purged"))

    pause = ob.queue_pause_state(listing, queues)
    report = spark.read.parquet(write_snapshot(rp.queue_report(pause, outcomes), f"{run.out_root}/report"))
    return {"listing": listing, "plan": plan, "receipts": receipts, "outcomes": outcomes,
            "purged": purged, "report": report}


def read_run_table(spark: SparkSession, out_root: str, name: str) -> DataFrame:
    return read_snapshot(spark, f"{out_root}/{name}")

