"""The drain plan: pair root-level objects, describe their packages, validate, plan the
uploads and decide each submission's outcome from the run's receipts.

Every function here is lazy and side-effect free; ``dropdrain.plans.runner`` adds the
writes (receipts, rejects, removals, report) around it.
"""

from __future__ import annotations

import uuid
from collections import OrderedDict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropdrain.config import DEFAULT_INFIX, DEFAULT_RUN
from dropdrain.functions.keys import role_of
from dropdrain.operators import objects as ob
from dropdrain.operators import packages as pk
from dropdrain.operators import receipts as rc
from dropdrain.operators import submissions as sb
from dropdrain.operators.metadata import Crosswalk, Transform, title_fields, with_translation
from dropdrain.sources.tables import Tables, file_version, table_path


@dataclass
class DrainInputs:
    """The tables one drain reads. ``objects`` is the listing snapshot of the run; ``transforms`` are
    translation rules beside those of the crosswalk table."""

    queues: DataFrame
    objects: DataFrame
    packages: DataFrame
    crosswalk: DataFrame
    archive_fields: DataFrame
    receipts: DataFrame | None = None
    transforms: Sequence[Transform] = ()

    @classmethod
    def from_tables(cls, t) -> "DrainInputs":
        return cls(t.queues, t.drop_objects, t.sip_packages, t.crosswalk, t.archive_fields, t.upload_receipts)


def describe(bodies: DataFrame, cw: Crosswalk, spread_by=("bucket", "key")) -> DataFrame:
    """Shred, clean and translate packages: adds has_content, entries, error, clean, ids,
    translated and reject_reason to rows carrying ``content``.

    The result is fenced by a metrics node (the count of described packages). Filters
    on the derived columns then stay above it instead of being pushed down with every
    array expression inlined into the predicate, which would evaluate each stage many
    times per row.
    """
    described = with_translation(pk.with_clean(pk.shred_packages(bodies, spread_by)), cw)
    return described.observe(f"described_packages_{uuid.uuid4().hex[:12]}", F.count(F.lit(1)).alias("packages"))


def described_packages(packages: DataFrame, crosswalk: DataFrame, transforms: Sequence[Transform] = ()) -> DataFrame:
    """One described row per fetched (bucket, key)."""
    return describe(pk.latest_packages(packages), Crosswalk.from_table(crosswalk, transforms))


def root_pairs(inputs: DrainInputs, prefix: str | None = "") -> DataFrame:
    objs = ob.filter_prefix(ob.queue_objects(inputs.objects, inputs.queues), prefix)
    return ob.pair_submissions(ob.classify_objects(objs))


def with_packages(pairs: DataFrame, packages: DataFrame) -> DataFrame:
    """Submissions with the chosen fetch of their package, in as many partitions as shuffles have, to be parsed there.

    Bodies are by far the largest column, so they are shuffled once, when the fetch is chosen, and submissions
    are dealt to them. An explicit partition count and a merge join keep adaptive execution from leaving the
    parse to a few tasks, by merging small partitions or by broadcasting the bodies.
    """
    # Submissions without a package look for their data file, which is no package: nulls would all meet in one task.
    latest = pk.latest_packages(packages.filter(role_of(F.col("key")) == "package"))
    partitions = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = pairs.withColumn("key", F.coalesce("package", "data_file")).repartition(partitions, "bucket", "key")
    return dealt.join(latest.hint("merge"), ["bucket", "key"], "left").drop("key")


def validated_submissions(inputs: DrainInputs, prefix: str | None = "", described: DataFrame | None = None,
                          completed: DataFrame | None = None, spread: bool = True) -> DataFrame:
    """Root-level submissions of all queues with their package described and a reject reason.

    Without ``described``, the chosen fetch of each submission's package is joined first
    and parsed after, so only packages of listed submissions are parsed. With a table of
    already described packages (one row per (bucket, key)), submissions join it instead
    and nothing is parsed again. With ``completed`` (one row per (bucket, sid)), only the
    submissions in it are taken, and its columns come along.

    Without ``spread``, packages are parsed in the tasks that joined them, so bodies are shuffled once, not
    twice. These tasks still hold the join's sorted rows: write the result before sorting or grouping it.
    """
    pairs = root_pairs(inputs, prefix)
    if completed is not None:
        pairs = pairs.join(completed, ["bucket", "sid"])
    if described is not None:
        return sb.validate(pairs.join(described.withColumnRenamed("key", "package"), ["bucket", "package"], "left"))
    if spread:
        latest = pk.latest_packages(inputs.packages).withColumnRenamed("key", "package")
        joined = pairs.join(latest, ["bucket", "package"], "left")
    else:
        joined = with_packages(pairs, ob.filter_prefix(inputs.packages, prefix))
    by = ("bucket", "sid") if spread else None
    return sb.validate(describe(joined, Crosswalk.from_table(inputs.crosswalk, inputs.transforms), by))


def planned_submissions(inputs: DrainInputs, infix: str = DEFAULT_INFIX, prefix: str | None = "",
                        described: DataFrame | None = None, completed: DataFrame | None = None,
                        spread: bool = True) -> DataFrame:
    """Validated submissions with their queue's pause state, upload name and file metadata."""
    pause = ob.queue_pause_state(inputs.objects, inputs.queues).select("bucket", "paused")
    titles = title_fields(inputs.archive_fields)
    # One row per configured queue: a bound the configuration check already proves.
    v = validated_submissions(inputs, prefix, described, completed, spread).join(F.broadcast(pause), "bucket", "left")
    return sb.with_plan(v.withColumn("paused", F.coalesce("paused", F.lit(False))), titles, infix)


def upload_plan(planned: DataFrame) -> DataFrame:
    """The dry run: one row per upload to make, from valid submissions of active queues."""
    return planned.filter(F.col("reject_reason").isNull() & ~F.col("paused")).select(
        "bucket", "sid", "identifier", "data_file", F.col("data_size").alias("size"), "name", "file_metadata")


def run_responses(receipts: DataFrame, run: str) -> DataFrame:
    """Per submission sent in ``run``: whether the run completed it, and its last response."""
    return rc.completion_for_run(receipts, run).select("bucket", "sid", "completed", "last_response")


def drain_outcomes(planned: DataFrame, receipts: DataFrame | None = None, run: str = DEFAULT_RUN) -> DataFrame:
    """Every planned submission with its outcome for ``run``. Without ``receipts``, ``planned`` was made for
    the submissions that the run completed and has their responses."""
    return sb.drain_outcome(planned, None if receipts is None else run_responses(receipts, run))


DRAIN_COLUMNS = ["bucket", "sid", "package", "data_file", "outcome", "identifier", "name"]


# Plans shared by the jobs of one session. Building a drain plan costs a second or two
# of analysis, whatever the data size; jobs over the same tables reuse one plan object
# (not cached data) as long as none of its input files changed.
DRAIN_TABLES = ("queues", "drop_objects", "sip_packages", "crosswalk", "archive_fields")
_MEMO_SIZE = 32
_plans: OrderedDict = OrderedDict()


def _shared(spark, root: str, what: tuple, tables: tuple, build):
    key = (id(spark), root, what, tuple(file_version(table_path(root, n)) for n in tables))
    if key in _plans:
        _plans.move_to_end(key)
    else:
        _plans[key] = build()
        if len(_plans) > _MEMO_SIZE:
            _plans.popitem(last=False)
    return _plans[key]


def session_described(spark, root: str) -> DataFrame:
    """Described packages of the tables under ``root``, planned once per session."""
    return _shared(spark, root, ("described",), ("sip_packages", "crosswalk"),
                   lambda: described_packages(Tables(spark, root).sip_packages, Tables(spark, root).crosswalk))


def session_validated(spark, root: str, spread: bool = True) -> DataFrame:
    """Validated root-level submissions of the tables under ``root``, planned once per session."""
    return _shared(spark, root, ("validated", spread), DRAIN_TABLES,
                   lambda: validated_submissions(DrainInputs.from_tables(Tables(spark, root)), spread=spread))


def session_planned(spark, root: str, infix: str = DEFAULT_INFIX, completed_in: str | None = None,
                    spread: bool = True) -> DataFrame:
    """Planned root-level submissions of the tables under ``root``, planned once per session.

    With ``completed_in``, only those that this run completed, with its responses. The receipts are joined
    before packages are parsed: no other package is, and parsed metadata isn't shuffled to meet them."""
    if completed_in is None:
        return _shared(spark, root, ("planned", infix, None, spread), DRAIN_TABLES,
                       lambda: planned_submissions(DrainInputs.from_tables(Tables(spark, root)), infix, spread=spread))

    def build() -> DataFrame:
        inputs = DrainInputs.from_tables(Tables(spark, root))
        completed = run_responses(inputs.receipts, completed_in).filter("completed")
        return planned_submissions(inputs, infix, completed=completed, spread=spread)

    return _shared(spark, root, ("planned", infix, completed_in, spread), (*DRAIN_TABLES, "upload_receipts"), build)
