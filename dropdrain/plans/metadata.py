"""Jobs over package metadata and submission decisions. Each takes a session and the
folder holding the tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from dropdrain.config import DEFAULT_INFIX, DEFAULT_RUN, MAX_PACKAGE_BYTES
from dropdrain.functions.text import case_fold
from dropdrain.operators import catalog as ct
from dropdrain.operators import objects as ob
from dropdrain.operators import packages as pk
from dropdrain.operators import receipts as rc
from dropdrain.operators.metadata import Crosswalk, Transform, level_of, title_fields, translation_changes
from dropdrain.plans import drain as dr
from dropdrain.session import materialize
from dropdrain.sources.tables import Tables


def _described(t: Tables) -> DataFrame:
    return dr.session_described(t.spark, t.root)


def read_packages(spark: SparkSession, root: str) -> DataFrame:
    """Root-level submissions with a package key and that package's chosen bytes."""
    t = Tables(spark, root)
    pairs = dr.root_pairs(dr.DrainInputs.from_tables(t)).filter(F.col("package").isNotNull())
    latest = pk.latest_packages(t.sip_packages).withColumnRenamed("key", "package")
    return pairs.select("bucket", "sid", "package").join(latest, ["bucket", "package"], "left").select(
        "bucket", "sid", "package", "content",
        F.when(F.col("content").isNull(),
               F.when(F.col("fetched").isNull(), F.lit("not_fetched")).otherwise(F.col("fetch_error"))).alias("error"),
    )


def parse_packages(spark: SparkSession, root: str, schema: StructType | None = None) -> DataFrame:
    """Each fetched package shredded into ordered, typed top-level entries, or one
    'malformed_xml' row. With a ``schema``, one row per well-formed package instead, with a column per declared field."""
    latest = pk.latest_packages(Tables(spark, root).sip_packages)
    if schema is not None:
        return pk.read_declared(latest.select("bucket", "key", "content"), schema)
    return pk.parse_rows(pk.shred_packages(latest))


_LISTS = ("dc_creator", "dc_identifier", "dc_language", "dc_subject", "rem_remediation")
PACKAGE_FIELDS = StructType([
    StructField(name, ArrayType(StringType()) if name in _LISTS else StringType())
    for name in (
        "sub_repositoryRecordId", "sub_collection", "sub_lastRemediationNote", "dc_title", "dc_creator", "dc_description",
        "dc_identifier", "dc_language", "dc_publisher", "dc_subject", "dc_type", "dcterms_dateCopyright", "rem_source",
        "rem_metadataSource", "rem_coverage", "rem_complete", "rem_remediation", "rem_remediatedBy", "rem_status",
        "rem_quality", "bib_seriesType", "bib_version", "bib_volume")
])


def typed_packages(spark: SparkSession, root: str) -> DataFrame:
    """All well-formed packages as one wide table with a typed column per known field."""
    return parse_packages(spark, root, PACKAGE_FIELDS)


def clean_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Per package and field, the last non-blank value; blank fields are dropped."""
    t = Tables(spark, root)
    return pk.clean_rows(pk.with_clean(pk.shred_packages(pk.latest_packages(t.sip_packages))))


def well_formed(described: DataFrame) -> DataFrame:
    return described.filter(F.col("has_content") & F.col("error").isNull())


def extract_identifiers(spark: SparkSession, root: str) -> DataFrame:
    """Each package's dc_identifier entries split into scheme and value, schemes renamed by
    the crosswalk, or a 'bad_identifier' row."""
    t = Tables(spark, root)
    d = well_formed(_described(t))
    bad_row = F.array(F.struct(F.lit(None).cast("string").alias("scheme"), F.lit(None).cast("int").alias("pos"),
                               F.lit(None).cast("string").alias("value")))
    rows = F.when(F.col("id_bad"), bad_row).otherwise(F.col("ids"))
    return d.select("bucket", "key", F.explode(rows).alias("i"), "id_bad").select(
        "bucket", "key", F.col("i.scheme").alias("scheme"), F.col("i.pos").alias("pos"),
        F.col("i.value").alias("value"), F.when(F.col("id_bad"), F.lit("bad_identifier")).alias("error"))


def translated_rows(described: DataFrame) -> DataFrame:
    """Flat translation: one row per target field, or one row per rejected package."""
    d = well_formed(described)
    none = F.array(F.struct(*[F.lit(None).cast("string").alias(c) for c in ("field", "kind", "value")]))
    rows = F.when(F.col("reject_reason").isNull(), F.col("translated")).otherwise(none)
    return d.select("bucket", "key", F.explode(rows).alias("e"), "reject_reason").select(
        "bucket", "key", F.col("e.field").alias("field"), F.col("e.kind").alias("kind"),
        F.col("e.value").alias("value"), "reject_reason")


def translate_metadata(spark: SparkSession, root: str, transforms: Sequence[Transform] = ()) -> DataFrame:
    """Each package's source fields translated into target fields through the crosswalk, or
    one row with the reason it is rejected. ``transforms`` adds rules computed by column functions."""
    t = Tables(spark, root)
    return translated_rows(dr.described_packages(t.sip_packages, t.crosswalk, transforms) if transforms else _described(t))


def case_insensitive_types(crosswalk: Crosswalk) -> Crosswalk:
    """The crosswalk with 'oclc' identifiers under the archive's own name for them, and with media types
    found whatever their case; unknown types give no media type instead of rejecting the package."""
    target, types = crosswalk.maps.get("dc_type", ("mediatype", {}))
    folded: dict[str, str] = {}
    for source_value, media_type in types.items():
        name = source_value.casefold()
        folded[name] = max(media_type, folded.get(name, media_type))
    known = F.create_map(*(F.lit(x) for pair in sorted(folded.items()) for x in pair)) if folded else F.create_map().cast("map<string,string>")
    by_name = Transform("dc_type", target, lambda e: F.when(e["kind"] == "string", F.try_element_at(known, case_fold(e["value"]))))
    changed = crosswalk.without("dc_type")
    return replace(changed, schemes={**changed.schemes, "oclc": "oclc-id"}, transforms=[*changed.transforms, by_name])


def crosswalk_change_preview(spark: SparkSession, root: str,
                             change: Callable[[Crosswalk], Crosswalk] = case_insensitive_types) -> DataFrame:
    """What a changed crosswalk would change in the translated metadata of every package, before it goes live.
    ``change`` returns a changed copy of the crosswalk in use."""
    t = Tables(spark, root)
    current = Crosswalk.from_table(t.crosswalk)
    cleaned = pk.with_clean(pk.shred_packages(pk.latest_packages(t.sip_packages)))
    level = level_of(F.col("field"), title_fields(t.archive_fields)).alias("level")
    return translation_changes(cleaned, current, change(current)).select(
        "bucket", "key", "field", level, "old_kind", "old_value", "new_kind", "new_value")


def partition_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Translated fields of accepted packages, each marked title-level or file-level by the
    archive's field table."""
    t = Tables(spark, root)
    titles = title_fields(t.archive_fields)
    rows = translated_rows(_described(t)).filter(F.col("reject_reason").isNull())
    return rows.select("bucket", "key", "field", "kind", "value", level_of(F.col("field"), titles).alias("level"))


def load_packages_rows(described: DataFrame) -> DataFrame:
    """Clean metadata rows of readable, well-formed packages, plus one quarantine row per
    package without content ('read_error') or with malformed XML."""
    reason = F.when(~F.col("has_content"), F.lit("read_error")).otherwise(F.col("error"))
    none = F.array(F.struct(*[F.lit(None).cast("string").alias(c) for c in ("field", "kind", "value")]))
    fields = F.transform("clean", lambda e: F.struct(e["field"].alias("field"), e["kind"].alias("kind"),
                                                     e["value"].alias("value")))
    rows = F.when(reason.isNull(), fields).otherwise(none)
    return described.select("bucket", "key", F.explode(rows).alias("e"), reason.alias("reason")).select(
        "bucket", "key", F.col("e.field").alias("field"), F.col("e.kind").alias("kind"),
        F.col("e.value").alias("value"), "reason")


def source_field_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per queue, source field and value kind: how many packages carry it and the UTF-8
    bytes of their values."""
    t = Tables(spark, root)
    return pk.source_field_profile(pk.with_clean(pk.shred_packages(pk.latest_packages(t.sip_packages))))


def package_encoding_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per fetched package: declared encoding, whether the bytes decode in it, any byte
    above 127, and its length."""
    t = Tables(spark, root)
    return pk.package_encoding_audit(pk.latest_packages(t.sip_packages))


def oversize_package_quarantine(spark: SparkSession, root: str, max_bytes: int = MAX_PACKAGE_BYTES) -> DataFrame:
    """Packages to set aside before parsing: larger than ``max_bytes``, or declaring a
    document type."""
    t = Tables(spark, root)
    return pk.oversize_package_quarantine(pk.latest_packages(t.sip_packages), max_bytes)


def unmapped_field_report(spark: SparkSession, root: str) -> DataFrame:
    """Per queue, the source fields that no crosswalk rule translates, with how many
    packages carry each."""
    t = Tables(spark, root)
    mapped = Crosswalk.from_table(t.crosswalk).mapped_fields() + ["dc_identifier"]
    rows = pk.clean_rows(pk.with_clean(pk.shred_packages(pk.latest_packages(t.sip_packages))))
    return rows.filter(~F.col("field").isin(mapped)).groupBy("bucket", "field").agg(
        F.countDistinct("key").alias("packages"))


def identifier_scheme_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per queue and identifier scheme: entries, packages and distinct values."""
    ids = extract_identifiers(spark, root).filter(F.col("error").isNull())
    return ids.groupBy("bucket", "scheme").agg(
        F.count(F.lit(1)).alias("entries"),
        F.countDistinct("key").alias("packages"),
        F.countDistinct("value").alias("distinct_values"),
    )


def validate_submissions(spark: SparkSession, root: str) -> DataFrame:
    """Each root-level submission with the first reason it cannot be delivered (or none) and
    its target identifier."""
    t = Tables(spark, root)
    return dr.session_validated(t.spark, t.root).select("bucket", "sid", "reject_reason", "identifier")


def _isbns(submissions: DataFrame) -> DataFrame:
    return submissions.select("bucket", "sid", F.explode("ids").alias("i")).filter(F.col("i.scheme") == "isbn").select(
        "bucket", "sid", F.col("i.value").alias("isbn"))


def match_missing_targets(spark: SparkSession, root: str) -> DataFrame:
    """Catalog items that share an ISBN with a submission naming no target item, as suggestions
    for the staff who repair it."""
    t = Tables(spark, root)
    untargeted = dr.session_validated(t.spark, t.root).filter(F.col("reject_reason") == "missing_target")
    return ct.match_by_isbn(_isbns(untargeted), t.catalog_items)


def verify_targets(spark: SparkSession, root: str) -> DataFrame:
    """Whether each valid submission names the catalog item that its ISBNs speak for, since a file sent to
    the wrong title is hard to take back."""
    t = Tables(spark, root)
    valid = dr.session_validated(t.spark, t.root, spread=False).filter(F.col("reject_reason").isNull())
    valid = materialize(valid.select("bucket", "sid", "identifier", "ids"))  # read three times below: parse once
    return ct.verify_targets(valid.select("bucket", "sid", "identifier"), _isbns(valid), t.catalog_items)


def plan_uploads(spark: SparkSession, root: str, infix: str = DEFAULT_INFIX) -> DataFrame:
    """The dry-run plan: one row per upload of a valid submission in an active queue, with
    its file name and file-level metadata as JSON."""
    t = Tables(spark, root)
    return dr.upload_plan(dr.session_planned(t.spark, t.root, infix))


def ready_submissions(spark: SparkSession, root: str, infix: str = DEFAULT_INFIX) -> DataFrame:
    """For active queues, which root-level submissions are ready, to which item and under
    what name, or why not."""
    t = Tables(spark, root)
    planned = dr.session_planned(t.spark, t.root, infix).filter(~F.col("paused"))
    ready = F.col("reject_reason").isNull()
    return planned.select(
        "bucket", "sid",
        F.coalesce(F.col("reject_reason"), F.lit("ready")).alias("status"),
        F.when(ready, F.col("identifier")).alias("identifier"),
        F.when(ready, F.col("data_file")).alias("data_file"),
        F.when(ready, F.col("data_size")).alias("size"),
        F.when(ready, F.col("name")).alias("name"),
    )


def drain_queues(spark: SparkSession, root: str, run: str = DEFAULT_RUN) -> DataFrame:
    """Every root-level submission's outcome for one delivery run: paused, a reject reason,
    completed or delivery_failed."""
    t = Tables(spark, root)
    planned = dr.session_planned(t.spark, t.root)
    return dr.drain_outcomes(planned, t.upload_receipts, run).select(*dr.DRAIN_COLUMNS)


def delivery_status(spark: SparkSession, root: str, run: str = DEFAULT_RUN) -> DataFrame:
    """Per planned upload, the response parts of one run and whether that run completed it."""
    t = Tables(spark, root)
    plan = dr.upload_plan(dr.session_planned(t.spark, t.root))
    return rc.delivery_status(plan, t.upload_receipts, run)


def resubmitted_packages(spark: SparkSession, root: str) -> DataFrame:
    """Root-level package keys present in more than one queue bucket."""
    t = Tables(spark, root)
    objs = ob.classify_objects(ob.filter_prefix(ob.listed_objects(t.drop_objects, t.queues), ""))
    pkgs = objs.filter(F.col("role") == "package").select("bucket", "key", "modified")
    return pk.resubmitted_packages(pkgs, pk.latest_packages(t.sip_packages))
