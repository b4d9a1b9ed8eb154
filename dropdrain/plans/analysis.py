"""Content analysis jobs over package metadata: near-duplicate descriptions and media
type inference. Each takes a session and the folder holding the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropdrain.operators import classifier as nb
from dropdrain.operators import packages as pk
from dropdrain.operators.metadata import Crosswalk, field_entry
from dropdrain.operators.similarity import similar_pairs
from dropdrain.session import materialize
from dropdrain.sources.tables import Tables

TYPE_FIELD = "dc_type"


def _cleaned(t: Tables) -> DataFrame:
    shredded = pk.with_clean(pk.shred_packages(pk.latest_packages(t.sip_packages)))
    return shredded.filter(F.col("has_content") & F.col("error").isNull())


def near_duplicate_descriptions(spark: SparkSession, root: str, threshold: float = 0.8) -> DataFrame:
    """Pairs of packages whose descriptions share at least ``threshold`` of their word sets
    (Jaccard)."""
    rows = pk.clean_rows(_cleaned(Tables(spark, root)))
    docs = rows.filter((F.col("field") == "dc_description") & (F.col("kind") == "string")).select(
        "bucket", "key", F.col("value").alias("text"))
    return similar_pairs(docs, threshold)


def _labelled(t: Tables) -> tuple[DataFrame, list[str]]:
    """Well-formed packages with tokens of title, description and subjects, and label: the
    media type their dc_type maps to through the crosswalk, or null."""
    cw = Crosswalk.from_table(t.crosswalk)
    if TYPE_FIELD not in cw.maps:
        raise ValueError("the crosswalk maps no dc_type values")
    _, table = cw.maps[TYPE_FIELD]
    mapping = F.create_map(*[F.lit(x) for kv in sorted(table.items()) for x in kv])
    clean = F.col("clean")
    dtype = field_entry(clean, TYPE_FIELD)
    subjects = field_entry(clean, "dc_subject")
    label = F.when(dtype["kind"] == "string", F.try_element_at(mapping, dtype["value"]))
    docs = _cleaned(t).select(
        "bucket", "key", label.alias("label"),
        nb.tokens(field_entry(clean, "dc_title")["value"], field_entry(clean, "dc_description")["value"],
                  F.array_join(F.coalesce(subjects["items"], F.array(subjects["value"])), " ")).alias("tokens"))
    return docs, sorted(set(table.values()))


def _holdout(df: DataFrame) -> F.Column:
    return F.pmod(F.xxhash64("bucket", "key"), F.lit(5)) == 0


def infer_mediatype(spark: SparkSession, root: str) -> DataFrame:
    """A predicted media type, with confidence, for packages whose type is missing or
    unmapped, from title, description and subjects."""
    docs, labels = _labelled(Tables(spark, root))
    docs = materialize(docs)  # read by fitting and by prediction: parse once
    model, priors = nb.fit(docs.filter(F.col("label").isNotNull()))
    targets = docs.filter(F.col("label").isNull())
    return nb.predict(targets, ["bucket", "key"], model, priors, labels).select(
        "bucket", "key", F.col("label").alias("mediatype"), "confidence")


def mediatype_holdout_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy on a held-out fifth of the labelled packages (chosen by a hash of
    (bucket, key)) next to that of always predicting the most frequent training label."""
    docs, labels = _labelled(Tables(spark, root))
    known = materialize(docs.filter(F.col("label").isNotNull()))
    train, test = known.filter(~_holdout(known)), known.filter(_holdout(known))
    model, priors = nb.fit(train)
    pred = nb.predict(test, ["bucket", "key"], model, priors, labels).withColumnRenamed("label", "predicted")
    majority = train.groupBy("label").count().orderBy(F.col("count").desc(), "label").limit(1).select(
        "label").scalar()
    scored = test.join(pred, ["bucket", "key"])
    return scored.agg(
        F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg((F.col("label") == majority).cast("double")).alias("baseline"),
        F.count(F.lit(1)).alias("held_out"),
    )
