"""Translation rules of a caller, rules that share a target, and the preview of a changed crosswalk."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from dropdrain.operators import packages as pk
from dropdrain.operators.metadata import Crosswalk, Transform, translation_changes, with_translation
from dropdrain.plans import metadata
from dropdrain.sources.tables import SCHEMAS

RULES = [
    ("dc_title", "title", "rename", None, None), ("dc_type", "mediatype", "map", "text", "texts"),
    ("aa", "note", "rename", None, None), ("zz", "note", "rename", None, None), ("oclc", "ocld-id", "scheme", None, None),
]


def _cleaned(spark, *bodies):
    at = datetime(2026, 1, 1)
    rows = [("b", f"k{n}.xml", f"<r>{body}</r>".encode(), at, None) for n, body in enumerate(bodies)]
    return pk.with_clean(pk.shred_packages(spark.createDataFrame(rows, SCHEMAS["sip_packages"])))


def _crosswalk(spark, *transforms, rules=RULES):
    return Crosswalk.from_table(spark.createDataFrame(rules, SCHEMAS["crosswalk"]), transforms)


def _translate(spark, crosswalk, body):
    row = with_translation(_cleaned(spark, body), crosswalk).first()
    return row.reject_reason or {e.field: (e.kind, e.value) for e in row.translated}


def test_greatest_source_field_wins_whatever_the_order(spark):
    crosswalk = _crosswalk(spark)
    assert _translate(spark, crosswalk, "<zz>a</zz><aa>b</aa>") == {"note": ("string", "a")}
    assert _translate(spark, crosswalk, "<aa>b</aa><zz>a</zz>") == {"note": ("string", "a")}


def test_caller_rules(spark):
    short = Transform("dc_title", "short_title", lambda e: F.substring_index(e["value"], ":", 1))
    plain = Transform("flag", "portion", lambda e: F.when(e["kind"] == "bool", e["value"]), kind="bool")
    crosswalk = _crosswalk(spark, short, plain)
    assert crosswalk.mapped_fields() == ["aa", "dc_title", "dc_type", "flag", "zz"]
    assert _translate(spark, crosswalk, "<dc_title>A: b</dc_title><flag>TRUE</flag>") == {
        "title": ("string", "A: b"), "short_title": ("string", "A"), "portion": ("bool", "true")}
    # Nothing, or an empty text, gives no field and rejects nothing.
    assert _translate(spark, crosswalk, "<dc_title>:x</dc_title><flag>no</flag>") == {"title": ("string", ":x")}


def test_map_wins_over_function_for_the_same_fields(spark):
    upper = Transform("dc_type", "mediatype", lambda e: F.upper(e["value"]))
    assert _translate(spark, _crosswalk(spark, upper), "<dc_type>text</dc_type>") == {"mediatype": ("string", "texts")}
    assert _translate(spark, _crosswalk(spark, upper), "<dc_type>TEXT</dc_type>") == "unknown_type"
    unmapped = [r for r in RULES if r[2] != "map"]
    assert _translate(spark, _crosswalk(spark, upper, rules=unmapped), "<dc_type>text</dc_type>") == {"mediatype": ("string", "TEXT")}


def test_preview_of_changes(spark):
    crosswalk = _crosswalk(spark)
    changed = metadata.case_insensitive_types(crosswalk)
    assert crosswalk == _crosswalk(spark)  # the crosswalk in use stays as it is
    bodies = ["<dc_title>same</dc_title><dc_type>text</dc_type>", "<dc_title>t</dc_title><dc_type>Text</dc_type>",
              "<dc_identifier>oclc:9</dc_identifier>", "<dc_title>t</dc_title><dc_type>other</dc_type>", "<dc_identifier>TRUE</dc_identifier>"]
    found = {tuple(r)[1:] for r in translation_changes(_cleaned(spark, *bodies), crosswalk, changed).collect()}
    assert found == {
        ("k1.xml", "title", None, None, "string", "t"), ("k1.xml", "mediatype", None, None, "string", "texts"),
        ("k2.xml", "ocld-id", "list", '["9"]', None, None), ("k2.xml", "oclc-id", None, None, "list", '["9"]'),
        ("k3.xml", "title", None, None, "string", "t")}


def test_preview_equals_comparing_two_translations(spark, sf001):
    found = {(r.bucket, r.key, r.field): (r.old_kind, r.old_value) for r in metadata.crosswalk_change_preview(spark, sf001).collect()}
    current = {(r.bucket, r.key, r.field): (r.kind, r.value) for r in metadata.translate_metadata(spark, sf001).filter("field is not null").collect()}
    assert found and all(current.get(k, (None, None)) == old for k, old in found.items())
