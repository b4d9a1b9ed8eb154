"""Hand-worked cases of the key, XML, translation, level, completion and pause rules.

All rows are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from dropdrain.functions.xml_shred import shred
from dropdrain.operators import objects as ob
from dropdrain.operators import packages as pk
from dropdrain.operators import receipts as rc
from dropdrain.operators.metadata import Crosswalk, level_of, with_translation
from dropdrain.sources.tables import SCHEMAS

T0 = datetime(2026, 4, 1)


def _objects(spark, bucket, keys):
    return spark.createDataFrame([(bucket, k, 1, T0) for k in keys], "bucket string, key string, size bigint, modified timestamp")


@pytest.mark.parametrize("key,directory,sid,role", [
    ("a.xml", "", "a", "package"), ("a.zip", "", "a", "data_file"), ("a.XML", "", "a", "data_file"),
    ("a.tar.gz", "", "a.tar", "data_file"), ("a.", "", "a.", "data_file"), (".xml", "", "", "package"),
    ("held/a.xml", "held/", "held/a", "package"), ("dir/", "dir/", "dir/", "data_file"),
    ("v1.0/readme", "v1.0/", "v1", "data_file"), ("ü ñ.xml", "", "ü ñ", "package"),
])
def test_classify(spark, key, directory, sid, role):
    r = ob.classify_objects(_objects(spark, "b", [key])).collect()[0]
    assert (r.directory, r.sid, r.role) == (directory, sid, role)


def test_pairing_law_and_winner(spark):
    objs = _objects(spark, "b", ["a.xml", "a.zip", "a.pdf", "a.zip", "b.zip", "c.xml", "held/a.xml"])
    root = ob.classify_objects(ob.filter_prefix(objs, ""))
    pairs = {r.sid: (r.package, r.data_file, r.n_parts) for r in ob.pair_submissions(root).collect()}
    assert pairs == {"a": ("a.xml", "a.pdf", 2), "b": (None, "b.zip", 1), "c": ("c.xml", None, 1)}
    dups = [(r.key, r.winner) for r in ob.find_duplicates(root).collect()]
    assert dups == [("a.zip", "a.pdf")]
    winners = {k for p in pairs.values() for k in p[:2] if k}
    assert winners | {k for k, _ in dups} == {"a.xml", "a.zip", "a.pdf", "b.zip", "c.xml"}


@pytest.mark.parametrize("prefix,kept", [
    ("", ["a.xml"]), ("held", ["held/a.xml"]), ("held/", ["held/a.xml"]), (None, ["a.xml", "held/a.xml", "held/x/a.xml"]),
])
def test_filter_prefix(spark, prefix, kept):
    objs = _objects(spark, "b", ["a.xml", "held/a.xml", "held/x/a.xml"])
    assert sorted(r.key for r in ob.filter_prefix(objs, prefix).collect()) == kept


def test_pause_markers(spark):
    queues = spark.createDataFrame([
        ("q-prod", "ia", "production", "ctl", "control/paused-ia-production", "control/active-ia-production"),
        ("q-stag", "ia", "staging", "ctl", "control/paused-ia-staging", "control/active-ia-staging"),
        ("q-other", "ht", "staging", "ctl", "control/paused-ht-staging", "control/active-ht-staging")],
        SCHEMAS["queues"])
    listing = _objects(spark, "ctl", ["control/paused-ia-staging.bak", "control/active-ia-production",
                                      "control/paused-ht-staging-unrelated"]).unionByName(
        _objects(spark, "q-prod", ["a.xml"])).unionByName(_objects(spark, "q-stag", ["b.xml"]))
    state = {r.bucket: r.paused for r in ob.queue_pause_state(listing, queues).collect()}
    assert state == {"q-prod": False, "q-stag": True, "q-other": True}
    assert [r.bucket for r in ob.skip_paused(ob.queue_objects(listing, queues), queues, listing).collect()] == ["q-prod"]


@pytest.mark.parametrize("body,expected", [
    (b'<r><d:t xmlns:d="urn:d" lang="en"> A </d:t></r>', [("t", "string", " A ")]),
    (b"<r><n>007</n><z>0</z></r>", [("n", "string", "007"), ("z", "string", "0")]),
    (b"<r><a>TRUE</a><b>False</b><c> true</c></r>", [("a", "bool", "true"), ("b", "bool", "false"), ("c", "string", " true")]),
    (b"<r><a/><b><v/></b><c> </c></r>", [("a", "blank", None), ("b", "blank", None), ("c", "string", " ")]),
    (b"<r><a>lost<v>x</v><v/></a></r>", [("a", "list", '["x"]')]),
    (b"<r><a><v>true</v><g><v>y</v></g></a></r>", [("a", "list", '[true,["y"]]')]),
    (b"<r><k>1</k><k>2</k><k/></r>", [("k", "string", "1"), ("k", "string", "2"), ("k", "blank", None)]),
    (b"<r><a>&amp; &lt;x&gt; \xc3\xa9</a></r>", [("a", "string", "& <x> é")]),
    ('<?xml version="1.0" encoding="ISO-8859-1"?><r><a>caf\xe9</a></r>'.encode("latin-1"), [("a", "string", "café")]),
])
def test_shred(body, expected):
    assert [(f, k, v) for _, f, k, v, _ in shred(body)] == expected


@pytest.mark.parametrize("body", [
    b"<r><a>", b'<?xml version="1.0"?><!DOCTYPE r [<!ENTITY x "y">]><r><a>&x;</a></r>', b"<r><a>\xff</a></r>",
    b"<r><p:a>1</p:a></r>", b"", b"not xml",
])
def test_shred_malformed(body):
    assert shred(body) is None


def _packages(spark, bodies):
    rows = [Row(bucket="b", key=f"k{i}.xml", content=b, fetched_at=T0, fetch_error=None) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, SCHEMAS["sip_packages"])


def _xml(fields):
    return ("<r>" + "".join(fields) + "</r>").encode()


CROSSWALK = [
    ("dc_title", "title", "rename", None, None), ("dc_type", "mediatype", "map", "text", "texts"),
    ("dc_type", "mediatype", "map", "sound", "audio"), ("rem_complete", "portion", "not_true", None, None),
    ("sub_repositoryRecordId", "identifier", "rename", None, None), ("oclc", "ocld-id", "scheme", None, None),
    ("isbn", "isbn", "scheme", None, None),
]


@pytest.mark.parametrize("fields,expected", [
    (["<dc_title>T</dc_title>", "<other>x</other>"], {"title": ("string", "T")}),
    (["<dc_type>sound</dc_type>"], {"mediatype": ("string", "audio")}),
    (["<dc_type>Text</dc_type>"], "unknown_type"),
    (["<dc_type><v>text</v></dc_type>"], "unknown_type"),
    (["<rem_complete>TRUE</rem_complete>"], {"portion": ("bool", "false")}),
    (["<rem_complete>false</rem_complete>"], {"portion": ("bool", "true")}),
    (["<rem_complete>yes</rem_complete>"], {"portion": ("bool", "true")}),
    (["<rem_complete><v>true</v></rem_complete>"], {"portion": ("bool", "true")}),
    ([], {}),
    (["<dc_identifier><v>isbn:2</v><v>doi:a:b</v><v>isbn:1</v><v>isbn:2</v></dc_identifier>"],
     {"isbn": ("list", '["2","1","2"]'), "doi": ("list", '["a:b"]')}),
    (["<dc_identifier>oclc:9</dc_identifier>"], {"ocld-id": ("list", '["9"]')}),
    (["<dc_identifier>bare</dc_identifier>"], {"bare": ("list", '[""]')}),
    (["<dc_identifier>title:x</dc_identifier>", "<dc_title>T</dc_title>"], {"title": ("string", "T")}),
    (["<dc_identifier>FALSE</dc_identifier>"], "bad_identifier"),
    (["<dc_identifier><v>isbn:1</v><v><v>x</v></v></dc_identifier>", "<dc_type>Text</dc_type>"], "bad_identifier"),
])
def test_translate(spark, fields, expected):
    cw = Crosswalk.from_table(spark.createDataFrame(CROSSWALK, SCHEMAS["crosswalk"]))
    described = with_translation(pk.with_clean(pk.shred_packages(pk.latest_packages(_packages(spark, [_xml(fields)])))), cw)
    r = described.collect()[0]
    if isinstance(expected, str):
        assert r.reject_reason == expected
    else:
        assert r.reject_reason is None
        assert {e.field: (e.kind, e.value) for e in r.translated} == expected


def test_levels(spark):
    titles = ["title", "identifier", "isbn", "mediatype"]
    df = spark.createDataFrame([(f,) for f in ["title", "identifier", "isbn", "contributor", "portion", "volume", "doi",
                                               "ocld-id"]], "field string")
    got = {r.field: r.level for r in df.select("field", level_of(F.col("field"), titles).alias("level")).collect()}
    assert got == {"title": "title", "identifier": "title", "isbn": "title", "contributor": "file",
                   "portion": "file", "volume": "file", "doi": "file", "ocld-id": "file"}


@pytest.mark.parametrize("oks,completed", [([True], True), ([None], True), ([], False), ([True, False], False),
                                           ([None, None], True)])
def test_completion(spark, oks, completed):
    rows = [("r1", "b", "s", "i", "f", part, ok, 200, None, T0) for part, ok in enumerate(oks)]
    if not rows:
        rows = [("r1", "b", "s", "i", "f", None, None, None, None, T0)]
    df = spark.createDataFrame(rows, SCHEMAS["upload_receipts"])
    r = rc.completion_for_run(df, "r1").collect()[0]
    assert r.completed is completed
