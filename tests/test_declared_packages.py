"""Packages read through a declared schema, next to the schema-free parser. All packages are made up for the tests."""

from __future__ import annotations

import json

import pytest
from pyspark.sql.types import ArrayType, StringType, StructType

from dropdrain.operators import packages as pk
from dropdrain.plans import metadata

SCHEMA = StructType().add("a", StringType()).add("b", ArrayType(StringType()))


def _read(spark, *bodies):
    rows = spark.createDataFrame([("k", str(n), body) for n, body in enumerate(bodies)], "bucket string, key string, content binary")
    return {int(r.key): (r.a, r.b) for r in pk.read_declared(rows, SCHEMA).collect()}


def test_values(spark):
    assert _read(
        spark,
        b"<r><a>007</a><a/><b> x </b></r>", b"<m:r xmlns:m='u'><m:a>TRUE</m:a><b><v>1 &amp; 2</v><v/><v> </v><v><v>n</v><v>False</v></v></b></m:r>",
        "<?xml version='1.0' encoding='ISO-8859-1'?><r><a><v>é</v><v>true</v></a></r>".encode("latin-1"),
        b"<r><a>open</r>", b"<!DOCTYPE r><r><a>x</a></r>", b"<r/>", b"<r><a><v/></a><b>FALSE</b><c>no such column</c></r>", b"\xff\xfe",
    ) == {0: ("007", [" x "]), 1: ("true", ["1 & 2", " ", '["n",false]']), 2: ('["é",true]', None), 5: (None, None), 6: (None, ["false"])}


@pytest.mark.parametrize("body,declared,schema_free", [
    (b"<r><a><i>x</i></a></r>", "<i>x</i>", '["x"]'),  # list elements under a tag that isn't declared
    (b"<r><a><v><v><v>x</v></v></v></a></r>", '[["<v>x</v>"]]', '[[["x"]]]'),  # lists in lists in lists
    (b"<r><a>x</a><A>y</A></r>", "y", "x"),  # tags that differ in case only
    (b"<r><a>x</a></r><r/>", "x", None),  # a second root element
])
def test_differences_from_the_schema_free_parser(spark, body, declared, schema_free):
    assert _read(spark, body)[0][0] == declared
    rows = spark.createDataFrame([("k", "0", body)], "bucket string, key string, content binary")
    found = {r.field: r.value for r in pk.clean_rows(pk.with_clean(pk.shred_packages(rows))).collect()}
    assert found.get("a") == schema_free


def test_equals_the_schema_free_parser_without_python(spark, sf001):
    typed = metadata.typed_packages(spark, sf001)
    assert "Python" not in typed._jdf.queryExecution().toString() and "MapInArrow" not in typed._jdf.queryExecution().toString()
    found = {(r.bucket, r.key): r.asDict() for r in typed.collect()}
    parsed = metadata.parse_packages(spark, sf001).filter("error is null").select("bucket", "key").distinct().collect()
    assert set(found) == {tuple(r) for r in parsed}
    fields = {}
    for r in metadata.clean_metadata(spark, sf001).collect():
        fields.setdefault((r.bucket, r.key), {})[r.field] = (r.kind, r.value)
    for key, row in found.items():
        for f in metadata.PACKAGE_FIELDS:
            kind, value = fields.get(key, {}).get(f.name, (None, None))
            if isinstance(f.dataType, ArrayType) and value is not None:
                members = json.loads(value) if kind == "list" else [value]
                value = [x if isinstance(x, str) else json.dumps(x, ensure_ascii=False, separators=(",", ":")) for x in members]
            assert row[f.name] == value, (key, f.name)
