"""Dry-run totals, suggested target items and case folding against plain Python."""

from __future__ import annotations

import unicodedata
from collections import Counter, defaultdict

import pytest
from dropdrain.plans import listing, metadata
from dropdrain.sources.tables import SCHEMAS, Tables


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def _isbn(text):
    return "".join((text or "").replace("-", "").split())


def test_match_missing_targets(spark, root):
    missing = {(r.bucket, r.sid) for r in metadata.validate_submissions(spark, root).collect()
               if r.reject_reason == "missing_target"}
    package = {(r.bucket, r.package): r.sid for r in listing.pair_submissions(spark, root).collect() if r.package}
    wanted = {(r.bucket, package[r.bucket, r.key], _isbn(r.value))
              for r in metadata.extract_identifiers(spark, root).filter("scheme = 'isbn'").collect()
              if (r.bucket, package.get((r.bucket, r.key))) in missing}
    holders = defaultdict(set)
    for r in Tables(spark, root).catalog_items.filter("metadata is not null").collect():
        value = r.metadata.get("isbn")
        for isbn in (value["items"] if value["kind"] == "list" else [value["text"]]) if value else []:
            holders[_isbn(isbn)].add(r.identifier)
    shared = Counter((b, s, i) for b, s, isbn in wanted if isbn for i in holders[isbn])
    candidates = Counter(k[:2] for k in shared)
    expected = {(*k, n, candidates[k[:2]]) for k, n in shared.items()}
    assert {tuple(r) for r in metadata.match_missing_targets(spark, root).collect()} == expected


def _items(spark, rows):
    return spark.createDataFrame([(i, m, None) for i, m in rows], SCHEMAS["catalog_items"])


def _text(value, kind="string"):
    return {"kind": kind, "text": value, "items": None}


def _list(*values):
    return {"kind": "list", "text": None, "items": list(values)}
