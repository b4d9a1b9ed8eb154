"""Target checks and the index feed against plain versions."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import pytest

from dropdrain.plans import listing, metadata
from dropdrain.sources.tables import Tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def _isbn(text):
    return re.sub(r"[\s-]+", "", text or "") or None


def _item_isbns(item):
    value = (item.metadata or {}).get("isbn")
    found = (value["items"] or []) if value and value["kind"] == "list" else [value["text"]] if value and value["kind"] == "string" else []
    return {_isbn(x) for x in found} - {None}


def test_verify_targets(spark, root):
    valid = {(r.bucket, r.sid): r.identifier for r in metadata.validate_submissions(spark, root).collect() if r.reject_reason is None}
    package = {(r.bucket, r.package): r.sid for r in listing.pair_submissions(spark, root).collect() if r.package}
    own = defaultdict(set)
    for r in metadata.extract_identifiers(spark, root).filter("scheme = 'isbn'").collect():
        own[r.bucket, package.get((r.bucket, r.key))] |= {_isbn(r.value)} - {None}
    items = defaultdict(set)
    for item in Tables(spark, root).catalog_items.collect():
        items[item.identifier] |= _item_isbns(item)
    holders = defaultdict(set)
    for identifier, isbns in items.items():
        for isbn in isbns:
            holders[isbn].add(identifier)
    expected = set()
    for key, target in valid.items():
        shared = Counter(i for isbn in own[key] for i in holders[isbn])
        best = min(shared, key=lambda i: (-shared[i], i.encode()), default=None)
        finding = ("confirmed" if target in shared else "other_item" if shared else "not_catalogued" if target not in items
                   else "mismatch" if own[key] and items[target] else "unknown")
        expected.add((*key, target, finding, best if finding == "other_item" else None))
    assert {tuple(r) for r in metadata.verify_targets(spark, root).collect()} == expected
