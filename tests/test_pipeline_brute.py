"""The package and drain jobs equal plain-Python statements of their rules."""

from __future__ import annotations

from collections import Counter

import pytest

from dropdrain.plans import metadata as md
from tests import brute


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def _spark_rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_parse_packages(spark, root):
    expected = Counter()
    for (b, k), d in brute.described(root).items():
        if d["content"] is None:
            continue
        if d["entries"] is None:
            expected[(b, k, None, None, None, None, "malformed_xml")] += 1
        else:
            for pos, field, kind, value, _ in d["entries"]:
                expected[(b, k, pos, field, kind, value, None)] += 1
    assert _spark_rows(md.parse_packages(spark, root)) == expected


def test_clean_metadata(spark, root):
    expected = Counter()
    for (b, k), d in brute.described(root).items():
        for field, (kind, value, _) in (d.get("meta") or {}).items():
            expected[(b, k, field, kind, value)] += 1
    assert _spark_rows(md.clean_metadata(spark, root)) == expected


def test_extract_identifiers(spark, root):
    cw = brute.crosswalk(root)
    expected = Counter()
    for (b, k), d in brute.described(root).items():
        if d.get("meta") is None:
            continue
        ids = brute.identifiers(d["meta"], cw)
        if ids == "bad_identifier":
            expected[(b, k, None, None, None, "bad_identifier")] += 1
        else:
            for scheme, pos, value in ids:
                expected[(b, k, scheme, pos, value, None)] += 1
    assert _spark_rows(md.extract_identifiers(spark, root)) == expected


def test_translate_and_partition(spark, root):
    titles = brute.title_fields(root)
    expected, parts = Counter(), Counter()
    for (b, k), d in brute.described(root).items():
        t = d.get("translated")
        if t is None:
            continue
        if isinstance(t, str):
            expected[(b, k, None, None, None, t)] += 1
        else:
            for field, (kind, value) in t.items():
                expected[(b, k, field, kind, value, None)] += 1
                parts[(b, k, field, kind, value, "title" if field in titles else "file")] += 1
    assert _spark_rows(md.translate_metadata(spark, root)) == expected
    assert _spark_rows(md.partition_metadata(spark, root)) == parts


def test_validate_and_plan(spark, root):
    v = brute.validate(root)
    expected = Counter((b, s, r, i) for (b, s), (r, i, _, _) in v.items())
    assert _spark_rows(md.validate_submissions(spark, root)) == expected
    titles, stopped = brute.title_fields(root), brute.paused(root)
    plan = Counter()
    for (b, s), (r, i, p, t) in v.items():
        if r is None and b not in stopped:
            name = f"{i}_sub_{p['data_file']}"
            plan[(b, s, i, p["data_file"], p["data_size"], name, brute.file_metadata(t, name, titles))] += 1
    assert _spark_rows(md.plan_uploads(spark, root)) == plan


def test_drain_queues(spark, root):
    expected = Counter((b, s) + v for (b, s), v in brute.drain(root).items())
    assert _spark_rows(md.drain_queues(spark, root)) == expected


def test_read_packages(spark, root):
    latest = brute.latest_packages(root)
    expected = Counter()
    for (b, s), p in brute.pairs(root).items():
        if p["package"] is None:
            continue
        content, err = latest.get((b, p["package"]), (None, "not_fetched"))
        expected[(b, s, p["package"], content, None if content is not None else err)] += 1
    got = Counter(tuple(bytes(x) if isinstance(x, (bytes, bytearray)) else x for x in r)
                  for r in md.read_packages(spark, root).collect())
    assert got == expected
