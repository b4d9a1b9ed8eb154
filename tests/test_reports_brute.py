"""Report, catalog and event jobs equal plain-Python statements of their rules."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import timezone

import pytest

from dropdrain.plans import analysis, events, listing, metadata, tables
from tests import brute


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _utc(ts):
    return ts.astimezone(timezone.utc).replace(tzinfo=None) if ts is not None and ts.tzinfo else ts


def _items(root):
    return brute.rows(root, "catalog_items")


def _values(meta, key):
    v = (meta or {}).get(key)
    if not v:
        return []
    if v["kind"] == "list":
        return list(v["items"] or [])
    return [v["text"]] if v["text"] is not None else []


def test_pause_intervals(spark, root):
    queues = brute.rows(root, "queues")
    seen, evs = set(), []
    for e in brute.rows(root, "object_events"):
        if e["event_id"] not in seen:
            seen.add(e["event_id"])
            evs.append(e)
    expected = Counter()
    for q in queues:
        marks = [e for e in evs if e["bucket"] == q["control_bucket"] and e["key"].startswith(q["pause_key"])]
        state, count, start = {}, 0, None
        changes = []
        for e in sorted(marks, key=lambda e: (e["key"], e["sequencer"])):
            before = state.get(e["key"], False)
            after = e["event_name"].startswith("ObjectCreated")
            state[e["key"]] = after
            changes.append((e["event_time"], e["sequencer"], e["key"], int(after) - int(before)))
        for t, _, _, delta in sorted(changes):
            new = count + delta
            if count == 0 and new > 0:
                start = t
            if count > 0 and new == 0:
                expected[(q["bucket"], _utc(start), _utc(t))] += 1
                start = None
            count = new
        if start is not None:
            expected[(q["bucket"], _utc(start), None)] += 1
    got = Counter((b, _utc(f), _utc(u)) for b, f, u in catalog_rows(events.pause_intervals(spark, root)))
    assert got == expected


def catalog_rows(df):
    return [tuple(r) for r in df.collect()]


def test_completion_latency(spark, root):
    arrive = {}
    for e in brute.rows(root, "object_events"):
        if e["event_name"].startswith("ObjectCreated") and "/" not in e["key"]:
            k = (e["bucket"], brute.sid_of(e["key"]))
            arrive[k] = min(arrive.get(k, e["event_time"]), e["event_time"])
    runs = defaultdict(list)
    for r in {tuple(sorted(x.items())) for x in brute.rows(root, "upload_receipts")}:
        r = dict(r)
        runs[(r["bucket"], r["sid"], r["run_id"])].append(r)
    done = {}
    for (b, s, run), rs in runs.items():
        if any(r["part"] is not None for r in rs) and not any(r["ok"] is False for r in rs):
            if (b, s) not in done or run < done[(b, s)][0]:
                done[(b, s)] = (run, min(r["responded_at"] for r in rs))
    waits = defaultdict(list)
    for k, (_, t) in done.items():
        if k in arrive:
            waits[k[0]].append((t - arrive[k]).total_seconds() / 3600)
    got = {r.bucket: (r.completed, r.median_hours, r.max_hours) for r in events.completion_latency(spark, root).collect()}
    assert set(got) == set(waits)
    for b, w in waits.items():
        w.sort()
        n, med, top = got[b]
        assert n == len(w)
        assert med == w[(len(w) - 1) // 2]
        assert top == w[-1]


def test_package_encoding_audit(spark, root):
    import re
    expected = Counter()
    for (b, k), (content, _) in brute.latest_packages(root).items():
        if content is None:
            continue
        m = re.match(rb"^(?:\xef\xbb\xbf)?<\?xml[^>]*?encoding\s*=\s*[\"']([A-Za-z0-9._:-]+)[\"']", content)
        declared = m.group(1).decode().upper() if m else "UTF-8"
        try:
            content.decode(declared)
            ok = True
        except (UnicodeDecodeError, LookupError):
            ok = False
        expected[(b, k, declared, ok, any(x > 127 for x in content), len(content))] += 1
    assert _rows(metadata.package_encoding_audit(spark, root)) == expected


def test_near_duplicates_against_all_pairs(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    docs = []
    for (b, k), d in brute.described(root).items():
        meta = d.get("meta") or {}
        if "dc_description" in meta and meta["dc_description"][0] == "string":
            words = frozenset(w.lower() for w in meta["dc_description"][1].split())
            if words:
                docs.append(((b, k), words))
    truth = set()
    for i in range(len(docs)):
        for j in range(i + 1, len(docs)):
            (a, wa), (c, wc) = docs[i], docs[j]
            if len(wa & wc) / len(wa | wc) >= 0.8:
                lo, hi = sorted([a, c])
                truth.add(lo + hi)
    got = {tuple(r[:4]): r[4] for r in analysis.near_duplicate_descriptions(spark, root).collect()}
    assert all(s >= 0.8 for s in got.values())
    assert len(truth & set(got)) >= 0.95 * len(truth)
    assert set(got) <= truth


def test_mediatype_model_beats_majority(spark, data_dir):
    r = analysis.mediatype_holdout_accuracy(spark, f"{data_dir}/sf0.01").collect()[0]
    assert r.held_out > 0 and r.accuracy > r.baseline


def test_review_sample_is_exact_and_repeatable(spark, root):
    pairs = Counter(b for (b, _s) in brute.pairs(root))
    a = listing.review_sample(spark, root, k=5, seed=7).collect()
    b = listing.review_sample(spark, root, k=5, seed=7).collect()
    assert sorted(a) == sorted(b)
    per = Counter(r.bucket for r in a)
    assert per == Counter({k: min(5, n) for k, n in pairs.items()})
    assert len({(r.bucket, r.sid) for r in a}) == len(a)


def test_update_title_metadata(spark, root):
    import json
    titles = brute.title_fields(root)
    current = {}
    for it in _items(root):
        for f, v in dict(it["metadata"] or {}).items():
            if v["kind"] != "list":
                value = v["text"]
            elif v["items"] is None:
                value = None
            else:
                value = json.dumps(v["items"], ensure_ascii=False, separators=(",", ":"))
            current[(it["identifier"], f)] = (v["kind"], value)
    best = {}
    drained = brute.drain(root)
    for (b, s), (reason, ident, p, t) in brute.validate(root).items():
        if drained[(b, s)][2] != "completed":
            continue
        for f, kv in t.items():
            if f in titles:
                k = (ident, f)
                if k not in best or (b, s) > best[k][0]:
                    best[k] = ((b, s), kv)
    for k, (_, kv) in best.items():
        current[k] = kv
    expected = Counter((i, f, kind, v) for (i, f), (kind, v) in current.items())
    assert _rows(tables.update_title_metadata(spark, root)) == expected
