"""Plain-Python statements of the package and drain rules, for checking the Spark jobs
on small tables. Written from the rules directly, with a different XML parser
(minidom), and deliberately simple: every table is read whole into memory."""

from __future__ import annotations

import json
import re
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pyarrow.parquet as pq

RUN = "r20260501T06"


def rows(root: str, name: str) -> list[dict]:
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def latest_packages(root: str) -> dict:
    """(bucket, key) -> (content or None, error or None)."""
    groups: dict = {}
    for r in rows(root, "sip_packages"):
        groups.setdefault((r["bucket"], r["key"]), []).append(r)
    out = {}
    for k, rs in groups.items():
        good = [r for r in rs if r["content"] is not None]
        if good:
            best = max(good, key=lambda r: (r["fetched_at"], r["content"]))
            out[k] = (best["content"], None)
        else:
            last = max(rs, key=lambda r: (r["fetched_at"], r["fetch_error"] is not None, r["fetch_error"] or ""))
            out[k] = (None, last["fetch_error"])
    return out


def _value(node):
    kids = [c for c in node.childNodes if c.nodeType == c.ELEMENT_NODE]
    if kids:
        vals = [_value(c) for c in kids]
        return [v for v in vals if v is not None and v != []]
    text = "".join(c.data for c in node.childNodes if c.nodeType in (c.TEXT_NODE, c.CDATA_SECTION_NODE))
    if text == "":
        return None
    if text.casefold() in ("true", "false"):
        return text.casefold() == "true"
    return text


def compact(v) -> str:
    return json.dumps(v, ensure_ascii=False, separators=(",", ":"))


def parse(content: bytes):
    """[(pos, field, kind, value, plain_list)] or None when malformed."""
    try:
        doc = minidom.parseString(content)
    except (ExpatError, ValueError, LookupError):
        return None
    if doc.doctype is not None:
        return None
    out = []
    kids = [c for c in doc.documentElement.childNodes if c.nodeType == c.ELEMENT_NODE]
    for pos, c in enumerate(kids):
        v = _value(c)
        field = c.localName
        if v is None or v == []:
            out.append((pos, field, "blank", None, None))
        elif isinstance(v, bool):
            out.append((pos, field, "bool", "true" if v else "false", None))
        elif isinstance(v, list):
            out.append((pos, field, "list", compact(v), v if all(isinstance(x, str) for x in v) else None))
        else:
            out.append((pos, field, "string", v, None))
    return out


def clean(entries):
    """field -> (kind, value, plain_list), last non-blank value per field."""
    out = {}
    for pos, field, kind, value, plain in entries:
        if kind != "blank":
            out[field] = (kind, value, plain)
    return out


def crosswalk(root: str):
    cw = {"rename": [], "map": {}, "not_true": [], "scheme": {}}
    for r in rows(root, "crosswalk"):
        if r["rule"] == "map":
            cw["map"].setdefault(r["source_field"], (r["target_field"], {}))[1][r["source_value"]] = r["target_value"]
        elif r["rule"] == "scheme":
            cw["scheme"][r["source_field"]] = r["target_field"]
        else:
            cw[r["rule"]].append((r["source_field"], r["target_field"]))
    return cw


def identifiers(meta, cw):
    """[(scheme, pos, value)] or 'bad_identifier'."""
    if "dc_identifier" not in meta:
        return []
    kind, value, plain = meta["dc_identifier"]
    if kind == "string":
        entries = [value]
    elif kind == "list" and plain is not None:
        entries = plain
    else:
        return "bad_identifier"
    out, seen = [], {}
    for e in entries:
        scheme, _, rest = e.partition(":")
        scheme = cw["scheme"].get(scheme, scheme)
        out.append((scheme, seen.get(scheme, 0), rest))
        seen[scheme] = seen.get(scheme, 0) + 1
    return out


def translate(meta, cw):
    """{field: (kind, value)} or a reject reason."""
    ids = identifiers(meta, cw)
    if ids == "bad_identifier":
        return "bad_identifier"
    result = {}
    for scheme, _, v in ids:
        result.setdefault(scheme, []).append(v)
    result = {k: ("list", compact(v)) for k, v in result.items()}
    produced = {}  # target -> (source field and value, which decide, and the result)
    rules = [(s, t, "rename", None) for s, t in cw["rename"]]
    rules += [(s, t, "map", table) for s, (t, table) in cw["map"].items()]
    rules += [(s, t, "not_true", None) for s, t in cw["not_true"]]
    for src, target, rule, table in rules:
        if src not in meta:
            continue
        kind, value, _ = meta[src]
        if rule == "rename":
            out = (kind, value)
        elif rule == "map":
            if kind != "string" or value not in table:
                return "unknown_type"
            out = ("string", table[value])
        else:
            out = ("bool", "false" if (kind == "bool" and value == "true") else "true")
        rank = (src.encode(), out[1].encode())
        if target not in produced or produced[target][0] < rank:
            produced[target] = (rank, out)
    for target, (_, out) in produced.items():
        result[target] = out
    return result


def described(root: str):
    """(bucket, key) -> dict(content, error, entries, meta, translated-or-reason)."""
    cw = crosswalk(root)
    out = {}
    for k, (content, err) in latest_packages(root).items():
        d = {"content": content, "fetch_error": err}
        if content is not None:
            entries = parse(content)
            d["entries"] = entries
            if entries is not None:
                d["meta"] = clean(entries)
                d["translated"] = translate(d["meta"], cw)
        out[k] = d
    return out


def sid_of(key: str) -> str:
    return re.sub(r"\.[^.]+\Z", "", key, flags=re.S)


def pairs(root: str):
    queue_buckets = {r["bucket"] for r in rows(root, "queues")}
    objs = {}
    for r in rows(root, "drop_objects"):
        if r["bucket"] in queue_buckets and "/" not in r["key"]:
            objs[(r["bucket"], r["key"])] = r["size"]
    groups: dict = {}
    for (b, k), size in objs.items():
        role = "package" if k.endswith(".xml") else "data_file"
        groups.setdefault((b, sid_of(k)), {}).setdefault(role, []).append((k.encode(), k, size))
    out = {}
    for (b, sid), roles in groups.items():
        p = min(roles["package"]) if "package" in roles else None
        d = min(roles["data_file"]) if "data_file" in roles else None
        out[(b, sid)] = {"package": p[1] if p else None, "package_size": p[2] if p else None,
                         "data_file": d[1] if d else None, "data_size": d[2] if d else None}
    return out


def paused(root: str) -> set:
    objs = [(r["bucket"], r["key"]) for r in rows(root, "drop_objects")]
    return {q["bucket"] for q in rows(root, "queues")
            if any(b == q["control_bucket"] and k.startswith(q["pause_key"]) for b, k in objs)}


def validate(root: str):
    """(bucket, sid) -> (reason, identifier, pair, translated)."""
    desc = described(root)
    out = {}
    for (b, sid), p in pairs(root).items():
        d = desc.get((b, p["package"])) if p["package"] else None
        t = d.get("translated") if d else None
        ident = t.get("identifier") if isinstance(t, dict) else None
        if p["package"] is None:
            reason = "missing_package"
        elif d is None or d["content"] is None:
            reason = "read_error"
        elif d["entries"] is None:
            reason = "malformed_xml"
        elif isinstance(t, str):
            reason = t
        elif ident is None or ident == ("bool", "false"):
            reason = "missing_target"
        elif ident[0] in ("bool", "list") or "/" in ident[1] or ident[1] in (".", ".."):
            reason = "bad_target"
        elif p["data_file"] is None:
            reason = "missing_data_file"
        else:
            reason = None
        out[(b, sid)] = (reason, ident[1] if reason is None else None, p, t)
    return out


def title_fields(root: str) -> set:
    return {r["field"] for r in rows(root, "archive_fields") if r["level"] == "title"}


def file_metadata(t: dict, name: str, titles: set) -> str:
    fields = {k: v for k, v in t.items() if k not in titles and k != "name"}
    fields["name"] = ("string", name)
    parts = []
    for k in sorted(fields, key=lambda s: s.encode()):
        kind, v = fields[k]
        parts.append(compact(k) + ":" + (compact(v) if kind == "string" else v))
    return "{" + ",".join(parts) + "}"


def drain(root: str, run: str = RUN):
    """(bucket, sid) -> (package, data_file, outcome, identifier, name)."""
    stopped = paused(root)
    receipts: dict = {}
    for r in rows(root, "upload_receipts"):
        if r["run_id"] == run:
            receipts.setdefault((r["bucket"], r["sid"]), []).append(r)
    out = {}
    for (b, sid), (reason, ident, p, t) in validate(root).items():
        if b in stopped:
            outcome = "paused"
        elif reason:
            outcome = reason
        else:
            rs = receipts.get((b, sid), [])
            ok = any(r["part"] is not None for r in rs) and not any(r["ok"] is False for r in rs)
            outcome = "completed" if ok else "delivery_failed"
        reached = outcome in ("completed", "delivery_failed")
        name = f"{ident}_sub_{p['data_file']}" if reached else None
        out[(b, sid)] = (p["package"], p["data_file"], outcome, ident if reached else None, name)
    return out
