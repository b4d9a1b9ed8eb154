"""Shredding of one XML package into typed top-level entries.

This is the only per-record Python in the metadata path: Spark has no schema-free XML
reader that keeps text exactly (``from_xml`` trims text, turns '007' into 7 and needs
a schema). The helper runs inside Arrow batches on the executors.

Rules: the root tag is ignored and each direct child is one entry, in document order.
Namespaces are stripped from tag names and attributes are ignored. A childless
element is 'bool' when its text case-folds to 'true' or 'false', else 'string' with
its exact untrimmed text, or 'blank' when it has no text. An element with children is
'list': the compact JSON array of its children's non-blank values, recursively (its
own text is lost); an empty array is 'blank'. Content that is not well-formed in its
declared encoding, or that declares a document type, is malformed.
"""

from __future__ import annotations

import codecs
import json
import re
from xml.parsers import expat

import pyarrow as pa

MALFORMED = "malformed_xml"

ENTRY_TYPE = pa.struct([
    ("pos", pa.int32()),
    ("field", pa.string()),
    ("kind", pa.string()),
    ("value", pa.string()),
    ("items", pa.list_(pa.string())),
])


class _Reject(Exception):
    pass


def _refuse_doctype(*_args):
    raise _Reject("document type declaration")


def compact_json(value) -> str:
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))


def _leaf_value(text: str):
    """The value of a childless element: True/False, its text, or None when blank."""
    if text == "":
        return None
    folded = text.casefold()
    if folded == "true":
        return True
    if folded == "false":
        return False
    return text


_DECLARATION = re.compile(rb"^(?:\xef\xbb\xbf)?<\?xml[^>]*?encoding\s*=\s*[\"']([A-Za-z0-9._:-]+)")
# Encodings that the XML parser reads by itself.
_PARSED = {"utf-8", "utf-16", "iso8859-1", "ascii"}


def _decoded(content: bytes) -> bytes | str:
    """``content``, decoded first when its declared encoding is one the parser doesn't know."""
    declared = _DECLARATION.match(content)
    codec = codecs.lookup(declared[1].decode()).name if declared else "utf-8"
    return content if codec in _PARSED else content.decode(codec)


def shred(content: bytes):
    """Entries ``(pos, field, kind, value, items)`` of the root's children, or None when
    the content is malformed. ``items`` holds the elements of a list of plain strings."""
    parser = expat.ParserCreate(namespace_separator=" ")
    parser.StartDoctypeDeclHandler = _refuse_doctype
    # Each open element: [text parts, has children, where its JSON starts, values written, plain strings].
    stack: list[list] = []
    # The JSON of the open top-level list, in pieces, so that depth costs neither recursion nor copies.
    pieces: list[str] = []
    out: list[tuple] = []

    def start(_name, _attrs):
        if stack:
            stack[-1][1] = True
        stack.append([[], False, len(pieces), 0, []])
        pieces.append("[")

    def end(name):
        texts, has_children, at, written, strings = stack.pop()
        leaf = None if has_children else _leaf_value("".join(texts))
        blank = not written if has_children else leaf is None
        if len(stack) == 1:
            field, pos = name.rsplit(" ", 1)[-1], len(out)
            if blank:
                out.append((pos, field, "blank", None, None))
            elif has_children:
                flat = strings if len(strings) == written else None
                out.append((pos, field, "list", "".join(pieces[at:]) + "]", flat))
            elif isinstance(leaf, bool):
                out.append((pos, field, "bool", "true" if leaf else "false", None))
            else:
                out.append((pos, field, "string", leaf, None))
        if blank or len(stack) <= 1:
            del pieces[at:]
            return
        parent = stack[-1]
        comma = "," if parent[3] else ""
        parent[3] += 1
        if has_children:
            pieces[at] = comma + "["
            pieces.append("]")
        else:
            pieces[at] = comma + compact_json(leaf)
            if isinstance(leaf, str):
                parent[4].append(leaf)

    def data(text):
        stack[-1][0].append(text)

    parser.StartElementHandler = start
    parser.EndElementHandler = end
    parser.CharacterDataHandler = data
    parser.buffer_text = True
    try:
        parser.Parse(_decoded(content), True)
    except (expat.ExpatError, _Reject, ValueError, LookupError):
        return None
    return out


def entries_array(parsed: list) -> pa.Array:
    """Arrow ``list<entry>`` from per-package entry lists (None for no entries), built
    column by column: flat child arrays plus list offsets, no per-entry objects."""
    offsets, mask = [0], []
    cols: list[list] = [[] for _ in ENTRY_TYPE.names]
    for rows in parsed:
        mask.append(rows is None)
        for r in rows or ():
            for col, v in zip(cols, r):
                col.append(v)
        offsets.append(len(cols[0]))
    children = [pa.array(col, type=ENTRY_TYPE.field(i).type) for i, col in enumerate(cols)]
    struct = pa.StructArray.from_arrays(children, fields=list(ENTRY_TYPE))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), struct, mask=pa.array(mask, pa.bool_()))


def shred_batches(batches):
    """``mapInArrow`` body: batches holding a ``content`` column become batches with every
    other column passed through plus ``has_content``, ``entries`` and ``error``
    ('malformed_xml' or null). Rows without content keep null entries."""
    for batch in batches:
        contents = batch.column("content").to_pylist()
        parsed = [None if content is None else shred(content) for content in contents]
        errors = [MALFORMED if (c is not None and p is None) else None for c, p in zip(contents, parsed)]
        keep = [n for n in batch.schema.names if n != "content"]
        arrays = [batch.column(n) for n in keep] + [
            pa.array([c is not None for c in contents], type=pa.bool_()),
            entries_array(parsed),
            pa.array(errors, type=pa.string()),
        ]
        yield pa.RecordBatch.from_arrays(arrays, names=keep + ["has_content", "entries", "error"])
