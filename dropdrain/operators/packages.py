"""Operators over fetched package bodies: choose the fetch, parse, clean, audit.

A package is carried as one row per (bucket, key) with an ``entries`` array of its
top-level fields, so cleaning, identifier extraction and translation are array
expressions on that row and need no shuffle after the one that picks the fetch.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dropdrain.config import MAX_PACKAGE_BYTES
from dropdrain.functions.text import case_fold
from dropdrain.functions.xml_shred import shred_batches

ENTRY = T.StructType([
    T.StructField("pos", T.IntegerType()),
    T.StructField("field", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("items", T.ArrayType(T.StringType())),
])
_LATIN_1 = ("ISO-8859-1", "LATIN-1", "LATIN1", "ISO8859-1")


def latest_packages(sip_packages: DataFrame) -> DataFrame:
    """Per (bucket, key): the non-null content with the latest ``fetched_at`` (ties: the
    greatest bytes) and, when there is none, the ``fetch_error`` of the latest row."""
    has = F.col("content").isNotNull()
    return (
        sip_packages.groupBy("bucket", "key")
        .agg(
            F.max(F.when(has, F.struct("fetched_at", "content"))).alias("best"),
            F.max(F.struct("fetched_at", "fetch_error")).alias("last"),
        )
        .select(
            "bucket", "key",
            F.col("best.content").alias("content"),
            F.when(F.col("best").isNull(), F.col("last.fetch_error")).alias("fetch_error"),
            F.lit(True).alias("fetched"),
        )
    )


#: Packages that a task reads at the same time, and the bytes after which it sends a batch on.
READS_AHEAD = 16
BATCH_BYTES = 16 * 1024 * 1024

_FETCHED = pa.schema([("bucket", pa.string()), ("key", pa.string()), ("content", pa.binary()),
                      ("fetched_at", pa.timestamp("us", tz="UTC")), ("fetch_error", pa.string())])


def read_ahead(items: Iterable, read: Callable, ahead: int) -> Iterator:
    """``read`` of every item, in order, with up to ``ahead`` reads running or waiting to be taken."""
    with ThreadPoolExecutor(ahead) as pool:
        waiting = deque()
        for item in items:
            if len(waiting) == ahead:
                yield waiting.popleft().result()
            waiting.append(pool.submit(read, item))
        while waiting:
            yield waiting.popleft().result()


def fetch_packages(keys: DataFrame, store, ahead: int = READS_AHEAD) -> DataFrame:
    """Read the package bodies of (bucket, key) rows from ``store`` on the executors:
    (bucket, key, content, fetched_at, fetch_error). A failed read gives null content and
    the error text.

    Each task has up to ``ahead`` reads under way, since small objects cost waiting, not bandwidth. It
    holds that many bodies and one batch of about ``BATCH_BYTES``, however many it reads. ``store.read``
    is called from several threads."""

    def fetch(row):
        content, error = None, None
        try:
            content = store.read(*row)
        except FileNotFoundError:
            error = "NoSuchKey"
        except OSError as exc:
            error = f"{type(exc).__name__}: {exc}"
        return *row, content, datetime.now(timezone.utc), error

    def batch(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _FETCHED)], schema=_FETCHED)

    def run(batches):
        rows, held = [], 0
        wanted = (row for b in batches for row in zip(b["bucket"].to_pylist(), b["key"].to_pylist()))
        for row in read_ahead(wanted, fetch, ahead):
            rows.append(row)
            held += len(row[2] or b"")
            if held >= BATCH_BYTES or len(rows) == 1000:
                yield batch(rows)
                rows, held = [], 0
        if rows:
            yield batch(rows)

    return keys.select("bucket", "key").distinct().repartition("bucket", "key").mapInArrow(
        run, "bucket string, key string, content binary, fetched_at timestamp, fetch_error string")


def _spread(bodies: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """Rows dealt by columns that are unique per row over a fixed number of partitions, at least the
    cluster's parallelism: a fixed count is never coalesced away by adaptive execution, and a unique
    key has no hot value, so every core parses."""
    spark = bodies.sparkSession
    n = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    # A hash expression, not the bare columns: an upstream exchange on the same
    # columns would make this one look redundant and leave adaptive execution free
    # to coalesce the parse into a few tasks.
    return bodies.repartition(n, F.xxhash64(*by))


def shred_packages(bodies: DataFrame, spread_by: tuple[str, ...] | None = ("bucket", "key")) -> DataFrame:
    """Parse the ``content`` column into ``entries`` (pos, field, kind, value, items) and
    ``error`` ('malformed_xml' or null); other columns pass through, content is dropped
    and ``has_content`` tells rows without a body apart. Runs as Arrow batches on the
    executors, so the bytes never leave the JVM row by row.

    Parsing costs CPU per package, so the bodies are first spread over all cores by
    ``spread_by``, columns that are unique per row; ``None`` parses in place.
    """
    if spread_by:
        bodies = _spread(bodies, spread_by)
    kept = [f for f in bodies.schema.fields if f.name != "content"]
    schema = T.StructType(kept + [
        T.StructField("has_content", T.BooleanType()),
        T.StructField("entries", T.ArrayType(ENTRY)),
        T.StructField("error", T.StringType()),
    ])
    return bodies.mapInArrow(shred_batches, schema)


def clean_entries(entries: Column) -> Column:
    """Non-blank entries that are the last non-blank entry of their field."""
    return F.filter(
        entries,
        lambda e: (e["kind"] != "blank") & ~F.exists(
            entries, lambda x: (x["field"] == e["field"]) & (x["pos"] > e["pos"]) & (x["kind"] != "blank")),
    )


def with_clean(shredded: DataFrame) -> DataFrame:
    return shredded.withColumn("clean", clean_entries(F.col("entries")))


def parse_rows(shredded: DataFrame) -> DataFrame:
    """Flat parse output: one row per entry, or one error row for a malformed package."""
    cols = ["pos", "field", "kind", "value"]
    blank_row = F.array(F.struct(*[F.lit(None).cast(ENTRY[c].dataType).alias(c) for c in cols]))
    rows = F.when(F.col("error").isNull(), F.transform("entries", lambda e: F.struct(*[e[c].alias(c) for c in cols])))
    # One pass: a malformed package explodes into a single row of nulls beside its error.
    return shredded.filter(F.col("has_content")).select(
        "bucket", "key", F.explode(rows.otherwise(blank_row)).alias("e"), "error").select(
        "bucket", "key", *[F.col("e")[c].alias(c) for c in cols], "error")


def clean_rows(cleaned: DataFrame) -> DataFrame:
    """One row per (bucket, key, field) of a well-formed package."""
    return (
        cleaned.filter(F.col("has_content") & F.col("error").isNull())
        .select("bucket", "key", F.explode("clean").alias("e"))
        .select("bucket", "key", F.col("e.field").alias("field"), F.col("e.kind").alias("kind"),
                F.col("e.value").alias("value"))
    )


def value_bytes(value: Column) -> Column:
    """UTF-8 length of a value's text (compact JSON for lists); 0 for none."""
    return F.coalesce(F.octet_length(value), F.lit(0))


def source_field_profile(cleaned: DataFrame) -> DataFrame:
    """Per (bucket, field, kind): packages carrying it and the UTF-8 bytes of their values."""
    rows = clean_rows(cleaned)
    return rows.groupBy("bucket", "field", "kind").agg(
        F.count(F.lit(1)).alias("packages"),
        F.sum(value_bytes(F.col("value"))).cast("bigint").alias("value_bytes"),
    )


def declared_encoding(content: Column) -> Column:
    """The encoding named in the XML declaration, upper-cased, or 'UTF-8' when none.

    The declaration is ASCII-compatible in every encoding it may name here, so it is
    read up to its end, however long, as ISO-8859-1, which never fails to decode.
    """
    head = F.substring_index(F.decode(content, "ISO-8859-1"), "?>", 1)
    enc = F.regexp_extract(head, r"^(?:\xEF\xBB\xBF)?<\?xml[^>]*?encoding\s*=\s*[\"']([A-Za-z0-9._:-]+)[\"']", 1)
    return F.when(enc == "", F.lit("UTF-8")).otherwise(F.upper(enc))


@F.pandas_udf(T.BooleanType())
def _decodes(content: pd.Series, encoding: pd.Series) -> pd.Series:
    """Whether each body decodes strictly in its declared encoding (unknown names do not)."""
    def one(body, enc):
        try:
            body.decode(enc, "strict")
            return True
        except (UnicodeDecodeError, LookupError):
            return False
    return pd.Series([one(b, e) for b, e in zip(content, encoding)], dtype=bool)


def package_encoding_audit(latest: DataFrame) -> DataFrame:
    """Per package: declared encoding, whether the bytes decode in it, whether any byte
    exceeds 127, and the byte length. UTF-8 and ISO-8859-1, the common cases, are
    decided JVM-side; only other declared encodings go through the Python codec check."""
    body = latest.filter(F.col("content").isNotNull()).withColumn("declared", declared_encoding(F.col("content")))
    content = F.col("content")
    # Hex digits pair up per byte; a byte above 127 has a first digit 8 to F.
    non_ascii = F.hex(content).rlike(r"^(?:[0-7][0-9A-F])*[89A-F]")
    declared = F.col("declared")
    decodes = (
        F.when(declared.isin("UTF-8", "UTF8"), F.is_valid_utf8(content.cast("string")))
        .when(declared.isin(*_LATIN_1), F.lit(True))
        .when(declared.isin("US-ASCII", "ASCII"), ~non_ascii)
        .otherwise(_decodes(content, declared))
    )
    return body.select("bucket", "key", "declared", decodes.alias("decodes"), non_ascii.alias("non_ascii"),
                       F.octet_length(content).cast("bigint").alias("bytes"))


def declares_doctype(text: Column) -> Column:
    """Whether '<!DOCTYPE' stands before the first element: a '<' followed by a name character,
    outside of comments and processing instructions."""
    before = F.regexp_replace(F.substring_index(text, "<!DOCTYPE", 1), r"(?s)<!--.*?(?:-->|$)|<\?.*?(?:\?>|$)", "")
    return F.contains(text, F.lit("<!DOCTYPE")) & ~before.rlike("<[^?!/]")


def oversize_package_quarantine(latest: DataFrame, max_bytes: int = MAX_PACKAGE_BYTES) -> DataFrame:
    """Packages longer than ``max_bytes`` ('too_large', checked first) or declaring a
    document type before their first element ('dtd'), with their byte length."""
    body = latest.filter(F.col("content").isNotNull())
    n = F.octet_length("content").cast("bigint")
    dtd = declares_doctype(F.decode(F.col("content"), "ISO-8859-1"))
    return (
        body.select("bucket", "key", n.alias("bytes"),
                    F.when(n > max_bytes, F.lit("too_large")).when(dtd, F.lit("dtd")).alias("reason"))
        .filter(F.col("reason").isNotNull())
        .select("bucket", "key", "reason", "bytes")
    )



def _package_text(content: Column) -> Column:
    """The body as text, null if it isn't valid in its encoding or the encoding is none of UTF-8, ISO-8859-1 and ASCII."""
    declared, utf8 = declared_encoding(content), content.cast("string")
    text = F.when(declared.isin(*_LATIN_1), F.decode(content, "ISO-8859-1")).when(
        declared.isin("UTF-8", "UTF8", "US-ASCII", "ASCII") & F.is_valid_utf8(utf8), utf8)
    return F.regexp_replace(text, "^\ufeff", "")


def _leaf(text: Column) -> Column:
    """A childless element's text, 'true' and 'false' in lower case."""
    folded = F.when(F.length(text) <= 5, case_fold(text))
    return F.when(folded.isin("true", "false"), folded).otherwise(text)


def _leaf_json(text: Column) -> Column:
    folded = F.when(F.length(text) <= 5, case_fold(text))
    return F.when(folded.isin("true", "false"), folded).otherwise(F.regexp_extract(F.to_json(F.array(text)), r"(?s)^\[(.*)\]$", 1))


def _json_array(members: Column) -> Column:
    """Null for an array without members: it is blank."""
    return F.when(F.size(members) > 0, F.concat(F.lit("["), F.array_join(members, ","), F.lit("]")))


def _present(values: Column) -> Column:
    return F.filter(values, lambda x: x.isNotNull())


def read_declared(bodies: DataFrame, schema: T.StructType, item_tags: tuple[str, ...] = ("v", "g"),
                  spread_by: tuple[str, ...] = ("bucket", "key")) -> DataFrame:
    """The well-formed packages among ``bodies`` with a typed column per field of ``schema``, read by Spark's XML
    parser without Python. Other columns pass through, content is dropped.

    A column holds the last non-blank element of that name: a STRING its text, 'true' or 'false' for a boolean, or
    compact JSON for a list; an ARRAY<STRING> the list's elements, one for a plain text. Null if there is none.

    This declares more than the schema-free parser needs and differs from it where a package breaks the declaration:
    elements of a list must have one of the ``item_tags``, which are read one tag after the other, and lists nest
    once at most (otherwise the markup is kept as text); tags that differ only in case are one field, unless
    ``spark.sql.caseSensitive`` is on; what follows the root element is ignored; and encodings other than UTF-8,
    ISO-8859-1 and ASCII count as malformed.
    """
    # The parser gives an element either as text or by its children, so each level of lists is read on its own.
    def lists(of: str) -> str:
        return f"struct<{','.join(f'`{tag}`:array<{of}>' for tag in item_tags)}>"

    levels = {"_text": "string", "_list": lists("string"), "_nested": lists(lists("string"))}
    options = {"ignoreNamespace": "true", "ignoreSurroundingSpaces": "false", "attributePrefix": "@", "valueTag": "#text",
               "columnNameOfCorruptRecord": "#malformed"}
    names = [f"`{f.name}`" for f in schema]

    def parsed(element: str) -> Column:
        return F.from_xml("_body", ", ".join([*(f"{n} array<{element}>" for n in names), "`#malformed` string"]), options)

    others = [c for c in bodies.columns if c != "content"]
    read = (
        _spread(bodies, spread_by).withColumn("_body", _package_text(F.col("content"))).filter(F.col("_body").isNotNull() & ~declares_doctype(F.col("_body")))
        .select(*others, *(parsed(element).alias(name) for name, element in levels.items()))
        .filter(F.col("_text.`#malformed`").isNull())
    )

    def typed(f: T.StructField) -> Column:
        texts, by_item, nested = (F.col(f"{level}.`{f.name}`") for level in levels)

        def members(element: Column) -> Column:
            """The texts of a list's elements; null if it has none."""
            by_tag = [F.coalesce(element[tag], F.array().cast("array<string>")) for tag in item_tags]
            return F.when(F.coalesce(*(element[tag] for tag in item_tags)).isNotNull(), F.concat(*by_tag))

        def items(at: Column, leaf) -> Column:
            """Elements of the list at this place, each through ``leaf``, lists among them as JSON."""
            inner = F.get(nested, at)
            below = F.concat(*(F.coalesce(inner[tag], F.array().cast(f"array<{lists('string')}>")) for tag in item_tags))
            return _present(F.transform(members(F.get(by_item, at)), lambda text, j: F.when(
                members(F.get(below, j)).isNotNull(),
                _json_array(F.transform(F.filter(members(F.get(below, j)), lambda x: x != ""), _leaf_json)),
            ).when(text != "", leaf(text))))

        def value(text: Column, at: Column) -> Column:
            is_list = members(F.get(by_item, at)).isNotNull()
            if isinstance(f.dataType, T.ArrayType):
                found = items(at, _leaf)
                return F.when(is_list, F.when(F.size(found) > 0, found)).when(text != "", F.array(_leaf(text)))
            return F.when(is_list, _json_array(items(at, _leaf_json))).when(text != "", _leaf(text))

        return F.try_element_at(_present(F.transform(texts, value)), F.lit(-1)).alias(f.name)

    return read.select(*others, *(typed(f) for f in schema))


def resubmitted_packages(root_packages: DataFrame, latest: DataFrame) -> DataFrame:
    """Package keys listed in two or more queue buckets: how many buckets, how many of
    those copies were fetched, whether all fetched bodies are byte-identical, and the
    first and last listing times. ``root_packages`` holds distinct (bucket, key,
    modified) of root-level package keys; ``latest`` the chosen fetch per key."""
    fetched = latest.filter(F.col("content").isNotNull()).select(
        "bucket", "key", F.sha2(F.col("content"), 256).alias("digest"))
    return (
        root_packages.join(fetched, ["bucket", "key"], "left")
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("buckets"), F.count("digest").alias("fetched"),
             F.countDistinct("digest").alias("versions"),
             F.min("modified").alias("first_modified"), F.max("modified").alias("last_modified"))
        .filter(F.col("buckets") >= 2)
        .select("key", "buckets", "fetched", (F.col("versions") <= 1).alias("same_content"),
                "first_modified", "last_modified")
    )
