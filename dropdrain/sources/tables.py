"""Declared schemas of the drop-site, catalog and configuration tables, and their reader.

Tables are read with a declared schema, never inferred, so a file written with an
extra or reordered column still loads as the operators expect.
"""

from __future__ import annotations

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from dropdrain.functions.config_tables import collect_config, local_frame
from dropdrain.sources.fs import resolve

#: One metadata value: kind 'string' or 'bool' uses text, kind 'list' uses items.
VALUE = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("items", T.ArrayType(T.StringType())),
])
METADATA = T.MapType(T.StringType(), VALUE)

SCHEMAS: dict[str, T.StructType] = {
    "queues": T.StructType([
        T.StructField("bucket", T.StringType()),
        T.StructField("repo", T.StringType()),
        T.StructField("deployment", T.StringType()),
        T.StructField("control_bucket", T.StringType()),
        T.StructField("pause_key", T.StringType()),
        T.StructField("resume_key", T.StringType()),
    ]),
    "drop_objects": T.StructType([
        T.StructField("bucket", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("size", T.LongType()),
        T.StructField("modified", T.TimestampType()),
        T.StructField("etag", T.StringType()),
        T.StructField("storage_class", T.StringType()),
    ]),
    "sip_packages": T.StructType([
        T.StructField("bucket", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("fetch_error", T.StringType()),
    ]),
    "object_events": T.StructType([
        T.StructField("event_id", T.LongType()),
        T.StructField("bucket", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("size", T.LongType()),
        T.StructField("etag", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("sequencer", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]),
    "upload_receipts": T.StructType([
        T.StructField("run_id", T.StringType()),
        T.StructField("bucket", T.StringType()),
        T.StructField("sid", T.StringType()),
        T.StructField("identifier", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("part", T.IntegerType()),
        T.StructField("ok", T.BooleanType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("error", T.StringType()),
        T.StructField("responded_at", T.TimestampType()),
    ]),
    "run_outcomes": T.StructType([
        T.StructField("run_id", T.StringType()),
        T.StructField("bucket", T.StringType()),
        T.StructField("sid", T.StringType()),
        T.StructField("outcome", T.StringType()),
    ]),
    "catalog_items": T.StructType([
        T.StructField("identifier", T.StringType()),
        T.StructField("metadata", METADATA),
        T.StructField("updated_at", T.TimestampType()),
    ]),
    "catalog_files": T.StructType([
        T.StructField("identifier", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("size", T.LongType()),
        T.StructField("format", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("on_the_fly", T.BooleanType()),
        T.StructField("mtime", T.TimestampType()),
        T.StructField("metadata", METADATA),
    ]),
    "crosswalk": T.StructType([
        T.StructField("source_field", T.StringType()),
        T.StructField("target_field", T.StringType()),
        T.StructField("rule", T.StringType()),
        T.StructField("source_value", T.StringType()),
        T.StructField("target_value", T.StringType()),
    ]),
    "archive_fields": T.StructType([
        T.StructField("field", T.StringType()),
        T.StructField("level", T.StringType()),
    ]),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{root}/{name}.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


#: Fixed configuration tables, small by nature, held as local relations.
CONFIG_TABLES = ("queues", "crosswalk", "archive_fields")
_config_cache: dict = {}


def file_version(path: str):
    """(modification time, size) of a file or folder, so a rewritten table is read again."""
    fs, p = resolve(path)
    info = fs.get_file_info(p)
    if info.type == pafs.FileType.Directory:
        infos = fs.get_file_info(pafs.FileSelector(p, recursive=True))
        return tuple(sorted((i.path, i.mtime_ns, i.size) for i in infos))
    return (info.mtime_ns, info.size)


def read_config(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A configuration table as a local relation, read once per file version and
    size-checked: compiling it into plans or broadcasting it is then free."""
    path = table_path(root, name)
    key = (id(spark), path, file_version(path))
    if key not in _config_cache:
        _config_cache[key] = collect_config(read_table(spark, root, name))
    return local_frame(spark, _config_cache[key], SCHEMAS[name])


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, root).drop_objects``.
    Configuration tables come back as local relations (see ``read_config``)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in CONFIG_TABLES:
            return read_config(self.spark, self.root, name)
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
