"""Parallel listing of a drop site as a Spark data source.

``binaryFile`` and file-stream sources skip zero-byte objects and names starting with
'.' or '_', which would hide every pause marker, so the listing reads the store
directly. Executors list in parallel: a small bucket is one input partition, a large one
is split into many, and each sends its objects on page by page, so no task and no driver
ever holds the listing of a whole bucket.
"""

from __future__ import annotations

from collections import deque
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from dropdrain.sources.store import PAGE, FileSystemStore, ObjectInfo

LISTING_SCHEMA = "bucket string, key string, size bigint, modified timestamp, etag string, storage_class string"
_ARROW_SCHEMA = pa.schema([("bucket", pa.string()), ("key", pa.string()), ("size", pa.int64()),
                           ("modified", pa.timestamp("us", tz="UTC")), ("etag", pa.string()), ("storage_class", pa.string())])


class KeyPages:
    """Listing of a store that returns keys in order, supplied by the caller.

    ``page`` returns the first ``limit`` objects of ``bucket``, in UTF-8 order of their keys, whose
    key starts with ``prefix`` and comes after ``after``; fewer only when there are no more. That is
    one ``ListObjectsV2`` call with ``StartAfter`` on S3, for instance. ``buckets`` is only
    needed for listings that don't name their buckets.
    """

    limit = PAGE

    def buckets(self) -> list[str]:
        raise NotImplementedError

    def page(self, bucket: str, prefix: str, after: str, limit: int) -> list[ObjectInfo]:
        raise NotImplementedError

    def parts(self, bucket: str, prefix: str, tasks: int) -> list[tuple[str, str | None]]:
        """Key ranges (after, until] that together cover the bucket: about ``tasks`` for a large one.

        Bounds are found by descending into prefixes that fill more than a page, one character
        at a time, the shortest first. They only cut the key space, so objects that come or go
        meanwhile are neither missed nor listed twice."""
        bounds, stems = [], deque([prefix])
        while stems and len(bounds) < tasks - 1:
            stem = stems.popleft()
            large, after = [], stem
            while after is not None:
                found = self.page(bucket, stem, after, self.limit)
                if len(found) < self.limit:
                    break
                large.append(found[-1].key[:len(stem) + 1])
                after = _past(large[-1])
            bounds += large[1:]
            stems += large
        bounds.sort()
        return list(zip(["", *bounds], [*bounds, None]))

    def pages(self, bucket: str, prefix: str, part: tuple[str, str | None]):
        """The objects of one key range, a page at a time."""
        after, until = part
        while True:
            found = self.page(bucket, prefix, after, self.limit)
            kept = [o for o in found if until is None or o.key <= until]
            yield kept
            if len(kept) < self.limit:
                return
            after = found[-1].key


def _past(prefix: str) -> str | None:
    """The first text after all those that start with ``prefix``, as far as its last character can grow."""
    code = ord(prefix[-1]) + 1
    if code > 0x10FFFF:
        return None
    return prefix[:-1] + chr(0xE000 if code == 0xD800 else code)  # surrogates are no characters


class _Part(InputPartition):
    def __init__(self, bucket: str, part: tuple):
        super().__init__((bucket, part))
        self.bucket = bucket
        self.part = part


class DropSiteReader(DataSourceReader):
    def __init__(self, options, lister=None):
        self.lister = lister or FileSystemStore(options["root"])
        self.buckets = [b for b in options.get("buckets", "").split(",") if b]
        self.prefix = options.get("prefix", "")
        self.tasks = int(options.get("tasks", "1"))

    def partitions(self):
        return [_Part(b, part) for b in self.buckets or self.lister.buckets()
                for part in self.lister.parts(b, self.prefix, self.tasks)]

    def read(self, partition):
        unknown = datetime.fromtimestamp(0, timezone.utc)
        for page in self.lister.pages(partition.bucket, self.prefix, partition.part):
            yield pa.RecordBatch.from_arrays([
                pa.array([partition.bucket] * len(page), pa.string()),
                pa.array([o.key for o in page], pa.string()),
                pa.array([o.size for o in page], pa.int64()),
                pa.array([o.modified or unknown for o in page], pa.timestamp("us", tz="UTC")),
                pa.array([o.etag for o in page], pa.string()),
                pa.array([o.storage_class for o in page], pa.string())], schema=_ARROW_SCHEMA)


class DropSiteSource(DataSource):
    """``spark.read.format("dropsite").option("root", ...)``: one row per object."""

    lister = None

    @classmethod
    def name(cls):
        return "dropsite"

    def schema(self):
        return LISTING_SCHEMA

    def reader(self, schema):
        return DropSiteReader(self.options, self.lister)


def scan_store(spark: SparkSession, root: str = "", buckets: list[str] | None = None, prefix: str = "",
               lister: KeyPages | None = None, tasks: int | None = None) -> DataFrame:
    """Every object of the store's buckets whose key starts with ``prefix``, listed in parallel.

    Without ``lister``, the file system at ``root`` is listed: local and mounted folders are split
    over tasks, other file systems are read one folder at a time, by one task per bucket. With
    ``lister``, large buckets are split by key range. ``tasks`` is the number of parts for a
    large bucket, by default four per core of the cluster."""
    spark.dataSource.register(type("ListedSource", (DropSiteSource,), {"lister": lister}) if lister else DropSiteSource)
    reader = spark.read.format("dropsite").option("root", root).option("prefix", prefix)
    reader = reader.option("tasks", tasks or 4 * spark.sparkContext.defaultParallelism)
    if buckets:
        reader = reader.option("buckets", ",".join(buckets))
    return reader.load()
