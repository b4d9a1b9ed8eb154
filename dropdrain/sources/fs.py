"""Resolve a path or URI to a pyarrow file system and a path on it."""

from __future__ import annotations

import pyarrow.fs as pafs


def resolve(path: str) -> tuple[pafs.FileSystem, str]:
    """Local paths and ``file:`` URIs map to the local file system; any other URI goes to
    the file system pyarrow has for its scheme (HDFS, S3, GCS, ...)."""
    if path.startswith("file:"):
        local = path[len("file:"):]
        while local.startswith("//"):
            local = local[1:]
        return pafs.LocalFileSystem(), local
    if "://" in path:
        # Spark names S3 by its Hadoop connector, pyarrow by the plain scheme.
        return pafs.FileSystem.from_uri("s3://" + path[len("s3a://"):] if path.startswith("s3a://") else path)
    return pafs.LocalFileSystem(), path
