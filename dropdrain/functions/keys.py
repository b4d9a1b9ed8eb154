"""Column functions over object keys: directory, submission id and role."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def directory_of(key: Column) -> Column:
    """Everything up to and including the last '/', or '' for a root-level key."""
    return F.regexp_extract(key, r"(?s)^(.*/)", 1)


def sid_of(key: Column) -> Column:
    """The key minus its last extension: a final '.' and the non-'.' text after it.

    The extension may hold '/', so 'v1.0/readme' gives 'v1'; 'a.' and 'dir/' are their own id.
    """
    return F.regexp_replace(key, r"(?s)\.[^.]+\z", "")


def role_of(key: Column) -> Column:
    """'package' for keys ending in '.xml' exactly (case-sensitive), else 'data_file'."""
    return F.when(key.endswith(".xml"), F.lit("package")).otherwise(F.lit("data_file"))


def normalize_prefix(prefix: str | None) -> str | None:
    """A non-empty prefix always ends in '/'; '' means root level and None means everything."""
    if prefix is None or prefix == "" or prefix.endswith("/"):
        return prefix
    return prefix + "/"
