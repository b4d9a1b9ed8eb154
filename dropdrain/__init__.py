"""Spark-native engine for draining object-store drop sites of content submissions.

A submission is an XML metadata package plus a data file left in a per-queue bucket.
The engine lists the buckets, pairs the halves of each submission, parses and
translates the package metadata through a configurable crosswalk, sets aside
invalid submissions with a reason, delivers the rest to an archive catalog and
removes only what was delivered. Every step is a DataFrame operator, usable in
batch jobs and inside Structured Streaming micro-batches.
"""

__all__ = ["config", "session"]
