"""Removing lines that repeat an earlier line of the corpus, long ones up to one edited character.

A character can change what a short line says (``Answer: 4``), so these go only when they are equal.

Lines one edit apart are found through their deletion neighbourhood: every variant of a
line with one character left out becomes a hashed key. Two lines that give the same key for
the same place differ by one replaced character; a variant that equals another whole line
differs by one inserted character. Each key only passes on its earliest line, so the
result grows with the lines, not with their pairs, and every pair is verified by its
edit distance. Variants are written only for lines that can have a neighbour: one edit
leaves either the first or the last half of a line as it was.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from dropdrain.session import materialize, work_path

ONE_EDIT_FROM = 40
# An odd base has an inverse modulo 2^64, so a variant's hash follows from running sums.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def variants(line: str) -> tuple[int, np.ndarray]:
    """The hash of ``line`` and those of all its variants with one character left out, by place."""
    codes = np.frombuffer(line.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
    codes = (codes + np.uint64(1)) * np.uint64(0xC2B2AE3D27D4EB4F)
    codes ^= codes >> np.uint64(29)
    powers = np.full(len(codes), _BASE, dtype=np.uint64)
    if len(powers):
        powers[0] = 1
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(codes * np.cumprod(powers, dtype=np.uint64), dtype=np.uint64)])
    left_out = sums[:-1] + (sums[-1] - sums[1:]) * np.uint64(_INVERSE)
    return int(sums[-1].astype(np.int64)), left_out.astype(np.int64)


def _neighbourhood(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keys (hash, place, a) of each line (a, line, first, last): of the whole line, at place -1, and of
    its variants, at the place of the character left out. A line that shares its first half
    with another is varied in the rest only, and likewise for its last half."""
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            part = batch.slice(start, 256).to_pydict()
            hashes, places, ids = [], [], []
            for a, line, first, last in zip(part["a"], part["line"], part["first"], part["last"], strict=True):
                whole, left_out = variants(line)
                n = len(left_out)
                at = np.arange(0 if last else (n - 1) // 2, n if first else n // 2 + 1)
                hashes += [left_out[at], np.array([whole])]
                places += [at, np.array([-1])]
                ids.append(np.full(len(at) + 1, a))
            columns = (np.concatenate(hashes), np.concatenate(places).astype("i4"), np.concatenate(ids))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["hash", "place", "a"])


def _halves(line: Column) -> Column:
    """Keys that any two lines one edit apart share: the first or the last half, cut for the length
    of the shorter line, which is this line's or one less."""
    length = F.length(line)

    def keys(shorter: Column) -> list[Column]:
        half = F.floor(shorter / 2).cast("int")
        return [F.xxhash64(shorter, F.lit("first"), F.substring(line, F.lit(1), half)),
                F.xxhash64(shorter, F.lit("last"), F.substring(line, length - (shorter - half) + 1, shorter - half))]

    return F.array(*keys(length), *keys(length - 1))


def _split(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, line_no, line, a, b) of every line that isn't blank; a and b together name
    the line's text, doc_id and text_hash the document."""
    # Hashed before the text is cut, as the hash would otherwise be taken again for every line.
    hashed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    lines = hashed.select("doc_id", "text_hash", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return lines.filter(F.col("line").rlike(r"\S")).withColumns({"a": F.xxhash64("line"), "b": F.xxhash64(F.lit(1), "line")})


def _if_small(rows: DataFrame, most: int = 4_000_000) -> DataFrame:
    """Broadcast for up to ``most`` rows of a few numbers each; otherwise the planner's join."""
    return F.broadcast(rows) if rows.count() <= most else rows


def _at() -> Column:
    """Where a line stands, ordered as the corpus is."""
    return F.struct("doc_id", "text_hash", "line_no")


def _one_edit_later(lines: DataFrame, distinct: DataFrame) -> DataFrame:
    """(a, b) of the different lines that have an earlier line within one edit."""
    halves = distinct.select("a", F.posexplode("halves").alias("n", "half"))
    shared = halves.groupBy("half").agg(F.min("a").alias("least"), F.max("a").alias("most")).filter("least <> most").select("half")
    close = materialize(halves.join(shared, "half", "left_semi").groupBy("a").agg(
        F.bool_or(F.col("n") % 2 == 0).alias("first"), F.bool_or(F.col("n") % 2 == 1).alias("last")))
    texts = materialize(lines.join(_if_small(close), "a").groupBy("a", "b", "first", "last").agg(
        F.min(_at()).alias("at"), F.first("line").alias("line")))

    keys = texts.select("a", "line", "first", "last").mapInArrow(_neighbourhood, "hash long, place int, a long")
    met = keys.groupBy("hash").agg(F.min("a").alias("least"), F.max("a").alias("most")).filter("least <> most").select("hash")
    meeting = materialize(keys.join(met, "hash", "left_semi").join(texts.select("a", "b", "at"), "a"))
    me = F.struct("at", "a", "b")
    # Characters left out at the same place: one was replaced. The earliest line of a key is near all others.
    earliest = meeting.groupBy("hash", "place").agg(F.min(me).alias("other"))
    replaced = meeting.join(earliest, ["hash", "place"]).filter("other.at < at").select("a", "b", "other")
    # A variant that is another whole line: one character was inserted, into this line or the other.
    whole = meeting.filter("place = -1").select("hash", me.alias("short"))
    longer = meeting.filter("place >= 0").join(whole, "hash")
    inserted = longer.filter("short.at < at").select("a", "b", F.col("short").alias("other")).unionByName(
        longer.filter("at < short.at").groupBy("short").agg(F.min(me).alias("other")).select("short.a", "short.b", "other"))
    text = texts.select("a", "b", "line")
    candidates = replaced.unionByName(inserted).select("a", "b", F.col("other.a").alias("other_a"), F.col("other.b").alias("other_b")).distinct()
    return (
        candidates.join(text, ["a", "b"]).join(text.toDF("other_a", "other_b", "other_line"), ["other_a", "other_b"])
        .filter(F.levenshtein("line", "other_line", 1) >= 0).select("a", "b").distinct()
    )


@F.arrow_udf(StringType())
def _without(text: pa.Array, gone: pa.Array) -> pa.Array:
    """``text`` without the lines at the places ``gone``; null for a null text."""
    def one(text: str | None, gone: list[int] | None) -> str | None:
        places = set(gone or ())
        return text and "\n".join(line for n, line in enumerate(text.split("\n")) if n not in places)

    return pa.array([one(t, g) for t, g in zip(text.to_pylist(), gone.to_pylist(), strict=True)], pa.string())


def drop_repeated_lines(docs: DataFrame, one_edit_from: int = ONE_EDIT_FROM) -> DataFrame:
    """``docs`` (doc_id, text and any other columns) without the lines that repeat an earlier line,
    and with n_removed (BIGINT), the number of lines taken out.

    Earlier means a smaller doc_id, then a higher place in the text. A line goes when an equal
    line stands earlier, or when its first occurrence has an earlier line within one edited,
    inserted or missing character, itself kept or not, and both have ``one_edit_from`` characters or more. Blank lines stay and are never
    compared. A null text stays null. Rows equal in doc_id and text count as one document.
    """
    lines = _split(docs)
    stored = work_path(docs.sparkSession, "lines")
    # Lines without halves are compared with no other line.
    halves = F.when(F.length("line") >= one_edit_from, _halves(F.col("line")))
    lines.groupBy("a", "b").agg(F.min(_at()).alias("at"), F.count("*").alias("held"), F.first(halves).alias("halves")).write.parquet(stored)
    distinct = docs.sparkSession.read.parquet(stored)
    near = _one_edit_later(lines, distinct).withColumn("near", F.lit(True))
    repeats = distinct.select("a", "b", "at", "held").join(near, ["a", "b"], "left").filter("held > 1 or near").select("a", "b", "at", "near")
    removed = (
        lines.select("doc_id", "text_hash", "line_no", "a", "b").join(repeats, ["a", "b"])
        .filter(F.col("near").isNotNull() | (_at() != F.col("at")))
        .groupBy(F.col("doc_id").alias("of_id"), F.col("text_hash").alias("of_text")).agg(F.collect_set("line_no").alias("gone"))
    )
    docs = docs.drop("n_removed")
    kept = _without(F.when(F.col("gone").isNotNull(), F.col("text")), F.col("gone"))
    joined = docs.join(removed, F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.xxhash64("text") == F.col("of_text")), "left")
    return joined.select(
        *(F.when(F.col("gone").isNull(), F.col("text")).otherwise(kept).alias("text") if c == "text" else c for c in docs.columns),
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_removed"))
