"""Near-duplicate detection by word-set Jaccard similarity with MinHash LSH.

Identical word sets are collapsed first, so a description repeated many times is
signed and compared once. Each distinct set gets a MinHash signature of
``bands * rows`` hash minima (words hashed once in the JVM, the permutations applied
with numpy in Arrow batches); sets sharing any band hash become candidates, and
every candidate is verified with the exact Jaccard similarity, so no pair below the
threshold is reported. With 38 bands of 8 rows a pair at similarity 0.8 is a
candidate with probability 1 - (1 - 0.8^8)^38 > 0.999, while sets that only share
frequent words rarely agree in all rows of a band.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dropdrain.functions.text import case_fold
from dropdrain.session import materialize


def word_set(text: Column) -> Column:
    """Distinct white-space separated tokens, case-folded, sorted."""
    words = F.split(case_fold(text), r"(?U)\s+")
    return F.array_sort(F.array_distinct(F.filter(words, lambda w: w != "")))


# Multipliers and offsets of the hash permutations, drawn once from a fixed seed so
# every executor and every run signs alike.
_RNG = np.random.default_rng(20260501)
_MAX_HASHES = 512
_MUL = (_RNG.integers(1, 2**63, _MAX_HASHES, dtype=np.uint64) | np.uint64(1))
_ADD = _RNG.integers(0, 2**63, _MAX_HASHES, dtype=np.uint64)


def band_hashes(word_hashes: pd.Series, bands: int, rows: int) -> pd.Series:
    """MinHash band hashes of each row's word hashes: ``bands * rows`` permutations
    h -> mul * h + add (mod 2^64, odd multipliers, so each is a bijection), the minimum
    per permutation, then one combined hash per band of ``rows`` minima."""
    n = bands * rows
    mul, add = _MUL[:n, None], _ADD[:n, None]
    out = []
    with np.errstate(over="ignore"):
        for hs in word_hashes:
            h = np.asarray(hs, dtype=np.int64).view(np.uint64)[None, :]
            mins = (mul * h + add).min(axis=1).reshape(bands, rows)
            out.append(((mins * _MUL[:rows]).sum(axis=1)).view(np.int64).tolist())
    return pd.Series(out)


def signatures(sets: DataFrame, bands: int = 38, rows: int = 8) -> DataFrame:
    """(set_id, words_in_set, band, band_hash) for each distinct word set. Words are hashed once
    JVM-side; the permutations run vectorised per row in an Arrow batch."""
    if bands * rows > _MAX_HASHES:
        raise ValueError(f"at most {_MAX_HASHES} hash functions")
    udf = F.pandas_udf(lambda s: band_hashes(s, bands, rows), T.ArrayType(T.LongType()))
    hashed = sets.select("set_id", F.size("words").alias("words_in_set"), F.transform("words", lambda w: F.xxhash64(w)).alias("wh"))
    return hashed.select("set_id", "words_in_set", F.posexplode(udf("wh")).alias("band", "band_hash"))


def candidate_pairs(signed: DataFrame, threshold: float) -> DataFrame:
    """(id_a, id_b) of the sets in ``signatures`` that share a band and whose sizes allow ``threshold``.
    Most bands are one set's own and end here, after a single shuffle."""
    sharing = signed.groupBy("band", "band_hash").agg(F.collect_list(F.struct("set_id", "words_in_set")).alias("sets"))
    x, y = F.col("x.words_in_set"), F.col("y.words_in_set")
    return (
        sharing.filter(F.size("sets") > 1).select("sets", F.explode("sets").alias("x")).select("x", F.explode("sets").alias("y"))
        .filter((F.col("x.set_id") < F.col("y.set_id")) & (F.least(x, y) / F.greatest(x, y) >= threshold))
        .select(F.col("x.set_id").alias("id_a"), F.col("y.set_id").alias("id_b")).distinct()
    )


def similar_pairs(docs: DataFrame, threshold: float = 0.8, bands: int = 38, rows: int = 8) -> DataFrame:
    """Pairs of documents (bucket, key, text) with word-set Jaccard similarity of at least
    ``threshold``: (bucket_a, key_a, bucket_b, key_b, similarity), (a) < (b)."""
    # Read several times below (sets, members of both sides, identical sets): computed once.
    words = word_set(F.col("text"))
    d = materialize(docs.select("bucket", "key", "text", F.unhex(F.sha2(F.array_join(words, "\u0001"), 256)).alias("digest")).filter(
        F.size(words) > 0))
    # The short id keeps signatures small. Should two sets share one, the digest tells them apart.
    sets = d.groupBy("digest").agg(F.first("text").alias("text")).select(
        F.xxhash64("digest").alias("set_id"), "digest", words.alias("words"))
    cand = candidate_pairs(signatures(sets, bands, rows), threshold)
    wa = sets.select(F.col("set_id").alias("id_a"), F.col("digest").alias("set_a"), F.col("words").alias("wa"))
    wb = sets.select(F.col("set_id").alias("id_b"), F.col("digest").alias("set_b"), F.col("words").alias("wb"))
    shared = F.size(F.array_intersect("wa", "wb"))
    set_pairs = cand.join(wa, "id_a").join(wb, "id_b").select(
        "set_a", "set_b", (shared / (F.size("wa") + F.size("wb") - shared)).alias("similarity")).filter(F.col("similarity") >= threshold)
    # Identical word sets pair with similarity 1.
    same = d.groupBy("digest").count().filter("count > 1").select(
        F.col("digest").alias("set_a"), F.col("digest").alias("set_b"), F.lit(1.0).alias("similarity"))
    members_a = d.select(F.col("digest").alias("set_a"), F.col("bucket").alias("ba"), F.col("key").alias("ka"))
    members_b = d.select(F.col("digest").alias("set_b"), F.col("bucket").alias("bb"), F.col("key").alias("kb"))
    both = set_pairs.unionByName(same).join(members_a, "set_a").join(members_b, "set_b")
    first = F.struct("ba", "ka") < F.struct("bb", "kb")

    def pick(x: str, y: str) -> Column:
        return F.when(first, F.col(x)).otherwise(F.col(y))

    # Different sets meet once; members of one set meet in both orders, of which one is kept.
    return (
        both.filter((F.col("set_a") != F.col("set_b")) | first)
        .select(pick("ba", "bb").alias("bucket_a"), pick("ka", "kb").alias("key_a"),
                pick("bb", "ba").alias("bucket_b"), pick("kb", "ka").alias("key_b"), "similarity")
    )
