"""Near-duplicate documents by SimHash fingerprints, found around the points of a covering code.

A 64-bit fingerprint is taken as two halves. Two fingerprints that differ in at most
three bits differ in at most one bit of one half. The anchors of a half are the
codewords of the perfect Hamming code of length 31, whose covering radius is one: every
half lies within one bit of an anchor. Each fingerprint is replicated to every anchor
within radius plus one bit (at most 16 per half), so a close pair always meets at the
anchor that covers either of them, and fingerprints are compared per anchor only.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropdrain.llm.components import connected_components
from dropdrain.llm.groups import by_cell, comparable, deal, each_group, first_reachable
from dropdrain.session import materialize

_CODE_BITS = 31
# Bit positions 1..31 whose number has bit k set: the parity checks of the Hamming code.
_CHECKS = [sum(1 << (p - 1) for p in range(1, _CODE_BITS + 1) if p >> k & 1) for k in range(5)]


def simhash(text: bytes, shingle_words: int) -> int:
    """Fingerprint of one UTF-8 text: A-Z lower-cased, words split at ASCII white space,
    XXH64 (seed 42) of each run of ``shingle_words`` words; a bit is set when more than half of
    the hashes set it. A shorter text is one shingle; a text without words gives 0."""
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    total = len(words) - size + 1
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(42))
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, total, 1 << 16):
        part = np.fromiter(hashes, dtype="<u8", count=min(1 << 16, total - start))
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total, bitorder="little").tobytes(), "little", signed=True)


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """SimHash of a text column as BIGINT; null counts as empty."""
    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return hashed(F.coalesce(text, F.lit("")).cast("binary"))


def _anchor_moves() -> list[list[int]]:
    """For each error syndrome, the bit flips that lead to every codeword within two bits."""
    def bit(p: int) -> int:
        return 1 << (p - 1)

    moves = [[0]]
    for s in range(1, _CODE_BITS + 1):
        pairs = [bit(p) | bit(p ^ s) for p in range(1, _CODE_BITS + 1) if p < p ^ s]
        moves.append([bit(s), *pairs])
    return moves


def anchors(half: Column, number: int) -> Column:
    """All anchors within two bits of the low 31 bits of half ``number`` of a fingerprint,
    marked with that number."""
    word = half.bitwiseAND(F.lit((1 << _CODE_BITS) - 1))
    syndrome = sum(
        (F.bit_count(word.bitwiseAND(F.lit(mask))) % 2 * (1 << k) for k, mask in enumerate(_CHECKS)), F.lit(0)
    )
    moves = F.array(*(F.array(*(F.lit(m).cast("long") for m in row)) for row in _anchor_moves()))
    return F.transform(F.element_at(moves, syndrome.cast("int") + 1), lambda m: word.bitwiseXOR(m).bitwiseOR(F.lit(number << 32)))


def _close(max_bits: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = [], []
        for cell in each_group(batches):
            prints = cell.column("id").to_numpy()
            bits = prints.view(np.uint64)
            linked = (np.bitwise_count(bits[:, None] ^ bits[None, :]) <= max_bits) & comparable(cell)
            root = first_reachable(linked)
            moved = np.flatnonzero(root != np.arange(len(root)))
            a.append(prints[moved])
            b.append(prints[root[moved]])
            if len(a) >= 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["x", "y"])
                a, b = [], []
        if a:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["x", "y"])

    return compare


def close_fingerprints(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (x, y) that connect the distinct fingerprints ``id`` exactly as all pairs within
    ``max_bits`` (at most 3) bits would. Each comparison cell returns a spanning forest of
    its links, never all of them."""
    if not 0 <= max_bits <= 3:
        raise ValueError("the two halves cover at most three differing bits")
    halves = [F.shiftrightunsigned("id", 32), F.col("id").bitwiseAND(F.lit(0xFFFFFFFF))]
    keys = F.concat(*(anchors(half, number) for number, half in enumerate(halves)))
    meetings = deal(prints.select("id", F.explode(keys).alias("key")))
    return by_cell(meetings).mapInArrow(_close(max_bits), "x long, y long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest doc_id reachable over links, the document's own
    included. Equal fingerprints are compared once. Null and white-space texts have
    fingerprint 0 and are linked like any other; repeated rows stay repeated; a row
    without a doc_id gets the component of the others with its fingerprint (null if
    there are none). Other columns are ignored.
    """
    marked = materialize(docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                                     fingerprint(F.col("text"), shingle_words).alias("id")))
    prints = materialize(marked.groupBy("id").agg(F.min("doc_id").alias("first")))
    links = close_fingerprints(prints.filter("first is not null").select("id"), max_bits)
    first = prints.select("id", "first")
    by_doc = (
        links.join(first.toDF("x", "a"), "x").join(first.toDF("y", "b"), "y").select("a", "b")
    )
    classes = first.join(connected_components(by_doc).toDF("first", "component"), "first", "left").select(
        "id", F.coalesce("component", "first").alias("component_id"))
    digits = F.lpad(F.lower(F.hex("id")), 16, "0")
    return marked.join(classes, "id").select("doc_id", digits.alias("fingerprint"), "component_id")
