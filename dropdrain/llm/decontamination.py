"""Finding documents that hold items of a benchmark, with a bounded number of edits.

An item that occurs with at most k edits keeps at least one of its k + 1 pieces whole.
The pieces of all items are searched in one pass over each text (Aho-Corasick); around
each piece found, Myers' bit-parallel algorithm computes the edit distance of the item.
Short items are searched whole, between word boundaries and without edits.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropdrain.session import materialize

CHARS_PER_EDIT = 16
EDITS_FROM = 40
BLOCK_CHARS = 4_000_000

Item = tuple[int, str]


def normalized(text: str) -> str:
    """Lower case, with single spaces between words."""
    return " ".join(text.lower().split())


def pieces(item: str, edits: int) -> list[tuple[int, str]]:
    """``edits`` + 1 consecutive pieces of nearly equal length, with their places."""
    cuts = [len(item) * n // (edits + 1) for n in range(edits + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def edit_distance_within(item: str, text: str) -> int:
    """The smallest edit distance between ``item`` and any part of ``text`` (Myers 1999)."""
    where: dict[str, int] = {}
    for n, char in enumerate(item):
        where[char] = where.get(char, 0) | 1 << n
    mask, top = (1 << len(item)) - 1, 1 << len(item) - 1
    plus, minus, score = mask, 0, len(item)
    best = score
    for char in text:
        equal = where.get(char, 0)
        diagonal = (((equal & plus) + plus) ^ plus) | equal
        vertical = equal | minus
        up = minus | (mask & ~(diagonal | plus))
        down = plus & diagonal
        if up & top:
            score += 1
        elif down & top:
            score -= 1
            best = min(best, score)
        up = up << 1 & mask
        down = down << 1 & mask
        plus = down | (mask & ~(vertical | up))
        minus = up & vertical
    return best


def _inside_word(text: str, start: int, end: int) -> bool:
    """Whether text[start:end] begins or ends in the middle of a word."""
    return any(0 < at < len(text) and text[at - 1].isalnum() and text[at].isalnum() for at in (start, end))


class Matcher:
    """Searches texts for a block of benchmark items."""

    def __init__(self, items: list[Item], chars_per_edit: int, edits_from: int):
        self.edits_from = edits_from
        self.items = [(item_id, text, len(text) // chars_per_edit if len(text) >= edits_from else 0) for item_id, text in items]
        places: dict[str, list[tuple[int, int]]] = {}
        for number, (_, text, edits) in enumerate(self.items):
            for at, piece in pieces(text, edits):
                places.setdefault(piece, []).append((number, at))
        self.automaton = ahocorasick.Automaton()
        for piece, found in places.items():
            self.automaton.add_word(piece, (len(piece), found))
        self.automaton.make_automaton()

    def find(self, text: str) -> list[tuple[int, int]]:
        """(item_id, edits) of each item that ``text`` holds."""
        text = normalized(text)
        best: dict[int, int] = {}
        checked: set[tuple[int, int]] = set()
        for end, (length, found) in self.automaton.iter(text):
            for number, at in found:
                _, item, edits = self.items[number]
                start = end + 1 - length - at
                if best.get(number) == 0 or (number, start) in checked:
                    continue
                checked.add((number, start))
                if len(item) < self.edits_from and _inside_word(text, start, end + 1):
                    continue
                around = text[max(0, start - edits):start + len(item) + edits]
                if len(around) < len(item) - edits:
                    continue
                distance = 0 if item in around else edit_distance_within(item, around)
                if distance <= edits:
                    best[number] = min(distance, best.get(number, distance))
        return sorted((self.items[number][0], distance) for number, distance in best.items())


def _blocks(benchmark: DataFrame) -> Iterator[list[Item]]:
    """Normalized items in blocks of about ``BLOCK_CHARS`` characters; the driver holds one at a time."""
    block, chars = [], 0
    for row in benchmark.filter("text is not null and item_id is not null").select("item_id", "text").toLocalIterator():
        text = normalized(row["text"])
        if text:
            block.append((row["item_id"], text))
            chars += len(text)
        if chars >= BLOCK_CHARS:
            yield block
            block, chars = [], 0
    if block:
        yield block


def _search(items: list[Item], chars_per_edit: int, edits_from: int):
    @F.pandas_udf("array<struct<item_id: long, edits: int>>")
    def held(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matcher = Matcher(items, chars_per_edit, edits_from)
        for texts in batches:
            yield pd.Series([[{"item_id": i, "edits": e} for i, e in matcher.find(t)] for t in texts], dtype=object)

    return held


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, chars_per_edit: int = CHARS_PER_EDIT,
                    edits_from: int = EDITS_FROM) -> DataFrame:
    """(doc_id, text_hash, item_id, edits): the documents of ``docs`` (doc_id, text) that hold an
    item of ``benchmark`` (item_id, text), with at most one edit per ``chars_per_edit`` characters of it.

    Case and the amount of white space don't matter. ``edits`` is the item's smallest number
    of edits in that document. Items with fewer than ``edits_from`` characters count only as whole words and
    without edits. Null texts hold nothing and null or blank items are in no text. Repeated rows are reported once.
    """
    found = None
    for block in _blocks(benchmark):
        held = _search(block, chars_per_edit, edits_from)
        hits = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.inline(held(F.coalesce("text", F.lit("")))))
        found = hits if found is None else materialize(found.unionByName(hits))
    if found is None:
        found = docs.limit(0).select("doc_id", F.xxhash64("text").alias("text_hash"), F.lit(0).cast("long").alias("item_id"), F.lit(0).alias("edits"))
    return found.distinct()


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that ``benchmark_leaks`` reports."""
    leaks = benchmark_leaks(docs, benchmark).select(F.col("doc_id").alias("of_id"), F.col("text_hash").alias("of_text")).distinct()
    return docs.join(leaks, F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.xxhash64("text") == F.col("of_text")), "left_anti")
