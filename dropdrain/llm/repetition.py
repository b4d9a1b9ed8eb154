"""Periodic runs of words in texts: stretches that repeat one passage over and over.

A text is recompressed into a grammar: runs of one symbol become a symbol, then pairs of
symbols do, in turns, until a text is a single symbol. Equal passages get equal symbols
whatever surrounds them, so how far two places of a text agree is found by climbing the
levels while symbols are equal and descending where they differ. A run of period p and at
least 2p words covers two neighbouring multiples of p, so these places are the only candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import compress
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_GRID = 1 << 16
_BYTES = 4 << 20


class Level(NamedTuple):
    """``symbols`` in their order; ``group`` is each one's place in the next level, ``start`` the first
    place of each group and the end; ``pairs`` tells pair levels from run levels."""

    symbols: np.ndarray
    group: np.ndarray
    start: np.ndarray
    pairs: bool


def recompress(symbols: np.ndarray, fixed: np.ndarray) -> list[Level]:
    """The levels over ``symbols``, of which those marked ``fixed`` (each different from all others)
    separate the texts. The last level, where each text is one symbol, is left out."""
    texts = int((~fixed[1:] & fixed[:-1]).sum())
    levels: list[Level] = []
    side = np.random.default_rng(0)
    pairs = False
    while len(symbols) > texts + fixed.sum():
        first = np.ones(len(symbols), dtype=bool)
        if pairs:
            left = side.integers(0, 2, symbols.max() + 1, dtype=bool)[symbols]
            free = ~fixed[:-1] & ~fixed[1:]
            falling, rising = left[:-1] & ~left[1:] & free, ~left[:-1] & left[1:] & free
            first[1:] = ~(falling if falling.sum() >= rising.sum() else rising)
        else:
            first[1:] = symbols[1:] != symbols[:-1]
        if not first.all():
            start = np.append(np.flatnonzero(first), len(symbols))
            size = np.diff(start)
            head = symbols[start[:-1]].astype(np.int64)
            rest = np.where(size == 2, symbols[start[1:] - 1] + 1, 0) if pairs else size
            levels.append(Level(symbols, np.cumsum(first) - 1, start, pairs))
            symbols = pd.factorize(head * (int(rest.max()) + 1) + rest)[0]
            fixed = fixed[start[:-1]]
        pairs = not pairs
    return levels


def mirrored(levels: list[Level]) -> list[Level]:
    """The levels of the same texts read from their end."""
    return [Level(x.symbols[::-1], len(x.start) - 2 - x.group[::-1], len(x.symbols) - x.start[::-1], x.pairs) for x in levels]


def agreement(levels: list[Level], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols are equal from each place of ``a`` and of ``b`` on; both lie in one text and differ."""
    which, x, y = np.arange(len(a)), a, b
    differing = []
    for level in levels:
        same = level.symbols[x] == level.symbols[y]
        apart = [(which[~same], x[~same], y[~same])]
        which, x, y = which[same], x[same], y[same]
        of_x, of_y = level.group[x], level.group[y]
        left_x, left_y = level.start[of_x + 1] - x, level.start[of_y + 1] - y
        inside = (x > level.start[of_x]) | (y > level.start[of_y])
        step = np.where(inside, np.minimum(left_x, left_y), 0)
        x, y = x + step, y + step
        uneven = inside & (left_x != left_y)
        apart.append((which[uneven], x[uneven], y[uneven]))
        differing.append(apart)
        which, x, y = which[~uneven], level.group[x[~uneven]], level.group[y[~uneven]]
    for level, apart in zip(reversed(levels), reversed(differing), strict=True):
        size_x, size_y = level.start[x + 1] - level.start[x], level.start[y + 1] - level.start[y]
        x, y = level.start[x], level.start[y]
        common = np.where(level.symbols[x] == level.symbols[y], 1 if level.pairs else np.minimum(size_x, size_y), 0)
        which, x, y = (np.concatenate(c) for c in zip((which, x + common, y + common), *apart, strict=True))
    out = np.empty(len(a), dtype=np.int64)
    out[which] = x - a[which]
    return out


def _multiples(low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """(place, period) of every place in [low, high) and each number that divides it, by place."""
    period = np.arange(1, high)
    first = -(-low // period) * period
    count = np.maximum((high - 1 - first) // period + 1, 0)
    periods = np.repeat(period, count)
    nth = np.arange(len(periods)) - np.repeat(np.cumsum(count) - count, count)
    places = np.repeat(first, count) + nth * periods
    order = np.argsort(places, kind="stable")
    return places[order], periods[order]


@cache
def _first_multiples() -> tuple[np.ndarray, np.ndarray]:
    return _multiples(1, _GRID)


def _grid(words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of (place, period) for a text of so many words."""
    for low in range(0, words, _GRID):
        places, periods = _multiples(low, low + _GRID) if low else _first_multiples()
        end = np.searchsorted(places, words)
        yield places[:end], periods[:end]


def find_runs(symbols: np.ndarray, fixed: np.ndarray, min_length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, period) of the runs in all texts, by start and period."""
    levels = recompress(symbols, fixed)
    back = mirrored(levels)
    last = len(symbols) - 1
    # Period and the rest of a run are max(min_length / 2, p) words at least, half of them before or behind the place.
    sure = max(1, -(-min_length // 4))
    bounds = np.flatnonzero(fixed)
    found: list[tuple[np.ndarray, ...]] = []
    waiting: list[tuple[np.ndarray, np.ndarray]] = []

    def extend() -> None:
        place, period = (np.concatenate(c) for c in zip(*waiting, strict=True))
        waiting.clear()
        behind, before = np.ones(len(place), dtype=bool), np.ones(len(place), dtype=bool)
        for n in range(1, sure + 1):
            if n < sure:
                behind &= symbols.take(place + n, mode="clip") == symbols.take(place - period + n, mode="clip")
            before &= symbols.take(place - n, mode="clip") == symbols.take(place - period - n, mode="clip")
        place, period = place[behind | before], period[behind | before]
        ahead = agreement(levels, place - period, place)
        behind = agreement(back, last - (place - 1), last - (place - period - 1))
        whole = (ahead + behind >= period) & (ahead + behind + period >= min_length)
        found.append(((place - period - behind)[whole], (place + ahead)[whole], period[whole]))

    candidates = 0
    for start, end in zip(bounds[:-1] + 1, bounds[1:], strict=True):
        words = symbols[start:end]
        for places, periods in _grid(end - start):
            equal = np.flatnonzero(words[places] == words[places - periods])
            waiting.append((places[equal] + start, periods[equal]))
            candidates += len(equal)
            if candidates > 8 * _GRID:
                extend()
                candidates = 0
    if waiting:
        extend()
    if not found:
        return (np.empty(0, dtype=np.int64),) * 3
    start, end, period = (np.concatenate(c) for c in zip(*found, strict=True))
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    # The same stretch also has the multiples of its period; the smallest comes first.
    new = np.ones(len(start), dtype=bool)
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[new], end[new], period[new]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _analyse(texts: list[bytes], min_length: int) -> pa.StructArray:
    words = [text.split() for text in texts]  # splits bytes at ASCII white space only
    sizes = np.array([len(w) for w in words])
    numbers = pa.array([w for text in words for w in text], pa.binary()).dictionary_encode()
    bounds = np.concatenate([[0], np.cumsum(sizes + 1)])
    symbols = np.empty(bounds[-1] + 1, dtype=np.int64)
    fixed = np.zeros(len(symbols), dtype=bool)
    fixed[bounds] = True
    symbols[~fixed] = numbers.indices.to_numpy()
    symbols[bounds] = len(numbers.dictionary) + np.arange(len(bounds))
    start, end, period = find_runs(symbols, fixed, min_length)

    depth = np.zeros(len(symbols) + 1, dtype=np.int64)
    np.add.at(depth, start + period, 1)
    np.add.at(depth, end, -1)
    kept = np.cumsum(depth)[:-1] == 0
    text_of = np.searchsorted(bounds, start) - 1
    collapsed = [
        b" ".join(text if kept[low:high].all() else compress(text, kept[low:high].tolist()))
        for text, low, high in zip(words, bounds[:-1] + 1, bounds[1:], strict=True)
    ]
    runs = pa.StructArray.from_arrays([pa.array(c) for c in (start - bounds[text_of] - 1, end - start, period)], fields=list(_RUN))
    offsets = np.searchsorted(text_of, np.arange(len(texts) + 1)).astype(np.int32)
    return pa.StructArray.from_arrays(
        [pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(pa.array(offsets), runs), pa.array(collapsed, pa.binary()).cast(pa.string())],
        ["n_words", "runs", "collapsed"])


def _in_parts(texts: pa.Array, min_length: int) -> pa.Array:
    """Texts are taken together up to a number of bytes, so memory is bounded by that or by one text."""
    parts: list[pa.StructArray] = []
    held: list[bytes] = []
    size = 0
    for text in texts.cast(pa.binary()).to_pylist():
        if held and size + len(text or b"") > _BYTES:
            parts.append(_analyse(held, min_length))
            held, size = [], 0
        held.append(text or b"")
        size += len(text or b"")
    parts.append(_analyse(held, min_length))
    return pa.concat_arrays(parts)


def periodic_runs(docs: DataFrame, min_length: int = 12) -> DataFrame:
    """``docs`` (text and any other columns) with n_words, runs and collapsed.

    Words are what stands between ASCII white space. A run is a stretch of at least
    ``min_length`` words and two periods in which words one period apart are equal, and which no
    neighbouring word extends; its period is the smallest such distance. ``runs`` holds each
    run's start (word number from 0), length and period, by start and period. ``collapsed`` is the text
    with only the first period of each run, its words joined by one space. A null text counts as
    empty: no words, no runs, an empty collapsed text. Columns of ``docs`` with these names are replaced.
    """

    @F.arrow_udf(f"struct<n_words:bigint,runs:{RUNS},collapsed:string>")
    def analyse(text: pa.Array) -> pa.Array:
        return _in_parts(text, min_length)

    columns = [c for c in docs.columns if c not in ("n_words", "runs", "collapsed")]
    found = docs.select(*columns, analyse(F.col("text").cast("string")).alias("_found"))
    return found.select(*columns, "_found.n_words", "_found.runs", "_found.collapsed")


def run_digest(docs: DataFrame) -> DataFrame:
    """(doc_id, n_runs, start, length, period, exponent_milli, runs_sha256, collapsed_sha256) for each row of ``docs``.

    start to exponent_milli describe the longest run (of equally long ones the first, then the one with the
    smallest period) and are null without runs; exponent_milli is how often the period fits, in
    thousandths. The hashes are of all runs as lines ``start,length,period`` and of the collapsed text.
    """
    found = periodic_runs(docs.select("doc_id", "text"))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        "longest.length", (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
