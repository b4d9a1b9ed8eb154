"""Aligning the tokens that two tokenizers make of the same texts.

Equal texts are aligned once: a shuffle by the full text leaves one row of each with its number of copies, by
which its links count, and the measures are joined back to the documents. Neither
tokenizer lets a token run from a word into the space after it, so a text is the sequence of
its words, and tasks remember how they aligned a word.

Texts are aligned in chunks, and each chunk adds up its links before they are shuffled. The corpus-wide
counts return to the chunks that hold these links, never as one row per text and link.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cache
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropdrain.session import work_path

_CHUNK_CHARACTERS = 2_000_000
_REMEMBERED_WORDS = 100_000
_SPACE_AFTER_SPACE = re.compile(r"\s ")
_ID_BITS = 32
_ALIGNED = (
    "text_key string, chunk long, n_a long, n_b long, n_groups long, n_links long, groups string, "
    "pair_numbers array<int>, pair_links array<int>, pairs array<long>, pair_totals array<long>"
)
_MEASURES = ["n_a", "n_b", "n_groups", "n_links"]


class Aligned(NamedTuple):
    """A list of words as both tokenizers see them, one entry per word. The links (A id << 32 | B id, one for each two
    tokens that share bytes) of all words follow each other; ``groups`` is null if the tokens don't spell the word."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    groups: list[str | None]
    links: np.ndarray


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """The values one after the other, and how many each list has."""
    sizes = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), np.int64, sizes.sum()), sizes


def _id_lists(a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray) -> tuple[bytes, np.ndarray]:
    """``a1,a2|b1;a3|b2,b3;`` for all groups, and where the text of each group ends."""
    a_to, b_to = (np.cumsum(np.bincount(g)) for g in (group_a, group_b))
    ids, marks = np.empty(len(a) + len(b), dtype=np.int64), np.full(len(a) + len(b), ord(","), dtype=np.uint8)
    ids[np.arange(len(a)) + np.append(0, b_to)[group_a]] = a
    ids[np.arange(len(b)) + a_to[group_b]] = b
    marks[a_to + np.append(0, b_to[:-1]) - 1] = ord("|")
    marks[a_to + b_to - 1] = ord(";")
    digits = len(str(ids.max()))
    powers = 10 ** np.arange(digits - 1, -1, -1)
    text = np.column_stack([(ids[:, None] // powers % 10 + ord("0")).astype(np.uint8), marks])
    shown = np.column_stack([ids[:, None] >= powers, np.ones(len(ids), dtype=bool)])
    shown[:, -2] = True  # an id of 0 is one digit
    return text[shown].tobytes(), np.cumsum(shown.sum(axis=1))[a_to + b_to - 1]


def align(a: list[list[int]], b: list[list[int]], size_a: np.ndarray, size_b: np.ndarray) -> Aligned:
    """Aligns words given as ids of both sides, which spell the same bytes; ``size_a`` and ``size_b`` are the bytes of each id."""
    (ids_a, n_a), (ids_b, n_b) = _flat(a), _flat(b)
    ends_a, ends_b = np.cumsum(size_a[ids_a]), np.cumsum(size_b[ids_b])
    words = ends_a[np.cumsum(n_a) - 1]
    cuts = np.sort(np.concatenate([ends_a, ends_b]), kind="stable")
    again = np.append(False, cuts[1:] == cuts[:-1])
    ends, cuts = cuts[again], cuts[~again]
    links = ids_a[np.searchsorted(ends_a, cuts)] << _ID_BITS | ids_b[np.searchsorted(ends_b, cuts)]
    n_groups = np.searchsorted(ends, words, "right")
    text, at = _id_lists(ids_a, ids_b, np.searchsorted(ends, ends_a), np.searchsorted(ends, ends_b))
    to = at[n_groups - 1].tolist()
    spelled = text.decode()
    groups = [spelled[low:high - 1] for low, high in zip([0, *to], to, strict=False)]
    return Aligned(n_a, n_b, np.diff(n_groups, prepend=0), np.diff(np.searchsorted(cuts, words, "right"), prepend=0), groups, links)


class TokenizerPair:
    """Tokenizer A is a byte-level BPE (the JSON of ``tokenizers``), B a SentencePiece model that puts a
    space before a text. Texts are given with that space."""

    def __init__(self, a: str, b: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_str(a), SentencePieceProcessor(model_proto=b)
        self.a.encode_special_tokens = True
        # Byte-level vocabularies write printable Latin-1 bytes as they are and number the others from 256.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        other = [x for x in range(256) if x not in plain]
        byte = {chr(x): x for x in plain} | {chr(256 + n): x for n, x in enumerate(other)}
        special = {x["content"] for x in json.loads(a).get("added_tokens", [])}
        self.bytes_a = {i: b"" if t in special else bytes(byte[c] for c in t) for t, i in self.a.get_vocab().items()}
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any(re.search("[^▁]▁", piece) for piece in pieces):
            raise ValueError("tokenizer B has pieces that run from a word into the next")
        self.bytes_b = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(pieces)]
        self.size_a = np.zeros(max(self.bytes_a) + 1, dtype=np.int64)
        self.size_a[list(self.bytes_a)] = [len(x) for x in self.bytes_a.values()]
        self.size_b = np.array([len(x) for x in self.bytes_b])
        self.known: dict[str, tuple[list[int], list[int]]] = {}

    def encode(self, words: list[str]) -> list[tuple[list[int], list[int]]]:
        """Ids of A and of B for each word; no ids if one side doesn't spell the word exactly."""
        all_a = [x.ids for x in self.a.encode_batch_fast(words, add_special_tokens=False)]
        all_b = self.b.encode([word[1:] for word in words], num_threads=1)
        together = "".join(words).encode()
        if all(b"".join(map(known.__getitem__, chain.from_iterable(ids))) == together for known, ids in ((self.bytes_a, all_a), (self.bytes_b, all_b))):
            return list(zip(all_a, all_b, strict=True))
        found = []
        for word, a, b in zip(words, all_a, all_b, strict=True):
            exact = b"".join([self.bytes_a[i] for i in a]) == word.encode() == b"".join([self.bytes_b[i] for i in b])
            found.append((a, b) if exact else ([], []))
        return found

    def align(self, words: list[str]) -> Aligned:
        new = [word for word in words if word not in self.known]
        encoded = dict(zip(new, self.encode(new), strict=True))
        ids = [encoded.get(word) or self.known[word] for word in words]
        self.known |= islice(encoded.items(), max(0, _REMEMBERED_WORDS - len(self.known)))
        spelled = np.fromiter((bool(a) for a, _ in ids), bool, len(ids))
        if not spelled.any():
            none = np.zeros(len(ids), dtype=np.int64)
            return Aligned(none, none, none, none, [None] * len(ids), none[:0])
        found = align([a for a, _ in ids if a], [b for _, b in ids if b], self.size_a, self.size_b)
        if spelled.all():
            return found
        counts = np.zeros((4, len(ids)), dtype=np.int64)
        counts[:, spelled] = found[:4]
        groups = iter(found.groups)
        return Aligned(*counts, [next(groups) if s else None for s in spelled], found.links)


@cache
def _pair(a: str, b: bytes) -> TokenizerPair:
    return TokenizerPair(a, b)


def split_words(text: str) -> list[str]:
    """``text``, which starts with a space, cut before each space that doesn't follow white space and
    isn't the last character: alone it would look like an empty text to tokenizer B."""
    words = [" " + word for word in text[1:].split(" ")]
    if words[-1] != " " and not _SPACE_AFTER_SPACE.search(text):
        return words
    joined = words[:1]
    for n, word in enumerate(words[1:], 2):
        if joined[-1][-1].isspace() or (word == " " and n == len(words)):
            joined[-1] += word
        else:
            joined.append(word)
    return joined


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of consecutive stretches of ``values``; stretches may be empty."""
    ends = np.cumsum(sizes)
    total = np.concatenate([[0], np.cumsum(values)])
    return total[ends] - total[ends - sizes]


def _stretches(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of stretches, one stretch after the other."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


def _chunk(keys: list[str], texts: list[str], copies: list[int], pair: TokenizerPair, chunk: int) -> pa.RecordBatch:
    numbers: dict[str, int] = {}
    held = [[numbers.setdefault(word, len(numbers)) for word in split_words(" " + text)] for text in texts]
    words = pair.align(list(numbers))
    if None in words.groups:
        held = [[] if any(words.groups[n] is None for n in text) else text for text in held]
    flat, sizes = _flat(held)
    measures = {name: _sums(getattr(words, name)[flat], sizes) for name in _MEASURES}

    pairs, number = np.unique(words.links, return_inverse=True)
    n_links = words.n_links
    linked = number[_stretches((np.cumsum(n_links) - n_links)[flat], n_links[flat])]
    of_text = np.repeat(np.arange(len(texts)), measures["n_links"])
    met, times = np.unique(of_text * max(1, len(pairs)) + linked, return_counts=True)
    of_text, linked = np.divmod(met, max(1, len(pairs)))
    totals = np.zeros(len(pairs), dtype=np.int64)
    np.add.at(totals, linked, times * np.array(copies, dtype=np.int64)[of_text])
    offsets = pa.array(np.searchsorted(of_text, np.arange(len(texts) + 1)).astype(np.int32))

    def first_row(values: np.ndarray) -> pa.Array:
        return pa.array([values] + [None] * (len(texts) - 1), pa.list_(pa.int64()))

    return pa.RecordBatch.from_pydict({
        "text_key": pa.array(keys, pa.string()), "chunk": pa.array(np.full(len(texts), chunk)),
        **{name: pa.array(measures[name]) for name in _MEASURES},
        "groups": pa.array([";".join([words.groups[n] for n in text]) for text in held], pa.string()),
        "pair_numbers": pa.ListArray.from_arrays(offsets, pa.array(linked.astype(np.int32))),
        "pair_links": pa.ListArray.from_arrays(offsets, pa.array(times.astype(np.int32))),
        "pairs": first_row(pairs), "pair_totals": first_row(totals),
    })


def align_texts(texts: DataFrame, tokenizer_a: str, tokenizer_b: str) -> DataFrame:
    """One row per row of ``texts`` (text_key, text, copies; none null), with its token and group counts and
    ``groups``, the alignment itself. The first row of each chunk also lists the chunk's links."""
    with open(tokenizer_a, encoding="utf-8") as file_a, open(tokenizer_b, "rb") as file_b:
        a, b = file_a.read(), file_b.read()

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, chunk = _pair(a, b), TaskContext.get().partitionId() << 32
        held: tuple[list, list, list] = ([], [], [])
        size = 0
        for batch in (b.slice(n, 256) for b in batches for n in range(0, b.num_rows, 256)):
            for row in zip(*(batch.column(c).to_pylist() for c in ("text_key", "text", "copies")), strict=True):
                if held[0] and size + len(row[1]) > _CHUNK_CHARACTERS:
                    yield _chunk(*held, pair, chunk)
                    held, size, chunk = ([], [], []), 0, chunk + 1
                for values, value in zip(held, row, strict=True):
                    values.append(value)
                size += len(row[1])
        if held[0]:
            yield _chunk(*held, pair, chunk)

    return texts.select("text_key", "text", "copies").mapInArrow(aligned, _ALIGNED)


def _weigh(texts: pa.Table, counts: pa.Table) -> pa.Table:
    """Adds up the corpus-wide counts of each text's links."""
    size = counts.num_rows
    links, best = np.zeros(size, dtype=np.int64), np.zeros(size, dtype=np.int64)
    if size:
        at = counts.column("number").to_numpy()
        links[at], best[at] = counts.column("links").to_numpy(), counts.column("best").to_numpy()
    numbers, times = texts.column("pair_numbers").combine_chunks(), texts.column("pair_links").combine_chunks()
    sizes = numbers.value_lengths().to_numpy()
    number, time = numbers.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
    out = texts.drop_columns(["chunk", "pair_numbers", "pair_links"])
    return out.append_column("n_best", pa.array(_sums(best[number] * time, sizes))).append_column(
        "count_sum", pa.array(_sums(links[number] * time, sizes)))


def alignment_measures(docs: DataFrame, tokenizer_a: str, tokenizer_b: str, shown: Column | None = None) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups) for every row of ``docs`` (doc_id, text).

    n_a and n_b are the tokens of each tokenizer (paths of files as in ``TokenizerPair``), groups the
    stretches between places where tokens of both end, links the pairs of tokens that share bytes. An id
    pair's count is how many links of the corpus, copies of a text included, are of these two ids; count_sum
    adds it over the links, and n_best counts the links whose count no other A id has with the same B id.
    ``groups`` lists the ids (``a1,a2|b1;a3|b2,b3``); ``shown`` replaces it by a text made from it.
    Texts that are null or empty or that the tokens of one side don't spell exactly have zeros and ''.
    """
    spark = docs.sparkSession
    distinct = docs.filter("text <> ''").groupBy("text").agg(F.count("*").alias("copies"))
    keyed = distinct.select(F.sha2("text", 256).alias("text_key"), "text", "copies")
    path = work_path(spark, "aligned-texts")
    groups = F.col("groups") if shown is None else F.when(F.col("n_a") > 0, shown.cast("string")).otherwise("")
    align_texts(keyed, tokenizer_a, tokenizer_b).withColumn("groups", groups).write.option("compression", "zstd").parquet(path)

    pairs = spark.read.parquet(path).filter("pairs is not null").select("chunk", F.posexplode(F.arrays_zip("pairs", "pair_totals")).alias("number", "pair")).select(
        "chunk", "number", F.col("pair.pairs").alias("pair"), F.col("pair.pair_totals").alias("links"))
    counts = pairs.groupBy("pair").agg(F.sum("links").alias("links")).withColumn("b", F.expr(f"pair & {(1 << _ID_BITS) - 1}"))
    most = counts.groupBy("b").agg(F.max("links").alias("most"))  # at most one row per id of tokenizer B
    known = counts.join(F.broadcast(most), "b").select("pair", "links", (F.col("links") == F.col("most")).cast("long").alias("best"))
    back = pairs.select("chunk", "number", "pair").join(known, "pair").select("chunk", "number", "links", "best")
    columns = ["text_key", "chunk", *_MEASURES, "groups", "pair_numbers", "pair_links"]
    measured = spark.read.parquet(path).select(*columns).groupBy("chunk").cogroup(back.groupBy("chunk")).applyInArrow(
        _weigh, "text_key string, n_a long, n_b long, n_groups long, n_links long, groups string, n_best long, count_sum long")

    keys = docs.select("doc_id", F.coalesce(F.sha2("text", 256), F.col("doc_id").cast("string")).alias("text_key"))
    none = {name: F.coalesce(name, F.lit(0)).alias(name) for name in (*_MEASURES, "n_best", "count_sum")}
    return keys.join(measured, "text_key", "left").select("doc_id", *none.values(), F.coalesce("groups", F.lit("")).alias("groups"))
