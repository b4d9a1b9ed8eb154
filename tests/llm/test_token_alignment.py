"""Token alignment against encoding whole texts and comparing all pairs of tokens."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dropdrain.llm import token_alignment


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain(files, texts):
    """Measures of each text by encoding it whole; links by comparing the byte ranges of all tokens."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    from tokenizers.decoders import ByteLevel

    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True

    def ranges(sizes):
        ends = [sum(sizes[:n + 1]) for n in range(len(sizes))]
        return list(zip([0, *ends], ends))

    found = []
    for text in texts:
        whole = (" " + (text or "")).encode()
        ids_a, ids_b = a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")
        bytes_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i in ids_b for p in [b.id_to_piece(i)]]
        if not text or b"".join(bytes_b) != whole or ByteLevel().decode([a.id_to_token(i) for i in ids_a]).encode() != whole:
            found.append(None)
            continue
        # A's tokens may be parts of characters: their sizes are those of their byte-level spelling.
        in_a, in_b = ranges([len(a.id_to_token(i)) for i in ids_a]), ranges([len(x) for x in bytes_b])
        links = [(i, j) for i, x in zip(ids_a, in_a) for j, y in zip(ids_b, in_b) if x[0] < y[1] and y[0] < x[1]]
        groups, start = [], 0
        for end in sorted({e for _, e in in_a} & {e for _, e in in_b}):
            groups.append("|".join(",".join(str(i) for i, r in zip(ids, at) if start <= r[0] < end) for ids, at in ((ids_a, in_a), (ids_b, in_b))))
            start = end
        found.append((len(ids_a), len(ids_b), links, groups))
    count = Counter(link for f in found if f for link in f[2])
    most = Counter()
    for (_, j), n in count.items():
        most[j] = max(most[j], n)
    return [
        (0, 0, 0, 0, 0, 0, "") if f is None else
        (f[0], f[1], len(f[3]), len(f[2]), sum(count[x] == most[x[1]] for x in f[2]), sum(count[x] for x in f[2]), ";".join(f[3]))
        for f in found
    ]


def made_up_texts():
    rng = random.Random(8)
    pieces = ["word", "Wörter", "naïve", "don't", "12345", "x" * 40, "日本語", "🙂", "\n", "\t", " ", "  ", "<s>", "<|endoftext|>", " ", "\x1c", "-", "e.g.", "\r\n"]
    for _ in range(150):
        yield "".join(rng.choice(pieces) + rng.choice(["", " ", " "]) for _ in range(rng.randrange(1, 25)))


def test_equals_whole_texts(spark, files, monkeypatch):
    texts = [*made_up_texts()]
    texts += texts[:20] * 3 + [None, "", " ", "a ▁b", "▁", "same"] * 2
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3).withColumn("groups", F.lit(1))
    expected = plain(files, texts)
    for size in (token_alignment._CHUNK_CHARACTERS, 500):
        monkeypatch.setattr(token_alignment, "_CHUNK_CHARACTERS", size)
        found = {r["doc_id"]: tuple(r)[1:] for r in token_alignment.alignment_measures(docs, *files).collect()}
        for n, text in enumerate(texts):
            assert found[n] == expected[n], text


def test_odd_tables(spark, files):
    docs = spark.createDataFrame([(None, "no id"), (1, "twice"), (1, "twice"), (2, "y" * 100_000), (3, None)], "doc_id long, text string")
    found = token_alignment.alignment_measures(docs, *files, shown=F.length("groups")).collect()
    assert sorted((r["doc_id"] or 0, r["n_groups"] > 0) for r in found) == [(0, True), (1, True), (1, True), (2, True), (3, False)]
    assert token_alignment.alignment_measures(docs.limit(0), *files).count() == 0
    assert token_alignment.alignment_measures(docs.filter("doc_id = 3"), *files).count() == 1
