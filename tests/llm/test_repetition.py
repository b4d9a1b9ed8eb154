"""Periodic runs against a search of every period. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from dropdrain.llm import repetition


def plain_runs(words, min_length):
    """Every stretch in which words p apart are equal, for every p that is its smallest period."""
    found = []
    for p in range(1, len(words) // 2 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            size = j + p - i
            if j > i and size >= max(min_length, 2 * p) and not any(
                    all(words[k] == words[k + q] for k in range(i, j + p - q)) for q in range(1, p)):
                found.append((i, size, p))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_texts(seed, count):
    rng = random.Random(seed)
    for _ in range(count):
        kinds, n = rng.choice([1, 2, 3, 30]), rng.choice([0, 1, 11, 12, 30, 90])
        words = [f"w{rng.randrange(kinds)}" for _ in range(n)]
        if n > 5 and rng.random() < 0.6:
            start = rng.randrange(n)
            period = rng.randint(1, max(1, (n - start) // 2))
            words = [*words[:start], *(words[start + (i - start) % period] for i in range(start, n))]
        yield words


def test_runs_equal_a_plain_search(spark):
    texts = list(made_up_texts(5, 400))
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    for min_length in (12, 3):
        for row in repetition.periodic_runs(docs, min_length).collect():
            words = texts[row["doc_id"]]
            expected = plain_runs(words, min_length)
            assert [tuple(r) for r in row["runs"]] == expected
            dropped = {i for start, size, period in expected for i in range(start + period, start + size)}
            assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in dropped)
            assert row["n_words"] == len(words)


def test_odd_texts(spark):
    long = " ".join(str(n % 50_000) for n in range(150_000))
    rows = [(1, None), (2, ""), (3, "\t \n"), (4, "a\xa0b\x1cc " * 6), (4, "a\xa0b\x1cc " * 6), (None, "x  " * 20), (7, long)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("runs", F.lit("clash")).withColumn("start", F.lit(1))
    found = {(r["doc_id"]): r for r in repetition.periodic_runs(docs).collect()}
    assert [found[i]["runs"] for i in (1, 2, 3, 4)] == [[], [], [], []]
    assert found[4]["n_words"] == 6  # neither a no-break space nor a separator character ends a word
    assert [tuple(r) for r in found[None]["runs"]] == [(0, 20, 1)] and found[None]["collapsed"] == "x "
    assert [tuple(r) for r in found[7]["runs"]] == [(0, 150_000, 50_000)]
    assert repetition.periodic_runs(docs.limit(0)).count() == 0


def test_digest(spark):
    docs = spark.createDataFrame([(1, "a b " * 7 + "c " * 14 + "end"), (2, None)], "doc_id long, text string")
    first, second = repetition.run_digest(docs).orderBy("doc_id").collect()
    assert first[1:6] == (2, 0, 14, 2, 7000)
    assert first["runs_sha256"] == hashlib.sha256(b"0,14,2\n14,14,1\n").hexdigest()
    assert first["collapsed_sha256"] == hashlib.sha256(b"a b c end").hexdigest()
    empty = hashlib.sha256(b"").hexdigest()
    assert second[1:] == (0, None, None, None, None, empty, empty)
