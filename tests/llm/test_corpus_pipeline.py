"""Stages of the corpus pipeline on repeated rows and ids. All texts are made up for the tests."""

from __future__ import annotations

import glob
import random

from collections import Counter

from corpus_pipeline import STAGES, known_language, mixed_by_source, one_of_each_group, run, sharded, without_benchmark
from dropdrain.llm import mixing

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def _words(rng, count):
    return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(count))


def test_one_row_of_each_group(spark):
    rng = random.Random(12)
    a, b, c, d = (" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(60)) for _ in range(4))
    rows = [(1, a, "x"), (1, a, "x"), (2, a, "x"),  # a repeated row and a copy
            (5, a, "x"), (5, b, "x"),  # one id on a copy and on a text of its own
            (None, c, "x"), (None, c, "y"), (None, b, "x"),  # copies without an id
            (7, d, "y"), (7, d, "x")]
    kept = one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string, source string"), "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, a, "x"), (5, b, "x"), (None, c, "x"), (7, d, "x")], key=str)


def test_documents_stay_without_language_labels(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, None, None)], "doc_id long, text string, lang string")
    assert known_language(spark, docs, "").count() == 2


def test_benchmark_items_leave(spark, tmp_path):
    rng = random.Random(3)
    item = _words(rng, 12)
    spark.createDataFrame([(1, item), (2, "Oslo, 1905")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = [(1, _words(rng, 30)), (2, _words(rng, 9) + " " + item.replace("a", "b", 1)), (3, "In oslo, 1905 it was."), (4, "Oslo, 19056"), (5, None)]
    kept = without_benchmark(spark, spark.createDataFrame(docs, "doc_id long, text string"), str(tmp_path)).collect()
    assert sorted(r["doc_id"] for r in kept) == [1, 4, 5]


def _uneven(runs):
    """The largest distance of the sources' running shares from their final ones, the first tenth aside."""
    total, seen, worst = Counter(runs), Counter(), 0.0
    for n, source in enumerate(runs, 1):
        seen[source] += 1
        if n > len(runs) / 10:
            worst = max(worst, *(abs(seen[s] / n - total[s] / len(runs)) for s in total))
    return worst


def test_shards_keep_the_mixed_order(spark, tmp_path, monkeypatch):
    rng = random.Random(4)
    docs = spark.createDataFrame([(n, _words(rng, 50), "abc"[n % 3]) for n in range(900)], "doc_id long, text string, source string")
    monkeypatch.setattr(mixing.mix, "__defaults__", (mixing.WEIGHTS, 100))
    mixed = [r["doc_id"] for r in mixed_by_source(spark, docs, "").collect()]
    mixed_by_source(spark, docs, "").write.parquet(f"{tmp_path}/mixed")
    files = sorted(glob.glob(f"{tmp_path}/mixed/part-*"))
    in_order = [r for file in files for r in sharded(spark, spark.read.parquet(file), "").collect()]
    assert [r["doc_id"] for r in in_order] == mixed
    assert _uneven([r["source"] for r in in_order]) < 0.05
    monkeypatch.setattr(mixing, "GOLDEN", 0.0)
    assert _uneven([r["source"] for r in mixed_by_source(spark, docs, "").collect()]) > 0.2


def test_whole_pipeline(spark, tmp_path):
    rng = random.Random(6)
    item = _words(rng, 12)
    texts = [_words(rng, 80) for _ in range(60)]
    rows = [(n, text, None, "xy"[n % 2], len(text)) for n, text in enumerate([*texts, texts[3], texts[5] + " " + item])]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = run(spark, str(tmp_path))
    assert found.columns == ["doc_id", "text", "lang", "source", "n_chars", "slot", "shard"]
    ids = {r["doc_id"] for r in found.collect()}
    assert ids <= set(range(60)) and len(ids) > 30
    spark.createDataFrame([], DOCUMENTS).write.parquet(f"{tmp_path}/none/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/none/benchmark.parquet")
    assert run(spark, f"{tmp_path}/none").count() == 0
    assert [name for name, _ in STAGES] == ["language", "near_duplicates", "decontamination", "mixture", "sharding"]
