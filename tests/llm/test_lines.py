"""Line removal against a plain quadratic version."""

from __future__ import annotations

import random

from dropdrain.llm.lines import drop_repeated_lines


def one_edit(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1:
        return False
    start = next((n for n, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    return any(a[start + i:] == b[start + j:] for i, j in ((1, 1), (0, 1), (1, 0), (0, 0)))


def plain(docs: list[tuple]) -> dict:
    seen: list[str] = []
    kept = {}
    for doc_id, text in sorted(docs, key=lambda d: d[0]):
        out = []
        for line in text.split("\n"):
            if line.strip() and any(one_edit(line, s) for s in seen):
                # A later copy of a line whose first occurrence was kept stays comparable as that line.
                seen.append(line)
                continue
            if line.strip():
                seen.append(line)
            out.append(line)
        kept[doc_id] = "\n".join(out)
    return kept


def test_same_as_plain_version(spark):
    # Invented lines over a small alphabet, so that many are one edit apart.
    rng = random.Random(5)
    docs = [(n, "\n".join("".join(rng.choice("abñ ") for _ in range(rng.randint(0, 7))) for _ in range(6))) for n in range(40)]
    found = drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"), one_edit_from=0).collect()
    assert {r["doc_id"]: r["text"] for r in found} == plain(docs)
    assert all(r["n_removed"] == dict(docs)[r["doc_id"]].count("\n") - r["text"].count("\n") or not r["text"] for r in found)


def test_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "same line\n\nsame line", "y"), (3, "same line\n\nsame line", "y"), (4, "same lime", None)]
    found = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, n_removed string"), one_edit_from=9).collect()
    assert sorted((r["doc_id"], r["text"], r["n_removed"]) for r in found if r["text"] is not None) == [
        (2, "", 0), (3, "same line\n", 1), (3, "same line\n", 1), (4, "", 1)]
    assert [r["n_removed"] for r in found if r["text"] is None] == [0]
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_only_long_lines_forgive_an_edit(spark):
    long = "a line of text that is long enough to stay itself when a letter changes"
    docs = [(1, "Answer: 4\nYes\n" + long), (2, "Answer: 7\nYet\n" + long.replace("letter", "lettar")), (3, "Answer: 4"), (4, long + ".")]
    found = {r["doc_id"]: r["text"] for r in drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert found == {1: docs[0][1], 2: "Answer: 7\nYet", 3: "", 4: ""}


def test_very_long_text(spark):
    text = "\n".join(f"line {n % 100_000}" for n in range(200_000))
    found = drop_repeated_lines(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert found["n_removed"] == 100_000 and found["text"] == text[:len(found["text"])]
