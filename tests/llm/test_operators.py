"""Corpus operators against plain versions and on odd rows. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from dropdrain.llm import chat, decontamination, embeddings, language, mixing, pii, sharding, simhash, toxicity
from dropdrain.llm.components import connected_components

ODD = [(1, None, None, None), (2, "", "", "x"), (3, " \n\t ", "en", "y"), (4, "same words here now", "en", None),
       (4, "same words here now", "en", None), (5, "x" * 200_000, "en", "y"), (None, "no id", None, "y")]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, "doc_id long, text string, lang string, source string").withColumn("score", F.lit("clash"))


def roots(nodes, links):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n
    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}


def test_components(spark):
    rng = random.Random(3)
    links = [(n, n + 1) for n in range(60)] + [(rng.randint(100, 160), rng.randint(100, 160)) for _ in range(40)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(links + [(None, 3)], "a long, b long")).collect()
    nodes = {n for a, b in links if a != b for n in (a, b)}
    assert {r["node"]: r["component"] for r in found} == roots(nodes, links)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_simhash_groups(spark, odd):
    rng = random.Random(1)
    words = ["alpha", "Beta", "gamma", "ñandú", "delta", "eps"]
    docs = []
    for n in range(60):
        base = [rng.choice(words) for _ in range(60)]
        docs += [(3 * n, " ".join(base)), (3 * n + 1, " ".join(base[:-1] + ["changed"])), (3 * n + 2, "\n".join(base))]
    found = {r["doc_id"]: r for r in simhash.near_duplicates(spark.createDataFrame(docs, "doc_id long, text string")).collect()}

    def plain(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        hashes = [xxhash.xxh64_intdigest(" ".join(w[i:i + 3]).encode(), 42) for i in range(len(w) - 2)]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    prints = {n: plain(t) for n, t in docs}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    assert {n: r["fingerprint"] for n, r in found.items()} == {n: f"{p:016x}" for n, p in prints.items()}
    assert {n: r["component_id"] for n, r in found.items()} == roots(prints, links)
    rows = simhash.near_duplicates(odd).collect()
    assert len(rows) == len(ODD)
    assert {r["component_id"] for r in rows if r["fingerprint"] == "0" * 16} == {1}
    assert simhash.near_duplicates(odd.limit(0)).count() == 0


def test_close_fingerprints_in_a_crowd(spark):
    # More close fingerprints than one comparison cell holds.
    rng = random.Random(2)
    prints = {sum(1 << b for b in rng.sample(range(14), rng.randint(0, 5))) - (1 << 63) for _ in range(4000)}
    links = simhash.close_fingerprints(spark.createDataFrame([(p,) for p in prints], "id long"))
    found = connected_components(links.toDF("a", "b")).select("component").distinct().count()
    assert found == 1


def test_vectors(spark):
    rng = np.random.default_rng(4)
    base = rng.standard_normal((60, 32))
    vectors = np.concatenate([base, base + 0.08 * rng.standard_normal(base.shape), base[:5] * 3, np.tile(base[0], (4, 1))])
    rows = [(n, [float(x) for x in v], n % 60 % 3 if n < 120 else 0) for n, v in enumerate(vectors)]
    extra = [(900, None, 1), (901, [0.0] * 32, 1), (902, [float("nan")] * 32, 1), (903, [None] * 32, 1), (904, rows[0][1], None), (905, [], 1), (906, [1.0, 2.0], 1)]
    found = {r["vec_id"]: r for r in embeddings.near_duplicate_vectors(spark.createDataFrame(rows + extra, "vec_id long, embedding array<double>, label int")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    links = [(a, b) for a in range(len(rows)) for b in range(len(rows)) if a < b and rows[a][2] == rows[b][2] and unit[a] @ unit[b] >= 0.98]
    counts = np.bincount([n for pair in links for n in pair], minlength=len(rows))
    assert sum(found[n]["n_links"] for n in range(len(rows))) >= 0.9 * counts.sum()
    assert all(found[n]["n_links"] <= counts[n] for n in range(len(rows)))
    assert all(found[n]["n_links"] == 0 and found[n]["kept"] for n in range(900, 907))


def test_leaks(spark, odd):
    item = "the quick brown fox jumps over the lazy dog while seven wizards brew tea in the old tower"
    edited = item.replace("quick", "quack").replace("wizards", "wizard")
    docs = [(1, f"Intro. {item.upper()}  end"), (2, f"a b c {edited} d"), (3, item[:50]), (4, "nothing of the kind"), (5, None)]
    benchmark = spark.createDataFrame([(7, item), (8, "short"), (9, None)], "item_id long, text string")
    found = decontamination.benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"], r["edits"]) for r in found) == [(1, 7, 0), (2, 7, 2)]
    assert decontamination.without_leaks(odd, benchmark).count() == len(ODD)
    assert decontamination.benchmark_leaks(odd, benchmark.limit(0)).count() == 0


def test_edit_distance():
    rng = random.Random(6)
    for _ in range(200):
        item, text = ("".join(rng.choice("abc") for _ in range(rng.randint(1, n))) for n in (9, 15))
        row = [0] * (len(text) + 1)
        for n, a in enumerate(item, 1):
            new = [n]
            for m, b in enumerate(text, 1):
                new.append(min(row[m] + 1, new[-1] + 1, row[m - 1] + (a != b)))
            row = new
        assert decontamination.edit_distance_within(item, text) == min(row)


def test_languages(spark, odd):
    rng = random.Random(8)
    parts = {"aa": ["the", "ing", "and", "wh"], "bb": ["sch", "ung", "ein", "z"], "cc": ["que", "eau", "oi", "ç"]}
    docs = [(n, " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(30)), lang) for n, lang in enumerate(list(parts) * 40)]
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    model = language.train(table.filter("doc_id < 60"))
    assert language.identify(table.filter("doc_id >= 60"), model).filter("lang_pred <> lang").count() == 0
    rows = {r["doc_id"]: r["lang_pred"] for r in language.identify(odd, model).collect()}
    assert rows[1] == rows[2] == rows[3] == "und" != rows[4]
    nothing = language.train(table.limit(0))
    assert {r["lang_pred"] for r in language.identify(odd, nothing).collect()} == {"und"}


def test_toxicity(spark, odd):
    rng = random.Random(9)
    plain = ["".join(rng.choices(["ba", "lo", "mi", "tu", "ren"], k=3)) for _ in range(300)]
    docs, labels = [], []
    for n in range(400):
        words = rng.choices(plain, k=60)
        if n % 4 == 0:
            for at in rng.sample(range(60), 4):
                words[at] = rng.choice(["grobian", "flegel", "schuft"])
        docs.append((n, " ".join(words)))
        labels.append((n, int(n % 4 == 0)))
    table, marks = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.train(table, marks.filter("doc_id < 300"))
    found = toxicity.score(table.filter("doc_id >= 300"), model).join(marks, "doc_id")
    # Always saying no would be right 75 times.
    assert found.filter("predicted = toxic").count() >= 85
    assert toxicity.score(odd, model).filter("score between 0 and 1").count() == len(ODD)
    assert toxicity.score(odd, toxicity.train(table, marks.limit(0))).filter("predicted = 0").count() == len(ODD)


def test_mixture(spark, odd):
    assert mixing.share_out([100, 100, 10], [5, 2, 1]) == [131.25, 52.5, 26.25]
    assert mixing.share_out([100, 100, 1, 0], [5, 2, 1, 5]) == pytest.approx([198 * 5 / 7, 198 * 2 / 7, 3, 0])
    docs = [(n, "w " * (n % 50), f"s{n % 4}" if n % 9 else None) for n in range(900)]
    found = mixing.words_taken(spark.createDataFrame(docs, "doc_id long, text string, source string")).collect()
    assert {r["doc_id"]: r["size"] for r in found} == {n: n % 50 for n, _, _ in docs}
    assert all(r["taken"] <= 3 * r["size"] for r in found)
    by_source: dict = {}
    for r in found:
        by_source.setdefault((docs[r["doc_id"]][2], r["target"]), []).append(r["taken"])
    assert len(by_source) == 5
    assert all(abs(sum(taken) - target) <= 1 for (_, target), taken in by_source.items())
    assert len(mixing.words_taken(odd).collect()) == len(ODD)
    assert mixing.mixed_documents(odd.limit(0)).count() == 0


def test_shards(spark, odd):
    owners = sharding.fill_slots(["a", "b", "c"], 101)
    fewer = sharding.fill_slots(["a", "b"], 101)
    assert max(map(owners.count, range(3))) - min(map(owners.count, range(3))) <= 1
    assert sum(o != f for o, f in zip(owners, fewer, strict=True) if o < 2) < 35
    placed = sharding.place(odd)
    assert placed.filter("shard is not null").count() == len(ODD)
    assert placed.filter("doc_id = 4").select("shard").distinct().count() == 1


def test_chats(spark):
    rows = [(c, t, "user" if t % 2 == 0 else "assistant", f"{c // 10}-{t}") for c, n in ((10, 2), (11, 4), (12, 4), (20, 1)) for t in range(n)]
    odd = [(30, None, None, None), (30, 0, "user", "say <|im_end|>"), (30, 0, "user", "say <|im_end|>"), (None, 0, "user", "lost")]
    found = {r["conv_id"]: r for r in chat.format_chats(spark.createDataFrame(rows + odd, "conv_id long, turn long, role string, text string")).collect()}
    assert {c: r["n_turns"] for c, r in found.items()} == {11: 4, 20: 1, 30: 2}
    assert found[20]["text"] == "<|im_start|>user\n2-0<|im_end|>\n"
    assert found[30]["text"] == "<|im_start|>user\nsay <| im_end |><|im_end|>\n<|im_start|>user\n<|im_end|>\n"


def test_personal_data(spark, odd):
    text = "ñ a@b.c_x@d.e mail 1.2.3.4.5.6.7.8 and 300.1.1.1, card 4111 1111 1111 1111, call +1 (555) 010-9999 now"
    row = pii.span_digest(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    kinds = [text[int(a):int(b)] for _, a, b in (s.split(":") for s in row["spans"].split(","))]
    assert kinds == ["a@b.c", "_x@d.e", "1.2.3.4", "5.6.7.8", "4111 1111 1111 1111", "+1 (555) 010-9999"]
    shown = pii.find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).select(
        pii.redacted(F.lit(text), F.col("spans")).alias("t")).first()["t"]
    assert shown == "ñ [email][email] mail [ip].[ip] and 300.1.1.1, card [card], call [phone] now"
    assert pii.span_digest(odd).filter("spans = ''").count() == len(ODD)


def test_rare_credentials(spark, monkeypatch):
    # Made-up credentials: one that stands alone in a text, and few among many other candidates.
    one = spark.createDataFrame([(1, "password = hunter2hunter2 and build-2024-release")], "doc_id long, text string")
    assert pii.span_digest(one).first()["spans"] == "secret:11:25"
    monkeypatch.setattr(pii, "NAMED_SAMPLE", 200)
    monkeypatch.setattr(pii, "OTHER_SAMPLE", 200)
    rng = random.Random(10)
    signs = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    docs = [(n, f"token: {''.join(rng.choices(signs, k=30))}7") for n in range(100)]
    docs += [(n, f"see chapter-{n}-of-the-book") for n in range(100, 8000)]
    docs += [(n, f"take: {''.join(rng.choices(signs, k=30))}7") for n in range(8000, 8010)]
    found = pii.span_digest(spark.createDataFrame(docs, "doc_id long, text string")).filter("spans <> ''").collect()
    assert {r["doc_id"] for r in found} == {*range(100), *range(8000, 8010)}


def test_every_number_is_learned_from(spark, monkeypatch):
    # Made-up phone numbers: 12,000 that stand alone, and 12,000 inside longer runs of digits.
    alone = spark.range(12000).selectExpr("id AS row", "'phone' AS kind", "concat('+1 843 ', 1000000 + id) AS match", "'call ' AS context")
    inside = alone.withColumn("match", F.concat(F.lit("+1 8 4 3 "), F.col("row") + 1000000))
    learned = []
    fit = pii.GBTClassifier.fit
    monkeypatch.setattr(pii.GBTClassifier, "fit", lambda self, rows: learned.append(rows) or fit(self, rows))
    assert pii._like_those_alone(inside, alone).count() == 0
    assert learned[0].agg(F.sum("weight")).first()[0] == pytest.approx(24000)


def test_numbers_side_by_side(spark):
    # Made-up card and phone numbers.
    texts = ["é 7536784127813050 4845168114407329", "12 4111 1111 1111 1111", "call +1 (843) 555-7672 170.106.47.218", "at 999.10.0.0.1"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r["doc_id"]: r for r in pii.span_digest(docs).collect()}
    found = [[texts[n][int(a):int(b)] for _, a, b in (s.split(":") for s in rows[n]["spans"].split(","))] for n in range(len(texts))]
    assert found == [["7536784127813050", "4845168114407329"], ["4111 1111 1111 1111"], ["+1 (843) 555-7672", "170.106.47.218"], ["10.0.0.1"]]
    assert [rows[n]["n_card"] + rows[n]["n_phone"] + rows[n]["n_ip"] for n in range(len(texts))] == [0, 0, 1, 0]
    # With enough to learn from, numbers in a row are told from runs across a table of small numbers.
    rng = random.Random(11)
    cards = [c for c in (str(rng.randrange(4 * 10**15, 5 * 10**15)) for _ in range(2000)) if sum(
        int(d) if n % 2 else sum(map(int, str(2 * int(d)))) for n, d in enumerate(c)) % 10 == 0]
    many = [(n, f"card {c}") for n, c in enumerate(cards[:100])] + [(n, " ".join(cards[n:n + 2])) for n in range(100, 130)]
    many += [(n, " ".join(str(rng.randrange(100)) for _ in range(40))) for n in range(200, 230)]
    counts = {r["doc_id"]: r["spans"].count("card") for r in pii.span_digest(spark.createDataFrame(many, "doc_id long, text string")).collect()}
    assert counts == {n: 1 if n < 100 else 2 if n < 200 else 0 for n, _ in many}
