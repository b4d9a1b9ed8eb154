"""Toxicity by compression distance.

Two zstandard dictionaries are made from labelled documents, one of ordinary text and one
that also holds what is typical of toxic text. Each window of a document is compressed with
both: where the second makes it clearly shorter, the window reads like toxic text. A
logistic curve, fitted on labelled documents that the dictionaries were not made from,
turns the gains of a document's windows into a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropdrain.session import materialize

DOCS_PER_CLASS = 4000
WINDOW_WORDS = 8
TOXIC_WORDS = 400
ORDINARY_WORDS = 12000
#: Least log-likelihood ratio, and least ratio of rates, of a word beginning typical of toxic text.
MIN_EVIDENCE = 20.0
MIN_RATIO = 10.0
# Both dictionaries end with this text and every window begins with it. zstandard then always
# writes a compressed block, and even one short match shows in its length.
_CARRIER = b"~carrier=0123456789~"


class Compressors:
    """Compressed length of a window under both dictionaries."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        settings = zstandard.ZstdCompressionParameters(
            compression_level=5, min_match=5, write_content_size=False, write_checksum=False, write_dict_id=False)

        def compressor(content: bytes):
            words = zstandard.ZstdCompressionDict(content + _CARRIER, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(compression_params=settings)
            return zstandard.ZstdCompressor(dict_data=words, compression_params=settings).compress

        # The filler keeps ordinary text equally far from the window in both.
        self.ordinary, self.toxic = compressor(ordinary + bytes(len(toxic))), compressor(ordinary + toxic)

    def gains(self, text: bytes) -> list[float]:
        """What the logistic curve sees of a text: its largest and second largest gain, the mean
        of its clear gains over all windows, and how many windows it has (logarithm)."""
        words = text.split()
        windows = [b" ".join([_CARRIER, *words[n:n + WINDOW_WORDS]]) for n in range(0, len(words), WINDOW_WORDS)]
        gains = sorted((len(self.ordinary(w)) - len(self.toxic(w)) for w in windows), reverse=True)
        first, second = (gains + [0, 0])[:2]
        clear = sum(g for g in gains if g > 1)
        return [float(first), float(second), clear / max(len(gains), 1), float(np.log1p(len(gains)))]


@dataclass(frozen=True)
class ToxicityModel:
    ordinary: bytes
    toxic: bytes
    weights: np.ndarray
    mean: np.ndarray
    spread: np.ndarray

    def scores(self, gains: np.ndarray) -> np.ndarray:
        z = (gains - self.mean) / self.spread @ self.weights[1:] + self.weights[0]
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _places(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for text, toxic in zip(frame["text"], frame["toxic"], strict=True):
            words = [w.decode() for w in text.encode().split()]
            found = set(zip([""] + [w[-4:] for w in words], words, strict=False))
            yield pd.DataFrame(found, columns=["before", "word"]).assign(toxic=toxic)


def _contexts(sample: DataFrame) -> DataFrame:
    """(word, toxic, ordinary): in how many different places each word stands, a place being the end
    of the word before it. Copies of a document repeat its places, so they count once."""
    texts = sample.select(F.lower("text").alias("text"), F.col("toxic").cast("int").alias("toxic"))
    places = texts.mapInPandas(_places, "before string, word string, toxic int").distinct()
    return places.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("ordinary"))


def _beginnings(words: DataFrame) -> DataFrame:
    """``words`` with each word's first four to nine characters (``beginning``), one row for each length."""
    lengths = F.sequence(F.lit(4), F.least(F.lit(9), F.length("word")))
    return words.filter(F.length("word") >= 4).select("*", F.explode(
        F.transform(lengths, lambda n: F.substring(F.col("word"), F.lit(1), n))).alias("beginning"))


def _evidence(a: Column, b: Column, all_a: int, all_b: int) -> Column:
    """Log-likelihood ratio of ``a`` of ``all_a`` against ``b`` of ``all_b``."""
    rate = (a + b) / (all_a + all_b)

    def part(k: Column, n: int) -> Column:
        return F.when(k > 0, k * F.log(k / n / rate)).otherwise(0.0) + F.when(k < n, (n - k) * F.log((1 - k / n) / (1 - rate))).otherwise(0.0)

    return 2 * (part(a, all_a) + part(b, all_b))


def _dictionaries(sample: DataFrame) -> tuple[bytes, bytes]:
    words = materialize(_contexts(sample))
    all_toxic, all_ordinary = (n or 0 for n in words.agg(F.sum("toxic"), F.sum("ordinary")).first())
    ordinary = words.orderBy(F.desc("ordinary"), "word").limit(ORDINARY_WORDS).collect()
    typical = []
    if all_toxic and all_ordinary:
        beginnings = _beginnings(words)
        evidence = _evidence(F.col("toxic"), F.col("ordinary"), all_toxic, all_ordinary)
        marked = beginnings.groupBy("beginning").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")).filter(
            F.col("toxic") / all_toxic > MIN_RATIO * F.col("ordinary") / all_ordinary
        ).select("beginning", evidence.alias("evidence")).filter(F.col("evidence") >= MIN_EVIDENCE)
        found = beginnings.filter("toxic > 0").join(marked, "beginning")
        whole = found.select("word", "toxic").distinct().orderBy(F.desc("toxic"), "word").limit(TOXIC_WORDS).collect()
        # Of each word also the beginning that says most, for words that only start alike.
        best = found.groupBy("word").agg(
            F.max(F.struct("evidence", F.length("beginning"), F.col("beginning").alias("word"))).alias("best"))
        begun = best.select("best.evidence", "best.word").distinct().orderBy(F.desc("evidence"), "word").limit(TOXIC_WORDS).collect()
        typical = begun + whole
    # The most frequent words come last, where matches are cheapest.
    text = lambda rows: b"".join(b" " + r["word"].encode() for r in reversed(rows))
    return text(ordinary), text(typical)


def _fit(gains: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Logistic regression by Newton steps, lightly regularized."""
    mean, spread = gains.mean(axis=0), gains.std(axis=0)
    spread = np.where(spread > 0, spread, 1.0)
    x = np.column_stack([np.ones(len(gains)), (gains - mean) / spread])
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (toxic - p) - 0.1 * weights
        weights = weights + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(weights)), slope)
    return weights, mean, spread


def _gains(ordinary: bytes, toxic: bytes, text: Column) -> Column:
    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        compressors = Compressors(ordinary, toxic)
        return pd.Series([compressors.gains(t) for t in texts], dtype=object)

    return measured(F.lower(F.coalesce(text, F.lit(""))).cast("binary"))


def train(docs: DataFrame, labels: DataFrame, docs_per_class: int = DOCS_PER_CLASS) -> ToxicityModel:
    """A model from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0/1), fitted on up to
    ``docs_per_class`` documents of each class: those with the smallest hashes. Documents without
    text or label are not used. Every second document goes to the dictionaries, the others to
    the curve."""
    first = Window.partitionBy("toxic").orderBy("place", "doc_id")
    chosen = (
        labels.filter("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic", F.xxhash64("doc_id").alias("place")).distinct()
        .withColumn("n", F.row_number().over(first)).filter(F.col("n") <= docs_per_class)
        .select("doc_id", "toxic", (F.col("n") % 2).alias("half"))
    )
    # At most docs_per_class small rows for each of two classes, so texts are filtered where they are read.
    sample = materialize(docs.filter("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    ordinary, toxic = _dictionaries(sample.filter("half = 1"))
    rows = sample.filter("half = 0").select("toxic", _gains(ordinary, toxic, F.col("text")).alias("gains")).collect()
    rows.sort(key=lambda r: (r["toxic"], r["gains"]))
    if len({r["toxic"] for r in rows}) < 2:
        certain = float(bool(rows) and rows[0]["toxic"] == 1)
        return ToxicityModel(ordinary, toxic, np.array([60 * certain - 30, 0.0, 0.0, 0.0, 0.0]), np.zeros(4), np.ones(4))
    weights, mean, spread = _fit(np.array([r["gains"] for r in rows]), np.array([r["toxic"] for r in rows], dtype=float))
    return ToxicityModel(ordinary, toxic, weights, mean, spread)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with score (0 to 1) and predicted (1 from 0.5), replacing columns of these names. The whole
    text is scored; a null text scores as an empty one."""
    @F.pandas_udf("double")
    def scored(gains: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.stack(gains)) if len(gains) else np.empty(0))

    docs = docs.drop("score", "predicted")
    return docs.withColumn("score", scored(_gains(model.ordinary, model.toxic, F.col("text")))).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
