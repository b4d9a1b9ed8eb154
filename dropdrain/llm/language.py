"""Language identification with error-correcting output codes.

Every language has a codeword. For each bit, a linear classifier on hashed byte trigrams
separates the languages whose codewords have it from the others. A text is given the
language whose codeword fits the bits best, each bit's loss weighted by how well its
classifier did in training, so a few wrong bits are outvoted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
DOCS_PER_LANGUAGE = 500
BUCKETS = 1 << 16
#: Texts whose best two languages are closer than this in score are flagged as ambiguous.
MIN_LEAD = 0.02
_CHUNK = 1 << 18


def trigrams(text: bytes) -> Iterator[np.ndarray]:
    """Hashed trigrams of the text between two spaces, in bounded chunks."""
    codes = np.frombuffer(b" " + text + b" ", dtype=np.uint8)
    for start in range(0, len(codes) - 2, _CHUNK):
        c = codes[start:start + _CHUNK + 2].astype(np.uint32)
        yield ((c[:-2] | c[1:-1] << 8 | c[2:] << 16) * np.uint32(2654435761)) >> np.uint32(16)


def codewords(languages: int) -> np.ndarray:
    """One row of +1 and -1 per language: all different splits for up to five languages, else
    seeded random splits, 15 for each doubling of the number of languages."""
    if languages <= 5:
        splits = [np.isin(np.arange(languages), (0, *others)) for n in range(languages - 1)
                  for others in combinations(range(1, languages), n)]
    else:
        rng = np.random.default_rng(languages)
        splits = [rng.permutation(languages) < languages // 2 for _ in range(int(15 * np.log2(languages)))]
    return np.where(np.array(splits, dtype=bool).reshape(len(splits), languages).T, 1.0, -1.0)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def bits(self, text: bytes) -> np.ndarray:
        total, count = np.zeros(self.weights.shape[1]), 0
        for grams in trigrams(text):
            total += self.weights.take(grams, axis=0).sum(axis=0, dtype=np.float64)
            count += len(grams)
        return total / max(count, 1)

    def decode(self, bits: np.ndarray) -> np.ndarray:
        """The share of belief in each language."""
        loss = np.logaddexp(0, -self.codes * bits) @ self.trust
        belief = np.exp(loss.min() - loss)
        return belief / belief.sum()


def _profiles(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    sums: dict[str, np.ndarray] = {}
    for frame in frames:
        for lang, text in zip(frame["lang"], frame["text"], strict=True):
            counts = sum(np.bincount(g, minlength=BUCKETS) for g in trigrams(text))
            sums[lang] = sums.get(lang, 0) + counts / counts.sum()
    for lang, profile in sums.items():
        yield pd.DataFrame({"lang": [lang], "profile": [profile / profile.sum()]})


def train(docs: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE) -> LanguageModel:
    """A model of the languages of ``docs`` (doc_id, text, lang), fitted on up to
    ``docs_per_language`` documents of each: those with the smallest hashes. Rows without
    text or lang are not used. The driver gets one trigram profile per language."""
    known = docs.filter("lang is not null and text rlike '\\\\p{L}'")
    first = Window.partitionBy("lang").orderBy("place")
    chosen = (
        known.select("lang", "doc_id", F.xxhash64("doc_id").alias("place")).withColumn("n", F.row_number().over(first))
        .filter(F.col("n") <= docs_per_language).select("lang", "doc_id").distinct()
    )
    # At most docs_per_language small rows for each language.
    sample = known.select("doc_id", "lang", F.lower("text").cast("binary").alias("text")).join(F.broadcast(chosen), ["doc_id", "lang"])
    rows = sample.select("lang", "text").repartition("lang").mapInPandas(_profiles, "lang string, profile array<double>").collect()
    rows.sort(key=lambda r: r["lang"])
    profiles = np.array([r["profile"] for r in rows]).reshape(len(rows), BUCKETS)
    codes = codewords(len(rows))
    rare = 1e-6
    has, lacks = (codes > 0).astype(float), (codes < 0).astype(float)
    if not codes.size:
        return LanguageModel([r["lang"] for r in rows], codes, np.zeros((BUCKETS, 0), dtype=np.float32), np.zeros(0))
    of = lambda side: np.log(side.T @ profiles / np.maximum(side.sum(axis=0), 1)[:, None] + rare)
    weights = (of(has) - of(lacks)).T
    # Scaled so that a language's own profile is three units from the boundary on average.
    margins = codes * (profiles @ weights)
    scale = np.abs(margins).mean(axis=0)
    weights = weights * 3 / np.where(scale > 0, scale, 1)
    trust = 1 / (1 + np.exp(-3 * margins.min(axis=0) / np.where(scale > 0, scale, 1)))
    return LanguageModel([r["lang"] for r in rows], codes, weights.astype(np.float32), trust / trust.mean())


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with lang_pred (STRING), score (0 to 1) and ambiguous (BOOLEAN), replacing columns of
    these names. A text that is null or has no letter is ``und`` with score 0, and so is every
    text when the model knows no language."""
    @F.pandas_udf("lang_pred string, score double, ambiguous boolean")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        beliefs = [model.decode(model.bits(t)) for t in texts]
        best = [int(b.argmax()) for b in beliefs]
        lead = [b[i] - (np.partition(b, -2)[-2] if len(b) > 1 else 0.0) for b, i in zip(beliefs, best, strict=True)]
        return pd.DataFrame({"lang_pred": pd.Series([model.languages[i] for i in best], dtype=object),
                             "score": pd.Series([b[i] for b, i in zip(beliefs, best, strict=True)], dtype=float),
                             "ambiguous": pd.Series(np.array(lead) < MIN_LEAD, dtype=bool)})

    docs = docs.drop("lang_pred", "score", "ambiguous")
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0), "ambiguous": F.lit(True)})
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    found = docs.withColumn("_found", predicted(F.lower(F.coalesce("text", F.lit(""))).cast("binary")))
    return found.select(
        *docs.columns, F.when(has_letter, F.col("_found.lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(has_letter, F.col("_found.score")).otherwise(0.0).alias("score"),
        (~has_letter | F.col("_found.ambiguous")).alias("ambiguous"))


def in_known_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` without the texts that have no letter or fit two languages equally well. All stay if the
    model knows no language, as there is nothing to judge them by."""
    if not model.languages:
        return docs
    return identify(docs, model).filter("not ambiguous").select(*docs.columns)
