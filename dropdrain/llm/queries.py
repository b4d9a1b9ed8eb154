"""The corpus jobs over a folder of tables: each takes (spark, root) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dropdrain.llm import (
    chat, decontamination, embeddings, inner_product, language, lines, mixing, pii, sharding, simhash, token_alignment, toxicity,
)


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def held_out() -> Column:
    """A fixed fifth of the documents, from which no model learns."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, at most one edit for every 16 of its characters."""
    return decontamination.benchmark_leaks(read(spark, root, "documents"), read(spark, root, "benchmark")).select("doc_id", "item_id", "edits")


def similar_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Groups of vectors of one label with cosine of at least 0.98, and the one to keep of each."""
    return embeddings.near_duplicate_vectors(read(spark, root, "embeddings"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic, learned from the labelled documents that are not held out."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    model = toxicity.train(docs, read(spark, root, "labels").filter(~held_out()))
    return toxicity.score(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprints and groups of near-duplicate documents."""
    return simhash.near_duplicates(read(spark, root, "documents"))


def shard_placement(spark: SparkSession, root: str) -> DataFrame:
    """The shard of each document."""
    return sharding.place(read(spark, root, "documents")).select("doc_id", "slot", "shard")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, learned from the documents that are not held out."""
    docs = read(spark, root, "documents").select("doc_id", "text", "lang")
    found = language.identify(docs, language.train(docs.filter(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data and credentials in each document."""
    return pii.span_digest(read(spark, root, "documents"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mixture by source weight takes from each document."""
    return mixing.words_taken(read(spark, root, "documents"))


def chat_transcripts(spark: SparkSession, root: str) -> DataFrame:
    """Each conversation that no longer one repeats, as one ChatML text."""
    return chat.format_chats(read(spark, root, "conversations"))


def unrepeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each document without the lines that repeat an earlier line of the corpus."""
    return lines.drop_repeated_lines(read(spark, root, "documents")).select("doc_id", "text", "n_removed")


def greatest_products(spark: SparkSession, root: str) -> DataFrame:
    """For every hundredth vector, the ten others with the greatest inner products."""
    vectors = read(spark, root, "embeddings")
    return inner_product.greatest_products(vectors, vectors.filter("vec_id % 100 = 0"))


def token_alignment_measures(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level BPE and of a SentencePiece model line up in each document.

    ``tokenizers`` is the folder holding both models (default: environment variable TOKENIZER_DIR)."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    found = token_alignment.alignment_measures(
        read(spark, root, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"),
        shown=F.sha2("groups", 256))
    return found.withColumnRenamed("groups", "groups_sha256")
