"""Multinomial naive Bayes over package text, fitted and applied with Spark aggregations.

Documents are (doc keys..., label, tokens). Fitting counts tokens per label; scoring
joins each document's token counts to the per-token log probabilities and sums them.
No document or model passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropdrain.session import materialize


def tokens(*texts: Column) -> Column:
    """Lower-cased word tokens of the given text columns (nulls skipped)."""
    joined = F.concat_ws(" ", *texts)
    return F.filter(F.split(F.lower(joined), r"(?U)\W+"), lambda t: t != "")


def fit(train: DataFrame, alpha: float = 1.0) -> tuple[DataFrame, DataFrame]:
    """(token_model, label_model) from rows (label, tokens).

    token_model: (token, label, logp) for seen pairs; label_model: (label, log_prior,
    unseen_logp), unseen_logp being the smoothed log probability of a token the label
    never produced. Vocabulary size and document count are scalar subqueries.
    """
    counts = materialize(train.select("label", F.explode("tokens").alias("token")).groupBy("label", "token").agg(
        F.count(F.lit(1)).alias("c")))
    vocab = counts.select("token").distinct().agg(F.count(F.lit(1))).scalar()
    n_docs = train.agg(F.count(F.lit(1))).scalar()
    totals = counts.groupBy("label").agg(F.sum("c").alias("total"))
    denom = F.coalesce("total", F.lit(0)) + F.lit(alpha) * vocab
    labels = (
        train.groupBy("label").agg(F.count(F.lit(1)).alias("docs"))
        .join(totals, "label", "left")
        .select("label", F.log(F.col("docs") / n_docs).alias("log_prior"),
                F.log(F.lit(alpha) / denom).alias("unseen_logp"), denom.alias("denom"))
    )
    # The label table has one row per configured label.
    labels = materialize(labels)
    model = counts.join(F.broadcast(labels.select("label", "denom")), "label").select(
        "token", "label", F.log((F.col("c") + F.lit(alpha)) / F.col("denom")).alias("logp"))
    return materialize(model), labels.drop("denom")


def predict(docs: DataFrame, keys: list[str], token_model: DataFrame, label_model: DataFrame,
            labels: list[str]) -> DataFrame:
    """(keys..., label, confidence): the most probable of ``labels`` and its posterior.

    ``labels`` is the configured label set (a handful of values); each document is
    scored once per label by exploding that literal list, then summing its token
    log-probabilities.
    """
    all_labels = F.array(*[F.lit(x) for x in sorted(labels)])
    lm = F.broadcast(label_model)
    tf = docs.select(*keys, F.explode("tokens").alias("token")).groupBy(*keys, "token").agg(
        F.count(F.lit(1)).alias("tf"))
    tf = tf.join(token_model.select("token").distinct(), "token", "left_semi")
    base = docs.select(*keys, F.explode(all_labels).alias("label")).join(lm, "label").select(
        *keys, "label", F.col("log_prior").alias("s"))
    per_token = (
        tf.select(*keys, "token", "tf", F.explode(all_labels).alias("label")).join(lm, "label")
        .join(token_model, ["token", "label"], "left")
        .select(*keys, "label", (F.col("tf") * F.coalesce("logp", "unseen_logp")).alias("s"))
    )
    scores = base.unionByName(per_token).groupBy(*keys, "label").agg(F.sum("s").alias("score"))
    w = Window.partitionBy(*keys)
    return (
        scores.withColumn("best", F.max("score").over(w))
        .withColumn("z", F.sum(F.exp(F.col("score") - F.col("best"))).over(w))
        .withColumn("rank", F.row_number().over(w.orderBy(F.col("score").desc(), F.col("label"))))
        .filter(F.col("rank") == 1)
        .select(*keys, "label", (F.lit(1.0) / F.col("z")).alias("confidence"))
    )
