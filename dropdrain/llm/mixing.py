"""Mixing sources to target weights with a low-discrepancy schedule.

Golden-ratio points, mapped through the cumulative weights, deal the slots of the mixture to
the sources, so every stretch of the mixture holds the sources in nearly their target
shares. The n-th slot of a source takes the n-th block of that source's shuffled documents;
all blocks hold the same number of words. A source that is due more words than it has
starts over, up to ``MAX_REPEATS`` times in all.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropdrain.session import materialize

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
BLOCK_WORDS = 4096
GOLDEN = (5**0.5 - 1) / 2
#: Parts into which each source's shuffled order and the schedule are cut for running totals.
_PARTS = 4096
_SLOTS_PER_PART = 1 << 16


@dataclass(frozen=True)
class Source:
    """What one source has and gives: ``slots`` blocks, the last one cut so that ``words`` are met."""

    number: int
    size: int
    target: float
    blocks: int
    slots: int
    words: int


def share_out(sizes: list[int], weights: list[float], max_repeats: float = MAX_REPEATS) -> list[float]:
    """Targets that share the total of ``sizes`` by weight, none above ``max_repeats`` times its
    size; what is over goes to the other sources by weight, again and again."""
    total = float(sum(sizes))
    targets = [0.0] * len(sizes)
    free = [i for i, size in enumerate(sizes) if size > 0]
    while free:
        unit = total / sum(weights[i] for i in free)
        full = [i for i in free if unit * weights[i] > max_repeats * sizes[i]]
        if not full:
            for i in free:
                targets[i] = unit * weights[i]
            break
        for i in full:
            targets[i] = float(max_repeats * sizes[i])
            total -= targets[i]
        free = [i for i in free if i not in full]
    return targets


def _plan(sizes: list[int], weights: tuple[float, ...], block_words: int) -> list[Source]:
    targets = share_out(sizes, [weights[i % len(weights)] for i in range(len(sizes))])
    plan = []
    for number, (size, target) in enumerate(zip(sizes, targets, strict=True)):
        words, blocks = round(target), -(-size // block_words)
        again, rest = divmod(words, size) if size else (0, 0)
        plan.append(Source(number, size, target, blocks, again * blocks + -(-rest // block_words), words))
    return plan


def _running(rows: DataFrame, by: list[str], part: str, order: list, value: str) -> DataFrame:
    """``rows`` with ``before``: the total of ``value`` over the earlier rows of the same ``by``.
    Totals of the parts are summed first, so no task needs all rows of one ``by``."""
    parts = rows.groupBy(*by, part).agg(F.sum(value).alias("held"))
    earlier = Window.partitionBy(*by).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(*by, part, F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("start"))
    within = Window.partitionBy(*by, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inside = rows.withColumn("inside", F.coalesce(F.sum(value).over(within), F.lit(0)))
    return inside.join(starts, [*by, part]).withColumn("before", F.col("start") + F.col("inside")).drop("start", "inside")


def schedule(docs: DataFrame, plan: list[Source]) -> DataFrame:
    """(slot, number, turn): which source fills each slot of the mixture, and that source's
    how-manieth slot it is. Every source gets exactly its planned number of slots: what the
    points give it beyond that is passed over, and what they fall short is added at the end."""
    spark = docs.sparkSession
    total = sum(s.slots for s in plan)
    # Point n of the golden-ratio sequence falls into the source whose stretch of [0, 1) holds it.
    ends, end = [], 0
    for source in plan:
        end += source.slots
        ends.append(end / max(total, 1))
    point = (F.col("slot") * F.lit(GOLDEN)) % 1
    number = F.size(F.filter(F.array(*map(F.lit, ends)), lambda e: e <= point))
    dealt = spark.range(total).select(F.col("id").alias("slot"), F.floor(F.col("id") / _SLOTS_PER_PART).alias("part"), F.lit(1).alias("one"))
    dealt = dealt.withColumn("number", F.least(number, F.lit(len(plan) - 1)))
    turns = _running(dealt, ["number"], "part", ["slot"], "one").select("slot", "number", F.col("before").alias("turn"))
    due = spark.createDataFrame([(s.number, s.slots) for s in plan], "number int, slots long")
    given = turns.groupBy("number").agg(F.count("*").alias("given"))
    missing = (
        due.join(given, "number", "left").withColumn("given", F.coalesce("given", F.lit(0))).filter("given < slots")
        .select("number", F.explode(F.sequence("given", F.col("slots") - 1)).alias("turn"))
        .select((F.lit(total) + F.col("turn")).alias("slot"), "number", "turn")
    )
    return turns.join(F.broadcast(due), "number").filter("turn < slots").select("slot", "number", "turn").unionByName(missing)


def _sized(docs: DataFrame) -> DataFrame:
    """One small row per document: its number of words and a fixed place in its source's shuffled order."""
    shuffled = F.xxhash64(F.lit("order"), F.col("doc_id").cast("string")).bitwiseAND(F.lit((1 << 63) - 1))
    return docs.select(
        "doc_id", "source", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("size"),
        shuffled.alias("shuffled"), F.xxhash64("text").alias("text_hash"), F.monotonically_increasing_id().alias("row"),
    ).withColumn("part", F.shiftright("shuffled", 63 - _PARTS.bit_length() + 1))


def _blocks(sized: DataFrame, block_words: int) -> DataFrame:
    """Documents cut where a block ends: (number, block, row, at, words, opens), ``at`` being the
    place in the source's word stream and ``opens`` whether the document begins here."""
    laid = _running(sized.filter("size > 0"), ["number"], "part", ["shuffled", "text_hash", "row"], "size")
    first, last = F.floor(F.col("before") / block_words), F.floor((F.col("before") + F.col("size") - 1) / block_words)
    cut = laid.select("number", "row", "before", "size", F.explode(F.sequence(first, last)).alias("block"))
    at = F.greatest("before", F.col("block") * block_words)
    end = F.least(F.col("before") + F.col("size"), (F.col("block") + 1) * block_words)
    return cut.select("number", "block", "row", at.alias("at"), (end - at).alias("words"), (at == F.col("before")).alias("opens"))


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame, int]:
    """The mixture of ``docs`` (doc_id, text, source) and what it was made from.

    Returns (documents, mixture, slots). documents has a row per row of ``docs``: row, doc_id,
    text_hash, source, size, source_size and target. mixture has a row per slot and document
    in it: slot, row, words, opens (the document begins here) and pass, how often its source
    had started over. slots is the number of slots that the sources are due.

    Sources are ordered by code point, a null source last, and take ``weights`` in turn.
    Sizes are words split at ASCII white space; null and blank texts have none and are never
    taken. The driver holds one row per source. Other columns are ignored.
    """
    spark = docs.sparkSession
    sized = materialize(_sized(docs))
    found = sized.groupBy("source").agg(F.sum("size").alias("size")).collect()
    found.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    plan = _plan([r["size"] for r in found], weights, block_words)
    sources = F.broadcast(spark.createDataFrame(
        [(r["source"], s.number, s.size, s.target, s.blocks, s.words) for r, s in zip(found, plan, strict=True)],
        "name string, number int, source_size long, target double, blocks long, due long"))
    documents = sized.join(sources, F.col("source").eqNullSafe(F.col("name")))

    slots = schedule(docs, plan).join(sources.select("number", "blocks", "source_size", "due"), "number").select(
        "slot", "number", F.expr("turn % blocks").alias("block"), F.expr("turn div blocks").alias("pass"),
        # In the last pass through a source, words count up to this place in its stream.
        F.when(F.expr("turn div blocks < due div source_size"), F.col("source_size")).otherwise(F.expr("due % source_size")).alias("stop"))
    words = F.least("words", F.col("stop") - F.col("at"))
    mixture = _blocks(documents, block_words).join(slots, ["number", "block"]).filter("stop > at").select(
        "slot", "row", words.alias("words"), "opens", "pass")
    return documents.select("row", "doc_id", "text_hash", "source", "size", "source_size", "target"), mixture, sum(s.slots for s in plan)


def words_taken(docs: DataFrame) -> DataFrame:
    """(doc_id, size, source_size, target, taken, slots) for every row of ``docs``: the words that the
    mixture takes from it, repeats counted, and the slots of the mixture that hold them. See ``mix``."""
    documents, mixture, _ = mix(docs)
    taken = mixture.groupBy("row").agg(F.sum("words").alias("taken"), F.array_sort(F.collect_set("slot")).alias("slots"))
    return documents.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"),
        F.coalesce("slots", F.array().cast("array<long>")).alias("slots"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` as the mixture has them: whole documents, each as often as the mixture begins it, in the
    order of its slots. Equal rows share their number of copies evenly, rounded."""
    documents, mixture, total = mix(docs)
    # A document begins once in each pass through its source, so these are all of its slots.
    slots = F.array_compact(F.array(*(F.min(F.when(F.col("pass") == n, F.col("slot"))) for n in range(MAX_REPEATS))))
    begun = documents.join(mixture.filter("opens"), "row").groupBy("doc_id", "text_hash").agg(F.count("*").alias("copies"), slots.alias("slots"))
    held = documents.groupBy("doc_id", "text_hash").agg(F.count("*").alias("held"))
    same = F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.col("text_hash") == F.col("of_text"))
    each = begun.withColumnsRenamed({"doc_id": "of_id", "text_hash": "of_text"}).join(held, same).select(
        "of_id", "of_text", F.slice("slots", F.lit(1), F.round(F.col("copies") / F.col("held")).cast("int")).alias("slots"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Slots that make up for what the points left short follow at the end, from the planned total on.
    part = F.least(F.expr(f"slot * {parts} div {max(total, 1)}"), F.lit(parts - 1)).cast("int")
    found = docs.select(F.struct(*docs.columns).alias("doc"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash")).join(
        each, F.col("id").eqNullSafe(F.col("of_id")) & (F.col("hash") == F.col("of_text")))
    return found.select("doc", "id", F.explode("slots").alias("slot")).repartitionById(parts, part).sortWithinPartitions("slot", "id").select("doc.*")
