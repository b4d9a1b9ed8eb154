"""Placing rows on shards through a permutation-filled lookup table.

Each shard has its own order of preference over the slots of a prime-sized table. The
shards take turns, each claiming its next free slot, so every shard gets the same number
of slots (give or take one), and adding or removing a shard moves few others. A row finds
its shard by hashing its key to a slot.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import blake2b

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SLOTS = 65537
SHARDS = tuple(f"shard-{n:03d}" for n in range(64))


def fill_slots(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """The shard number of each slot. ``slots`` is a prime well above the number of shards."""
    if not shards or len(set(shards)) != len(shards) or len(shards) > slots:
        raise ValueError("shards must be different names, at most one per slot")
    if slots < 2 or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError("the number of slots must be prime")
    hashes = [int.from_bytes(blake2b(name.encode(), digest_size=16).digest(), "big") for name in shards]
    place = [h % slots for h in hashes]
    step = [h // slots % (slots - 1) + 1 for h in hashes]
    owner = [-1] * slots
    for turn in range(slots):
        shard = turn % len(shards)
        while owner[place[shard]] >= 0:
            place[shard] = (place[shard] + step[shard]) % slots
        owner[place[shard]] = shard
    return owner


def slot_table(spark: SparkSession, shards: Sequence[str], slots: int = SLOTS) -> DataFrame:
    """(slot, shard): ``slots`` rows, however large the data."""
    owners = F.split(F.lit(",".join(map(str, fill_slots(shards, slots)))), ",")
    names = F.split(F.lit("\n".join(shards)), "\n")
    return spark.range(1).select(F.posexplode(owners).alias("slot", "owner")).select(
        "slot", F.element_at(names, F.col("owner").cast("int") + 1).alias("shard"))


def place(rows: DataFrame, shards: Sequence[str] = SHARDS, key: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """``rows`` with two more columns: slot and shard (replacing columns of these names).

    Equal keys share a shard. Rows with a null key are spread by their other values, so
    they don't gather in one shard. The broadcast table has ``slots`` rows of a few bytes.
    """
    rows = rows.drop("slot", "shard")
    rest = [c for c, kind in rows.dtypes if c != key and "map<" not in kind and "variant" not in kind]
    spread = F.when(F.col(key).isNotNull(), F.xxhash64(F.col(key).cast("string"))).otherwise(F.xxhash64(*rest) if rest else F.lit(0))
    table = slot_table(rows.sparkSession, shards, slots)
    return rows.withColumn("slot", F.pmod(spread, F.lit(slots)).cast("int")).join(F.broadcast(table), "slot").select(
        *rows.columns, "slot", "shard")
