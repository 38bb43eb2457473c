"""Placing rows on shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table of prime
size, and the shards take turns claiming the next slot that is still free. All
shards get nearly the same number of slots, and when one is added or removed most
slots keep their shard. A row's slot is the hash of its key modulo the table size.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A prime number, well above the number of shards; the table is this large at any input size.
SLOTS = 65537


def lookup_table(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """Number of the shard that each slot belongs to."""
    if not 0 < len(set(shards)) == len(shards) <= slots:
        raise ValueError("shards must be different names, at least one and at most one for each slot")
    if slots < 2 or any(slots % d == 0 for d in range(2, int(slots ** 0.5) + 1)):
        raise ValueError(f"{slots} slots: a prime number is needed for every shard to reach every slot")
    at = [xxhash.xxh64_intdigest(s, 1) % slots for s in shards]
    skip = [xxhash.xxh64_intdigest(s, 2) % (slots - 1) + 1 for s in shards]
    owner = [-1] * slots
    for turn in range(slots):
        shard = turn % len(shards)
        while owner[at[shard]] >= 0:
            at[shard] = (at[shard] + skip[shard]) % slots
        owner[at[shard]] = shard
    return owner


def table_frame(spark: SparkSession, shards: Sequence[str], slots: int = SLOTS) -> DataFrame:
    """The lookup table as rows (slot, shard)."""
    owners = F.from_json(F.lit(json.dumps(lookup_table(shards, slots))), "array<int>")
    names = F.from_json(F.lit(json.dumps(list(shards))), "array<string>")
    rows = spark.range(1).select(F.posexplode(owners).alias("slot", "owner"), names.alias("names"))
    return rows.select(F.col("slot").cast("long").alias("slot"), F.get("names", F.col("owner")).alias("shard"))


def slot_of(*keys: Column | str, slots: int = SLOTS) -> Column:
    """Slot of a key; null is a key like any other."""
    return F.pmod(F.xxhash64(*keys), F.lit(slots).cast("long"))


def assign_shards(rows: DataFrame, shards: Sequence[str], key: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """Add struct column ``placed`` (slot, shard) to ``rows``.

    Equal keys go to one shard; choose a key that spreads, such as a document id. An
    earlier column ``placed`` is replaced.
    """
    rows = rows.drop("placed")
    table = F.broadcast(table_frame(rows.sparkSession, shards, slots).select(F.struct("slot", "shard").alias("placed")))
    return rows.join(table, slot_of(rows[key], slots=slots) == table["placed.slot"])
