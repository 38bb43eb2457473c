"""Exact deduplication through an extendible-hash index in shared storage.

Every text has a 64-bit key, the hash of its text with A-Z lower-cased. A
directory maps the first bits of a key to a bucket: a bucket with more than
``bucket_keys`` keys is split by one more bit, which doubles the directory where
that is needed. The index is stored sorted by bucket and key, so a task owns a
contiguous range of keys. A key that several rows share is a chain. Only the texts
of such rows are read again; the directory leads each to its bucket, where the texts
of a chain are compared byte by byte.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlens.llm.common import broadcast_if_small, lower_ascii, stored, without_copies

#: Keys that a bucket holds before it is split.
BUCKET_KEYS = 1 << 20
#: Bits by which a directory may be deeper than evenly filled buckets need.
SPARE_BITS = 3


def _prefix(key: Column, depth: int) -> Column:
    return F.shiftrightunsigned(key, 64 - depth).cast("int")


def directory(keys: DataFrame, bucket_keys: int, most_depth: int) -> DataFrame:
    """Directory over different ``key`` values: (prefix, depth, bucket).

    Each prefix of ``most_depth`` bits that occurs has one row. ``depth`` is how
    many bits its bucket uses, the fewest with which the bucket holds at most
    ``bucket_keys`` keys; ``bucket`` is the smallest prefix of the bucket.
    """
    counted = keys.groupBy(_prefix(F.col("key"), most_depth).alias("prefix")).agg(F.count("*").alias("keys"))
    levels = counted.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(most_depth))))
    first = F.expr(f"shiftleft(shiftright(prefix, {most_depth} - depth), {most_depth} - depth)")
    levels = levels.withColumn("bucket", first)
    held = levels.groupBy("depth", "bucket").agg(F.sum("keys").alias("held"), F.collect_list("prefix").alias("prefixes"))
    fits = held.where((F.col("held") <= bucket_keys) | (F.col("depth") == most_depth))
    return fits.select(F.explode("prefixes").alias("prefix"), "depth", "bucket").groupBy("prefix").agg(
        F.min("depth").alias("depth"), F.min_by("bucket", "depth").alias("bucket"))


@dataclass(frozen=True)
class Index:
    """Stored directory (prefix, depth, bucket), its bits, and the entries (bucket, key, rows) by ranges of keys."""

    slots: DataFrame
    depth: int
    entries: DataFrame

    def look_up(self, rows: DataFrame) -> DataFrame:
        """Add to rows with a ``key`` the ``bucket`` that owns it; rows whose key has no bucket go."""
        slots = broadcast_if_small(self.slots.select("prefix", "bucket"))
        return rows.join(slots, _prefix(F.col("key"), self.depth) == F.col("prefix")).drop("prefix")


def index(entries: DataFrame, bucket_keys: int = BUCKET_KEYS) -> Index:
    """Index of ``entries`` (column ``key``). The directory grows with the number of different keys."""
    keys = stored(entries.groupBy("key").agg(F.count("*").alias("rows")))
    depth = math.ceil(math.log2(max(keys.count() / bucket_keys, 1))) + SPARE_BITS
    found = Index(stored(directory(keys, bucket_keys, depth)), depth, keys)
    placed = found.look_up(keys).select("bucket", "key", "rows")
    return replace(found, entries=stored(placed.repartitionByRange("bucket", "key").sortWithinPartitions("bucket", "key")))


def duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bucket_keys: int = BUCKET_KEYS) -> DataFrame:
    """Group rows whose texts are identical after lower-casing A-Z.

    Returns one row per input row: id, keep_id (the largest id of its group),
    group_size, kept and text_sha256 of the lower-cased text. Null text counts as
    empty. A null id is smaller than all others; rows that repeat the largest id
    of a group are all kept, being the same document. Other columns are not read.
    An empty table gives no rows.
    """
    rows = docs.select(F.col(id_col).alias("id"), lower_ascii(F.coalesce(F.col(text_col), F.lit(""))).alias("text"))
    entries = stored(rows.select("id", F.xxhash64("text").alias("key"), F.sha2("text", 256).alias("text_sha256")))
    found = index(entries, bucket_keys)
    chains = broadcast_if_small(found.entries.where("rows > 1").select("key"))
    again = broadcast_if_small(stored(entries.join(chains, "key", "left_semi").select(F.col("id").alias("chained_id")).distinct()))
    chained = rows.join(again, F.col("id").eqNullSafe(F.col("chained_id")), "left_semi").withColumn("key", F.xxhash64("text"))
    # texts of a chain meet in its bucket, after each task has combined its own copies
    groups = (found.look_up(chained).groupBy("bucket", "key", "text").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
              .where("group_size > 1")
              .select(F.sha2("text", 256).alias("shared"), "keep_id", "group_size"))
    size = F.coalesce("group_size", F.lit(1).cast("long"))
    keep = F.when(F.col("shared").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return entries.join(groups, F.col("text_sha256") == F.col("shared"), "left").select(
        F.col("id").alias(id_col), keep.alias("keep_id"), size.alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"), "text_sha256")


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows of ``docs`` without exact copies: of equal texts one row with the largest id stays."""
    found = duplicates(docs, id_col, text_col).where("group_size > 1")
    copies = found.groupBy(id_col, "text_sha256", "kept").agg(F.count("*").alias("rows")).where("not kept or rows > 1")
    digest = F.sha2(lower_ascii(F.coalesce(docs[text_col], F.lit(""))), 256)
    return without_copies(docs, stored(copies.select(id_col, "text_sha256", "kept")), digest, id_col)
