"""Helpers shared by the corpus operators: text rules, stored results, groups."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from visitlens.session import work_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Characters between words: space, tab, newline, vertical tab, form feed, carriage return.
SPACE = " \t\n\x0b\x0c\r"
#: Rows that a broadcast side may have; beyond it, Spark joins by shuffling.
BROADCAST_ROWS = 1_000_000
#: Bytes of text that a Python worker gets at once.
BATCH_BYTES = 4 << 20
_REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only. Text without other characters takes the faster ``lower``."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def word_count(text: Column) -> Column:
    """Number of words as a long; null text has none."""
    inner = F.btrim(text, F.lit(SPACE))
    return F.when(inner != "", F.size(F.split(inner, r"[\x20\x09-\x0D]+"))).otherwise(0).cast("long")


def map_texts(docs: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: StructType | str,
              batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """``mapInArrow`` in batches of about ``batch_bytes`` at most.

    Texts are far longer than the rows that Spark's own limits suit, and every Python
    worker keeps the memory of its largest batch. The limit is a setting of the session;
    Spark reads it when the result is computed.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(batch_bytes))
    return docs.mapInArrow(function, schema)


def stored(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and go on from there.

    Later steps reread the files, so a lost executor costs no recomputation. The shuffle
    files behind them are of no more use and are removed at once, not when the JVM next
    collects garbage. Spark reads that setting when a query is made.
    """
    spark = df.sparkSession
    work_dir(spark)
    before = spark.conf.get(_REMOVE_SHUFFLES, "false")
    spark.conf.set(_REMOVE_SHUFFLES, "true")
    try:
        return df.select("*").checkpoint()
    finally:
        spark.conf.set(_REMOVE_SHUFFLES, before)


def broadcast_if_small(df: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored, narrow table for broadcasting if it has at most ``most`` rows."""
    return F.broadcast(df) if df.limit(most + 1).count() <= most else df


def without_copies(docs: DataFrame, copies: DataFrame, digest: Column, id_col: str = "doc_id") -> DataFrame:
    """Rows of ``docs`` without those that lost to another row of their group.

    Rows are known by id and ``digest`` of their text, as ids can be null or repeated.
    The stored table ``copies`` has the columns id, digest and stays: all rows with
    that id and digest go, or, with ``stays``, all but one.
    """
    listed = broadcast_if_small(copies.toDF("_copy_id", "_copy_digest", "_stays"))
    same = docs[id_col].eqNullSafe(F.col("_copy_id")) & (digest == F.col("_copy_digest"))
    rest = docs.join(listed, same, "left_anti")
    alike = copies.toDF("_copy_id", "_copy_digest", "_stays").where("_stays")
    if alike.isEmpty():
        return rest
    one = docs.join(broadcast_if_small(alike), same).dropDuplicates(["_copy_id", "_copy_digest"])
    return rest.unionByName(one.drop("_copy_id", "_copy_digest", "_stays"))


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (columns ``a``, ``b``): (node, root).

    ``root`` is the smallest node that can be reached; every linked node has one
    row. Alternates two steps until nothing changes: each node's larger
    neighbours, then its smaller ones, are linked to the smallest neighbour
    instead. Only minima per node are aggregated, and rows of a node with many
    links stay spread over tasks, as the join above them may be split.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _to_smallest(both, "b > a")
        edges = stored(_to_smallest(edges, "b < a"))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct())
        before = now


def _to_smallest(edges: DataFrame, which: str) -> DataFrame:
    """Link each node and those of its neighbours ``b`` that meet ``which`` to the
    smallest of them; edges come out as (larger, smaller), each once."""
    lowest = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
    lowest = lowest.withColumn("low", F.least("low", "node"))
    moved = edges.join(lowest, F.col("a") == F.col("node")).where(which).select(F.col("b").alias("a"), F.col("low").alias("b"))
    own = lowest.select(F.col("node").alias("a"), F.col("low").alias("b"))
    return moved.union(own).where("a <> b").distinct()
