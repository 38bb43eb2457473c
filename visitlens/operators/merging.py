"""One history per visitor out of repeated and overlapping exports.

A visitor's rows are merged only if they name exactly one class between them: the first
and the last class in label order are then the same. Both combine before the shuffle,
however many rows the visitor has.

Exports overlap: the same visit in two rows is one visit, while a visit that one row
holds twice happened twice. Each row's visits are therefore counted inside the row and
the highest count wins. Counting goes by visitor and visit, which spreads a visitor
with very many rows over all tasks; only the merged history itself comes together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlens.functions.labels import label_at, label_index
from visitlens.operators.terms import with_term_counts

VISIT_DDL = "struct<url:string,timestamp:bigint>"


def with_reason(rows: DataFrame) -> DataFrame:
    """``rows`` (uid, gender_age, ...) with ``class``, the only class its visitor's rows
    name, and ``reason``, why a row cannot be merged (null: it can)."""
    index = label_index("gender_age")
    classes = rows.where(F.col("uid").isNotNull()).groupBy("uid").agg(F.min(index).alias("_first"), F.max(index).alias("_last"))
    reason = (F.when(F.col("uid").isNull(), "no visitor").when(F.col("_first").isNull(), "no valid label")
              .when(F.col("_first") != F.col("_last"), "conflicting labels"))
    only = F.when(F.col("_first") == F.col("_last"), label_at("_first"))
    return rows.join(classes, "uid", "left").select(*rows.columns, only.alias("class"), reason.alias("reason"))


def _visits(visits: Column) -> Column:
    """A null visit is one with null fields."""
    return F.transform(visits, lambda v: F.struct(v["url"].alias("url"), v["timestamp"].alias("timestamp")))


def merge_histories(rows: DataFrame) -> DataFrame:
    """One row (uid, gender_age, visits) per visitor of ``rows`` (uid, class, visits).

    Each visit is kept as often as in the row that holds it most often, by timestamp and
    then url, nulls last. A visitor without visits has an empty list. The order of rows
    and repeated rows change nothing.
    """
    counted = with_term_counts(rows.select("uid", "class", _visits(F.col("visits")).alias("_v")), F.col("_v"), "_c", VISIT_DDL)
    most = (counted.select("uid", "class", F.explode_outer("_c").alias("e"))
            .groupBy("uid", "class", F.col("e.term").alias("visit")).agg(F.max("e.n").alias("n")))
    # Sorted by fields in this order; a flag before each field puts its nulls last.
    at, url = F.col("visit.timestamp"), F.col("visit.url")
    entry = F.struct(at.isNull().alias("no_time"), at.alias("timestamp"), url.isNull().alias("no_url"), url.alias("url"), "n")
    merged = most.groupBy("uid", "class").agg(F.array_sort(F.collect_list(F.when(F.col("n").isNotNull(), entry))).alias("_e"))
    repeated = F.flatten(F.transform("_e", lambda e: F.array_repeat(
        F.struct(e["url"].alias("url"), e["timestamp"].alias("timestamp")), e["n"].cast("int"))))
    return merged.select("uid", F.col("class").alias("gender_age"), repeated.alias("visits"))
