"""Mixing sources to target weights by Pareto order sampling.

Sources get shares of a word budget by weight, at most ``most_copies`` times what
they hold. A document is then expected ``copies`` times, the same for all
documents of one source and weight. Its whole copies are certain. For the rest it
is in the mix with the probability that is left: documents are ranked by random
odds divided by inclusion odds, and the first ones that fill the source's words
are taken. The random odds come from the document id, so reruns agree.

Only sums by source and one rank limit for each source are gathered; whether a
document is taken follows from its own row and these limits, so texts stay where
they are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitlens.llm.common import broadcast_if_small, stored, word_count

#: Ranks are summed in so many steps before single documents are looked at.
_RANK_STEPS = 4096
#: Times that what is still missing is filled with documents small enough for it.
_PASSES = 3


def fill(groups: DataFrame, within: list[str], weight: str, most: str, total: str, out: str) -> DataFrame:
    """Share ``total`` among rows by ``weight``, none above ``most``; the excess is
    shared again by weight until none is above. Adds column ``out``.

    ``within`` names the columns of what is shared separately. With rows in rising
    order of most / weight, the full ones come first: the shares are settled at
    the first row that its share of what earlier rows leave does not fill.
    """
    ratio = F.col(most) / F.col(weight)
    order = Window.partitionBy(*within).orderBy(ratio, *groups.columns)
    before = F.coalesce(F.sum(most).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    after = F.sum(weight).over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    found = groups.withColumn("_level", (F.col(total) - before) / after)
    settled = F.max(F.when(F.col("_level") < ratio, F.col("_level"))).over(Window.partitionBy(*within))
    share = F.when(settled.isNull(), F.col(most)).otherwise(F.least(F.col(most), settled * F.col(weight)))
    return found.withColumn(out, share).drop("_level")


def _rank(id_col: Column, chance: Column, seed: int) -> Column:
    """Random odds over inclusion odds, mapped from 0..infinity to 0..1."""
    u = (F.shiftrightunsigned(F.xxhash64(id_col, F.lit(seed)), 12) + 0.5) / float(1 << 52)
    odds = (u / (1 - u)) * ((1 - chance) / chance)
    return odds / (1 + odds)


def _chance(copies: Column) -> Column:
    """Expected copies beyond the certain ones."""
    return copies - F.floor(copies + 1e-9)


def _limit(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """First rank of each source that no longer fits: (source, missing, limit).

    ``rows`` are (source, size, rank), ``budgets`` (source, missing).
    """
    step = F.least(F.floor(F.col("rank") * _RANK_STEPS), F.lit(_RANK_STEPS - 1)).cast("int")
    stepped = rows.withColumn("step", step)
    sums = stepped.groupBy("source", "step").agg(F.sum("size").alias("words"))
    order = Window.partitionBy("source").orderBy("step")
    reached = (sums.withColumn("reached", F.sum("words").over(order))
               .join(budgets.withColumnRenamed("source", "_of"), F.col("source").eqNullSafe(F.col("_of")))
               .where("reached > missing").groupBy("source", "missing")
               .agg(F.min("step").alias("at"), F.min_by(F.col("reached") - F.col("words"), "step").alias("start")))
    edge = broadcast_if_small(stored(reached.select(F.col("source").alias("_of"), "missing", "at", "start")))
    near = stepped.join(edge, F.col("source").eqNullSafe(F.col("_of")) & (F.col("step") == F.col("at")))
    order = Window.partitionBy("source").orderBy("rank")  # equal ranks are taken together
    over = near.where("size > 0").withColumn("reached", F.col("start") + F.sum("size").over(order)).where("reached > missing")
    return over.groupBy("source").agg(F.min("rank").alias("limit"))


def mixing_plan(docs: DataFrame, source_weights: tuple[float, ...], budget: float, most_copies: float,
                weight: Column | None, source_col: str, text_col: str, id_col: str, seed: int) -> tuple[DataFrame, DataFrame]:
    """What decides about documents: (source, weight) -> copies, and the rank limits of sources."""
    size = word_count(F.col(text_col))
    rows = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size"),
                              (F.lit(1.0) if weight is None else weight).cast("double").alias("weight")))
    classes = stored(rows.groupBy("source", "weight").agg(F.sum("size").alias("words")))
    sources = classes.groupBy("source").agg(F.sum("words").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    share = F.element_at(F.array(*map(F.lit, map(float, source_weights))), (place % len(source_weights) + 1).cast("int"))
    sources = (sources.withColumn("share", share).withColumn("most", F.col("source_size") * float(most_copies))
               .withColumn("total", F.sum("source_size").over(Window.partitionBy()) * float(budget)))
    targets = fill(sources, [], "share", "most", "total", "target").select(
        F.col("source").alias("_of"), "source_size", "target")
    joined = (classes.join(targets, F.col("source").eqNullSafe(F.col("_of"))).drop("_of")
              .withColumn("share", F.greatest(F.col("weight") * F.col("words"), F.lit(1e-9)))
              .withColumn("most", F.col("words") * float(most_copies)))
    copies = fill(joined, ["source"], "share", "most", "target", "words_out")
    plan = stored(copies.select("source", "weight", "source_size", "target",
                                F.coalesce(F.try_divide("words_out", "words"), F.lit(0.0)).alias("copies")))
    known = broadcast_if_small(plan.select(F.col("source").alias("_of"), F.col("weight").alias("_as"), "copies"))
    ranked = rows.join(known, F.col("source").eqNullSafe(F.col("_of")) & F.col("weight").eqNullSafe(F.col("_as")))
    chance = _chance(F.col("copies"))
    open_rows = stored(ranked.where((chance > 1e-9) & (F.col("size") > 0))
                       .select("source", "size", _rank(F.col("id"), chance, seed).alias("rank"), chance.alias("chance")))
    budgets = open_rows.groupBy("source").agg(F.sum(F.col("size") * F.col("chance")).alias("missing"))
    budgets = stored(budgets)
    limits = []
    for turn in range(_PASSES):
        limit = _limit(open_rows, budgets)
        found = stored(budgets.join(limit.withColumnRenamed("source", "_of"), F.col("source").eqNullSafe(F.col("_of")), "left")
                       .select("source", F.lit(turn).alias("turn"), "missing", F.coalesce("limit", F.lit(2.0)).alias("limit")))
        limits.append(found)
        held = broadcast_if_small(found.select(F.col("source").alias("_of"), "missing", "limit"))
        seen = open_rows.join(held, F.col("source").eqNullSafe(F.col("_of")))
        taken = seen.groupBy("source", "missing").agg(F.sum(F.when(F.col("rank") < F.col("limit"), F.col("size")).otherwise(0)).alias("taken"))
        budgets = stored(taken.select("source", (F.col("missing") - F.col("taken")).alias("missing")))
        left = broadcast_if_small(budgets.select(F.col("source").alias("_to"), F.col("missing").alias("_gap")))
        open_rows = stored(seen.where("rank >= limit").join(left, F.col("source").eqNullSafe(F.col("_to")))
                           .where("size <= _gap").select("source", "size", "rank"))
    steps = reduce(DataFrame.union, limits).groupBy("source").agg(
        F.array_sort(F.collect_list(F.struct("turn", "missing", "limit"))).alias("limits"))
    return plan, stored(steps)


def mix(docs: DataFrame, source_weights: tuple[float, ...] = (5, 2, 1), budget: float = 1.5, most_copies: float = 2,
        weight: Column | None = None, source_col: str = "source", text_col: str = "text", id_col: str = "doc_id",
        seed: int = 17) -> DataFrame:
    """Decide how often the mix takes each document.

    The mix has ``budget`` times the words of ``docs``. Sources, in order of code
    points with null last, share it by ``source_weights``, repeating; none gives
    more than ``most_copies`` times its words. ``weight`` makes documents of a
    source more or less likely; give it few different values.

    Returns the columns of ``docs`` and a struct ``mixed`` with size, source_size,
    target (words of the source in the mix) and copies (long). What a source gives
    differs from its target by less than the smallest document still left out.
    Documents without words have no copies. Rows with the same id and source are
    ranked alike and so taken together; a null id is an id like any other. An earlier
    column ``mixed`` is replaced.
    """
    docs = docs.drop("mixed")
    plan, limits = mixing_plan(docs, source_weights, budget, most_copies, weight, source_col, text_col, id_col, seed)
    known = plan.join(limits.withColumnRenamed("source", "_of"), F.col("source").eqNullSafe(F.col("_of")), "left").select(
        F.struct("source", "weight").alias("_class"), F.struct("source_size", "target", "copies", "limits").alias("_plan"))
    known = broadcast_if_small(stored(known))
    size = word_count(docs[text_col])
    own = docs.withColumn("_size", size).withColumn("_weight", (F.lit(1.0) if weight is None else weight).cast("double"))
    joined = own.join(known, F.col(source_col).eqNullSafe(F.col("_class.source")) & F.col("_weight").eqNullSafe(F.col("_class.weight")))
    copies = F.col("_plan.copies")
    chance = _chance(copies)
    rank = _rank(F.col(id_col), chance, seed)
    # a later pass looks only at documents that earlier ones left and that fit into what is missing
    drawn = F.exists("_plan.limits", lambda x: (rank < x["limit"]) & ((x["turn"] == 0) | (F.col("_size") <= x["missing"])))
    extra = F.when((chance > 1e-9) & F.coalesce(drawn, F.lit(False)), 1).otherwise(0)
    whole = F.when(F.col("_size") > 0, F.floor(copies + 1e-9) + extra).otherwise(0).cast("long")
    return joined.select(*[docs[c] for c in docs.columns], F.struct(
        F.col("_size").alias("size"), F.col("_plan.source_size").alias("source_size"),
        F.col("_plan.target").alias("target"), whole.alias("copies")).alias("mixed"))


def repeat_mixed(mixed: DataFrame) -> DataFrame:
    """Rows of a mix as often as it takes them, without column ``mixed``."""
    times = mixed.where("mixed.copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "mixed.copies")))
    return times.drop("mixed", "_copy")
