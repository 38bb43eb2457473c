"""The feature vocabulary and per-history domain counts.

Tokens are the domains of all visits, with a null domain counted as
``INVALID_TOKEN``. The vocabulary ranks distinct tokens by total count,
descending, ties by token in code-point order, and keeps at most ``cap``
of them (262,144 by default, the CountVectorizer default). The terms are sorted
in ranges over all tasks, and a term's rank is its place in its range after the
sizes of the ranges before it, so no task sees more than its own range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.functions.domains import domain_tokens, visit_domains
from visitlens.operators.terms import with_term_counts
from visitlens.session import work_dir

VOCAB_CAP = 1 << 18

# Largest vocabulary that is broadcast for lookups; larger ones are shuffle-joined.
BROADCAST_TERMS = 1 << 20


def token_counts(histories: DataFrame, visits: str = "visits") -> DataFrame:
    """(term, count) over all visits; partial aggregation merges hot terms map-side."""
    return (histories
            .select(F.explode_outer(domain_tokens(visit_domains(visits))).alias("term"))
            .where(F.col("term").isNotNull())
            .groupBy("term").agg(F.count(F.lit(1)).cast("bigint").alias("count")))


def rank_terms(counts: DataFrame, cap: int = VOCAB_CAP) -> DataFrame:
    """Top ``cap`` terms by count then term, with 0-based ``idx``.

    Terms with few counts that cannot be among them are left out before sorting. The
    sorted ranges are stored once, as sorting again could cut them elsewhere.
    """
    work_dir(counts.sparkSession)
    counts = counts.select("term", "count").persist()
    least = _least_count(counts, cap)
    ranges = (counts.where(F.col("count") >= least).orderBy(F.col("count").desc(), F.col("term").asc())
              .select("term", "count", F.spark_partition_id().alias("_range"), F.monotonically_increasing_id().alias("_place")).checkpoint())
    counts.unpersist()
    sizes = ranges.groupBy("_range").agg(F.count("*").alias("n"), F.min("_place").alias("first")).orderBy("_range").collect()
    before, starts = 0, []
    for part in sizes:
        if before < cap:
            starts.append((part["_range"], before - part["first"]))
        before += part.n
    starts = counts.sparkSession.createDataFrame(starts, "_range int, _start long")
    idx = F.col("_place") + F.col("_start")
    return ranges.join(F.broadcast(starts), "_range").where(idx < cap).select("term", "count", idx.cast("int").alias("idx"))


def _least_count(counts: DataFrame, cap: int) -> int:
    """The largest power of two that at least ``cap`` terms reach; 1 if there are fewer terms."""
    sizes = counts.groupBy(F.length(F.bin("count")).alias("digits")).agg(F.count("*").alias("terms")).collect()
    terms = 0
    for digits, n in sorted(((r.digits, r.terms) for r in sizes), reverse=True):
        terms += n
        if terms >= cap:
            return 1 << (digits - 1)
    return 1


def domain_vocabulary(histories: DataFrame, cap: int = VOCAB_CAP) -> DataFrame:
    """The ranked vocabulary (term, count, idx) of the histories."""
    return rank_terms(token_counts(histories), cap)


def vocabulary_terms(counts: DataFrame, cap: int = VOCAB_CAP) -> list[str]:
    """The top ``cap`` terms of (term, count) as a driver-side list in rank order."""
    ranked = rank_terms(counts, cap).select("idx", "term").toArrow().sort_by("idx")
    return ranked.column("term").to_pylist()


def domain_count_maps(histories: DataFrame, vocabulary: DataFrame,
                      keep: tuple[str, ...] = ("uid",), complete: bool = False) -> DataFrame:
    """Each history's vocabulary terms with their counts, as a map.

    Counting happens inside each row. When the caller knows the vocabulary
    holds every token of these histories (``complete``, e.g. it was fitted on
    them and is below its cap) no lookup is needed and the plan has no
    shuffle; otherwise
    entries are checked against the vocabulary with a join (broadcast when
    its row count is within ``BROADCAST_TERMS``, shuffled otherwise) and
    regrouped by history.
    """
    rows = with_term_counts(
        histories.select(*keep, domain_tokens(visit_domains("visits")).alias("_t")),
        F.col("_t"), "_tc").drop("_t")
    if complete:
        return rows.select(*keep, F.map_from_entries("_tc").alias("counts"))
    rid = "_rid"
    rows = rows.withColumn(rid, F.monotonically_increasing_id())
    exploded = rows.select(rid, *keep, F.explode_outer("_tc").alias("e"))
    vocab = vocabulary.select(F.col("term").alias("_term"))
    if vocab.count() <= BROADCAST_TERMS:
        vocab = F.broadcast(vocab)
    joined = exploded.join(vocab, exploded["e.term"] == vocab["_term"], "left")
    entry = F.when(F.col("_term").isNotNull(), F.struct(F.col("e.term").alias("term"), F.col("e.n").alias("n")))
    return (joined.groupBy(rid, *keep)
                  .agg(F.map_from_entries(F.collect_list(entry)).alias("counts"))
                  .drop(rid))


def approx_domain_vocabulary(histories: DataFrame, top: int = 1000, tracked: int = 10_000) -> DataFrame:
    """The ``top`` most frequent terms and their estimated counts in bounded memory.

    At most ``tracked`` terms are counted at once; an estimate is within
    3.5/``tracked`` of all tokens of the true count.
    """
    tokens = (histories.select(F.explode_outer(domain_tokens(visit_domains("visits"))).alias("term"))
              .where(F.col("term").isNotNull()))
    found = tokens.agg(F.expr(f"approx_top_k(term, {top}, {tracked})").alias("found"))
    return found.select(F.inline("found").alias("term", "count")).orderBy(F.col("count").desc(), F.col("term").asc())


def approx_distinct_domains(histories: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct non-null domains."""
    domains = histories.select(F.explode_outer(visit_domains("visits")).alias("d"))
    return domains.agg(F.approx_count_distinct("d", rsd).cast("bigint").alias("domains"))


COVERAGE_CAPS = (1_000, 10_000, 100_000, VOCAB_CAP)


def vocabulary_coverage(histories: DataFrame, caps: tuple[int, ...] = COVERAGE_CAPS) -> DataFrame:
    """For each cap: terms kept and the share of all tokens they cover.

    Helps choose the vocabulary size. Only the top ``max(caps)`` terms are
    ranked. Every visit is one token, so the token total is
    the number of visits, read from the array sizes without extracting domains.
    """
    n = histories.agg(F.coalesce(F.sum(F.when(F.col("visits").isNotNull(), F.size("visits"))),
                                 F.lit(0))).first()[0]
    ranked = rank_terms(token_counts(histories), max(caps))
    per_cap = ranked.agg(
        *[F.count(F.when(F.col("idx") < cap, 1)).cast("bigint").alias(f"t{i}")
          for i, cap in enumerate(caps)],
        *[F.coalesce(F.sum(F.when(F.col("idx") < cap, F.col("count"))), F.lit(0))
           .cast("bigint").alias(f"c{i}") for i, cap in enumerate(caps)])
    stack = "stack(%d, %s) as (cap, terms, covered)" % (
        len(caps), ", ".join(f"{cap}, t{i}, c{i}" for i, cap in enumerate(caps)))
    share = F.col("covered") / F.lit(float(n)) if n else F.lit(None).cast("double")
    return (per_cap.select(F.expr(stack))
            .select(F.col("cap").cast("int").alias("cap"), "terms", "covered", share.alias("share")))
