"""Reports over labelled histories: URLs, domains, visits and labels.

Every function takes a DataFrame with the history columns (``uid``,
``gender_age``, ``visits``) and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlens.functions.domains import (domain_document, extract_domain, visit_domains,
                                         visit_urls)
from visitlens.functions.labels import is_valid_label
from visitlens.operators.terms import with_term_counts

OUTCOMES = ("null_url", "rejected", "no_authority", "ok")


def distinct_url_domains(histories: DataFrame) -> DataFrame:
    """Every distinct visit URL (null once) with its domain.

    URLs are deduplicated first (map-side partial aggregation), so the rule
    runs once per distinct URL.
    """
    urls = histories.select(F.explode(visit_urls("visits")).alias("url")).distinct()
    return urls.select("url", extract_domain("url").alias("domain"))


def domain_rule_changes(histories: DataFrame, old: str, new: str) -> DataFrame:
    """Distinct visit URLs whose domain differs between two versions of the domain rule."""
    urls = histories.select(F.explode(visit_urls("visits")).alias("url")).distinct()
    both = urls.select("url", extract_domain("url", old).alias("old_domain"), extract_domain("url", new).alias("new_domain"))
    return both.where(~F.col("old_domain").eqNullSafe(F.col("new_domain")))


def project_visit_urls(histories: DataFrame) -> DataFrame:
    """uid and the url of each visit, as an array."""
    return histories.select("uid", visit_urls("visits").alias("urls"))


def with_domains(histories: DataFrame) -> DataFrame:
    """uid, label and the bag of domains of each history."""
    return histories.select("uid", "gender_age", visit_domains("visits").alias("domains"))


def domain_documents(histories: DataFrame) -> DataFrame:
    """uid and the ', '-joined domains of each history."""
    return histories.select("uid", domain_document(visit_domains("visits")).alias("document"))


def visit_rows(histories: DataFrame) -> DataFrame:
    """One row per visit with its 1-based position and domain."""
    return (histories
            .select("uid", "gender_age", F.posexplode("visits").alias("p", "v"))
            .select("uid", "gender_age", (F.col("p") + 1).cast("int").alias("pos"),
                    F.col("v.url").alias("url"), F.col("v.timestamp").alias("timestamp"),
                    extract_domain(F.col("v.url")).alias("domain")))


def url_quality_report(histories: DataFrame) -> DataFrame:
    """Visits per outcome of the domain rule; always the four outcome rows.

    Outcomes are counted inside each history and summed in one global
    aggregation, so no visit row is materialised.
    """
    urls = visit_urls("visits")
    outcome = F.zip_with(urls, visit_domains("visits"), lambda u, d: (
        F.when(u.isNull(), F.lit(OUTCOMES[0]))
         .when(d.isNull(), F.lit(OUTCOMES[1]))
         .when(d == "", F.lit(OUTCOMES[2]))
         .otherwise(F.lit(OUTCOMES[3]))))
    per_row = histories.select(F.coalesce(outcome, F.array().cast("array<string>")).alias("o"))

    def visits_with(name: str):
        return F.sum(F.size(F.filter("o", lambda x: x == name)))

    sums = per_row.agg(*[F.coalesce(visits_with(name), F.lit(0)).cast("bigint").alias(f"n{i}")
                         for i, name in enumerate(OUTCOMES)])
    stacked = sums.select(F.expr(
        "stack(4, " + ", ".join(f"'{n}', n{i}" for i, n in enumerate(OUTCOMES)) + ") as (outcome, visits)"))
    total = F.sum("visits").over(Window.partitionBy(F.lit(1)))
    return stacked.select(
        "outcome", "visits",
        F.when(total > 0, F.col("visits") / total).otherwise(F.lit(0.0)).alias("share"))


def history_domain_profile(histories: DataFrame) -> DataFrame:
    """Size and domain make-up of each history."""
    d = visit_domains("visits")
    return (histories
            .select("uid", F.coalesce(F.size("visits"), F.lit(0)).alias("n"), d.alias("d"))
            .select("uid",
                    F.when(F.col("d").isNull(), 0).otherwise(F.col("n")).cast("bigint").alias("n_visits"),
                    F.coalesce(F.size(F.filter("d", lambda x: x.isNotNull() & (x != ""))), F.lit(0))
                     .cast("bigint").alias("n_domains"),
                    F.coalesce(F.size(F.array_distinct(F.filter("d", lambda x: x.isNotNull() & (x != "")))),
                               F.lit(0)).cast("bigint").alias("n_distinct"),
                    F.coalesce(F.size(F.filter("d", lambda x: x.isNull())), F.lit(0))
                     .cast("bigint").alias("n_rejected")))


def valid_rows(histories: DataFrame) -> DataFrame:
    """Rows whose label is exactly one of the ten classes."""
    return histories.where(is_valid_label("gender_age"))


def domain_label_counts(histories: DataFrame) -> DataFrame:
    """Visits and histories per (class, domain) over rows with a valid label.

    Each history contributes one (domain, count) entry per distinct domain,
    so the shuffle carries at most one row per history and domain, and
    partial aggregation merges hot domains before the exchange.
    """
    rows = with_term_counts(valid_rows(histories).select("gender_age", visit_domains("visits").alias("d")),
                            F.col("d"), "tc")
    return (rows.select("gender_age", F.explode_outer("tc").alias("e"))
                .where(F.col("e").isNotNull())
                .groupBy("gender_age", F.col("e.term").alias("domain"))
                .agg(F.sum("e.n").cast("bigint").alias("visits"),
                     F.count(F.lit(1)).cast("bigint").alias("histories")))


def top_domains_per_label(histories: DataFrame, k: int = 10) -> DataFrame:
    """The k most visited domains of each class (ties by domain).

    ``row_number() <= k`` lets Spark insert a partial per-partition group
    limit before the window's shuffle, so each class's window sees few rows.
    """
    counts = (domain_label_counts(histories)
              .where(F.col("domain") != "")
              .select("gender_age", "domain", "visits"))
    w = Window.partitionBy("gender_age").orderBy(F.col("visits").desc(), F.col("domain").asc())
    return (counts.withColumn("rank", F.row_number().over(w))
                  .where(F.col("rank") <= k)
                  .select("gender_age", F.col("rank").cast("int").alias("rank"), "domain", "visits"))


def preview_rows(histories: DataFrame, n: int = 5) -> DataFrame:
    """The n rows with the smallest uid (nulls last), a repeatable sample."""
    return (histories
            .orderBy(F.col("uid").asc_nulls_last())
            .limit(n)
            .select("uid", "gender_age",
                    F.when(F.col("visits").isNotNull(), F.size("visits")).cast("int").alias("n_visits")))


# SQL statement of the URL projection over a ``histories`` table, in a
# portable dialect; tests run it in DuckDB against the job.
PROJECT_VISIT_URLS_SQL = """
SELECT uid, CASE WHEN visits IS NULL THEN NULL
                 ELSE [v.url FOR v IN visits] END AS urls
FROM histories"""
