"""Ranking of terms over many tasks, and versions of the domain rule."""

import random

from tests.rules import domain
from visitlens.jobs import reports
from visitlens.operators.vocabulary import rank_terms, vocabulary_terms


def test_ranks_are_those_of_one_sort(spark):
    r = random.Random(9)
    counts = [(f"t{r.randint(0, 10**6)}é{i}", r.choice([1, 1, 1, 2, 3, r.randint(1, 5000)])) for i in range(3000)]
    rows = spark.createDataFrame(counts, "term string, count long").repartition(13)
    ranked = sorted(counts, key=lambda c: (-c[1], c[0]))
    for cap in (1, 40, 1700, 3000, 5000):
        got = sorted((x.idx, x.term, x["count"]) for x in rank_terms(rows, cap).collect())
        assert got == [(i, *c) for i, c in enumerate(ranked[:cap])]
    assert vocabulary_terms(rows, 50) == [term for term, _ in ranked[:50]]
    assert rank_terms(rows.limit(0)).collect() == []


def test_no_task_ranks_all_terms(spark):
    """The sorted ranges stay apart: no step of the plan brings all rows into one partition."""
    rows = spark.range(20_000).selectExpr("cast(id as string) as term", "id % 500 + 1 as count").repartition(16)
    kept = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranked = rank_terms(rows, 10_000)
        sizes = [len(part) for part in ranked.rdd.glom().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", kept)
    assert "SinglePartition" not in ranked._jdf.queryExecution().executedPlan().toString()
    assert sum(sizes) == 10_000 and max(sizes) < 5_000


def test_rule_changes_list_urls_that_change(spark, tmp_path):
    urls = ["http://www.a.test%20/x", "http://%20/", "http://a.test/ ", "http://a.test/", None, "ftp://a", "http://%20www.a.test/"]
    visits = [[(url, 1)] for url in urls * 2] + [None]
    rows = spark.createDataFrame([("u", "x", v) for v in visits], "uid string, gender_age string, visits array<struct<url:string,timestamp:bigint>>")
    rows.write.parquet(str(tmp_path / "histories.parquet"))
    got = {r.url: (r.old_domain, r.new_domain) for r in reports.domain_rule_changes(spark, str(tmp_path)).collect()}
    assert got == {"http://www.a.test%20/x": ("a.test ", "a.test"), "http://%20/": (" ", ""), "http://%20www.a.test/": (" www.a.test", "www.a.test")}
    assert all(new == domain(url) for url, (_, new) in got.items())
    assert reports.domain_rule_changes(spark, str(tmp_path), "current", "current").collect() == []
