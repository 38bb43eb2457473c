from pyspark.sql import functions as F

from tests import rules
from visitlens.functions import domains as D

# Hand-worked URL cases: input and the domain the rule gives.
URL_CASES = [
    ("https://www.example.com/a?b=1#c", "example.com"),
    ("http://blog.example.com", "blog.example.com"),
    ("http://example.com?q=1", "example.com"),
    ("http://example.com#top", "example.com"),
    ("http://https://www.example.com/", "example.com"),
    ("httpss://example.com/", "example.com"),
    ("http://example.com/go?to=https://example.org", "example.com"),
    (" \thttp://example.com\n", "example.com"),
    ("HTTPS://WWW.Example.COM/", "WWW.Example.COM"),
    ("HTTP://http://example.com/", "http:"),
    ("http://www.www.example.com/", "www.example.com"),
    ("http://user@www.example.com:8080/", "user@www.example.com:8080"),
    ("https%3A%2F%2Fwww.example.com%2Fa", "example.com"),
    ("http://example.com%2Fpath", "example.com"),
    ("http://http%3A%2F%2Fexample.com", "http:"),
    ("http://a%2520b.example/", "a%20b.example"),
    ("http://a+b.example/", "a+b.example"),
    ("http://example.com/100%", "example.com"),
    ("http://example.com/%FF", "example.com"),
    ("http://%FF.example/", "�.example"),
    ("http://example.com/a b", "example.com"),
    ("http://%D1%84.example/", "ф.example"),
    ("http://ф.example/", "ф.example"),
    ("http://example.com%20/", "example.com"),
    ("http://", ""),
    ("http:example.com", ""),
    ("ftp://example.com/", None),
    ("mailto:a@example.com", None),
    ("example.com/a", None),
    ("//example.com/a", None),
    ("", None),
    (None, None),
    ("http://[broken/", None),
    ("http://broken]/", None),
    ("http://[::1]:80/", "[::1]:80"),
    (" https://sport.example.com/x", "sport.example.com"),
    ("HTTPs://www.A.test", "A.test"),
    ("https://WWW.a.test", "WWW.a.test"),
]


def test_whitespace_class_matches_python_isspace():
    import re
    pattern = re.compile(D.WHITESPACE_CLASS.replace("\\z", ""))
    for code in range(0x3100):
        ch = chr(code)
        assert bool(pattern.fullmatch(ch)) == ch.isspace(), hex(code)


def test_url_cases(spark):
    df = spark.createDataFrame([(u,) for u, _ in URL_CASES], "url string")
    got = {r.url: r.domain for r in df.select("url", D.extract_domain("url").alias("domain")).collect()}
    for url, expected in URL_CASES:
        assert got[url] == expected, url
        assert rules.domain(url) == expected, url


def test_rule_matches_python_statement_on_real_urls(spark, sf_mid):
    urls = (spark.read.parquet(f"{sf_mid}/histories.parquet")
            .select(F.explode("visits.url").alias("url")).distinct())
    rows = urls.select("url", D.extract_domain("url").alias("domain")).collect()
    assert len(rows) > 100
    bad = [(r.url, r.domain, rules.domain(r.url)) for r in rows if r.domain != rules.domain(r.url)]
    assert bad == []


def test_visit_domains_keeps_shape(spark):
    df = spark.createDataFrame(
        [("a", [("http://x.test/", 1), ("ftp://y", 2), None, ("http://x.test", 3)]),
         ("b", []), ("c", None)],
        "uid string, visits array<struct<url:string,timestamp:bigint>>")
    out = {r.uid: (r.d, r.t, r.doc) for r in df.select(
        "uid", D.visit_domains("visits").alias("d"),
        D.domain_tokens(D.visit_domains("visits")).alias("t"),
        D.domain_document(D.visit_domains("visits")).alias("doc")).collect()}
    assert out["a"] == (["x.test", None, None, "x.test"],
                        ["x.test", "/invalid", "/invalid", "x.test"], "x.test, x.test")
    assert out["b"] == ([], [], "")
    assert out["c"] == (None, [], "")


def test_map_array_keeps_null_arrays_and_elements(spark):
    df = spark.createDataFrame([(["a", None],), ([],), (None,)], "xs array<string>")
    assert [r[0] for r in df.select(D.map_array(F.upper)(F.col("xs"))).collect()] == [["A", None], [], None]
