"""The domain rule on generated URL-like text agrees with its plain-Python statement."""

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests import rules
from visitlens.functions.domains import extract_domain

# Pieces the rule reacts to: schemes, separators, escapes, brackets, white
# space, a non-ASCII letter and invalid or partial percent escapes.
PIECES = ["http", "https", "HTTP", "s", "://", ":", "//", "/", "?", "#", "@", ":80", "www.", "WWW.",
          "a", "b.test", ".", "[", "]", " ", "\t", "\n", "\xa0", "\u3000", "+", "%", "%2F", "%3A",
          "%20", "%FF", "%D1%84", "%D1", "%2", "%%", "ф", "ftp", "mailto:"]

urls = st.lists(st.sampled_from(PIECES), min_size=0, max_size=12).map("".join)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=st.lists(urls, min_size=50, max_size=80))
def test_rule_agrees_with_python_statement(spark, batch):
    df = spark.createDataFrame([(u,) for u in batch], "url string")
    got = [(r.url, r.d) for r in df.select("url", extract_domain("url").alias("d")).collect()]
    for url, domain in got:
        assert domain == rules.domain(url), repr(url)


def test_rule_agrees_on_seeded_random_urls(spark):
    # A fixed seed gives the same 5,000 URL-like strings on every run.
    rng = random.Random(7)
    batch = ["".join(rng.choice(PIECES) for _ in range(rng.randint(0, 14))) for _ in range(5000)]
    df = spark.createDataFrame([(u,) for u in batch], "url string")
    for r in df.select("url", extract_domain("url").alias("d")).collect():
        assert r.d == rules.domain(r.url), repr(r.url)
