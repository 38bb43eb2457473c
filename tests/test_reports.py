"""Domain reports, vocabulary and count vectors against plain-Python versions."""

from collections import Counter

import pytest

from tests import rules
from visitlens.jobs import reports


@pytest.fixture(scope="module", params=["sf_mid", "odd_dir"])
def data(request, spark):
    folder = request.getfixturevalue(request.param)
    rows = spark.read.parquet(f"{folder}/histories.parquet").collect()
    return folder, rows


def _visits(row):
    return row.visits or []


def _urls(row):
    return [None if v is None else v.url for v in _visits(row)]


def _domains(row):
    return [rules.domain(u) for u in _urls(row)]


def test_extract_domain(spark, data):
    folder, rows = data
    got = reports.extract_domain(spark, folder).collect()
    urls = {u for r in rows for u in _urls(r)}
    assert len(got) == len(urls)
    assert {(r.url, r.domain) for r in got} == {(u, rules.domain(u)) for u in urls}


def test_visit_domains_and_documents(spark, data):
    folder, rows = data
    got = Counter((r.uid, r.gender_age, None if r.domains is None else tuple(r.domains))
                  for r in reports.visit_domains(spark, folder).collect())
    exp = Counter((r.uid, r.gender_age, None if r.visits is None else tuple(_domains(r))) for r in rows)
    assert got == exp
    docs = Counter((r.uid, r.document) for r in reports.domain_document(spark, folder).collect())
    assert docs == Counter((r.uid, ", ".join(d for d in _domains(r) if d is not None)) for r in rows)


def test_visit_rows(spark, data):
    folder, rows = data
    got = Counter(tuple(r) for r in reports.visit_rows(spark, folder).collect())
    exp = Counter()
    for r in rows:
        for i, v in enumerate(_visits(r)):
            url = None if v is None else v.url
            exp[(r.uid, r.gender_age, i + 1, url, None if v is None else v.timestamp, rules.domain(url))] += 1
    assert got == exp


def test_url_quality_and_profile(spark, data):
    folder, rows = data
    counts = Counter()
    for r in rows:
        for u in _urls(r):
            d = rules.domain(u)
            counts["null_url" if u is None else "rejected" if d is None else "no_authority" if d == "" else "ok"] += 1
    total = sum(counts.values())
    got = {r.outcome: (r.visits, r.share) for r in reports.url_quality_report(spark, folder).collect()}
    assert set(got) == {"null_url", "rejected", "no_authority", "ok"}
    for k, (n, share) in got.items():
        assert n == counts[k] and share == pytest.approx(counts[k] / total)
    prof = Counter(tuple(r) for r in reports.history_domain_profile(spark, folder).collect())
    exp = Counter()
    for r in rows:
        d = _domains(r)
        named = [x for x in d if x]
        exp[(r.uid, len(d), len(named), len(set(named)), sum(1 for x in d if x is None))] += 1
    assert prof == exp


def _valid(rows):
    return [r for r in rows if r.gender_age in rules.LABELS]


def test_domain_label_counts_and_top(spark, data):
    folder, rows = data
    visits, hist = Counter(), Counter()
    for r in _valid(rows):
        ds = [d for d in _domains(r) if d is not None]
        for d in ds:
            visits[(r.gender_age, d)] += 1
        for d in set(ds):
            hist[(r.gender_age, d)] += 1
    got = {(r.gender_age, r.domain): (r.visits, r.histories)
           for r in reports.domain_label_counts(spark, folder).collect()}
    assert got == {k: (visits[k], hist[k]) for k in visits}
    top = {(r.gender_age, r.rank): (r.domain, r.visits)
           for r in reports.top_domains_per_label(spark, folder).collect()}
    exp = {}
    for label in rules.LABELS:
        ranked = sorted(((d, n) for (lab, d), n in visits.items() if lab == label and d != ""),
                        key=lambda x: (-x[1], x[0]))[:10]
        for i, (d, n) in enumerate(ranked):
            exp[(label, i + 1)] = (d, n)
    assert top == exp


def _token_counts(rows):
    c = Counter()
    for r in rows:
        c.update(rules.tokens(r.visits))
    return c


def test_vocabulary_and_count_vectors(spark, data):
    folder, rows = data
    counts = _token_counts(rows)
    ranked = sorted(counts.items(), key=lambda x: (-x[1], x[0]))
    got = reports.domain_vocabulary(spark, folder).collect()
    assert [(r.term, r["count"], r.idx) for r in sorted(got, key=lambda r: r.idx)] == \
           [(t, n, i) for i, (t, n) in enumerate(ranked)]
    vec = Counter((r.uid, tuple(sorted(r.counts.items()))) for r in reports.domain_count_vectors(spark, folder).collect())
    assert vec == Counter((r.uid, tuple(sorted(Counter(rules.tokens(r.visits)).items()))) for r in rows)


def test_count_vectors_respect_a_partial_vocabulary(spark, sf_small):
    from visitlens.operators import vocabulary as V
    histories = spark.read.parquet(f"{sf_small}/histories.parquet")
    vocab = V.domain_vocabulary(histories, cap=5).select("term")
    terms = {r.term for r in vocab.collect()}
    got = Counter((r.uid, tuple(sorted(r.counts.items())))
                  for r in V.domain_count_maps(histories, vocab, keep=("uid",)).collect())
    exp = Counter()
    for r in histories.collect():
        c = Counter(t for t in rules.tokens(r.visits) if t in terms)
        exp[(r.uid, tuple(sorted(c.items())))] += 1
    assert got == exp


def test_approximations_within_bounds(spark, data):
    folder, rows = data
    counts = _token_counts(rows)
    n = sum(counts.values())
    ranked = sorted(counts.values(), reverse=True)
    t = ranked[999] if len(ranked) >= 1000 else 0
    got = {r.term: r["count"] for r in reports.approx_domain_vocabulary(spark, folder).collect()}
    assert len(got) <= 1000
    for term, est in got.items():
        assert abs(est - counts[term]) <= 0.001 * n
    for term, c in counts.items():
        if c > t + 0.002 * n:
            assert term in got
        if c < t - 0.002 * n:
            assert term not in got
    distinct = {d for r in rows for d in _domains(r) if d is not None}
    est = reports.approx_distinct_domains(spark, folder).first().domains
    assert abs(est - len(distinct)) <= 0.05 * len(distinct)


def test_preview_rows(spark, data):
    folder, rows = data
    got = reports.preview_rows(spark, folder).collect()
    keyed = sorted(rows, key=lambda r: (r.uid is None, r.uid or ""))[:5]
    assert [r.uid for r in got] == [r.uid for r in keyed]
    for g in got:
        assert any(g.gender_age == r.gender_age and g.n_visits == (None if r.visits is None else len(r.visits))
                   for r in rows if r.uid == g.uid)


def test_vocabulary_coverage(spark, data):
    folder, rows = data
    counts = _token_counts(rows)
    n = sum(counts.values())
    ranked = sorted(counts.items(), key=lambda x: (-x[1], x[0]))
    got = {r.cap: r for r in reports.vocabulary_coverage(spark, folder).collect()}
    assert sorted(got) == [1000, 10000, 100000, 262144]
    for cap, r in got.items():
        top = ranked[:cap]
        assert r.terms == len(top) and r.covered == sum(c for _, c in top)
        assert r.share == pytest.approx(r.covered / n)
