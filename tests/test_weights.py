"""Scoring with a given linear model against a plain-Python version."""

import json
import math
from collections import Counter

import pytest

from tests import rules
from tests.test_sources import _python_requests
from visitlens.jobs import weights


@pytest.fixture(scope="module", params=["sf_mid", "odd_dir"])
def data(request, spark):
    folder = request.getfixturevalue(request.param)
    w = {(r.label, r.domain): r.weight
         for r in spark.read.parquet(f"{folder}/class_weights.parquet").collect()}
    b = {r.label: r.bias for r in spark.read.parquet(f"{folder}/class_bias.parquet").collect()}
    rows = spark.read.parquet(f"{folder}/histories.parquet").collect()
    return folder, w, b, rows


def _scores(urls, w, b):
    scores = [b.get(lab, 0.0) for lab in rules.LABELS]
    for u in urls or []:
        d = rules.domain(u)
        if d is None:
            continue
        for i, lab in enumerate(rules.LABELS):
            scores[i] += w.get((lab, d), 0.0)
    return scores


def _predict(urls, w, b):
    s = _scores(urls, w, b)
    return rules.LABELS[s.index(max(s))]


def _urls(row):
    return None if row.visits is None else [None if v is None else v.url for v in row.visits]


def test_score_given_weights(spark, data):
    folder, w, b, rows = data
    got = Counter(tuple(r) for r in weights.score_given_weights(spark, folder).collect())
    assert got == Counter((r.uid, _predict(_urls(r), w, b)) for r in rows)


def test_predict_class_probabilities(spark, data):
    folder, w, b, rows = data
    got = weights.predict_class(spark, folder).collect()
    assert len(got) == 10 * len(rows)
    by_uid = {}
    for r in got:
        by_uid.setdefault(r.uid, []).append(r)
    for r in rows:
        if r.uid is None or sum(1 for x in rows if x.uid == r.uid) > 1:
            continue
        s = _scores(_urls(r), w, b)
        z = sum(math.exp(x - max(s)) for x in s)
        mine = {x.label: (x.score, x.probability) for x in by_uid[r.uid]}
        for i, lab in enumerate(rules.LABELS):
            assert mine[lab][0] == pytest.approx(s[i])
            assert mine[lab][1] == pytest.approx(math.exp(s[i] - max(s)) / z)
        assert sum(p for _, p in mine.values()) == pytest.approx(1.0)


def test_accuracy_confusion_metrics(spark, data):
    folder, w, b, rows = data
    pairs = [(r.gender_age, _predict(_urls(r), w, b)) for r in rows if r.gender_age in rules.LABELS]
    acc = weights.accuracy_given_weights(spark, folder).first()
    assert acc.rows == len(pairs) and acc.correct == sum(1 for a, p in pairs if a == p)
    assert acc.accuracy == pytest.approx(acc.correct / acc.rows)
    conf = {(r.gender_age, r.predicted): r.rows for r in weights.confusion_given_weights(spark, folder).collect()}
    assert conf == dict(Counter(pairs))
    metrics = {r.label: r for r in weights.class_metrics_given_weights(spark, folder).collect()}
    assert set(metrics) == set(rules.LABELS)
    for lab in rules.LABELS:
        support = sum(1 for a, _ in pairs if a == lab)
        pred = sum(1 for _, p in pairs if p == lab)
        correct = sum(1 for a, p in pairs if a == p == lab)
        m = metrics[lab]
        assert (m.support, m.predicted, m.correct) == (support, pred, correct)
        assert m.precision == (pytest.approx(correct / pred) if pred else None)
        assert m.recall == (pytest.approx(correct / support) if support else None)


def test_explanations_add_up_to_the_lead(spark, data):
    folder, w, b, rows = data
    want = Counter()
    for r in rows:
        s = _scores(_urls(r), w, b)
        first, second = sorted(range(10), key=lambda i: (-s[i], i))[:2]
        label, other = rules.LABELS[first], rules.LABELS[second]
        counts, total = Counter(rules.domain(u) for u in _urls(r) or []), b.get(label, 0.0) - b.get(other, 0.0)
        for domain, n in counts.items():
            part = n * (w.get((label, domain), 0.0) - w.get((other, domain), 0.0))
            total += part
            if domain is not None and part:
                want[r.uid, label, other, domain, n, round(part, 9)] += 1
        assert total == pytest.approx(s[first] - s[second], abs=1e-9) and total > -1e-9
    got = weights.explain_predictions(spark, folder).collect()
    assert Counter((*r[:5], round(r.contribution, 9)) for r in got) == want


def test_encode_predictions(spark, data):
    folder, w, b, rows = data
    got = Counter()
    for r in weights.encode_predictions(spark, folder).collect():
        obj = json.loads(r.value)
        got[(obj.get("uid"), obj["gender_age"])] += 1
    assert got == Counter((r.uid, _predict(_urls(r), w, b)) for r in rows)


def test_request_responses(spark, data):
    folder, w, b, _ = data
    log = spark.read.parquet(f"{folder}/request_log.parquet").collect()
    exp = {}
    for req in log:
        for pos, uid, urls in _python_requests(req.body) or []:
            exp[(req.request_id, pos)] = (uid, _predict(urls, w, b))
    got = {(r.request_id, r.pos): (r.uid, r.gender_age)
           for r in weights.request_responses_given_weights(spark, folder).collect()}
    assert got == exp


def test_oov_share(spark, data):
    folder, w, b, _ = data
    known = {d for (_, d) in w}
    msgs = spark.read.parquet(f"{folder}/visit_messages.parquet").collect()
    visits = hits = 0
    for m in msgs:
        if not rules.is_json_object(m.value):
            continue
        obj = json.loads(bytes(m.value).decode())
        for v in obj.get("visits") or []:
            d = rules.domain(None if v is None else v.get("url"))
            if d is not None:
                visits += 1
                hits += d in known
    got = weights.oov_share_messages(spark, folder).first()
    assert (got.visits, got.known) == (visits, hits)


def test_label_drift_messages(spark, data):
    import datetime
    folder, w, b, rows = data
    msgs = spark.read.parquet(f"{folder}/visit_messages.parquet").collect()
    per_day = {}
    for m in msgs:
        if not rules.is_json_object(m.value):
            continue
        obj = json.loads(bytes(m.value).decode())
        vis = obj.get("visits")
        urls = None if vis is None else [None if v is None else v.get("url") for v in vis]
        day = m.timestamp.astimezone(datetime.timezone.utc).date() if m.timestamp.tzinfo else m.timestamp.date()
        per_day.setdefault(day, Counter())[_predict(urls, w, b)] += 1
    valid = Counter(r.gender_age for r in rows if r.gender_age in rules.LABELS)
    n_valid = sum(valid.values())
    got = {(r.day, r.gender_age): r for r in weights.label_drift_messages(spark, folder).collect()}
    assert len(got) == 10 * len(per_day)
    for day, counts in per_day.items():
        total = sum(counts.values())
        for lab in rules.LABELS:
            r = got[(day, lab)]
            assert r.messages == counts[lab]
            assert r.share == pytest.approx(counts[lab] / total)
            assert r.training_share == pytest.approx(valid[lab] / n_valid)
            assert r.share_gap == pytest.approx(counts[lab] / total - valid[lab] / n_valid)
