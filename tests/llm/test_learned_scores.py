"""Models learned from text, on small rows made up for the tests."""

import math
import random
from collections import Counter

from pyspark.sql import functions as F

from visitlens.llm import ngrams, quality, toxicity
from visitlens.llm.labelled import labelled_sample


def test_language_model_counts_and_base_scores(spark):
    r = random.Random(5)
    texts = [None, "", "New words only"] + ["the " + " ".join(r.choice("abcde") for _ in range(r.randint(0, 40))) for _ in range(80)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = ngrams.score_texts(docs, F.col("doc_id") % 5 != 2).collect()
    tokens = {i: [*(t or "").lower().split(), None] for i, t in enumerate(texts)}
    count = Counter(w for i, t in tokens.items() if i % 5 != 2 for w in t)
    total = sum(count.values())
    assert len(got) == len(texts)
    for row in got:
        own = tokens[row.doc_id]
        base = sum(math.log10((count[w] + 0.1) / (total + 0.1 * (len(count) + 1))) for w in own)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(count[w] > 0 for w in own), total)
        assert math.isclose(row.base_score, base, rel_tol=1e-9) and row.score < 0


def test_scores_interpolate_pairs_and_words(spark):
    r = random.Random(9)
    texts = [None, "", "unknown words"] + [" ".join(r.choice(["a b", "c", "d e f", r.choice("ghijk")]) for _ in range(r.randint(0, 50))) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {row.doc_id: row.score for row in ngrams.score_texts(docs, F.col("doc_id") % 4 != 2).collect()}
    pairs_of = {i: list(zip([None, *(t or "").split()], [*(t or "").split(), None])) for i, t in enumerate(texts)}
    pairs = Counter(p for i, found in pairs_of.items() if i % 4 != 2 for p in found)
    words = Counter()
    for (_, word), n in pairs.items():
        words[word] += n
    share = lambda n: (n + 0.1) / (sum(words.values()) + 0.1 * (len(words) + 1))
    level = lambda before: words[before].bit_length()
    weights = dict.fromkeys(map(level, words), 0.5)
    seen = [(level(a), n, (n - 1) / (words[a] - 1) / share(words[b] - 1)) for (a, b), n in pairs.items() if words[a] > 1]
    for _ in range(100):  # each occurrence is left out and predicted from the others
        for at in weights:
            own = [(n, weights[at] * ratio) for where, n, ratio in seen if where == at]
            if own:
                weights[at] = sum(n * x / (x + 1 - weights[at]) for n, x in own) / sum(n for n, _ in own)
    weights = {at: min(weight, 0.999) for at, weight in weights.items()}
    for i, found in pairs_of.items():
        mixed = [weights[level(a)] * pairs[a, b] / words[a] + (1 - weights[level(a)]) * share(words[b]) if words[a] else share(words[b]) for a, b in found]
        assert math.isclose(got[i], sum(map(math.log10, mixed)), rel_tol=0.01)


def test_rare_predecessors_have_pair_estimates(spark, monkeypatch):
    r = random.Random(7)
    texts = [None, "never seen before"] + [" ".join(r.choice("abcdefghij") * r.choice([1, 1, 2]) for _ in range(r.randint(0, 60))) for _ in range(90)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = lambda: {row.doc_id: row for row in ngrams.score_texts(docs, F.col("doc_id") % 5 != 1).collect()}
    all_frequent = scores()
    monkeypatch.setattr(ngrams, "FREQUENT_SHARE", 0.05)
    monkeypatch.setattr(ngrams, "_TOKENS_IN_BUCKET", 400)
    some_rare = scores()
    assert len(some_rare) == len(texts)
    for doc_id, row in all_frequent.items():
        other = some_rare[doc_id]
        assert (row.n_tokens, row.n_known) == (other.n_tokens, other.n_known)
        assert math.isclose(row.score, other.score, abs_tol=1e-3) and math.isclose(row.base_score, other.base_score, rel_tol=1e-9)


def test_classifiers_on_texts_they_have_not_seen(spark):
    r = random.Random(6)
    word = lambda: "".join(r.choice("abcdefghij") for _ in range(6))
    rows = []
    for i in range(400):
        words = [word() for _ in range(30)]
        noisy, rude = i % 4 == 0, i % 5 == 0
        words = [w + "%%%" for w in words] if noisy else words
        words[3] = r.choice(["blockhead", "nitwit"]) if rude else words[3]
        rows.append((i, " ".join(words), int(not noisy), int(rude)))
    docs = spark.createDataFrame(rows + [(400, None, None, None), (401, "", 1, 0)], "doc_id long, text string, quality int, toxic int")
    learn = docs.where("doc_id < 300")
    for label, model, score in (("quality", quality.fit, quality.score_quality), ("toxic", toxicity.fit, toxicity.score_toxicity)):
        scored = score(docs, model(labelled_sample(docs.select("doc_id", "text"), learn, label))).collect()
        assert len(scored) == 402 and all(0 <= x.score <= 1 for x in scored)
        held_out = [x for x in scored if 300 <= x.doc_id < 400]
        assert sum((x.score >= 0.5) == (x[label] == 1) for x in held_out) >= 97
        score(docs, model(labelled_sample(docs.select("doc_id", "text"), learn.limit(0), label))).collect()


def test_quality_features_cover_texts_without_spaces():
    start = "漢字" * 100
    plain, noisy = (quality.features((start + end).encode(), quality._Shapes()) for end in ("漢字" * 100, "#1%A" * 50))
    assert set(plain.tolist()) != set(noisy.tolist())
