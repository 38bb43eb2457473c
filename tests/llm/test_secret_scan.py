"""Secrets in texts. All credentials here are made up for the tests."""

import random
import re
import string

from visitlens.llm import secret_scan


def test_patterns_and_their_limits():
    text = 'Token = "abcdefghijkl" token:short pASSword=token=abcdefghijkl AKIA' + "Z" * 14 + " AKIA" + "Z" * 13 + " " + "0a" * 8 + " " + "0" * 15 + " Key apiſecret"
    got = [(kind, text[start:end]) for start, end, kind in secret_scan.known_secrets(text)]
    assert got == [("assign", 'Token = "abcdefghijkl'), ("assign", "pASSword=token=abcdefghijkl"), ("access", "AKIA" + "Z" * 14), ("hex", "0a" * 8)]


def test_random_strings_are_told_from_identifiers(spark):
    r = random.Random(3)
    syllables = "ing the on er re at an tion ver ble and con for men".split()
    word = lambda n: "".join(r.choice(syllables) for _ in range(n))
    sentences = [" ".join(word(r.randint(1, 3)) for _ in range(200)) + " get_user_name MAX_LINE_LENGTH readAllLines 2024-05-17" for _ in range(50)]
    train = spark.createDataFrame([(i, s) for i, s in enumerate([*sentences, 'token = "' + "".join(r.choice("0123456789abcdef") for _ in range(40)), None, ""])], "doc_id long, text string")
    model = secret_scan.fit(secret_scan.labelled_transitions(train))
    secrets = ["".join(r.choice(string.ascii_letters + string.digits) for _ in range(24)) for _ in range(200)]
    ordinary = [word(8) for _ in range(200)] + ["get_all_user_names_by_identifier", "convertAllTheLinesForTheVersion"]
    least = 13.8
    assert sum(model.score(s) > least for s in secrets) >= 198
    assert not [s for s in ordinary if model.score(s) > least]

    texts = [None, "", "é " + secrets[0] + " end", "token=" + secrets[1], word(9), "é " + secrets[0] + " end"]
    docs = spark.createDataFrame([(7, t, "x") for t in texts], "doc_id long, text string, spans string")
    got = sorted([tuple(s) for s in row.spans] for row in secret_scan.scan(docs, model).collect())
    assert got == [[], [], [], [(0, 30, "assign")], [(2, 26, "random")], [(2, 26, "random")]]
    assert secret_scan.scan(docs.limit(0), secret_scan.fit(secret_scan.labelled_transitions(docs.limit(0)))).collect() == []


def test_transition_counts_cover_all_text(spark):
    texts = ["ab ab", "x token=abcabcabcabc y", None]
    found = secret_scan.labelled_transitions(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    times = {kind: sum(r.times for r in found if r.secret == kind) for kind in (0, 1)}
    assert times[1] == len("abcabcabcabc") + 1
    assert times[0] == sum(len(re.sub("token=.{12}", " ", t or "")) + 1 for t in texts)
