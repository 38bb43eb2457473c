"""Alignment of two tokenizers against a plain comparison of all tokens."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from visitlens.llm import alignment


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def test_matches_follow_common_ends():
    r = random.Random(1)
    for _ in range(500):
        last, share = r.randint(1, 60), r.random()
        ends_a, ends_b = (np.array([x for x in range(1, last) if r.random() < p] + [last]) for p in (share, share + 0.3))
        found, crossed_a, crossed_b = alignment.matches(ends_a, ends_b)
        starts_a, starts_b = [0, *ends_a[:-1]], [0, *ends_b[:-1]]
        overlap = [(i, j) for i in range(len(ends_a)) for j in range(len(ends_b))
                   if max(starts_a[i], starts_b[j]) < min(ends_a[i], ends_b[j])]
        got = [*zip(crossed_a, crossed_b), *((i + k, j + k) for i, j, n, _, _ in found for k in range(n))]
        assert sorted(got) == overlap
        groups = sum(n + (i + n < to_i) for i, _, n, to_i, _ in found)
        assert groups == len(set(ends_a.tolist()) & set(ends_b.tolist()))


def plain(text, a, b):
    """Groups as (ids of A, ids of B) and linked id pairs of a text, by comparing all ends."""
    if not text:
        return [], []
    whole = f" {text}".encode()
    sides = []
    for ids, tokens in ((a._tokenizer.encode(f" {text}", add_special_tokens=False).ids, a.bytes), (b._model.encode(text), b.bytes)):
        if b"".join(tokens[i] for i in ids) != whole:
            return [], []
        sides.append([(i, int(end) - len(tokens[i]), int(end)) for i, end in zip(ids, np.cumsum([len(tokens[i]) for i in ids]))])
    cuts = sorted({t[2] for t in sides[0]} & {t[2] for t in sides[1]})
    groups = [[[i for i, _, end in side if low < end <= high] for side in sides] for low, high in zip([0, *cuts], cuts)]
    pairs = [(i, j) for i, s, e in sides[0] for j, s2, e2 in sides[1] if max(s, s2) < min(e, e2)]
    return groups, pairs


def test_single_space_at_the_end_is_a_token(files):
    both = alignment._tokenizers(*[open(files[0], encoding="utf-8").read(), open(files[1], "rb").read()])
    for text in ("a ", "two words ", "é\n ", "a  ", " "):
        groups, pairs = plain(text, both.a, both.b)
        n_a, n_b, n_groups, n_links, _, _ = alignment._align(text.encode(), both)
        assert (n_a, n_b, n_groups, n_links) == (sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(pairs))
        assert n_groups > 0


@pytest.mark.parametrize("held_pairs", [1 << 20, 20])
def test_whole_result_against_plain_comparison(spark, files, held_pairs):
    r = random.Random(2)
    word = lambda: "".join(r.choice(["ing", "the", "Über", "x", "42", "'s", "é", "漢", "_"]) for _ in range(r.randint(1, 4)))
    texts = [None, "", " ", "a  b\n\n  c\t", "<|endoftext|> </s>", "▁ is no space", "a\x1cb \x85 c", "dup dup", "dup dup", "x" * 5000, "ﬁ é \x00 😀"]
    texts += [r.choice([" ", "  ", "\n", " \n "]).join(word() for _ in range(r.randint(1, 30))) for _ in range(60)]
    docs = spark.createDataFrame([(i // 2, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, n_a string").repartition(3)
    tokens = alignment._tokenizers(*[open(files[0], encoding="utf-8").read(), open(files[1], "rb").read()])
    expected = [plain(t, tokens.a, tokens.b) for t in texts]
    documents = Counter(pair for _, pairs in expected for pair in set(pairs))
    most = Counter()
    for (i, _), n in documents.items():
        most[i] = max(most[i], n)
    want = Counter()
    for i, (groups, pairs) in enumerate(expected):
        described = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        want[i // 2, sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(pairs),
             sum(documents[p] == most[p[0]] for p in pairs), sum(documents[p] for p in pairs),
             hashlib.sha256(described.encode()).hexdigest() if groups else ""] += 1
    got = alignment.align_tokenizers(docs, *files, held_pairs=held_pairs)
    assert Counter(tuple(row) for row in got.collect()) == want
    assert alignment.align_tokenizers(docs.limit(0), *files).collect() == []


def test_words_are_aligned_when_first_met(files, monkeypatch):
    both = alignment.BothTokens(alignment.ByteTokens(open(files[0], encoding="utf-8").read()), alignment.PieceTokens(open(files[1], "rb").read()))
    walked, matches = [], alignment.matches
    monkeypatch.setattr(alignment, "matches", lambda a, b: walked.append(int(a[-1])) or matches(a, b))
    first = alignment._align("unfathomable words".encode(), both)
    again = alignment._align("words unfathomable words".encode(), both)
    assert walked == [len(" unfathomable words")]
    assert again[0] == first[0] + len(both.a.encode([" words"])[0])
