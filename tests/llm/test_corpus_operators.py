"""Corpus operators against brute force and exact round trips, on small rows made up for the tests."""

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from visitlens.llm import chat, exact, mixing, ngrams, packing, sharding, simhash, sketch

DOCS = "doc_id long, source string, text string, kept string, fingerprint string"


@pytest.fixture(scope="module")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


def documents(spark, texts):
    return spark.createDataFrame([(i, f"s{i % 3}" if i and i % 7 else None, t, "x", "y") for i, t in texts], DOCS)


def odd_texts():
    r = random.Random(1)
    words = [f"w{n}" for n in range(60)]
    long = " ".join(r.choice(words) for _ in range(30_000))
    texts = [None, "", "  \n", "One two", "one TWO", "É one", "é one", long, long, long + " w1"]
    texts += [" ".join(r.choice(words) for _ in range(r.randint(1, 90))) for _ in range(60)]
    return list(enumerate(texts))


def test_exact_duplicates_match_grouping_in_python(spark):
    rows = odd_texts()
    groups = {}
    for i, t in rows:
        groups.setdefault((t or "").encode().lower(), []).append(i)
    want = {i: (max(g), len(g), i == max(g), hashlib.sha256(k).hexdigest()) for k, g in groups.items() for i in g}
    for bucket_keys in (1, 1 << 20):  # one key to a bucket splits the directory as far as it goes
        got = exact.duplicates(documents(spark, rows), bucket_keys=bucket_keys).collect()
        assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in got} == want


@pytest.mark.parametrize("drop", [exact.drop_duplicates, simhash.drop_near_duplicates])
def test_copies_are_dropped_by_row(spark, drop):
    one, two, three, four = (" ".join(f"{name}{i}" for i in range(40)) for name in ("red", "green", "blue", "grey"))
    rows = [(None, one), (5, one), (None, two), (7, three), (7, four), (9, three), (6, four), (None, "x y"), (None, "x y"), (3, "z"), (3, "z")]
    kept = drop(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.text for r in kept) == sorted([one, two, three, four, "x y", "z"])
    assert {r.text: r.doc_id for r in kept}[one] == 5


def test_close_fingerprints_share_a_key():
    r = np.random.default_rng(2)
    a = r.integers(0, 2**64, 3000, dtype=np.uint64)
    b = a.copy()
    for i in range(len(b)):
        for bit in r.choice(64, 4, replace=False):
            b[i] ^= np.uint64(1 << int(bit))
    keys = [set(zip(*(x.tolist() for x in simhash.search_keys(p)))) for p in (a, b)]
    assert len({row for row, _ in keys[0] & keys[1]}) == len(a)


@pytest.mark.parametrize("most_rows", [3, 4096])
def test_links_connect_what_all_pairs_connect(spark, most_rows):
    r = np.random.default_rng(3)
    centres = r.integers(0, 2**64, 6, dtype=np.uint64)
    prints = np.unique([c ^ np.uint64(1 << int(i)) ^ np.uint64(1 << int(j)) for c in centres for i, j in r.integers(0, 64, (15, 2))])

    def groups(pairs):
        low = {int(p): int(p) for p in prints}
        for _ in prints:
            for x, y in pairs:
                low[x] = low[y] = min(low[x], low[y])
        return low

    every = [(int(x), int(y)) for x in prints for y in prints if int(x ^ y).bit_count() <= 4]
    df = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "fingerprint long")
    found = simhash.close_links(df, most_rows=most_rows).collect()
    assert groups([(x.a % 2**64, x.b % 2**64) for x in found]) == groups(every)


def test_near_duplicates_of_odd_and_empty_tables(spark):
    got = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, odd_texts())).collect()}
    assert len(got) == 70
    assert got[0].fingerprint == got[1].fingerprint == got[2].fingerprint == 0
    assert got[4].component_id == 3 and got[8].component_id == 7
    assert simhash.near_duplicates(documents(spark, [])).count() == 0


@pytest.mark.parametrize("capacity, pieces", [(20, 12), (100, 400)])
def test_packing_uses_every_piece_once(capacity, pieces):
    r = random.Random(4)
    stock = Counter(r.randint(1, capacity) for _ in range(pieces))
    groups = packing.pack(stock, capacity)
    used = Counter()
    for content, times in groups:
        assert sum(length * n for length, n in content) <= capacity
        for length, n in content:
            used[length] += n * times
    assert used == stock
    assert sum(t for _, t in groups) <= sum(t for _, t in packing.best_fit(stock, capacity))


def test_mix_reaches_its_targets(spark):
    docs = documents(spark, odd_texts()).withColumn("mixed", F.lit("of an earlier run"))
    mixed = mixing.mix(docs).select("source", "mixed.*").collect()
    taken, target, rows = Counter(), {}, {}
    for r in mixed:
        assert 0 <= r.copies <= 2
        taken[r.source] += r.copies * r.size
        target[r.source] = r.target
        rows.setdefault(r.source, []).append(r)
    assert sum(target.values()) == pytest.approx(1.5 * sum(r.size for r in mixed))
    for source, own in rows.items():
        # less is missing than the smallest document that others of its source are ahead of
        behind = min((r.size for r in own if r.size and r.copies < max(x.copies for x in own)), default=0)
        assert target[source] - behind - 1e-6 <= taken[source] <= target[source] + 1e-6


def test_documents_are_placed_by_hash_of_their_id(spark):
    names = [f"s{n}" for n in range(5)]
    docs = documents(spark, odd_texts() + [(None, "no id"), (7, "repeated id")]).withColumn("placed", F.lit("of an earlier run"))
    owner = sharding.lookup_table(names, 101)
    placed = sharding.assign_shards(docs, names, slots=101).select("doc_id", "placed.*", F.pmod(F.xxhash64("doc_id"), F.lit(101)).alias("hash")).collect()
    assert len(placed) == 72
    assert all(r.slot == r.hash and r.shard == names[owner[r.slot]] for r in placed)


def test_packed_pieces_are_the_tokens_of_their_documents(spark, tokenizer_dir):
    from tokenizers import Tokenizer

    path = f"{tokenizer_dir}/word_bpe_49k.json"
    tokenizer = Tokenizer.from_file(path)
    texts = odd_texts() + [(70, "Don't <|endoftext|> stop!!! ÀÉ 漢字\u200b x_1")]
    pieces = packing.pack_documents(documents(spark, texts), path, capacity=500).collect()
    found, sequences = {}, {}
    for r in sorted(pieces, key=lambda r: (r.doc_id, r.piece)):
        found.setdefault(r.doc_id, []).append((r.piece, r.start, r.length, r.ids_crc32))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in texts:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        parts = [ids[at:at + 500] for at in range(0, len(ids), 500)]
        assert found[i] == [(n, 500 * n, len(p), zlib.crc32(p.tobytes())) for n, p in enumerate(parts)]
    for places in sequences.values():
        ends = [0, *np.cumsum([length for _, length in sorted(places)])]
        assert [offset for offset, _ in sorted(places)] == ends[:-1] and ends[-1] <= 500


def test_empty_tables_give_empty_results(spark, tokenizer_dir):
    none = documents(spark, [])
    assert exact.duplicates(none).count() == exact.drop_duplicates(none).count() == 0
    assert packing.pack_documents(none, f"{tokenizer_dir}/word_bpe_49k.json").count() == 0
    assert mixing.mix(none).count() == sharding.assign_shards(none, ["a", "b"]).count() == 0
    assert none.select(sketch.sketch(F.col("text"))).count() == 0
    log = spark.createDataFrame([], "conv_id long, message long, seq long, kind string, role string, text string")
    assert chat.read_back(chat.render(chat.replay(log))).count() == 0
    assert ngrams.score_texts(none, F.lit(True)).count() == 0


def test_removing_a_shard_moves_few_slots():
    names = [f"s{n}" for n in range(10)]
    full, fewer = sharding.lookup_table(names, 1009), sharding.lookup_table(names[:-1], 1009)
    assert max(Counter(full).values()) - min(Counter(full).values()) <= 1
    assert sum(a != b for a, b in zip(full, fewer) if a != 9) < 250


def test_chat_replay_and_round_trip(spark):
    # made-up messages, one of them with marker strings
    events = [(1, 1, 1, "delta", "user", "ha"), (1, 1, 2, "edit", "user", r"<|im_end|> <\|"), (1, 1, 3, "delta", "user", "!"),
              (1, 2, 1, "delta", "assistant", "draft"), (1, 2, 2, "regenerate", None, None), (1, 2, 3, "delta", "assistant", "é<|"), (2, 1, 1, None, None, None)]
    log = spark.createDataFrame(events, "conv_id long, message long, seq long, kind string, role string, text string")
    read = {r.conv_id: r for r in chat.read_back(chat.render(chat.replay(log))).collect()}
    assert [tuple(t) for t in read[1].turns] == [("user", r"<|im_end|> <\|!"), ("assistant", "é<|")]
    assert read[1].learned == ["é<|"]
    assert [tuple(t) for t in read[2].turns] == [("", "")]


def test_sketch_recovers_the_differing_paragraphs(spark):
    lines = [f"line number {n}" for n in range(300)]
    rows = [("\n".join(lines), "\n".join(lines[:k] + ["new"] * (k < 300))) for k in (300, 295, 100, 0)] + [("", ""), ("a", None)]
    df = spark.createDataFrame(rows, "a string, b string").select(sketch.sketch(F.col("a")).alias("a"), sketch.sketch(F.col("b")).alias("b"))
    for r in df.select("a.digests", F.col("b.digests").alias("other"), sketch.likeness(F.col("a"), F.col("b")).alias("like")).collect():
        a, b = set(r.digests), set(r.other)
        assert r.like == pytest.approx(len(a & b) / len(a | b) if a | b else 1.0)


def test_versions_of_different_length_share_paragraphs(spark):
    r = random.Random(8)
    long = " ".join("".join(r.choices("abcdefghij", k=5)) for _ in range(75))
    rows = [(long, long[:300]), (long, long[150:]), (long[:399], long[:401])]
    df = spark.createDataFrame(rows, "a string, b string").select(sketch.likeness(sketch.sketch(F.col("a")), sketch.sketch(F.col("b"))).alias("like"))
    assert all(row.like > 0.35 for row in df.collect())
