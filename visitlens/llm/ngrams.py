"""Language-model scores by deleted interpolation of word pairs and words.

The probability of a word after its predecessor mixes two estimates: how often the
pair follows the predecessor, and how often the word occurs at all. The weight of the
first depends on how often the predecessor occurs (buckets by powers of two). Weights
are learned by expectation-maximisation on held-out counts: each occurrence is left
out in turn and predicted from all others.

Texts are read twice and never moved. Each task packs its pairs, by document, into
compressed blocks that are dealt out by word; where the blocks of a word meet, its
counts are complete. Counts of frequent predecessors are sent to all tasks; pairs after
a rare one go on, with the counts of pair and word, to where all pairs of that predecessor
meet. What comes back are compressed sums for the documents of a block.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlens.llm.common import map_texts, stored

#: Number of the token that ends, and in front of the first word begins, every text.
END = 0
ADDED = 0.1
#: Words that make up this share of all tokens are frequent: their counts are sent to
#: the tasks, at most a million. Counts of all others are found by shuffling.
FREQUENT_SHARE = 1e-6
#: Marks the number of a rare predecessor; frequent ones are numbered by rank.
_RARE = np.uint64(1 << 63)
#: A block never holds texts of two batches, so batches must not be small.
_BATCH_BYTES = 64 << 20
_TOKENS_AT_ONCE = 1_500_000
_TOKENS_IN_BUCKET = 2_000_000
_CACHED_WORDS = 300_000
#: Steps in which ratios of the two estimates are counted, for each power of two.
_STEPS = 4
#: Log probabilities under the mixed model return to their documents in whole parts of this size.
_PARTS = 1 << 20


class _Hashes(dict):
    """64-bit numbers of words, computed when first asked for."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _CACHED_WORDS:
            self.clear()
        number = self[word] = xxhash.xxh64_intdigest(word) | 1
        return number


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, count) over texts with ``train``; words are numbers as signed longs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words: Counter = Counter()
            texts = 0
            for text, train in zip(batch.column("text"), batch.column("train").to_pylist()):
                if train:
                    words.update((text.as_py() or b"").lower().split())
                    texts += 1
            hashes = np.array([xxhash.xxh64_intdigest(w) | 1 for w in words] + [END], np.uint64).view(np.int64)
            counts = np.array([*words.values(), texts], np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(counts)], ["word", "count"])

    return map_texts(docs, count, "word long, count long", _BATCH_BYTES).where("count > 0").groupBy("word").agg(F.sum("count").alias("count"))


def _planes(numbers: np.ndarray) -> bytes:
    """Bytes of an array, first all lowest ones, then the next: alike bytes compress well."""
    return numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def _from_planes(raw: bytes, kind: type, size: int, start: int) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(raw, np.uint8, size * width, start * size).reshape(width, size)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _pack(word: np.ndarray, before: np.ndarray, doc: np.ndarray, train: np.ndarray, hot: np.ndarray, buckets: int) -> Iterator[tuple[int, bytes, int]]:
    """Blocks (bucket, compressed columns, rows) of different (word, predecessor, document).

    Words go to one bucket each, but ``hot`` ones are dealt out by pair. Rows come in order of
    documents. The lowest bit of a row's count tells whether its document is in ``train``.
    Hashes of rare predecessors follow the columns.
    """
    mixed = word ^ np.where(np.isin(word, hot), (before + np.uint64(2)) * np.uint64(0x9E3779B97F4A7C15), np.uint64(0))
    bucket = (mixed >> np.uint64(20)) % np.uint64(buckets)
    order = np.lexsort((before, word, bucket.astype(np.uint16) if buckets < 1 << 16 else bucket))
    bucket, word, before, doc = bucket[order], word[order], before[order], doc[order]
    new = np.ones(len(word), bool)
    new[1:] = (word[1:] != word[:-1]) | (before[1:] != before[:-1]) | (doc[1:] != doc[:-1])
    starts = np.flatnonzero(new)
    times = np.diff(np.append(starts, len(word))).astype(np.uint32)
    bucket, word, before, doc = bucket[starts], word[starts], before[starts], doc[starts]
    times = times << 1 | train[doc]
    edges = np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint64))
    for number in range(buckets):
        part = slice(edges[number], edges[number + 1])
        if part.stop > part.start:
            rare = before[part] >= _RARE
            rank = np.where(rare, 0, before[part] + np.uint64(1)).astype(np.uint32)
            raw = word[part].tobytes() + _planes(rank) + _planes(doc[part]) + _planes(times[part]) + before[part][rare].tobytes()
            yield number, pa.compress(raw, codec="zstd", asbytes=True), part.stop - part.start


_BLOCKS = "bucket int, first long, ids array<{id}>, size long, data binary"


def pair_blocks(docs: DataFrame, known: np.ndarray, rank: np.ndarray, logs: np.ndarray, hot: np.ndarray, buckets: int) -> DataFrame:
    """Blocks of pairs dealt out by word; buckets below 0, one for each task, list the documents of each block.

    ``rank`` numbers the ``known`` words by falling frequency, so that predecessors
    are mostly small numbers; others keep their hash. ``logs`` are the words' own log probabilities; the list of
    documents holds their sums and the numbers of tokens.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        hashes = _Hashes()
        task = TaskContext.get().partitionId()
        first = task << 40

        def blocks(tokens: list[np.ndarray], ids: pa.Array, train: pa.Array) -> pa.RecordBatch:
            word = np.concatenate(tokens)
            doc = np.repeat(np.arange(len(tokens), dtype=np.uint16), [len(t) for t in tokens])
            at = np.minimum(np.searchsorted(known, word), len(known) - 1)
            common = known[at] == word
            number = np.where(common, rank[at].astype(np.uint64), word | _RARE)
            before = np.concatenate([number[-1:], number[:-1]])  # a text begins after the end of another
            found = list(_pack(word, before, doc, np.array(train.fill_null(False), np.uint32), hot, buckets))
            sums = np.stack([np.bincount(doc), np.bincount(doc, np.where(common, logs[at], 0.0))])
            rows = [(-1 - task, first, ids.to_pylist(), len(tokens), sums.tobytes())]
            rows += [(number, first, None, size, data) for number, data, size in found]
            kinds = [pa.int32(), pa.int64(), pa.list_(ids.type), pa.int64(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                              ["bucket", "first", "ids", "size", "data"])

        for batch in batches:
            start, held, tokens = 0, 0, []
            for row, text in enumerate(batch.column("text")):
                words = (text.as_py() or b"").lower().split()
                tokens.append(np.array([hashes[w] for w in words] + [END], np.uint64))
                held += len(words)
                if held >= _TOKENS_AT_ONCE or row + 1 == batch.num_rows or len(tokens) == 1 << 16:
                    size = len(tokens)
                    yield blocks(tokens, batch.column("id").slice(start, size), batch.column("train").slice(start, size))
                    first += size
                    start, held, tokens = row + 1, 0, []

    return map_texts(docs, pack, _BLOCKS.format(id=docs.schema["id"].dataType.simpleString()), _BATCH_BYTES)


class _Bucket:
    """All pairs of a bucket, sorted by word and predecessor, with their training counts.

    Pairs after a rare predecessor (``rare``) lack its count; ``followers`` passes them on.
    """

    def __init__(self, blocks: pa.Table, known: np.ndarray, counts: np.ndarray, ranked: np.ndarray):
        self.starts = np.unique(blocks.column("first").to_numpy())
        parts = []
        for first, size, data in zip(*(blocks.column(c).to_pylist() for c in ("first", "size", "data"))):
            raw = pa.input_stream(pa.py_buffer(data), compression="zstd").read()
            doc = _from_planes(raw, np.uint16, size, 12)
            before = _from_planes(raw, np.uint32, size, 8).astype(np.uint64)
            rare = before == 0
            before -= np.uint64(1)
            before[rare] = np.frombuffer(raw, np.uint64, offset=18 * size)
            times = _from_planes(raw, np.uint32, size, 14)
            parts.append((np.frombuffer(raw, np.uint64, size), before, first + doc.astype(np.int64), times >> 1, times & 1))
        word, before, self.row, self.times, train = (np.concatenate(c) for c in zip(*parts))
        order = np.lexsort((before, word))
        word, before, self.row, self.times = word[order], before[order], self.row[order], self.times[order]
        self.before = before
        self.learned_times = learned = self.times * train[order]
        new_word = np.append(True, word[1:] != word[:-1])
        new_pair = new_word | np.append(True, before[1:] != before[:-1])
        self.pair = np.cumsum(new_pair) - 1
        self.pair_count = self.learned = np.bincount(self.pair, learned)
        own = np.bincount(np.cumsum(new_word) - 1, learned)[(np.cumsum(new_word) - 1)[new_pair]]
        at = np.minimum(np.searchsorted(known, word[new_pair]), len(known) - 1)
        self.common = known[at] == word[new_pair]
        self.count = np.where(self.common, counts[at], own)
        self.unseen = self.count == 0
        self.rare = before[new_pair] >= _RARE
        self.before_count = np.where(self.rare, 0, ranked[np.where(self.rare, 0, before[new_pair]).astype(np.int64)])

    def followers(self, buckets: int) -> pa.Table:
        """Pairs after rare predecessors, in a compressed block for each bucket of predecessors."""
        rare = np.flatnonzero(self.rare[self.pair])
        bucket = (self.before[rare] >> np.uint64(20)) % np.uint64(buckets)
        order = np.lexsort((self.before[rare], bucket))
        rare, edges = rare[order], np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
        pair, row = self.pair[rare], self.row[rare]
        first = self.starts[np.searchsorted(self.starts, row, "right") - 1]
        columns = (self.before[rare], first, row - first, self.pair_count[pair], self.count[pair], self.times[rare], self.learned_times[rare])
        columns = [c.astype(kind) for c, kind in zip(columns, _Followers.KINDS)]
        filled = np.flatnonzero(np.diff(edges))
        packed = [pa.compress(b"".join(_planes(c[edges[n]:edges[n + 1]]) for c in columns), codec="zstd", asbytes=True) for n in filled]
        return pa.table({"bucket": pa.array(filled, pa.int32()), "size": np.diff(edges)[filled], "data": pa.array(packed, pa.binary())})


class _Followers:
    """All pairs of some rare predecessors, a row for each document, with the same counts as in ``_Bucket``.

    Words alone were scored where their own counts met.
    """

    KINDS = (np.uint64, np.int64, np.uint16, np.int64, np.int64, np.uint32, np.uint32)

    def __init__(self, blocks: pa.Table):
        parts = []
        for size, data in zip(blocks.column("size").to_pylist(), blocks.column("data").to_pylist()):
            raw = pa.decompress(data, decompressed_size=42 * size, codec="zstd", asbytes=True)
            parts.append([_from_planes(raw, kind, size, start) for kind, start in zip(self.KINDS, (0, 8, 16, 18, 26, 34, 38))])
        before, first, doc, self.pair_count, self.count, self.times, self.learned = (np.concatenate(c) for c in zip(*parts))
        self.starts, self.row = np.unique(first), first + doc
        at = np.unique(before, return_inverse=True)[1]
        self.before_count = np.bincount(at, self.learned)[at]  # each occurrence has one follower
        self.pair = np.arange(len(before))
        self.common = np.ones(len(before), bool)
        self.unseen = self.rare = ~self.common


def _each_bucket(use: Callable[[pa.Table], pa.Table]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Task that applies ``use`` to the blocks of each bucket; buckets come one after another."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            numbers = batch.column(0).to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(numbers)) + 1).tolist(), len(numbers)]
            for start, end in zip(edges, edges[1:]):
                if held and start < end and held[0].column(0)[0].as_py() != numbers[start]:
                    yield from use(pa.Table.from_batches(held)).to_batches()
                    held = []
                if start < end:
                    held.append(batch.slice(start, end - start))
        if held:
            yield from use(pa.Table.from_batches(held)).to_batches()

    return run


def _level(count: np.ndarray) -> np.ndarray:
    return np.log2(np.maximum(count, 1)).astype(np.int64)


def learn_weights(histogram: list[tuple[int, int | None, float]], turns: int = 100) -> np.ndarray:
    """Weight of the pair estimate for each level of predecessor counts.

    ``histogram`` has (level, step, occurrences): how many times likelier pairs
    predict left-out occurrences than words do, in steps of powers of two; None: not at all.
    """
    weights = np.zeros(64)
    for level in {h[0] for h in histogram}:
        rows = [(0.0 if step is None else 2.0 ** (step / _STEPS), n) for at, step, n in histogram if at == level]
        ratio, n = np.array(rows).T
        weight = 0.5
        for _ in range(turns):
            weight = float((n * weight * ratio / (weight * ratio + 1 - weight)).sum() / n.sum())
        weights[level] = min(weight, 0.999)
    return weights


def score_texts(docs: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score all texts with a model learned from the rows where ``train`` is true.

    Returns one row per input row: id, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (words alone) and score, both log10 probabilities of the
    text. Words are lower-cased A-Z; an end token follows each text, so null and empty
    texts have one token. Null ``train`` counts as false. Without training rows both
    scores are of evenly likely tokens.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"), F.coalesce(train, F.lit(False)).alias("train"))
    words = stored(word_counts(rows))
    total, different = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    frequent = words.where((F.col("count") >= total * FREQUENT_SHARE) | (F.col("word") == END)).toArrow()
    known = frequent.column("word").to_numpy().view(np.uint64)
    known, counts = (known, frequent.column("count").to_numpy()) if len(known) else (np.zeros(1, np.uint64), np.zeros(1, np.int64))
    order = np.argsort(known)
    known, counts = known[order], counts[order]
    by_count = np.argsort(-counts, kind="stable")
    rank, ranked = np.argsort(by_count), counts[by_count]
    hot = known[counts > _TOKENS_IN_BUCKET // 20]
    buckets = math.ceil(max(total, 1) / _TOKENS_IN_BUCKET)
    share = lambda count: (count + ADDED) / (total + ADDED * (different + 1))
    blocks = pair_blocks(rows, known, rank, np.log10(share(counts)), hot, buckets).repartition(buckets + 1, "bucket").sortWithinPartitions("bucket")
    blocks = stored(blocks)  # read twice; the blocks of a bucket stay together

    def compare(held: _Bucket | _Followers) -> pa.Table:
        seen = (held.before_count > 1) & (held.pair_count > 0)
        pairs, before, count = held.pair_count[seen], held.before_count[seen], held.count[seen]
        ratio = (pairs - 1) / (before - 1) / share(count - 1)
        step = np.where(ratio > 0, np.round(_STEPS * np.log2(np.maximum(ratio, 1e-30))), -10_000).astype(np.int64)
        keys, at = np.unique(_level(before) << 32 | step + 20_000, return_inverse=True)
        return pa.table({"level": keys >> 32, "step": (keys & 0xFFFFFFFF) - 20_000, "n": np.bincount(at, held.learned[seen], len(keys))})

    def compare_and_pass_on(table: pa.Table) -> pa.Table:
        held = _Bucket(table, known, counts, ranked)
        compared = compare(held)
        compared = compared.append_column("bucket", pa.array(np.full(len(compared), -1), pa.int32()))
        both = pa.concat_tables([held.followers(after_rare), compared], promote_options="default")
        return both.select(["bucket", "size", "data", "level", "step", "n"])

    dealt = blocks.where("bucket >= 0")
    after_rare = math.ceil(max(total - int(counts.sum()), 1) / _TOKENS_IN_BUCKET)
    steps = "level long, step long, n double"
    passed = dealt.mapInArrow(_each_bucket(compare_and_pass_on), f"bucket int, size long, data binary, {steps}")
    passed = stored(passed.repartition(after_rare + 1, "bucket").sortWithinPartitions("bucket"))
    followers = passed.where("bucket >= 0").select("bucket", "size", "data")
    histogram = passed.where("bucket = -1").select("level", "step", "n").union(
        followers.mapInArrow(_each_bucket(lambda table: compare(_Followers(table))), steps))
    histogram = histogram.groupBy("level", "step").agg(F.sum("n").alias("n")).collect()
    weights = learn_weights([(level, None if step == -10_000 else step, n) for level, step, n in histogram])

    def score(held: _Bucket | _Followers) -> pa.Table:
        alone = share(held.count)
        weight = np.where(held.before_count > 0, weights[_level(held.before_count)], 0.0)
        mixed = weight * held.pair_count / np.maximum(held.before_count, 1) + (1 - weight) * alone
        mixed[held.rare] = 1.0  # scored among the followers
        found, at = np.unique(held.row, return_inverse=True)
        total_of = lambda value: np.bincount(at, held.times * value[held.pair], len(found))
        sums = [total_of(np.where(held.common, 0.0, np.log10(alone))), total_of(held.unseen).astype(np.uint64),
                np.rint(total_of(-np.log10(mixed)) * _PARTS).astype(np.uint64)]
        starts = held.starts
        edges = np.append(np.searchsorted(found, starts), len(found))
        packed = []
        for start, low, high in zip(starts, edges, edges[1:]):
            raw = _planes(np.diff(found[low:high], prepend=start).astype(np.uint16)) + b"".join(_planes(c[low:high]) for c in sums)
            packed.append(pa.compress(raw, codec="zstd", asbytes=True))
        return pa.table({"first": starts, "size": np.diff(edges), "data": pa.array(packed, pa.binary())})

    def gather(table: pa.Table) -> pa.Table:
        parts = table.select(["ids", "size", "data"]).to_pylist()
        listed = next(p for p in parts if p["ids"] is not None)
        tokens, base = np.frombuffer(listed["data"]).reshape(2, -1)
        rare, unseen, mixed = np.zeros((3, len(tokens)))
        for part in parts:
            if part["ids"] is None:
                size = part["size"]
                raw = pa.decompress(part["data"], decompressed_size=26 * size, codec="zstd", asbytes=True)
                doc = np.cumsum(_from_planes(raw, np.uint16, size, 0), dtype=np.int64)
                for sums, kind, start in ((rare, np.float64, 2), (unseen, np.uint64, 10), (mixed, np.uint64, 18)):
                    sums[doc] += _from_planes(raw, kind, size, start)
        ids = pa.array(listed["ids"], table.schema.field("ids").type.value_type)
        return pa.table({"id": ids, "tokens": tokens.astype(np.int64), "seen": (tokens - unseen).astype(np.int64),
                         "base": base + rare, "mixed": -mixed / _PARTS})

    id_type = rows.schema["id"].dataType.simpleString()
    parts = "first long, size long, data binary"
    sums = dealt.mapInArrow(_each_bucket(lambda table: score(_Bucket(table, known, counts, ranked))), parts).union(
        followers.mapInArrow(_each_bucket(lambda table: score(_Followers(table))), parts))
    lists = blocks.where("bucket < 0").select("first", "ids", "size", "data")
    scored = lists.unionByName(sums, allowMissingColumns=True).repartition("first").sortWithinPartitions("first").mapInArrow(
        _each_bucket(gather), f"id {id_type}, tokens long, seen long, base double, mixed double")
    return scored.select(F.col("id").alias(id_col), F.col("tokens").alias("n_tokens"), F.col("seen").alias("n_known"),
                         F.lit(total).cast("long").alias("train_tokens"), F.col("base").alias("base_score"), F.col("mixed").alias("score"))
