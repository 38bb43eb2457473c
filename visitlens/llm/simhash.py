"""Near-duplicate detection with 64-bit fingerprints of word shingles.

A fingerprint bit is set if it is set in more than half of the hashes of a
text's shingles, so similar texts have fingerprints that differ in few bits.
Fingerprints at most four bits apart are found without comparing all pairs:

* The 64 bits are three segments of 21, 21 and 22 bits. Each segment, as a word
  of the perfect [23, 12] Golay code, lies within three bits of one codeword.
  ``near(s)`` are the codewords reached from ``s`` by changing at most one bit
  (one or six of them), ``own(s)`` is the one reached by changing none. Segments
  two bits apart have a word between them, so they share a codeword in ``near``;
  if they are one bit apart, ``own`` of either is in ``near`` of the other.
* By the pigeonhole principle, of four differing bits either some segment has
  none and another at most two, or two segments have exactly one each. The first
  case shares a key (segment, near), the second a key (near, own) against
  (own, near). That gives about 60 keys for each different fingerprint.

Fingerprints that share a key are compared bit by bit, and only enough links to
keep groups connected leave a task, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlens.llm.common import components, map_texts, stored, without_copies

MOST_BITS = 4
SEED = 42
#: Fingerprints of one key that a task compares at once; more are dealt out in blocks.
BLOCK = 4096
_SHINGLES_AT_ONCE = 1 << 16
_SEGMENTS = ((0, 21), (21, 21), (42, 22))
#: Generator polynomial of the [23, 12] Golay code.
_GENERATOR = 0b110001110101


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """Fingerprint of a UTF-8 text as an unsigned number; 0 if it has no words.

    A-Z are lower-cased; a text shorter than a shingle is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        words = [b" ".join(words)]
        shingle_words = 1
    total = len(words) - shingle_words + 1
    ones = np.zeros(64, np.int64)
    digest, join = xxhash.xxh64_intdigest, b" ".join
    for start in range(0, total, _SHINGLES_AT_ONCE):
        part = words[start:start + _SHINGLES_AT_ONCE + shingle_words - 1]
        shingles = zip(*(part[i:] for i in range(shingle_words)))
        hashes = np.array([digest(join(s), SEED) for s in shingles], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint as a signed long, digest of the text) of every row; null text counts as empty."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(text.as_py(), shingle_words) for text in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64)), batch.column(2)], ["id", "fingerprint", "digest"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"), _digest(F.col(text_col)).alias("digest"))
    return map_texts(rows, compute, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint long, digest long")


def _digest(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def _syndrome_table() -> tuple[np.ndarray, np.ndarray]:
    """Syndromes of the 23 single bits, and for each syndrome the error to undo."""
    single = np.zeros(23, np.int64)
    for bit in range(23):
        rest = 1 << bit
        for high in range(bit, 10, -1):
            if rest >> high & 1:
                rest ^= _GENERATOR << (high - 11)
        single[bit] = rest
    errors = np.zeros(2048, np.int64)
    for i in range(23):
        errors[single[i]] = 1 << i
        for j in range(i):
            errors[single[i] ^ single[j]] = 1 << i | 1 << j
            for k in range(j):
                errors[single[i] ^ single[j] ^ single[k]] = 1 << i | 1 << j | 1 << k
    return single, errors


_SINGLE, _ERRORS = _syndrome_table()


def codeword_index(words: np.ndarray) -> np.ndarray:
    """Number (12 bits) of the Golay codeword nearest to each 23-bit word."""
    syndrome = np.zeros(words.shape, np.int64)
    for bit in range(23):
        syndrome ^= np.where(words >> bit & 1, _SINGLE[bit], 0)
    return (words ^ _ERRORS[syndrome]) >> 11


def search_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of unsigned fingerprints: (position of the fingerprint, key).

    Any two fingerprints at most four bits apart share a key.
    """
    segments, own, near = [], [], []
    for start, width in _SEGMENTS:
        segment = (prints >> np.uint64(start) & np.uint64((1 << width) - 1)).astype(np.int64)
        reached = codeword_index(segment[:, None] ^ np.array([0, *(1 << b for b in range(width))])[None, :])
        segments.append(segment)
        own.append(reached[:, 0])
        reached = np.sort(reached, axis=1)
        fresh = np.ones(reached.shape, bool)
        fresh[:, 1:] = reached[:, 1:] != reached[:, :-1]
        rows, cols = np.nonzero(fresh)
        near.append((rows, reached[rows, cols]))
    at, keys, family = [], [], 0
    for i in range(3):
        for j in range(3):
            if i == j:
                continue
            rows, codes = near[j]
            at.append(rows)
            keys.append(family << 40 | segments[i][rows] << 12 | codes)
            # (own of i, near of j) meets (near of i, own of j) in the family of the pair
            first, second = (own[i][rows], codes) if i < j else (codes, own[i][rows])
            at.append(rows)
            keys.append((8 + i + j) << 40 | first << 12 | second)
            family += 1
    return np.concatenate(at), np.concatenate(keys)


def _spanning(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewest links that connect what ``a[i]`` - ``b[i]`` connect: each node to the first of its group."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[:len(a)], ends[len(a):]
    group = np.arange(len(nodes))
    while True:
        low = np.minimum(group[a], group[b])
        before = group.copy()
        for end in (a, b):
            np.minimum.at(group, before[end], low)
        while (group != (further := group[group])).any():
            group = further
        if (group == before).all():
            linked = group != np.arange(len(nodes))
            return nodes[linked], nodes[group[linked]]


def _links(keys: np.ndarray, prints: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Spanning links between close fingerprints that share a key; ``keys`` are sorted."""
    found_a, found_b = [], []
    rows = np.arange(len(keys))
    for step in range(1, len(keys)):
        rows = rows[rows + step < len(keys)]
        rows = rows[keys[rows] == keys[rows + step]]
        if not len(rows):
            break
        close = rows[np.bitwise_count(prints[rows] ^ prints[rows + step]) <= most_bits]
        if len(close):
            found_a.append(prints[close])
            found_b.append(prints[close + step])
            if sum(map(len, found_a)) > 4 * len(keys):
                a, b = _spanning(np.concatenate(found_a), np.concatenate(found_b))
                found_a, found_b = [a], [b]
    if not found_a:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    return _spanning(np.concatenate(found_a), np.concatenate(found_b))


_LINK_SCHEMA = "a long, b long, key long, block long"


def _link_rows(a: np.ndarray, b: np.ndarray, key: np.ndarray | None = None, block: np.ndarray | None = None) -> pa.RecordBatch:
    empty = pa.nulls(len(a), pa.int64())
    return pa.RecordBatch.from_arrays(
        [pa.array(a.view(np.int64)), pa.array(b.view(np.int64)), empty if key is None else pa.array(key), empty if block is None else pa.array(block)],
        ["a", "b", "key", "block"])


def _match_sorted(most_bits: int, most_rows: int):
    """Task over rows (key, fingerprint) sorted by key: links, and for each key
    with more than ``most_rows`` fingerprints its rows again with a block number."""
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints = np.empty(0, np.int64), np.empty(0, np.uint64)
        large, seen = None, 0  # the key whose rows are passed on, and how many were
        for batch in batches:
            keys = np.concatenate([keys, batch.column(0).to_numpy()])
            prints = np.concatenate([prints, batch.column(1).to_numpy().view(np.uint64)])
            if large is not None:
                end = int(np.searchsorted(keys, large, "right"))
                yield _link_rows(prints[:end], prints[:end], keys[:end], (seen + np.arange(end)) // most_rows)
                seen += end
                keys, prints = keys[end:], prints[end:]
                if not len(keys):
                    continue
                large, seen = None, 0
            last = int(np.searchsorted(keys, keys[-1], "left")) if len(keys) else 0
            yield from whole(keys[:last], prints[:last])
            keys, prints = keys[last:], prints[last:]
            if len(keys) > most_rows:
                large, seen = keys[0], len(keys)
                yield _link_rows(prints, prints, keys, np.arange(seen) // most_rows)
                keys, prints = keys[:0], prints[:0]
        yield from whole(keys, prints)

    def whole(keys: np.ndarray, prints: np.ndarray) -> Iterator[pa.RecordBatch]:
        if not len(keys):
            return
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        sizes = np.diff(np.append(starts, len(keys)))
        over = np.repeat(sizes > most_rows, sizes)
        if over.any():
            rank = np.arange(len(keys)) - np.repeat(starts, sizes)
            yield _link_rows(prints[over], prints[over], keys[over], rank[over] // most_rows)
            keys, prints = keys[~over], prints[~over]
        yield _link_rows(*_links(keys, prints, most_bits))

    return match


def _match_blocks(most_bits: int):
    """Task over rows (pair of blocks, fingerprint) sorted by pair: their links."""
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            keys = np.concatenate([keys, batch.column(0).to_numpy()])
            prints = np.concatenate([prints, batch.column(1).to_numpy().view(np.uint64)])
            last = int(np.searchsorted(keys, keys[-1], "left")) if len(keys) else 0
            yield _link_rows(*_links(keys[:last], prints[:last], most_bits))
            keys, prints = keys[last:], prints[last:]
        yield _link_rows(*_links(keys, prints, most_bits))

    return match


def close_links(prints: DataFrame, most_bits: int = MOST_BITS, most_rows: int = BLOCK) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most ``most_bits`` apart.

    ``prints`` has one column of different fingerprints. A key shared by more
    than ``most_rows`` of them is split into blocks, and each pair of blocks is
    compared by itself, so no task holds more than two blocks of a key.
    """
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"keys are shared up to {MOST_BITS} differing bits, not {most_bits}")

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy().view(np.uint64)
            for start in range(0, len(own), 4096):
                part = own[start:start + 4096]
                at, keys = search_keys(part)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(part[at].view(np.int64))], ["key", "fingerprint"])

    keyed = prints.mapInArrow(expand, "key long, fingerprint long")
    keyed = keyed.repartition("key").sortWithinPartitions("key", "fingerprint")
    first = stored(keyed.mapInArrow(_match_sorted(most_bits, most_rows), _LINK_SCHEMA))
    links = first.where("key is null").select("a", "b")
    large = first.where("key is not null").select("key", "block", F.col("a").alias("fingerprint"))
    if large.isEmpty():
        return links
    blocks = large.groupBy("key").agg(F.max("block").alias("last"))
    pairs = large.join(blocks, "key").select(
        "key", "block", "fingerprint", F.explode(F.sequence(F.lit(0).cast("long"), "last")).alias("other"))
    pair = F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other"))
    dealt = pairs.select(pair.alias("pair"), "fingerprint").repartition("pair").sortWithinPartitions("pair", "fingerprint")
    return links.union(dealt.mapInArrow(_match_blocks(most_bits), _LINK_SCHEMA).select("a", "b"))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, most_bits: int = MOST_BITS,
                    id_col: str = "doc_id", text_col: str = "text", most_rows: int = BLOCK) -> DataFrame:
    """Group texts whose fingerprints differ in at most ``most_bits`` bits.

    Returns one row per input row: id, fingerprint (signed long) and
    component_id, the smallest id that a chain of links reaches. Null and empty
    texts have fingerprint 0 and are linked like any others. Null ids are larger
    than all others; a group of them alone has a null component_id. A repeated id
    gives a row for each of its rows. Other columns are not read.
    """
    found = _grouped(docs, shingle_words, most_bits, id_col, text_col, most_rows)
    return found.select(F.col("id").alias(id_col), "fingerprint", "component_id")


def _grouped(docs: DataFrame, shingle_words: int, most_bits: int, id_col: str, text_col: str, most_rows: int = BLOCK) -> DataFrame:
    """(id, fingerprint, digest, root, component_id) of every row; ``root`` is the same in a group only."""
    prints = stored(fingerprints(docs, shingle_words, id_col, text_col))
    different = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("low")))
    roots = components(close_links(different.select("fingerprint"), most_bits, most_rows))
    grouped = different.join(roots, different["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "low", F.coalesce("root", "fingerprint").alias("root"))
    lowest = grouped.groupBy("root").agg(F.min("low").alias("component_id"))
    named = stored(grouped.join(lowest, "root").select(F.col("fingerprint").alias("known"), "root", "component_id"))
    return prints.join(named, F.col("fingerprint") == F.col("known")).drop("known")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, most_bits: int = MOST_BITS,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows of ``docs`` without near duplicates: of each group one row with the smallest id stays."""
    found = _grouped(docs, shingle_words, most_bits, id_col, text_col)
    lowest = found.where(F.col("id").eqNullSafe(F.col("component_id"))).groupBy("root").agg(
        F.min("digest").alias("first"), F.count("*").alias("rows"))
    several = lowest.where("rows > 1").select(F.col("root").alias("shared"), "first")
    rows = found.join(several, F.col("root") == F.col("shared"), "left")
    stays = F.col("id").eqNullSafe(F.col("component_id")) & (F.col("first").isNull() | (F.col("digest") == F.col("first")))
    copies = rows.where(~stays | F.col("first").isNotNull()).groupBy("id", "digest", stays.alias("stays")).agg(F.count("*").alias("rows"))
    copies = stored(copies.where("not stays or rows > 1").select("id", "digest", "stays"))
    return without_copies(docs, copies, _digest(docs[text_col]), id_col)
