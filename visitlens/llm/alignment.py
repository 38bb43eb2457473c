"""Alignment of two tokenizers' tokens over the same texts.

Texts are encoded by a byte-level tokenizer (A) and by a piece tokenizer (B), and
both become arrays of the byte offsets where their tokens end. Offsets that occur in
both cut a text into groups. They are found by skipping along diagonals: while one
token of A matches one of B, the arrays agree at a fixed shift of their indexes, so
stretches of doubling length are compared at once. Where they stop to agree, the two
arrays are walked token by token to the next common end, which gives a new shift.

Both tokenizers end a token with every word, so no group crosses words: a word is
encoded and aligned when it is first met, and the groups of a text are those of its words.

Tokens whose bytes overlap are linked. How many documents link a pair of ids is
counted over the whole corpus; each document is then judged by its pairs' counts.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
import string
import struct
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.llm.common import map_texts, stored

#: Pairs of ids whose counts every task holds in memory; counts of rarer pairs are joined.
HELD_PAIRS = 1 << 20
_CACHED_WORDS = 300_000
_LONGEST_CACHED = 64
#: Texts whose new words are encoded together.
_TEXTS_AT_ONCE = 64
#: A word with the spaces before it. Other white space stays inside a word, so that no
#: run of white space is cut; neither tokenizer joins characters across such words. A
#: single space at the end stays with the word before it: piece tokenizers put a space
#: before every text but the empty one, so they would give no token for it alone.
_WORDS = re.compile(r" \s*\S*(?:(?! )\s+\S*)*(?: \Z)?").findall
#: Characters that only some definitions count as white space.
_UNCLEAR_SPACE = re.compile("[\x1c-\x1f\x85\u180e\u200b\ufeff]").search
#: Letters that make one word in byte-level tokenizers, with the space before them.
_LETTERS = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+").fullmatch

_ALIGNED = "id {id}, row long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs binary"
_SCORED = "id {id}, row long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long, rare array<struct<pair:long,times:long>>"


def _byte_symbols() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: printable
    Latin-1 characters for themselves, and code points from 256 on for the others."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(other)}


class ByteTokens:
    """A byte-level tokenizer and the bytes of its tokens."""

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self.keeps_bytes = self._tokenizer.normalizer is None
        symbols, vocabulary = _byte_symbols(), self._tokenizer.get_vocab()
        self.bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, number in vocabulary.items():
            self.bytes[number] = bytes(symbols[c] for c in token) if all(c in symbols for c in token) else token.encode()
        self.lengths = np.array([len(b) for b in self.bytes], np.int64)

        self._symbol_of = {byte: symbol for symbol, byte in symbols.items()}
        self._endings: dict[str, list[int]] = {"": []}

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Words of letters take the faster way through the token model alone, apart from punctuation after them."""
        found = [self._letters(text) for text in texts]
        rest = [at for at, ids in enumerate(found) if ids is None]
        for at, encoded in zip(rest, self._tokenizer.encode_batch_fast([texts[at] for at in rest], add_special_tokens=False)):
            found[at] = encoded.ids
        return found

    def _letters(self, text: str) -> list[int] | None:
        stem = text.rstrip(string.punctuation)
        if not _LETTERS(stem):
            return None
        ending = text[len(stem):]
        if ending not in self._endings:
            if len(ending) > 3:
                return None
            self._endings[ending] = self._tokenizer.encode(ending, add_special_tokens=False).ids
        symbols = stem.encode().decode("latin-1").translate(self._symbol_of)
        return [token.id for token in self._tokenizer.model.tokenize(symbols)] + self._endings[ending]


class PieceTokens:
    """A piece tokenizer that puts a space before texts, and the bytes of its tokens."""

    def __init__(self, model: bytes):
        import sentencepiece

        self._model = model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        self.bytes = [bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode() for i, piece in enumerate(pieces)]
        self.lengths = np.array([len(b) for b in self.bytes], np.int64)
        self.by_word = not any("▁" in piece.lstrip("▁") for piece in pieces)

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode([text[1:] for text in texts], num_threads=1)


class BothTokens(dict):
    """Words that start with a space, encoded by both tokenizers and aligned.

    Short words are kept, up to a bounded number of them, as (number of tokens of A, of B,
    groups as text, linked pairs of ids). Words whose bytes a tokenizer does not keep have no tokens.
    """

    def __init__(self, a: ByteTokens, b: PieceTokens):
        super().__init__()
        self.a, self.b = a, b

    def words(self, text: bytes | None) -> list[str]:
        """The parts of a text that can be encoded one by one; none if it is null, empty or not valid UTF-8."""
        try:
            whole = f" {text.decode()}" if text else ""
        except UnicodeDecodeError:
            whole = ""
        if not whole:
            return []
        return _WORDS(whole) if self.b.by_word and not _UNCLEAR_SPACE(whole) else [whole]

    def add(self, words: list[str]) -> None:
        """Encode and align new words."""
        aligned, ids_a, ids_b = [], [], []
        for word, of_a, of_b in zip(words, self.a.encode(words), self.b.encode(words)):
            whole = word.encode()
            if b"".join(map(self.b.bytes.__getitem__, of_b)) == whole and (
                    self.a.keeps_bytes or b"".join(map(self.a.bytes.__getitem__, of_a)) == whole):
                aligned.append(word)
                ids_a.append(of_a)
                ids_b.append(of_b)
            else:
                self[word] = 0, 0, b"", b""
        if aligned:
            self.update(zip(aligned, _align_words(ids_a, ids_b, self)))

    def forget(self, words: list[str]) -> None:
        """Drop long ones of these words, or all of them when too many are kept."""
        for word in words if len(self) > _CACHED_WORDS else [word for word in words if len(word) > _LONGEST_CACHED]:
            del self[word]


@functools.lru_cache(maxsize=1)
def _tokenizers(tokenizer_json: str, piece_model: bytes) -> BothTokens:
    return BothTokens(ByteTokens(tokenizer_json), PieceTokens(piece_model))


def matches(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[list[tuple[int, int, int, int, int]], list[int], list[int]]:
    """Walk along the diagonals of two rising arrays with the same last value.

    Returns, in order, (i, j, n, to_i, to_j): from tokens i of A and j of B on, n tokens
    match one to one; then those up to to_i and to_j form one group (none at the end).
    The two lists hold the positions of the overlapping tokens in such groups.
    """
    a, b = ends_a.astype("<i8").tobytes(), ends_b.astype("<i8").tobytes()
    list_a, list_b, size = ends_a.tolist(), ends_b.tolist(), len(a)
    found, crossed_a, crossed_b = [], [], []
    i = j = 0
    while 8 * i < size:
        at, other, width = 8 * i, 8 * j, 8
        while at < size and a[at:at + width] == b[other:other + width]:
            at, other, width = at + width, other + width, 2 * width
        while at < size and width > 8:  # the stretch ends within the last step
            width //= 2
            if a[at:at + width] == b[other:other + width]:
                at, other = at + width, other + width
        n = min(at, size) // 8 - i
        to_i, to_j = i + n, j + n
        if 8 * to_i < size:
            end, end_b = list_a[to_i], list_b[to_j]
            while True:
                crossed_a.append(to_i)
                crossed_b.append(to_j)
                if end < end_b:
                    to_i += 1
                    end = list_a[to_i]
                elif end > end_b:
                    to_j += 1
                    end_b = list_b[to_j]
                else:
                    break
            to_i, to_j = to_i + 1, to_j + 1
        found.append((i, j, n, to_i, to_j))
        i, j = to_i, to_j
    return found, crossed_a, crossed_b


def _last_in_group(count: int, crossed: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Whether each of ``count`` tokens is the last of its group."""
    ends = np.ones(count, bool)
    ends[crossed] = False
    ends[last] = True
    return ends


@functools.lru_cache(maxsize=1)
def _numbers(below: int) -> list[np.ndarray]:
    """The decimal numbers below ``below``, each with a comma, a bar or a semicolon after it."""
    return [np.array([f"{n}{mark}".encode() for n in range(below)]) for mark in ",|;"]


def described(ids_a: np.ndarray, ids_b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, below: int) -> bytes:
    """The groups in order as text: ids of A, a bar, ids of B; semicolons between groups.
    All ids are less than ``below``."""
    past_a, past_b = np.flatnonzero(last_a) + 1, np.flatnonzero(last_b) + 1
    comma, bar, semicolon = _numbers(below)
    texts = np.empty(len(ids_a) + len(ids_b), comma.dtype)
    place = np.arange(len(ids_a)) + np.concatenate([[0], past_b])[np.cumsum(last_a) - last_a]
    texts[place] = np.where(last_a, bar[ids_a], comma[ids_a])
    place = np.arange(len(ids_b)) + past_a[np.cumsum(last_b) - last_b]
    texts[place] = np.where(last_b, semicolon[ids_b], comma[ids_b])
    return texts.tobytes().translate(None, b"\0")[:-1]


def _packed(pairs: np.ndarray) -> bytes:
    """Different pairs in rising order and how often each occurs, compressed."""
    pairs, times = np.unique(pairs, return_counts=True)
    return struct.pack("<I", len(pairs)) + pa.compress(np.diff(pairs, prepend=0).tobytes() + times.astype("<i8").tobytes(), "zstd", asbytes=True)


def _unpacked(packed: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    if not packed:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    count = struct.unpack_from("<I", packed)[0]
    values = np.frombuffer(pa.decompress(packed[4:], 16 * count, "zstd", asbytes=True), np.int64)
    return np.cumsum(values[:count]), values[count:]


def _align_words(words_a: list[list[int]], words_b: list[list[int]], both: BothTokens) -> Iterator[tuple[int, int, bytes, bytes]]:
    """(number of A tokens, of B tokens, groups as text, linked pairs) of each word, from its ids under A and B."""
    sizes_a, sizes_b = list(map(len, words_a)), list(map(len, words_b))
    ids_a, ids_b = (np.fromiter(chain.from_iterable(words), np.int64) for words in (words_a, words_b))
    found, *crossed = matches(both.a.lengths[ids_a].cumsum(), both.b.lengths[ids_b].cumsum())
    first_a, first_b, length, next_a, next_b = np.array(found).T
    crossed_a, crossed_b = np.array(crossed, np.int64)
    before, place = np.cumsum(length) - length, np.arange(length.sum())
    at_a = np.concatenate([place + np.repeat(first_a - before, length), crossed_a])
    at_b = np.concatenate([place + np.repeat(first_b - before, length), crossed_b])
    last_a, last_b = _last_in_group(len(ids_a), crossed_a, next_a - 1), _last_in_group(len(ids_b), crossed_b, next_b - 1)
    groups = described(ids_a, ids_b, last_a, last_b, max(len(both.a.bytes), len(both.b.bytes))).split(b";")
    order = np.argsort(at_a, kind="stable")
    pairs = (ids_a[at_a] << 32 | ids_b[at_b])[order].tobytes()
    past = np.cumsum(sizes_a)
    past_groups, past_pairs = np.cumsum(last_a)[past - 1].tolist(), (8 * np.searchsorted(at_a[order], past)).tolist()
    for n_a, n_b, group, to_group, pair, to_pair in zip(sizes_a, sizes_b, [0, *past_groups], past_groups, [0, *past_pairs], past_pairs):
        yield n_a, n_b, b";".join(groups[group:to_group]), pairs[pair:to_pair]


def _align_texts(texts: list[bytes | None], both: BothTokens) -> list[tuple]:
    """(n_a, n_b, n_groups, n_links, groups_sha256, packed pairs) of each text; their new words are aligned together."""
    words = list(map(both.words, texts))
    fresh = [word for word in set(chain.from_iterable(words)) if word not in both]
    if fresh:
        both.add(fresh)
    found = [_joined([*map(both.__getitem__, parts)]) for parts in words]
    both.forget(fresh)
    return found


def _align(text: bytes | None, both: BothTokens) -> tuple:
    """The same for one text."""
    return _align_texts([text], both)[0]


def _joined(words: list[tuple[int, int, bytes, bytes]]) -> tuple:
    """The result for a text from those of its words; without tokens if one of them has none."""
    n_a, n_b, groups, pairs = zip(*words) if words else [()] * 4
    if not words or not all(n_a):
        return 0, 0, 0, 0, "", None
    groups, pairs = b";".join(groups), np.frombuffer(b"".join(pairs), np.int64)
    return sum(n_a), sum(n_b), groups.count(b";") + 1, len(pairs), hashlib.sha256(groups).hexdigest(), _packed(pairs)


def align_tokenizers(docs: DataFrame, byte_tokenizer_path: str, piece_model_path: str, id_col: str = "doc_id", text_col: str = "text",
                     held_pairs: int = HELD_PAIRS) -> DataFrame:
    """How the tokens of two tokenizers match in every text; one row per input row.

    Columns: the id, n_a and n_b (tokens), n_groups, n_links (overlapping pairs of
    tokens), n_best (links whose pair of ids is the most common one of its A id, ties
    included), count_sum (how many documents share each link's pair, over all links)
    and groups_sha256. Other input columns are left out. Null and empty texts, texts
    that are not valid UTF-8 and texts that a tokenizer does not keep exactly have no
    tokens: zeros and ''. Repeated rows and ids count as documents of their own.
    """
    with open(byte_tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    with open(piece_model_path, "rb") as file:
        piece_model = file.read()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = _tokenizers(tokenizer_json, piece_model)
        for batch in batches:
            parts = [batch.column(2).slice(at, _TEXTS_AT_ONCE).to_pylist() for at in range(0, batch.num_rows, _TEXTS_AT_ONCE)]
            found = list(zip(*chain.from_iterable(_align_texts(texts, both) for texts in parts))) or [[]] * 6
            kinds = [pa.int64()] * 4 + [pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *[pa.array(c, k) for c, k in zip(found, kinds)]],
                                             ["id", "row", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs"])

    rows = docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), F.col(text_col).cast("binary").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    aligned = stored(map_texts(rows, align, _ALIGNED.format(id=kind)))
    counts = stored(_pair_counts(aligned))
    least = _held_from(counts, held_pairs)
    scored = _with_counts(aligned, counts.where(F.col("documents") >= least), kind)
    if least > 1:
        scored = _with_rare_counts(stored(scored), counts.where(F.col("documents") < least))
    return scored.select(F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def _pair_counts(aligned: DataFrame) -> DataFrame:
    """(pair, documents, best): in how many documents a pair is linked, and whether no
    other pair with the same A id is in more."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_unpacked(packed.as_py())[0] for packed in batch.column(0)]
            pairs, documents = np.unique(np.concatenate([np.zeros(0, np.int64), *found]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(documents.astype(np.int64))], ["pair", "documents"])

    counts = aligned.select("pairs").mapInArrow(count, "pair long, documents long").groupBy("pair").agg(F.sum("documents").alias("documents"))
    counts = stored(counts).withColumn("a", F.shiftright("pair", 32))
    most = counts.groupBy("a").agg(F.max("documents").alias("most"))
    return counts.join(most, "a").select("pair", "documents", (F.col("documents") == F.col("most")).alias("best"))


def _held_from(counts: DataFrame, held_pairs: int) -> int:
    """The least power of two such that at most ``held_pairs`` pairs are in as many documents."""
    sizes = counts.groupBy(F.length(F.bin("documents")).alias("digits")).count().collect()
    least, held = 1 << 62, 0
    for digits, pairs in sorted(((r["digits"], r["count"]) for r in sizes), reverse=True):
        held += pairs
        if held > held_pairs:
            return least
        least = 1 << (digits - 1)
    return 1


def _with_counts(aligned: DataFrame, held: DataFrame, kind: str) -> DataFrame:
    """Sums over the pairs in ``held``, a bounded table that every task gets; other pairs are listed in ``rare``."""
    table = held.orderBy("pair").toArrow()
    shared = held.sparkSession.sparkContext.broadcast([table.column(name).to_numpy() for name in ("pair", "documents", "best")])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, documents, best = shared.value
        for batch in batches:
            sums, rare = [], []
            for packed in batch.column(7):
                pairs, times = _unpacked(packed.as_py())
                at = np.searchsorted(known, pairs)
                here = at < len(known)
                here[here] = known[at[here]] == pairs[here]
                at, often = at[here], times[here]
                sums.append((int(often[best[at]].sum()), int((often * documents[at]).sum())))
                rare.append([{"pair": int(p), "times": int(n)} for p, n in zip(pairs[~here], times[~here])])
            n_best, count_sum = np.array(sums, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:7], pa.array(n_best), pa.array(count_sum), pa.array(rare, pa.list_(pa.struct([("pair", pa.int64()), ("times", pa.int64())])))],
                ["id", "row", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum", "rare"])

    return aligned.mapInArrow(score, _SCORED.format(id=kind))


def _with_rare_counts(scored: DataFrame, rare: DataFrame) -> DataFrame:
    """Add what the rarer pairs contribute, each of which occurs in few documents."""
    listed = scored.select("row", F.inline("rare")).join(rare, "pair")
    more = listed.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"),
                                     F.sum(F.col("times") * F.col("documents")).alias("more_sum"))
    both = scored.join(more, "row", "left")
    return both.withColumns({"n_best": F.col("n_best") + F.coalesce("more_best", F.lit(0)),
                             "count_sum": F.col("count_sum") + F.coalesce("more_sum", F.lit(0))})
