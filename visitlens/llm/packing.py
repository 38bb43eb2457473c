"""Packing token sequences by bin completion.

Documents become token ids, are cut into pieces of at most ``capacity`` tokens and
packed into as few sequences as possible. Only how many pieces have each length
matters for that, at most ``capacity`` numbers at any input size. They are packed
by branch and bound:

* The longest piece left must be somewhere; the ways to fill the room beside it
  are enumerated, without those that another dominates by putting one longer piece
  in place of some of theirs. A filling is used as often as the pieces allow.
* The first solution is best-fit packing. A branch ends as soon as its unused room
  rules out fewer sequences than the best solution so far.

Every piece then finds its place from its length and its number among the pieces
of that length.
"""

from __future__ import annotations

import functools
import os
import re
import string
import struct
import zlib
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Mapping
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlens.llm.common import broadcast_if_small, map_texts, stored

CAPACITY = 4096
#: Token that ends every document.
END_ID = 1
#: Pieces of one length and salt that are numbered together.
_NUMBERED_TOGETHER = 1_000_000
_CACHED_WORDS = 250_000
_LONGEST_CACHED = 64
#: Lower-case letters that the tokenizer neither normalises nor splits.
_PLAIN_WORD = re.compile("[a-zß-öø-ÿ]+").fullmatch

#: Pieces in one sequence as (length, times), longest first, and how many sequences are alike.
Group = tuple[tuple[tuple[int, int], ...], int]


class Encoder(dict):
    """Token ids of texts as little-endian 32-bit numbers.

    The tokenizer lower-cases, and never joins characters across white space or a
    letter with punctuation. So words are encoded one by one, apart from punctuation
    at their end, and kept in this dictionary; the number of kept words is bounded.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._model = self._tokenizer.model
        self._symbols = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str

    def encode(self, text: bytes) -> bytes:
        # capitals could turn other text into a special token
        words = (text if b"<|" in text else text.lower()).split()
        return b"".join(map(self.__getitem__, words))

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        stem = text.rstrip(string.punctuation)
        if len(stem) < len(text) and stem.isalpha():
            at = len(stem) - len(text)
            ids = self[word[:at]] + self[word[at:]]
        elif _PLAIN_WORD(text):
            found = self._model.tokenize(text if text.isascii() else self._symbols(text)[0][0])
            ids = struct.pack(f"<{len(found)}I", *[token.id for token in found])
        else:
            found = self._tokenizer.encode(text, add_special_tokens=False).ids
            ids = struct.pack(f"<{len(found)}I", *found)
        if len(word) <= _LONGEST_CACHED:
            if len(self) >= _CACHED_WORDS:
                for old in list(self)[_CACHED_WORDS // 2:]:  # frequent words came early
                    del self[old]
            self[word] = ids
        return ids


@functools.lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> Encoder:
    return Encoder(tokenizer_json)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of all documents: (id, piece, start, length, ids_crc32).

    A document is its token ids and ``END_ID``; null text counts as empty. Longer
    ones are cut into pieces of ``capacity`` tokens, of which the last may be
    shorter. The tokenizer file is read here and sent to the tasks.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    end = struct.pack("<I", END_ID)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_json)
        for batch in batches:
            rows, found = [], []
            for row, text in enumerate(batch.column(1)):
                ids = encoder.encode(text.as_py() or b"") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append(row)
                    found.append((piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = np.array(found, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(columns[0].astype(np.int32)), *map(pa.array, columns[1:])],
                ["id", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return map_texts(rows, cut, f"id {kind}, piece int, start long, length long, ids_crc32 long")


def best_fit(stock: Mapping[int, int], capacity: int) -> list[Group]:
    """Pack longest pieces first, each where it leaves the least room."""
    rooms: list[int] = []
    open_groups: dict[int, list[Group]] = {}

    def put(content: tuple, times: int, room: int) -> None:
        if room not in open_groups:
            insort(rooms, room)
            open_groups[room] = []
        open_groups[room].append((content, times))

    for length in sorted(stock, reverse=True):
        left = stock[length]
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                each = min(left, capacity // length)
                put(((length, each),), left // each, capacity - each * length)
                left %= each
                continue
            room = rooms[at]
            content, times = open_groups[room].pop()
            if not open_groups[room]:
                del open_groups[room], rooms[at]
            each = min(room // length, left)
            used = min(times, left // each)
            if used < times:
                put(content, times - used, room)
            put((*content, (length, each)), used, room - each * length)
            left -= used * each
    return [group for groups in open_groups.values() for group in groups]


def _runs(pieces: list[int]) -> tuple[tuple[int, int], ...]:
    lengths = sorted(set(pieces), reverse=True)
    return tuple((length, pieces.count(length)) for length in lengths)


def fillings(lengths: list[int], stock: Mapping[int, int], room: int, most: int = 4, steps: int = 400) -> list[tuple[int, list[int]]]:
    """Undominated ways to fill ``room``: (unused, pieces), least unused first.

    ``lengths`` are those in stock, rising. The search ends after ``steps`` choices,
    or with ``most`` fillings that leave nothing unused.
    """
    found: list[tuple[int, list[int]]] = []
    left = [steps]

    def extend(room: int, top: int, chosen: list[int]) -> None:
        at = bisect_right(lengths, min(room, top)) - 1
        fits = False
        while at >= 0:
            length = lengths[at]
            at -= 1
            if length == top and chosen.count(length) >= stock[length]:
                continue
            if fits and (left[0] <= 0 or sum(1 for f in found if not f[0]) >= most):
                return
            fits = True
            left[0] -= 1
            extend(room - length, length, [*chosen, length])
        if not fits:
            found.append((room, chosen))

    extend(room, room, [])
    best = sorted(found, key=lambda f: (f[0], len(f[1])))
    return [f for i, f in enumerate(best) if i == 0 or not _dominated(f, lengths)][:most]


def _dominated(filling: tuple[int, list[int]], lengths: list[int]) -> bool:
    """Whether one longer piece in stock could replace some pieces of the filling."""
    unused, pieces = filling
    for size in (1, 2, 3):
        for some in combinations(set(pieces) if size == 1 else pieces[:8], size):
            low = sum(some) + (size == 1)
            at = bisect_left(lengths, low)
            if at < len(lengths) and lengths[at] <= sum(some) + unused:
                return True
    return False


def pack(stock: Mapping[int, int], capacity: int = CAPACITY, steps: int = 8_000) -> list[Group]:
    """Pack ``stock`` (length -> pieces) into few sequences by bin completion.

    ``steps`` bounds how many fillings are tried; the best solution found counts.
    """
    stock = {length: count for length, count in stock.items() if count}
    best = best_fit(stock, capacity)
    count = sum(times for _, times in best)
    total = sum(length * n for length, n in stock.items())
    least = -(-total // capacity)
    lengths = sorted(stock)

    def take(content: tuple, times: int) -> None:
        for length, each in content:
            before = stock[length]
            stock[length] = before - each * times
            if not stock[length]:
                lengths.pop(bisect_left(lengths, length))
            elif not before:
                insort(lengths, length)

    def branches(unused: int) -> Iterator[tuple[tuple, int, int]]:
        longest = lengths[-1]
        stock[longest] -= 1
        if not stock[longest]:
            lengths.pop()
        options = fillings(lengths, stock, capacity - longest)
        if not stock[longest]:
            lengths.append(longest)
        stock[longest] += 1
        for waste, pieces in options:
            content = _runs([longest, *pieces])
            times = min(stock[length] // each for length, each in content)
            if waste and unused + waste * times > (count - 1) * capacity - total:
                times = 1  # the room for waste is nearly used up: go step by step
            yield content, times, waste

    path: list[tuple[tuple, int, int]] = []
    waiting = [branches(0)] if lengths and count > least else []
    unused = 0
    while waiting and steps > 0 and count > least:
        steps -= 1
        option = next(waiting[-1], None)
        if option is None:
            waiting.pop()
            if path:
                content, times, waste = path.pop()
                take(content, -times)
                unused -= waste * times
            continue
        content, times, waste = option
        if unused + waste * times > (count - 1) * capacity - total:
            continue
        take(content, times)
        path.append(option)
        unused += waste * times
        if lengths:
            waiting.append(branches(unused))
            continue
        best = [(c, t) for c, t, _ in path]
        count = sum(t for _, t in best)
        path.pop()
        take(content, -times)
        unused -= waste * times
    return best


def _places(groups: list[Group]) -> tuple[np.ndarray, np.ndarray]:
    """Where the pieces of each length go, in order of (length, number): sorted
    ``length << 40 | first number``, and (first sequence, offset, times in one sequence)."""
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for content, times in groups:
        offset = 0
        for length, each in content:
            first = used.get(length, 0)
            rows.append((length << 40 | first, sequence, offset, each))
            used[length] = first + each * times
            offset += length * each
        sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return table[:, 0].copy(), table[:, 1:].copy()


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize, cut and pack documents: one row per piece.

    Returns id, piece, start (tokens of the document before it), length, ids_crc32
    (of the ids as little-endian 32-bit numbers), sequence_id and offset (place in
    the sequence, without gaps). Null and empty texts are one end token. Rows that
    repeat an id are packed each for itself, and null ids like others.
    """
    pieces = stored(token_pieces(docs, tokenizer_path, capacity, id_col, text_col))
    salts = pieces.count() // _NUMBERED_TOGETHER + 1
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("id", "piece"), F.lit(salts)))
    counts = stored(salted.groupBy("length", "salt").agg(F.count("*").alias("pieces")))
    stock = {r["length"]: r["pieces"] for r in counts.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    keys, places = _places(pack(stock, capacity))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = batch.column("length").to_numpy(), batch.column("number").to_numpy()
            at = np.searchsorted(keys, length << 40 | number, "right") - 1
            sequence, offset, each = places[at].T
            nth = number - (keys[at] & (1 << 40) - 1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence + nth // each), pa.array(offset + nth % each * length)],
                [*batch.schema.names[:5], "sequence_id", "offset"])

    before = F.sum("pieces").over(Window.partitionBy("length").orderBy("salt")) - F.col("pieces")
    starts = broadcast_if_small(stored(counts.select("length", "salt", before.alias("before"))))
    own = F.row_number().over(Window.partitionBy("length", "salt").orderBy("id", "piece"))
    numbered = salted.withColumn("own", own).join(starts, ["length", "salt"]).select(
        F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("own") - 1).alias("number"))
    kind = numbered.schema[id_col].dataType.simpleString()
    return numbered.mapInArrow(place, f"`{id_col}` {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
