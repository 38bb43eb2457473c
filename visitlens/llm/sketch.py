"""Document fingerprints that tell which paragraphs of two versions differ.

A fingerprint is an invertible Bloom lookup table over the digests of a text's
paragraphs. Each digest is added, by exclusive or, to one cell in each of three
parts of the table. Subtracting the table of another version, cell by cell, cancels
the paragraphs that both have. A digest carries check bits, so a cell that holds a
single one gives it away; taking it out of its other cells uncovers more, until the
table is empty and all differing digests are known. If that fails, because more
paragraphs differ than the table can tell apart, it is built again with more room:
the digests of both versions are dealt to as many tables of the same size as they need.

Everything is Column expressions, and the work grows in step with the text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A table has three parts of 8 cells; three bits of a digest choose the cell in each.
WIDTH, PARTS, _BITS = 8, 3, 3
#: Words in a paragraph of a long line on average, a power of two.
_WORDS = 8
#: Lowest bits of a digest, computed from the others.
_CHECK_BITS = 24
_CHECK_MASK = (1 << _CHECK_BITS) - 1
#: The largest prime of 23 bits, so that a product with 40 bits fits a long.
_PRIME = 8_388_593
#: Digests for each table, on average, when the first try has failed; a power of two.
_LOAD = 8
#: Times that such a table is built, each time with other cells for a digest.
_TURNS = 4


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _cut(values: Column, after: Callable[[Column, Column], Column]) -> Column:
    """An array cut into arrays: after its last value, and wherever ``after(value, position)`` is true."""
    last = F.size(values) - 1
    ends = F.array_compact(F.transform(values, lambda v, at: F.when((at == last) | after(v, at), at + 1)))
    start = lambda ends, at: F.when(at == 0, 0).otherwise(F.get(ends, at - 1))
    return _let(ends, lambda ends: F.transform(ends, lambda end, at: F.slice(values, start(ends, at) + 1, end - start(ends, at))))


def paragraphs(text: Column) -> Column:
    """Hashes of a text's paragraphs: its lines, cut after each word whose own hash says so.

    Where a text is cut depends on its words alone, so a passage has the same
    paragraphs in every text. An edit changes the paragraphs of its own line only.
    White space between and around words does not count.
    """
    lines = F.split(text, r"[^\S \t]+")
    words = lambda line: F.transform(F.filter(F.split(line, r"[ \t]+"), lambda w: w != ""), lambda w: F.xxhash64(w))
    cut = lambda words: _cut(words, lambda w, _: w.bitwiseAND(F.lit(_WORDS - 1)) == 0)
    return F.transform(F.flatten(F.transform(lines, lambda line: _let(words(line), cut))), lambda p: F.xxhash64(p))


def _check(digest: Column) -> Column:
    """Check bits that belong to the upper 40 bits of a digest: middle bits of their product with a prime."""
    product = F.shiftright(digest, _CHECK_BITS) * F.lit(_PRIME).cast("long")
    return F.shiftright(product, _CHECK_BITS).bitwiseAND(F.lit(_CHECK_MASK).cast("long"))


def digests(text: Column) -> Column:
    """Different digests of a text's paragraphs; none for null or empty text."""
    found = paragraphs(F.coalesce(text, F.lit("")))
    return F.array_distinct(F.transform(found, lambda p: p.bitwiseAND(F.lit(~_CHECK_MASK).cast("long")).bitwiseOR(_check(p))))


def _cells(turn: int) -> Column:
    """For each cell the bits that choose it (mask) and their value (want); each turn uses other bits."""
    shifts = [_CHECK_BITS + _BITS * (PARTS * turn + part) for part in range(PARTS)]
    number = lambda value: F.lit(value).cast("long")
    return F.array(*[F.struct(number(WIDTH - 1 << shift).alias("mask"), number(value << shift).alias("want"))
                     for shift in shifts for value in range(WIDTH)])


def _add(of: Column, cell: Column, start: Column) -> Column:
    return F.aggregate(of, start, lambda held, d: F.when(d.bitwiseAND(cell["mask"]) == cell["want"], held.bitwiseXOR(d)).otherwise(held))


def table(of: Column, turn: int = 0) -> Column:
    """Cells of one table over an array of digests."""
    return F.transform(_cells(turn), lambda cell: _add(of, cell, F.lit(0).cast("long")))


def sketch(text: Column) -> Column:
    """A text's paragraph digests and their table, as a struct to compare with others."""
    return _let(digests(text), lambda of: F.struct(of.alias("digests"), table(of).alias("table")))


def fingerprint(of: Column) -> Column:
    """The table of a sketch as text; equal texts have equal fingerprints."""
    return F.base64(F.unhex(F.array_join(F.transform(of["table"], lambda c: F.lpad(F.hex(c), 16, "0")), "")))


def peel(a: Column, b: Column, turn: int = 0) -> Column:
    """Digests by which two tables differ, or null if they cannot be recovered."""
    alone = lambda c: (c != 0) & (c.bitwiseAND(F.lit(_CHECK_MASK).cast("long")) == _check(c))
    start = F.struct(F.zip_with(a, b, lambda x, y: x.bitwiseXOR(y)).alias("cells"),
                     F.array().cast("array<bigint>").alias("found"), F.lit(False).alias("over"))

    def step(state: Column, _: Column) -> Column:
        go_on = lambda single: F.struct(
            F.zip_with(state["cells"], _cells(turn), lambda c, cell: _add(single, cell, c)).alias("cells"),
            F.concat(state["found"], single).alias("found"), F.lit(False).alias("over"))
        stop = F.struct(state["cells"].alias("cells"), state["found"].alias("found"), F.lit(True).alias("over"))
        look = _let(F.array_distinct(F.filter(state["cells"], alone)),
                    lambda single: F.when(F.size(single) == 0, stop).otherwise(go_on(single)))
        return F.when(state["over"], state).otherwise(look)

    end = F.aggregate(F.array(*map(F.lit, range(WIDTH))), start, step)
    # a digest found twice was a mixture that only looked like one
    clear = lambda s: F.forall(s["cells"], lambda c: c == 0) & (F.size(F.array_distinct(s["found"])) == F.size(s["found"]))
    return _let(end, lambda s: F.when(clear(s), s["found"]))


def _retry(mixed: Column) -> Column:
    """Digests that occur once in ``mixed``, the sorted digests of two versions, by tables with more room.

    Each table takes a range of digests. Adding those of both versions to one table
    is the same as subtracting the table of one from that of the other.
    """
    tables = F.shiftright(F.size(mixed), _LOAD.bit_length() - 1) + 1
    number = lambda d: F.shiftright((F.shiftright(d, _CHECK_BITS) + (1 << 39)) * tables, 40)
    none = F.array_repeat(F.lit(0).cast("long"), PARTS * WIDTH)
    once = lambda part: F.filter(part, lambda d, at: ~d.eqNullSafe(F.get(part, at - 1)) & ~d.eqNullSafe(F.get(part, at + 1)))
    tries = lambda part: F.coalesce(*[peel(table(part, turn), none, turn) for turn in range(_TURNS)], once(part))
    return F.flatten(F.transform(_cut(mixed, lambda d, at: number(d) != number(F.get(mixed, at + 1))), tries))


def difference(a: Column, b: Column) -> Column:
    """Digests that only one of two sketches has, from subtracted tables.

    The first try uses the tables of the fingerprints, the next as many tables as the
    digests need. A table that still fails is built again with other cells for each
    digest; after four times, its few digests are compared one by one.
    """
    return F.coalesce(peel(a["table"], b["table"]), _let(F.sort_array(F.concat(a["digests"], b["digests"])), _retry))


def likeness(a: Column, b: Column) -> Column:
    """Share of paragraphs that two versions have in common, from 0 to 1.

    ``a`` and ``b`` are sketches. Two texts without paragraphs are alike.
    """
    def share(pair: Column) -> Column:
        both = F.size(pair["a"]["digests"]) + F.size(pair["b"]["digests"])
        found = _let(F.size(difference(pair["a"], pair["b"])), lambda apart: (both - apart) / (both + apart))
        return F.when(both == 0, 1.0).otherwise(found)

    return _let(F.struct(a.alias("a"), b.alias("b")), share)
