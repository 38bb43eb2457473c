"""Per-history term counting without a shuffle.

``with_term_counts`` turns an array of tokens into an array of
``struct<term, n>`` with one entry per distinct token, computed inside each
row: the array is sorted once, run ends are marked by comparing it with
itself shifted by one, and run lengths are differences of run-end
positions. That is O(k log k) per history of k visits, needs neither an
explode nor a shuffle keyed by history, and no lambda refers to a column
outside its own arguments, so the optimizer never re-evaluates the sorted
array per element.

Callers that explode the result should use ``explode_outer`` and drop the
null entry: plain ``explode`` makes Spark infer a ``size(...) > 0`` filter
that recomputes the whole token expression a second time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_term_counts(df: DataFrame, tokens: Column, out: str, kind: str = "string") -> DataFrame:
    """Adds ``out``: distinct tokens of the row, of SQL type ``kind``, with their occurrence counts.

    Null tokens are skipped; a null or empty token array gives an empty array.
    Entries come in ascending term order.
    """
    sorted_col, ends_col = f"_{out}_sorted", f"_{out}_ends"
    df = df.withColumn(sorted_col, F.array_sort(F.filter(
        F.coalesce(tokens, F.array().cast(f"array<{kind}>")), lambda t: t.isNotNull())))
    s = F.col(sorted_col)
    following = F.concat(F.slice(s, 2, F.greatest(F.size(s), F.lit(1))),
                         F.array(F.lit(None).cast(kind)))
    # For each position: the token if it ends a run of equal tokens, else null.
    df = df.withColumn(ends_col, F.zip_with(
        s, following, lambda a, b: F.when(b.isNull() | (a != b), a)))
    e = F.col(ends_col)
    end_positions = F.filter(F.transform(e, lambda t, i: F.when(t.isNotNull(), i)),
                             lambda i: i.isNotNull())
    terms = F.filter(e, lambda t: t.isNotNull())
    previous = F.concat(F.array(F.lit(-1)), end_positions)
    lengths = F.filter(F.zip_with(end_positions, previous, lambda cur, prev: cur - prev),
                       lambda n: n.isNotNull())
    entries = F.arrays_zip(terms.alias("term"), lengths.alias("n"))
    return df.withColumn(out, entries.cast(f"array<struct<term:{kind},n:bigint>>")).drop(sorted_col, ends_col)
