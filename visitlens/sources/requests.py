"""Posted scoring requests: one JSON body holding a batch of histories.

A body is JSON text. When it is a JSON string, that string's content is the
batch (the body was encoded twice); otherwise the body itself is the batch.
A batch is one of three layouts:

* records: ``[{"uid": ..., "visits": [{"url": ...}, ...]}, ...]``;
* column lists: ``{"uid": [...], "visits": [[...], ...]}`` of equal length;
* keyed columns: ``{"uid": {"0": ...}, "visits": {"0": [...]}}``.

Each history becomes one row with its 0-based position in the batch, or its key.
Bodies that are null, malformed or shaped differently are rejected: every record
must be an object, ``visits`` a list of objects or null, and keyed columns must have
the same keys. An empty batch gives no rows and is not rejected. Only
``visits[].url`` is read; of a repeated key, the last value counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlens.functions.json_text import ANY_LENGTH, STRICT_JSON, first_char, is_single_json_value
from visitlens.sources.schemas import (REQUEST_COLUMN_LISTS_DDL, REQUEST_COLUMN_MAPS_DDL,
                                       REQUEST_RECORDS_DDL)


def _batch_text(body: Column) -> Column:
    """The batch's JSON text after at most one level of string decoding."""
    decoded = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<string>", STRICT_JSON)[0]
    return F.when(is_single_json_value(body), F.when(first_char(body) == '"', decoded).otherwise(body))


def _by_key(column: Column) -> Column:
    """Entries of a keyed column as (pos, value) in order of pos, each pos once."""
    entries = F.array_sort(F.transform(F.map_entries(column), lambda e, i: F.struct(
        e["key"].cast("int").alias("pos"), i.alias("at"), e["value"].alias("value"))))
    marked = F.zip_with(entries, F.slice(entries, 2, F.size(column)), lambda e, after: F.struct(
        e["pos"].alias("pos"), e["value"].alias("value"), (~e["pos"].eqNullSafe(after["pos"])).alias("last")))
    return F.filter(marked, lambda e: e["last"])


def _record_histories(batch: Column) -> Column:
    """Histories of a list of records; null if a record or its visits have another shape.

    The parser gives null both for visits that are null and for those that do not fit,
    so records without visits are compared with their visits read as plain text.
    """
    records = F.from_json(batch, REQUEST_RECORDS_DDL, ANY_LENGTH)
    as_text = F.from_json(batch, "array<struct<visits:string>>", ANY_LENGTH)
    fits = F.forall(F.zip_with(records, as_text, lambda r, t: r.isNotNull() & (r["visits"].isNotNull() | t["visits"].isNull())), lambda ok: ok)
    return F.when(fits, F.transform(records, lambda r, i: _history(i, r["uid"], r["visits"])))


def _list_histories(batch: Column) -> Column:
    """Histories of two lists of equal length; null for any other shape."""
    lists = F.from_json(batch, REQUEST_COLUMN_LISTS_DDL, ANY_LENGTH)
    rows = F.transform(F.arrays_zip(lists["uid"].alias("uid"), lists["visits"].alias("visits")),
                       lambda r, i: _history(i, r["uid"], r["visits"]))
    return F.when(F.size(lists["uid"]) == F.size(lists["visits"]), rows)


def _keyed_histories(batch: Column) -> Column:
    """Histories of two objects with the same numbers as keys; null for any other shape."""
    maps = F.from_json(batch, REQUEST_COLUMN_MAPS_DDL, ANY_LENGTH)
    numbered = F.forall(F.concat(F.map_keys(maps["uid"]), F.map_keys(maps["visits"])), lambda k: k.rlike("^(0|[1-9][0-9]{0,8})$"))
    pairs = F.zip_with(_by_key(maps["uid"]), _by_key(maps["visits"]), lambda u, v: F.struct(
        u["pos"].eqNullSafe(v["pos"]).alias("same"), _history(u["pos"], u["value"], v["value"]).alias("history")))
    return F.when(numbered & F.forall(pairs, lambda p: p["same"]), F.transform(pairs, lambda p: p["history"]))


def _history(pos: Column, uid: Column, visits: Column) -> Column:
    return F.struct(pos.cast("int").alias("pos"), uid.alias("uid"), visits.getField("url").alias("urls"))


def with_histories(requests: DataFrame, body: str = "body") -> DataFrame:
    """Adds ``histories``: the batch as an array of (pos, uid, urls), or null for a rejected body."""
    batch, kind = F.col("_batch"), first_char(F.col("_batch"))
    columns = F.coalesce(_list_histories(batch), _keyed_histories(batch))
    # a body that is not a string is the batch itself, which has been checked
    single = F.when(first_char(F.col(body)) == '"', is_single_json_value(batch)).otherwise(batch.isNotNull())
    found = F.when(single, F.when(kind == "[", _record_histories(batch)).when(kind == "{", columns))
    return requests.withColumn("_batch", _batch_text(F.col(body))).withColumn("histories", found).drop("_batch")


def read_requests(requests: DataFrame, id_col: str = "request_id", body: str = "body") -> DataFrame:
    """Request id, ``histories``, and the body where it is rejected: what both accepted
    and rejected requests are taken from, so that bodies are parsed once."""
    rejected = F.when(F.col("histories").isNull(), F.col(body))
    return with_histories(requests, body).select(id_col, "histories", rejected.alias(body))


def explode_requests(requests: DataFrame, id_col: str = "request_id",
                     body: str = "body") -> DataFrame:
    """One row per history: request id, pos, uid as sent and its visit urls."""
    return with_histories(requests, body).select(id_col, F.inline("histories"))


def rejected_requests(requests: DataFrame, id_col: str = "request_id",
                      body: str = "body") -> DataFrame:
    """Requests whose body cannot be read as a batch of histories."""
    return with_histories(requests, body).where(F.col("histories").isNull()).select(id_col, body)
