"""Chat training text from conversation event logs.

A log has one row for each event of a message while it was written: ``delta``
appends text, ``edit`` replaces the text so far, ``regenerate`` discards it and
starts again. ``replay`` folds the events into final messages, ``render`` joins
the messages of a conversation with turn markers and marks what to learn from,
``read_back`` recovers the messages from the rendered text.

Marker strings inside messages are escaped: of ``<``, any number of ``\\`` and
``|`` in a row, one more ``\\`` is put before the ``|``. So ``<|`` only ever
begins a marker, and removing one ``\\`` restores the message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """Text in which ``<|`` does not occur."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def replay(events: DataFrame) -> DataFrame:
    """Final messages of an event log: (conv_id, message, role, text).

    ``events`` has conv_id, message (number of the message in its conversation),
    seq (order of events), kind, role and text. Null text is empty, an unknown or
    null kind counts as delta, and events with equal seq apply in order of kind and
    text. The role is that of the last event that has one.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    restart = F.coalesce(F.col("kind").isin("edit", "regenerate"), F.lit(False))
    event = F.struct("seq", F.col("kind"), text.alias("text"))
    kept = events.groupBy("conv_id", "message").agg(
        F.max(F.when(restart, event)).alias("restart"), F.collect_list(event).alias("events"),
        F.max_by("role", F.when(F.col("role").isNotNull(), event)).alias("role"))
    last = F.filter("events", lambda e: F.col("restart").isNull() | (e >= F.col("restart")))
    return kept.select("conv_id", "message", F.coalesce("role", F.lit("")).alias("role"),
                       F.array_join(F.transform(F.array_sort(last), lambda e: e["text"]), "").alias("text"))


def render(messages: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One training text per conversation: (conv_id, formatted, loss).

    Messages come in order of ``message``, null last. ``loss`` lists the spans to
    learn from, the texts of role ``learn_from``, as (start, length) in bytes of the
    UTF-8 text. Roles are written URL-encoded, which leaves plain names as they are.
    """
    head = F.concat(F.lit(START), F.url_encode("role"), F.lit("\n"))
    body = escape(F.col("text"))
    turn = F.struct(F.col("message").isNull().alias("last"), "message", F.col("role"), head.alias("head"), body.alias("body"))
    turns = messages.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    pieces = F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END + "\n")))
    empty = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:long,length:long>>").alias("spans"))

    def add(state: Column, t: Column) -> Column:
        start = state["at"] + F.octet_length(t["head"])
        length = F.octet_length(t["body"]).cast("long")
        span = F.array(F.struct(start.alias("start"), length.alias("length")))
        spans = F.when(t["role"] == learn_from, F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct((start + length + len(END) + 1).alias("at"), spans.alias("spans"))

    return turns.select("conv_id", F.array_join(pieces, "").alias("formatted"),
                        F.aggregate("turns", empty, add, lambda s: s["spans"]).alias("loss"))


def read_back(rendered: DataFrame) -> DataFrame:
    """Messages and text to learn from, recovered from rendered text alone:
    (conv_id, turns as an array of (role, text), learned as an array of texts)."""
    parts = F.filter(F.split("formatted", r"<\|im_start\|>", -1), lambda p: p != "")
    role = lambda p: F.url_decode(F.substring_index(p, "\n", 1))
    text = lambda p: unescape(F.substring_index(F.regexp_replace(p, r"^[^\n]*\n", ""), END, 1))
    turns = F.transform(parts, lambda p: F.struct(role(p).alias("role"), text(p).alias("text")))
    span = lambda s: F.substring(F.col("bytes"), (s["start"] + 1).cast("int"), s["length"].cast("int"))
    learned = F.transform("loss", lambda s: unescape(F.decode(span(s), "UTF-8")))
    return rendered.withColumn("bytes", F.col("formatted").cast("binary")).select("conv_id", "formatted", turns.alias("turns"), learned.alias("learned"))


def digests(read: DataFrame) -> DataFrame:
    """Sizes and SHA-256 digests of what was read back, one row per conversation."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.char_length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
                       F.char_length("formatted").cast("long").alias("formatted_chars"))
