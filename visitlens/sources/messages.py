"""Unlabelled histories carried as message bytes (a topic or a stored dump).

A message is accepted when its value is not null and its bytes, read as
UTF-8, form exactly one JSON object (white space around it allowed). Fields
are read by name; other keys are ignored and missing or null fields are null.
Everything else is rejected, so one bad message never stops scoring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.functions.json_text import ANY_LENGTH, is_json_object
from visitlens.sources.schemas import MESSAGE_DDL


def value_text(value: str = "value"):
    """Message bytes as text, invalid UTF-8 sequences replaced by U+FFFD."""
    return F.make_valid_utf8(F.col(value).cast("string"))


def read_messages(messages: DataFrame, value: str = "value") -> DataFrame:
    """Adds ``_accepted`` and ``_msg``: uid and visits, or null for a rejected message.

    Accepted and rejected messages can both be taken from it, so that values are parsed once.
    """
    text = F.col(value).cast("string")
    return messages.withColumn("_accepted", is_json_object(text)).withColumn(
        "_msg", F.when(F.col("_accepted"), F.from_json(text, MESSAGE_DDL, ANY_LENGTH)))


def decode_messages(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset"),
                    value: str = "value") -> DataFrame:
    """Accepted messages as ``keep`` columns plus uid and visits."""
    text = F.col(value).cast("string")
    return (messages.where(is_json_object(text))
            .select(*keep, F.from_json(text, MESSAGE_DDL, ANY_LENGTH).alias("msg"))
            .select(*keep, "msg.uid", "msg.visits"))


def rejected_messages(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset"),
                      value: str = "value") -> DataFrame:
    """Messages that cannot be decoded, with ``keep`` columns and the raw value."""
    text = F.col(value).cast("string")
    return messages.where(~is_json_object(text)).select(*keep, value)
