"""Labelled histories from JSON-lines text.

Lines are parsed against the fixed history schema with the strict acceptance
of ``functions.json_text``: blank lines give no row, a line that is exactly one
JSON object gives its fields read by name, and any other line gives a row of
nulls in the parsed output and a row in the rejects output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.functions.domains import is_blank
from visitlens.functions.json_text import is_json_object, parse_json_object
from visitlens.sources.schemas import HISTORY_DDL, MESSAGE_DDL


def _non_blank(lines: DataFrame, value_col: str) -> DataFrame:
    return lines.where(~F.coalesce(is_blank(F.col(value_col)), F.lit(True)))


def parse_history_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """One row per non-blank line: uid, gender_age, visits (all null if malformed)."""
    parsed = F.coalesce(parse_json_object(F.col(value_col), HISTORY_DDL),
                        F.lit(None).cast(HISTORY_DDL))
    return (_non_blank(lines, value_col)
            .select(parsed.alias("h"))
            .select("h.uid", "h.gender_age", "h.visits"))


def parse_with_text(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Like ``parse_history_lines``, with the text of malformed lines in ``malformed``."""
    parsed = _non_blank(lines, value_col).select(value_col, parse_json_object(F.col(value_col), HISTORY_DDL).alias("h"))
    return parsed.select("h.uid", "h.gender_age", "h.visits", F.when(F.col("h").isNull(), F.col(value_col)).alias("malformed"))


def parse_unlabelled_lines(lines: DataFrame, value_col: str = "value",
                           keep: tuple[str, ...] = ()) -> DataFrame:
    """Accepted lines only, as uid and visits; any gender_age key is ignored."""
    parsed = parse_json_object(F.col(value_col), MESSAGE_DDL)
    return (_non_blank(lines, value_col)
            .where(is_json_object(F.col(value_col)))
            .select(*keep, parsed.alias("h"))
            .select(*keep, "h.uid", "h.visits"))


def bad_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Non-blank lines that are not exactly one JSON object, with all their columns."""
    return _non_blank(lines, value_col).where(~is_json_object(F.col(value_col)))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files under ``path`` with the file each came from."""
    return spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(F.input_file_name().alias("path"), "value")


def read_history_files(spark: SparkSession, path: str) -> DataFrame:
    """Labelled histories from JSON-lines files, tolerating bad lines."""
    return parse_history_lines(read_text_lines(spark, path))
