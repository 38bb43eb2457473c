"""Jobs that read raw inputs: JSON lines, message dumps and request logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.functions.domains import domain_document, is_blank, url_domains
from visitlens.functions.json_text import is_json_object
from visitlens.operators import merging
from visitlens.plans.saved import keep_rejects, replace_lines, replace_table
from visitlens.sources import json_lines, messages, requests
from visitlens.sources.tables import read_table


def scan_visits_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled histories parsed from the stored JSON-lines training files."""
    return json_lines.parse_history_lines(read_table(spark, data_dir, "train_lines"))


def reject_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training lines that are not one JSON object, with file and line number."""
    lines = read_table(spark, data_dir, "train_lines")
    return json_lines.bad_lines(lines).select("path", "line_no", "value")


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted messages of the stored topic dump, decoded; the others go to
    output table ``rejected_messages``."""
    return accepted_messages(spark, data_dir, "rejected_messages")


def accepted_messages(spark: SparkSession, data_dir: str, rejects: str) -> DataFrame:
    """(partition, offset, uid, visits) of the accepted messages of the stored topic dump;
    the others go to output table ``rejects``. Each message is parsed once."""
    read = messages.read_messages(read_table(spark, data_dir, "visit_messages").select("partition", "offset", "value"))
    read = read.withColumn("value", F.when(~F.col("_accepted"), F.col("value")))
    kept = keep_rejects(read, ~F.col("_accepted"), ["partition", "offset", "value"], data_dir, rejects)
    return kept.select("partition", "offset", "_msg.uid", "_msg.visits")


def reject_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages of the stored topic dump that cannot be decoded."""
    return messages.rejected_messages(read_table(spark, data_dir, "visit_messages"))


def explode_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per history of every posted request; requests that cannot be read go
    to output table ``rejected_requests``."""
    return accepted_requests(spark, data_dir, "rejected_requests")


def accepted_requests(spark: SparkSession, data_dir: str, rejects: str) -> DataFrame:
    """One row per history of the requests that can be read; the others go to output
    table ``rejects``. Each body is parsed once."""
    read = requests.read_requests(read_table(spark, data_dir, "request_log"))
    kept = keep_rejects(read, F.col("histories").isNull(), ["request_id", "body"], data_dir, rejects)
    return kept.select("request_id", F.inline("histories"))


def reject_bad_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests whose body is not a batch of histories."""
    return requests.rejected_requests(read_table(spark, data_dir, "request_log"))


def request_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The domain document of every history of every request."""
    rows = requests.explode_requests(read_table(spark, data_dir, "request_log"))
    return rows.select("request_id", "pos", "uid",
                       domain_document(url_domains(F.col("urls"))).alias("document"))


def merge_training_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """A clean training set: one history per visitor from training lines and stored histories.

    Written as JSON-lines files ``merged_histories``, which the training jobs take as
    ``lines_path``. Output table ``unmerged_histories`` holds the rows left out and why:
    malformed lines, rows without a uid, and all rows of visitors without exactly one class.
    """
    lines = json_lines.parse_with_text(read_table(spark, data_dir, "train_lines"))
    stored = read_table(spark, data_dir, "histories").select("uid", "gender_age", "visits")
    rows = merging.with_reason(stored.unionByName(lines, allowMissingColumns=True))
    rows = rows.withColumn("reason", F.when(F.col("malformed").isNotNull(), "malformed line").otherwise(F.col("reason")))
    checked = replace_table(rows, data_dir, "checked_histories")
    replace_table(checked.where("reason is not null").drop("class"), data_dir, "unmerged_histories")
    merged = merging.merge_histories(checked.where("reason is null"))
    return json_lines.read_history_files(spark, replace_lines(merged, data_dir, "merged_histories"))


def _quality(df: DataFrame, source: str, text, accepted, blank_is_rejected: bool) -> DataFrame:
    blank = F.coalesce(is_blank(text), F.lit(True))
    rejected = ~accepted if blank_is_rejected else (~accepted & ~blank)
    return df.agg(F.lit(source).alias("source"),
                  F.count(F.lit(1)).cast("bigint").alias("rows"),
                  F.count(F.when(blank, 1)).cast("bigint").alias("blank"),
                  F.count(F.when(accepted, 1)).cast("bigint").alias("accepted"),
                  F.count(F.when(rejected, 1)).cast("bigint").alias("rejected"))


def ingest_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health of the raw inputs: rows, blank, accepted and rejected per source.

    Blank training lines are skipped (neither accepted nor rejected); a blank
    message or request body is rejected. Each input is read once and reduced
    to one row in a single aggregation.
    """
    lines = read_table(spark, data_dir, "train_lines")
    msgs = read_table(spark, data_dir, "visit_messages")
    log = read_table(spark, data_dir, "request_log")
    line_text = F.col("value")
    msg_text = F.col("value").cast("string")
    return (_quality(lines, "train_lines", line_text,
                     is_json_object(line_text) & ~F.coalesce(is_blank(line_text), F.lit(True)), False)
            .unionByName(_quality(msgs, "visit_messages", msg_text, is_json_object(msg_text), True))
            .unionByName(_quality(requests.with_histories(log), "request_log", F.col("body"),
                                  F.col("histories").isNotNull(), True)))
