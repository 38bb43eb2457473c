"""Streaming jobs over the stored topic dump (``visit_messages``).

The dump holds a topic's columns, so it is replayed through the same stream
code a live topic uses; only the source differs (``dump_stream`` instead of
``kafka_stream``). Without a Kafka connector the predictions go to a folder
of JSON lines, the same values a topic sink would receive. Each run gets a
fresh checkpoint and output folder under the shared working folder, unless it is
given the folder of an earlier run to go on with.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitlens.jobs import weights
from visitlens.plans import saved, training
from visitlens.session import fresh_path
from visitlens.sources.tables import table_path
from visitlens.streaming import scoring, sources
from visitlens.streaming.latest import LatestTable
from visitlens.streaming.sinks import FolderSink

#: Files of a stored dump that one micro-batch reads at most.
FILES_PER_BATCH = 64


def topic_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored topic dump of ``data_dir`` replayed as a stream."""
    path = sources.file_or_folder(table_path(data_dir, "visit_messages"))
    return sources.dump_stream(spark, path, max_files_per_trigger=FILES_PER_BATCH)


def run_to_folder(stream: DataFrame, scorer, spark: SparkSession, name: str,
                  output_mode: str = "append", folder: str | None = None) -> str:
    """Run a scoring stream over everything available; returns the output folder.

    Predictions, rejects and the checkpoint lie in ``folder``, a new one if not given. A
    later run with the same folder goes on where the last one stopped.
    """
    base = folder or fresh_path(spark, name)
    out = os.path.join(base, "predictions")
    query = scoring.score_stream(stream, scorer, FolderSink(out),
                                 FolderSink(os.path.join(base, "rejects"), fmt="parquet"),
                                 os.path.join(base, "checkpoint"), output_mode=output_mode)
    query.awaitTermination()
    return out


def stream_source_kafka(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message of the topic with its position, time and text."""
    base = fresh_path(spark, "topic-view")
    query = (sources.message_view(topic_dump(spark, data_dir)).writeStream
             .format("parquet").option("path", os.path.join(base, "out"))
             .option("checkpointLocation", os.path.join(base, "checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(os.path.join(base, "out"))


def stream_score_given_weights(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Score the message stream with the given linear model; the same ``folder`` resumes it."""
    out = run_to_folder(topic_dump(spark, data_dir),
                        scoring.weights_scorer(weights.load_model(spark, data_dir)), spark,
                        "weights-stream", folder=folder)
    return scoring.read_predictions(spark, out)


def predicted_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream predictions per class and their share of all accepted messages."""
    pred = stream_score_given_weights(spark, data_dir)
    counts = pred.groupBy("gender_age").agg(F.count(F.lit(1)).cast("bigint").alias("messages"))
    total = F.sum("messages").over(Window.partitionBy(F.lit(1)))
    return counts.select("gender_age", "messages", (F.col("messages") / total).alias("share"))


def stream_score_kafka_append(spark: SparkSession, data_dir: str, model_path: str | None = None,
                              folder: str | None = None) -> DataFrame:
    """Score the topic with the saved basic model, append mode; the same ``folder`` resumes it."""
    model = training.load(model_path or saved.current_model(spark, data_dir, "basic"))
    out = run_to_folder(topic_dump(spark, data_dir), scoring.model_scorer(model, "basic"),
                        spark, "basic-stream", output_mode="append", folder=folder)
    return scoring.read_predictions(spark, out)


def stream_score_kafka_update(spark: SparkSession, data_dir: str, model_path: str | None = None,
                              folder: str | None = None) -> DataFrame:
    """Score the topic with the saved tuned end-to-end model, update mode; the same ``folder`` resumes it."""
    model = training.load(model_path or saved.current_model(spark, data_dir, "tuned"))
    out = run_to_folder(topic_dump(spark, data_dir), scoring.model_scorer(model, "end_to_end"),
                        spark, "tuned-stream", output_mode="update", folder=folder)
    return scoring.read_predictions(spark, out)


def current_visitor_classes(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """One predicted class for each visitor, from the message with their latest visit.

    The table under ``folder`` is updated as messages arrive, in any order and also
    repeatedly; the same folder resumes an earlier run. Only the message that counts is
    scored for each visitor of a micro-batch.
    """
    base = folder or fresh_path(spark, "visitor-classes")
    table = LatestTable(os.path.join(base, "visitors"), "uid", ("last_visit", "value"))
    model = weights.load_model(spark, data_dir)
    query = scoring.split_stream(
        topic_dump(spark, data_dir), lambda rows, batch_id: table.write(weights.visitor_classes(rows, model), batch_id),
        FolderSink(os.path.join(base, "rejects"), fmt="parquet"), os.path.join(base, "checkpoint"))
    query.awaitTermination()
    visitors = table.read(spark)
    if visitors is None:
        return spark.createDataFrame([], "uid string, gender_age string, last_visit bigint")
    return visitors.select("uid", "gender_age", "last_visit")


def stream_histories(lines: DataFrame, folder: str) -> DataFrame:
    """Store the histories of a stream of JSON lines as they arrive: path, uid and visits.

    Lines that are not one JSON object go to ``rejects`` in ``folder``; blank lines are
    skipped. The same folder resumes an earlier run.
    """
    out = os.path.join(folder, "histories")
    sink = FolderSink(out, fmt="parquet")
    query = scoring.split_stream(lines, lambda rows, batch_id: sink.write(rows.select("path", "uid", "visits"), batch_id),
                                 FolderSink(os.path.join(folder, "rejects"), fmt="parquet"), os.path.join(folder, "checkpoint"), kind="lines")
    query.awaitTermination()
    return lines.sparkSession.read.parquet(out).drop("batch")
