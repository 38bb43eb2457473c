"""Scoring streams: messages or JSON lines in, one JSON prediction per accepted input.

Each micro-batch is decoded once and persisted; rejected inputs go to the
rejects sink and accepted ones are scored and written as ``{uid,
gender_age}`` JSON values. Scoring is per message, so there is no state,
watermark or window, and late messages are scored like any other. The
query's progress lives in the checkpoint directory given as an argument: a
restarted query continues after the last committed batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from visitlens.functions.domains import is_blank, visit_domains
from visitlens.operators import linear
from visitlens.plans.models import basic_predictions, end_to_end_predictions
from visitlens.sources.messages import read_messages
from visitlens.sources.tables import spread

Scorer = Callable[[DataFrame], DataFrame]


def conform_unlabelled(df: DataFrame) -> DataFrame:
    """Adds an empty label so scoring rows have the training columns."""
    return df.withColumn("gender_age", F.lit(""))


def model_scorer(model: PipelineModel, kind: str = "end_to_end") -> Scorer:
    """Rows with uid and visits -> uid and gender_age, using a loaded model."""
    if kind == "basic":
        return lambda rows: basic_predictions(model, rows, keep=("uid",), out="gender_age")
    return lambda rows: end_to_end_predictions(
        model, conform_unlabelled(rows), keep=("uid",), out="gender_age")


def weights_scorer(model: linear.LinearModel) -> Scorer:
    """Rows with uid and visits -> uid and gender_age, using a given linear model
    loaded once when the stream starts."""
    return lambda rows: linear.predict(rows, model, visit_domains("visits"), keep=("uid",),
                                       out="gender_age")


def stop_after_batch(query: StreamingQuery, batch_id: int) -> None:
    """Stop a running query once it has committed batch ``batch_id``, whatever is left to read.

    A batch that has begun since is dropped; a restart from the checkpoint repeats it.
    Returns at once if the query ends by itself, and raises what a failed query raised.
    """
    while not query.awaitTermination(0.05):
        progress = query.lastProgress
        if progress is not None and progress["batchId"] >= batch_id:
            query.stop()
            return


def _without_blanks(lines: DataFrame) -> DataFrame:
    return lines.where(~F.coalesce(is_blank(F.col("value")), F.lit(True)))


def split_stream(stream: DataFrame, use: Callable[[DataFrame, int], None], rejects_sink, checkpoint: str,
                 kind: str = "messages", output_mode: str = "append", trigger: dict | None = None,
                 query_name: str | None = None) -> StreamingQuery:
    """Start a query that gives the accepted rows of each micro-batch to ``use``, with
    their uid and visits, and writes the others to the rejects sink.

    The batch is decoded once. ``kind`` is "messages" (Kafka columns) or "lines" (path
    and value, where blank lines are skipped).
    """
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        rows = _without_blanks(spread(batch)) if kind == "lines" else spread(batch)
        marked = read_messages(rows).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rejects_sink.write(marked.where(~F.col("_accepted")).drop("_accepted", "_msg"), batch_id)
            use(marked.where("_accepted").select(*batch.columns, "_msg.uid", "_msg.visits"), batch_id)
        finally:
            marked.unpersist()

    writer = (stream.writeStream.foreachBatch(each_batch)
              .outputMode(output_mode)
              .option("checkpointLocation", checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def score_stream(stream: DataFrame, scorer: Scorer, sink, rejects_sink,
                 checkpoint: str, kind: str = "messages", output_mode: str = "append",
                 trigger: dict | None = None, query_name: str | None = None) -> StreamingQuery:
    """Start a scoring query over a message stream (``kind="messages"``: Kafka
    columns) or a JSON-lines stream (``kind="lines"``: path and value)."""

    def use(rows: DataFrame, batch_id: int) -> None:
        values = scorer(rows.select("uid", "visits")).select(F.to_json(F.struct("uid", "gender_age")).alias("value"))
        sink.write(values, batch_id)

    return split_stream(stream, use, rejects_sink, checkpoint, kind, output_mode, trigger, query_name)


def read_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """uid and gender_age parsed back from a folder of JSON prediction lines."""
    values = spark.read.option("recursiveFileLookup", "true").text(folder)
    parsed = F.from_json("value", "uid string, gender_age string")
    return values.select(parsed.alias("p")).select("p.uid", "p.gender_age")
