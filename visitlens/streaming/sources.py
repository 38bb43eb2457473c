"""Stream sources: a message topic, a stored topic dump, a folder of JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitlens.sources.messages import value_text

# Columns of a topic as the Kafka source exposes them (and a dump stores them).
TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestampType", T.IntegerType(), True),
])


#: Messages that one micro-batch reads from a topic at most, unless told otherwise.
MESSAGES_PER_BATCH = 1_000_000


def kafka_options(servers: str, topic: str, starting_offsets: str = "latest",
                  min_partitions: int | None = None, max_offsets: int | None = MESSAGES_PER_BATCH) -> dict:
    """Reader options for one topic; a new query starts at the latest offsets
    unless told otherwise, and a restarted query resumes from its checkpoint.

    ``min_partitions`` splits each micro-batch's offset ranges into at least
    that many tasks, so a topic with few partitions still uses every core
    without a shuffle. ``max_offsets`` limits the messages of one micro-batch, so that
    a backlog is worked off in steps that fit the cluster; None sets no limit.
    """
    opts = {"kafka.bootstrap.servers": servers, "subscribe": topic,
            "startingOffsets": starting_offsets}
    if min_partitions:
        opts["minPartitions"] = str(min_partitions)
    if max_offsets:
        opts["maxOffsetsPerTrigger"] = str(max_offsets)
    return opts


def kafka_stream(spark: SparkSession, servers: str, topic: str,
                 starting_offsets: str = "latest", max_offsets: int | None = MESSAGES_PER_BATCH,
                 **options: str) -> DataFrame:
    """Subscribe to a topic (needs the spark-sql-kafka connector on the classpath).

    Offset ranges are split across the cluster's cores by default; extra
    reader options (``minPartitions``, security settings) override or extend these.
    """
    cores = spark.sparkContext.defaultParallelism
    reader = spark.readStream.format("kafka").options(
        **kafka_options(servers, topic, starting_offsets, cores, max_offsets))
    return reader.options(**options).load()


def file_or_folder(path: str) -> str:
    """A pattern that matches just ``path``: streams read a single file only through a pattern."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def dump_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay Parquet files holding a topic's columns as a stream.

    New files matching ``file_glob`` in ``folder`` are picked up as they
    appear, so a dump can be backfilled through the same scoring stream.
    """
    reader = spark.readStream.schema(TOPIC_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def message_view(messages: DataFrame) -> DataFrame:
    """Position, time and text of each message; other columns are dropped."""
    return messages.select("topic", "partition", "offset", "timestamp",
                           value_text("value").alias("value"))


def json_lines_stream(spark: SparkSession, folder: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of text files appearing under ``folder`` (recursively), with their file."""
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(folder).select(F.input_file_name().alias("path"), "value")
