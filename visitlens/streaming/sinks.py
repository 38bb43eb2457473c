"""Where stream predictions go.

Scoring streams use ``foreachBatch`` so one read of each micro-batch feeds
both the prediction output and the rejects output. File outputs write each
batch to its own ``batch=<id>`` folder in overwrite mode, so a batch that is
replayed after a failure replaces its earlier attempt (effectively exactly
once). Topic output is at least once, as Kafka writes are.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class TopicSink:
    """Keyless JSON messages to a Kafka topic (needs the Kafka connector)."""
    servers: str
    topic: str

    def write(self, values: DataFrame, batch_id: int) -> None:
        (values.select("value").write.format("kafka")
         .option("kafka.bootstrap.servers", self.servers)
         .option("topic", self.topic).save())


@dataclass(frozen=True)
class FolderSink:
    """JSON text lines (or any DataFrame as Parquet) under ``folder/batch=<id>``."""
    folder: str
    fmt: str = "text"

    def write(self, values: DataFrame, batch_id: int) -> None:
        target = os.path.join(self.folder, f"batch={batch_id}")
        if self.fmt == "text":
            values.select("value").write.mode("overwrite").text(target)
        else:
            values.write.mode("overwrite").format(self.fmt).save(target)
