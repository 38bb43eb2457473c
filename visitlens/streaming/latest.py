"""A table with one row for each key, kept up to date by a stream.

Each micro-batch writes its rows to a folder of its own: usually only the latest row of
each key in the batch, and after every few batches the latest row of each key seen so
far. Readers start at the last of those whole batches, so neither a micro-batch nor a
reader ever handles all messages. A batch that is replayed after a failure replaces its
earlier attempt, and picking the largest row gives the same table in any order of arrival.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def latest(rows: DataFrame, key: str, order: tuple[str, ...]) -> DataFrame:
    """The row with the largest ``order`` columns for each key, nulls ranking lowest."""
    rest = [c for c in rows.columns if c != key and c not in order]
    best = F.max(F.struct(*order, *rest)).alias("_best")
    return rows.groupBy(key).agg(best).select(*[F.col(c) if c == key else F.col("_best")[c].alias(c) for c in rows.columns])


@dataclass(frozen=True)
class LatestTable:
    """The latest row of each ``key`` by the ``order`` columns, under ``folder``."""

    folder: str
    key: str
    order: tuple[str, ...]
    whole_every: int = 20

    def _path(self, batch_id: int) -> str:
        return os.path.join(self.folder, f"batch={batch_id}")

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Add the rows of one micro-batch; batch numbers rise by one."""
        if batch_id % self.whole_every == self.whole_every - 1:
            rows = rows.unionByName(self._read(rows.sparkSession, batch_id - 1))
        latest(rows, self.key, self.order).write.mode("overwrite").parquet(self._path(batch_id))

    def _read(self, spark: SparkSession, last_batch: int) -> DataFrame:
        start = (last_batch + 1) // self.whole_every * self.whole_every - 1
        return spark.read.parquet(*[self._path(batch) for batch in range(max(start, 0), last_batch + 1)])

    def read(self, spark: SparkSession) -> DataFrame | None:
        """One row for each key as of the last batch; None if there was no batch yet."""
        try:
            last = spark.read.parquet(self.folder).agg(F.max("batch")).first()[0]
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return None if last is None else latest(self._read(spark, last), self.key, self.order)
