"""Reading the stored tables the jobs start from."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Tables whose rows carry heavy per-row work (URL parsing, JSON decoding).
ROW_HEAVY = frozenset({"histories", "train_lines", "visit_messages", "request_log"})


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Give every core work when a scan may read its rows in fewer tasks than cores.

    Spark cuts files into about as many splits as there are cores, but a Parquet row
    group is read by one task however many splits it spans, which would leave the
    per-row parsing on few cores. Inputs with far more splits than cores have row
    groups for all of them and are returned unchanged, so this adds no shuffle at scale.
    """
    cores, splits = df.sparkSession.sparkContext.defaultParallelism, df.rdd.getNumPartitions()
    if splits < 2 * cores:
        return df.repartition(max(cores, splits))
    return df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table ``<data_dir>/<name>.parquet``; filters and column
    selections applied later are pushed into the scan."""
    df = spark.read.parquet(table_path(data_dir, name))
    return spread(df) if name in ROW_HEAVY else df
