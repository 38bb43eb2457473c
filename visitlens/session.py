"""Session helpers: building a session and finding shared working storage."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "visitlens",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings these jobs rely on.

    Adaptive execution stays on so shuffle partition counts follow the data;
    the session time zone is UTC because visit times are epoch milliseconds.
    """
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints, saved models and output tables.

    The cluster names it in ``spark.checkpoint.dir``. When that is unset and the
    session runs in local mode, a fresh folder is made and registered so that
    later calls in the same session share it; on a cluster an unset value is an
    error, because a machine-local folder would not survive executor loss.
    """
    conf_value = spark.conf.get(_CHECKPOINT_KEY, None)
    if conf_value:
        return conf_value.rstrip("/")
    ctx_value = spark.sparkContext.getCheckpointDir()
    if ctx_value:
        return ctx_value.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {_CHECKPOINT_KEY} to a shared folder before running these jobs")
    folder = tempfile.mkdtemp(prefix="visitlens-")
    spark.conf.set(_CHECKPOINT_KEY, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared working folder."""
    return os.path.join(work_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")
