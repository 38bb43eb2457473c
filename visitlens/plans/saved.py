"""Where trained models and output tables live.

Both are stored under the shared working folder (``spark.checkpoint.dir``). Each
training saves to a new folder and then publishes it as the current model of its
kind for its data folder. Scoring jobs, in this application or a later one, load the
current model and never train. Output tables are replaced in the same way: a run writes
a new version and publishes it. Nothing that another run wrote is overwritten.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.session import fresh_path, work_dir


def _versions_path(spark: SparkSession, data_dir: str, kind: str, folder: str = "models") -> str:
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return os.path.join(work_dir(spark), folder, f"{kind}-{tag}-versions")


def _publish(spark: SparkSession, versions_path: str, path: str) -> None:
    version = spark.range(1).select(F.lit(path).alias("path"), F.current_timestamp().alias("saved_at"))
    version.write.mode("append").parquet(versions_path)


def _current(spark: SparkSession, versions_path: str) -> str | None:
    """The path published last, or None if nothing was."""
    try:
        return spark.read.parquet(versions_path).agg(F.max_by("path", "saved_at")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def new_model_path(spark: SparkSession, kind: str) -> str:
    """An unused path for a model about to be trained."""
    return fresh_path(spark, f"models/{kind}")


def publish_model(spark: SparkSession, data_dir: str, kind: str, path: str) -> None:
    """Make the model saved at ``path`` the current one of its kind for ``data_dir``."""
    _publish(spark, _versions_path(spark, data_dir, kind), path)


def current_model(spark: SparkSession, data_dir: str, kind: str) -> str:
    """Path of the model of this kind published last; LookupError if there is none.

    Trainings publish ``basic`` and ``tuned``; ``deployed`` is the one that was chosen for use."""
    path = _current(spark, _versions_path(spark, data_dir, kind))
    if path is None:
        first = "publish one" if kind == "deployed" else f"run train_{kind}_model"
        raise LookupError(f"no {kind} model has been published for {data_dir}: {first} first, or pass the path of a saved model")
    return path


def replace_table(rows: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Write output table ``name`` of ``data_dir`` and return it as stored.

    It takes the place of what an earlier run wrote, in this application or another:
    ``current_table`` gives the new rows once all of them are written.
    """
    spark = rows.sparkSession
    path = fresh_path(spark, f"tables/{name}")
    rows.write.parquet(path)
    _publish(spark, _versions_path(spark, data_dir, name, "tables"), path)
    return spark.read.parquet(path)


def keep_rejects(read: DataFrame, rejected: Column, columns: list[str], data_dir: str, name: str) -> DataFrame:
    """Compute ``read`` once, write the ``columns`` of its rejected rows to output table ``name``
    and return the other rows. ``rejected`` is never null."""
    spark = read.sparkSession
    path = fresh_path(spark, f"tables/{name}-read")
    read.write.parquet(path)
    stored = spark.read.parquet(path)
    replace_table(stored.where(rejected).select(*columns), data_dir, name)
    return stored.where(~rejected)


def replace_lines(rows: DataFrame, data_dir: str, name: str) -> str:
    """Like ``replace_table``, but as a folder of JSON-lines files; returns its path."""
    spark = rows.sparkSession
    path = fresh_path(spark, f"lines/{name}")
    rows.write.json(path)
    _publish(spark, _versions_path(spark, data_dir, name, "lines"), path)
    return path


def current_lines(spark: SparkSession, data_dir: str, name: str) -> str:
    """Path of the JSON-lines files ``name`` as written last; LookupError if no run has written them."""
    path = _current(spark, _versions_path(spark, data_dir, name, "lines"))
    if path is None:
        raise LookupError(f"no files {name} have been written for {data_dir}")
    return path


def current_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Output table ``name`` as written last; LookupError if no run has written it."""
    path = _current(spark, _versions_path(spark, data_dir, name, "tables"))
    if path is None:
        raise LookupError(f"no table {name} has been written for {data_dir}")
    return spark.read.parquet(path)
