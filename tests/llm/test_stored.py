"""Stored results leave nothing behind on the executors' disks."""

import time

from pyspark.sql import functions as F

from visitlens.llm.common import stored


def test_storing_removes_the_shuffle_files_behind_a_result(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def files():
        found = disk.getAllFiles()
        return sum(found.apply(i).getName().startswith("shuffle_") for i in range(found.size()))

    before = files()
    rows = stored(spark.range(1000).repartition(3, "id").select("id", (F.col("id") % 7).alias("n")))
    until = time.monotonic() + 20
    while files() > before and time.monotonic() < until:
        time.sleep(0.1)
    assert files() <= before
    assert rows.agg(F.count("*"), F.sum("n")).first()[:] == (1000, sum(n % 7 for n in range(1000)))
