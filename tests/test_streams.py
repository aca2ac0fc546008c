"""Streams over folders of many small files."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from ledgerflow.operators import incremental as inc
from ledgerflow.streaming import jobs


def test_many_small_exports_are_looked_up_by_few_tasks(spark):
    base = tempfile.mkdtemp(prefix="run-", dir=os.environ.get("TMPDIR", "/tmp"))
    rows = spark.range(40).select(F.format_string("e%02d", "id").alias("file"), F.col("id").alias("day"), F.lit("r").alias("ref"))
    rows.repartition(40, "file").write.parquet(f"{base}/in")
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before, seen = spark.conf.get(setting), []

    def prepare(batch):
        seen.append(int(spark.conf.get(setting)))
        return batch.withColumn(inc.BATCH, F.col("file")).withColumn(inc.ORDER, F.col("file"))

    for _ in range(2):  # the second run finds nothing new
        jobs.stream_history(spark, f"{base}/in", rows.schema, f"{base}/history", f"{base}/checkpoint", "ref", "day", prepare)
    assert seen and max(seen) <= 2 * spark.sparkContext.defaultParallelism
    assert spark.conf.get(setting) == before
    history = inc.HistoryTable(spark, f"{base}/history", key="ref", cursor="day")
    assert [(r.file, r.day) for r in history.read().collect()] == [("e39", 39)]
    assert history.manifest().count() == 40
