"""Shards of near-equal size whose equal texts stay together.

Texts are ordered by hash and dealt into ``ATOMS`` atomic groups, so equal texts share a group and the groups' sizes
fit on the driver whatever the number of documents. The smallest capacity with which ``shards`` contiguous runs of
groups suffice is found by binary search, with a greedy check of each capacity. The cuts then fall where they leave
the rest most even, never above that capacity.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.workspace import store

ATOMS = 1 << 16
ROW_BYTES = 16


def shards_needed(sums: np.ndarray, capacity: int) -> int:
    """Runs that a greedy cut makes of groups with running totals ``sums`` (from 0)."""
    at = runs = 0
    while at < len(sums) - 1:
        at = int(np.searchsorted(sums, sums[at] + capacity, side="right")) - 1
        runs += 1
    return runs


def cuts(sizes: np.ndarray, shards: int) -> list[int]:
    """For each shard but the last, the group before which it ends, with the smallest possible largest shard."""
    sums = np.r_[0, np.cumsum(sizes)]
    low, high = int(sizes.max(initial=0)), int(sums[-1])
    while low < high:
        middle = (low + high) // 2
        if shards_needed(sums, middle) <= shards:
            high = middle
        else:
            low = middle + 1
    needed = np.zeros(len(sums), np.int64)  # shards for the groups from each on
    reach = np.searchsorted(sums, sums + low, side="right") - 1
    for i in range(len(sizes) - 1, -1, -1):
        needed[i] = needed[reach[i]] + 1
    found, at = [], 0
    for left in range(shards - 1, 0, -1):
        even = sums[at] + (sums[-1] - sums[at]) / (left + 1)
        after = int(np.searchsorted(sums, even))
        nearest = after - 1 if after > at and even - sums[after - 1] < sums[min(after, len(sizes))] - even else after
        first = int(np.searchsorted(-needed, -left))  # the rest must fit into the shards left
        at = min(max(nearest, first, at), int(reach[at]))
        found.append(at)
    return found


def shard_documents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """One row for each document: ``doc_id, size, text_crc32, shard`` and its ``slot`` in the shard, gapless from 0.

    The size is the text's UTF-8 bytes plus ``ROW_BYTES``; a null text counts as empty. Every row gets a slot of its
    own, also repeated ones. If one text's copies exceed an even share, their shard holds them all and nothing avoidable.
    """
    text = F.coalesce("text", F.lit(""))
    rows = store(docs.select(
        "doc_id", (F.octet_length(text) + ROW_BYTES).cast("bigint").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(ATOMS)).cast("int").alias("atom"),
        F.spark_partition_id().alias("source_task"), F.monotonically_increasing_id().alias("position")), "shard-rows")
    totals = rows.groupBy("atom").agg(F.sum("size").alias("size")).toArrow()
    sizes = np.zeros(ATOMS, np.int64)
    sizes[totals["atom"].to_numpy()] = totals["size"].to_numpy()
    ends = F.array(*(F.lit(c) for c in cuts(sizes, shards)))
    placed = rows.withColumn("shard", F.size(F.filter(ends, lambda end: end <= F.col("atom"))))
    in_task = Window.partitionBy("source_task", "shard")
    earlier = Window.partitionBy("shard").orderBy("source_task").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy("source_task", "shard").agg(F.count("*").alias("n")).select(
        "source_task", "shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return (placed.withColumn("within", F.row_number().over(in_task.orderBy("position")) - 1)
            .join(before, ["source_task", "shard"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("within")).cast("bigint").alias("slot")))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``documents`` in 40 shards of near-equal bytes."""
    rows = shard_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), 40)
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                       F.lit(None).cast("int").alias("grown_shard"))
