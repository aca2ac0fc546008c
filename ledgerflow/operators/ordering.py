"""Numbering and filling by position: gap-free voucher numbers, per-file counters, forward fill.

A plain ``row_number()`` over a window with no partition moves every row into one
task. ``number_rows`` instead range-partitions the rows on the sort key (Spark
samples the key to balance the ranges, so a hot date or a hot file is split
over many tasks), counts each range, and adds to every row the count of all
earlier ranges. Only one small row per range travels to the other tasks.

The ranges come from a random sample, so two evaluations of the same plan can
draw different boundaries. The ranged rows, with their range id and position,
are therefore written once to the job's folder and both the counts and the
numbers are computed from that stored copy. The write also cuts the lineage,
so a lost executor never forces a re-sample.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.workspace import new_folder

_PID = "_range_id"
_POS = "_range_pos"
_RANK = "_global_rank"


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_rows(
    df: DataFrame,
    order_by: Sequence,
    name: str = "voucher_no",
    partition_by: Sequence[str] = (),
    partitions: int | None = None,
    work_root: str | None = None,
) -> DataFrame:
    """Add a 1..N gap-free number in ``order_by`` order, restarting per ``partition_by`` group.

    ``order_by`` holds column names or sort expressions (``F.col("x").desc()``);
    it must be a total order for the numbers to be repeatable. The result is
    exact and does not depend on how the input is partitioned.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(p) for p in partition_by] + [_as_col(c) for c in order_by]

    # Range partitioning first samples its input in a job of its own; keeping the
    # input for the duration stops that sample from recomputing the whole plan.
    source = df.persist(StorageLevel.MEMORY_AND_DISK)
    ranged = (
        source.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn(_PID, F.spark_partition_id())
        # Within one partition the id grows with the sorted position.
        .withColumn(_POS, F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33))
    )
    path = new_folder(spark, "numbering", work_root)
    ranged.write.mode("overwrite").parquet(path)
    source.unpersist()
    ranged = spark.read.parquet(path)
    per_range = ranged.groupBy(_PID).agg(F.count(F.lit(1)).alias("_rows"))
    offsets = per_range.select(
        _PID,
        F.coalesce(
            F.sum("_rows").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    # At most ``n`` rows: a proven bound, so broadcasting is safe.
    ranked = ranged.join(F.broadcast(offsets), _PID).withColumn(_RANK, F.col("_offset") + F.col(_POS) + 1)

    if not partition_by:
        out = ranked.withColumn(name, F.col(_RANK))
    else:
        # A group's start is looked up by range and group, so a group that spans many ranges stays spread over them.
        own = [F.col(p).alias(f"_start_{p}") for p in partition_by]
        starts = ranked.groupBy(F.col(_PID).alias("_start_range"), *own).agg(F.min(_RANK).alias("_first")).withColumn(
            "_start", F.min("_first").over(Window.partitionBy(*(f"_start_{p}" for p in partition_by))))
        same = F.col(_PID) == F.col("_start_range")
        for p in partition_by:
            same &= F.col(p).eqNullSafe(F.col(f"_start_{p}"))
        out = ranked.join(starts, same).withColumn(name, F.col(_RANK) - F.col("_start") + 1).drop(
            "_start", "_first", "_start_range", *(f"_start_{p}" for p in partition_by))
    return out.drop(_PID, _POS, "_offset", _RANK)


def number_within(df: DataFrame, partition_by: Sequence[str], order_by: Sequence, name: str) -> DataFrame:
    """``row_number`` within each group, for groups that are one input file each."""
    w = Window.partitionBy(*partition_by).orderBy(*[_as_col(c) for c in order_by])
    return df.withColumn(name, F.row_number().over(w).cast("long"))


def forward_fill(df: DataFrame, column: str, partition_by: Sequence[str], order_by: Sequence, name: str | None = None) -> DataFrame:
    """A NULL takes the last non-NULL value above it in the same group."""
    w = (
        Window.partitionBy(*partition_by)
        .orderBy(*[_as_col(c) for c in order_by])
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.withColumn(name or column, F.last(F.col(column), ignorenulls=True).over(w))
