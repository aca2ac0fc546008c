"""Incremental loads: strict high-water cursors and replace-by-key histories.

A history is loaded batch by batch (one export file, or one month). Before a
batch, the cursor is the greatest cursor value already in the history; the
batch keeps only rows strictly after it. Then every history row whose key
equals a kept key is deleted and the kept rows are inserted.

Replaying many batches one at a time would be a loop of jobs. The same result
comes from one set-based pass, because deleted rows are never newer than the
cursor while inserted rows always are:

* the cursor before batch k is the running maximum of the batch maxima of all
  earlier batches (a window over one small row per batch);
* a kept row survives when no later batch keeps a row with the same key, so
  the final history keeps, per key, the rows of the latest batch holding it
  (batches carry a numeric load sequence, so "latest" is a hash aggregate).

The stored history is append-only: each load writes its kept rows to a
folder of its own, then appends one row per batch to a small manifest, which
is the commit. Readers resolve deletions at read time from the
manifest's batches only, so a load that died before its commit is invisible,
and loading an already committed batch is skipped.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BATCH = "_batch"
ORDER = "_order"
LOAD = "_load"
SEQ = "_seq"


def batch_cursors(rows: DataFrame, cursor: str, prior: Column | None = None,
                  first_seq: Column | None = None) -> DataFrame:
    """Per batch (``_batch``, ``_order``): ``_before``, the cursor in force when it loads,
    and ``_seq``, its position in load order (after ``first_seq``).

    The windows run over one row per batch, so their single partition holds as
    many rows as there are export files.
    """
    per = rows.groupBy(BATCH, ORDER).agg(F.max(cursor).alias("_batch_max"))
    order = Window.orderBy(F.col(ORDER), F.col(BATCH))
    running = F.max("_batch_max").over(order.rowsBetween(Window.unboundedPreceding, -1))
    before = running if prior is None else F.greatest(running, prior)
    seq = F.row_number().over(order).cast("long")
    if first_seq is not None:
        seq = seq + F.coalesce(first_seq, F.lit(0)).cast("long")
    return per.select(BATCH, ORDER, "_batch_max", before.alias("_before"), seq.alias(SEQ))


def kept_rows(rows: DataFrame, cursor: str, prior: Column | None = None, first_seq: Column | None = None) -> DataFrame:
    """``rows`` with ``_kept``, whether their cursor value is strictly after the cursor in force for their batch, and its ``_seq``."""
    return _flagged(rows, cursor, batch_cursors(rows, cursor, prior, first_seq))


def _flagged(rows: DataFrame, cursor: str, cursors: DataFrame) -> DataFrame:
    cur = cursors.select(BATCH, "_before", SEQ)
    # One row for each export file of this load: the rows themselves are not shuffled.
    joined = rows.join(F.broadcast(cur), BATCH)
    keep = F.col(cursor).isNotNull() & (F.col("_before").isNull() | (F.col(cursor) > F.col("_before")))
    return joined.withColumn("_kept", keep).drop("_before")


def resolve(segments: DataFrame, key: str) -> DataFrame:
    """Final rows: per non-NULL key, only the rows of the latest loaded batch holding it; NULL keys always stay.

    The latest batch per key is a hash aggregate on the numeric load sequence
    (combined map-side, so a hot key costs one row per task), and the semi-join
    on (key, sequence) spreads a hot key's rows over its batches.
    """
    latest = segments.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(SEQ).alias(SEQ))
    keyed = segments.join(latest, [key, SEQ], "left_semi")
    return keyed.unionByName(segments.where(F.col(key).isNull()))


def replay(rows: DataFrame, cursor: str, key: str | None) -> DataFrame:
    """Final history of loading all batches of ``rows`` in order into an empty history."""
    kept = kept_rows(rows, cursor).where("_kept").drop("_kept")
    return kept if key is None else resolve(kept, key)


def load_outcomes(rows: DataFrame, cursor: str, key: str, amount: str) -> DataFrame:
    """What loading all batches in order does with each row: ``_batch``, ``outcome``, ``rows`` and ``amount``.

    ``late``: never loaded, since its cursor value is missing or not after its batch's cursor. ``replaced``: deleted by a
    later batch with the same key. ``kept``: in the final history. Rows are counted by batch and key first, so that the
    window over a frequent key holds one row for each batch.
    """
    loaded = kept_rows(rows, cursor).select(BATCH, SEQ, key, "_kept", amount)
    unnamed = rows.where(F.col(BATCH).isNull()).select(BATCH, F.lit(None).cast("long").alias(SEQ), key, F.lit(False).alias("_kept"), amount)
    counts = loaded.unionByName(unnamed).groupBy(BATCH, SEQ, key, F.coalesce("_kept", F.lit(False)).alias("_kept")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(amount).alias("amount"))
    last = F.max(F.when(F.col("_kept"), F.col(SEQ))).over(Window.partitionBy(key))
    outcome = (F.when(~F.col("_kept"), "late").when(F.col(key).isNotNull() & (F.col(SEQ) < F.col("_last")), "replaced").otherwise("kept"))
    return counts.withColumn("_last", last).groupBy(BATCH, outcome.alias("outcome")).agg(
        F.sum("rows").alias("rows"), F.coalesce(F.sum("amount"), F.lit(0)).alias("amount"))


def high_water_mark(target: DataFrame, column: str) -> Column:
    """The greatest value of ``column`` already loaded, as a scalar subquery (NULL when the target is empty)."""
    return target.select(F.max(column)).scalar()


def replace_by_key(target: DataFrame, batch: DataFrame, key: str, cursor: str) -> DataFrame:
    """One load step: keep batch rows after the target's greatest cursor value
    (all when the target is empty), delete target rows sharing a kept key, insert."""
    high = high_water_mark(target, cursor)
    kept = batch.where(F.col(cursor).isNotNull() & (high.isNull() | (F.col(cursor) > high)))
    keys = kept.where(F.col(key).isNotNull()).select(key).distinct()
    return target.join(keys, key, "left_anti").unionByName(kept)


def append_new(target: DataFrame, batch: DataFrame, cursor: str) -> tuple[DataFrame, DataFrame]:
    """Append-only step: (rows to append, late rows) against the target's high-water mark."""
    high = high_water_mark(target, cursor)
    newer = F.col(cursor).isNotNull() & (high.isNull() | (F.col(cursor) > high))
    return batch.where(newer), batch.where(~F.coalesce(newer, F.lit(False)))


def stamp_rows(df: DataFrame, now: _dt.datetime | None = None) -> DataFrame:
    """Add ``created_at`` and ``updated_at`` (load time, UTC)."""
    ts = F.lit(now).cast("timestamp") if now is not None else F.current_timestamp()
    return df.withColumn("created_at", ts).withColumn("updated_at", ts)


class HistoryTable:
    """An append-only stored history with a manifest of committed loads.

    Each call to ``load`` writes its kept rows to a folder of its own and then
    appends one manifest row per batch that kept any (batch, order, cursor
    values, rows, load id). Readers take only the folders of loads the manifest
    lists, so a load that died before its commit is ignored. What a load keeps
    depends on the strict cursor alone, never on the batch's name: a repeated
    load adds nothing, and newer rows of a batch loaded before are added.
    """

    def __init__(self, spark: SparkSession, root: str, key: str | None, cursor: str):
        self.spark, self.root, self.key, self.cursor = spark, root.rstrip("/"), key, cursor
        self.segments_path = f"{self.root}/segments"
        self.manifest_path = f"{self.root}/manifest"

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(p)

    def manifest(self) -> DataFrame | None:
        if not self._exists(self.manifest_path):
            return None
        return self.spark.read.parquet(self.manifest_path)

    def _position(self) -> tuple[Column | None, Column | None]:
        """The greatest cursor value and load sequence of the loads committed by now."""
        manifest = self.manifest()
        if manifest is None:
            return None, None
        return manifest.select(F.max("batch_max")).scalar(), manifest.select(F.max(SEQ)).scalar()

    def flagged(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``_kept``: whether loading them now would keep them."""
        return kept_rows(rows, self.cursor, *self._position())

    def load(self, rows: DataFrame, now: _dt.datetime | None = None) -> int:
        """Load ``rows`` (with ``_batch`` and ``_order``); returns the number of batches that kept rows."""
        prior, first_seq = self._position()
        load_id = uuid.uuid4().hex
        # One row per export, kept for the load: the exports are not read once more for the manifest.
        cursors = batch_cursors(rows, self.cursor, prior, first_seq).cache()
        stamp_rows(_flagged(rows, self.cursor, cursors).where("_kept").drop("_kept"), now) \
            .write.parquet(f"{self.segments_path}/{load_id}")
        written = self.spark.read.parquet(f"{self.segments_path}/{load_id}")
        counts = written.groupBy(BATCH).agg(F.count(F.lit(1)).alias("rows"))
        commit = cursors.join(counts, BATCH).select(
            BATCH, ORDER, SEQ, F.col("_batch_max").alias("batch_max"), F.col("_before").alias("cursor_before"),
            F.col("rows").cast("long"), F.lit(load_id).alias(LOAD),
            (F.lit(now).cast("timestamp") if now is not None else F.current_timestamp()).alias("loaded_at"),
        )
        # One row per export of this load: metadata, so it is collected and written as one small file.
        entries = commit.collect()
        cursors.unpersist()
        if entries:
            self.spark.createDataFrame(entries, commit.schema).coalesce(1).write.mode("append").parquet(self.manifest_path)
        return len(entries)

    def read(self) -> DataFrame | None:
        """The current history: the rows of committed loads, deletions resolved."""
        manifest = self.manifest()
        if manifest is None:
            return None
        loads = [r[0] for r in manifest.select(LOAD).distinct().collect()]
        rows = self.spark.read.parquet(*(f"{self.segments_path}/{load}" for load in loads))
        return rows if self.key is None else resolve(rows, self.key)
