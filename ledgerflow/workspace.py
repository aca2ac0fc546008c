"""Where jobs read their input tables and write their own tables.

Jobs that materialise results (histories, legs, exports, stream checkpoints)
write under a folder the caller passes, else under the shared folder the
cluster names in ``spark.checkpoint.dir``, else under the session's warehouse
folder. A machine-local temporary folder is never chosen here: on a cluster,
executors could not see it.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession, root: str | None = None) -> str:
    """The caller's folder, else ``spark.checkpoint.dir``, else the warehouse folder."""
    if root:
        return root.rstrip("/")
    value = spark.conf.get(CHECKPOINT_KEY, None)
    if not value:
        value = spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        # Where the session keeps managed tables: shared storage on a cluster.
        value = spark.conf.get("spark.sql.warehouse.dir")
    return value.rstrip("/")


def new_folder(spark: SparkSession, job: str, root: str | None = None) -> str:
    """A fresh, uniquely named folder for one run of a job."""
    return f"{shared_root(spark, root)}/ledgerflow/{job}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, pattern: str) -> bool:
    """Whether any file or folder matches a path or glob."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return found is not None and len(found) > 0


def store(df: DataFrame, job: str, root: str | None = None) -> DataFrame:
    """``df`` written as Parquet to a fresh shared folder and read back, which cuts its lineage.

    The result's ``inputFiles`` stay readable by every executor, so a lost executor costs a re-read only.
    """
    spark = df.sparkSession
    path = new_folder(spark, job, root)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


TASK_BYTES = 8 << 20


def small_tasks(df: DataFrame) -> int:
    """How many tasks keep each one small: one for every ``TASK_BYTES`` of the files that ``df`` is read from.

    There are at least as many as the cluster's default parallelism.
    """
    context = df.sparkSession.sparkContext
    size = 0
    for file in df.inputFiles():
        path = context._jvm.org.apache.hadoop.fs.Path(context._jvm.java.net.URI.create(file))
        size += path.getFileSystem(context._jsc.hadoopConfiguration()).getFileStatus(path).getLen()
    return max(context.defaultParallelism, -(-size // TASK_BYTES))


def read_table(spark: SparkSession, tables_dir: str | Mapping[str, DataFrame], name: str, spread: bool = True) -> DataFrame:
    """One input table, stored as ``<tables_dir>/<name>.parquet``.

    In place of a folder, every job also takes the tables themselves by name: read from source files, taken from stored
    histories, or cut off at a date. They are used as they are.

    A Parquet row group is never split, so a table kept as one small file
    scans in a single task and everything before its first shuffle runs on
    one core. With ``spread``, a table that arrives in fewer partitions than
    the cluster's default parallelism is spread round-robin over that many;
    large tables already arrive in many partitions and are left alone.
    """
    if isinstance(tables_dir, Mapping):
        return tables_dir[name]
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    if spread:
        target = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < target:
            df = df.repartition(target)
    return df
