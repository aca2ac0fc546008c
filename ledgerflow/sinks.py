"""Writers: Parquet tables, the journal CSV (whole and per series), invoice JSON, views."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def publish(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the stored table.

    Reading the written table back cuts the lineage, so later jobs that reuse
    it start from files, not from a recomputation.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize(df: DataFrame, name: str, kind: str = "view") -> DataFrame:
    """Publish a result under a name users can query in SQL (a view or a managed table)."""
    if kind == "view":
        df.createOrReplaceTempView(name)
    elif kind == "table":
        df.write.mode("overwrite").saveAsTable(name)
    else:
        raise ValueError(f"unknown kind {kind!r}")
    return df.sparkSession.table(name)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _part_files(spark: SparkSession, folder: str) -> list:
    """The part files of a written folder, in the order of the tasks that wrote them."""
    p, fs = _fs(spark, folder)
    if not fs.exists(p):
        return []
    parts = [s.getPath() for s in fs.listStatus(p) if s.getPath().getName().startswith("part-")]
    return sorted(parts, key=lambda x: (int(x.getName().split("-")[1]), x.getName()))


def join_files(spark: SparkSession, parts: list, target: str, start: str = "", also=None) -> str:
    """The new file ``target``: the text ``start``, then the bytes of ``parts`` one after another.

    The parts are copied in blocks of 1 MB, so memory does not grow with them, to the open stream ``also`` too. Each part
    is a file that the caller has just made for this, and is removed once copied: the text never lies on disk once more.
    An existing target is an error.
    """
    dest, fs = _fs(spark, target)
    copy = spark.sparkContext._jvm.org.apache.hadoop.io.IOUtils.copyBytes
    out = fs.create(dest, False)
    try:
        out.write(bytearray(start.encode()))
        for part in parts:
            for to in (out, also) if also else (out,):
                source = fs.open(part)
                try:
                    copy(source, to, 1 << 20, False)
                finally:
                    source.close()
            fs.delete(part, False)
    finally:
        out.close()
    return target


def _new_parts(folder: str) -> str:
    return f"{folder}/_parts-{uuid.uuid4().hex[:12]}"


CSV_OPTIONS = {
    "header": "false",
    "quoteAll": "true",
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
}


def write_csv_by_group(text: DataFrame, folder: str, stem: str, group: str, order_by: list,
                       whole: bool = True) -> tuple[str | None, list[tuple[str, str]]]:
    """Quoted CSV files with a header: ``<stem>.csv`` with all rows and ``<stem>_<value>.csv`` for each value of ``group``.

    ``text`` has text columns without NULLs. Rows are sorted by ``group``, then ``order_by``. One range sort writes
    them in parallel, a large group by many tasks, and the finished parts are joined. Returns the whole file's path and
    (value, path) pairs; the driver holds the distinct values, one for each file.
    """
    spark = text.sparkSession
    values = [r[0] for r in text.select(group).distinct().orderBy(group).collect()]
    parts = _new_parts(folder)
    # A number as partition column: the writer keeps the sort as it is, and folder names need no escapes.
    number = F.array_position(F.array(*map(F.lit, values)).cast("array<string>"), F.col(group))
    (text.withColumn("_group", number).orderBy("_group", *order_by)
     .write.options(**CSV_OPTIONS).partitionBy("_group").csv(parts))
    header = ",".join('"' + c.replace('"', '""') + '"' for c in text.columns) + "\n"
    files = [_part_files(spark, f"{parts}/_group={k}") for k in range(1, len(values) + 1)]
    made, fs = _fs(spark, parts)
    path, all_rows = (f"{folder}/{stem}.csv", fs.create(_fs(spark, f"{folder}/{stem}.csv")[0], False)) if whole else (None, None)
    try:
        if all_rows:
            all_rows.write(bytearray(header.encode()))
        written = [(v, join_files(spark, own, f"{folder}/{stem}_{v}.csv", header, all_rows)) for v, own in zip(values, files)]
    finally:
        if all_rows:
            all_rows.close()
    fs.delete(made, True)
    return path, written


def write_sorted_json(rows: DataFrame, folder: str, name: str, order_by: list) -> str:
    """One JSON Lines file ``<folder>/<name>`` with the rows in order, sorted and formatted in parallel."""
    spark, parts = rows.sparkSession, _new_parts(folder)
    write_invoice_json(rows.orderBy(*order_by), parts)
    path = join_files(spark, _part_files(spark, parts), f"{folder}/{name}")
    made, fs = _fs(spark, parts)
    fs.delete(made, True)
    return path


def write_invoice_json(invoices: DataFrame, folder: str) -> None:
    """Write invoice records as JSON Lines with ISO dates and UTF-8 text."""
    invoices.write.mode("overwrite").option("dateFormat", "yyyy-MM-dd").option("encoding", "UTF-8") \
        .option("ignoreNullFields", "true").json(folder)
