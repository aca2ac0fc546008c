"""Coded-entry jobs: parse, check, attach rules, post."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import coded as C
from ledgerflow.operators import journal as J
from ledgerflow.sinks import publish
from ledgerflow.workspace import new_folder, read_table


def parsed_lines(entry_lines: DataFrame) -> DataFrame:
    """Accepted lines, numbered per file, with their parsed members."""
    return C.parse_lines(entry_lines)


def _parsed(spark: SparkSession, d: str) -> DataFrame:
    return parsed_lines(read_table(spark, d, "entry_lines"))


def _checked(spark: SparkSession, d: str) -> DataFrame:
    return C.check_entries(_parsed(spark, d), read_table(spark, d, "posting_rules"))


def parse_coded_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries that read as a JSON object, numbered within their file."""
    return C.parsed_entries(_parsed(spark, tables_dir))


def reject_bad_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted lines that cannot be posted, with the first failing check."""
    return C.reject_rows(_checked(spark, tables_dir))


def attach_posting_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries of a known type with their current posting rule."""
    return C.attach_rules(_parsed(spark, tables_dir), read_table(spark, tables_dir, "posting_rules"))


def assign_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Voucher series of every parsed entry."""
    return C.assign_series(_parsed(spark, tables_dir))


def coded_legs(spark: SparkSession, tables_dir: str, rejects: str | None = None) -> DataFrame:
    """Journal legs of the coded entries (not stored); ``rejects`` names a folder for the entries left out, with reasons."""
    checked = _checked(spark, tables_dir)
    if rejects:
        C.reject_rows(checked).write.parquet(rejects)
    return C.post_entries(checked)


def post_coded_entries(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Coded-entry legs written as a Parquet table, with the rejects and the unbalanced entries beside them."""
    folder = new_folder(spark, "coded_entries", out_root)
    checked = _checked(spark, tables_dir)
    publish(C.reject_rows(checked), f"{folder}/rejects")
    legs = publish(C.post_entries(checked), f"{folder}/legs")
    J.unbalanced(legs, ["file_name", "voucher_no", "series"]).write.mode("overwrite").parquet(f"{folder}/unbalanced")
    return legs


def unbalanced_coded_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coded entries whose legs do not sum to zero (they stay posted)."""
    legs = coded_legs(spark, tables_dir)
    return J.unbalanced(legs, ["file_name", "voucher_no", "series"]).select("file_name", "voucher_no", "series", "total")
