"""Masked, shareable copies of bank statements, card charges and the journal."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators.masking import DEFAULT_POOL, mask_amounts, mask_text
from ledgerflow.plans import journal as journal_plan
from ledgerflow.sinks import publish
from ledgerflow.workspace import new_folder, read_table

DEFAULT_SEED = 20240101


def mask_bank_statement(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED,
                        pool: Sequence[str] = DEFAULT_POOL, out_root: str | None = None) -> DataFrame:
    """Bank statement with amounts (0.01..99999.99) and references masked, written as Parquet."""
    raw = read_table(spark, tables_dir, "bank_lines")
    key = ["statement_file", "rownum"]
    masked = mask_text(mask_amounts(raw, ["amount"], key, seed, whole_digits=5), ["ref"], key, seed, pool)
    return publish(masked, new_folder(spark, "masked_bank", out_root))


def mask_card_text(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED,
                   pool: Sequence[str] = DEFAULT_POOL) -> DataFrame:
    """Card charges with descriptions and extended details drawn from the pool."""
    raw = read_table(spark, tables_dir, "card_charges")
    return mask_text(raw, ["description", "extended_details"], ["ref", "export_file"], seed, pool)


def mask_journal_amounts(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Journal with amounts replaced by values of up to four whole digits."""
    journal = journal_plan.build_journal(spark, tables_dir)
    return mask_amounts(journal, ["amount"], ["source", "series", "voucher_no", "leg_no", "account"], seed, whole_digits=4)
