"""Masking: shareable copies with money and text replaced by unrelated, repeatable values.

Every masked value depends only on the seed, the column name and the row's
key, through an MD5 digest, so repeated rows stay equal, a seed always gives
the same copy, and the work is a narrow projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.keys import seeded_fraction

# An invented pool of replacement texts: five company names, five person names,
# five phrases, and two tax references five times each (25 slots).
DEFAULT_POOL = [
    "Harbourline Trading Oy", "Northwind Tools Ab", "Sorrel & Sons Ltd", "Kettle Bay Foods Oy", "Pinefold Studio Oy",
    "Maija Virtanen", "Jonas Berg", "Elina Korpela", "Tomas Lind", "Sanna Aalto",
    "monthly service fee", "thank you for your order", "see attached invoice", "refund of overpayment", "annual membership",
    "RF18 5390 0547 034", "RF18 5390 0547 034", "RF18 5390 0547 034", "RF18 5390 0547 034", "RF18 5390 0547 034",
    "RF47 2100 0870 112", "RF47 2100 0870 112", "RF47 2100 0870 112", "RF47 2100 0870 112", "RF47 2100 0870 112",
]


def _check_columns(df: DataFrame, columns: Sequence[str]) -> None:
    unknown = [c for c in columns if c not in df.columns]
    if unknown:
        raise ValueError(f"cannot mask unknown column(s): {', '.join(unknown)}")


def mask_amounts(df: DataFrame, columns: Sequence[str], key: Sequence[str], seed: int, whole_digits: int = 5) -> DataFrame:
    """Replace money columns with positive values of two decimals, up to
    ``whole_digits`` whole digits (0.01 .. 10^digits - 0.01)."""
    _check_columns(df, list(columns) + list(key))
    span = 10 ** (whole_digits + 2) - 1
    out = df
    for c in columns:
        cents = F.pmod(seeded_fraction(seed, c, *key), F.lit(span).cast("decimal(20,0)")) + 1
        masked = (cents / F.lit(100)).cast("decimal(18,2)")
        out = out.withColumn(c, F.when(F.col(c).isNotNull(), masked).cast(df.schema[c].dataType))
    return out


def mask_text(df: DataFrame, columns: Sequence[str], key: Sequence[str], seed: int,
              pool: Sequence[str] = DEFAULT_POOL) -> DataFrame:
    """Replace text columns with an entry of ``pool`` drawn by seed, column and row key."""
    _check_columns(df, list(columns) + list(key))
    if not pool:
        raise ValueError("the replacement pool is empty")
    arr = F.array(*[F.lit(p) for p in pool])
    out = df
    for c in columns:
        idx = (F.pmod(seeded_fraction(seed, c, *key), F.lit(len(pool)).cast("decimal(20,0)")) + 1).cast("int")
        out = out.withColumn(c, F.when(F.col(c).isNotNull(), F.element_at(arr, idx)))
    return out
