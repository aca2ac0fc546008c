"""Money expressions. Money is ``decimal(18,2)``; sums widen to ``decimal(28,2)``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
TOTAL = "decimal(28,2)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_money(x) -> Column:
    """Cast to the ledger's money type."""
    return _col(x).cast(MONEY)


def total(x) -> Column:
    """Cast a sum to the ledger's total type."""
    return _col(x).cast(TOTAL)


def signed_amount(debit, credit) -> Column:
    """The debit when it is set (zero included), else the negated credit."""
    d, c = _col(debit), _col(credit)
    return F.when(d.isNotNull(), d).otherwise(-c).cast(MONEY)


def debit_part(amount) -> Column:
    """The amount when positive, else 0 (a NULL amount gives 0)."""
    a = _col(amount)
    return F.when(a > 0, a).otherwise(F.lit(0)).cast(MONEY)


def credit_part(amount) -> Column:
    """The negated amount when negative, else 0 (a NULL amount gives 0)."""
    a = _col(amount)
    return F.when(a < 0, -a).otherwise(F.lit(0)).cast(MONEY)


def minor_to_major(x, scale: int = 2) -> Column:
    """Cents to whole units as ``decimal(16, scale)``."""
    return (_col(x).cast("decimal(18,0)") / F.lit(100)).cast(f"decimal(16,{scale})")
