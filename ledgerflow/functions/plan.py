"""Keeping expensive expressions where they are computed.

Catalyst moves filters below projections by substituting the projected
expression into the filter, and may copy an expression into every place that
uses it. For a cheap expression that is a win; for one that tests sixty
patterns it means the tests run again, and possibly in a stage with less
parallelism (the scan, before the first shuffle). The optimizer never moves or
copies nondeterministic expressions, so ``pinned`` wraps an expression in a
condition that is always true but reads the partition id: the value is the
same, and the expression is evaluated once, where the code put it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pinned(expr: Column) -> Column:
    """``expr``, evaluated exactly where it is projected."""
    return F.when(F.spark_partition_id() >= 0, expr)


def pinned_sql(expr: str) -> str:
    """SQL text of ``pinned``."""
    return f"CASE WHEN spark_partition_id() >= 0 THEN {expr} END"
