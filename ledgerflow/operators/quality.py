"""Data-quality checks. Each returns the offending rows (or counts) and changes nothing."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_counts(df: DataFrame, checks: Sequence[tuple[str, str]]) -> DataFrame:
    """One pass over ``df``: for each (check name, column), the number of NULL rows."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, (_, c) in enumerate(checks)])
    stack = F.explode(F.array(*[
        F.struct(F.lit(name).alias("check"), F.col(f"c{i}").alias("nulls")) for i, (name, _) in enumerate(checks)
    ]))
    return agg.select(stack.alias("s")).select("s.check", F.col("s.nulls").cast("long").alias("nulls"))


def repeated_values(df: DataFrame, column: str, check: str) -> DataFrame:
    """Non-NULL values occurring in more than one row, with the row count."""
    return df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("copies")) \
        .where(F.col("copies") > 1).select(F.lit(check).alias("check"), F.col(column).cast("string").alias("value"), "copies")


def primary_key_problems(df: DataFrame, column: str, check: str) -> DataFrame:
    """Key values that break a primary key: NULL (one row, with its count) or repeated."""
    g = df.groupBy(column).agg(F.count(F.lit(1)).alias("copies"))
    return g.where(F.col(column).isNull() | (F.col("copies") > 1)).select(
        F.lit(check).alias("check"),
        F.col(column).cast("string").alias("value"),
        F.when(F.col(column).isNull(), F.lit("null")).otherwise(F.lit("repeated")).alias("problem"),
        "copies",
    )


def missing_parents(child: DataFrame, parent: DataFrame, child_keys: Sequence[str], parent_keys: Sequence[str],
                    check: str, key: Column) -> DataFrame:
    """Distinct non-NULL child keys with no parent, with the number of child rows carrying them."""
    c = child.where(F.lit(True) if not child_keys else
                    F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in child_keys)))
    p = parent.select(*[F.col(pk).alias(ck) for ck, pk in zip(child_keys, parent_keys)]).distinct()
    orphans = c.join(p, list(child_keys), "left_anti")
    return orphans.groupBy(*child_keys).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(check).alias("check"), key.alias("key"), "rows")


def flag_not_in(df: DataFrame, column: str, allowed: Iterable[str], flag: str = "flagged") -> DataFrame:
    """Add ``flag``: true when the value is not among ``allowed`` (a missing value included)."""
    return df.withColumn(flag, ~F.coalesce(F.col(column).isin(*list(allowed)), F.lit(False)))
