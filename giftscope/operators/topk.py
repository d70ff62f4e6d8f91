"""Frequency tables, top-k and grouped aggregates.

Ties are broken by the value ascending (binary order), so results are
deterministic.  Nulls are never counted as a value.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_K = 5

# Aggregate methods by name, each applied to a column.
AGGREGATES: dict[str, Callable[[Column], Column]] = {
    "count": F.count,
    "size": lambda c: F.count(F.lit(1)),
    "sum": F.sum,
    "mean": F.avg,
    "min": F.min,
    "max": F.max,
    "nunique": F.count_distinct,
}


def value_counts(df: DataFrame, column: str, count_name: str = "n") -> DataFrame:
    """(value, n) for every non-null value of ``column``; partial counts are combined map-side."""
    return df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(count_name))


def rank_all(counts: DataFrame, value: str, n: str = "n", rank_name: str = "rank") -> DataFrame:
    """Add a 1-based rank by ``n`` descending, then value ascending, over the whole (aggregated) table.

    Meant for tables of distinct values, whose size is bounded by the domain of
    the value and not by the facts behind it.
    """
    w = Window.orderBy(F.col(n).desc(), F.col(value).asc())
    return counts.withColumn(rank_name, F.row_number().over(w))


def top_k_values(df: DataFrame, column: str, k: int = DEFAULT_K, count_name: str = "n") -> DataFrame:
    """The ``k`` most frequent non-null values of ``column`` with counts and ranks (all if fewer)."""
    if k < 1:
        raise ValueError("k must be at least 1")
    counts = value_counts(df, column, count_name)
    top = counts.orderBy(F.col(count_name).desc(), F.col(column).asc()).limit(k)
    return rank_all(top, column, count_name)


def top_k_rows(df: DataFrame, column: str, k: int = DEFAULT_K) -> DataFrame:
    """Rows of ``df`` whose ``column`` value is among its ``k`` most frequent values.

    The top-k table has at most ``k`` rows, so it is broadcast.
    """
    top = top_k_values(df, column, k).select(column)
    return df.join(F.broadcast(top), column, "left_semi").select(*df.columns)


def top_k_per_group(counts: DataFrame, group_cols: list[str], value: str, k: int = DEFAULT_K, n: str = "n") -> DataFrame:
    """Keep the ``k`` largest counts per group, ties by value ascending, with a 1-based ``rank``.

    Spark limits each group inside every task before the shuffle.
    """
    w = Window.partitionBy(*group_cols).orderBy(F.col(n).desc(), F.col(value).asc())
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def group_aggregate(df: DataFrame, group_col: str, method: str | Callable[[Column], Column] = "count", value_col: str | None = None, name: str | None = None) -> DataFrame:
    """Group by ``group_col`` (nulls dropped) and aggregate ``value_col`` (default the group column).

    ``method`` is a name from ``AGGREGATES`` or a ``Column -> Column``
    function.  Rows come back ordered by the aggregate descending, then key.
    """
    fn = AGGREGATES.get(method) if isinstance(method, str) else method
    if fn is None:
        raise ValueError(f"unknown aggregate {method!r}; expected one of {sorted(AGGREGATES)} or a function")
    target = value_col or group_col
    out_name = name or (method if isinstance(method, str) else "value")
    agg = df.where(F.col(group_col).isNotNull()).groupBy(group_col).agg(fn(F.col(target)).alias(out_name))
    return agg.orderBy(F.col(out_name).desc(), F.col(group_col).asc())
