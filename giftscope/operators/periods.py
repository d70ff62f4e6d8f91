"""Current/previous period tables and daily series on a shared day axis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from giftscope.functions.calendar import as_date, period_bounds, within


def period_pair(as_of, grain: str) -> list[tuple[str, Column, Column]]:
    """[('current', start, end), ('previous', start, end)] as constant expressions.

    Built on a literal date, the bounds fold into constants, so filters on
    them reach the Parquet scan.
    """
    p = period_bounds(as_date(as_of), grain)
    return [("current", p.start, p.end), ("previous", p.previous_start, p.previous_end)]


def period_table(spark: SparkSession, periods: list[tuple[str, Column, Column]]) -> DataFrame:
    """A small (period, start_date, end_date) table, one row per period."""
    rows = F.array(*[F.struct(F.lit(name).alias("period"), s.alias("start_date"), e.alias("end_date")) for name, s, e in periods])
    return spark.range(1).select(F.inline(rows))


def tag_period(ts: Column, periods: list[tuple[str, Column, Column]], bound: str = "day") -> Column:
    """The name of the (disjoint) period holding ``ts``, or null."""
    out = None
    for name, s, e in periods:
        cond = within(ts, s, e, bound)
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def covering_filter(ts: Column, periods: list[tuple[str, Column, Column]], bound: str = "day") -> Column:
    """A range predicate on ``ts`` covering every period, for pushdown to the scan."""
    cond = None
    for _, s, e in periods:
        c = within(ts, s, e, bound)
        cond = c if cond is None else (cond | c)
    return cond


def daily_series(events: DataFrame, periods: DataFrame, day_col: str = "day", count_col: str = "n") -> DataFrame:
    """Daily counts per period on a shared axis.

    ``events`` has (period, day, n) for non-empty days.  Adds ``day_of_year``,
    ``position`` (0-based rank of the day among the period's non-empty days,
    in date order) and ``day_offset`` (days since the period's start).  A
    period has at most 366 days, so each window partition is small.
    """
    w = Window.partitionBy("period").orderBy(day_col)
    return (
        events.join(F.broadcast(periods), "period")
        .select(
            "period",
            F.col(day_col),
            F.dayofyear(day_col).cast("int").alias("day_of_year"),
            F.col(count_col),
            (F.row_number().over(w) - 1).cast("int").alias("position"),
            F.datediff(F.col(day_col), F.col("start_date")).cast("int").alias("day_offset"),
        )
    )
