"""Exact ranks over whole tables of any size, without sorting them in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from giftscope.session import written


def counts_below(df: DataFrame, column: str) -> DataFrame:
    """(value, n, below): each different value of ``column`` with its rows and those of smaller values.

    Values are counted first, so a value in a third of all rows is one row.
    Their ranges are then summed up apart, and only the ranges' totals, one
    row each, are added up in order.  Nulls have no rank.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))
    # Written, because sampled range bounds may differ when computed again.
    ranges = written(counts.repartitionByRange("value").withColumn("part", F.spark_partition_id()), "ranks")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = ranges.groupBy("part").agg(F.sum("n").alias("total")).select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("earlier"))
    within = Window.partitionBy("part").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    below = F.col("earlier") + F.coalesce(F.sum("n").over(within), F.lit(0))
    return ranges.join(earlier, "part").select("value", "n", below.alias("below"))


def score(df: DataFrame, column: str, groups: int) -> Column:
    """A score for ``df``'s rows: 1 plus the whole part of ``groups`` times the share of rows with a smaller value.

    Equal values score alike.  Scores rise with the value, so the smallest
    value of each score, read here, is all that the rows are compared with.
    """
    counts = counts_below(df, column)
    rows = df.where(F.col(column).isNotNull()).count()
    if not rows:
        return F.lit(None).cast("int")
    starts = counts.groupBy((F.expr(f"below * {groups} div {rows}") + 1).cast("int").alias("score")).agg(F.min("value").alias("start")).orderBy("score").collect()
    kind = df.schema[column].dataType
    found = F.lit(None).cast("int")
    for row in starts:
        found = F.when(F.col(column) >= F.lit(row["start"]).cast(kind), F.lit(row["score"])).otherwise(found)
    return found
