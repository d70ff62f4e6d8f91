"""Exact order statistics per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, IntegerType, LongType, ShortType

from giftscope.session import written

# Bits dropped at each narrowing step of the median search: a step splits a
# bucket of the one before into at most 2**20.
MEDIAN_SHIFTS = (40, 20, 0)


def exact_median(
    df: DataFrame, group_cols: list[str], value: str, name: str = "median", scale: float = 1.0, shifts: tuple[int, ...] = MEDIAN_SHIFTS
) -> DataFrame:
    """(group..., median) of the non-null integer ``value`` per group, divided by ``scale``.

    With an even count the median is the mean of the two middle values.
    The search narrows by radix instead of sorting a group's rows: rows are
    counted per (group, value >> shift), a running total over those bucket
    counts finds the bucket holding each middle rank, and the next step
    counts only the rows inside that bucket, one shift finer, until the
    buckets are single values.  Every step is an aggregate combined
    map-side, and each window sees at most one row per bucket of one group
    (at most 2**20 per step with the default shifts after the first), so a
    group holding most of the rows costs no more than a small one.  Groups and
    values are written once, so ``df`` isn't computed again for each step.
    """
    dtype = df.schema[value].dataType
    if not isinstance(dtype, (LongType, IntegerType, ShortType, ByteType)):
        raise TypeError(f"exact_median needs an integer column; {value!r} is {dtype.simpleString()}")
    if not shifts or shifts[-1] != 0 or list(shifts) != sorted(shifts, reverse=True):
        raise ValueError("shifts must decrease and end with 0")
    vals = written(df.where(F.col(value).isNotNull()).select(*group_cols, F.col(value).cast("long").alias("__v")), "medians")
    sizes = vals.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("__n"))
    # The one or two middle ranks of each group, each to be located.
    targets = sizes.select(
        *group_cols,
        F.explode(F.array_distinct(F.array(F.floor((F.col("__n") + 1) / 2), F.ceil((F.col("__n") + 1) / 2)))).alias("__rank"),
    ).withColumn("__prefix", F.lit(0).cast("long"))
    previous = None
    for shift in shifts:
        if previous is None:
            rows = vals.withColumn("__prefix", F.lit(0).cast("long"))
        else:
            # Only rows inside a bucket that holds a target rank go on.
            inside = targets.select(*group_cols, "__prefix").distinct()
            rows = vals.withColumn("__prefix", F.shiftright("__v", previous)).join(inside, [*group_cols, "__prefix"], "left_semi")
        keys = [*group_cols, "__prefix"]
        buckets = rows.groupBy(*keys, F.shiftright("__v", shift).alias("__bucket")).agg(F.count(F.lit(1)).alias("__c"))
        running = Window.partitionBy(*keys).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        buckets = buckets.withColumn("__upto", F.sum("__c").over(running))
        located = targets.join(buckets, keys).where(
            (F.col("__rank") > F.col("__upto") - F.col("__c")) & (F.col("__rank") <= F.col("__upto"))
        )
        targets = located.select(
            *group_cols,
            (F.col("__rank") - (F.col("__upto") - F.col("__c"))).alias("__rank"),
            F.col("__bucket").alias("__prefix"),
        )
        previous = shift
    return targets.groupBy(*group_cols).agg((F.avg(F.col("__prefix").cast("double")) / F.lit(scale)).alias(name))
