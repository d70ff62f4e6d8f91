"""The status history of email-list subscriptions, from the log of their changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from giftscope.functions.formatting import safe_ratio
from giftscope.operators.dedup import one_row_per
from giftscope.operators.pieces import HOT, PIECE, ROWS_PER_PIECE, earlier_pieces, join_carry, split_hot_keys
from giftscope.plans.churn import NEUTRAL, SUBSCRIBED, UNSUBSCRIBED
from giftscope.session import new_output_path, written
from giftscope.sources.warehouse import read_table


def status_intervals(changes: DataFrame, rows_per_piece: int = ROWS_PER_PIECE) -> DataFrame:
    """(subscription_id, interval_index, status, valid_from, valid_to) without gaps or overlaps.

    Of several changes at one time the one with the largest change_id counts,
    which also makes repeated deliveries harmless.  Changes to the status that
    a subscription has already extend its interval; the last one stays open.
    No task sorts more than ``rows_per_piece`` changes of one subscription.
    """
    key = "subscription_id"
    settled = changes.groupBy(key, "changed_at").agg(F.max_by("status", "change_id").alias("status"))
    rows, any_hot = split_hot_keys(settled, key, ["changed_at"], rows_per_piece)
    in_order = Window.partitionBy(key, PIECE).orderBy("changed_at")
    rows = rows.withColumn("before", F.lag("status").over(in_order))
    if any_hot:
        ends = rows.where(F.col(HOT)).groupBy(key, PIECE).agg(F.max_by("status", "changed_at").alias("status"))
        carry = earlier_pieces(ends, key, {"carried": lambda before: F.last("status").over(before)})
        rows = join_carry(rows, carry, key).withColumn("before", F.coalesce("before", "carried"))
    starts = rows.where(~F.col("status").eqNullSafe(F.col("before")))
    index, until = F.row_number().over(in_order), F.lead("changed_at").over(in_order)
    intervals = starts.select(key, PIECE, "status", F.col("changed_at").alias("valid_from"), index.alias("interval_index"), until.alias("valid_to"))
    if any_hot:
        pieces = starts.where(F.col(HOT)).groupBy(key, PIECE).agg(F.count("*").alias("n"), F.min("changed_at").alias("begins"))
        by_piece = Window.partitionBy(key).orderBy(PIECE)
        around = pieces.select(key, PIECE, (F.sum("n").over(by_piece) - F.col("n")).alias("earlier"), F.lead("begins").over(by_piece).alias("later"))
        intervals = join_carry(intervals, around, key).withColumns(
            {"interval_index": F.col("interval_index") + F.coalesce("earlier", F.lit(0)), "valid_to": F.coalesce("valid_to", "later")}
        )
    return intervals.select(key, F.col("interval_index").cast("int").alias("interval_index"), "status", "valid_from", "valid_to")


def subscription_history(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Every subscription's status over time, from changes in any order of arrival.

    Changes without a time or status affect nothing.  They are written, once
    each, to ``quarantine_dir`` (default: a fresh folder below the shared
    checkpoint folder).
    """
    changes = read_table(spark, data_dir, "subscription_changes")
    complete = F.col("changed_at").isNotNull() & F.col("status").isNotNull()
    one_row_per(changes.where(~complete), "change_id").write.parquet(quarantine_dir or new_output_path(spark, "subscription_changes_quarantine"))
    return status_intervals(changes.where(complete))


def churn_as_reported(intervals: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Quarterly churn figures from status intervals, each quarter as it stood at its end.

    A quarter sees the intervals that have begun and not ended when it ends,
    of subscriptions created by then.  Each interval is counted in at the first
    quarter that sees it and out at the one that it ends in; running totals do
    the rest, so a long subscription costs two numbers, not a row a quarter.
    """
    quarter = lambda time: F.trunc(F.to_date(time), "quarter")
    seen = intervals.join(subscriptions.select("subscription_id", "created_at"), "subscription_id").select(
        "status", "created_at", "valid_from", quarter("valid_from").alias("begins"), quarter("valid_to").alias("ends"), quarter("created_at").alias("created")
    )
    first = F.greatest("begins", "created")
    lasting = F.col("ends").isNull() | (F.col("ends") > first)
    changes = F.array(F.struct(first.alias("quarter_start"), F.lit(1).alias("change")), F.struct(F.col("ends").alias("quarter_start"), F.lit(-1).alias("change")))
    active = seen.where((F.col("status") == SUBSCRIBED) & lasting).select(F.inline(changes)).groupBy("quarter_start").agg(F.sum("change").alias("change"))
    churned = seen.where(F.col("status").isin(UNSUBSCRIBED, NEUTRAL) & lasting & (F.col("created") <= F.col("begins")))
    churned = churned.select("status", "created_at", "valid_from", F.col("begins").alias("quarter_start")).distinct().groupBy("quarter_start").agg(F.count("*").alias("churned"))
    quarters = seen.agg(F.min("begins").alias("low"), F.max("begins").alias("high")).where("low IS NOT NULL")
    quarters = quarters.select(F.explode(F.sequence("low", "high", F.expr("INTERVAL 3 MONTHS"))).alias("quarter_start"))
    # One row for each calendar quarter.
    running = Window.orderBy("quarter_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = quarters.join(active, "quarter_start", "left").join(churned, "quarter_start", "left").select(
        "quarter_start",
        F.last_day(F.add_months("quarter_start", 2)).alias("quarter_end"),
        F.coalesce("churned", F.lit(0)).alias("churned"),
        F.sum(F.coalesce("change", F.lit(0))).over(running).alias("active"),
    )
    return counts.withColumn("churn_rate", safe_ratio(F.col("churned"), F.col("churned") + F.col("active")))


def churn_history_as_reported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly churn as a report at each quarter's end would have shown it.

    It comes from the log of changes, not from today's statuses, so what
    subscribers do later never alters a past quarter.
    """
    changes = read_table(spark, data_dir, "subscription_changes").where("changed_at IS NOT NULL AND status IS NOT NULL")
    intervals = written(status_intervals(changes), "churn_as_reported")
    return churn_as_reported(intervals, read_table(spark, data_dir, "subscriptions"))


# Reference SQL (DuckDB).
SUBSCRIPTION_HISTORY_SQL = """
WITH c AS (
  SELECT subscription_id, changed_at, arg_max(status, change_id) AS status FROM subscription_changes
  WHERE changed_at IS NOT NULL AND status IS NOT NULL GROUP BY 1, 2
),
l AS (SELECT *, lag(status) OVER (PARTITION BY subscription_id ORDER BY changed_at) AS earlier FROM c)
SELECT subscription_id, CAST(row_number() OVER w AS INTEGER) AS interval_index, status, changed_at AS valid_from,
       lead(changed_at) OVER w AS valid_to
FROM l WHERE earlier IS DISTINCT FROM status
WINDOW w AS (PARTITION BY subscription_id ORDER BY changed_at)
"""

CHURN_HISTORY_AS_REPORTED_SQL = """
WITH c AS (
  SELECT subscription_id, changed_at, arg_max(status, change_id) AS status FROM subscription_changes
  WHERE changed_at IS NOT NULL AND status IS NOT NULL GROUP BY 1, 2
),
l AS (SELECT *, lag(status) OVER (PARTITION BY subscription_id ORDER BY changed_at) AS earlier FROM c),
i AS (SELECT l.subscription_id, l.status, changed_at AS valid_from, lead(changed_at) OVER (PARTITION BY l.subscription_id ORDER BY changed_at) AS valid_to
      FROM l WHERE earlier IS DISTINCT FROM l.status),
j AS (SELECT i.*, s.created_at FROM i JOIN subscriptions s USING (subscription_id)),
q AS (SELECT CAST(unnest(generate_series(date_trunc('quarter', min(valid_from)), date_trunc('quarter', max(valid_from)), INTERVAL 3 MONTH)) AS DATE) AS quarter_start FROM j),
a AS (
  SELECT quarter_start, CAST(quarter_start + INTERVAL 3 MONTH AS TIMESTAMP) AS day_after, j.*
  FROM q JOIN j ON valid_from < quarter_start + INTERVAL 3 MONTH AND (valid_to IS NULL OR valid_to >= quarter_start + INTERVAL 3 MONTH)
       AND created_at < quarter_start + INTERVAL 3 MONTH
),
n AS (
  SELECT quarter_start, count(*) FILTER (WHERE status = 2) AS active,
         count(DISTINCT (status, created_at, valid_from)) FILTER (WHERE status IN (0, 1) AND valid_from >= quarter_start) AS churned
  FROM a GROUP BY 1
)
SELECT q.quarter_start, CAST(q.quarter_start + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS quarter_end, coalesce(churned, 0) AS churned,
       coalesce(active, 0) AS active, churned / nullif(CAST(churned + active AS DOUBLE), 0) AS churn_rate
FROM q LEFT JOIN n USING (quarter_start)
"""
