"""Weekly totals of forms, giving and emails, and how they change."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from giftscope.functions.calendar import as_date, period_bounds, week_start, within
from giftscope.functions.codes import is_valid_code
from giftscope.plans.common import submissions_once
from giftscope.plans.mailings import EXCLUDED_MESSAGES
from giftscope.plans.submissions import MONEY_SUM, gifts_per_submission
from giftscope.sources.warehouse import read_table

# A year of whole weeks, so that weekdays match.
LAST_YEAR_DAYS = 364


def counted_sends(spark: SparkSession, data_dir: str, excluded=EXCLUDED_MESSAGES) -> DataFrame:
    """Email sends that went out, without the internal test messages; sends of an unnamed message count."""
    keep = F.col("message_id").isNull() | ~F.col("message_id").isin(*excluded)
    return read_table(spark, data_dir, "email_distributions").where(keep & F.col("sent_at").isNotNull())


def _unpivoted(totals: DataFrame, by: list[str], metrics: list[str]) -> DataFrame:
    """(by..., metric, total) with one row per metric column."""
    values = [F.struct(F.lit(m).alias("metric"), F.coalesce(F.col(m), F.lit(0)).cast(MONEY_SUM).alias("total")) for m in metrics]
    return totals.select(*by, F.inline(F.array(*values)))


def weekly_changes(spark: SparkSession, data_dir: str, excluded=EXCLUDED_MESSAGES) -> DataFrame:
    """Every weekly total with its change against the week before and the same week last year.

    Totals are submissions, new contacts, coded submissions, revenue (refunds
    included), emails and the people they went to.  Weeks run Monday to Sunday
    and are named by their Monday; each from the first to the last with a
    submission or an email is listed, zeros included.  A change is null when
    there is nothing to compare with or it was 0.
    """
    subs = submissions_once(spark, data_dir, "created_at", "is_new_contact", "source_code").where(F.col("created_at").isNotNull())
    forms = (
        subs.join(gifts_per_submission(spark, data_dir).select("submission_id", "revenue"), "submission_id", "left")
        .groupBy(week_start(F.to_date("created_at")).alias("week_start"))
        .agg(
            F.count(F.lit(1)).alias("submissions"),
            F.count_if(F.col("is_new_contact")).alias("new_contacts"),
            F.count_if(is_valid_code("source_code")).alias("coded"),
            F.sum("revenue").alias("revenue"),
        )
    )
    # Distinct recipients are counted per send first, so that weeks only add up one number a send.
    mailed = read_table(spark, data_dir, "email_recipients").select("distribution_id", "contact_id").distinct()
    mailed = mailed.where(F.col("distribution_id").isNotNull()).groupBy("distribution_id").agg(F.count(F.lit(1)).alias("recipients"))
    emails = (
        counted_sends(spark, data_dir, excluded)
        .join(mailed, "distribution_id", "left")
        .groupBy(week_start(F.to_date("sent_at")).alias("week_start"))
        .agg(F.count(F.lit(1)).alias("emails"), F.sum("recipients").alias("recipients"))
    )
    metrics = [c for c in forms.columns + emails.columns if c != "week_start"]
    weeks = _unpivoted(forms.join(emails, "week_start", "full"), ["week_start"], metrics)
    # From here on there is one row per metric and calendar week.
    every = weeks.agg(F.min("week_start").alias("first"), F.max("week_start").alias("last")).select(
        F.explode(F.sequence("first", "last", F.expr("INTERVAL 7 DAYS"))).alias("week_start"),
    ).select("week_start", F.explode(F.array(*map(F.lit, metrics))).alias("metric"))
    listed = every.join(weeks, ["week_start", "metric"], "left").withColumn("total", F.coalesce("total", F.lit(0)).cast(MONEY_SUM))
    in_order = Window.partitionBy("metric").orderBy("week_start")
    compared = listed.select(
        "week_start", "metric", "total",
        F.lag("total", 1).over(in_order).alias("previous_week"),
        F.lag("total", LAST_YEAR_DAYS // 7).over(in_order).alias("last_year"),
    )

    def change(before: str) -> Column:
        return F.when(F.col(before) != 0, (F.col("total") - F.col(before)).cast("double") / F.col(before).cast("double"))

    return compared.select("*", change("previous_week").alias("wow_change"), change("last_year").alias("yoy_change"))


def weekly_activity_vs_last_year(spark: SparkSession, data_dir: str, as_of=dt.date(2019, 11, 15), excluded=EXCLUDED_MESSAGES) -> DataFrame:
    """Emails, new contacts and revenue in each week of the quarter of ``as_of``, against last year.

    Weeks are 7-day blocks from the quarter's first day, the last of which may
    be shorter; last year's block is the same one 364 days earlier.  Only the
    two date ranges are read of emails and submissions.
    """
    quarter = period_bounds(as_date(as_of), "quarter")

    def in_range(time: str) -> tuple[Column, Column]:
        before = within(time, F.date_sub(quarter.start, LAST_YEAR_DAYS), F.date_sub(quarter.end, LAST_YEAR_DAYS))
        return within(time, quarter.start, quarter.end), before

    def blocks(time: str) -> list[Column]:
        this_year, _ = in_range(time)
        day = F.when(this_year, F.to_date(time)).otherwise(F.date_add(F.to_date(time), LAST_YEAR_DAYS))
        return [F.floor(F.datediff(day, quarter.start) / 7).cast("int").alias("week_index"), this_year.alias("current")]

    now, before = in_range("created_at")
    subs = submissions_once(spark, data_dir, "created_at", "is_new_contact", where=now | before)
    forms = (
        subs.join(gifts_per_submission(spark, data_dir).select("submission_id", "revenue"), "submission_id", "left")
        .groupBy(*blocks("created_at"))
        .agg(F.count_if(F.col("is_new_contact")).alias("new_contacts"), F.sum("revenue").alias("revenue"))
    )
    now, before = in_range("sent_at")
    emails = counted_sends(spark, data_dir, excluded).where(now | before).groupBy(*blocks("sent_at")).agg(F.count(F.lit(1)).alias("emails"))
    by = ["week_index", "current"]
    totals = _unpivoted(forms, by, ["new_contacts", "revenue"]).unionByName(_unpivoted(emails, by, ["emails"]))
    years = totals.groupBy("metric", "week_index").agg(
        F.sum(F.when(F.col("current"), F.col("total"))).alias("this_year"), F.sum(F.when(~F.col("current"), F.col("total"))).alias("last_year")
    )
    last = F.floor(F.datediff(quarter.end, quarter.start) / 7).cast("int")
    # A quarter has at most 14 blocks.
    every = spark.range(1).select(F.explode(F.array(*map(F.lit, ("emails", "new_contacts", "revenue")))).alias("metric")).select(
        "metric", F.explode(F.sequence(F.lit(0), last)).alias("week_index")
    )
    start = F.date_add(quarter.start, F.col("week_index") * 7)
    amount = lambda name: F.coalesce(name, F.lit(0)).cast(MONEY_SUM).alias(name)
    listed = every.join(years, ["metric", "week_index"], "left").select(
        "metric", "week_index", start.alias("block_start"), F.least(F.date_add(start, 6), quarter.end).alias("block_end"),
        amount("this_year"), amount("last_year"),
    )
    return listed.withColumn("last_year_avg", F.avg(F.col("last_year").cast("double")).over(Window.partitionBy("metric")))


# Reference SQL (DuckDB) with default parameters.
WEEKLY_CHANGES_SQL = """
WITH s AS (SELECT DISTINCT submission_id, created_at, is_new_contact, source_code FROM form_submissions WHERE created_at IS NOT NULL),
e AS (SELECT * FROM email_distributions WHERE sent_at IS NOT NULL AND (message_id IS NULL OR message_id NOT IN (884, 885))),
v AS (
  SELECT created_at AS happened, 'submissions' AS metric, 1 AS x FROM s
  UNION ALL SELECT created_at, 'new_contacts', 1 FROM s WHERE is_new_contact
  UNION ALL SELECT created_at, 'coded', 1 FROM s WHERE length(rtrim(source_code)) = 20
  UNION ALL SELECT s.created_at, 'revenue', c.amount FROM s JOIN contributions c USING (submission_id) WHERE c.amount IS NOT NULL
  UNION ALL SELECT sent_at, 'emails', 1 FROM e
  UNION ALL SELECT e.sent_at, 'recipients', 1 FROM e JOIN (SELECT DISTINCT distribution_id, contact_id FROM email_recipients) USING (distribution_id)
),
w AS (SELECT CAST(date_trunc('week', happened) AS DATE) AS week_start, metric, sum(x) AS total FROM v GROUP BY 1, 2),
r AS (
  SELECT CAST(d AS DATE) AS week_start, m.metric, CAST(coalesce(w.total, 0) AS DECIMAL(29,4)) AS total
  FROM (SELECT min(week_start) AS lo, max(week_start) AS hi FROM w), generate_series(lo, hi, INTERVAL 7 DAY) t(d),
       (VALUES ('submissions'), ('new_contacts'), ('coded'), ('revenue'), ('emails'), ('recipients')) m(metric)
  LEFT JOIN w ON w.week_start = CAST(d AS DATE) AND w.metric = m.metric
)
SELECT r.week_start, r.metric, r.total, p.total AS previous_week, y.total AS last_year,
       CASE WHEN p.total <> 0 THEN CAST(r.total - p.total AS DOUBLE) / CAST(p.total AS DOUBLE) END AS wow_change,
       CASE WHEN y.total <> 0 THEN CAST(r.total - y.total AS DOUBLE) / CAST(y.total AS DOUBLE) END AS yoy_change
FROM r LEFT JOIN r p ON p.metric = r.metric AND p.week_start = r.week_start - 7
LEFT JOIN r y ON y.metric = r.metric AND y.week_start = r.week_start - 364
"""

WEEKLY_ACTIVITY_VS_LAST_YEAR_SQL = """
WITH s AS (SELECT DISTINCT submission_id, created_at, is_new_contact FROM form_submissions),
v AS (
  SELECT CAST(sent_at AS DATE) AS d, 'emails' AS metric, 1 AS x FROM email_distributions WHERE message_id IS NULL OR message_id NOT IN (884, 885)
  UNION ALL SELECT CAST(created_at AS DATE), 'new_contacts', 1 FROM s WHERE is_new_contact
  UNION ALL SELECT CAST(s.created_at AS DATE), 'revenue', c.amount FROM s JOIN contributions c USING (submission_id)
),
b AS (
  SELECT m.metric, CAST(i AS INTEGER) AS week_index, DATE '2019-10-01' + CAST(7 * i AS INTEGER) AS block_start,
         least(DATE '2019-10-01' + CAST(7 * i + 6 AS INTEGER), DATE '2019-12-31') AS block_end
  FROM range(0, 14) t(i), (VALUES ('emails'), ('new_contacts'), ('revenue')) m(metric)
),
r AS (
  SELECT b.metric, week_index, block_start, block_end,
         CAST(coalesce(sum(x) FILTER (WHERE d BETWEEN block_start AND block_end), 0) AS DECIMAL(29,4)) AS this_year,
         CAST(coalesce(sum(x) FILTER (WHERE d BETWEEN block_start - 364 AND block_end - 364), 0) AS DECIMAL(29,4)) AS last_year
  FROM b LEFT JOIN v ON v.metric = b.metric GROUP BY ALL
)
SELECT *, avg(CAST(last_year AS DOUBLE)) OVER (PARTITION BY metric) AS last_year_avg FROM r
"""
