"""Whole-organisation and per-contact summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftscope.functions.calendar import fiscal_year
from giftscope.functions.codes import is_valid_code
from giftscope.functions.formatting import safe_ratio
from giftscope.plans.churn import SUBSCRIBED, churn_events
from giftscope.plans.common import submissions_once
from giftscope.plans.submissions import gifts_per_submission
from giftscope.sources.warehouse import read_table

MONEY_SUM = "decimal(29,4)"


def fiscal_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fiscal year: submissions, new contacts, coded share, gifts, revenue, donors, new subscriptions, churn events."""
    subs = submissions_once(spark, data_dir, "contact_id", "created_at", "is_new_contact", "source_code")
    per_sub = subs.join(gifts_per_submission(spark, data_dir), "submission_id", "left")
    sub_years = per_sub.groupBy(fiscal_year(F.to_date("created_at")).alias("fiscal_year")).agg(
        F.count(F.lit(1)).alias("submissions"),
        F.count_if(F.col("is_new_contact")).alias("new_contacts"),
        F.count_if(is_valid_code("source_code")).alias("coded"),
        F.sum(F.coalesce("gifts", F.lit(0))).alias("gifts"),
        F.sum("revenue").alias("revenue"),
        F.count_distinct(F.when(F.col("positive_gifts") > 0, F.col("contact_id"))).alias("donors"),
    )
    subscriptions = read_table(spark, data_dir, "subscriptions")
    new_subs = subscriptions.groupBy(fiscal_year(F.to_date("created_at")).alias("fiscal_year")).agg(
        F.count(F.lit(1)).alias("new_subscriptions")
    )
    churn = churn_events(subscriptions).groupBy(fiscal_year(F.to_date("churned_at")).alias("fiscal_year")).agg(
        F.count(F.lit(1)).alias("churn_events")
    )
    # Each side has one row per fiscal year.
    out = sub_years.join(new_subs, "fiscal_year", "full").join(churn, "fiscal_year", "full")
    submissions = F.coalesce("submissions", F.lit(0)).cast("bigint")
    return out.select(
        F.col("fiscal_year").cast("int").alias("fiscal_year"),
        submissions.alias("submissions"),
        F.coalesce("new_contacts", F.lit(0)).cast("bigint").alias("new_contacts"),
        safe_ratio(F.col("coded"), F.col("submissions")).alias("coded_share"),
        F.coalesce("gifts", F.lit(0)).cast("bigint").alias("gifts"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast(MONEY_SUM).alias("revenue"),
        F.coalesce("donors", F.lit(0)).cast("bigint").alias("donors"),
        F.coalesce("new_subscriptions", F.lit(0)).cast("bigint").alias("new_subscriptions"),
        F.coalesce("churn_events", F.lit(0)).cast("bigint").alias("churn_events"),
    )


def contact_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per contact: submissions and their span, gifts and amount given, list subscriptions.

    Both sides are aggregated to one row per contact before the full outer
    join, so a contact with hundreds of submissions is still one row there.
    """
    subs = submissions_once(spark, data_dir, "contact_id", "created_at")
    per_sub = subs.join(gifts_per_submission(spark, data_dir), "submission_id", "left")
    activity = per_sub.groupBy("contact_id").agg(
        F.count(F.lit(1)).alias("submissions"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
        F.sum(F.coalesce("gifts", F.lit(0))).alias("gifts"),
        F.sum("revenue").alias("given"),
    )
    lists = read_table(spark, data_dir, "subscriptions").groupBy("contact_id").agg(
        F.count(F.lit(1)).alias("subscriptions"), F.bool_or(F.coalesce(F.col("status") == SUBSCRIBED, F.lit(False))).alias("subscribed")
    )
    return activity.join(lists, "contact_id", "full").select(
        "contact_id",
        F.coalesce("submissions", F.lit(0)).cast("bigint").alias("submissions"),
        "first_at",
        "last_at",
        F.coalesce("gifts", F.lit(0)).cast("bigint").alias("gifts"),
        F.coalesce(F.col("given"), F.lit(0)).cast(MONEY_SUM).alias("given"),
        F.coalesce("subscriptions", F.lit(0)).cast("bigint").alias("subscriptions"),
        F.coalesce("subscribed", F.lit(False)).alias("subscribed"),
    )


_S = "(SELECT DISTINCT submission_id, contact_id, form_id, created_at, is_new_contact, distribution_id, source_code FROM form_submissions)"

# Reference SQL (DuckDB).
FISCAL_YEAR_SUMMARY_SQL = f"""
WITH s AS {_S},
g AS (SELECT submission_id, count(*) AS gifts, sum(amount) AS revenue, count(*) FILTER (WHERE amount > 0) AS pos
      FROM contributions WHERE submission_id IS NOT NULL GROUP BY 1),
a AS (
  SELECT year(s.created_at + INTERVAL 3 MONTH) AS fiscal_year, count(*) AS submissions,
         count(*) FILTER (WHERE is_new_contact) AS new_contacts,
         count(*) FILTER (WHERE source_code IS NOT NULL AND length(rtrim(source_code)) = 20) AS coded,
         coalesce(sum(g.gifts), 0) AS gifts, sum(g.revenue) AS revenue,
         count(DISTINCT s.contact_id) FILTER (WHERE g.pos > 0) AS donors
  FROM s LEFT JOIN g USING (submission_id) GROUP BY 1
),
n AS (SELECT year(created_at + INTERVAL 3 MONTH) AS fiscal_year, count(*) AS new_subscriptions FROM subscriptions GROUP BY 1),
e AS (
  SELECT status, created_at, unsubscribed_at AS churned_at FROM subscriptions WHERE status = 0 AND unsubscribed_at IS NOT NULL
  UNION
  SELECT status, created_at, modified_at FROM subscriptions WHERE status = 1 AND modified_at IS NOT NULL
),
c AS (SELECT year(churned_at + INTERVAL 3 MONTH) AS fiscal_year, count(*) AS churn_events FROM e GROUP BY 1),
y AS (SELECT fiscal_year FROM a UNION SELECT fiscal_year FROM n UNION SELECT fiscal_year FROM c)
SELECT CAST(y.fiscal_year AS INTEGER) AS fiscal_year, coalesce(a.submissions, 0) AS submissions,
       coalesce(a.new_contacts, 0) AS new_contacts,
       CASE WHEN coalesce(a.submissions, 0) = 0 THEN NULL ELSE a.coded / a.submissions END AS coded_share,
       coalesce(a.gifts, 0) AS gifts, CAST(coalesce(a.revenue, 0) AS DECIMAL(29,4)) AS revenue,
       coalesce(a.donors, 0) AS donors, coalesce(n.new_subscriptions, 0) AS new_subscriptions,
       coalesce(c.churn_events, 0) AS churn_events
FROM y LEFT JOIN a USING (fiscal_year) LEFT JOIN n USING (fiscal_year) LEFT JOIN c USING (fiscal_year)
"""

CONTACT_ACTIVITY_PROFILE_SQL = f"""
WITH s AS {_S},
g AS (SELECT submission_id, count(*) AS gifts, sum(amount) AS revenue FROM contributions WHERE submission_id IS NOT NULL GROUP BY 1),
a AS (SELECT contact_id, count(*) AS submissions, min(created_at) AS first_at, max(created_at) AS last_at,
             coalesce(sum(g.gifts), 0) AS gifts, sum(g.revenue) AS given
      FROM s LEFT JOIN g USING (submission_id) GROUP BY 1),
l AS (SELECT contact_id, count(*) AS subscriptions, coalesce(bool_or(status = 2), false) AS subscribed FROM subscriptions GROUP BY 1)
SELECT coalesce(a.contact_id, l.contact_id) AS contact_id, coalesce(a.submissions, 0) AS submissions, a.first_at, a.last_at,
       coalesce(a.gifts, 0) AS gifts, CAST(coalesce(a.given, 0) AS DECIMAL(29,4)) AS given,
       coalesce(l.subscriptions, 0) AS subscriptions, coalesce(l.subscribed, false) AS subscribed
FROM a FULL JOIN l ON a.contact_id = l.contact_id
"""
