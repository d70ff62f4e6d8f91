"""Which donors to ask next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from giftscope.functions.calendar import as_date, midnight
from giftscope.functions.codes import code_field, is_valid_code
from giftscope.operators.ranks import score
from giftscope.plans.revenue import gifts_on_submissions
from giftscope.plans.submissions import MONEY_SUM
from giftscope.session import written

SCORES = 5


def donor_segments(spark: SparkSession, data_dir: str, as_of="2020-10-01") -> DataFrame:
    """Every donor before ``as_of`` with scores from 1 to 5 for recency, frequency and amount.

    A score says how many fifths of all donors gave longer ago, less often or
    less.  Refunds and gifts without an amount are ignored.
    """
    day = as_date(as_of)
    gifts = gifts_on_submissions(spark, data_dir, "contact_id", "created_at", where=F.col("created_at") < midnight(day)).where("amount > 0")
    donors = gifts.groupBy("contact_id").agg(
        F.max(F.to_date("created_at")).alias("last_day"), F.count("*").alias("gifts"), F.sum("amount").cast(MONEY_SUM).alias("given")
    )
    donors = written(donors, "donor_segments")
    return donors.select(
        "contact_id",
        F.datediff(day, "last_day").cast("int").alias("recency_days"),
        "gifts",
        "given",
        score(donors, "last_day", SCORES).alias("recency_score"),
        score(donors, "gifts", SCORES).alias("frequency_score"),
        score(donors, "given", SCORES).alias("amount_score"),
    )


def seasonal_donors(spark: SparkSession, data_dir: str, least_years: int = 2) -> DataFrame:
    """Donors whose gifts all fall in one quarter of the calendar, in ``least_years`` years at least.

    ``ask_month`` is the month in which they gave most often, the first of
    equal ones.  Refunds and gifts without an amount are ignored.
    """
    gifts = gifts_on_submissions(spark, data_dir, "contact_id", "created_at").where("amount > 0 AND contact_id IS NOT NULL AND created_at IS NOT NULL")
    in_month = [F.count_if((F.month("created_at") - 1) % 3 == k) for k in range(3)]
    donors = gifts.groupBy("contact_id").agg(
        F.min(F.quarter("created_at")).alias("quarter"), F.max(F.quarter("created_at")).alias("last_quarter"), F.count_distinct(F.year("created_at")).alias("years"),
        F.count("*").alias("gifts"), F.sum("amount").cast(MONEY_SUM).alias("given"), F.array(*in_month).alias("by_month"),
    )
    ask = 3 * (F.col("quarter") - 1) + F.array_position("by_month", F.array_max("by_month"))
    return donors.where((F.col("quarter") == F.col("last_quarter")) & (F.col("years") >= least_years)).select(
        "contact_id", "quarter", ask.cast("int").alias("ask_month"), "years", "gifts", "given"
    )


def channel_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many donors gave first through one platform and last through another, by both.

    Donors of a single gift count for its platform twice.  ``share`` is of the
    donors with the same first platform.  Gifts without a valid code have a
    null platform.  Refunds and gifts without an amount are ignored.
    """
    gifts = gifts_on_submissions(spark, data_dir, "contact_id", "created_at", "source_code").where("amount > 0 AND contact_id IS NOT NULL AND created_at IS NOT NULL")
    platform = F.when(is_valid_code("source_code"), code_field("source_code", "platform"))
    gift = F.struct("created_at", "submission_id", platform.alias("platform"))
    donors = gifts.groupBy("contact_id").agg(F.min(gift).alias("first"), F.max(gift).alias("last"), F.sum("amount").alias("given"))
    moves = donors.groupBy(F.col("first.platform").alias("first_platform"), F.col("last.platform").alias("last_platform"))
    moves = moves.agg(F.count("*").alias("donors"), F.sum("given").cast(MONEY_SUM).alias("given"))
    # One row for each two platforms.
    share = F.col("donors") / F.sum("donors").over(Window.partitionBy("first_platform"))
    return moves.select("first_platform", "last_platform", "donors", share.alias("share"), "given")


# Reference SQL (DuckDB).
DONOR_SEGMENTS_SQL = """
WITH s AS (SELECT DISTINCT submission_id, contact_id, created_at FROM form_submissions),
d AS (SELECT contact_id, CAST(DATE '2020-10-01' - max(CAST(created_at AS DATE)) AS INTEGER) AS recency_days, count(*) AS gifts,
             CAST(sum(amount) AS DECIMAL(29, 4)) AS given
      FROM contributions JOIN s USING (submission_id) WHERE amount > 0 AND created_at < TIMESTAMP '2020-10-01' GROUP BY 1)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY gifts) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY given) - 1) // count(*) OVER () AS INTEGER) AS amount_score
FROM d
"""

SEASONAL_DONORS_SQL = """
WITH s AS (SELECT DISTINCT submission_id, contact_id, created_at FROM form_submissions WHERE contact_id IS NOT NULL AND created_at IS NOT NULL),
m AS (SELECT contact_id, month(created_at) AS month, count(*) AS n FROM contributions JOIN s USING (submission_id) WHERE amount > 0 GROUP BY 1, 2),
a AS (SELECT contact_id, month FROM m QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY n DESC, month) = 1)
SELECT contact_id, CAST(min(quarter(created_at)) AS INTEGER) AS quarter, CAST(any_value(a.month) AS INTEGER) AS ask_month,
       count(DISTINCT year(created_at)) AS years, count(*) AS gifts, CAST(sum(amount) AS DECIMAL(29, 4)) AS given
FROM contributions JOIN s USING (submission_id) JOIN a USING (contact_id) WHERE amount > 0
GROUP BY 1 HAVING count(DISTINCT quarter(created_at)) = 1 AND count(DISTINCT year(created_at)) >= 2
"""

CHANNEL_MIGRATION_SQL = """
WITH g AS (
  SELECT contact_id, created_at, submission_id, amount, CASE WHEN length(rtrim(source_code)) = 20 THEN lower(substr(source_code, 4, 3)) END AS platform
  FROM contributions JOIN (SELECT DISTINCT submission_id, contact_id, created_at, source_code FROM form_submissions) USING (submission_id)
  WHERE amount > 0 AND contact_id IS NOT NULL AND created_at IS NOT NULL
),
o AS (SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY created_at, submission_id) AS up,
             row_number() OVER (PARTITION BY contact_id ORDER BY created_at DESC, submission_id DESC) AS down FROM g),
d AS (SELECT contact_id, max(platform) FILTER (WHERE up = 1) AS first_platform, max(platform) FILTER (WHERE down = 1) AS last_platform, sum(amount) AS given
      FROM o GROUP BY 1)
SELECT first_platform, last_platform, count(*) AS donors, count(*) / sum(count(*)) OVER (PARTITION BY first_platform) AS share,
       CAST(sum(given) AS DECIMAL(29, 4)) AS given
FROM d GROUP BY 1, 2
"""
