"""What campaigns cost, against the donors and money that they won."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftscope.functions.calendar import fiscal_year
from giftscope.functions.codes import code_field, is_valid_code
from giftscope.functions.formatting import safe_ratio
from giftscope.plans.common import submissions_once
from giftscope.plans.submissions import MONEY_SUM, gifts_per_submission
from giftscope.sources.warehouse import read_table


def campaign_cost_per_donor(spark: SparkSession, data_dir: str) -> DataFrame:
    """New donors, their first year's revenue and the spend, per campaign and fiscal year.

    A contact becomes a donor with the first submission that carries a
    positive gift, and counts for that submission's campaign and fiscal year;
    without a valid code it counts for none.  The first year's revenue is all
    that the donor gave in the 365 days from then on, refunds included.
    """
    gifts = gifts_per_submission(spark, data_dir).where(F.col("revenue").isNotNull())
    giving = submissions_once(spark, data_dir, "contact_id", "created_at", "source_code").join(gifts, "submission_id")
    first = (
        giving.where(F.col("positive_gifts") > 0)
        .groupBy("contact_id")
        .agg(F.min(F.struct("created_at", "submission_id", "source_code")).alias("first"))
        .where(is_valid_code(F.col("first.source_code")))
    )
    since = F.col("created_at") - F.col("first.created_at")
    first_year = giving.join(first, "contact_id").where((since >= F.expr("INTERVAL 0 DAYS")) & (since < F.expr("INTERVAL 365 DAYS")))
    won = first_year.groupBy(
        code_field(F.col("first.source_code"), "campaign").alias("campaign_code"), fiscal_year(F.to_date("first.created_at")).alias("fiscal_year")
    ).agg(F.count_if(F.col("submission_id") == F.col("first.submission_id")).alias("new_donors"), F.sum("revenue").alias("first_year_revenue"))
    spend = (
        read_table(spark, data_dir, "campaign_spend")
        .where(F.col("campaign_code").isNotNull())
        .groupBy(F.lower(F.trim("campaign_code")).alias("campaign_code"), "fiscal_year")
        .agg(F.sum("amount").alias("spend"))
    )
    money = lambda name: F.coalesce(name, F.lit(0)).cast(MONEY_SUM).alias(name)
    both = spend.join(won, ["campaign_code", "fiscal_year"], "full").select(
        "campaign_code", "fiscal_year", money("spend"), F.coalesce("new_donors", F.lit(0)).cast("bigint").alias("new_donors"), money("first_year_revenue")
    )
    return both.select(
        "*",
        safe_ratio(F.col("spend"), F.col("new_donors")).alias("cost_per_donor"),
        safe_ratio(F.col("first_year_revenue"), F.col("spend")).alias("return_on_spend"),
    )


# Reference SQL (DuckDB).
CAMPAIGN_COST_PER_DONOR_SQL = """
WITH s AS (SELECT DISTINCT submission_id, contact_id, created_at, source_code FROM form_submissions),
g AS (SELECT s.*, c.amount FROM s JOIN contributions c USING (submission_id) WHERE c.amount IS NOT NULL),
f AS (SELECT * FROM g WHERE amount > 0 QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY created_at, submission_id) = 1),
d AS (
  SELECT f.contact_id, lower(substr(f.source_code, 11, 3)) AS campaign_code, year(f.created_at + INTERVAL 3 MONTH) AS fiscal_year, sum(g.amount) AS revenue
  FROM f JOIN g ON g.contact_id = f.contact_id AND g.created_at >= f.created_at AND g.created_at < f.created_at + INTERVAL 365 DAY
  WHERE length(rtrim(f.source_code)) = 20 GROUP BY ALL
),
w AS (SELECT campaign_code, CAST(fiscal_year AS INTEGER) AS fiscal_year, count(*) AS new_donors, sum(revenue) AS revenue FROM d GROUP BY 1, 2),
p AS (SELECT lower(trim(campaign_code)) AS campaign_code, fiscal_year, sum(coalesce(amount, 0)) AS spend FROM campaign_spend WHERE campaign_code IS NOT NULL GROUP BY 1, 2),
r AS (
  SELECT campaign_code, fiscal_year, CAST(coalesce(spend, 0) AS DECIMAL(29,4)) AS spend, coalesce(new_donors, 0) AS new_donors,
         CAST(coalesce(revenue, 0) AS DECIMAL(29,4)) AS first_year_revenue
  FROM p FULL JOIN w USING (campaign_code, fiscal_year)
)
SELECT *, CASE WHEN new_donors <> 0 THEN CAST(spend AS DOUBLE) / new_donors END AS cost_per_donor,
       CASE WHEN spend <> 0 THEN CAST(first_year_revenue AS DOUBLE) / CAST(spend AS DOUBLE) END AS return_on_spend
FROM r
"""
