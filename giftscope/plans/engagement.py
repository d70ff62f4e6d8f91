"""The periodic report: everything that happened in a period against the one before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftscope.functions.calendar import before_end
from giftscope.functions.codes import is_valid_code
from giftscope.functions.formatting import safe_ratio
from giftscope.operators.periods import covering_filter, period_pair, tag_period
from giftscope.plans.churn import DEFAULT_AS_OF, DEFAULT_GRAIN, churn_report, churn_time
from giftscope.plans.common import submissions_once
from giftscope.plans.mailings import EXCLUDED_MESSAGES
from giftscope.plans.submissions import MONEY_SUM, gifts_per_submission
from giftscope.session import new_output_path
from giftscope.sources.sinks import write_parquet
from giftscope.sources.warehouse import read_table


def engagement_report(
    spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, grain: str = DEFAULT_GRAIN, excluded=EXCLUDED_MESSAGES, output_dir: str | None = None
) -> DataFrame:
    """Forms, new contacts, giving, emails and list churn of the current and the previous period.

    Each table is read once for both periods, with their dates as filters on
    the scan, and summed to two rows before anything is joined.  The report is
    written as Parquet to ``output_dir`` (default: a fresh folder below the
    shared checkpoint folder) and read back from there.
    """
    periods = period_pair(as_of, grain)
    subs = submissions_once(spark, data_dir, "contact_id", "created_at", "is_new_contact", "source_code", where=covering_filter(F.col("created_at"), periods))
    gifts = gifts_per_submission(spark, data_dir, with_amount=True)
    forms = (
        subs.join(gifts, "submission_id", "left")
        .groupBy(tag_period(F.col("created_at"), periods).alias("period"))
        .agg(
            F.count("*").alias("submissions"),
            F.count_if("is_new_contact").alias("new_contacts"),
            F.count_if(is_valid_code("source_code")).alias("coded"),
            F.sum("gifts").alias("gifts"),
            F.sum("revenue").alias("revenue"),
            F.count_distinct(F.when(F.col("gifts") > 0, F.col("contact_id"))).alias("donors"),
        )
    )
    real = F.col("message_id").isNull() | ~F.col("message_id").isin(*excluded) if excluded else F.lit(True)
    sends = read_table(spark, data_dir, "email_distributions").where(covering_filter(F.col("sent_at"), periods) & real)
    sends = sends.select("distribution_id", tag_period(F.col("sent_at"), periods).alias("period"))
    mailings = read_table(spark, data_dir, "email_recipients").join(sends, "distribution_id").groupBy("period", "distribution_id", "contact_id")
    mailings = mailings.agg(F.max(F.coalesce("bounced", F.lit(False))).alias("bounced")).groupBy("period")
    mailings = mailings.agg(F.count("*").alias("recipients"), F.count_if("bounced").alias("bounced"))
    gone = [F.count_if(before_end("created_at", end) & before_end(churn_time(), end)).alias(name) for name, _, end in periods]
    inactive = read_table(spark, data_dir, "subscriptions").agg(*gone).unpivot([], [name for name, _, _ in periods], "period", "inactive")
    report = churn_report(spark, data_dir, as_of, grain)
    for part in (forms, sends.groupBy("period").agg(F.count("*").alias("sends")), mailings, inactive):
        report = report.join(part, "period", "left")
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    columns = [
        "period", "start_date", "end_date", *map(count, ("submissions", "new_contacts", "coded", "gifts")),
        F.coalesce("revenue", F.lit(0)).cast(MONEY_SUM).alias("revenue"), count("donors"), safe_ratio(F.col("revenue"), F.col("gifts")).alias("avg_gift"),
        *map(count, ("sends", "recipients", "bounced", "churned", "active", "inactive")), "churn_rate",
    ]
    path = output_dir or new_output_path(spark, "engagement_report")
    write_parquet(report.select(columns), path)
    return spark.read.parquet(path)


# Reference SQL (DuckDB) with default parameters.
ENGAGEMENT_REPORT_SQL = """
WITH p AS (SELECT 'current' AS period, DATE '2019-01-01' AS start_date, DATE '2019-03-31' AS end_date, TIMESTAMP '2019-01-01' AS low, TIMESTAMP '2019-04-01' AS high
           UNION ALL SELECT 'previous', DATE '2018-10-01', DATE '2018-12-31', TIMESTAMP '2018-10-01', TIMESTAMP '2019-01-01'),
s AS (SELECT DISTINCT submission_id, contact_id, created_at, is_new_contact, source_code FROM form_submissions),
f AS (SELECT period, count(*) AS submissions, count(*) FILTER (WHERE is_new_contact) AS new_contacts,
             count(*) FILTER (WHERE length(rtrim(source_code)) = 20) AS coded FROM s JOIN p ON created_at >= low AND created_at < high GROUP BY 1),
g AS (SELECT period, count(*) AS gifts, sum(amount) AS revenue, count(DISTINCT contact_id) AS donors
      FROM s JOIN p ON created_at >= low AND created_at < high JOIN contributions c ON c.submission_id = s.submission_id WHERE amount IS NOT NULL GROUP BY 1),
d AS (SELECT period, distribution_id FROM email_distributions JOIN p ON sent_at >= low AND sent_at < high WHERE message_id IS NULL OR message_id NOT IN (884, 885)),
n AS (SELECT period, count(*) AS sends FROM d GROUP BY 1),
r AS (SELECT period, d.distribution_id, contact_id, coalesce(bool_or(bounced), false) AS bounced FROM email_recipients e JOIN d ON d.distribution_id = e.distribution_id GROUP BY 1, 2, 3),
m AS (SELECT period, count(*) AS recipients, count(*) FILTER (WHERE bounced) AS bounced FROM r GROUP BY 1),
u AS (SELECT *, CASE status WHEN 0 THEN unsubscribed_at WHEN 1 THEN modified_at END AS churned_at FROM subscriptions),
l AS (SELECT period, count(DISTINCT (status, created_at, churned_at)) FILTER (WHERE churned_at >= low AND churned_at < high) AS churned,
             count(*) FILTER (WHERE status = 2) AS active, count(*) FILTER (WHERE churned_at < high) AS inactive
      FROM u JOIN p ON created_at < high GROUP BY 1)
SELECT p.period, start_date, end_date, coalesce(submissions, 0) AS submissions, coalesce(new_contacts, 0) AS new_contacts, coalesce(coded, 0) AS coded,
       coalesce(gifts, 0) AS gifts, CAST(coalesce(revenue, 0) AS DECIMAL(29, 4)) AS revenue, coalesce(donors, 0) AS donors,
       CAST(revenue AS DOUBLE) / gifts AS avg_gift, coalesce(sends, 0) AS sends, coalesce(recipients, 0) AS recipients, coalesce(bounced, 0) AS bounced,
       coalesce(churned, 0) AS churned, coalesce(active, 0) AS active, coalesce(inactive, 0) AS inactive, churned / nullif(CAST(churned + active AS DOUBLE), 0) AS churn_rate
FROM p LEFT JOIN f USING (period) LEFT JOIN g USING (period) LEFT JOIN n USING (period) LEFT JOIN m USING (period) LEFT JOIN l USING (period)
"""
