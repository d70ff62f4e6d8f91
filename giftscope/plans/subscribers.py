"""Email-list health: list size, cohorts, lifetimes, growth, duplicates and identities.

Each subscription row is the subscription's current state.  Status 2 is
subscribed; status 0 (unsubscribed, at unsubscribed_at) and status 1
(neutral, at modified_at) are churned; other statuses never count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from giftscope.functions.calendar import as_date, fiscal_year, midnight
from giftscope.functions.formatting import safe_ratio
from giftscope.operators.graph import connected_components
from giftscope.operators.stats import exact_median
from giftscope.plans.churn import NEUTRAL, SUBSCRIBED, UNSUBSCRIBED, churn_events, churn_time
from giftscope.session import new_output_path, written
from giftscope.sources.sinks import write_parquet
from giftscope.sources.warehouse import read_table

# White space removed from both ends of an email: space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE = " \t\n\x0b\f\r"


def normalized_email(email: Column | str) -> Column:
    """The email without surrounding white space, lower-cased (accents kept); null when empty."""
    c = F.col(email) if isinstance(email, str) else email
    trimmed = F.lower(F.trim(c, F.lit(WHITESPACE)))
    return F.when(trimmed != "", trimmed)


def _countable(subs: DataFrame) -> DataFrame:
    """Rows that take part in list counts: status 2, or status 0/1 with a churn time."""
    status = F.col("status")
    return subs.where((status == SUBSCRIBED) | (status.isin(UNSUBSCRIBED, NEUTRAL) & churn_time(status).isNotNull()))


def list_size_daily(spark: SparkSession, data_dir: str, start=dt.date(2019, 1, 1), end=dt.date(2019, 3, 31)) -> DataFrame:
    """Per day of [start, end]: subscribers on the list, churned rows and their total.

    A row joins the total on its creation date and counts as churned from
    the later of its creation and churn dates.  Both are turned into daily
    increments (earlier dates fold into the first day) and summed along the
    days, so the table is scanned once and only one row per day is shuffled.
    """
    s, e = as_date(start), as_date(end)
    subs = _countable(read_table(spark, data_dir, "subscriptions"))
    created = F.to_date("created_at")
    # greatest() skips nulls, so subscribed rows (no churn time) need the guard.
    churned_from = F.when(churn_time().isNotNull(), F.greatest(created, F.to_date(churn_time())))
    events = subs.select(
        F.inline(
            F.array(
                F.struct(created.alias("day"), F.lit(1).alias("total"), F.lit(0).alias("churned")),
                F.struct(churned_from.alias("day"), F.lit(0).alias("total"), F.lit(1).alias("churned")),
            )
        )
    ).where(F.col("day").isNotNull() & (F.col("day") <= e))
    daily = events.groupBy(F.greatest(F.col("day"), s).alias("day")).agg(
        F.sum("total").alias("d_total"), F.sum("churned").alias("d_churned")
    )
    spine = spark.range(1).select(F.explode(F.sequence(s, e)).alias("day"))
    # One row per day of the range: the running sums see a small table.
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = spine.join(F.broadcast(daily), "day", "left").select(
        "day",
        F.sum(F.coalesce("d_total", F.lit(0))).over(running).cast("bigint").alias("total"),
        F.sum(F.coalesce("d_churned", F.lit(0))).over(running).cast("bigint").alias("churned"),
    )
    return out.select("day", (F.col("total") - F.col("churned")).alias("on_list"), "churned", "total")


def subscriber_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's new subscribers still on the list after each following month.

    A row's churn month offset (0 when it churned before or in its first
    month, never for subscribed rows) is counted per cohort, and the counts
    are accumulated along the offsets of a cohort-by-offset grid.
    """
    raw = read_table(spark, data_dir, "subscriptions")
    subs = _countable(raw)
    cohort = F.trunc(F.to_date("created_at"), "month")
    churn_month = F.trunc(F.to_date(churn_time()), "month")
    offset = F.when(churn_month.isNotNull(), F.greatest(F.lit(0), F.months_between(churn_month, cohort).cast("int")))
    rows = subs.select(cohort.alias("cohort"), offset.alias("churn_offset"))
    sizes = rows.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    churns = rows.where(F.col("churn_offset").isNotNull()).groupBy("cohort", F.col("churn_offset").alias("month_offset")).agg(
        F.count(F.lit(1)).alias("left")
    )
    last_month = raw.select(F.trunc(F.to_date(F.max("created_at")), "month")).scalar()
    grid = sizes.select(
        "cohort", "cohort_size", F.explode(F.sequence(F.lit(0), F.months_between(last_month, "cohort").cast("int"))).alias("month_offset")
    )
    w = Window.partitionBy("cohort").orderBy("month_offset").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        grid.join(churns, ["cohort", "month_offset"], "left")
        .select(
            "cohort",
            F.col("month_offset").cast("int").alias("month_offset"),
            "cohort_size",
            (F.col("cohort_size") - F.sum(F.coalesce("left", F.lit(0))).over(w)).cast("bigint").alias("remaining"),
        )
        .withColumn("retention", safe_ratio(F.col("remaining"), F.col("cohort_size")))
    )


def subscription_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per quarter joined: unsubscribed subscribers, their median and mean days on the list."""
    subs = read_table(spark, data_dir, "subscriptions").where(
        (F.col("status") == UNSUBSCRIBED) & F.col("unsubscribed_at").isNotNull() & (F.col("unsubscribed_at") >= F.col("created_at"))
    )
    day_us = 86_400_000_000.0
    lifetime_us = F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("unsubscribed_at"))
    rows = subs.select(F.trunc(F.to_date("created_at"), "quarter").alias("quarter_start"), lifetime_us.alias("lifetime_us"))
    stats = rows.groupBy("quarter_start").agg(
        F.count(F.lit(1)).alias("leavers"), (F.avg(F.col("lifetime_us").cast("double")) / F.lit(day_us)).alias("mean_days")
    )
    med = exact_median(rows, ["quarter_start"], "lifetime_us", "median_days", scale=day_us)
    return stats.join(med, "quarter_start").select("quarter_start", "leavers", "median_days", "mean_days")


def duplicate_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised email addresses held by two or more subscription rows."""
    subs = read_table(spark, data_dir, "subscriptions").select(normalized_email("email").alias("email_norm"), "contact_id", "status")
    return (
        subs.where(F.col("email_norm").isNotNull())
        .groupBy("email_norm")
        .agg(
            F.count(F.lit(1)).alias("subscriptions"),
            F.count_distinct("contact_id").alias("contacts"),
            F.count_if(F.col("status") == SUBSCRIBED).alias("subscribed"),
            F.count_if(F.col("status").isin(UNSUBSCRIBED, NEUTRAL)).alias("churned"),
        )
        .where(F.col("subscriptions") >= 2)
    )


def list_growth_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: new subscriptions, distinct churn events and the net change, empty months included."""
    subs = read_table(spark, data_dir, "subscriptions")
    new = subs.groupBy(F.trunc(F.to_date("created_at"), "month").alias("month")).agg(F.count(F.lit(1)).alias("new_subscriptions"))
    churned = churn_events(subs).groupBy(F.trunc(F.to_date("churned_at"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("churn_events")
    )
    months = new.select("month").unionByName(churned.select("month"))
    spine = months.agg(F.min("month").alias("lo"), F.max("month").alias("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    return (
        spine.join(new, "month", "left")
        .join(churned, "month", "left")
        .select(
            "month",
            F.coalesce("new_subscriptions", F.lit(0)).cast("bigint").alias("new_subscriptions"),
            F.coalesce("churn_events", F.lit(0)).cast("bigint").alias("churn_events"),
        )
        .withColumn("net", F.col("new_subscriptions") - F.col("churn_events"))
    )


def resubscribed_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts who left the list and later subscribed again: first exit and the return after it."""
    subs = read_table(spark, data_dir, "subscriptions")
    left = (
        subs.where(F.col("status").isin(UNSUBSCRIBED, NEUTRAL))
        .select("contact_id", churn_time().alias("t"))
        .where(F.col("t").isNotNull())
        .groupBy("contact_id")
        .agg(F.min("t").alias("first_left_at"))
    )
    joined = subs.where(F.col("status") == SUBSCRIBED).select("contact_id", "created_at").join(left, "contact_id")
    return (
        joined.where(F.col("created_at") > F.col("first_left_at"))
        .groupBy("contact_id", "first_left_at")
        .agg(F.min("created_at").alias("resubscribed_at"))
    )


def contact_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contact ids linked by sharing a normalised email, transitively, with cluster id and size."""
    subs = read_table(spark, data_dir, "subscriptions").select("contact_id", normalized_email("email").alias("email_norm"))
    comps = connected_components(subs, "contact_id", "email_norm")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comps.join(sizes, "component").select("contact_id", F.col("component").alias("cluster_id"), "cluster_size")


_CHURN_EVENTS = """
  SELECT status, created_at, unsubscribed_at AS churned_at FROM subscriptions WHERE status = 0 AND unsubscribed_at IS NOT NULL
  UNION
  SELECT status, created_at, modified_at FROM subscriptions WHERE status = 1 AND modified_at IS NOT NULL
"""
_COUNTABLE = """
  SELECT *, CASE WHEN status = 0 THEN unsubscribed_at WHEN status = 1 THEN modified_at END AS churned_at
  FROM subscriptions
  WHERE status = 2 OR (status = 0 AND unsubscribed_at IS NOT NULL) OR (status = 1 AND modified_at IS NOT NULL)
"""
_EMAIL_NORM = r"nullif(lower(regexp_replace(email, '^\s+|\s+$', '', 'g')), '')"

def list_survival(spark: SparkSession, data_dir: str, as_of="2020-10-01") -> DataFrame:
    """The estimated share of subscribers still on the list after each day of stay, per fiscal year of joining.

    A product-limit estimate: subscribers who are still there at ``as_of``
    count among those at risk for as long as they have been seen.  Rows are
    counted by length of stay first, so the windows run over days, not people.
    """
    day, joined = as_date(as_of), F.to_date("created_at")
    left_at = F.when(churn_time() < midnight(day), F.to_date(churn_time()))
    known = (F.col("status") == SUBSCRIBED) | (F.col("status").isin(UNSUBSCRIBED, NEUTRAL) & (F.to_date(churn_time()) >= joined))
    stays = (
        read_table(spark, data_dir, "subscriptions")
        .where((F.col("created_at") < midnight(day)) & known)
        .groupBy(fiscal_year(joined).alias("fiscal_year"), F.datediff(F.coalesce(left_at, day), joined).cast("int").alias("day"))
        .agg(F.count("*").alias("rows"), F.count(left_at).alias("churned"))
    )
    longest_first = Window.partitionBy("fiscal_year").orderBy(F.desc("day"))
    at_risk = stays.withColumn("at_risk", F.sum("rows").over(longest_first)).where("churned > 0")
    so_far = Window.partitionBy("fiscal_year").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return at_risk.select("fiscal_year", "day", "at_risk", "churned", F.product(1 - F.col("churned") / F.col("at_risk")).over(so_far).alias("survival"))


def mailing_list(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every email address once, with whom to address and, if it may not be written to, the reason.

    An address is barred if nobody subscribes with it, if a subscription with
    it ended after the latest one began, or if its contact's latest mailing
    bounced.  The list is written below ``output_dir`` (default: a fresh folder
    below the shared checkpoint folder) as ``mailing_list``, and the barred
    addresses with their reason as ``barred``.
    """
    subs = read_table(spark, data_dir, "subscriptions").withColumn("email", normalized_email("email")).where("email IS NOT NULL")
    join = F.when(F.col("status") == SUBSCRIBED, F.struct("created_at", "subscription_id", "contact_id"))
    # An end without a time may have been at any time, so it counts as the latest.
    end = F.when(F.col("status").isin(UNSUBSCRIBED, NEUTRAL), F.coalesce(churn_time(), F.lit("9999-12-31").cast("timestamp_ntz")))
    emails = subs.groupBy("email").agg(F.max(join).alias("join"), F.max(end).alias("left_at"))
    emails = emails.select("email", F.col("join.contact_id").alias("contact_id"), F.col("join.created_at").alias("joined_at"), "left_at")
    sends = read_table(spark, data_dir, "email_distributions").where("sent_at IS NOT NULL").select("distribution_id", "sent_at")
    mailed = read_table(spark, data_dir, "email_recipients").join(sends, "distribution_id")
    # Of the rows of one mailing, a bounced one is the largest.
    latest = mailed.groupBy("contact_id").agg(F.max(F.struct("sent_at", "distribution_id", F.coalesce("bounced", F.lit(False)).alias("bounced"))).alias("latest"))
    barred = (
        F.when(F.col("joined_at").isNull(), "not_subscribed")
        .when(F.col("left_at") >= F.col("joined_at"), "left")
        .when(F.col("latest.bounced"), "bounced")
    )
    found = written(emails.join(latest, "contact_id", "left").select("email", "contact_id", "joined_at", barred.alias("barred")), "mailing_list")
    path = output_dir or new_output_path(spark, "mailing_list")
    write_parquet(found.where("barred IS NULL").drop("barred"), f"{path}/mailing_list")
    write_parquet(found.where("barred IS NOT NULL"), f"{path}/barred")
    return found


# Reference SQL (DuckDB) with default parameters.
LIST_SIZE_DAILY_SQL = f"""
WITH c AS ({_COUNTABLE}),
d AS (SELECT CAST(x AS DATE) AS day FROM generate_series(DATE '2019-01-01', DATE '2019-03-31', INTERVAL 1 DAY) t(x)),
r AS (
  SELECT d.day,
         (SELECT count(*) FROM c WHERE c.created_at < d.day + INTERVAL 1 DAY) AS total,
         (SELECT count(*) FROM c WHERE c.created_at < d.day + INTERVAL 1 DAY AND c.status IN (0, 1)
            AND c.churned_at < d.day + INTERVAL 1 DAY) AS churned
  FROM d
)
SELECT day, total - churned AS on_list, churned, total FROM r
"""

SUBSCRIBER_COHORT_RETENTION_SQL = f"""
WITH c AS ({_COUNTABLE}),
k AS (SELECT CAST(date_trunc('month', created_at) AS DATE) AS cohort, status, churned_at FROM c),
z AS (SELECT cohort, count(*) AS cohort_size FROM k GROUP BY 1),
lm AS (SELECT CAST(date_trunc('month', max(created_at)) AS DATE) AS last_month FROM subscriptions),
g AS (SELECT z.cohort, z.cohort_size, CAST(m AS INTEGER) AS month_offset
      FROM z, lm, range(0, 1000) t(m) WHERE z.cohort + to_months(CAST(m AS INTEGER)) <= lm.last_month),
r AS (
  SELECT cohort, month_offset, cohort_size,
         cohort_size - (SELECT count(*) FROM k WHERE k.cohort = g.cohort AND k.status IN (0, 1)
                          AND k.churned_at < g.cohort + to_months(g.month_offset + 1)) AS remaining
  FROM g
)
SELECT cohort, month_offset, cohort_size, remaining, remaining / cohort_size AS retention FROM r
"""

SUBSCRIPTION_LIFETIME_SQL = """
WITH r AS (SELECT CAST(date_trunc('quarter', created_at) AS DATE) AS quarter_start,
                  (epoch_us(unsubscribed_at) - epoch_us(created_at)) / 86400000000.0 AS lifetime
           FROM subscriptions WHERE status = 0 AND unsubscribed_at IS NOT NULL AND unsubscribed_at >= created_at)
SELECT quarter_start, count(*) AS leavers, median(lifetime) AS median_days, avg(lifetime) AS mean_days
FROM r GROUP BY 1
"""

DUPLICATE_SUBSCRIPTIONS_SQL = f"""
SELECT {_EMAIL_NORM} AS email_norm, count(*) AS subscriptions, count(DISTINCT contact_id) AS contacts,
       count(*) FILTER (WHERE status = 2) AS subscribed, count(*) FILTER (WHERE status IN (0, 1)) AS churned
FROM subscriptions WHERE {_EMAIL_NORM} IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""

LIST_GROWTH_MONTHLY_SQL = f"""
WITH e AS ({_CHURN_EVENTS}),
n AS (SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, count(*) AS new_subscriptions FROM subscriptions GROUP BY 1),
c AS (SELECT CAST(date_trunc('month', churned_at) AS DATE) AS month, count(*) AS churn_events FROM e GROUP BY 1),
b AS (SELECT min(month) AS lo, max(month) AS hi FROM (SELECT month FROM n UNION ALL SELECT month FROM c)),
m AS (SELECT CAST(x AS DATE) AS month FROM b, generate_series(lo, hi, INTERVAL 1 MONTH) t(x))
SELECT m.month, coalesce(n.new_subscriptions, 0) AS new_subscriptions, coalesce(c.churn_events, 0) AS churn_events,
       coalesce(n.new_subscriptions, 0) - coalesce(c.churn_events, 0) AS net
FROM m LEFT JOIN n USING (month) LEFT JOIN c USING (month)
"""

RESUBSCRIBED_CONTACTS_SQL = """
WITH l AS (
  SELECT contact_id, min(CASE WHEN status = 0 THEN unsubscribed_at ELSE modified_at END) AS first_left_at
  FROM subscriptions WHERE (status = 0 AND unsubscribed_at IS NOT NULL) OR (status = 1 AND modified_at IS NOT NULL)
  GROUP BY 1
)
SELECT l.contact_id, l.first_left_at, min(s.created_at) AS resubscribed_at
FROM l JOIN subscriptions s ON s.contact_id = l.contact_id AND s.status = 2 AND s.created_at > l.first_left_at
GROUP BY 1, 2
"""

CONTACT_IDENTITY_CLUSTERS_SQL = f"""
WITH RECURSIVE p AS (SELECT DISTINCT contact_id, {_EMAIL_NORM} AS e FROM subscriptions WHERE {_EMAIL_NORM} IS NOT NULL),
edges AS (SELECT DISTINCT a.contact_id AS src, b.contact_id AS dst FROM p a JOIN p b ON a.e = b.e),
reach(src, dst) AS (
  SELECT src, dst FROM edges
  UNION
  SELECT r.src, e.dst FROM reach r JOIN edges e ON e.src = r.dst
),
c AS (SELECT src AS contact_id, min(dst) AS cluster_id FROM reach GROUP BY 1)
SELECT contact_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM c
"""

LIST_SURVIVAL_SQL = """
WITH s AS (SELECT *, CASE status WHEN 0 THEN unsubscribed_at WHEN 1 THEN modified_at END AS churned_at FROM subscriptions
           WHERE created_at < TIMESTAMP '2020-10-01' AND status IN (0, 1, 2)),
t AS (SELECT CAST(year(created_at + INTERVAL 3 MONTH) AS INTEGER) AS fiscal_year,
             CAST(CASE WHEN churned_at < TIMESTAMP '2020-10-01' THEN CAST(churned_at AS DATE) ELSE DATE '2020-10-01' END - CAST(created_at AS DATE) AS INTEGER) AS day,
             coalesce(churned_at < TIMESTAMP '2020-10-01', false) AS gone
      FROM s WHERE status = 2 OR CAST(churned_at AS DATE) >= CAST(created_at AS DATE)),
d AS (SELECT fiscal_year, day, count(*) AS n, count(*) FILTER (WHERE gone) AS churned FROM t GROUP BY 1, 2),
r AS (SELECT fiscal_year, day, CAST(sum(n) OVER (PARTITION BY fiscal_year ORDER BY day DESC) AS BIGINT) AS at_risk, churned FROM d),
c AS (SELECT * FROM r WHERE churned > 0)
SELECT a.fiscal_year, a.day, a.at_risk, a.churned, product(1 - b.churned / CAST(b.at_risk AS DOUBLE)) AS survival
FROM c a JOIN c b ON a.fiscal_year = b.fiscal_year AND b.day <= a.day GROUP BY 1, 2, 3, 4
"""

MAILING_LIST_SQL = """
WITH s AS (SELECT *, lower(trim(email, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS address FROM subscriptions WHERE email IS NOT NULL),
j AS (SELECT address, contact_id, created_at, row_number() OVER (PARTITION BY address ORDER BY created_at DESC, subscription_id DESC) AS place
      FROM s WHERE status = 2),
e AS (SELECT DISTINCT s.address AS email, j.contact_id, j.created_at AS joined_at FROM s LEFT JOIN j ON j.address = s.address AND place = 1 WHERE s.address <> ''),
m AS (SELECT contact_id, r.distribution_id, coalesce(bool_or(bounced), false) AS bounced,
             row_number() OVER (PARTITION BY contact_id ORDER BY max(sent_at) DESC, r.distribution_id DESC) AS place
      FROM email_recipients r JOIN email_distributions d ON d.distribution_id = r.distribution_id WHERE sent_at IS NOT NULL GROUP BY 1, 2)
SELECT email, e.contact_id, joined_at,
       CASE WHEN joined_at IS NULL THEN 'not_subscribed'
            WHEN EXISTS (SELECT 1 FROM s WHERE s.address = e.email AND ((status = 0 AND (unsubscribed_at IS NULL OR unsubscribed_at >= joined_at))
                         OR (status = 1 AND (modified_at IS NULL OR modified_at >= joined_at)))) THEN 'left'
            WHEN bounced THEN 'bounced' END AS barred
FROM e LEFT JOIN m ON m.contact_id = e.contact_id AND place = 1
"""
