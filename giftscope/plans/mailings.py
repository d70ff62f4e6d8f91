"""Email sends and what they led to.

A distribution is one send of an email message.  Internal test messages
(ids 884 and 885 by default) are excluded wherever sends are attributed to
messages.  Submissions name the send that led to them in distribution_id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from giftscope.functions.formatting import safe_ratio
from giftscope.operators.joins import broadcast_if_small
from giftscope.operators.periods import covering_filter, period_pair, tag_period
from giftscope.operators.pieces import running_sums
from giftscope.operators.stats import exact_median
from giftscope.plans.common import submissions_once
from giftscope.sources.warehouse import read_table

# Internal test messages, left out of every send report by default.
EXCLUDED_MESSAGES = (884, 885)

MONEY_SUM = "decimal(29,4)"


def _not_excluded(message_id: Column, excluded) -> Column:
    """True for ids outside ``excluded``; null ids give null (so a filter drops them)."""
    return ~message_id.isin(*excluded) if excluded else message_id.isNotNull()


def message_sends(spark: SparkSession, data_dir: str, excluded=EXCLUDED_MESSAGES) -> DataFrame:
    """Distributions inner-joined to their message (broadcast after a size check), less excluded ids."""
    dist = read_table(spark, data_dir, "email_distributions").where(_not_excluded(F.col("message_id"), excluded))
    msgs = read_table(spark, data_dir, "email_messages").where(_not_excluded(F.col("message_id"), excluded))
    return dist.join(broadcast_if_small(msgs), "message_id", "inner")


def sends_without_test_messages(spark: SparkSession, data_dir: str, excluded=EXCLUDED_MESSAGES) -> DataFrame:
    """Email distributions whose message id is known and not one of the internal test messages."""
    return read_table(spark, data_dir, "email_distributions").where(_not_excluded(F.col("message_id"), excluded))


def email_sends(spark: SparkSession, data_dir: str, excluded=EXCLUDED_MESSAGES) -> DataFrame:
    """One row per distribution of a known, non-excluded message, with its name and subject."""
    return message_sends(spark, data_dir, excluded).select(
        "message_id", "distribution_id", "sent_at", "scheduled_at", "message_name", "subject"
    )


def message_funnel(spark: SparkSession, data_dir: str, excluded=EXCLUDED_MESSAGES) -> DataFrame:
    """Per message: sends, completed sends, submissions they led to, new contacts, gifts and revenue.

    Gifts are summed per submission and submissions per distribution before
    meeting the sends, so each join works on pre-aggregated rows.
    """
    sends = message_sends(spark, data_dir, excluded).select("distribution_id", "message_id", "message_name", "sent_at")
    per_message = sends.groupBy("message_id", "message_name").agg(
        F.count(F.lit(1)).alias("sends"), F.count("sent_at").alias("sent")
    )
    subs = submissions_once(spark, data_dir, "distribution_id", "is_new_contact").where(F.col("distribution_id").isNotNull())
    gifts = (
        read_table(spark, data_dir, "contributions")
        .where(F.col("submission_id").isNotNull())
        .groupBy("submission_id")
        .agg(F.count(F.lit(1)).alias("gifts"), F.sum("amount").alias("revenue"))
    )
    per_dist = (
        subs.join(gifts, "submission_id", "left")
        .groupBy("distribution_id")
        .agg(
            F.count(F.lit(1)).alias("submissions"),
            F.count_if(F.col("is_new_contact")).alias("new_contacts"),
            F.sum(F.coalesce("gifts", F.lit(0))).alias("gifts"),
            F.sum("revenue").alias("revenue"),
        )
    )
    responses = (
        sends.select("distribution_id", "message_id")
        .join(per_dist, "distribution_id")
        .groupBy("message_id")
        .agg(
            F.sum("submissions").alias("submissions"),
            F.sum("new_contacts").alias("new_contacts"),
            F.sum("gifts").alias("gifts"),
            F.sum("revenue").alias("revenue"),
        )
    )
    return per_message.join(responses, "message_id", "left").select(
        "message_id",
        "message_name",
        "sends",
        "sent",
        F.coalesce("submissions", F.lit(0)).cast("bigint").alias("submissions"),
        F.coalesce("new_contacts", F.lit(0)).cast("bigint").alias("new_contacts"),
        F.coalesce("gifts", F.lit(0)).cast("bigint").alias("gifts"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast(MONEY_SUM).alias("revenue"),
    )


def email_send_stats(spark: SparkSession, data_dir: str, excluded=EXCLUDED_MESSAGES) -> DataFrame:
    """Monthly sending volume: scheduled sends, completed sends, distinct messages and never-sent sends.

    Distributions of excluded messages drop out; null and unknown message
    ids stay.  The month is that of scheduled_at.
    """
    dist = read_table(spark, data_dir, "email_distributions")
    keep = F.col("message_id").isNull() | _not_excluded(F.col("message_id"), excluded)
    return (
        dist.where(keep & F.col("scheduled_at").isNotNull())
        .groupBy(F.trunc(F.to_date("scheduled_at"), "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("scheduled"),
            F.count("sent_at").alias("sent"),
            F.count_distinct("message_id").alias("messages"),
        )
        .withColumn("never_sent", F.col("scheduled") - F.col("sent"))
    )


def _minutes_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / 60_000_000.0


def send_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per message: sends, mean and largest minutes from schedule to send, and early sends."""
    dist = read_table(spark, data_dir, "email_distributions").where(
        F.col("message_id").isNotNull() & F.col("sent_at").isNotNull() & F.col("scheduled_at").isNotNull()
    )
    delay = _minutes_between(F.col("scheduled_at"), F.col("sent_at"))
    return (
        dist.select("message_id", delay.alias("delay"))
        .groupBy("message_id")
        .agg(
            F.count(F.lit(1)).alias("sends"),
            F.avg("delay").alias("avg_delay"),
            F.max("delay").alias("max_delay"),
            F.count_if(F.col("delay") < 0).alias("early"),
        )
    )


def send_response_lag(spark: SparkSession, data_dir: str, excluded=EXCLUDED_MESSAGES) -> DataFrame:
    """Per message: submissions its sends produced and the median hours from send to submission.

    Only completed sends count.  Lags below zero (a submission before its
    send) are counted as early and left out of the median.
    """
    sends = message_sends(spark, data_dir, excluded).where(F.col("sent_at").isNotNull()).select("distribution_id", "message_id", "sent_at")
    subs = submissions_once(spark, data_dir, "distribution_id", "created_at").where(F.col("distribution_id").isNotNull())
    lag = F.timestamp_diff("MICROSECOND", F.col("sent_at"), F.col("created_at"))
    links = subs.join(sends, "distribution_id").select("message_id", lag.alias("lag_us"))
    counts = links.groupBy("message_id").agg(
        F.count_if(F.col("lag_us") >= 0).alias("responses"), F.count_if(F.col("lag_us") < 0).alias("early")
    )
    medians = exact_median(links.where(F.col("lag_us") >= 0), ["message_id"], "lag_us", "median_hours", scale=3_600_000_000.0)
    return counts.join(medians, "message_id", "left").select("message_id", "responses", "median_hours", "early")


UNSUBSCRIBE_WINDOW_DAYS = 7


def _day_bucket(ts: Column, days: int) -> Column:
    """Index of the ``days``-long run of calendar days, counted from 1970-01-01, holding ``ts``."""
    return F.floor(F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")) / days).cast("long")


def with_unsubscribed(mailed: DataFrame, subscriptions: DataFrame, days: int = UNSUBSCRIBE_WINDOW_DAYS) -> DataFrame:
    """``mailed`` (with contact_id and sent_at) with ``unsubscribed``: whether the contact left within ``days`` of ``sent_at``.

    No row is paired with every unsubscribe of its contact.  Unsubscribes are
    reduced to their first and last time per contact and run of ``days``
    calendar days.  A row's window ends before the run after next begins, so
    the last time in its own run and the first time in the next run decide it:
    each row meets at most one row of each, and none is multiplied.
    """
    if days < 1:
        raise ValueError("days must be at least 1")
    unsubs = (
        subscriptions.where((F.col("status") == 0) & F.col("unsubscribed_at").isNotNull())
        .groupBy("contact_id", _day_bucket(F.col("unsubscribed_at"), days).alias("bucket"))
        .agg(F.min("unsubscribed_at").alias("first_at"), F.max("unsubscribed_at").alias("last_at"))
    )
    same = unsubs.select("contact_id", "bucket", F.col("last_at").alias("same_last"))
    following = unsubs.select("contact_id", (F.col("bucket") - 1).alias("bucket"), F.col("first_at").alias("next_first"))
    hit = (F.col("same_last") >= F.col("sent_at")) | (F.col("next_first") < F.col("sent_at") + F.make_dt_interval(F.lit(days)))
    joined = mailed.withColumn("bucket", _day_bucket(F.col("sent_at"), days)).join(same, ["contact_id", "bucket"], "left").join(following, ["contact_id", "bucket"], "left")
    return joined.select(*mailed.columns, F.coalesce(hit, F.lit(False)).alias("unsubscribed"))


def messages_sent_report(spark: SparkSession, data_dir: str, as_of="2019-02-18", grain: str = "quarter", excluded=EXCLUDED_MESSAGES) -> DataFrame:
    """What everyone mailed did, per message sent in the current and previous period.

    A mailing is one person on one send, however often it is recorded.  Who
    answered comes from the submissions that name the send; they are gathered
    with the recipients before each mailing becomes one row.
    """
    periods = period_pair(as_of, grain)
    sends = message_sends(spark, data_dir, excluded).where(covering_filter(F.col("sent_at"), periods))
    sends = sends.select(tag_period(F.col("sent_at"), periods).alias("period"), "message_id", "message_name", "distribution_id", "sent_at")
    no = F.lit(False)
    recipients = read_table(spark, data_dir, "email_recipients").select(
        "distribution_id", "contact_id", F.lit(True).alias("mailed"), F.coalesce("bounced", no).alias("bounced"), F.col("opened_at").isNotNull().alias("opened"), no.alias("responded")
    )
    answers = read_table(spark, data_dir, "form_submissions").where("distribution_id IS NOT NULL")
    answers = answers.select("distribution_id", "contact_id", no.alias("mailed"), no.alias("bounced"), no.alias("opened"), F.lit(True).alias("responded"))
    mailings = (
        recipients.unionByName(answers)
        .join(sends.drop("message_name"), "distribution_id")
        .groupBy("distribution_id", "contact_id", "period", "message_id", "sent_at")
        .agg(*[F.max(flag).alias(flag) for flag in ("mailed", "bounced", "opened", "responded")])
        .where("mailed")
    )
    counted = with_unsubscribed(mailings, read_table(spark, data_dir, "subscriptions")).groupBy("period", "message_id")
    counts = ["recipients", "bounced", "opened", "responded", "unsubscribed"]
    counted = counted.agg(F.count("*").alias("recipients"), *[F.count_if(F.col(c)).alias(c) for c in counts[1:]])
    per_message = sends.groupBy("period", "message_id", "message_name").agg(F.count("*").alias("sends")).join(counted, ["period", "message_id"], "left")
    rates = [safe_ratio(F.coalesce(c, F.lit(0)), F.col("recipients")).alias(r) for c, r in (("bounced", "bounce_rate"), ("responded", "response_rate"), ("unsubscribed", "unsubscribe_rate"))]
    return per_message.select("period", "message_id", "message_name", "sends", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts], *rates)


def message_unsubscribe_rate(
    spark: SparkSession, data_dir: str, excluded=EXCLUDED_MESSAGES, days: int = UNSUBSCRIBE_WINDOW_DAYS
) -> DataFrame:
    """Per email message: responders and those of them who unsubscribed within ``days`` after a send.

    The message's audience is seen through its responders: contacts with a form submission that came from
    one of its completed sends.  A responder counts as unsubscribed when a
    status 0 subscription row of the contact has its unsubscribe time in
    [sent_at, sent_at + days) of a send they responded to.  The rate is
    given per completed send and per responder.
    """
    sends = message_sends(spark, data_dir, excluded).select("distribution_id", "message_id", "message_name", "sent_at")
    per_message = sends.groupBy("message_id", "message_name").agg(F.count("sent_at").alias("sent"))
    # Repeated deliveries are exact copies, so distinct pairs need no earlier pass over submission ids.
    linked = (
        read_table(spark, data_dir, "form_submissions")
        .where(F.col("distribution_id").isNotNull())
        .select("distribution_id", "contact_id")
        .distinct()
    )
    responses = (
        linked.join(sends.where(F.col("sent_at").isNotNull()).select("distribution_id", "message_id", "sent_at"), "distribution_id")
        .select("message_id", "contact_id", "sent_at")
        .distinct()
    )
    per_contact = (
        with_unsubscribed(responses, read_table(spark, data_dir, "subscriptions"), days)
        .groupBy("message_id", "contact_id")
        .agg(F.max("unsubscribed").alias("hit"))
    )
    per_responder = per_contact.groupBy("message_id").agg(
        F.count(F.lit(1)).alias("responders"), F.count_if(F.col("hit")).alias("unsubscribed")
    )
    out = per_message.join(per_responder, "message_id", "left").select(
        "message_id",
        "message_name",
        "sent",
        F.coalesce("responders", F.lit(0)).alias("responders"),
        F.coalesce("unsubscribed", F.lit(0)).alias("unsubscribed"),
    )
    return out.select(
        "*",
        safe_ratio(F.col("unsubscribed"), F.col("sent")).alias("unsubscribes_per_send"),
        safe_ratio(F.col("unsubscribed"), F.col("responders")).alias("responder_unsubscribe_rate"),
    )


def mailing_pressure(spark: SparkSession, data_dir: str, days: int = 30, excluded=EXCLUDED_MESSAGES) -> DataFrame:
    """Opens and unsubscribes by the number of emails that a person had received within ``days``, the email itself included.

    A mailing's emails are the difference of two running counts of its
    contact's mailings, so none is paired with another.  Bounced mailings never arrived.
    """
    real = F.col("message_id").isNull() | ~F.col("message_id").isin(*excluded) if excluded else F.lit(True)
    sends = read_table(spark, data_dir, "email_distributions").where(F.col("sent_at").isNotNull() & real).select("distribution_id", "sent_at")
    mailings = read_table(spark, data_dir, "email_recipients").join(sends, "distribution_id").groupBy("contact_id", "distribution_id", "sent_at")
    mailings = mailings.agg(F.max(F.coalesce("bounced", F.lit(False))).alias("bounced"), (F.count("opened_at") > 0).alias("opened")).where("NOT bounced")
    marks = F.array(
        F.struct((F.col("sent_at") - F.make_dt_interval(F.lit(days))).alias("at"), F.lit(0).alias("kind"), F.lit(-1).alias("sign"), F.lit(0).alias("mailing")),
        F.struct(F.col("sent_at").alias("at"), F.lit(1).alias("kind"), F.lit(0).alias("sign"), F.lit(1).alias("mailing")),
        F.struct(F.col("sent_at").alias("at"), F.lit(2).alias("kind"), F.lit(1).alias("sign"), F.lit(0).alias("mailing")),
    )
    counted = running_sums(mailings.select("contact_id", "distribution_id", "sent_at", "opened", F.inline(marks)), "contact_id", ["at", "kind"], ["mailing"])
    received = counted.where("sign != 0").groupBy("contact_id", "distribution_id").agg(
        F.first("sent_at").alias("sent_at"), F.first("opened").alias("opened"), F.sum(F.col("sign") * F.col("mailing_so_far")).alias("emails")
    )
    per_count = with_unsubscribed(received, read_table(spark, data_dir, "subscriptions")).groupBy("emails")
    per_count = per_count.agg(F.count("*").alias("mailings"), F.count_if("opened").alias("opened"), F.count_if("unsubscribed").alias("unsubscribed"))
    rates = [safe_ratio(F.col(c), F.col("mailings")).alias(r) for c, r in (("opened", "open_rate"), ("unsubscribed", "unsubscribe_rate"))]
    return per_count.select("emails", "mailings", "opened", "unsubscribed", *rates)


# Reference SQL (DuckDB) with default parameters.
SENDS_WITHOUT_TEST_MESSAGES_SQL = """
SELECT * FROM email_distributions WHERE message_id NOT IN (884, 885)
"""

EMAIL_SENDS_SQL = """
SELECT d.message_id, d.distribution_id, d.sent_at, d.scheduled_at, m.message_name, m.subject
FROM email_distributions d JOIN email_messages m ON m.message_id = d.message_id
WHERE d.message_id NOT IN (884, 885)
"""

MESSAGE_FUNNEL_SQL = """
WITH d AS (
  SELECT d.distribution_id, d.message_id, m.message_name, d.sent_at
  FROM email_distributions d JOIN email_messages m ON m.message_id = d.message_id
  WHERE d.message_id NOT IN (884, 885)
),
s AS (SELECT DISTINCT submission_id, distribution_id, is_new_contact FROM form_submissions WHERE distribution_id IS NOT NULL),
g AS (SELECT submission_id, count(*) AS gifts, sum(amount) AS revenue FROM contributions GROUP BY submission_id),
r AS (
  SELECT d.message_id, count(*) AS submissions, count(*) FILTER (WHERE s.is_new_contact) AS new_contacts,
         coalesce(sum(g.gifts), 0) AS gifts, sum(g.revenue) AS revenue
  FROM s JOIN d ON d.distribution_id = s.distribution_id LEFT JOIN g ON g.submission_id = s.submission_id
  GROUP BY d.message_id
),
m AS (SELECT message_id, message_name, count(*) AS sends, count(sent_at) AS sent FROM d GROUP BY ALL)
SELECT m.message_id, m.message_name, m.sends, m.sent, coalesce(r.submissions, 0) AS submissions,
       coalesce(r.new_contacts, 0) AS new_contacts, coalesce(r.gifts, 0) AS gifts,
       CAST(coalesce(r.revenue, 0) AS DECIMAL(29,4)) AS revenue
FROM m LEFT JOIN r USING (message_id)
"""

EMAIL_SEND_STATS_SQL = """
SELECT CAST(date_trunc('month', scheduled_at) AS DATE) AS month, count(*) AS scheduled, count(sent_at) AS sent,
       count(DISTINCT message_id) AS messages, count(*) - count(sent_at) AS never_sent
FROM email_distributions
WHERE (message_id IS NULL OR message_id NOT IN (884, 885)) AND scheduled_at IS NOT NULL
GROUP BY 1
"""

SEND_DELAY_STATS_SQL = """
WITH d AS (
  SELECT message_id, (epoch_us(sent_at) - epoch_us(scheduled_at)) / 60000000.0 AS delay
  FROM email_distributions WHERE message_id IS NOT NULL AND sent_at IS NOT NULL AND scheduled_at IS NOT NULL
)
SELECT message_id, count(*) AS sends, avg(delay) AS avg_delay, max(delay) AS max_delay,
       count(*) FILTER (WHERE delay < 0) AS early
FROM d GROUP BY message_id
"""

SEND_RESPONSE_LAG_SQL = """
WITH d AS (
  SELECT d.distribution_id, d.message_id, d.sent_at
  FROM email_distributions d JOIN email_messages m ON m.message_id = d.message_id
  WHERE d.message_id NOT IN (884, 885) AND d.sent_at IS NOT NULL
),
s AS (SELECT DISTINCT submission_id, distribution_id, created_at FROM form_submissions WHERE distribution_id IS NOT NULL),
l AS (SELECT d.message_id, (epoch_us(s.created_at) - epoch_us(d.sent_at)) / 3600000000.0 AS lag
      FROM s JOIN d ON d.distribution_id = s.distribution_id)
SELECT message_id, count(*) FILTER (WHERE lag >= 0) AS responses,
       median(lag) FILTER (WHERE lag >= 0) AS median_hours,
       count(*) FILTER (WHERE lag < 0) AS early
FROM l GROUP BY message_id
"""

MESSAGE_UNSUBSCRIBE_RATE_SQL = """
WITH d AS (
  SELECT d.distribution_id, d.message_id, m.message_name, d.sent_at
  FROM email_distributions d JOIN email_messages m ON m.message_id = d.message_id
  WHERE d.message_id NOT IN (884, 885)
),
m AS (SELECT message_id, message_name, count(sent_at) AS sent FROM d GROUP BY ALL),
s AS (SELECT DISTINCT distribution_id, contact_id FROM form_submissions WHERE distribution_id IS NOT NULL),
r AS (SELECT DISTINCT d.message_id, s.contact_id, d.sent_at FROM s JOIN d ON d.distribution_id = s.distribution_id
      WHERE d.sent_at IS NOT NULL),
u AS (SELECT contact_id, unsubscribed_at FROM subscriptions WHERE status = 0 AND unsubscribed_at IS NOT NULL),
f AS (SELECT r.message_id, r.contact_id, bool_or(u.contact_id IS NOT NULL) AS hit
      FROM r LEFT JOIN u ON u.contact_id = r.contact_id AND u.unsubscribed_at >= r.sent_at
       AND u.unsubscribed_at < r.sent_at + INTERVAL 7 DAY
      GROUP BY 1, 2),
x AS (SELECT message_id, count(*) AS responders, count(*) FILTER (WHERE hit) AS unsubscribed FROM f GROUP BY 1)
SELECT m.message_id, m.message_name, m.sent, coalesce(x.responders, 0) AS responders,
       coalesce(x.unsubscribed, 0) AS unsubscribed,
       CASE WHEN m.sent = 0 THEN NULL ELSE coalesce(x.unsubscribed, 0) / m.sent END AS unsubscribes_per_send,
       CASE WHEN coalesce(x.responders, 0) = 0 THEN NULL ELSE x.unsubscribed / x.responders END AS responder_unsubscribe_rate
FROM m LEFT JOIN x USING (message_id)
"""

MESSAGES_SENT_REPORT_SQL = """
WITH p AS (SELECT 'current' AS period, TIMESTAMP '2019-01-01' AS low, TIMESTAMP '2019-04-01' AS high
           UNION ALL SELECT 'previous', TIMESTAMP '2018-10-01', TIMESTAMP '2019-01-01'),
d AS (SELECT period, m.message_id, message_name, distribution_id, sent_at
      FROM email_distributions e JOIN email_messages m ON e.message_id = m.message_id JOIN p ON sent_at >= low AND sent_at < high
      WHERE m.message_id NOT IN (884, 885)),
r AS (SELECT distribution_id, contact_id, coalesce(bool_or(bounced), false) AS bounced, count(opened_at) > 0 AS opened FROM email_recipients GROUP BY 1, 2),
m AS (
  SELECT d.period, d.message_id, r.bounced, r.opened,
         EXISTS (SELECT 1 FROM form_submissions f WHERE f.distribution_id = r.distribution_id AND f.contact_id = r.contact_id) AS responded,
         EXISTS (SELECT 1 FROM subscriptions s WHERE s.contact_id = r.contact_id AND s.status = 0 AND s.unsubscribed_at >= d.sent_at
                 AND s.unsubscribed_at < d.sent_at + INTERVAL 7 DAY) AS unsubscribed
  FROM r JOIN d USING (distribution_id)
),
c AS (SELECT period, message_id, count(*) AS recipients, count(*) FILTER (WHERE bounced) AS bounced, count(*) FILTER (WHERE opened) AS opened,
             count(*) FILTER (WHERE responded) AS responded, count(*) FILTER (WHERE unsubscribed) AS unsubscribed FROM m GROUP BY 1, 2),
n AS (SELECT period, message_id, message_name, count(*) AS sends FROM d GROUP BY 1, 2, 3)
SELECT period, message_id, message_name, sends, coalesce(recipients, 0) AS recipients, coalesce(bounced, 0) AS bounced, coalesce(opened, 0) AS opened,
       coalesce(responded, 0) AS responded, coalesce(unsubscribed, 0) AS unsubscribed, bounced / CAST(recipients AS DOUBLE) AS bounce_rate,
       responded / CAST(recipients AS DOUBLE) AS response_rate, unsubscribed / CAST(recipients AS DOUBLE) AS unsubscribe_rate
FROM n LEFT JOIN c USING (period, message_id)
"""

MAILING_PRESSURE_SQL = """
WITH d AS (SELECT distribution_id, sent_at FROM email_distributions WHERE sent_at IS NOT NULL AND (message_id IS NULL OR message_id NOT IN (884, 885))),
m AS (SELECT contact_id, r.distribution_id, sent_at, count(opened_at) > 0 AS opened FROM email_recipients r JOIN d ON d.distribution_id = r.distribution_id
      GROUP BY 1, 2, 3 HAVING NOT coalesce(bool_or(bounced), false)),
e AS (SELECT a.contact_id, a.distribution_id, a.sent_at, a.opened, count(*) AS emails
      FROM m a JOIN m b ON a.contact_id = b.contact_id AND b.sent_at <= a.sent_at AND b.sent_at >= a.sent_at - INTERVAL 30 DAY GROUP BY 1, 2, 3, 4),
u AS (SELECT e.*, EXISTS (SELECT 1 FROM subscriptions s WHERE s.contact_id = e.contact_id AND s.status = 0 AND s.unsubscribed_at >= e.sent_at
                          AND s.unsubscribed_at < e.sent_at + INTERVAL 7 DAY) AS gone FROM e)
SELECT emails, count(*) AS mailings, count(*) FILTER (WHERE opened) AS opened, count(*) FILTER (WHERE gone) AS unsubscribed,
       count(*) FILTER (WHERE opened) / CAST(count(*) AS DOUBLE) AS open_rate, count(*) FILTER (WHERE gone) / CAST(count(*) AS DOUBLE) AS unsubscribe_rate
FROM u GROUP BY 1
"""
