"""Form-submission activity over time, per form and per contact.

Submissions count once per submission_id (repeated deliveries are exact
copies) and are placed by the date of created_at as stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from giftscope.functions.calendar import REPORT_GRAINS, as_date, fiscal_quarter, fiscal_year, period_bounds, to_timestamp_strict, week_start
from giftscope.functions.codes import code_field, is_valid_code
from giftscope.functions.formatting import safe_ratio
from giftscope.operators.periods import covering_filter, daily_series, period_pair, period_table, tag_period
from giftscope.operators.pieces import HOT, PIECE, ROWS_PER_PIECE, earlier_pieces, join_carry, piece_window, split_hot_keys
from giftscope.plans.common import submissions_once
from giftscope.plans.mailings import EXCLUDED_MESSAGES
from giftscope.sources.warehouse import read_table

MONEY_SUM = "decimal(29,4)"


def gifts_per_submission(spark: SparkSession, data_dir: str, with_amount: bool = False) -> DataFrame:
    """(submission_id, gifts, revenue, positive_gifts) over all contributions with a submission id.

    Aggregated before any join, so a submission with many gifts is one row.
    ``with_amount`` leaves out gifts without an amount.
    """
    return (
        read_table(spark, data_dir, "contributions")
        .where(F.col("submission_id").isNotNull() & (F.col("amount").isNotNull() | F.lit(not with_amount)))
        .groupBy("submission_id")
        .agg(
            F.count(F.lit(1)).alias("gifts"),
            F.sum("amount").alias("revenue"),
            F.count_if(F.col("amount") > 0).alias("positive_gifts"),
        )
    )


def weekly_kpis(spark: SparkSession, data_dir: str, excluded=EXCLUDED_MESSAGES) -> DataFrame:
    """Weekly submissions, new contacts, coded submissions, gifts, revenue and emails sent.

    Weeks run Monday to Sunday and are named by their Monday.  Every week
    from the first to the last with activity is listed, zeros included, with
    the change against the week before and the week 52 weeks (364 days)
    earlier; the week table has one row per calendar week, so its windows are
    small.
    """
    subs = submissions_once(spark, data_dir, "created_at", "is_new_contact", "source_code")
    per_sub = subs.join(gifts_per_submission(spark, data_dir), "submission_id", "left")
    sub_weeks = per_sub.groupBy(week_start(F.to_date("created_at")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("submissions"),
        F.count_if(F.col("is_new_contact")).alias("new_contacts"),
        F.count_if(is_valid_code("source_code")).alias("coded"),
        F.sum(F.coalesce("gifts", F.lit(0))).alias("gifts"),
        F.sum("revenue").alias("revenue"),
    )
    dist = read_table(spark, data_dir, "email_distributions")
    keep = F.col("message_id").isNull() | ~F.col("message_id").isin(*excluded)
    email_weeks = (
        dist.where(keep & F.col("sent_at").isNotNull())
        .groupBy(week_start(F.to_date("sent_at")).alias("week_start"))
        .agg(F.count(F.lit(1)).alias("emails"))
    )
    weeks = sub_weeks.select("week_start").unionByName(email_weeks.select("week_start"))
    spine = weeks.agg(F.min("week_start").alias("lo"), F.max("week_start").alias("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 7 DAYS"))).alias("week_start")
    )
    w = Window.orderBy("week_start")
    joined = (
        spine.join(sub_weeks, "week_start", "left")
        .join(email_weeks, "week_start", "left")
        .select(
            "week_start",
            F.coalesce("submissions", F.lit(0)).cast("bigint").alias("submissions"),
            F.coalesce("new_contacts", F.lit(0)).cast("bigint").alias("new_contacts"),
            F.coalesce("coded", F.lit(0)).cast("bigint").alias("coded"),
            F.coalesce("gifts", F.lit(0)).cast("bigint").alias("gifts"),
            F.coalesce(F.col("revenue"), F.lit(0)).cast(MONEY_SUM).alias("revenue"),
            F.coalesce("emails", F.lit(0)).cast("bigint").alias("emails"),
        )
    )

    def change(offset: int):
        prev = F.lag("submissions", offset).over(w)
        return F.when(prev > 0, (F.col("submissions") - prev).cast("double") / prev.cast("double"))

    return joined.select("*", change(1).alias("wow_change"), change(52).alias("yoy_change"))


def weekly_series_vs_last_year(spark: SparkSession, data_dir: str, as_of=dt.date(2019, 11, 15)) -> DataFrame:
    """Weekly submissions through the calendar quarter of ``as_of`` against the same weeks last year.

    Blocks are 7-day runs from the quarter's first day (the last may be
    shorter); last year's block is the same block 364 days earlier.  Only the
    two date ranges are read from the table.
    """
    p = period_bounds(as_date(as_of), "quarter")
    qs, qe = p.start, p.end
    shift = 364
    this_range = (F.col("created_at") >= qs.cast("timestamp_ntz")) & (F.col("created_at") < F.date_add(qe, 1).cast("timestamp_ntz"))
    last_range = (F.col("created_at") >= F.date_sub(qs, shift).cast("timestamp_ntz")) & (
        F.col("created_at") < F.date_sub(qe, shift - 1).cast("timestamp_ntz")
    )
    subs = submissions_once(spark, data_dir, "created_at", where=this_range | last_range)
    day = F.to_date("created_at")
    counted = (
        subs.select(
            F.when(this_range, F.floor(F.datediff(day, qs) / 7)).otherwise(F.floor(F.datediff(F.date_add(day, shift), qs) / 7)).cast("int").alias("week_index"),
            this_range.alias("this_year"),
        )
        .groupBy("week_index")
        .agg(F.count_if(F.col("this_year")).alias("this_year"), F.count_if(~F.col("this_year")).alias("last_year"))
    )
    n_blocks = F.floor(F.datediff(qe, qs) / 7).cast("int")
    spine = (
        spark.range(1)
        .select(F.explode(F.sequence(F.lit(0), n_blocks)).alias("week_index"))
        .select(
            "week_index",
            F.date_add(qs, F.col("week_index") * 7).alias("block_start"),
            F.least(F.date_add(qs, F.col("week_index") * 7 + 6), qe).alias("block_end"),
        )
    )
    out = spine.join(F.broadcast(counted), "week_index", "left").select(
        "week_index",
        "block_start",
        "block_end",
        F.coalesce("this_year", F.lit(0)).cast("bigint").alias("this_year"),
        F.coalesce("last_year", F.lit(0)).cast("bigint").alias("last_year"),
    )
    # At most 14 blocks per quarter, so one window over all of them is small.
    return out.withColumn("last_year_avg", F.avg(F.col("last_year").cast("double")).over(Window.partitionBy(F.lit(1))))


def submissions_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submission counts by day of week (1 Monday to 7 Sunday) and hour, with each cell's share."""
    subs = submissions_once(spark, data_dir, "created_at")
    cells = subs.groupBy(
        (F.weekday("created_at") + 1).cast("int").alias("day_of_week"), F.hour("created_at").cast("int").alias("hour")
    ).agg(F.count(F.lit(1)).alias("n"))
    # At most 168 cells, so the total is a window over one small partition.
    return cells.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy(F.lit(1))))


def new_contacts_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct new contacts per fiscal quarter, platform and medium of validly coded submissions."""
    subs = submissions_once(spark, data_dir, "contact_id", "created_at", "is_new_contact", "source_code", valid_only=True).where(
        F.col("is_new_contact")
    )
    day = F.to_date("created_at")
    return subs.groupBy(
        fiscal_year(day).alias("fiscal_year"),
        fiscal_quarter(day).alias("fiscal_quarter"),
        code_field("source_code", "platform").alias("platform_code"),
        code_field("source_code", "medium").alias("medium_code"),
    ).agg(F.count_distinct("contact_id").alias("new_contacts"))


def contact_sessions(spark: SparkSession, data_dir: str, gap: str = "30 minutes", rows_per_piece: int = ROWS_PER_PIECE) -> DataFrame:
    """Each contact's submissions grouped into sessions split by ``gap`` or more of inactivity.

    A submission at least ``gap`` after the contact's previous one opens a
    new session; ``session_index`` counts sessions from 1 in time order
    (ties broken by submission id).  Rows are numbered in one pass of a
    window per contact, and sessions are then plain aggregates.

    A contact with more than ``rows_per_piece`` submissions is cut into
    pieces (see ``giftscope.operators.pieces``), each windowed by its own
    task.  A one-row-per-piece summary (first and last time, sessions opened
    inside) tells each piece whether its first row opens a session and how
    many sessions the earlier pieces opened.
    """
    subs = submissions_once(spark, data_dir, "contact_id", "created_at")
    rows, any_hot = split_hot_keys(subs, "contact_id", ["created_at", "submission_id"], rows_per_piece)
    gap_len = F.expr(f"INTERVAL {gap}")
    order = ("created_at", "submission_id")
    prev = F.lag("created_at").over(Window.partitionBy("contact_id", PIECE).orderBy(*order))
    rows = rows.withColumn("__prev", prev)
    opens = F.col("__prev").isNotNull() & (F.col("created_at") >= F.col("__prev") + gap_len)
    # Sessions opened inside the piece up to this row, not counting its first row.
    rows = rows.withColumn("__inside", F.sum(opens.cast("int")).over(piece_window("contact_id", *order)))
    index = F.lit(1) + F.col("__inside")
    if any_hot:
        summary = (
            rows.where(F.col(HOT))
            .groupBy("contact_id", PIECE)
            .agg(F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"), F.max("__inside").alias("inside"))
        )
        by_piece = Window.partitionBy("contact_id").orderBy(PIECE)
        prev_last = F.lag("last_at").over(by_piece)
        summary = summary.withColumn(
            "first_opens", (prev_last.isNull() | (F.col("first_at") >= prev_last + gap_len)).cast("int")
        )
        carry = earlier_pieces(
            summary, "contact_id", {"opened_before": lambda before: F.sum(F.col("inside") + F.col("first_opens")).over(before)}
        ).join(summary.select("contact_id", PIECE, "first_opens"), ["contact_id", PIECE])
        rows = join_carry(rows, carry, "contact_id")
        index = F.when(
            F.col(HOT), F.coalesce(F.col("opened_before"), F.lit(0)) + F.col("first_opens") + F.col("__inside")
        ).otherwise(index)
    # Without hot contacts every session lies in one piece, so grouping by
    # the piece as well needs no new shuffle; otherwise one map-side-combined
    # aggregate also merges sessions that straddle pieces.
    keys = ["contact_id", index.cast("int").alias("session_index")]
    if not any_hot:
        keys.insert(1, PIECE)
    sessions = rows.groupBy(*keys).agg(
        F.min("created_at").alias("session_start"), F.max("created_at").alias("session_end"), F.count(F.lit(1)).alias("submissions")
    )
    return sessions.select("contact_id", "session_index", "session_start", "session_end", "submissions")


def form_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per form: submissions, distinct contacts, new contacts, first and last submission, and rank by volume."""
    subs = submissions_once(spark, data_dir, "form_id", "contact_id", "created_at", "is_new_contact")
    per_form = subs.groupBy("form_id").agg(
        F.count(F.lit(1)).alias("submissions"),
        F.count_distinct("contact_id").alias("contacts"),
        F.count_if(F.col("is_new_contact")).alias("new_contacts"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )
    # One row per form: the ranking window sees a small table.
    w = Window.orderBy(F.col("submissions").desc(), F.col("form_id").asc())
    return per_form.withColumn("rank", F.row_number().over(w).cast("int"))


def rolling_form_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily submissions per form, the form's trailing seven-day total and its share of the day.

    Windows run over daily counts (one row per form and day), never over
    individual submissions.
    """
    subs = submissions_once(spark, data_dir, "form_id", "created_at")
    daily = subs.groupBy("form_id", F.to_date("created_at").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    epoch_day = F.datediff(F.col("day"), F.lit("1970-01-01").cast("date"))
    trailing = Window.partitionBy("form_id").orderBy(epoch_day).rangeBetween(-6, 0)
    same_day = Window.partitionBy("day")
    return daily.select(
        "form_id",
        "day",
        "n",
        F.sum("n").over(trailing).cast("bigint").alias("trailing_7d"),
        (F.col("n") / F.sum("n").over(same_day)).alias("share_of_day"),
    )


def submissions_in_periods(spark: SparkSession, data_dir: str, as_of=dt.date(2019, 2, 18), grain: str = "quarter") -> DataFrame:
    """Submissions (once each) of the current and previous period, tagged by whole days; the rest are dropped.

    The literal range of both periods reaches the Parquet scan as a pushed
    filter before the tagging.
    """
    if grain not in REPORT_GRAINS:
        raise ValueError(f"unknown grain {grain!r}; expected one of {REPORT_GRAINS}")
    periods = period_pair(as_of, grain)
    subs = read_table(spark, data_dir, "form_submissions").where(covering_filter(F.col("created_at"), periods))
    once = subs.select("submission_id", "contact_id", "form_id", "created_at").dropDuplicates(["submission_id"])
    return once.select(tag_period(F.col("created_at"), periods).alias("period"), "submission_id", "contact_id", "form_id", "created_at")


def daily_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """(day, submissions, new_contacts): submissions per calendar date, the time of day dropped, oldest first."""
    subs = submissions_once(spark, data_dir, "created_at", "is_new_contact")
    daily = subs.groupBy(F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("submissions"), F.count_if(F.col("is_new_contact")).alias("new_contacts")
    )
    return daily.orderBy("day")


def submission_period_comparison(spark: SparkSession, data_dir: str, as_of=dt.date(2019, 2, 18), grain: str = "quarter") -> DataFrame:
    """Daily submission counts of the current and previous period on a shared day axis."""
    return compare_periods(submissions_in_periods(spark, data_dir, as_of, grain), "created_at", as_of, grain)


def dated_table_comparison(
    spark: SparkSession, data_dir: str, table: str = "email_distributions", time: str = "sent_at", as_of=dt.date(2019, 2, 18), grain: str = "quarter",
) -> DataFrame:
    """Daily row counts of any warehouse table in the current and previous period, by the named date or time column."""
    return compare_periods(read_table(spark, data_dir, table), time, as_of, grain)


def compare_periods(rows: DataFrame, time: str, as_of, grain: str = "quarter") -> DataFrame:
    """Daily row counts of the current and previous period on a shared day axis.

    Every row with a time counts, equal rows too.  A text column is read as
    times, and text that is no time makes the job fail.  The date ranges of
    other columns reach the scan.
    """
    if grain not in REPORT_GRAINS:
        raise ValueError(f"unknown grain {grain!r}; expected one of {REPORT_GRAINS}")
    periods = period_pair(as_of, grain)
    if dict(rows.dtypes)[time] != "string":
        rows = rows.where(covering_filter(F.col(time), periods))
    at = rows.select(to_timestamp_strict(time).alias("at"))
    daily = at.groupBy(tag_period(F.col("at"), periods).alias("period"), F.to_date("at").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    return daily_series(daily.where(F.col("period").isNotNull()), period_table(rows.sparkSession, periods))


_S = "(SELECT DISTINCT submission_id, contact_id, form_id, created_at, is_new_contact, distribution_id, source_code FROM form_submissions)"

# Reference SQL (DuckDB) with default parameters.
WEEKLY_KPIS_SQL = f"""
WITH s AS {_S},
g AS (SELECT submission_id, count(*) AS gifts, sum(amount) AS revenue FROM contributions
      WHERE submission_id IS NOT NULL GROUP BY 1),
sw AS (
  SELECT CAST(date_trunc('week', s.created_at) AS DATE) AS week_start, count(*) AS submissions,
         count(*) FILTER (WHERE is_new_contact) AS new_contacts,
         count(*) FILTER (WHERE source_code IS NOT NULL AND length(rtrim(source_code)) = 20) AS coded,
         coalesce(sum(g.gifts), 0) AS gifts, sum(g.revenue) AS revenue
  FROM s LEFT JOIN g USING (submission_id) GROUP BY 1
),
ew AS (
  SELECT CAST(date_trunc('week', sent_at) AS DATE) AS week_start, count(*) AS emails FROM email_distributions
  WHERE sent_at IS NOT NULL AND (message_id IS NULL OR message_id NOT IN (884, 885)) GROUP BY 1
),
b AS (SELECT min(week_start) AS lo, max(week_start) AS hi FROM (SELECT week_start FROM sw UNION ALL SELECT week_start FROM ew)),
sp AS (SELECT CAST(x AS DATE) AS week_start FROM b, generate_series(lo, hi, INTERVAL 7 DAY) t(x)),
r AS (
  SELECT sp.week_start, coalesce(sw.submissions, 0) AS submissions, coalesce(sw.new_contacts, 0) AS new_contacts,
         coalesce(sw.coded, 0) AS coded, coalesce(sw.gifts, 0) AS gifts,
         CAST(coalesce(sw.revenue, 0) AS DECIMAL(29,4)) AS revenue, coalesce(ew.emails, 0) AS emails
  FROM sp LEFT JOIN sw USING (week_start) LEFT JOIN ew USING (week_start)
)
SELECT r.*,
  CASE WHEN p1.submissions > 0 THEN (r.submissions - p1.submissions) / p1.submissions END AS wow_change,
  CASE WHEN p52.submissions > 0 THEN (r.submissions - p52.submissions) / p52.submissions END AS yoy_change
FROM r LEFT JOIN r p1 ON p1.week_start = r.week_start - 7 LEFT JOIN r p52 ON p52.week_start = r.week_start - 364
"""

WEEKLY_SERIES_VS_LAST_YEAR_SQL = f"""
WITH q AS (SELECT CAST(date_trunc('quarter', DATE '2019-11-15') AS DATE) AS qs,
                  CAST(date_trunc('quarter', DATE '2019-11-15') + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS qe),
b AS (SELECT CAST(i AS INTEGER) AS week_index, qs + CAST(7 * i AS INTEGER) AS block_start,
             least(qs + CAST(7 * i + 6 AS INTEGER), qe) AS block_end
      FROM q, range(0, 14) t(i) WHERE qs + CAST(7 * i AS INTEGER) <= qe),
s AS (SELECT DISTINCT submission_id, CAST(created_at AS DATE) AS d FROM form_submissions),
r AS (
  SELECT week_index, block_start, block_end,
         (SELECT count(*) FROM s WHERE s.d BETWEEN b.block_start AND b.block_end) AS this_year,
         (SELECT count(*) FROM s WHERE s.d BETWEEN b.block_start - 364 AND b.block_end - 364) AS last_year
  FROM b
)
SELECT *, avg(last_year) OVER () AS last_year_avg FROM r
"""

SUBMISSIONS_BY_WEEKDAY_HOUR_SQL = f"""
WITH s AS {_S}
SELECT CAST(isodow(created_at) AS INTEGER) AS day_of_week, CAST(hour(created_at) AS INTEGER) AS hour, count(*) AS n,
       count(*) / sum(count(*)) OVER () AS share
FROM s GROUP BY 1, 2
"""

NEW_CONTACTS_BY_CHANNEL_SQL = f"""
WITH s AS {_S}
SELECT CAST(year(created_at + INTERVAL 3 MONTH) AS INTEGER) AS fiscal_year,
       'Q' || CAST(quarter(created_at + INTERVAL 3 MONTH) AS VARCHAR) AS fiscal_quarter,
       lower(substr(source_code, 4, 3)) AS platform_code, lower(substr(source_code, 7, 2)) AS medium_code,
       count(DISTINCT contact_id) AS new_contacts
FROM s WHERE is_new_contact AND source_code IS NOT NULL AND length(rtrim(source_code)) = 20
GROUP BY 1, 2, 3, 4
"""

CONTACT_SESSIONS_SQL = f"""
WITH s AS {_S},
o AS (SELECT contact_id, submission_id, created_at,
             lag(created_at) OVER (PARTITION BY contact_id ORDER BY created_at, submission_id) AS prev FROM s),
f AS (SELECT *, sum(CASE WHEN prev IS NULL OR created_at - prev >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                 OVER (PARTITION BY contact_id ORDER BY created_at, submission_id ROWS UNBOUNDED PRECEDING) AS session_index
      FROM o)
SELECT contact_id, CAST(session_index AS INTEGER) AS session_index, min(created_at) AS session_start,
       max(created_at) AS session_end, count(*) AS submissions
FROM f GROUP BY 1, 2
"""

FORM_ACTIVITY_SQL = f"""
WITH s AS {_S}
SELECT form_id, count(*) AS submissions, count(DISTINCT contact_id) AS contacts,
       count(*) FILTER (WHERE is_new_contact) AS new_contacts, min(created_at) AS first_at, max(created_at) AS last_at,
       CAST(row_number() OVER (ORDER BY count(*) DESC, form_id) AS INTEGER) AS rank
FROM s GROUP BY form_id
"""

ROLLING_FORM_ACTIVITY_SQL = f"""
WITH s AS {_S},
d AS (SELECT form_id, CAST(created_at AS DATE) AS day, count(*) AS n FROM s GROUP BY 1, 2)
SELECT form_id, day, n,
       CAST(sum(n) OVER (PARTITION BY form_id ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS BIGINT) AS trailing_7d,
       n / sum(n) OVER (PARTITION BY day) AS share_of_day
FROM d
"""

SUBMISSION_PERIOD_COMPARISON_SQL = f"""
WITH params AS (SELECT DATE '2019-02-18' AS d),
p AS (
  SELECT 'current' AS period, CAST(date_trunc('quarter', d) AS DATE) AS start_date,
         CAST(date_trunc('quarter', d) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS end_date FROM params
  UNION ALL
  SELECT 'previous', CAST(date_trunc('quarter', d) - INTERVAL 3 MONTH AS DATE),
         CAST(date_trunc('quarter', d) - INTERVAL 1 DAY AS DATE) FROM params
),
s AS {_S},
daily AS (
  SELECT p.period, CAST(s.created_at AS DATE) AS day, count(*) AS n
  FROM s JOIN p ON s.created_at >= p.start_date AND s.created_at < p.end_date + INTERVAL 1 DAY GROUP BY 1, 2
)
SELECT daily.period, day, CAST(dayofyear(day) AS INTEGER) AS day_of_year, n,
       CAST(row_number() OVER (PARTITION BY daily.period ORDER BY day) - 1 AS INTEGER) AS position,
       CAST(day - p.start_date AS INTEGER) AS day_offset
FROM daily JOIN p USING (period)
"""

DATED_TABLE_COMPARISON_SQL = """
WITH p(period, start_date, end_date) AS (
  VALUES ('current', DATE '2019-01-01', DATE '2019-03-31'), ('previous', DATE '2018-10-01', DATE '2018-12-31')
),
daily AS (
  SELECT p.period, CAST(sent_at AS DATE) AS day, count(*) AS n
  FROM email_distributions JOIN p ON CAST(sent_at AS DATE) BETWEEN p.start_date AND p.end_date GROUP BY 1, 2
)
SELECT daily.period, day, CAST(dayofyear(day) AS INTEGER) AS day_of_year, n,
       CAST(row_number() OVER (PARTITION BY daily.period ORDER BY day) - 1 AS INTEGER) AS position,
       CAST(day - p.start_date AS INTEGER) AS day_offset
FROM daily JOIN p USING (period)
"""

SUBMISSIONS_IN_PERIODS_SQL = f"""
WITH params AS (SELECT DATE '2019-02-18' AS d),
p AS (
  SELECT 'current' AS period, CAST(date_trunc('quarter', d) AS DATE) AS start_date,
         CAST(date_trunc('quarter', d) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS end_date FROM params
  UNION ALL
  SELECT 'previous', CAST(date_trunc('quarter', d) - INTERVAL 3 MONTH AS DATE),
         CAST(date_trunc('quarter', d) - INTERVAL 1 DAY AS DATE) FROM params
),
s AS {_S}
SELECT p.period, s.submission_id, s.contact_id, s.form_id, s.created_at
FROM s JOIN p ON s.created_at >= p.start_date AND s.created_at < p.end_date + INTERVAL 1 DAY
"""

DAILY_SUBMISSIONS_SQL = f"""
WITH s AS {_S}
SELECT CAST(created_at AS DATE) AS day, count(*) AS submissions, count(*) FILTER (WHERE is_new_contact) AS new_contacts
FROM s GROUP BY 1
"""
