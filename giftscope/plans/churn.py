"""Email-list churn.

Each subscription row is the subscription's current state.  A row churned
when it is unsubscribed (status 0, at ``unsubscribed_at``) or neutral
(status 1, at ``modified_at``); status 2 rows are active; other statuses
never count.  A churn event is a distinct (status, created_at, churned_at)
triple, so different subscribers with identical values count once; active
rows are not deduplicated.  A row counts in a period [s, e] only if it was
created by the end of e.  The rate is churned / (churned + active).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from giftscope.functions.calendar import (
    REPORT_GRAINS,
    before_end,
    within,
)
from giftscope.functions.formatting import percent, safe_ratio
from giftscope.operators.joins import append_by_name
from giftscope.operators.periods import covering_filter, daily_series, period_pair, period_table, tag_period
from giftscope.plans.common import first_coded_touch
from giftscope.schemas import SUBSCRIPTIONS
from giftscope.session import new_output_path
from giftscope.sources.sinks import write_partitioned_csv
from giftscope.sources.warehouse import read_table

DEFAULT_AS_OF = dt.date(2019, 2, 18)
DEFAULT_GRAIN = "quarter"

UNSUBSCRIBED, NEUTRAL, SUBSCRIBED = 0, 1, 2


def churn_time(status: Column | None = None) -> Column:
    """When a row left the list: unsubscribed_at for status 0, modified_at for status 1."""
    status = F.col("status") if status is None else status
    return F.when(status == UNSUBSCRIBED, F.col("unsubscribed_at")).when(status == NEUTRAL, F.col("modified_at"))


def churn_events(subscriptions: DataFrame, dedupe: bool = True) -> DataFrame:
    """(status, created_at, churned_at) of every churned row, distinct by default."""
    events = subscriptions.where(F.col("status").isin(UNSUBSCRIBED, NEUTRAL)).select(
        "status", "created_at", churn_time().alias("churned_at")
    ).where(F.col("churned_at").isNotNull())
    return events.distinct() if dedupe else events


def churn_events_in_periods(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, grain: str = DEFAULT_GRAIN) -> DataFrame:
    """The distinct churn events the churn report counts: (period, status, created_at, churned_at).

    One row per distinct triple per period, for checking a report's churned
    count event by event.
    """
    _check_grain(grain, REPORT_GRAINS + ("quarter_legacy",))
    periods = period_pair(as_of, grain)
    subs = read_table(spark, data_dir, "subscriptions")
    tagged = (
        subs.where(F.col("status").isin(UNSUBSCRIBED, NEUTRAL))
        .select("status", "created_at", churn_time().alias("churned_at"))
        .where(covering_filter(F.col("churned_at"), periods))
        .withColumn("period", tag_period(F.col("churned_at"), periods))
    )
    created_ok = None
    for name, _, e in periods:
        c = (F.col("period") == name) & before_end(F.col("created_at"), e)
        created_ok = c if created_ok is None else (created_ok | c)
    return tagged.where(created_ok).select("period", "status", "created_at", "churned_at").distinct()


def _periods_and_subscriptions(spark: SparkSession, data_dir: str, as_of, grain: str):
    _check_grain(grain, REPORT_GRAINS + ("quarter_legacy",))
    return period_pair(as_of, grain), read_table(spark, data_dir, "subscriptions")


def _churned_in_periods(subs: DataFrame, periods: list[tuple[str, Column, Column]], status: int) -> DataFrame:
    """(period, status, created_at, churned_at), one row per matching subscription row, not deduplicated."""
    churned_at = churn_time(F.lit(status))
    tagged = (
        subs.where((F.col("status") == status) & covering_filter(churned_at, periods))
        .select("status", "created_at", churned_at.alias("churned_at"))
        .withColumn("period", tag_period(F.col("churned_at"), periods))
    )
    created_ok = None
    for name, _, e in periods:
        c = (F.col("period") == name) & before_end(F.col("created_at"), e)
        created_ok = c if created_ok is None else (created_ok | c)
    return tagged.where(created_ok).select("period", "status", "created_at", "churned_at")


def active_subscribers(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, grain: str = DEFAULT_GRAIN) -> DataFrame:
    """Subscription rows active at each period's end: status 2 and created by the end, not deduplicated.

    One row per period and qualifying subscription row (a row created before
    both ends appears for both periods); counting them per period gives the
    churn report's ``active``.
    """
    periods, subs = _periods_and_subscriptions(spark, data_dir, as_of, grain)
    created_by = F.array_compact(F.array(*[F.when(before_end(F.col("created_at"), e), F.lit(name)) for name, _, e in periods]))
    return subs.where(F.col("status") == SUBSCRIBED).select(F.explode(created_by).alias("period"), *SUBSCRIPTIONS.fieldNames())


def unsubscribed_in_periods(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, grain: str = DEFAULT_GRAIN) -> DataFrame:
    """Unsubscribed rows (status 0) whose unsubscribe time falls in a period and that were created by its end."""
    periods, subs = _periods_and_subscriptions(spark, data_dir, as_of, grain)
    return _churned_in_periods(subs, periods, UNSUBSCRIBED)


def neutral_in_periods(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, grain: str = DEFAULT_GRAIN) -> DataFrame:
    """Neutral rows (status 1) whose modification time falls in a period and that were created by its end."""
    periods, subs = _periods_and_subscriptions(spark, data_dir, as_of, grain)
    return _churned_in_periods(subs, periods, NEUTRAL)


def churned_rows(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, grain: str = DEFAULT_GRAIN) -> DataFrame:
    """Unsubscribed and neutral rows of both periods appended by column name, duplicates kept.

    The per-row churn list behind ``churn_report_all_events``; its distinct
    rows are ``churn_events_in_periods``.
    """
    periods, subs = _periods_and_subscriptions(spark, data_dir, as_of, grain)
    return append_by_name(_churned_in_periods(subs, periods, UNSUBSCRIBED), _churned_in_periods(subs, periods, NEUTRAL))


def churn_summary(
    subscriptions: DataFrame,
    periods: list[tuple[str, Column, Column]],
    bound: str = "day",
    dedupe: bool = True,
) -> DataFrame:
    """Churned and active counts, rate and percentage for each of ``periods``.

    One scan of the subscriptions and one shuffle: each churned row is tagged
    with the period its churn time falls in, each active row with every
    period it was created by.  With ``dedupe``, grouping by (period, status,
    created_at, churned_at) removes repeated triples; active rows share one
    group per period, which partial aggregation collapses before the shuffle.
    Periods without rows come back with zero counts and a null rate.
    """
    spark = subscriptions.sparkSession
    status, created = F.col("status"), F.col("created_at")
    churned_at = churn_time(status)
    churn_period = None
    for name, s, e in periods:
        cond = within(churned_at, s, e, bound) & before_end(created, e, bound)
        churn_period = F.when(cond, F.lit(name)) if churn_period is None else churn_period.when(cond, F.lit(name))
    active_periods = F.array_compact(F.array(*[F.when(before_end(created, e, bound), F.lit(name)) for name, _, e in periods]))
    tagged = (
        subscriptions.where(
            (status == SUBSCRIBED)
            | ((status == UNSUBSCRIBED) & covering_filter(F.col("unsubscribed_at"), periods, bound))
            | ((status == NEUTRAL) & covering_filter(F.col("modified_at"), periods, bound))
        )
        .select(
            status,
            F.when(status != SUBSCRIBED, created).alias("created_at"),
            F.when(status != SUBSCRIBED, churned_at).alias("churned_at"),
            F.explode(F.when(status == SUBSCRIBED, active_periods).otherwise(F.array(churn_period))).alias("period"),
        )
        .where(F.col("period").isNotNull())
    )
    is_churn = F.col("status") != SUBSCRIBED
    if dedupe:
        grouped = tagged.groupBy("period", "status", "created_at", "churned_at").agg(F.count(F.lit(1)).alias("rows"))
        counts = grouped.groupBy("period").agg(
            F.count_if(is_churn).alias("churned"),
            F.sum(F.when(~is_churn, F.col("rows")).otherwise(F.lit(0))).alias("active"),
        )
    else:
        counts = tagged.groupBy("period").agg(F.count_if(is_churn).alias("churned"), F.count_if(~is_churn).alias("active"))
    churned = F.coalesce(F.col("churned"), F.lit(0)).cast("bigint")
    active = F.coalesce(F.col("active"), F.lit(0)).cast("bigint")
    rate = safe_ratio(churned, churned + active)
    return (
        period_table(spark, periods)
        .join(F.broadcast(counts), "period", "left")
        .select(
            "period",
            "start_date",
            "end_date",
            churned.alias("churned"),
            active.alias("active"),
            rate.alias("churn_rate"),
            percent(rate).alias("churn_pct"),
        )
    )


def _check_grain(grain: str, allowed=REPORT_GRAINS) -> None:
    if grain not in allowed:
        raise ValueError(f"unknown grain {grain!r}; expected one of {allowed}")


def churn_report(
    spark: SparkSession,
    data_dir: str,
    as_of=DEFAULT_AS_OF,
    grain: str = DEFAULT_GRAIN,
    bound: str = "day",
    dedupe: bool = True,
) -> DataFrame:
    """Churn in the current and previous period of ``grain`` around ``as_of``.

    Two rows (period, start_date, end_date, churned, active, churn_rate,
    churn_pct).  ``bound='midnight'`` compares timestamps with bare dates, so
    the last day counts only up to 00:00; ``dedupe=False`` counts every
    churned row instead of distinct triples.
    """
    _check_grain(grain, REPORT_GRAINS + ("quarter_legacy",))
    subs = read_table(spark, data_dir, "subscriptions")
    return churn_summary(subs, period_pair(as_of, grain), bound=bound, dedupe=dedupe)


def churn_report_all_events(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, grain: str = DEFAULT_GRAIN) -> DataFrame:
    """Churn report counting every churned row, not distinct (status, created_at, churned_at)."""
    return churn_report(spark, data_dir, as_of, grain, dedupe=False)


def churn_report_midnight_bound(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, grain: str = DEFAULT_GRAIN) -> DataFrame:
    """Churn report whose period ends admit times only up to 00:00 of the last day."""
    return churn_report(spark, data_dir, as_of, grain, bound="midnight")


def churn_report_legacy_quarter(spark: SparkSession, data_dir: str, as_of=dt.date(2019, 4, 18)) -> DataFrame:
    """Quarterly churn against the legacy previous quarter (see ``quarter_legacy``)."""
    return churn_report(spark, data_dir, as_of, "quarter_legacy")


def churn_daily(subscriptions: DataFrame, periods: list[tuple[str, Column, Column]], bound: str = "day") -> DataFrame:
    """(period, day, n): distinct churn events per period and day of churned_at."""
    churned_at = churn_time()
    tagged = (
        subscriptions.where(F.col("status").isin(UNSUBSCRIBED, NEUTRAL))
        .select("status", "created_at", churned_at.alias("churned_at"))
        .where(covering_filter(F.col("churned_at"), periods, bound))
        .withColumn("period", tag_period(F.col("churned_at"), periods, bound))
    )
    ends = {name: e for name, _, e in periods}
    created_ok = None
    for name, e in ends.items():
        c = (F.col("period") == name) & before_end(F.col("created_at"), e, bound)
        created_ok = c if created_ok is None else (created_ok | c)
    events = tagged.where(created_ok).distinct()
    return events.groupBy("period", F.to_date("churned_at").alias("day")).agg(F.count(F.lit(1)).alias("n"))


def churn_trend(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, grain: str = DEFAULT_GRAIN) -> DataFrame:
    """Daily churn events of both periods on a shared day axis.

    One row per period and day with at least one event: (period, day,
    day_of_year, n, position, day_offset).  Summing n over a period gives the
    churn report's churned count.
    """
    _check_grain(grain)
    periods = period_pair(as_of, grain)
    subs = read_table(spark, data_dir, "subscriptions")
    return daily_series(churn_daily(subs, periods), period_table(spark, periods))


def daily_counts_export(
    spark: SparkSession,
    data_dir: str,
    as_of=DEFAULT_AS_OF,
    grain: str = DEFAULT_GRAIN,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each period's daily churn counts as headerless ``day_of_year,n`` CSV.

    One folder ``period=<name>`` per period below ``output_dir`` (default: a
    fresh folder below the shared checkpoint folder), lines in date order, so
    a week spanning New Year lists December first.  Returns the written rows
    (period, day_of_year, n), read back from the files.
    """
    _check_grain(grain)
    path = output_dir or new_output_path(spark, "daily_counts_export")
    periods = period_pair(as_of, grain)
    subs = read_table(spark, data_dir, "subscriptions")
    daily = churn_daily(subs, periods).select("period", "day", F.dayofyear("day").cast("int").alias("day_of_year"), "n")
    write_partitioned_csv(daily, path, "period", ["day"], ["day_of_year", "n"])
    return spark.read.schema("day_of_year int, n bigint, period string").csv(path).select("period", "day_of_year", "n")


def daily_churn_counts(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, grain: str = DEFAULT_GRAIN) -> DataFrame:
    """(period, day_of_year, n): distinct churn events per day of year in each period; empty days are absent."""
    _check_grain(grain)
    periods = period_pair(as_of, grain)
    subs = read_table(spark, data_dir, "subscriptions")
    return churn_daily(subs, periods).select("period", F.dayofyear("day").cast("int").alias("day_of_year"), "n")


def churn_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The churn report's current-quarter figures for every calendar quarter of the data.

    A churn event belongs to the quarter of its churn time and counts when
    created before that quarter ends, i.e. before the next quarter starts.
    Active rows are counted per creation quarter and accumulated, so every
    quarter costs one small aggregate row, not a pass over the data.
    """
    subs = read_table(spark, data_dir, "subscriptions")
    return churn_history_of(subs)


def churn_history_of(subs: DataFrame) -> DataFrame:
    """Quarterly churn figures from a subscriptions DataFrame (see ``churn_history``)."""
    status = F.col("status")
    churned_at = churn_time(status)
    events = (
        subs.where(status.isin(UNSUBSCRIBED, NEUTRAL))
        .select("status", "created_at", churned_at.alias("churned_at"))
        .where(F.col("churned_at").isNotNull())
        .withColumn("quarter_start", F.trunc(F.to_date("churned_at"), "quarter"))
        .where(F.col("created_at") < F.add_months(F.col("quarter_start"), 3).cast("timestamp_ntz"))
        .distinct()
        .groupBy("quarter_start")
        .agg(F.count(F.lit(1)).alias("churned"))
    )
    created_q = (
        subs.where(status == SUBSCRIBED)
        .groupBy(F.trunc(F.to_date("created_at"), "quarter").alias("quarter_start"))
        .agg(F.count(F.lit(1)).alias("created"))
    )
    span = subs.select(
        F.min(F.to_date("created_at")).alias("lo"),
        F.greatest(F.max(F.to_date("created_at")), F.max(F.to_date(churn_time(status)))).alias("hi"),
    )
    spine = span.select(
        F.explode(F.sequence(F.trunc("lo", "quarter"), F.trunc("hi", "quarter"), F.expr("INTERVAL 3 MONTHS"))).alias("quarter_start")
    )
    running = Window.orderBy("quarter_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The spine holds one row per calendar quarter of the data, a few dozen rows.
    out = (
        spine.join(F.broadcast(created_q), "quarter_start", "left")
        .join(F.broadcast(events), "quarter_start", "left")
        .select(
            "quarter_start",
            F.last_day(F.add_months("quarter_start", 2)).alias("quarter_end"),
            F.coalesce("churned", F.lit(0)).cast("bigint").alias("churned"),
            F.sum(F.coalesce("created", F.lit(0))).over(running).cast("bigint").alias("active"),
        )
    )
    return out.withColumn("churn_rate", safe_ratio(F.col("churned"), F.col("churned") + F.col("active")))


CHANNEL = ["platform_code", "medium_code"]


def churn_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly churn of the email list per channel of the subscriber's first coded submission.

    The channel is the (platform_code, medium_code) of the contact's first
    validly coded submission; subscribers without one form the null channel,
    so every subscription row counts somewhere.  Within a channel the
    figures follow ``churn_history``: a churn event is a distinct (status,
    created_at, churned_at) triple in the quarter of its churn time, created
    before that quarter ends; ``active`` is every status 2 row created by the
    quarter's end.  A channel has a row for each quarter from its first
    quarter with a creation or counted churn event to the last such quarter
    of any channel.

    Subscriptions meet the channels in one join on contact_id (adaptive
    execution splits a hot contact's partition).  Everything after it is
    aggregated per (channel, quarter) first, so the quarter axis and the
    running totals work on a table of channels times quarters.
    """
    subs = read_table(spark, data_dir, "subscriptions").select("contact_id", "status", "created_at", churn_time().alias("churned_at"))
    rows = subs.join(first_coded_touch(spark, data_dir, CHANNEL), "contact_id", "left")
    quarter_of_churn = F.trunc(F.to_date("churned_at"), "quarter")
    churned = (
        rows.where(F.col("status").isin(UNSUBSCRIBED, NEUTRAL) & F.col("churned_at").isNotNull())
        .where(F.col("created_at") < F.add_months(quarter_of_churn, 3).cast("timestamp_ntz"))
        .select(*CHANNEL, "status", "created_at", "churned_at", quarter_of_churn.alias("quarter_start"))
        .distinct()
        .groupBy(*CHANNEL, "quarter_start")
        .agg(F.count(F.lit(1)).alias("churned"), F.lit(0).cast("bigint").alias("created"))
    )
    created = (
        rows.where(F.col("status") == SUBSCRIBED)
        .groupBy(*CHANNEL, F.trunc(F.to_date("created_at"), "quarter").alias("quarter_start"))
        .agg(F.lit(0).cast("bigint").alias("churned"), F.count(F.lit(1)).alias("created"))
    )
    per_quarter = churned.unionByName(created).groupBy(*CHANNEL, "quarter_start").agg(
        F.sum("churned").alias("churned"), F.sum("created").alias("created")
    )
    # One row per channel; the last quarter of all channels is spread over them.
    bounds = per_quarter.groupBy(*CHANNEL).agg(F.min("quarter_start").alias("lo"), F.max("quarter_start").alias("last"))
    bounds = bounds.withColumn("hi", F.max("last").over(Window.partitionBy()))
    axis = bounds.select(*CHANNEL, F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 3 MONTHS"))).alias("quarter_start"))
    g, a = axis.alias("g"), per_quarter.alias("a")
    keys = [F.col(f"g.{c}").eqNullSafe(F.col(f"a.{c}")) for c in CHANNEL] + [F.col("g.quarter_start") == F.col("a.quarter_start")]
    grid = g.join(a, keys, "left").select(
        *[F.col(f"g.{c}").alias(c) for c in CHANNEL], F.col("g.quarter_start").alias("quarter_start"),
        F.coalesce(F.col("a.churned"), F.lit(0)).alias("churned"), F.coalesce(F.col("a.created"), F.lit(0)).alias("created"),
    )
    running = Window.partitionBy(*CHANNEL).orderBy("quarter_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = grid.select(
        "quarter_start",
        F.last_day(F.add_months("quarter_start", 2)).alias("quarter_end"),
        *CHANNEL,
        F.col("churned").cast("bigint").alias("churned"),
        F.sum("created").over(running).cast("bigint").alias("active"),
    )
    return out.withColumn("churn_rate", safe_ratio(F.col("churned"), F.col("churned") + F.col("active")))


def _churn_sql(as_of: str, current: tuple[str, str], previous: tuple[str, str], bound: str, dedupe: bool) -> str:
    """DuckDB SQL for the churn report over a ``subscriptions`` view.

    Written as a two-branch union with one join per period, independently of
    the one-scan Spark plan, so that each checks the other.
    """
    if bound == "day":
        upper = "< p.end_date + INTERVAL 1 DAY"
    else:
        upper = "<= CAST(p.end_date AS TIMESTAMP)"
    union = "UNION" if dedupe else "UNION ALL"
    keys = "p.period, s.status, s.created_at" if dedupe else "p.period, s.subscription_id, s.status, s.created_at"
    return f"""
WITH params AS (SELECT DATE '{as_of}' AS d),
p AS (
  SELECT 'current' AS period, {current[0]} AS start_date, {current[1]} AS end_date FROM params
  UNION ALL
  SELECT 'previous', {previous[0]}, {previous[1]} FROM params
),
ev AS (
  SELECT {keys}, s.unsubscribed_at AS churned_at
  FROM subscriptions s JOIN p ON s.status = 0
   AND s.unsubscribed_at >= p.start_date AND s.unsubscribed_at {upper} AND s.created_at {upper}
  {union}
  SELECT {keys}, s.modified_at
  FROM subscriptions s JOIN p ON s.status = 1
   AND s.modified_at >= p.start_date AND s.modified_at {upper} AND s.created_at {upper}
),
ch AS (SELECT period, count(*) AS churned FROM ev GROUP BY period),
ac AS (
  SELECT p.period, count(s.subscription_id) AS active
  FROM p LEFT JOIN subscriptions s ON s.status = 2 AND s.created_at {upper}
  GROUP BY p.period
),
r AS (
  SELECT p.period, p.start_date, p.end_date,
         coalesce(ch.churned, 0) AS churned, coalesce(ac.active, 0) AS active
  FROM p LEFT JOIN ch USING (period) LEFT JOIN ac USING (period)
)
SELECT period, start_date, end_date, churned, active,
       CASE WHEN churned + active = 0 THEN NULL ELSE churned / (churned + active) END AS churn_rate,
       CASE WHEN churned + active = 0 THEN NULL ELSE printf('%.3f%%', 100.0 * churned / (churned + active)) END AS churn_pct
FROM r
"""


_QUARTER = (
    "CAST(date_trunc('quarter', d) AS DATE)",
    "CAST(date_trunc('quarter', d) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE)",
)
_PREVIOUS_QUARTER = (
    "CAST(date_trunc('quarter', d) - INTERVAL 3 MONTH AS DATE)",
    "CAST(date_trunc('quarter', d) - INTERVAL 1 DAY AS DATE)",
)
_LEGACY_PREVIOUS_QUARTER = (
    "CAST(date_trunc('quarter', d) - CASE WHEN month(d) <= 3 THEN INTERVAL 3 MONTH ELSE INTERVAL 15 MONTH END AS DATE)",
    "CAST(date_trunc('quarter', d) - CASE WHEN month(d) <= 3 THEN INTERVAL 0 MONTH ELSE INTERVAL 12 MONTH END - INTERVAL 1 DAY AS DATE)",
)

# Reference SQL (DuckDB) for the churn reports with their default parameters.
CHURN_REPORT_SQL = _churn_sql("2019-02-18", _QUARTER, _PREVIOUS_QUARTER, "day", True)
CHURN_REPORT_ALL_EVENTS_SQL = _churn_sql("2019-02-18", _QUARTER, _PREVIOUS_QUARTER, "day", False)
CHURN_REPORT_MIDNIGHT_BOUND_SQL = _churn_sql("2019-02-18", _QUARTER, _PREVIOUS_QUARTER, "midnight", True)
CHURN_REPORT_LEGACY_QUARTER_SQL = _churn_sql("2019-04-18", _QUARTER, _LEGACY_PREVIOUS_QUARTER, "day", True)

CHURN_TREND_SQL = """
WITH params AS (SELECT DATE '2019-02-18' AS d),
p AS (
  SELECT 'current' AS period, CAST(date_trunc('quarter', d) AS DATE) AS start_date,
         CAST(date_trunc('quarter', d) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS end_date FROM params
  UNION ALL
  SELECT 'previous', CAST(date_trunc('quarter', d) - INTERVAL 3 MONTH AS DATE),
         CAST(date_trunc('quarter', d) - INTERVAL 1 DAY AS DATE) FROM params
),
ev AS (
  SELECT p.period, s.status, s.created_at, s.unsubscribed_at AS churned_at
  FROM subscriptions s JOIN p ON s.status = 0 AND s.unsubscribed_at >= p.start_date
   AND s.unsubscribed_at < p.end_date + INTERVAL 1 DAY AND s.created_at < p.end_date + INTERVAL 1 DAY
  UNION
  SELECT p.period, s.status, s.created_at, s.modified_at
  FROM subscriptions s JOIN p ON s.status = 1 AND s.modified_at >= p.start_date
   AND s.modified_at < p.end_date + INTERVAL 1 DAY AND s.created_at < p.end_date + INTERVAL 1 DAY
),
daily AS (SELECT period, CAST(churned_at AS DATE) AS day, count(*) AS n FROM ev GROUP BY ALL)
SELECT daily.period, day, CAST(dayofyear(day) AS INTEGER) AS day_of_year, n,
       CAST(row_number() OVER (PARTITION BY daily.period ORDER BY day) - 1 AS INTEGER) AS position,
       CAST(day - p.start_date AS INTEGER) AS day_offset
FROM daily JOIN p USING (period)
"""

CHURN_EVENTS_SQL = """
WITH params AS (SELECT DATE '2019-02-18' AS d),
p AS (
  SELECT 'current' AS period, CAST(date_trunc('quarter', d) AS DATE) AS start_date,
         CAST(date_trunc('quarter', d) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS end_date FROM params
  UNION ALL
  SELECT 'previous', CAST(date_trunc('quarter', d) - INTERVAL 3 MONTH AS DATE),
         CAST(date_trunc('quarter', d) - INTERVAL 1 DAY AS DATE) FROM params
)
SELECT p.period, s.status, s.created_at, s.unsubscribed_at AS churned_at
FROM subscriptions s JOIN p ON s.status = 0 AND s.unsubscribed_at >= p.start_date
 AND s.unsubscribed_at < p.end_date + INTERVAL 1 DAY AND s.created_at < p.end_date + INTERVAL 1 DAY
UNION
SELECT p.period, s.status, s.created_at, s.modified_at
FROM subscriptions s JOIN p ON s.status = 1 AND s.modified_at >= p.start_date
 AND s.modified_at < p.end_date + INTERVAL 1 DAY AND s.created_at < p.end_date + INTERVAL 1 DAY
"""

_DEFAULT_PERIODS = """
WITH params AS (SELECT DATE '2019-02-18' AS d),
p AS (
  SELECT 'current' AS period, CAST(date_trunc('quarter', d) AS DATE) AS start_date,
         CAST(date_trunc('quarter', d) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS end_date FROM params
  UNION ALL
  SELECT 'previous', CAST(date_trunc('quarter', d) - INTERVAL 3 MONTH AS DATE),
         CAST(date_trunc('quarter', d) - INTERVAL 1 DAY AS DATE) FROM params
)"""

ACTIVE_SUBSCRIBERS_SQL = f"""{_DEFAULT_PERIODS}
SELECT p.period, s.* FROM subscriptions s JOIN p ON s.status = 2 AND s.created_at < p.end_date + INTERVAL 1 DAY
"""

UNSUBSCRIBED_IN_PERIODS_SQL = f"""{_DEFAULT_PERIODS}
SELECT p.period, s.status, s.created_at, s.unsubscribed_at AS churned_at
FROM subscriptions s JOIN p ON s.status = 0 AND s.unsubscribed_at >= p.start_date
 AND s.unsubscribed_at < p.end_date + INTERVAL 1 DAY AND s.created_at < p.end_date + INTERVAL 1 DAY
"""

NEUTRAL_IN_PERIODS_SQL = f"""{_DEFAULT_PERIODS}
SELECT p.period, s.status, s.created_at, s.modified_at AS churned_at
FROM subscriptions s JOIN p ON s.status = 1 AND s.modified_at >= p.start_date
 AND s.modified_at < p.end_date + INTERVAL 1 DAY AND s.created_at < p.end_date + INTERVAL 1 DAY
"""

CHURNED_ROWS_SQL = f"""
SELECT * FROM ({UNSUBSCRIBED_IN_PERIODS_SQL}) UNION ALL BY NAME SELECT * FROM ({NEUTRAL_IN_PERIODS_SQL})
"""

DAILY_COUNTS_EXPORT_SQL = f"""
SELECT period, day_of_year, n FROM ({CHURN_TREND_SQL})
"""

CHURN_HISTORY_SQL = """
WITH ev AS (
  SELECT status, created_at, unsubscribed_at AS churned_at FROM subscriptions WHERE status = 0 AND unsubscribed_at IS NOT NULL
  UNION
  SELECT status, created_at, modified_at FROM subscriptions WHERE status = 1 AND modified_at IS NOT NULL
),
span AS (
  SELECT CAST(date_trunc('quarter', min(created_at)) AS DATE) AS lo,
         CAST(date_trunc('quarter', greatest(max(created_at),
              (SELECT max(churned_at) FROM ev))) AS DATE) AS hi
  FROM subscriptions
),
q AS (
  SELECT CAST(x AS DATE) AS quarter_start FROM span, generate_series(lo, hi, INTERVAL 3 MONTH) t(x)
),
r AS (
  SELECT q.quarter_start,
         CAST(q.quarter_start + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS quarter_end,
         (SELECT count(*) FROM ev WHERE ev.churned_at >= q.quarter_start
            AND ev.churned_at < q.quarter_start + INTERVAL 3 MONTH
            AND ev.created_at < q.quarter_start + INTERVAL 3 MONTH) AS churned,
         (SELECT count(*) FROM subscriptions s WHERE s.status = 2
            AND s.created_at < q.quarter_start + INTERVAL 3 MONTH) AS active
  FROM q
)
SELECT quarter_start, quarter_end, churned, active,
       CASE WHEN churned + active = 0 THEN NULL ELSE churned / (churned + active) END AS churn_rate
FROM r
"""

DAILY_CHURN_COUNTS_SQL = DAILY_COUNTS_EXPORT_SQL

CHURN_BY_CHANNEL_SQL = """
WITH s AS (SELECT DISTINCT submission_id, contact_id, created_at, source_code FROM form_submissions
           WHERE source_code IS NOT NULL AND length(rtrim(source_code)) = 20),
f AS (SELECT contact_id, lower(substr(source_code, 4, 3)) AS platform_code, lower(substr(source_code, 7, 2)) AS medium_code
      FROM (SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY created_at, submission_id) AS rn FROM s) WHERE rn = 1),
r AS (SELECT sub.status, sub.created_at,
             CASE WHEN sub.status = 0 THEN sub.unsubscribed_at WHEN sub.status = 1 THEN sub.modified_at END AS churned_at,
             f.platform_code, f.medium_code
      FROM subscriptions sub LEFT JOIN f ON f.contact_id = sub.contact_id),
ev AS (SELECT DISTINCT platform_code, medium_code, status, created_at, churned_at,
              CAST(date_trunc('quarter', churned_at) AS DATE) AS quarter_start
       FROM r WHERE status IN (0, 1) AND churned_at IS NOT NULL
         AND created_at < date_trunc('quarter', churned_at) + INTERVAL 3 MONTH),
c AS (SELECT platform_code, medium_code, quarter_start, count(*) AS churned FROM ev GROUP BY ALL),
n AS (SELECT platform_code, medium_code, CAST(date_trunc('quarter', created_at) AS DATE) AS quarter_start, count(*) AS created
      FROM r WHERE status = 2 GROUP BY ALL),
a AS (SELECT platform_code, medium_code, quarter_start, sum(churned) AS churned, sum(created) AS created FROM (
        SELECT platform_code, medium_code, quarter_start, churned, 0 AS created FROM c
        UNION ALL SELECT platform_code, medium_code, quarter_start, 0, created FROM n) GROUP BY ALL),
b AS (SELECT platform_code, medium_code, min(quarter_start) AS lo FROM a GROUP BY ALL),
h AS (SELECT max(quarter_start) AS hi FROM a),
g AS (SELECT b.platform_code, b.medium_code, CAST(x AS DATE) AS quarter_start
      FROM b, h, generate_series(b.lo, h.hi, INTERVAL 3 MONTH) t(x)),
o AS (SELECT g.quarter_start, CAST(g.quarter_start + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS quarter_end,
             g.platform_code, g.medium_code, coalesce(a.churned, 0) AS churned,
             sum(coalesce(a.created, 0)) OVER (PARTITION BY g.platform_code, g.medium_code ORDER BY g.quarter_start) AS active
      FROM g LEFT JOIN a ON a.platform_code IS NOT DISTINCT FROM g.platform_code
       AND a.medium_code IS NOT DISTINCT FROM g.medium_code AND a.quarter_start = g.quarter_start)
SELECT quarter_start, quarter_end, platform_code, medium_code, CAST(churned AS BIGINT) AS churned, CAST(active AS BIGINT) AS active,
       CASE WHEN churned + active = 0 THEN NULL ELSE churned / (churned + active) END AS churn_rate
FROM o
"""
