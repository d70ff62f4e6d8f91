import datetime as dt

import pytest
from pyspark.sql import functions as F

from giftscope.plans import churn
from giftscope.schemas import SUBSCRIPTIONS
from tests.compare import assert_matches_sql, assert_rows_equal

T = dt.datetime


@pytest.mark.parametrize(
    "query, sql",
    [
        (churn.churn_report, churn.CHURN_REPORT_SQL),
        (churn.churn_report_all_events, churn.CHURN_REPORT_ALL_EVENTS_SQL),
        (churn.churn_report_midnight_bound, churn.CHURN_REPORT_MIDNIGHT_BOUND_SQL),
        (churn.churn_report_legacy_quarter, churn.CHURN_REPORT_LEGACY_QUARTER_SQL),
        (churn.churn_trend, churn.CHURN_TREND_SQL),
        (churn.churn_history, churn.CHURN_HISTORY_SQL),
        (churn.churn_events_in_periods, churn.CHURN_EVENTS_SQL),
        (churn.churn_by_channel, churn.CHURN_BY_CHANNEL_SQL),
    ],
)
def test_churn_queries_match_sql(spark, sf_dir, duck, query, sql):
    assert_matches_sql(query(spark, sf_dir), duck, sql)


@pytest.mark.parametrize(
    "query, sql",
    [
        (churn.churn_report, churn.CHURN_REPORT_SQL),
        (churn.churn_history, churn.CHURN_HISTORY_SQL),
        (churn.churn_by_channel, churn.CHURN_BY_CHANNEL_SQL),
    ],
)
def test_churn_queries_on_odd_rows(spark, odd_dir, duck_odd, query, sql):
    assert_matches_sql(query(spark, odd_dir), duck_odd, sql)


def _subs(spark):
    # Hand-built subscriptions around the week of 2019-04-15 to 2019-04-21.
    rows = [
        (1, 1, None, 2, T(2019, 1, 1), None, None),
        (2, 2, None, 2, T(2019, 4, 16, 9), None, None),
        (3, 3, None, 2, T(2019, 4, 21, 10), None, None),
        (4, 4, None, 0, T(2019, 1, 1), T(2019, 4, 15, 8), None),
        (5, 5, None, 0, T(2019, 1, 1), T(2019, 4, 15, 8), None),
        (6, 6, None, 1, T(2019, 1, 1), None, T(2019, 4, 15, 8)),
        (7, 7, None, 0, T(2019, 2, 1), T(2019, 4, 18, 12), None),
        (8, 8, None, 0, T(2019, 2, 1), T(2019, 4, 21, 15), None),
        (9, 9, None, 0, T(2019, 2, 1), T(2019, 4, 9, 7), T(2019, 4, 16)),
        (10, 10, None, 0, T(2019, 2, 1), None, T(2019, 4, 16)),
        (11, 11, None, 1, T(2019, 5, 1), None, T(2019, 4, 17)),
        (12, 12, None, 3, T(2019, 1, 1), None, T(2019, 4, 17)),
        (13, 13, None, None, T(2019, 1, 1), T(2019, 4, 17), T(2019, 4, 17)),
    ]
    return spark.createDataFrame(rows, SUBSCRIPTIONS)


def _summary(df):
    return [(r.period, r.churned, r.active, r.churn_pct) for r in df.collect()]


def test_week_edge_cases(spark):
    subs = _subs(spark)
    periods = churn.period_pair("2019-04-18", "week")
    got = _summary(churn.churn_summary(subs, periods))
    assert_rows_equal(got, [("current", 4, 3, "57.143%"), ("previous", 1, 1, "50.000%")])
    got = _summary(churn.churn_summary(subs, periods, bound="midnight"))
    assert_rows_equal(got, [("current", 3, 2, "60.000%"), ("previous", 1, 1, "50.000%")])
    got = _summary(churn.churn_summary(subs, periods, dedupe=False))
    assert_rows_equal(got, [("current", 5, 3, "62.500%"), ("previous", 1, 1, "50.000%")])


def test_daily_series_positions(spark):
    from giftscope.operators.periods import daily_series, period_table

    periods = churn.period_pair("2019-04-18", "week")
    daily = daily_series(churn.churn_daily(_subs(spark), periods), period_table(spark, periods))
    got = [(r.period, r.day_of_year, r.n, r.position, r.day_offset) for r in daily.collect()]
    assert_rows_equal(got, [("current", 105, 2, 0, 0), ("current", 108, 1, 1, 3), ("current", 111, 1, 2, 6), ("previous", 99, 1, 0, 1)])


def test_empty_table_gives_zero_counts_and_null_rate(spark):
    empty = spark.createDataFrame([], SUBSCRIPTIONS)
    got = [(r.period, r.churned, r.active, r.churn_rate, r.churn_pct) for r in churn.churn_summary(empty, churn.period_pair("2019-04-18", "week")).collect()]
    assert_rows_equal(got, [("current", 0, 0, None, None), ("previous", 0, 0, None, None)])


def test_percent_ties_to_even(spark):
    from giftscope.functions.formatting import percent

    got = spark.range(1).select(percent(F.lit(1.0) / F.lit(64.0)).alias("p")).first().p
    assert got == "1.562%"


def test_history_equals_current_quarter_report(spark, sf_dir):
    hist = {r.quarter_start: (r.churned, r.active) for r in churn.churn_history(spark, sf_dir).collect()}
    for as_of in ["2017-05-02", "2019-02-18", "2020-08-31"]:
        cur = churn.churn_report(spark, sf_dir, as_of=as_of).where("period = 'current'").first()
        assert hist[cur.start_date] == (cur.churned, cur.active)


def test_daily_counts_export_writes_ordered_headerless_csv(spark, sf_dir, tmp_path):
    out = str(tmp_path / "export")
    rows = churn.daily_counts_export(spark, sf_dir, as_of="2020-01-01", grain="week", output_dir=out)
    trend = churn.churn_trend(spark, sf_dir, as_of="2020-01-01", grain="week")
    assert_rows_equal([tuple(r) for r in rows.collect()], [(r.period, r.day_of_year, r.n) for r in trend.collect()])
    import glob

    lines = []
    for part in sorted(glob.glob(f"{out}/period=current/part-*.csv")):
        lines += open(part).read().splitlines()
    days = [int(line.split(",")[0]) for line in lines]
    expected = [r.day_of_year for r in trend.where("period = 'current'").orderBy("day").collect()]
    assert days == expected


def test_churn_events_add_up_to_the_report(spark, sf_dir):
    events = {r.period: r["count"] for r in churn.churn_events_in_periods(spark, sf_dir).groupBy("period").count().collect()}
    report = {r.period: r.churned for r in churn.churn_report(spark, sf_dir).collect()}
    assert events == report


def test_first_coded_touch_with_a_hot_contact(spark, tmp_path):
    from giftscope.plans.common import first_coded_touch
    from giftscope.schemas import FORM_SUBMISSIONS

    # Made-up tracking codes: 20 characters, platform in 4-6, medium in 7-8.
    def code(platform, medium):
        return f"abc{platform}{medium}" + "x" * 12

    rows = []
    # Contact 1 holds most rows; its earliest valid submission ties on time with a larger id.
    for i in range(300):
        rows.append((1000 + i, 1, 1, T(2020, 1, 2) + dt.timedelta(minutes=i), False, None, code("web", "em"), T(2020, 1, 3)))
    rows.append((999, 1, 1, T(2020, 1, 2), False, None, code("fbk", "ad"), T(2020, 1, 3)))
    rows.append((5, 1, 1, T(2019, 12, 1), False, None, "short", T(2020, 1, 3)))
    rows.append((6, 1, 1, T(2019, 12, 2), False, None, None, T(2020, 1, 3)))
    # Contact 2: a repeated delivery and trailing blanks on a valid code.
    rows += [(7, 2, 1, T(2020, 3, 1), True, None, code("SMS", "Tx") + "  ", T(2020, 3, 2))] * 2
    # Contact 3 has no valid code at all.
    rows.append((8, 3, 1, T(2020, 3, 1), True, None, "x" * 19, T(2020, 3, 2)))
    path = str(tmp_path / "form_submissions.parquet")
    spark.createDataFrame(rows, FORM_SUBMISSIONS).write.parquet(path)
    got = sorted(tuple(r) for r in first_coded_touch(spark, str(tmp_path), ["platform_code", "medium_code"]).collect())
    assert got == [(1, "fbk", "ad"), (2, "sms", "tx")]


def test_churn_by_channel_on_built_rows(spark, tmp_path):
    from giftscope.schemas import FORM_SUBMISSIONS

    # Made-up 20-character tracking codes: platform in 4-6, medium in 7-8.
    web = "abcwebem" + "x" * 12
    subs = [(1, 1, 1, T(2019, 1, 5), True, None, web, T(2019, 1, 5))]
    subscriptions = [
        (1, 1, None, 2, T(2019, 1, 10), None, None),  # web/em, active from Q1 2019
        (2, 1, None, 0, T(2019, 1, 11), T(2019, 5, 1), None),  # web/em, churned in Q2
        (3, 2, None, 0, T(2019, 2, 1), T(2019, 5, 1), None),  # no coded submission: null channel
        (4, 2, None, 0, T(2019, 2, 1), T(2019, 5, 1), None),  # same triple again: one event
        (5, 2, None, 2, T(2019, 4, 2), None, None),  # null channel, active from Q2
        (6, 2, None, 1, T(2019, 8, 1), None, T(2019, 6, 30)),  # created after its churn quarter ends
    ]
    spark.createDataFrame(subs, FORM_SUBMISSIONS).write.parquet(str(tmp_path / "form_submissions.parquet"))
    spark.createDataFrame(subscriptions, SUBSCRIPTIONS).write.parquet(str(tmp_path / "subscriptions.parquet"))
    got = sorted(
        ((r.platform_code or "", r.medium_code or "", str(r.quarter_start), r.churned, r.active) for r in churn.churn_by_channel(spark, str(tmp_path)).collect())
    )
    # The null channel starts in Q2: its Q1 rows are churned ones, which count only where they churn.
    assert got == [
        ("", "", "2019-04-01", 1, 1),
        ("web", "em", "2019-01-01", 0, 1),
        ("web", "em", "2019-04-01", 1, 1),
    ]
