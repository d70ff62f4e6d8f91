"""The intermediate tables behind the reports, each checked against its DuckDB SQL."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from giftscope.functions.calendar import to_timestamp_strict
from giftscope.plans import attribution, calendar, churn, mailings, quality, rankings, submissions
from tests.compare import assert_matches_sql

CASES = [
    (attribution.valid_coded_submissions, attribution.VALID_CODED_SUBMISSIONS_SQL),
    (attribution.labelled_submissions, attribution.LABELLED_SUBMISSIONS_SQL),
    (calendar.week_bounds, calendar.WEEK_BOUNDS_SQL),
    (calendar.month_bounds, calendar.MONTH_BOUNDS_SQL),
    (calendar.quarter_bounds, calendar.QUARTER_BOUNDS_SQL),
    (calendar.ytd_bounds, calendar.YTD_BOUNDS_SQL),
    (calendar.year_bounds, calendar.YEAR_BOUNDS_SQL),
    (calendar.fiscal_calendar, calendar.FISCAL_CALENDAR_SQL),
    (churn.active_subscribers, churn.ACTIVE_SUBSCRIBERS_SQL),
    (churn.unsubscribed_in_periods, churn.UNSUBSCRIBED_IN_PERIODS_SQL),
    (churn.neutral_in_periods, churn.NEUTRAL_IN_PERIODS_SQL),
    (churn.churned_rows, churn.CHURNED_ROWS_SQL),
    (churn.daily_churn_counts, churn.DAILY_CHURN_COUNTS_SQL),
    (mailings.sends_without_test_messages, mailings.SENDS_WITHOUT_TEST_MESSAGES_SQL),
    (quality.code_length_profile, quality.CODE_LENGTH_PROFILE_SQL),
    (rankings.label_counts, rankings.LABEL_COUNTS_SQL),
    (rankings.top_k_parent_rows, rankings.TOP_K_PARENT_ROWS_SQL),
    (submissions.submissions_in_periods, submissions.SUBMISSIONS_IN_PERIODS_SQL),
    (submissions.daily_submissions, submissions.DAILY_SUBMISSIONS_SQL),
    (attribution.form_revenue_by_query, attribution.FORM_REVENUE_SQL),
    (attribution.attribution_rows, attribution.ATTRIBUTION_TABLE_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("query, sql", CASES, ids=IDS)
def test_parts_match_sql(spark, sf_dir, duck, query, sql):
    assert_matches_sql(query(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("query, sql", CASES, ids=IDS)
def test_parts_match_sql_on_odd_rows(spark, odd_dir, duck_odd, query, sql):
    assert_matches_sql(query(spark, odd_dir), duck_odd, sql)


def test_daily_submissions_are_chronological(spark, sf_dir):
    days = [r.day for r in submissions.daily_submissions(spark, sf_dir).collect()]
    assert days == sorted(days) and len(days) == len(set(days))


def test_sql_text_runs_over_named_tables(spark, sf_dir, duck):
    query = "SELECT status, count(*) AS n FROM subscriptions GROUP BY status"
    df = attribution.form_revenue_by_query(spark, sf_dir, query, ("subscriptions",))
    assert_matches_sql(df, duck, query)


def test_strict_timestamps_parse_text_and_keep_nulls(spark):
    df = spark.createDataFrame([("2019-02-18 10:30:00",), ("2019-02-18",), (None,)], "t string")
    got = [r.ts for r in df.select(to_timestamp_strict("t").alias("ts")).collect()]
    assert got == [dt.datetime(2019, 2, 18, 10, 30), dt.datetime(2019, 2, 18), None]


def test_strict_timestamps_pass_timestamps_through(spark, sf_dir):
    subs = spark.read.parquet(f"{sf_dir}/form_submissions.parquet").select("created_at")
    differing = subs.where(~to_timestamp_strict("created_at").eqNullSafe(F.col("created_at"))).count()
    assert differing == 0


def test_strict_timestamps_fail_on_bad_text(spark):
    # Made-up malformed time text for the test.
    df = spark.createDataFrame([("2019-02-18",), ("not a time",)], "t string")
    with pytest.raises(Exception, match="not a timestamp"):
        df.select(to_timestamp_strict("t")).collect()


def test_sql_text_results_keep_their_tables_when_views_are_replaced(spark, data_root):
    from giftscope.sources import query_tables

    query = "SELECT count(*) AS n FROM subscriptions"
    small = query_tables(spark, f"{data_root}/sf0.001", query, ["subscriptions"])
    larger = query_tables(spark, f"{data_root}/sf0.01", query, ["subscriptions"])
    expected = [spark.read.parquet(f"{data_root}/{sf}/subscriptions.parquet").count() for sf in ("sf0.001", "sf0.01")]
    assert [small.first().n, larger.first().n] == expected


def test_lookups_are_measured_in_bytes(spark):
    from giftscope.operators.joins import fits_broadcast

    wide = spark.range(10).selectExpr("id", "repeat('x', 1000) AS text", "CAST(NULL AS STRING) AS none")
    assert fits_broadcast(wide, 10_480) and not fits_broadcast(wide, 10_479) and fits_broadcast(wide.limit(0), 0)


def test_a_median_reads_its_input_once(spark, tmp_path):
    from giftscope.operators.stats import exact_median

    spark.range(100).selectExpr("id % 3 AS g", "id AS v").write.parquet(f"{tmp_path}/values")
    plan = exact_median(spark.read.parquet(f"{tmp_path}/values"), ["g"], "v")._jdf.queryExecution().optimizedPlan().toString()
    assert f"{tmp_path}/values" not in plan
