"""The physical plans the reports are meant to have."""

import pytest

from giftscope.plans import (
    approx,
    attribution,
    calendar,
    churn,
    conversion,
    mailings,
    profiles,
    quality,
    rankings,
    revenue,
    submissions,
    subscribers,
)


def _plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


LAZY_REPORTS = [
    churn.churn_report, churn.churn_trend, churn.churn_history,
    attribution.attribution_rows, attribution.decode_source_code, attribution.merge_left, attribution.unknown_codes,
    rankings.top_k_all_dimensions, rankings.top_k_drilldown, rankings.platform_value_counts,
    mailings.message_funnel, mailings.send_response_lag, mailings.email_send_stats,
    revenue.revenue_summary, revenue.revenue_by_dimension, revenue.donor_retention, revenue.code_gift_usage,
    submissions.weekly_kpis, submissions.contact_sessions, submissions.rolling_form_activity,
    conversion.last_touch_before_gift, conversion.first_touch_attribution, quality.referential_integrity,
    subscribers.list_size_daily, subscribers.subscriber_cohort_retention, subscribers.duplicate_subscriptions,
    profiles.contact_activity_profile, calendar.period_bounds_table, approx.approx_gift_quantiles_by_platform,
]


@pytest.mark.parametrize("report", LAZY_REPORTS, ids=[r.__name__ for r in LAZY_REPORTS])
def test_no_python_udf_in_plan(spark, sf_dir, report):
    plan = _plan(report(spark, sf_dir))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert marker not in plan, marker


def test_churn_bounds_reach_the_scan(spark, sf_dir):
    plan = _plan(churn.churn_report(spark, sf_dir))
    assert "GreaterThanOrEqual(unsubscribed_at,2019-01-01T00:00)" in plan
    assert "LessThan(modified_at,2019-04-01T00:00)" in plan
    assert "ReadSchema: struct<status:int,created_at:timestamp_ntz,unsubscribed_at:timestamp_ntz,modified_at:timestamp_ntz>" in plan


def test_period_comparison_prunes_by_date(spark, sf_dir):
    plan = _plan(submissions.submission_period_comparison(spark, sf_dir, as_of="2019-02-18", grain="month"))
    assert "GreaterThanOrEqual(created_at,2019-01-01T00:00)" in plan
    assert "ReadSchema: struct<submission_id:bigint,created_at:timestamp_ntz>" in plan


def test_dictionary_lookups_are_broadcast(spark, sf_dir):
    df = attribution.attribution_rows(spark, sf_dir)
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") >= 7


def test_decode_reads_only_what_it_needs(spark, sf_dir):
    plan = _plan(attribution.decode_source_code(spark, sf_dir))
    assert "ReadSchema: struct<submission_id:bigint,source_code:string>" in plan


def test_top_k_per_group_limits_before_the_shuffle(spark, sf_dir):
    df = rankings.top_k_all_dimensions(spark, sf_dir)
    df.write.format("noop").mode("overwrite").save()
    assert "WindowGroupLimit" in df._jdf.queryExecution().executedPlan().toString()


def test_fiscal_year_and_weekly_reports_read_only_their_dates(spark, sf_dir):
    from giftscope.plans import revenue, submissions

    for report in (
        revenue.campaign_yoy(spark, sf_dir, fiscal_year=2019),
        revenue.revenue_pivot_fiscal_quarter(spark, sf_dir, fiscal_year=2018),
        submissions.weekly_series_vs_last_year(spark, sf_dir),
    ):
        plan = report._jdf.queryExecution().executedPlan().toString()
        assert "GreaterThanOrEqual(created_at" in plan
