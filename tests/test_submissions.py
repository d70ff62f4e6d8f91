import pytest

from giftscope.plans import submissions
from tests.compare import assert_matches_sql

CASES = [
    (submissions.weekly_kpis, submissions.WEEKLY_KPIS_SQL),
    (submissions.weekly_series_vs_last_year, submissions.WEEKLY_SERIES_VS_LAST_YEAR_SQL),
    (submissions.submissions_by_weekday_hour, submissions.SUBMISSIONS_BY_WEEKDAY_HOUR_SQL),
    (submissions.new_contacts_by_channel, submissions.NEW_CONTACTS_BY_CHANNEL_SQL),
    (submissions.contact_sessions, submissions.CONTACT_SESSIONS_SQL),
    (submissions.form_activity, submissions.FORM_ACTIVITY_SQL),
    (submissions.rolling_form_activity, submissions.ROLLING_FORM_ACTIVITY_SQL),
    (submissions.submission_period_comparison, submissions.SUBMISSION_PERIOD_COMPARISON_SQL),
]


@pytest.mark.parametrize("query, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, query, sql):
    assert_matches_sql(query(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("query, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, query, sql):
    assert_matches_sql(query(spark, odd_dir), duck_odd, sql)
