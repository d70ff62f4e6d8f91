"""Weekly totals against the week before and last year."""

import datetime as dt
from decimal import Decimal

import pytest

from giftscope.plans import submissions, weekly
from giftscope.schemas import TABLES
from tests.compare import assert_matches_sql

T, D = dt.datetime, dt.date

CASES = [
    (weekly.weekly_changes, weekly.WEEKLY_CHANGES_SQL),
    (weekly.weekly_activity_vs_last_year, weekly.WEEKLY_ACTIVITY_VS_LAST_YEAR_SQL),
    (submissions.dated_table_comparison, submissions.DATED_TABLE_COMPARISON_SQL),
]


@pytest.mark.parametrize("query, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, query, sql):
    assert_matches_sql(query(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("query, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, query, sql):
    assert_matches_sql(query(spark, odd_dir), duck_odd, sql)


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    """Two submissions, one of them delivered twice, in weeks three apart; a gift and a refund; sends, one of a test message."""
    path = str(tmp_path_factory.mktemp("weekly"))
    code = "eduwebem19sprnwvid01"
    first = (1, 10, 1, T(2019, 10, 6, 23, 59), True, None, code + "  ", None)
    rows = {
        "form_submissions": [first, first, (2, 11, 1, T(2019, 10, 21), None, None, "short", None)],
        "contributions": [(1, 1, Decimal(50)), (2, 1, Decimal(-20)), (3, 2, None), (4, None, Decimal(7))],
        "email_distributions": [(5, None, T(2019, 10, 7), None), (6, 884, T(2019, 10, 7), None), (7, 801, None, None), (8, 801, T(2018, 10, 2), None)],
        "email_recipients": [(5, 10, False, None), (5, 10, True, None), (5, 11, None, None), (6, 10, None, None), (None, 10, None, None)],
    }
    for name, values in rows.items():
        spark.createDataFrame(values, TABLES[name]).write.parquet(f"{path}/{name}.parquet")
    return path


def test_weekly_changes_of_a_few_rows(spark, small):
    got = {(r.metric, r.week_start): r for r in weekly.weekly_changes(spark, small).collect()}
    # From the week of the first email to that of the last submission.
    assert {w for _, w in got} == {D(2018, 10, 1) + dt.timedelta(7 * k) for k in range(56)} and len(got) == 6 * 56
    monday = D(2019, 9, 30)
    assert [int(got[m, monday].total) for m in ("submissions", "new_contacts", "coded", "revenue", "emails", "recipients")] == [1, 1, 1, 30, 0, 0]
    assert (got["emails", D(2019, 9, 30)].last_year, got["emails", D(2019, 9, 30)].yoy_change) == (1, -1.0)
    assert (got["recipients", D(2019, 10, 7)].total, got["recipients", D(2019, 10, 7)].wow_change) == (2, None)
    assert got["submissions", D(2019, 10, 7)].wow_change == -1.0
    assert got["submissions", D(2018, 10, 1)].previous_week is None


def test_weekly_activity_of_a_few_rows(spark, small):
    got = {(r.metric, r.week_index): r for r in weekly.weekly_activity_vs_last_year(spark, small).collect()}
    assert len(got) == 3 * 14 and (got["emails", 13].block_start, got["emails", 13].block_end) == (D(2019, 12, 31), D(2019, 12, 31))
    assert (got["emails", 0].this_year, got["emails", 0].last_year, got["emails", 5].last_year_avg) == (1, 1, pytest.approx(1 / 14))
    assert (got["revenue", 0].this_year, got["new_contacts", 0].this_year, got["new_contacts", 2].this_year) == (30, 1, 0)


def test_equal_rows_of_a_dated_table_all_count(spark):
    rows = spark.createDataFrame([("2019-01-05",), ("2019-01-05 12:00:00",), ("2018-12-31 23:59:59",), ("2019-04-01",), (None,)], "day string")
    got = sorted(map(tuple, submissions.compare_periods(rows, "day", "2019-02-18", "quarter").collect()))
    assert got == [("current", D(2019, 1, 5), 5, 2, 0, 4), ("previous", D(2018, 12, 31), 365, 1, 0, 91)]


def test_text_that_is_no_time_fails_the_comparison(spark):
    rows = spark.createDataFrame([("2019-01-05",), ("soon",)], "day string")
    with pytest.raises(Exception, match="not a timestamp"):
        submissions.compare_periods(rows, "day", "2019-02-18", "quarter").collect()
