import pytest

from giftscope.plans import calendar
from tests.compare import assert_matches_sql

# (grain, as_of, start, end, previous start, previous end), worked out by hand.
BOUNDS = [
    ("week", "2019-04-18", "2019-04-15", "2019-04-21", "2019-04-08", "2019-04-14"),
    ("week", "2019-04-21", "2019-04-15", "2019-04-21", "2019-04-08", "2019-04-14"),
    ("week", "2020-01-01", "2019-12-30", "2020-01-05", "2019-12-23", "2019-12-29"),
    ("month", "2020-03-31", "2020-03-01", "2020-03-31", "2020-02-01", "2020-02-29"),
    ("month", "2019-01-15", "2019-01-01", "2019-01-31", "2018-12-01", "2018-12-31"),
    ("quarter", "2019-02-10", "2019-01-01", "2019-03-31", "2018-10-01", "2018-12-31"),
    ("quarter", "2019-04-18", "2019-04-01", "2019-06-30", "2019-01-01", "2019-03-31"),
    ("quarter", "2019-08-05", "2019-07-01", "2019-09-30", "2019-04-01", "2019-06-30"),
    ("quarter", "2019-11-30", "2019-10-01", "2019-12-31", "2019-07-01", "2019-09-30"),
    ("quarter_legacy", "2019-02-10", "2019-01-01", "2019-03-31", "2018-10-01", "2018-12-31"),
    ("quarter_legacy", "2019-04-18", "2019-04-01", "2019-06-30", "2018-01-01", "2018-03-31"),
    ("quarter_legacy", "2019-08-05", "2019-07-01", "2019-09-30", "2018-04-01", "2018-06-30"),
    ("quarter_legacy", "2019-11-30", "2019-10-01", "2019-12-31", "2018-07-01", "2018-09-30"),
    ("ytd", "2019-04-18", "2019-01-01", "2019-04-18", "2018-01-01", "2018-12-31"),
    ("year", "2019-04-18", "2019-01-01", "2019-12-31", "2018-01-01", "2018-12-31"),
]
FISCAL = {"2019-02-10": "Q2", "2019-04-18": "Q3", "2019-08-05": "Q4", "2019-11-30": "Q1"}


def test_hand_worked_bounds(spark):
    dates = spark.createDataFrame(sorted({(b[1],) for b in BOUNDS}), "d string").selectExpr("CAST(d AS DATE) AS as_of")
    got = {(r.grain, str(r.as_of)): r for r in calendar.period_bounds_for(dates).collect()}
    for grain, as_of, s, e, ps, pe in BOUNDS:
        r = got[(grain, as_of)]
        assert (str(r.start_date), str(r.end_date), str(r.previous_start), str(r.previous_end)) == (s, e, ps, pe), (grain, as_of)
    for as_of, label in FISCAL.items():
        assert got[("quarter", as_of)].fiscal_quarter == label


def test_previous_period_ends_the_day_before(spark):
    from pyspark.sql import functions as F

    dates = spark.range(0, 3000).select(F.date_add(F.lit("2016-01-01").cast("date"), F.col("id").cast("int")).alias("as_of"))
    b = calendar.period_bounds_for(dates).where(F.col("grain").isin("week", "month", "quarter", "ytd", "year"))
    assert b.where(F.datediff("start_date", "previous_end") != 1).count() == 0
    assert b.where((F.col("as_of") < F.col("start_date")) | (F.col("as_of") > F.col("end_date"))).count() == 0


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, duck, duck_odd):
    con = duck if folder == "sf_dir" else duck_odd
    assert_matches_sql(calendar.period_bounds_table(spark, request.getfixturevalue(folder)), con, calendar.PERIOD_BOUNDS_SQL)
