"""Hot keys cut into time pieces give the same answers as one window per key."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from giftscope.operators.pieces import PIECE, split_hot_keys
from giftscope.plans import conversion, submissions
from giftscope.schemas import CONTRIBUTIONS, FORM_SUBMISSIONS
from tests.compare import assert_matches_sql, assert_rows_equal

T = dt.datetime

CASES = [
    (conversion.last_touch_before_gift, conversion.LAST_TOUCH_BEFORE_GIFT_SQL),
    (submissions.contact_sessions, submissions.CONTACT_SESSIONS_SQL),
]


@pytest.mark.parametrize("rows_per_piece", [1, 3, 40])
@pytest.mark.parametrize("query, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_split_contacts_match_sql(spark, sf_dir, duck, query, sql, rows_per_piece):
    assert_matches_sql(query(spark, sf_dir, rows_per_piece=rows_per_piece), duck, sql)


@pytest.mark.parametrize("query, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_split_contacts_match_sql_on_odd_rows(spark, odd_dir, duck_odd, query, sql):
    assert_matches_sql(query(spark, odd_dir, rows_per_piece=2), duck_odd, sql)


def test_pieces_grow_with_time_and_hold_no_more_rows_than_asked(spark, sf_dir):
    subs = spark.read.parquet(f"{sf_dir}/form_submissions.parquet").select("contact_id", "created_at", "submission_id")
    pieced, any_hot = split_hot_keys(subs, "contact_id", ["created_at", "submission_id"], 50)
    assert any_hot and pieced.count() == subs.count()
    # Within a key, a later piece never holds an earlier time than a previous piece.
    bounds = pieced.groupBy("contact_id", PIECE).agg(
        F.min("created_at").alias("lo"), F.max("created_at").alias("hi"), F.count(F.lit(1)).alias("n")
    )
    prev = bounds.alias("a").join(
        bounds.alias("b"), (F.col("a.contact_id") == F.col("b.contact_id")) & (F.col("a." + PIECE) < F.col("b." + PIECE))
    )
    assert prev.where(F.col("a.hi") > F.col("b.lo")).count() == 0
    assert bounds.agg(F.max("n")).first()[0] <= 50


def test_a_burst_within_a_minute_is_cut_as_well(spark):
    # 10,000 rows at three times within one minute, and one row a year before.
    rows = [(1, T(2020, 5, 1, 12, 0, i % 3), i) for i in range(10_000)] + [(1, T(2019, 5, 1), -1), (2, T(2020, 5, 1), 0), (None, None, None)]
    pieced, any_hot = split_hot_keys(spark.createDataFrame(rows, "k long, at timestamp_ntz, id long"), "k", ["at", "id"], 100)
    sizes = [r["count"] for r in pieced.groupBy("k", PIECE).count().collect()]
    assert any_hot and max(sizes) <= 100 and sum(sizes) == len(rows) and len(sizes) < 130


def _write(spark, d, subs, gifts):
    spark.createDataFrame(subs, FORM_SUBMISSIONS).write.parquet(f"{d}/form_submissions.parquet")
    spark.createDataFrame(gifts, CONTRIBUTIONS).write.parquet(f"{d}/contributions.parquet")


def test_sessions_straddle_pieces(spark, tmp_path):
    # Contact 1: submissions every 10 minutes for two hours (one session) and,
    # after a 3-hour pause, two more; contact 2 has a single submission.
    base = T(2020, 5, 1, 8, 0)
    times = [base + dt.timedelta(minutes=10 * i) for i in range(13)] + [T(2020, 5, 1, 13, 0), T(2020, 5, 1, 13, 29)]
    subs = [(i + 1, 1, 1, t, None, None, None, t) for i, t in enumerate(times)] + [(100, 2, 1, base, None, None, None, base)]
    d = str(tmp_path)
    _write(spark, d, subs, [])
    want = [
        (1, 1, base, base + dt.timedelta(minutes=120), 13),
        (1, 2, T(2020, 5, 1, 13, 0), T(2020, 5, 1, 13, 29), 2),
        (2, 1, base, base, 1),
    ]
    for rows_per_piece in (1, 2, 4, 100):
        got = [tuple(r) for r in submissions.contact_sessions(spark, d, rows_per_piece=rows_per_piece).collect()]
        assert_rows_equal(got, want)


def test_gift_takes_touch_from_an_earlier_piece(spark, tmp_path):
    code = "eduwebem19sprnwvid01"
    base = T(2021, 3, 1)
    # One coded touch on day 0, then uncoded submissions for 30 days, each with a gift.
    subs = [(1, 5, 1, base, None, None, code, base)] + [
        (i, 5, 1, base + dt.timedelta(days=i), None, None, "short", base) for i in range(2, 32)
    ]
    gifts = [(1000 + i, i, None) for i in range(2, 32)]
    d = str(tmp_path)
    _write(spark, d, subs, gifts)
    want = [(1000 + i, 5, base + dt.timedelta(days=i), 1, base, code) for i in range(2, 32)]
    for rows_per_piece in (1, 3, 1000):
        got = [tuple(r) for r in conversion.last_touch_before_gift(spark, d, rows_per_piece=rows_per_piece).collect()]
        assert_rows_equal(got, want)
