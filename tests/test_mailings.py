import datetime as dt

import pytest
from pyspark.sql import functions as F

from giftscope.plans import mailings
from giftscope.schemas import TABLES
from tests.compare import assert_matches_sql, assert_rows_equal

CASES = [
    (mailings.email_sends, mailings.EMAIL_SENDS_SQL),
    (mailings.message_funnel, mailings.MESSAGE_FUNNEL_SQL),
    (mailings.email_send_stats, mailings.EMAIL_SEND_STATS_SQL),
    (mailings.send_delay_stats, mailings.SEND_DELAY_STATS_SQL),
    (mailings.send_response_lag, mailings.SEND_RESPONSE_LAG_SQL),
    (mailings.message_unsubscribe_rate, mailings.MESSAGE_UNSUBSCRIBE_RATE_SQL),
    (mailings.messages_sent_report, mailings.MESSAGES_SENT_REPORT_SQL),
    (mailings.mailing_pressure, mailings.MAILING_PRESSURE_SQL),
]


@pytest.mark.parametrize("query, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, query, sql):
    assert_matches_sql(query(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("query, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, query, sql):
    assert_matches_sql(query(spark, odd_dir), duck_odd, sql)


def test_exact_median_against_brute_force(spark):
    import random
    import statistics

    from giftscope.operators.stats import exact_median

    rnd = random.Random(7)
    rows = [(g, rnd.randint(-50, 50)) for g in range(6) for _ in range(rnd.randint(1, 40))] + [(9, None)]
    # A wide group whose middle values sit in different coarse buckets, and one large group.
    rows += [(7, v) for v in (-(2**41), -5, 3, 2**20 - 1, 2**20, 2**33 + 7)]
    rows += [(8, rnd.randint(0, 2**45)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "g long, v long")
    want = {}
    for g, v in rows:
        if v is not None:
            want.setdefault(g, []).append(v)
    for shifts in ((20, 0), (40, 12, 0), (0,)):
        got = [(r.g, r.median) for r in exact_median(df, ["g"], "v", shifts=shifts).collect()]
        assert_rows_equal(got, [(g, statistics.median(vs)) for g, vs in want.items()])


def test_exact_median_rejects_fractional_values(spark):
    from giftscope.operators.stats import exact_median

    with pytest.raises(TypeError):
        exact_median(spark.createDataFrame([(1, 0.5)], "g long, v double"), ["g"], "v")


def test_exclusion_drops_test_and_null_messages(spark):
    dist = spark.createDataFrame([(1, 883), (2, 884), (3, 885), (4, None)], "distribution_id long, message_id long")
    kept = dist.where(mailings._not_excluded(F.col("message_id"), mailings.EXCLUDED_MESSAGES))
    assert [r.distribution_id for r in kept.collect()] == [1]


def test_unsubscribe_window_bounds(spark, tmp_path):
    import datetime as dt

    from giftscope.schemas import EMAIL_DISTRIBUTIONS, EMAIL_MESSAGES, FORM_SUBMISSIONS, SUBSCRIPTIONS

    T = dt.datetime
    sent = T(2020, 1, 1, 12)
    day = dt.timedelta(days=1)
    tables = {
        "email_messages": ([(1, "spring appeal", "subject")], EMAIL_MESSAGES),
        "email_distributions": ([(10, 1, sent, sent), (11, 1, None, sent)], EMAIL_DISTRIBUTIONS),
        "form_submissions": (
            [(100 + c, c, 1, sent + day, False, 10, None, sent + day) for c in (1, 2, 3, 4, 6)]
            + [(200, 6, 1, sent + 2 * day, False, 10, None, sent + 2 * day)],
            FORM_SUBMISSIONS,
        ),
        "subscriptions": (
            [
                (1, 1, None, 0, T(2019, 1, 1), sent, None),
                (2, 2, None, 0, T(2019, 1, 1), sent + 7 * day, None),
                (3, 3, None, 0, T(2019, 1, 1), sent + 7 * day - dt.timedelta(hours=1), None),
                (4, 4, None, 0, T(2019, 1, 1), sent - dt.timedelta(seconds=1), None),
                (5, 5, None, 0, T(2019, 1, 1), sent + day, None),
                (6, 6, None, 1, T(2019, 1, 1), None, sent + day),
            ],
            SUBSCRIPTIONS,
        ),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    got = mailings.message_unsubscribe_rate(spark, str(tmp_path)).collect()
    assert [(r.message_id, r.sent, r.responders, r.unsubscribed) for r in got] == [(1, 1, 5, 2)]
    assert got[0].unsubscribes_per_send == 2.0 and got[0].responder_unsubscribe_rate == 0.4


def test_mailings_count_once(spark, tmp_path):
    sent = dt.datetime(2019, 2, 1, 12)
    tables = {
        "email_messages": [(1, "appeal", None), (2, "quiet", None), (884, "test", None)],
        "email_distributions": [(10, 1, sent, None), (11, 1, sent, None), (12, 2, sent - dt.timedelta(60), None), (13, 884, sent, None), (14, 1, None, sent), (15, None, sent, None)],
        # One mailing recorded three times, one person on two sends, and one who isn't a recipient but answers.
        "email_recipients": [(10, 1, None, None), (10, 1, True, None), (10, 1, False, sent), (10, 2, None, None), (11, 2, None, sent), (13, 1, None, None)],
        "form_submissions": [(i, contact, 1, sent, None, 10, None, None) for i, contact in enumerate((1, 1, 7))],
        # Contact 2 leaves twice within a week of both sends, contact 1 a week later to the second.
        "subscriptions": [(1, 2, None, 0, sent, sent, None), (2, 2, None, 0, sent, sent + dt.timedelta(6, 86399), None), (3, 1, None, 0, sent, sent + dt.timedelta(7), None)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, TABLES[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    got = sorted(map(tuple, mailings.messages_sent_report(spark, str(tmp_path)).collect()))
    assert got == [("current", 1, "appeal", 2, 3, 1, 2, 1, 2, 1 / 3, 1 / 3, 2 / 3), ("previous", 2, "quiet", 1, 0, 0, 0, 0, 0, None, None, None)]
