import datetime as dt

import pytest

from giftscope.plans import conversion, quality
from tests.compare import assert_matches_sql, assert_rows_equal

CASES = [
    (conversion.form_performance, conversion.FORM_PERFORMANCE_SQL),
    (conversion.submission_gift_conversion, conversion.SUBMISSION_GIFT_CONVERSION_SQL),
    (conversion.first_gift_lag, conversion.FIRST_GIFT_LAG_SQL),
    (conversion.first_touch_attribution, conversion.FIRST_TOUCH_ATTRIBUTION_SQL),
    (conversion.last_touch_before_gift, conversion.LAST_TOUCH_BEFORE_GIFT_SQL),
    (quality.code_quality_weekly, quality.CODE_QUALITY_WEEKLY_SQL),
    (quality.referential_integrity, quality.REFERENTIAL_INTEGRITY_SQL),
]


@pytest.mark.parametrize("query, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, query, sql):
    assert_matches_sql(query(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("query, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, query, sql):
    assert_matches_sql(query(spark, odd_dir), duck_odd, sql)


def test_last_touch_ties_and_own_submission(spark, tmp_path):
    from giftscope.schemas import CONTRIBUTIONS, FORM_SUBMISSIONS

    T = dt.datetime
    code = "eduwebem19sprnwvid01"
    subs = [
        (1, 7, 1, T(2019, 1, 1), None, None, code, T(2019, 1, 1)),
        (2, 7, 1, T(2019, 1, 5), None, None, code.upper(), T(2019, 1, 5)),
        (3, 7, 1, T(2019, 1, 5), None, None, None, T(2019, 1, 5)),
        (4, 7, 1, T(2019, 1, 5), None, None, code + "x", T(2019, 1, 5)),
        (5, 8, 1, T(2019, 1, 2), None, None, "bad", T(2019, 1, 2)),
        (5, 8, 1, T(2019, 1, 2), None, None, "bad", T(2019, 1, 2)),
    ]
    gifts = [(10, 3, None), (11, 1, None), (12, 5, None), (13, 99, None)]
    d = str(tmp_path)
    spark.createDataFrame(subs, FORM_SUBMISSIONS).write.parquet(f"{d}/form_submissions.parquet")
    spark.createDataFrame(gifts, CONTRIBUTIONS).write.parquet(f"{d}/contributions.parquet")
    got = [tuple(r) for r in conversion.last_touch_before_gift(spark, d).collect()]
    assert_rows_equal(got, [
        (10, 7, T(2019, 1, 5), 2, T(2019, 1, 5), code),
        (11, 7, T(2019, 1, 1), 1, T(2019, 1, 1), code),
        (12, 8, T(2019, 1, 2), None, None, None),
    ])


def test_null_references_are_counted_before_they_move(spark, sf_dir):
    rows = spark.createDataFrame([(None,)] * 50 + [(1,), (1,), (2,)], "id long")
    counts = quality._references(rows, "id", spark.createDataFrame([(1,), (1,), (None,), (3,)], "id long")).first()
    assert (counts.total, counts.missing, counts.unknown) == (53, 50, 1)
    # A join would bring all rows without a reference to one task.
    assert "Join" not in quality.referential_integrity(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
