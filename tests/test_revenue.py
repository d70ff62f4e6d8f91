import pytest
from pyspark.sql import functions as F

from giftscope.plans import revenue
from tests.compare import assert_matches_sql

CASES = [
    (revenue.revenue_summary, revenue.REVENUE_SUMMARY_SQL),
    (revenue.revenue_pivot_fiscal_quarter, revenue.REVENUE_PIVOT_FISCAL_QUARTER_SQL),
    (revenue.revenue_by_dimension, revenue.REVENUE_BY_DIMENSION_SQL),
    (revenue.gift_size_bands, revenue.GIFT_SIZE_BANDS_SQL),
    (revenue.campaign_yoy, revenue.CAMPAIGN_YOY_SQL),
    (revenue.donor_retention, revenue.DONOR_RETENTION_SQL),
    (revenue.campaign_label_revenue, revenue.CAMPAIGN_LABEL_REVENUE_SQL),
    (revenue.code_gift_usage, revenue.CODE_GIFT_USAGE_SQL),
    (revenue.donor_ltv_by_first_touch, revenue.DONOR_LTV_BY_FIRST_TOUCH_SQL),
    (revenue.donor_reactivation, revenue.DONOR_REACTIVATION_SQL),
    (revenue.revenue_rollup, revenue.REVENUE_ROLLUP_SQL),
    (revenue.revenue_bridge, revenue.REVENUE_BRIDGE_SQL),
]


@pytest.mark.parametrize("query, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, query, sql):
    assert_matches_sql(query(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("query, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, query, sql):
    assert_matches_sql(query(spark, odd_dir), duck_odd, sql)


def test_band_bounds(spark):
    amounts = [-5, 0, 24.99, 25, 50, 99.99, 100, 250, 999.99, 1000, 25000]
    df = spark.createDataFrame([(float(a),) for a in amounts], "amount double")
    got = [r.b for r in df.select(revenue.gift_band(F.col("amount")).alias("b")).collect()]
    assert got == ["refund", "0-25", "0-25", "25-50", "50-100", "50-100", "100-250", "250-1000", "250-1000", "1000+", "1000+"]


def test_ltv_is_cumulative_and_unobserved_years_are_null(spark, sf_dir):
    from pyspark.sql import functions as F

    subs = spark.read.parquet(f"{sf_dir}/form_submissions.parquet").select("submission_id", "contact_id", "created_at").distinct()
    gifts = spark.read.parquet(f"{sf_dir}/contributions.parquet").where("amount > 0").join(subs, "submission_id")
    observed = gifts.select(F.max(F.year(F.add_months("created_at", 3)))).first()[0]
    rows = revenue.donor_ltv_by_first_touch(spark, sf_dir).collect()
    assert sum(r.donors for r in rows) == gifts.select("contact_id").distinct().count()
    for r in rows:
        assert (r.revenue_2y is None) == (r.cohort_fiscal_year + 1 > observed)
        assert (r.revenue_3y is None) == (r.cohort_fiscal_year + 2 > observed)
        if r.revenue_3y is not None:
            assert r.revenue_1y <= r.revenue_2y <= r.revenue_3y


def test_reactivation_needs_a_skipped_year(spark, tmp_path):
    import datetime as dt
    import decimal

    from giftscope.schemas import CONTRIBUTIONS, FORM_SUBMISSIONS

    T = dt.datetime
    D = decimal.Decimal
    # Fiscal years start on 1 October: 2017-11-01 is in FY2018.
    subs = [
        (1, 1, 1, T(2017, 11, 1), True, None, None, T(2017, 11, 1)),  # contact 1, FY2018
        (2, 1, 1, T(2019, 11, 1), False, None, None, T(2019, 11, 1)),  # contact 1, FY2020: back after FY2019
        (3, 2, 1, T(2017, 11, 1), True, None, None, T(2017, 11, 1)),  # contact 2, FY2018
        (4, 2, 1, T(2018, 11, 1), False, None, None, T(2018, 11, 1)),  # contact 2, FY2019: no gap
        (5, 3, 1, T(2016, 11, 1), True, None, None, T(2016, 11, 1)),  # contact 3, FY2017, zero gift only
        (6, 3, 1, T(2019, 11, 1), False, None, None, T(2019, 11, 1)),  # contact 3, FY2020: first real gift
    ]
    gifts = [
        (10, 1, D("5.0000")), (11, 2, D("7.0000")), (12, 2, D("3.0000")),
        (13, 3, D("1.0000")), (14, 4, D("2.0000")),
        (15, 5, D("0.0000")), (16, 5, None), (17, 6, D("4.0000")),
    ]
    spark.createDataFrame(subs, FORM_SUBMISSIONS).write.parquet(str(tmp_path / "form_submissions.parquet"))
    spark.createDataFrame(gifts, CONTRIBUTIONS).write.parquet(str(tmp_path / "contributions.parquet"))
    got = sorted((r.fiscal_year, r.donors, r.reactivated, float(r.reactivated_revenue)) for r in revenue.donor_reactivation(spark, str(tmp_path)).collect())
    assert got == [(2018, 2, 0, 0.0), (2019, 1, 0, 0.0), (2020, 2, 1, 10.0)]


def test_ltv_on_built_rows(spark, tmp_path):
    import datetime as dt
    import decimal

    from giftscope.schemas import CONTRIBUTIONS, FORM_SUBMISSIONS

    T = dt.datetime
    D = decimal.Decimal
    # Made-up 20-character tracking code with campaign "spr" in characters 11-13.
    code = "abc" + "web" + "em" + "19" + "spr" + "xx" + "cre" + "01"
    subs = [
        (1, 1, 1, T(2017, 11, 1), True, None, code, T(2017, 11, 1)),  # FY2018
        (2, 1, 1, T(2018, 11, 1), False, None, None, T(2018, 11, 1)),  # FY2019
        (3, 1, 1, T(2020, 11, 1), False, None, None, T(2020, 11, 1)),  # FY2021, past the third year
        (4, 2, 1, T(2020, 12, 1), True, None, None, T(2020, 12, 1)),  # FY2021, no coded submission
    ]
    gifts = [(10, 1, D("5.0000")), (11, 2, D("3.0000")), (12, 3, D("2.0000")), (13, 4, D("6.0000"))]
    spark.createDataFrame(subs, FORM_SUBMISSIONS).write.parquet(str(tmp_path / "form_submissions.parquet"))
    spark.createDataFrame(gifts, CONTRIBUTIONS).write.parquet(str(tmp_path / "contributions.parquet"))

    def money(v):
        return None if v is None else float(v)

    got = sorted(
        (
            (r.campaign_code or "", r.cohort_fiscal_year, r.donors, money(r.revenue_1y), money(r.revenue_2y), money(r.revenue_3y), r.ltv_3y)
            for r in revenue.donor_ltv_by_first_touch(spark, str(tmp_path)).collect()
        )
    )
    assert got == [("", 2021, 1, 6.0, None, None, None), ("spr", 2018, 1, 5.0, 8.0, 8.0, 8.0)]


def test_every_subtotal_equals_its_own_grouping(spark, sf_dir):
    fields = ["program_code", "platform_code", "campaign_code"]
    rollup = revenue.revenue_rollup(spark, sf_dir).cache()
    assert rollup.where("level = 0").count() == 1 and rollup.where("level = 1 AND program_code IS NULL").count() == 1
    finest = rollup.where("level = 3").cache()
    for level in range(3):
        groups = finest.groupBy(*fields[:level]).agg(F.sum("gifts").alias("gifts"), F.sum("revenue").alias("revenue"))
        got = rollup.where(F.col("level") == level).select(*fields[:level], "gifts", "revenue")
        assert sorted(map(str, groups.collect())) == sorted(map(str, got.collect()))
