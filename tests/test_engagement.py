"""The periodic report."""

from giftscope.plans import engagement
from tests.compare import assert_matches_sql


def test_matches_sql(spark, sf_dir, duck, tmp_path):
    report = engagement.engagement_report(spark, sf_dir, output_dir=f"{tmp_path}/report")
    assert_matches_sql(report, duck, engagement.ENGAGEMENT_REPORT_SQL)
    assert spark.read.parquet(f"{tmp_path}/report").count() == 2


def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd):
    assert_matches_sql(engagement.engagement_report(spark, odd_dir), duck_odd, engagement.ENGAGEMENT_REPORT_SQL)


def test_a_period_without_activity_has_zeros(spark, sf_dir):
    row = engagement.engagement_report(spark, sf_dir, as_of="2010-01-01").where("period = 'current'").first()
    assert (row.submissions, row.gifts, row.revenue, row.avg_gift, row.recipients, row.inactive, row.churn_rate) == (0, 0, 0, None, 0, 0, None)
