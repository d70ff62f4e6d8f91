import pytest

from giftscope.plans import profiles
from tests.compare import assert_matches_sql

CASES = [
    (profiles.fiscal_year_summary, profiles.FISCAL_YEAR_SUMMARY_SQL),
    (profiles.contact_activity_profile, profiles.CONTACT_ACTIVITY_PROFILE_SQL),
]


@pytest.mark.parametrize("query, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, query, sql):
    assert_matches_sql(query(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("query, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, query, sql):
    assert_matches_sql(query(spark, odd_dir), duck_odd, sql)
