import math

from giftscope.plans import approx
from tests.compare import assert_matches_sql

VALID = "source_code IS NOT NULL AND length(rtrim(source_code)) = 20"


def test_distinct_contacts_within_five_percent(spark, sf_dir, duck):
    got = {r.campaign_code: r.contacts for r in approx.approx_distinct_contacts_by_campaign(spark, sf_dir).collect()}
    exact = dict(duck.sql(f"SELECT lower(substr(source_code, 11, 3)), count(DISTINCT contact_id) FROM form_submissions WHERE {VALID} GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for code, n in exact.items():
        assert abs(got[code] - n) <= 0.05 * n, (code, got[code], n)


def test_gift_quantiles_within_bounds(spark, odd_dir, duck_odd):
    rows = duck_odd.sql(f"""
        WITH s AS (SELECT DISTINCT submission_id, source_code FROM form_submissions WHERE {VALID})
        SELECT lower(substr(s.source_code, 4, 3)) AS p, CAST(c.amount AS DOUBLE) AS a
        FROM contributions c JOIN s USING (submission_id) WHERE c.amount IS NOT NULL""").fetchall()
    by_platform = {}
    for p, a in rows:
        by_platform.setdefault(p, []).append(a)
    got = {r.platform_code: r for r in approx.approx_gift_quantiles_by_platform(spark, odd_dir).collect()}
    assert set(got) == set(by_platform)
    for p, amounts in by_platform.items():
        amounts.sort()
        n = len(amounts)
        assert got[p].gifts == n
        for q, est in ((0.5, got[p].p50), (0.9, got[p].p90), (0.99, got[p].p99)):
            k = max(1, math.ceil(q * n))
            exact = amounts[k - 1]
            close = abs(est - exact) <= 0.05 * abs(exact)
            lo = sum(1 for a in amounts if a < est) + 1
            hi = sum(1 for a in amounts if a <= est)
            rank_ok = est in amounts and min(abs(lo - k), abs(hi - k), 0 if lo <= k <= hi else n) <= 0.01 * n
            assert close or rank_ok, (p, q, est, exact)


def test_heavy_hitters_match_exact_shares(spark, sf_dir, duck):
    assert_matches_sql(approx.approx_top_source_codes(spark, sf_dir), duck, approx.APPROX_TOP_SOURCE_CODES_SQL)


def test_heavy_hitters_on_odd_rows(spark, odd_dir, duck_odd):
    assert_matches_sql(approx.approx_top_source_codes(spark, odd_dir), duck_odd, approx.APPROX_TOP_SOURCE_CODES_SQL)
