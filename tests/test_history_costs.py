"""Subscription histories and campaign costs."""

import datetime as dt
from decimal import Decimal

import pytest

from giftscope.plans import costs, history
from giftscope.schemas import TABLES
from tests.compare import assert_matches_sql

T = dt.datetime

CASES = [
    (history.subscription_history, history.SUBSCRIPTION_HISTORY_SQL),
    (costs.campaign_cost_per_donor, costs.CAMPAIGN_COST_PER_DONOR_SQL),
    (history.churn_history_as_reported, history.CHURN_HISTORY_AS_REPORTED_SQL),
]


@pytest.mark.parametrize("query, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, query, sql):
    assert_matches_sql(query(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("query, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, query, sql):
    assert_matches_sql(query(spark, odd_dir), duck_odd, sql)


@pytest.mark.parametrize("rows_per_piece", [1, 2, 7])
def test_a_long_history_in_pieces_equals_one_in_one_piece(spark, rows_per_piece):
    start = T(2020, 1, 1)
    # Runs of one status of up to six changes, so that some runs span pieces.
    changes = [(i, 1, i * i // 11 % 3, start + dt.timedelta(hours=i)) for i in range(60)] + [(100 + i, 2 + i, 2, start) for i in range(5)]
    rows = spark.createDataFrame(changes, TABLES["subscription_changes"])
    expected = sorted(map(str, history.status_intervals(rows).collect()))
    assert sorted(map(str, history.status_intervals(rows, rows_per_piece).collect())) == expected
    plain = [c for before, c in zip([None, *changes], changes[:60]) if before is None or before[2] != c[2]]
    assert len(expected) == len(plain) + 5


def test_history_of_a_few_changes(spark, tmp_path):
    days = [T(2020, 1, d) for d in range(1, 10)]
    # Out of order, one delivered twice, one repeating the status, two at one time, and two incomplete.
    changes = [
        (4, 1, 0, days[5]), (1, 1, 2, days[0]), (1, 1, 2, days[0]), (2, 1, 2, days[2]), (3, 1, 1, days[5]),
        (5, 1, None, days[6]), (5, 1, None, days[6]), (6, 1, 2, None), (7, 2, 2, days[1]),
    ]
    spark.createDataFrame(changes, TABLES["subscription_changes"]).write.parquet(f"{tmp_path}/subscription_changes.parquet")
    got = history.subscription_history(spark, str(tmp_path), quarantine_dir=f"{tmp_path}/quarantine")
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:2]) == [(1, 1, 2, days[0], days[5]), (1, 2, 0, days[5], None), (2, 1, 2, days[1], None)]
    assert sorted(r.change_id for r in spark.read.parquet(f"{tmp_path}/quarantine").collect()) == [5, 6]


def test_cost_of_a_few_donors(spark, tmp_path):
    code = "eduwebem19sprnwvid01"
    start = T(2018, 10, 1)
    tables = {
        "form_submissions": [
            (1, 10, 1, start, None, None, code, None), (1, 10, 1, start, None, None, code, None),
            # Within the first year, at its very end, and by a contact without a code.
            (2, 10, 1, start + dt.timedelta(364), None, None, None, None), (3, 10, 1, start + dt.timedelta(365), None, None, code, None),
            (4, 11, 1, start, None, None, "short", None),
        ],
        "contributions": [(1, 1, Decimal(30)), (2, 2, Decimal(-10)), (3, 3, Decimal(500)), (4, 4, Decimal(9)), (5, 1, None)],
        "campaign_spend": [(1, "SPR ", 2019, Decimal(40)), (2, "spr", 2019, None), (3, None, 2019, Decimal(1)), (4, "new", 2020, Decimal(5))],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, TABLES[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    got = sorted(map(tuple, costs.campaign_cost_per_donor(spark, str(tmp_path)).collect()))
    assert got == [("new", 2020, 5, 0, 0, None, 0.0), ("spr", 2019, 40, 1, 20, 40.0, 0.5)]


def test_later_changes_leave_reported_quarters_alone(spark, tmp_path):
    def report(name, changes):
        path = f"{tmp_path}/{name}"
        subscriptions = [(i, i, None, 2, created, None, None) for i, created in ((1, T(2019, 1, 5)), (2, T(2019, 2, 5)), (3, T(2019, 8, 1)))]
        spark.createDataFrame(subscriptions, TABLES["subscriptions"]).write.parquet(f"{path}/subscriptions.parquet")
        spark.createDataFrame(changes, TABLES["subscription_changes"]).write.parquet(f"{path}/subscription_changes.parquet")
        return [(str(r.quarter_start), r.churned, r.active, r.churn_rate) for r in history.churn_history_as_reported(spark, path).orderBy("quarter_start").collect()]

    # 2 leaves at the very end of June; 3 is logged before it was created; 4 names no subscription.
    changes = [(1, 1, 2, T(2019, 1, 5)), (2, 2, 2, T(2019, 2, 5)), (3, 2, 0, T(2019, 6, 30, 23, 59)), (4, 3, 2, T(2019, 5, 1)), (5, 4, 2, T(2018, 5, 1))]
    first = report("first", changes)
    assert first == [("2019-01-01", 0, 2, 0.0), ("2019-04-01", 1, 1, 0.5)]
    later = report("later", changes + [(6, 2, 2, T(2019, 7, 1)), (7, 1, 1, T(2020, 1, 2))])
    assert later == [*first, ("2019-07-01", 0, 3, 0.0), ("2019-10-01", 0, 3, 0.0), ("2020-01-01", 1, 2, 1 / 3)]
