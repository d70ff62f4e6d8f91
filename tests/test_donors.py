"""Donor scores and exact ranks."""

import datetime as dt
import re
from decimal import Decimal

import numpy as np
import pytest

from giftscope.operators.ranks import counts_below
from giftscope.plans import donors
from giftscope.schemas import TABLES
from tests.compare import assert_matches_sql


def test_matches_sql(spark, sf_dir, duck):
    assert_matches_sql(donors.donor_segments(spark, sf_dir), duck, donors.DONOR_SEGMENTS_SQL)


def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd):
    assert_matches_sql(donors.donor_segments(spark, odd_dir), duck_odd, donors.DONOR_SEGMENTS_SQL)


HABITS = [(donors.seasonal_donors, donors.SEASONAL_DONORS_SQL), (donors.channel_migration, donors.CHANNEL_MIGRATION_SQL)]


@pytest.mark.parametrize("query, sql", HABITS, ids=[q.__name__ for q, _ in HABITS])
def test_habits_match_sql(spark, sf_dir, odd_dir, duck, duck_odd, query, sql):
    assert_matches_sql(query(spark, sf_dir), duck, sql)
    assert_matches_sql(query(spark, odd_dir), duck_odd, sql)


def test_habits_of_a_few_donors(spark, tmp_path):
    days = {1: [(2018, 12, 1), (2019, 11, 5), (2020, 12, 24)], 2: [(2019, 2, 1), (2020, 7, 1)], 3: [(2020, 5, 1), (2020, 6, 1)], 4: [(2019, 5, 1), (2020, 4, 1)]}
    codes = {1: ["000web00000000000000", "short", "000SMS00000000000000"], 2: [None, "000web00000000000000"], 3: ["000web00000000000000"] * 2, 4: ["000web00000000000000"] * 2}
    submissions = [(10 * c + k, c, 1, dt.datetime(*day), None, None, codes[c][k], None) for c in days for k, day in enumerate(days[c])]
    gifts = [(i, row[0], Decimal(10)) for i, row in enumerate(submissions)] + [(90, 10, Decimal(-3)), (91, 20, None)]
    for name, rows in (("form_submissions", submissions + submissions[:2]), ("contributions", gifts)):
        spark.createDataFrame(rows, TABLES[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    seasonal = sorted(tuple(r) for r in donors.seasonal_donors(spark, str(tmp_path)).collect())
    assert seasonal == [(1, 4, 12, 3, 3, Decimal(30)), (4, 2, 4, 2, 2, Decimal(20))]
    moves = {tuple(r)[:2]: tuple(r)[2:] for r in donors.channel_migration(spark, str(tmp_path)).collect()}
    assert moves == {("web", "sms"): (1, 1 / 3, Decimal(30)), ("web", "web"): (2, 2 / 3, Decimal(40)), (None, "web"): (1, 1.0, Decimal(20))}


def test_counts_below_with_one_value_in_most_rows(spark):
    values = [5] * 3000 + np.random.default_rng(9).integers(-500, 500, 2000).tolist()
    rows = spark.createDataFrame([(v,) for v in [*values, None]], "x long").repartition(7)
    for row in counts_below(rows, "x").collect():
        assert (row.n, row.below) == (values.count(row.value), sum(v < row.value for v in values))


def test_only_totals_of_ranges_are_added_up_in_one_task(spark):
    plan = counts_below(spark.range(1000), "id")._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line]
    by_range = [line for line in windows if re.search(r"windowspecdefinition\(part#\d+, value", line)]
    assert len(windows) == 2 and len(by_range) == 1 and "sum(total" in (set(windows) - set(by_range)).pop()


def test_equal_donors_score_alike(spark, tmp_path):
    days = [dt.datetime(2020, 9, d) for d in (1, 1, 1, 2, 30)]
    submissions = [(i, i, 1, day, None, None, None, None) for i, day in enumerate(days)] + [(9, 4, 1, dt.datetime(2020, 10, 1), None, None, None, None)]
    gifts = [(i, i, Decimal(10)) for i in range(5)] + [(7, 4, Decimal(1)), (8, 9, Decimal(100)), (9, 0, Decimal(-3)), (10, 1, None)]
    for name, rows in (("form_submissions", submissions), ("contributions", gifts)):
        spark.createDataFrame(rows, TABLES[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    got = sorted(tuple(r) for r in donors.donor_segments(spark, str(tmp_path)).collect())
    ten = Decimal(10)
    assert got == [(0, 30, 1, ten, 1, 1, 1), (1, 30, 1, ten, 1, 1, 1), (2, 30, 1, ten, 1, 1, 1), (3, 29, 1, ten, 4, 1, 1), (4, 1, 2, Decimal(11), 5, 5, 5)]
