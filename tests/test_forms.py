"""Periods of forms with a constant share of submissions."""

import datetime as dt
import itertools
import math
from collections import Counter
from decimal import Decimal

import numpy as np
import pytest

from giftscope.plans import forms
from giftscope.schemas import TABLES


def plain_periods(counts, totals, penalty):
    """The cheapest division by trying all of them."""
    days, found = len(counts), []
    for cuts in range(1 << (days - 1)):
        starts = [0, *[k for k in range(1, days) if cuts >> (k - 1) & 1]]
        cost = 0.0
        for a, b in zip(starts, [*starts[1:], days]):
            n = sum(counts[a:b])
            cost += penalty - (n * math.log(n / sum(totals[a:b])) if n else 0)
        found.append((round(cost, 6), len(starts), starts))
    return min(found)[2]


@pytest.mark.parametrize("seed", range(20))
def test_division_is_the_cheapest_of_all(seed):
    rng = np.random.default_rng(seed)
    counts = rng.poisson(np.repeat(rng.choice([0, 1, 9], 3), 3))
    totals = counts + rng.integers(1, 20, 9)
    assert forms.best_periods(counts, totals, 2.0) == plain_periods(counts.tolist(), totals.tolist(), 2.0)


def test_a_broken_form_is_found_and_a_steady_one_is_not(spark, tmp_path):
    rows, day = [], dt.datetime(2020, 11, 1)
    for k in range(60):
        # All forms together triple in December; form 2 breaks on day 40 and form 4 is seen once.
        times = 3 if k >= 30 else 1
        for form, n in ((1, 20 * times), (2, 0 if k >= 40 else 5 * times), (3, 10 * times), (4, int(k == 7))):
            rows += [(len(rows) + i, 1, form, day + dt.timedelta(k, i), None, None, None, None) for i in range(n)]
    spark.createDataFrame([*rows, *rows[:50]], TABLES["form_submissions"]).write.parquet(f"{tmp_path}/form_submissions.parquet")
    got = forms.form_breakpoints(spark, str(tmp_path)).orderBy("form_id", "period_index").collect()
    assert [(r.form_id, (r.first_day - day.date()).days, (r.last_day - day.date()).days) for r in got if r.form_id in (2, 4)] == [(2, 0, 39), (2, 40, 59), (4, 0, 59)]
    assert [r.submissions for r in got if r.form_id == 2] == [5 * 30 + 15 * 10, 0]
    assert sum(r.submissions for r in got) == len(rows)


def test_periods_cover_every_day(spark, sf_dir):
    rows = forms.form_breakpoints(spark, sf_dir).orderBy("form_id", "period_index").collect()
    for before, after in zip(rows, rows[1:]):
        assert after.period_index == 1 or after.first_day > before.last_day
    assert len({(r.first_day) for r in rows if r.period_index == 1}) == 1


def test_sequences_equal_a_count_of_all(spark, tmp_path):
    rng, start = np.random.default_rng(11), dt.datetime(2020, 1, 1)
    submissions, gifts, paths = [], [], []
    for contact in range(40):
        forms_filled = [int(f) for f in rng.choice([1, 2, 3], int(rng.integers(1, 7)))]
        gave = int(rng.integers(0, len(forms_filled) + 1))
        for k, form in enumerate(forms_filled):
            # The first two are filled in at one time.
            submissions.append((len(submissions), contact, form, start + dt.timedelta(max(k, 1)), None, None, None, None))
            if k >= gave:
                gifts += [(len(gifts), submissions[-1][0], Decimal(5)), (1000 + len(gifts), submissions[0][0], Decimal(-5))]
        if gave < len(forms_filled):
            paths.append(forms_filled[:gave])
    expected = Counter(s for p in paths for s in {tuple(p[i] for i in keep) for n in range(1, len(p) + 1) for keep in itertools.combinations(range(len(p)), n)})
    for name, rows in (("form_submissions", [*submissions, submissions[3]]), ("contributions", gifts)):
        spark.createDataFrame(rows, TABLES[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    got = {tuple(r.forms): (r.donors, r.share) for r in forms.paths_to_first_gift(spark, str(tmp_path), min_share=3 / len(paths)).collect()}
    assert got == {s: (n, n / len(paths)) for s, n in expected.items() if n >= 3} and max(map(len, got)) > 1


def test_no_paths(spark, tmp_path):
    for name in ("form_submissions", "contributions"):
        spark.createDataFrame([], TABLES[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    assert forms.paths_to_first_gift(spark, str(tmp_path)).count() == 0 and forms.form_breakpoints(spark, str(tmp_path)).count() == 0
