"""Credit shared among touches, and the effect of removing a platform."""

import datetime as dt
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from giftscope.plans import touches
from giftscope.schemas import TABLES
from tests.compare import assert_matches_sql, assert_rows_equal

DAY = dt.datetime(2020, 1, 1)
GIFTS = "contribution_id long, contact_id long, created_at timestamp_ntz, amount decimal(19,4)"
TOUCHES = "contact_id long, created_at timestamp_ntz, submission_id long, code string"


def at(day):
    return DAY + dt.timedelta(day)


def test_attribution_matches_sql(spark, sf_dir, duck):
    assert_matches_sql(touches.multi_touch_attribution(spark, sf_dir), duck, touches.MULTI_TOUCH_ATTRIBUTION_SQL, rel=1e-7)


def test_attribution_matches_sql_on_odd_rows(spark, odd_dir, duck_odd):
    assert_matches_sql(touches.multi_touch_attribution(spark, odd_dir), duck_odd, touches.MULTI_TOUCH_ATTRIBUTION_SQL, rel=1e-7)


@pytest.mark.parametrize("rows_per_piece", [1_000_000, 5], ids=["whole", "cut"])
def test_credit_equals_pairing_every_gift_with_its_touches(spark, rows_per_piece):
    rng = np.random.default_rng(7)
    # One contact with most rows, equal times, and windows that touch each other's ends.
    contact = lambda: int(rng.choice([1, 1, 1, 2, 3]))
    gifts = [(i, contact(), at(int(rng.integers(0, 300))), Decimal(int(rng.integers(-5, 50)))) for i in range(60)]
    touched = [(contact(), at(int(rng.integers(0, 300))), i, str(rng.choice(["a", "b", "c"]))) for i in range(80)]
    expected = {}
    for _, who, when, amount in gifts:
        led = [c for t, day, _, c in touched if t == who and when - dt.timedelta(30) <= day <= when] or [None]
        for code in set(led):
            row = expected.setdefault(code, [0, 0.0, 0.0])
            row[0] += 1
            row[1] += led.count(code) / len(led)
            row[2] += float(amount) * led.count(code) / len(led)
    got = touches.touch_credit(spark.createDataFrame(gifts, GIFTS), spark.createDataFrame(touched, TOUCHES), 30, rows_per_piece).collect()
    assert_rows_equal([tuple(r) for r in got], [(k, *v) for k, v in expected.items()], rel=1e-7)
    assert sum(r.gift_credit for r in got) == pytest.approx(60)


def steps(*rows):
    return pd.DataFrame(rows, columns=["state", "next", "n"])


def test_removing_a_platform_from_a_chain_with_a_loop():
    # Half of the walks pass from a to b, b goes back to a half of the time.
    chain = steps(("start", "p:a", 4), ("p:a", "p:b", 2), ("p:a", "gift", 1), ("p:a", "none", 1), ("p:b", "p:a", 1), ("p:b", "none", 1))
    effect = dict(touches.removal_effects(chain).itertuples(index=False))
    # p = 1/3: a wins 1/4 + 1/2 * 1/2 * p.  Without b, a walk wins by its first step only: 1/4.
    assert effect == {"p:a": pytest.approx(1), "p:b": pytest.approx(1 - (1 / 4) / (1 / 3))}


def test_no_walk_wins():
    assert np.isnan(touches.removal_effects(steps(("start", "p:a", 1), ("p:a", "none", 1)))["effect"]).all()


def plain_removal(walks):
    """Effects by solving the chain again without each platform."""
    counts = {}
    for walk in walks:
        for a, b in zip(walk, walk[1:]):
            counts.setdefault(a, {}).setdefault(b, 0)
            counts[a][b] += 1

    def wins(removed):
        chance = dict.fromkeys(counts, 0.0)
        for _ in range(2000):
            chance = {a: sum(n * (b == "gift" or (b != removed and chance.get(b, 0.0))) for b, n in after.items()) / sum(after.values()) for a, after in counts.items()}
        return chance["start"]

    effects = {p: 1 - wins(p) / wins(None) for p in counts if p != "start"}
    return {p: (sum(p in w for w in walks), e, e / sum(effects.values())) for p, e in effects.items()}


@pytest.mark.parametrize("rows_per_piece", [1_000_000, 4], ids=["whole", "cut"])
def test_effects_of_whole_paths(spark, tmp_path, rows_per_piece):
    rng = np.random.default_rng(8)
    submissions, contributions, paths = [], [], {}
    for i in range(120):
        contact, platform = int(rng.choice([1, 2, 3, 4, 5, 6, 7, 8])), str(rng.choice(["WEB", "mai", "soc"]))
        code = f"edu{platform}em19sprnwvid01" if i % 9 else None
        submissions.append((i, contact, 1, at(int(rng.integers(0, 40))), None, None, code, None))
        if contact < 5 and rng.random() < 0.15:
            contributions.append((i, i, Decimal(5)))
    submissions.append(submissions[1])
    contributions += [(900, 2, Decimal(-5)), (901, 3, None), (902, None, Decimal(5)), (903, 999, Decimal(5))]
    gave = {s for _, s, amount in contributions if amount and amount > 0}
    for contact in range(1, 9):
        own = sorted({(s[3], s[0], s[6]) for s in submissions if s[1] == contact})
        won = min((when for when, i, _ in own if i in gave), default=None)
        walk = [code[3:6].lower() for when, _, code in own if code and (won is None or when <= won)]
        if walk:
            paths[contact] = ["start", *walk, "gift" if won else "none"]
    for name, rows in (("form_submissions", submissions), ("contributions", contributions)):
        spark.createDataFrame(rows, TABLES[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    got = touches.channel_removal_effect(spark, str(tmp_path), rows_per_piece).collect()
    assert_rows_equal([tuple(r) for r in got], [(p, *v) for p, v in plain_removal(list(paths.values())).items()], rel=1e-6)


def test_shares_add_up(spark, sf_dir):
    rows = touches.channel_removal_effect(spark, sf_dir).collect()
    assert sum(r.share for r in rows) == pytest.approx(1) and all(0 <= r.removal_effect <= 1 for r in rows)
