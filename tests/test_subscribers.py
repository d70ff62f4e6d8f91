import datetime as dt

import pytest

from giftscope.plans import subscribers
from giftscope.schemas import TABLES
from tests.compare import assert_matches_sql, assert_rows_equal

CASES = [
    (subscribers.list_size_daily, subscribers.LIST_SIZE_DAILY_SQL),
    (subscribers.subscriber_cohort_retention, subscribers.SUBSCRIBER_COHORT_RETENTION_SQL),
    (subscribers.subscription_lifetime, subscribers.SUBSCRIPTION_LIFETIME_SQL),
    (subscribers.duplicate_subscriptions, subscribers.DUPLICATE_SUBSCRIPTIONS_SQL),
    (subscribers.list_growth_monthly, subscribers.LIST_GROWTH_MONTHLY_SQL),
    (subscribers.resubscribed_contacts, subscribers.RESUBSCRIBED_CONTACTS_SQL),
    (subscribers.contact_identity_clusters, subscribers.CONTACT_IDENTITY_CLUSTERS_SQL),
    (subscribers.list_survival, subscribers.LIST_SURVIVAL_SQL),
    (subscribers.mailing_list, subscribers.MAILING_LIST_SQL),
]


@pytest.mark.parametrize("query, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, query, sql):
    assert_matches_sql(query(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("query, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, query, sql):
    assert_matches_sql(query(spark, odd_dir), duck_odd, sql)


def test_components_of_a_chain_and_a_hub(spark):
    from giftscope.operators.graph import connected_components

    # A long chain 1-2-...-40 through shared groups, a hub group of 50 nodes, and a singleton.
    rows = [(i, f"c{i}") for i in range(1, 40)] + [(i + 1, f"c{i}") for i in range(1, 40)]
    rows += [(100 + i, "hub") for i in range(50)] + [(500, "alone")]
    df = spark.createDataFrame(rows, "node long, grp string")
    got = {r.node: r.component for r in connected_components(df, "node", "grp").collect()}
    assert all(got[i] == 1 for i in range(1, 41))
    assert all(got[100 + i] == 100 for i in range(50))
    assert got[500] == 500 and len(got) == 91


def test_connected_components_of_a_long_chain_in_any_order(spark, monkeypatch):
    import random

    from giftscope.operators import graph

    ids = list(range(600))
    random.Random(3).shuffle(ids)
    edges = [(ids[i], ids[i + 1]) for i in range(599)] + [(1000, 1001), (1001, 1001), (None, 5), (7, None)]
    rounds = []
    changed = graph._changed
    monkeypatch.setattr(graph, "_changed", lambda *a: rounds.append(1) or changed(*a))
    got = {r.node: r.component for r in graph.edge_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()}
    assert got == {i: 0 for i in ids} | {1000: 1000, 1001: 1000}
    assert len(rounds) <= 12


def test_normalized_email(spark):
    df = spark.createDataFrame([(" Ana.Gómez@Example.COM ",), ("   ",), (None,), ("x@y.z",)], "email string")
    got = [r.e for r in df.select(subscribers.normalized_email("email").alias("e")).collect()]
    assert got == ["ana.gómez@example.com", None, None, "x@y.z"]


def test_survival_of_six_subscribers(spark, tmp_path):
    joined = dt.datetime(2019, 12, 1, 23)
    day = lambda n: dt.datetime(2019, 12, 1, 1) + dt.timedelta(n)
    # Two leave after 10 days, one is there at the end, one leaves later, one turns neutral after 20 days; the rest can't count.
    rows = [
        (1, 1, None, 0, joined, day(10), None), (2, 2, None, 0, joined, day(10), None), (3, 3, None, 2, joined, None, None),
        (4, 4, None, 0, joined, day(31), None), (5, 5, None, 1, joined, None, day(20)), (6, 6, None, 2, dt.datetime(2019, 12, 20), None, None),
        (7, 7, None, 0, joined, None, None), (8, 8, None, 0, joined, day(-1), None), (9, 9, None, 3, joined, None, None), (10, 10, None, 2, day(31), None, None),
    ]
    spark.createDataFrame(rows, TABLES["subscriptions"]).write.parquet(f"{tmp_path}/subscriptions.parquet")
    got = [tuple(r) for r in subscribers.list_survival(spark, str(tmp_path), as_of="2020-01-01").orderBy("day").collect()]
    # Subscriber 6 has been seen for 12 days only.
    assert got == [(2020, 10, 6, 2, pytest.approx(2 / 3)), (2020, 20, 3, 1, pytest.approx(4 / 9))]


def test_barred_addresses(spark, tmp_path):
    # Addresses made up for the test.
    day = lambda n: dt.datetime(2020, 1, n)
    subscriptions = [
        (1, 1, " Ann@example.org", 2, day(5), None, None), (2, 2, "ann@EXAMPLE.org", 2, day(6), None, None), (3, 3, "ann@example.org", 0, day(1), day(5), None),
        (4, 4, "bob@example.org", 2, day(5), None, None), (5, 4, "bob@example.org", 1, day(1), None, None),
        (6, 6, "cy@example.org", 2, day(5), None, None), (7, 7, "dee@example.org", 3, day(5), None, None), (8, 8, " ", 2, day(5), None, None),
    ]
    tables = {
        "subscriptions": subscriptions,
        "email_distributions": [(1, None, day(1), None), (2, None, day(1), None), (3, None, None, None)],
        # The latest mailing of contact 6 bounced in one of its rows; that of contact 2 is fine.
        "email_recipients": [(2, 6, True, None), (2, 6, False, None), (1, 6, False, None), (1, 2, True, None), (2, 2, None, None), (3, 2, True, None)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, TABLES[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    got = sorted(map(tuple, subscribers.mailing_list(spark, str(tmp_path), output_dir=f"{tmp_path}/out").collect()))
    assert got == [("ann@example.org", 2, day(6), None), ("bob@example.org", 4, day(5), "left"), ("cy@example.org", 6, day(5), "bounced"), ("dee@example.org", None, None, "not_subscribed")]
    assert [r.email for r in spark.read.parquet(f"{tmp_path}/out/mailing_list").collect()] == ["ann@example.org"]
    assert spark.read.parquet(f"{tmp_path}/out/barred").count() == 3
