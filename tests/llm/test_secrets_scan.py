"""The forest on secrets that no rule labels: formats left out of training, and values without a name."""

import random
import string

import pytest

from giftscope.llm import secrets_scan

SCHEMA = "doc_id long, text string"


def made_up_key(chance, kind):
    """A credential made up for the test."""
    letters = {"hex": "0123456789abcdef", "mixed": string.ascii_letters + string.digits, "capitals": string.ascii_uppercase + string.digits}[kind]
    return "".join(chance.choice(letters) for _ in range({"hex": 40, "mixed": 32, "capitals": 36}[kind]))


def harmless(chance):
    """A number, address or shouted word that is no secret."""
    n = lambda low, high: chance.randint(low, high)
    return chance.choice([
        f"{n(1, 254)}.{n(10, 254)}.{n(10, 254)}.{n(1, 254)}", f"555-{n(1000, 9999)}-{n(100, 999)}", f"{n(10**15, 10**16 - 1)}",
        f"https://example.com/{n(1, 99)}/index.html", "ANNOUNCEMENTS", f"2024-{n(10, 12)}-{n(10, 28)}",
    ])


@pytest.fixture(scope="module")
def forest(spark):
    chance = random.Random(5)
    texts = [f"set token = \"{made_up_key(chance, chance.choice(['hex', 'mixed']))}\" here and call {harmless(chance)} today" for _ in range(400)]
    found = secrets_scan.find_candidates(spark.createDataFrame(list(enumerate(texts)), SCHEMA), frozenset(["index", "announcements", "example"]))
    return secrets_scan.train(secrets_scan.partly_unnamed(secrets_scan.label_by_format(found)))


def judged(spark, forest, values, around="then we saw {} in the text"):
    docs = spark.createDataFrame([(i, around.format(v)) for i, v in enumerate(values)], SCHEMA)
    found = secrets_scan.find_candidates(docs, frozenset(["index", "announcements", "example"]))
    return [r.is_secret for r in secrets_scan.judge(found, forest).collect()]


@pytest.mark.parametrize("kind", ["hex", "mixed", "capitals"])
def test_secrets_without_a_name_are_found(spark, forest, kind):
    """Keys of capitals are a format that training never saw."""
    chance = random.Random(6)
    found = judged(spark, forest, [made_up_key(chance, kind) for _ in range(100)])
    assert len(found) == 100 and sum(found) >= 90


def test_harmless_values_are_dropped(spark, forest):
    chance = random.Random(7)
    found = judged(spark, forest, [harmless(chance) for _ in range(200)])
    assert len(found) >= 150 and sum(found) <= 0.02 * len(found)


def test_odd_texts(spark):
    texts = [(1, None), (2, ""), (3, "password=b7db7aa4a5fcc78305"), (3, "password=b7db7aa4a5fcc78305"), (None, "a " * 500_000 + "pwd: x1y2z3a4"), (5, "=" * 100_000)]
    found = secrets_scan.find_candidates(spark.createDataFrame(texts, SCHEMA), frozenset())
    assert sorted((r.doc_id or 0, r.value) for r in found.collect()) == [(0, "x1y2z3a4"), (3, "b7db7aa4a5fcc78305"), (3, "b7db7aa4a5fcc78305")]
    assert secrets_scan.train(secrets_scan.label_by_format(found.limit(0))) is None
