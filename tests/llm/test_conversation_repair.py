"""The cheapest repair of conversations against trying every repair, and whole tables of odd turns."""

import hashlib
import itertools

import pytest

from giftscope.llm import conversation_repair

TURNS = "conv_id long, turn long, role string, text string, cost string"


def every_repair(symbols):
    """The cheapest (cost, edits) by trying all, with up to two insertions between turns."""
    found = []
    for inserted in itertools.product(range(3), repeat=len(symbols) + 1):
        for edits in itertools.product("DKR", repeat=len(symbols)):
            steps = [("I", "")] * inserted[0]
            for edit, symbol, more in zip(edits, symbols, inserted[1:]):
                steps += [(edit, symbol)] + [("I", "")] * more
            cost, last, sound = 0, "", True
            for edit, symbol in steps:
                due = "a" if last == "u" else "u"
                cost += {"I": 3, "D": 4, "R": 3, "K": 0}[edit] + 3 * (edit in "KR" and symbol in "SUA_")
                kept = due if edit in "IR" else symbol.lower()
                sound &= edit == "D" or (symbol != "x" and (kept == due or (kept == "s" and not last)))
                last = last if edit == "D" else kept
            if sound and last in ("", "a"):
                found.append((cost, "".join(edit for edit, _ in steps)))
    return min(found)


@pytest.mark.parametrize("turns", range(4))
def test_repairs_are_the_cheapest_and_first_of_all(turns):
    for symbols in itertools.islice(itertools.product("usaxUA_-S", repeat=turns), 0, None, 1 if turns < 3 else 11):
        assert conversation_repair.cheapest_edits("".join(symbols)) == every_repair(symbols)


def test_long_runs_cost_what_their_turns_cost():
    # Of a thousand user turns every second one becomes the assistant's.
    assert conversation_repair.cheapest_edits("u" * 1000) == (1500, "KR" * 500)


# Turns made up for the test.
ODD = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 2, "assistant", "Because"), (1, 2, "assistant", "Because"), (1, 6, "assistant", " \n"),
    (2, None, "user", "First!"), (2, 3, None, "No role."), (2, 4, "assistant", None), (2, 4, "tool", ""),
    (3, 5, "assistant", "x" * 200_000 + "!\t "), (None, 1, "user", "No conversation."),
]


def test_odd_turns(spark):
    turns = spark.createDataFrame([(*t, "clash") for t in ODD], TURNS)
    got = {r.conv_id: r[1:] for r in conversation_repair.repair_summary(turns).collect()}
    digest = {1: "system:Be brief.\nuser:Why?\nassistant:Because", 2: "user:First!\nassistant:No role.", 3: f"user:\nassistant:{ODD[9][3]}"}
    hashes = {k: hashlib.sha256(v.encode()).hexdigest() for k, v in digest.items()}
    assert got == {
        1: (3, 1, 1, 1, 2, 11, "KKKDD", hashes[1]),
        2: (0, 2, 0, 0, 3, 11, "KRDD", hashes[2]),
        3: (0, 0, 0, 0, 0, 3, "IK", hashes[3]),
    }


def test_repaired_turns_keep_their_texts(spark):
    turns = spark.createDataFrame([(*t, "clash") for t in ODD], TURNS)
    repaired = conversation_repair.repaired_turns(turns, conversation_repair.repair_plans(turns))
    assert [tuple(r) for r in repaired.where("conv_id = 2").orderBy("position").collect()] == [(2, 0, "user", "First!"), (2, 1, "assistant", "No role.")]


def test_no_turns(spark):
    assert conversation_repair.repair_summary(spark.createDataFrame([], TURNS)).count() == 0
