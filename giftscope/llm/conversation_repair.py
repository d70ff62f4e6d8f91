"""Repairing the structure of conversations at the least cost.

A sound conversation opens with at most one system turn, and then user and
assistant take turns until the assistant has answered.  Turns can be kept,
given another role or deleted, and empty turns can be inserted; each edit has
a cost.  Which role may come next is one of four states, so the effect of a
turn on the cost is a small matrix, and a run of equal turns is a power of it
in min-plus arithmetic.  Powers for runs of 1, 2, 4, ... turns are kept, so a
run of any length takes a few steps.  The costs are worked out from the last
turn back; the edits are then read off from the first turn on.
"""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache
from itertools import batched, chain, groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from giftscope.llm.common import limit_batches

WHITE_SPACE = "\t\n\x0b\x0c\r "
DELETE, INSERT, REROLE, KEEP_TRUNCATED = 4, 3, 3, 3

# States: nothing yet, and the role of the last turn.
START, SYSTEM, USER, ASSISTANT = range(4)
# The only state that an inserted or renamed turn leads to.
SPOKEN = (USER, USER, ASSISTANT, USER)
FAR = 1 << 50
# A turn's symbol: the initial of its role, upper-case if the text breaks off; "-" and "_" for other roles.
MUST_GO = "x"
ROWS_AT_A_TIME = 1000


def _then(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return np.minimum((first[:, :, None] + second[None, :, :]).min(axis=1), FAR)


def _inserted() -> np.ndarray:
    once = np.full((4, 4), FAR)
    np.fill_diagonal(once, 0)
    once[range(4), SPOKEN] = INSERT
    return _then(once, once)


INSERTED = _inserted()
# Only after nothing or an answer may a conversation end.
END = (INSERTED + np.array([0, FAR, FAR, 0])).min(axis=1)


def edits_of(symbol: str, state: int) -> list[tuple[str, int, int]]:
    """(edit, cost, next state) of each way to treat a turn, in the order of their initials."""
    found = [("D", DELETE, state)]
    if symbol != MUST_GO:
        extra = KEEP_TRUNCATED if symbol in "SUA_" else 0
        role = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(symbol.lower())
        if role == SPOKEN[state] or (role, state) == (SYSTEM, START):
            found.append(("K", extra, role))
        found.append(("R", REROLE + extra, SPOKEN[state]))
    return found


@lru_cache(maxsize=1024)
def power(symbol: str, doublings: int) -> np.ndarray:
    """The least cost from each state to each other one over 2 ** doublings turns of one symbol."""
    if doublings:
        return _then(half := power(symbol, doublings - 1), half)
    turn = np.full((4, 4), FAR)
    for state in range(4):
        for _, cost, after in edits_of(symbol, state):
            turn[state, after] = min(turn[state, after], cost)
    return _then(INSERTED, turn)


def before_run(symbol: str, turns: int, costs: np.ndarray) -> np.ndarray:
    """What is still to pay before a run of turns, from what is after it, for each state."""
    for doublings in range(turns.bit_length()):
        if turns >> doublings & 1:
            costs = (power(symbol, doublings) + costs).min(axis=1)
    return costs


def cheapest_edits(symbols: str) -> tuple[int, str]:
    """The least cost that makes the turns a sound conversation, and the edits' initials.

    K keeps a turn, R gives it the role that is due, D deletes it, and I
    inserts a turn.  Of equally cheap repairs the alphabetically first counts.
    """
    runs = [(run[0][0], len(run[0])) for run in re.finditer(r"(.)\1*", symbols)]
    after = [END]
    for symbol, turns in reversed(runs):
        after.append(before_run(symbol, turns, after[-1]))
    total, state, edits = int(after.pop()[START]), START, []
    for symbol, turns in runs:
        end = after.pop()
        for left in range(turns - 1, -1, -1):
            later = before_run(symbol, left, end)
            here = before_run(symbol, 1, later)
            done = False
            while not done:
                ways = [*edits_of(symbol, state), ("I", INSERT, SPOKEN[state])]
                edit, state = min((e, s) for e, cost, s in ways if cost + (here if e == "I" else later)[s] == here[state])
                edits.append(edit)
                done = edit != "I"
    while END[state]:
        edits.append("I")
        state = SPOKEN[state]
    return total, "".join(edits)


def _in_order(turns: DataFrame) -> DataFrame:
    """The turns of named conversations; turns of one number go by role and text."""
    text = F.coalesce("text", F.lit(""))
    return turns.where("conv_id IS NOT NULL").select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"), F.sha2(text, 256).alias("digest"))


ORDER = ["turn", "role", "digest"]


def repair_plans(turns: DataFrame) -> DataFrame:
    """(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit) of every conversation.

    ``turns`` has conv_id, turn, role and text.  A turn's first fault counts:
    no text (null or white space), role and text seen earlier in the
    conversation, or a text without closing punctuation.  ``gaps`` counts the
    missing turn numbers and ``illegal`` the neighbouring roles that don't
    follow each other.  Turns without a number come first; those without a
    conversation are left out.  Texts stay where they are: a digest, a role and
    a few marks of each turn are sorted by conversation.
    """
    end = F.right(F.rtrim(F.col("text"), F.lit(WHITE_SPACE)), F.lit(1))
    initial = F.substring("role", 1, 1)
    marks = _in_order(turns).select("conv_id", *ORDER, end.alias("end"), F.when(initial.isin("s", "u", "a"), initial).otherwise("-").alias("initial"))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("turn")) > 1
    fault = F.when(F.col("end") == "", "blank").when(again, "duplicate").when(~F.col("end").isin(".", "!", "?"), "truncated").otherwise("")
    by_turn = Window.partitionBy("conv_id").orderBy(*ORDER)
    legal = F.concat(F.lag("initial").over(by_turn), "initial").isin("su", "ua", "au")
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO).when(F.col("fault") == "truncated", F.translate(F.upper("initial"), "-", "_"))
    faults = marks.withColumn("fault", fault).select(
        "conv_id",
        *ORDER,
        F.greatest(F.coalesce(F.col("turn") - F.lag("turn").over(by_turn) - 1, F.lit(0)), F.lit(0)).alias("gap"),
        "fault",
        (~F.coalesce(legal, F.lit(True))).alias("illegal"),
        F.coalesce(symbol, "initial").alias("symbol"),
    )

    def plans(batches):
        def each():
            turns = (row for batch in batches for row in batch.itertuples(index=False))
            for conversation, own in groupby(turns, key=lambda row: row.conv_id):
                gaps, illegal, faults, symbols = 0, 0, dict.fromkeys(("blank", "duplicate", "truncated", ""), 0), []
                for row in own:
                    gaps += row.gap
                    illegal += row.illegal
                    faults[row.fault] += 1
                    symbols.append(row.symbol)
                yield conversation, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, *cheapest_edits("".join(symbols))

        for found in batched(each(), ROWS_AT_A_TIME):
            yield pd.DataFrame(found)

    kind = turns.schema["conv_id"].dataType.simpleString()
    # The window has brought each conversation together already, so this sorts nothing anew.
    marked = faults.sortWithinPartitions("conv_id", *ORDER).select("conv_id", "gap", "fault", "illegal", "symbol")
    return marked.mapInPandas(plans, f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """(conv_id, position, role, text): the turns after the edits of ``repair_plans``, inserted ones with an empty text.

    Texts are sorted once and pass through one at a time, so a conversation of
    any length fits; its turns come out together and in order.
    """
    limit_batches(turns.sparkSession)
    texts = _in_order(turns).withColumn("audit", F.lit(None).cast("string"))
    both = plans.select("conv_id", "audit").unionByName(texts, allowMissingColumns=True)
    # Each conversation's plan comes before its turns.
    both = both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *ORDER).select("conv_id", "audit", "role", "text")

    def repaired(batches):
        def each():
            rows = (row for batch in batches for row in batch.itertuples(index=False))
            for conversation, own in groupby(rows, key=lambda row: row.conv_id):
                edits, position, last = iter(next(own).audit), 0, ""
                for turn in chain(own, [None]):
                    # Insertions up to the turn's own edit; after the last turn, those that are left.
                    for edit in edits:
                        if edit != "D":
                            role = turn.role if edit == "K" else "assistant" if last.startswith("u") else "user"
                            yield conversation, position, role, "" if edit == "I" else turn.text
                            position, last = position + 1, role
                        if edit != "I":
                            break

        for found in batched(each(), ROWS_AT_A_TIME):
            yield pd.DataFrame(found)

    kind = turns.schema["conv_id"].dataType.simpleString()
    return both.mapInPandas(repaired, f"conv_id {kind}, position long, role string, text string")


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, sha256) of the lines ``role:text`` of conversations as ``repaired_turns`` returns them.

    Conversations without a turn have no row.
    """

    def digests(batches):
        def each():
            rows = (row for batch in batches for row in batch.itertuples(index=False))
            for conversation, own in groupby(rows, key=lambda row: row.conv_id):
                digest = hashlib.sha256()
                for row in own:
                    digest.update(f"{chr(10) if row.position else ''}{row.role}:{row.text}".encode("utf-8", "surrogatepass"))
                yield conversation, digest.hexdigest()

        for found in batched(each(), ROWS_AT_A_TIME):
            yield pd.DataFrame(found)

    return repaired.mapInPandas(digests, f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, sha256 string")


def repair_summary(turns: DataFrame) -> DataFrame:
    """``repair_plans`` with ``repaired_sha256``, the digest of each repaired conversation."""
    plans = repair_plans(turns)
    digests = conversation_digests(repaired_turns(turns, plans))
    empty = hashlib.sha256().hexdigest()
    return plans.join(digests, "conv_id", "left").select(*plans.columns, F.coalesce("sha256", F.lit(empty)).alias("repaired_sha256"))
