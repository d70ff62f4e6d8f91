"""Mixing sources to target weights by entropy balancing.

Every document gets the rate at which a training run should repeat it: the
rates that meet the token targets while staying as close as possible, in
relative entropy, to taking each document once.  They have the form
``exp(sum of the document's multipliers)``, one multiplier per constraint,
and the multipliers minimise a convex dual that Newton's method solves in a
few steps.  Documents with the same constrained attributes share a rate, so
the sums of each step run over attribute combinations, not documents.  The
rates are then rounded to whole copies, a source's documents in order of size.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftscope.llm.common import read_documents
from giftscope.operators.pieces import ROWS_PER_PIECE, running_sums
from giftscope.session import written

# Words as runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
# Weights dealt to the sources in order, again and again.
SOURCE_WEIGHTS = (5, 2, 1)
# How often a document may be repeated; more copies teach a model little.
MAX_REPEATS = 3
MAX_STEPS = 50
# Rows (a few numbers each, one for each size of a source's documents) up to which they are sent to every executor.
BROADCAST_ROWS = 1_000_000
TOLERANCE = 1e-9


def word_count(text: str = "text"):
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def capped_targets(sizes: np.ndarray, weights: np.ndarray, max_repeats: float = MAX_REPEATS) -> np.ndarray:
    """Shares of the total size by weight, none above ``max_repeats`` times its source's size.

    What a capped source can't take is shared among the others by weight.
    """
    targets, free, left = np.zeros(len(sizes)), np.ones(len(sizes), dtype=bool), float(sizes.sum())
    while free.any():
        share = left * weights / weights[free].sum()
        over = free & (share > max_repeats * sizes)
        if not over.any():
            targets[free] = share[free]
            break
        targets[over] = max_repeats * sizes[over]
        left -= targets[over].sum()
        free &= ~over
    return targets


def source_targets(docs: DataFrame, source: str = "source", size: str = "size", weights=SOURCE_WEIGHTS, max_repeats=MAX_REPEATS) -> pd.DataFrame:
    """(source, source_size, target): one row per source, by code point, the null source last."""
    found = docs.groupBy(F.col(source).alias("source")).agg(F.sum(size).alias("source_size")).collect()
    names = sorted(found, key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = np.array([r["source_size"] or 0 for r in names], dtype=np.int64)
    targets = capped_targets(sizes, np.resize(np.array(weights, dtype=float), len(names)), max_repeats)
    return pd.DataFrame({"source": pd.Series([r["source"] for r in names], dtype=object), "source_size": sizes, "target": targets})


def solved(hessian: tuple[np.ndarray, np.ndarray, np.ndarray], gap: np.ndarray) -> np.ndarray:
    """The Newton step for a gap by conjugate gradients; the Hessian has rows, columns and values."""
    row, column, value = hessian
    scale = np.bincount(row, value * (row == column), len(gap))
    scale = np.where(scale > 0, scale, 1.0)
    step, rest = np.zeros(len(gap)), gap.astype(float)
    way = near = rest / scale
    for _ in range(10 * len(gap)):
        length = rest @ near
        if length <= 1e-24 * max(1.0, gap @ gap / scale.max()):
            break
        along = np.bincount(row, value * way[column], len(gap))
        if way @ along <= 0:
            break
        step, rest = step + length / (way @ along) * way, rest - length / (way @ along) * along
        near = rest / scale
        way = near + rest @ near / length * way
    return step


def balance(docs: DataFrame, size: str, targets: Mapping[str, Mapping]) -> tuple[dict[str, dict], int]:
    """Log multipliers ``{column: {value: multiplier}}`` with which the sizes meet the targets, and the steps taken.

    ``targets`` names for each constrained column the size that each of its
    values should have; the columns' totals should agree.  A value whose
    target or size is 0 gets minus infinity: its documents are not taken.
    The search starts with every document taken once.  Each Newton step sums
    the gradient and the Hessian over the attribute combinations on the
    executors.  The driver gets a number for each two values that occur together.
    """
    columns = list(targets)
    levels = [(c, v) for c in columns for v in targets[c]]
    place = {level: k for k, level in enumerate(levels)}
    aim = np.array([float(targets[c][v]) for c, v in levels])
    cells = written(docs.groupBy(*columns).agg(F.sum(size).cast("double").alias("balance_mass")).where("balance_mass > 0"), "balance")

    def sums(multipliers: np.ndarray) -> tuple[np.ndarray, tuple]:
        def part(batches):
            for batch in batches:
                at = np.array([[place.get((c, None if pd.isna(v) else v), -1) for v in batch[c]] for c in columns]).T
                known = (at >= 0).all(axis=1)
                at, rate = at[known], batch["balance_mass"].to_numpy()[known]
                rate = rate * np.exp(multipliers[at].sum(axis=1))
                for a in at.T:
                    for b in at.T:
                        yield pd.DataFrame({"a": a, "b": b, "taken": rate})

        found = cells.mapInPandas(part, "a int, b int, taken double").groupBy("a", "b").agg(F.sum("taken").alias("taken")).toPandas()
        hessian = tuple(found[c].to_numpy() for c in ("a", "b", "taken"))
        own = hessian[0] == hessian[1]
        return np.bincount(hessian[0][own], hessian[2][own], len(levels)), hessian

    have, hessian = sums(np.zeros(len(levels)))
    live, steps = (aim > 0) & (have > 0), 0
    multipliers = np.where(live, 0.0, -np.inf)
    if not live.all():
        have, hessian = sums(multipliers)
    while np.abs(have - aim)[live].max(initial=0.0) > TOLERANCE * max(aim.sum(), 1.0) and steps < MAX_STEPS:
        step = solved(hessian, np.where(live, have - aim, 0.0))
        multipliers[live] -= np.clip(step, -2, 2)[live]
        have, hessian = sums(multipliers)
        steps += 1
    return {c: {v: float(multipliers[place[c, v]]) for v in targets[c]} for c in columns}, steps


def _keyed(docs: DataFrame, text: str, source: str, key: str) -> DataFrame:
    """``docs`` with queue (its source, never null), size in words, and mark (a hash that puts equal sizes in order)."""
    keyed = docs.withColumns({"queue": F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")), "size": word_count(text)})
    return keyed.withColumn("mark", F.xxhash64(F.col(key).cast("string"), "queue", "size"))


def copies_by_size(sized: DataFrame, weights=SOURCE_WEIGHTS, max_repeats=MAX_REPEATS, rows_per_piece: int = ROWS_PER_PIECE) -> DataFrame:
    """(queue, size, source_size, target, rate, copies, last_mark): how often documents of a source and size are taken.

    ``sized`` has source, queue, size and mark.  Those with marks up to
    ``last_mark`` are taken once more than ``copies``.

    A source's documents stand in order of size, and the rates are added up
    along them: those of one size are taken as often as the sum passes a whole
    number.  So the words taken differ from the target by the longest document
    at most, however the rows are stored.
    """
    plan = source_targets(sized, "source", "size", weights, max_repeats)
    tilt = balance(sized, "size", {"source": dict(zip(plan["source"], plan["target"]))})[0]["source"] if len(plan) else {}
    sources = sized.sparkSession.createDataFrame(
        [("" if s is None else f"={s}", int(n), float(t), min(round(float(np.exp(tilt[s])), 9), max_repeats)) for s, n, t in plan.itertuples(index=False)],
        "queue string, source_size long, target double, rate double",
    )
    # Written, its size tells Spark whether to broadcast it.
    counts = running_sums(sized.groupBy("queue", "size").agg(F.count("*").alias("n")), "queue", ["size"], ["n"], rows_per_piece).join(written(sources, "source_mix"), "queue")
    start = F.pmod(F.xxhash64("queue", F.lit("start")), F.lit(1 << 20)) / (1 << 20)
    passed = lambda place: F.floor(place * F.col("rate") + start)
    due = counts.withColumn("due", passed(F.col("n_so_far")) - passed(F.col("n_so_far") - F.col("n")))
    due = due.select("queue", "size", "source_size", "target", "rate", F.expr("due div n").alias("copies"), F.expr("due % n").alias("more"))
    due = written(due, "source_mix")
    ranked = sized.select(F.struct("queue", "size").alias("group"), "mark", F.lit(1).alias("place"))
    ranked = running_sums(ranked, "group", ["mark"], ["place"], rows_per_piece).select("group.*", "mark", F.col("place_so_far").alias("more"))
    last = ranked.join(due.where("more > 0").select("queue", "size", "more"), ["queue", "size", "more"]).select("queue", "size", F.col("mark").alias("last_mark"))
    return written(due.drop("more").join(last, ["queue", "size"], "left"), "source_mix")


def _with_copies(keyed: DataFrame, by_size: DataFrame) -> DataFrame:
    if by_size.count() <= BROADCAST_ROWS:
        by_size = F.broadcast(by_size)
    once_more = F.coalesce(F.col("mark") <= F.col("last_mark"), F.lit(False)).cast("int")
    return keyed.join(by_size, ["queue", "size"]).withColumn("copies", F.col("copies") + once_more)


def copies_of(docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id", weights=SOURCE_WEIGHTS, max_repeats=MAX_REPEATS, rows_per_piece: int = ROWS_PER_PIECE) -> DataFrame:
    """(doc_id, source, size, source_size, target, rate, copies, taken): how often each document is taken.

    Sizes are words; a null text has none.  Every source, the null one
    included, gets a target by weight.  ``taken`` counts the words of all copies.
    """
    sized = _keyed(docs, text, source, key).select(F.col(key).alias("doc_id"), F.col(source).cast("string").alias("source"), "queue", "size", "mark")
    sized = written(sized, "source_mix")
    found = _with_copies(sized, copies_by_size(sized, weights, max_repeats, rows_per_piece))
    return found.select("doc_id", "source", "size", "source_size", "target", "rate", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document the mix takes, with its source's size and target in words."""
    found = copies_of(read_documents(spark, data_dir).select("doc_id", "source", "text"))
    return found.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def repeat_to_mix(docs: DataFrame) -> DataFrame:
    """``docs`` with every document as often as the mix takes it; documents that it doesn't take go.

    Null and empty texts, which add no words, are taken at their source's rate
    like others.  Copies are equal in all columns.
    """
    keyed = _keyed(docs.select(F.struct("*").alias("doc"), "doc_id", "source", "text"), "text", "source", "doc_id")
    sized = written(keyed.select("source", "queue", "size", "mark"), "source_mix")
    # Texts stay where they are: the numbers by source and size come to them.
    taken = _with_copies(keyed, copies_by_size(sized)).where("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy")).select("doc.*")
