"""Forms that broke or took off, and the paths through forms that end in a first gift."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftscope.plans.common import submissions_once
from giftscope.session import written
from giftscope.sources.warehouse import read_table

# Costs of equal divisions can differ by rounding.
SAME = 1e-9


def best_periods(counts: np.ndarray, totals: np.ndarray, penalty: float) -> list[int]:
    """First days of the periods into which a series of daily counts falls at the least cost.

    A period costs ``penalty`` less the log-likelihood ``n * ln(n / total)`` of
    its share of the totals.  Of equal divisions the one with the fewest
    periods counts, then the one with the earliest starts.
    """
    days = len(counts)
    n_until, total_until = np.append(0, np.cumsum(counts)), np.append(0, np.cumsum(totals))
    cost, periods, after = np.zeros(days + 1), np.zeros(days + 1, dtype=int), np.zeros(days + 1, dtype=int)
    for day in range(days - 1, -1, -1):
        n = n_until[day + 1 :] - n_until[day]
        total = total_until[day + 1 :] - total_until[day]
        ways = penalty - n * np.log(np.maximum(n, 1) / total) + cost[day + 1 :]
        least = np.flatnonzero(ways <= ways.min() + SAME * max(1.0, abs(ways.min())))
        end = least[np.argmin(periods[day + 1 :][least])]
        cost[day], periods[day], after[day] = ways[end], periods[day + 1 + end] + 1, day + 1 + end
    starts = [0]
    while after[starts[-1]] < days:
        starts.append(int(after[starts[-1]]))
    return starts


def form_breakpoints(spark: SparkSession, data_dir: str, penalty: float = 15.0) -> DataFrame:
    """Each form's periods of constant share among all submissions, with the days on which they begin and end.

    A form that stops working, or takes off, begins a new period; the yearly
    rise of all forms together doesn't.  Submissions are counted by form and
    day in Spark, so each form's search sees one number a day, and the totals
    that it is compared with, one number a day as well, go to every task.
    """
    subs = submissions_once(spark, data_dir, "form_id", "created_at")
    daily = written(subs.groupBy("form_id", F.to_date("created_at").alias("day")).agg(F.count("*").alias("n")), "form_breakpoints")
    totals = daily.groupBy("day").agg(F.sum("n").alias("n")).orderBy("day").toPandas()
    place = {day: k for k, day in enumerate(totals["day"])}
    every = totals["n"].to_numpy(dtype=np.int64)

    def periods(form: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(len(every), dtype=np.int64)
        counts[form["day"].map(place).to_numpy()] = form["n"]
        starts = np.array(best_periods(counts, every, penalty))
        ends = np.append(starts[1:], len(every)) - 1
        n = np.add.reduceat(counts, starts)
        days = totals["day"].to_numpy()
        return pd.DataFrame({"form_id": form["form_id"].iloc[0], "period_index": np.arange(len(starts)) + 1, "first_day": days[starts], "last_day": days[ends], "submissions": n, "share": n / np.add.reduceat(every, starts)})

    schema = "form_id long, period_index int, first_day date, last_day date, submissions long, share double"
    return daily.groupBy("form_id").applyInPandas(periods, schema)


def common_sequences(paths: DataFrame, rows: int) -> DataFrame:
    """(forms, donors): the sequences that occur, with others in between or not, in at least ``rows`` of the ``path`` arrays."""
    count = paths.count()
    empty = paths.sparkSession.createDataFrame([], "forms array<bigint>, donors bigint")
    if count < rows:
        return empty
    # Half a row less, so that rounding can't ask for one more.
    miner = PrefixSpan(minSupport=(rows - 0.5) / count, maxPatternLength=2**31 - 1, sequenceCol="path")
    found = miner.findFrequentSequentialPatterns(paths.select(F.transform("path", lambda form: F.array(form)).alias("path")))
    return found.select(F.flatten("sequence").alias("forms"), F.col("freq").alias("donors"))


def paths_to_first_gift(spark: SparkSession, data_dir: str, min_share: float = 0.0002) -> DataFrame:
    """Sequences of forms that donors filled in before they first gave, and the share of donors who did.

    Sequences of any length count if at least two donors, and ``min_share`` of
    them, share them.  Donors without an earlier form count among all donors.
    A donor's forms up to the first gift are one array.
    """
    gifts = read_table(spark, data_dir, "contributions").where("amount > 0 AND submission_id IS NOT NULL").select("submission_id").distinct()
    subs = submissions_once(spark, data_dir, "contact_id", "form_id", "created_at")
    place = F.struct("created_at", "submission_id")
    first = written(subs.join(gifts, "submission_id").groupBy("contact_id").agg(F.min(place).alias("first")), "first_gifts")
    donors = first.count()
    before = subs.join(first, "contact_id").where(place < F.col("first")).groupBy("contact_id")
    paths = before.agg(F.array_sort(F.collect_list(F.struct("created_at", "submission_id", "form_id"))).alias("forms"))
    paths = written(paths.select(F.col("forms.form_id").alias("path")), "first_gifts")
    found = common_sequences(paths, max(2, math.ceil(min_share * donors - SAME)))
    return found.select("forms", "donors", (F.col("donors") / F.lit(max(donors, 1))).alias("share"))
