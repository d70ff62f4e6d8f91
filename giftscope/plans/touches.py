"""Credit for gifts and donors, shared among all the submissions that led up to them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftscope.functions.codes import code_field, is_valid_code
from giftscope.operators.pieces import ROWS_PER_PIECE, previous_rows, running_sums
from giftscope.plans.common import submissions_once
from giftscope.plans.revenue import gifts_on_submissions
from giftscope.session import written
from giftscope.sources.warehouse import read_table

TOUCH_WINDOW_DAYS = 90
# Order of rows with one time: what starts a range, what it may hold, what ends it.
BEFORE, AT, AFTER = 0, 1, 2


def _touches(spark: SparkSession, data_dir: str, field: str) -> DataFrame:
    """(contact_id, created_at, submission_id, code): validly coded submissions with one field of their code."""
    subs = submissions_once(spark, data_dir, "contact_id", "created_at", "source_code", valid_only=True)
    return subs.select("contact_id", "created_at", "submission_id", code_field("source_code", field).alias("code"))


def touch_credit(gifts: DataFrame, touches: DataFrame, days: int = TOUCH_WINDOW_DAYS, rows_per_piece: int = ROWS_PER_PIECE) -> DataFrame:
    """(code, gifts, gift_credit, revenue_credit) with each gift shared equally among its touches.

    ``gifts`` has contribution_id, contact_id, created_at and amount;
    ``touches`` has contact_id, created_at, submission_id and code.  A gift's
    touches are those of its contact in the ``days`` before it and at its
    time; without any it goes whole to the null code.

    Gifts and touches are never paired.  First, the difference of two running
    counts of a contact's touches gives each gift the number of its touches.
    Then every touch takes, from running sums over the gifts, the shares of
    all gifts that it led up to.  A gift counts once for a code: for the
    code's earliest touch in the gift's window.
    """
    window = F.make_dt_interval(F.lit(days))
    order = ["at", "kind"]
    none = F.lit(None)
    ends = F.array(
        F.struct((F.col("created_at") - window).alias("at"), F.lit(BEFORE).alias("kind"), F.lit(-1).alias("sign")),
        F.struct(F.col("created_at").alias("at"), F.lit(AFTER).alias("kind"), F.lit(1).alias("sign")),
    )
    asked = gifts.select("contact_id", "contribution_id", "created_at", "amount", F.lit(0).alias("touch"), F.inline(ends))
    held = touches.select("contact_id", F.col("created_at").alias("at"), F.lit(AT).alias("kind"), F.lit(1).alias("touch"))
    counted = running_sums(asked.unionByName(held, allowMissingColumns=True), "contact_id", order, ["touch"], rows_per_piece)
    shared = (
        counted.where("sign IS NOT NULL")
        .groupBy("contribution_id")
        .agg(F.first("contact_id").alias("contact_id"), F.first("created_at").alias("at"), F.first("amount").alias("amount"), F.sum(F.col("sign") * F.col("touch_so_far")).alias("touches"))
    )
    shared = written(shared, "touch_credit")
    alone = shared.where("touches = 0").agg(F.count("*").alias("gifts"), F.sum("amount").cast("double").alias("revenue_credit")).where("gifts > 0")
    alone = alone.select(none.cast("string").alias("code"), "gifts", F.col("gifts").cast("double").alias("gift_credit"), "revenue_credit")

    # A touch's gifts begin with it; those not yet counted for its code, after the window of the code's touch before it.
    same_code = touches.withColumn("pair", F.struct("contact_id", "code"))
    same_code = previous_rows(same_code, "pair", ["created_at", "submission_id"], "created_at", rows_per_piece)
    counted_until = F.col("previous") + window
    overlaps = F.coalesce(counted_until >= F.col("created_at"), F.lit(False))
    marks = F.array(
        F.struct(F.col("created_at").alias("at"), F.lit(BEFORE).alias("kind"), F.lit(-1).alias("sign"), F.when(overlaps, 0).otherwise(-1).alias("new")),
        F.when(overlaps, F.struct(counted_until.alias("at"), F.lit(AFTER).alias("kind"), F.lit(0).alias("sign"), F.lit(-1).alias("new"))),
        F.struct((F.col("created_at") + window).alias("at"), F.lit(AFTER).alias("kind"), F.lit(1).alias("sign"), F.lit(1).alias("new")),
    )
    marked = same_code.select("contact_id", "code", F.inline(F.array_compact(marks)))
    share = 1 / F.col("touches")
    given = shared.where("touches > 0").select(
        "contact_id", "at", F.lit(AT).alias("kind"), F.lit(1).alias("gift"), share.alias("credit"), (F.col("amount").cast("double") * share).alias("revenue")
    )
    rows = given.unionByName(marked, allowMissingColumns=True).fillna(0, ["gift", "credit", "revenue"])
    summed = running_sums(rows, "contact_id", order, ["gift", "credit", "revenue"], rows_per_piece).where("sign IS NOT NULL")
    by_code = summed.groupBy("code").agg(
        F.sum(F.col("new") * F.col("gift_so_far")).alias("gifts"),
        F.sum(F.col("sign") * F.col("credit_so_far")).alias("gift_credit"),
        F.sum(F.col("sign") * F.col("revenue_so_far")).alias("revenue_credit"),
    )
    return by_code.where("gifts > 0").unionByName(alone)


def multi_touch_attribution(spark: SparkSession, data_dir: str, days: int = TOUCH_WINDOW_DAYS) -> DataFrame:
    """Gifts and revenue per campaign when every coded submission of the last ``days`` shares in a gift.

    Refunds are shared alike.  Over all campaigns and the null one, which gets
    gifts that no coded submission led up to, the credits add up to the number
    of gifts and their total.
    """
    gifts = gifts_on_submissions(spark, data_dir, "contact_id", "created_at")
    return touch_credit(gifts, _touches(spark, data_dir, "campaign"), days).withColumnRenamed("code", "campaign_code")


def removal_effects(steps: pd.DataFrame) -> pd.DataFrame:
    """(state, effect): the share of walks to 'gift' that is lost if every step into a state ends the walk.

    ``steps`` has state, next and n, their number.  Walks begin in 'start' and
    end in 'gift' or 'none'.  A walk that visits a state visits it ``visits``
    times on average, so one inverse gives all states' effects.
    """
    states = ["start", *sorted(set(steps["state"]) - {"start"})]
    counts = steps.pivot_table(index="state", columns="next", values="n", aggfunc="sum", fill_value=0)
    chances = counts.div(counts.sum(axis=1), axis=0).reindex(index=states, fill_value=0.0)
    visits = np.linalg.inv(np.eye(len(states)) - chances.reindex(columns=states, fill_value=0.0).to_numpy())
    wins = visits @ chances.reindex(columns=["gift"], fill_value=0.0).to_numpy()[:, 0]
    reached = visits[0] / np.diag(visits)
    effect = reached * wins / wins[0] if wins[0] > 0 else np.full(len(states), np.nan)
    return pd.DataFrame({"state": states, "effect": effect})[1:]


def channel_removal_effect(spark: SparkSession, data_dir: str, rows_per_piece: int = ROWS_PER_PIECE) -> DataFrame:
    """Per platform, the contacts it touched and the share of donors that would be lost without it.

    Each contact's coded submissions up to its first positive gift, or all of
    them, are a walk from platform to platform that ends in a gift or none.
    The steps are counted in Spark; only their counts, one for each two
    platforms that follow each other, reach the driver, which solves the chain.
    """
    gifts = read_table(spark, data_dir, "contributions").where("amount > 0 AND submission_id IS NOT NULL").select("submission_id").distinct()
    subs = submissions_once(spark, data_dir, "contact_id", "created_at")
    won = written(subs.join(gifts, "submission_id").groupBy("contact_id").agg(F.min("created_at").alias("won_at")), "removal_effect")
    touches = written(_touches(spark, data_dir, "platform"), "removal_effect").join(won, "contact_id", "left")
    path = touches.where("won_at IS NULL OR created_at <= won_at")
    path = written(path.select("contact_id", "created_at", "submission_id", "code", F.col("won_at").isNotNull().alias("won")), "removal_effect")
    # Prefixes keep codes apart from the chain's own states.
    state = F.concat(F.lit("p:"), "code")
    follow = previous_rows(path, "contact_id", ["created_at", "submission_id"], "code", rows_per_piece)
    between = follow.select(F.coalesce(F.concat(F.lit("p:"), "previous"), F.lit("start")).alias("state"), state.alias("next"))
    last = path.groupBy("contact_id").agg(F.max_by("code", F.struct("created_at", "submission_id")).alias("code"), F.first("won").alias("won"))
    ends = last.select(state.alias("state"), F.when(F.col("won"), "gift").otherwise("none").alias("next"))
    steps = between.unionByName(ends).groupBy("state", "next").agg(F.count("*").alias("n")).toPandas()
    schema = "platform_code string, removal_effect double, share double"
    effects = removal_effects(steps) if len(steps) else pd.DataFrame({"state": [], "effect": []})
    total = effects["effect"].sum()
    rows = [(s[2:], None, None) if np.isnan(e) else (s[2:], float(e), float(e / total)) for s, e in zip(effects["state"], effects["effect"])]
    paths = path.select("contact_id", F.col("code").alias("platform_code")).distinct().groupBy("platform_code").agg(F.count("*").alias("paths"))
    return paths.join(spark.createDataFrame(rows, schema), "platform_code").select("platform_code", "paths", "removal_effect", "share")


# Reference SQL (DuckDB).
MULTI_TOUCH_ATTRIBUTION_SQL = """
WITH s AS (SELECT DISTINCT submission_id, contact_id, created_at, source_code FROM form_submissions),
g AS (SELECT contribution_id, contact_id, created_at, CAST(amount AS DOUBLE) AS amount FROM contributions JOIN s USING (submission_id) WHERE amount IS NOT NULL),
t AS (SELECT contact_id, created_at, lower(substr(source_code, 11, 3)) AS campaign_code FROM s
      WHERE source_code IS NOT NULL AND length(rtrim(source_code)) = 20),
p AS (SELECT g.contribution_id, g.amount, t.campaign_code, count(*) OVER (PARTITION BY g.contribution_id) AS k
      FROM g LEFT JOIN t ON t.contact_id = g.contact_id AND t.created_at <= g.created_at AND t.created_at >= g.created_at - INTERVAL 90 DAY)
SELECT campaign_code, count(DISTINCT contribution_id) AS gifts, sum(1.0::DOUBLE / k) AS gift_credit, sum(amount / k) AS revenue_credit
FROM p GROUP BY campaign_code
"""
