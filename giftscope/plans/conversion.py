"""From submissions to gifts: conversion, first and last touch, time to first gift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftscope.functions.codes import clean_code, code_field, is_valid_code
from giftscope.functions.formatting import safe_ratio
from giftscope.operators.pieces import HOT, PIECE, ROWS_PER_PIECE, earlier_pieces, join_carry, piece_window, split_hot_keys
from giftscope.plans.common import submissions_once
from giftscope.plans.submissions import gifts_per_submission
from giftscope.sources.warehouse import read_table

MONEY_SUM = "decimal(29,4)"


def form_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per form: submissions, those with a gift, conversion rate, gifts and revenue."""
    subs = submissions_once(spark, data_dir, "form_id")
    per_sub = subs.join(gifts_per_submission(spark, data_dir), "submission_id", "left")
    return (
        per_sub.groupBy("form_id")
        .agg(
            F.count(F.lit(1)).alias("submissions"),
            F.count("gifts").alias("converted"),
            F.sum(F.coalesce("gifts", F.lit(0))).cast("bigint").alias("gifts"),
            F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY_SUM).alias("revenue"),
        )
        .select("form_id", "submissions", "converted", safe_ratio(F.col("converted"), F.col("submissions")).alias("conversion"), "gifts", "revenue")
    )


def submission_gift_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per platform code of validly coded submissions: how many produced a gift of positive amount."""
    subs = submissions_once(spark, data_dir, "source_code", valid_only=True)
    givers = (
        read_table(spark, data_dir, "contributions")
        .where((F.col("amount") > 0) & F.col("submission_id").isNotNull())
        .select("submission_id")
        .distinct()
        .withColumn("gave", F.lit(True))
    )
    return (
        subs.join(givers, "submission_id", "left")
        .groupBy(code_field("source_code", "platform").alias("platform_code"))
        .agg(F.count(F.lit(1)).alias("submissions"), F.count("gave").alias("converted"))
        .withColumn("conversion", safe_ratio(F.col("converted"), F.col("submissions")))
    )


def first_gift_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per donor: first submission, first submission carrying a positive gift, and the days between."""
    subs = submissions_once(spark, data_dir, "contact_id", "created_at")
    givers = (
        read_table(spark, data_dir, "contributions")
        .where((F.col("amount") > 0) & F.col("submission_id").isNotNull())
        .select("submission_id")
        .distinct()
        .withColumn("gave", F.lit(True))
    )
    per_contact = (
        subs.join(givers, "submission_id", "left")
        .groupBy("contact_id")
        .agg(F.min("created_at").alias("first_submission_at"), F.min(F.when(F.col("gave"), F.col("created_at"))).alias("first_gift_at"))
        .where(F.col("first_gift_at").isNotNull())
    )
    return per_contact.withColumn(
        "lag_days", F.datediff(F.to_date("first_gift_at"), F.to_date("first_submission_at")).cast("int")
    )


def first_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per contact, the earliest validly coded submission (ties: smaller id) and its channel fields.

    The earliest row is picked with a min over (created_at, submission_id)
    structs, an aggregate that is combined map-side, so a contact with many
    submissions costs no more than one with few.
    """
    subs = submissions_once(spark, data_dir, "contact_id", "created_at", "source_code", valid_only=True)
    first = subs.groupBy("contact_id").agg(F.min(F.struct("created_at", "submission_id", "source_code")).alias("t"))
    code = clean_code(F.col("t.source_code"))
    return first.select(
        "contact_id",
        F.col("t.submission_id").alias("submission_id"),
        F.col("t.created_at").alias("created_at"),
        code.alias("clean_code"),
        F.substring(code, 1, 3).alias("program_code"),
        F.substring(code, 4, 3).alias("platform_code"),
        F.substring(code, 7, 2).alias("medium_code"),
        F.substring(code, 11, 3).alias("campaign_code"),
    )


def last_touch_before_gift(spark: SparkSession, data_dir: str, rows_per_piece: int = ROWS_PER_PIECE) -> DataFrame:
    """For each gift, the contact's latest validly coded submission at or before the gift's submission.

    An as-of join without pairing rows.  Submissions (deduplicated once)
    are left-joined to their gifts on submission_id, and every joined row
    emits a touch event (when its code is valid) and a gift event (when it
    has a gift).  The events of a contact form one time-ordered stream
    (touches before gifts at equal times, touches by id), and each gift takes
    the last touch seen so far.  A touch repeated for a submission with two
    gifts is the same touch, so the result does not change.

    A contact with more than ``rows_per_piece`` events is cut into
    pieces (see ``giftscope.operators.pieces``): each piece is sorted by its
    own task, and a gift with no touch earlier in its piece takes the last
    touch of the contact's earlier pieces from a one-row-per-piece summary.
    """
    subs = submissions_once(spark, data_dir, "contact_id", "created_at", "source_code")
    gifts = read_table(spark, data_dir, "contributions").where(F.col("submission_id").isNotNull()).select("contribution_id", "submission_id")
    joined = subs.join(gifts, "submission_id", "left")
    touch = F.struct(
        F.col("submission_id").alias("touch_submission_id"),
        F.col("created_at").alias("touch_at"),
        clean_code("source_code").alias("touch_code"),
    )
    no_touch = F.lit(None).cast("struct<touch_submission_id:bigint,touch_at:timestamp_ntz,touch_code:string>")
    events = F.array(
        F.when(is_valid_code("source_code"), F.struct(
            F.lit(0).alias("kind"), F.col("submission_id").alias("touch_id"), F.lit(None).cast("bigint").alias("gift_id"), touch.alias("touch")
        )),
        F.when(F.col("contribution_id").isNotNull(), F.struct(
            F.lit(1).alias("kind"), F.lit(None).cast("bigint").alias("touch_id"), F.col("contribution_id").alias("gift_id"), no_touch.alias("touch")
        )),
    )
    stream = joined.select("contact_id", F.col("created_at").alias("at"), F.inline(F.array_compact(events)))
    stream, any_hot = split_hot_keys(stream, "contact_id", ["at", "kind", "touch_id", "gift_id"], rows_per_piece)
    w = piece_window("contact_id", "at", "kind", "touch_id")
    gift_rows = stream.withColumn("last_touch", F.last("touch", ignorenulls=True).over(w)).where(F.col("kind") == 1)
    if any_hot:
        summary = (
            stream.where(F.col(HOT))
            .groupBy("contact_id", PIECE)
            .agg(F.max_by("touch", F.when(F.col("kind") == 0, F.struct("at", "touch_id"))).alias("piece_touch"))
        )
        carry = earlier_pieces(summary, "contact_id", {"carried": lambda before: F.last("piece_touch", ignorenulls=True).over(before)})
        gift_rows = join_carry(gift_rows, carry, "contact_id").withColumn("last_touch", F.coalesce("last_touch", "carried"))
    return gift_rows.select(
        F.col("gift_id").alias("contribution_id"),
        "contact_id",
        F.col("at").alias("gift_at"),
        F.col("last_touch.touch_submission_id").alias("touch_submission_id"),
        F.col("last_touch.touch_at").alias("touch_at"),
        F.col("last_touch.touch_code").alias("touch_code"),
    )


_S = "(SELECT DISTINCT submission_id, contact_id, form_id, created_at, is_new_contact, distribution_id, source_code FROM form_submissions)"
_VALID = "source_code IS NOT NULL AND length(rtrim(source_code)) = 20"

# Reference SQL (DuckDB).
FORM_PERFORMANCE_SQL = f"""
WITH s AS {_S},
g AS (SELECT submission_id, count(*) AS gifts, sum(amount) AS revenue FROM contributions GROUP BY 1)
SELECT form_id, count(*) AS submissions, count(g.gifts) AS converted, count(g.gifts) / count(*) AS conversion,
       coalesce(sum(g.gifts), 0) AS gifts, CAST(coalesce(sum(g.revenue), 0) AS DECIMAL(29,4)) AS revenue
FROM s LEFT JOIN g USING (submission_id) GROUP BY form_id
"""

SUBMISSION_GIFT_CONVERSION_SQL = f"""
WITH s AS {_S}
SELECT lower(substr(source_code, 4, 3)) AS platform_code, count(*) AS submissions,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM contributions c WHERE c.submission_id = s.submission_id AND c.amount > 0)) AS converted,
       converted / submissions AS conversion
FROM s WHERE {_VALID} GROUP BY 1
"""

FIRST_GIFT_LAG_SQL = f"""
WITH s AS {_S},
g AS (SELECT DISTINCT submission_id FROM contributions WHERE amount > 0),
c AS (SELECT contact_id, min(created_at) AS first_submission_at,
             min(created_at) FILTER (WHERE submission_id IN (SELECT submission_id FROM g)) AS first_gift_at
      FROM s GROUP BY 1)
SELECT contact_id, first_submission_at, first_gift_at,
       CAST(CAST(first_gift_at AS DATE) - CAST(first_submission_at AS DATE) AS INTEGER) AS lag_days
FROM c WHERE first_gift_at IS NOT NULL
"""

FIRST_TOUCH_ATTRIBUTION_SQL = f"""
WITH s AS {_S},
r AS (SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY created_at, submission_id) AS rn FROM s WHERE {_VALID})
SELECT contact_id, submission_id, created_at, lower(rtrim(source_code)) AS clean_code,
       lower(substr(rtrim(source_code), 1, 3)) AS program_code, lower(substr(rtrim(source_code), 4, 3)) AS platform_code,
       lower(substr(rtrim(source_code), 7, 2)) AS medium_code, lower(substr(rtrim(source_code), 11, 3)) AS campaign_code
FROM r WHERE rn = 1
"""

LAST_TOUCH_BEFORE_GIFT_SQL = f"""
WITH s AS {_S},
g AS (SELECT c.contribution_id, s.contact_id, s.created_at AS gift_at FROM contributions c JOIN s ON s.submission_id = c.submission_id),
t AS (SELECT contact_id, submission_id, created_at, lower(rtrim(source_code)) AS code FROM s WHERE {_VALID}),
m AS (
  SELECT g.contribution_id, g.contact_id, g.gift_at, t.submission_id AS touch_submission_id, t.created_at AS touch_at,
         t.code AS touch_code,
         row_number() OVER (PARTITION BY g.contribution_id ORDER BY t.created_at DESC NULLS LAST, t.submission_id DESC NULLS LAST) AS rn
  FROM g LEFT JOIN t ON t.contact_id = g.contact_id AND t.created_at <= g.gift_at
)
SELECT contribution_id, contact_id, gift_at, touch_submission_id, touch_at, touch_code FROM m WHERE rn = 1
"""
