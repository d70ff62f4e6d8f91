"""Sketch-based aggregates for dashboards over very large submission volumes.

These use Spark's mergeable sketches (HyperLogLog++ for distinct counts,
Greenwald-Khanna quantile summaries for percentiles), whose per-group memory
is fixed however many rows a group holds, and which combine map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftscope.functions.codes import clean_code, code_field, is_valid_code
from giftscope.plans.common import submissions_once
from giftscope.plans.revenue import gifts_on_submissions
from giftscope.sources.warehouse import read_table

# Relative standard deviation of the distinct-count sketch (about 1%).
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000
# Share of validly coded submissions that makes a code a heavy hitter.
HEAVY_HITTER_SHARE = 0.01


def approx_distinct_contacts_by_campaign(spark: SparkSession, data_dir: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct contacts per campaign code of validly coded submissions.

    Repeated deliveries cannot change a distinct count, so no deduplication
    shuffle is needed: each task sketches its rows and the sketches merge.
    """
    subs = read_table(spark, data_dir, "form_submissions").where(is_valid_code("source_code"))
    return subs.groupBy(code_field("source_code", "campaign").alias("campaign_code")).agg(
        F.approx_count_distinct("contact_id", rsd).cast("double").alias("contacts")
    )


def approx_gift_quantiles_by_platform(spark: SparkSession, data_dir: str, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact gift counts and estimated 50th, 90th and 99th percentile amounts per platform code."""
    gifts = gifts_on_submissions(spark, data_dir, "source_code", valid_only=True)
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (
        gifts.groupBy(code_field("source_code", "platform").alias("platform_code"))
        .agg(F.count(F.lit(1)).alias("gifts"), q.alias("q"))
        .select("platform_code", "gifts", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def approx_top_source_codes(spark: SparkSession, data_dir: str, min_share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Tracking codes carried by at least ``min_share`` of validly coded submissions, with their shares.

    Counts per code are exact (one aggregation, combined map-side); the
    total is a scalar subquery over the same counts.
    """
    subs = submissions_once(spark, data_dir, "source_code", valid_only=True)
    counts = subs.groupBy(clean_code("source_code").alias("clean_code")).agg(F.count(F.lit(1)).alias("n"))
    total = counts.select(F.sum("n")).scalar()
    return counts.select("clean_code", (F.col("n") / total).alias("share")).where(F.col("share") >= min_share)


# Reference SQL (DuckDB) for the heavy hitters, computed exactly.
APPROX_TOP_SOURCE_CODES_SQL = """
WITH s AS (SELECT DISTINCT submission_id, lower(rtrim(source_code)) AS clean_code FROM form_submissions
           WHERE source_code IS NOT NULL AND length(rtrim(source_code)) = 20),
c AS (SELECT clean_code, count(*) / sum(count(*)) OVER () AS share FROM s GROUP BY 1)
SELECT clean_code, share FROM c WHERE share >= 0.01
"""
