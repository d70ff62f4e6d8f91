"""Data-quality reports: tracking-code defects and unresolved references."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftscope.functions.calendar import week_start
from giftscope.functions.codes import CODE_LENGTH, is_missing_code, trimmed_length
from giftscope.plans.common import submissions_once
from giftscope.sources.warehouse import read_table

UPPER_CASE = r"\p{Lu}"
LEADING_SPACE = r"^\s"
NON_ASCII = r"[^\x00-\x7F]"


def code_quality_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per Monday-to-Sunday week: missing, valid and wrong-length codes, and defects among valid ones."""
    subs = submissions_once(spark, data_dir, "created_at", "source_code")
    code = F.col("source_code")
    missing = is_missing_code(code)
    valid = ~missing & (trimmed_length(code) == CODE_LENGTH)
    return subs.groupBy(week_start(F.to_date("created_at")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("submissions"),
        F.count_if(missing).alias("missing"),
        F.count_if(valid).alias("valid"),
        F.count_if(~missing & ~valid).alias("wrong_length"),
        F.count_if(valid & code.rlike(UPPER_CASE)).alias("upper_case"),
        F.count_if(valid & code.rlike(LEADING_SPACE)).alias("leading_space"),
        F.count_if(valid & code.rlike(NON_ASCII)).alias("non_ascii"),
    )


def code_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submissions (once each) per tracking-code length without trailing blanks; null codes have a null length.

    ``valid`` marks the lengths a valid code can have (only 20).
    """
    subs = submissions_once(spark, data_dir, "source_code")
    length = trimmed_length(F.col("source_code"))
    return subs.groupBy(length.cast("int").alias("code_length")).agg(F.count(F.lit(1)).alias("submissions")).withColumn(
        "valid", F.coalesce(F.col("code_length") == CODE_LENGTH, F.lit(False))
    )


def _references(rows: DataFrame, key: str, known: DataFrame) -> DataFrame:
    """One row: ``total`` rows, those whose ``key`` is null (``missing``), and those whose other ``key`` isn't in ``known`` (``unknown``).

    References and known keys are counted by key together.  The counts are
    combined before the shuffle, so a key that most rows share, null above
    all, arrives as one row per task.
    """
    both = rows.select(key, F.lit(1).alias("refers"), F.lit(0).alias("exists")).unionAll(
        known.where(F.col(key).isNotNull()).select(key, F.lit(0), F.lit(1))
    )
    keys = both.groupBy(key).agg(F.sum("refers").alias("refers"), F.max("exists").alias("exists"))
    return keys.agg(
        *[F.coalesce(F.sum(n), F.lit(0)).alias(name) for name, n in {
            "total": F.col("refers"),
            "missing": F.when(F.col(key).isNull(), F.col("refers")),
            "unknown": F.when(F.col(key).isNotNull() & (F.col("exists") == 0), F.col("refers")),
        }.items()]
    )


def referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per reference check with failing and total row counts."""
    subs = submissions_once(spark, data_dir, "distribution_id")
    gifts = read_table(spark, data_dir, "contributions")
    links = read_table(spark, data_dir, "contribution_codes")
    dists = read_table(spark, data_dir, "email_distributions")
    unknown, missing = F.col("unknown"), F.col("missing")

    def checks(rows: DataFrame, key: str, known: DataFrame, **failing) -> DataFrame:
        lines = [F.struct(F.lit(name).alias("check"), n.alias("failing"), F.col("total")) for name, n in failing.items()]
        return _references(rows, key, known).select(F.inline(F.array(*lines)))

    # Whether a submission exists doesn't depend on how often it was delivered.
    delivered = read_table(spark, data_dir, "form_submissions")
    return (
        checks(gifts, "submission_id", delivered, gift_without_submission=unknown, gift_null_submission=missing)
        .unionByName(checks(links, "contribution_id", gifts, link_unknown_gift=unknown + missing))
        .unionByName(checks(links, "code_id", read_table(spark, data_dir, "codes"), link_unknown_code=unknown))
        .unionByName(checks(subs, "distribution_id", dists, submission_unknown_send=unknown))
        .unionByName(checks(dists, "message_id", read_table(spark, data_dir, "email_messages"), send_unknown_message=unknown, send_null_message=missing))
    )


_S = "(SELECT DISTINCT submission_id, contact_id, form_id, created_at, is_new_contact, distribution_id, source_code FROM form_submissions)"

# Reference SQL (DuckDB).
CODE_QUALITY_WEEKLY_SQL = f"""
WITH s AS {_S},
c AS (SELECT created_at, source_code,
             source_code IS NULL OR length(rtrim(source_code)) = 0 AS missing,
             source_code IS NOT NULL AND length(rtrim(source_code)) = 20 AS valid FROM s)
SELECT CAST(date_trunc('week', created_at) AS DATE) AS week_start, count(*) AS submissions,
       count(*) FILTER (WHERE missing) AS missing, count(*) FILTER (WHERE valid) AS valid,
       count(*) FILTER (WHERE NOT missing AND NOT valid) AS wrong_length,
       count(*) FILTER (WHERE valid AND regexp_matches(source_code, '\\p{{Lu}}')) AS upper_case,
       count(*) FILTER (WHERE valid AND regexp_matches(source_code, '^\\s')) AS leading_space,
       count(*) FILTER (WHERE valid AND regexp_matches(source_code, '[^\\x00-\\x7F]')) AS non_ascii
FROM c GROUP BY 1
"""

REFERENTIAL_INTEGRITY_SQL = f"""
WITH s AS {_S}
SELECT 'gift_without_submission' AS "check",
       (SELECT count(*) FROM contributions c WHERE c.submission_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM s WHERE s.submission_id = c.submission_id)) AS failing,
       (SELECT count(*) FROM contributions) AS total
UNION ALL SELECT 'gift_null_submission', (SELECT count(*) FROM contributions WHERE submission_id IS NULL),
       (SELECT count(*) FROM contributions)
UNION ALL SELECT 'link_unknown_gift',
       (SELECT count(*) FROM contribution_codes l WHERE NOT EXISTS
          (SELECT 1 FROM contributions c WHERE c.contribution_id = l.contribution_id)),
       (SELECT count(*) FROM contribution_codes)
UNION ALL SELECT 'link_unknown_code',
       (SELECT count(*) FROM contribution_codes l WHERE l.code_id IS NOT NULL AND NOT EXISTS
          (SELECT 1 FROM codes k WHERE k.code_id = l.code_id)),
       (SELECT count(*) FROM contribution_codes)
UNION ALL SELECT 'submission_unknown_send',
       (SELECT count(*) FROM s WHERE s.distribution_id IS NOT NULL AND NOT EXISTS
          (SELECT 1 FROM email_distributions d WHERE d.distribution_id = s.distribution_id)),
       (SELECT count(*) FROM s)
UNION ALL SELECT 'send_unknown_message',
       (SELECT count(*) FROM email_distributions d WHERE d.message_id IS NOT NULL AND NOT EXISTS
          (SELECT 1 FROM email_messages m WHERE m.message_id = d.message_id)),
       (SELECT count(*) FROM email_distributions)
UNION ALL SELECT 'send_null_message', (SELECT count(*) FROM email_distributions WHERE message_id IS NULL),
       (SELECT count(*) FROM email_distributions)
"""

CODE_LENGTH_PROFILE_SQL = f"""
WITH s AS {_S}
SELECT CAST(length(rtrim(source_code)) AS INTEGER) AS code_length, count(*) AS submissions,
       coalesce(length(rtrim(source_code)) = 20, false) AS valid
FROM s GROUP BY 1, 3
"""
