"""The gift-level attribution table and the code-level views behind it.

The attribution table holds validly coded submissions (once each) left-joined
to their gifts, the gifts' code links and the code table, with the tracking
code split into eight fields and seven of them labelled from the dictionary.
Its grain is one row per submission, gift and code link: a gift with two
links appears twice, and a dictionary key held by two rows repeats the row.
Sum money before the code-link join, never over this table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftscope.functions.codes import LABELLED_DIMENSIONS, decode_fields
from giftscope.operators.dictionary import enrich_dimensions, normalize_dictionary
from giftscope.operators.joins import broadcast_if_small, merge_left as merge_left_join
from giftscope.plans.common import submissions_once
from giftscope.session import new_output_path
from giftscope.sources.sinks import write_parquet
from giftscope.sources.warehouse import query_tables, read_table

ATTRIBUTION_COLUMNS = [
    "submission_id", "contact_id", "form_id", "created_date", "is_new_contact", "distribution_id", "source_code", "amount",
    "program_code", "platform_code", "medium_code", "fiscal_year_code", "campaign_code", "audience_code", "creative_code",
    "iteration_code", "program_label", "platform_label", "medium_label", "fiscal_year_label", "campaign_label",
    "audience_label", "creative_label",
]


def gift_code_links(contributions: DataFrame, links: DataFrame, codes: DataFrame) -> DataFrame:
    """Gifts left-joined to their code links and the code table: one row per gift and link.

    Both gift-side tables are keyed by contribution_id, so they meet in one
    shuffle; the code table is small and broadcast after a size check.
    """
    gifts = contributions.select("contribution_id", "submission_id", "amount")
    linked = gifts.join(links.select("contribution_id", "code_id"), "contribution_id", "left")
    code_ids = broadcast_if_small(codes.select("code_id"))
    return linked.join(code_ids, "code_id", "left").select("submission_id", "contribution_id", "code_id", "amount")


def attribution_rows(spark: SparkSession, data_dir: str, dictionary_dir: str | None = None) -> DataFrame:
    """The attribution table as a lazy plan (see the module docstring).

    ``dictionary_dir`` is where the code dictionary lives when it is kept
    apart from the warehouse tables (default: the same folder).
    """
    subs = submissions_once(
        spark, data_dir, "contact_id", "form_id", "created_at", "is_new_contact", "distribution_id", "source_code", valid_only=True
    )
    gifts = gift_code_links(
        read_table(spark, data_dir, "contributions"),
        read_table(spark, data_dir, "contribution_codes"),
        read_table(spark, data_dir, "codes"),
    )
    joined = subs.join(gifts, "submission_id", "left")
    decoded = joined.select(
        "submission_id", "contact_id", "form_id", F.to_date("created_at").alias("created_date"), "is_new_contact",
        "distribution_id", "source_code", "amount", *[c.alias(n) for n, c in decode_fields("source_code").items()],
    )
    dictionary = read_table(spark, dictionary_dir or data_dir, "code_dictionary")
    return enrich_dimensions(decoded, dictionary).select(*ATTRIBUTION_COLUMNS)


def valid_coded_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form submissions, once each, whose tracking code is present and 20 characters long after trailing blanks go."""
    return submissions_once(
        spark, data_dir, "contact_id", "form_id", "created_at", "is_new_contact", "distribution_id", "source_code", "synced_at",
        valid_only=True,
    )


def labelled_submissions(spark: SparkSession, data_dir: str, dictionary_dir: str | None = None) -> DataFrame:
    """Validly coded submissions, once each, with the eight code fields and the seven dictionary labels.

    An unknown code value keeps its row with a null label; a dictionary key
    claimed by several rows repeats the row, as in the attribution table.
    """
    subs = submissions_once(spark, data_dir, "source_code", valid_only=True)
    decoded = subs.select("submission_id", "source_code", *[c.alias(n) for n, c in decode_fields("source_code").items()])
    dictionary = read_table(spark, dictionary_dir or data_dir, "code_dictionary")
    return enrich_dimensions(decoded, dictionary).select("submission_id", "source_code", *ATTRIBUTION_COLUMNS[8:])


FORM_REVENUE_COLUMNS = [
    "submission_id", "contact_id", "form_id", "created_date", "is_new_contact", "distribution_id", "source_code", "amount",
]


def form_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every submission (once) left-joined to its gifts, their code links and the code table.

    The untrimmed fact table behind the attribution table: all codes, valid
    or not, one row per submission, gift and code link, with the eight base
    columns.
    """
    subs = submissions_once(spark, data_dir, "contact_id", "form_id", "created_at", "is_new_contact", "distribution_id", "source_code")
    gifts = gift_code_links(
        read_table(spark, data_dir, "contributions"),
        read_table(spark, data_dir, "contribution_codes"),
        read_table(spark, data_dir, "codes"),
    )
    return subs.join(gifts, "submission_id", "left").select(
        "submission_id", "contact_id", "form_id", F.to_date("created_at").alias("created_date"), "is_new_contact",
        "distribution_id", "source_code", "amount",
    )


# Spark SQL text of the untrimmed fact table, as a query over the warehouse tables.
FORM_REVENUE_QUERY = """
SELECT s.submission_id, s.contact_id, s.form_id, to_date(s.created_at) AS created_date, s.is_new_contact,
       s.distribution_id, s.source_code, c.amount
FROM (SELECT DISTINCT submission_id, contact_id, form_id, created_at, is_new_contact, distribution_id, source_code
      FROM form_submissions) s
LEFT JOIN contributions c ON c.submission_id = s.submission_id
LEFT JOIN contribution_codes cc ON cc.contribution_id = c.contribution_id
LEFT JOIN codes k ON k.code_id = cc.code_id
"""


FORM_REVENUE_TABLES = ("form_submissions", "contributions", "contribution_codes", "codes")


def form_revenue_by_query(
    spark: SparkSession, data_dir: str, query: str = FORM_REVENUE_QUERY, tables: tuple[str, ...] = FORM_REVENUE_TABLES
) -> DataFrame:
    """A SQL query's result loaded as a table: by default the untrimmed fact table of ``form_revenue``.

    For users who keep their report queries as SQL text: the query runs on
    Spark over the warehouse ``tables`` it names, not in a separate database.
    """
    return query_tables(spark, data_dir, query, list(tables))


def attribution_table(spark: SparkSession, data_dir: str, dictionary_dir: str | None = None, output_dir: str | None = None) -> DataFrame:
    """Build and write the attribution table; returns the written table.

    Written as Parquet to ``output_dir`` (default: a fresh folder below the
    shared checkpoint folder).
    """
    path = output_dir or new_output_path(spark, "attribution_table")
    write_parquet(attribution_rows(spark, data_dir, dictionary_dir), path)
    return spark.read.parquet(path)


def decode_source_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every submission's tracking code split into its eight lower-cased fields, unvalidated."""
    subs = submissions_once(spark, data_dir, "source_code")
    return subs.select("submission_id", "source_code", *[c.alias(n) for n, c in decode_fields("source_code").items()])


def merge_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each gift with its submission's details; null submission ids match each other."""
    gifts = read_table(spark, data_dir, "contributions")
    subs = submissions_once(spark, data_dir, "contact_id", "form_id", "created_at", "source_code")
    return merge_left_join(gifts, subs, "submission_id").select(
        "contribution_id", "submission_id", "amount", "contact_id", "form_id", "created_at", "source_code"
    )


def normalized_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dictionary with keys lower-cased except fiscal years; every row kept."""
    return normalize_dictionary(read_table(spark, data_dir, "code_dictionary"))


def dictionary_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised dictionary keys held by two or more rows, with how many distinct labels they carry."""
    norm = normalize_dictionary(read_table(spark, data_dir, "code_dictionary"))
    return (
        norm.groupBy("dimension", "short_code")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("label").alias("labels"))
        .where(F.col("rows") >= 2)
        .select("dimension", "short_code", "rows", "labels", F.col("rows").alias("fan_out"))
    )


def unknown_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field values of valid codes that the dictionary does not know, with counts and first/last sighting.

    The fields of each submission are unpivoted to (dimension, code_value)
    and anti-joined to the broadcast dictionary keys; the counts are
    combined map-side before the one shuffle.
    """
    subs = submissions_once(spark, data_dir, "created_at", "source_code", valid_only=True)
    fields = decode_fields("source_code", LABELLED_DIMENSIONS)
    unpivoted = subs.select(
        "created_at",
        F.inline(F.array(*[F.struct(F.lit(dim).alias("dimension"), fields[f"{dim}_code"].alias("code_value")) for dim in LABELLED_DIMENSIONS])),
    )
    keys = broadcast_if_small(
        normalize_dictionary(read_table(spark, data_dir, "code_dictionary"))
        .select("dimension", F.col("short_code").alias("code_value"))
        .where(F.col("code_value").isNotNull())
        .distinct()
    )
    unknown = unpivoted.join(keys, ["dimension", "code_value"], "left_anti")
    return unknown.groupBy("dimension", "code_value").agg(
        F.count(F.lit(1)).alias("submissions"), F.min("created_at").alias("first_seen"), F.max("created_at").alias("last_seen")
    )


_VALID = "source_code IS NOT NULL AND length(rtrim(source_code)) = 20"

# Reference SQL (DuckDB): submissions once each, valid codes, the three left joins.
ATTRIBUTION_TABLE_SQL = f"""
WITH s AS (SELECT DISTINCT submission_id, contact_id, form_id, created_at, is_new_contact, distribution_id, source_code
           FROM form_submissions WHERE {_VALID}),
j AS (
  SELECT s.*, c.amount
  FROM s LEFT JOIN contributions c ON c.submission_id = s.submission_id
         LEFT JOIN contribution_codes cc ON cc.contribution_id = c.contribution_id
         LEFT JOIN codes k ON k.code_id = cc.code_id
),
d AS (SELECT j.*,
        lower(substr(source_code, 1, 3)) AS program_code, lower(substr(source_code, 4, 3)) AS platform_code,
        lower(substr(source_code, 7, 2)) AS medium_code, lower(substr(source_code, 9, 2)) AS fiscal_year_code,
        lower(substr(source_code, 11, 3)) AS campaign_code, lower(substr(source_code, 14, 2)) AS audience_code,
        lower(substr(source_code, 16, 3)) AS creative_code, lower(substr(source_code, 19, 2)) AS iteration_code
      FROM j),
dict AS (SELECT dimension, CASE WHEN dimension = 'fiscal_year' THEN short_code ELSE lower(short_code) END AS k, label
         FROM code_dictionary)
SELECT submission_id, contact_id, form_id, CAST(created_at AS DATE) AS created_date, is_new_contact, distribution_id,
       source_code, amount, program_code, platform_code, medium_code, fiscal_year_code, campaign_code, audience_code,
       creative_code, iteration_code,
       p.label AS program_label, pl.label AS platform_label, m.label AS medium_label, f.label AS fiscal_year_label,
       c.label AS campaign_label, a.label AS audience_label, cr.label AS creative_label
FROM d
LEFT JOIN dict p ON p.dimension = 'program' AND p.k = d.program_code
LEFT JOIN dict pl ON pl.dimension = 'platform' AND pl.k = d.platform_code
LEFT JOIN dict m ON m.dimension = 'medium' AND m.k = d.medium_code
LEFT JOIN dict f ON f.dimension = 'fiscal_year' AND f.k = d.fiscal_year_code
LEFT JOIN dict c ON c.dimension = 'campaign' AND c.k = d.campaign_code
LEFT JOIN dict a ON a.dimension = 'audience' AND a.k = d.audience_code
LEFT JOIN dict cr ON cr.dimension = 'creative' AND cr.k = d.creative_code
"""

VALID_CODED_SUBMISSIONS_SQL = f"""
SELECT DISTINCT submission_id, contact_id, form_id, created_at, is_new_contact, distribution_id, source_code, synced_at
FROM form_submissions WHERE {_VALID}
"""

LABELLED_SUBMISSIONS_SQL = f"""
WITH s AS (SELECT DISTINCT submission_id, source_code FROM form_submissions WHERE {_VALID}),
d AS (SELECT s.*,
        lower(substr(source_code, 1, 3)) AS program_code, lower(substr(source_code, 4, 3)) AS platform_code,
        lower(substr(source_code, 7, 2)) AS medium_code, lower(substr(source_code, 9, 2)) AS fiscal_year_code,
        lower(substr(source_code, 11, 3)) AS campaign_code, lower(substr(source_code, 14, 2)) AS audience_code,
        lower(substr(source_code, 16, 3)) AS creative_code, lower(substr(source_code, 19, 2)) AS iteration_code
      FROM s),
dict AS (SELECT dimension, CASE WHEN dimension = 'fiscal_year' THEN short_code ELSE lower(short_code) END AS k, label
         FROM code_dictionary)
SELECT submission_id, source_code, program_code, platform_code, medium_code, fiscal_year_code, campaign_code, audience_code,
       creative_code, iteration_code,
       p.label AS program_label, pl.label AS platform_label, m.label AS medium_label, f.label AS fiscal_year_label,
       c.label AS campaign_label, a.label AS audience_label, cr.label AS creative_label
FROM d
LEFT JOIN dict p ON p.dimension = 'program' AND p.k = d.program_code
LEFT JOIN dict pl ON pl.dimension = 'platform' AND pl.k = d.platform_code
LEFT JOIN dict m ON m.dimension = 'medium' AND m.k = d.medium_code
LEFT JOIN dict f ON f.dimension = 'fiscal_year' AND f.k = d.fiscal_year_code
LEFT JOIN dict c ON c.dimension = 'campaign' AND c.k = d.campaign_code
LEFT JOIN dict a ON a.dimension = 'audience' AND a.k = d.audience_code
LEFT JOIN dict cr ON cr.dimension = 'creative' AND cr.k = d.creative_code
"""

FORM_REVENUE_SQL = """
WITH s AS (SELECT DISTINCT submission_id, contact_id, form_id, created_at, is_new_contact, distribution_id, source_code
           FROM form_submissions)
SELECT s.submission_id, s.contact_id, s.form_id, CAST(s.created_at AS DATE) AS created_date, s.is_new_contact,
       s.distribution_id, s.source_code, c.amount
FROM s LEFT JOIN contributions c ON c.submission_id = s.submission_id
       LEFT JOIN contribution_codes cc ON cc.contribution_id = c.contribution_id
       LEFT JOIN codes k ON k.code_id = cc.code_id
"""

DECODE_SOURCE_CODE_SQL = """
SELECT DISTINCT submission_id, source_code,
       lower(substr(source_code, 1, 3)) AS program_code, lower(substr(source_code, 4, 3)) AS platform_code,
       lower(substr(source_code, 7, 2)) AS medium_code, lower(substr(source_code, 9, 2)) AS fiscal_year_code,
       lower(substr(source_code, 11, 3)) AS campaign_code, lower(substr(source_code, 14, 2)) AS audience_code,
       lower(substr(source_code, 16, 3)) AS creative_code, lower(substr(source_code, 19, 2)) AS iteration_code
FROM form_submissions
"""

MERGE_LEFT_SQL = """
WITH s AS (SELECT DISTINCT submission_id, contact_id, form_id, created_at, source_code FROM form_submissions)
SELECT c.contribution_id, c.submission_id, c.amount, s.contact_id, s.form_id, s.created_at, s.source_code
FROM contributions c LEFT JOIN s ON c.submission_id IS NOT DISTINCT FROM s.submission_id
"""

NORMALIZED_DICTIONARY_SQL = """
SELECT dimension, CASE WHEN dimension = 'fiscal_year' THEN short_code ELSE lower(short_code) END AS short_code, label
FROM code_dictionary
"""

DICTIONARY_CONFLICTS_SQL = f"""
SELECT dimension, short_code, count(*) AS rows, count(DISTINCT label) AS labels, count(*) AS fan_out
FROM ({NORMALIZED_DICTIONARY_SQL}) GROUP BY dimension, short_code HAVING count(*) >= 2
"""

UNKNOWN_CODES_SQL = f"""
WITH s AS (SELECT DISTINCT submission_id, created_at, source_code FROM form_submissions WHERE {_VALID}),
u AS (
  SELECT 'program' AS dimension, lower(substr(source_code, 1, 3)) AS code_value, created_at FROM s
  UNION ALL SELECT 'platform', lower(substr(source_code, 4, 3)), created_at FROM s
  UNION ALL SELECT 'medium', lower(substr(source_code, 7, 2)), created_at FROM s
  UNION ALL SELECT 'fiscal_year', lower(substr(source_code, 9, 2)), created_at FROM s
  UNION ALL SELECT 'campaign', lower(substr(source_code, 11, 3)), created_at FROM s
  UNION ALL SELECT 'audience', lower(substr(source_code, 14, 2)), created_at FROM s
  UNION ALL SELECT 'creative', lower(substr(source_code, 16, 3)), created_at FROM s
),
k AS ({NORMALIZED_DICTIONARY_SQL})
SELECT dimension, code_value, count(*) AS submissions, min(created_at) AS first_seen, max(created_at) AS last_seen
FROM u WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.dimension = u.dimension AND k.short_code = u.code_value)
GROUP BY dimension, code_value
"""
