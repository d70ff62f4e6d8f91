"""Frequency tables, top-k and drill-downs over the attribution table.

Counts are of attribution-table rows, so they carry its grain (a gift with
two code links counts twice).  Ties are broken by value ascending in binary
order; null values are never ranked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftscope.functions.codes import LABELLED_DIMENSIONS, code_field
from giftscope.operators.topk import DEFAULT_K, group_aggregate, rank_all, top_k_per_group, top_k_rows, top_k_values, value_counts
from giftscope.plans.attribution import attribution_rows
from giftscope.plans.common import submissions_once


def _check_k(k: int) -> None:
    if k < 1:
        raise ValueError("k must be at least 1")


def platform_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Platform codes of validly coded submissions, counted and ranked, most frequent first."""
    subs = submissions_once(spark, data_dir, "source_code", valid_only=True)
    counts = value_counts(subs.select(code_field("source_code", "platform").alias("platform_code")), "platform_code")
    # One row per distinct 3-character code: small, so one ordered partition ranks it.
    return rank_all(counts, "platform_code").select("platform_code", "n", F.col("rank").cast("int"))


def top_k_breakdown(spark: SparkSession, data_dir: str, dimension: str = "platform", k: int = DEFAULT_K) -> DataFrame:
    """Row counts of the ``k`` most frequent labels of one code dimension."""
    if dimension not in LABELLED_DIMENSIONS:
        raise ValueError(f"unknown dimension {dimension!r}; expected one of {LABELLED_DIMENSIONS}")
    rows = attribution_rows(spark, data_dir).select(F.col(f"{dimension}_label").alias("label"))
    return top_k_values(rows, "label", k).select("label", "n", F.col("rank").cast("int"))


def label_counts(spark: SparkSession, data_dir: str, column: str = "platform_label", method: str = "count") -> DataFrame:
    """Attribution rows grouped by ``column`` (nulls dropped) and aggregated by ``method``, largest first.

    ``method`` aggregates the grouped column itself (count, nunique, min,
    max, ...), as a frequency chart of that column would.
    """
    rows = attribution_rows(spark, data_dir)
    if column not in rows.columns:
        raise ValueError(f"unknown column {column!r}")
    return group_aggregate(rows.select(column), column, method)


def top_k_parent_rows(spark: SparkSession, data_dir: str, parent: str = "medium_label", k: int = DEFAULT_K) -> DataFrame:
    """Attribution rows whose ``parent`` value is among its ``k`` most frequent values."""
    _check_k(k)
    rows = attribution_rows(spark, data_dir)
    if parent not in rows.columns:
        raise ValueError(f"unknown parent column {parent!r}")
    return top_k_rows(rows, parent, k)


def _unpivot_labels(rows: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """(extra..., dimension, label) for every row and labelled dimension, null labels dropped."""
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(f"{d}_label").alias("label")) for d in LABELLED_DIMENSIONS])
    return rows.select(*(extra or []), F.inline(pairs)).where(F.col("label").isNotNull())


def top_k_all_dimensions(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """The ``k`` most frequent labels of each of the seven dimensions, in one pass."""
    _check_k(k)
    counts = _unpivot_labels(attribution_rows(spark, data_dir)).groupBy("dimension", "label").agg(F.count(F.lit(1)).alias("n"))
    return top_k_per_group(counts, ["dimension"], "label", k).select("dimension", "label", "n", F.col("rank").cast("int"))


def _parent_counts(spark: SparkSession, data_dir: str, parent: str) -> DataFrame:
    """(parent_value, dimension, label, n) for all parents, plus a row count per parent.

    Every attribution row contributes its seven labels and one marker entry
    (dimension null) that counts the parent's rows, so one aggregation serves
    both the parent ranking and the label counts.  The result is small: one
    row per parent, dimension and label.
    """
    rows = attribution_rows(spark, data_dir)
    if parent not in rows.columns:
        raise ValueError(f"unknown parent column {parent!r}")
    rows = rows.where(F.col(parent).isNotNull())
    labels = [F.struct(F.lit(d).alias("dimension"), F.col(f"{d}_label").alias("label")) for d in LABELLED_DIMENSIONS]
    marker = F.struct(F.lit(None).cast("string").alias("dimension"), F.lit(None).cast("string").alias("label"))
    return (
        rows.select(F.col(parent).cast("string").alias("parent_value"), F.inline(F.array(*labels, marker)))
        .where(F.col("label").isNotNull() | F.col("dimension").isNull())
        .groupBy("parent_value", "dimension", "label")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _top_parents(counts: DataFrame, k: int) -> DataFrame:
    totals = counts.where(F.col("dimension").isNull()).select("parent_value", "n")
    return (
        top_k_values_from_counts(totals, "parent_value", k)
        .select("parent_value", F.col("rank").cast("int").alias("parent_rank"))
    )


def top_k_values_from_counts(counts: DataFrame, value: str, k: int) -> DataFrame:
    top = counts.orderBy(F.col("n").desc(), F.col(value).asc()).limit(k)
    return rank_all(top, value)


def top_k_drilldown(spark: SparkSession, data_dir: str, parent: str = "medium_label", k: int = DEFAULT_K) -> DataFrame:
    """For each of the ``k`` most frequent parent values, the ``k`` most frequent labels per dimension."""
    _check_k(k)
    counts = _parent_counts(spark, data_dir, parent)
    parents = _top_parents(counts, k)
    labels = counts.where(F.col("dimension").isNotNull()).join(F.broadcast(parents), "parent_value")
    ranked = top_k_per_group(labels, ["parent_value", "dimension"], "label", k)
    return ranked.select("parent_value", "parent_rank", "dimension", "label", "n", F.col("rank").cast("int"))


def top_k_drilldown_pooled(spark: SparkSession, data_dir: str, parent: str = "medium_label", k: int = DEFAULT_K) -> DataFrame:
    """The ``k`` most frequent labels per dimension over the rows of the top ``k`` parents together."""
    _check_k(k)
    counts = _parent_counts(spark, data_dir, parent)
    parents = _top_parents(counts, k)
    pooled = (
        counts.where(F.col("dimension").isNotNull())
        .join(F.broadcast(parents), "parent_value", "left_semi")
        .groupBy("dimension", "label")
        .agg(F.sum("n").alias("n"))
    )
    return top_k_per_group(pooled, ["dimension"], "label", k).select("dimension", "label", F.col("n").cast("bigint"), F.col("rank").cast("int"))


def _attr_sql() -> str:
    from giftscope.plans.attribution import ATTRIBUTION_TABLE_SQL

    return ATTRIBUTION_TABLE_SQL


_UNPIVOT_LABELS = " UNION ALL ".join(
    f"SELECT {{parent}} '{d}' AS dimension, {d}_label AS label FROM a WHERE {d}_label IS NOT NULL" for d in LABELLED_DIMENSIONS
)

# Reference SQL (DuckDB) for the rankings with default parameters.
PLATFORM_VALUE_COUNTS_SQL = """
WITH s AS (SELECT DISTINCT submission_id, lower(substr(source_code, 4, 3)) AS platform_code
           FROM form_submissions WHERE source_code IS NOT NULL AND length(rtrim(source_code)) = 20)
SELECT platform_code, count(*) AS n,
       CAST(row_number() OVER (ORDER BY count(*) DESC, platform_code) AS INTEGER) AS rank
FROM s GROUP BY platform_code
"""

TOP_K_BREAKDOWN_SQL = f"""
WITH a AS ({_attr_sql()})
SELECT label, n, CAST(rank AS INTEGER) AS rank FROM (
  SELECT platform_label AS label, count(*) AS n,
         row_number() OVER (ORDER BY count(*) DESC, platform_label) AS rank
  FROM a WHERE platform_label IS NOT NULL GROUP BY platform_label)
WHERE rank <= 5
"""

TOP_K_ALL_DIMENSIONS_SQL = f"""
WITH a AS ({_attr_sql()}),
u AS ({_UNPIVOT_LABELS.format(parent='')}),
c AS (SELECT dimension, label, count(*) AS n FROM u GROUP BY ALL)
SELECT dimension, label, n, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY n DESC, label) AS rank FROM c)
WHERE rank <= 5
"""

TOP_K_DRILLDOWN_SQL = f"""
WITH a AS ({_attr_sql()}),
par AS (
  SELECT medium_label AS parent_value, row_number() OVER (ORDER BY count(*) DESC, medium_label) AS parent_rank
  FROM a WHERE medium_label IS NOT NULL GROUP BY medium_label ORDER BY parent_rank LIMIT 5
),
u AS ({_UNPIVOT_LABELS.format(parent='medium_label AS parent_value,')}),
c AS (SELECT parent_value, dimension, label, count(*) AS n FROM u GROUP BY ALL)
SELECT parent_value, CAST(parent_rank AS INTEGER) AS parent_rank, dimension, label, n, CAST(rank AS INTEGER) AS rank FROM (
  SELECT c.*, par.parent_rank,
         row_number() OVER (PARTITION BY c.parent_value, dimension ORDER BY n DESC, label) AS rank
  FROM c JOIN par USING (parent_value))
WHERE rank <= 5
"""

TOP_K_DRILLDOWN_POOLED_SQL = f"""
WITH a AS ({_attr_sql()}),
par AS (
  SELECT medium_label AS parent_value FROM a WHERE medium_label IS NOT NULL
  GROUP BY medium_label ORDER BY count(*) DESC, medium_label LIMIT 5
),
u AS ({_UNPIVOT_LABELS.format(parent='medium_label AS parent_value,')}),
c AS (SELECT dimension, label, count(*) AS n FROM u WHERE parent_value IN (SELECT parent_value FROM par) GROUP BY ALL)
SELECT dimension, label, n, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY n DESC, label) AS rank FROM c)
WHERE rank <= 5
"""

LABEL_COUNTS_SQL = f"""
WITH a AS ({_attr_sql()})
SELECT platform_label, count(platform_label) AS count FROM a WHERE platform_label IS NOT NULL GROUP BY 1
"""

TOP_K_PARENT_ROWS_SQL = f"""
WITH a AS ({_attr_sql()}),
t AS (SELECT medium_label FROM a WHERE medium_label IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, medium_label LIMIT 5)
SELECT a.* FROM a WHERE medium_label IN (SELECT medium_label FROM t)
"""
