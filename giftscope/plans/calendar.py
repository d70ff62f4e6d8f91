"""The reporting calendar over the dates that occur in the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftscope.functions.calendar import GRAINS, fiscal_quarter, fiscal_year, period_bounds
from giftscope.sources.warehouse import read_table


def period_bounds_for(dates: DataFrame, date_col: str = "as_of") -> DataFrame:
    """Current and previous bounds of every grain for each date of ``dates``."""
    rows = []
    for grain in GRAINS:
        p = period_bounds(F.col(date_col), grain)
        rows.append(F.struct(
            F.lit(grain).alias("grain"), p.start.alias("start_date"), p.end.alias("end_date"),
            p.previous_start.alias("previous_start"), p.previous_end.alias("previous_end"),
        ))
    return dates.select(date_col, F.inline(F.array(*rows))).select(
        date_col, "grain", "start_date", "end_date", "previous_start", "previous_end",
        fiscal_quarter(F.col(date_col)).alias("fiscal_quarter"),
        F.datediff("previous_end", "previous_start").cast("int").alias("previous_span"),
    )


def period_bounds_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounds for every distinct submission date and every grain, with the fiscal-quarter label.

    The distinct dates are few (one per calendar day), so the six grains
    are expanded after the one aggregation.
    """
    dates = read_table(spark, data_dir, "form_submissions").select(F.to_date("created_at").alias("as_of")).distinct()
    return period_bounds_for(dates)


def _submission_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "form_submissions").select(F.to_date("created_at").alias("as_of")).distinct()


def _grain_bounds(spark: SparkSession, data_dir: str, grain: str) -> DataFrame:
    return period_bounds_for(_submission_dates(spark, data_dir)).where(F.col("grain") == grain)


def week_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per submission date: its Monday-to-Sunday week and the week before."""
    return _grain_bounds(spark, data_dir, "week")


def month_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per submission date: its calendar month and the month before."""
    return _grain_bounds(spark, data_dir, "month")


def quarter_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per submission date: its calendar quarter and the quarter before."""
    return _grain_bounds(spark, data_dir, "quarter")


def ytd_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per submission date: 1 January to the date, against the whole previous year."""
    return _grain_bounds(spark, data_dir, "ytd")


def year_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per submission date: its whole calendar year and the year before."""
    return _grain_bounds(spark, data_dir, "year")


def fiscal_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per submission date: fiscal year (named by the year it ends in) and fiscal quarter; the year starts on 1 October."""
    dates = _submission_dates(spark, data_dir)
    return dates.select("as_of", fiscal_year(F.col("as_of")).alias("fiscal_year"), fiscal_quarter(F.col("as_of")).alias("fiscal_quarter"))


# Reference SQL (DuckDB).
PERIOD_BOUNDS_SQL = """
WITH d AS (SELECT DISTINCT CAST(created_at AS DATE) AS as_of FROM form_submissions),
b AS (
  SELECT as_of, 'week' AS grain, CAST(date_trunc('week', as_of) AS DATE) AS start_date,
         CAST(date_trunc('week', as_of) + INTERVAL 6 DAY AS DATE) AS end_date,
         CAST(date_trunc('week', as_of) - INTERVAL 7 DAY AS DATE) AS previous_start,
         CAST(date_trunc('week', as_of) - INTERVAL 1 DAY AS DATE) AS previous_end FROM d
  UNION ALL
  SELECT as_of, 'month', CAST(date_trunc('month', as_of) AS DATE), CAST(last_day(as_of) AS DATE),
         CAST(date_trunc('month', as_of) - INTERVAL 1 MONTH AS DATE), CAST(date_trunc('month', as_of) - INTERVAL 1 DAY AS DATE) FROM d
  UNION ALL
  SELECT as_of, 'quarter', CAST(date_trunc('quarter', as_of) AS DATE),
         CAST(date_trunc('quarter', as_of) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE),
         CAST(date_trunc('quarter', as_of) - INTERVAL 3 MONTH AS DATE), CAST(date_trunc('quarter', as_of) - INTERVAL 1 DAY AS DATE) FROM d
  UNION ALL
  SELECT as_of, 'quarter_legacy', CAST(date_trunc('quarter', as_of) AS DATE),
         CAST(date_trunc('quarter', as_of) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE),
         CAST(date_trunc('quarter', as_of) - CASE WHEN month(as_of) <= 3 THEN INTERVAL 3 MONTH ELSE INTERVAL 15 MONTH END AS DATE),
         CAST(date_trunc('quarter', as_of) - CASE WHEN month(as_of) <= 3 THEN INTERVAL 0 MONTH ELSE INTERVAL 12 MONTH END - INTERVAL 1 DAY AS DATE) FROM d
  UNION ALL
  SELECT as_of, 'ytd', CAST(date_trunc('year', as_of) AS DATE), as_of,
         CAST(date_trunc('year', as_of) - INTERVAL 1 YEAR AS DATE), CAST(date_trunc('year', as_of) - INTERVAL 1 DAY AS DATE) FROM d
  UNION ALL
  SELECT as_of, 'year', CAST(date_trunc('year', as_of) AS DATE), make_date(year(as_of), 12, 31),
         CAST(date_trunc('year', as_of) - INTERVAL 1 YEAR AS DATE), CAST(date_trunc('year', as_of) - INTERVAL 1 DAY AS DATE) FROM d
)
SELECT *, 'Q' || CAST(quarter(as_of + INTERVAL 3 MONTH) AS VARCHAR) AS fiscal_quarter,
       CAST(previous_end - previous_start AS INTEGER) AS previous_span
FROM b
"""

WEEK_BOUNDS_SQL = f"SELECT * FROM ({PERIOD_BOUNDS_SQL}) WHERE grain = 'week'"
MONTH_BOUNDS_SQL = f"SELECT * FROM ({PERIOD_BOUNDS_SQL}) WHERE grain = 'month'"
QUARTER_BOUNDS_SQL = f"SELECT * FROM ({PERIOD_BOUNDS_SQL}) WHERE grain = 'quarter'"
YTD_BOUNDS_SQL = f"SELECT * FROM ({PERIOD_BOUNDS_SQL}) WHERE grain = 'ytd'"
YEAR_BOUNDS_SQL = f"SELECT * FROM ({PERIOD_BOUNDS_SQL}) WHERE grain = 'year'"

FISCAL_CALENDAR_SQL = """
SELECT DISTINCT CAST(created_at AS DATE) AS as_of, CAST(year(created_at + INTERVAL 3 MONTH) AS INTEGER) AS fiscal_year,
       'Q' || CAST(quarter(created_at + INTERVAL 3 MONTH) AS VARCHAR) AS fiscal_quarter
FROM form_submissions
"""
