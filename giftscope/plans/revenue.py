"""Revenue reports, counted once per gift.

Gifts are joined to their submission (taken once per submission_id); code
links are not joined, so no gift is counted twice.  Refunds (negative
amounts) are included in sums.  Fiscal years start on 1 October and are
named by the calendar year they end in; the fiscal period of a gift is that
of its submission's created_at.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from giftscope.functions.calendar import FISCAL_YEAR_START_MONTH, fiscal_quarter, fiscal_quarter_number
from giftscope.functions.calendar import fiscal_year as fiscal_year_of
from giftscope.functions.codes import LABELLED_DIMENSIONS, code_field, decode_fields, is_valid_code
from giftscope.functions.formatting import safe_ratio
from giftscope.operators.joins import broadcast_if_small
from giftscope.plans.common import first_coded_touch, gifts_with_amount, submissions_once
from giftscope.sources.warehouse import read_table

MONEY_SUM = "decimal(29,4)"

# Gift-size bands: (label, lower bound inclusive, upper bound exclusive); None is open.
GIFT_BANDS = [
    ("refund", None, 0),
    ("0-25", 0, 25),
    ("25-50", 25, 50),
    ("50-100", 50, 100),
    ("100-250", 100, 250),
    ("250-1000", 250, 1000),
    ("1000+", 1000, None),
]


def fiscal_year_range(year: int) -> tuple[dt.datetime, dt.datetime]:
    """[start, end) timestamps of fiscal year ``year``."""
    return dt.datetime(year - 1, FISCAL_YEAR_START_MONTH, 1), dt.datetime(year, FISCAL_YEAR_START_MONTH, 1)


def gifts_on_submissions(spark: SparkSession, data_dir: str, *columns: str, valid_only: bool = False, where: Column | None = None) -> DataFrame:
    """Gifts with an amount, inner-joined to their submission's ``columns``.

    The deduplicated submissions are already partitioned by submission_id,
    so only the gifts are shuffled for the join.
    """
    subs = submissions_once(spark, data_dir, *columns, valid_only=valid_only, where=where)
    return gifts_with_amount(spark, data_dir).join(subs, "submission_id")


def revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, gifts, donors and average gift per fiscal year and quarter."""
    gifts = gifts_on_submissions(spark, data_dir, "contact_id", "created_at")
    day = F.to_date("created_at")
    return (
        gifts.groupBy(fiscal_year_of(day).alias("fiscal_year"), fiscal_quarter(day).alias("fiscal_quarter"))
        .agg(
            F.sum("amount").cast(MONEY_SUM).alias("revenue"),
            F.count(F.lit(1)).alias("gifts"),
            F.count_distinct("contact_id").alias("donors"),
        )
        .withColumn("avg_gift", safe_ratio(F.col("revenue"), F.col("gifts")))
    )


def revenue_pivot_fiscal_quarter(spark: SparkSession, data_dir: str, fiscal_year: int = 2019) -> DataFrame:
    """Revenue of one fiscal year by program code (rows) and fiscal quarter (columns q1-q4)."""
    start, end = fiscal_year_range(fiscal_year)
    within = (F.col("created_at") >= F.lit(start).cast("timestamp_ntz")) & (F.col("created_at") < F.lit(end).cast("timestamp_ntz"))
    gifts = gifts_on_submissions(spark, data_dir, "created_at", "source_code", valid_only=True, where=within)
    quarters = ["q1", "q2", "q3", "q4"]
    return (
        gifts.select(
            code_field("source_code", "program").alias("program_code"),
            F.concat(F.lit("q"), fiscal_quarter_number(F.to_date("created_at")).cast("string")).alias("quarter"),
            "amount",
        )
        .groupBy("program_code")
        .pivot("quarter", quarters)
        .agg(F.sum("amount"))
        .select("program_code", *[F.col(q).cast(MONEY_SUM).alias(q) for q in quarters])
    )


def revenue_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gifts, donors and revenue per value of each of the seven code fields."""
    gifts = gifts_on_submissions(spark, data_dir, "contact_id", "source_code", valid_only=True)
    fields = decode_fields("source_code", LABELLED_DIMENSIONS)
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), fields[f"{d}_code"].alias("code_value")) for d in LABELLED_DIMENSIONS])
    return (
        gifts.select("contact_id", "amount", F.inline(pairs))
        .groupBy("dimension", "code_value")
        .agg(
            F.count(F.lit(1)).alias("gifts"),
            F.count_distinct("contact_id").alias("donors"),
            F.sum("amount").cast(MONEY_SUM).alias("revenue"),
        )
    )


def gift_band(amount) -> F.Column:
    band = None
    for label, lo, hi in GIFT_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (amount >= F.lit(lo))
        if hi is not None:
            cond = cond & (amount < F.lit(hi))
        band = F.when(cond, F.lit(label)) if band is None else band.when(cond, F.lit(label))
    return band


def gift_size_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and total of gifts per amount band and fiscal year."""
    gifts = gifts_on_submissions(spark, data_dir, "created_at")
    return (
        gifts.groupBy(fiscal_year_of(F.to_date("created_at")).alias("fiscal_year"), gift_band(F.col("amount")).alias("band"))
        .agg(F.count(F.lit(1)).alias("gifts"), F.sum("amount").cast(MONEY_SUM).alias("total"))
    )


def campaign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lower-cased campaign keys of the dictionary."""
    return (
        read_table(spark, data_dir, "code_dictionary")
        .where(F.col("dimension") == "campaign")
        .select(F.lower("short_code").alias("campaign_code"))
        .where(F.col("campaign_code").isNotNull())
        .distinct()
    )


def campaign_yoy(spark: SparkSession, data_dir: str, fiscal_year: int = 2020) -> DataFrame:
    """Revenue per campaign code in a fiscal year and the year before, with the relative change."""
    start, _ = fiscal_year_range(fiscal_year - 1)
    _, end = fiscal_year_range(fiscal_year)
    within = (F.col("created_at") >= F.lit(start).cast("timestamp_ntz")) & (F.col("created_at") < F.lit(end).cast("timestamp_ntz"))
    gifts = gifts_on_submissions(spark, data_dir, "created_at", "source_code", valid_only=True, where=within)
    fy = fiscal_year_of(F.to_date("created_at"))
    zero = F.lit(0).cast(MONEY_SUM)
    per_code = gifts.groupBy(code_field("source_code", "campaign").alias("campaign_code")).agg(
        F.coalesce(F.sum(F.when(fy == fiscal_year, F.col("amount"))), zero).cast(MONEY_SUM).alias("revenue"),
        F.coalesce(F.sum(F.when(fy == fiscal_year - 1, F.col("amount"))), zero).cast(MONEY_SUM).alias("previous_revenue"),
    )
    known = broadcast_if_small(campaign_keys(spark, data_dir).withColumn("known", F.lit(True)))
    return per_code.join(known, "campaign_code", "left").select(
        "campaign_code",
        "revenue",
        "previous_revenue",
        F.when(F.col("previous_revenue") != 0, (F.col("revenue") - F.col("previous_revenue")).cast("double") / F.col("previous_revenue").cast("double")).alias("change"),
        F.coalesce("known", F.lit(False)).alias("known"),
    )


def donor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fiscal year: donors, those retained from the year before, new and lapsed donors, retention rate.

    Donors are distinct (fiscal_year, contact_id) pairs; a retained donor is
    a pair whose contact also gave the year before, found by an equi-join on
    (year, contact) of the pairs with themselves shifted by one year.
    """
    gifts = gifts_on_submissions(spark, data_dir, "contact_id", "created_at").where(F.col("amount") > 0)
    donors = gifts.select(fiscal_year_of(F.to_date("created_at")).alias("fiscal_year"), "contact_id").distinct()
    shifted = donors.select((F.col("fiscal_year") + 1).alias("fiscal_year"), "contact_id", F.lit(1).alias("gave_before"))
    per_year = (
        donors.join(shifted, ["fiscal_year", "contact_id"], "left")
        .groupBy("fiscal_year")
        .agg(F.count(F.lit(1)).alias("donors"), F.count("gave_before").alias("retained"))
    )
    previous = per_year.select((F.col("fiscal_year") + 1).alias("fiscal_year"), F.col("donors").alias("previous_donors"))
    # One row per fiscal year: a handful of rows.
    return per_year.join(F.broadcast(previous), "fiscal_year", "left").select(
        "fiscal_year",
        "donors",
        "retained",
        (F.col("donors") - F.col("retained")).alias("new_donors"),
        (F.coalesce("previous_donors", F.lit(0)) - F.col("retained")).cast("bigint").alias("lapsed"),
        safe_ratio(F.col("retained"), F.col("previous_donors")).alias("retention_rate"),
    )


LTV_YEARS = 3


def donor_ltv_by_first_touch(spark: SparkSession, data_dir: str, years: int = LTV_YEARS) -> DataFrame:
    """Cumulative revenue per donor over their first 1..``years`` fiscal years, by first-touch campaign.

    A donor is a contact with a gift of positive amount; the cohort is the
    fiscal year of the first such gift, and ``revenue_<n>y`` sums the
    donors' gifts in the cohort year and the n - 1 years after it.  The
    campaign is the campaign code of the contact's first validly coded
    submission (null when there is none).  ``ltv_<n>y`` is revenue per donor.
    Sums over years past the last fiscal year with a gift are null, since
    those years are not yet observed.

    Gifts are summed per (contact, fiscal year) first, so the window that
    finds a contact's cohort sees at most one row per fiscal year, however
    many gifts the contact made; every later step is an aggregate.
    """
    if years < 1:
        raise ValueError("years must be at least 1")
    per_year = _revenue_per_donor_year(spark, data_dir)
    aged = per_year.withColumn("cohort_fiscal_year", F.min("fiscal_year").over(Window.partitionBy("contact_id")))
    age = F.col("fiscal_year") - F.col("cohort_fiscal_year")
    donors = aged.groupBy("contact_id", "cohort_fiscal_year").agg(
        *[F.sum(F.when(age < n, F.col("revenue"))).alias(f"r{n}") for n in range(1, years + 1)],
        F.max("fiscal_year").alias("last_year"),
    )
    touched = donors.join(first_coded_touch(spark, data_dir, ["campaign_code"]), "contact_id", "left")
    cohorts = touched.groupBy("campaign_code", "cohort_fiscal_year").agg(
        F.count(F.lit(1)).alias("donors"),
        *[F.sum(f"r{n}").alias(f"r{n}") for n in range(1, years + 1)],
        F.max("last_year").alias("last_year"),
    )
    # One row per campaign and cohort year: the last observed year is spread over them.
    observed = F.max("last_year").over(Window.partitionBy())
    revenue = {
        n: F.when(F.col("cohort_fiscal_year") + (n - 1) <= observed, F.col(f"r{n}")).cast(MONEY_SUM) for n in range(1, years + 1)
    }
    return cohorts.select(
        "campaign_code",
        F.col("cohort_fiscal_year").cast("int").alias("cohort_fiscal_year"),
        "donors",
        *[revenue[n].alias(f"revenue_{n}y") for n in revenue],
        *[safe_ratio(revenue[n], F.col("donors")).alias(f"ltv_{n}y") for n in revenue],
    )


def _revenue_per_donor_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """(contact_id, fiscal_year, revenue) over gifts of positive amount, one row per donor and year."""
    gifts = gifts_on_submissions(spark, data_dir, "contact_id", "created_at").where(F.col("amount") > 0)
    return gifts.groupBy("contact_id", fiscal_year_of(F.to_date("created_at")).alias("fiscal_year")).agg(
        F.sum("amount").alias("revenue")
    )


def donor_reactivation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fiscal year and first-touch channel: donors, and those who came back after a gap.

    A donor gave a gift of positive amount in the year.  A reactivated donor
    gave that year, not the year before, and in some earlier year; their
    revenue of the year is what the reactivation brought back.  The channel
    is the (platform_code, medium_code) of the contact's first validly coded
    submission, null when there is none.

    Gifts are summed per (contact, fiscal year) first; the window that finds
    a donor's previous giving year sees one row per year the donor gave,
    whatever their number of gifts.
    """
    per_year = _revenue_per_donor_year(spark, data_dir)
    previous = F.lag("fiscal_year").over(Window.partitionBy("contact_id").orderBy("fiscal_year"))
    back = per_year.withColumn("previous_year", previous).withColumn(
        "reactivated", F.coalesce(F.col("previous_year") < F.col("fiscal_year") - 1, F.lit(False))
    )
    channels = ["platform_code", "medium_code"]
    touched = back.join(first_coded_touch(spark, data_dir, channels), "contact_id", "left")
    out = touched.groupBy(F.col("fiscal_year").cast("int").alias("fiscal_year"), *channels).agg(
        F.count(F.lit(1)).alias("donors"),
        F.count_if("reactivated").alias("reactivated"),
        F.coalesce(F.sum(F.when(F.col("reactivated"), F.col("revenue"))), F.lit(0)).cast(MONEY_SUM).alias("reactivated_revenue"),
    )
    return out.withColumn("reactivated_share", safe_ratio(F.col("reactivated"), F.col("donors")))


def campaign_label_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gifts and revenue per campaign label, each gift once per distinct label its code matches."""
    gifts = gifts_on_submissions(spark, data_dir, "source_code", valid_only=True).select(
        code_field("source_code", "campaign").alias("campaign_code"), "amount"
    )
    labels = broadcast_if_small(
        read_table(spark, data_dir, "code_dictionary")
        .where((F.col("dimension") == "campaign") & F.col("label").isNotNull())
        .select(F.lower("short_code").alias("campaign_code"), F.col("label").alias("campaign_label"))
        .distinct()
    )
    return (
        gifts.join(labels, "campaign_code", "left")
        .groupBy("campaign_label")
        .agg(F.count(F.lit(1)).alias("gifts"), F.sum("amount").cast(MONEY_SUM).alias("revenue"))
    )


def code_gift_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per code of the code table: distinct gifts carrying it and their total amount."""
    links = read_table(spark, data_dir, "contribution_codes").where(F.col("code_id").isNotNull()).select("contribution_id", "code_id").distinct()
    gifts = read_table(spark, data_dir, "contributions").select("contribution_id", "amount")
    per_code = links.join(gifts, "contribution_id").groupBy("code_id").agg(
        F.count(F.lit(1)).alias("gifts"), F.sum("amount").alias("revenue")
    )
    codes = read_table(spark, data_dir, "codes")
    return codes.join(per_code, "code_id", "left").select(
        "code_id",
        "code_name",
        "code_type",
        F.coalesce("gifts", F.lit(0)).cast("bigint").alias("gifts"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast(MONEY_SUM).alias("revenue"),
    )


_FY = "CAST(year(s.created_at + INTERVAL 3 MONTH) AS INTEGER)"
_FQ = "'Q' || CAST(quarter(s.created_at + INTERVAL 3 MONTH) AS VARCHAR)"
_GIFTS = """
WITH s AS (SELECT DISTINCT submission_id, contact_id, created_at, source_code FROM form_submissions),
g AS (SELECT c.contribution_id, c.amount, s.* FROM contributions c JOIN s ON s.submission_id = c.submission_id
      WHERE c.amount IS NOT NULL)
"""
_VALID = "g.source_code IS NOT NULL AND length(rtrim(g.source_code)) = 20"

def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gifts, donors and revenue of programs, their platforms, and the campaigns on these, with all subtotals.

    ``level`` is the number of code fields that a row tells apart, so the
    nulls of a subtotal differ from those of gifts without a valid code.
    Gifts are summed per contact and codes first; the subtotals add these up.
    """
    fields = ["program_code", "platform_code", "campaign_code"]
    gifts = gifts_on_submissions(spark, data_dir, "contact_id", "source_code")
    codes = [F.when(is_valid_code("source_code"), code_field("source_code", f.removesuffix("_code"))).alias(f) for f in fields]
    by_contact = gifts.groupBy(*codes, "contact_id").agg(F.count("*").alias("gifts"), F.sum("amount").alias("revenue"))
    totals = by_contact.rollup(*fields).agg(
        # A bit for each field that the row doesn't tell apart.
        (len(fields) - F.bit_count(F.grouping_id())).cast("int").alias("level"),
        F.sum("gifts").alias("gifts"),
        F.count_distinct("contact_id").alias("donors"),
        F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
    )
    return totals.where("gifts > 0").select("level", *fields, "gifts", "donors", "revenue")


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each fiscal year's giving differs from the year before: donors and the change in their totals by movement.

    Donors are new, returned, upgraded, downgraded, the same or lapsed.  Gifts
    are summed per donor and year, and each sum is also carried into the
    following year, where it meets that year's own, so no two years are joined.
    """
    gifts = gifts_on_submissions(spark, data_dir, "contact_id", "created_at").where("amount > 0")
    totals = gifts.groupBy("contact_id", fiscal_year_of(F.to_date("created_at")).alias("fiscal_year")).agg(F.sum("amount").alias("given"))
    years = F.array(F.struct("fiscal_year", F.col("given").alias("now")), F.struct((F.col("fiscal_year") + 1).alias("fiscal_year"), F.lit(None).alias("now")))
    both = totals.select("contact_id", F.col("given"), F.inline(years)).groupBy("contact_id", "fiscal_year")
    both = both.agg(F.sum("now").alias("now"), F.sum(F.when(F.col("now").isNull(), F.col("given"))).alias("before"))
    # A donor has one row a year, so these windows stay small.
    first = F.min("fiscal_year").over(Window.partitionBy("contact_id"))
    movement = (
        F.when(F.col("now").isNull(), "lapsed")
        .when(F.col("before").isNull(), F.when(F.col("fiscal_year") == first, "new").otherwise("returned"))
        .when(F.col("now") > F.col("before"), "upgraded")
        .when(F.col("now") < F.col("before"), "downgraded")
        .otherwise("same")
    )
    zero = F.lit(0).cast(MONEY_SUM)
    change = F.coalesce(F.col("now").cast(MONEY_SUM), zero) - F.coalesce(F.col("before").cast(MONEY_SUM), zero)
    rows = both.withColumn("movement", movement).groupBy("fiscal_year", "movement")
    rows = rows.agg(F.count("*").alias("donors"), F.sum(change).cast(MONEY_SUM).alias("change"), F.count("now").alias("gave"))
    # In the year after the last one everybody has lapsed.  These windows run over a few rows a year.
    gave = F.sum("gave").over(Window.partitionBy("fiscal_year")) > 0
    last = F.max(F.when(F.col("some_gave"), F.col("fiscal_year"))).over(Window.partitionBy())
    return rows.withColumn("some_gave", gave).withColumn("last", last).where("fiscal_year <= last").drop("gave", "some_gave", "last")


# Reference SQL (DuckDB) with default parameters.
REVENUE_SUMMARY_SQL = _GIFTS + f"""
SELECT {_FY.replace('s.', 'g.')} AS fiscal_year, {_FQ.replace('s.', 'g.')} AS fiscal_quarter,
       CAST(sum(amount) AS DECIMAL(29,4)) AS revenue, count(*) AS gifts, count(DISTINCT contact_id) AS donors,
       CAST(sum(amount) AS DOUBLE) / count(*) AS avg_gift
FROM g GROUP BY 1, 2
"""

REVENUE_PIVOT_FISCAL_QUARTER_SQL = _GIFTS + f"""
SELECT lower(substr(source_code, 1, 3)) AS program_code,
       CAST(sum(amount) FILTER (WHERE quarter(created_at + INTERVAL 3 MONTH) = 1) AS DECIMAL(29,4)) AS q1,
       CAST(sum(amount) FILTER (WHERE quarter(created_at + INTERVAL 3 MONTH) = 2) AS DECIMAL(29,4)) AS q2,
       CAST(sum(amount) FILTER (WHERE quarter(created_at + INTERVAL 3 MONTH) = 3) AS DECIMAL(29,4)) AS q3,
       CAST(sum(amount) FILTER (WHERE quarter(created_at + INTERVAL 3 MONTH) = 4) AS DECIMAL(29,4)) AS q4
FROM g WHERE {_VALID} AND year(created_at + INTERVAL 3 MONTH) = 2019
GROUP BY 1
"""

REVENUE_BY_DIMENSION_SQL = _GIFTS + f""",
v AS (SELECT * FROM g WHERE {_VALID}),
u AS (
  SELECT 'program' AS dimension, lower(substr(source_code, 1, 3)) AS code_value, contact_id, amount FROM v
  UNION ALL SELECT 'platform', lower(substr(source_code, 4, 3)), contact_id, amount FROM v
  UNION ALL SELECT 'medium', lower(substr(source_code, 7, 2)), contact_id, amount FROM v
  UNION ALL SELECT 'fiscal_year', lower(substr(source_code, 9, 2)), contact_id, amount FROM v
  UNION ALL SELECT 'campaign', lower(substr(source_code, 11, 3)), contact_id, amount FROM v
  UNION ALL SELECT 'audience', lower(substr(source_code, 14, 2)), contact_id, amount FROM v
  UNION ALL SELECT 'creative', lower(substr(source_code, 16, 3)), contact_id, amount FROM v
)
SELECT dimension, code_value, count(*) AS gifts, count(DISTINCT contact_id) AS donors,
       CAST(sum(amount) AS DECIMAL(29,4)) AS revenue
FROM u GROUP BY 1, 2
"""

GIFT_SIZE_BANDS_SQL = _GIFTS + f"""
SELECT {_FY.replace('s.', 'g.')} AS fiscal_year,
       CASE WHEN amount < 0 THEN 'refund' WHEN amount < 25 THEN '0-25' WHEN amount < 50 THEN '25-50'
            WHEN amount < 100 THEN '50-100' WHEN amount < 250 THEN '100-250' WHEN amount < 1000 THEN '250-1000'
            ELSE '1000+' END AS band,
       count(*) AS gifts, CAST(sum(amount) AS DECIMAL(29,4)) AS total
FROM g GROUP BY 1, 2
"""

CAMPAIGN_YOY_SQL = _GIFTS + f""",
v AS (SELECT lower(substr(source_code, 11, 3)) AS campaign_code, year(created_at + INTERVAL 3 MONTH) AS fy, amount
      FROM g WHERE {_VALID}),
r AS (
  SELECT campaign_code,
         CAST(coalesce(sum(amount) FILTER (WHERE fy = 2020), 0) AS DECIMAL(29,4)) AS revenue,
         CAST(coalesce(sum(amount) FILTER (WHERE fy = 2019), 0) AS DECIMAL(29,4)) AS previous_revenue
  FROM v WHERE fy IN (2019, 2020) GROUP BY 1
)
SELECT campaign_code, revenue, previous_revenue,
       CASE WHEN previous_revenue = 0 THEN NULL
            ELSE CAST(revenue - previous_revenue AS DOUBLE) / CAST(previous_revenue AS DOUBLE) END AS change,
       EXISTS (SELECT 1 FROM code_dictionary d WHERE d.dimension = 'campaign' AND lower(d.short_code) = r.campaign_code) AS known
FROM r
"""

DONOR_RETENTION_SQL = _GIFTS + f""",
d AS (SELECT DISTINCT {_FY.replace('s.', 'g.')} AS fiscal_year, contact_id FROM g WHERE amount > 0),
y AS (
  SELECT d.fiscal_year, count(*) AS donors, count(p.contact_id) AS retained
  FROM d LEFT JOIN d p ON p.contact_id = d.contact_id AND p.fiscal_year = d.fiscal_year - 1
  GROUP BY 1
)
SELECT y.fiscal_year, y.donors, y.retained, y.donors - y.retained AS new_donors,
       coalesce(p.donors, 0) - y.retained AS lapsed,
       CASE WHEN coalesce(p.donors, 0) = 0 THEN NULL ELSE y.retained / p.donors END AS retention_rate
FROM y LEFT JOIN y p ON p.fiscal_year = y.fiscal_year - 1
"""

CAMPAIGN_LABEL_REVENUE_SQL = _GIFTS + f""",
l AS (SELECT DISTINCT lower(short_code) AS k, label FROM code_dictionary WHERE dimension = 'campaign' AND label IS NOT NULL),
v AS (SELECT lower(substr(source_code, 11, 3)) AS campaign_code, amount FROM g WHERE {_VALID})
SELECT l.label AS campaign_label, count(*) AS gifts, CAST(sum(amount) AS DECIMAL(29,4)) AS revenue
FROM v LEFT JOIN l ON l.k = v.campaign_code GROUP BY 1
"""

CODE_GIFT_USAGE_SQL = """
WITH l AS (SELECT DISTINCT contribution_id, code_id FROM contribution_codes WHERE code_id IS NOT NULL),
u AS (SELECT l.code_id, count(*) AS gifts, sum(c.amount) AS revenue
      FROM l JOIN contributions c ON c.contribution_id = l.contribution_id GROUP BY 1)
SELECT k.code_id, k.code_name, k.code_type, coalesce(u.gifts, 0) AS gifts,
       CAST(coalesce(u.revenue, 0) AS DECIMAL(29,4)) AS revenue
FROM codes k LEFT JOIN u ON u.code_id = k.code_id
"""

DONOR_LTV_BY_FIRST_TOUCH_SQL = """
WITH s AS (SELECT DISTINCT submission_id, contact_id, created_at, source_code FROM form_submissions),
g AS (SELECT s.contact_id, CAST(year(s.created_at + INTERVAL 3 MONTH) AS INTEGER) AS fiscal_year, c.amount
      FROM contributions c JOIN s ON s.submission_id = c.submission_id
      WHERE c.amount IS NOT NULL AND c.amount > 0),
d AS (SELECT contact_id, min(fiscal_year) AS cohort, max(fiscal_year) AS last_year FROM g GROUP BY 1),
r AS (SELECT d.contact_id, d.cohort, d.last_year,
             sum(g.amount) FILTER (WHERE g.fiscal_year < d.cohort + 1) AS r1,
             sum(g.amount) FILTER (WHERE g.fiscal_year < d.cohort + 2) AS r2,
             sum(g.amount) FILTER (WHERE g.fiscal_year < d.cohort + 3) AS r3
      FROM d JOIN g USING (contact_id) GROUP BY 1, 2, 3),
t AS (SELECT contact_id, lower(substr(source_code, 11, 3)) AS campaign_code
      FROM (SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY created_at, submission_id) AS rn
            FROM s WHERE source_code IS NOT NULL AND length(rtrim(source_code)) = 20) WHERE rn = 1),
k AS (SELECT t.campaign_code, r.cohort, count(*) AS donors, sum(r1) AS r1, sum(r2) AS r2, sum(r3) AS r3,
             max(r.last_year) AS last_year
      FROM r LEFT JOIN t USING (contact_id) GROUP BY 1, 2),
o AS (SELECT *, max(last_year) OVER () AS observed FROM k)
SELECT campaign_code, CAST(cohort AS INTEGER) AS cohort_fiscal_year, donors,
       CASE WHEN cohort <= observed THEN r1 END AS revenue_1y,
       CASE WHEN cohort + 1 <= observed THEN r2 END AS revenue_2y,
       CASE WHEN cohort + 2 <= observed THEN r3 END AS revenue_3y,
       CASE WHEN cohort <= observed THEN r1 / donors END AS ltv_1y,
       CASE WHEN cohort + 1 <= observed THEN r2 / donors END AS ltv_2y,
       CASE WHEN cohort + 2 <= observed THEN r3 / donors END AS ltv_3y
FROM o
"""

DONOR_REACTIVATION_SQL = """
WITH s AS (SELECT DISTINCT submission_id, contact_id, created_at, source_code FROM form_submissions),
g AS (SELECT s.contact_id, CAST(year(s.created_at + INTERVAL 3 MONTH) AS INTEGER) AS fiscal_year, sum(c.amount) AS revenue
      FROM contributions c JOIN s ON s.submission_id = c.submission_id
      WHERE c.amount IS NOT NULL AND c.amount > 0 GROUP BY 1, 2),
p AS (SELECT *, lag(fiscal_year) OVER (PARTITION BY contact_id ORDER BY fiscal_year) AS previous_year FROM g),
t AS (SELECT contact_id, lower(substr(source_code, 4, 3)) AS platform_code, lower(substr(source_code, 7, 2)) AS medium_code
      FROM (SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY created_at, submission_id) AS rn
            FROM s WHERE source_code IS NOT NULL AND length(rtrim(source_code)) = 20) WHERE rn = 1),
o AS (SELECT p.fiscal_year, t.platform_code, t.medium_code, count(*) AS donors,
             count(*) FILTER (WHERE previous_year < p.fiscal_year - 1) AS reactivated,
             coalesce(sum(revenue) FILTER (WHERE previous_year < p.fiscal_year - 1), 0) AS reactivated_revenue
      FROM p LEFT JOIN t USING (contact_id) GROUP BY 1, 2, 3)
SELECT fiscal_year, platform_code, medium_code, donors, reactivated, CAST(reactivated_revenue AS DECIMAL(29,4)) AS reactivated_revenue,
       reactivated / donors AS reactivated_share
FROM o
"""

REVENUE_ROLLUP_SQL = """
WITH s AS (SELECT DISTINCT submission_id, contact_id, source_code FROM form_submissions),
g AS (SELECT contact_id, amount, CASE WHEN length(rtrim(source_code)) = 20 THEN lower(source_code) END AS code
      FROM contributions JOIN s USING (submission_id) WHERE amount IS NOT NULL),
f AS (SELECT contact_id, amount, substr(code, 1, 3) AS program_code, substr(code, 4, 3) AS platform_code, substr(code, 11, 3) AS campaign_code FROM g),
r AS (
  SELECT 0 AS level, NULL AS program_code, NULL AS platform_code, NULL AS campaign_code, contact_id, amount FROM f
  UNION ALL SELECT 1, program_code, NULL, NULL, contact_id, amount FROM f
  UNION ALL SELECT 2, program_code, platform_code, NULL, contact_id, amount FROM f
  UNION ALL SELECT 3, program_code, platform_code, campaign_code, contact_id, amount FROM f
)
SELECT level, program_code, platform_code, campaign_code, count(*) AS gifts, count(DISTINCT contact_id) AS donors, CAST(sum(amount) AS DECIMAL(29, 4)) AS revenue
FROM r GROUP BY 1, 2, 3, 4
"""

REVENUE_BRIDGE_SQL = """
WITH s AS (SELECT DISTINCT submission_id, contact_id, created_at FROM form_submissions),
t AS (SELECT contact_id, CAST(year(created_at + INTERVAL 3 MONTH) AS INTEGER) AS fiscal_year, sum(amount) AS given
      FROM contributions JOIN s USING (submission_id) WHERE amount > 0 GROUP BY 1, 2),
f AS (SELECT contact_id, min(fiscal_year) AS first_year FROM t GROUP BY 1),
p AS (SELECT coalesce(a.contact_id, b.contact_id) AS contact_id, coalesce(a.fiscal_year, b.fiscal_year + 1) AS fiscal_year, a.given AS now, b.given AS before
      FROM t a FULL JOIN t b ON a.contact_id = b.contact_id AND a.fiscal_year = b.fiscal_year + 1)
SELECT fiscal_year,
       CASE WHEN now IS NULL THEN 'lapsed' WHEN before IS NULL AND fiscal_year = first_year THEN 'new' WHEN before IS NULL THEN 'returned'
            WHEN now > before THEN 'upgraded' WHEN now < before THEN 'downgraded' ELSE 'same' END AS movement,
       count(*) AS donors, CAST(sum(coalesce(now, 0) - coalesce(before, 0)) AS DECIMAL(29, 4)) AS change
FROM p JOIN f USING (contact_id) WHERE fiscal_year <= (SELECT max(fiscal_year) FROM t) GROUP BY 1, 2
"""
