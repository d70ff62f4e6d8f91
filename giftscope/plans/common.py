"""Inputs shared by many reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from giftscope.functions.codes import code_field, is_valid_code
from giftscope.operators.dedup import one_row_per
from giftscope.sources.warehouse import read_table


def submissions_once(spark: SparkSession, data_dir: str, *columns: str, valid_only: bool = False, where: Column | None = None) -> DataFrame:
    """Form submissions, one row per submission_id, with only ``columns`` (plus the id).

    Repeated deliveries are exact copies, so any one is kept.  With
    ``valid_only``, rows without a valid tracking code are dropped first,
    which is the same filter on every copy and shrinks the shuffle.  So are
    those that fail ``where``, whose date bounds reach the scan.
    """
    cols = ["submission_id"] + [c for c in columns if c != "submission_id"]
    subs = read_table(spark, data_dir, "form_submissions")
    if valid_only:
        subs = subs.where(is_valid_code("source_code"))
    if where is not None:
        subs = subs.where(where)
    return one_row_per(subs.select(*cols), "submission_id")


def gifts_with_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """(contribution_id, submission_id, amount) of gifts with a non-null amount and submission."""
    return (
        read_table(spark, data_dir, "contributions")
        .where(F.col("amount").isNotNull() & F.col("submission_id").isNotNull())
        .select("contribution_id", "submission_id", "amount")
    )


def first_coded_touch(spark: SparkSession, data_dir: str, fields: list[str]) -> DataFrame:
    """(contact_id, <dimension>_code...) of each contact's first validly coded submission.

    ``fields`` names code fields such as ``platform_code``.  First is the
    earliest ``created_at``, ties broken by the smaller submission id.  The
    choice is one aggregate per contact (a minimum over (time, id, code)),
    combined map-side, so a contact with a very large share of all
    submissions sends one row per task to the shuffle.  Repeated deliveries
    are exact copies and cannot change a minimum, so they are not removed
    first.
    """
    subs = read_table(spark, data_dir, "form_submissions").where(is_valid_code("source_code"))
    first = subs.groupBy("contact_id").agg(F.min(F.struct("created_at", "submission_id", "source_code")).alias("f"))
    return first.select("contact_id", *[code_field(F.col("f.source_code"), f.removesuffix("_code")).alias(f) for f in fields])
