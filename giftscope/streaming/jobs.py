"""Streaming jobs: deduplication, running daily counts, churn, quarantine and campaign revenue.

Every job takes the folder of the tables it reads, an output folder and a
checkpoint folder.  When those are not given, fresh ones are made below the
shared checkpoint folder (``spark.checkpoint.dir``).  Passing the same
folders again resumes from the checkpoint: nothing is dropped or repeated.
With ``available_now`` the job processes everything present and stops;
otherwise it keeps running and the caller owns the returned query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from giftscope.functions.codes import CODE_LENGTH, code_field, is_valid_code, trimmed_length
from giftscope.plans.churn import NEUTRAL, UNSUBSCRIBED, churn_time
from giftscope.schemas import FORM_SUBMISSIONS
from giftscope.session import new_output_path
from giftscope.streaming.io import (
    event_time,
    read_batches,
    read_latest_batch,
    stream_table,
    write_batch,
)

# Rows may arrive up to this long after their created_at and still count.
LATENESS = "90 days"

SUBMISSION_COLUMNS = [f.name for f in FORM_SUBMISSIONS.fields]


def _folders(spark: SparkSession, job: str, output_dir: str | None, checkpoint_dir: str | None) -> tuple[str, str]:
    base = None if output_dir and checkpoint_dir else new_output_path(spark, job)
    return output_dir or f"{base}/output", checkpoint_dir or f"{base}/checkpoint"


def _run(writer, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def unique_submissions(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The submission stream with each submission_id once.

    Copies are exact, so (submission_id, created_at) identifies a row; the
    watermark on created_at lets Spark forget ids older than ``LATENESS``.
    """
    subs = stream_table(spark, data_dir, "form_submissions", max_files_per_trigger)
    return (
        subs.withColumn("event_time", event_time("created_at"))
        .withWatermark("event_time", LATENESS)
        .dropDuplicates(["submission_id", "event_time"])
    )


def streaming_submission_dedup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, checkpoint_dir: str | None = None,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Emit each submission once to a Parquet sink, however often or late it is delivered.

    The file sink commits each micro-batch exactly once through its own log;
    the checkpoint holds the offsets and the deduplication state.  Returns
    the sink as a table.
    """
    out, ckpt = _folders(spark, "streaming_submission_dedup", output_dir, checkpoint_dir)
    stream = unique_submissions(spark, data_dir, max_files_per_trigger).select(*SUBMISSION_COLUMNS)
    _run(stream.writeStream.format("parquet").option("path", out).outputMode("append"), ckpt, available_now)
    return spark.read.schema(FORM_SUBMISSIONS).parquet(out)


DAILY_SUBMISSIONS_SCHEMA = "day date, submissions bigint, new_contacts bigint, coded bigint"


def streaming_daily_submissions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, checkpoint_dir: str | None = None,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running daily submissions, new contacts and coded submissions, late rows on their own day.

    Daily totals live in the streaming state (one row per day); every
    micro-batch writes the complete, updated table as its own version.
    """
    out, ckpt = _folders(spark, "streaming_daily_submissions", output_dir, checkpoint_dir)
    daily = unique_submissions(spark, data_dir, max_files_per_trigger).groupBy(F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("submissions"),
        F.count_if(F.col("is_new_contact")).alias("new_contacts"),
        F.count_if(is_valid_code("source_code")).alias("coded"),
    )
    _run(daily.writeStream.outputMode("complete").foreachBatch(lambda df, i: write_batch(df, out, i)), ckpt, available_now)
    return read_latest_batch(spark, out, DAILY_SUBMISSIONS_SCHEMA)


CHURN_DAILY_SCHEMA = "day date, unsubscribed bigint, neutral bigint, events bigint"


def streaming_churn_daily(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, checkpoint_dir: str | None = None,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Daily distinct churn events from the subscription stream.

    Churn events are distinct (status, created_at, churned_at) triples; the
    set seen so far is streaming state, so a triple repeated in a later file
    is not counted again.  Subscription rows carry no arrival order, so the
    state has no watermark; on large lists use the RocksDB state store.
    """
    out, ckpt = _folders(spark, "streaming_churn_daily", output_dir, checkpoint_dir)
    subs = stream_table(spark, data_dir, "subscriptions", max_files_per_trigger)
    events = (
        subs.where(F.col("status").isin(UNSUBSCRIBED, NEUTRAL))
        .select("status", "created_at", churn_time().alias("churned_at"))
        .where(F.col("churned_at").isNotNull())
        .dropDuplicates(["status", "created_at", "churned_at"])
    )
    daily = events.groupBy(F.to_date("churned_at").alias("day")).agg(
        F.count_if(F.col("status") == UNSUBSCRIBED).alias("unsubscribed"),
        F.count_if(F.col("status") == NEUTRAL).alias("neutral"),
        F.count(F.lit(1)).alias("events"),
    )
    _run(daily.writeStream.outputMode("complete").foreachBatch(lambda df, i: write_batch(df, out, i)), ckpt, available_now)
    return read_latest_batch(spark, out, CHURN_DAILY_SCHEMA)


QUARANTINE_SCHEMA = StructType([*FORM_SUBMISSIONS.fields, StructField("reason", StringType(), True)])


def quarantine_reason(code: F.Column) -> F.Column:
    """'short' or 'long' for a present code of the wrong length, else null."""
    n = trimmed_length(code)
    return F.when(code.isNotNull() & (n > 0) & (n < CODE_LENGTH), F.lit("short")).when(code.isNotNull() & (n > CODE_LENGTH), F.lit("long"))


def streaming_code_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, checkpoint_dir: str | None = None,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Route submissions with malformed codes to a quarantine sink and the rest to a clean sink.

    One query writes both sinks per micro-batch (``quarantine/batch=<n>`` and
    ``clean/batch=<n>``); each submission_id is routed once.  Returns the
    quarantined rows.
    """
    out, ckpt = _folders(spark, "streaming_code_quarantine", output_dir, checkpoint_dir)
    routed = unique_submissions(spark, data_dir, max_files_per_trigger).select(
        *SUBMISSION_COLUMNS, quarantine_reason(F.col("source_code")).alias("reason")
    )

    def route(df: DataFrame, batch_id: int) -> None:
        df.persist()
        write_batch(df.where(F.col("reason").isNotNull()), f"{out}/quarantine", batch_id)
        write_batch(df.where(F.col("reason").isNull()).drop("reason"), f"{out}/clean", batch_id)
        df.unpersist()

    _run(routed.writeStream.outputMode("append").foreachBatch(route), ckpt, available_now)
    return read_batches(spark, f"{out}/quarantine", QUARANTINE_SCHEMA)


MATCHED_GIFTS_SCHEMA = "submission_id bigint, campaign_code string, gifts bigint, revenue decimal(29,4)"


def streaming_campaign_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, checkpoint_dir: str | None = None,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running gifts and revenue per campaign code from gift and submission streams joined as they arrive.

    Both streams are summed by submission, whichever side comes first.  The
    state holds one small row for each submission with a valid code or a gift:
    its campaign and the number and sum of its gifts so far.  Repeated
    submissions change nothing.  Each micro-batch writes the submissions with
    a campaign and gifts that it changed, and the result adds up the latest
    row of each.
    """
    out, ckpt = _folders(spark, "streaming_campaign_revenue", output_dir, checkpoint_dir)
    subs = stream_table(spark, data_dir, "form_submissions", max_files_per_trigger).where(is_valid_code("source_code"))
    gifts = stream_table(spark, data_dir, "contributions", max_files_per_trigger).where(F.col("amount").isNotNull())
    both = subs.select("submission_id", code_field("source_code", "campaign").alias("campaign_code"), F.lit(None).alias("amount")).unionByName(
        gifts.select("submission_id", F.lit(None).alias("campaign_code"), "amount")
    )
    matched = (
        both.where(F.col("submission_id").isNotNull())
        .groupBy("submission_id")
        .agg(F.max("campaign_code").alias("campaign_code"), F.count("amount").alias("gifts"), F.sum("amount").cast("decimal(29,4)").alias("revenue"))
        .where(F.col("campaign_code").isNotNull() & (F.col("gifts") > 0))
    )
    _run(matched.writeStream.outputMode("update").foreachBatch(lambda df, i: write_batch(df, out, i)), ckpt, available_now)
    # A submission's gifts only grow in number, so the row with most of them is its latest.
    latest = read_batches(spark, out, MATCHED_GIFTS_SCHEMA).groupBy("submission_id").agg(F.max_by(F.struct("campaign_code", "gifts", "revenue"), "gifts").alias("r"))
    return latest.groupBy("r.campaign_code").agg(F.sum("r.gifts").alias("gifts"), F.sum("r.revenue").cast("decimal(29,4)").alias("revenue"))
