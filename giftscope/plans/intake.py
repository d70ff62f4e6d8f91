"""Loading raw submissions: classification, quarantine and incremental merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from giftscope.functions.codes import clean_code, code_status
from giftscope.operators.dedup import one_row_per
from giftscope.schemas import FORM_SUBMISSIONS
from giftscope.session import new_output_path, shared_dir
from giftscope.sources.warehouse import read_table
from giftscope.streaming.io import read_batches, stream_table, write_batch

INTAKE_COLUMNS = [
    "submission_id", "contact_id", "form_id", "created_at", "created_date", "is_new_contact", "distribution_id",
    "source_code", "synced_at", "code_status", "clean_code",
]

SUBMISSION_COLUMNS = [f.name for f in FORM_SUBMISSIONS.fields]
# The merged table's rows, and the submission ids that share one of its folders.
TARGET = StructType([*FORM_SUBMISSIONS.fields, StructField("id_range", LongType())])
IDS_PER_RANGE = 10_000_000


def classify_submissions(submissions: DataFrame) -> DataFrame:
    """One row per submission_id with code_status ('missing', 'valid', 'invalid') and clean_code."""
    once = one_row_per(submissions, "submission_id")
    return once.select(
        "submission_id", "contact_id", "form_id", "created_at", F.to_date("created_at").alias("created_date"),
        "is_new_contact", "distribution_id", "source_code", "synced_at",
        code_status("source_code").alias("code_status"), clean_code("source_code").alias("clean_code"),
    )


def submission_intake(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load raw submissions once each: valid and missing-code rows to ``clean``, invalid ones to ``quarantine``.

    Both are partitions (``destination=clean`` and ``destination=quarantine``)
    of one table below ``output_dir`` (default: a fresh folder below the shared
    checkpoint folder), written in a single pass over the submissions.
    Returns every row, read back from the table.
    """
    out = output_dir or new_output_path(spark, "submission_intake")
    classified = classify_submissions(read_table(spark, data_dir, "form_submissions"))
    destination = F.when(F.col("code_status") == "invalid", "quarantine").otherwise("clean")
    # Sorted within files by creation time, so row-group statistics let readers skip by date.
    rows = classified.withColumn("destination", destination).sortWithinPartitions("destination", "created_at")
    rows.write.mode("errorifexists").partitionBy("destination").parquet(out)
    return spark.read.parquet(out).select(*[F.col(c) for c in INTAKE_COLUMNS])


def latest_per_submission(rows: DataFrame) -> DataFrame:
    """The row with the latest synced_at of every submission_id (one shuffle, combined map-side)."""
    cols = [c for c in rows.columns if c != "submission_id"]
    return rows.groupBy("submission_id").agg(F.max_by(F.struct(*cols), "synced_at").alias("r")).select("submission_id", "r.*")


def merge_batch(spark: SparkSession, batch: DataFrame, target_dir: str, batch_id: int, ids_per_range: int = IDS_PER_RANGE) -> None:
    """Merge one batch of synced rows into the target.

    The target is the set of batch folders below ``target_dir``, each parted
    by ranges of ``ids_per_range`` submission ids.  A batch writes only rows
    that are new ids or newer than the target's row (later synced_at);
    repeats change nothing.  Of the target it reads the ranges that its own
    ids fall in, mostly the newest, and only batches before its own id, so a
    replayed batch writes the same folder again.
    """
    id_range = F.expr(f"submission_id DIV {ids_per_range}").alias("id_range")
    rows = latest_per_submission(batch.select(*SUBMISSION_COLUMNS)).select("*", id_range)
    # One number for each range of ids.
    touched = [r.id_range for r in batch.where("submission_id IS NOT NULL").select(id_range).distinct().collect()]
    current = read_batches(spark, target_dir, TARGET, below=batch_id).where(F.col("id_range").isin(touched))
    known = current.groupBy("submission_id").agg(F.max("synced_at").alias("known_synced_at"))
    changes = rows.join(known, "submission_id", "left").where(
        F.col("known_synced_at").isNull() | (F.col("synced_at") > F.col("known_synced_at"))
    ).drop("known_synced_at")
    write_batch(changes.repartition("id_range"), target_dir, batch_id, "id_range")


def read_target(spark: SparkSession, target_dir: str) -> DataFrame:
    """The merged target: one row per submission_id, the latest synced version."""
    return latest_per_submission(read_batches(spark, target_dir, TARGET).select(*SUBMISSION_COLUMNS))


def submission_upsert(
    spark: SparkSession, data_dir: str, target_dir: str | None = None, checkpoint_dir: str | None = None,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Merge newly synced submission files into a target keyed by submission_id.

    Files are taken in arrival order as micro-batches; the streaming
    checkpoint records which batches are merged, so a restart resumes at the
    first unmerged batch and a replayed batch changes nothing.
    """
    base = None if target_dir and checkpoint_dir else new_output_path(spark, "submission_upsert")
    target = target_dir or f"{base}/target"
    ckpt = checkpoint_dir or f"{base}/checkpoint"
    stream = stream_table(spark, data_dir, "form_submissions", max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(lambda df, i: merge_batch(spark, df, target, i)).option("checkpointLocation", ckpt)
    if available_now:
        writer.trigger(availableNow=True).start().awaitTermination()
    else:
        writer.start()
    return read_target(spark, target)


_S = "(SELECT DISTINCT * FROM form_submissions)"

# Reference SQL (DuckDB).
SUBMISSION_INTAKE_SQL = f"""
SELECT submission_id, contact_id, form_id, created_at, CAST(created_at AS DATE) AS created_date, is_new_contact,
       distribution_id, source_code, synced_at,
       CASE WHEN source_code IS NULL OR length(rtrim(source_code)) = 0 THEN 'missing'
            WHEN length(rtrim(source_code)) = 20 THEN 'valid' ELSE 'invalid' END AS code_status,
       CASE WHEN source_code IS NOT NULL AND length(rtrim(source_code)) = 20 THEN lower(rtrim(source_code)) END AS clean_code
FROM {_S}
"""

SUBMISSION_UPSERT_SQL = """
SELECT submission_id, contact_id, form_id, created_at, is_new_contact, distribution_id, source_code, synced_at
FROM (SELECT *, row_number() OVER (PARTITION BY submission_id ORDER BY synced_at DESC) AS rn FROM form_submissions)
WHERE rn = 1
"""
