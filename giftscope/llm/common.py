"""Helpers shared by the text operators: tables and hold-out rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


# Texts, and their bytes, handed to a Python task at a time.  Spark's own number suits rows of
# numbers: as many texts, held by both sides in several copies, fill hundreds of megabytes.
BATCH_LIMITS = {"spark.sql.execution.arrow.maxRecordsPerBatch": 1000, "spark.sql.execution.arrow.maxBytesPerBatch": 8 << 20}


def limit_batches(spark: SparkSession) -> None:
    """Let the session hand few texts to Python at once; smaller limits stay.  No result depends on it."""
    for key, limit in BATCH_LIMITS.items():
        if not 0 < int(spark.conf.get(key).removesuffix("b")) <= limit:
            spark.conf.set(key, str(limit))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def held_out(key: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to the held-out fold, by the CRC-32 of its key as text.

    Rows without a key are held out, so that nothing is ever learnt from them.
    """
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == fold, F.lit(True))

