"""Stream sources and restart-safe sinks.

Sinks written from ``foreachBatch`` are keyed by the micro-batch id: batch
``n`` always writes (or rewrites) folder ``batch=<n>`` and nothing else, so
replaying a batch after a failure reproduces the same folder and never
doubles rows.  The streaming checkpoint records which batches committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftscope.schemas import TABLES
from giftscope.sources.warehouse import table_path


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_directory(spark: SparkSession, path: str) -> bool:
    p, fs = _fs_path(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` of ``data_dir`` as a stream of Parquet files, with its declared schema.

    A table stored as a folder streams every file that lands in it; a table
    stored as a single file streams that file from its parent folder.
    """
    if name not in TABLES:
        raise ValueError(f"unknown table {name!r}")
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir.rstrip("/"))


def batch_folder(out_dir: str, batch_id: int) -> str:
    return f"{out_dir.rstrip('/')}/batch={batch_id}"


def write_batch(df: DataFrame, out_dir: str, batch_id: int, *parted_by: str) -> None:
    """Write (or rewrite, on replay) the output of one micro-batch, in folders by the columns ``parted_by``."""
    df.write.mode("overwrite").partitionBy(*parted_by).parquet(batch_folder(out_dir, batch_id))


def committed_batches(spark: SparkSession, out_dir: str) -> list[int]:
    """Ids of the batch folders below ``out_dir`` whose write completed."""
    p, fs = _fs_path(spark, out_dir)
    if not fs.exists(p):
        return []
    ids = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch="):
            if fs.exists(status.getPath().suffix("/_SUCCESS")):
                ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def read_batches(spark: SparkSession, out_dir: str, schema, below: int | None = None) -> DataFrame:
    """All completed batch folders (optionally only ids below ``below``) as one table."""
    ids = [i for i in committed_batches(spark, out_dir) if below is None or i < below]
    if not ids:
        return spark.createDataFrame([], schema)
    # Named as the base, so that batches may have folders of their own.
    return spark.read.option("basePath", out_dir).schema(schema).parquet(*[batch_folder(out_dir, i) for i in ids]).drop("batch")


def read_latest_batch(spark: SparkSession, out_dir: str, schema) -> DataFrame:
    """The newest completed batch folder (used for complete-mode results)."""
    ids = committed_batches(spark, out_dir)
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(batch_folder(out_dir, ids[-1]))


def event_time(col: str) -> F.Column:
    """A zone-less timestamp as the TIMESTAMP that watermarks require (session zone applied both ways)."""
    return F.col(col).cast("timestamp")
