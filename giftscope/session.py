"""Spark session settings the reports are tuned for, and the shared work folder."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every report relies on.  Adaptive execution re-plans joins and
# coalesces shuffle partitions at run time, and splits skewed join partitions
# (one form or one contact can hold a large share of all rows).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    # Scan splits and the size adaptive execution coalesces shuffle output to:
    # large enough that a 100 TB scan is a few hundred thousand tasks, small
    # enough that a task's sort and hash buffers fit an executor core's memory.
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
}

# Shuffle partitions per core when the deployment names no number: adaptive
# execution merges small partitions but cannot split large ones (apart from
# skewed join sides), so the starting number follows the cluster's size.
SHUFFLE_PARTITIONS_PER_CORE = 4


def build_session(master: str | None = None, app_name: str = "giftscope", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    On a cluster, leave ``master`` unset so that spark-submit decides.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {**RECOMMENDED_CONF, **(conf or {})}
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    key = "spark.sql.shuffle.partitions"
    if key not in settings and not spark.sparkContext.getConf().contains(key):
        cores = spark.sparkContext.defaultParallelism
        spark.conf.set(key, str(max(200, SHUFFLE_PARTITIONS_PER_CORE * cores)))
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Checkpoints, written intermediate tables and job outputs without an
    explicit location go below it, so that they survive the loss of any
    executor.  The setting is read from the session; it is an error when the
    cluster names no such folder.  A session on a single machine that names
    none gets a fresh temporary folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path and re.match(r"local(\[|$)", spark.sparkContext.master):
        path = tempfile.mkdtemp(prefix="giftscope-")
        spark.conf.set("spark.checkpoint.dir", path)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints and outputs")
    spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_output_path(spark: SparkSession, job: str) -> str:
    """A fresh, never reused folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/giftscope/{job}/{uuid.uuid4().hex}"


def written(df, job: str = "tables"):
    """``df`` written as Parquet to a fresh folder below the shared one, and read back.

    The rows are computed once and their lineage ends there: every executor
    can read them, so a lost executor costs no more than the tasks it ran.
    """
    path = new_output_path(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Steps:
    """For a job that writes one table after another: disk is given back as soon as a step no longer needs it.

    Within its ``with`` block, Spark removes a query's shuffle files once the
    query has ended.  ``keep`` removes tables that were written here before.
    """

    SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.job, self.made = spark, job, []

    def __enter__(self) -> Steps:
        self.before = self.spark.conf.get(self.SETTING)
        self.spark.conf.set(self.SETTING, "true")
        return self

    def __exit__(self, *error) -> None:
        self.spark.conf.set(self.SETTING, self.before)

    def written(self, df: DataFrame) -> DataFrame:
        """``df`` written as Parquet to a fresh folder below the shared one, and read back."""
        path = new_output_path(self.spark, self.job)
        df.write.parquet(path)
        self.made.append((self.spark.read.schema(df.schema).parquet(path), path))
        return self.made[-1][0]

    def keep(self, *tables: DataFrame) -> None:
        """Remove all tables written so far but these."""
        for table, path in self.made:
            if not any(table is x for x in tables):
                folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
                folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
        self.made = [x for x in self.made if any(x[0] is y for y in tables)]
