"""Writers for report outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_partitioned_csv(df: DataFrame, path: str, partition_col: str, order_cols: list[str], value_cols: list[str]) -> None:
    """Write headerless CSV files, one folder ``<partition_col>=<value>`` per value.

    Within a folder, lines follow ``order_cols``: rows are range-partitioned
    on (partition value, order) so that each task writes one ordered run, and
    the part files of a folder concatenate in order.
    """
    (
        df.repartitionByRange(F.col(partition_col), *[F.col(c) for c in order_cols])
        .sortWithinPartitions(partition_col, *order_cols)
        .select(partition_col, *value_cols)
        .write.mode("errorifexists")
        .partitionBy(partition_col)
        .option("header", "false")
        .csv(path)
    )


def write_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").parquet(path)
