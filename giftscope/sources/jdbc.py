"""Loading tables from relational databases over JDBC.

``read_sql_query`` loads the result of one SQL query as a DataFrame, which the
database evaluates.  ``read_partitioned_table`` reads a whole table in
parallel ranges of a numeric column, one task per range, which is the way to
read a large table.  Tables of two different databases (or of a database and
a Parquet folder) combine in one lazy plan, where Spark does the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_sql_query(spark: SparkSession, url: str, query: str, properties: dict | None = None) -> DataFrame:
    """The result of ``query`` as a DataFrame; later filters are pushed into the database."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def read_partitioned_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    properties: dict | None = None,
) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel ranges of ``partition_column``.

    The bounds only decide the range boundaries; rows outside them are still
    read (by the first and last range).
    """
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", partition_column)
        .option("lowerBound", str(lower_bound))
        .option("upperBound", str(upper_bound))
        .option("numPartitions", str(num_partitions))
    )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()
