"""Batch and streaming readers for the warehouse extracts.

A warehouse folder holds one Parquet dataset per table, named
``<table>.parquet`` (a file or a folder of part files).  The code dictionary
may live in another folder than the fact tables; every reader takes the folder
it reads from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from giftscope.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one warehouse table with its declared schema.

    Column pruning and filters applied later reach the Parquet scan.
    """
    if name not in TABLES:
        raise ValueError(f"unknown table {name!r}; expected one of {sorted(TABLES)}")
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def query_tables(spark: SparkSession, data_dir: str, query: str, tables: list[str]) -> DataFrame:
    """The result of a Spark SQL ``query`` over warehouse ``tables``, as a lazy DataFrame.

    Each named table becomes a temporary view of the same name, so the query
    text refers to tables as it would in the source database; Catalyst still
    prunes columns and pushes filters into the Parquet scans.  Only the named
    tables are listed, which keeps file listing proportional to the query.
    The views replace any temporary view of the same name in the session;
    the returned DataFrame is resolved at once, so later replacements do
    not change it.
    """
    for name in tables:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
    return spark.sql(query)
