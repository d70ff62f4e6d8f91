"""Collapsing repeated deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame


def one_row_per(df: DataFrame, *keys: str) -> DataFrame:
    """One row per key, for tables whose rows with equal keys are exact copies.

    Spark removes copies map-side before the shuffle (partial aggregation),
    so even a key delivered millions of times sends one row per task.  Select
    only the needed columns first: the shuffle carries just those.
    """
    return df.dropDuplicates(list(keys))
