"""Ordered per-key work that survives a key holding a large share of all rows.

Carrying a value forward, measuring the gap to the previous row or counting
rows so far are windows over one key in time order.  Run as one window per
key, a key with a third of all rows becomes one task.  ``split_hot_keys``
cuts every key with more than ``rows_per_piece`` rows into runs of at most
that many consecutive rows, so that windows run per (key, piece), however
close together the rows are in time.  What a piece needs from the pieces
before it (the last value, a running total) is read from a summary with one
row per piece of a hot key, which ``earlier_pieces`` computes.

Ordinary keys stay whole in piece 0 and never touch the summaries.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from giftscope.session import written

PIECE = "__piece"
HOT = "__hot"

# Rows of one key sorted by a single task before the key is split.
ROWS_PER_PIECE = 1_000_000


def split_hot_keys(df: DataFrame, key: str, order: list[str], rows_per_piece: int = ROWS_PER_PIECE) -> tuple[DataFrame, bool]:
    """``df`` with ``__piece`` and ``__hot`` columns, and whether any key is hot.

    ``df`` is computed once and written to the shared folder; select only the
    needed columns first.  The rows of hot keys (more than ``rows_per_piece``
    rows) are sorted by key and ``order`` across the cluster and cut every
    ``rows_per_piece`` rows; pieces of a key ascend in ``order``, which should
    tell its rows apart.  Rows without a key stay together.
    """
    if rows_per_piece < 1:
        raise ValueError("rows_per_piece must be at least 1")
    rows = written(df, "pieces")
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > rows_per_piece)
    # A key in rows_per_piece rows at most; written, its size tells Spark whether to broadcast it.
    hot = written(counts, "pieces")
    total = hot.agg(F.sum("n")).first()[0]
    whole = [F.lit(0).cast("long").alias(PIECE), F.lit(False).alias(HOT)]
    if not total:
        return rows.select("*", *whole), False
    parts = min(-(-total // rows_per_piece), int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    in_order = rows.join(hot, key, "left_semi").repartitionByRange(parts, key, *order).sortWithinPartitions(key, *order)
    # The id holds the partition above bit 33 and the row's place in it below.
    place = F.monotonically_increasing_id()
    cut = in_order.withColumn(PIECE, place).withColumn(
        PIECE, F.col(PIECE) - F.col(PIECE).bitwiseAND((1 << 33) - 1) % F.lit(rows_per_piece)
    )
    # Written, because sampled range bounds may differ when computed again.
    pieces = written(cut, "pieces").withColumn(HOT, F.lit(True))
    return rows.join(hot, key, "left_anti").select(*df.columns, *whole).unionByName(pieces), True


def piece_window(key: str, *order: str | Column) -> Window:
    """Window over one piece of one key in ``order``, from its first row to the current one."""
    return Window.partitionBy(key, PIECE).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def earlier_pieces(summary: DataFrame, key: str, carried: dict[str, Callable[[Window], Column]]) -> DataFrame:
    """(key, __piece, carried...) where each carried column looks only at the key's earlier pieces.

    ``summary`` has one row per (key, piece) of hot keys; each value of
    ``carried`` maps a window over the pieces strictly before the current
    one to a column, e.g. ``lambda w: F.max("last_at").over(w)``.
    """
    before = Window.partitionBy(key).orderBy(PIECE).rowsBetween(Window.unboundedPreceding, -1)
    return summary.select(key, PIECE, *[make(before).alias(name) for name, make in carried.items()])


def join_carry(rows: DataFrame, carry: DataFrame, key: str) -> DataFrame:
    """Left-join a per-piece carry table onto ``rows``, which a window per piece has already partitioned alike."""
    return rows.join(carry, [key, PIECE], "left")


def running_sums(df: DataFrame, key: str, order: list[str], columns: list[str], rows_per_piece: int = ROWS_PER_PIECE) -> DataFrame:
    """``df`` with ``<column>_so_far`` for each of ``columns``: its sum over the key's rows up to and including this one.

    With ranges marked by two rows each, one before their first and one after
    their last row, the difference of the two sums is the sum over the range.
    """
    rows, any_hot = split_hot_keys(df, key, order, rows_per_piece)
    window = piece_window(key, *order)
    total = rows.select("*", *[F.sum(c).over(window).alias(f"{c}_so_far") for c in columns])
    if any_hot:
        summary = rows.where(F.col(HOT)).groupBy(key, PIECE).agg(*[F.sum(c).alias(c) for c in columns])
        carry = earlier_pieces(summary, key, {f"__{c}": lambda before, c=c: F.sum(c).over(before) for c in columns})
        total = join_carry(total, carry, key).withColumns(
            {f"{c}_so_far": F.col(f"{c}_so_far") + F.coalesce(f"__{c}", F.lit(0)) for c in columns}
        )
    return total.select(*df.columns, *[f"{c}_so_far" for c in columns])


def previous_rows(df: DataFrame, key: str, order: list[str], column: str, rows_per_piece: int = ROWS_PER_PIECE) -> DataFrame:
    """``df`` with ``previous``: the value of ``column``, which has no nulls, in the key's row before this one."""
    rows, any_hot = split_hot_keys(df, key, order, rows_per_piece)
    in_piece = Window.partitionBy(key, PIECE).orderBy(*order)
    found = rows.withColumn("previous", F.lag(column).over(in_piece))
    if any_hot:
        summary = rows.where(F.col(HOT)).groupBy(key, PIECE).agg(F.max_by(column, F.struct(*order)).alias("last"))
        carry = earlier_pieces(summary, key, {"__last": lambda before: F.last("last").over(before)})
        found = join_carry(found, carry, key).withColumn("previous", F.coalesce("previous", "__last"))
    return found.select(*df.columns, "previous")
