"""Queries against all vectors of a table, block by block.

Vectors are packed into blocks that fit a task.  Every block of queries meets
every block of vectors once; only each query's best rows leave the pair.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from giftscope.session import written

# Blocks of a large table that share one copy of the queries.
GROUP_BLOCKS = 8
PACKED = "block long, n long, width long, ids binary, rows binary, vectors binary"


def usable_vectors(table: DataFrame, vector: str, key: str) -> DataFrame:
    """(row, id, vector) of the rows with an id whose vector has components, all of them finite numbers.

    ``row`` tells rows with the same id apart.
    """
    rows = table.select(F.monotonically_increasing_id().alias("row"), F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return rows.where(F.col("id").isNotNull() & (F.size("vector") > 0) & finite)


def packed(vectors: DataFrame, rows_per_block: int, index: Callable[[np.ndarray, np.ndarray], dict] | None = None, schema: str = "") -> DataFrame:
    """One row per block of about ``rows_per_block`` vectors of the same length.

    ``index`` may add columns, named in ``schema``, from a block's ids and vectors.
    """
    blocks = max(1, -(-vectors.count() // rows_per_block))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["id", "row"])
        ids, matrix = group["id"].to_numpy(np.int64), np.stack(group["vector"]).astype(np.float64)
        row = {"block": group["block"].iloc[0], "n": len(ids), "width": matrix.shape[1], "ids": ids.tobytes(), "rows": group["row"].to_numpy(np.int64).tobytes(), "vectors": matrix.tobytes()}
        return pd.DataFrame([row | (index(ids, matrix) if index else {})])

    placed = vectors.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks))).withColumn("width", F.size("vector"))
    return written(placed.groupBy("block", "width").applyInPandas(pack, PACKED + schema), "vectors")


def unpacked(row, prefix: str = "") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ids, row numbers and vectors of a block."""
    ids, rows = (np.frombuffer(getattr(row, prefix + c), np.int64) for c in ("ids", "rows"))
    return ids, rows, np.frombuffer(getattr(row, prefix + "vectors"), np.float64).reshape(len(ids), -1)


def best_of_all(blocks: DataFrame, queries: DataFrame, search: Callable, k: int, score_type: str) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` highest scores, ties to the smaller id.

    ``search`` takes a row with the columns of a block and, behind ``q_``,
    those of a block of queries, and returns arrays (query number, id, score)
    with at least the pair's own best ``k`` for every query.
    """
    count = (blocks.agg(F.max("block")).first()[0] or 0) + 1
    # The queries go to every group of blocks.  Up to some tasks per core a block is a group of its own.
    groups = min(count, max(4 * blocks.sparkSession.sparkContext.defaultParallelism, -(-count // GROUP_BLOCKS)))
    asked = queries.select(*[F.col(c).alias(f"q_{c}") for c in queries.columns])
    asked = asked.withColumn("met", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))))
    # Spark takes the repeated queries for as small as the queries and would send them all through its driver, so
    # a merge join is asked for.  It holds the blocks of a group, on its right, and lets the queries pass.
    grouped = blocks.withColumn("group", F.col("block") % groups)
    pairs = asked.hint("merge").join(grouped, (F.col("met") == F.col("group")) & (F.col("q_width") == F.col("width")))

    def find(batches):
        for batch in batches:
            for row in batch.itertuples():
                query, ids, scores = search(row)
                own, numbers, _ = unpacked(row, "q_")
                yield pd.DataFrame({"query_id": own[query], "query_row": numbers[query], "vec_id": ids, "score": scores})

    found = pairs.mapInPandas(find, f"query_id long, query_row long, vec_id long, score {score_type}")
    order = Window.partitionBy("query_id", "query_row").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def every_nth(key: Column | str, n: int) -> Column:
    return F.pmod(F.col(key) if isinstance(key, str) else key, F.lit(n)) == 0
