"""Approximate nearest neighbours from a forest of random-projection trees.

Every block of vectors has trees of its own.  A tree halves its vectors again
and again, each time across the line between two of them.  A query looks at
the leaves of all trees in the order of one queue: a leaf comes the earlier,
the less the query lies on the wrong side of any split above it.  The vectors
in the leaves that it reaches are then ranked by their exact inner products.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from giftscope.llm.vector_blocks import best_of_all, every_nth, packed, unpacked, usable_vectors

BLOCK_ROWS = 8192
TREES, LEAF_ROWS = 8, 24
# Vectors in the leaves that a query looks at, as a multiple of its block; a vector counts once for each tree.
# Vectors without any structure need this much for nine tenths of the true neighbours; clustered ones far less.
EFFORT = 1.2
QUERIES_AT_A_TIME = 256
INDEX = ", normals binary, splits binary, items binary, depth int"


def grow(vectors: np.ndarray, trees: int = TREES, leaf_rows: int = LEAF_ROWS, seed: int = 5) -> dict:
    """The trees over different vectors: their splits level by level, and every leaf's vectors, padded with -1."""
    rng, n = np.random.default_rng(seed), len(vectors)
    depth = max(0, int(np.ceil(np.log2(max(1, n / leaf_rows)))))
    normals, splits, leaves = [], [], []
    for _ in range(trees):
        groups = [np.arange(n)]
        for _ in range(depth):
            halves = []
            for group in groups:
                a, b = rng.choice(group, 2, replace=False)
                normal = vectors[a] - vectors[b]
                normal /= max(np.linalg.norm(normal), 1e-300)
                along = vectors[group] @ normal
                order, half = np.argsort(along, kind="stable"), len(group) // 2
                normals.append(normal)
                splits.append((along[order[half - 1]] + along[order[half]]) / 2)
                halves += [group[order[:half]], group[order[half:]]]
            groups = halves
        leaves += groups
    items = np.full((len(leaves), max(map(len, leaves))), -1, dtype=np.int64)
    for leaf, group in zip(items, leaves):
        leaf[: len(group)] = group
    return {"normals": np.array(normals, dtype=np.float64).tobytes(), "splits": np.array(splits, dtype=np.float64).tobytes(), "items": items.tobytes(), "depth": depth}


def queue_places(queries: np.ndarray, normals: np.ndarray, splits: np.ndarray, depth: int, trees: int = TREES) -> np.ndarray:
    """For every query and leaf of all trees, the smallest margin by which the query is on the leaf's side of a split."""
    sides = (queries @ normals.T - splits).reshape(len(queries), trees, -1) if depth else None
    margins = np.full((len(queries), trees, 1), np.inf)
    for level in range(depth):
        side = sides[:, :, (1 << level) - 1 : (2 << level) - 1]
        margins = np.stack([np.minimum(margins, -side), np.minimum(margins, side)], axis=3).reshape(len(queries), trees, -1)
    return margins.reshape(len(queries), -1)


def distinct(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(different vectors, row numbers grouped by vector and in order within, where each group starts)."""
    different, which = np.unique(vectors, axis=0, return_inverse=True)
    order = np.argsort(which.ravel(), kind="stable")
    return different, order, np.searchsorted(which.ravel()[order], np.arange(len(different) + 1))


def forest_search(table: DataFrame, queries: DataFrame, k: int, vector: str = "embedding", key: str = "vec_id", effort: float = EFFORT) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest rows found for every query, by inner product.

    ``queries`` are rows of ``usable_vectors(table)``; a query never finds its
    own row.  Vectors that are null, empty, zero or hold a null or non-finite
    component take no part.  Copies of a vector are indexed as one and found
    together, the smallest ids first.
    """

    def search(row):
        (ids, rows, vectors), (_, asked, queries) = unpacked(row), unpacked(row, "q_")
        different, members, starts = distinct(vectors)
        normals = np.frombuffer(row.normals).reshape(-1, vectors.shape[1])
        items = np.frombuffer(row.items, np.int64).reshape(TREES << row.depth, -1)
        leaves = min(len(items), int(np.ceil(effort * len(items) / TREES)))
        found = []
        for first in range(0, len(queries), QUERIES_AT_A_TIME):
            part = queries[first : first + QUERIES_AT_A_TIME]
            places = queue_places(part, normals, np.frombuffer(row.splits), row.depth)
            reached = np.zeros(places.shape, dtype=bool)
            np.put_along_axis(reached, np.argpartition(-places, leaves - 1, axis=1)[:, :leaves], True, axis=1)
            scores = np.full((len(part), len(different)), -np.inf)
            for leaf, own in enumerate(items):
                who, own = np.flatnonzero(reached[:, leaf]), own[own >= 0]
                scores[who[:, None], own] = part[who] @ different[own].T
            # One more than asked for, as one may be the query itself.
            size = min(k + 1, len(different))
            # Leaves of different trees overlap: where they hold too few vectors, the queue goes on.
            for q in np.flatnonzero((scores > -np.inf).sum(axis=1) < size):
                for leaf in np.argsort(-places[q], kind="stable"):
                    own = items[leaf][items[leaf] >= 0]
                    scores[q, own] = different[own] @ part[q]
                    if (scores[q] > -np.inf).sum() >= size:
                        break
            best = np.argpartition(-scores, size - 1, axis=1)[:, :size]
            for q, own in enumerate(best):
                own = own[scores[q, own] > -np.inf]
                at = np.concatenate([members[starts[v] : min(starts[v + 1], starts[v] + k + 1)] for v in own])
                at = at[rows[at] != asked[first + q]]
                # Summed alike for every row, so that equal vectors tie.
                exact = (vectors[at] * part[q]).sum(axis=1)
                order = np.lexsort((ids[at], -exact))[:k]
                found.append((np.full(len(order), first + q), ids[at[order]], exact[order]))
        return tuple(np.concatenate(c) for c in zip(*found))

    def index(_, vectors: np.ndarray) -> dict:
        return grow(distinct(vectors)[0])

    some = usable_vectors(table, vector, key)
    return best_of_all(packed(nonzero(some), BLOCK_ROWS, index, INDEX), packed(nonzero(queries), BLOCK_ROWS), search, k, "double")


def nonzero(vectors: DataFrame) -> DataFrame:
    return vectors.where("exists(vector, x -> x != 0)")


def nearest_neighbours(spark: SparkSession, data_dir: str, k: int = 20, every: int = 20) -> DataFrame:
    """The ``k`` nearest vectors found for every vector whose id ``every`` divides."""
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return forest_search(table, usable_vectors(table, "embedding", "vec_id").where(every_nth("id", every)), k)
