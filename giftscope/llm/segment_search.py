"""Exact top-k search by inner product with multi-resolution segment statistics.

A vector is cut into segments, and of each only the mean and the deviation are
kept.  The distances of means and of deviations bound the distance of two
vectors from below, and with their norms the inner product from above.  The
search goes from a few long segments to many short ones, drops the vectors
that can't reach the best found so far, and computes the rest exactly.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftscope.llm.vector_blocks import best_of_all, every_nth, packed, unpacked, usable_vectors

SCALE = 256
SEGMENTS = (4, 16)
BLOCK_ROWS = 4096
QUERIES_AT_A_TIME = 64


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each row's segments, scaled so that their distance bounds the vectors' from below."""
    parts = np.array_split(vectors.astype(np.float64), min(segments, vectors.shape[1]), axis=1)
    return np.stack([s * np.sqrt(p.shape[1]) for p in parts for s in (p.mean(axis=1), p.std(axis=1))], axis=1)


def highest(queries: np.ndarray, vectors: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, vector, score) with the ``k`` highest inner products of every query, and what ties with the last.

    ``own`` is true where a vector is the query's own.
    """
    norms, query_norms = (np.einsum("ij,ij->i", v, v).astype(np.float64) for v in (vectors, queries))
    slack = 1e-9 * (1 + norms.max(initial=0) + query_norms.max(initial=0))
    levels = [(segment_statistics(queries, s), segment_statistics(vectors, s)) for s in SEGMENTS]
    found = []
    for first in range(0, len(queries), QUERIES_AT_A_TIME):
        part = slice(first, first + QUERIES_AT_A_TIME)
        coarse_query, coarse = levels[0]
        # |a|^2 + |b|^2 less the smallest distance they can have is twice the largest inner product.
        nearest = query_norms[part, None] + norms - 2 * coarse_query[part] @ coarse.T
        bound = (query_norms[part, None] + norms - nearest) / 2
        bound[own[part]] = -np.inf
        size = min(k, len(vectors))
        start = np.argpartition(-bound, size - 1, axis=1)[:, :size]
        exact = np.einsum("ij,ikj->ik", queries[part], vectors[start])
        low = np.where(np.take_along_axis(bound, start, axis=1) > -np.inf, exact, np.iinfo(np.int64).min).min(axis=1)
        query, vector = np.nonzero((bound >= low[:, None] - slack) & (bound > -np.inf))
        for fine_query, fine in levels[1:]:
            most = np.einsum("ij,ij->i", fine_query[part][query], fine[vector])
            query, vector = query[most >= low[query] - slack], vector[most >= low[query] - slack]
        score = np.einsum("ij,ij->i", queries[part][query], vectors[vector])
        keep = score >= low[query]
        found.append((query[keep] + first, vector[keep], score[keep]))
    return tuple(np.concatenate(c) for c in zip(*found))


def exact_search(table: DataFrame, queries: DataFrame, k: int, vector: str = "embedding", key: str = "vec_id") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` highest inner products of every query with all other rows.

    Components are first rounded down to whole 256ths and scores are whole.
    ``queries`` are rows of ``usable_vectors(table)``.  Vectors that are null,
    empty or hold a null or non-finite component take no part, and vectors of
    different lengths never meet.
    """

    def search(row):
        (ids, rows, vectors), (_, asked, queries) = unpacked(row), unpacked(row, "q_")
        whole = [np.floor(SCALE * v).astype(np.int64) for v in (queries, vectors)]
        query, at, score = highest(*whole, asked[:, None] == rows, k)
        order = np.lexsort((ids[at], -score, query))
        query, at, score = query[order], at[order], score[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        return query[place < k], ids[at[place < k]], score[place < k]

    return best_of_all(packed(usable_vectors(table, vector, key), BLOCK_ROWS), packed(queries, BLOCK_ROWS), search, k, "long")


def highest_products(spark: SparkSession, data_dir: str, k: int = 5, every: int = 50) -> DataFrame:
    """The ``k`` vectors with the highest inner products for every vector whose id ``every`` divides."""
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return exact_search(table, usable_vectors(table, "embedding", "vec_id").where(every_nth("id", every)), k)
