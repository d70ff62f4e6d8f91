"""Near-duplicate documents by fast similarity sketching.

A document is the set of its five-word shingles.  Its sketch has one
coordinate per bin: in each round every shingle is hashed to a bin and a
value, and a bin keeps the smallest value of the first round that reached it;
later rounds go through the bins one by one, so that every coordinate fills.
Two sketches agree in a coordinate with the probability of the sets' Jaccard
similarity, and their agreement is concentrated as that of sampled shingles.

Sketches are cut into bands.  Documents that share a band may be similar;
every possible pair among those is then compared on the full sets, in blocks
of bounded size, and only the links that hold connected documents together
leave a block.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftscope.llm.common import limit_batches, read_documents
from giftscope.operators.graph import edge_components, linked_by_group
from giftscope.session import written

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 85
# 48 bands of 8 coordinates miss a pair of similarity 0.85 once in four million and one of 0.9 never in practice.
BANDS, BAND_ROWS = 48, 8
# Documents, and shingles, of one block; two blocks are compared at a time.
BLOCK_ROWS, BLOCK_SHINGLES = 128, 2_000_000
# Rows (two numbers each) up to which the candidates are sent to every executor.
BROADCAST_ROWS = 2_000_000
# Bytes kept of a shingle's hash: two of a pair's shingles clash once in some million pairs.
KEPT = 5
COLUMNS_AT_A_TIME = 8192
DOCS_AT_A_TIME = 500

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(29))) * _ODD
    return x ^ (x >> np.uint64(32))


def shingles(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct five-word shingles; fewer words are one shingle.

    ASCII letters are lower-cased and ASCII white space parts the words.
    """
    words = np.fromiter(map(xxhash.xxh3_64_intdigest, (text or "").encode("utf-8", "surrogatepass").lower().split()), dtype=np.uint64)
    if not len(words):
        return words
    size = min(len(words), SHINGLE_WORDS)
    count = len(words) - size + 1
    found = np.full(count, size, dtype=np.uint64)
    for k in range(size):
        found = _mixed(found + words[k : k + count])
    return np.unique(found)


def similarity_sketch(elements: np.ndarray, bins: int = BANDS * BAND_ROWS) -> np.ndarray:
    """The sketch of a set of at least one element; every coordinate of up to 1000 holds a value."""
    sketch = np.full(bins, np.iinfo(np.uint64).max, dtype=np.uint64)
    at_once = max(1, 2 * bins // len(elements))
    for first in range(0, 2 * bins, at_once):
        rounds = np.arange(first, min(first + at_once, 2 * bins), dtype=np.uint64)[:, None]
        hashes = _mixed(elements[None, :] + (rounds + np.uint64(1)) * _ODD)
        # The second half of the rounds visits one bin each.
        bin_of = np.where(rounds < bins, (hashes >> np.uint64(44)) % np.uint64(bins), rounds % np.uint64(bins))
        # Ordered by bin, then round, then value.
        keys = np.sort((bin_of << np.uint64(54) | rounds << np.uint64(43) | hashes & np.uint64((1 << 43) - 1)).ravel())
        reached = (keys >> np.uint64(54)).astype(np.int64)
        start = np.flatnonzero(np.diff(reached, prepend=-1))
        sketch[reached[start]] = np.minimum(sketch[reached[start]], keys[start])
        if sketch.max() < np.iinfo(np.uint64).max:
            break
    return sketch


def bands(sketch: np.ndarray) -> np.ndarray:
    """One key per band of the sketch."""
    rows = sketch.reshape(BANDS, BAND_ROWS)
    keys = np.arange(BANDS, dtype=np.uint64)
    for k in range(BAND_ROWS):
        keys = _mixed(keys + rows[:, k])
    return keys.view(np.int64)


def sketched(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(row, doc_id, n_shingles, set_key, bands, shingles) of every document; empty ones have no set key."""
    limit_batches(docs.sparkSession)

    def sketch(batches):
        for batch in (b[first : first + DOCS_AT_A_TIME] for b in batches for first in range(0, len(b), DOCS_AT_A_TIME)):
            sets = [shingles(t) for t in batch["text"]]
            yield pd.DataFrame({
                "row": batch["row"],
                "doc_id": batch["doc_id"],
                "n_shingles": [len(s) for s in sets],
                "set_key": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                "bands": [bands(similarity_sketch(s)) if len(s) else None for s in sets],
                "shingles": [s.view(np.uint8).reshape(-1, 8)[:, :KEPT].tobytes() for s in sets],
            })

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInPandas(sketch, "row long, doc_id long, n_shingles long, set_key binary, bands array<long>, shingles binary")


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two of the sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Elements of a single set are shared with none.
    number = np.cumsum(count > 1) - 1
    owner, column = owner[count[column] > 1], number[column[count[column] > 1]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for first in range(0, int(number[-1]) + 1 if len(number) else 0, COLUMNS_AT_A_TIME):
        low, high = np.searchsorted(column, (first, first + COLUMNS_AT_A_TIME))
        holds = np.zeros((len(sets), COLUMNS_AT_A_TIME), dtype=np.float32)
        holds[owner[low:high], column[low:high] - first] = 1
        shared += holds @ holds.T
    return shared.astype(np.int64)


def links(block: pd.DataFrame, percent: int) -> pd.DataFrame:
    """(a, b): links that connect the similar documents of a block as all their links would."""
    block = block.sort_values("row", ignore_index=True)
    sizes = block["n_shingles"].to_numpy()
    parts = [np.frombuffer(s, np.uint8).reshape(-1, KEPT) for s in block["shingles"]]
    sets = [np.pad(p, ((0, 0), (0, 8 - KEPT))).view(np.uint64).ravel() for p in parts]
    shared = shared_counts(sets)
    similar = 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)
    root = np.full(len(block), -1)
    for first in range(len(block)):
        reach = similar[first] & (root < 0)
        if root[first] >= 0:
            continue
        root[first] = first
        while reach.any():
            root[reach] = first
            reach = similar[reach].any(axis=0) & (root < 0)
    rows, below = block["row"].to_numpy(), root != np.arange(len(block))
    return pd.DataFrame({"a": rows[below], "b": rows[root[below]]})


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", percent: int = SIMILAR_PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept): one row per document.

    Documents are linked when their sets share ``percent`` of their union, and
    ``component_id`` is the smallest id that links reach.  A document without
    words has 0 shingles and is linked with nothing.  Rows without an id are
    linked with nothing either, have no component and are kept.  Repeated rows
    are copies of each other; of those with the smallest id all count as kept.

    Equal sets enter the comparison once.  Sets that share bands directly or
    through others form families; a family of m different sets is compared in
    blocks that each executor holds two of, m / ``BLOCK_ROWS`` times over.
    """
    sketches = written(sketched(docs, text, key), "near_duplicates")
    some = sketches.where(F.col("set_key").isNotNull() & F.col("doc_id").isNotNull())
    first = some.groupBy("set_key").agg(F.min(F.struct("doc_id", "row", "bands", "n_shingles")).alias("first"))
    sets = written(first.select("set_key", "first.*"), "near_duplicates")

    family = written(linked_by_group(sets.select("row", F.explode("bands").alias("band")), "row", "band"), "near_duplicates")
    sized = family.join(sets.select(F.col("row").alias("node"), "n_shingles"), "node").groupBy("component")
    blocks = F.greatest(F.ceil(F.count("*") / BLOCK_ROWS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES))
    members = family.join(written(sized.agg(blocks.alias("blocks")), "near_duplicates"), "component")
    members = members.select(F.col("node").alias("row"), "component", "blocks", F.pmod(F.xxhash64("node"), "blocks").alias("block"))
    if family.count() <= BROADCAST_ROWS:
        members = F.broadcast(members)
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda k: (k != F.col("block")) | (F.col("blocks") == 1))
    met = sketches.select("row", "n_shingles", "shingles").join(members, "row").withColumn("other", F.explode(others))
    pairs = met.groupBy("component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    linked = edge_components(pairs.applyInPandas(lambda block: links(block, percent), "a long, b long"), "a", "b")

    named = written(sets.select("set_key", "row", "doc_id").join(linked, F.col("row") == F.col("node"), "left"), "near_duplicates")
    lowest = named.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("lowest"))
    found = named.join(written(lowest, "near_duplicates"), "component", "left")
    found = written(found.select("set_key", F.coalesce("lowest", "doc_id").alias("component_id")), "near_duplicates")
    rows = sketches.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("set_key")).alias("set_key"))
    result = rows.join(found, "set_key", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return result.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and whether the document stands for it."""
    return near_duplicates(read_documents(spark, data_dir).select("doc_id", "text"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate group, that with the smallest id; rows without an id stay.

    Of repeated rows one stays.
    """
    kept = near_duplicates(docs).where("kept AND doc_id IS NOT NULL").select("doc_id").distinct()
    named = docs.join(written(kept, "near_duplicates"), "doc_id", "left_semi")
    return named.dropDuplicates(["doc_id", "text"]).select(docs.columns).unionByName(docs.where("doc_id IS NULL"))
