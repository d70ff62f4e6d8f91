"""Packing token streams of several sources into training sequences of one length.

Each source is a queue of tokens, its documents end to end.  Deficit
round-robin serves the queues in chunks: a source gains credit with every
window in proportion to its target share, pays for each chunk served, and
carries what is left into the next windows.  In that order a source's chunk
``c`` comes when the source is owed ``c + 1/2`` chunks, so the place of every
chunk follows from the queues' lengths and weights alone, and any task can
place its own documents without replaying the others.
"""

from __future__ import annotations

import json
import os
import zlib
from collections import defaultdict
from collections.abc import Mapping
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from giftscope.llm.common import limit_batches, read_documents
from giftscope.session import written

SEQUENCE_LENGTH = 1024
# Tokens served at a time: a sequence mixes four chunks, and documents are cut no finer than that.
CHUNK = 256
# Pairs of a chunk and a queue that are compared at a time.
PLACES_AT_A_TIME = 1_000_000
# Rows (16 bytes of numbers each) up to which the queue offsets are sent to every executor.
BROADCAST_ROWS = 1_000_000
END_OF_DOCUMENT = 0
CACHED_WORDS = 100_000
DOCS_AT_A_TIME = 500
# The split pattern of the byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def vocabulary_ranks(vocabulary: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """The tokens' ids by their bytes, and the special tokens' ids, of a vocabulary's JSON file."""
    parsed = json.loads(vocabulary)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}
    special = {t["content"]: t["id"] for t in parsed.get("added_tokens", [])}
    return {bytes(byte_of[c] for c in token): i for token, i in parsed["model"]["vocab"].items() if token not in special}, special


class Encoder:
    """Token ids of a byte-level BPE vocabulary whose ids follow the order of its merges.

    A special token's string in a text gets the special token's id.  A single
    space between two words always starts a token, so texts are cut there and
    words seen before come from a table.
    """

    def __init__(self, ranks: dict[bytes, int], special: dict[str, int]):
        import re

        import tiktoken

        self.bpe = tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.dtype = np.dtype("<u2" if max([*ranks.values(), *special.values()]) < 1 << 16 else "<u4")
        self.cut = re.compile(r"(?<=\S) (?=\S)").split
        self.special = {name: np.array([i], self.dtype).tobytes() for name, i in special.items()}
        self.parts = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")").split
        self.known: dict[str, bytes] = {}
        self.end = np.array([END_OF_DOCUMENT], self.dtype).tobytes()

    def encode(self, text: str) -> bytes:
        """The packed ids of a text with the closing id."""
        found = []
        for part in self.parts(text) if any(name in text for name in self.special) else [text]:
            if part in self.special:
                found.append(self.special[part])
            else:
                self._encode_plain(part, found)
        found.append(self.end)
        return b"".join(found)

    def _encode_plain(self, text: str, found: list[bytes]) -> None:
        known = self.known
        for k, word in enumerate(self.cut(text)):
            word = " " + word if k else word
            ids = known.get(word)
            if ids is None:
                if len(known) >= CACHED_WORDS:
                    known.clear()
                ids = np.array(self.bpe.encode_ordinary(word), self.dtype).tobytes()
                if len(word) < 64:
                    known[word] = ids
            found.append(ids)


@lru_cache(maxsize=1)
def _encoder(shared: Broadcast) -> Encoder:
    """One encoder for all tasks that a Python worker runs."""
    return Encoder(*shared.value)


def tokenized(docs: DataFrame, vocabulary: str, text: str = "text", source: str = "source", key: str = "doc_id") -> DataFrame:
    """(row_id, doc_id, source, block, at, n_tokens, ids, width): every document's packed ids.

    ``at`` counts the tokens of the same source before the document in its
    block, the part of the input that one task reads.  ``row_id`` tells rows apart.
    """
    limit_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary_ranks(vocabulary))

    def encode(batches):
        encoder, block, rows, so_far = _encoder(shared), TaskContext.get().partitionId(), 0, defaultdict(int)
        for batch in (b[first : first + DOCS_AT_A_TIME] for b in batches for first in range(0, len(b), DOCS_AT_A_TIME)):
            ids = [encoder.encode(t or "") for t in batch["text"]]
            sizes = [len(x) // encoder.dtype.itemsize for x in ids]
            at = []
            for name, n in zip(batch["source"], sizes):
                at.append(so_far[name])
                so_far[name] += n
            row = (block << 33) + rows + np.arange(len(batch))
            rows += len(batch)
            yield pd.DataFrame({"row_id": row, "doc_id": batch["doc_id"], "source": batch["source"], "block": block, "at": at, "n_tokens": sizes, "ids": ids, "width": encoder.dtype.itemsize})

    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(source).cast("string").alias("source"), F.col(text).alias("text"))
    return rows.mapInPandas(encode, "row_id long, doc_id long, source string, block long, at long, n_tokens long, ids binary, width int")


class Queues:
    """Places of the queues' chunks in the packed stream, from the queues' lengths and weights."""

    def __init__(self, lengths, weights):
        self.lengths = np.asarray(lengths, dtype=np.int64)
        # At most 2^20, so that the products below stay exact.
        self.weights = np.maximum(1, np.round(np.asarray(weights, dtype=float) * ((1 << 20) / max(np.max(weights, initial=0), 1e-300)))).astype(np.int64)
        self.chunks, self.rest = self.lengths // CHUNK, self.lengths % CHUNK
        self.rest_at = self.chunks.sum() * CHUNK + np.cumsum(self.rest) - self.rest

    def place(self, queue: np.ndarray, chunk: np.ndarray) -> np.ndarray:
        """Where each chunk begins: whole chunks as their queues earn them, then the queues' ends."""
        before = np.zeros(len(queue), dtype=np.int64)
        own = 2 * self.weights[queue][:, None]
        at_once = max(1, PLACES_AT_A_TIME // max(len(queue), 1))
        for first in range(0, len(self.lengths), at_once):
            other = np.arange(first, min(first + at_once, len(self.lengths)))
            # Chunks c of the other queue with (2c + 1) / its weight smaller than this chunk's, or as large if it comes first.
            due = (2 * chunk + 1)[:, None] * self.weights[other] + own // 2 - (other >= queue[:, None])
            before += np.minimum(due // own, self.chunks[other]).sum(axis=1)
        return np.where(chunk < self.chunks[queue], before * CHUNK, self.rest_at[queue])


def pieces(queues: Queues, queue: np.ndarray, start: np.ndarray, size: np.ndarray, length: int = SEQUENCE_LENGTH) -> pd.DataFrame:
    """(row, start, length, sequence_id, offset): the parts in which documents enter the sequences."""
    first = start // CHUNK
    count = (start + size - 1) // CHUNK - first + 1
    row = np.repeat(np.arange(len(start)), count)
    chunk = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + first[row]
    low = np.maximum(chunk * CHUNK, start[row])
    high = np.minimum((chunk + 1) * CHUNK, (start + size)[row])
    at = queues.place(queue[row], chunk) + low - chunk * CHUNK
    # Only a queue's end can cross the end of a sequence.
    fits = np.minimum(high - low, length - at % length)
    over = np.flatnonzero(fits < high - low)
    row, low, at = np.append(row, row[over]), np.append(low, (low + fits)[over]), np.append(at, (at + fits)[over])
    size_of = np.append(fits, (high - low[: len(high)] - fits)[over])
    order = np.lexsort((low, row))
    row, low, at, size_of = row[order], low[order], at[order], size_of[order]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (at[1:] != at[:-1] + size_of[:-1]) | (at[1:] % length == 0)
    begin = np.flatnonzero(new)
    lengths = np.add.reduceat(size_of, begin) if len(begin) else size_of
    return pd.DataFrame({"row": row[begin], "start": low[begin] - start[row[begin]], "length": lengths, "sequence_id": at[begin] // length, "offset": at[begin] % length})


def pack(docs: DataFrame, vocabulary: str, weights: Mapping | None = None, text: str = "text", source: str = "source", key: str = "doc_id") -> DataFrame:
    """One row per piece of a document: where it lies in its document and in the packed sequences.

    ``weights`` gives target shares by source; without it, sources keep the
    proportions that they have, and no queue runs dry before the others.
    Sources that it doesn't name get the smallest weight named.  A null text
    is an empty document of one closing id; a null source is a queue as well.
    ``row_id`` is the document's row, which tells repeated documents apart.
    Only the last sequence can be shorter than ``SEQUENCE_LENGTH``.  The driver
    and every task hold a few numbers for each source, however many there are.
    """
    tokens = written(tokenized(docs, vocabulary, text, source, key), "packing")
    blocks = written(tokens.groupBy("source", "block").agg(F.sum("n_tokens").alias("n")), "packing")
    totals = blocks.groupBy("source").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), F.col("source").asc_nulls_last()).collect()
    # Written, its size tells Spark whether to broadcast it.
    queue_of = written(docs.sparkSession.createDataFrame([(r["source"], k) for k, r in enumerate(totals)], "name string, queue int"), "packing")
    before = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("source", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    side = written(offsets.join(queue_of, F.col("source").eqNullSafe(F.col("name"))).select("name", F.col("block").alias("part"), "queue", "base"), "packing")
    least = min(weights.values()) if weights else 0
    queues = Queues([r["n"] for r in totals], [weights.get(r["source"], least) if weights else r["n"] for r in totals])
    if side.count() <= BROADCAST_ROWS:
        side = F.broadcast(side)

    def place(batches):
        for batch in batches:
            start = (batch["base"] + batch["at"]).to_numpy(dtype=np.int64)
            found = pieces(queues, batch["queue"].to_numpy(dtype=np.int64), start, batch["n_tokens"].to_numpy(dtype=np.int64))
            row = found.pop("row").to_numpy()
            ids = [np.frombuffer(x, f"<u{w}").astype("<u4") for x, w in zip(batch["ids"], batch["width"])]
            crc = [zlib.crc32(ids[r][a : a + n]) for r, a, n in zip(row, found["start"], found["length"])]
            found.insert(0, "doc_id", batch["doc_id"].array[row])
            yield found.assign(ids_crc32=crc, doc_tokens=batch["n_tokens"].to_numpy()[row], row_id=batch["row_id"].to_numpy()[row])

    placed = tokens.join(side, F.col("source").eqNullSafe(F.col("name")) & (F.col("block") == F.col("part")))
    columns = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, row_id long"
    return placed.select("row_id", "doc_id", "queue", "base", "at", "n_tokens", "ids", "width").mapInPandas(place, columns)


def read_vocabulary(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The vocabulary file's text; the folder defaults to the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences that keep the sources' proportions."""
    return pack(read_documents(spark, data_dir), read_vocabulary(tokenizer_dir))
