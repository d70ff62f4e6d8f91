"""Removing passages that occur more than once, found with suffix arrays and their common-prefix interval trees.

Every string of ``length`` bytes picks an anchor among the shorter strings in
it, the one with the smallest hash, so equal strings pick equal anchors at
equal places.  What lies around anchors that occur only once is unique and is
left alone.  Surroundings that are equal throughout are copies; one of them
stands for all.  The different surroundings of one anchor are sorted into a
suffix array with the lengths of the prefixes that neighbours share.  A scan
with a stack finds its intervals, and each interval's occurrences are sorted by
what stands before them in the same way: where their left extensions part, a
repeat can't grow.  That gives every maximal repeat with all its occurrences.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftscope.llm.common import limit_batches, read_documents
from giftscope.session import written

LENGTH = 400
# Window starts looked at together; longer texts go in parts.
PART = 1 << 18
# Surroundings in one suffix array.  An anchor with more different ones is settled string by string.
GROUP = 2_000

_STEP = 0x9E3779B97F4A7C15
_BYTE = np.random.default_rng(400).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = np.uint64((1 << 24) - 1)


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count + 1, base, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


_UP, _DOWN = _powers(_STEP, PART + 4 * LENGTH), _powers(pow(_STEP, -1, 1 << 64), PART + 4 * LENGTH)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def anchors(text: bytes, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """(start, before, size, fingerprint, region) of each anchor's surroundings.

    The surroundings hold all strings of ``length`` bytes that pick the anchor,
    which begins ``before`` bytes after their start.  ``fingerprint`` hashes
    the anchor, ``region`` the surroundings and the anchor's place in them.
    """
    width = length // 2
    windows = length - width + 1
    found = []
    for first in range(0, len(text) - length + 1, PART):
        part = np.frombuffer(text, np.uint8)[first : first + PART + length - 1]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE[part] * _DOWN[: len(part)], out=sums[1:])
        hashes = _mixed((sums[width:] - sums[:-width]) * _UP[: len(part) - width + 1])
        # The least hash of each window, the first of equal ones, from running minima of blocks as long as a window.
        ranked = np.full(-(-len(hashes) // windows) * windows, np.iinfo(np.uint64).max)
        ranked[: len(hashes)] = hashes & ~_PLACE | np.arange(len(hashes), dtype=np.uint64)
        blocks, count = ranked.reshape(-1, windows), len(part) - length + 1
        up = np.minimum.accumulate(blocks, axis=1).ravel()[windows - 1 :][:count]
        down = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()[:count]
        anchor = (np.minimum(up, down) & _PLACE).astype(np.int64)
        start = np.flatnonzero(np.diff(anchor, prepend=-1))
        end = np.append(start[1:], count) + length - 1
        before = anchor[start] - start
        region = _mixed((sums[end] - sums[start]) * _UP[start]) + (before * length + end - start).astype(np.uint64) * np.uint64(_STEP)
        found.append((start + first, before, end - start, hashes[anchor[start]].view(np.int64), region.view(np.int64)))
    return tuple(np.concatenate(column) for column in zip(*found)) if found else (np.zeros(0, np.int64),) * 5


def joined(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the spans, as one where they touch or overlap."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate((starts + sizes)[order])
    new = np.append(True, starts[1:] > ends[:-1])
    return starts[new], ends[np.append(new[1:], True)]


def anchor_rows(text: bytes, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """(times, start, before, size, fingerprint, region): each of a text's different surroundings once.

    Those that the text has several times are also covered by spans, rows with 0 times.
    """
    start, before, size, fingerprint, region = anchors(text, length)
    _, first, which, times = np.unique(region, return_index=True, return_inverse=True, return_counts=True)
    rows = times, start[first], before[first], size[first], fingerprint[first], region[first]
    again = times[which] > 1
    if not again.any():
        return rows
    starts, ends = joined(start[again], size[again])
    none = np.zeros(len(starts), dtype=np.int64)
    return tuple(map(np.append, rows, (none, starts, none, ends - starts, none, none)))


def common_prefixes(strings: list[bytes], order: np.ndarray) -> np.ndarray:
    """How many bytes each string shares with the one before it in ``order``; the first shares none."""
    sizes = np.array([len(s) for s in strings], dtype=np.int64)[order]
    width = int(sizes.max(initial=0)) + 1
    rows = np.frombuffer(b"".join(strings[i].ljust(width, b"\0") for i in order), np.uint8).reshape(-1, width)
    differ = rows[1:] != rows[:-1]
    differ[:, -1] = True
    return np.append(0, np.minimum(differ.argmax(axis=1), np.minimum(sizes[1:], sizes[:-1])))


def prefix_intervals(shared: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """(depth, first, last + 1) of the intervals of a sorted list whose strings share ``depth`` bytes, ``least`` at least."""
    stack: list[tuple[int, int]] = []
    for place, depth in enumerate([*shared[1:].tolist(), -1], 1):
        first = place - 1
        while stack and stack[-1][0] > depth:
            deepest, first = stack.pop()
            yield deepest, first, place
        if depth >= least and (not stack or stack[-1][0] < depth):
            stack.append((depth, first))


def maximal_repeats(lefts: list[bytes], rights: list[bytes], length: int = LENGTH) -> Iterator[tuple[int, int, np.ndarray]]:
    """(left, right, occurrences): every maximal repeat of ``length`` bytes or more across the places between lefts and rights.

    ``occurrences`` are all places with the same ``left`` bytes before and
    ``right`` bytes after them.  Only repeats with half their length after the place are found.
    """
    order = np.array(sorted(range(len(rights)), key=rights.__getitem__), dtype=np.int64)
    backwards = [s[::-1] for s in lefts]
    by_left = np.array(sorted(range(len(lefts)), key=backwards.__getitem__), dtype=np.int64)
    rank = np.empty_like(by_left)
    rank[by_left] = np.arange(len(by_left))
    for right, first, end in prefix_intervals(common_prefixes(rights, order), length // 2):
        places = order[first:end]
        places = places[np.argsort(rank[places])]
        for left, low, high in prefix_intervals(common_prefixes(backwards, places), max(length - right, 0)):
            yield left, right, places[low:high]


def shared_spans(group: pd.DataFrame, length: int = LENGTH) -> pd.DataFrame:
    """(doc, n_bytes, start, size): what repeats cover of each of the surroundings that have no equal."""
    # All repeats at a place hold its anchor, so together they cover one span.
    left, right = np.zeros(len(group), dtype=np.int64), np.zeros(len(group), dtype=np.int64)
    for before, after, places in maximal_repeats(group["left_text"].tolist(), group["right_text"].tolist(), length):
        left[places] = np.maximum(left[places], before)
        right[places] = np.maximum(right[places], after)
    spans = pd.DataFrame({"doc": group["doc"], "n_bytes": group["n_bytes"], "start": group["start"] + group["before"] - left, "size": left + right})
    return spans[(group["times"] == 1) & (spans["size"] > 0)]


def string_spans(surroundings: DataFrame, length: int = LENGTH) -> DataFrame:
    """What ``shared_spans`` finds, by counting every string of ``length`` bytes: for anchors with any number of surroundings."""

    def strings(batches):
        for batch in batches:
            for row in batch.itertuples():
                text = row.left_text + row.right_text
                digests = [hashlib.blake2b(text[k : k + length], digest_size=16).digest() for k in range(len(text) - length + 1)]
                yield pd.DataFrame({"doc": row.doc, "n_bytes": row.n_bytes, "start": row.start + np.arange(len(digests)), "times": row.times, "digest": digests})

    each = written(surroundings.mapInPandas(strings, "doc long, n_bytes long, start long, times long, digest binary"), "repeated_passages")
    again = written(each.groupBy("digest").agg(F.count("*").alias("n")).where("n > 1"), "repeated_passages")
    return each.where("times = 1").join(again, "digest", "left_semi").select("doc", "n_bytes", "start", F.lit(length).cast("long").alias("size"))


def repeated_spans(texts: DataFrame, length: int = LENGTH, group: int = GROUP) -> DataFrame:
    """(doc, n_bytes, start, size): spans that cover every string of ``length`` bytes that starts at two places or more.

    ``texts`` has doc, n_bytes and text (binary).  Spans can overlap.
    """

    def anchored(batches):
        for batch in batches:
            for first in range(0, len(batch), 200):
                rows = batch.iloc[first : first + 200]
                found = [anchor_rows(t, length) for t in rows["text"]]
                own = np.repeat(np.arange(len(rows)), [len(f[0]) for f in found])
                columns = dict(zip(("times", "start", "before", "size", "fingerprint", "region"), map(np.concatenate, zip(*found))))
                yield pd.DataFrame({"doc": rows["doc"].to_numpy()[own], "n_bytes": rows["n_bytes"].to_numpy()[own]} | columns)

    schema = "doc long, n_bytes long, times int, start long, before int, size long, fingerprint long, region long"
    every = written(texts.where(F.col("n_bytes") >= length).mapInPandas(anchored, schema), "repeated_passages")
    span = ["doc", "n_bytes", "start", "size"]
    places = every.where("times > 0")
    common = places.groupBy("fingerprint").agg(F.sum("times").alias("n")).where("n > 1").select("fingerprint")
    common = written(places.join(written(common, "repeated_passages"), "fingerprint", "left_semi"), "repeated_passages")
    regions = common.groupBy("fingerprint", "region").agg(F.sum("times").alias("times"), F.min(F.struct(*span, "before")).alias("first"))
    regions = written(regions, "repeated_passages")
    copied = written(regions.where("times > 1").select("fingerprint", "region"), "repeated_passages")
    copied = common.where("times = 1").join(copied, ["fingerprint", "region"], "left_semi").select(span)
    copied = copied.unionByName(every.where("times = 0").select(span))

    variants = written(regions.groupBy("fingerprint").agg(F.count("*").alias("variants")).where("variants > 1"), "repeated_passages")
    wanted = regions.join(variants, "fingerprint").select("first.*", "times", "fingerprint", "variants")
    wanted = wanted.groupBy("doc", "n_bytes").agg(F.collect_list(F.struct("start", "before", "size", "times", "fingerprint", "variants")).alias("places"))
    cut = texts.join(written(wanted, "repeated_passages"), ["doc", "n_bytes"]).select("doc", "n_bytes", "text", F.explode("places").alias("at")).select("doc", "n_bytes", "text", "at.*")
    anchor = F.col("start") + F.col("before")
    cut = cut.withColumn("left_text", F.substring("text", F.col("start").cast("int") + 1, F.col("before")))
    cut = cut.withColumn("right_text", F.substring("text", anchor.cast("int") + 1, (F.col("size") - F.col("before")).cast("int"))).drop("text")
    cut = written(cut, "repeated_passages")
    few = cut.where(F.col("variants") <= group)
    groups = max(1, -(-few.count() // group))
    schema = "doc long, n_bytes long, start long, size long"
    shared = few.groupBy(F.pmod("fingerprint", F.lit(groups)).alias("group")).applyInPandas(lambda g: shared_spans(g, length), schema)
    return copied.unionByName(shared).unionByName(string_spans(cut.where(F.col("variants") > group), length))


def without_spans(text: bytes, starts: np.ndarray, sizes: np.ndarray) -> tuple[bytes, int]:
    """The text without the spans, and how many runs of bytes they are."""
    starts, ends = joined(starts, sizes)
    starts, ends = starts.tolist(), ends.tolist()
    return b"".join(text[a:b] for a, b in zip([0, *ends], [*starts, len(text)])), len(starts)


def remove_repeats(docs: DataFrame, text: str = "text", key: str = "doc_id", length: int = LENGTH, group: int = GROUP) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept): every document's UTF-8 text without its repeated passages.

    Each byte goes that a string of ``length`` bytes covers which also starts
    anywhere else, in the same document or another; no copy stays.  ``kept`` is
    binary, as a passage can begin or end inside a character.  A null text is
    empty.  Repeated rows are copies of each other and come back as often.
    """
    limit_batches(docs.sparkSession)
    content = F.coalesce(F.col(text), F.lit("")).cast("binary")
    rows = docs.select(F.col(key).alias("doc_id"), content.alias("text"))
    # Documents are told apart by a hash of id and text, and by their size.
    rows = rows.select("doc_id", F.xxhash64(F.col("doc_id").cast("string"), "text").alias("doc"), F.octet_length("text").cast("long").alias("n_bytes"), "text")
    spans = repeated_spans(rows.drop("doc_id"), length, group).distinct().groupBy("doc", "n_bytes")
    spans = written(spans.agg(F.collect_list("start").alias("starts"), F.collect_list("size").alias("sizes")), "repeated_passages")

    @F.pandas_udf("n_spans long, kept binary")
    def kept(text: pd.Series, starts: pd.Series, sizes: pd.Series) -> pd.DataFrame:
        found = [(t, 0) if s is None else without_spans(t, s, z) for t, s, z in zip(text, starts, sizes)]
        return pd.DataFrame(found, columns=["kept", "n_spans"])[["n_spans", "kept"]]

    result = rows.join(spans, ["doc", "n_bytes"], "left").select("doc_id", "n_bytes", kept("text", "starts", "sizes").alias("found"))
    return result.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("found.kept")).alias("n_removed"), "found.n_spans", "found.kept")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats elsewhere, and the digest of what is left."""
    found = remove_repeats(read_documents(spark, data_dir).select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
