"""Language-model scores from a hierarchical Pitman-Yor model.

Every word is a context with a restaurant of its own; they all get their
dishes, the next words, from one parent restaurant.  A customer is an
occurrence of a word after its context.  It sits down at a table that serves
the word or opens a new one, and each table sends a customer to the parent.
Gibbs sampling reseats the customers again and again.

Most pairs of words occur once, and a single customer always has one table.
So only pairs that occur again are rows of their own; what the others add to a
context and to a word follows from the number of its occurrences.  Texts are
packed in blocks.  A block sends its pairs and words as packed arrays, dealt out
by hash to parts of bounded size, and gets arrays of answers back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftscope.llm.common import held_out, read_documents
from giftscope.session import Steps

# Tokens and documents that a block has at most, unless one text is longer, and tokens for each part of the pairs and words.
BLOCK_TOKENS, BLOCK_DOCS, PART_TOKENS = 1_500_000, 50_000, 1_000_000
# Bytes of text that are added to a block at a time.
PIECE_BYTES = 1 << 20
# Bytes of a word above which it is hashed by itself.
LONG_WORD = 64
STRENGTH = 1.0
# Sweeps over all restaurants, and draws that each of them averages.
SWEEPS, SAMPLES = 2, 4
# Customers of a dish up to which its tables are drawn exactly.
EXACT = 64
# Dishes whose tables are drawn together; each draw takes a step for every number of customers.
DISHES = 300_000
# Hashes in order are packed as the steps from one to the next, which are smaller numbers, byte by byte.
STEPS = "steps"
# A block's documents, its different words in order, and the place among them of each token.
PACKED = {"ids": "<i8", "flags": "<u1", "tokens": "<u4", "words": STEPS, "places": "<u4"}
# Pairs on their way to a part: their words, the words before them, and their occurrences.
PAIRS = {"words": STEPS, "contexts": "<u8", "counts": "<u4"}
# Words on their way to a part, and their occurrences.
WORDS = {"words": STEPS, "counts": "<u4"}


def packed(values: np.ndarray, kind: str) -> bytes:
    values = np.asarray(values)
    if kind == STEPS:
        values, kind = np.diff(values, prepend=np.uint64(0)).astype("<u8").view(np.uint8).reshape(-1, 8).T, "u1"
    values = values.astype(kind)
    return values.nbytes.to_bytes(8, "little") + pa.compress(values.tobytes(), "zstd", asbytes=True)


def unpacked(values: bytes, kind: str) -> np.ndarray:
    plain = pa.decompress(values[8:], int.from_bytes(values[:8], "little"), "zstd", asbytes=True)
    if kind == STEPS:
        return np.cumsum(np.frombuffer(plain, np.uint8).reshape(8, -1).T.copy(order="C").view("<u8").ravel(), dtype=np.uint64)
    return np.frombuffer(plain, kind)


def order_of(keys: np.ndarray, shift: int = 0) -> np.ndarray:
    """An order of the keys by their upper bits, after a shift to the left; the lower ones, as many as the keys' places take, don't count."""
    low = np.uint64((1 << len(keys).bit_length()) - 1)
    order = keys << np.uint64(shift)
    order &= ~low
    order |= np.arange(len(keys), dtype=np.uint64)
    order.sort()
    order &= low
    return order.view(np.int64)


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each different value stands first, by ascending value, and the number of each value among them.

    The result is that of ``np.unique``, which takes much longer and is only
    needed where the upper bits don't tell all values apart.
    """
    order = order_of(values, min(64 - int(values.max()).bit_length(), 63))
    ordered = values[order]
    if (ordered[1:] < ordered[:-1]).any():
        return np.unique(values, return_index=True, return_inverse=True)[1:]
    new = np.append(True, ordered[1:] != ordered[:-1])
    del ordered
    which = np.empty(len(values), np.uint32)
    which[order] = np.cumsum(new, dtype=np.uint32) - np.uint32(1)
    return order[new], which


def fingerprints(raw: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Numbers that tell words apart, eight bytes of all words at a time; ``raw`` goes on for seven bytes after the last word."""
    eight, found = np.ndarray(len(raw) - 7, "<u8", raw, strides=(1,)), lengths.astype(np.uint64)
    for done in range(0, LONG_WORD, 8):
        live = np.flatnonzero(lengths > done)
        unused = np.maximum(8 * (8 - (lengths[live] - done)), 0).astype(np.uint64)
        mixed = (found[live] ^ eight[starts[live] + done] << unused) * np.uint64(0x9E3779B97F4A7C15)
        found[live] = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xC2B2AE3D27D4EB4F)
    for i in np.flatnonzero(lengths > LONG_WORD):
        found[i] = xxhash.xxh3_64_intdigest(raw[starts[i] : starts[i] + lengths[i]])
    return found


def split_words(texts: pa.Array) -> pa.ListArray:
    """Each text's words: ASCII letters are lower-cased and ASCII white space parts them."""
    return pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))


def word_hashes(split: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The number of tokens of each text, hashes of the different words in order, and the place among them of each token.

    A text's last token is its end, which counts as the word of a line feed.
    Every different word is hashed once, which takes much longer than to tell it apart.
    """
    words = split.flatten().cast(pa.large_binary())
    _, offsets, plain = words.buffers()
    offsets, plain = np.frombuffer(offsets, np.int64)[words.offset :][: len(words) + 1], plain.to_pybytes() if plain else b""
    lengths = np.diff(offsets)
    # White space at the start or end of a text leaves an empty word there.
    own = lengths > 0
    ends = np.append(0, np.cumsum(own))[np.cumsum(pc.list_value_length(split).to_numpy())]
    raw, starts, lengths = plain + b"\n" + bytes(7), np.append(offsets[:-1][own], len(plain)), np.append(lengths[own], 1)
    first, which = distinct(fingerprints(raw, starts, lengths))
    spans = zip(starts[first].tolist(), (starts + lengths)[first].tolist())
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(raw[start:end]) for start, end in spans), np.uint64, len(first))
    order = np.argsort(hashes)
    place = np.empty(len(order), np.uint32)
    place[order] = np.arange(len(order), dtype=np.uint32)
    return np.diff(ends, prepend=0) + 1, hashes[order], np.insert(place[which[:-1]], ends, place[which[-1]])


def pieces_of(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of the batch, with about ``PIECE_BYTES`` of text or a single longer text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(), dtype=np.int64)
    starts = np.flatnonzero(np.diff(ends // PIECE_BYTES, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(ends)]):
        yield batch.slice(start, end - start)


def packed_texts(docs: DataFrame) -> DataFrame:
    """One row for each block of documents, with its number of tokens as ``size``."""

    def block_of(block: int, pieces: list[tuple]) -> pa.RecordBatch:
        ids, flags, split = map(pa.concat_arrays, zip(*pieces))
        tokens, words, places = word_hashes(split)
        values = {"ids": ids, "flags": flags, "tokens": tokens, "words": words, "places": places}
        return pa.RecordBatch.from_pylist([{"block": block, "size": len(places)} | {k: packed(v, PACKED[k]) for k, v in values.items()}])

    def pack(batches):
        block, pieces, size, docs = TaskContext.get().partitionId() << 24, [], 0, 0
        for batch in batches:
            for piece in pieces_of(batch):
                split = split_words(piece["text"])
                tokens = len(split.flatten()) + len(split)
                if pieces and (size + tokens > BLOCK_TOKENS or docs + len(split) > BLOCK_DOCS):
                    yield block_of(block, pieces)
                    block, pieces, size, docs = block + 1, [], 0, 0
                pieces.append((piece["id"], piece["flag"], split))
                size, docs = size + tokens, docs + len(split)
        if pieces:
            yield block_of(block, pieces)

    flag = F.col("held_out").cast("int") + 2 * F.col("doc_id").isNull().cast("int")
    rows = docs.select(F.coalesce("doc_id", F.lit(0)).alias("id"), flag.alias("flag"), "text")
    return rows.mapInArrow(pack, "block long, size long, " + ", ".join(f"{k} binary" for k in PACKED))


def token_keys(words: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The key of each token's pair; a text begins after the end of another, and every block ends with one."""
    return pair_keys(words[places], words[np.roll(places, 1)])


def asked_pairs(row) -> np.ndarray:
    """The keys of a block's different pairs in order, as ``Block`` has them."""
    keys = token_keys(*(unpacked(getattr(row, k), PACKED[k]) for k in ("words", "places")))
    keys.sort()
    return keys[np.append(True, keys[1:] != keys[:-1])]


class Block:
    """A block's documents, words and different pairs of words by ascending key; ``counts`` are the pairs' occurrences in the documents to learn from."""

    def __init__(self, row):
        self.ids, self.flags, self.tokens, self.words, places = (unpacked(getattr(row, k), kind) for k, kind in PACKED.items())
        keys = token_keys(self.words, places)
        first, self.pair = distinct(keys)
        self.keys = keys[first]
        del keys
        self.word, self.context = places[first], places[first - 1]
        self.doc = np.repeat(np.arange(len(self.ids), dtype=np.uint32), self.tokens)
        self.counts = np.bincount(self.pair, np.repeat(self.flags % 2 == 0, self.tokens), len(first)).astype(np.int64)


def pair_keys(words: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """A hash for each pair of words, from the upper six bytes of theirs; its own lower two bytes are 0."""
    mixed = (words >> np.uint64(16)) * np.uint64(0x9E3779B97F4A7C15) + (contexts >> np.uint64(16)) * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(29)
    mixed &= ~np.uint64(0xFFFF)
    return mixed


def parts_of(keys: np.ndarray, parts: int) -> np.ndarray:
    """The part of each key: an equal share of the range of their upper 24 bits."""
    return ((keys >> np.uint64(40)) * np.uint64(parts) >> np.uint64(24)).astype(np.int64)


def slices(keys: np.ndarray, parts: int):
    """Each part with keys, and where it lies among the ordered ``keys``."""
    found, starts = np.unique(parts_of(keys, parts), return_index=True)
    return zip(found.tolist(), map(slice, starts, [*starts[1:], len(keys)]))


def block_words(blocks: DataFrame, parts: int = 1) -> DataFrame:
    """(word, n): the different words of all blocks, with their occurrences in the documents to learn from."""

    def send(batches):
        for batch in batches:
            for row in batch.itertuples():
                flags, tokens, words, places = (unpacked(getattr(row, k), PACKED[k]) for k in ("flags", "tokens", "words", "places"))
                n = np.bincount(places[np.repeat(flags % 2 == 0, tokens)], minlength=len(words))
                words, n = words[n > 0], n[n > 0]
                yield pd.DataFrame([(part, packed(words[own], STEPS), packed(n[own], WORDS["counts"])) for part, own in slices(words, parts)], columns=["part", *WORDS])

    def count(pieces: pd.DataFrame) -> pd.DataFrame:
        words, counts = (np.concatenate([unpacked(x, kind) for x in pieces[k]]) for k, kind in WORDS.items())
        first, word = distinct(words)
        return pd.DataFrame({"word": words[first].view(np.int64), "n": np.bincount(word, counts).astype(np.int64)})

    return blocks.mapInPandas(send, "part long, words binary, counts binary").groupBy("part").applyInPandas(count, "word long, n long")


def block_pairs(blocks: DataFrame) -> DataFrame:
    """(word, context, n): a row for each different pair of words of every block, with its occurrences in the documents to learn from."""

    def unpack(batches):
        for batch in batches:
            for block in map(Block, batch.itertuples()):
                words = block.words.view(np.int64)
                yield pd.DataFrame({"word": words[block.word], "context": words[block.context], "n": block.counts})

    return blocks.mapInPandas(unpack, "word long, context long, n long")


def repeated_pairs(blocks: DataFrame, parts: int) -> DataFrame:
    """(part, word, context, n): pairs that occur again, be it in a text that isn't learnt from."""

    def send(batches):
        for batch in batches:
            for block in map(Block, batch.itertuples()):
                found, places = zip(*slices(block.keys, parts))
                # Within a part, pairs go by their words, which take less when in order.
                by_word = parts_of(block.keys, parts).astype(np.uint64) * np.uint64(len(block.words)) + block.word
                order = order_of(by_word, min(64 - int(by_word.max()).bit_length(), 63))
                columns = {"words": block.words[block.word[order]], "contexts": block.words[block.context[order]], "counts": block.counts[order]}
                yield pd.DataFrame({"part": found} | {k: [packed(v[own], PAIRS[k]) for own in places] for k, v in columns.items()})

    def count(pieces: pd.DataFrame) -> pd.DataFrame:
        words, contexts, counts = (np.concatenate([unpacked(x, kind) for x in pieces[k]]) for k, kind in PAIRS.items())
        first, pair = distinct(pair_keys(words, contexts))
        n = np.bincount(pair, counts).astype(np.int64)
        again = (n > 1) | (n == 1) & (np.bincount(pair, counts == 0) > 0)
        own = first[again]
        return pd.DataFrame({"part": pieces["part"].iloc[0], "word": words[own].view(np.int64), "context": contexts[own].view(np.int64), "n": n[again]})

    pieces = blocks.mapInPandas(send, "part long, words binary, contexts binary, counts binary")
    return pieces.groupBy("part").applyInPandas(count, "part long, word long, context long, n long")


def answers(blocks: DataFrame, table: DataFrame, parts: int, asked: Callable, key: Callable, values: list[str]) -> DataFrame:
    """(block, part, found): the ``values`` in ``table`` for the keys that each block has asked for, in order; 0 where it has none.

    ``asked`` gives a block's keys, ordered by part, and ``key`` those of the table's rows.
    """

    def ask(batches):
        for batch in batches:
            for row in batch.itertuples():
                keys = asked(row)
                yield pd.DataFrame([{"block": row.block, "part": part, "keys": packed(keys[own], STEPS)} for part, own in slices(keys, parts)])

    def look_up(pieces: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        known = key(rows)
        order = np.argsort(known)
        # The last row stands for keys that the table doesn't have.
        known, found = np.append(known[order], ~np.uint64(0)), np.vstack([rows[values].to_numpy(dtype=np.float64)[order], np.zeros(len(values))])

        def answer(keys: bytes) -> bytes:
            wanted = unpacked(keys, STEPS)
            at = np.searchsorted(known, wanted)
            return packed(found[np.where(known[at] == wanted, at, len(rows))].T, "<f8")

        return pd.DataFrame({"block": pieces["block"], "part": pieces["part"], "found": [*map(answer, pieces["keys"])]})

    pieces = blocks.mapInPandas(ask, "block long, part long, keys binary")
    return pieces.groupBy("part").cogroup(table.groupBy("part")).applyInPandas(look_up, "block long, part long, found binary")


@lru_cache(maxsize=8)
def _arrangements(discount: float) -> np.ndarray:
    """Logarithms of the weights with which c customers take t tables, for c and t up to ``EXACT``."""
    logs = np.full((EXACT + 1, EXACT + 1), -np.inf)
    logs[1, 1] = 0.0
    tables = np.arange(1, EXACT + 1)
    for c in range(1, EXACT):
        with np.errstate(divide="ignore"):
            stay = logs[c, 1:] + np.log(np.maximum(c - discount * tables, 0))
        logs[c + 1, 1:] = np.logaddexp(logs[c, :-1], stay)
    return logs


class RowRandom:
    """Random numbers from 0 to 1 for each row, from the rows' hashes: equal however rows are dealt to tasks and batches."""

    def __init__(self, hashes: np.ndarray, sample: int):
        self.hashes = hashes.view(np.uint64) + np.uint64((sample << 32) * 0x9E3779B97F4A7C15 % (1 << 64))

    def __call__(self, rows: np.ndarray | slice, turn: int) -> np.ndarray:
        mixed = self.hashes[rows] + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
        return ((mixed ^ (mixed >> np.uint64(31))) >> np.uint64(11)) / float(1 << 53)


def seat(counts: np.ndarray, strength: np.ndarray, parent: np.ndarray, discount: float, *randoms: RowRandom) -> np.ndarray:
    """The number of tables of each dish, drawn anew given all other dishes; the mean of a draw with each of ``randoms``.

    ``counts`` are the dishes' customers, ``strength`` is the restaurant's
    pull towards new tables without the dish's own, and ``parent`` the dish's
    probability in the parent.  Up to ``EXACT`` customers the draw is from the
    exact conditional distribution.  More customers sit down one after
    another; of those after the first ``EXACT`` only the ones that open a table
    are drawn.
    """
    tables = np.minimum(counts, 1).astype(np.float64) * len(randoms)
    order = np.argsort(counts, kind="stable")
    bounds = np.searchsorted(counts[order], np.arange(2, EXACT + 2))
    for c in range(2, EXACT + 1):
        own = order[bounds[c - 2] : bounds[c - 1]]
        if len(own):
            # A row for each number of tables: numpy is fast along long rows.
            opened = np.log((strength[own] + discount * np.arange(c)[:, None]) * parent[own]).cumsum(axis=0) + _arrangements(discount)[c, 1 : c + 1, None]
            chance = np.exp(opened - opened.max(axis=0)).cumsum(axis=0)
            tables[own] = sum(1 + (chance < random(own, c) * chance[-1]).sum(axis=0) for random in randoms)
    busy = order[bounds[-1] :]
    # All draws of the busy dishes take their turns together, as a turn costs about the same for few dishes as for many.
    draws = (np.tile(column[busy], len(randoms)) for column in (counts, strength, parent))
    together = RowRandom(np.concatenate([random.hashes[busy] for random in randoms]), 0)
    tables[busy] = _seat_many(*draws, discount, together).reshape(len(randoms), -1).sum(axis=0)
    return tables / len(randoms)


def _seat_many(count: np.ndarray, strength: np.ndarray, parent: np.ndarray, discount: float, random: RowRandom) -> np.ndarray:
    """The tables of dishes with more than ``EXACT`` customers, who sit down one after another."""
    taken = np.ones(len(count))
    for seated in range(1, EXACT):
        new = (strength + discount * taken) * parent
        taken += random(slice(None), EXACT + seated) * (new + seated - discount * taken) < new
    seated = np.full(len(count), float(EXACT))
    turn = 2 * EXACT
    while len(live := np.flatnonzero(count > seated)):
        turn += 1
        # The share of runs of customers without a new table falls as a power of their length.
        new = (strength[live] + discount * taken[live]) * parent[live]
        old = seated[live] - discount * taken[live]
        with np.errstate(over="ignore"):
            seated[live] += np.floor((old + new) * (np.maximum(random(live, turn), 1e-300) ** (-1 / np.maximum(new, 1e-12)) - 1)) + 1
        taken[live] += seated[live] <= count[live]
    return taken


def drawn(discount: float):
    """A column function for the mean number of tables of a dish over ``SAMPLES`` draws, from its customers, strength, parent and a hash."""

    def tables_of(batches: list[tuple[pd.Series, ...]]) -> pd.Series:
        n, strength, parent, hashes = (np.concatenate(column) for column in zip(*batches))
        return pd.Series(seat(np.rint(n).astype(np.int64), strength, parent, discount, *(RowRandom(hashes, k) for k in range(SAMPLES))))

    @F.pandas_udf("double")
    def tables(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        waiting = []
        for batch in batches:
            waiting.append(batch)
            if sum(len(n) for n, *_ in waiting) >= DISHES:
                yield tables_of(waiting)
                waiting = []
        if waiting:
            yield tables_of(waiting)

    return tables


def discount_of(once: int | None, twice: int | None) -> float:
    """The discount that the numbers of dishes with one and with two customers suggest."""
    return float(np.clip((once or 0) / max((once or 0) + 2 * (twice or 0), 1), 0.05, 0.95))


def with_totals(words: DataFrame, cells: DataFrame, sweep: int, steps: Steps) -> tuple[DataFrame, float]:
    """(word, count, context_tables, parent) of all known words, and the ``parent`` probability of an unknown one."""
    # Pairs that aren't in ``cells`` have a table for each customer.
    shared = F.sum(F.col("n") - F.col("tables"))
    after = cells.groupBy(F.col("context").alias("word")).agg(shared.alias("after"))
    words = words.join(cells.groupBy("word").agg(shared.alias("shared")), "word", "left").join(after, "word", "left").select(
        "word", "count", (F.col("count") - F.coalesce("shared", F.lit(0.0))).alias("dishes"), (F.col("count") - F.coalesce("after", F.lit(0.0))).alias("context_tables")
    )
    words = steps.written(words)
    seen = words.agg(F.count("*"), F.sum("dishes"), F.count_if(F.expr("round(dishes) = 1")), F.count_if(F.expr("round(dishes) = 2"))).first()
    known, customers, discount = seen[0], seen[1] or 0.0, discount_of(seen[2], seen[3])
    even = F.lit(1 / (known + 1))
    # Each word's first table is its own, so the others have one less than there are words.
    words = steps.written(words.withColumn("own", drawn(discount)("dishes", F.lit(STRENGTH + discount * max(known - 1, 0)), even, F.xxhash64("word", F.lit(sweep)))))
    rest = (STRENGTH + discount * (words.agg(F.sum("own")).first()[0] or 0.0)) / (known + 1)
    parent = (F.col("dishes") - discount * F.col("own") + rest) / (STRENGTH + customers)
    return words.select("word", "count", "context_tables", parent.alias("parent")), rest / (STRENGTH + customers)


def score_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", unseen: str = "held_out") -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score): log10 probabilities of whole texts.

    The model learns from the rows that are not ``unseen`` (true or null: the
    row is only scored).  A null or empty text is its end alone.
    ``base_score`` is that of word frequencies with half a count added.
    Repeated rows are scored each, and learnt from each.
    """
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"), F.coalesce(F.col(unseen), F.lit(True)).alias("held_out"))
    with Steps(docs.sparkSession, "pitman_yor") as steps:
        return _scores(steps.written(packed_texts(rows)), steps)


def _scores(blocks: DataFrame, steps: Steps) -> DataFrame:
    parts = (blocks.agg(F.sum("size")).first()[0] or 0) // PART_TOKENS + 1
    words = steps.written(block_words(blocks, parts).withColumnRenamed("n", "count"))
    trained, known = words.agg(F.sum("count"), F.count("*")).first()
    trained = trained or 0
    cells = steps.written(repeated_pairs(blocks, parts).withColumn("tables", F.lit(1.0)))
    steps.keep(blocks, words, cells)
    again, twice = cells.agg(F.sum("n"), F.count_if(F.expr("n = 2"))).first()
    discount = discount_of(trained - (again or 0) + cells.where("n = 1").count(), twice)
    for sweep in range(SWEEPS):
        totals = with_totals(words, cells, sweep, steps)[0]
        strength = STRENGTH + discount * F.greatest(F.col("context_tables") - F.col("tables"), F.lit(0.0))
        seated = cells.join(totals.select(F.col("word").alias("context"), "context_tables").hint("shuffle_hash"), "context").join(totals.select("word", "parent").hint("shuffle_hash"), "word")
        cells = steps.written(seated.select("part", "word", "context", "n", drawn(discount)("n", strength, "parent", F.xxhash64("word", "context", F.lit(sweep))).alias("tables")))
        steps.keep(blocks, words, cells)
    totals, unknown = with_totals(words, cells, SWEEPS, steps)
    totals = steps.written(totals)
    steps.keep(blocks, cells, totals)
    hashes = lambda rows, name: rows[name].to_numpy(dtype=np.int64).view(np.uint64)
    of_pairs = answers(blocks, cells, parts, asked_pairs, lambda rows: pair_keys(hashes(rows, "word"), hashes(rows, "context")), ["n", "tables"])
    totals = totals.withColumn("part", F.shiftright(F.shiftrightunsigned("word", 40) * parts, 24))
    of_words = answers(blocks, totals, parts, lambda row: unpacked(row.words, PACKED["words"]), lambda rows: hashes(rows, "word"), ["count", "context_tables", "parent"])
    found = [steps.written(x.withColumn("pairs", F.lit(pairs))) for x, pairs in ((of_pairs, True), (of_words, False))]
    steps.keep(blocks, *found)

    def total(own: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        block, found = Block(next(own.itertuples())), found.sort_values("part")
        n, tables = pairs = np.hstack([unpacked(x, "<f8").reshape(2, -1) for x in found["found"][found["pairs"]]])
        single = n == 0
        pairs[:, single] = block.counts[single]
        count, context_tables, parent = np.hstack([unpacked(x, "<f8").reshape(3, -1) for x in found["found"][~found["pairs"]]])
        parent = np.where(count > 0, parent, unknown)
        share = n - discount * tables + (STRENGTH + discount * context_tables[block.context]) * parent[block.word]
        score = np.log10(share / (STRENGTH + count[block.context]))
        base = np.log10((count + 0.5) / (trained + 0.5 * (known + 1)))[block.word]
        sums = (np.bincount(block.doc, x[block.pair], len(block.ids)) for x in (count[block.word] > 0, base, score))
        n_known, base, score = sums
        scored = pd.DataFrame({"doc_id": pd.array(block.ids, "Int64"), "held_out": block.flags % 2 == 1, "n_tokens": block.tokens.astype(np.int64), "n_known": n_known.astype(np.int64), "train_tokens": trained, "base_score": base, "score": score})
        scored.loc[block.flags >= 2, "doc_id"] = pd.NA
        return scored

    return blocks.groupBy("block").cogroup(found[0].union(found[1]).groupBy("block")).applyInPandas(total, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def perplexity(scores: DataFrame) -> float | None:
    """The model's perplexity per token on the held-out texts of ``score_texts``; None without any."""
    total = scores.where("held_out").agg(F.sum("score").alias("score"), F.sum("n_tokens").alias("tokens")).first()
    return 10 ** (-total["score"] / total["tokens"]) if total["tokens"] else None


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every document's text, learnt from four fifths of the documents."""
    return score_texts(read_documents(spark, data_dir).select("doc_id", "text", held_out("doc_id", 5, 1).alias("held_out")))
