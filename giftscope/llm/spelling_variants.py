"""Grouping words with their misspellings and spelling variants.

Two words are near if one inserted, deleted or replaced letter parts them.
Every word's edits are generated and probed in Bloom filters of the whole
vocabulary, one for each word length, which every executor holds.  Only edits
that a filter doesn't rule out leave their task, for a join with the vocabulary
that removes the filters' false positives.  Nearness is mutual, so deletions
and replacements by later letters find every pair once.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftscope.llm.common import limit_batches
from giftscope.session import written

# Runs of letters; only A-Z are lower-cased beforehand.
WORD = re.compile("[a-zÀ-ÿ]+")
LEAST_LETTERS, LEAST_COUNT = 5, 3
# How much more often a word must stand than another one to be its intended form.
FORM_FACTOR = 2
# Longer words share a filter.
LONGEST = 40
# Blocks of 64 bits: three for ten words, and at most 32 MB of filters.  Beyond that a filter
# rules out less, more edits reach the join, and results stay the same.
WORDS_PER_BLOCK, LEAST_BLOCKS, MOST_BLOCKS = 10 / 3, 1 << 10, 1 << 22
BITS = 5
WORDS_PER_TASK = 20_000
# Different words that a task counts before it passes them on.
COUNTED_AT_A_TIME = 300_000

_STEP = 0x9E3779B97F4A7C15
_BACK = np.uint64(pow(_STEP, -1, 1 << 64))


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """(word, n): all words of ``LEAST_LETTERS`` letters or more that stand ``LEAST_COUNT`` times or more in the texts."""
    limit_batches(docs.sparkSession)

    def count(batches):
        seen: Counter[str] = Counter()
        for batch in batches:
            for value in batch["text"]:
                # Of bytes, lower() changes A-Z alone.
                seen.update(w for w in WORD.findall((value or "").encode().lower().decode()) if len(w) >= LEAST_LETTERS)
                if len(seen) >= COUNTED_AT_A_TIME:
                    yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})
                    seen.clear()
        yield pd.DataFrame({"word": pd.Series(list(seen), dtype=object), "n": pd.Series(list(seen.values()), dtype=np.int64)})

    found = docs.select(F.col(text).alias("text")).mapInPandas(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(_STEP)
    return x ^ (x >> np.uint64(32))


def _letters(words: list[str]) -> np.ndarray:
    """One row of code points for each of some words of one length."""
    return np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(len(words), -1)


def _weights(length: int) -> np.ndarray:
    weights = np.full(length, _STEP, dtype=np.uint64)
    weights[:1] = 1
    return np.cumprod(weights)


def _terms(letters: np.ndarray) -> np.ndarray:
    return _mixed(letters.astype(np.uint64) + np.uint64(1)) * _weights(letters.shape[1])


def block_and_bits(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of a filter that each hash belongs to, and its bits there."""
    hashes = _mixed(hashes)
    bits = np.zeros(len(hashes), dtype=np.uint64)
    for k in range(BITS):
        bits |= np.uint64(1) << (hashes >> np.uint64(6 * k) & np.uint64(63))
    return ((hashes >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64), bits


def by_length(words: pd.Series, letters_at_a_time: int = 1_000_000):
    """(length, positions) of words of one length, few enough to work on together."""
    lengths = words.str.len().to_numpy()
    for length in np.unique(lengths):
        own = np.flatnonzero(lengths == length)
        step = max(1, letters_at_a_time // length)
        for first in range(0, len(own), step):
            yield int(length), own[first : first + step]


def vocabulary_filters(vocabulary: DataFrame) -> dict[int, np.ndarray]:
    """A blocked Bloom filter of the words of each length (``LONGEST`` stands for that and more)."""
    shard = F.least(F.length("word"), F.lit(LONGEST))
    counts = {r["shard"]: r["n"] for r in vocabulary.groupBy(shard.alias("shard")).agg(F.count("*").alias("n")).collect()}
    wanted = {s: max(LEAST_BLOCKS, int(n / WORDS_PER_BLOCK)) for s, n in counts.items()}
    shrink = min(1.0, MOST_BLOCKS / max(sum(wanted.values()), 1))
    blocks = {s: max(1, int(n * shrink)) for s, n in wanted.items()}

    def places(batches):
        for batch in batches:
            for length, own in by_length(batch["word"]):
                shard = min(length, LONGEST)
                block, bits = block_and_bits(_terms(_letters(batch["word"].iloc[own].tolist())).sum(axis=1), blocks[shard])
                yield pd.DataFrame({"shard": shard, "block": block, "bits": bits.view(np.int64)})

    filters = {s: np.zeros(n, dtype=np.uint64) for s, n in blocks.items()}
    # One row for each block in use, so the filters' size bounds what reaches the driver.
    used = vocabulary.select("word").mapInPandas(places, "shard int, block int, bits long").groupBy("shard", "block").agg(F.expr("bit_or(bits)").alias("bits"))
    for shard, rows in used.toPandas().groupby("shard"):
        filters[shard][rows["block"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return filters


def possible_edits(words: list[str], filters: dict[int, np.ndarray], alphabet: list[str]) -> tuple[np.ndarray, list[str]]:
    """Positions of words of one length and their edits that the filters don't rule out.

    Edits are deletions, one for each run of equal letters, and replacements by later letters.
    """
    letters = _letters(words)
    terms, length = _terms(letters), letters.shape[1]
    total, weights = terms.sum(axis=1), _weights(length)
    owner, edits = [], []

    def probe(hashes: np.ndarray, shard: int) -> np.ndarray:
        if shard not in filters:
            return np.zeros(len(hashes), dtype=bool)
        block, bits = block_and_bits(hashes, len(filters[shard]))
        return filters[shard][block] & bits == bits

    first = np.ones(letters.shape, dtype=bool)
    first[:, 1:] = letters[:, 1:] != letters[:, :-1]
    word, place = np.nonzero(first)
    before = np.cumsum(terms, axis=1)
    # Letters after the deleted one move up by one place.
    shorter = (before - terms)[word, place] + (total[word] - before[word, place]) * _BACK
    for w, p in np.argwhere(first)[probe(shorter, min(length - 1, LONGEST))].tolist():
        owner.append(w)
        edits.append(words[w][:p] + words[w][p + 1 :])
    for letter in alphabet:
        word, place = np.nonzero(letters < ord(letter))
        new = _mixed(np.array([ord(letter) + 1], dtype=np.uint64)) * weights[place]
        found = probe(total[word] - terms[word, place] + new, min(length, LONGEST))
        for w, p in zip(word[found].tolist(), place[found].tolist()):
            owner.append(w)
            edits.append(words[w][:p] + letter + words[w][p + 1 :])
    return np.array(owner, dtype=np.int64), edits


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, n, near, near_n): every two near words of a vocabulary (word, n), in both directions."""
    filters = vocabulary.sparkSession.sparkContext.broadcast(vocabulary_filters(vocabulary))
    alphabet = sorted(r[0] for r in vocabulary.select(F.explode(F.split("word", ""))).distinct().collect() if r[0])

    def edits(batches):
        for batch in batches:
            for _, own in by_length(batch["word"]):
                owner, found = possible_edits(batch["word"].iloc[own].tolist(), filters.value, alphabet)
                rows = batch.iloc[own[owner]]
                yield pd.DataFrame({"word": rows["word"].to_numpy(), "n": rows["n"].to_numpy(), "near": pd.Series(found, dtype=object)})

    tasks = max(1, -(-vocabulary.count() // WORDS_PER_TASK))
    possible = vocabulary.repartition(tasks).mapInPandas(edits, "word string, n long, near string")
    pairs = possible.join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    both = F.array(F.struct("word", "n", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.explode(both).alias("pair")).select("pair.*")


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): the end of each word's chain of forms; each round doubles the steps taken."""
    chains = written(forms.select("word", F.col("form").alias("root")), "spelling_variants")
    while True:
        further = chains.select(F.col("word").alias("root"), F.col("root").alias("next"))
        chains = written(chains.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling_variants")
        if chains.where("moved").isEmpty():
            return chains.drop("moved")
        chains = chains.drop("moved")


def spelling_variants(docs: DataFrame, text: str = "text") -> DataFrame:
    """(word, n, n_near, form, form_n, root): every word of the texts with the form it probably stands for.

    A word's ``form`` is its most frequent near word (of equal ones the first by
    code point) if that is at least twice as frequent, else null.  ``root`` is
    where the forms lead in the end, or the word itself.  Null and empty texts have no words.
    """
    vocabulary = written(word_counts(docs, text), "spelling_variants")
    # Fewest first: the largest count, then the first word.
    best = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    near = vocabulary.join(best, "word", "left")
    taken = -F.col("best.less") >= FORM_FACTOR * F.col("n")
    near = near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(taken, F.col("best.near")).alias("form"), F.when(taken, -F.col("best.less")).alias("form_n"))
    near = written(near, "spelling_variants")
    return near.join(last_forms(near.where("form IS NOT NULL")), "word", "left").withColumn("root", F.coalesce("root", "word"))
