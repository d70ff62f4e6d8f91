"""Removed passages against a count of every string."""

import hashlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from giftscope.llm import repeated_passages

DOCUMENTS = "doc_id long, text string, kept string"


def plain_removal(texts, length):
    """(kept bytes, runs) of each text by counting all strings."""
    seen = Counter(t[k : k + length] for t in texts for k in range(len(t) - length + 1))
    for t in texts:
        gone = np.zeros(len(t) + 1, dtype=int)
        for k in range(len(t) - length + 1):
            if seen[t[k : k + length]] > 1:
                gone[k] += 1
                gone[k + length] -= 1
        gone = np.cumsum(gone)[:-1] > 0
        yield bytes(np.frombuffer(t, np.uint8)[~gone]), int((np.diff(gone.astype(int), prepend=0) == 1).sum())


def made_up_texts():
    """Texts made up for the test: shared passages in other surroundings, copies, periodic and very short texts."""
    rng = np.random.default_rng(3)

    def random(n):
        return "".join(rng.choice(list("abcdé "), n))

    passages = [random(n) for n in (39, 40, 41, 90, 400)]
    texts = [random(int(rng.integers(0, 300))) + passages[i % 5] + random(int(rng.integers(0, 300))) for i in range(120)]
    copy = random(700)
    return [*texts, copy, copy, copy[:350] + "!" + copy[350:], "x" * 39, "x" * 500, "ab " * 3000, "ab" * 30 + random(50), passages[4] * 2, "", None]


@pytest.mark.parametrize("group", [2000, 3], ids=["suffix arrays", "string by string"])
def test_removal_matches_a_count_of_all_strings(spark, monkeypatch, group):
    texts = made_up_texts()
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, "without an id " * 9, "clash")] + [(500, "repeated row " + texts[3][:100], "clash")] * 2
    docs = spark.createDataFrame(rows, DOCUMENTS)
    got = sorted((str(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeated_passages.remove_repeats(docs, length=40, group=group).collect())
    plain = [(t or "").encode() for _, t, _ in rows]
    expected = [(str(i), len(t), len(t) - len(kept), runs, kept) for (i, *_), t, (kept, runs) in zip(rows, plain, plain_removal(plain, 40))]
    assert got == sorted(expected)


def test_long_texts_go_in_parts(monkeypatch):
    text = "".join(np.random.default_rng(5).choice(list("abcdefgh"), 5000)).encode()
    whole = repeated_passages.anchors(text, 40)
    monkeypatch.setattr(repeated_passages, "PART", 700)
    parts = repeated_passages.anchors(text, 40)
    assert set((whole[0] + whole[1]).tolist()) == set((parts[0] + parts[1]).tolist())
    assert (parts[2] - 39).sum() == (whole[2] - 39).sum() == len(text) - 39


def test_maximal_repeats_have_all_their_occurrences():
    # "abcd" stands before and "1234" after every place; two also share "x" before it, three "5" after it.
    lefts, rights = [b"xabcd", b"xabcd", b"yabcd", b"zabcd"], [b"12345", b"12349", b"12345", b"12345"]
    found = {(left, right, frozenset(places.tolist())) for left, right, places in repeated_passages.maximal_repeats(lefts, rights, 8)}
    assert found == {(4, 4, frozenset(range(4))), (5, 4, frozenset({0, 1})), (4, 5, frozenset({0, 2, 3}))}


def test_whole_table(spark, sf_dir):
    docs = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()}
    seen = Counter(hash(t[k : k + 400]) for t in docs.values() for k in range(len(t) - 399))
    for r in repeated_passages.documents_without_repeats(spark, sf_dir).collect():
        text, gone = docs[r.doc_id], np.zeros(len(docs[r.doc_id]) + 1, dtype=int)
        for k in range(len(text) - 399):
            if seen[hash(text[k : k + 400])] > 1:
                gone[k] += 1
                gone[k + 400] -= 1
        kept = np.frombuffer(text, np.uint8)[np.cumsum(gone)[:-1] == 0].tobytes()
        assert (r.n_bytes, r.n_removed, r.kept_sha256) == (len(text), len(text) - len(kept), hashlib.sha256(kept).hexdigest())


def test_no_documents(spark):
    assert repeated_passages.remove_repeats(spark.createDataFrame([], DOCUMENTS).where(F.lit(True))).count() == 0
