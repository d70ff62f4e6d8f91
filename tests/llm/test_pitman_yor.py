"""Language-model scores against plain counts, and what they must not depend on."""

import math
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from giftscope.llm import pitman_yor
from giftscope.session import new_output_path


def made_up_rows():
    """Texts made up for the test, in which each word mostly follows the one before it in the list."""
    rng, words = np.random.default_rng(13), "red Fox jumps over lazy dogs and cats in rain".split()
    rows = []
    for i in range(300):
        at, text = int(rng.integers(0, 10)), []
        for _ in range(30):
            at = (at + 1) % 10 if rng.random() < 0.8 else int(rng.integers(0, 10))
            text.append(words[at])
        rows.append((i, " ".join(text), i % 5 == 0))
    return [*rows, (900, None, True), (901, "", False), (902, "unseen words", True), (903, "many " * 100_000, False)]


@pytest.fixture(scope="module")
def scored(spark):
    docs = spark.createDataFrame(made_up_rows(), "doc_id long, text string, held_out boolean")
    return docs, pitman_yor.score_texts(docs).toPandas().set_index("doc_id")


def test_base_scores_are_those_of_word_counts(scored):
    texts = {i: [*(text or "").lower().split(), "<end>"] for i, text, _ in made_up_rows()}
    counts = Counter(w for i, _, unseen in made_up_rows() if not unseen for w in texts[i])
    total = sum(counts.values())
    for i, row in scored[1].iterrows():
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in texts[i])
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(texts[i]), sum(counts[w] > 0 for w in texts[i]), total)
        assert row.base_score == pytest.approx(base)


def test_words_in_order_are_likelier_than_by_their_counts(scored):
    unseen = scored[1][scored[1].held_out & (scored[1].n_tokens > 10)]
    assert unseen.score.sum() > 0.75 * unseen.base_score.sum() and (scored[1].score < 0).all()


def test_scores_do_not_depend_on_batches(spark, scored):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, "37")
    try:
        again = pitman_yor.score_texts(scored[0].repartition(5)).toPandas().set_index("doc_id")
    finally:
        spark.conf.set(key, before)
    assert again.score[scored[1].index].to_numpy() == pytest.approx(scored[1].score.to_numpy(), rel=1e-6)


def test_perplexity_of_unseen_texts(spark, scored):
    scores = spark.createDataFrame([(True, -4.0, 3), (True, -2.0, 3), (False, -100.0, 1)], "held_out boolean, score double, n_tokens long")
    assert pitman_yor.perplexity(scores) == pytest.approx(10) and pitman_yor.perplexity(scores.limit(0)) is None


def test_tables_on_disk_stay_small_beside_the_texts(spark):
    """Random words, made up for the test: nearly every pair of them occurs once."""
    rng = np.random.default_rng(5)
    rows = [(i, " ".join(f"word{w}" for w in rng.integers(0, 5000, 1000)), i % 5 == 0) for i in range(300)]
    folder = Path(new_output_path(spark, "pitman_yor").removeprefix("file:")).parent
    before = {*folder.glob("*")}
    scores = pitman_yor.score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean"))
    size = sum(f.stat().st_size for made in {*folder.glob("*")} - before for f in made.rglob("*.parquet"))
    assert 0 < size < sum(len(text) for _, text, _ in rows) and scores.count() == len(rows)


def test_only_pairs_that_occur_again_are_rows(spark):
    docs = spark.createDataFrame([(1, "a b c", False), (2, "a b d", False), (3, "b c", True)], "doc_id long, text string, held_out boolean")
    pairs = pitman_yor.repeated_pairs(pitman_yor.packed_texts(docs.coalesce(1)), 3).collect()
    # Twice: a after an end, and b after a.  In a block that learns from one of its texts, "b c" needs no row.
    assert sorted(r.n for r in pairs) == [2, 2]


def test_words_are_counted_once_a_block(spark):
    docs = spark.createDataFrame([(1, "a b a c a", False), (2, "b c b", True), (3, "d", True)], "doc_id long, text string, held_out boolean")
    words = pitman_yor.block_words(pitman_yor.packed_texts(docs.coalesce(1))).collect()
    # a, b, c and the end of a text; what only unseen texts have isn't known.
    assert sorted(r.n for r in words) == [1, 1, 1, 3]


@pytest.mark.parametrize("high", [1, 50, 1 << 40, 1 << 64], ids=str)
def test_distinct_values_are_those_of_numpy(high):
    values = np.random.default_rng(3).integers(0, high, 3000, dtype=np.uint64)
    # The last ones differ in their lowest bit alone and are not in order.
    values = np.concatenate([values, values[:500], np.array([high - 1, high - 1 ^ 1, high - 1], dtype=np.uint64)])
    _, first, which = np.unique(values, return_index=True, return_inverse=True)
    found = pitman_yor.distinct(values)
    assert (found[0] == first).all() and (found[1] == which).all()


def test_packed_hashes_take_less_when_in_order():
    hashes = np.random.default_rng(3).integers(0, 1 << 64, 1000, dtype=np.uint64)
    for some in (hashes, np.sort(hashes), hashes[:0]):
        assert (pitman_yor.unpacked(pitman_yor.packed(some, pitman_yor.STEPS), pitman_yor.STEPS) == some).all()
    assert len(pitman_yor.packed(np.sort(hashes), pitman_yor.STEPS)) < 7.5 * len(hashes)


def test_each_different_word_is_hashed_once(monkeypatch):
    """Texts made up for the test, with all kinds of white space, long words and letters that aren't ASCII."""
    texts = [None, "", " ", " A b\tb\x0bC\x0cd\r\ne \x1c f\x85g ", "É é a", "\n", "many many  ", "\x00 \x00\x00", "q" * 64 + " " + "q" * 65 + " b " + "q" * 64]
    words = [[*(text or "").encode().lower().split(), b"\n"] for text in texts]
    hashed, plain = [], pitman_yor.xxhash.xxh3_64_intdigest
    monkeypatch.setattr(pitman_yor, "LONG_WORD", 1 << 10)
    monkeypatch.setattr(pitman_yor.xxhash, "xxh3_64_intdigest", lambda word: hashed.append(word) or plain(word))
    tokens, hashes, places = pitman_yor.word_hashes(pitman_yor.split_words(pa.array(texts)))
    assert tokens.tolist() == [len(w) for w in words] and hashes[places].tolist() == [plain(w) for own in words for w in own]
    assert sorted(hashed) == sorted({w for own in words for w in own})


def test_draws_of_busy_dishes_take_their_turns_together(monkeypatch):
    rng, turns, plain = np.random.default_rng(3), [], pitman_yor.RowRandom.__call__
    counts, hashes = rng.integers(65, 3000, 50), rng.integers(0, 1 << 62, 50)
    draw = lambda *samples: pitman_yor.seat(counts, np.full(50, 9.0), np.full(50, 0.1), 0.5, *(pitman_yor.RowRandom(hashes, k) for k in samples))
    apart = np.mean([draw(k) for k in range(4)], axis=0)
    monkeypatch.setattr(pitman_yor.RowRandom, "__call__", lambda self, rows, turn: turns.append(turn) or plain(self, rows, turn))
    assert (draw(0, 1, 2, 3) == apart).all() and len(turns) == len({*turns})
