"""Every text operator on small tables with odd rows, on empty tables, and against plain computations."""

import heapq
import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from giftscope.llm import (
    language,
    mixing,
    near_duplicates,
    packing,
    pitman_yor,
    projection_forest,
    pseudonyms,
    secrets_scan,
    segment_search,
    toxicity,
    vector_blocks,
)

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "the house stands near a river where old trees grow and small birds sing all day long in summer".split()


def made_up_documents():
    """Texts made up for the test: copies, repeated rows, nulls, an empty and a very long text, and personal data."""
    rng = np.random.default_rng(1)
    rows = []
    for i in range(60):
        text = " ".join(rng.choice(WORDS, 40))
        rows.append((i, text, "en", f"s{i % 3}", len(text)))
    rows += [(100, rows[0][1], "en", None, 1), (101, rows[0][1] + " end", None, "s0", None), rows[1], rows[1]]
    rows += [(200, None, "en", "s1", None), (201, "", None, None, 0), (None, "a text without an id", "en", "s2", 9)]
    rows += [(302, "a <|endoftext|> b<|endoftext|>", "en", "s0", 3), (300, "x " * 50_000, "en", "s0", 100_000), (301, "Call +1 (212) 555-0100, idiot. 4111 1111 1111 1111", "en", "s1", 40)]
    return rows


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    found = {}
    for name in ("odd", "empty"):
        path = str(tmp_path_factory.mktemp(name))
        rows = made_up_documents() if name == "odd" else []
        docs = spark.createDataFrame(rows, DOCUMENTS).withColumn("score", F.lit("clash"))
        docs.coalesce(1).write.parquet(f"{path}/documents.parquet")
        labels = [(i, 1, int(i % 4 == 0)) for i in range(50)] + [(301, 1, None), (None, 0, 1)]
        spark.createDataFrame(labels if rows else [], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
        vectors = [(i, [float(x) for x in np.random.default_rng(i % 90).normal(size=8)]) for i in range(120)]
        vectors += [(200, None), (220, [1.0, None] * 4), (240, [float("nan")] * 8), (260, [0.0] * 8), (None, [1.0] * 8), (0, [0.5] * 8)]
        spark.createDataFrame(vectors if rows else [], "vec_id long, embedding array<float>").coalesce(1).write.parquet(f"{path}/embeddings.parquet")
        found[name] = path
    return found


PER_DOCUMENT = [
    language.document_languages, toxicity.document_toxicity, mixing.source_mix, near_duplicates.near_duplicate_documents,
    pitman_yor.document_scores, pseudonyms.pseudonymized_documents,
]


@pytest.mark.parametrize("query", PER_DOCUMENT, ids=lambda q: q.__name__)
def test_one_row_per_document_with_odd_rows_and_none_from_empty_tables(spark, folders, query):
    expected = sorted(str(r[0]) for r in made_up_documents())
    assert sorted(str(r.doc_id) for r in query(spark, folders["odd"]).collect()) == expected
    assert query(spark, folders["empty"]).count() == 0


@pytest.mark.parametrize("query", [secrets_scan.document_secrets, packing.packed_documents, segment_search.highest_products, projection_forest.nearest_neighbours, corpus_pipeline.run], ids=lambda q: f"{q.__module__}.{q.__name__}")
def test_empty_tables_give_empty_results(spark, folders, query):
    assert query(spark, folders["empty"]).count() == 0


def test_languages_without_letters_are_unknown(spark, folders):
    got = {r.doc_id: r for r in language.document_languages(spark, folders["odd"]).collect()}
    assert got[200].lang_pred == got[201].lang_pred == "und" and got[200].score == 0
    assert got[5].lang_pred == "en" and 0 < got[5].score <= 1


def test_near_duplicates_match_all_pairs(spark, folders):
    sets = {}
    for i, text, *_ in made_up_documents():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    low = {i: i for i in sets if i is not None}
    for _ in low:
        for a in low:
            for b in low:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    low[a] = min(low[a], low[b])
    for r in near_duplicates.near_duplicate_documents(spark, folders["odd"]).collect():
        assert r.n_shingles == len(sets[r.doc_id])
        assert r.doc_id is None or (r.component_id, r.kept) == (low[r.doc_id], low[r.doc_id] == r.doc_id)


def test_sketches_agree_as_often_as_the_sets_are_similar():
    rng, same = np.random.default_rng(2), []
    for _ in range(20):
        a, other = (np.unique(rng.integers(0, 2**63, 900).astype(np.uint64)) for _ in range(2))
        b = np.concatenate([a[100:], other[:100]])
        same.append((near_duplicates.similarity_sketch(a) == near_duplicates.similarity_sketch(b)).mean())
    assert abs(np.mean(same) - 0.8) < 0.02
    assert near_duplicates.similarity_sketch(a[:1]).max() < np.iinfo(np.uint64).max


def test_targets_stop_at_three_times_the_size():
    targets = mixing.capped_targets(np.array([10, 1000, 1000]), np.array([5.0, 2.0, 1.0]))
    assert targets.tolist() == pytest.approx([30, 1980 * 2 / 3, 1980 / 3])


def test_balance_meets_two_margins(spark):
    rows = [("a", "x", 10), ("a", "y", 30), ("b", "x", 20), ("b", "y", 40)]
    docs = spark.createDataFrame(rows, "source string, lang string, size long")
    tilt, steps = mixing.balance(docs, "size", {"source": {"a": 60, "b": 40}, "lang": {"x": 50, "y": 50}})
    taken = {(s, v): n * np.exp(tilt["source"][s] + tilt["lang"][v]) for s, v, n in rows}
    assert taken["a", "x"] + taken["a", "y"] == pytest.approx(60) and taken["a", "x"] + taken["b", "x"] == pytest.approx(50)
    assert steps > 1


def test_balance_of_very_many_sources(spark):
    docs = spark.range(100_000).select(F.col("id").cast("string").alias("source"), (F.col("id") % 7 + 1).alias("size"))
    targets = {str(i): float(i % 5) for i in range(100_000)}
    tilt, steps = mixing.balance(docs, "size", {"source": targets})
    assert steps > 1 and tilt["source"]["8"] == pytest.approx(np.log(3 / 2)) and tilt["source"]["5"] == -np.inf


def test_mix_is_near_its_targets_however_rows_are_stored(spark):
    rng = np.random.default_rng(4)
    rows = [(i, "w " * int(rng.integers(0, 200)), str(rng.choice(["a", "b", "c"], p=[0.1, 0.3, 0.6])) if i % 50 else None) for i in range(1500)]
    docs = spark.createDataFrame([*rows, rows[3], rows[3]], "doc_id long, text string, source string")
    mixes = [mixing.copies_of(d, rows_per_piece=n).toPandas().sort_values(["doc_id", "copies"]) for d, n in ((docs, 10**6), (docs.repartition(7), 10**6), (docs, 100))]
    assert all((m["copies"].to_numpy() == mixes[0]["copies"].to_numpy()).all() for m in mixes)
    sources = mixes[0].groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"), size=("size", "sum"), source_size=("source_size", "first"))
    assert (sources["size"] == sources["source_size"]).all() and (sources["taken"] - sources["target"]).abs().max() <= 200
    assert sources["target"].tolist() == pytest.approx(mixing.capped_targets(sources["size"].to_numpy(), np.array([5.0, 2.0, 1.0, 5.0])).tolist())
    assert mixes[0]["copies"].max() <= 3


def test_packed_ids_are_those_of_the_tokenizer_and_fill_sequences(spark, folders):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.packed_documents(spark, folders["odd"]).toPandas().sort_values(["sequence_id", "offset"])
    ids = {i: np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [0], "<u4") for i, t, *_ in made_up_documents() if i is not None}
    for r in rows[rows.doc_id.notna()].itertuples():
        assert r.doc_tokens == len(ids[r.doc_id]) and r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length])
    filled = rows.groupby("sequence_id").length.sum()
    assert (filled.iloc[:-1] == 1024).all() and filled.sum() == sum(len(ids[i]) if i in ids else len(tokenizer.encode(t).ids) + 1 for i, t, *_ in made_up_documents())
    assert (rows.offset == rows.groupby("sequence_id").length.cumsum() - rows.length).all()


def test_chunks_come_in_the_order_of_a_plain_round_robin():
    rng = np.random.default_rng(12)
    lengths, weights = rng.integers(0, 4000, 1500), rng.integers(1, 9, 1500)
    queues = packing.Queues(lengths, weights)
    # Every turn serves the queue that has waited longest for half a chunk more than it got.
    waiting = [(0.5 / queues.weights[q], q, 0) for q in range(1500) if queues.chunks[q]]
    heapq.heapify(waiting)
    order = []
    while waiting:
        _, queue, chunk = heapq.heappop(waiting)
        order.append((queue, chunk))
        if chunk + 1 < queues.chunks[queue]:
            heapq.heappush(waiting, ((chunk + 1.5) / queues.weights[queue], queue, chunk + 1))
    places = queues.place(*np.array(order, dtype=np.int64).T)
    assert (places == np.arange(len(order)) * packing.CHUNK).all()


# Personal data made up for the test.
@pytest.mark.parametrize("kind, value", [("card", "4111-1111-1111-1111"), ("phone", "+1 (212) 555-0100"), ("date", "2020-02-29"), ("ip", "10.0.0.1"), ("email", "ann.b7@example.org"), ("social", "123-45-6789"), ("account", "GB82 WEST 1234 5698 7654 32")])
def test_pseudonyms_keep_the_format_and_can_be_undone(kind, value):
    other = pseudonyms.pseudonym(kind, value, "key")
    assert other != value and pseudonyms.PERSONAL.fullmatch(other).lastgroup == kind
    assert pseudonyms.pseudonym(kind, other, "key", back=True) == value
    assert pseudonyms.pseudonym(kind, value, "another key") != other


# Texts and addresses made up for the test.
@pytest.mark.parametrize("space", ["\u00a0", "\r", "\u3000", "\x1c", "\u2028"])
def test_any_white_space_can_stand_before_personal_data(space):
    card = "4111 1111 1111 1111"
    assert pseudonyms.replace_personal(f"page{space}5 and{space}{card}", "key") == (f"page{space}5 and{space}{pseudonyms.pseudonym('card', card, 'key')}", 1)


@pytest.mark.parametrize("name", ["abcdefgh" * 3 + "0123456789" * 4, "abcdefgh" * 8])
def test_long_addresses_get_pseudonyms_that_can_be_undone(name):
    value = f"{name}@example.org"
    other = pseudonyms.pseudonym("email", value, "key")
    assert other[:4] != value[:4] and len(other) == len(value)
    assert pseudonyms.pseudonym("email", other, "key", back=True) == value


def test_a_permutation_reaches_every_value_once():
    assert sorted(pseudonyms.permute(i, 97, b"k") for i in range(97)) == list(range(97))


def test_queries_meet_all_blocks_without_a_broadcast(spark, monkeypatch):
    monkeypatch.setattr(segment_search, "BLOCK_ROWS", 1)
    vectors = np.random.default_rng(5).integers(-9, 9, (90, 3)).astype(float)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = segment_search.exact_search(table, vector_blocks.usable_vectors(table, "embedding", "vec_id").where("id % 30 = 0"), 4)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    expected = []
    for q in range(0, 90, 30):
        scores = sorted((-int(v @ vectors[q]) * segment_search.SCALE**2, i) for i, v in enumerate(vectors) if i != q)[:4]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)]
    assert sorted(map(tuple, found.collect())) == expected


def test_exact_search_matches_all_products(spark, folders):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folders['odd']}/embeddings.parquet").collect()]
    rows = [(i, np.floor(256 * np.array(v, float)).astype(int)) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all()]
    expected = []
    for q, (i, v) in enumerate(rows):
        if i % 50 == 0:
            best = sorted((-int(v @ w), j) for k, (j, w) in enumerate(rows) if k != q)[:5]
            expected += [(i, n + 1, j, -s) for n, (s, j) in enumerate(best)]
    assert sorted(map(tuple, segment_search.highest_products(spark, folders["odd"]).collect())) == sorted(expected)


def test_the_forest_finds_nine_tenths_of_the_neighbours(spark, sf_dir):
    table = spark.read.parquet(f"{sf_dir}/embeddings.parquet").toPandas()
    vectors, ids = np.stack(table.embedding).astype(float), table.vec_id.to_numpy()
    got = projection_forest.nearest_neighbours(spark, sf_dir).toPandas().groupby("query_id").vec_id.agg(set)
    found = [len(got[i] & set([j for j in ids[np.argsort(-(vectors @ v), kind="stable")] if j != i][:20])) for i, v in zip(ids, vectors) if i % 20 == 0]
    assert np.mean(found) >= 18


def test_small_tables_give_as_many_neighbours_as_asked_for(spark):
    # Two far clusters: most trees part them, so their leaves hold the same vectors.
    rows = [(i, [float(x) for x in np.random.default_rng(i).normal(size=8) + 20 * (i % 2)]) for i in range(30)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = projection_forest.forest_search(table, projection_forest.usable_vectors(table, "embedding", "vec_id"), 20)
    assert [r["count"] for r in found.groupBy("query_id").count().collect()] == [20] * 30


def test_a_pair_of_terms_can_count_more_than_both():
    x = np.array([[1, 0], [0, 1], [1, 1], [0, 0]] * 50, np.float32)
    y = (x.sum(axis=1) == 2).astype(np.float32)
    machine = toxicity.fit(x, y, np.arange(2))
    margins = machine.margins(x[:4])
    assert margins[2] > 0 > max(margins[0], margins[1], margins[3]) and machine.vectors[0] @ machine.vectors[1] > 0


def test_toxicity_of_unseen_documents(spark, sf_dir):
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    rows = toxicity.document_toxicity(spark, sf_dir).where("held_out").join(labels, "doc_id").collect()
    assert not any(r.predicted for r in rows if not r.toxic)
    assert np.mean([r.predicted for r in rows if r.toxic]) > 0.6


def test_the_language_model_beats_word_frequencies_on_unseen_texts(spark, sf_dir):
    r = pitman_yor.document_scores(spark, sf_dir).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert r[0] > r[1]


def test_every_repetition_of_a_word_in_a_text_counts(spark):
    docs = spark.createDataFrame([(1, "x " * 100_000, False), (2, "x " * 100_000, True)], "doc_id long, text string, held_out boolean")
    for r in pitman_yor.score_texts(docs).collect():
        assert (r.n_tokens, r.n_known, r.train_tokens) == (100_001, 100_001, 100_001)


def test_rare_words_are_contexts_too(spark):
    rows = [(i, f"first{i} second{i}", k == 5) for i in range(3000) for k in range(6)]
    scores = pitman_yor.score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).where("held_out")
    # The first word has one chance in 3000, the second and the end follow on it.
    assert scores.agg(F.min("score")).first()[0] > -5


def test_a_pair_of_words_is_one_row_however_many_documents_hold_it(spark):
    docs = spark.createDataFrame([(i, "x x x", False) for i in range(500)], "doc_id long, text string, held_out boolean").coalesce(1)
    assert sorted(r.n for r in pitman_yor.block_pairs(pitman_yor.packed_texts(docs)).collect()) == [500, 500, 1000]


def test_exact_table_draws_follow_the_conditional_distribution():
    random = pitman_yor.RowRandom(np.arange(40_000), 0)
    draws = pitman_yor.seat(np.full(40_000, 2), np.full(40_000, 1.0), np.full(40_000, 0.5), 0.5, random)
    # Two customers: one table weighs 1 - 0.5, two tables weigh (1 + 0.5) * 0.5.
    assert np.mean(draws == 2) == pytest.approx(0.75 / 1.25, abs=0.01)


# Credentials made up for the test.
@pytest.mark.parametrize("text, value", [
    ("password=correcthorsebattery", "correcthorsebattery"), ("my secret: TrustNoOneHere, he said", "TrustNoOneHere"), ("pwd = P@ssw0rd!", "P@ssw0rd!"),
    ('{"password": "two words", "a": 1}', "two words"), ("?a=b&token=abcdef&user=me", "abcdef"), ("api: key=qwertz", "qwertz"),
])
def test_every_value_assigned_to_a_credentials_name_is_a_candidate(spark, text, value):
    assert [text[a:b] for a, b in secrets_scan.candidates(text)] == [value]
    found = secrets_scan.find_candidates(spark.createDataFrame([(1, text)], "doc_id long, text string"), frozenset(["patience"]))
    assert [r.secret for r in secrets_scan.label_by_format(found).collect()] == [1]


def test_secrets_are_told_from_other_candidates(spark, sf_dir):
    found = secrets_scan.document_secrets(spark, sf_dir).join(spark.read.parquet(f"{sf_dir}/documents.parquet"), "doc_id")
    rows = found.select("is_secret", F.expr("substring(text, CAST(start - 10 AS INT), 10)").alias("before")).collect()
    assert all(r.is_secret for r in rows if "token = " in r.before) and any(not r.is_secret for r in rows)


STAGE_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars", "score"]


def test_pipeline_stages_keep_columns_and_clean_documents(spark, folders):
    docs, sizes = spark.read.parquet(f"{folders['odd']}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folders["odd"]).cache()
        rows = docs.collect()
        assert docs.columns == STAGE_COLUMNS and {r.score for r in rows} == {"clash"}
        sizes.append({r.doc_id for r in rows})
        if name == "language":
            # Null and empty texts have no language.
            assert not sizes[-1] & {200, 201} and all(r.lang == "en" for r in rows)
        if name == "near duplicates":
            assert 100 not in sizes[-1] and sizes[-1] >= {*range(60), 300, 301} and len([r for r in rows if r.doc_id == 1]) == 1
        if name == "personal data":
            assert sizes[-1] == sizes[-2] and "555-0100" not in next(r.text for r in rows if r.doc_id == 301)
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, folders["odd"]).toPandas()
    assert len(pieces.drop_duplicates("row_id")) == docs.count() and set(pieces["doc_id"].dropna()) == {i for i in sizes[-1] if i is not None}
    assert (pieces.groupby("row_id")["length"].sum() == pieces.groupby("row_id")["doc_tokens"].first()).all()


def test_pseudonyms_of_a_run_have_a_key_of_their_own(spark):
    # Made up for the test.
    docs = spark.createDataFrame([(1, "Call +1 (212) 555-0100 now"), (2, "or +1 (212) 555-0100")], "doc_id long, text string").withColumn("n_chars", F.lit(1))
    runs = [[r.text.split("+")[1][:16] for r in pseudonyms.without_personal(docs).orderBy("doc_id").collect()] for _ in range(2)]
    assert runs[0][0] == runs[0][1] != runs[1][0]
