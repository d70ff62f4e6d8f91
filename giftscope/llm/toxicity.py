"""Toxicity of texts by a factorization machine over hashed terms.

Terms are a text's distinct words and their beginnings, so that inflected
forms of an insult count as one.  Beside a weight, every term has a vector;
the product of two vectors is the weight of the pair.  Pairs such as an
insult with the mention of a group can so count for more than the sum of
their words.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftscope.llm.common import held_out, read_documents

WORD = re.compile(r"[^\W\d_]+")
BEGINNINGS = (4, 5, 6)
# Labelled documents that the machine is fitted on at most, and the terms and factors that it has.
TRAINING_DOCS = 8000
TERMS, FACTORS = 2048, 8
# Documents that a term must be in, and how clearly (chi-squared) it must tell the labels apart.
MIN_DOCS, MIN_GAIN = 3, 20.0
STEPS, RATE = 200, 0.05
# Pulls towards 0, as that many documents would; pairs need more evidence than single terms.
WEIGHT_PRIOR, VECTOR_PRIOR = 0.1, 1.0
TOXIC_FROM = 0.7
CACHED_WORDS = 500_000


def hashed_terms(word: str) -> list[int]:
    """Hashes of a word and of its beginnings."""
    return [zlib.crc32(word.encode("utf-8", "surrogatepass"))] + [zlib.crc32(f"{word[:n]}*".encode("utf-8", "surrogatepass")) for n in BEGINNINGS if len(word) >= n]


def _words(text: str | None) -> set[str]:
    return set(WORD.findall((text or "").lower()))


@dataclass
class FactorizationMachine:
    """score = sigmoid(bias + sum of weights + sum over pairs of products of vectors)."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def margins(self, x: np.ndarray) -> np.ndarray:
        return self.bias + x @ self.weights + 0.5 * ((x @ self.vectors) ** 2 - x @ self.vectors**2).sum(axis=1)

    def scorer(self):
        """A function from a text to its score, for one Python worker."""
        column = {int(t): k for k, t in enumerate(self.terms)}
        seen: dict[str, tuple[int, ...]] = {}

        def score(text: str | None) -> float:
            found: set[int] = set()
            for word in _words(text):
                own = seen.get(word)
                if own is None:
                    if len(seen) >= CACHED_WORDS:
                        seen.clear()
                    own = seen[word] = tuple(column[t] for t in hashed_terms(word) if t in column)
                if own:
                    found.update(own)
            at = sorted(found)
            vectors = self.vectors[at]
            margin = self.bias + self.weights[at].sum() + 0.5 * (vectors.sum(axis=0) ** 2 - (vectors**2).sum(axis=0)).sum()
            return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))

        return score


def fit(x: np.ndarray, y: np.ndarray, terms: np.ndarray, seed: int = 7) -> FactorizationMachine:
    """Least logistic loss over rows of 0/1 terms, by Adam on all rows."""
    rng = np.random.default_rng(seed)
    rate = np.clip(y.mean() if len(y) else 0.0, 1e-3, 1 - 1e-3)
    machine = FactorizationMachine(terms, float(np.log(rate / (1 - rate))), np.zeros(len(terms), np.float32), rng.normal(0, 0.02, (len(terms), FACTORS)).astype(np.float32))
    if not len(terms):
        return machine
    values = [np.array([machine.bias], np.float32), machine.weights, machine.vectors]
    first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, STEPS + 1):
        error = ((1 / (1 + np.exp(-np.clip(machine.margins(x), -30, 30))) - y) / len(y)).astype(np.float32)
        pull = x.T @ error
        slopes = [error.sum(keepdims=True), pull + WEIGHT_PRIOR / len(y) * machine.weights, x.T @ (error[:, None] * (x @ machine.vectors)) - pull[:, None] * machine.vectors + VECTOR_PRIOR / len(y) * machine.vectors]
        for value, slope, m, v in zip(values, slopes, first, second):
            m += 0.1 * (slope - m)
            v += 0.001 * (slope**2 - v)
            value -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        machine.bias = float(values[0][0])
    return machine


def learn_toxicity(labelled: DataFrame, text: str = "text", label: str = "toxic", key: str = "doc_id", max_docs: int = TRAINING_DOCS) -> FactorizationMachine:
    """A machine fitted on up to about ``max_docs`` labelled documents, chosen by a hash of their key.

    Rows without a label or key teach nothing.  Of the terms in at least
    ``MIN_DOCS`` documents, those that tell the labels apart best get weights.
    """
    rows = labelled.where(F.col(label).isNotNull() & F.col(key).isNotNull()).select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(label).cast("int").alias("label"))
    share = max_docs / max(rows.count(), 1)
    chosen = rows.where(F.pmod(F.xxhash64(F.col("key").cast("string")), F.lit(1_000_000)) < share * 1_000_000)

    def terms(batches):
        for batch in batches:
            found = [np.unique(np.array([t for w in _words(x) for t in hashed_terms(w)], dtype=np.uint32)) for x in batch["text"]]
            yield pd.DataFrame({"label": batch["label"], "terms": [f.tobytes() for f in found]})

    sample = chosen.select("text", "label").mapInPandas(terms, "label int, terms binary").toPandas()
    y = (sample["label"].to_numpy() > 0).astype(np.float32)
    found = [np.frombuffer(t, np.uint32) for t in sample["terms"]]
    every, column = np.unique(np.concatenate([*found, np.array([], np.uint32)]), return_inverse=True)
    row = np.repeat(np.arange(len(found)), [len(f) for f in found])
    docs, toxic = np.bincount(column, minlength=len(every)), np.bincount(column, weights=y[row], minlength=len(every))
    # Chi-squared of term and label.
    expected = docs * (y.mean() if len(y) else 0.0)
    gain = np.where(docs >= MIN_DOCS, (toxic - expected) ** 2 / np.maximum(expected * (1 - docs / max(len(y), 1)), 1e-9), 0)
    best = np.argsort(-gain, kind="stable")[:TERMS]
    best = np.sort(best[gain[best] >= MIN_GAIN])
    place = np.full(len(every), -1)
    place[best] = np.arange(len(best))
    x = np.zeros((len(y), len(best)), np.float32)
    x[row[place[column] >= 0], place[column][place[column] >= 0]] = 1
    return fit(x, y, every[best])


def score_toxicity(docs: DataFrame, machine: FactorizationMachine, text: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from ``TOXIC_FROM`` on), replacing columns of these names.

    A null or empty text has no terms and gets the score of the bias alone.
    """

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = machine.scorer()
        for texts in batches:
            yield pd.Series([own(t) for t in texts], dtype=float)

    return docs.withColumn("score", score(F.col(text))).withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learnt from two thirds of the labelled ones."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", held_out("doc_id", 3, 1).alias("held_out"))
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    machine = learn_toxicity(docs.where(~F.col("held_out")).join(labels, "doc_id"))
    return score_toxicity(docs, machine).select("doc_id", "held_out", "score", "predicted")
