"""Language identification by rank-order profiles of character n-grams.

A profile lists the most frequent n-grams (one to three letters, with word
ends) in order of frequency.  A document gets the language whose profile its
own resembles most: the out-of-place distance adds up how far each n-gram
stands from its place in the language's profile, and a fixed penalty for
n-grams that the profile lacks.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from giftscope.llm.common import held_out, limit_batches, read_documents

UNKNOWN = "und"
PROFILE_SIZE = 400
# Training documents a language's profile is counted on; more change the order of n-grams very little.
DOCS_PER_LANGUAGE = 4000
DOCS_AT_A_TIME = 200
SPACE = 32


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), dtype=bool, count=sys.maxunicode + 1)


def ngrams(text: str) -> np.ndarray:
    """Every n-gram of one to three characters within the words of a text, packed into integers.

    Letters are lower-cased; anything else ends a word, and a word's ends count as a space.
    """
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.int64)
    codes = np.where(_letters()[codes], codes, SPACE)
    space = codes == SPACE
    keep = np.ones(len(codes), dtype=bool)
    keep[1:] = ~(space[1:] & space[:-1])
    codes = codes[keep]
    space = codes == SPACE
    pairs = codes[:-1] << 21 | codes[1:]
    triples = pairs[:-1] << 21 | codes[2:]
    return np.concatenate([codes[~space], pairs, triples[~space[1:-1]]]) if len(codes) > 1 else codes[:0]


def most_frequent(grams: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams, most frequent first, ties by their code."""
    values, counts = np.unique(grams, return_counts=True)
    return values[np.argsort(-counts, kind="stable")[:size]]


@dataclass(frozen=True)
class Profiles:
    """Ranks of n-grams by language; an n-gram outside a language's profile has the rank ``size``."""

    languages: tuple[str, ...]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    def nearest(self, text: str | None) -> tuple[str, float]:
        """The nearest language and its similarity: 1 for the same order, 0 with no n-gram in common."""
        own = most_frequent(ngrams(text or ""), self.size)
        if not len(own) or not self.languages:
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        known = self.grams[at] == own
        places = self.ranks[at[known]]
        apart = np.where(places < self.size, np.abs(places - np.flatnonzero(known)[:, None]), self.size)
        distance = apart.sum(axis=0) + self.size * (len(own) - known.sum())
        best = int(np.argmin(distance))
        return self.languages[best], float(1 - distance[best] / (self.size * len(own)))


def learn_profiles(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    key: str = "doc_id",
    size: int = PROFILE_SIZE,
    docs_per_language: int = DOCS_PER_LANGUAGE,
) -> Profiles:
    """Rank-order profiles of the languages that label ``docs``.

    Languages with more than ``docs_per_language`` documents are counted on
    about that many of them, chosen by a hash of their key.  Rows without a
    text, a language or a key teach nothing.  N-grams are counted per task
    and summed by Spark; the driver receives ``size`` rows per language.
    """
    limit_batches(docs.sparkSession)
    rows = docs.select(F.col(key).alias("key"), F.col(lang).alias("lang"), F.col(text).alias("text")).where(
        F.col("key").isNotNull() & F.col("lang").isNotNull() & F.col("text").isNotNull()
    )
    # One row per language, as few as the profiles.
    share = F.broadcast(rows.groupBy("lang").agg((F.lit(docs_per_language) / F.count("*")).alias("share")))
    part = F.pmod(F.xxhash64(F.col("key").cast("string")), F.lit(1_000_000)) / 1_000_000
    chosen = rows.join(share, "lang").where(part < F.col("share")).select("lang", "text")

    def count(batches):
        for batch in batches:
            for first in range(0, len(batch), DOCS_AT_A_TIME):
                for name, texts in batch[first : first + DOCS_AT_A_TIME].groupby("lang")["text"]:
                    grams, counts = np.unique(np.concatenate([ngrams(t) for t in texts]), return_counts=True)
                    yield pd.DataFrame({"lang": name, "gram": grams, "n": counts})

    counts = chosen.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("place", F.row_number().over(order) - 1).where(F.col("place") < size)
    found = top.select("lang", "gram", "place").toPandas()
    languages = tuple(sorted(found["lang"].unique()))
    grams = np.unique(found["gram"].to_numpy(dtype=np.int64))
    ranks = np.full((len(grams), len(languages)), size, dtype=np.int64)
    columns = found["lang"].map({name: k for k, name in enumerate(languages)}).to_numpy(dtype=np.int64)
    ranks[np.searchsorted(grams, found["gram"].to_numpy(dtype=np.int64)), columns] = found["place"]
    return Profiles(languages, grams, ranks, size)


def identify(docs: DataFrame, profiles: Profiles, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (replacing columns of these names).

    A text that is null or has no letter gets ``und`` and 0.  Ties go to the
    language that sorts first.
    """
    limit_batches(docs.sparkSession)

    @F.pandas_udf("lang string, score double")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([profiles.nearest(t) for t in texts], columns=["lang", "score"])

    found = docs.withColumn("lang_pred", nearest(F.col(text)))
    return found.withColumns({"score": F.col("lang_pred.score"), "lang_pred": F.col("lang_pred.lang")})


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from four fifths of the labelled ones."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "lang", held_out("doc_id", 5, 0).alias("held_out"))
    profiles = learn_profiles(docs.where(~F.col("held_out")))
    return identify(docs, profiles).select("doc_id", "held_out", "lang_pred", "score")


def keep_identified(docs: DataFrame) -> DataFrame:
    """Documents in a known language, with ``lang`` set to the language found; the rest go.

    A document goes when its text is null, has no letter or shares no n-gram
    with any language's profile.
    """
    found = identify(docs.select(F.struct("*").alias("doc"), "text"), learn_profiles(docs))
    found = found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") > 0))
    return found.select(F.col("doc").withField("lang", F.col("lang_pred")).alias("doc")).select("doc.*")
