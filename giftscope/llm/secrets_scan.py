"""Secrets in texts: candidates by shape, false positives removed by a random forest.

A candidate is any run of key characters that could be a credential, and any
value assigned to a name that says it is one.  The
forest sees its length, how often characters change kind, how much of it the
dictionary covers, whether it is part of a path or address, and the words
around it.  It is trained on findings that were labelled before.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pandas as pd
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftscope.llm.common import read_documents
from giftscope.session import written

# Where a candidate can begin to be noticed: a digit, or capitals in a row.
SIGN = re.compile(r"[0-9]|[A-Z]{12}")
KEY_CHARS = re.compile(r"[A-Za-z0-9_+/=.~-]*")
MIN_LENGTH = 8
# Words that name a credential when they stand before it.
NAMES = ("password", "passwd", "passphrase", "pass", "pwd", "secret", "token", "api", "key", "auth", "bearer", "credential", "private")
NAMING = re.compile(f"(?i){'|'.join(NAMES)}")
ASSIGNS = re.compile("[:=]")
# An assigned value goes up to its closing quote, or else to white space or the next parameter of an address.
VALUE = re.compile(
    r"""(?i)[:=]+>?[ \t]*(?:(["'])(?P<quoted>(?:\\.|(?!\1)[^\\\n])*)\1|["']?"""
    rf"""(?!(?:{'|'.join(NAMES)})[:=])(?P<plain>(?:(?![?&]\w+=)\S)+))"""
)
PATH = re.compile(r"(?i)://|www\.|\.(com|org|net|html?|php|jpe?g|png)\b|^[./~]|/.*/")
FEATURES = ("length", "transitions", "digits", "capitals", "entropy", "dictionary", "path", "named", "assigned", "quoted", "before_digits", "after_digits")
CANDIDATE = "doc_id long, start long, length long, value string, features array<double>"
WORD = re.compile(r"\b[a-z]{3,}\b")
DICTIONARY_WORDS = 20_000
TRAINING_FINDINGS = 50_000
TREES, DEPTH = 40, 8
SECRET_FROM = 0.5
# Formats that issuers document, for labelling findings without a reviewer.
ISSUED = r"^(AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{10,}|eyJ[\w-]+\.[\w-]+\.[\w-]+|AIza[\w-]{35})$"


def features(text: str, start: int, end: int, dictionary: frozenset[str]) -> list[float]:
    """What the forest knows of the candidate ``text[start:end]``."""
    value, before, after = text[start:end], text[max(0, start - 40) : start], text[end : end + 40]
    kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.isalpha() else "o" for c in value]
    n = len(value)
    counts = Counter(value)
    covered = sum(len(w) for w in re.findall(r"[a-z]{3,}", value.lower()) if w in dictionary)
    # The words before an assignment's signs.
    last = before.rstrip(" \t\"'=:>").split()[-2:]
    following = after.split()[:1]
    return [
        float(n),
        sum(a != b for a, b in zip(kinds, kinds[1:])) / n,
        kinds.count("d") / n,
        kinds.count("u") / n,
        -sum(c / n * math.log2(c / n) for c in counts.values()),
        covered / n,
        float(bool(PATH.search(value) or "@" in before[-1:] + after[:1])),
        float(any(NAMING.search(w) for w in last)),
        float(before.rstrip(" \t\"'").endswith(("=", ":", "=>"))),
        float(before[-1:] in ("'", '"') and after[:1] in ("'", '"')),
        float(any(c.isdigit() for w in last[-1:] for c in w)),
        float(any(c.isdigit() for w in following for c in w)),
    ]


def assigned_values(text: str) -> list[tuple[int, int]]:
    """(start, end) of the values that stand behind a credential's name and = or :."""
    found, done = [], 0
    while sign := ASSIGNS.search(text, done):
        done = name = sign.start()
        while name and text[name - 1] in " \t\"'])":
            name -= 1
        value = VALUE.match(text, done) if text[max(0, name - 10) : name].lower().endswith(NAMES) else None
        done = value.end() if value else done + 1
        if value:
            start, end = value.span("plain" if value["quoted"] is None else "quoted")
            if value["quoted"] is None:
                end = start + len(text[start:end].rstrip(".,;"))
            if end > start:
                found.append((start, end))
    return found


def candidates(text: str | None) -> list[tuple[int, int]]:
    """(start, end) of the runs of at least ``MIN_LENGTH`` key characters with a digit or many capitals, and of assigned values.

    An assignment's left side is not part of the value.  Values assigned to a
    credential's name count whatever their length and characters.
    """
    found, done, text = [], 0, text or ""
    while sign := SIGN.search(text, done):
        start = sign.start()
        while start > done and KEY_CHARS.fullmatch(text, start - 1, start):
            start -= 1
        end = KEY_CHARS.match(text, start).end()
        done = max(end, sign.end())
        assigned = re.match(r"[A-Za-z_.-]+=(?=[^=])", text[start:end])
        start += assigned.end() if assigned else 0
        end -= len(text[start:end]) - len(text[start:end].rstrip(".-"))
        if end - start >= MIN_LENGTH:
            found.append((start, end))
    return sorted((dict(found) | dict(assigned_values(text))).items())


def find_candidates(docs: DataFrame, dictionary: frozenset[str], text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per candidate of every text, with its place and features; null texts have none."""

    def scan(batches):
        for batch in batches:
            rows = [(i, a, b - a, t[a:b], features(t, a, b, dictionary)) for i, t in zip(batch["doc_id"].array, batch["text"]) for a, b in candidates(t)]
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "value", "features"])

    return docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text")).mapInPandas(scan, CANDIDATE)


def common_words(docs: DataFrame, text: str = "text", size: int = DICTIONARY_WORDS) -> frozenset[str]:
    """The ``size`` most frequent words of three or more letters, counted per task and summed by Spark."""

    def count(batches):
        for batch in batches:
            found: Counter = Counter()
            for t in batch["text"]:
                found.update(WORD.findall((t or "").lower()))
            yield pd.DataFrame({"word": list(found), "n": list(found.values())}).astype({"word": object, "n": "int64"})

    words = docs.select(F.col(text).alias("text")).mapInPandas(count, "word string, n long")
    return frozenset(r["word"] for r in words.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(size).collect())


def train(findings: DataFrame, label: str = "secret", max_findings: int = TRAINING_FINDINGS) -> RandomForestClassificationModel | None:
    """A forest over labelled findings (``features`` and a 0/1 label), of which about ``max_findings`` are used; None without any."""
    rows = findings.select(array_to_vector("features").alias("x"), F.col(label).cast("double").alias("y"), F.xxhash64("doc_id", "start").alias("h"))
    count = rows.count()
    if not count:
        return None
    share = max_findings / count
    forest = RandomForestClassifier(featuresCol="x", labelCol="y", numTrees=TREES, maxDepth=DEPTH, minInstancesPerNode=2, seed=11)
    return forest.fit(rows.where(F.pmod("h", F.lit(1_000_000)) < share * 1_000_000).select("x", "y"))


def judge(found: DataFrame, forest: RandomForestClassificationModel | None) -> DataFrame:
    """``found`` with ``score``, the forest's share of votes for a secret, and ``is_secret``."""
    if forest is None:
        return found.withColumns({"score": F.lit(0.0), "is_secret": F.lit(False)})
    voted = forest.transform(found.withColumn("x", array_to_vector("features")))
    return voted.withColumn("score", F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0))).withColumn("is_secret", F.col("score") >= SECRET_FROM).drop("x", "rawPrediction", "probability", "prediction")


def label_by_format(found: DataFrame) -> DataFrame:
    """``found`` with ``secret``: 1 for values in an issuer's format or assigned to a credential's name, else 0.

    An assigned value that is an ordinary word, or too short for one, is taken for prose ("the key: patience").
    """
    at = {name: k for k, name in enumerate(FEATURES)}
    assigned = (F.col("features")[at["named"]] == 1) & (F.col("features")[at["assigned"]] == 1) & (F.col("features")[at["dictionary"]] < 1) & (F.col("length") > 2)
    return found.withColumn("secret", (F.col("value").rlike(ISSUED) | assigned).cast("int"))


def partly_unnamed(findings: DataFrame) -> DataFrame:
    """``findings``, half of them by hash as if no name and no sign of assignment stood before them.

    A forest that learns from these can't just repeat that named values are
    secrets: it has to know secrets by their shape and other surroundings too.
    """
    hidden = F.array(*[F.lit(0.0) if name in ("named", "assigned") else F.col("features")[at] for at, name in enumerate(FEATURES)])
    return findings.withColumn("features", F.when(F.xxhash64("start", "doc_id") % 2 == 0, hidden).otherwise(F.col("features")))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate secret of every document with the forest's judgement.

    The findings that the forest learns from are labelled by format and name,
    and the name is hidden from it in half of them; it then judges values of
    any format by what they and their surroundings are like.
    """
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    found = written(find_candidates(docs, common_words(docs)), "secrets")
    forest = train(partly_unnamed(label_by_format(found)))
    return judge(found, forest).select("doc_id", "start", "length", "score", "is_secret")
