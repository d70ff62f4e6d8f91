"""Intended tracking codes behind malformed and mistyped ones."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftscope.functions.codes import CODE_FIELDS, CODE_LENGTH, LABELLED_DIMENSIONS, dictionary_key
from giftscope.plans.common import submissions_once
from giftscope.sources.warehouse import read_table


class CodeRepair:
    """Finds stems, one known key of each dimension in a row, in a text with at most one edit.

    ``keys`` are the dimensions' keys in order, each of its field's length.
    With one edit in a field, all fields around it are known keys in their
    places.  The keys that a mistyped field can stand for come from an index
    of all keys with one character left out, so no field is compared with the
    whole dictionary.
    """

    def __init__(self, keys: list[Iterable[str]]):
        self.keys = [set(k) for k in keys]
        self.sizes = [len(next(iter(k), "")) for k in self.keys]
        self.starts = [sum(self.sizes[:k]) for k in range(len(self.sizes) + 1)]
        # By field and place of the missing character, and by field alone.
        self.without: list[dict] = [defaultdict(set) for _ in keys]
        for known, index in zip(self.keys, self.without):
            for key in known:
                for k in range(len(key)):
                    index[k, key[:k] + key[k + 1 :]].add(key)
                    index[key[:k] + key[k + 1 :]].add(key)

    def near(self, field: int, text: str) -> set[str]:
        """Keys of a field that one edit makes of ``text``; other texts than the key have one."""
        size, index = self.sizes[field], self.without[field]
        if len(text) < size:
            return index.get(text, set())
        shorter = [text[:k] + text[k + 1 :] for k in range(len(text))]
        if len(text) > size:
            return self.keys[field].intersection(shorter)
        return set().union(*(index.get((k, rest), ()) for k, rest in enumerate(shorter))) - {text}

    def known_from(self, text: str, first: int, start: int) -> int:
        """The first field from ``first`` on, which begins at ``start``, that is no known key."""
        for field in range(first, len(self.sizes)):
            if start < 0 or text[start : start + self.sizes[field]] not in self.keys[field]:
                return field
            start += self.sizes[field]
        return len(self.sizes)

    def suggestions(self, text: str) -> tuple[int, set[str]]:
        """The fewest edits, 0 or 1, that turn a part of the text into a stem, and all stems that they give."""
        length, last = self.starts[-1], len(self.sizes)
        exact, edited = set(), set()
        if not all(self.keys):
            return 0, exact
        for start in range(len(text) - length + 2):
            known = self.known_from(text, 0, start)
            if known == last:
                exact.add(text[start : start + length])
            if exact:
                continue
            for field in range(min(known, last - 1) + 1):
                begin = start + self.starts[field]
                # One character too few, another one, or one too many.
                for size in range(self.sizes[field] - 1, self.sizes[field] + 2):
                    end = begin + size
                    rest = length - self.starts[field + 1]
                    if end + rest <= len(text) and self.known_from(text, field + 1, end) == last:
                        edited.update(text[start:begin] + key + text[end : end + rest] for key in self.near(field, text[begin:end]))
        return (0, exact) if exact else (1, edited)


def dimension_keys(spark: SparkSession, data_dir: str) -> list[list[str]]:
    """The known keys of each labelled dimension that have their field's length, at most one for each such text."""
    sizes = {name: size for name, _, size in CODE_FIELDS}
    rows = read_table(spark, data_dir, "code_dictionary").select("dimension", dictionary_key("dimension", "short_code").alias("key")).distinct()
    fits = F.lit(False)
    for name in LABELLED_DIMENSIONS:
        fits |= (F.col("dimension") == name) & (F.length("key") == sizes[name])
    found = defaultdict(list)
    for row in rows.where(fits).collect():
        found[row["dimension"]].append(row["key"])
    return [found[name] for name in LABELLED_DIMENSIONS]


def code_repair_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """(source_code, suggestion, edits, submissions): the known code stems that each bad tracking code may stand for.

    A stem is a code without its iteration.  Codes that begin with one and
    have the right length are left out, as are missing ones.  Each different
    code is looked at once, however many submissions carry it.
    """
    repair = CodeRepair(dimension_keys(spark, data_dir))
    code = F.lower(F.rtrim("source_code"))
    subs = submissions_once(spark, data_dir, "source_code").select(code.alias("source_code")).where("source_code != ''")
    codes = subs.groupBy("source_code").agg(F.count("*").alias("submissions"))

    @F.pandas_udf("edits int, stems array<string>")
    def found(codes: pd.Series) -> pd.DataFrame:
        rows = []
        for text in codes:
            sound = len(text) == CODE_LENGTH and repair.known_from(text, 0, 0) == len(repair.sizes)
            edits, stems = (0, ()) if sound else repair.suggestions(text)
            rows.append((edits, sorted(stems)))
        return pd.DataFrame(rows, columns=["edits", "stems"])

    suggested = codes.withColumn("found", found("source_code"))
    return suggested.select("source_code", F.explode("found.stems").alias("suggestion"), "found.edits", "submissions")
