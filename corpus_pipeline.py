"""From raw documents to packed training sequences.

Run it with ``run(spark, data_dir)``; every stage is written below the shared
folder that ``spark.checkpoint.dir`` names, and the next one reads it from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from giftscope.llm import language, mixing, near_duplicates, packing, pseudonyms
from giftscope.session import written


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; ``lang`` is the language found."""
    return language.keep_identified(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of copies and near copies."""
    return near_duplicates.one_of_each(docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str, key: str | None = None) -> DataFrame:
    """All documents, with pseudonyms for the personal data in their texts, under ``key`` or one drawn for this run."""
    return pseudonyms.without_personal(docs, key)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the source weights ask for."""
    return mixing.repeat_to_mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack(docs, packing.read_vocabulary())


STAGES = [
    ("language", identify_language),
    ("near duplicates", remove_near_duplicates),
    ("personal data", replace_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """The packed sequences of all documents.

    With a secret ``key``, runs give a value the same pseudonym, and whoever has the key can undo it.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        own = {"key": key} if stage is replace_personal_data else {}
        docs = written(stage(spark, docs, data_dir, **own), f"corpus/{name.replace(' ', '_')}")
    return docs
