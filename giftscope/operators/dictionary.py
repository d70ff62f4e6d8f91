"""The code dictionary: normalising keys and labelling decoded codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftscope.functions.codes import LABELLED_DIMENSIONS, dictionary_key
from giftscope.operators.joins import fits_broadcast


def normalize_dictionary(dictionary: DataFrame) -> DataFrame:
    """(dimension, short_code, label) with keys lower-cased except fiscal years.

    Every row is kept, exact repeats included, so keys that collide once
    lower-cased become duplicate keys (they multiply joined rows, as a join to
    the original lookup tables would).
    """
    return dictionary.select(
        "dimension",
        dictionary_key("dimension", "short_code").alias("short_code"),
        "label",
    )


def enrich_dimensions(decoded: DataFrame, dictionary: DataFrame, dimensions: list[str] | None = None) -> DataFrame:
    """Add ``<dimension>_label`` for each dimension by a left join to the dictionary.

    ``decoded`` carries ``<dimension>_code`` columns.  An unknown code keeps
    its row with a null label; a key held by several dictionary rows repeats
    the row once per match.  The dictionary is broadcast after a size check,
    so the fact table is never shuffled for the lookups.
    """
    dims = dimensions or LABELLED_DIMENSIONS
    lookup = normalize_dictionary(dictionary).where(F.col("dimension").isin(dims))
    small = fits_broadcast(lookup)
    out = decoded
    for dim in dims:
        one = lookup.where(F.col("dimension") == dim).select(
            F.col("short_code").alias(f"__key_{dim}"), F.col("label").alias(f"{dim}_label")
        )
        one = F.broadcast(one) if small else one
        out = out.join(one, out[f"{dim}_code"] == one[f"__key_{dim}"], "left").drop(f"__key_{dim}")
    return out
