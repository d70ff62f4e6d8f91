"""Join helpers: size-checked broadcasts, null-safe merges and appends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup (in bytes of its values) that is shipped whole to every task.
BROADCAST_MAX_BYTES = 64 << 20


def fits_broadcast(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """True when the values of ``df`` take at most ``max_bytes`` (one pass over the lookup)."""
    texts = [F.coalesce(F.octet_length(F.col(name)), F.lit(0)) for name, kind in df.dtypes if kind in ("string", "binary")]
    width = sum(texts, F.lit(16 * len(df.columns))).cast("long")
    return (df.agg(F.sum(width)).first()[0] or 0) <= max_bytes


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``df`` with a broadcast hint if its values take at most ``max_bytes``.

    The sizes are summed once, on the (small) lookup only.  Beyond the bound
    the join falls back to a shuffle join chosen by the optimizer.
    """
    return F.broadcast(df) if fits_broadcast(df, max_bytes) else df


def merge_left(left: DataFrame, right: DataFrame, key: str, suffixes: tuple[str, str] = ("_x", "_y")) -> DataFrame:
    """Left join on ``key`` in which null keys match each other.

    The result keeps one ``key`` column, taken from the left.  Other columns
    present on both sides get ``suffixes``.  Raises ``ValueError`` when a side
    lacks the key.
    """
    for name, side in (("left", left), ("right", right)):
        if key not in side.columns:
            raise ValueError(f"{name} side has no column {key!r}")
    clash = (set(left.columns) & set(right.columns)) - {key}
    lrenamed = left.select(*[F.col(c).alias(c + suffixes[0]) if c in clash else F.col(c) for c in left.columns])
    rkey = f"__right_{key}"
    rrenamed = right.select(
        *[F.col(c).alias(rkey) if c == key else (F.col(c).alias(c + suffixes[1]) if c in clash else F.col(c)) for c in right.columns]
    )
    joined = lrenamed.join(rrenamed, lrenamed[key].eqNullSafe(rrenamed[rkey]), "left")
    return joined.drop(rkey)


def append_by_name(*frames: DataFrame) -> DataFrame:
    """Stack frames by column name, keeping duplicates; missing columns become null."""
    if not frames:
        raise ValueError("nothing to append")
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out
