"""Comparing a Spark result with rows from DuckDB or a hand-built expectation."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_rows_equal(spark_rows, expected_rows, rel: float = 1e-9) -> None:
    """Same multiset of rows, ignoring order; floats compared with a tolerance."""
    got = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    exp = sorted((tuple(_norm(v) for v in r) for r in expected_rows), key=_key)
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    for g, e in zip(got, exp):
        assert len(g) == len(e), f"row width {len(g)} != {len(e)}: {g} vs {e}"
        for a, b in zip(g, e):
            assert _close(a, b, rel), f"row {g} != expected {e}"


def assert_matches_sql(df, con, sql: str, rel: float = 1e-9) -> None:
    """``df`` holds the rows DuckDB returns for ``sql``, with the same column names."""
    res = con.sql(sql)
    assert df.columns == list(res.columns), f"columns {df.columns} != {res.columns}"
    assert_rows_equal([tuple(r) for r in df.collect()], res.fetchall(), rel)
