"""Tracking-code expressions.

A tracking code is a 20-character string of eight fixed-width fields.  A code
is valid when it is exactly 20 characters long once trailing spaces are
removed; leading spaces, upper case and non-ASCII letters are not repaired,
and every Unicode character counts once.  Fields are lower-cased.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CODE_LENGTH = 20

# The code layout: (dimension, 1-based start, length) of each field, in order.
CODE_FIELDS = [
    ("program", 1, 3),
    ("platform", 4, 3),
    ("medium", 7, 2),
    ("fiscal_year", 9, 2),
    ("campaign", 11, 3),
    ("audience", 14, 2),
    ("creative", 16, 3),
    ("iteration", 19, 2),
]

# The seven fields that have a dictionary (iteration has none).
LABELLED_DIMENSIONS = [name for name, _, _ in CODE_FIELDS if name != "iteration"]

# Dictionary keys of this dimension are compared as stored; all others lower-cased.
CASE_SENSITIVE_DIMENSION = "fiscal_year"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed_length(code: Column | str) -> Column:
    """Characters in the code once trailing spaces are removed."""
    return F.length(F.rtrim(_col(code)))


def is_valid_code(code: Column | str) -> Column:
    """True for a non-null code that is exactly 20 characters without trailing spaces."""
    c = _col(code)
    return F.coalesce(c.isNotNull() & (trimmed_length(c) == CODE_LENGTH), F.lit(False))


def is_missing_code(code: Column | str) -> Column:
    """True for a null code or one that is empty once trailing spaces are removed."""
    c = _col(code)
    return c.isNull() | (trimmed_length(c) == 0)


def code_status(code: Column | str) -> Column:
    """'missing', 'valid' or 'invalid'."""
    c = _col(code)
    return (
        F.when(is_missing_code(c), F.lit("missing"))
        .when(trimmed_length(c) == CODE_LENGTH, F.lit("valid"))
        .otherwise(F.lit("invalid"))
    )


def clean_code(code: Column | str) -> Column:
    """The lower-cased code without trailing spaces; null unless the code is valid."""
    c = _col(code)
    return F.when(is_valid_code(c), F.lower(F.rtrim(c)))


def code_field(code: Column | str, dimension: str) -> Column:
    """One lower-cased field of the code as stored (nothing trimmed)."""
    for name, start, length in CODE_FIELDS:
        if name == dimension:
            return F.lower(F.substring(_col(code), start, length))
    raise ValueError(f"unknown code dimension {dimension!r}")


def decode_fields(code: Column | str, dimensions: list[str] | None = None) -> dict[str, Column]:
    """``{<dimension>_code: field}`` for the requested (default: all eight) fields.

    Positions past the end of the code give empty strings; a null code gives nulls.
    """
    names = dimensions or [name for name, _, _ in CODE_FIELDS]
    return {f"{name}_code": code_field(code, name) for name in names}


def dictionary_key(dimension: Column | str, short_code: Column | str) -> Column:
    """A dictionary row's join key: lower-cased, except for fiscal-year codes."""
    d, k = _col(dimension), _col(short_code)
    return F.when(d == F.lit(CASE_SENSITIVE_DIMENSION), k).otherwise(F.lower(k))
