"""Format-preserving pseudonyms for personal data in text.

Numbers and dates that pass their format's checks are replaced by others of
the same format: card numbers keep their length, grouping and a valid check
digit, phone numbers a valid area code, dates stay real dates, addresses keep
their shape.  The replacement is a keyed permutation of all values of the
format (a Feistel network), so equal values stay equal across documents,
different ones stay different, and whoever holds the key can undo it.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import re
import secrets
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftscope.llm.common import limit_batches, read_documents

ROUNDS = 8
FIRST_DAY = dt.date(1900, 1, 1).toordinal()
DAYS = dt.date(2100, 1, 1).toordinal() - FIRST_DAY

EMAIL = r"(?P<email>(?<![\w.+%-])[\w.+%-]{1,64}@[\w-]+(?:\.[\w-]+)*\.[^\W\d_]{2,24})"
ADDRESS = r"(?P<ip>(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d.]*\d))"
DATE = r"(?P<date>(?<![\d/.-])(?:\d{4}-\d{2}-\d{2}|\d{2}[/.]\d{2}[/.]\d{4})(?![\d/-]|\.\d))"
SOCIAL = r"(?P<social>(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-]))"
ACCOUNT = r"(?P<account>\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b)"
PHONE = r"(?P<phone>(?<![\w(])(?:\+?1[ .-]?)?(?:\([2-9]\d{2}\) ?|[2-9]\d{2}[ .-])[2-9]\d{2}[ .-]\d{4}(?!\d))"
CARD = r"(?P<card>(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w-]))"
ABROAD = r"(?P<abroad>(?<!\w)\+[2-9]\d{0,2}(?:[ .-]?\(?\d{1,4}\)?){2,5}(?!\d))"
PERSONAL = re.compile("|".join((EMAIL, ADDRESS, DATE, SOCIAL, ACCOUNT, PHONE, CARD, ABROAD)))
# Every kind of value holds a digit or an @.  Texts are searched only in words that do and in those that follow
# on them: more such words and the four-letter groups of an account number.
SIGN = re.compile(r"[0-9@]")
AROUND = re.compile(r"\S*[0-9@]\S*(?:[^\S\n](?:[A-Z]{4}(?!\S)|\S*[0-9]\S*))*")


def permute(value: int, size: int, key: bytes, back: bool = False) -> int:
    """The place of ``value`` under a keyed permutation of 0 .. ``size`` - 1; ``back`` undoes it.

    A Feistel network permutes the smallest square of a number that holds all
    values; a result beyond ``size`` is permuted again until it falls inside.
    """
    if size < 2:
        return value
    side = math.isqrt(size - 1) + 1
    # Codes shorter than the side would leave the first characters of long values as they are.
    width = max(16, side.bit_length() // 8 + 1)
    while True:
        left, right = divmod(value, side)
        for k in reversed(range(ROUNDS)) if back else range(ROUNDS):
            fixed = left if back else right
            code = int.from_bytes(hashlib.blake2b(b"%d,%d,%d" % (k, size, fixed), key=key, digest_size=width).digest())
            if back:
                left, right = (right - code) % side, left
            else:
                left, right = right, (left + code) % side
        value = left * side + right
        if value < size:
            return value


def check_digit(payload: str) -> str:
    """The digit that makes ``payload`` a valid card number."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in payload[::-2])
    return str(-(doubled + sum(int(d) for d in payload[-2::-2])) % 10)


def _fill(shape: str, digits: str) -> str:
    rest = iter(digits)
    return "".join(next(rest) if c.isdigit() else c for c in shape)


def _digits(text: str) -> str:
    return "".join(c for c in text if c.isdigit())


def _permuted_digits(digits: str, key: bytes, back: bool) -> str:
    return f"{permute(int(digits), 10 ** len(digits), key, back):0{len(digits)}d}" if digits else ""


def _email(text: str, key: bytes, back: bool) -> str | None:
    # Letters of the part before the @ change among letters, digits among digits; the domain stays.
    name, at, domain = text.partition("@")
    kinds = [(c, "0123456789") if c in "0123456789" else (c, "abcdefghijklmnopqrstuvwxyz") for c in name.lower() if c.isascii() and c.isalnum()]
    value, size = 0, 1
    for c, kind in kinds:
        value, size = value * len(kind) + kind.index(c), size * len(kind)
    value, out = permute(value, size, key, back), []
    for _, kind in reversed(kinds):
        value, c = divmod(value, len(kind))
        out.append(kind[c])
    return "".join(out.pop() if c.isascii() and c.isalnum() else c for c in name.lower()) + at + domain


def _address(text: str, key: bytes, back: bool) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return None
    return ".".join(str(b) for b in permute(int.from_bytes(bytes(parts)), 1 << 32, key, back).to_bytes(4))


def _date(text: str, key: bytes, back: bool) -> str | None:
    if text[4] == "-":
        forms = ("%Y-%m-%d",)
    else:
        forms = (f"%d{text[2]}%m{text[5]}%Y", f"%m{text[2]}%d{text[5]}%Y")
    for form in forms:
        try:
            day = dt.datetime.strptime(text, form).date().toordinal() - FIRST_DAY
        except ValueError:
            continue
        if 0 <= day < DAYS:
            return dt.date.fromordinal(FIRST_DAY + permute(day, DAYS, key, back)).strftime(form)
    return None


def _social(text: str, key: bytes, back: bool) -> str | None:
    area, group, serial = (int(p) for p in text.split("-"))
    if area in (0, 666) or area > 899 or not group or not serial:
        return None
    area -= 1 + (area > 666)
    value = permute((area * 99 + group - 1) * 9999 + serial - 1, 898 * 99 * 9999, key, back)
    value, serial = divmod(value, 9999)
    area, group = divmod(value, 99)
    return f"{area + 1 + (area >= 665):03d}-{group + 1:02d}-{serial + 1:04d}"


def _account(text: str, key: bytes, back: bool) -> str | None:
    plain = text.replace(" ", "")
    number = lambda code: int("".join(str(int(c, 36)) for c in code))
    if not 15 <= len(plain) <= 34 or number(plain[4:] + plain[:4]) % 97 != 1:
        return None
    body = _fill(plain[4:], _permuted_digits(_digits(plain[4:]), key, back))
    new = iter(plain[:2] + f"{98 - number(body + plain[:2] + '00') % 97:02d}" + body)
    return "".join(c if c == " " else next(new) for c in text)


def _phone(text: str, key: bytes, back: bool) -> str | None:
    digits = _digits(text)
    country, (area, rest) = digits[:-10], (int(digits[-10:-7]) - 200, int(digits[-7:]) - 2_000_000)
    area, rest = divmod(permute(area * 8_000_000 + rest, 800 * 8_000_000, key, back), 8_000_000)
    return _fill(text, f"{country}{area + 200}{rest + 2_000_000}")


def _card(text: str, key: bytes, back: bool) -> str | None:
    digits = _digits(text)
    if check_digit(digits[:-1]) != digits[-1]:
        return None
    # The first digit names the network and stays.
    payload = digits[0] + _permuted_digits(digits[1:-1], key, back)
    return _fill(text, payload + check_digit(payload))


def _abroad(text: str, key: bytes, back: bool) -> str | None:
    digits = _digits(text)
    if not 8 <= len(digits) <= 15:
        return None
    return _fill(text, digits[:2] + _permuted_digits(digits[2:], key, back))


FORMATS = {"email": _email, "ip": _address, "date": _date, "social": _social, "account": _account, "phone": _phone, "card": _card, "abroad": _abroad}


def pseudonym(kind: str, value: str, key: str, back: bool = False) -> str | None:
    """The pseudonym of a value of this kind, or None if it fails the kind's checks."""
    return FORMATS[kind](value, hashlib.blake2b(f"{kind}:{key}".encode(), digest_size=32).digest(), back)


def replace_personal(text: str, key: str, back: bool = False) -> tuple[str, int]:
    """The text with every valid personal value replaced, and the number of values."""
    count = 0
    remembered = _remembered(key, back)

    def new(found: re.Match) -> str:
        nonlocal count
        other = remembered(found.lastgroup, found[0])
        count += other is not None
        return found[0] if other is None else other

    parts, done = [], 0
    while sign := SIGN.search(text, done):
        start = sign.start()
        while start > done and not text[start - 1].isspace():
            start -= 1
        end = AROUND.match(text, start).end()
        parts += (text[done:start], PERSONAL.sub(new, text[start:end]))
        done = end
    return "".join(parts) + text[done:], count


@lru_cache(maxsize=1)
def _remembered(key: str, back: bool):
    return lru_cache(maxsize=20_000)(lambda kind, value: pseudonym(kind, value, key, back))


def pseudonymize(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with personal values in the text replaced and ``n_replaced`` counting them.

    Null and empty texts stay as they are, with 0 replaced.  A column named
    ``n_replaced`` is replaced.  Values that fail their checks (a card number
    with a wrong check digit, the 31st of February) stay.
    """
    limit_batches(docs.sparkSession)

    @F.pandas_udf("text string, n long")
    def replaced(texts: pd.Series) -> pd.DataFrame:
        rows = [replace_personal(t, key) if t else (t, 0) for t in texts]
        return pd.DataFrame(rows, columns=["text", "n"])

    found = docs.withColumn("n_replaced", replaced(F.col(text)))
    return found.withColumns({text: F.col("n_replaced.text"), "n_replaced": F.col("n_replaced.n")})


def pseudonymized_documents(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """Every document with its personal data replaced, under ``key`` or one drawn for this run alone."""
    return pseudonymize(read_documents(spark, data_dir).select("doc_id", "text"), key or secrets.token_hex(32))


def without_personal(docs: DataFrame, key: str | None = None) -> DataFrame:
    """All documents, their texts pseudonymized and ``n_chars`` counting the new ones.

    Without a ``key`` one is drawn for this run; nobody can undo its pseudonyms.
    """
    found = pseudonymize(docs.select(F.struct("*").alias("doc"), "text"), key or secrets.token_hex(32))
    new = F.col("doc").withField("text", F.col("text")).withField("n_chars", F.length("text").cast("long"))
    return found.select(new.alias("doc")).select("doc.*")
