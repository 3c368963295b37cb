"""Scalar column helpers.

Each helper returns a Column built only from ``pyspark.sql.functions``, so the
expressions run inside whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DOTTED_DATE = r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_key(c) -> Column:
    """Comparison form of codes and names: lower case, trailing blanks removed.

    This is how a case-insensitive collation that ignores trailing blanks
    compares strings; leading blanks still count.
    """
    return F.lower(F.rtrim(_col(c)))


def upper_rtrim(c) -> Column:
    """IBAN comparison form: upper case, trailing blanks removed."""
    return F.upper(F.rtrim(_col(c)))


def code_points(c) -> Column:
    """Length in Unicode code points (Spark counts characters, not bytes)."""
    return F.char_length(_col(c))


def date_key(c) -> Column:
    """yyyymmdd integer of the date of a date or timestamp column."""
    d = F.to_date(_col(c))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def money(c) -> Column:
    """A double rounded half up to four decimals, as decimal(19,4)."""
    return F.round(_col(c), 4).cast("decimal(19,4)")


def parse_dotted_date(c) -> Column:
    """Parse ``dd.MM.yyyy``; anything else, or a day that does not exist, gives NULL.

    The shape is checked first, then the parsed day must print back to the same
    text, which rejects days such as 31.02 that a lenient parser would roll over.
    """
    s = _col(c)
    parsed = F.try_to_date(s, "dd.MM.yyyy")
    ok = s.rlike(DOTTED_DATE) & (F.date_format(parsed, "dd.MM.yyyy") == s)
    return F.when(ok, parsed)


def concat_text(*parts) -> Column:
    """Concatenate values as text with NULL read as empty, as a SQL ``CONCAT`` that skips NULLs does."""
    return F.concat_ws("", *[_col(p).cast("string") if not isinstance(p, str) else F.col(p).cast("string") for p in parts])
