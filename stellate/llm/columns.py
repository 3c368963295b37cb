"""Column expressions shared by the text operators: words, sizes and repeatable random numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word is a run of characters other than blank, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"


def text_of(text: str | Column) -> Column:
    """The text, a null one as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def words(text: str | Column) -> Column:
    """The words of a text as an array."""
    return F.array_remove(F.split(text_of(text), SPACES), "")


def word_count(text: str | Column) -> Column:
    return F.regexp_count(text_of(text), F.lit(WORD)).cast("long")


def uniform(*of: str | Column, seed: int = 0) -> Column:
    """A number in [0, 1) that depends on the values of ``of`` and the seed alone, so that reruns agree."""
    return F.shiftrightunsigned(F.xxhash64(*of, F.lit(seed)), 11) / F.lit(float(1 << 53))


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` without the columns that the operator is about to add."""
    return df.drop(*[c for c in df.columns if c.lower() in {n.lower() for n in names}])
