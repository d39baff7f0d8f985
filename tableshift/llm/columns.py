"""Small column helpers shared by the operations on texts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What separates words: the blank and the control characters from tab to carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def word_list(text: Column) -> Column:
    """The words of a text as an array; empty for a null or blank text."""
    inner = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, r"[\x20\x09-\x0D]+"))


def word_count(text: Column) -> Column:
    """The number of words of a text; 0 for a null or blank text."""
    return F.size(word_list(text)).cast("long")


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def unused(df: DataFrame, name: str) -> str:
    """``name``, or with underscores before it if ``df`` has such a column, in any letter case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
