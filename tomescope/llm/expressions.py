"""Column helpers shared by the operators that stay within Spark SQL functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The white space that separates words: blank, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = r"\x20\x09-\x0D"


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text in order; a null or blank text has none."""
    parts = F.split(F.coalesce(text, F.lit("")), f"[{WHITE_SPACE}]+")
    return F.filter(parts, lambda w: w != "")


def lines(text: Column) -> Column:
    """The text cut at line feeds; a null text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def has_word(line: Column) -> Column:
    return line.rlike(f"[^{WHITE_SPACE}]")


def count_matches(text: Column, characters: str) -> Column:
    """How many characters of a text are in a regular-expression character class."""
    text = F.coalesce(text, F.lit(""))
    return (F.length(text) - F.length(F.regexp_replace(text, f"{characters}+", ""))).cast("long")
