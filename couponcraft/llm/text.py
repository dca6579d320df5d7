"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Words are runs of anything but the space and the control characters 9 to 13.
WORD_BREAK = "[ \\x09-\\x0D]+"
BREAK_CHARS = " \t\n\x0b\f\r"
LAST_ID = 2**63 - 1


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for a null or blank text."""
    trimmed = F.btrim(text, F.lit(BREAK_CHARS))
    none = F.array().cast(T.ArrayType(T.StringType()))
    return F.when(F.coalesce(F.length(trimmed), F.lit(0)) == 0, none).otherwise(F.split(trimmed, WORD_BREAK))


def word_count(text: Column) -> Column:
    """The number of words of a text, as a long; 0 for a null text."""
    return F.size(words(text)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it several times in ``body``.

    Array functions with lambdas evaluate each mention of an expression anew,
    for every element; a one-element array binds it to a variable instead.
    """
    return F.transform(F.array(value), body)[0]


def indexes(count: Column) -> Column:
    """The array 0, 1, ..., count - 1; empty for a count of 0 or less."""
    none = F.array().cast(T.ArrayType(T.IntegerType()))
    return F.when(count > 0, F.sequence(F.lit(0), (count - 1).cast("int"))).otherwise(none)
