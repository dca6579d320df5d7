"""Coupon terms as Column expressions.

A terms text is either a direct rate such as ``'0.9'`` (pay 90 %) or a spend
threshold ``'a:b'`` (spend ``a``, save ``b``). Texts are trimmed first; an
empty text or ``'null'`` in any letter case counts as missing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'a:b' with two integers.
PAIR_PATTERN = r"^([+-]?[0-9]+):([+-]?[0-9]+)$"
# A plain decimal number such as '0.9', '1', '.5' or '1.'.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"
# White space at either end of a text.
EDGE_SPACE_PATTERN = r"^\s+|\s+$"


def trim_blanks(c: Column) -> Column:
    """Remove white space at both ends of a text."""
    return F.regexp_replace(c, EDGE_SPACE_PATTERN, "")


def normalise_terms(c: Column) -> Column:
    """Trimmed terms text; empty or ``'null'`` in any case becomes NULL."""
    t = trim_blanks(c)
    return F.when((t == "") | (F.lower(t) == "null"), F.lit(None).cast("string")).otherwise(t)


def threshold_of(t: Column) -> Column:
    """Spend threshold ``a`` of an ``'a:b'`` text, else NULL."""
    return F.when(t.rlike(PAIR_PATTERN), F.regexp_extract(t, PAIR_PATTERN, 1).try_cast("int"))


def off_of(t: Column) -> Column:
    """Amount off ``b`` of an ``'a:b'`` text, else NULL."""
    return F.when(t.rlike(PAIR_PATTERN), F.regexp_extract(t, PAIR_PATTERN, 2).try_cast("int"))


def decimal_of(t: Column) -> Column:
    """The text read as a decimal number, NULL when it is not one."""
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def rate_of(t: Column) -> Column:
    """Share of the price paid: ``1 - b/a`` for ``'a:b'`` (NULL when ``a`` is 0),
    else the decimal value. Malformed texts give NULL."""
    a = threshold_of(t).cast("double")
    b = off_of(t).cast("double")
    return F.when(t.contains(":"), F.lit(1.0) - F.try_divide(b, a)).otherwise(decimal_of(t))


def is_threshold_of(t: Column) -> Column:
    """1 when the text contains ``':'``, else 0 (also for NULL)."""
    return F.coalesce(t.contains(":").cast("int"), F.lit(0))


def valid_terms(t: Column) -> Column:
    """True for a decimal in (0, 1] or ``'a:b'`` with integers ``a > b > 0``."""
    a = threshold_of(t)
    b = off_of(t)
    r = decimal_of(t)
    pair_ok = F.coalesce((a > b) & (b > 0), F.lit(False))
    rate_ok = F.coalesce((r > 0) & (r <= 1), F.lit(False))
    return pair_ok | rate_ok


def parsed_terms(c: Column) -> list[Column]:
    """The four parsed fields of a raw terms column, named as in feature tables."""
    t = normalise_terms(c)
    return [
        rate_of(t).alias("rate"),
        threshold_of(t).alias("threshold"),
        off_of(t).alias("off"),
        is_threshold_of(t).alias("is_threshold"),
    ]
