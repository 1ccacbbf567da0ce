"""Business-text comparison.

Names, numbers and statuses are compared the way the platform's database compares them:
ignoring case and trailing blanks. ``fold`` gives the comparison key; the original text
is kept for output. A NULL on either side never compares equal or different.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold(c: str | Column) -> Column:
    """Comparison key: lower case without trailing blanks."""
    return F.lower(F.rtrim(col(c)))


def fold_value(value: str) -> str:
    """``fold`` of a Python literal, for parameters."""
    return value.rstrip(" ").lower()


def same_text(a: str | Column, b: str | Column) -> Column:
    """True when both are non-NULL and equal ignoring case and trailing blanks."""
    a, b = col(a), col(b)
    return a.isNotNull() & b.isNotNull() & (fold(a) == fold(b))


def text_differs(a: str | Column, b: str | Column) -> Column:
    """True when both are non-NULL and differ ignoring case and trailing blanks; never NULL."""
    a, b = col(a), col(b)
    return a.isNotNull() & b.isNotNull() & (fold(a) != fold(b))


def text_in(c: str | Column, values: Iterable[str]) -> Column:
    """True when the text equals one of ``values`` ignoring case and trailing blanks."""
    return fold(c).isin([fold_value(v) for v in values])


def has_text(c: str | Column) -> Column:
    """True when the text has a character other than a trailing blank; NULL gives false."""
    c = col(c)
    return c.isNotNull() & (F.length(F.rtrim(c)) > 0)


def blank_to_null(c: str | Column) -> Column:
    """The text, or NULL when it is NULL, empty or only blanks."""
    c = col(c)
    return F.when(has_text(c), c)


def person_name(last: str | Column, first: str | Column) -> Column:
    """``"Last, First"`` with a NULL part read as empty."""
    return F.concat(
        F.coalesce(col(last), F.lit("")), F.lit(", "), F.coalesce(col(first), F.lit(""))
    )
