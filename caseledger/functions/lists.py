"""Delimited lists built inside an aggregation."""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from caseledger.functions.text import col


# Characters escaped in list items by the legacy list format, and their entities.
_XML_ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ("\r", "&#x0D;"))


def xml_escaped(c: Column) -> Column:
    for char, entity in _XML_ESCAPES:
        c = F.replace(c, F.lit(char), F.lit(entity))
    return c


def sorted_join(
    value: str | Column, sep: str, window: WindowSpec | None = None, legacy: bool = False
) -> Column:
    """Aggregate: the group's non-NULL values sorted ignoring case, ties by exact text,
    joined with ``sep``. Repeated values stay. NULL when the group has no value.

    With ``window`` the same list is computed over the window's partition and attached
    to every row of it. ``legacy`` reproduces lists built by XML path concatenation:
    items are XML-escaped and only the first character of the leading separator is
    removed, so a ``"; "`` list starts with a blank.

    The list lives in one task per group, so use it only on groups with a natural bound
    (one family, one document, one workspace's users).
    """
    v = col(value)
    item = xml_escaped(v) if legacy else v
    items = F.collect_list(F.when(v.isNotNull(), F.struct(F.lower(v).alias("k"), item.alias("v"))))
    if window is not None:
        items = items.over(window)
    ordered = F.transform(F.array_sort(items), lambda s: s["v"])
    joined = F.array_join(ordered, sep)
    if legacy:
        joined = F.substring(F.concat(F.lit(sep), joined), 2, 2**31 - 1)
    return F.when(F.size(items) > 0, joined)
