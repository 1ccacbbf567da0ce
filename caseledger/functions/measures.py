"""Billing units: gigabytes and translation units, in exact integer arithmetic."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from caseledger.functions.text import col

_GB_SHIFT = 30  # 1 GB = 2^30 bytes
_LOW_MASK = (1 << _GB_SHIFT) - 1
_HALF_HUNDREDTH = 1 << (_GB_SHIFT - 1)

# Characters per translation unit, and the rounding slack of ceil(round(n / 25000, 2)):
# the rounded quotient passes the next integer once the remainder reaches 125.
UNIT_CHARS = 25000
UNIT_SLACK = UNIT_CHARS - 125


def gigabytes(bytes_col: str | Column) -> Column:
    """``bytes / 2^30`` rounded half up to ``decimal(10,2)``; NULL stays NULL.

    Computed as whole hundredths with shifts, so nothing is lost to decimal division and
    the intermediate values cannot overflow a ``bigint``.
    """
    b = col(bytes_col).cast("bigint")
    whole = F.shiftright(b, _GB_SHIFT)
    rest = b.bitwiseAND(F.lit(_LOW_MASK))
    hundredths = whole * 100 + F.shiftright(rest * 100 + _HALF_HUNDREDTH, _GB_SHIFT)
    return (hundredths.cast("decimal(20,0)") * F.lit(Decimal("0.01"))).cast("decimal(10,2)")


def utf16_length(text: str | Column) -> Column:
    """Length in UTF-16 code units, the unit the platform's text length counts."""
    return F.shiftright(F.octet_length(F.encode(col(text), "UTF-16LE")), 1)


def translation_units(text: str | Column) -> Column:
    """Billed units of one translated document: ``ceil(round(n / 25000, 2))``, at least 1.

    ``n`` is the UTF-16 length without trailing spaces. NULL text gives NULL.
    """
    t = col(text)
    n = utf16_length(F.rtrim(t)).cast("bigint")
    units = F.greatest(F.lit(1).cast("bigint"), F.floor((n + UNIT_SLACK) / F.lit(UNIT_CHARS)))
    return F.when(t.isNotNull(), units.cast("bigint"))
