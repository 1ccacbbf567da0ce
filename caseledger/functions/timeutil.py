"""Zone-less timestamps and inclusive periods."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from caseledger.config import Period
from caseledger.functions.text import col


def ts_literal(text: str) -> Column:
    """A ``timestamp_ntz`` literal; comparisons against it stay zone-free and push down."""
    return F.lit(text).cast("timestamp_ntz")


def in_period(ts: str | Column, period: Period) -> Column:
    """Both ends inclusive."""
    return col(ts).between(ts_literal(period.start), ts_literal(period.end))


def elapsed_micros(start: str | Column, end: str | Column) -> Column:
    """Microseconds from ``start`` to ``end``, taking every day to have 24 hours, whatever the session's time zone."""
    seconds = lambda c: (F.hour(c) * 3600 + F.minute(c) * 60 + F.extract(F.lit("SECOND"), c)) * 1_000_000
    start, end = col(start), col(end)
    return F.date_diff(end, start).cast("bigint") * 86_400_000_000 + (seconds(end) - seconds(start)).cast("bigint")
