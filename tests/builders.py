"""Small tables built by tests, one dict per row; missing columns are NULL."""

from __future__ import annotations

import datetime as dt

from caseledger.sources.tables import columns_of, schema_of


def table(spark, name: str, rows: list[dict]):
    cols = columns_of(name)
    unknown = {k for r in rows for k in r} - set(cols)
    assert not unknown, f"unknown columns {unknown}"
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schema_of(name))


def jan(day: int, hour: int = 0, minute: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour, minute)


def nov(day: int, hour: int = 0, minute: int = 0, second: int = 0, micro: int = 0) -> dt.datetime:
    return dt.datetime(2026, 11, day, hour, minute, second, micro)
