"""Rows that differ between two copies of a table, found through checksums in levels.

Both tables are reduced to a checksum per range of hashed keys, then per key; only where a
range's checksums differ are its keys compared, and only where a key's differ are its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Ranges of keys whose checksums are compared first.
RANGES = 1 << 16


def _checksums(df: DataFrame, columns: Sequence[str]) -> tuple[Column, Column]:
    """Two hashes of each row. NULLs, which a hash would skip, count as values of their own."""
    marked = [c for name in columns for c in (F.col(name), F.col(name).isNull())]
    return F.xxhash64(F.lit(1), *marked), F.xxhash64(F.lit(2), *reversed(marked))


def table_differences(source: DataFrame, landed: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keys whose rows, with all columns and repeats, aren't the same in both tables, with the number of rows on each
    side. ``difference`` is ``missing`` (nothing landed), ``extra`` (nothing in the source), ``repeated`` (the same
    distinct rows, but not equally often) or ``changed``. NULL equals NULL. Both tables need the same columns."""
    columns = sorted(source.columns)
    if columns != sorted(landed.columns):
        raise ValueError(f"the tables have different columns: {sorted(set(columns) ^ set(landed.columns))}")
    place = F.pmod(F.xxhash64(*key), F.lit(RANGES)).alias("_range")

    def hashed(df: DataFrame, sign: int) -> DataFrame:
        one, two = _checksums(df, columns)
        return df.select(*key, place, one.alias("_one"), two.alias("_two"), F.lit(sign).alias("_side"))

    both = hashed(source, 1).unionByName(hashed(landed, -1))
    # Added up with opposite signs, equal rows cancel out. Decimals can't overflow.
    balance = [F.sum(F.col(c).cast("decimal(20,0)") * F.col("_side")).alias(c) for c in ("_one", "_two")]
    unequal = (F.col("_one") != 0) | (F.col("_two") != 0)
    ranges = both.groupBy("_range").agg(*balance).filter(unequal).select("_range")
    suspects = both.join(F.broadcast(ranges), "_range", "left_semi")  # RANGES rows at most

    rows = suspects.groupBy(*key, "_one", "_two").agg(
        F.count_if(F.col("_side") == 1).alias("source_rows"), F.count_if(F.col("_side") == -1).alias("landed_rows"))
    keys = rows.groupBy(*key).agg(
        F.sum("source_rows").alias("source_rows"), F.sum("landed_rows").alias("landed_rows"),
        F.bool_or(F.col("source_rows") != F.col("landed_rows")).alias("differs"),
        F.bool_and((F.col("source_rows") > 0) & (F.col("landed_rows") > 0)).alias("same_rows"))
    difference = (
        F.when(F.col("landed_rows") == 0, "missing").when(F.col("source_rows") == 0, "extra").when(F.col("same_rows"), "repeated").otherwise("changed")
    )
    return keys.filter("differs").select(*key, difference.alias("difference"), "source_rows", "landed_rows")
