"""Bates ranges of a workspace's documents against each other: overlaps and missing numbers.

Ranges are compared by counting, never in pairs: a range overlaps all those that began by its last
number, less those that had ended before its first. The counts run along the numbers, which are
cut into stretches so that no workspace is counted through in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseledger.operators.page_check import bates_prefix, bates_value
from caseledger.sources.tables import Tables

#: Numbers in a stretch, and so the most rows that one window holds.
STRETCH = 1 << 16


def _counted_numbers(ranges: DataFrame) -> DataFrame:
    """For each number that begins or ends a range: ``begun`` ranges up to it, and ``ended`` ranges and the highest
    number ``held`` by those that began before it."""
    series, none = ["workspace_id", "prefix"], F.lit(0).cast("long")
    begins = ranges.groupBy(*series, F.col("first").alias("number")).agg(F.count("*").alias("begins"), none.alias("ends"), F.max("last").alias("reach"))
    ends = ranges.groupBy(*series, F.col("last").alias("number")).agg(none.alias("begins"), F.count("*").alias("ends"), F.lit(None).cast("long").alias("reach"))
    totals = lambda: [F.sum("begins").alias("begins"), F.sum("ends").alias("ends"), F.max("reach").alias("reach")]
    numbers = begins.unionByName(ends).groupBy(*series, "number").agg(*totals()).withColumn("stretch", F.floor(F.col("number") / STRETCH))

    before = Window.partitionBy(*series).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = numbers.groupBy(*series, "stretch").agg(*totals()).select(
        *series, "stretch", F.sum("begins").over(before).alias("begun_before"), F.sum("ends").over(before).alias("ended_before"), F.max("reach").over(before).alias("held_before")
    )
    inside = Window.partitionBy(*series, "stretch").orderBy("number")
    up_to, below = inside.rowsBetween(Window.unboundedPreceding, 0), inside.rowsBetween(Window.unboundedPreceding, -1)
    own = numbers.select(*series, "stretch", "number", F.sum("begins").over(up_to).alias("begins"), F.sum("ends").over(below).alias("ends"), F.max("reach").over(below).alias("reach"))
    plus = lambda a, b: F.coalesce(a, none) + F.coalesce(b, none)
    return own.join(stretches, [*series, "stretch"]).select(
        *series, "number", plus("begins", "begun_before").alias("begun"), plus("ends", "ended_before").alias("ended"), F.greatest("reach", "held_before").alias("held")
    )


def bates_overlaps(docs: DataFrame) -> DataFrame:
    """Every document with a begin Bates: ``overlaps``, the others that share a number with it, and ``gap_before``,
    the numbers directly before it that no document holds. Both are NULL without a range; ``gap_before`` is 0 where
    nothing lower is held. Prefixes compare ignoring case, numbers without leading zeros."""
    series = ["workspace_id", "prefix"]
    first, last = bates_value("begin_bates"), bates_value("end_bates")
    has_range = (bates_prefix("begin_bates") == bates_prefix("end_bates")) & (first <= last)
    produced = docs.filter(F.col("begin_bates").isNotNull()).select(
        "workspace_id", "artifact_id", "begin_bates", "end_bates", F.coalesce(has_range, F.lit(False)).alias("has_range"),
        bates_prefix("begin_bates").alias("prefix"), first.alias("first"), last.alias("last"),
    )
    ranges, others = produced.filter("has_range"), produced.filter("not has_range")
    numbers = _counted_numbers(ranges)
    at_first = numbers.select(*series, F.col("number").alias("first"), "ended", "held")
    at_last = numbers.select(*series, F.col("number").alias("last"), "begun")
    gap = F.when(F.col("held").isNull(), 0).otherwise(F.greatest(F.col("first") - 1 - F.col("held"), F.lit(0)))
    shown = ["workspace_id", "artifact_id", "begin_bates", "end_bates"]
    none = F.lit(None).cast("long")
    return ranges.join(at_first, [*series, "first"]).join(at_last, [*series, "last"]).select(
        *shown, (F.col("begun") - F.col("ended") - 1).alias("overlaps"), gap.cast("long").alias("gap_before")
    ).unionByName(others.select(*shown, none.alias("overlaps"), none.alias("gap_before")))


def bates_overlaps_job(spark, root: str) -> DataFrame:
    return bates_overlaps(Tables(spark, root).docs)


# Reference SQL (DuckDB), over views named like the tables.

BATES_OVERLAPS_SQL = """
WITH ends AS (
  SELECT workspace_id, artifact_id, begin_bates, end_bates,
         lower(regexp_extract(rtrim(begin_bates), '^(.*?)([0-9]{1,18})$', 1)) AS prefix,
         lower(regexp_extract(rtrim(end_bates), '^(.*?)([0-9]{1,18})$', 1)) AS end_prefix,
         TRY_CAST(regexp_extract(rtrim(begin_bates), '^(.*?)([0-9]{1,18})$', 2) AS BIGINT) AS lo,
         TRY_CAST(regexp_extract(rtrim(end_bates), '^(.*?)([0-9]{1,18})$', 2) AS BIGINT) AS hi
  FROM docs WHERE begin_bates IS NOT NULL),
ranges AS (SELECT row_number() OVER () AS id, * FROM ends WHERE prefix = end_prefix AND lo <= hi),
compared AS (
  SELECT a.id, count(CASE WHEN b.id <> a.id AND b.lo <= a.hi AND b.hi >= a.lo THEN 1 END) AS "overlaps",
         max(CASE WHEN b.lo < a.lo THEN least(b.hi, a.lo - 1) END) AS held
  FROM ranges a JOIN ranges b USING (workspace_id, prefix) GROUP BY a.id)
SELECT workspace_id, artifact_id, begin_bates, end_bates, "overlaps", coalesce(lo - 1 - held, 0) AS gap_before
FROM ranges JOIN compared USING (id)
UNION ALL
SELECT workspace_id, artifact_id, begin_bates, end_bates, NULL, NULL FROM ends
WHERE (prefix = end_prefix AND lo <= hi) IS NOT TRUE
"""
