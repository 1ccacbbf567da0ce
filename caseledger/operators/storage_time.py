"""Storage weighted by time: what a workspace held, for how long, instead of its peak."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseledger import config
from caseledger.functions.timeutil import elapsed_micros, ts_literal
from caseledger.sources.tables import Tables

GIGABYTE = 1 << 30


def storage_gb_days(stats: DataFrame, registry: DataFrame, start: str, end: str) -> DataFrame:
    """``days`` and ``gb_days`` per workspace and cold state from ``start`` up to, but not including, ``end``.

    A sample holds until the workspace's next one. Of the samples before the period only the last counts, so
    older ones are reduced to one row per workspace before anything is sorted. Nothing counts from a
    workspace's deletion on. Samples without bytes are left out, and repeated ones count once."""
    held = F.struct("ts", "billable_bytes", "cold_state")
    samples = stats.filter(F.col("billable_bytes").isNotNull() & (F.col("ts") < ts_literal(end)))
    carried = samples.filter(F.col("ts") <= ts_literal(start)).groupBy("workspace_id").agg(F.max(held).alias("held"))
    within = samples.filter(F.col("ts") > ts_literal(start)).groupBy("workspace_id", "ts").agg(F.max(held).alias("held")).drop("ts")
    following = F.lead("held.ts").over(Window.partitionBy("workspace_id").orderBy("held.ts"))
    gone = registry.groupBy("workspace_id").agg(F.min("deleted_on").alias("deleted_on"))
    held_for = (
        carried.unionByName(within)
        .withColumn("until", F.coalesce(following, ts_literal(end)))
        .join(gone, "workspace_id", "left")
        .select("workspace_id", "held.*", (elapsed_micros(F.greatest("held.ts", ts_literal(start)), F.least("until", "deleted_on")) / 86400e6).alias("days"))
        .filter("days > 0")
    )
    gb_days = F.col("billable_bytes") / F.lit(float(GIGABYTE)) * F.col("days")
    return held_for.groupBy("workspace_id", "cold_state").agg(F.sum("days").alias("days"), F.sum(gb_days).alias("gb_days"))


def storage_gb_days_job(spark, root: str, month: str = config.DEFAULT_MONTH) -> DataFrame:
    t = Tables(spark, root)
    return storage_gb_days(t.workspace_stats, t.registry, *config.month_bounds(month))


# Reference SQL (DuckDB), over views named like the tables.

STORAGE_GB_DAYS_SQL = """
WITH samples AS (
  SELECT DISTINCT workspace_id, ts, billable_bytes, cold_state FROM workspace_stats WHERE billable_bytes IS NOT NULL),
held AS (
  SELECT *, lead(ts, 1, TIMESTAMP '2026-12-01') OVER (PARTITION BY workspace_id ORDER BY ts) AS until FROM samples),
clipped AS (
  SELECT h.workspace_id, cold_state, billable_bytes,
         epoch_us(least(until, TIMESTAMP '2026-12-01', coalesce(deleted_on, TIMESTAMP '9999-01-01')))
         - epoch_us(greatest(ts, TIMESTAMP '2026-11-01')) AS us
  FROM held h LEFT JOIN registry r ON r.workspace_id = h.workspace_id)
SELECT workspace_id, cold_state, sum(us / 86400e6) AS days, sum(billable_bytes / 1073741824.0 * (us / 86400e6)) AS gb_days
FROM clipped WHERE us > 0 GROUP BY 1, 2
"""
