"""Users who came back or stayed away, from one small summary per workspace and month.

A summary is a theta sketch of the month's active users. Sketches can be united, intersected and
subtracted, so any choice of months is answered from the summaries, without the audit records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseledger.sources.sinks import job_dir, publish_table
from caseledger.sources.tables import Tables

#: Binary logarithm of a sketch's entries: up to so many users are counted exactly, more within about 1 %.
ENTRIES = 14


def monthly_users(audit: DataFrame) -> DataFrame:
    """``workspace_id``, ``month`` and ``users``, a sketch of the users with any record in that month."""
    active = audit.groupBy("workspace_id", F.date_format("ts", "yyyy-MM").alias("month"), "user_id").agg(F.lit(1))
    return active.groupBy("workspace_id", "month").agg(F.theta_sketch_agg("user_id", ENTRIES).alias("users"))


def returning_users(summaries: DataFrame, before: list[str], between: list[str], after: list[str]) -> DataFrame:
    """Estimates per workspace: ``approx_users`` active in any of these months, ``approx_returning`` active before and
    after but not between, ``approx_lapsed`` active before only."""

    def active(months: list[str]) -> Column:
        return F.theta_union_agg(F.when(F.col("month").isin(months), F.col("users")), ENTRIES)

    count = F.theta_sketch_estimate
    sets = summaries.filter(F.col("month").isin([*before, *between, *after])).groupBy("workspace_id").agg(
        active([*before, *between, *after]).alias("any"), active(before).alias("before"), active(between).alias("between"), active(after).alias("after"))
    away = F.theta_difference("before", "between")
    return sets.select(
        "workspace_id", count("any").cast("double").alias("approx_users"),
        count(F.theta_intersection(away, "after")).cast("double").alias("approx_returning"),
        count(F.theta_difference(away, "after")).cast("double").alias("approx_lapsed"),
    )


def returning_users_job(
    spark: SparkSession, root: str, before: tuple = ("2026-10",), between: tuple = ("2026-11",), after: tuple = ("2026-12",), run_id: str | None = None
) -> DataFrame:
    """Write the summaries of all months, and answer from them."""
    folder = job_dir(spark, "returning_users", run_id)
    publish_table(monthly_users(Tables(spark, root).audit_records), f"{folder}/monthly_users")
    return returning_users(spark.read.parquet(f"{folder}/monthly_users"), list(before), list(between), list(after))
