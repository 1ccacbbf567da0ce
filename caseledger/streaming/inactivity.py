"""Workspaces without activity, reported from the audit feed as its clock moves on.

The clock is the latest record of any workspace, so a break is noticed without a further record of its own
workspace. Time is cut into stretches as long as the shortest break. None can lie within a stretch, so the first and
last record in each tell all there is to know: late and repeated records find their place, and the state stays small
however many records there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseledger import config
from caseledger.sources.sinks import path_exists, publish_table
from caseledger.sources.tables import read_table_stream
from caseledger.streaming.feeds import BATCH, stream_dir

ACTIVITY = "workspace_id bigint, first_active timestamp_ntz, last_active timestamp_ntz"


def activity_stretches(records: DataFrame, days: int) -> DataFrame:
    """First and last record of each workspace in each stretch of ``days``."""
    stretch = F.floor(F.unix_date(F.col("ts").cast("date")) / days)
    return records.groupBy("workspace_id", stretch.alias("stretch")).agg(F.min("ts").alias("first_active"), F.max("ts").alias("last_active")).drop("stretch")


def breaks(activity: DataFrame, days: int) -> DataFrame:
    """Times of at least ``days`` without a record of the workspace; the last may still be open."""
    again = F.lead("first_active").over(Window.partitionBy("workspace_id").orderBy("first_active"))
    clock = activity.select(F.max("last_active")).scalar()
    long_enough = F.coalesce("active_again", clock) >= F.col("last_active") + F.make_dt_interval(F.lit(days))
    return activity.select("workspace_id", "last_active", again.alias("active_again")).filter(long_enough)


def inactive_workspaces_stream(
    spark: SparkSession, root: str, days: int = config.INACTIVE_DAYS, max_files_per_trigger: int | None = None
) -> DataFrame:
    """All breaks after the records that have come so far. Each micro-batch also writes to ``reports`` what it found:
    breaks that are new, and those reported earlier that no longer stand as they were (``stands`` is false).

    A batch that is run again after a stop replaces its own files, so nothing is lost or reported twice."""
    folder = stream_dir(spark, "inactive_workspaces", root, days)
    read = lambda batch_id: spark.read.schema(ACTIVITY).parquet(f"{folder}/activity/{BATCH}={batch_id}")

    def report(batch: DataFrame, batch_id: int) -> None:
        publish_table(batch, f"{folder}/activity/{BATCH}={batch_id}", mode="overwrite")
        now = breaks(read(batch_id), days)
        before = breaks(read(batch_id - 1), days) if batch_id else now.limit(0)
        changes = now.exceptAll(before).withColumn("stands", F.lit(True)).unionByName(before.exceptAll(now).withColumn("stands", F.lit(False)))
        publish_table(changes, f"{folder}/reports/{BATCH}={batch_id}", mode="overwrite")

    records = read_table_stream(spark, root, "audit_records", max_files_per_trigger)
    query = (
        activity_stretches(records, days).writeStream.outputMode("complete").foreachBatch(report)
        .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    if not path_exists(spark, f"{folder}/activity"):
        return breaks(spark.createDataFrame([], ACTIVITY), days)
    kept = spark.read.schema(f"{ACTIVITY}, {BATCH} bigint").parquet(f"{folder}/activity")
    return breaks(kept.filter(F.col(BATCH) == kept.select(F.max(BATCH)).scalar()).drop(BATCH), days)


# Reference SQL (DuckDB), over views named like the tables.

INACTIVE_WORKSPACES_SQL = """
WITH steps AS (
  SELECT workspace_id, ts AS last_active, lead(ts) OVER (PARTITION BY workspace_id ORDER BY ts) AS active_again
  FROM (SELECT DISTINCT workspace_id, ts FROM audit_records))
SELECT * FROM steps WHERE coalesce(active_again, (SELECT max(ts) FROM audit_records)) >= last_active + INTERVAL 30 DAY
"""
