"""Working sessions from the audit history: stretches of activity without a long break."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseledger.functions.timeutil import elapsed_micros
from caseledger.sources.tables import Tables


def review_sessions(audit: DataFrame, docs: DataFrame) -> DataFrame:
    """Per user and workspace, each longest series of records of which none comes more than 30 minutes after
    the one before, with its length, records and documents.

    Records of the same half hour always belong together. They are summed up first, so sessions are found among
    48 rows a day at most, however busy a user is."""
    user, half_hour = ["workspace_id", "user_id"], ["day", "half"]
    touched = (
        audit.groupBy(*user, F.to_date("ts").alias("day"), (F.hour("ts") * 2 + F.floor(F.minute("ts") / 30)).cast("int").alias("half"), "artifact_id")
        .agg(F.min("ts").alias("first"), F.max("ts").alias("last"), F.countDistinct("record_id").alias("records"))
    )
    active = touched.groupBy(*user, *half_hour).agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy(*user).orderBy(*half_hour)
    breaks = F.coalesce(F.col("first") > F.lag("last").over(in_order) + F.expr("interval 30 minutes"), F.lit(True))
    numbered = active.withColumn("starts", breaks.cast("int")).select(*user, *half_hour, F.sum("starts").over(in_order).alias("session"))
    is_document = docs.select("workspace_id", "artifact_id", F.col("artifact_id").alias("document_id")).distinct()
    return (
        touched.join(is_document, ["workspace_id", "artifact_id"], "left")
        .join(numbered, [*user, *half_hour])
        .groupBy(*user, "session")
        .agg(F.min("first").alias("started_at"), F.max("last").alias("ended_at"), F.sum("records").alias("records"), F.countDistinct("document_id").alias("documents"))
        .select(*user, "started_at", "ended_at", (elapsed_micros("started_at", "ended_at") / 60e6).alias("minutes"), "records", "documents")
    )


def review_sessions_job(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return review_sessions(t.audit_records, t.docs)


# Reference SQL (DuckDB), over views named like the tables.

REVIEW_SESSIONS_SQL = """
WITH marked AS (
  SELECT workspace_id, user_id, record_id, artifact_id, ts,
         CASE WHEN ts <= lag(ts) OVER w + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
  FROM audit_records WINDOW w AS (PARTITION BY workspace_id, user_id ORDER BY ts)),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY workspace_id, user_id ORDER BY ts) AS session FROM marked)
SELECT n.workspace_id, user_id, min(ts) AS started_at, max(ts) AS ended_at,
       (epoch_us(max(ts)) - epoch_us(min(ts))) / 60e6 AS minutes,
       count(DISTINCT record_id) AS records, count(DISTINCT d.artifact_id) AS documents
FROM numbered n LEFT JOIN docs d ON d.workspace_id = n.workspace_id AND d.artifact_id = n.artifact_id
GROUP BY n.workspace_id, user_id, session
"""
