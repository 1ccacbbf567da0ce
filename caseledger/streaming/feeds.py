"""Continuously maintained metering and audit results over growing tables.

Each job reads its table as a file stream, keeps its running aggregate in Spark's state
store, and records progress in a checkpoint in the shared folder, so a restart after a
stop resumes from the last committed micro-batch and neither loses nor double counts
rows. Late rows are never dropped: no watermark is set, because a late sample or event
still changes its month's result.

Output is an append-only changelog: every micro-batch writes the groups it changed,
tagged with its batch id, to its own folder (rewritten whole if the batch is replayed,
so a replay is idempotent). The current result is the latest row per group. This keeps
each batch's write proportional to what changed instead of rewriting the whole result.

Deduplication state grows with the number of distinct keys; at scale, configure the
RocksDB state store provider for these queries.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseledger import config
from caseledger.functions.measures import gigabytes
from caseledger.functions.xml import mentioned_field_ids
from caseledger.operators.billing import app_workspaces
from caseledger.sources.sinks import path_exists, shared_dir
from caseledger.sources.tables import Tables, read_table_stream

BATCH = "batch_id"

# Version of the stream jobs' state and changelog layout; a change of either starts a
# new checkpoint instead of resuming one it cannot read.
STATE_VERSION = "2"


def stream_dir(spark: SparkSession, job: str, root: str, *parameters: object) -> str:
    """Stable folder of a stream job over ``root`` with these parameters: its checkpoint and
    changelog live here, so another parameter never continues a result that isn't its own."""
    digest = hashlib.sha1("|".join([root, *map(repr, parameters)]).encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/caseledger/streams/{job}/v{STATE_VERSION}/{digest}"


def _changelog_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH, F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            f"{path}/{BATCH}={batch_id}"
        )

    return write


def run_to_completion(aggregated: DataFrame, folder: str, name: str) -> None:
    """Process everything available now, then stop; progress stays in the checkpoint."""
    query = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(_changelog_writer(f"{folder}/changelog"))
        .option("checkpointLocation", f"{folder}/checkpoint")
        .queryName(f"{name}_{abs(hash(folder)) % 10**8}")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def latest(spark: SparkSession, folder: str, keys: Sequence[str], values: Sequence[str], schema: str) -> DataFrame:
    """Current result: each group's values from the newest batch that changed it; empty before the first."""
    if not path_exists(spark, f"{folder}/changelog"):
        return spark.createDataFrame([], schema)
    log = spark.read.schema(f"{schema}, {BATCH} bigint").parquet(f"{folder}/changelog")
    newest = F.max_by(F.struct(*values), F.col(BATCH))
    return log.groupBy(*keys).agg(newest.alias("_v")).select(*keys, *[F.col("_v")[v].alias(v) for v in values])


def storage_peaks_stream(
    spark: SparkSession, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Monthly peak billable storage per workspace, maintained from the statistics feed.

    ``max_files_per_trigger`` bounds each micro-batch, so a first run over a long history
    works through it in several committed batches."""
    folder = stream_dir(spark, "storage_peaks", root)
    stats = read_table_stream(spark, root, "workspace_stats", max_files_per_trigger)
    peaks = stats.groupBy(
        "workspace_id", F.date_format("ts", "yyyy-MM").alias("billing_month")
    ).agg(F.max("billable_bytes").alias("peak_bytes"))
    run_to_completion(peaks, folder, "storage_peaks")
    current = latest(
        spark, folder, ["workspace_id", "billing_month"], ["peak_bytes"],
        "workspace_id bigint, billing_month string, peak_bytes bigint",
    )
    return current.select("workspace_id", "billing_month", gigabytes("peak_bytes").alias("peak_gb"))


def imaged_pages_stream(
    spark: SparkSession,
    root: str,
    app: str = config.PROCESSING_APP,
    action: int = config.IMAGING_ACTION,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Imaged pages per workspace and month, maintained from the audit feed.

    Events are deduplicated per ``(workspace, month, document)`` in state, then joined to
    the static documents of qualifying workspaces, so each document counts once a month.
    """
    folder = stream_dir(spark, "imaged_pages", root, app, action)
    t = Tables(spark, root)
    counted_docs = (
        t.docs.filter(F.col("image_count").isNotNull() & F.col("processing_file_id").isNotNull())
        .join(app_workspaces(t.workspaces, [app]).select("workspace_id"), "workspace_id", "left_semi")
        .select("workspace_id", "artifact_id", "image_count")
    )
    events = (
        read_table_stream(spark, root, "audit_records", max_files_per_trigger)
        .filter(F.col("action") == action)
        .select("workspace_id", "artifact_id", F.date_format("ts", "yyyy-MM").alias("billing_month"))
        .dropDuplicates(["workspace_id", "billing_month", "artifact_id"])
    )
    pages = (
        events.join(counted_docs, ["workspace_id", "artifact_id"])
        .groupBy("workspace_id", "billing_month")
        .agg(F.sum("image_count").cast("bigint").alias("page_count"))
    )
    run_to_completion(pages, folder, "imaged_pages")
    return latest(
        spark, folder, ["workspace_id", "billing_month"], ["page_count"],
        "workspace_id bigint, billing_month string, page_count bigint",
    ).filter(F.col("page_count").isNotNull())


def edited_documents_stream(
    spark: SparkSession,
    root: str,
    action: int = config.FIELD_EDIT_ACTION,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Distinct edited documents per workspace, user, field and timestamp, from the audit feed."""
    folder = stream_dir(spark, "edited_documents", root, action)
    keys = ["workspace_id", "user_id", "field_id", "ts"]
    mentions = (
        read_table_stream(spark, root, "audit_records", max_files_per_trigger)
        .filter(F.col("action") == action)
        .select(
            "workspace_id",
            "user_id",
            "ts",
            "artifact_id",
            F.explode(mentioned_field_ids("details")).alias("field_id"),
        )
        .filter(F.col("field_id").isNotNull())
        .dropDuplicates([*keys, "artifact_id"])
    )
    counts = mentions.groupBy(*keys).agg(F.count(F.lit(1)).alias("documents"))
    run_to_completion(counts, folder, "edited_documents")
    return latest(
        spark, folder, keys, ["documents"],
        "workspace_id bigint, user_id bigint, field_id bigint, ts timestamp_ntz, documents bigint",
    )
