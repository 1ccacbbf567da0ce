"""Continuously maintained results: equal to the batch result over all rows, and a
restart after new files land counts every row exactly once."""

import os
import tempfile

from pyspark.sql import functions as F

from caseledger.operators import audit, billing
from caseledger.sources import ingest
from caseledger.sources.tables import read_table
from caseledger.streaming import feeds
from tests.oracle import assert_same, rows_of_spark


def _split_copy(spark, source_root, names, order_by, parts=2):
    """A fresh root holding ``names`` as folders; the first part of each table is written
    now, the rest is returned to be landed later."""
    root = tempfile.mkdtemp(prefix="stream-src-")
    later = {}
    for name in names:
        df = read_table(spark, source_root, name).withColumn("_part", F.abs(F.hash(*order_by)) % parts)
        first = df.filter("_part = 0").drop("_part")
        first.coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"), mode="overwrite")
        later[name] = df.filter("_part <> 0").drop("_part")
    return root, later


def _land(df, root, name):
    df.coalesce(1).write.mode("append").parquet(os.path.join(root, f"{name}.parquet"))


def test_storage_peaks_stream_matches_batch(spark, odd_dir):
    assert_same(feeds.storage_peaks_stream(spark, odd_dir), odd_dir, billing.MONTHLY_PEAKS_SQL)


def test_imaged_pages_stream_matches_batch(spark, odd_dir):
    assert_same(feeds.imaged_pages_stream(spark, odd_dir), odd_dir, billing.MONTHLY_IMAGED_PAGES_SQL)


def test_edited_documents_stream_matches_batch(spark, odd_dir):
    assert_same(feeds.edited_documents_stream(spark, odd_dir), odd_dir, audit.EDIT_DOCUMENTS_ALL_TIME_SQL)


def test_streams_resume_after_new_files(spark, sf001):
    root, later = _split_copy(spark, sf001, ["workspace_stats", "audit_records"], ["ts", "workspace_id"])
    for name in ("workspaces", "docs"):
        read_table(spark, sf001, name).write.parquet(os.path.join(root, f"{name}.parquet"))
    first_peaks = feeds.storage_peaks_stream(spark, root).count()
    first_pages = feeds.imaged_pages_stream(spark, root).count()
    assert first_peaks > 0 and first_pages > 0
    _land(later["workspace_stats"], root, "workspace_stats")
    _land(later["audit_records"], root, "audit_records")
    # The restart picks up only the new files and merges them into the kept state.
    assert_same(feeds.storage_peaks_stream(spark, root), sf001, billing.MONTHLY_PEAKS_SQL)
    assert_same(feeds.imaged_pages_stream(spark, root), sf001, billing.MONTHLY_IMAGED_PAGES_SQL)


def test_tenant_ingest_lands_every_row_once(spark, sf001):
    root, later = _split_copy(spark, sf001, ["audit_records"], ["record_id"])
    out = tempfile.mkdtemp(prefix="landing-")
    landed = ingest.land_audit_records(spark, root, f"{out}/table", f"{out}/quarantine", f"{out}/cp")
    first = landed.count()
    _land(later["audit_records"], root, "audit_records")
    ingest.land_audit_records(spark, root, f"{out}/table", f"{out}/quarantine", f"{out}/cp")
    again = ingest.land_audit_records(spark, root, f"{out}/table", f"{out}/quarantine", f"{out}/cp")
    source = read_table(spark, sf001, "audit_records")
    assert first < again.count() == source.count()
    assert rows_of_spark(again, source.columns) == rows_of_spark(source, source.columns)
    workspace = source.first().workspace_id
    assert os.path.isdir(f"{out}/table/batch_id=0/workspace_id={workspace}")
    pruned = again.filter(F.col("workspace_id") == workspace)
    assert pruned.count() == source.filter(F.col("workspace_id") == workspace).count()


def test_tenant_ingest_quarantines_incomplete_rows(spark):
    root = tempfile.mkdtemp(prefix="ingest-src-")
    # Made-up audit rows: one complete, two lacking a required column.
    rows = [(1, 1, 1, 1, 4, "2026-11-01 00:00:00", "<auditElement />"),
            (1, 2, None, 1, 4, "2026-11-01 00:00:00", None),
            (None, 3, 1, 1, 4, None, "x")]
    df = spark.createDataFrame(rows, "workspace_id bigint, record_id bigint, artifact_id bigint, user_id bigint, "
                                     "action int, ts string, details string")
    df = df.withColumn("ts", F.col("ts").cast("timestamp_ntz"))
    df.write.parquet(os.path.join(root, "audit_records.parquet"))
    out = tempfile.mkdtemp(prefix="landing-")
    landed = ingest.land_audit_records(spark, root, f"{out}/table", f"{out}/quarantine", f"{out}/cp")
    assert [r.record_id for r in landed.collect()] == [1]
    held = {r.record_id: r.reason for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert held == {2: "artifact_id is null", 3: "workspace_id is null, ts is null"}


def test_replayed_landing_batch_replaces_its_files(spark, sf001):
    out = tempfile.mkdtemp(prefix="landing-replay-")
    batch = read_table(spark, sf001, "audit_records")
    write = ingest._batch_writer(f"{out}/table", f"{out}/quarantine")
    files = batch.select(F.col("_metadata.file_path").alias("path"))
    write(files, 7)
    write(files, 7)
    assert ingest.read_landed(spark, f"{out}/table").count() == batch.count()


def test_bounded_micro_batches_give_the_same_result(spark, sf001):
    root, later = _split_copy(spark, sf001, ["workspace_stats"], ["ts", "workspace_id"], parts=3)
    for _ in range(2):
        _land(later["workspace_stats"].filter(F.rand(7) < 0.5), root, "workspace_stats")
    expected = feeds.storage_peaks_stream(spark, root)
    root2 = tempfile.mkdtemp(prefix="stream-copy-")
    for f in sorted(os.listdir(os.path.join(root, "workspace_stats.parquet"))):
        if f.endswith(".parquet"):
            os.makedirs(os.path.join(root2, "workspace_stats.parquet"), exist_ok=True)
            os.link(os.path.join(root, "workspace_stats.parquet", f), os.path.join(root2, "workspace_stats.parquet", f))
    got = feeds.storage_peaks_stream(spark, root2, max_files_per_trigger=1)
    cols = ["workspace_id", "billing_month", "peak_gb"]
    assert rows_of_spark(got, cols) == rows_of_spark(expected, cols)
