"""Calling a job again: new inputs give new results, unfinished runs go on, backups stay."""

import os
import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from caseledger.functions.xml import AUDIT_SCHEMA, audit_fields, parse_payload
from caseledger.operators import dates, management
from caseledger.streaming import feeds


@pytest.fixture
def tables(data_dir, tmp_path):
    """A copy of the smallest tables that a test may change."""
    root = tmp_path / "tables"
    root.mkdir()
    source = os.path.join(data_dir, "sf0.001")
    for name in ("workspaces", "workspace_stats", "user_groups", "user_accounts", "registry", "ledger", "docs", "audit_records", "artifacts", "mgmt_objects"):
        shutil.copyfile(os.path.join(source, f"{name}.parquet"), root / f"{name}.parquet")
    return str(root)


def total(ledger):
    return ledger.agg(F.sum("billable_gb")).first()[0]


def test_streams_keep_a_result_for_each_parameter(spark, tables):
    assert feeds.edited_documents_stream(spark, tables, action=4).count() > 0
    assert feeds.edited_documents_stream(spark, tables, action=-1).count() == 0
    assert feeds.imaged_pages_stream(spark, tables, app="No such app").count() == 0


def test_backup_is_never_replaced(spark, tables):
    assert dates.backup_dates_job(spark, tables, run_id="once").count() == spark.read.parquet(f"{tables}/docs.parquet").count()
    with pytest.raises(AnalysisException):
        dates.backup_dates_job(spark, tables, run_id="once")


def test_load_file_is_one_sorted_file(spark, tables):
    lines = [r.line for r in management.workspace_load_file_job(spark, tables, run_id="load").collect()]
    assert lines == sorted(lines) and lines[0].startswith("^1^|")


def test_blanks_in_audit_values_are_kept(spark):
    text = '<auditElement><field name=" A "><setChoice> 5 </setChoice></field></auditElement>'
    row = spark.createDataFrame([(text,)], "details string").select(audit_fields(parse_payload("details", AUDIT_SCHEMA))[0].alias("f")).first()
    assert (row.f["_name"], row.f["setChoice"]) == (" A ", [" 5 "])
