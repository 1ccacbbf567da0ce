"""Physical plans: no Python in the hot path, no all-pairs joins, filters and column
pruning reach the Parquet scans."""

import contextlib
import io

import pytest

from caseledger.operators import billing, dates, registry
from caseledger.sources.tables import Tables


def plan_of(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def _scans(plan: str, table_columns: str) -> list[str]:
    """Scan sections of the formatted plan whose read schema starts like ``table_columns``."""
    sections = plan.split("\n(")
    return [s for s in sections if s.startswith(tuple("0123456789")) and "Scan parquet" in s.split("\n")[0]
            and table_columns in s]


def test_period_filter_reaches_the_statistics_scan(spark, sf001):
    plan = plan_of(billing.billable_storage_job(spark, sf001))
    scans = _scans(plan, "ReadSchema: struct<workspace_id:bigint,ts:timestamp_ntz,billable_bytes:bigint>")
    assert scans and all("GreaterThanOrEqual(ts," in s and "LessThanOrEqual(ts," in s for s in scans)


def test_audit_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_of(billing.imaged_pages_job(spark, sf001))
    audit_scans = [s for s in plan.split("\n(") if "ReadSchema: struct<workspace_id:bigint,artifact_id:bigint,action:int,ts" in s]
    assert audit_scans, plan
    assert all("details" not in s and "EqualTo(action,13)" in s for s in audit_scans)


def _exchanges(plan: str) -> list[str]:
    return [s for s in plan.split("\n(") if "Exchange" in s.split("\n")[0] and s[0].isdigit()]


def test_only_reduced_rows_meet_the_catalog(spark, sf001):
    translated = _exchanges(plan_of(billing.translation_daily_job(spark, sf001)))
    assert translated and not any("translated_text" in s or "created_on" in s for s in translated)
    for job in (billing.storage_peaks_job, billing.billable_storage_job, billing.linked_storage_split_job):
        exchanges = _exchanges(plan_of(job(spark, sf001)))
        assert exchanges and not any(" ts#" in s or "[ts#" in s for s in exchanges)


def test_date_fill_reads_the_documents_once(spark, sf001):
    plan = plan_of(dates.with_filled_dates(Tables(spark, sf001).docs)).split("\n\n(1)")[0]
    assert plan.count("Scan parquet") == 1 and "Join" not in plan
