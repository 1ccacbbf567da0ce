"""Worked examples of the reports before invoicing, and of closing a month."""

import os
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from caseledger.operators import review
from caseledger.plans import month_end
from caseledger.sources.tables import Tables


def test_large_changes_between_months(spark):
    rows = [(1, "2026-10", 10.0, None), (1, "2026-11", 15.0, 1), (2, "2026-10", 10.0, None), (2, "2026-11", 15.01, None), (3, "2026-09", 1.0, 1)]
    ledger = spark.createDataFrame(rows, "workspace_id long, billing_month string, billable_gb double, user_count long")
    for name in review.METRICS:
        if name not in ledger.columns:
            ledger = ledger.selectExpr("*", f"cast(null as bigint) as {name}")
    got = {(r.workspace_id, r.metric): (r.change, r.large_change) for r in review.compare_months(ledger, "2026-11").collect()}
    assert len(got) == 12
    assert got[1, "billable_gb"] == (5, False) and got[2, "billable_gb"] == (Decimal("5.01"), True)
    assert got[1, "user_count"] == (1, True) and got[2, "page_count"] == (0, False)


def test_faulty_links(spark):
    links = [(1, 1, c, 1) for c in (5, 5, 7)] + [(1, 1, 0, 2)] * 2 + [(1, 1, c, 3) for c in (5, 7)] + [(2, 1, 5, 1)]
    table = spark.createDataFrame(links, "workspace_id long, choice_type_id long, choice_id long, object_id long")
    got = {r.object_id: (r.links, r.choices, r.repeated_links, r.zero_links) for r in review.faulty_links(table).collect()}
    assert got == {1: (3, 2, 1, 0), 2: (2, 0, 1, 2)}
    assert review.faulty_links(review.clean_links(table)).count() == 0


def test_matter_totals_add_up(spark, odd_dir):
    ledger = Tables(spark, odd_dir).ledger.filter("billing_month = '2026-11'")
    got = review.matter_billing_job(spark, odd_dir).agg(F.sum("workspaces"), F.sum("billable_gb"), F.sum("page_count")).first()
    assert tuple(got) == tuple(ledger.agg(F.count("*"), F.sum("billable_gb"), F.sum("page_count")).first())


def test_closed_month_archives_the_size_just_billed(spark, data_dir, tmp_path):
    source = os.path.join(data_dir, "sf0.01")
    for name in ("workspace_stats", "user_groups", "user_accounts", "registry", "ledger", "docs", "audit_records", "artifacts"):
        os.symlink(os.path.join(source, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    catalog = pq.read_table(os.path.join(source, "workspaces.parquet"))
    place = catalog.schema.get_field_index("status")
    pending = pa.array(["archive pending "] * catalog.num_rows, catalog.schema.field(place).type)
    pq.write_table(catalog.set_column(place, catalog.schema.field(place), pending), tmp_path / "workspaces.parquet")

    rows = month_end.month_end_close(spark, str(tmp_path)).collect()
    ids = set(catalog.column("workspace_id").to_pylist())
    archived = [r for r in rows if r.workspace_id in ids]
    assert len(rows) == len({r.workspace_id for r in rows}) and len(archived) > 20
    assert {str(r.deleted_on) for r in archived} == {"2026-11-30 00:00:00"}
    assert {r.registry_status for r in archived} <= {"Deleted", None}  # a registry row without a status keeps none
    earlier = {r.workspace_id for r in Tables(spark, source).ledger.filter("billing_month = '2026-11' and archive_gb is not null").collect()}
    billed = [r for r in archived if r.workspace_id not in earlier]
    assert any(r.billable_gb for r in billed) and all(r.archive_gb == r.billable_gb for r in billed)
