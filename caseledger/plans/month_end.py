"""Closing a billing month: bill, stamp vanished workspaces as deleted, archive pending ones.

Each step works on what the one before left, so an archived workspace keeps the size just
billed. Everything is computed in a staging folder of the run; the outputs follow together, and
a marker after the last one tells readers that they are complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseledger import config
from caseledger.config import month_end_date, month_period
from caseledger.operators import lifecycle
from caseledger.plans import billing_run
from caseledger.sources.sinks import job_dir, mark_published, new_attempt, publish_table


def month_end_close(
    spark: SparkSession, root: str, month: str = config.DEFAULT_MONTH, end_date: str | None = None,
    run_id: str | None = None, after: str | None = None,
) -> DataFrame:
    """The month's ledger rows once the month is closed, with each workspace's registry status.
    ``after`` names the published run whose registry and ledger this one goes on with."""
    end_date = end_date or month_end_date(month)
    inputs = billing_run.tables_after(spark, root, after)
    folder = new_attempt(spark, job_dir(spark, "month_end_close", run_id))
    staging, periods = f"{folder}/staging", {month: month_period(month)}

    def staged(name: str, table: DataFrame) -> DataFrame:
        publish_table(table, f"{staging}/{name}")
        return spark.read.schema(table.schema).parquet(f"{staging}/{name}")

    registry = billing_run.publish_registry_first(spark, inputs, staging)
    storage = billing_run.publish_storage_first(spark, inputs, registry, periods, staging)
    billed = billing_run.bill_months(inputs, periods, next_registry=registry, storage=storage)
    ledger = staged("billed_ledger", billed.ledger)
    gone = lifecycle.gone_workspaces(registry.filter("deleted_on is null"), inputs.workspaces)
    pending = lifecycle.archive_pending_workspaces(registry, inputs.workspaces)
    closed = lifecycle.delete_workspaces(registry, ledger, gone, month, end_date)
    closed = lifecycle.archive_workspaces(*closed, pending, month, end_date)
    outputs = {"registry": staged("closed_registry", closed[0]), "ledger": staged("closed_ledger", closed[1])}
    outputs["linked_storage_split"] = staged("split", billed.linked_split.drop("billing_month"))
    outputs["receipt"] = staged("receipt", lifecycle.lifecycle_receipt(outputs["registry"], outputs["ledger"], gone.union(pending), month, with_sizes=True))
    for name, table in outputs.items():
        publish_table(table, f"{folder}/{name}")
    mark_published(spark, folder, f"month end {month}")
    status = billing_run.read_registry(spark, folder).select("workspace_id", F.col("status").alias("registry_status"))
    return billing_run.read_ledger(spark, folder).filter(F.col("billing_month") == month).join(status, "workspace_id")
