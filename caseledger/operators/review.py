"""Reports to look at before a month's invoices go out or tagged documents are changed."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseledger import config
from caseledger.config import Period, month_period
from caseledger.functions.text import fold
from caseledger.operators.billing import BILLABLE_USERS_SQL, billable_accounts
from caseledger.sources.sinks import job_dir, publish_table
from caseledger.sources.tables import Tables

METRICS = ("billable_gb", "published_gb", "archive_gb", "user_count", "translation_units", "page_count")
AMOUNT = "decimal(22,2)"


def previous_month(month: str) -> str:
    return (date.fromisoformat(f"{month}-01") - timedelta(days=1)).strftime("%Y-%m")


def compare_months(ledger: DataFrame, month: str, threshold: float = 0.5) -> DataFrame:
    """Each workspace's metrics in ``month`` and the month before. A change is large if it exceeds
    ``threshold`` of the previous value; a missing value counts as none."""
    both = ledger.filter(F.col("billing_month").isin(previous_month(month), month))
    value = lambda metric, of: F.max(F.when(F.col("billing_month") == of, F.col(metric))).cast(AMOUNT)
    pairs = [F.struct(F.lit(m).alias("metric"), value(m, previous_month(month)).alias("previous_value"), value(m, month).alias("current_value")) for m in METRICS]
    rows = both.groupBy("workspace_id").agg(F.array(*pairs).alias("metrics")).select("workspace_id", F.inline("metrics"))
    before, now = (F.coalesce(c, F.lit(0).cast(AMOUNT)) for c in ("previous_value", "current_value"))
    large = F.abs(now - before) > F.abs(before) * F.lit(threshold).cast("decimal(6,4)")
    return rows.select("*", (now - before).cast(AMOUNT).alias("change"), large.alias("large_change"))


def matter_totals(ledger: DataFrame, registry: DataFrame, month: str) -> DataFrame:
    """The month's usage per client and matter. Numbers that differ in case or trailing blanks are one."""
    names = ["client_number", "matter_number", "client_name", "matter_name"]
    owners = registry.groupBy("workspace_id").agg(F.min(F.struct(*names)).alias("owner")).select("workspace_id", "owner.*")
    rows = ledger.filter(F.col("billing_month") == month).join(owners, "workspace_id", "left")
    sums = [F.sum(m).cast("decimal(20,2)" if m.endswith("_gb") else "bigint").alias(m) for m in METRICS]
    grouped = rows.groupBy(fold("client_number").alias("_client"), fold("matter_number").alias("_matter"))
    return grouped.agg(*[F.min(n).alias(n) for n in names], F.count("*").alias("workspaces"), *sums).drop("_client", "_matter")


def faulty_links(links: DataFrame) -> DataFrame:
    """Objects that carry a choice more than once, or the choice 0, which means none."""
    keys = ["workspace_id", "choice_type_id", "object_id"]
    none = F.col("choice_id") == 0
    per_choice = links.groupBy(*keys, "choice_id").agg(F.count("*").alias("times"))
    found = per_choice.groupBy(*keys).agg(
        F.sum("times").alias("links"),
        F.count_if(~none).alias("choices"),
        F.sum(F.col("times") - 1).alias("repeated_links"),
        F.sum(F.when(none, F.col("times")).otherwise(0)).alias("zero_links"),
    )
    return found.filter("repeated_links > 0 or zero_links > 0")


def clean_links(links: DataFrame) -> DataFrame:
    """Each link once, without those to choice 0."""
    return links.filter(~F.col("choice_id").eqNullSafe(0)).distinct()


def unused_access(accounts: DataFrame, audit: DataFrame, period: Period) -> DataFrame:
    """Billable users none of whose accounts did anything in the workspace during ``period``, with
    the time they last did. ``accounts`` are rows of ``billable_accounts``."""
    before = F.col("ts") < F.lit(period.start).cast("timestamp_ntz")
    activity = (
        audit.filter(F.col("ts") <= F.lit(period.end).cast("timestamp_ntz"))
        .groupBy("workspace_id", "user_id")
        .agg(F.max(F.when(before, F.col("ts"))).alias("last_active"), F.bool_or(~before).alias("active"))
    )
    users = accounts.distinct().join(activity, ["workspace_id", "user_id"], "left").groupBy("workspace_id", "email", "user_name")
    found = users.agg(F.max("last_active").alias("last_active"), F.bool_or("active").alias("active"))
    return found.filter(~F.coalesce("active", F.lit(False))).drop("active")


# Jobs over the standard tables.


def unused_access_job(spark, root: str, month: str = config.DEFAULT_MONTH) -> DataFrame:
    t = Tables(spark, root)
    accounts = billable_accounts(t.workspaces, t.registry, t.user_groups, t.user_accounts)
    return unused_access(accounts, t.audit_records, month_period(month))


def billing_month_compare_job(spark, root: str, month: str = config.DEFAULT_MONTH) -> DataFrame:
    return compare_months(Tables(spark, root).ledger, month)


def matter_billing_job(spark, root: str, month: str = config.DEFAULT_MONTH) -> DataFrame:
    t = Tables(spark, root)
    return matter_totals(t.ledger, t.registry, month)


def choice_link_duplicates_job(spark, root: str, run_id: str | None = None) -> DataFrame:
    """Write the cleaned links as a new version and report what was wrong with the old ones."""
    links = Tables(spark, root).choice_links
    publish_table(clean_links(links), f"{job_dir(spark, 'choice_link_duplicates', run_id)}/choice_links")
    return faulty_links(links)


# Reference SQL (DuckDB), over views named like the tables.

UNUSED_ACCESS_SQL = f"""
WITH accounts AS ({BILLABLE_USERS_SQL.replace("SELECT email,", "SELECT user_id, email,").replace("ug.email,", "ug.user_id, ug.email,")})
SELECT u.workspace_id, u.email, u.user_name, max(a.ts) FILTER (WHERE a.ts < TIMESTAMP '2026-11-01') AS last_active
FROM accounts u LEFT JOIN audit_records a ON a.workspace_id = u.workspace_id AND a.user_id = u.user_id
GROUP BY u.workspace_id, u.email, u.user_name
HAVING count(a.ts) FILTER (WHERE a.ts >= TIMESTAMP '2026-11-01' AND a.ts < TIMESTAMP '2026-12-01') = 0
"""
