"""Monthly metering: storage, published data, users, translation units and imaged pages.

Every meter is one aggregation over all workspaces. Large tables (statistics, artifacts,
documents, audit records) are filtered to the period and reduced to a few rows per workspace
first. Only these rows meet the catalog or the ledger, so no raw row is shuffled by its
workspace alone, however large one workspace is.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseledger import config
from caseledger.config import Period, month_period
from caseledger.functions.lists import sorted_join
from caseledger.functions.measures import gigabytes, translation_units
from caseledger.functions.text import fold, person_name, text_in
from caseledger.functions.timeutil import in_period
from caseledger.sources.tables import Tables, columns_of

LEDGER_COLUMNS = columns_of("ledger")
LEDGER_METRICS = LEDGER_COLUMNS[2:]


def app_workspaces(workspaces: DataFrame, apps: Sequence[str] = config.METERED_APPS) -> DataFrame:
    """``(app, workspace_id, db_location)`` of workspaces with an app installed.

    ``app`` is the requested name; entries match it ignoring case and trailing blanks,
    must be installed (``true``), and the template workspace is never included.
    """
    entries = workspaces.filter(F.col("workspace_id") != config.TEMPLATE_WORKSPACE_ID).select(
        "workspace_id", "db_location", F.explode("apps").alias("entry")
    )
    installed = entries.filter(F.col("entry.installed") & text_in("entry.app", apps))
    app_name = F.lit(None).cast("string")
    for name in apps:
        app_name = F.when(fold("entry.app") == fold(F.lit(name)), F.lit(name)).otherwise(app_name)
    return installed.select(app_name.alias("app"), "workspace_id", "db_location").distinct()


def _qualifying(workspaces: DataFrame, app: str) -> DataFrame:
    return app_workspaces(workspaces, [app]).select("workspace_id")


def storage_peaks(stats: DataFrame, ledger: DataFrame, period: Period) -> DataFrame:
    """Peak ``gb(billable_bytes)`` per workspace, date key and cold state, for ledger workspaces."""
    peaks = (
        stats.filter(in_period("ts", period))
        .groupBy("workspace_id", "date_key", "cold_state")
        .agg(F.max("billable_bytes").alias("peak_bytes"))
    )
    return peaks.join(ledger.select("workspace_id"), "workspace_id", "left_semi").select(
        "workspace_id", "date_key", "cold_state", gigabytes("peak_bytes").alias("peak_gb")
    )


# Meters over labelled billing periods. ``periods`` maps a billing month label to its
# inclusive period; every meter returns one row per (workspace_id, billing_month), so a
# run over several months scans each large table once. The single-period functions below
# are these with one label.

Periods = Mapping[str, Period]


def _label(ts: str, periods: Periods) -> Column:
    """The billing month whose period holds ``ts``; NULL outside every period."""
    label = None
    for month, period in periods.items():
        cond = in_period(ts, period)
        label = F.when(cond, F.lit(month)) if label is None else label.when(cond, F.lit(month))
    return label


def _in_span(ts: str, periods: Periods) -> Column:
    """One range over all periods, so the filter reaches the Parquet scan."""
    start = min(p.start for p in periods.values())
    end = max(p.end for p in periods.values())
    return in_period(ts, Period(start, end))


def _labelled(df: DataFrame, ts: str, periods: Periods) -> DataFrame:
    return (
        df.filter(_in_span(ts, periods))
        .withColumn("billing_month", _label(ts, periods))
        .filter(F.col("billing_month").isNotNull())
    )


def storage_aggregates_by_month(stats: DataFrame, ledger: DataFrame, periods: Periods) -> DataFrame:
    """One pass over the samples of each month's ledger workspaces: the billable peak
    (month rows without an archive size, non-NULL bytes) and the repository peak, one
    small row per (workspace, month) that both the billable size and the repository
    split are read from."""
    keys = ["workspace_id", "billing_month"]
    month_rows = (
        ledger.filter(F.col("billing_month").isin(list(periods)))
        .groupBy(*keys)
        .agg(F.bool_or(F.col("archive_gb").isNull()).alias("_open"))
    )
    peaks = _labelled(stats, "ts", periods).groupBy(*keys).agg(
        F.max("billable_bytes").alias("_peak"),
        F.max(F.when(F.col("is_repository"), F.col("linked_bytes"))).alias("linked_bytes"),
        F.max(F.coalesce(F.col("is_repository"), F.lit(False))).alias("_has_repository"),
    )
    return peaks.join(month_rows, keys).select(
        *keys,
        F.when(F.col("_open"), F.col("_peak")).alias("peak_bytes"),
        (F.col("_open") & F.col("_peak").isNotNull()).alias("_has_billable"),
        "linked_bytes",
        "_has_repository",
    )


def billable_from_aggregates(aggregates: DataFrame) -> DataFrame:
    peaks = aggregates.filter(F.col("_has_billable"))
    return peaks.select("workspace_id", "billing_month", gigabytes("peak_bytes").alias("billable_gb"))


def billable_storage_by_month(stats: DataFrame, ledger: DataFrame, periods: Periods) -> DataFrame:
    """Each month's ``billable_gb``: the period's peak, for that month's ledger rows
    without an archive size."""
    return billable_from_aggregates(storage_aggregates_by_month(stats, ledger, periods))


def published_size_by_month(
    artifacts: DataFrame, workspaces: DataFrame, periods: Periods, app: str = config.PROCESSING_APP
) -> DataFrame:
    """``gb(sum(published_bytes))`` of data sources created in each period: sum, then round."""
    sources = _labelled(
        artifacts.filter(F.col("artifact_type") == "ProcessingDataSource"), "created_on", periods
    )
    sums = (
        sources.groupBy("workspace_id", "billing_month")
        .agg(F.sum("published_bytes").alias("bytes"))
        .filter(F.col("bytes").isNotNull())
        .join(_qualifying(workspaces, app), "workspace_id", "left_semi")
    )
    return sums.select("workspace_id", "billing_month", gigabytes("bytes").alias("published_gb"))


def translation_daily_by_month(
    artifacts: DataFrame, workspaces: DataFrame, periods: Periods, app: str = config.TRANSLATION_APP
) -> DataFrame:
    """Translated documents and units per workspace, month and creation day (``MM/dd/yyyy``).

    Units are computed per document before the aggregation, so the long texts never
    leave the scan.
    """
    docs = _labelled(
        artifacts.filter(F.col("artifact_type") == "TranslatedDocument"), "created_on", periods
    )
    per_doc = docs.select(
        "workspace_id",
        "billing_month",
        F.date_format("created_on", "MM/dd/yyyy").alias("day"),
        translation_units("translated_text").alias("units"),
    )
    daily = per_doc.groupBy("workspace_id", "billing_month", "day").agg(
        F.count(F.lit(1)).alias("document_count"), F.sum("units").alias("units")
    )
    return daily.join(_qualifying(workspaces, app), "workspace_id", "left_semi")


def translation_units_by_month(daily: DataFrame) -> DataFrame:
    """Units per workspace and month over the month's days."""
    return daily.groupBy("workspace_id", "billing_month").agg(
        F.sum("units").alias("translation_units")
    )


def imaged_pages_by_month(
    docs: DataFrame,
    audit: DataFrame,
    workspaces: DataFrame,
    periods: Periods,
    app: str = config.PROCESSING_APP,
    action: int = config.IMAGING_ACTION,
) -> DataFrame:
    """Sum of current ``image_count`` of processed documents imaged in each period.

    Imaging events are reduced to distinct ``(workspace_id, month, artifact_id)``
    map-side, so a document imaged many times counts once a month and the audit table is
    never shuffled whole; the join to documents is on both ids, so a hot workspace is
    spread over many tasks.
    """
    imaged = (
        _labelled(audit.filter(F.col("action") == action), "ts", periods)
        .select("workspace_id", "artifact_id", "billing_month")
        .distinct()
    )
    counted = (
        docs.filter(F.col("image_count").isNotNull() & F.col("processing_file_id").isNotNull())
        .select("workspace_id", "artifact_id", "image_count")
        .join(imaged, ["workspace_id", "artifact_id"])
    )
    pages = counted.groupBy("workspace_id", "billing_month").agg(
        F.sum("image_count").cast("bigint").alias("page_count")
    )
    return pages.join(_qualifying(workspaces, app), "workspace_id", "left_semi")


def split_from_aggregates(aggregates: DataFrame) -> DataFrame:
    peaks = aggregates.filter(F.col("_has_repository"))
    review = gigabytes("linked_bytes")
    billable = F.when(F.col("_has_billable"), gigabytes("peak_bytes"))
    return peaks.select(
        "workspace_id",
        "billing_month",
        review.alias("review_gb"),
        (billable - review).cast("decimal(10,2)").alias("repository_gb"),
    )


def linked_storage_split_by_month(stats: DataFrame, ledger: DataFrame, periods: Periods) -> DataFrame:
    """Review size (peak linked bytes) and repository remainder of repository workspaces,
    per month with a ledger row; the billable peak comes from the same pass."""
    return split_from_aggregates(storage_aggregates_by_month(stats, ledger, periods))


def billable_storage(stats: DataFrame, ledger: DataFrame, month: str, period: Period) -> DataFrame:
    """The month's ``billable_gb``: the period's peak, for month rows without an archive size."""
    return billable_storage_by_month(stats, ledger, {month: period}).drop("billing_month")


def published_size(
    artifacts: DataFrame, workspaces: DataFrame, period: Period, app: str = config.PROCESSING_APP
) -> DataFrame:
    """``gb(sum(published_bytes))`` of data sources created in the period: sum, then round."""
    return published_size_by_month(artifacts, workspaces, {"": period}, app).drop("billing_month")


def translation_daily(
    artifacts: DataFrame, workspaces: DataFrame, period: Period, app: str = config.TRANSLATION_APP
) -> DataFrame:
    """Translated documents and units per workspace and creation day in the period."""
    return translation_daily_by_month(artifacts, workspaces, {"": period}, app).drop("billing_month")


def translation_totals(daily: DataFrame) -> DataFrame:
    """Units per workspace over the period's days."""
    return daily.groupBy("workspace_id").agg(F.sum("units").alias("translation_units"))


def imaged_pages(
    docs: DataFrame,
    audit: DataFrame,
    workspaces: DataFrame,
    period: Period,
    app: str = config.PROCESSING_APP,
    action: int = config.IMAGING_ACTION,
) -> DataFrame:
    """Sum of current ``image_count`` of processed documents imaged in the period."""
    return imaged_pages_by_month(docs, audit, workspaces, {"": period}, app, action).drop(
        "billing_month"
    )


def linked_storage_split(stats: DataFrame, ledger: DataFrame, month: str, period: Period) -> DataFrame:
    """Review size and repository remainder of repository workspaces for the month."""
    return linked_storage_split_by_month(stats, ledger, {month: period}).drop("billing_month")


def billable_accounts(
    workspaces: DataFrame,
    registry: DataFrame,
    user_groups: DataFrame,
    user_accounts: DataFrame,
    admin_groups: Sequence[str] = config.ADMIN_GROUPS,
    excluded_email_parts: Sequence[str] = config.EXCLUDED_EMAIL_PARTS,
) -> DataFrame:
    """``(workspace_id, user_id, email, user_name)`` of enabled, non-administrative accounts
    reaching a registered workspace, once for each shared, non-admin group."""
    workspace_groups = (
        workspaces.join(registry.select("workspace_id"), "workspace_id", "left_semi")
        .select("workspace_id", F.explode("group_ids").alias("group_id"))
        .distinct()
    )
    ordinary = user_groups.filter(~text_in("name", admin_groups)).select("group_id")
    email = F.lower(F.col("email"))
    keep = F.col("enabled") & F.col("email").isNotNull()
    for part in excluded_email_parts:
        keep = keep & ~email.contains(part.lower())
    members = (
        user_accounts.filter(keep)
        .select(
            "user_id",
            "email",
            person_name("last_name", "first_name").alias("user_name"),
            F.explode("group_ids").alias("group_id"),
        )
        .join(ordinary, "group_id", "left_semi")
    )
    return workspace_groups.join(members, "group_id").select("workspace_id", "user_id", "email", "user_name")


def billable_users(
    workspaces: DataFrame,
    registry: DataFrame,
    user_groups: DataFrame,
    user_accounts: DataFrame,
    admin_groups: Sequence[str] = config.ADMIN_GROUPS,
    excluded_email_parts: Sequence[str] = config.EXCLUDED_EMAIL_PARTS,
) -> DataFrame:
    """Distinct ``(workspace_id, email, user_name)`` of the billable accounts."""
    accounts = billable_accounts(workspaces, registry, user_groups, user_accounts, admin_groups, excluded_email_parts)
    return accounts.select("workspace_id", "email", "user_name").distinct()


def user_summary(users: DataFrame, legacy_format: bool = False) -> DataFrame:
    """Per workspace: number of billable user rows and their names, sorted, joined by
    ``"; "`` (``legacy_format``: with a leading blank and XML escaping)."""
    return users.groupBy("workspace_id").agg(
        F.count(F.lit(1)).alias("user_count"),
        sorted_join("user_name", "; ", legacy=legacy_format).alias("user_list"),
    )


def ledger_wide(ledger: DataFrame, months: Sequence[str]) -> DataFrame:
    """One row per workspace, a column ``<metric>_<yyyy_MM>`` per metric and listed month.

    One conditional aggregation: the ledger has one row per workspace and month.
    """
    aggs = []
    for m in months:
        is_month = F.col("billing_month") == m
        suffix = m.replace("-", "_")
        for metric in LEDGER_METRICS:
            aggs.append(
                F.first(F.when(is_month, F.col(metric)), ignorenulls=True).alias(f"{metric}_{suffix}")
            )
    return ledger.groupBy("workspace_id").agg(*aggs)


# Jobs over the standard tables.


def app_workspaces_job(spark, root: str) -> DataFrame:
    return app_workspaces(Tables(spark, root).workspaces, config.METERED_APPS)


def storage_peaks_job(spark, root: str, month: str = config.DEFAULT_MONTH) -> DataFrame:
    t = Tables(spark, root)
    return storage_peaks(t.workspace_stats, t.ledger, month_period(month))


def billable_storage_job(spark, root: str, month: str = config.DEFAULT_MONTH) -> DataFrame:
    t = Tables(spark, root)
    return billable_storage(t.workspace_stats, t.ledger, month, month_period(month))


def published_size_job(spark, root: str, month: str = config.DEFAULT_MONTH) -> DataFrame:
    t = Tables(spark, root)
    return published_size(t.artifacts, t.workspaces, month_period(month))


def billable_users_job(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return billable_users(t.workspaces, t.registry, t.user_groups, t.user_accounts)


def user_summary_job(spark, root: str) -> DataFrame:
    return user_summary(billable_users_job(spark, root))


def translation_daily_job(spark, root: str, month: str = config.DEFAULT_MONTH) -> DataFrame:
    t = Tables(spark, root)
    return translation_daily(t.artifacts, t.workspaces, month_period(month))


def translation_units_job(spark, root: str, month: str = config.DEFAULT_MONTH) -> DataFrame:
    return translation_totals(translation_daily_job(spark, root, month))


def imaged_pages_job(spark, root: str, month: str = config.DEFAULT_MONTH) -> DataFrame:
    t = Tables(spark, root)
    return imaged_pages(t.docs, t.audit_records, t.workspaces, month_period(month))


def linked_storage_split_job(spark, root: str, month: str = config.DEFAULT_MONTH) -> DataFrame:
    t = Tables(spark, root)
    return linked_storage_split(t.workspace_stats, t.ledger, month, month_period(month))


def ledger_wide_job(spark, root: str, months: Sequence[str] = config.DEFAULT_WIDE_MONTHS) -> DataFrame:
    return ledger_wide(Tables(spark, root).ledger, months)


# Reference SQL (DuckDB) of the jobs above for November 2026, over views named like the
# tables. Gigabytes are whole hundredths computed in integers.

_NOV = "TIMESTAMP '2026-11-01 00:00:00' AND TIMESTAMP '2026-11-30 23:59:59.999999'"


def _gb_sql(expr: str) -> str:
    return f"CAST(CAST((CAST({expr} AS HUGEINT) * 100 + 536870912) // 1073741824 AS DECIMAL(20,0)) * 0.01 AS DECIMAL(10,2))"


def _apps_sql(app: str) -> str:
    return f"""SELECT DISTINCT workspace_id FROM (
  SELECT workspace_id, unnest(apps) AS e FROM workspaces WHERE workspace_id <> -1)
  WHERE e.installed AND lower(rtrim(e.app)) = lower('{app}')"""


APP_WORKSPACES_SQL = """
SELECT DISTINCT CASE WHEN lower(rtrim(e.app)) = 'processing' THEN 'Processing'
                     ELSE 'Document Translate' END AS app, workspace_id, db_location
FROM (SELECT workspace_id, db_location, unnest(apps) AS e FROM workspaces WHERE workspace_id <> -1)
WHERE e.installed AND lower(rtrim(e.app)) IN ('processing', 'document translate')
"""

STORAGE_PEAKS_SQL = f"""
SELECT workspace_id, date_key, cold_state, {_gb_sql('max(billable_bytes)')} AS peak_gb
FROM workspace_stats
WHERE ts BETWEEN {_NOV} AND workspace_id IN (SELECT workspace_id FROM ledger)
GROUP BY workspace_id, date_key, cold_state
"""

BILLABLE_STORAGE_SQL = f"""
SELECT workspace_id, {_gb_sql('max(billable_bytes)')} AS billable_gb
FROM workspace_stats
WHERE ts BETWEEN {_NOV} AND billable_bytes IS NOT NULL
  AND workspace_id IN (SELECT workspace_id FROM ledger WHERE billing_month = '2026-11' AND archive_gb IS NULL)
GROUP BY workspace_id
"""

PUBLISHED_SIZE_SQL = f"""
SELECT workspace_id, {_gb_sql('sum(published_bytes)')} AS published_gb
FROM artifacts
WHERE artifact_type = 'ProcessingDataSource' AND created_on BETWEEN {_NOV}
  AND workspace_id IN ({_apps_sql('Processing')})
GROUP BY workspace_id
HAVING sum(published_bytes) IS NOT NULL
"""

BILLABLE_USERS_SQL = """
WITH wg AS (
  SELECT DISTINCT workspace_id, unnest(group_ids) AS group_id FROM workspaces
  WHERE workspace_id IN (SELECT workspace_id FROM registry)),
ok AS (
  SELECT group_id FROM user_groups
  WHERE lower(rtrim(name)) NOT IN ('system admins', 'platform support', 'ops admins',
    'automation service', 'migration admins', 'restricted admins', 'vault admins')),
ug AS (
  SELECT email, coalesce(last_name, '') || ', ' || coalesce(first_name, '') AS user_name,
         unnest(group_ids) AS group_id
  FROM user_accounts
  WHERE enabled AND email IS NOT NULL
    AND lower(email) NOT LIKE '%previewuser%'
    AND lower(email) NOT LIKE '%platformco.example%'
    AND lower(email) NOT LIKE '%vendorsupport.example%')
SELECT DISTINCT wg.workspace_id, ug.email, ug.user_name
FROM wg JOIN ok USING (group_id) JOIN ug USING (group_id)
"""

USER_SUMMARY_SQL = f"""
SELECT workspace_id, count(*) AS user_count,
       string_agg(user_name, '; ' ORDER BY lower(user_name), user_name) AS user_list
FROM ({BILLABLE_USERS_SQL})
GROUP BY workspace_id
"""

_UTF16_LEN_SQL = (
    "(length(rtrim(translated_text)) + "
    "length(regexp_replace(rtrim(translated_text), '[^\\x{10000}-\\x{10FFFF}]', '', 'g')))"
)

TRANSLATION_DAILY_SQL = f"""
SELECT workspace_id, strftime(created_on, '%m/%d/%Y') AS day, count(*) AS document_count,
       CAST(sum(units) AS BIGINT) AS units
FROM (
  SELECT workspace_id, created_on,
    CASE WHEN translated_text IS NULL THEN NULL
         ELSE greatest(1, ({_UTF16_LEN_SQL} + 24875) // 25000) END AS units
  FROM artifacts
  WHERE artifact_type = 'TranslatedDocument' AND created_on BETWEEN {_NOV}
    AND workspace_id IN ({_apps_sql('Document Translate')}))
GROUP BY workspace_id, day
"""

TRANSLATION_UNITS_SQL = f"""
SELECT workspace_id, CAST(sum(units) AS BIGINT) AS translation_units
FROM ({TRANSLATION_DAILY_SQL})
GROUP BY workspace_id
"""

IMAGED_PAGES_SQL = f"""
SELECT d.workspace_id, CAST(sum(d.image_count) AS BIGINT) AS page_count
FROM docs d
WHERE d.image_count IS NOT NULL AND d.processing_file_id IS NOT NULL
  AND d.workspace_id IN ({_apps_sql('Processing')})
  AND EXISTS (SELECT 1 FROM audit_records a
              WHERE a.workspace_id = d.workspace_id AND a.artifact_id = d.artifact_id
                AND a.action = 13 AND a.ts BETWEEN {_NOV})
GROUP BY d.workspace_id
"""

LINKED_STORAGE_SPLIT_SQL = f"""
WITH review AS (
  SELECT workspace_id, {_gb_sql('max(linked_bytes)')} AS review_gb
  FROM workspace_stats
  WHERE ts BETWEEN {_NOV} AND is_repository
    AND workspace_id IN (SELECT workspace_id FROM ledger WHERE billing_month = '2026-11')
  GROUP BY workspace_id),
billable AS ({BILLABLE_STORAGE_SQL})
SELECT r.workspace_id, r.review_gb, CAST(b.billable_gb - r.review_gb AS DECIMAL(10,2)) AS repository_gb
FROM review r LEFT JOIN billable b USING (workspace_id)
"""


def _wide_sql(months: Sequence[str]) -> str:
    cols = []
    for m in months:
        for metric in LEDGER_METRICS:
            cols.append(
                f"max({metric}) FILTER (WHERE billing_month = '{m}') AS {metric}_{m.replace('-', '_')}"
            )
    return f"SELECT workspace_id, {', '.join(cols)} FROM ledger GROUP BY workspace_id"


LEDGER_WIDE_SQL = _wide_sql(config.DEFAULT_WIDE_MONTHS)

# Per calendar month over all time, as the continuously maintained feeds report them.

MONTHLY_PEAKS_SQL = f"""
SELECT workspace_id, strftime(ts, '%Y-%m') AS billing_month, {_gb_sql('max(billable_bytes)')} AS peak_gb
FROM workspace_stats GROUP BY 1, 2
"""

MONTHLY_IMAGED_PAGES_SQL = f"""
SELECT d.workspace_id, e.billing_month, CAST(sum(d.image_count) AS BIGINT) AS page_count
FROM docs d
JOIN (SELECT DISTINCT workspace_id, artifact_id, strftime(ts, '%Y-%m') AS billing_month
      FROM audit_records WHERE action = 13) e
  ON e.workspace_id = d.workspace_id AND e.artifact_id = d.artifact_id
WHERE d.image_count IS NOT NULL AND d.processing_file_id IS NOT NULL
  AND d.workspace_id IN ({_apps_sql('Processing')})
GROUP BY d.workspace_id, e.billing_month
"""
