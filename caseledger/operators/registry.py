"""Billing registry: keep the billing copy of the workspace catalog in step with the catalog.

Each function returns the registry's next state. The registry and the catalog have one
row per workspace, so every rule is a left join on ``workspace_id`` followed by a
per-column ``when``: no row is added or lost except by ``register_workspaces``.
A NULL on either side never triggers a copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseledger import config
from caseledger.functions.text import fold, fold_value, text_differs, text_in
from caseledger.sources.tables import Tables, columns_of

REGISTRY_COLUMNS = columns_of("registry")
_SRC = "_src_"
_IN_CATALOG = "_in_catalog"


def _with_catalog(registry: DataFrame, workspaces: DataFrame, columns: Sequence[str]) -> DataFrame:
    src = workspaces.select(
        "workspace_id",
        F.lit(True).alias(_IN_CATALOG),
        *[F.col(c).alias(_SRC + c) for c in columns],
    )
    return registry.join(src, "workspace_id", "left")


def _s(c: str) -> Column:
    return F.col(_SRC + c)


def _client_matter_rule() -> dict[str, Column]:
    changed = text_differs(F.col("matter_number"), _s("matter_number"))
    return {
        c: F.when(changed, _s(c)).otherwise(F.col(c))
        for c in ("client_name", "client_number", "matter_number", "matter_name")
    }


def _name_rule() -> dict[str, Column]:
    return {"name": F.when(text_differs("name", _s("name")), _s("name")).otherwise(F.col("name"))}


def _status_rule() -> dict[str, Column]:
    return {
        "status": F.when(text_differs("status", _s("status")), _s("status")).otherwise(
            F.col("status")
        )
    }


def _tombstone_rule(status: Column | None = None) -> dict[str, Column]:
    status = F.col("status") if status is None else status
    gone = F.col(_IN_CATALOG).isNull() & status.isNotNull()
    gone = gone & (fold(status) != fold_value(config.DELETED_STATUS))
    return {"status": F.when(gone, F.lit(config.DELETED_STATUS)).otherwise(status)}


def _apply(registry: DataFrame, workspaces: DataFrame, rules: dict[str, Column]) -> DataFrame:
    source_cols = ["name", "client_name", "client_number", "matter_number", "matter_name", "status"]
    joined = _with_catalog(registry, workspaces, source_cols)
    return joined.select(*[rules.get(c, F.col(c)).alias(c) for c in REGISTRY_COLUMNS])


def sync_client_matter(registry: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Copy client and matter fields where the matter number changed (both non-NULL)."""
    return _apply(registry, workspaces, _client_matter_rule())


def sync_registry_name(registry: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Copy the catalog name where it differs ignoring case and trailing blanks."""
    return _apply(registry, workspaces, _name_rule())


def sync_registry_status(registry: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Copy the catalog status where it differs; also undoes an archive of a live workspace."""
    return _apply(registry, workspaces, _status_rule())


def tombstone_missing(registry: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Mark workspaces gone from the catalog as Deleted; a NULL status stays NULL."""
    return _apply(registry, workspaces, _tombstone_rule())


def unregistered_workspaces(
    registry: DataFrame,
    workspaces: DataFrame,
    excluded_matters: Sequence[str] = config.TEMPLATE_MATTERS,
    excluded_statuses: Sequence[str] = config.EXCLUDED_STATUSES,
) -> DataFrame:
    """Catalog workspaces to add to the registry, as registry rows."""
    candidates = workspaces.filter(
        F.col("matter_number").isNotNull()
        & ~text_in("matter_number", excluded_matters)
        & F.col("status").isNotNull()
        & ~text_in("status", excluded_statuses)
    )
    new = candidates.join(registry.select("workspace_id"), "workspace_id", "left_anti")
    return new.select(
        *[
            F.lit(None).cast("timestamp_ntz").alias(c) if c == "deleted_on" else F.col(c)
            for c in REGISTRY_COLUMNS
        ]
    )


def register_workspaces(
    registry: DataFrame,
    workspaces: DataFrame,
    excluded_matters: Sequence[str] = config.TEMPLATE_MATTERS,
    excluded_statuses: Sequence[str] = config.EXCLUDED_STATUSES,
) -> DataFrame:
    """Append catalog workspaces missing from the registry, skipping templates and
    processing-only workspaces; existing rows are unchanged."""
    new = unregistered_workspaces(registry, workspaces, excluded_matters, excluded_statuses)
    return registry.select(*REGISTRY_COLUMNS).unionByName(new)


def refresh_registry(
    registry: DataFrame,
    workspaces: DataFrame,
    excluded_matters: Sequence[str] = config.TEMPLATE_MATTERS,
    excluded_statuses: Sequence[str] = config.EXCLUDED_STATUSES,
    with_status: bool = True,
) -> DataFrame:
    """Client and matter, name, new workspaces, and (``with_status``) status and tombstone
    rules in one join. The rules touch disjoint columns or disjoint rows, so applying them
    together equals applying them one after the other: new workspaces already carry the
    catalog status, and tombstones only reach rows missing from the catalog."""
    rules = {**_client_matter_rule(), **_name_rule()}
    if with_status:
        status = F.when(text_differs("status", _s("status")), _s("status")).otherwise(
            F.col("status")
        )
        rules.update(_tombstone_rule(status))
    existing = _apply(registry, workspaces, rules)
    new = unregistered_workspaces(registry, workspaces, excluded_matters, excluded_statuses)
    return existing.unionByName(new)


def seed_ledger(ledger: DataFrame, registry: DataFrame, month: str) -> DataFrame:
    """Add an all-NULL ledger row for ``month`` for each registered workspace lacking one."""
    have = ledger.filter(F.col("billing_month") == month).select("workspace_id")
    missing = registry.select("workspace_id").distinct().join(have, "workspace_id", "left_anti")
    cols = columns_of("ledger")
    seeded = missing.select(
        "workspace_id",
        F.lit(month).alias("billing_month"),
        *[F.lit(None).cast(ledger.schema[c].dataType).alias(c) for c in cols[2:]],
    )
    return ledger.select(*cols).unionByName(seeded)


# Jobs over the standard tables.


def sync_client_matter_job(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sync_client_matter(t.registry, t.workspaces)


def sync_registry_name_job(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sync_registry_name(t.registry, t.workspaces)


def register_workspaces_job(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return register_workspaces(t.registry, t.workspaces)


def sync_registry_status_job(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sync_registry_status(t.registry, t.workspaces)


def tombstone_missing_job(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return tombstone_missing(t.registry, t.workspaces)


def seed_ledger_job(spark, root: str, month: str = config.DEFAULT_MONTH) -> DataFrame:
    t = Tables(spark, root)
    return seed_ledger(t.ledger, t.registry, month)


# Reference SQL (DuckDB) of the jobs above, over views named like the tables.

_FOLD_DIFFERS = "({a} IS NOT NULL AND {b} IS NOT NULL AND lower(rtrim({a})) <> lower(rtrim({b})))"


def _differs(a: str, b: str) -> str:
    return _FOLD_DIFFERS.format(a=a, b=b)


SYNC_CLIENT_MATTER_SQL = f"""
SELECT r.workspace_id, r.name,
  CASE WHEN {_differs('r.matter_number', 'w.matter_number')} THEN w.client_name ELSE r.client_name END AS client_name,
  CASE WHEN {_differs('r.matter_number', 'w.matter_number')} THEN w.client_number ELSE r.client_number END AS client_number,
  CASE WHEN {_differs('r.matter_number', 'w.matter_number')} THEN w.matter_number ELSE r.matter_number END AS matter_number,
  CASE WHEN {_differs('r.matter_number', 'w.matter_number')} THEN w.matter_name ELSE r.matter_name END AS matter_name,
  r.status, r.created_on, r.deleted_on
FROM registry r LEFT JOIN workspaces w USING (workspace_id)
"""

SYNC_REGISTRY_NAME_SQL = f"""
SELECT r.workspace_id,
  CASE WHEN {_differs('r.name', 'w.name')} THEN w.name ELSE r.name END AS name,
  r.client_name, r.client_number, r.matter_number, r.matter_name, r.status, r.created_on, r.deleted_on
FROM registry r LEFT JOIN workspaces w USING (workspace_id)
"""

SYNC_REGISTRY_STATUS_SQL = f"""
SELECT r.workspace_id, r.name, r.client_name, r.client_number, r.matter_number, r.matter_name,
  CASE WHEN {_differs('r.status', 'w.status')} THEN w.status ELSE r.status END AS status,
  r.created_on, r.deleted_on
FROM registry r LEFT JOIN workspaces w USING (workspace_id)
"""

TOMBSTONE_MISSING_SQL = """
SELECT r.workspace_id, r.name, r.client_name, r.client_number, r.matter_number, r.matter_name,
  CASE WHEN w.workspace_id IS NULL AND r.status IS NOT NULL
            AND lower(rtrim(r.status)) <> 'deleted' THEN 'Deleted' ELSE r.status END AS status,
  r.created_on, r.deleted_on
FROM registry r LEFT JOIN workspaces w USING (workspace_id)
"""

_NEW_WORKSPACES_SQL = """
SELECT w.workspace_id, w.name, w.client_name, w.client_number, w.matter_number, w.matter_name,
  w.status, w.created_on, CAST(NULL AS TIMESTAMP) AS deleted_on
FROM workspaces w
WHERE w.workspace_id NOT IN (SELECT workspace_id FROM registry)
  AND w.matter_number IS NOT NULL
  AND lower(rtrim(w.matter_number)) NOT IN ('sandbox template', 'master template', 'internal ops')
  AND w.status IS NOT NULL AND lower(rtrim(w.status)) <> 'processing only'
"""

REGISTER_WORKSPACES_SQL = f"""
SELECT workspace_id, name, client_name, client_number, matter_number, matter_name, status,
  created_on, deleted_on FROM registry
UNION ALL {_NEW_WORKSPACES_SQL}
"""

SEED_LEDGER_SQL = """
SELECT * FROM ledger
UNION ALL
SELECT workspace_id, '2026-11', NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
FROM (SELECT DISTINCT workspace_id FROM registry) r
WHERE workspace_id NOT IN (SELECT workspace_id FROM ledger WHERE billing_month = '2026-11')
"""

REGISTRY_REFRESH_SQL = f"""
WITH step1 AS ({SYNC_CLIENT_MATTER_SQL}),
step2 AS (
  SELECT r.workspace_id,
    CASE WHEN {_differs('r.name', 'w.name')} THEN w.name ELSE r.name END AS name,
    r.client_name, r.client_number, r.matter_number, r.matter_name, r.status, r.created_on, r.deleted_on
  FROM step1 r LEFT JOIN workspaces w USING (workspace_id)),
step3 AS (
  SELECT * FROM step2
  UNION ALL {_NEW_WORKSPACES_SQL}),
step4 AS (
  SELECT r.workspace_id, r.name, r.client_name, r.client_number, r.matter_number, r.matter_name,
    CASE WHEN {_differs('r.status', 'w.status')} THEN w.status ELSE r.status END AS status,
    r.created_on, r.deleted_on
  FROM step3 r LEFT JOIN workspaces w USING (workspace_id))
SELECT r.workspace_id, r.name, r.client_name, r.client_number, r.matter_number, r.matter_name,
  CASE WHEN w.workspace_id IS NULL AND r.status IS NOT NULL
            AND lower(rtrim(r.status)) <> 'deleted' THEN 'Deleted' ELSE r.status END AS status,
  r.created_on, r.deleted_on
FROM step4 r LEFT JOIN workspaces w USING (workspace_id)
"""
