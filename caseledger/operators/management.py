"""Management reconciliation: the management workspace keeps client, matter and workspace
records; these operators report what it lacks, sync workspace attributes from the
catalog, and bring each workspace record's status link in line with the catalog status.

Status choices and their links live in the management workspace, while a workspace
record's ``workspace_id`` names the workspace it describes. Links are therefore filtered
to the management workspace and status choice type first, then joined on the object id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseledger import config
from caseledger.functions.text import fold, fold_value, has_text, same_text, text_differs, text_in
from caseledger.sources.sinks import job_dir
from caseledger.sources.tables import Tables, columns_of

MGMT_COLUMNS = columns_of("mgmt_objects")
LINK_COLUMNS = columns_of("choice_links")

LOAD_FILE_HEADER = (
    "^1^|^WorkspaceArtifactID^|^WorkspaceCreatedBy^|^WorkspaceCreatedOn^|^WorkspaceName^|"
    "^Matter Number^|^MatterArtifactID^|^ClientNumber^|^ClientArtifactID^|^CaseTeam^|"
    "^Analyst^|^Status^"
)


def _records(mgmt_objects: DataFrame, object_type: str) -> DataFrame:
    return mgmt_objects.filter(fold("object_type") == fold_value(object_type))


def management_workspace(workspaces: DataFrame, name: str = config.MANAGEMENT_WORKSPACE_NAME) -> DataFrame:
    """Id of the catalog workspace with the management name."""
    return workspaces.filter(fold("name") == fold_value(name)).select("workspace_id")


def status_pick_list(
    workspaces: DataFrame, artifacts: DataFrame, name: str = config.MANAGEMENT_WORKSPACE_NAME
) -> DataFrame:
    """``(workspace_id, choice_type_id, choice_id, name)`` of the management workspace's
    workspace-status choices, of the lowest choice type id."""
    choices = artifacts.filter(
        (F.col("artifact_type") == "Choice")
        & (fold("object_type") == "workspaces")
        & (fold("choice_type") == "casestatus")
    ).join(management_workspace(workspaces, name), "workspace_id", "left_semi")
    lowest = choices.groupBy().agg(F.min("choice_type_id").alias("choice_type_id"))
    return choices.join(lowest, "choice_type_id", "left_semi").select(
        "workspace_id",
        "choice_type_id",
        F.col("artifact_id").alias("choice_id"),
        F.col("text_identifier").alias("name"),
    )


def status_choices(workspaces: DataFrame, artifacts: DataFrame, name: str = config.MANAGEMENT_WORKSPACE_NAME) -> DataFrame:
    return status_pick_list(workspaces, artifacts, name).select("choice_type_id", "choice_id", "name")


def new_clients(
    workspaces: DataFrame, mgmt_objects: DataFrame, excluded: Sequence[str] = config.TEMPLATE_CLIENTS
) -> DataFrame:
    """Distinct ``(client_number, client_name)`` used by the catalog but not managed."""
    managed = (
        _records(mgmt_objects, "Client")
        .filter(F.col("client_number").isNotNull())
        .select(fold("client_number").alias("_number"))
    )
    used = workspaces.filter(
        F.col("client_number").isNotNull() & ~text_in("client_number", excluded)
    ).withColumn("_number", fold("client_number"))
    unmanaged = used.join(managed, "_number", "left_anti")
    return unmanaged.groupBy("_number", fold("client_name").alias("_name")).agg(
        F.min("client_number").alias("client_number"), F.min("client_name").alias("client_name")
    ).select("client_number", "client_name")


def new_matters(
    workspaces: DataFrame, mgmt_objects: DataFrame, excluded: Sequence[str] = config.TEMPLATE_MATTERS
) -> DataFrame:
    """Distinct unmanaged ``(matter_number, matter_name, client_number)``, each with a new
    GUID drawn after duplicates are removed."""
    managed = (
        _records(mgmt_objects, "Matter")
        .filter(F.col("matter_number").isNotNull())
        .select(fold("matter_number").alias("_number"))
    )
    used = workspaces.filter(
        F.col("matter_number").isNotNull() & ~text_in("matter_number", excluded)
    ).withColumn("_number", fold("matter_number"))
    unmanaged = used.join(managed, "_number", "left_anti")
    distinct = unmanaged.groupBy(
        "_number", fold("matter_name").alias("_name"), fold("client_number").alias("_client")
    ).agg(
        F.min("matter_number").alias("matter_number"),
        F.min("matter_name").alias("matter_name"),
        F.min("client_number").alias("client_number"),
    )
    return distinct.select(
        "matter_number", "matter_name", "client_number", F.expr("uuid()").alias("matter_guid")
    )


def new_workspaces(
    workspaces: DataFrame,
    mgmt_objects: DataFrame,
    excluded_matters: Sequence[str] = config.TEMPLATE_MATTERS,
    excluded_statuses: Sequence[str] = config.EXCLUDED_STATUSES,
) -> DataFrame:
    """Unmanaged catalog workspaces with the ids of their managed matter and client records."""
    managed = (
        _records(mgmt_objects, "Workspace")
        .filter(F.col("workspace_id").isNotNull())
        .select("workspace_id")
    )
    candidates = workspaces.filter(
        F.col("matter_number").isNotNull()
        & ~text_in("matter_number", excluded_matters)
        & F.col("status").isNotNull()
        & ~text_in("status", excluded_statuses)
    ).join(managed, "workspace_id", "left_anti")
    matters = (
        _records(mgmt_objects, "Matter")
        .filter(F.col("matter_number").isNotNull())
        .select(fold("matter_number").alias("_matter"), F.col("object_id").alias("matter_object_id"))
    )
    clients = (
        _records(mgmt_objects, "Client")
        .filter(F.col("client_number").isNotNull())
        .select(fold("client_number").alias("_client"), F.col("object_id").alias("client_object_id"))
    )
    joined = (
        candidates.withColumn("_matter", fold("matter_number"))
        .withColumn("_client", fold("client_number"))
        .join(matters, "_matter", "left")
        .join(clients, "_client", "left")
    )
    return joined.select(
        "workspace_id",
        "created_by",
        "created_on",
        "name",
        "matter_number",
        "matter_object_id",
        "client_number",
        "client_object_id",
        F.col("keywords").alias("case_team"),
        F.col("notes").alias("analyst"),
        "status",
    )


def load_file_timestamp(ts: str | Column) -> Column:
    """``Mon dd yyyy hh:mmAM`` with day and hour padded by blanks: ``Jul  4 2024  3:05PM``."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.concat(
        F.date_format(t, "MMM"),
        F.lit(" "),
        F.lpad(F.date_format(t, "d"), 2, " "),
        F.lit(" "),
        F.date_format(t, "yyyy"),
        F.lit(" "),
        F.lpad(F.date_format(t, "h"), 2, " "),
        F.lit(":"),
        F.date_format(t, "mm"),
        F.date_format(t, "a"),
    )


def workspace_load_file(new: DataFrame) -> DataFrame:
    """Header plus one caret-quoted, pipe-delimited line per distinct new workspace, sorted."""
    fields = [
        F.lit("2"),
        F.col("workspace_id").cast("string"),
        F.col("created_by"),
        load_file_timestamp("created_on"),
        F.col("name"),
        F.col("matter_number"),
        F.col("matter_object_id").cast("string"),
        F.col("client_number"),
        F.col("client_object_id").cast("string"),
        F.col("case_team"),
        F.col("analyst"),
        F.col("status"),
    ]
    quoted = [F.concat(F.lit("^"), F.coalesce(f, F.lit("")), F.lit("^")) for f in fields]
    lines = new.select(F.concat_ws("|", *quoted).alias("line"))
    header = new.sparkSession.createDataFrame([(LOAD_FILE_HEADER,)], "line string")
    return lines.unionByName(header).distinct().orderBy("line")


# Attribute syncs: each rule reads the original record and catalog values.

_SYNCED = ("created_by", "created_on", "name", "case_team", "analyst")
_CATALOG_SOURCE = {
    "created_by": "created_by",
    "created_on": "created_on",
    "name": "name",
    "case_team": "keywords",
    "analyst": "notes",
}


def _rule(column: str) -> Column:
    rec = F.col(column)
    src = F.col("_src_" + column)
    if column == "created_on":
        change = rec.isNotNull() & src.isNotNull() & (rec != src)
    elif column in ("case_team", "analyst"):
        change = text_differs(rec, src) | (rec.isNull() & has_text(src))
    else:
        change = text_differs(rec, src)
    return F.when(F.col("_in_catalog") & change, src).otherwise(rec)


def sync_attributes(
    mgmt_objects: DataFrame, workspaces: DataFrame, columns: Sequence[str] = _SYNCED
) -> DataFrame:
    """Next ``mgmt_objects`` with the rules of ``columns`` applied to workspace records of
    workspaces still in the catalog, in one join."""
    src = workspaces.select(
        F.col("workspace_id").alias("_ws"),
        F.lit(True).alias("_in_catalog"),
        *[F.col(_CATALOG_SOURCE[c]).alias("_src_" + c) for c in columns],
    )
    is_workspace = fold("object_type") == "workspace"
    joined = mgmt_objects.join(
        src, (F.col("workspace_id") == F.col("_ws")) & is_workspace, "left"
    ).withColumn("_in_catalog", F.coalesce(F.col("_in_catalog"), F.lit(False)))
    return joined.select(*[_rule(c).alias(c) if c in columns else F.col(c) for c in MGMT_COLUMNS])


def sync_created_by(mgmt_objects: DataFrame, workspaces: DataFrame) -> DataFrame:
    return sync_attributes(mgmt_objects, workspaces, ["created_by"])


def sync_created_on(mgmt_objects: DataFrame, workspaces: DataFrame) -> DataFrame:
    return sync_attributes(mgmt_objects, workspaces, ["created_on"])


def sync_workspace_name(mgmt_objects: DataFrame, workspaces: DataFrame) -> DataFrame:
    return sync_attributes(mgmt_objects, workspaces, ["name"])


def sync_case_team(mgmt_objects: DataFrame, workspaces: DataFrame) -> DataFrame:
    return sync_attributes(mgmt_objects, workspaces, ["case_team"])


def sync_analyst(mgmt_objects: DataFrame, workspaces: DataFrame) -> DataFrame:
    return sync_attributes(mgmt_objects, workspaces, ["analyst"])


# Status links.


def _of_status_type(pick_list: DataFrame) -> Column:
    """Whether a link's type is that of the status choices. Spark looks the type up once, so links
    of other types, nearly all, are told apart where they are read."""
    status_type = pick_list.agg(F.min("choice_type_id")).scalar()
    return F.coalesce(F.col("choice_type_id") == status_type, F.lit(False))


def status_links(choice_links: DataFrame, pick_list: DataFrame) -> DataFrame:
    """Links of the management workspace's status choice type."""
    kinds = pick_list.select("workspace_id", "choice_type_id").distinct()
    return choice_links.filter(_of_status_type(pick_list)).join(kinds, ["workspace_id", "choice_type_id"], "left_semi")


def status_drift_detail(
    mgmt_objects: DataFrame, choice_links: DataFrame, pick_list: DataFrame, workspaces: DataFrame
) -> DataFrame:
    """Drift rows plus the keys of the link they come from (``link_workspace_id``,
    ``link_type_id``, ``link_choice_id``; the stored choice, 0 kept)."""
    records = _records(mgmt_objects, "Workspace").select("object_id", "workspace_id")
    links = status_links(choice_links, pick_list).select(
        "object_id",
        F.col("workspace_id").alias("link_workspace_id"),
        F.col("choice_type_id").alias("link_type_id"),
        F.col("choice_id").alias("link_choice_id"),
    )
    names = pick_list.select(
        F.col("choice_id").alias("current_choice_id"), F.col("name").alias("current_name")
    )
    catalog = workspaces.select("workspace_id", F.col("status").alias("source_status"))
    rows = (
        records.join(links, "object_id", "left")
        .withColumn("current_choice_id", F.nullif(F.col("link_choice_id"), F.lit(0).cast("bigint")))
        .join(names, "current_choice_id", "left")
        .join(catalog, "workspace_id", "left")
    )
    agrees = same_text("current_name", "source_status") | (
        (fold("current_name") == fold_value(config.DELETED_STATUS)) & F.col("source_status").isNull()
    )
    return rows.filter(~F.coalesce(agrees, F.lit(False))).select(
        "object_id",
        "workspace_id",
        "current_choice_id",
        "current_name",
        "source_status",
        "link_workspace_id",
        "link_type_id",
        "link_choice_id",
    )


_LINK_KEYS = ("link_workspace_id", "link_type_id", "link_choice_id")


def status_drift(
    mgmt_objects: DataFrame, choice_links: DataFrame, pick_list: DataFrame, workspaces: DataFrame
) -> DataFrame:
    """Workspace records whose status link disagrees with the catalog status."""
    return status_drift_detail(mgmt_objects, choice_links, pick_list, workspaces).drop(*_LINK_KEYS)


def resolve_status(drift: DataFrame, pick_list: DataFrame) -> DataFrame:
    """Adds ``target_choice_id``: the choice named like the source status (``Deleted``
    when the source status is NULL), else the current choice."""
    by_name = pick_list.groupBy(fold("name").alias("_name")).agg(
        F.min("choice_id").alias("_named_choice")
    )
    wanted = F.when(
        F.col("source_status").isNull(), F.lit(fold_value(config.DELETED_STATUS))
    ).otherwise(fold("source_status"))
    joined = drift.withColumn("_name", wanted).join(by_name, "_name", "left")
    target = F.when(F.col("source_status").isNull(), F.col("_named_choice")).otherwise(
        F.coalesce(F.col("_named_choice"), F.col("current_choice_id"))
    )
    return joined.withColumn("target_choice_id", target).drop("_name", "_named_choice")


def update_status_links(choice_links: DataFrame, resolved: DataFrame, pick_list: DataFrame) -> DataFrame:
    """Repoint status links to their resolved target; every other link is unchanged.

    Targets are keyed by the link they came from; repeated identical links share one
    target row, so the join never multiplies links.
    """
    targets = (
        resolved.filter(F.col("target_choice_id").isNotNull() & F.col("link_choice_id").isNotNull())
        .select(
            F.col("link_workspace_id").alias("workspace_id"),
            F.col("link_type_id").alias("choice_type_id"),
            "object_id",
            F.col("link_choice_id").alias("choice_id"),
            "target_choice_id",
        )
        .distinct()
    )
    keys = ["workspace_id", "choice_type_id", "object_id", "choice_id"]
    is_status = _of_status_type(pick_list)
    joined = choice_links.filter(is_status).join(targets, keys, "left")
    new_choice = F.when(
        F.col("target_choice_id").isNotNull() & (F.col("target_choice_id") != F.col("choice_id")),
        F.col("target_choice_id"),
    ).otherwise(F.col("choice_id"))
    repointed = joined.select("workspace_id", "choice_type_id", new_choice.alias("choice_id"), "object_id")
    return choice_links.filter(~is_status).select(*LINK_COLUMNS).unionByName(repointed)


def insert_status_links(
    updated_links: DataFrame, original_links: DataFrame, resolved: DataFrame, pick_list: DataFrame
) -> DataFrame:
    """Add one link per record with a target and no status link at all, in the management workspace
    with the lowest id."""
    kind = pick_list.agg(F.min(F.struct("workspace_id", "choice_type_id")).alias("kind"))
    linked = status_links(original_links, pick_list).select("object_id").distinct()
    new = (
        resolved.filter(F.col("target_choice_id").isNotNull())
        .groupBy("object_id")
        .agg(F.min("target_choice_id").alias("choice_id"))
        .join(linked, "object_id", "left_anti")
    )
    rows = new.select(
        kind.select("kind.workspace_id").scalar().alias("workspace_id"),
        kind.select("kind.choice_type_id").scalar().alias("choice_type_id"),
        "choice_id",
        "object_id",
    )
    return updated_links.unionByName(rows.filter(F.col("workspace_id").isNotNull()))


# Jobs over the standard tables.


def _pick_list(t: Tables) -> DataFrame:
    return status_pick_list(t.workspaces, t.artifacts)


def status_choices_job(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return status_choices(t.workspaces, t.artifacts)


def new_clients_job(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return new_clients(t.workspaces, t.mgmt_objects)


def new_matters_job(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return new_matters(t.workspaces, t.mgmt_objects)


def new_workspaces_job(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return new_workspaces(t.workspaces, t.mgmt_objects)


def write_load_file(spark, lines: DataFrame, path: str) -> DataFrame:
    """Write the load file as one sorted text file and return its lines. One task writes it: it has a
    line for each new workspace, and its readers take a single file."""
    lines.coalesce(1).sortWithinPartitions("line").write.mode("overwrite").text(path)
    return spark.read.text(path).withColumnRenamed("value", "line")


def workspace_load_file_job(spark, root: str, run_id: str | None = None) -> DataFrame:
    lines = workspace_load_file(new_workspaces_job(spark, root))
    return write_load_file(spark, lines, f"{job_dir(spark, 'workspace_load_file', run_id)}/lines")


def sync_created_by_job(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sync_created_by(t.mgmt_objects, t.workspaces)


def sync_created_on_job(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sync_created_on(t.mgmt_objects, t.workspaces)


def sync_workspace_name_job(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sync_workspace_name(t.mgmt_objects, t.workspaces)


def sync_case_team_job(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sync_case_team(t.mgmt_objects, t.workspaces)


def sync_analyst_job(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sync_analyst(t.mgmt_objects, t.workspaces)


def status_drift_job(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return status_drift(t.mgmt_objects, t.choice_links, _pick_list(t), t.workspaces)


def _resolved(t: Tables) -> DataFrame:
    pick = _pick_list(t)
    drift = status_drift_detail(t.mgmt_objects, t.choice_links, pick, t.workspaces)
    return resolve_status(drift, pick)


def resolve_status_job(spark, root: str) -> DataFrame:
    return _resolved(Tables(spark, root)).drop(*_LINK_KEYS)


def update_status_links_job(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return update_status_links(t.choice_links, _resolved(t), _pick_list(t))


def insert_status_links_job(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    resolved = _resolved(t)
    pick = _pick_list(t)
    updated = update_status_links(t.choice_links, resolved, pick)
    return insert_status_links(updated, t.choice_links, resolved, pick)


# Reference SQL (DuckDB) of the jobs above, over views named like the tables.

_F = "lower(rtrim({}))"


def _f(x: str) -> str:
    return _F.format(x)


_PICK_CTES = f"""
mw AS (SELECT workspace_id FROM workspaces WHERE {_f('name')} = 'workspace management'),
ch AS (
  SELECT workspace_id, choice_type_id, artifact_id AS choice_id, text_identifier AS name
  FROM artifacts
  WHERE artifact_type = 'Choice' AND {_f('object_type')} = 'workspaces'
    AND {_f('choice_type')} = 'casestatus' AND workspace_id IN (SELECT workspace_id FROM mw)),
pick AS (SELECT * FROM ch WHERE choice_type_id = (SELECT min(choice_type_id) FROM ch)),
links AS (
  SELECT l.* FROM choice_links l
  WHERE EXISTS (SELECT 1 FROM pick p
                WHERE p.workspace_id = l.workspace_id AND p.choice_type_id = l.choice_type_id))
"""

STATUS_CHOICES_SQL = f"WITH {_PICK_CTES} SELECT choice_type_id, choice_id, name FROM pick"

NEW_CLIENTS_SQL = f"""
SELECT min(client_number) AS client_number, min(client_name) AS client_name
FROM workspaces
WHERE client_number IS NOT NULL
  AND {_f('client_number')} NOT IN ('sandbox template', 'master template')
  AND {_f('client_number')} NOT IN (
    SELECT {_f('client_number')} FROM mgmt_objects
    WHERE {_f('object_type')} = 'client' AND client_number IS NOT NULL)
GROUP BY {_f('client_number')}, {_f('client_name')}
"""

NEW_WORKSPACES_SQL = f"""
SELECT w.workspace_id, w.created_by, w.created_on, w.name, w.matter_number,
       m.object_id AS matter_object_id, w.client_number, c.object_id AS client_object_id,
       w.keywords AS case_team, w.notes AS analyst, w.status
FROM workspaces w
LEFT JOIN (SELECT object_id, matter_number FROM mgmt_objects
           WHERE {_f('object_type')} = 'matter' AND matter_number IS NOT NULL) m
  ON {_f('m.matter_number')} = {_f('w.matter_number')}
LEFT JOIN (SELECT object_id, client_number FROM mgmt_objects
           WHERE {_f('object_type')} = 'client' AND client_number IS NOT NULL) c
  ON {_f('c.client_number')} = {_f('w.client_number')}
WHERE w.matter_number IS NOT NULL
  AND {_f('w.matter_number')} NOT IN ('sandbox template', 'master template', 'internal ops')
  AND w.status IS NOT NULL AND {_f('w.status')} <> 'processing only'
  AND w.workspace_id NOT IN (SELECT workspace_id FROM mgmt_objects
                             WHERE {_f('object_type')} = 'workspace' AND workspace_id IS NOT NULL)
"""

_LOAD_TS = """(strftime(created_on, '%b') || ' ' || lpad(CAST(day(created_on) AS VARCHAR), 2, ' ') || ' '
  || strftime(created_on, '%Y') || ' '
  || lpad(CAST(CASE WHEN hour(created_on) % 12 = 0 THEN 12 ELSE hour(created_on) % 12 END AS VARCHAR), 2, ' ')
  || ':' || strftime(created_on, '%M') || strftime(created_on, '%p'))"""


def _q(expr: str) -> str:
    return f"'^' || coalesce(CAST({expr} AS VARCHAR), '') || '^'"


WORKSPACE_LOAD_FILE_SQL = f"""
SELECT DISTINCT line FROM (
  SELECT '{LOAD_FILE_HEADER}' AS line
  UNION ALL
  SELECT {" || '|' || ".join([_q("'2'"), _q('workspace_id'), _q('created_by'), _q(_LOAD_TS), _q('name'),
                               _q('matter_number'), _q('matter_object_id'), _q('client_number'),
                               _q('client_object_id'), _q('case_team'), _q('analyst'), _q('status')])} AS line
  FROM ({NEW_WORKSPACES_SQL}))
"""


def _sync_sql(columns: Sequence[str]) -> str:
    src = {"created_by": "created_by", "created_on": "created_on", "name": "name",
           "case_team": "keywords", "analyst": "notes"}
    out = []
    for c in MGMT_COLUMNS:
        if c not in columns:
            out.append(f"o.{c}")
            continue
        s = f"w.{src[c]}"
        if c == "created_on":
            cond = f"o.{c} IS NOT NULL AND {s} IS NOT NULL AND o.{c} <> {s}"
        else:
            cond = f"o.{c} IS NOT NULL AND {s} IS NOT NULL AND {_f('o.' + c)} <> {_f(s)}"
            if c in ("case_team", "analyst"):
                cond = f"({cond}) OR (o.{c} IS NULL AND length(rtrim({s})) > 0)"
        out.append(f"CASE WHEN w.workspace_id IS NOT NULL AND ({cond}) THEN {s} ELSE o.{c} END AS {c}")
    return f"""SELECT {', '.join(out)} FROM mgmt_objects o
LEFT JOIN workspaces w ON w.workspace_id = o.workspace_id AND {_f('o.object_type')} = 'workspace'"""


SYNC_CREATED_BY_SQL = _sync_sql(["created_by"])
SYNC_CREATED_ON_SQL = _sync_sql(["created_on"])
SYNC_WORKSPACE_NAME_SQL = _sync_sql(["name"])
SYNC_CASE_TEAM_SQL = _sync_sql(["case_team"])
SYNC_ANALYST_SQL = _sync_sql(["analyst"])
MGMT_ATTRIBUTE_SYNC_SQL = _sync_sql(list(_SYNCED))

_DRIFT_CTES = f"""{_PICK_CTES},
rec AS (SELECT object_id, workspace_id FROM mgmt_objects WHERE {_f('object_type')} = 'workspace'),
r1 AS (
  SELECT rec.object_id, rec.workspace_id, nullif(l.choice_id, 0) AS current_choice_id,
         l.workspace_id AS link_ws, l.choice_type_id AS link_type, l.choice_id AS link_choice
  FROM rec LEFT JOIN links l USING (object_id)),
drift AS (
  SELECT r1.*, p.name AS current_name, w.status AS source_status
  FROM r1 LEFT JOIN pick p ON p.choice_id = r1.current_choice_id
          LEFT JOIN workspaces w ON w.workspace_id = r1.workspace_id
  WHERE NOT coalesce(
    (p.name IS NOT NULL AND w.status IS NOT NULL AND {_f('p.name')} = {_f('w.status')})
    OR ({_f('p.name')} = 'deleted' AND w.status IS NULL), false)),
resolved AS (
  SELECT drift.*,
    CASE WHEN source_status IS NULL
         THEN (SELECT min(choice_id) FROM pick WHERE {_f('name')} = 'deleted')
         ELSE coalesce((SELECT min(choice_id) FROM pick WHERE {_f('pick.name')} = {_f('drift.source_status')}),
                       current_choice_id) END AS target_choice_id
  FROM drift),
targets AS (
  SELECT DISTINCT link_ws, link_type, object_id, link_choice, target_choice_id FROM resolved
  WHERE target_choice_id IS NOT NULL AND link_choice IS NOT NULL),
updated AS (
  SELECT l.workspace_id, l.choice_type_id,
         CASE WHEN t.target_choice_id IS NOT NULL AND t.target_choice_id <> l.choice_id
              THEN t.target_choice_id ELSE l.choice_id END AS choice_id,
         l.object_id
  FROM choice_links l LEFT JOIN targets t
    ON t.link_ws = l.workspace_id AND t.link_type = l.choice_type_id
   AND t.object_id = l.object_id AND t.link_choice = l.choice_id)
"""

STATUS_DRIFT_SQL = f"""WITH {_DRIFT_CTES}
SELECT object_id, workspace_id, current_choice_id, current_name, source_status FROM drift"""

RESOLVE_STATUS_SQL = f"""WITH {_DRIFT_CTES}
SELECT object_id, workspace_id, current_choice_id, current_name, source_status, target_choice_id
FROM resolved"""

UPDATE_STATUS_LINKS_SQL = f"WITH {_DRIFT_CTES} SELECT * FROM updated"

INSERT_STATUS_LINKS_SQL = f"""WITH {_DRIFT_CTES}
SELECT * FROM updated
UNION ALL
SELECT (SELECT min(workspace_id) FROM pick), (SELECT min(choice_type_id) FROM pick),
       min(target_choice_id), object_id
FROM resolved
WHERE target_choice_id IS NOT NULL AND object_id NOT IN (SELECT object_id FROM links)
GROUP BY object_id"""
