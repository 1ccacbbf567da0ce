"""Audit-log analysis: who changed which field on which documents, and when.

Audit records are the largest table. Every query filters them (action, period, user)
and joins them to documents on ``(workspace_id, artifact_id)`` before the XML details
are parsed, so only selected payloads are ever parsed. Mass edits share one exact
timestamp; counting distinct documents per timestamp groups on
``(workspace, user, field, ts)`` and lets Spark's distinct-aggregate planning spread the
documents of one large edit across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseledger import config
from caseledger.config import Period, month_period
from caseledger.functions.text import person_name
from caseledger.functions.timeutil import in_period
from caseledger.functions.xml import (
    AUDIT_SCHEMA,
    audit_fields,
    is_malformed,
    mentioned_field_ids,
    parse_payload,
)
from caseledger.sources.tables import Tables

VALUE_LIMIT = 100


def find_users(workspaces: DataFrame, user_accounts: DataFrame, fragment: str) -> DataFrame:
    """Users sharing a group with a workspace whose ``"Last, First"`` contains ``fragment``."""
    users = (
        user_accounts.select(
            "user_id",
            person_name("last_name", "first_name").alias("full_name"),
            F.explode("group_ids").alias("group_id"),
        )
        .filter(F.lower(F.col("full_name")).contains(fragment.lower()))
    )
    groups = workspaces.select("workspace_id", F.explode("group_ids").alias("group_id")).distinct()
    return groups.join(users, "group_id").select("workspace_id", "user_id", "full_name").distinct()


def audit_time_range(audit: DataFrame) -> DataFrame:
    """Earliest and latest audit time per workspace."""
    return audit.groupBy("workspace_id").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )


def field_mentions(
    audit: DataFrame,
    action: int,
    period: Period | None = None,
    users: Sequence[int] | None = None,
    fields: Sequence[int] | None = None,
) -> DataFrame:
    """One row per record of ``action`` and each distinct field id its details mention."""
    cond = F.col("action") == action
    if period is not None:
        cond = cond & in_period("ts", period)
    if users is not None:
        cond = cond & F.col("user_id").isin(list(users))
    wanted = F.col("field_id").isNotNull() if fields is None else F.col("field_id").isin(list(fields))
    return audit.filter(cond).select(
        "workspace_id",
        "user_id",
        "ts",
        "artifact_id",
        F.explode(mentioned_field_ids("details")).alias("field_id"),
    ).filter(wanted)


def edited_documents(
    audit: DataFrame,
    period: Period | None,
    action: int = config.FIELD_EDIT_ACTION,
    users: Sequence[int] | None = None,
    fields: Sequence[int] | None = None,
) -> DataFrame:
    """Distinct documents per workspace, user, field and exact timestamp; by default of all users
    and fields."""
    mentions = field_mentions(audit, action, period, users, fields)
    return mentions.groupBy("workspace_id", "user_id", "field_id", "ts").agg(
        F.countDistinct("artifact_id").alias("documents")
    )


def edit_events(
    audit: DataFrame,
    action: int = config.FIELD_EDIT_ACTION,
    users: Sequence[int] | None = None,
    fields: Sequence[int] | None = None,
) -> DataFrame:
    """Edit events (repeats counted) per workspace, user, field and timestamp."""
    mentions = field_mentions(audit, action, users=users, fields=fields)
    return mentions.groupBy("workspace_id", "user_id", "field_id", "ts").agg(F.count(F.lit(1)).alias("events"))


def _cut(c: F.Column) -> F.Column:
    return F.substring(c, 1, VALUE_LIMIT)


def audit_field_changes(
    audit: DataFrame, docs: DataFrame, users: Sequence[int] | None = None
) -> DataFrame:
    """One row per ``auditElement/field`` node of document audit records: field name and the
    first set and unset choice, each cut to 100 characters. A record without such a node
    gives one row of NULLs; unparsable details also set ``malformed``."""
    records = audit if users is None else audit.filter(F.col("user_id").isin(list(users)))
    on_docs = records.join(
        docs.select("workspace_id", "artifact_id", "control_number"), ["workspace_id", "artifact_id"]
    )
    parsed = on_docs.withColumn("_xml", parse_payload("details", AUDIT_SCHEMA))
    nodes = parsed.select(
        "workspace_id",
        "record_id",
        "artifact_id",
        "control_number",
        "user_id",
        "ts",
        is_malformed(F.col("_xml")).alias("malformed"),
        F.explode_outer(audit_fields(F.col("_xml"))).alias("_field"),
    )
    return nodes.select(
        "workspace_id",
        "record_id",
        "artifact_id",
        "control_number",
        "user_id",
        "ts",
        _cut(F.col("_field._name")).alias("field_name"),
        _cut(F.get(F.col("_field.setChoice"), 0)).alias("set_choice"),
        _cut(F.get(F.col("_field.unsetChoice"), 0)).alias("unset_choice"),
        "malformed",
    )


def choice_history(changes: DataFrame, artifacts: DataFrame, newest_first: bool = False) -> DataFrame:
    """Field changes with the set and unset choice ids named.

    Most changes set or unset no choice. Their lookup key holds the record id as well, so that
    they spread over all tasks instead of meeting in one for each workspace. ``newest_first`` sorts
    the whole history for a reader.
    """
    choices = artifacts.filter(F.col("artifact_type") == "Choice").select(
        "workspace_id", "artifact_id", "text_identifier", F.lit(0).cast("bigint").alias("_spread")
    )
    set_names = choices.select(
        "workspace_id",
        "_spread",
        F.col("artifact_id").alias("_set_id"),
        F.col("text_identifier").alias("set_choice_name"),
    )
    unset_names = choices.select(
        "workspace_id",
        "_spread",
        F.col("artifact_id").alias("_unset_id"),
        F.col("text_identifier").alias("unset_choice_name"),
    )
    spread = lambda key: F.when(F.col(key).isNull(), F.col("record_id")).otherwise(0)
    named = (
        changes.withColumn("_set_id", F.col("set_choice").try_cast("bigint"))
        .withColumn("_unset_id", F.col("unset_choice").try_cast("bigint"))
        .withColumn("_spread", spread("_set_id"))
        .join(set_names, ["workspace_id", "_set_id", "_spread"], "left")
        .withColumn("_spread", spread("_unset_id"))
        .join(unset_names, ["workspace_id", "_unset_id", "_spread"], "left")
        .drop("_set_id", "_unset_id", "_spread")
    )
    return named.orderBy(F.col("ts").desc(), "workspace_id", "record_id") if newest_first else named


def daily_activity_approx(audit: DataFrame, precision: int = 14) -> DataFrame:
    """Distinct documents and users per workspace and day, as doubles for monitoring.

    Sketches of ``2 ** precision`` buckets merge within each task before they are shuffled. They
    stay small and nearly exact for small groups, and are off by about 1 % in large ones.
    """
    estimate = lambda c: F.hll_sketch_estimate(F.hll_sketch_agg(c, precision)).cast("double")
    return audit.groupBy("workspace_id", F.date_format("ts", "yyyy-MM-dd").alias("day")).agg(
        estimate("artifact_id").alias("approx_artifacts"), estimate("user_id").alias("approx_users")
    )


# Jobs over the standard tables.


def find_users_job(spark, root: str, fragment: str = config.DEFAULT_USER_FRAGMENT) -> DataFrame:
    t = Tables(spark, root)
    return find_users(t.workspaces, t.user_accounts, fragment)


def audit_time_range_job(spark, root: str) -> DataFrame:
    return audit_time_range(Tables(spark, root).audit_records)


def edited_documents_job(spark, root: str, month: str = config.DEFAULT_MONTH) -> DataFrame:
    return edited_documents(Tables(spark, root).audit_records, month_period(month))


def edit_events_job(spark, root: str) -> DataFrame:
    return edit_events(Tables(spark, root).audit_records)


def audit_field_changes_job(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return audit_field_changes(t.audit_records, t.docs)


def audit_choice_history_job(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return choice_history(audit_field_changes(t.audit_records, t.docs), t.artifacts)


def audit_daily_activity_approx_job(spark, root: str) -> DataFrame:
    return daily_activity_approx(Tables(spark, root).audit_records)


# Reference SQL (DuckDB) of the jobs above, over views named like the tables. DuckDB has no
# XML functions, so the field-change queries have no reference SQL here; their tests use
# hand-built payloads instead.

FIND_USERS_SQL = """
SELECT DISTINCT w.workspace_id, u.user_id, u.full_name
FROM (SELECT DISTINCT workspace_id, unnest(group_ids) AS g FROM workspaces) w
JOIN (SELECT user_id, coalesce(last_name, '') || ', ' || coalesce(first_name, '') AS full_name,
             unnest(group_ids) AS g FROM user_accounts) u USING (g)
WHERE contains(lower(u.full_name), 'wyn')
"""

AUDIT_TIME_RANGE_SQL = """
SELECT workspace_id, min(ts) AS first_ts, max(ts) AS last_ts FROM audit_records GROUP BY workspace_id
"""

_MENTIONS = """(SELECT workspace_id, user_id, ts, artifact_id,
        unnest(list_distinct(list_transform(
          regexp_extract_all(details, 'field id="(-?[0-9]+)"', 1), lambda x: TRY_CAST(x AS BIGINT)))) AS field_id
   FROM audit_records WHERE action = 4 {extra})"""

EDITED_DOCUMENTS_SQL = f"""
SELECT workspace_id, user_id, field_id, ts, count(DISTINCT artifact_id) AS documents
FROM {_MENTIONS.format(extra="AND ts BETWEEN TIMESTAMP '2026-11-01 00:00:00' AND TIMESTAMP '2026-11-30 23:59:59.999999'")}
WHERE field_id IS NOT NULL
GROUP BY workspace_id, user_id, field_id, ts
"""

EDIT_EVENTS_SQL = f"""
SELECT workspace_id, user_id, field_id, ts, count(*) AS events
FROM {_MENTIONS.format(extra="")}
WHERE field_id IS NOT NULL
GROUP BY workspace_id, user_id, field_id, ts
"""

AUDIT_DAILY_ACTIVITY_EXACT_SQL = """
SELECT workspace_id, strftime(ts, '%Y-%m-%d') AS day,
       count(DISTINCT artifact_id) AS approx_artifacts, count(DISTINCT user_id) AS approx_users
FROM audit_records GROUP BY 1, 2
"""

EDIT_DOCUMENTS_ALL_TIME_SQL = f"""
SELECT workspace_id, user_id, field_id, ts, count(DISTINCT artifact_id) AS documents
FROM {_MENTIONS.format(extra="")}
WHERE field_id IS NOT NULL
GROUP BY workspace_id, user_id, field_id, ts
"""
