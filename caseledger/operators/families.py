"""Production families: link produced parents and attachments by Bates number.

Within one production of a workspace, a document whose begin Bates equals its family's
begin-attachment Bates is the family's parent (``P``); every other produced document is
an attachment (``A``). Parents get the sorted list of their attachments' begin Bates;
attachments get the family key as parent Bates. All grouping is by
``(workspace_id, family key)``: a family is bounded by one document and its attachments.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseledger.functions.joins import broadcast_if_small
from caseledger.functions.lists import sorted_join
from caseledger.functions.text import blank_to_null, fold, same_text
from caseledger.sources.tables import Tables

# Roles of document fields in the family job, with the fragments their column name must
# contain (all of "with") and must not contain ("without"), ignoring case.
BATES_ROLES = (
    ("begin", ("beginbates",), ("attachment",)),
    ("end", ("endbates",), ("attachment",)),
    ("begin_attach", ("beginbates", "attachment"), ()),
    ("end_attach", ("endbates", "attachment"), ()),
    ("parent", ("production", "parent", "bates"), ()),
    ("child", ("production", "child", "bates"), ()),
)


def list_productions(artifacts: DataFrame) -> DataFrame:
    """Productions of every workspace, by name ignoring case, then exact name."""
    return (
        artifacts.filter(F.col("artifact_type") == "Production")
        .select(
            "workspace_id",
            F.col("artifact_id").alias("production_id"),
            F.col("text_identifier").alias("name"),
        )
        .orderBy(F.lower("name"), "name", "workspace_id", "production_id")
    )


def bates_field_catalog(artifacts: DataFrame) -> DataFrame:
    """Candidate fields (category 0, field type 10) for each Bates role, per workspace."""
    fields = artifacts.filter(
        (F.col("artifact_type") == "Field")
        & (F.col("category_id") == 0)
        & (F.col("field_type_id") == 10)
    )
    name = F.lower(F.col("column_name"))
    matches = []
    for role, required, forbidden in BATES_ROLES:
        cond = F.lit(True)
        for part in required:
            cond = cond & name.contains(part)
        for part in forbidden:
            cond = cond & ~name.contains(part)
        matches.append(F.when(cond, F.lit(role)))
    roles = F.filter(F.array(*matches), lambda r: r.isNotNull())
    return fields.select(
        "workspace_id",
        F.col("artifact_id").alias("field_id"),
        F.explode(roles).alias("role"),
        F.col("text_identifier").alias("display_name"),
        "column_name",
    )


def latest_productions(artifacts: DataFrame) -> DataFrame:
    """Default targets: each workspace's production with the largest artifact id."""
    return (
        artifacts.filter(F.col("artifact_type") == "Production")
        .groupBy("workspace_id")
        .agg(F.max("artifact_id").alias("production_id"))
    )


def chosen_productions(spark: SparkSession, productions: Iterable[tuple[int, int]]) -> DataFrame:
    """Targets named by workspace and production id."""
    return spark.createDataFrame(list(productions), "workspace_id bigint, production_id bigint")


def produced_files(doc_files: DataFrame, targets: DataFrame) -> DataFrame:
    """Files in their workspace's target production. Targets are about one row per workspace, so the files
    usually stay where they are: one production may hold most of them."""
    small = broadcast_if_small(targets.select("workspace_id", "production_id"))
    return doc_files.filter(F.col("production_id").isNotNull()).join(small, ["workspace_id", "production_id"], "left_semi")


def production_documents(docs: DataFrame, doc_files: DataFrame, targets: DataFrame) -> DataFrame:
    """Documents with at least one file in their workspace's target production."""
    produced = (
        produced_files(doc_files, targets)
        .select("workspace_id", F.col("document_id").alias("artifact_id"), "production_id")
        .distinct()
    )
    return docs.join(produced, ["workspace_id", "artifact_id"]).select(
        "workspace_id", "production_id", "artifact_id", "begin_bates", "begin_attach"
    )


def family_roles(scoped: DataFrame) -> DataFrame:
    """Adds ``role`` (``P`` or ``A``) and ``family_key`` (begin attachment, blank as NULL)."""
    role = F.when(same_text("begin_bates", "begin_attach"), F.lit("P")).otherwise(F.lit("A"))
    return scoped.withColumn("role", role).withColumn("family_key", blank_to_null("begin_attach"))


def family_children(roles: DataFrame, legacy_format: bool = False) -> DataFrame:
    """Per family: its attachments' begin Bates, sorted, joined by ``;``
    (``legacy_format``: XML-escaped)."""
    attachments = F.when(F.col("role") == "A", F.col("begin_bates"))
    return (
        roles.filter(F.col("family_key").isNotNull())
        .groupBy("workspace_id", fold("family_key").alias("_family"))
        .agg(
            F.min("family_key").alias("family_key"),
            sorted_join(attachments, ";", legacy=legacy_format).alias("children"),
        )
        .select("workspace_id", "family_key", "children")
    )


def with_family_links(
    docs: DataFrame,
    doc_files: DataFrame,
    targets: DataFrame,
    keep_stale: bool = False,
    legacy_format: bool = False,
) -> DataFrame:
    """The documents with their next parent and child Bates; other columns are unchanged.

    Produced parents get their family's child list and no parent; produced attachments
    get the family key when their family has a list, and no child list; documents
    outside the production keep their values. Earlier values of produced documents are
    discarded.

    ``keep_stale`` reproduces staging the old values before recomputing them: a parent
    keeps its old parent Bates, an attachment whose family has no list keeps its old
    parent Bates, and an attachment without a family key keeps its old values unless it
    held a child list, in which case both are cleared.
    """
    roles = family_roles(production_documents(docs, doc_files, targets)).withColumn(
        "_family", fold("family_key")
    )
    # One list per family, joined back. A document without a family key is a key of its own, so that
    # such documents don't meet in one task.
    attachments = F.when(F.col("role") == "A", F.col("begin_bates"))
    lists = (
        roles.filter(F.col("_family").isNotNull())
        .groupBy(F.col("workspace_id").alias("_workspace"), F.col("_family").alias("_listed"))
        .agg(sorted_join(attachments, ";", legacy=legacy_format).alias("children"))
    )
    alone = F.when(F.col("_family").isNull(), F.col("artifact_id"))
    same_family = (F.col("workspace_id") == F.col("_workspace")) & F.col("_family").eqNullSafe(F.col("_listed")) & alone.eqNullSafe(F.lit(None).cast("bigint"))
    linked = roles.join(lists, same_family, "left")
    is_parent = F.col("role") == "P"
    has_list = F.col("children").isNotNull()
    if keep_stale:
        current = docs.select(
            "workspace_id",
            "artifact_id",
            F.col("parent_bates").alias("_old_parent"),
            F.col("child_bates").alias("_old_child"),
        )
        linked = linked.join(current, ["workspace_id", "artifact_id"], "left")
        keyless = F.col("family_key").isNull()
        cleared = keyless & F.col("_old_child").isNotNull()
        parent = (
            F.when(is_parent, F.col("_old_parent"))
            .when(has_list, F.col("family_key"))
            .when(cleared, F.lit(None))
            .otherwise(F.col("_old_parent"))
        )
        child = (
            F.when(is_parent, F.col("children"))
            .when(keyless & ~cleared, F.col("_old_child"))
            .otherwise(F.lit(None))
        )
    else:
        parent = F.when(~is_parent & has_list, F.col("family_key"))
        child = F.when(is_parent, F.col("children"))
    new_values = linked.select(
        "workspace_id",
        "artifact_id",
        F.lit(True).alias("_scoped"),
        parent.cast("string").alias("_parent"),
        child.cast("string").alias("_child"),
    )
    scoped = F.col("_scoped").isNotNull()
    links = {
        c: F.when(scoped, F.col(new)).otherwise(F.col(c)).alias(c)
        for c, new in (("parent_bates", "_parent"), ("child_bates", "_child"))
    }
    joined = docs.join(new_values, ["workspace_id", "artifact_id"], "left")
    return joined.select(*[links.get(c, F.col(c)) for c in docs.columns])


def link_families(docs: DataFrame, doc_files: DataFrame, targets: DataFrame, **options: bool) -> DataFrame:
    """Next ``(workspace_id, artifact_id, parent_bates, child_bates)`` of every document; ``options``
    are those of ``with_family_links``."""
    linked = with_family_links(docs, doc_files, targets, **options)
    return linked.select("workspace_id", "artifact_id", "parent_bates", "child_bates")


def orphan_attachments(docs: DataFrame, doc_files: DataFrame, targets: DataFrame) -> DataFrame:
    """Produced attachments whose family parent is not in the same production.

    A quality check before delivery: such attachments reach the recipient without their
    parent. ``parent_artifact_id`` is the workspace document whose begin Bates is the
    family key (the withheld parent; the lowest id if several), NULL when the workspace
    has none. Families and Bates compare ignoring case and trailing blanks.
    """
    roles = family_roles(production_documents(docs, doc_files, targets)).withColumn(
        "_family", fold("family_key")
    )
    keyed = roles.filter(F.col("family_key").isNotNull())
    produced_parents = keyed.filter(F.col("role") == "P").select("workspace_id", "_family").distinct()
    orphans = keyed.filter(F.col("role") == "A").join(
        produced_parents, ["workspace_id", "_family"], "left_anti"
    )
    parents = (
        docs.filter(F.col("begin_bates").isNotNull())
        .groupBy("workspace_id", fold("begin_bates").alias("_family"))
        .agg(F.min("artifact_id").alias("parent_artifact_id"))
    )
    return orphans.join(parents, ["workspace_id", "_family"], "left").select(
        "workspace_id", "production_id", "family_key", "artifact_id", "begin_bates", "parent_artifact_id"
    )


# Jobs over the standard tables.


def list_productions_job(spark, root: str) -> DataFrame:
    return list_productions(Tables(spark, root).artifacts)


def bates_field_catalog_job(spark, root: str) -> DataFrame:
    return bates_field_catalog(Tables(spark, root).artifacts)


def production_documents_job(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return production_documents(t.docs, t.doc_files, latest_productions(t.artifacts))


def family_roles_job(spark, root: str) -> DataFrame:
    return family_roles(production_documents_job(spark, root))


def family_children_job(spark, root: str) -> DataFrame:
    return family_children(family_roles_job(spark, root))


def orphan_attachments_job(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return orphan_attachments(t.docs, t.doc_files, latest_productions(t.artifacts))


def production_family_link_job(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return link_families(t.docs, t.doc_files, latest_productions(t.artifacts))


# Reference SQL (DuckDB) of the jobs above, over views named like the tables.

LIST_PRODUCTIONS_SQL = """
SELECT workspace_id, artifact_id AS production_id, text_identifier AS name
FROM artifacts WHERE artifact_type = 'Production'
"""

BATES_FIELD_CATALOG_SQL = """
SELECT workspace_id, artifact_id AS field_id, role, text_identifier AS display_name, column_name
FROM (
  SELECT *, unnest([
    CASE WHEN lower(column_name) LIKE '%beginbates%' AND lower(column_name) NOT LIKE '%attachment%' THEN 'begin' END,
    CASE WHEN lower(column_name) LIKE '%endbates%' AND lower(column_name) NOT LIKE '%attachment%' THEN 'end' END,
    CASE WHEN lower(column_name) LIKE '%beginbates%' AND lower(column_name) LIKE '%attachment%' THEN 'begin_attach' END,
    CASE WHEN lower(column_name) LIKE '%endbates%' AND lower(column_name) LIKE '%attachment%' THEN 'end_attach' END,
    CASE WHEN lower(column_name) LIKE '%production%' AND lower(column_name) LIKE '%parent%'
              AND lower(column_name) LIKE '%bates%' THEN 'parent' END,
    CASE WHEN lower(column_name) LIKE '%production%' AND lower(column_name) LIKE '%child%'
              AND lower(column_name) LIKE '%bates%' THEN 'child' END]) AS role
  FROM artifacts
  WHERE artifact_type = 'Field' AND category_id = 0 AND field_type_id = 10)
WHERE role IS NOT NULL
"""

_TARGETS = """(SELECT workspace_id, max(artifact_id) AS production_id FROM artifacts
               WHERE artifact_type = 'Production' GROUP BY workspace_id)"""

PRODUCTION_DOCUMENTS_SQL = f"""
SELECT d.workspace_id, p.production_id, d.artifact_id, d.begin_bates, d.begin_attach
FROM docs d
JOIN (SELECT DISTINCT f.workspace_id, f.document_id, f.production_id
      FROM doc_files f JOIN {_TARGETS} t
        ON t.workspace_id = f.workspace_id AND t.production_id = f.production_id) p
  ON p.workspace_id = d.workspace_id AND p.document_id = d.artifact_id
"""

FAMILY_ROLES_SQL = f"""
SELECT *,
  CASE WHEN begin_bates IS NOT NULL AND begin_attach IS NOT NULL
            AND lower(rtrim(begin_bates)) = lower(rtrim(begin_attach)) THEN 'P' ELSE 'A' END AS role,
  CASE WHEN length(rtrim(begin_attach)) > 0 THEN begin_attach END AS family_key
FROM ({PRODUCTION_DOCUMENTS_SQL})
"""

FAMILY_CHILDREN_SQL = f"""
SELECT workspace_id, min(family_key) AS family_key,
  string_agg(CASE WHEN role = 'A' THEN begin_bates END, ';'
             ORDER BY lower(CASE WHEN role = 'A' THEN begin_bates END),
                      CASE WHEN role = 'A' THEN begin_bates END) AS children
FROM ({FAMILY_ROLES_SQL})
WHERE family_key IS NOT NULL
GROUP BY workspace_id, lower(rtrim(family_key))
"""

PRODUCTION_FAMILY_LINK_SQL = f"""
WITH roles AS ({FAMILY_ROLES_SQL}),
children AS ({FAMILY_CHILDREN_SQL})
SELECT d.workspace_id, d.artifact_id,
  CASE WHEN r.artifact_id IS NULL THEN d.parent_bates
       WHEN r.role = 'A' AND c.children IS NOT NULL THEN r.family_key END AS parent_bates,
  CASE WHEN r.artifact_id IS NULL THEN d.child_bates
       WHEN r.role = 'P' THEN c.children END AS child_bates
FROM docs d
LEFT JOIN roles r ON r.workspace_id = d.workspace_id AND r.artifact_id = d.artifact_id
LEFT JOIN children c ON c.workspace_id = r.workspace_id
                    AND lower(rtrim(c.family_key)) = lower(rtrim(r.family_key))
"""

ORPHAN_ATTACHMENTS_SQL = f"""
WITH roles AS ({FAMILY_ROLES_SQL}),
parents AS (
  SELECT workspace_id, lower(rtrim(begin_bates)) AS fam, min(artifact_id) AS parent_artifact_id
  FROM docs WHERE begin_bates IS NOT NULL GROUP BY 1, 2)
SELECT r.workspace_id, r.production_id, r.family_key, r.artifact_id, r.begin_bates, p.parent_artifact_id
FROM roles r
LEFT JOIN parents p ON p.workspace_id = r.workspace_id AND p.fam = lower(rtrim(r.family_key))
WHERE r.role = 'A' AND r.family_key IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM roles q
                  WHERE q.workspace_id = r.workspace_id AND q.role = 'P'
                    AND lower(rtrim(q.family_key)) = lower(rtrim(r.family_key)))
"""
