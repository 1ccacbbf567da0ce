"""Document dates: fill missing primary dates from each document's best date and missing
sort dates from its family head's best date.

A document's family key is its family group, or its own control number when the group is
NULL or blank; its best date is the first known of sent, received, modified and created.
A family head is a scoped document whose control number is its family key and which has
a best date. Both fills read one snapshot, so a filled primary date never feeds a sort date.

``scope`` selects documents, like a saved search: ``None`` for every document, a
DataFrame of ``(workspace_id, artifact_id)`` keys, or a boolean Column over ``docs``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseledger.functions.text import fold, has_text, same_text
from caseledger.sources.sinks import new_run_id, publish_table, shared_dir
from caseledger.sources.tables import Tables

Scope = DataFrame | Column | None
_KEYS = ["workspace_id", "artifact_id"]


def _in_scope(docs: DataFrame, scope: Scope) -> DataFrame:
    """``docs`` with a boolean ``_scoped`` column."""
    if scope is None:
        return docs.withColumn("_scoped", F.lit(True))
    if isinstance(scope, Column):
        return docs.withColumn("_scoped", F.coalesce(scope, F.lit(False)))
    keys = scope.select(*_KEYS).distinct().withColumn("_hit", F.lit(True))
    return docs.join(keys, _KEYS, "left").withColumn(
        "_scoped", F.coalesce(F.col("_hit"), F.lit(False))
    ).drop("_hit")


def search_scope(docs: DataFrame, scope: Scope = None) -> DataFrame:
    """The scoped documents."""
    return _in_scope(docs, scope).filter("_scoped").drop("_scoped")


def family_key() -> Column:
    """A document's family group, or its own control number if it belongs to none."""
    return F.when(has_text("family_group"), F.col("family_group")).otherwise(F.col("control_number"))


def _dated(docs: DataFrame) -> DataFrame:
    best = F.coalesce("sent_at", "received_at", "modified_at", "created_at")
    return docs.withColumn("family_key", family_key()).withColumn("best_date", best)


def document_dates(docs: DataFrame, scope: Scope = None) -> DataFrame:
    """Family key and best date of each scoped document, with its stored dates."""
    return _dated(search_scope(docs, scope)).select(
        "workspace_id",
        "artifact_id",
        "control_number",
        "family_key",
        "best_date",
        "primary_date",
        "sort_date",
    )


def backup_dates(docs: DataFrame, scope: Scope = None) -> DataFrame:
    """Stored primary and sort dates of every scoped document, before any change."""
    return search_scope(docs, scope).select("workspace_id", "artifact_id", "primary_date", "sort_date")


def family_head_dates(dated: DataFrame) -> DataFrame:
    """Scoped documents that head their family and offer a best date."""
    heads = dated.filter(same_text("control_number", "family_key") & F.col("best_date").isNotNull())
    return heads.select("workspace_id", "family_key", "artifact_id", "control_number", "best_date")


def with_filled_dates(docs: DataFrame, scope: Scope = None) -> DataFrame:
    """The documents with their next primary and sort dates; other columns are unchanged.

    The earliest head date of each family comes from one window over
    ``(workspace, folded family key)``: the documents are scanned and shuffled once. A
    document without a family key is its own partition.
    """
    marked = _dated(_in_scope(docs, scope)).withColumn("_family", fold("family_key"))
    per_family = Window.partitionBy(
        "workspace_id", "_family", F.when(F.col("_family").isNull(), F.col("artifact_id"))
    )
    is_head = (
        F.col("_scoped")
        & same_text("control_number", "family_key")
        & F.col("best_date").isNotNull()
    )
    head_date = F.min(F.when(is_head, F.col("best_date"))).over(per_family)
    scoped = F.col("_scoped")
    primary = F.when(scoped & F.col("primary_date").isNull(), F.col("best_date")).otherwise(
        F.col("primary_date")
    )
    sort = F.when(scoped & F.col("sort_date").isNull(), head_date).otherwise(F.col("sort_date"))
    filled = {"primary_date": primary.alias("primary_date"), "sort_date": sort.alias("sort_date")}
    return marked.select(*[filled.get(c, F.col(c)) for c in docs.columns])


def fill_dates(docs: DataFrame, scope: Scope = None) -> DataFrame:
    """Next ``(workspace_id, artifact_id, primary_date, sort_date)`` of every document."""
    return with_filled_dates(docs, scope).select(*_KEYS, "primary_date", "sort_date")


def fill_primary_date(docs: DataFrame, scope: Scope = None) -> DataFrame:
    """Next primary date of every document: a missing one becomes the document's best date."""
    marked = _dated(_in_scope(docs, scope))
    primary = F.when(F.col("_scoped") & F.col("primary_date").isNull(), F.col("best_date")).otherwise(
        F.col("primary_date")
    )
    return marked.select(*_KEYS, primary.alias("primary_date"))


def fill_sort_date(docs: DataFrame, scope: Scope = None) -> DataFrame:
    """Next sort date of every document: a missing one becomes its family head's best date."""
    return fill_dates(docs, scope).select(*_KEYS, "sort_date")


# Jobs over the standard tables (scope: every document).


def document_dates_job(spark, root: str) -> DataFrame:
    return document_dates(Tables(spark, root).docs)


def backup_path(spark, run_id: str) -> str:
    return f"{shared_dir(spark)}/caseledger/backups/document_dates/{run_id}"


def write_backup(spark, docs: DataFrame, scope: Scope = None, run_id: str | None = None) -> DataFrame:
    """Write the scoped documents' dates as a table named by ``run_id`` and return it as written;
    an existing backup is never replaced."""
    path = backup_path(spark, run_id or new_run_id("dates"))
    backup = backup_dates(docs, scope)
    publish_table(backup, path, mode="errorifexists")
    return spark.read.schema(backup.schema).parquet(path)


def backup_dates_job(spark, root: str, run_id: str | None = None) -> DataFrame:
    return write_backup(spark, Tables(spark, root).docs, run_id=run_id)


def family_head_dates_job(spark, root: str) -> DataFrame:
    return family_head_dates(document_dates(Tables(spark, root).docs))


def fill_primary_date_job(spark, root: str) -> DataFrame:
    return fill_primary_date(Tables(spark, root).docs)


def fill_sort_date_job(spark, root: str) -> DataFrame:
    return fill_sort_date(Tables(spark, root).docs)


# Reference SQL (DuckDB) of the jobs above, over views named like the tables.

DOCUMENT_DATES_SQL = """
SELECT workspace_id, artifact_id, control_number,
  CASE WHEN length(rtrim(family_group)) > 0 THEN family_group ELSE control_number END AS family_key,
  coalesce(sent_at, received_at, modified_at, created_at) AS best_date, primary_date, sort_date
FROM docs
"""

BACKUP_DATES_SQL = "SELECT workspace_id, artifact_id, primary_date, sort_date FROM docs"

FAMILY_HEAD_DATES_SQL = f"""
SELECT workspace_id, family_key, artifact_id, control_number, best_date
FROM ({DOCUMENT_DATES_SQL})
WHERE lower(rtrim(control_number)) = lower(rtrim(family_key)) AND best_date IS NOT NULL
"""

FILL_PRIMARY_DATE_SQL = """
SELECT workspace_id, artifact_id,
  coalesce(primary_date, coalesce(sent_at, received_at, modified_at, created_at)) AS primary_date
FROM docs
"""

FILL_SORT_DATE_SQL = f"""
SELECT d.workspace_id, d.artifact_id, coalesce(d.sort_date, h.head_date) AS sort_date
FROM ({DOCUMENT_DATES_SQL}) d
LEFT JOIN (SELECT workspace_id, lower(rtrim(family_key)) AS fam, min(best_date) AS head_date
           FROM ({FAMILY_HEAD_DATES_SQL}) GROUP BY 1, 2) h
  ON h.workspace_id = d.workspace_id AND h.fam = lower(rtrim(d.family_key))
"""

DOCUMENT_DATE_FILL_SQL = f"""
SELECT p.workspace_id, p.artifact_id, p.primary_date, s.sort_date
FROM ({FILL_PRIMARY_DATE_SQL}) p JOIN ({FILL_SORT_DATE_SQL}) s USING (workspace_id, artifact_id)
"""
