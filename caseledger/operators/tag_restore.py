"""Document tags as they were at a past moment, found by undoing later changes.

The audit history says which choices each edit set or unset on a document. The first edit
after the moment that touched a choice tells what stood before it: a choice that had to be
set was missing, one that was unset was there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseledger import config
from caseledger.functions.xml import AUDIT_SCHEMA, audit_fields, is_malformed, parse_payload
from caseledger.sources.sinks import job_dir, publish_table
from caseledger.sources.tables import Tables, columns_of, schema_of

# A cutoff before all records.
EVER = "0001-01-01 00:00:00"


def choice_edits(audit: DataFrame, docs: DataFrame, cutoff: str, action: int = config.FIELD_EDIT_ACTION) -> DataFrame:
    """Choices that each document edit since ``cutoff`` set or unset, as arrays. The details are kept
    only of records that can't be parsed, which are marked ``malformed``."""
    since = audit.filter((F.col("action") == action) & (F.col("ts") >= F.lit(cutoff).cast("timestamp_ntz")))
    edits = since.join(docs.select("workspace_id", "artifact_id"), ["workspace_id", "artifact_id"], "left_semi")
    parsed = edits.withColumn("xml", parse_payload("details", AUDIT_SCHEMA)).withColumn("malformed", is_malformed(F.col("xml")))

    def choices(element: str) -> F.Column:
        texts = F.flatten(F.transform(audit_fields(F.col("xml")), lambda f: F.coalesce(f[element], F.array())))
        ids = F.transform(texts, lambda text: text.try_cast("bigint"))
        return F.when(~F.col("malformed"), F.coalesce(ids, F.array().cast("array<bigint>"))).alias(element)

    return parsed.select(
        "workspace_id", "artifact_id", "record_id", "ts", choices("setChoice"), choices("unsetChoice"),
        "malformed", F.when(F.col("malformed"), F.col("details")).alias("details"),
    )


def choice_changes(edits: DataFrame) -> DataFrame:
    """``(workspace_id, object_id, ts, record_id, choice_id, had)``: whether a document had a choice before an edit
    that changed it. An edit that both sets and unsets a choice says nothing about it."""
    change = lambda some, others, had: F.transform(
        F.array_except(some, others), lambda c: F.struct(c.alias("choice_id"), F.lit(had).alias("had"))
    )
    changes = F.concat(change("setChoice", "unsetChoice", False), change("unsetChoice", "setChoice", True))
    return edits.filter(~F.col("malformed")).select(
        "workspace_id", F.col("artifact_id").alias("object_id"), "ts", "record_id", F.inline(changes)
    )


def known_choices(artifacts: DataFrame) -> DataFrame:
    """Each choice that belongs to a choice type, with the type's id."""
    return (
        artifacts.filter((F.col("artifact_type") == "Choice") & F.col("choice_type_id").isNotNull())
        .groupBy("workspace_id", F.col("artifact_id").alias("choice_id"))
        .agg(F.min("choice_type_id").alias("choice_type_id"))
    )


def earlier_choices(edits: DataFrame, artifacts: DataFrame) -> DataFrame:
    """``(workspace_id, object_id, choice_id, choice_type_id, had)``: whether a document had a choice
    before its first edit."""
    first = choice_changes(edits).groupBy("workspace_id", "object_id", "choice_id").agg(F.min(F.struct("ts", "record_id", "had")).alias("first"))
    return first.join(known_choices(artifacts), ["workspace_id", "choice_id"]).select(
        "workspace_id", "object_id", "choice_id", "choice_type_id", "first.had"
    )


def restore_links(choice_links: DataFrame, earlier: DataFrame) -> DataFrame:
    """Links without the choices that a document lacked, and with those it had. Other links stay."""
    keys, columns = ["workspace_id", "object_id", "choice_id"], columns_of("choice_links")
    kept = choice_links.join(earlier.filter(~F.col("had")), keys, "left_anti")
    back = earlier.filter("had").join(choice_links, keys, "left_anti")
    return kept.select(*columns).unionByName(back.select(*columns))


def tags_when_produced(docs: DataFrame, doc_files: DataFrame, choice_links: DataFrame, audit: DataFrame, artifacts: DataFrame) -> DataFrame:
    """The choices that each produced document carried when its production was created, one row each, with the
    choice's type and name and whether it is ``still_set``.

    Every production has its own moment: the first change of a choice since then tells whether the document had it
    before, and a choice without such a change stands as it does today."""
    document = ["workspace_id", "production_id", "artifact_id"]
    productions = artifacts.filter(F.col("artifact_type") == "Production").groupBy("workspace_id", F.col("artifact_id").alias("production_id")).agg(F.min("created_on").alias("created_on"))
    produced = (
        doc_files.filter(F.col("production_id").isNotNull())
        .select("workspace_id", "production_id", F.col("document_id").alias("artifact_id")).distinct()
        .join(productions, ["workspace_id", "production_id"])
        .join(docs.select("workspace_id", "artifact_id"), ["workspace_id", "artifact_id"], "left_semi")
    )
    changes = choice_changes(choice_edits(audit, produced, EVER)).withColumnRenamed("object_id", "artifact_id")
    since = (
        changes.join(known_choices(artifacts), ["workspace_id", "choice_id"], "left_semi")
        .join(produced, ["workspace_id", "artifact_id"]).filter(F.col("ts") >= F.col("created_on"))
        .groupBy(*document, "choice_id").agg(F.min(F.struct("ts", "record_id", "had")).alias("first"))
        .select(*document, "choice_id", F.col("first.had").alias("had"), F.lit(False).alias("set"))
    )
    today = (
        choice_links.select("workspace_id", F.col("object_id").alias("artifact_id"), "choice_id").distinct()
        .join(produced, ["workspace_id", "artifact_id"])
        .select(*document, "choice_id", F.lit(None).cast("boolean").alias("had"), F.lit(True).alias("set"))
    )
    carried = today.unionByName(since).filter("choice_id <> 0").groupBy(*document, "choice_id").agg(F.max("had").alias("had"), F.max("set").alias("still_set"))
    names = artifacts.filter(F.col("artifact_type") == "Choice").groupBy("workspace_id", F.col("artifact_id").alias("choice_id")).agg(
        F.min(F.struct("choice_type", "text_identifier")).alias("choice"))
    return carried.filter(F.coalesce("had", "still_set")).join(names, ["workspace_id", "choice_id"], "left").select(
        *document, "choice_id", "choice.choice_type", F.col("choice.text_identifier").alias("choice_name"), "still_set"
    )


def tags_when_produced_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return tags_when_produced(t.docs, t.doc_files, t.choice_links, t.audit_records, t.artifacts)


def tag_restore(
    spark: SparkSession, root: str, cutoff: str = config.DEFAULT_RESTORE_CUTOFF, run_id: str | None = None
) -> DataFrame:
    """Write the choice links as they were at ``cutoff`` as a new version and return them.
    Edits that can't be parsed are written beside them, to be looked at by hand."""
    t = Tables(spark, root)
    folder = job_dir(spark, "tag_restore", run_id)
    edits = choice_edits(t.audit_records, t.docs, cutoff)
    publish_table(edits, f"{folder}/edits")
    edits = spark.read.schema(edits.schema).parquet(f"{folder}/edits")
    unparsed = edits.filter("malformed").select("workspace_id", "record_id", "artifact_id", "ts", "details")
    publish_table(unparsed, f"{folder}/unparsed_edits")
    publish_table(restore_links(t.choice_links, earlier_choices(edits, t.artifacts)), f"{folder}/choice_links")
    return spark.read.schema(schema_of("choice_links")).parquet(f"{folder}/choice_links")
