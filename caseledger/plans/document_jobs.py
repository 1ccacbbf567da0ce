"""Document jobs that change stored documents and files or deliver them: date fill, family links,
production image replacement, and building and delivering productions.

Each writes what it is about to change first (a backup or a staging table), then the
next version of the table with only its own columns changed, and returns the changed
columns as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseledger.operators import dates, families, images, productions
from caseledger.sources.sinks import job_dir, new_run_id, publish_table
from caseledger.sources.tables import Tables, schema_of

_KEYS = ["workspace_id", "artifact_id"]


def document_date_fill(
    spark: SparkSession, root: str, scope: dates.Scope = None, run_id: str | None = None
) -> DataFrame:
    """Back up the scoped documents' dates under ``run_id`` (refusing an existing backup),
    then write the next docs with filled primary and sort dates."""
    run_id = run_id or new_run_id("dates")
    docs = Tables(spark, root).docs
    dates.write_backup(spark, docs, scope, run_id)
    folder = job_dir(spark, "document_date_fill", run_id)
    publish_table(dates.with_filled_dates(docs, scope), f"{folder}/docs", mode="errorifexists")
    written = spark.read.schema(schema_of("docs")).parquet(f"{folder}/docs")
    return written.select(*_KEYS, "primary_date", "sort_date")


def production_family_link(
    spark: SparkSession, root: str, targets: DataFrame | None = None, run_id: str | None = None
) -> DataFrame:
    """Link produced families and write the next docs with only parent and child Bates changed."""
    t = Tables(spark, root)
    targets = families.latest_productions(t.artifacts) if targets is None else targets
    next_docs = families.with_family_links(t.docs, t.doc_files, targets)
    folder = job_dir(spark, "production_family_link", run_id)
    publish_table(next_docs, f"{folder}/docs", mode="errorifexists")
    written = spark.read.schema(schema_of("docs")).parquet(f"{folder}/docs")
    return written.select(*_KEYS, "parent_bates", "child_bates")


def production_image_replace(
    spark: SparkSession, root: str, targets: DataFrame | None = None, run_id: str | None = None
) -> DataFrame:
    """Stage the selected images with original and new location, then write the next
    doc_files with only the location changed."""
    t = Tables(spark, root)
    targets = families.latest_productions(t.artifacts) if targets is None else targets
    folder = job_dir(spark, "production_image_replace", run_id)
    selected = images.production_images(t.doc_files, t.docs, t.choice_links, t.artifacts, targets)
    publish_table(images.with_new_location(selected), f"{folder}/staged_images", mode="errorifexists")
    staged = spark.read.parquet(f"{folder}/staged_images")
    publish_table(images.apply_image_locations(t.doc_files, staged), f"{folder}/doc_files", mode="errorifexists")
    written = spark.read.schema(schema_of("doc_files")).parquet(f"{folder}/doc_files")
    return written.select("workspace_id", "file_id", "guid", "location")


def production_build(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Assemble every workspace's next production and write the next docs with only its Bates columns changed."""
    t = Tables(spark, root)
    folder = job_dir(spark, "production_build", run_id)
    production = productions.numbered_production(t.docs, t.choice_links, t.artifacts, f"{folder}/ordered_documents")
    publish_table(production, f"{folder}/production")
    written = spark.read.schema(production.schema).parquet(f"{folder}/production")
    publish_table(productions.with_bates_numbers(t.docs, written), f"{folder}/docs")
    return written


def production_delivery(
    spark: SparkSession, root: str, targets: DataFrame | None = None, run_id: str | None = None
) -> DataFrame:
    """Write two load files per production and return the lines of the first: ``images`` has a line for each page,
    ``documents`` each document's data as CSV, both in order of delivery.

    One task writes a production's file from start to end, as it must be a single one; its lines are sorted on disk."""
    t = Tables(spark, root)
    targets = families.latest_productions(t.artifacts) if targets is None else targets
    folder, production = job_dir(spark, "production_delivery", run_id), ["workspace_id", "production_id"]
    lines = productions.delivery_lines(t.docs, t.doc_files, targets, f"{folder}/ordered_pages")
    publish_table(lines, f"{folder}/lines")
    written = spark.read.schema(lines.schema).parquet(f"{folder}/lines")

    def in_order(rows: DataFrame):
        return rows.repartition(*production).sortWithinPartitions(*production, "line_number").drop("line_number").write.partitionBy(*production)

    in_order(written.select(*production, "line_number", "line")).text(f"{folder}/images")
    in_order(productions.delivered_documents(t.docs, written)).option("header", True).option("escape", '"').csv(f"{folder}/documents")
    return written.select(*production, "line_number", "file_id", "line")
