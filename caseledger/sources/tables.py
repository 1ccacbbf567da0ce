"""Declared schemas of the platform's tables and their readers.

A table named ``t`` lives at ``<root>/t.parquet``, which may be one file or a folder of
part files. Batch reads apply the declared schema, so a file with other column types
fails early instead of producing wrongly typed results, and Catalyst prunes columns and
pushes filters into the Parquet scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "workspaces": (
        "workspace_id bigint, name string, client_number string, client_name string, "
        "matter_number string, matter_name string, status string, created_on timestamp_ntz, "
        "created_by string, keywords string, notes string, db_location string, "
        "apps array<struct<app: string, installed: boolean>>, group_ids array<bigint>"
    ),
    "workspace_stats": (
        "workspace_id bigint, date_key int, cold_state int, ts timestamp_ntz, "
        "billable_bytes bigint, linked_bytes bigint, is_repository boolean"
    ),
    "user_groups": "group_id bigint, name string",
    "user_accounts": (
        "user_id bigint, first_name string, last_name string, email string, enabled boolean, "
        "group_ids array<bigint>"
    ),
    "registry": (
        "workspace_id bigint, name string, client_name string, client_number string, "
        "matter_number string, matter_name string, status string, created_on timestamp_ntz, "
        "deleted_on timestamp_ntz"
    ),
    "ledger": (
        "workspace_id bigint, billing_month string, billable_gb decimal(10,2), "
        "published_gb decimal(10,2), archive_gb decimal(10,2), user_count bigint, "
        "user_list string, translation_units bigint, page_count bigint, "
        "deleted_on timestamp_ntz"
    ),
    "mgmt_objects": (
        "object_id bigint, object_type string, client_number string, matter_number string, "
        "workspace_id bigint, created_by string, created_on timestamp_ntz, name string, "
        "case_team string, analyst string"
    ),
    "choice_links": "workspace_id bigint, choice_type_id bigint, choice_id bigint, object_id bigint",
    "docs": (
        "workspace_id bigint, artifact_id bigint, control_number string, family_group string, "
        "sent_at timestamp_ntz, received_at timestamp_ntz, modified_at timestamp_ntz, "
        "created_at timestamp_ntz, primary_date timestamp_ntz, sort_date timestamp_ntz, "
        "begin_bates string, end_bates string, begin_attach string, end_attach string, "
        "parent_bates string, child_bates string, image_count int, processing_file_id bigint, "
        "custodian string, admin_value string, "
        "term_hits array<struct<report_id: bigint, term_id: bigint>>"
    ),
    "doc_files": (
        "workspace_id bigint, file_id bigint, guid string, document_id bigint, filename string, "
        "page_order int, file_type int, rotation int, identifier string, location string, "
        "size bigint, details string, billable boolean, production_id bigint, "
        "bates_number string"
    ),
    "artifacts": (
        "workspace_id bigint, artifact_id bigint, artifact_type string, "
        "created_on timestamp_ntz, text_identifier string, published_bytes bigint, "
        "published_documents bigint, translated_text string, choice_type_id bigint, "
        "object_type string, choice_type string, column_name string, category_id int, "
        "field_type_id int"
    ),
    "audit_records": (
        "workspace_id bigint, record_id bigint, artifact_id bigint, user_id bigint, "
        "action int, ts timestamp_ntz, details string"
    ),
}

TABLE_NAMES = tuple(SCHEMAS)


def schema_of(name: str) -> str:
    """Declared schema of a table, as DDL."""
    return SCHEMAS[name]


def _top_level_fields(ddl: str) -> list[str]:
    fields, depth, current = [], 0, []
    for ch in ddl:
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        if ch == "," and depth == 0:
            fields.append("".join(current).strip())
            current = []
        else:
            current.append(ch)
    fields.append("".join(current).strip())
    return fields


def columns_of(name: str) -> list[str]:
    """Column names of a table, in declared order."""
    return [field.split()[0] for field in _top_level_fields(SCHEMAS[name])]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(root, name))


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def read_table_stream(
    spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The table ``name`` as a file stream: new part files are picked up as they land.

    A table held in one file is streamed from its folder with a name filter.
    """
    reader = spark.readStream.schema(schema_of(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(root, name)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root.rstrip("/"))


class Tables:
    """Lazy access to every table under one root: ``Tables(spark, root).docs``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def workspaces(self) -> DataFrame:
        return self.read("workspaces")

    @cached_property
    def workspace_stats(self) -> DataFrame:
        return self.read("workspace_stats")

    @cached_property
    def user_groups(self) -> DataFrame:
        return self.read("user_groups")

    @cached_property
    def user_accounts(self) -> DataFrame:
        return self.read("user_accounts")

    @cached_property
    def registry(self) -> DataFrame:
        return self.read("registry")

    @cached_property
    def ledger(self) -> DataFrame:
        return self.read("ledger")

    @cached_property
    def mgmt_objects(self) -> DataFrame:
        return self.read("mgmt_objects")

    @cached_property
    def choice_links(self) -> DataFrame:
        return self.read("choice_links")

    @cached_property
    def docs(self) -> DataFrame:
        return self.read("docs")

    @cached_property
    def doc_files(self) -> DataFrame:
        return self.read("doc_files")

    @cached_property
    def artifacts(self) -> DataFrame:
        return self.read("artifacts")

    @cached_property
    def audit_records(self) -> DataFrame:
        return self.read("audit_records")
