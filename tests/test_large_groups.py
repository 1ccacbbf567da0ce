"""Lists of very large groups are built once, and the options that choose what a job works on."""

import time

from pyspark.sql import functions as F

from caseledger.__main__ import main
from caseledger.sources.sinks import job_dir
from caseledger.sources.tables import Tables, columns_of
from tests.builders import table


def seconds(action):
    start = time.monotonic()
    action()
    return time.monotonic() - start


def rows(spark, name, count, **columns):
    """``count`` rows of a table with these columns made of ``id``."""
    given = spark.range(count).select("*", *[F.expr(sql).alias(c) for c, sql in columns.items()])
    return given.select(*[F.col(c) if c in columns else F.lit(None).alias(c) for c in columns_of(name)])


def test_productions_and_documents_chosen_on_the_command_line(spark, sf001):
    t = Tables(spark, sf001)
    chosen = t.doc_files.filter("production_id is not null").groupBy("workspace_id", "production_id").count().orderBy(F.desc("count")).first()
    assert main(["family-link", "--root", sf001, "--productions", f"{chosen.workspace_id}:{chosen.production_id}", "--run-id", "one-production"]) == 0
    written = spark.read.parquet(job_dir(spark, "production_family_link", "one-production") + "/docs")
    changed = written.select("workspace_id", "artifact_id", "parent_bates", "child_bates").exceptAll(t.docs.select("workspace_id", "artifact_id", "parent_bates", "child_bates"))
    assert {r.workspace_id for r in changed.collect()} <= {chosen.workspace_id}

    assert main(["date-fill", "--root", sf001, "--where", "workspace_id < 0", "--run-id", "no-documents"]) == 0
    written = spark.read.parquet(job_dir(spark, "document_date_fill", "no-documents") + "/docs")
    assert written.filter("sort_date is null").count() == t.docs.filter("sort_date is null").count()
