"""Worked examples of building and delivering productions, and of families with different tags."""

import csv
import glob

import pytest
from pyspark.sql import functions as F

from caseledger.operators import productions
from caseledger.plans import document_jobs
from caseledger.sources.sinks import job_dir
from caseledger.sources.tables import Tables
from tests.builders import table
from tests.oracle import assert_same

RESPONSIVE, NOT_RESPONSIVE, PRIVILEGED = 10, 11, 20


def tags(spark, *links):
    """Choices of workspace 1, and links of (document, choice)."""
    names = {RESPONSIVE: ("responsiveness ", "Responsive"), NOT_RESPONSIVE: ("Responsiveness", "Not Responsive"), PRIVILEGED: ("Privilege", "PRIVILEGED ")}
    choices = [dict(workspace_id=1, artifact_id=i, artifact_type="Choice", choice_type=t, text_identifier=n) for i, (t, n) in names.items()]
    rows = [dict(workspace_id=1, choice_type_id=5, choice_id=c, object_id=d) for d, c in links]
    return table(spark, "choice_links", rows), table(spark, "artifacts", choices)


def documents(spark, *rows):
    return table(spark, "docs", [dict(workspace_id=1, artifact_id=i, control_number=c, family_group=g, image_count=n, begin_bates="old") for i, c, g, n in rows])


def test_whole_families_are_numbered_and_privileged_pages_replaced(spark, tmp_path):
    docs = documents(spark, (1, "B1", None, 2), (2, "A9", "b1 ", None), (3, "B0", "B1", 7), (4, "A1", " ", 0), (5, "C1", None, 3), (6, "b1", "B1", 1))
    links, artifacts = tags(spark, (2, RESPONSIVE), (2, RESPONSIVE), (4, RESPONSIVE), (3, PRIVILEGED), (5, NOT_RESPONSIVE), (5, PRIVILEGED))
    production = productions.numbered_production(docs, links, artifacts, str(tmp_path / "ordered")).cache()
    got = {r.artifact_id: (r.withheld, r.pages, r.begin_bates[-2:], r.end_bates[-2:], r.begin_attach[-2:], r.end_attach[-2:]) for r in production.collect()}
    assert got == {
        4: (False, 1, "01", "01", "01", "01"), 1: (False, 2, "02", "03", "02", "06"), 6: (False, 1, "04", "04", "02", "06"),
        2: (False, 1, "05", "05", "02", "06"), 3: (True, 1, "06", "06", "02", "06")}
    assert production.first().begin_bates.startswith("PROD000000")
    after = {r.artifact_id: r.begin_bates for r in productions.with_bates_numbers(docs, production).collect()}
    assert after[5] == "old" and after[4] == "PROD00000001"


def test_families_with_different_tags(spark):
    docs = documents(spark, (1, "A", None, 1), (2, "A1", "a ", 1), (3, "A2", "A", 1), (4, "B", None, 1), (5, "C", None, 1), (6, "C1", "C", 1))
    links, artifacts = tags(spark, (1, RESPONSIVE), (1, RESPONSIVE), (2, NOT_RESPONSIVE), (4, RESPONSIVE), (4, NOT_RESPONSIVE), (5, RESPONSIVE), (6, RESPONSIVE), (6, PRIVILEGED))
    got = sorted(map(tuple, productions.family_tag_conflicts(docs, links, artifacts).collect()))
    assert got == [(1, "A", 3, 1, "Not Responsive; Responsive"), (1, "B", 1, 0, "Not Responsive; Responsive")]


def test_each_production_is_one_file_in_order(spark, sf001):
    lines = document_jobs.production_delivery(spark, sf001, run_id="files").toPandas().sort_values(["workspace_id", "line_number"])
    folder = job_dir(spark, "production_delivery", "files")
    assert lines.workspace_id.nunique() > 5
    for (workspace, production), own in lines.groupby(["workspace_id", "production_id"]):
        place = f"workspace_id={workspace}/production_id={production}"
        (images,), (data,) = glob.glob(f"{folder}/images/{place}/*.txt"), glob.glob(f"{folder}/documents/{place}/*.csv")
        with open(images, encoding="utf-8", newline="") as file:
            assert file.read().splitlines() == list(own.line)
        with open(data, encoding="utf-8", newline="") as file:
            assert len(list(csv.DictReader(file))) == own.line.str.contains(",Y,,,").sum()


@pytest.mark.parametrize("stretches", [1, 7])
def test_numbers_go_on_from_one_stretch_to_the_next(spark, sf001, tmp_path, monkeypatch, stretches):
    monkeypatch.setattr(productions, "with_running_total", lambda rows, *others: _with_stretches(rows, stretches, *others))
    t = Tables(spark, sf001)
    production = productions.numbered_production(t.docs, t.choice_links, t.artifacts, str(tmp_path / "ordered"))
    assert_same(production, sf001, productions.PRODUCTION_BUILD_SQL)
    assert spark.read.parquet(str(tmp_path / "ordered")).agg(F.countDistinct("stretch")).first()[0] == stretches


def _with_stretches(rows, count, *others):
    """The same totals with rows sorted into ``count`` stretches, which small tables don't need."""
    spark = rows.sparkSession
    settings = {"spark.sql.shuffle.partitions": str(count), "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        return ORIGINAL(rows, *others)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


ORIGINAL = productions.with_running_total


def test_only_bates_columns_of_produced_documents_change(spark, sf001):
    produced = document_jobs.production_build(spark, sf001, run_id="build")
    written = spark.read.parquet(job_dir(spark, "production_build", "build") + "/docs")
    docs, keys = Tables(spark, sf001).docs, ["workspace_id", "artifact_id"]
    rest = [c for c in docs.columns if c not in productions.BATES_COLUMNS]
    assert written.select(rest).exceptAll(docs.select(rest)).isEmpty() and written.count() == docs.count()
    outside = written.join(produced, keys, "left_anti").select(docs.columns)
    assert outside.exceptAll(docs).isEmpty()
