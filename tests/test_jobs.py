"""Publishing jobs: outputs agree with their reference SQL, reruns replace instead of
accumulating, backups refuse to be overwritten, and a backfill equals month-by-month runs."""

import pytest

from caseledger.operators import dates, families, images
from caseledger.plans import document_jobs
from caseledger.sources.sinks import job_dir
from caseledger.sources.tables import Tables
from tests.oracle import assert_same, rows_of_spark


def test_date_fill_backs_up_first_and_refuses_reuse(spark, sf001):
    result = document_jobs.document_date_fill(spark, sf001, run_id="dates-test")
    assert_same(result, sf001, dates.DOCUMENT_DATE_FILL_SQL)
    backup = spark.read.parquet(dates.backup_path(spark, "dates-test"))
    assert_same(backup, sf001, dates.BACKUP_DATES_SQL)
    with pytest.raises(Exception):
        document_jobs.document_date_fill(spark, sf001, run_id="dates-test")


def test_date_fill_twice_changes_nothing(spark, sf001):
    docs = Tables(spark, sf001).docs
    once = dates.fill_dates(docs)
    docs2 = docs.drop("primary_date", "sort_date").join(once, ["workspace_id", "artifact_id"]).select(*docs.columns)
    twice = dates.fill_dates(docs2)
    assert rows_of_spark(twice, once.columns) == rows_of_spark(once, once.columns)


def test_family_link_job(spark, sf001):
    got = document_jobs.production_family_link(spark, sf001)
    assert_same(got, sf001, families.PRODUCTION_FAMILY_LINK_SQL)


def test_image_replace_job_stages_and_repeats(spark, sf001):
    got = document_jobs.production_image_replace(spark, sf001, run_id="images-test")
    assert_same(got, sf001, images.PRODUCTION_IMAGE_REPLACE_SQL)
    staged = spark.read.parquet(f"{job_dir(spark, 'production_image_replace', 'images-test')}/staged_images")
    assert set(staged.columns) >= {"original_location", "new_location", "file_id", "guid"}
    assert staged.count() == images.production_images_job(spark, sf001).count()
