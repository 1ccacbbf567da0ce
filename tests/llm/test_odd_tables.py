"""Whole jobs over tables without rows, and over tables whose extra columns bear names that the jobs use."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from caseledger.llm import decontaminate, language_id, licenses, near_duplicates, nearest, packing, sharding, token_counts, warc

JOBS = {
    "packing": packing.packed_documents,
    "nearest": nearest.nearest_embeddings,
    "licenses": licenses.document_licenses,
    "leaks": decontaminate.leaked_documents,
    "languages": language_id.document_languages,
    "archives": warc.page_archives,
    "shards": sharding.document_shards,
    "near_duplicates": near_duplicates.document_links,
    "token_counts": token_counts.document_token_counts,
    "pipeline": corpus_pipeline.run,
}
TABLES = ("documents", "embeddings", "pages", "benchmark")
NAMES = ("start", "length", "shard", "slot", "score", "words", "document", "size", "rank", "key", "payload", "leaks", "lang_pred", "sequence_id", "links")


@pytest.fixture(scope="module")
def folders(spark, odd_dir, tmp_path_factory):
    """Empty tables, and the odd tables with more columns."""
    empty, wide = (str(tmp_path_factory.mktemp(name)) for name in ("empty", "wide"))
    for name in TABLES:
        table = spark.read.parquet(os.path.join(odd_dir, f"{name}.parquet"))
        table.limit(0).write.parquet(f"{empty}/{name}.parquet")
        table.select("*", *[F.lit("x").alias(c) for c in NAMES if c not in table.columns]).coalesce(1).write.parquet(f"{wide}/{name}.parquet")
    return empty, wide


@pytest.mark.parametrize("name", JOBS)
def test_empty_tables_give_no_rows(spark, folders, name):
    assert JOBS[name](spark, folders[0]).count() == 0


@pytest.mark.parametrize("name", [n for n in JOBS if n not in ("shards", "pipeline", "packing")])
def test_further_columns_change_nothing(spark, folders, odd_dir, name):
    plain, wide = JOBS[name](spark, odd_dir), JOBS[name](spark, folders[1])
    assert plain.columns == wide.columns
    assert sorted(map(str, plain.collect())) == sorted(map(str, wide.collect()))


def test_every_row_is_packed_and_sharded_beside_further_columns(spark, folders):
    rows = spark.read.parquet(f"{folders[1]}/documents.parquet").count()
    assert sharding.document_shards(spark, folders[1]).count() == rows
    pieces = packing.packed_documents(spark, folders[1]).filter("start = 0")
    assert pieces.count() == rows
