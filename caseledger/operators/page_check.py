"""Page images of a production against the Bates ranges of its documents.

A document is produced under the numbers from its begin to its end Bates, and each number
should be borne by exactly one page image of the production. Ranges are compared by their
ends, so their numbers are never listed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseledger.operators.families import latest_productions, produced_files
from caseledger.operators.images import PRODUCTION_IMAGE_TYPE
from caseledger.sources.tables import Tables

# A prefix and the final digits, of which a bigint holds 18.
BATES_NUMBER = r"(?s)^(.*?)([0-9]{1,18})\z"


def bates_prefix(bates: str) -> Column:
    """Lower-cased text before the number; NULL unless the text ends in a digit."""
    return F.when(bates_value(bates).isNotNull(), F.lower(F.regexp_extract(F.rtrim(F.col(bates)), BATES_NUMBER, 1)))


def bates_value(bates: str) -> Column:
    """The number that ends the text; NULL without one."""
    return F.regexp_extract(F.rtrim(F.col(bates)), BATES_NUMBER, 2).try_cast("bigint")


def production_page_check(docs: DataFrame, doc_files: DataFrame, targets: DataFrame) -> DataFrame:
    """Produced documents without a Bates range, or with missing, stray or shared pages.

    Pages are first counted per document and number. Missing and stray pages are NULL for
    documents without a range; a page without a number is a stray one.
    """
    document, number = ["workspace_id", "production_id", "artifact_id"], ["workspace_id", "production_id", "prefix", "value"]
    is_page = F.coalesce(F.col("file_type") == PRODUCTION_IMAGE_TYPE, F.lit(False))
    pages = (
        produced_files(doc_files, targets)
        .select(
            "workspace_id", "production_id", F.col("document_id").alias("artifact_id"), is_page.cast("bigint").alias("page"),
            F.when(is_page, bates_prefix("bates_number")).alias("prefix"), F.when(is_page, bates_value("bates_number")).alias("value"),
        )
        .groupBy(*document, "prefix", "value")
        .agg(F.sum("page").alias("pages"))
    )
    repeated = pages.filter("value is not null").groupBy(*number).agg(F.sum("pages").alias("bearers")).filter("bearers > 1")
    ranges = docs.select(
        "workspace_id", "artifact_id", "begin_bates", "end_bates", bates_prefix("begin_bates").alias("range_prefix"),
        bates_value("begin_bates").alias("first"), bates_value("end_bates").alias("last"), bates_prefix("end_bates").alias("end_prefix"),
    )
    has_range = F.coalesce((F.col("range_prefix") == F.col("end_prefix")) & (F.col("first") <= F.col("last")), F.lit(False))
    inside = F.coalesce((F.col("prefix") == F.col("range_prefix")) & F.col("value").between(F.col("first"), F.col("last")), F.lit(False))
    counted = (
        pages.join(repeated, number, "left")
        .join(ranges, ["workspace_id", "artifact_id"])
        .groupBy(*document, "begin_bates", "end_bates", F.when(has_range, F.col("last") - F.col("first") + 1).alias("expected_pages"))
        .agg(
            F.count_if(inside).alias("borne"),
            F.sum(F.when(inside, 0).otherwise(F.col("pages"))).alias("outside"),
            F.sum(F.when(F.col("bearers").isNotNull(), F.col("pages")).otherwise(0)).alias("shared_pages"),
        )
    )
    expected = F.col("expected_pages")
    return counted.select(
        *document, "begin_bates", "end_bates", "expected_pages", (expected - F.col("borne")).alias("missing_pages"),
        F.when(expected.isNotNull(), F.col("outside")).alias("stray_pages"), "shared_pages",
    ).filter("expected_pages is null or missing_pages > 0 or stray_pages > 0 or shared_pages > 0")


def production_page_check_job(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return production_page_check(t.docs, t.doc_files, latest_productions(t.artifacts))


# Reference SQL (DuckDB), over views named like the tables.

PRODUCTION_PAGE_CHECK_SQL = """
WITH files AS (
  SELECT f.*, lower(regexp_extract(rtrim(bates_number), '^(.*?)([0-9]{1,18})$', 1)) AS prefix,
         TRY_CAST(regexp_extract(rtrim(bates_number), '^(.*?)([0-9]{1,18})$', 2) AS BIGINT) AS value
  FROM doc_files f
  JOIN (SELECT workspace_id, max(artifact_id) AS production_id FROM artifacts
        WHERE artifact_type = 'Production' GROUP BY 1) t USING (workspace_id, production_id)),
pages AS (
  SELECT *, CASE WHEN value IS NOT NULL THEN count(*) OVER (PARTITION BY workspace_id, production_id, prefix, value) END AS bearers
  FROM files WHERE file_type = 3),
ends AS (
  SELECT d.workspace_id, p.production_id, d.artifact_id, begin_bates, end_bates,
         lower(regexp_extract(rtrim(begin_bates), '^(.*?)([0-9]{1,18})$', 1)) AS prefix,
         lower(regexp_extract(rtrim(end_bates), '^(.*?)([0-9]{1,18})$', 1)) AS end_prefix,
         TRY_CAST(regexp_extract(rtrim(begin_bates), '^(.*?)([0-9]{1,18})$', 2) AS BIGINT) AS lo,
         TRY_CAST(regexp_extract(rtrim(end_bates), '^(.*?)([0-9]{1,18})$', 2) AS BIGINT) AS hi
  FROM docs d JOIN (SELECT DISTINCT workspace_id, production_id, document_id FROM files) p
    ON p.workspace_id = d.workspace_id AND p.document_id = d.artifact_id),
counted AS (
  SELECT e.workspace_id, e.production_id, e.artifact_id, begin_bates, end_bates,
    CASE WHEN e.prefix = end_prefix AND lo <= hi THEN hi - lo + 1 END AS expected_pages,
    expected_pages - count(DISTINCT CASE WHEN p.prefix = e.prefix AND p.value BETWEEN lo AND hi THEN p.value END) AS missing_pages,
    CASE WHEN expected_pages IS NOT NULL THEN
      count(p.file_id) - count(CASE WHEN p.prefix = e.prefix AND p.value BETWEEN lo AND hi THEN 1 END) END AS stray_pages,
    count(CASE WHEN bearers > 1 THEN 1 END) AS shared_pages
  FROM ends e LEFT JOIN pages p
    ON p.workspace_id = e.workspace_id AND p.production_id = e.production_id AND p.document_id = e.artifact_id
  GROUP BY e.workspace_id, e.production_id, e.artifact_id, begin_bates, end_bates, e.prefix, end_prefix, lo, hi)
SELECT * FROM counted
WHERE expected_pages IS NULL OR missing_pages > 0 OR stray_pages > 0 OR shared_pages > 0
"""
