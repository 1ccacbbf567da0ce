"""The fewest search terms that still find nearly all documents, chosen one at a time for every report.

All reports choose their next term in the same round. Documents hit by the same terms are counted
together first, so a round works on far fewer rows than there are hits, and documents that a chosen
term hits are gone from the next one.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseledger.functions.text import fold
from caseledger.operators.terms import term_hits
from caseledger.sources.sinks import job_dir, publish_table
from caseledger.sources.tables import Tables

REPORT = ["workspace_id", "report_id"]


def fewest_terms(hits: DataFrame, folder: str, share: Fraction = Fraction(95, 100)) -> DataFrame:
    """Terms per report in order of choice: always the one that hits the most documents not hit before (the smallest
    id of equals), until ``share`` of the report's documents are hit. Rounds are written to new folders in ``folder``.

    Documents are control numbers, compared ignoring case and trailing blanks."""
    spark = hits.sparkSession

    def written(df: DataFrame, name: str) -> DataFrame:
        publish_table(df, f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    documents = hits.groupBy(*REPORT, fold("control_number").alias("document")).agg(F.sort_array(F.collect_set("term_id")).alias("terms"))
    alike = documents.filter("document is not null").groupBy(*REPORT, "terms").agg(F.count("*").alias("documents"))
    left = written(alike, "documents/0")
    totals = left.groupBy(*REPORT).agg(F.sum("documents").alias("all_documents"))
    left = left.join(totals, REPORT).withColumn("covered", F.lit(0).cast("bigint"))

    position = 0
    while not left.isEmpty():
        position += 1
        gains = left.select(*REPORT, "all_documents", "covered", "documents", F.explode("terms").alias("term_id")).groupBy(*REPORT, "term_id").agg(
            F.sum("documents").alias("new_documents"), F.first("all_documents").alias("all_documents"), F.first("covered").alias("covered"))
        best = gains.groupBy(*REPORT, "all_documents", "covered").agg(F.max(F.struct("new_documents", (-F.col("term_id")).alias("less"))).alias("best"))
        chosen = written(best.select(
            *REPORT, F.lit(position).alias("position"), (-F.col("best.less")).alias("term_id"), "best.new_documents",
            (F.col("covered") + F.col("best.new_documents")).alias("covered_documents"), "all_documents",
        ), f"chosen/round={position}")
        enough = F.col("covered_documents") * share.denominator >= F.col("all_documents") * share.numerator
        going_on = chosen.filter(~enough).select(*REPORT, "term_id", "covered_documents")
        left = written(
            left.join(going_on, REPORT).filter(~F.array_contains("terms", F.col("term_id")))
            .select(*REPORT, "terms", "documents", F.col("covered_documents").alias("covered"), "all_documents"), f"documents/{position}")

    columns = "workspace_id bigint, report_id bigint, position int, term_id bigint, new_documents bigint, covered_documents bigint"
    chosen = spark.read.schema(columns).option("basePath", f"{folder}/chosen").parquet(f"{folder}/chosen") if position else spark.createDataFrame([], columns)
    names = hits.groupBy("workspace_id", "term_id").agg(F.min("term").alias("term"))
    return chosen.join(names, ["workspace_id", "term_id"]).select(*REPORT, "position", "term_id", "term", "new_documents", "covered_documents")


def fewest_terms_job(spark: SparkSession, root: str, reports: list[int] | None = None, run_id: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    return fewest_terms(term_hits(t.docs, t.artifacts, reports), job_dir(spark, "fewest_terms", run_id))
