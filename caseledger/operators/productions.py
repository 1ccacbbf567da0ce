"""Assembling a production from reviewers' tags, and the load files that go out with a finished one.

A production holds the responsive documents with their whole families. Its pages are numbered through each
workspace; privileged documents keep their place, with one placeholder page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseledger import config
from caseledger.functions.lists import sorted_join
from caseledger.functions.ordering import with_running_total
from caseledger.functions.text import fold, fold_value
from caseledger.operators.dates import family_key
from caseledger.operators.families import produced_files
from caseledger.operators.images import PRODUCTION_IMAGE_TYPE
from caseledger.sources.tables import Tables

_KEYS = ["workspace_id", "artifact_id"]
BATES_COLUMNS = ["begin_bates", "end_bates", "begin_attach", "end_attach"]


def choices_of_type(artifacts: DataFrame, choice_type: str) -> DataFrame:
    """``(workspace_id, choice_id, choice)`` of every workspace's choices of a type."""
    of_type = (F.col("artifact_type") == "Choice") & (fold("choice_type") == fold_value(choice_type))
    return artifacts.filter(of_type).select("workspace_id", F.col("artifact_id").alias("choice_id"), F.col("text_identifier").alias("choice"))


def _tagged(choice_links: DataFrame, artifacts: DataFrame, tag: tuple[str, str]) -> DataFrame:
    """Keys of objects that carry ``tag``, a choice type and the name of one of its choices."""
    choices = choices_of_type(artifacts, tag[0]).filter(fold("choice") == fold_value(tag[1]))
    return choice_links.join(choices, ["workspace_id", "choice_id"], "left_semi").select("workspace_id", F.col("object_id").alias("artifact_id")).distinct()


def family_tag_conflicts(docs: DataFrame, choice_links: DataFrame, artifacts: DataFrame, choice_type: str = config.RESPONSIVE_TAG[0]) -> DataFrame:
    """Families whose documents carry two or more choices of one type, with the choices' names as a sorted list.
    Documents without such a choice are counted and cause no conflict.

    Documents are counted per family and choice first, so a large family meets in one task only as a row per choice."""
    choices = choices_of_type(artifacts, choice_type)
    carried = (
        choice_links.join(choices, ["workspace_id", "choice_id"], "left_semi")
        .groupBy("workspace_id", F.col("object_id").alias("artifact_id")).agg(F.collect_set("choice_id").alias("choices"))
    )
    members = docs.select(*_KEYS, family_key().alias("family_key")).join(carried, _KEYS, "left")
    # A document with several choices is counted at the first of them.
    once = F.count_if(F.coalesce(F.col("place"), F.lit(0)) == 0)
    per_choice = (
        members.select("workspace_id", "family_key", F.posexplode_outer("choices").alias("place", "choice_id"))
        .groupBy("workspace_id", fold("family_key").alias("family"), "choice_id")
        .agg(F.min("family_key").alias("family_key"), once.alias("documents"))
    )
    untagged = F.sum(F.when(F.col("choice_id").isNull(), F.col("documents")).otherwise(0))
    return (
        per_choice.join(choices, ["workspace_id", "choice_id"], "left")
        .groupBy("workspace_id", "family")
        .agg(F.min("family_key").alias("family_key"), F.sum("documents").alias("documents"), untagged.alias("untagged_documents"),
             sorted_join("choice", "; ").alias("choices"), F.count("choice_id").alias("different"))
        .filter("different > 1").drop("family", "different")
    )


def numbered_production(
    docs: DataFrame, choice_links: DataFrame, artifacts: DataFrame, path: str,
    responsive: tuple[str, str] = config.RESPONSIVE_TAG, privileged: tuple[str, str] = config.PRIVILEGED_TAG, prefix: str = config.BATES_PREFIX,
) -> DataFrame:
    """Responsive documents and their families, each with its pages' Bates numbers and its family's, and whether it is
    ``withheld`` as privileged. ``path`` takes the documents in order.

    Families follow each other by their key. The head comes first in each, then the others by control number."""
    members = docs.select(*_KEYS, "image_count", fold("control_number").alias("control"), fold(family_key()).alias("family"))
    families = members.join(_tagged(choice_links, artifacts, responsive), _KEYS, "left_semi").select("workspace_id", "family").distinct()
    withheld = _tagged(choice_links, artifacts, privileged).withColumn("tagged", F.lit(True))
    produced = members.join(families, ["workspace_id", "family"], "left_semi").join(withheld, _KEYS, "left").select(
        *_KEYS, "family", "control", (F.col("control") != F.col("family")).alias("attached"), F.col("tagged").isNotNull().alias("withheld"),
        F.when(F.col("tagged").isNull() & (F.col("image_count") > 1), F.col("image_count")).otherwise(1).cast("bigint").alias("pages"),
    )
    order = [F.col(c) for c in ("family", "attached", "control", "artifact_id")]
    numbered = with_running_total(produced, "pages", ["workspace_id"], order, path).select(
        *_KEYS, "family", "withheld", "pages", (F.col("before") + 1).alias("first"), (F.col("before") + F.col("pages")).alias("last"))
    ranges = numbered.groupBy("workspace_id", "family").agg(F.min("first").alias("family_first"), F.max("last").alias("family_last"))
    bates = lambda number: F.format_string(prefix.replace("%", "%%") + "%08d", F.col(number))
    numbers = dict(zip(BATES_COLUMNS, ("first", "last", "family_first", "family_last")))
    return numbered.join(ranges, ["workspace_id", "family"]).select(*_KEYS, "withheld", "pages", *[bates(n).alias(c) for c, n in numbers.items()])


def with_bates_numbers(docs: DataFrame, production: DataFrame) -> DataFrame:
    """The documents with the Bates columns of ``production``; those outside it keep theirs."""
    new = production.select(*_KEYS, F.struct(*BATES_COLUMNS).alias("_new"))
    value = lambda c: F.when(F.col("_new").isNotNull(), F.col("_new")[c]).otherwise(F.col(c)).alias(c)
    return docs.join(new, _KEYS, "left").select(*[value(c) if c in BATES_COLUMNS else F.col(c) for c in docs.columns])


def delivery_lines(docs: DataFrame, doc_files: DataFrame, targets: DataFrame, path: str, volume: str = config.DELIVERY_VOLUME) -> DataFrame:
    """A load-file line for every page image of the target productions, numbered in order of delivery. ``path`` takes
    the pages in that order.

    Documents follow each other by their first page's Bates number; those without one come last. A line names the
    page, the volume and the image; a document's first line also marks its start and counts its pages."""
    document = ["workspace_id", "production_id", "document_id"]
    known = docs.select("workspace_id", F.col("artifact_id").alias("document_id"))
    pages = (
        produced_files(doc_files, targets).filter(F.col("file_type") == PRODUCTION_IMAGE_TYPE)
        .select(*document, "file_id", "page_order", "bates_number", "location").join(known, ["workspace_id", "document_id"], "left_semi")
    )
    firsts = pages.groupBy(*document).agg(F.min(F.struct("page_order", "file_id", "bates_number")).alias("first"), F.count("*").alias("pages"))
    placed = pages.join(firsts, document).select(
        *pages.columns, F.col("first.bates_number").alias("first_bates"), F.when(F.col("file_id") == F.col("first.file_id"), F.col("pages")).alias("pages"), F.lit(1).alias("line"))
    order = [F.col("first_bates").asc_nulls_last(), *[F.col(c) for c in ("document_id", "page_order", "file_id")]]
    numbered = with_running_total(placed, "line", ["workspace_id", "production_id"], order, path)
    return numbered.select(
        "workspace_id", "production_id", (F.col("before") + 1).alias("line_number"), "file_id", "document_id", F.col("pages").isNotNull().alias("starts_document"),
        _joined(F.col("bates_number"), F.lit(volume), F.col("location"), F.when(F.col("pages").isNotNull(), "Y"), F.lit(""), F.lit(""), F.col("pages").cast("string")).alias("line"),
    )


def _joined(*fields: Column) -> Column:
    """The fields with commas between them; NULL is an empty field."""
    return F.concat_ws(",", *[F.coalesce(field, F.lit("")) for field in fields])


def delivered_documents(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Bates and attachment range, custodian and dates of each delivered document, with its first page's line number."""
    starts = lines.filter("starts_document").select("workspace_id", "production_id", "line_number", F.col("document_id").alias("artifact_id"))
    return starts.join(docs, _KEYS).select(
        "workspace_id", "production_id", "line_number", "control_number", *BATES_COLUMNS, "custodian", "primary_date", "sort_date", "sent_at", "received_at")


def family_tag_conflicts_job(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return family_tag_conflicts(t.docs, t.choice_links, t.artifacts)


# Reference SQL (DuckDB), over views named like the tables.

_MEMBERS = """
SELECT workspace_id, artifact_id, image_count, lower(rtrim(control_number)) AS control,
       CASE WHEN length(rtrim(family_group)) > 0 THEN family_group ELSE control_number END AS family_key,
       lower(rtrim(CASE WHEN length(rtrim(family_group)) > 0 THEN family_group ELSE control_number END)) AS family
FROM docs
"""

FAMILY_TAG_CONFLICTS_SQL = f"""
WITH tags AS (
  SELECT DISTINCT l.workspace_id, l.object_id, l.choice_id, c.text_identifier AS choice
  FROM choice_links l JOIN artifacts c ON c.workspace_id = l.workspace_id AND c.artifact_id = l.choice_id
  WHERE c.artifact_type = 'Choice' AND lower(rtrim(c.choice_type)) = 'responsiveness'),
members AS (SELECT m.*, t.choice_id, t.choice FROM ({_MEMBERS}) m LEFT JOIN tags t ON t.workspace_id = m.workspace_id AND t.object_id = m.artifact_id),
names AS (
  SELECT workspace_id, family, string_agg(choice, '; ' ORDER BY lower(choice), choice) AS choices
  FROM (SELECT DISTINCT workspace_id, family, choice_id, choice FROM members WHERE choice_id IS NOT NULL) GROUP BY 1, 2 HAVING count(*) > 1)
SELECT m.workspace_id, min(m.family_key) AS family_key, count(DISTINCT artifact_id) AS documents,
       count(DISTINCT CASE WHEN choice_id IS NULL THEN artifact_id END) AS untagged_documents, any_value(choices) AS choices
FROM members m JOIN names n USING (workspace_id, family) GROUP BY m.workspace_id, m.family
"""

_TAGGED = """
SELECT l.workspace_id, l.object_id FROM choice_links l JOIN artifacts c ON c.workspace_id = l.workspace_id AND c.artifact_id = l.choice_id
WHERE c.artifact_type = 'Choice' AND lower(rtrim(c.choice_type)) = '{}' AND lower(rtrim(c.text_identifier)) = '{}'
"""

PRODUCTION_BUILD_SQL = f"""
WITH members AS ({_MEMBERS}),
marked AS (SELECT *, (workspace_id, artifact_id) IN ({_TAGGED.format('privilege', 'privileged')}) AS withheld FROM members),
produced AS (
  SELECT *, CASE WHEN withheld OR image_count IS NULL OR image_count < 1 THEN 1 ELSE image_count END AS pages
  FROM marked WHERE (workspace_id, family) IN (
    SELECT (workspace_id, family) FROM members WHERE (workspace_id, artifact_id) IN ({_TAGGED.format('responsiveness', 'responsive')}))),
numbered AS (
  SELECT *, sum(pages) OVER (PARTITION BY workspace_id ORDER BY family, control <> family, control, artifact_id ROWS UNBOUNDED PRECEDING) AS last FROM produced)
SELECT workspace_id, artifact_id, withheld, pages, printf('PROD%08d', (last - pages + 1)::BIGINT) AS begin_bates, printf('PROD%08d', last::BIGINT) AS end_bates,
       printf('PROD%08d', (min(last - pages + 1) OVER (PARTITION BY workspace_id, family))::BIGINT) AS begin_attach,
       printf('PROD%08d', (max(last) OVER (PARTITION BY workspace_id, family))::BIGINT) AS end_attach
FROM numbered
"""

PRODUCTION_DELIVERY_SQL = """
WITH pages AS (
  SELECT f.*, row_number() OVER d AS page, first_value(bates_number) OVER d AS first_bates, count(*) OVER (PARTITION BY f.workspace_id, document_id) AS pages
  FROM doc_files f
  JOIN (SELECT workspace_id, max(artifact_id) AS production_id FROM artifacts WHERE artifact_type = 'Production' GROUP BY 1) t USING (workspace_id, production_id)
  JOIN docs ON docs.workspace_id = f.workspace_id AND docs.artifact_id = f.document_id
  WHERE file_type = 3 WINDOW d AS (PARTITION BY f.workspace_id, document_id ORDER BY page_order, file_id))
SELECT workspace_id, production_id, file_id,
       row_number() OVER (PARTITION BY workspace_id ORDER BY first_bates NULLS LAST, document_id, page) AS line_number,
       concat(bates_number, ',VOL001,', location, CASE WHEN page = 1 THEN ',Y,,,' || pages ELSE ',,,,' END) AS line
FROM pages
"""
