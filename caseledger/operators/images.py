"""Production image replacement: repoint tagged documents' production images to
replacement images named by Bates number.

Files and documents are joined on ``(workspace_id, id)`` pairs; the XML details of a
file are parsed only after the cheap filters (file type, production, tag) have reduced
the files to candidates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseledger import config
from caseledger.functions.joins import broadcast_if_small
from caseledger.functions.text import fold, fold_value
from caseledger.functions.xml import first_production_id
from caseledger.operators.families import latest_productions
from caseledger.sources.tables import Tables

PRODUCTION_IMAGE_TYPE = 3
_EXTENSION = r"(\.[^.]*)$"


def tagged_documents(
    docs: DataFrame,
    choice_links: DataFrame,
    artifacts: DataFrame,
    choice_type: str = config.IMAGE_TAG_CHOICE_TYPE,
    choice_name: str = config.IMAGE_TAG_CHOICE,
) -> DataFrame:
    """``(workspace_id, artifact_id)`` of documents carrying the tag choice of their workspace."""
    tags = artifacts.filter(
        (F.col("artifact_type") == "Choice")
        & (fold("choice_type") == fold_value(choice_type))
        & (fold("text_identifier") == fold_value(choice_name))
    ).select("workspace_id", F.col("artifact_id").alias("choice_id"))
    tagged = (
        choice_links.join(tags, ["workspace_id", "choice_id"], "left_semi")
        .select("workspace_id", F.col("object_id").alias("artifact_id"))
        .distinct()
    )
    return docs.select("workspace_id", "artifact_id").join(
        tagged, ["workspace_id", "artifact_id"], "left_semi"
    )


def production_images(
    doc_files: DataFrame,
    docs: DataFrame,
    choice_links: DataFrame,
    artifacts: DataFrame,
    targets: DataFrame,
    choice_type: str = config.IMAGE_TAG_CHOICE_TYPE,
    choice_name: str = config.IMAGE_TAG_CHOICE,
) -> DataFrame:
    """Production-image files of tagged documents in the target production whose details
    name the same production."""
    tagged = tagged_documents(docs, choice_links, artifacts, choice_type, choice_name).select(
        "workspace_id", F.col("artifact_id").alias("document_id")
    )
    candidates = (
        doc_files.filter(
            (F.col("file_type") == PRODUCTION_IMAGE_TYPE) & F.col("production_id").isNotNull()
        )
        .join(broadcast_if_small(targets.select("workspace_id", "production_id")), ["workspace_id", "production_id"], "left_semi")
        .join(tagged, ["workspace_id", "document_id"], "left_semi")
    )
    matching = candidates.filter(first_production_id("details") == F.col("production_id"))
    return matching.select(
        "workspace_id",
        "production_id",
        "file_id",
        "guid",
        "document_id",
        "bates_number",
        "filename",
        F.col("location").alias("original_location"),
    )


def file_extension(filename: str = "filename") -> F.Column:
    """From the last dot to the end, lower-cased; empty without a dot; NULL for NULL."""
    return F.lower(F.regexp_extract(F.col(filename), _EXTENSION, 1))


def with_new_location(images: DataFrame, base: str = config.REPLACEMENT_IMAGE_ROOT) -> DataFrame:
    """Adds ``new_location``: ``base\\<workspace>\\<production>\\<bates><ext>``; NULL parts add nothing."""
    location = F.concat_ws(
        "",
        F.lit(base.rstrip("\\") + "\\"),
        F.col("workspace_id").cast("string"),
        F.lit("\\"),
        F.col("production_id").cast("string"),
        F.lit("\\"),
        F.col("bates_number"),
        file_extension(),
    )
    return images.withColumn("new_location", location)


def replacement_paths(images: DataFrame, base: str = config.REPLACEMENT_IMAGE_ROOT) -> DataFrame:
    """The new location of each selected image."""
    return with_new_location(images, base).select("workspace_id", "file_id", "guid", "new_location")


def image_extensions(images: DataFrame) -> DataFrame:
    """Distinct extensions per workspace and production, for review before replacing."""
    return images.select("workspace_id", "production_id", file_extension().alias("extension")).distinct()


def apply_image_locations(doc_files: DataFrame, replacements: DataFrame) -> DataFrame:
    """The files with their next location: replaced where workspace, file id and GUID all match."""
    new = replacements.select("workspace_id", "file_id", "guid", "new_location").dropDuplicates(
        ["workspace_id", "file_id", "guid"]
    )
    joined = doc_files.join(new, ["workspace_id", "file_id", "guid"], "left")
    location = F.coalesce("new_location", "location").alias("location")
    return joined.select(*[location if c == "location" else F.col(c) for c in doc_files.columns])


# Jobs over the standard tables.


def production_images_job(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return production_images(
        t.doc_files, t.docs, t.choice_links, t.artifacts, latest_productions(t.artifacts)
    )


def replacement_paths_job(spark, root: str) -> DataFrame:
    return replacement_paths(production_images_job(spark, root))


def image_extensions_job(spark, root: str) -> DataFrame:
    return image_extensions(production_images_job(spark, root))


# Reference SQL (DuckDB) of the jobs above, over views named like the tables. DuckDB has
# no XML functions; the first productionid element is read with a pattern, which agrees
# with the XML parser on these payloads (well-formed apart from NULLs).

PRODUCTION_IMAGES_SQL = """
WITH targets AS (
  SELECT workspace_id, max(artifact_id) AS production_id FROM artifacts
  WHERE artifact_type = 'Production' GROUP BY workspace_id),
tags AS (
  SELECT workspace_id, artifact_id AS choice_id FROM artifacts
  WHERE artifact_type = 'Choice' AND lower(rtrim(choice_type)) = 'image replacement'
    AND lower(rtrim(text_identifier)) = 'replace images'),
tagged AS (
  SELECT DISTINCT d.workspace_id, d.artifact_id FROM docs d
  JOIN choice_links l ON l.workspace_id = d.workspace_id AND l.object_id = d.artifact_id
  JOIN tags t ON t.workspace_id = l.workspace_id AND t.choice_id = l.choice_id)
SELECT f.workspace_id, f.production_id, f.file_id, f.guid, f.document_id, f.bates_number,
       f.filename, f.location AS original_location
FROM doc_files f
JOIN targets t ON t.workspace_id = f.workspace_id AND t.production_id = f.production_id
JOIN tagged g ON g.workspace_id = f.workspace_id AND g.artifact_id = f.document_id
WHERE f.file_type = 3
  AND TRY_CAST(trim(regexp_extract(f.details, '<productionid>([^<]*)</productionid>', 1)) AS BIGINT)
      = f.production_id
"""

REPLACEMENT_PATHS_SQL = f"""
SELECT workspace_id, file_id, guid,
  concat('\\\\images.store.example\\Replacement\\', CAST(workspace_id AS VARCHAR), '\\',
         CAST(production_id AS VARCHAR), '\\', coalesce(bates_number, ''),
         coalesce(lower(regexp_extract(filename, '(\\.[^.]*)$', 1)), '')) AS new_location
FROM ({PRODUCTION_IMAGES_SQL})
"""

IMAGE_EXTENSIONS_SQL = f"""
SELECT DISTINCT workspace_id, production_id, lower(regexp_extract(filename, '(\\.[^.]*)$', 1)) AS extension
FROM ({PRODUCTION_IMAGES_SQL})
"""

PRODUCTION_IMAGE_REPLACE_SQL = f"""
SELECT f.workspace_id, f.file_id, f.guid, coalesce(r.new_location, f.location) AS location
FROM doc_files f
LEFT JOIN ({REPLACEMENT_PATHS_SQL}) r
  ON r.workspace_id = f.workspace_id AND r.file_id = f.file_id AND r.guid = f.guid
"""
