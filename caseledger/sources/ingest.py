"""Landing raw audit records of every workspace as one table partitioned by workspace.

Source files are landed in bounded batches. Each batch is written into its own ``batch_id=N``
folder, partitioned by ``workspace_id`` inside, and then noted in a log with the place, time and
size of its files. A batch that was stopped before that is written again, whole, so no file is
ever landed twice. A file whose time or size has changed is landed anew, and readers no longer
see what it held before, nor the rows of files that the source no longer has. They see one table
with ``workspace_id`` (and ``batch_id``) partition columns; filters on ``workspace_id`` prune folders.

Before writing, a ``rebalance`` on ``workspace_id`` lets adaptive execution cut a very
large workspace into several right-sized files and merge many small workspaces' rows,
instead of every task writing a small file for every workspace it saw.

Rows lacking a required column are set aside in a quarantine table with the reason;
every other row is landed as is, repeats included, with its details text untouched. A file
whose columns have other types is read as it is: its values are converted where they can
be, and rows with others are set aside, too. A file that isn't Parquet is set aside as one row
that names it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from itertools import islice
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from caseledger.sources.sinks import path_exists, shared_dir
from caseledger.sources.tables import columns_of, schema_of, table_path

BATCH = "batch_id"
# Hash of the source file's path, kept with each landed row.
SOURCE = "source_file"
LOG_SCHEMA = f"path string, modified timestamp, length bigint, {BATCH} bigint"

# Version of the landed layout and of the log that goes with it. A new layout lands into a
# new folder, so no run ever goes on with the log of another layout.
LAYOUT = "batch-folders-3"
# Source files taken by one micro-batch of a backlog.
FILES_PER_BATCH = 1000
# How Spark reports a file without a Parquet footer.
NOT_PARQUET = "is not a Parquet file"
REQUIRED = ("workspace_id", "record_id", "artifact_id", "user_id", "action", "ts")


def rejection_reason(required=REQUIRED) -> Column:
    """Comma-separated names of missing required columns; NULL for a valid row."""
    missing = [F.when(F.col(c).isNull(), F.lit(f"{c} is null")) for c in required]
    reason = F.concat_ws(", ", *missing)
    return F.when(reason != "", reason)


def _file_types(spark: SparkSession, files: list[str]) -> dict | None:
    """Type of each column that these files have; None if they disagree or aren't all Parquet files."""
    try:
        return {f.name: f.dataType for f in spark.read.option("mergeSchema", True).parquet(*files).schema}
    except (PySparkException, Py4JJavaError) as error:
        if not any(known in str(error) for known in ("CANNOT_MERGE_SCHEMAS", NOT_PARQUET)):
            raise
        return None


def other_types(spark: SparkSession, files: list[str], declared: StructType) -> list[str]:
    """Files with a column of another type than declared. Spark reads the footers of all files at
    once; only if something is wrong with them are they looked at in halves."""
    types = _file_types(spark, files)
    if types is not None and all(types.get(f.name, f.dataType) == f.dataType for f in declared):
        return []
    half = len(files) // 2
    return files if len(files) == 1 else other_types(spark, files[:half], declared) + other_types(spark, files[half:], declared)


def converted(rows: DataFrame, declared: StructType, keep: Sequence[str] = ()) -> DataFrame:
    """``rows`` in the declared types, with the columns ``keep`` as they are. ``_reason`` names columns with a value that has none, and
    ``original`` then holds the row as it was."""
    columns, wrong = [], []
    for field in declared:
        if field.name not in rows.columns:
            columns.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        value = F.col(field.name)
        plain = value if isinstance(rows.schema[field.name].dataType, NumericType) else value.cast("string")
        new = plain.try_cast(field.dataType)
        columns.append(new.alias(field.name))
        wrong.append(F.when(value.isNotNull() & new.isNull(), F.lit(f"{field.name} is not {field.dataType.simpleString()}")))
    reason = F.nullif(F.concat_ws(", ", *wrong), F.lit(""))
    return rows.select(*columns, reason.alias("_reason"), F.when(reason.isNotNull(), F.to_json(F.struct(*[c for c in rows.columns if c not in keep]))).alias("original"), *keep)


def _read_files(spark: SparkSession, files: list[str]) -> DataFrame:
    declared = spark.createDataFrame([], schema_of("audit_records")).schema
    others = other_types(spark, files, declared)
    usual = [f for f in files if f not in set(others)]
    none, source = F.lit(None).cast("string"), F.xxhash64("_metadata.file_path").alias(SOURCE)
    parts = [spark.read.schema(declared).parquet(*usual).select("*", none.alias("_reason"), none.alias("original"), source)] if usual else []
    broken = [file for file in others if _file_types(spark, [file]) is None]
    parts += [converted(spark.read.parquet(file).select("*", source), declared, [SOURCE]) for file in others if file not in set(broken)]
    if broken:
        named = spark.createDataFrame([(file, "not a Parquet file") for file in broken], "original string, _reason string")
        parts.append(named.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in declared], "_reason", "original", F.xxhash64("original").alias(SOURCE)))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows.withColumn("_reason", F.coalesce("_reason", rejection_reason()))


def _batch_writer(landing: str, quarantine: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # At most as many paths as a batch takes files.
        files = sorted(unquote(row.path) for row in batch.distinct().collect())
        if not files:
            return
        rows = _read_files(batch.sparkSession, files)
        valid = rows.filter(F.col("_reason").isNull()).drop("_reason", "original")
        (
            valid.hint("rebalance", "workspace_id")
            .write.mode("overwrite")
            .partitionBy("workspace_id")
            .parquet(f"{landing}/{BATCH}={batch_id}")
        )
        # Reads the batch's files again rather than caching them: only key columns decide.
        rejected = rows.filter(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason").drop(SOURCE)
        rejected.write.mode("overwrite").parquet(f"{quarantine}/{BATCH}={batch_id}")

    return write


def source_files(spark: SparkSession, path: str) -> DataFrame:
    """Path, time and size of each file under ``path``, none of which is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    return files.select(F.col("_metadata.file_path").alias("path"), F.col("modificationTime").alias("modified"), "length")


def _landed_files(spark: SparkSession, log: str) -> DataFrame:
    return spark.read.schema(LOG_SCHEMA).parquet(log) if path_exists(spark, log) else spark.createDataFrame([], LOG_SCHEMA)


def land_audit_records(
    spark: SparkSession,
    source_root: str,
    landing: str,
    quarantine: str,
    log: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Land what is new in ``<source_root>/audit_records.parquet`` in bounded batches; returns the landed table,
    as the source is now."""
    write, known = _batch_writer(landing, quarantine), _landed_files(spark, log)
    batch_id = (known.agg(F.max(BATCH)).first()[0] or 0) + 1 if not known.isEmpty() else 0
    source = source_files(spark, table_path(source_root, "audit_records"))
    new = source.join(known, ["path", "modified", "length"], "left_anti").orderBy("modified", "path").toLocalIterator()
    while files := list(islice(new, files_per_batch)):
        batch = spark.createDataFrame(files, source.schema)
        write(batch.select("path"), batch_id)
        batch.withColumn(BATCH, F.lit(batch_id).cast("bigint")).coalesce(1).write.mode("append").parquet(log)
        batch_id += 1
    return read_landed(spark, landing, _current_files(spark, source, log))


def _current_files(spark: SparkSession, source: DataFrame, log: str) -> DataFrame | None:
    """Batch and hashed path of the files whose rows hold; None if those of all landed files do."""
    landed = _landed_files(spark, log)
    current = landed.join(source, ["path", "modified", "length"], "left_semi").groupBy("path").agg(F.max(BATCH).alias(BATCH))
    if current.count() == landed.count():
        return None
    return current.select(BATCH, F.xxhash64("path").alias(SOURCE))


def read_landed(spark: SparkSession, landing: str, files: DataFrame | None = None) -> DataFrame:
    """The landed table: every ``batch_id=N`` folder under ``landing``, or only the rows of these ``files``, with
    columns in declared order; empty before the first batch."""
    if not path_exists(spark, landing):
        return spark.createDataFrame([], schema_of("audit_records"))
    rows = (
        spark.read.schema(f"{schema_of('audit_records')}, {SOURCE} bigint, {BATCH} bigint")
        .option("basePath", landing)
        .parquet(f"{landing}/{BATCH}=*")
    )
    if files is not None:
        rows = rows.join(files, [BATCH, SOURCE], "left_semi")
    return rows.select(*columns_of("audit_records"))


def tenant_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """Land the audit records under ``root`` into a stable folder of the shared folder."""
    digest = hashlib.sha1(root.encode()).hexdigest()[:12]
    folder = f"{shared_dir(spark)}/caseledger/landing/audit_records/{LAYOUT}/{digest}"
    return land_audit_records(
        spark, root, f"{folder}/table", f"{folder}/quarantine", f"{folder}/log"
    )
