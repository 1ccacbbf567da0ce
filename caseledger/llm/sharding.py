"""Shuffling a corpus into shards in two passes over external storage.

The first pass scatters records uniformly into buckets small enough for one task's memory,
by a seeded hash of each record's position in the stored table: copies, hot sources and
repeated ids spread like any other rows. The second pass puts each bucket into random order
(Fisher-Yates, seeded by the bucket) and cuts the buckets' sequence into shards of equal row
counts, which are written as files.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from caseledger.llm.batches import fresh_folder, read_table, row_key


def shard_of_rank(rank: np.ndarray, rows: int, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Shard and place within it of each rank below ``rows``; counts differ by one at most."""
    small, larger = divmod(rows, shards)
    cut = larger * (small + 1)
    shard = np.where(rank < cut, rank // (small + 1), larger + (rank - cut) // max(small, 1))
    return shard, rank - shard * small - np.minimum(shard, larger)


def shuffle_into_shards(
    docs: DataFrame, shards: int, seed: int = 0, bucket_bytes: int = 32 << 20, text_column: str = "text"
) -> DataFrame:
    """The rows of ``docs`` in random order: all its columns, ``shard`` and ``slot`` (gapless
    from 0 within a shard). Columns of those names in ``docs`` are replaced.

    ``docs`` should come straight from files: rows are told apart by their places there.
    ``bucket_bytes`` bounds the text of a bucket; a single longer text is a bucket's
    content as it is. Nulls are kept; with fewer rows than shards some shards stay empty.
    """
    docs = docs.drop("shard", "slot", "_bucket", "_before", "_rows")
    total = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    buckets = max(shards, -(-total // bucket_bytes))
    bucket = F.pmod(F.xxhash64(F.lit(seed), row_key(docs)), F.lit(buckets))
    order = Window.orderBy("_bucket")
    # One row per bucket: a few million for a hundred terabytes.
    sizes = docs.select(bucket.alias("_bucket")).groupBy("_bucket").count()
    sizes = sizes.select(
        "_bucket",
        (F.sum("count").over(order) - F.col("count")).alias("_before"),
        F.sum("count").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_rows"),
    )

    def shuffle(table: pa.Table) -> pa.Table:
        number, before, rows = (table.column(name)[0].as_py() for name in ("_bucket", "_before", "_rows"))
        order = np.random.default_rng([seed, number]).permutation(table.num_rows)
        shard, slot = shard_of_rank(before + np.arange(table.num_rows), rows, shards)
        kept = table.drop_columns(["_bucket", "_before", "_rows"]).take(pa.array(order))
        return kept.append_column("shard", pa.array(shard, pa.int32())).append_column("slot", pa.array(slot, pa.int64()))

    schema = StructType([StructField(f.name, f.dataType) for f in docs.schema]).add("shard", "integer").add("slot", "long")
    # One task for each bucket or so, however large the corpus is.
    tasks = max(buckets, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    scattered = docs.withColumn("_bucket", bucket).repartition(tasks, "_bucket").join(sizes, "_bucket")
    return scattered.groupBy("_bucket").applyInArrow(shuffle, schema)


def write_shards(shuffled: DataFrame, path: str) -> None:
    """Write a shuffled corpus to a new folder, one subfolder per shard, rows by ``slot``."""
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, root: str, shards: int = 24) -> DataFrame:
    """Write all documents into shuffled shards and describe what the files hold."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    path = fresh_folder(spark, "shards")
    write_shards(shuffle_into_shards(docs, shards), path)
    text = F.coalesce("text", F.lit(""))
    schema = "doc_id long, text string, slot long, shard int"
    return spark.read.schema(schema).parquet(path).select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
