"""Spark settings these jobs are designed for.

The jobs never hint a broadcast: Spark broadcasts a side only if its size is known to be
below a threshold. Catalog-sized tables (workspaces, pick-lists) are then planned as
broadcasts, so the large side isn't shuffled to meet them; sides whose size shows only at
run time are broadcast by adaptive execution. Skewed join partitions are split at run time,
and partitions are coalesced or split toward the advisory size.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.autoBroadcastJoinThreshold": "10m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
}


def configure(builder: SparkSession.Builder, shuffle_partitions: int | None = None) -> SparkSession.Builder:
    """``builder`` with the recommended settings (and a shuffle partition count)."""
    for key, value in RECOMMENDED.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder
