"""Totals that run along groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseledger.sources.sinks import publish_table


def with_running_total(rows: DataFrame, value: str, group: Sequence[str], order: Sequence[Column], path: str) -> DataFrame:
    """Adds ``before``: the sum of ``value`` over the rows of the same group that come earlier in ``order``, which must
    tell them apart.

    The rows are written to ``path`` in stretches, sorted among each other. The total runs within a stretch and goes on
    from those before it, so that no task holds a whole group."""
    stretches = rows.repartitionByRange(*[F.col(c) for c in group], *order).withColumn("stretch", F.spark_partition_id())
    publish_table(stretches, path)
    written = rows.sparkSession.read.schema(stretches.schema).parquet(path)

    def earlier(total: Column, *partition: str, by: Sequence[str | Column]) -> Column:
        window = Window.partitionBy(*partition).orderBy(*by).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(total.over(window), F.lit(0).cast("bigint"))

    totals = written.groupBy(*group, "stretch").agg(F.sum(value).alias("total"))
    starts = totals.select(*group, "stretch", earlier(F.sum("total"), *group, by=["stretch"]).alias("start"))
    inside = written.withColumn("inside", earlier(F.sum(value), *group, "stretch", by=order))
    return inside.join(starts, [*group, "stretch"]).withColumn("before", F.col("start") + F.col("inside")).drop("start", "inside", "stretch")
