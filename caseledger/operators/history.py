"""When each set of values of a table held, from its published versions."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def version_history(versions: Mapping[dt.date, DataFrame], key: str) -> DataFrame:
    """One row for each longest run of successive versions in which the row of a ``key`` stays the same in every
    column, with the date of its first version and that of the first one after it (NULL if it still holds).

    Values compare exactly, NULL equals NULL, and a value that returns begins a new row. Versions hold each key once."""
    days = sorted(versions)
    columns = [c for c in versions[days[0]].columns if c != key]
    rows = reduce(DataFrame.unionByName, [versions[day].select(key, F.struct(*columns).alias("row"), F.lit(i).alias("version")) for i, day in enumerate(days)])
    own = Window.partitionBy(key).orderBy("version")
    same = (F.lag("version").over(own) == F.col("version") - 1) & F.lag("row").over(own).eqNullSafe(F.col("row"))
    begins = rows.withColumn("begins", ~F.coalesce(same, F.lit(False)))
    runs = begins.withColumn("run", F.count_if("begins").over(own)).groupBy(key, "run").agg(
        F.first("row").alias("row"), F.min("version").alias("first"), F.max("version").alias("last"))
    day = lambda version: F.get(F.array(*[F.lit(d) for d in days]), version)
    return runs.select(key, day(F.col("first")).alias("valid_from"), day(F.col("last") + 1).alias("valid_to"), "row.*")
