"""Connected components of large graphs, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseledger.llm.batches import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the component's smallest node) of every node in ``links`` (``a``, ``b``).

    Each round ties every node's neighbours to the smallest node near it, first its larger, then its
    smaller ones, until each component is a star. No node ever gathers its neighbours in one place:
    a round is made of minima and joins, and its links are written before the next."""
    links = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    links, before = stored(links, "components"), None
    while (now := links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()) != before:
        before = now
        both = links.union(links.select("root", "node")).toDF("at", "near")
        least = both.groupBy("at").agg(F.least("at", F.min("near")).alias("root"))
        larger = both.join(least, "at").where("near > at").select(F.col("near").alias("node"), "root").distinct()
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node").where("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        links = stored(smaller.union(least).distinct(), "components")
    return links.union(links.select("root", "root").distinct())
