"""Joining texts whose sets of word shingles are alike, and the classes they form.

1. Equal texts are reduced to one, and each distinct text gets a MinHash sketch.
2. Texts that agree on a band of their sketches meet in a bucket. Pairs within a bucket are compared
   a few hashes at a time and dropped once the posterior probability of reaching the threshold
   is below a tolerance. What is left ties texts into candidate groups.
3. Within each group, pairs that pass the same test are verified on their whole shingle sets.

Buckets and groups of any size are cut into blocks, and each pair of blocks is a task's work:
only ties and counts leave it, never the pairs themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseledger.llm.batches import bounded, group_bounds, read_table, row_key, stored, whole_groups
from caseledger.llm.components import components
from caseledger.llm.shingles import fold_texts, shingle_hashes, signatures, text_digests

WIDTH = 5
BANDS, HASHES_PER_BAND = 32, 5
HASHES = BANDS * HASHES_PER_BAND
#: Hashes compared before each decision to go on with a pair.
STEP = 16
#: Texts in a block.
BLOCK = 1024


@lru_cache(maxsize=8)
def fewest_matches(threshold: float, tolerance: float) -> list[int]:
    """After each step, how many equal hashes keep a pair: with fewer, the probability that its
    similarity reaches ``threshold`` is below ``tolerance`` (from a uniform prior)."""
    fewest = []
    for seen in range(STEP, HASHES + 1, STEP):
        below, matches = (1 - threshold) ** (seen + 1), 0
        while below < tolerance:
            matches += 1
            below += comb(seen + 1, matches) * threshold**matches * (1 - threshold) ** (seen + 1 - matches)
        fewest.append(matches)
    return fewest


def likely_pairs(a: np.ndarray, b: np.ndarray | None, threshold: float, tolerance: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of two sketch matrices (of one, without ``b``) that pass every step."""
    fewest = fewest_matches(threshold, tolerance)
    other = a if b is None else b
    matches = np.zeros((len(a), len(other)), np.uint8)
    for k in range(STEP):
        matches += a[:, k, None] == other[:, k]
    kept = matches >= fewest[0]
    i, j = np.nonzero(np.triu(kept, 1) if b is None else kept)
    total = matches[i, j].astype(int)
    for step, least in enumerate(fewest[1:], 1):
        if not len(i):
            break
        part = slice(step * STEP, (step + 1) * STEP)
        total += (a[i, part] == other[j, part]).sum(axis=1)
        kept = total >= least
        i, j, total = i[kept], j[kept], total[kept]
    return i, j


def tie(count: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``count`` nodes, the smallest one that links ``i``-``j`` lead to."""
    label = np.arange(count)
    while True:
        low, new = np.minimum(label[i], label[j]), label.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def similar_pairs(sets: list[np.ndarray], i: np.ndarray, j: np.ndarray, threshold: float) -> np.ndarray:
    """Which of the pairs have a Jaccard similarity of at least ``threshold``."""
    sizes = np.array([len(s) for s in sets])
    _, names = np.unique(np.concatenate(sets), return_inverse=True)
    begins = np.cumsum(sizes) - sizes
    marked, similar = np.zeros(len(names), bool), np.zeros(len(i), bool)
    order = np.argsort(i, kind="stable")
    bounds = np.flatnonzero(np.diff(i[order], prepend=-1, append=-1))
    for first, last in zip(bounds[:-1], bounds[1:]):
        pairs = order[first:last]
        own, others = i[pairs[0]], j[pairs]
        mine = names[begins[own] : begins[own] + sizes[own]]
        marked[mine] = True
        ends = np.cumsum(sizes[others])
        theirs = np.arange(ends[-1]) + np.repeat(begins[others] - (ends - sizes[others]), sizes[others])
        common = np.add.reduceat(marked[names[theirs]], ends - sizes[others], dtype=np.int64)
        marked[mine] = False
        similar[pairs] = common >= threshold * (sizes[own] + sizes[others] - common) - 1e-9
    return similar


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(len(column), HASHES)


def _in_blocks(members: DataFrame, work: Callable[[pa.Table, int], pa.Table], schema: str) -> DataFrame:
    """Run ``work`` on every pair of blocks of each group of ``members`` (``group`` string, ``size``, ``text``).

    It gets a pair's rows and how many of them belong to the first block: all of them if a block meets itself."""
    blocks = F.ceil(F.col("size") / BLOCK)
    placed = members.withColumn("own", F.pmod(F.xxhash64("text"), blocks))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    cell = F.concat_ws(":", "group", F.least("own", "other"), F.greatest("own", "other"))
    side = F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2)
    rest = [name for name in members.columns if name not in ("group", "size", "text")]
    rows = placed.select(cell.alias("cell"), side.alias("side"), "text", *rest)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            bounds, sides = group_bounds(table.column("cell")), table.column("side").to_numpy()
            for begin, end in zip(bounds[:-1], bounds[1:]):
                first = int((sides[begin:end] < 2).sum())
                if end - begin > 1 and first and (sides[begin] == 0 or first < end - begin):
                    yield from work(table.slice(begin, end - begin), first).to_batches()

    return rows.repartition("cell").sortWithinPartitions("cell", "side", "text").mapInArrow(run, schema)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest, length and sketch of each text; the sketch of a text without words is null."""
    for batch in (part for whole in batches for part in bounded(whole, 2)):
        folded = fold_texts(batch.column(2))
        hashes, begin = shingle_hashes(folded, WIDTH)
        sketches = signatures(hashes, begin, HASHES).astype(np.uint16)
        worded = np.diff(begin) > 0
        columns = [
            pa.array(text_digests(folded).view(np.int64)),
            pa.array(np.diff(folded.starts)),
            pa.array([s.tobytes() if some else None for s, some in zip(sketches, worded)], pa.binary()),
        ]
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], *columns], ["row", "doc_id", "digest", "length", "sketch"])


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in bounded(whole, 0)):
        hashes, begin = shingle_hashes(fold_texts(batch.column(0)), WIDTH)
        sets = [np.unique(hashes[a:b]).tobytes() for a, b in zip(begin[:-1], begin[1:])]
        yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(sets, pa.binary())], [*batch.schema.names[1:], "shingles"])


def near_duplicates(docs: DataFrame, threshold: float = 0.8, tolerance: float = 1e-6, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``row`` (see ``row_key``), ``doc_id``, ``class_id``, ``n_links`` and ``stays``.

    Two documents are linked if the Jaccard similarity of their sets of five-word shingles is at least
    ``threshold``, or their words are equal. ``n_links`` counts a document's links, a class is what links
    connect, ``class_id`` is its smallest ``doc_id`` and ``stays`` marks one document of each class: that
    with the smallest id, nulls last. A text without words, or null, is in a class of its own.
    """
    keyed = docs.select(row_key(docs).alias("row"), F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    described = stored(keyed.mapInArrow(_describe, "row long, doc_id long, digest long, length long, sketch binary"), "near_duplicates")
    worded = described.where("sketch is not null")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    texts = worded.groupBy("digest", "length").agg(F.min("row").alias("text"), first.alias("first"), F.count("*").alias("copies"), F.min("sketch").alias("sketch"))
    texts = stored(texts, "near_duplicates")

    width = 2 * HASHES_PER_BAND
    bands = texts.select("text", "sketch", F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))).alias("band"))
    bands = bands.select("text", "band", F.substr("sketch", F.col("band") * width + 1, F.lit(width)).alias("value"))
    buckets = bands.groupBy("band", "value").agg(F.count("*").alias("size"), F.min("text").alias("least"), F.bit_xor(F.xxhash64("text")).alias("mark"))
    # Buckets of the same texts, which most small groups fill in many bands, are examined once.
    buckets = buckets.where("size > 1").dropDuplicates(["size", "least", "mark"]).drop("least", "mark")
    met = bands.join(buckets, ["band", "value"]).select(F.concat_ws(":", "band", F.hex("value")).alias("group"), "size", "text")

    def tie_likely(rows: pa.Table, first: int) -> pa.Table:
        sketches, names = _matrix(rows.column("sketch")), rows.column("text").to_numpy()
        alone = first == len(names)
        i, j = likely_pairs(sketches[:first], None if alone else sketches[first:], threshold, tolerance)
        root = tie(len(names), i, j if alone else j + first)
        tied = root != np.arange(len(names))
        return pa.table({"a": names[tied], "b": names[root[tied]]})

    likely = _in_blocks(met.join(texts.select("text", "sketch"), "text"), tie_likely, "a long, b long")
    groups = stored(components(likely).toDF("text", "group"), "near_duplicates")
    sizes = groups.groupBy("group").agg(F.count("*").alias("size"))
    members = groups.join(sizes, "group").join(texts.select("text", "copies", "sketch"), "text")
    members = members.withColumn("group", F.col("group").cast("string"))
    whole = keyed.select("row", F.col("text").alias("content")).join(groups.select(F.col("text").alias("row")), "row")
    sets = whole.select("content", F.col("row").alias("text")).mapInArrow(_shingle_sets, "text long, shingles binary")

    def verify(rows: pa.Table, first: int) -> pa.Table:
        sketches, names, copies = _matrix(rows.column("sketch")), rows.column("text").to_numpy(), rows.column("copies").to_numpy()
        alone = first == len(names)
        i, j = likely_pairs(sketches[:first], None if alone else sketches[first:], threshold, tolerance)
        j = j if alone else j + first
        similar = similar_pairs([np.frombuffer(s, np.uint64) for s in rows.column("shingles").to_pylist()], i, j, threshold)
        i, j = i[similar], j[similar]
        links = np.bincount(i, copies[j], len(names)) + np.bincount(j, copies[i], len(names))
        linked = links > 0
        return pa.table({"text": names[linked], "root": names[tie(len(names), i, j)[linked]], "links": links[linked].astype(np.int64)})

    links = stored(_in_blocks(members.join(sets, "text"), verify, "text long, root long, links long"), "near_duplicates")
    classes = components(links.select(F.col("text").alias("a"), F.col("root").alias("b"))).toDF("text", "class")
    placed = texts.drop("sketch").join(classes, "text", "left").withColumn("class", F.coalesce("class", "text"))
    placed = placed.join(links.groupBy("text").agg(F.sum("links").alias("links")), "text", "left")
    firsts = placed.groupBy("class").agg(F.min("first").alias("kept"))
    placed = placed.join(firsts, "class").select("digest", "length", "kept", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    alone = F.col("sketch").isNull()
    return described.join(placed, ["digest", "length"], "left").select(
        "row",
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("kept.doc_id")).alias("class_id"),
        F.when(alone, 0).otherwise(F.col("links")).cast("long").alias("n_links"),
        (alone | (F.col("kept.row") == F.col("row"))).alias("stays"),
    )


def drop_near_duplicates(docs: DataFrame, text_column: str = "text", id_column: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` without all but one of each class of near duplicates."""
    extra = near_duplicates(docs, id_column=id_column, text_column=text_column).where("not stays").select(F.col("row").alias("_row"))
    return docs.withColumn("_row", row_key(docs)).join(extra, "_row", "left_anti").drop("_row")


def document_links(spark: SparkSession, root: str) -> DataFrame:
    """The class of near duplicates of every document, and how many documents it is linked to."""
    return near_duplicates(read_table(spark, root, "documents")).select("doc_id", "class_id", "n_links")
