"""The trie of conversation prefixes: which openings are shared, by how many, and what sharing saves.

A node is a distinct sequence of first turns; its members are the conversations that begin with
it. Conversations are sorted by id and cut into shards. In a shard, each (position, turn) has a
bitset of the conversations that have this turn there, and a node's children are found by
intersecting its own bitset with those of the next position. The shards' nodes are then merged,
and sums over subtrees are built up in rounds that each double the distance covered.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseledger.llm.batches import stored, whole_groups

#: Longer conversations are cut into parts of so many turns, which may lie in different shards.
PART = 1024


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``place`` (from 1, by turn, null first; ties by role, then text), ``role`` and ``text``, null
    as empty, and ``turns``, the conversation's number of them. Rows without a ``conv_id`` are left out.

    All rows are sorted together, so a very long conversation is numbered by several tasks."""
    texts = [F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")]
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", *texts)
    dealt = stored(rows.repartitionByRange("conv_id", "turn", "role", "text").withColumn("task", F.spark_partition_id()), "trie")
    whole = Window.partitionBy("conv_id")
    sizes = dealt.groupBy("conv_id", "task").count().select(
        "conv_id", "task", F.sum("count").over(whole).alias("turns"), (F.sum("count").over(whole.orderBy("task")) - F.col("count")).alias("before")
    )
    place = F.row_number().over(Window.partitionBy("conv_id", "task").orderBy("turn", "role", "text"))
    return dealt.withColumn("place", place).join(sizes, ["conv_id", "task"]).select(
        "conv_id", (F.col("before") + F.col("place")).alias("place"), "role", "text", "turns"
    )


def _hashed(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Two hashes of each turn and its place, sorted into parts of conversations. Each conversation also has a
    place 0, its root; ``before1`` and ``before2`` are the combined hashes of the parts before."""
    turns = numbered_turns(turns)
    hashes = [F.xxhash64(F.lit(1), "place", "role", "text").alias("turn1"), F.xxhash64(F.lit(2), "text", "role", "place").alias("turn2")]
    rows = turns.select("conv_id", "place", "turns", F.char_length("text").cast("long").alias("chars"), *hashes)
    zero = F.lit(0).cast("long")
    root = lambda ids, turns: ids.select("conv_id", zero.alias("place"), turns.alias("turns"), *[zero.alias(c) for c in ("chars", "turn1", "turn2")])
    roots = root(turns.where("place = 1"), F.col("turns"))
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null").distinct()
        roots = roots.unionByName(root(ids.join(turns.where("place = 1"), "conv_id", "left_anti"), zero))
    rows = stored(rows.unionByName(roots).withColumn("part", F.floor(F.col("place") / PART)), "trie")

    long = rows.where(F.col("turns") >= PART)
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = long.groupBy("conv_id", "part").agg(F.bit_xor("turn1").alias("turn1"), F.bit_xor("turn2").alias("turn2"))
    before = [F.coalesce(F.bit_xor(f"turn{i}").over(earlier), zero).alias(f"before{i}") for i in "12"]
    long = long.join(parts.select("conv_id", "part", *before), ["conv_id", "part"])
    short = rows.where(F.col("turns") < PART).withColumns({"before1": zero, "before2": zero})
    order = ["part", "conv_id", "place"]
    ready = short.unionByName(long).repartitionByRange("part", "conv_id").sortWithinPartitions(*order)
    return ready.select(F.xxhash64("conv_id", "part").alias("key"), "*")


def _bits(bitset: int) -> Iterator[int]:
    while bitset:
        low = bitset & -bitset
        yield low.bit_length() - 1
        bitset ^= low


def find_nodes(starts: list[int], turns: list, openings: list, over: list[bool]) -> Iterator[tuple[int, int, int]]:
    """The nodes of a shard: the row of each one's first member, its number of members and the bitset of those
    that end there.

    Conversation ``i`` has the rows from ``starts[i]`` to ``starts[i + 1]``. Those with equal ``openings`` agree in all
    that came before the shard; those that aren't ``over`` go on in another."""
    postings: list[dict] = [defaultdict(int) for _ in range(max(b - a for a, b in zip(starts, starts[1:])) + 1)]
    groups: dict = defaultdict(int)
    complete = 0
    for number, start in enumerate(starts[:-1]):
        bit = 1 << number
        groups[openings[number]] |= bit
        complete |= bit if over[number] else 0
        for place in range(starts[number + 1] - start):
            postings[place][turns[start + place]] |= bit
    going_on = [0] * len(postings)
    for place, posting in enumerate(postings):
        for bits in posting.values():
            going_on[place] |= bits

    waiting = [(members, 0) for members in groups.values()]
    while waiting:
        members, place = waiting.pop()
        left = members & going_on[place]
        while left:
            first = (left & -left).bit_length() - 1
            row = starts[first] + place
            child = left & postings[place][turns[row]]
            left ^= child
            if child & (child - 1):
                yield row, child.bit_count(), child & complete & ~going_on[place + 1]
                waiting.append((child, place + 1))
            else:  # a conversation by itself: each of its further turns is a node
                yield from ((further, 1, 0) for further in range(row, starts[first + 1] - 1))
                yield starts[first + 1] - 1, 1, child & complete


def _shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard in whole_groups(batches):
        column = {name: shard[name].to_numpy() for name in shard.column_names}
        starts = np.append(np.flatnonzero(np.diff(column["key"], prepend=~column["key"][:1])), len(column["key"]))
        heads, tails = starts[:-1], starts[1:] - 1
        path = np.empty((shard.num_rows, 2), np.int64)
        up = np.empty_like(path)
        for side, name in enumerate("12"):
            turn = column[f"turn{name}"]
            combined = np.bitwise_xor.accumulate(turn)
            outside = combined[heads] ^ turn[heads] ^ column[f"before{name}"][heads]
            path[:, side] = combined ^ np.repeat(outside, np.diff(starts))
            up[:, side] = path[:, side] ^ turn
        openings = list(zip(column["before1"][heads].tolist(), column["before2"][heads].tolist()))
        turns = list(zip(column["turn1"].tolist(), column["turn2"].tolist()))
        over = (column["place"][tails] == column["turns"][tails]).tolist()
        rows, members, ends = zip(*find_nodes(starts.tolist(), turns, openings, over))
        rows, ids = np.array(rows), column["conv_id"][heads].tolist()
        binary = lambda keys: pa.Array.from_buffers(pa.binary(16), len(rows), [None, pa.py_buffer(keys[rows].tobytes())]).cast(pa.binary())
        lists = [",".join([str(ids[n]) for n in _bits(bits)]) if bits else None for bits in ends]
        yield pa.RecordBatch.from_arrays(
            [binary(path), binary(up), *[pa.array(column[name][rows]) for name in ("place", "chars", "conv_id")], pa.array(members, pa.int64()), pa.array(lists, pa.string())],
            ["path", "up", "depth", "chars", "conv_id", "n_convs", "ends"],
        )


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per node from rows sorted by node and first member. Ids of conversations that end in a node are
    hashed as they come, so they are never held together."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))

    def nodes() -> Iterator[tuple]:
        for _, found in groupby(rows, lambda row: row[0]):
            *first, members, ends = next(found)
            digest, some = hashlib.sha256((ends or "").encode()), ends is not None
            for *_, more, ends in found:
                members += more
                if ends is not None:
                    digest.update(f"{',' * some}{ends}".encode())
                    some = True
            yield (*first, members, digest.hexdigest())

    merged = nodes()
    types = [pa.binary(), pa.binary(), *[pa.int64()] * 4, pa.string()]
    while some := list(islice(merged, 10_000)):
        yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*some), types)], ["path", "up", "depth", "chars", "conv_id", "n_convs", "ends_sha256"])


def _subtree_sums(own: DataFrame) -> DataFrame:
    """``leaves`` and ``saved`` summed over the subtree of each node (``path``, ``up``, ``depth``). After each round
    the sums reach twice as far down, and ``up`` points twice as far up."""
    sums, step = stored(own, "trie"), 1
    deepest = sums.agg(F.max("depth")).first()[0] or 0
    while step <= deepest:
        below = sums.where(F.col("depth") >= step).groupBy(F.col("up").alias("path")).agg(F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
        above = sums.select(F.col("path").alias("up"), F.col("up").alias("next"))
        far = sums.where(F.col("depth") >= 2 * step).join(above, "up").withColumn("up", F.col("next")).select(sums.columns)
        near = sums.where(F.col("depth") < 2 * step).withColumn("up", F.lit(None).cast("binary"))
        more = lambda name: (F.col(name) + F.coalesce(f"more_{name}", F.lit(0))).alias(name)
        sums = stored(far.unionByName(near).join(below, "path", "left").select("path", "up", "depth", more("leaves"), more("saved")), "trie")
        step *= 2
    return sums


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``):

    ``conv_id`` (its smallest member) and ``depth`` (its turns), which identify it; ``parent_conv_id``; ``n_convs``
    (members), ``n_children``, ``n_leaves`` (openings in its subtree that nobody continues), ``saved_tokens`` (characters
    of text that its subtree stores once instead of for each member) and ``ends_sha256`` (of the sorted, comma-joined ids
    of conversations that are over there).

    Turns are ordered by ``turn``, null first, equal ones by role and text; repeated rows are turns of their own. Null
    roles and texts are empty, and rows without a ``conv_id`` are left out. ``conversations`` may name (``conv_id``) more
    conversations, which have no turns and end in the root. Without any conversation there is no row."""
    found = _hashed(turns, conversations).mapInArrow(
        _shard_nodes, "path binary, up binary, depth long, chars long, conv_id long, n_convs long, ends string")
    merged = found.repartition("path").sortWithinPartitions("path", "conv_id").mapInArrow(
        _merged, "path binary, up binary, depth long, chars long, conv_id long, n_convs long, ends_sha256 string")
    nodes = stored(merged.withColumn("up", F.when(F.col("depth") > 0, F.col("up"))), "trie")

    children = nodes.where("depth > 0").groupBy(F.col("up").alias("path")).agg(F.count("*").alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("alone"))
    count = lambda name: F.coalesce(name, F.lit(0).cast("long"))
    nodes = stored(nodes.join(children, "path", "left").withColumns({"n_children": count("n_children"), "alone": count("alone")}), "trie")
    # Below a conversation by itself there is one leaf and nothing to save, so only shared nodes are summed.
    leaves = F.col("alone") + F.when(F.col("n_children") == 0, 1).otherwise(0)
    shared = nodes.where("n_convs > 1").select("path", "up", "depth", leaves.alias("leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"))
    parents = nodes.select(F.col("path").alias("up"), F.col("conv_id").alias("parent_conv_id"))
    sums = _subtree_sums(shared).select("path", "leaves", "saved")
    return nodes.join(sums, "path", "left").join(parents, "up", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
        F.coalesce("leaves", F.lit(1)).alias("n_leaves"), F.coalesce("saved", F.lit(0)).alias("saved_tokens"), "ends_sha256",
    )
