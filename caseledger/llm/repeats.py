"""Removing passages that occur more than once in a corpus.

Every document is cut into blocks of about half a passage's length, the anchors. A passage that
occurs twice holds a whole anchor of its document, whose words then also stand at some place of
the other one. So all runs of an anchor's length are compared with the anchors, and only around
anchors found again are longer runs compared, which extends them to the whole repeated passage.

Documents are dealt into parts of a few megabytes, once. Parts send sorted hashes to buckets and
are told which of these occur elsewhere; hashes of one part are sent once, however often they
occur there, so no passage, however common, makes a bucket larger than others.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from caseledger.llm.batches import read_table, row_key
from caseledger.llm.shingles import mix

#: Bytes of text in a part, and parts whose hashes fit a bucket.
PART_BYTES = 8 << 20
PARTS_PER_BUCKET = 4
#: Bytes whose words are hashed at once.
SLICE = 1 << 20
#: Space, tab, line breaks, vertical tab and form feed divide words.
BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
VALUES = np.where(BLANK, 0, np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1))
STEP, OTHER_STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)

REQUEST = "bucket long, _part long, hashes binary, asked binary, twice binary"
ANSWER = "_part long, bucket long, hashes binary"


class Words(NamedTuple):
    """All words of some texts: where each begins and ends in ``data``, its hash, and the texts' first words."""

    data: np.ndarray
    heads: np.ndarray
    tails: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def split_words(texts: pa.ChunkedArray) -> Words:
    """Texts must end with a blank."""
    column = pa.concat_arrays(texts.chunks).cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    edges = np.flatnonzero(np.diff(BLANK[data], prepend=True))
    heads, tails = edges[::2], edges[1::2]
    hashes = np.zeros(len(heads), np.uint64)
    cuts = np.unique(np.append(np.searchsorted(heads, np.arange(0, len(data), SLICE)), len(heads)))
    for a, b in zip(cuts, cuts[1:]):
        begin = heads[a:b] - heads[a]
        size = np.diff(begin, append=tails[b - 1] - heads[a])
        powers = np.multiply.accumulate(np.full(size.max(), STEP))
        place = np.arange(size.sum()) - np.repeat(begin, size)
        hashes[a:b] = mix(np.add.reduceat(VALUES[data[heads[a] : tails[b - 1]]] * powers[place], begin))
    return Words(data, heads, tails, hashes, np.searchsorted(heads, offsets - offsets[0]))


def run_hashes(hashes: np.ndarray, width: int, step: np.uint64 = STEP) -> np.ndarray:
    """A hash of the ``width`` words from each word on, put together from runs of 1, 2, 4 and so on. The last
    ``width - 1`` are of no use."""
    whole, covered, size = np.zeros_like(hashes), 0, 1
    while size <= width:
        if width & size:
            whole = mix(whole * step + np.roll(hashes, -covered))
            covered += size
        hashes = mix(hashes * step + np.roll(hashes, -size))
        size *= 2
    return whole


def _fits(words: Words, width: int) -> np.ndarray:
    """Whether ``width`` words of the same text are left from each word on."""
    ends = np.repeat(words.first[1:], np.diff(words.first))
    return np.arange(len(ends)) + width <= ends


def _anchors(words: Words, width: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and 32 bits of the hash of each run of an anchor's length, and which of the runs are anchors."""
    runs = run_hashes(words.hashes, width)
    keys = (runs >> np.uint64(32)) % np.uint64(buckets) << np.uint64(32) | runs & np.uint64(0xFFFFFFFF)
    place = np.arange(len(keys)) - np.repeat(words.first[:-1], np.diff(words.first))
    return keys, _fits(words, width) & (place % width == 0)


def _requests(part: int, buckets: np.ndarray, hashes: np.ndarray, asked: np.ndarray, twice: np.ndarray) -> pa.Table:
    """One row per bucket, from hashes sorted by bucket. ``asked`` marks those to be answered, ``twice`` those that
    the part holds more than once."""
    bounds = [*np.flatnonzero(np.diff(buckets, prepend=buckets[:1] + np.uint64(1))), len(buckets)]
    rows = [(int(buckets[a]), part, hashes[a:b].tobytes(), np.packbits(asked[a:b]).tobytes(), np.packbits(twice[a:b]).tobytes()) for a, b in zip(bounds, bounds[1:])]
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
    columns = list(zip(*rows)) or [()] * 5
    return pa.table([pa.array(values, kind) for values, kind in zip(columns, kinds)], [field.split()[0] for field in REQUEST.split(", ")])


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which ``values`` are in ``known``, which is sorted."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _answers(kind: type):
    """For a bucket's requests: the hashes asked about that occur more than once, for each part that asked."""

    def answer(requests: pa.Table) -> pa.Table:
        hashes = [np.frombuffer(blob.as_py(), kind) for blob in requests["hashes"]]
        bits = lambda name: [np.unpackbits(np.frombuffer(blob.as_py(), np.uint8), count=len(own)).astype(bool) for blob, own in zip(requests[name], hashes)]
        everything = np.sort(np.concatenate(hashes))
        again = everything[1:][everything[1:] == everything[:-1]]
        again = np.unique(np.concatenate([again, *[own[twice] for own, twice in zip(hashes, bits("twice"))]]))
        found = [own[asked] for own, asked in zip(hashes, bits("asked"))]
        found = [own[_among(own, again)].tobytes() for own in found]
        table = pa.table([requests["_part"], requests["bucket"], pa.array(found, pa.binary())], [field.split()[0] for field in ANSWER.split(", ")])
        return table.filter(pa.array([bool(own) for own in found], pa.bool_()))

    return answer


def remove_repeats(docs: DataFrame, window: int = 35, keep: Sequence[str] = ("doc_id",), text_column: str = "text") -> DataFrame:
    """The columns ``keep`` of every document, ``n_words``, ``n_removed`` and ``kept``: its words without those in
    any run of ``window`` words that also occurs elsewhere, in another document or the same, joined by spaces.

    All occurrences are removed, the first one too; runs are judged on the texts as given. Words are divided by
    white space and compared exactly. A null text has no words and is kept as an empty one; repeated rows repeat all
    their runs. Runs are told apart by hashes of more than 64 bits."""
    anchor = (window + 1) // 2
    keep = [name for name in keep if name not in ("n_words", "n_removed", "kept")]
    total = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    parts = total // PART_BYTES + 1
    buckets = parts // PARTS_PER_BUCKET + 1
    text = F.concat(F.coalesce(text_column, F.lit("")), F.lit(" ")).alias("_text")
    dealt = docs.select(F.pmod(F.xxhash64(row_key(docs)), F.lit(parts)).alias("_part"), text, *keep).repartition(parts, "_part")

    def ask_for_anchors(part: pa.Table) -> pa.Table:
        words = split_words(part["_text"])
        keys, anchors = _anchors(words, anchor, buckets)
        hashes, times = np.unique(keys[_fits(words, anchor)], return_counts=True)
        return _requests(part["_part"][0].as_py(), hashes >> np.uint64(32), hashes.astype(np.uint32), np.isin(hashes, keys[anchors]), times > 1)

    def ask_for_windows(part: pa.Table, answers: pa.Table) -> pa.Table:
        if not part.num_rows or not answers.num_rows:
            return _requests(0, *[np.zeros(0, np.uint64)] * 4)
        words = split_words(part["_text"])
        keys, anchors = _anchors(words, anchor, buckets)
        known = [np.frombuffer(blob.as_py(), np.uint32) | np.uint64(bucket.as_py() << 32) for bucket, blob in zip(answers["bucket"], answers["hashes"])]
        found = np.flatnonzero(anchors)
        found = found[np.isin(keys[found], np.concatenate(known))]
        near = np.zeros(len(keys) + 1, np.int32)  # windows that hold such an anchor begin up to so many words before it
        np.add.at(near, np.maximum(found - (window - anchor), 0), 1)
        np.add.at(near, found + 1, -1)
        chosen = (np.cumsum(near[:-1]) > 0) & _fits(words, window)
        hashes, where, times = np.unique(run_hashes(words.hashes, window)[chosen], return_index=True, return_counts=True)
        bucket = run_hashes(words.hashes, window, OTHER_STEP)[chosen][where] % np.uint64(buckets)
        order = np.argsort(bucket, kind="stable")
        return _requests(part["_part"][0].as_py(), bucket[order], hashes[order], np.ones(len(order), bool), times[order] > 1)

    def remove(part: pa.Table, answers: pa.Table) -> pa.Table:
        words = split_words(part["_text"]) if part.num_rows else None
        if words is None:
            return schema_table(part, [], [], [])
        covered = np.zeros(len(words.heads) + 1, np.int32)
        if answers.num_rows:
            known = np.sort(np.concatenate([np.frombuffer(blob.as_py(), np.uint64) for blob in answers["hashes"]]))
            begin = np.flatnonzero(_fits(words, window) & _among(run_hashes(words.hashes, window), known))
            covered[begin] += 1
            covered[begin + window] -= 1
        removed = np.cumsum(covered[:-1]) > 0
        inside = np.zeros(len(words.data) + 1, np.int8)
        inside[words.heads[~removed]] += 1
        inside[words.tails[~removed] + 1] -= 1  # with the blank behind the word
        inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
        count = lambda marks, bounds: np.diff(np.concatenate([[0], np.cumsum(marks)])[bounds])
        bounds = np.concatenate([[0], np.cumsum([len(text.as_buffer()) for text in part["_text"]])])
        kept = np.where(BLANK[words.data], np.uint8(0x20), words.data)[inside].tobytes()
        offsets = np.concatenate([[0], np.cumsum(count(inside, bounds))])
        texts = pa.LargeStringArray.from_buffers(part.num_rows, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(kept))
        return schema_table(part, np.diff(words.first), count(removed, words.first), texts)

    def schema_table(part: pa.Table, n_words, n_removed, kept) -> pa.Table:
        columns = [pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.large_string()).cast(pa.string())]
        return pa.table([*[part[name] for name in keep], *columns], [*keep, "n_words", "n_removed", "kept"])

    answers = dealt.groupBy("_part").applyInArrow(ask_for_anchors, REQUEST).groupBy("bucket").applyInArrow(_answers(np.uint32), ANSWER)
    longer = dealt.groupBy("_part").cogroup(answers.groupBy("_part")).applyInArrow(ask_for_windows, REQUEST)
    answers = longer.groupBy("bucket").applyInArrow(_answers(np.uint64), ANSWER)
    schema = StructType([StructField(name, docs.schema[name].dataType) for name in keep])
    schema = schema.add("n_words", "long").add("n_removed", "long").add("kept", "string")
    cleaned = dealt.groupBy("_part").cogroup(answers.groupBy("_part")).applyInArrow(remove, schema)
    return cleaned.withColumn("kept", F.rtrim("kept"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document, as a digest, once passages of 35 words that occur elsewhere are removed."""
    cleaned = remove_repeats(read_table(spark, root, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
