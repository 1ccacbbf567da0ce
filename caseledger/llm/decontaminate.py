"""Finding benchmark passages in a corpus, also lightly edited ones.

A passage of m characters with at most k edits shares at least m - q + 1 - kq of its q-grams with
the original, and they lie on neighbouring diagonals. Shared q-grams are counted in
overlapping bands of diagonals; only regions that reach that bound are aligned, within the
band, to find the number of edits.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from caseledger.llm.batches import bounded, read_table
from caseledger.llm.shingles import MULTIPLIER, fold_texts

Q = 10
FILTER_BITS = 22


class Passages(NamedTuple):
    """Benchmark passages and their q-grams, sorted by hash."""

    ids: list[int | None]
    texts: list[np.ndarray]
    edits: np.ndarray  # allowed for each passage
    grams: np.ndarray  # distinct hashes
    first: np.ndarray  # where each hash's places begin in the next two
    passage: np.ndarray
    place: np.ndarray
    sieve: np.ndarray  # by the hash's first bits: can it be one of them?


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the Q bytes from each position on."""
    total, width, rest, done = None, 1, Q, 0
    part = data.astype(np.uint64) + np.uint64(1)
    while rest:  # doubling: hashes of 1, 2, 4, ... bytes; those of Q's binary digits are joined
        if rest & 1:
            if total is None:
                total, done = part, width
            else:
                size = len(data) - done - width + 1
                total = part[:size] * np.uint64(pow(MULTIPLIER, done, 2**64)) + total[width:][:size]
                done += width
        rest >>= 1
        if rest:
            part = part[:-width] * np.uint64(pow(MULTIPLIER, width, 2**64)) + part[width:]
            width *= 2
    return total * np.uint64(MULTIPLIER)


def index_passages(rows: Sequence[tuple[int | None, str]], edit_rate: float) -> Passages:
    """Passages of fewer than Q characters are left out: they can't be told from chance."""
    data, starts = fold_texts(pa.array([text for _, text in rows], pa.string()))
    kept = [i for i in range(len(rows)) if starts[i + 1] - starts[i] >= Q]
    texts = [data[starts[i] : starts[i + 1]] for i in kept]
    sizes = np.array([len(text) for text in texts], np.int64)
    hashes = np.concatenate([np.zeros(0, np.uint64), *(gram_hashes(text) for text in texts)])
    passage = np.repeat(np.arange(len(texts)), sizes - Q + 1)
    place = np.concatenate([np.zeros(0, np.int64), *(np.arange(size - Q + 1) for size in sizes)]).astype(np.int64)
    order = np.argsort(hashes, kind="stable")
    grams, first = np.unique(hashes[order], return_index=True)
    sieve = np.zeros(1 << FILTER_BITS, bool)
    sieve[grams >> np.uint64(64 - FILTER_BITS)] = True
    edits = np.minimum(sizes * edit_rate, (sizes - Q) // Q).astype(np.int64)
    return Passages([rows[i][0] for i in kept], texts, edits, grams, np.append(first, len(order)), passage[order], place[order], sieve)


def align(passage: np.ndarray, region: np.ndarray) -> int:
    """Fewest edits that turn ``passage`` into some part of ``region``, within the band of
    diagonals on which the region is no shorter than the passage."""
    band = len(region) - len(passage) + 1
    far = len(passage) + 1
    steps = np.arange(band)
    row = np.zeros(band, np.int64)
    for at, byte in enumerate(passage):
        skipped = np.append(row[1:], far) + 1
        row = np.minimum(row + (region[at : at + band] != byte), skipped)
        row = np.minimum.accumulate(row - steps) + steps
    return int(row.min())


def find_passages(passages: Passages, texts: pa.Array) -> list[dict[int | None, int]]:
    """For each text, the ids of the passages in it and their numbers of edits."""
    found: list[dict[int | None, int]] = [{} for _ in range(len(texts))]
    data, starts = fold_texts(texts)
    if len(data) < Q or not len(passages.ids):
        return found
    hashes = gram_hashes(data)
    hits = np.flatnonzero(passages.sieve[hashes >> np.uint64(64 - FILTER_BITS)])
    gram = np.searchsorted(passages.grams, hashes[hits])
    gram[gram == len(passages.grams)] = 0
    same = passages.grams[gram] == hashes[hits]
    hits, gram = hits[same], gram[same]
    times = passages.first[gram + 1] - passages.first[gram]
    which = np.arange(times.sum()) + np.repeat(passages.first[gram] - (np.cumsum(times) - times), times)
    hits, passage = np.repeat(hits, times), passages.passage[which]
    step = passages.edits[passage] + 1
    text = np.searchsorted(starts, hits, side="right") - 1
    width = len(data) + 2
    offset = int(max(map(len, passages.texts)))
    band = (hits - passages.place[which] + offset) // step
    width += offset
    keys, shared = np.unique((text * len(passages.ids) + passage) * width + band, return_counts=True)
    both = shared.copy()
    both[:-1] += np.where(keys[1:] == keys[:-1] + 1, shared[1:], 0)
    sizes = np.array([len(t) for t in passages.texts])
    needed = np.maximum(sizes - Q + 1 - passages.edits * Q, 1)
    pairs = keys // width
    for i in np.flatnonzero(both >= needed[pairs % len(passages.ids)]):
        row, which = divmod(int(pairs[i]), len(passages.ids))
        most, passage = int(passages.edits[which]), passages.texts[which]
        begin = int(keys[i] % width) * (most + 1) - offset
        low, high = begin - most, begin + 2 * (most + 1) + len(passage) + most
        region = data[max(starts[row], low) : min(starts[row + 1], high)]
        item = passages.ids[which]
        if found[row].get(item) == 0:
            continue
        if passage.tobytes() in region.tobytes():
            found[row][item] = 0
        elif most:
            # Bytes that match nothing stand for what lies beyond the text's ends, so that a passage which
            # lost characters there still has its diagonal.
            region = np.pad(region, (max(0, starts[row] - low), max(0, high - starts[row + 1])))
            if (edits := align(passage, region)) <= most:
                found[row][item] = min(edits, found[row].get(item, edits))
    return found


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, keep: Sequence[str], edit_rate: float = 0.08, block_bytes: int = 8 << 20, text_column: str = "text"
) -> DataFrame:
    """The columns ``keep`` of every row and ``leaks``: the ``item_id`` of each passage of
    ``benchmark`` (``item_id``, ``text``) that the text holds, with the number of edits.

    Letter case, punctuation and white space don't count. A passage may differ by ``edit_rate`` of its
    length. The passages are broadcast in blocks of ``block_bytes``, one pass over the texts for
    each. Each ``item_id`` is given once, with the fewest edits; passages without one count together
    as null. Null texts hold none and null passages occur nowhere; a column ``leaks`` is replaced."""
    keep = [name for name in keep if name != "leaks"]
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null").distinct()
    blocks = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes) or 1
    none = F.array().cast("array<struct<item_id:bigint,edits:bigint>>")
    rows = docs.select(F.col(text_column).alias("_text"), none.alias("leaks"), *keep)
    schema = StructType([StructField(f.name, f.dataType) for f in rows.schema])
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        shared = docs.sparkSession.sparkContext.broadcast(tuple(index_passages([tuple(row) for row in part.collect()], edit_rate)))

        def mark(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            passages = Passages(*shared.value)
            for batch in (part for whole in batches for part in bounded(whole, 0)):
                found = find_passages(passages, batch.column(0))
                for before, new in zip(batch.column(1).to_pylist(), found):
                    for leak in before:
                        item, edits = leak["item_id"], leak["edits"]
                        new[item] = min(edits, new.get(item, edits))
                leaks = [[{"item_id": item, "edits": new[item]} for item in sorted(new, key=lambda i: (i is None, i or 0))] for new in found]
                yield batch.set_column(1, "leaks", pa.array(leaks, pa.list_(pa.struct({"item_id": pa.int64(), "edits": pa.int64()}))))

        rows = rows.mapInArrow(mark, schema)
    return rows.drop("_text")


def leaked_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document that holds a benchmark passage, with the passage and its number of edits."""
    leaks = find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), ["doc_id"])
    return leaks.select("doc_id", F.inline("leaks"))
