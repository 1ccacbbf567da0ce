"""Packing documents into training sequences by power-of-two decomposition.

Each document's tokens are cut into pieces whose lengths are powers of two, the longest
first. A piece is a sequence of its own: sequences of one length form a bucket from which a
trainer draws whole batches, nothing is padded and no sequence crosses documents.
"""

from __future__ import annotations

import json
import re
import struct
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from caseledger.llm.batches import bounded, file_bytes, fresh_folder, read_table

#: Bytes that a task may remember words in; beyond that it starts afresh.
REMEMBERED = 96 << 20
#: Marks for words met before (a power of two); only those are remembered when they come again.
MARKED = 1 << 22
#: Longer words are encoded each time, and so are whole texts in scripts without spaces.
LONGEST_KEPT = 64
#: After a letter, any of these begins a new pre-token.
MARKS = ",.;:!?"
#: A space here always begins a new pre-token of a byte-level BPE.
BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")


#: Words that are one pre-token, with a space before them or without, in any version of Unicode.
LATIN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")


def _merge_ranks(tokenizer: bytes) -> dict[bytes, int] | None:
    """Each token's bytes and id, if the tokenizer is a byte-level BPE whose ids rise in the order of its merges."""
    described = json.loads(tokenizer)
    model = described["model"]
    pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model.get("merges") or []]
    ids = [model["vocab"].get("".join(pair), -1) for pair in pairs]
    if not ids or described.get("normalizer") or model.get("dropout") or ids != sorted(set(ids)) or ids[0] < 0:
        return None
    # Bytes are written as characters: printable ones as themselves, the others as those from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    written = {chr(byte): byte for byte in printable}
    written |= {chr(256 + n): byte for n, byte in enumerate(sorted({*range(256)} - {*printable}))}
    if not written.keys() <= model["vocab"].keys():
        return None
    return {bytes(written[c] for c in token): model["vocab"][token] for token in [*written, *map("".join, pairs)]}


class Irregular(Exception):
    """White space that is more than one space between two words."""


class WordIds(dict):
    """Packed ids (little-endian, 32 bits) of each word with the space before it.

    A word with marks behind it, or words with one line break between them, are put together
    from the ids of their parts, so that few strings go through the tokenizer."""

    def __init__(self, tokenizer: bytes):
        self.library = Tokenizer.from_buffer(tokenizer)
        self.library.no_truncation()
        self.library.no_padding()
        ranks = _merge_ranks(tokenizer)
        self.merger = ranks and tiktoken.Encoding("words", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={})
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.unspaced: dict[str, bytes] = {"\n": self.encode("\n")}
        self.held = 0
        self.met = bytearray(MARKED)

    def keep(self, known: dict[str, bytes], word: str, ids: bytes) -> bytes:
        place = hash(word) & MARKED - 1
        if not self.met[place]:
            self.met[place] = 1
        elif len(word) <= LONGEST_KEPT:
            known[word] = ids
            self.held += 200 + 2 * len(word) + len(ids)  # two objects and their place in the table
        return ids

    def encode(self, text: str) -> bytes:
        return struct.pack(f"<{len(ids := self.library.encode(text, add_special_tokens=False).ids)}I", *ids)

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise Irregular
        before, line, after = word.rpartition("\n")
        if before and not before[-1].isspace() and after and not after[0].isspace():
            return self[before] + self.unspaced["\n"] + self.without_space(after)
        stem = word.rstrip(MARKS)
        if stem != word and stem[-1:].isalpha():
            ids = self[stem] + self.without_space(word[len(stem) :])
        else:
            ids = self.encode_word(f" {word}")
        return self.keep(self, word, ids)

    def encode_word(self, text: str) -> bytes:
        """Ids of one word. Plain words go to a faster library with the same merges."""
        if self.merger and LATIN.fullmatch(text):
            return array("I", self.merger.encode_ordinary(text)).tobytes()
        return self.encode(text)

    def without_space(self, word: str) -> bytes:
        if (ids := self.unspaced.get(word)) is None:
            stem = word.rstrip(MARKS)
            if stem != word and stem[-1:].isalpha():
                return self.without_space(stem) + self.without_space(word[len(stem) :])
            ids = self.keep(self.unspaced, word, self.encode_word(word))
        return ids

    def of_text(self, text: str) -> bytes:
        """The ids that the library gives for the whole text."""
        if self.held > REMEMBERED:
            self.forget()
        first, *words = text.split(" ")
        try:
            if not first or first[-1].isspace():
                raise Irregular
            return b"".join([self.encode_word(first), *map(self.__getitem__, words)])
        except Irregular:
            first, *words = BETWEEN_WORDS.split(text)
            regular = lambda word: word and not word[0].isspace() and not word[-1].isspace()
            return b"".join([self.encode_word(first), *(self[w] if regular(w) else self.encode(f" {w}") for w in words)])


@lru_cache(maxsize=1)
def _word_ids(tokenizer: bytes) -> WordIds:
    return WordIds(tokenizer)


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """``tokens`` as a sum of powers of two, none above ``longest``, in falling order."""
    whole, rest = divmod(tokens, longest)
    return [longest] * whole + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    longest: int = 1024,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per sequence: the document's id, ``start`` (the document's tokens before it),
    ``length`` (a power of two, also the bucket), ``ids`` (packed little-endian 32-bit ids) and
    ``doc_tokens``.

    A document's tokens are those of its whole text and ``end_id``; a null or empty text is
    ``end_id`` alone. Repeated documents are packed each time; an empty table gives no rows.
    ``longest`` must be a power of two.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")
    tokenizer = docs.sparkSession.sparkContext.broadcast(file_bytes(tokenizer_path, "byte_bpe_50k.json"))
    end = int(end_id).to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids(tokenizer.value)
        try:
            for batch in (part for whole in batches for part in bounded(whole, 1, 8 << 20)):
                rows, starts, lengths, pieces, totals = [], [], [], [], []
                for row, text in enumerate(batch.column(1)):
                    ids = words.of_text(text.as_py() or "") + end
                    start = 0
                    for length in piece_lengths(len(ids) // 4, longest):
                        rows.append(row)
                        starts.append(start)
                        lengths.append(length)
                        pieces.append(ids[4 * start : 4 * (start + length)])
                        totals.append(len(ids) // 4)
                        start += length
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(rows, pa.int64())),
                        pa.array(starts, pa.int64()),
                        pa.array(lengths, pa.int64()),
                        pa.array(pieces, pa.binary()),
                        pa.array(totals, pa.int64()),
                    ],
                    ["id", "start", "length", "ids", "doc_tokens"],
                )
        finally:
            words.forget()  # the worker goes on to other tasks

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    out = rows.mapInArrow(pack, f"id {kind}, start long, length long, ids binary, doc_tokens long")
    return out.withColumnRenamed("id", id_column)


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write packed sequences to a new folder, one subfolder for each length."""
    sequences.write.partitionBy("length").parquet(path)


def in_buckets(sequences: DataFrame) -> DataFrame:
    """Packed sequences written to a new shared folder by length, and read from these buckets."""
    path = fresh_folder(sequences.sparkSession, "buckets")
    write_buckets(sequences, path)
    return sequences.sparkSession.read.schema(sequences.schema).parquet(path).select(sequences.columns)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document packed into sequences of at most 1024 tokens, in buckets by length: one row per piece with a
    checksum of its ids and its place. Each piece fills its sequence, so ``offset`` is 0."""
    return in_buckets(pack_documents(read_table(spark, root, "documents"))).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        F.monotonically_increasing_id().alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )
