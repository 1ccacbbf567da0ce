"""Token counts of whole texts under a sentencepiece model.

Pieces never run from one word into the next word's leading space, so a text's count is the
sum over its pre-tokens (a run of spaces and the characters up to the next space). A task
segments each distinct pre-token once, as long as it remembers it, and joins the piece count
to the pre-token frequencies of each of its documents: no words are shuffled and no token
ids are built.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseledger.llm.batches import file_bytes, read_table

WORD_START = "▁"  # how the models write a space
PRE_TOKEN = re.compile(" +[^ ]*")
#: Bytes that a task may remember pre-tokens in; beyond that it starts afresh.
REMEMBERED = 64 << 20
#: Longer pre-tokens are segmented each time, and so are whole texts in scripts without spaces.
LONGEST_KEPT = 64
#: Longer texts are cut into parts of about this many characters, between pre-tokens.
PART = 4 << 20


class PieceCounts(dict):
    """Pieces of each pre-token met so far, without its first space."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.library.vocab_size()
        pieces = (self.library.id_to_piece(i) for i in range(size))
        self.separable = not any(WORD_START in p.lstrip(WORD_START) for p in pieces)
        self.separable &= self.library.encode("a  b ", out_type=str)[-1] == WORD_START
        self.held = 0

    def forget(self) -> None:
        self.clear()
        self.held = 0

    def __missing__(self, word: str) -> int:
        # A lone space is one piece, though the library gives none for an empty text.
        count = len(self.library.encode(word)) if word else 1
        if len(word) <= LONGEST_KEPT:
            self[word] = count
            self.held += 150 + 2 * len(word)  # the word and its place in the table
        return count

    def of_text(self, text: str) -> int:
        """What the library's ``encode`` would return ids for."""
        if not text or not self.separable:
            return len(self.library.encode(text))
        if self.held > REMEMBERED:
            self.forget()
        text, total, start = text.replace(WORD_START, " "), 0, 0
        while start <= len(text):  # a cut at the last character leaves an empty word with a space before it
            cut = re.compile("(?<=[^ ]) ").search(text, start + PART) if len(text) - start > PART else None
            end = cut.start() if cut else len(text)
            part = text[start:end]
            if "  " in part or part[:1] == " " or part[-1:] == " ":
                words = [word[1:] for word in PRE_TOKEN.findall(f" {part}")]
            else:
                words = part.split(" ")
            total += sum(self[word] * times for word, times in Counter(words).items())
            start = end + 1
        return total


@lru_cache(maxsize=1)
def _piece_counts(model: bytes) -> PieceCounts:
    return PieceCounts(model)


def count_tokens(
    docs: DataFrame, model_path: str | None = None, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: its id, ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``n_tokens`` equals the length of the library's encoding of the whole text, without begin
    or end tokens; strings of special tokens inside a text are ordinary text. Null and empty
    texts have none. Repeated documents give repeated rows; an empty table gives none.
    """
    model = docs.sparkSession.sparkContext.broadcast(file_bytes(model_path, "piece_bpe_32k.model"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _piece_counts(model.value)
        try:
            for batch in batches:
                tokens = [counts.of_text(text.as_py() or "") for text in batch.column(2)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(tokens, pa.int64())], ["id", "n_bytes", "n_tokens"]
                )
        finally:
            counts.forget()  # the worker goes on to other tasks

    rows = docs.select(
        F.col(id_column).alias("id"),
        F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long").alias("n_bytes"),
        F.col(text_column).alias("text"),
    )
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long").withColumnRenamed("id", id_column)


def document_token_counts(spark: SparkSession, root: str, limit: int = 4096) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of ``limit`` tokens."""
    counts = count_tokens(read_table(spark, root, "documents"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
