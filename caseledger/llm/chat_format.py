"""Conversations as training text: every turn marked, assistant turns under the loss.

A turn reads ``### <role>``, a new line, its text, ``</turn>`` and a new line. Inside roles and
texts a backslash is doubled and one is put into each string that could pass for a mark, so
the original comes back by dropping the escaping backslashes.

Batches are assembled by column: segment lengths and their running sum give every header,
text and footer its place in one preallocated Arrow buffer, and numpy copies them there.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseledger.llm.batches import whole_groups

HEADER, FOOTER = "### ", "</turn>\n"
TURN = re.compile(rb"### ((?:[^\\\n]|\\.)*)\n(.*?)</turn>\n", re.DOTALL)
ESCAPED = re.compile(rb"\\(.)", re.DOTALL)
#: Segments from this many bytes on are copied one by one, without an index.
LONG = 1 << 16


def escape(text: Column) -> Column:
    """The text without anything that reads as a mark of the template; null becomes empty."""
    text = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    text = F.replace(text, F.lit("</turn>"), F.lit("<\\/turn>"))
    return F.replace(text, F.lit("### "), F.lit("#\\## "))


def unescape(data: bytes) -> bytes:
    return ESCAPED.sub(rb"\1", data) if b"\\" in data else data


def read_turns(formatted: bytes) -> list[tuple[bytes, bytes]]:
    """Role and text of each turn of a formatted conversation, as they were given."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


def _segments(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string column and where each value starts and ends in them."""
    strings = strings.cast(pa.large_binary())
    offsets = np.frombuffer(strings.buffers()[1], np.int64)[strings.offset : strings.offset + len(strings) + 1]
    data = strings.buffers()[2]
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), offsets


def _copy(out: np.ndarray, places: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> None:
    """Put segment ``i`` of ``data`` at ``out[places[i]]``."""
    lengths = np.diff(offsets)
    for i in np.flatnonzero(lengths >= LONG):
        out[places[i] : places[i] + lengths[i]] = data[offsets[i] : offsets[i + 1]]
    short = (lengths > 0) & (lengths < LONG)
    lengths, places, begins = lengths[short], places[short], offsets[:-1][short]
    before = np.cumsum(lengths) - lengths
    step = np.arange(lengths.sum())
    out[step + np.repeat(places - before, lengths)] = data[step + np.repeat(begins - before, lengths)]


def assemble(turns: pa.Table) -> pa.RecordBatch:
    """Format whole conversations from their turns in order (id, role, text)."""
    turns = turns.combine_chunks()
    ids, roles, texts = (turns.column(i).combine_chunks() for i in range(3))
    runs = pc.run_end_encode(ids, run_end_type=pa.int64())
    ends = runs.run_ends.to_numpy()
    heads = pc.binary_join_element_wise(HEADER, roles, "\n", "")
    head, head_at = _segments(heads)
    text, text_at = _segments(texts)
    head_length, text_length = np.diff(head_at), np.diff(text_at)
    turn_ends = np.cumsum(head_length + text_length + len(FOOTER))
    turn_starts = np.concatenate([[0], turn_ends[:-1]])
    buffer = pa.allocate_buffer(int(turn_ends[-1]))
    out = np.frombuffer(buffer, np.uint8)
    text_places = turn_starts + head_length
    _copy(out, turn_starts, head, head_at)
    _copy(out, text_places, text, text_at)
    out[(turn_ends - len(FOOTER))[:, None] + np.arange(len(FOOTER))] = np.frombuffer(FOOTER.encode(), np.uint8)
    bounds = np.concatenate([[0], turn_ends[ends - 1]])
    loss = pc.equal(roles, "assistant").to_numpy(zero_copy_only=False)
    conversation = np.repeat(np.arange(len(ends)), np.diff(np.concatenate([[0], ends])))
    losses = np.concatenate([[0], np.cumsum(np.bincount(conversation[loss], minlength=len(ends)))])
    lists = [
        pa.ListArray.from_arrays(pa.array(losses, pa.int32()), pa.array(values[loss], pa.int64()))
        for values in (text_places - bounds[conversation], text_length)
    ]
    formatted = pa.Array.from_buffers(pa.string(), len(ends), [None, pa.py_buffer(bounds.astype(np.int32)), buffer])
    names = ["id", "formatted", "n_turns", "loss_starts", "loss_lengths"]
    turn_counts = pa.array(np.diff(np.concatenate([[0], ends])), pa.int64())
    return pa.RecordBatch.from_arrays([ids.take(pa.array(ends - 1)), formatted, turn_counts, *lists], names)


def format_conversations(
    turns: DataFrame,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """One row per conversation: its id, ``formatted``, ``n_turns``, and the byte offsets and
    lengths of the texts under the loss (``loss_starts``, ``loss_lengths``): the ``assistant`` turns.

    Turns come by turn number, nulls first; ties, by role and text. Repeated rows are turns like
    any other, null roles and texts are empty, and rows without an id make one conversation.
    """

    def by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(assemble, whole_groups(batches))

    role = F.replace(escape(F.col(role_column)), F.lit("\n"), F.lit("\\\n"))
    rows = turns.select(
        F.col(id_column).alias("id"),
        role.alias("role"),
        escape(F.col(text_column)).alias("text"),
        F.col(turn_column).alias("turn"),
    )
    rows = rows.repartition("id").sortWithinPartitions("id", "turn", "role", "text").drop("turn")
    schema = "formatted string, n_turns long, loss_starts array<long>, loss_lengths array<long>"
    out = rows.mapInArrow(by_conversation, f"id {rows.schema['id'].dataType.simpleString()}, {schema}")
    return out.withColumnRenamed("id", id_column)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations, read the output back, and return digests of what it holds:
    of every turn, and of the text under the loss."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, starts, lengths in zip(*(batch.column(i) for i in (1, 2, 3))):
                data = text.as_py().encode()
                read = read_turns(data)
                spans = zip(starts.as_py(), lengths.as_py())
                loss = b"".join(unescape(data[start : start + length]) for start, length in spans)
                whole = b"".join(b"%b\n%b\n" % turn for turn in read)
                rows.append((len(read), hashlib.sha256(whole).hexdigest(), len(loss.decode()), hashlib.sha256(loss).hexdigest(), len(text.as_py())))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()))]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *columns],
                    ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"],
                )

    formatted = format_conversations(turns).select("conv_id", "formatted", "loss_starts", "loss_lengths")
    return formatted.mapInArrow(
        digest,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
