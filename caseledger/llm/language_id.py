"""Language identification by cross-parsing.

For each language, labelled text is indexed in a suffix automaton. A new text is cut greedily
into the longest phrases that occur in that labelled text; the language that needs the fewest
phrases, weighted by what a phrase costs to point at, is the text's own.

The automata become one table of transitions, so numpy walks thousands of stretches of text
through all languages at once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from caseledger.llm.batches import bounded, read_table
from caseledger.llm.shingles import SPACE, fold_texts

UNKNOWN = "und"
#: Texts are parsed in stretches of this many bytes, each from the automaton's start.
STRETCH = 1024


class LanguageModel(NamedTuple):
    """``steps[state + class of the next byte]`` is twice the next state, plus 1 if a phrase ended."""

    languages: list[str]
    classes: np.ndarray  # of each byte
    starts: np.ndarray  # first state of each language
    costs: np.ndarray  # bits of one phrase
    steps: np.ndarray


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of each state; state 0 is the start, and every substring of ``text`` has a path."""
    steps, links, lengths, last = [{}], [-1], [0], 0
    for byte in text:
        new = len(steps)
        steps.append({})
        lengths.append(lengths[last] + 1)
        links.append(0)
        at, last = last, new
        while at != -1 and byte not in steps[at]:
            steps[at][byte] = new
            at = links[at]
        if at == -1:
            continue
        target = steps[at][byte]
        if lengths[target] != lengths[at] + 1:
            copy = len(steps)
            steps.append(dict(steps[target]))
            lengths.append(lengths[at] + 1)
            links.append(links[target])
            links[target] = copy
            while at != -1 and steps[at].get(byte) == target:
                steps[at][byte] = copy
                at = links[at]
            target = copy
        links[new] = target
    return steps


def letters_only(data: np.ndarray) -> np.ndarray:
    """Folded text with digits turned into spaces."""
    return np.where((data >= 0x30) & (data <= 0x39), SPACE, data).astype(np.uint8)


def build_model(samples: dict[str, Sequence[str]]) -> LanguageModel:
    """Learn from a few texts per language."""
    texts = {lang: letters_only(fold_texts(pa.array(samples[lang], pa.string())).data) for lang in sorted(samples)}
    known = np.unique(np.concatenate([*texts.values(), np.array([SPACE], np.uint8)]))
    classes = np.full(256, len(known), np.int64)  # the last class: bytes met in no sample
    classes[known] = np.arange(len(known))
    width, starts, tables = len(known) + 1, [], []
    for text in texts.values():
        automaton = suffix_automaton(classes[text].astype(np.uint8).tobytes())
        first = sum(map(len, tables)) * width
        table = np.full((len(automaton), width), 2 * first + 1, np.int64)
        for byte, state in automaton[0].items():
            table[:, byte] = 2 * (first + state * width) + 1
        for state, following in enumerate(automaton):
            for byte, target in following.items():
                table[state, byte] = 2 * (first + target * width)
        starts.append(first)
        tables.append(table)
    costs = np.log2([len(text) + 1 for text in texts.values()])
    steps = np.concatenate(tables).ravel() if tables else np.zeros(0, np.int64)
    return LanguageModel(list(texts), classes, np.array(starts, np.int64), costs, steps.astype(np.uint32))


def phrase_costs(model: LanguageModel, texts: pa.Array) -> np.ndarray:
    """Bits per byte of each text (rows) in each language (columns)."""
    data, starts = fold_texts(texts)
    codes = model.classes[letters_only(data)].astype(np.uint32)
    sizes = np.diff(starts)
    count = -(-sizes // STRETCH)
    text = np.repeat(np.arange(len(sizes)), count)
    part = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    begin = starts[:-1][text] + part * STRETCH
    length = np.minimum(STRETCH, starts[1:][text] - begin)
    order = np.argsort(-length, kind="stable")
    begin, text = begin[order], text[order]
    running = np.cumsum(np.bincount(length, minlength=STRETCH + 1)[::-1])[::-1]  # stretches of at least so many bytes
    state = np.repeat(model.starts.astype(np.uint32)[:, None], len(text), axis=1)
    phrases = np.ones(state.shape, np.uint32)
    for step in range(int(length.max(initial=0))):
        live = running[step + 1]
        found = model.steps.take(state[:, :live] + codes[begin[:live] + step])
        phrases[:, :live] += found & np.uint32(1)
        state[:, :live] = found >> np.uint32(1)
    total = np.stack([np.bincount(text, row, len(sizes)) for row in phrases], axis=1)
    return total * model.costs / np.maximum(sizes, 1)[:, None]


def learn_languages(
    docs: DataFrame, learnable: Column, texts_per_language: int = 100, chars_per_text: int = 240, text_column: str = "text", lang_column: str = "lang"
) -> LanguageModel:
    """Fit on a bounded sample of the labelled rows where ``learnable`` holds: of each language the
    ``texts_per_language`` different texts with the smallest hashes, and ``chars_per_text`` characters from
    somewhere in each. Rows without text or label are left out."""
    text, mark = F.col(text_column), F.xxhash64(text_column)
    labelled = docs.where(learnable & F.col(lang_column).isNotNull() & text.rlike(r"\p{L}"))
    start = F.pmod(mark, F.greatest(F.char_length(text) - chars_per_text, F.lit(1))).cast("int") + 1
    marked = labelled.select(F.col(lang_column).alias("lang"), mark.alias("mark"), F.substr(text, start, F.lit(chars_per_text)).alias("text")).distinct()
    chosen = marked.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("mark", "text")))
    samples: dict[str, list[str]] = {}
    for row in chosen.where(F.col("place") <= texts_per_language).orderBy("lang", "place").collect():
        samples.setdefault(row.lang, []).append(row.text)
    return build_model(samples)


def identify_languages(docs: DataFrame, model: LanguageModel, keep: Sequence[str], text_column: str = "text") -> DataFrame:
    """The columns ``keep`` of every row, ``lang_pred`` and ``score`` (which replace columns of
    these names). A null text or one without letters is ``und`` with score 0, as is every text if
    the model knows no language. The score is the share of bits saved over the next best language."""
    keep = [name for name in keep if name not in ("lang_pred", "score")]
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LanguageModel(*shared.value)
        for batch in (part for whole in batches for part in bounded(whole, 0)):
            known = batch.column(1).to_numpy(zero_copy_only=False) & bool(model.languages)
            best, score = np.zeros(len(known), int), np.zeros(len(known))
            if known.any():
                costs = phrase_costs(model, batch.column(0))
                best = costs.argmin(axis=1)
                ranked = np.sort(costs, axis=1)
                score = 1 - ranked[:, 0] / ranked[:, 1] if len(model.languages) > 1 else np.ones(len(known))
            names = np.array([*model.languages, UNKNOWN], object)[np.where(known, best, -1)]
            columns = [pa.array(names, pa.string()), pa.array(np.where(known, score, 0.0), pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns[2:], *columns], [*batch.schema.names[2:], "lang_pred", "score"])

    text = F.col(text_column)
    rows = docs.select(text.alias("_text"), F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("_letters"), *keep)
    schema = StructType([StructField(f.name, f.dataType) for f in rows.schema[2:]])
    return rows.mapInArrow(identify, schema.add("lang_pred", "string").add("score", "double"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two thirds of them; ``held_out`` marks the rest."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = learn_languages(docs, ~held_out)
    found = identify_languages(docs, model, ["doc_id"])
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")
