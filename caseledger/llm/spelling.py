"""Spelling variants: frequent words one edit apart, and the form that each most likely stands for.

Words are compared by their letters alone first. One edit changes a word's multiset of letters
in two places at most: in one if a letter is inserted or deleted, in two if it is replaced. With
the alphabet divided into groups, two such words agree in all but one or two groups. Each word is
therefore filed under its letters with every one and every two groups left out, and only words
that meet under one of these signatures are compared.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseledger.llm.batches import stored

#: Runs of basic and accented Latin letters.
RUN = re.compile("[A-Za-zÀ-ÿ]+")
#: Groups of letters; with more, signatures are sharper, and there are more of them.
GROUPS = 3
#: Different words that a task counts before it passes them on.
COUNTED = 200_000


def lower_ascii(text: str) -> str:
    """``text`` with A to Z in lower case and all else as it is."""
    return text.encode().lower().decode()


def count_words(docs: DataFrame, least_length: int = 5, text_column: str = "text") -> DataFrame:
    """``word`` and ``n``: how often each run of letters occurs in all texts, ignoring the case of A to Z.

    Runs under ``least_length`` letters are left out. Null texts have no words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                words.update(RUN.findall(lower_ascii(text.as_py() or "")))
                if len(words) > COUNTED:
                    yield counted(words)
                    words.clear()
        yield counted(words)

    def counted(words: Counter[str]) -> pa.RecordBatch:
        kept = {word: n for word, n in words.items() if len(word) >= least_length}
        return pa.RecordBatch.from_arrays([pa.array(kept, pa.string()), pa.array(kept.values(), pa.int64())], ["word", "n"])

    parts = docs.select(F.col(text_column).alias("text")).mapInArrow(count, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n"))


def with_signatures(words: DataFrame) -> DataFrame:
    """``words`` once for each ``signature``. Two words one edit apart have a signature in common, in which
    one of them is ``longer`` unless they are equally long.

    The edit also leaves half of a word as it was, the first or the last, and signatures hold that half, too."""

    def group(number: int) -> Column:
        return F.array_join(F.filter("letters", lambda letter: F.ascii(letter) % GROUPS == number), "")

    def filed(left_out: int, length: Column, longer: Column) -> list[Column]:
        half = F.shiftright(length + left_out % 2, 1)  # of a replaced letter's word, the shorter half
        halves = F.left("word", half), F.right("word", half)
        kept = combinations(range(GROUPS), GROUPS - left_out)
        return [
            F.struct(F.xxhash64(F.lit(f"{left_out} {side} {number}"), length, end, *[f"group{g}" for g in chosen]).alias("signature"), longer.alias("longer"))
            for number, chosen in enumerate(kept) for side, end in enumerate(halves)
        ]

    size = F.char_length("word")
    grouped = words.withColumn("letters", F.sort_array(F.split("word", ""))).select("word", "n", *[group(g).alias(f"group{g}") for g in range(GROUPS)])
    replaced = filed(2, size, F.lit(None).cast("boolean"))
    inserted = filed(1, size, F.lit(False)) + filed(1, size - 1, F.lit(True))
    return grouped.select("word", "n", F.inline(F.array(*replaced, *inserted)))


def near_words(words: DataFrame) -> DataFrame:
    """Every two of ``words`` (``word``, ``n``) that differ by one inserted, deleted or replaced letter,
    in both orders: ``word``, ``n``, ``near``, ``near_n``."""
    filed = stored(with_signatures(words), "spelling")
    one, other = filed.alias("one"), filed.alias("other").hint("merge")  # many times larger than the words' file
    meet = (F.col("one.signature") == F.col("other.signature")) & (F.col("one.word") < F.col("other.word"))
    meet &= F.coalesce(F.col("one.longer") != F.col("other.longer"), F.lit(True))
    pairs = one.join(other, meet & (F.levenshtein("one.word", "other.word", 1) == 1)).select(
        F.struct("one.word", "one.n").alias("a"), F.struct("other.word", "other.n").alias("b")
    ).distinct()
    both = F.array(F.struct("a.word", "a.n", F.col("b.word").alias("near"), F.col("b.n").alias("near_n")),
                   F.struct("b.word", "b.n", F.col("a.word").alias("near"), F.col("a.n").alias("near_n")))
    return pairs.select(F.inline(both))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: the end of each word's chain of forms. Every round doubles the steps taken;
    a form is at least twice as frequent as its word, so chains are short."""
    found = stored(forms.select("word", F.col("form").alias("root")), "spelling")
    while True:
        further = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if found.join(further, "root", "left_semi").isEmpty():
            return found
        found = stored(found.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling")


def spelling_variants(docs: DataFrame, least_count: int = 3, dominance: int = 2, text_column: str = "text") -> DataFrame:
    """One row per word of five letters or more that occurs ``least_count`` times or more: ``word``,
    its most frequent near word ``form`` (the first in code-point order of equals), ``root``, ``n``,
    ``n_near`` (near words) and ``form_n``.

    A form counts only if it is at least ``dominance`` times (two or more) as frequent as the word;
    otherwise ``form`` and ``form_n`` are null. ``root`` is where following the forms ends, the word
    itself if it has none. Repeated texts count each time; an empty table has no words."""
    if dominance < 2:
        raise ValueError("forms must be at least twice as frequent, or they could lead in circles")
    words = stored(count_words(docs, 5, text_column).where(F.col("n") >= least_count), "spelling")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    strong = -F.col("best.less") >= dominance * F.col("n")
    judged = words.join(near, "word", "left").select(
        "word", F.when(strong, F.col("best.form")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(strong, -F.col("best.less")).alias("form_n"),
    )
    judged = stored(judged, "spelling")
    roots = _roots(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
