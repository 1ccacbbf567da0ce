"""From raw documents to training sequences.

Documents without text in any language go, one of each class of near duplicates stays,
documents that hold benchmark passages go, and what is left is packed into sequences.

Each stage takes a session, the documents that the stage before kept and the folder of the
tables. All but the last return the columns of the documents, whatever these are called.
Stages write what they return before the next one starts, so a run never repeats a stage
because executors were lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseledger.llm.batches import read_table, stored
from caseledger.llm.decontaminate import find_leaks
from caseledger.llm.language_id import UNKNOWN, identify_languages, learn_languages
from caseledger.llm.near_duplicates import drop_near_duplicates
from caseledger.llm.packing import in_buckets, pack_documents


def _whole_rows(docs: DataFrame) -> DataFrame:
    """Text and whole row, so that no column can clash with those that an operator adds."""
    return docs.select("text", F.struct("*").alias("document"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null or has no letters, and no others: any text with letters counts as
    written in one of the known languages. Without labelled text to learn these from, the same documents go."""
    model = learn_languages(docs, F.lit(True))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(_whole_rows(docs), model, ["document"])
    return found.where(F.col("lang_pred") != UNKNOWN).select("document.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with nearly the same text, keep the one with the smallest id."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark table, also if it is lightly edited."""
    found = find_leaks(_whole_rows(docs), read_table(spark, sf_dir, "benchmark"), ["document"])
    return found.where(F.size("leaks") == 0).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of power-of-two lengths up to 1024, each from one document, in buckets by length."""
    return in_buckets(pack_documents(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table of documents under ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline/{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
