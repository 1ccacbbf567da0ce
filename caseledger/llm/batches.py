"""Reading tables and walking through Arrow batches in bounded pieces."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseledger.sources.sinks import shared_dir


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def fresh_folder(spark: SparkSession, job: str) -> str:
    """A new folder's name under the cluster's shared folder."""
    return f"{shared_dir(spark)}/llm/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new folder under the shared folder and read from there: later steps
    neither compute it again nor depend on the executors that did."""
    path = fresh_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(df: DataFrame) -> Column:
    """A number for each row of ``df`` that is the same in every job: made of its file and its place
    there. Rows that come from no file are numbered by their partition."""
    try:
        df.select("_metadata.row_index")
    except AnalysisException:
        return F.monotonically_increasing_id()
    return F.xxhash64("_metadata.file_path", "_metadata.row_index")


def file_bytes(path: str | None, default_name: str) -> bytes:
    """A tokenizer's file; without a path, ``default_name`` in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], default_name), "rb") as file:
        return file.read()


def bounded(batch: pa.RecordBatch, column: int, most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about ``most`` bytes of ``column``, one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy()
    start = total = 0
    for at, size in enumerate(sizes):
        if at > start and total + size > most:
            yield batch.slice(start, at - start)
            start, total = at, 0
        total += int(size)
    if start < len(sizes):
        yield batch.slice(start)


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of whole groups, from batches whose rows are sorted by group, their first column."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = pc.run_end_encode(batch.column(0), run_end_type=pa.int64()).run_ends
        last = ends[-2].as_py() if len(ends) > 1 else 0
        if last or waiting and waiting[-1].column(0)[-1].as_py() != batch.column(0)[0].as_py():
            yield pa.Table.from_batches([*waiting, batch.slice(0, last)])
            waiting = []
        waiting.append(batch.slice(last))
    if waiting:
        yield pa.Table.from_batches(waiting)


def group_bounds(keys: pa.ChunkedArray) -> list[int]:
    """Where each run of equal keys begins, and the end."""
    return [0, *pc.run_end_encode(keys.combine_chunks(), run_end_type=pa.int64()).run_ends.to_pylist()]
