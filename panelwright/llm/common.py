"""Helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.session import fresh_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table of the folder ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, name: str, file_rows: int = 0) -> DataFrame:
    """Write ``df`` once below the shared folder and read it back.

    Later steps start from the files, so a lost executor costs no recomputation
    of what came before, and a table that is used twice is computed once.
    ``file_rows`` bounds the rows of a file where single rows are large (0: no bound).
    """
    spark = df.sparkSession
    path = fresh_path(spark, "corpus", name)
    df.write.option("maxRecordsPerFile", file_rows).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_or_empty(column: str = "text") -> Column:
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def per_batch(make: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch | Iterator[pa.RecordBatch]]]):
    """A ``mapInArrow`` function that sets up once per task and maps batch by batch."""

    def run(batches):
        work = make()
        for batch in batches:
            if batch.num_rows:
                out = work(batch)
                yield from [out] if isinstance(out, pa.RecordBatch) else joined_batches(out)

    return run


def slices(batch: pa.RecordBatch, most_bytes: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in slices of about ``most_bytes``, at least one row each.

    Python objects made from a batch take several times its size; slices bound that.
    """
    if batch.num_rows > 1 and batch.nbytes > most_bytes:
        half = batch.num_rows // 2
        yield from slices(batch.slice(0, half), most_bytes)
        yield from slices(batch.slice(half), most_bytes)
    elif batch.num_rows:
        yield batch


def joined_batches(batches: Iterator[pa.RecordBatch], rows: int = 20_000) -> Iterator[pa.RecordBatch]:
    """Small record batches put together to about ``rows`` rows each."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= rows:
            yield pa.concat_batches(held)
            held, size = [], 0
    if held:
        yield pa.concat_batches(held)
