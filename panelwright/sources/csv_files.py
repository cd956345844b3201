"""Headered CSV input and output.

Reading always uses a declared schema; columns are matched to the header
*names*, not positions, and a missing path or a file without the expected
header is an error rather than an empty or shifted result.  Writing goes to a
new folder (or, on request, replaces one the caller made in the same run), with
a header line, no row-number column, null as an empty field, and doubles in a
form that reads back to the same value.
"""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class MissingInputError(FileNotFoundError):
    """A required input path does not exist."""


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def _first_data_file(spark: SparkSession, path: str):
    """Hadoop path of the first data file under ``path`` (itself if a file)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isFile():
        return fs, hpath
    files = fs.listFiles(hpath, True)
    names = []
    while files.hasNext():
        p = files.next().getPath()
        if not p.getName().startswith(("_", ".")):
            names.append(p.toString())
    if not names:
        raise MissingInputError(f"{path} holds no data file")
    return fs, jvm.org.apache.hadoop.fs.Path(sorted(names)[0])


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Column names in the header line of the first data file under ``path``.

    One short read on the driver; compressed files are decoded by their codec.
    """
    jvm = spark.sparkContext._jvm
    fs, file_path = _first_data_file(spark, path)
    stream = fs.open(file_path)
    try:
        codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
            spark.sparkContext._jsc.hadoopConfiguration()
        ).getCodec(file_path)
        raw = codec.createInputStream(stream) if codec is not None else stream
        line = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(raw, "UTF-8")).readLine()
    finally:
        stream.close()
    if line is None:
        return []
    return next(csv.reader([line.lstrip("\ufeff")]))


def read_csv(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = False) -> DataFrame:
    """Read headered CSV with ``schema``; fail on a missing path or header mismatch.

    Columns are matched to the schema by the header's *names*: the header of
    one file fixes the column order, and ``enforceSchema=false`` then makes
    Spark check every file's header against it, so a file without the header
    or with other columns fails instead of shifting values.

    By default a record is one line, so large files are split across tasks.
    Text fields holding line breaks (written quoted) need ``multi_line=True``,
    which reads each file whole in one task.
    """
    if not path_exists(spark, path):
        raise MissingInputError(path)
    header = read_header(spark, path)
    fields = {f.name: f for f in schema.fields}
    if sorted(header) != sorted(fields):
        raise ValueError(f"CSV header {header} does not hold the columns {list(fields)}")
    df = (
        spark.read.schema(T.StructType([fields[name] for name in header]))
        .option("header", "true")
        .option("enforceSchema", "false")
        .option("mode", "FAILFAST")
        .option("nanValue", "NaN")
        .option("multiLine", "true" if multi_line else "false")
        .csv(path)
    )
    return df.select(*[F.when(~F.isnan(f.name), F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.DoubleType) else F.col(f.name) for f in schema.fields])


def write_csv(df: DataFrame, path: str, replace: bool = False) -> None:
    """Write ``df`` as headered CSV into the folder ``path``.

    By default the folder must not exist yet.  ``replace=True`` swaps out the
    folder's earlier content; pass it only for a folder the caller itself
    created earlier in the same run.
    """
    out = df.select(
        *[
            F.when(F.isnan(f.name), F.lit(None)).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.DoubleType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )
    (
        out.write.mode("overwrite" if replace else "errorifexists")
        .option("header", "true")
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        .csv(path)
    )
