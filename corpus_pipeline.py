"""From raw documents to token ids: five stages, each written before the next begins.

Every stage is a function of (spark, docs, sf_dir) that works on all documents
the stage before it kept.  All stages but the last return the columns of
``documents``.  Run it as ``run(spark, folder)``, or call single stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.llm import byte_pairs, decontaminate, line_dedup, near_dup, quality
from panelwright.llm.common import read_table, stored


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the line field scores as good; it learns from ``labels``."""
    model = quality.train_on_known(docs, read_table(spark, sf_dir, "labels"))
    return quality.score(docs, model).where(F.col("score") >= quality.KEEP_FROM).select(*docs.columns)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that many sites share; those left without text go."""
    cleaned = line_dedup.remove_boilerplate(docs)
    left = cleaned.where((F.col("lines_removed") == 0) | (F.trim(F.regexp_replace("text", r"\s", " ")) != ""))
    n_chars = F.when(F.col("lines_removed") == 0, F.col("n_chars")).otherwise(F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return left.withColumn("n_chars", n_chars).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates (five-word shingles, 80 per cent alike)."""
    return near_dup.unique_documents(docs)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of ``benchmark``."""
    return decontaminate.without_benchmark(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether decoding them gives back its text."""
    path = byte_pairs.vocabulary_path("byte_bpe_multi_50k.tiktoken")
    tokens = byte_pairs.encode(docs.select("doc_id", "source", "text"), path, decoded=True)
    return tokens.select(
        "doc_id", "source", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids",
        (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("round_trip"),
    )


STAGES = [
    ("quality classifier", reject_low_quality),
    ("line dedup", remove_shared_lines),
    ("near dedup", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_documents),
    ("byte pair encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
