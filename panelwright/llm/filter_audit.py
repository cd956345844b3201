"""How the filters of a corpus interact: what each one removes in every order.

Every document fails or passes each of five filters, so it lies in one cell of
a 2x2x2x2x2 tensor.  Spark counts the documents of each part of the corpus by
cell; those 32 counts answer every question about orders.  A filter applied at
some step sees what passed all filters before it, whatever the later ones say:
along each axis one selects pass, fail or both, and ``einsum`` contracts the
tensor for all orders and steps at once.

A    under 100 words
B    under 80 distinct words in 100
C    over 10 capitals ``A``-``Z`` in 100 characters
D    holds any of ``#$%&*|``
E    the same text as a document with a smaller id, anywhere in the corpus

A null text is the empty text and a null part the empty string.  A document
without an id has no smaller one beside it, so it passes E, and so do rows that
repeat the smallest id of their text.  Equal texts are found by SHA-256.  A
label counts as 1 if any of the document's label rows says so.  An empty table
gives no rows.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.llm.common import per_batch, read_table, stored, text_or_empty
from panelwright.shipping import ship_by_value

ship_by_value(__name__)

FILTERS = "ABCDE"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
PASS, FAIL, ALL = (1, 0), (0, 1), (1, 1)
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
SCHEMA = "part string, filter_order string, step int, " + ", ".join(f"{name} bigint" for name in COUNTS)


def _cell(failures: list[Column]) -> Column:
    """The number of the tensor cell: one binary digit for each filter, the first one highest."""
    cell = F.lit(0)
    for fails in failures:
        cell = cell * 2 + fails.cast("int")
    return cell


def document_facts(docs: DataFrame, part: str = "lang") -> DataFrame:
    """``doc_id``, ``part``, the cell of filters A to D, and the digest of the text."""
    texts = docs.select("doc_id", F.coalesce(F.col(part), F.lit("")).alias("part"), text_or_empty().alias("text"))
    words = texts.withColumn("words", F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), ""))
    sizes = words.select(
        "doc_id", "part", "text", F.size("words").alias("n_words"), F.size(F.array_distinct("words")).alias("n_distinct"),
        F.char_length("text").alias("n_chars"), F.char_length(F.translate("text", CAPITALS, "")).alias("n_others"),
    )
    return sizes.select(
        "doc_id", "part",
        _cell([
            F.col("n_words") < 100,
            F.col("n_distinct").cast("long") * 100 < F.col("n_words").cast("long") * 80,
            (F.col("n_chars") - F.col("n_others")).cast("long") * 100 > F.col("n_chars").cast("long") * 10,
            F.col("text").rlike(r"[#$%&*|]"),
        ]).alias("cell"),
        F.unhex(F.sha2("text", 256)).alias("digest"),
    )


def cell_counts(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """Documents, good ones and toxic ones by part and cell of all five filters.

    Copies are told by joining each text's smallest id on text and id together,
    so a text that many documents share is not gathered in one task.
    """
    facts = stored(document_facts(docs, part), "filter_facts")
    first = facts.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    marks = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    copied = F.col("is_first").isNull() & F.col("doc_id").isNotNull()
    return (
        facts.join(first, ["doc_id", "digest"], "left").join(marks, "doc_id", "left")
        .groupBy("part", (F.col("cell") * 2 + copied.cast("int")).alias("cell"))
        .agg(F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"))
    )


class Orders:
    """All orders of ``n`` filters, and what each step selects along each axis of the tensor."""

    def __init__(self, n: int):
        self.orders = np.array(list(permutations(range(n))))
        place = np.argsort(self.orders, axis=1)[:, None, :]
        step = np.arange(n)[None, :, None]
        before, now = place < step, place == step
        choose = lambda *cases: np.select([c[..., None] for c, _ in cases[:-1]], [v for _, v in cases[:-1]], cases[-1]).reshape(-1, n, 2)
        self.kept = choose((before | now, PASS), ALL)
        self.removed = choose((before, PASS), (now, FAIL), ALL)
        self.failing = choose((now, FAIL), ALL)
        self.only_failing = choose((now, FAIL), PASS)
        axes = "abcdefgh"[:n]
        self.contraction = f"m{axes}," + ",".join("z" + axis for axis in axes) + "->mz"

    def contract(self, tensors: np.ndarray, selected: np.ndarray) -> np.ndarray:
        """Counts of each tensor in ``tensors`` under each row of axis selections."""
        return np.einsum(self.contraction, tensors, *np.moveaxis(selected, 1, 0), optimize=True)

    def table(self, tensors: np.ndarray) -> dict[str, np.ndarray]:
        """The counts of all orders and steps; ``tensors`` holds all, good and toxic documents."""
        removed = self.contract(tensors, self.removed)
        shapley = np.bincount(self.orders.ravel(), removed[0]).astype(np.int64)
        everything = tensors[:1]
        return {
            "kept": self.contract(everything, self.kept)[0],
            "removed": removed[0],
            "redundant": self.contract(everything, self.failing)[0] - removed[0],
            "unique_fails": self.contract(everything, self.only_failing)[0],
            "good_lost": removed[1],
            "toxic_lost": removed[2],
            "shapley": shapley[self.orders.ravel()],
        }


def _contract_parts():
    n = len(FILTERS)
    orders = Orders(n)
    names = ["".join(FILTERS[i] for i in order) for order in orders.orders for _ in range(n)]
    steps = np.tile(np.arange(1, n + 1, dtype=np.int32), len(orders.orders))

    def work(batch):
        for part, cells in zip(batch.column("part").to_pylist(), batch.column("cells").to_pylist(), strict=True):
            tensors = np.zeros((3, 2**n), np.int64)
            for cell in cells:
                tensors[:, cell["cell"]] = cell["n"], cell["good"], cell["toxic"]
            counts = orders.table(tensors.reshape(3, *[2] * n))
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([part] * len(steps), pa.string()), "filter_order": names, "step": steps,
                **{name: pa.array(counts[name], pa.int64()) for name in COUNTS},
            })

    return work


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """One row for each part, order of the filters, and step.

    ``kept`` remain after the step, ``removed`` go at it, ``redundant`` fail its
    filter but went before, ``unique_fails`` fail no other filter.  ``good_lost``
    and ``toxic_lost`` are labelled documents removed at the step; ``shapley``
    adds up what the step's filter removes over all orders.
    """
    cells = cell_counts(docs, labels, part).groupBy("part").agg(F.collect_list(F.struct("cell", "n", "good", "toxic")).alias("cells"))
    return cells.mapInArrow(per_batch(_contract_parts), SCHEMA)


def document_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five filters over all documents, by language."""
    return audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
