"""Benchmark items that occur in documents.

The benchmark's items form a BM25 inverted index whose postings are grouped
into blocks of items with a maximum weight each.  Weights are scaled so that a
text scores 1 as soon as it may hold enough of an item: an item's limit is
its own score less its heaviest terms, as many as the wanted overlap lets go.

Every training passage, which is a document's whole text, is a query of its distinct
words.  A cut could run through a copied item, or part it from what was put
into its middle; so there is none.  As in block-max WAND, a block whose maxima
cannot add up to the limit is passed over unread; in the others every item is
scored, and all above the limit are retrieved.  What is retrieved is then verified: the
share of the item's five-word shingles that the document holds, overall and for
question and answer.  A text of fewer words is one shingle of its own length.

A document holds an item if it holds enough of its question and enough of its
answer, whatever stands between them, or enough of both written as one text.
The longer of the two is what the index looks for.  Items without columns of that
name are one text, which decides alone; the overlaps of its first and second
half are given as question and answer.

Only the benchmark is sent to all tasks, in parts of at most ``PART_ITEMS``
items.  Null and empty texts hold nothing; items without words are never found.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.llm.common import per_batch, read_table
from panelwright.shipping import ship_by_value

ship_by_value(__name__)

SHINGLE = 5
OVERLAP = 0.8
#: Items that are sent to the tasks at once.
PART_ITEMS = 20_000
BLOCK_ITEMS = 16
K1, B = 1.2, 0.75
FOUND = "doc_id bigint, item_id bigint, first_word bigint, score double, overlap double, question_overlap double, answer_overlap double"


def shingles(words: list[str]) -> set[tuple[str, ...]]:
    return {tuple(words[i : i + SHINGLE]) for i in range(max(1, len(words) - SHINGLE + 1))} if words else set()


class Runs:
    """The runs of words in a text, by length; each length is gathered when first asked for."""

    def __init__(self, words: list[str]):
        self.words, self.by_length = words, {}

    def first(self, wanted: set[tuple[str, ...]]) -> int:
        """Where the first held shingle of ``wanted`` stands, or 0 without one."""
        n = len(next(iter(wanted), ()))
        return next((at for at, run in enumerate(zip(*(self.words[i:] for i in range(n)), strict=False)) if run in wanted), 0)

    def share(self, wanted: set[tuple[str, ...]]) -> float:
        """How much of ``wanted``, the shingles of one text, is held."""
        if not wanted:
            return 1.0
        n = len(next(iter(wanted)))
        if n not in self.by_length:
            self.by_length[n] = set(zip(*(self.words[i:] for i in range(n)), strict=False))
        return len(wanted & self.by_length[n]) / len(wanted)


class ItemIndex:
    """Inverted index of items with block maxima, and their shingles for verification."""

    def __init__(self, items: list[tuple[int, str, str]], overlap: float = OVERLAP, halves: bool = False):
        """``items``: id, question and answer, or with ``halves`` the two halves of one text."""
        items = [(i, (q or "").lower().split(), (a or "").lower().split()) for i, q, a in items]
        # Last comes what the index looks for: of two texts the longer one.
        items = [(i, q, a, q + a if halves else max(q, a, key=len)) for i, q, a in items if q or a]
        common = Counter(w for x in items for w in set(x[3]))
        # Items that share their commonest word stand together, which keeps block maxima low.
        items.sort(key=lambda x: (max(set(x[3]), key=lambda w: (common[w], w)), len(x[1]) + len(x[2]), x[0]))
        self.overlap, self.items, self.halves = overlap, items, halves
        self.terms: dict[str, int] = {}
        mean = sum(len(x[3]) for x in items) / max(1, len(items))
        postings: dict[int, list[tuple[int, float]]] = defaultdict(list)
        for at, (_, q, a, words) in enumerate(items):
            weights = {
                w: math.log(1 + (len(items) - common[w] + 0.5) / (common[w] + 0.5)) * n * (K1 + 1) / (n + K1 * (1 - B + B * len(words) / mean))
                for w, n in Counter(words).items()
            }
            whole = len(shingles(q + a))
            lost = math.ceil((1 - overlap) * whole) if whole > 1 else 0
            limit = max(1e-9, sum(sorted(weights.values())[: max(1, len(weights) - lost)]))
            for w, weight in weights.items():
                postings[self.terms.setdefault(w, len(self.terms))].append((at, weight / limit))
        self.most = np.zeros((len(self.terms), -(-len(items) // BLOCK_ITEMS)), np.float32)
        blocks: list[dict[int, np.ndarray]] = [defaultdict(lambda: np.zeros(BLOCK_ITEMS, np.float32)) for _ in range(self.most.shape[1])]
        for t, found in postings.items():
            for at, weight in found:
                blocks[at // BLOCK_ITEMS][t][at % BLOCK_ITEMS] = weight
                self.most[t, at // BLOCK_ITEMS] = max(self.most[t, at // BLOCK_ITEMS], weight)
        #: Postings by block: its terms in order, and a row of item weights for each.
        self.blocks = [(np.array(sorted(x)), np.stack([x[t] for t in sorted(x)])) for x in blocks]
        self.shingles = [(shingles(q + a), shingles(q), shingles(a)) for _, q, a, _ in items]

    def above(self, terms: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, float]]:
        """Items that score 1 or more for the distinct ``terms``.

        ``bounds`` has an upper limit for each block: the sum of its maxima.
        Postings of blocks that can't reach 1 are skipped unread.
        """
        for block in np.flatnonzero(bounds >= 1 - 1e-4).tolist():
            known, weights = self.blocks[block]
            at = np.minimum(np.searchsorted(known, terms), len(known) - 1)
            scores = weights[at[known[at] == terms]].sum(0)
            for item in np.flatnonzero(scores >= 1 - 1e-5).tolist():
                yield block * BLOCK_ITEMS + item, float(scores[item])

    def find(self, text: str) -> list[tuple[int, int, float, float, float, float]]:
        """Item id, first word that counts, score and overlaps of each item in the text."""
        words = text.lower().split()
        terms = np.unique(np.fromiter(map(self.terms.get, words, repeat(-1)), np.int64, len(words)))
        terms = terms[terms >= 0]
        if not len(terms):
            return []
        document, found = Runs(words), []
        for at, score in self.above(terms, self.most[terms].sum(0)):
            whole, question, answer = self.shingles[at]
            overlap = document.share(whole)
            if overlap < self.overlap and self.halves:
                continue
            parts = document.share(question), document.share(answer)
            if max(overlap, min(parts)) >= self.overlap:
                found.append((self.items[at][0], document.first(whole if overlap else question), score, overlap, *parts))
        return found


def item_parts(benchmark: DataFrame, overlap: float = OVERLAP) -> Iterator[ItemIndex]:
    """Indexes that together hold the whole benchmark, each of a bounded size."""
    halves = not {"question", "answer"} <= set(benchmark.columns)
    if not halves:
        items = benchmark.select("item_id", "question", "answer")
    else:
        words = F.split(F.trim(F.regexp_replace("text", r"\s+", " ")), " ")
        half = F.ceil(F.size(words) / 2).cast("int")
        items = benchmark.select(
            "item_id", F.array_join(F.slice(words, F.lit(1), half), " ").alias("question"),
            F.array_join(F.slice(words, half + 1, F.size(words)), " ").alias("answer"),
        )
    parts = -(-items.count() // PART_ITEMS)
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64(*items.columns), F.lit(parts)) == part).collect()
        yield ItemIndex([tuple(r) for r in rows], overlap, halves)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, overlap: float = OVERLAP) -> DataFrame:
    """One row for each document and item that it holds, with score and overlaps."""
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    found = docs.sparkSession.createDataFrame([], FOUND)
    for index in item_parts(benchmark, overlap):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def work(batch, shared=shared):
            rows = [
                (doc, *hit) for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True)
                for hit in shared.value.find(text or "")
            ]
            names = [x.split()[0] for x in FOUND.split(", ")]
            kinds = [pa.int64()] * 3 + [pa.float64()] * 4
            columns = list(zip(*rows, strict=True)) or [()] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

        found = found.union(docs.mapInArrow(per_batch(lambda work=work: work), FOUND))
    return found


def without_benchmark(docs: DataFrame, benchmark: DataFrame, overlap: float = OVERLAP) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; columns stay."""
    for index in item_parts(benchmark, overlap):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def work(batch, shared=shared):
            texts = batch.column(batch.schema.get_field_index("text")).to_pylist()
            return batch.filter(pa.array([not shared.value.find(text or "") for text in texts], pa.bool_()))

        docs = docs.mapInArrow(per_batch(lambda work=work: work), docs.schema)
    return docs


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All benchmark items found in all documents."""
    return benchmark_matches(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
