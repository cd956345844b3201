"""Document quality from a linear-chain conditional random field over lines.

Every line is described by its make-up (letters, capitals, digits, symbols,
repeated words, ...), each measure cut into bins, together with the bins of the
line before and the line after.  The field scores a line's bins and the step
from one line's label to the next.  Forward-backward gives each line the
probability of being good, given its whole document; the document's score is
the mean of these probabilities, weighted by line length.

Training needs document labels only: the lines of a good document count as
good, those of a bad one as bad.  At most ``max_documents`` labelled documents,
picked by a hash of their id, are used for it.  Scoring covers every document.

Null and empty texts are one empty line and get a score like any other text.
Without any labelled document the score is 0.5 throughout.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.llm.common import per_batch, read_table, slices, text_or_empty
from panelwright.shipping import ship_by_value

ship_by_value(__name__)

#: Labelled documents that training reads at most.
MAX_TRAINING_DOCUMENTS = 8_000
#: From this score on a document counts as good.
KEEP_FROM = 0.3
BINS = 12
#: Training cuts longer documents into chains of this many lines; scoring doesn't.
CHAIN_LINES = 64

_LOWER, _UPPER, _DIGIT, _SPACE, _STOP, _SYMBOL = range(6)


def _byte_classes() -> np.ndarray:
    classes = np.full(256, _SYMBOL, np.uint8)
    classes[128:] = _LOWER
    for chars, kind in (
        (b"abcdefghijklmnopqrstuvwxyz", _LOWER), (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", _UPPER),
        (b"0123456789", _DIGIT), (b" \t\r\n\v\f", _SPACE), (b".,;:?'\"()-", _STOP),
    ):
        classes[list(chars)] = kind
    return classes


def line_measures(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Measures of every line (lines x measures), line lengths, and lines per text."""
    data = np.frombuffer("\n".join(texts).encode("utf-8", "replace") + b"\n", np.uint8)
    lines = np.array([t.count("\n") + 1 for t in texts])
    ends = np.flatnonzero(data == 10)
    starts = np.concatenate([[0], ends[:-1] + 1])
    length = ends - starts
    kinds = _byte_classes()[data]
    share = np.maximum(length, 1)

    def total(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask.astype(np.int32), starts)

    counts = [total(kinds == k) for k in range(6)]
    counts[_SPACE] = counts[_SPACE] - 1  # the line's own end
    filled = kinds != _SPACE
    opens = filled & ~np.concatenate([[False], filled[:-1]])
    words = total(opens)
    first = np.flatnonzero(opens)
    same = np.zeros(len(data), bool)
    odd_end = np.zeros(len(data), bool)
    if len(first):
        # A word's hash is the sum of its bytes times powers that restart with the word.
        word_of = np.cumsum(opens) - 1
        place = np.arange(len(data)) - first[np.maximum(word_of, 0)]
        power = np.power(np.uint64(1_000_003), np.arange(64, dtype=np.uint64))
        weight = np.where(filled, (data.astype(np.uint64) + 1) * power[place % 64], 0).astype(np.uint64)
        hashes = np.add.reduceat(weight, first)
        same[first[1:][hashes[1:] == hashes[:-1]]] = True
        closes = np.flatnonzero(filled & ~np.concatenate([filled[1:], [False]]))
        odd_end[closes[kinds[closes] == _SYMBOL]] = True
    per_word = np.maximum(words, 1)
    measures = np.column_stack([
        np.log1p(length), *(c / share for c in counts), words / share,
        total(same) / per_word, total(odd_end) / per_word, np.log1p(words),
    ])
    return measures, length, lines


@dataclass
class LineField:
    """A fitted field: bin edges, a weight for each bin of line, neighbours, and label steps."""

    edges: np.ndarray  # measures x (BINS - 1)
    weights: np.ndarray  # (3 x measures x BINS) for good against bad, then the bias
    steps: np.ndarray  # 2 x 2, score of one label after another

    def cells(self, measures: np.ndarray, lines: np.ndarray) -> np.ndarray:
        """Indexes into ``weights`` for each line: its own bins and its neighbours'."""
        n, m = measures.shape
        own = np.stack([np.searchsorted(self.edges[i], measures[:, i], "right") for i in range(m)], 1) + np.arange(m) * BINS
        none = len(self.weights) - 1
        starts = np.cumsum(lines) - lines
        before, after = np.full_like(own, none), np.full_like(own, none)
        before[1:], after[:-1] = own[:-1] + m * BINS, own[1:] + 2 * m * BINS
        before[starts], after[starts + lines - 1] = none, none
        return np.concatenate([own, before, after, np.full((n, 1), none - 1)], 1)

    def marginals(self, cells: np.ndarray, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """P(good) of each line, and the expected label steps, by forward-backward."""
        emit = np.exp(np.clip(self.weights[cells].sum(1), -30, 30) / 2)
        score = np.stack([1 / emit, emit], 1)
        step = np.exp(self.steps)
        order = np.argsort(-lines, kind="stable")
        starts, long = (np.cumsum(lines) - lines)[order], lines[order]
        live = [int(np.searchsorted(-long, -t, "left")) for t in range(int(long[0]))] if len(long) else []
        forward, backward = np.empty_like(score), np.ones_like(score)
        for t, n in enumerate(live):
            at = starts[:n] + t
            now = score[at] * (forward[at - 1] @ step if t else 1.0)
            forward[at] = now / now.sum(1, keepdims=True)
        pairs = np.zeros((2, 2))
        for t in range(len(live) - 2, -1, -1):
            at = starts[: live[t + 1]] + t
            later = score[at + 1] * backward[at + 1]
            both = forward[at][:, :, None] * step * later[:, None, :]
            pairs += (both / both.sum((1, 2), keepdims=True)).sum(0)
            back = later @ step.T
            backward[at] = back / back.sum(1, keepdims=True)
        posterior = forward * backward
        return posterior[:, 1] / posterior.sum(1), pairs

    def scores(self, texts: list[str]) -> np.ndarray:
        """Length-weighted mean of the lines' P(good), one value for each text."""
        measures, length, lines = line_measures(texts)
        good, _ = self.marginals(self.cells(measures, lines), lines)
        starts, weight = np.cumsum(lines) - lines, length + 1e-3
        return np.clip(np.add.reduceat(good * weight, starts) / np.add.reduceat(weight, starts), 0.0, 1.0)


def fit(measures: np.ndarray, lines: np.ndarray, labels: np.ndarray, rounds: int = 200, rate: float = 0.08, shrink: float = 1e-4) -> LineField:
    """Maximum likelihood by Adam over all chains at once."""
    m = measures.shape[1]
    edges = np.quantile(measures, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T.copy()
    field = LineField(edges, np.zeros(3 * m * BINS + 2), np.zeros((2, 2)))
    chains = np.array([min(CHAIN_LINES, n - at) for n in lines.tolist() for at in range(0, n, CHAIN_LINES)])
    cells, truth = field.cells(measures, lines), np.repeat(labels, lines).astype(float)
    starts = np.cumsum(chains) - chains
    inner = np.ones(len(truth), bool)
    inner[starts] = False
    at = np.flatnonzero(inner)
    seen = np.zeros((2, 2))
    np.add.at(seen, (truth[at - 1].astype(int), truth[at].astype(int)), 1)
    parameters = [field.weights, field.steps]
    first, second = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters]
    for k in range(1, rounds + 1):
        good, pairs = field.marginals(cells, chains)
        off = np.repeat(truth - good, cells.shape[1])
        slopes = [np.bincount(cells.ravel(), off, len(field.weights)) / len(truth), (seen - pairs) / len(truth)]
        slopes[0][-1] = 0.0  # "no neighbour" carries no weight
        for p, g, a, b in zip(parameters, slopes, first, second, strict=True):
            g = g - shrink * p
            a += 0.1 * (g - a)
            b += 0.01 * (g * g - b)
            p += rate * (a / (1 - 0.9**k)) / (np.sqrt(b / (1 - 0.99**k)) + 1e-8)
    return field


def train(docs: DataFrame, labels: DataFrame, max_documents: int = MAX_TRAINING_DOCUMENTS) -> LineField | None:
    """Fit the field on labelled documents (``doc_id``, ``quality`` 0 or 1); None without any."""
    known = (
        labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    )
    chosen = docs.select("doc_id", text_or_empty().alias("text")).join(F.broadcast(known), "doc_id")

    def start():
        def work(batch):
            for part in slices(batch):
                measures, _, lines = line_measures(part.column("text").to_pylist())
                ends = np.cumsum(lines)
                rows = [measures[e - n : e].astype("<f4").tobytes() for e, n in zip(ends, lines, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("quality").cast(pa.int32()), pa.array(rows, pa.binary())], ["doc_id", "quality", "measures"])

        return work

    rows = sorted(map(tuple, chosen.mapInArrow(per_batch(start), "doc_id bigint, quality int, measures binary").collect()))
    if not rows:
        return None
    width = line_measures([""])[0].shape[1]
    blocks = [np.frombuffer(r[2], "<f4").reshape(-1, width) for r in rows]
    return fit(np.concatenate(blocks).astype(float), np.array([len(b) for b in blocks]), np.array([r[1] for r in rows]))


def score(docs: DataFrame, model: LineField | None) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) to every document; an existing column is replaced."""
    docs = docs.drop("score")
    if model is None:
        return docs.withColumn("score", F.lit(0.5))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        def work(batch):
            for part in slices(batch):
                scores = shared.value.scores([t or "" for t in part.column(part.schema.get_field_index("text")).to_pylist()])
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores)], [*part.schema.names, "score"])

        return work

    return docs.mapInArrow(per_batch(start), docs.withColumn("score", F.lit(0.5)).schema)


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by checksum of their id; training never sees them."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train_on_known(docs: DataFrame, labels: DataFrame) -> LineField | None:
    """Fit on the labelled documents that are not held out."""
    return train(docs, labels.where(~held_out(F.col("doc_id"))))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and decision for every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_on_known(docs, read_table(spark, data_dir, "labels"))
    return score(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted")
    )
