"""Nearest neighbours of many vectors by cross-polytope hashing.

A pseudo-random rotation (three rounds of random signs and a fast Hadamard
transform) turns a unit vector, and its largest component names the nearest
signed axis: its bucket.  Several rotations give several tables.  Every vector
is indexed in one bucket of each table.  A query probes the buckets of a table
in the order of its own components along their axes, until they hold
``candidates_wanted`` vectors: a share that falls as the corpus grows, and all of a
small corpus.  Every candidate is then ranked by its exact distance.

How many vectors each bucket holds is counted first; that is one number for
each axis and table.  Buckets above an even share are cut into tiles for tasks of
their own, and queries visit all tiles of a bucket.  A task holds one tile at a
time and lets the queries pass by.

Vectors that are null, zero, or hold null or non-finite components take no
part, nor do rows without an id.  Vectors of different lengths are never
compared.  Ties go to the smaller id.  Rows that repeat an id and vector count
once.  A query with fewer candidates than asked for returns all of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelwright.llm.common import read_table
from panelwright.shipping import ship_by_value

ship_by_value(__name__)

TABLES = 2
NEIGHBOURS = 10
#: Vectors that the probed buckets of each table hold at least.
FLOOR, FACTOR, GROWTH = 1_000, 0.95, 0.9
#: Most vectors in a tile; fewer where the corpus is small enough to share out.
TILE_ROWS, TILE_LEAST = 50_000, 1_000
#: Distances that are held at a time, and rows that are passed on together.
AT_ONCE, ROWS_OUT = 2_000_000, 5_000


def candidates_wanted(n: int) -> int:
    """How many vectors the probes of one table gather among ``n``.

    Measured on unit vectors of 64 components with near-random directions,
    where a neighbour is only a quarter nearer than any other vector.
    """
    return max(FLOOR, int(FACTOR * n**GROWTH))


def _signs(size: int, table: int) -> np.ndarray:
    return np.random.default_rng([size, table]).choice([-1.0, 1.0], (3, size))


def axis_scores(vectors: np.ndarray, table: int) -> np.ndarray:
    """Components of rotated unit vectors along every signed axis: positive ones first."""
    n, length = vectors.shape
    size = 1 << max(0, length - 1).bit_length()
    turned = np.zeros((n, size))
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    turned[:, :length] = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
    for signs in _signs(size, table):
        turned *= signs
        width = 1
        while width < size:
            pairs = turned.reshape(n, -1, 2, width)
            turned = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(n, size)
            width *= 2
    return np.concatenate([turned, -turned], 1)


def _by_length(batch: pa.RecordBatch):
    """Ids and vectors of a batch for each length of vector."""
    ids, vectors = batch.column("vec_id").to_numpy(), batch.column("embedding")
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy().astype(np.float64)
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == length)
        yield length, ids[rows], values[starts[rows][:, None] + np.arange(length)]


def _count_buckets(tables: int):
    def run(batches):
        for batch in batches:
            for length, _, vectors in _by_length(batch):
                for table in range(tables):
                    scores = axis_scores(vectors, table)
                    n = np.bincount(scores.argmax(1), minlength=scores.shape[1])
                    yield pa.RecordBatch.from_pydict({
                        "length": np.full(len(n), length, np.int32), "bucket": table * len(n) + np.arange(len(n)), "n": n,
                    })

    return run


class Index:
    """Bucket sizes of all tables, and the tiles that buckets are cut into."""

    def __init__(self, sizes: dict[int, np.ndarray], tables: int):
        self.tables, self.sizes, self.tiles, self.first = tables, {}, {}, {}
        used = 0
        for length, counts in sorted(sizes.items()):
            total = int(counts.sum()) // tables
            most = min(TILE_ROWS, max(TILE_LEAST, total // 500))
            self.sizes[length] = counts.reshape(tables, -1)
            self.tiles[length] = np.maximum(1, -(-self.sizes[length] // most))
            self.first[length] = used + np.cumsum(self.tiles[length]).reshape(self.sizes[length].shape) - self.tiles[length]
            used += int(self.tiles[length].sum())

    def home(self, length: int, table: int, scores: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """The tile in which each vector is indexed."""
        bucket = scores.argmax(1)
        mixed = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)
        return self.first[length][table, bucket] + (mixed % self.tiles[length][table, bucket].astype(np.uint64)).astype(np.int64)

    def probes(self, length: int, table: int, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Query numbers and the tiles that they visit."""
        sizes, tiles, first = (x[length][table] for x in (self.sizes, self.tiles, self.first))
        order = np.argsort(-scores, axis=1, kind="stable")
        held = sizes[order]
        visited = (np.cumsum(held, 1) - held < candidates_wanted(int(sizes.sum()))) & (held > 0)
        query, place = np.nonzero(visited)
        bucket = order[query, place]
        times = tiles[bucket]
        step = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        return np.repeat(query, times), np.repeat(first[bucket], times) + step


def _deal(index: Index, kind: pa.DataType):
    """One row for each vector and table, and one for each query and tile that it visits."""

    def rows(tile, is_query, ids, vectors):
        for at in range(0, len(tile), ROWS_OUT):
            part = vectors[at : at + ROWS_OUT]
            offsets = np.arange(len(part) + 1, dtype=np.int32) * part.shape[1]
            yield pa.RecordBatch.from_arrays(
                [pa.array(tile[at : at + ROWS_OUT]), pa.array([is_query] * len(part)), pa.array(ids[at : at + ROWS_OUT]),
                 pa.ListArray.from_arrays(offsets, pa.array(part.ravel()).cast(kind))],
                ["tile", "is_query", "vec_id", "embedding"],
            )

    def run(batches):
        for batch in batches:
            asks = batch.column("is_query").to_numpy(zero_copy_only=False)
            for length, ids, vectors in _by_length(batch):
                here = asks[batch.column("embedding").value_lengths().to_numpy() == length]
                for table in range(index.tables):
                    scores = axis_scores(vectors, table)
                    yield from rows(index.home(length, table, scores, ids), False, ids, vectors)
                    queries = np.flatnonzero(here)
                    for at in range(0, len(queries), 500):
                        some = queries[at : at + 500]
                        query, tile = index.probes(length, table, scores[some])
                        yield from rows(tile, True, ids[some][query], vectors[some][query])

    return run


class Tile:
    """The indexed vectors of one tile."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        # Of equal vectors only the smallest ids can be among the nearest; one more, as a query skips itself.
        mix = (vectors * np.random.default_rng(vectors.shape[1]).random(vectors.shape[1])).sum(1)
        order = np.lexsort((ids, mix))
        ids, vectors = ids[order], vectors[order]
        other = np.concatenate([[True], (vectors[1:] != vectors[:-1]).any(1)])
        new = other | np.concatenate([[True], ids[1:] != ids[:-1]])
        ids, vectors, other = ids[new], vectors[new], other[new]
        place = np.arange(len(ids))
        keep = place - np.maximum.accumulate(np.where(other, place, 0)) <= k
        self.ids, self.vectors, self.k = ids[keep], vectors[keep], k
        self.squares = (self.vectors**2).sum(1)

    def nearest(self, ids: np.ndarray, vectors: np.ndarray):
        """Query id, vector id and distance of the ``k`` nearest in the tile."""
        step, last = max(1, AT_ONCE // len(self.ids)), min(self.k, len(self.ids)) - 1
        for at in range(0, len(ids), step):
            some, own = vectors[at : at + step], ids[at : at + step]
            squares = (some**2).sum(1)[:, None] + self.squares
            rough = squares - 2 * some @ self.vectors.T
            # Products are rounded, so all that may be near enough are measured again.
            slack = squares * 1e-12
            rough[own[:, None] == self.ids] = np.inf
            reach = np.partition(rough + slack, last, axis=1)[:, last]
            query, found = np.nonzero((rough - slack <= reach[:, None]) & np.isfinite(rough))
            exact = np.concatenate([
                np.sqrt(((some[query[i : i + 50_000]] - self.vectors[found[i : i + 50_000]]) ** 2).sum(1)) for i in range(0, len(query), 50_000)
            ] or [np.zeros(0)])
            order = np.lexsort((self.ids[found], exact, query))
            query, found, exact = query[order], found[order], exact[order]
            first = np.searchsorted(query, query)
            best = np.arange(len(query)) - first < self.k
            yield own[query[best]], self.ids[found[best]], exact[best]


def _search(k: int):
    """Rows come by tile, indexed vectors before queries."""

    def run(batches):
        held, tile, number = [], None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            tiles, asks, ids = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("tile", "is_query", "vec_id"))
            vectors = batch.column("embedding").flatten().to_numpy().astype(np.float64)
            lengths = batch.column("embedding").value_lengths().to_numpy()
            ends = np.cumsum(lengths)
            cuts = np.flatnonzero((tiles[1:] != tiles[:-1]) | (asks[1:] != asks[:-1])) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(ids)], strict=True):
                some = vectors[ends[a] - lengths[a] : ends[b - 1]].reshape(b - a, lengths[a])
                if tiles[a] != number:
                    held, tile, number = [], None, tiles[a]
                if not asks[a]:
                    held.append((ids[a:b], some))
                    continue
                if tile is None and held:
                    tile, held = Tile(*(np.concatenate(x) for x in zip(*held, strict=True)), k), []
                if tile is not None:
                    for query, found, score in tile.nearest(ids[a:b], some):
                        yield pa.RecordBatch.from_pydict({"query_id": query, "vec_id": found, "score": score})

    return run


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the rows that take part."""
    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    usable = F.col("embedding").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    return vectors.where(F.col("vec_id").isNotNull() & usable).select(F.col("vec_id").cast("long"), "embedding")


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS, tables: int = TABLES) -> DataFrame:
    """The ``k`` nearest rows found for each row where ``is_query`` holds: ``query_id, rank, vec_id, score``."""
    usable = usable_vectors(vectors)
    counted = usable.mapInArrow(_count_buckets(tables), "length int, bucket bigint, n bigint")
    sizes: dict[int, dict[int, int]] = {}
    for row in counted.groupBy("length", "bucket").agg(F.sum("n").alias("n")).collect():
        sizes.setdefault(row["length"], {})[row["bucket"]] = row["n"]
    index = Index({length: np.array([n[b] for b in range(len(n))]) for length, n in sizes.items()}, tables)
    kind = usable.schema["embedding"].dataType.elementType.simpleString()
    dealt = usable.withColumn("is_query", F.coalesce(is_query, F.lit(False))).mapInArrow(
        _deal(index, pa.float32() if kind == "float" else pa.float64()),
        f"tile bigint, is_query boolean, vec_id bigint, embedding array<{'float' if kind == 'float' else 'double'}>",
    )
    found = dealt.repartition("tile").sortWithinPartitions("tile", "is_query").mapInArrow(_search(k), "query_id bigint, vec_id bigint, score double")
    # A vector found in several tables has equal distances, so all its rows share one rank.
    rank = F.dense_rank().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).groupBy("query_id", "rank").agg(
        F.first("vec_id").alias("vec_id"), F.first("score").alias("score")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, searched among all."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
