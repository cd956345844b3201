"""Short codes for vectors: each of eight parts is replaced by its nearest codebook entry.

Components become integers, so results don't depend on how rows are spread.
Every codebook is fitted by Lloyd's rounds: all parts go to their nearest
entry, then each entry moves to the mean of its parts.

Comparing every part with every entry is what costs.  Vectors are therefore
kept in blocks, with a tree over the block's parts for each part position; a
node knows the box around its parts, and their sum.  A second tree stands over
the codebook's entries.  Both are descended together.  For a node of parts and
a node of entries, the boxes bound how much farther than the best known entry
those entries must lie; beyond zero, the pair is pruned.  Once one entry is left,
the whole node is assigned to it by its cached sum.  Only leaves that stay
uncertain compare single parts, in integers.

Trees are written once to the shared folder and serve all rounds.  A round
returns one sum for each codebook entry, which is all that reaches the driver.

Rows whose vector is null or holds null or non-finite components take no part,
nor do components that can't be squared in 64 bits (32,768 and more in size),
nor vectors of another length than the first one's.  That length must be a
multiple of the number of parts.  Rows that repeat an id are coded each by
itself.  Without usable vectors the result is empty.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.llm.common import read_table, stored
from panelwright.shipping import ship_by_value

ship_by_value(__name__)

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
#: Components from this size on have no exact squares in 64 bits.
REACH = 32_768
#: Vectors under one set of trees, and parts in a leaf.
BLOCK, LEAF = 4096, 8
#: Tasks among which the rows of one label are dealt when sums are joined back.
SALTS = 16


def edges(n: int, level: int) -> np.ndarray:
    """Where the nodes of a level begin and end among ``n`` rows in tree order."""
    return (np.arange(2**level + 1) * n) >> level


def depth_of(n: int, leaf: int) -> int:
    return max(0, (n // leaf).bit_length() - 1)


def tree_order(points: np.ndarray, depth: int) -> np.ndarray:
    """Order the rows so that each node, halved along its widest side, stands together."""
    order = np.arange(len(points))
    for level in range(depth):
        bounds, rows = edges(len(points), level), points[order]
        widest = (np.maximum.reduceat(rows, bounds[:-1]) - np.minimum.reduceat(rows, bounds[:-1])).argmax(1)
        node = np.repeat(np.arange(2**level), np.diff(bounds))
        order = order[np.lexsort((rows[np.arange(len(rows)), widest[node]], node))]
    return order


def tree_nodes(rows: np.ndarray, depth: int) -> np.ndarray:
    """Lowest and highest corner and sum of every node, level by level: (nodes, 3, components)."""
    levels = []
    for level in range(depth + 1):
        first = edges(len(rows), level)[:-1]
        levels.append(np.stack([f.reduceat(rows, first) for f in (np.minimum, np.maximum, np.add)], 1))
    return np.concatenate(levels)


class Codebook:
    """The entries of one part position, with a tree over them."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.depth = depth_of(len(entries), 1)
        self.order = tree_order(entries, self.depth)
        self.nodes = tree_nodes(entries[self.order], self.depth)

    def surely_farther(self, low: np.ndarray, high: np.ndarray, best: np.ndarray, level: int) -> np.ndarray:
        """Which entry nodes of a level lie farther than entry ``best`` from all of each box.

        The difference of both squared distances is concave along each axis,
        so it is smallest at a corner of the box.
        """
        nodes = self.nodes[2**level - 1 : 2 ** (level + 1) - 1]
        least = None
        for corner in (low, high):
            gap = np.maximum(nodes[None, :, 0] - corner[:, None], corner[:, None] - nodes[None, :, 1]).clip(0)
            more = gap * gap - ((corner - best) ** 2)[:, None]
            least = more if least is None else np.minimum(least, more)
        return least.sum(2) > 0

    def assign(self, rows: np.ndarray, nodes: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
        """Entry of each row in tree order, count and sum for each entry, and rows assigned by whole nodes."""
        n, size = len(rows), len(self.entries)
        codes, counts, sums = np.empty(n, np.int64), np.zeros(size, np.int64), np.zeros(self.entries.shape, np.int64)
        open_nodes, alive, entry_level = np.zeros(1, np.int64), np.ones((1, 1), bool), 0
        for level in range(depth + 1):
            low, high, total = np.moveaxis(nodes[2**level - 1 + open_nodes], 1, 0)
            nearest = ((2 * self.entries[None] - (low + high)[:, None]) ** 2).sum(2).argmin(1)
            alive &= ~self.surely_farther(low, high, self.entries[nearest], entry_level)
            # A node of the last entry level may hold two entries; then its rows stay uncertain.
            single = np.diff(edges(size, entry_level)) == 1
            sure = (alive.sum(1) == 1) & single[alive.argmax(1)]
            bounds = edges(n, level)
            for node, entry in zip(open_nodes[sure].tolist(), nearest[sure].tolist(), strict=True):
                codes[bounds[node] : bounds[node + 1]] = entry
                counts[entry] += bounds[node + 1] - bounds[node]
            np.add.at(sums, nearest[sure], total[sure])
            open_nodes, alive = open_nodes[~sure], alive[~sure]
            if not len(open_nodes):
                break
            if level < depth:
                open_nodes = np.stack([2 * open_nodes, 2 * open_nodes + 1], 1).ravel()
                alive = np.repeat(alive, 2, 0)
                if entry_level < self.depth:
                    alive, entry_level = np.repeat(alive, 2, 1), entry_level + 1
        whole = int(counts.sum())
        if len(open_nodes):
            bounds = edges(n, depth)
            left = np.concatenate([np.arange(bounds[x], bounds[x + 1]) for x in open_nodes.tolist()])
            codes[left] = ((rows[left][:, None] - self.entries[None]) ** 2).sum(2).argmin(1)
            counts += np.bincount(codes[left], minlength=size)
            np.add.at(sums, codes[left], rows[left])
        return codes, counts, sums, whole


def integer_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """Usable rows: ``vec_id``, ``label`` and the components as integers, rounded down."""
    usable = F.col("embedding").isNotNull() & F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < REACH, F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int"))
    return vectors.where(usable & (F.size("embedding") > 0)).select("vec_id", "label", whole.alias("point"))


def _plant(length: int, parts: int):
    """Blocks of vectors with their trees, as one row each."""

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                ids, labels, points = batch.slice(at, BLOCK).columns
                n = len(points)
                depth = depth_of(n, LEAF)
                values = points.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(n, parts, length // parts)
                orders = [tree_order(values[:, p], depth) for p in range(parts)]
                rows = np.stack([values[order, p] for p, order in enumerate(orders)])
                nodes = np.stack([tree_nodes(r, depth) for r in rows])
                yield pa.RecordBatch.from_arrays(
                    [*(pa.ListArray.from_arrays([0, n], x) for x in (ids, labels)),
                     *(pa.array([x.tobytes()], pa.binary()) for x in (np.stack(orders).astype("<i4"), rows.astype("<i4"), nodes.astype("<i8")))],
                    ["vec_id", "label", "orders", "rows", "nodes"],
                )

    return run


def _blocks(batches, parts: int):
    """The trees of each block: ids, labels, orders, rows and nodes."""
    for batch in batches:
        for at in range(batch.num_rows):
            ids, labels, *data = (column[at] for column in batch.columns)
            n = len(ids)
            orders, rows, nodes = (np.frombuffer(x.as_buffer(), kind) for x, kind in zip(data, ("<i4", "<i4", "<i8"), strict=True))
            rows = rows.astype(np.int64).reshape(parts, n, -1)
            yield ids.values, labels.values, orders.reshape(parts, n), rows, nodes.reshape(parts, -1, 3, rows.shape[2])


def _add_up(codebooks: list[np.ndarray]):
    """Count and sum of the parts of every entry, over all blocks of a task."""

    def run(batches):
        books = [Codebook(entries) for entries in codebooks]
        counts = np.zeros((len(books), len(codebooks[0])), np.int64)
        sums = np.zeros((*counts.shape, codebooks[0].shape[1]), np.int64)
        for _, _, _, rows, nodes in _blocks(batches, len(books)):
            for p, book in enumerate(books):
                _, count, total, _ = book.assign(rows[p], nodes[p], depth_of(len(rows[p]), LEAF))
                counts[p] += count
                sums[p] += total
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_pydict({
            "part": part.astype(np.int32), "entry": entry.astype(np.int32), "n": counts[part, entry],
            "total": pa.array(list(sums[part, entry]), pa.list_(pa.int64())),
        })

    return run


def next_codebooks(blocks: DataFrame, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """Move every entry to the mean of its parts, rounded down; entries without parts stay."""
    width = codebooks[0].shape[1]
    found = blocks.mapInArrow(_add_up(codebooks), "part int, entry int, n bigint, total array<bigint>")
    sums = found.groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("total")[i]) for i in range(width)]).alias("total"))
    moved = [entries.copy() for entries in codebooks]
    for row in sums.collect():
        moved[row["part"]][row["entry"]] = [total // row["n"] for total in row["total"]]
    return moved


def _encode(codebooks: list[np.ndarray]):
    def run(batches):
        books = [Codebook(entries) for entries in codebooks]
        for ids, labels, orders, rows, nodes in _blocks(batches, len(books)):
            codes, error = np.empty((len(ids), len(books)), np.uint8), np.zeros(len(ids), np.int64)
            for p, book in enumerate(books):
                found, *_ = book.assign(rows[p], nodes[p], depth_of(len(rows[p]), LEAF))
                codes[orders[p], p] = found
                error[orders[p]] += ((rows[p] - book.entries[found]) ** 2).sum(1)
            yield pa.RecordBatch.from_arrays([ids, labels, pa.array([c.tobytes().hex() for c in codes], pa.string()), pa.array(error)], ["vec_id", "label", "code", "error"])

    return run


def codebook_digest(codebooks: list[np.ndarray]) -> str:
    """SHA-256 of all components by part, entry and position, comma-joined."""
    return hashlib.sha256(",".join(str(x) for entries in codebooks for x in entries.ravel().tolist()).encode()).hexdigest()


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> tuple[DataFrame, list[np.ndarray]]:
    """Code and error of every usable vector (``vec_id, label, code, error``), and the codebooks.

    Codebooks start as the parts of the ``entries`` vectors with the smallest
    ids (256 at most, as a code has one byte for each part).
    """
    usable = integer_vectors(vectors, scale)
    kinds = dict(usable.dtypes)
    start = usable.orderBy(F.asc_nulls_last("vec_id"), "point").select("point").limit(entries).collect()
    if not start:
        return usable.select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")), []
    length = len(start[0]["point"])
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    usable = usable.where(F.size("point") == length)
    first = np.array([row["point"] for row in start if len(row["point"]) == length], np.int64).reshape(-1, parts, length // parts)
    codebooks = [first[:, p] for p in range(parts)]
    planted = usable.mapInArrow(
        _plant(length, parts), f"vec_id array<{kinds['vec_id']}>, label array<{kinds['label']}>, orders binary, rows binary, nodes binary"
    )
    blocks = stored(planted, "vector_trees")
    for _ in range(rounds):
        codebooks = next_codebooks(blocks, codebooks)
    return blocks.mapInArrow(_encode(codebooks), f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error bigint"), codebooks


def with_label_error(coded: DataFrame) -> DataFrame:
    """Add ``label_error``: the error summed over all rows of the same label, nulls together.

    The few sums are repeated for each salt, so one frequent label is spread over tasks.
    """
    salted = coded.withColumn("salt", F.pmod(F.xxhash64("vec_id", "code"), F.lit(SALTS)))
    sums = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    sums = sums.withColumn("of_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))
    return salted.join(sums, F.col("label").eqNullSafe(F.col("of_label")) & (F.col("salt") == F.col("of_salt"))).select(*coded.columns, "label_error")


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes and errors of all embeddings, with the digest of their codebooks."""
    coded, codebooks = compress(read_table(spark, data_dir, "embeddings"))
    return with_label_error(stored(coded, "vector_codes")).select(
        "vec_id", "code", "error", "label_error", F.lit(codebook_digest(codebooks)).alias("codebooks_sha256")
    )
