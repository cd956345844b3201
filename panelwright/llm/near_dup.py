"""Near-duplicate documents by an LSH forest over MinHash signatures.

A document's set holds its distinct word shingles.  Documents with the same set
form one class, and only classes are compared.  Each class has a signature of
minimum hashes, laid out as several trees: every tree is one sorted order of
all classes.  Classes that share a tree's first ``MIN_DEPTH`` values form a
region.  Sorting a region by the further values puts the longest common
prefixes side by side, so the depth adapts by itself: in a small region all
classes are neighbours, in a crowded one only those that agree further down.

Neighbours whose whole signatures agree well are candidates, and each class's
best ones are confirmed on the full sets.  That connects nearly all of a crowded
region.  What is still apart within a region is then compared with all of it, by
signature first and by full set after that.  Nothing is capped: any two classes
of a region are confirmed, refused, or already connected.

Texts without words have an empty set and are linked with nothing.  Null texts
count as empty.  A missing id sorts last; rows that repeat a text are copies.
Ids may be missing or repeated: every row has a number of its own, by which it is
kept or dropped.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelwright.llm.common import per_batch, read_table, stored, text_or_empty
from panelwright.llm.components import connected
from panelwright.shipping import ship_by_value

ship_by_value(__name__)

TREES, DEPTH, MIN_DEPTH = 16, 5, 3
#: Neighbours looked at on each side of a class in each tree.
REACH = 4
#: A candidate's signature may agree this much less than the wanted similarity (five deviations).
SLACK = 0.2
#: Candidates of a class that are confirmed before its component is looked at.
BEST = 2
#: Classes of one cluster whose full sets are compared in one go.
TOGETHER = 1_000
#: Classes of one region whose signatures are compared in one go.
SWEPT = 5_000

_random = np.random.default_rng(20_240_611)
_MASKS = _random.integers(0, 2**63, TREES * DEPTH, np.uint64)
_FACTORS = _random.integers(0, 2**63, TREES * DEPTH, np.uint64) | np.uint64(1)


def shingle_set(text: str, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``words`` words, A-Z in lower case."""
    tokens = text.encode("utf-8", "replace").lower().split()
    if not tokens:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    n = max(1, len(h) - words + 1)
    out = np.full(n, min(words, len(h)), np.uint64)
    for i in range(min(words, len(h))):
        out = (out ^ h[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return np.unique(out)


def signature(shingles: np.ndarray) -> np.ndarray:
    low = np.full(len(_MASKS), 2**32 - 1, np.uint32)
    for at in range(0, len(shingles), 2048):
        mixed = (shingles[at : at + 2048, None] ^ _MASKS) * _FACTORS
        low = np.minimum(low, (mixed >> np.uint64(32)).min(0).astype(np.uint32))
    return low


def _sketch(words: int):
    def work(batch):
        sizes, keys, signs, bits = [], [], [], []
        for text in batch.column("text").to_pylist():
            shingles = shingle_set(text, words)
            sizes.append(len(shingles))
            if len(shingles):
                values = signature(shingles)
                keys.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                signs.append(values.astype(">u4").tobytes())
                bits.append(values.astype(np.uint8).tobytes())
            else:
                keys.append(None), signs.append(None), bits.append(None)
        columns = [batch.column("row"), batch.column("doc_id"), pa.array(sizes, pa.int64()), *(pa.array(x, pa.binary()) for x in (keys, signs, bits))]
        return pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "n_shingles", "node", "signature", "bits"])

    return per_batch(lambda: work)


def _sets(words: int):
    def work(batch):
        for text in batch.column("text").to_pylist():
            shingles = shingle_set(text, words)
            if len(shingles):
                yield pa.RecordBatch.from_pydict({
                    "node": pa.array([xxhash.xxh3_128_digest(shingles.tobytes())], pa.binary()),
                    "shingles": pa.array([shingles.view(np.int64)], pa.list_(pa.int64())),
                })

    return per_batch(lambda: work)


def _neighbours(agree: float):
    """Pairs of rows that stand close together in one region and whose signatures agree."""

    def run(batches):
        tail = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([tail, table]).combine_chunks() if tail is not None else table
            new = table.num_rows - batch.num_rows
            nodes = table.column("node").combine_chunks()
            region = np.array([xxhash.xxh3_64_intdigest(x) for x in table.column("region").to_pylist()], np.uint64)
            bits = np.frombuffer(b"".join(table.column("bits").to_pylist()), np.uint8).reshape(table.num_rows, -1)
            left, right, share = [], [], []
            for k in range(1, REACH + 1):
                at = np.flatnonzero(region[k:] == region[:-k])
                at = at[at + k >= new]
                same = (bits[at] == bits[at + k]).mean(1)
                good = same >= agree
                left.append(at[good]), right.append(at[good] + k), share.append(same[good])
            left, right = np.concatenate(left), np.concatenate(right)
            yield pa.RecordBatch.from_arrays(
                [nodes.take(pa.array(left)), nodes.take(pa.array(right)), pa.array(np.concatenate(share))], ["a", "b", "agree"]
            )
            tail = table.slice(max(0, table.num_rows - REACH))

    return run


def _sweep(agree: float):
    """Components of one region that are apart although signatures of theirs agree.

    Rows come sorted: in each tile of a region first those that are ``held``.
    Everything is compared with them.  Gives as many pairs of components as it takes to connect them, and the
    classes that pairs rest on.
    """

    def run(batches):
        tile, block, names, roots = None, np.empty((0, TREES * DEPTH), np.uint8), [], []
        above: dict[bytes, bytes] = {}
        known: set[tuple[bytes, bytes]] = set()

        def top(x):
            while (up := above.get(x, x)) != x:
                above[x] = x = above.get(up, up)
            return x

        for batch in batches:
            keys, nodes, root, held, bits = (batch.column(c).to_pylist() for c in ("tile", "node", "root", "held", "bits"))
            bits = np.frombuffer(b"".join(bits), np.uint8).reshape(len(nodes), -1)
            pairs, members, at = set(), set(), 0
            while at < len(nodes):
                if keys[at] != tile:
                    tile, block, names, roots = keys[at], block[:0], [], []
                end = at + 1
                while end < len(nodes) and end - at < 256 and keys[end] == tile and held[end] == held[at]:
                    end += 1
                if held[at]:
                    block = np.concatenate([block, bits[at:end]])
                    names += nodes[at:end]
                    roots += root[at:end]
                for start in range(0, len(names), 2048):
                    same = (block[None, start : start + 2048] == bits[at:end, None]).mean(2)
                    for i, j in zip(*(x.tolist() for x in np.nonzero(same >= agree)), strict=True):
                        one, two = root[at + i], roots[start + j]
                        if one != two:
                            members.update(((nodes[at + i], one), (names[start + j], two)))
                            if (high := top(one)) != (low := top(two)):
                                above[high] = low
                                pairs.add((one, two))
                at = end
            members -= known
            known |= members
            rows = [(None, *pair) for pair in pairs] + [(*member, None) for member in members]
            columns = list(zip(*rows, strict=True)) or [()] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary()) for c in columns], ["node", "root", "other"])

    return run


def linked_sets(apart: list[tuple], others: list[tuple], percent: int) -> list[tuple[bytes, bytes]]:
    """Links between (node, root, shingles) of two lists, one for each node and other root."""
    values = np.concatenate([x[2] for x in others])
    owner = np.repeat(np.arange(len(others)), [len(x[2]) for x in others])
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    sizes, links = np.array([len(x[2]) for x in others]), []
    for node, root, shingles in apart:
        first, last = np.searchsorted(values, shingles, "left"), np.searchsorted(values, shingles, "right")
        n = last - first
        places = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        shared = np.bincount(owner[places], minlength=len(others))
        met = set()
        for i in np.flatnonzero(100 * shared >= percent * (sizes + len(shingles) - shared)).tolist():
            if others[i][1] != root and others[i][1] not in met:
                met.add(others[i][1])
                links.append((node, others[i][0]))
    return links


def _link_tiles(percent: int):
    """Links within each tile; rows come sorted by tile."""

    def run(batches):
        def solve(rows):
            sides = [[(r["node"], r["root"], np.array(r["shingles"], np.int64)) for r in rows if r["held"] == side] for side in (True, False)]
            links = linked_sets(*sides, percent) if all(sides) else []
            return pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.binary()) for i in (0, 1)], ["a", "b"])

        rows, tile = [], None
        for batch in batches:
            for row in batch.to_pylist():
                if row["tile"] != tile:
                    if rows:
                        yield solve(rows)
                    rows, tile = [], row["tile"]
                rows.append(row)
        if rows:
            yield solve(rows)

    return run


def _regions(classes: DataFrame) -> DataFrame:
    """One row for each class and tree: its region, and the further values that order it."""
    tree = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")
    start = F.col("tree") * DEPTH * 4 + 1
    return classes.select("node", "signature", "bits", tree).select(
        "node", "bits",
        F.concat(F.char(F.col("tree") + 65).cast("binary"), F.substring("signature", start, F.lit(MIN_DEPTH * 4))).alias("region"),
        F.substring("signature", start + MIN_DEPTH * 4, F.lit((DEPTH - MIN_DEPTH) * 4)).alias("further"),
    )


def candidates(classes: DataFrame, similarity: float) -> DataFrame:
    """Neighbouring classes in any tree, with the share of equal signature values."""
    ordered = _regions(classes).repartition("region").sortWithinPartitions("region", "further", "node")
    pairs = ordered.select("node", "bits", "region").mapInArrow(_neighbours(similarity - SLACK), "a binary, b binary, agree double")
    return pairs.groupBy(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).agg(F.max("agree").alias("agree"))


def region_tiles(rows: DataFrame) -> DataFrame:
    """``tile``, ``node``, ``root`` and ``held`` of what is to be compared in regions of several components.

    ``rows`` has the ``region``, ``node``, ``root`` and component ``size`` of each
    class.  Those outside a region's largest component are held against all of its
    classes.  Both sides are cut into blocks of about ``SWEPT`` classes, and each
    pair of blocks is a tile.
    """
    roots = rows.groupBy("region", "root").agg(F.count("*").alias("n"), F.max("size").alias("size"))
    mixed = roots.groupBy("region").agg(F.max(F.struct("size", "root", "n")).alias("main"), F.sum("n").alias("n"), F.count("*").alias("roots")).where("roots > 1")
    mixed = mixed.select(
        "region", F.col("main.root").alias("main"),
        (((F.col("n") - F.col("main.n")) / SWEPT).cast("long") + 1).alias("held_blocks"), ((F.col("n") / SWEPT).cast("long") + 1).alias("blocks"),
    )
    apart, own, each = F.col("root") != F.col("main"), F.pmod(F.xxhash64("node"), "held_blocks"), F.col("each")
    # Held blocks meet each other once: a class that is held also goes to the blocks before its own.
    tiles = F.when(apart, F.col("blocks") + own).otherwise(F.col("held_blocks"))
    held = apart & (each < F.col("blocks"))
    x = F.when(held, own).when(apart, each - F.col("blocks")).otherwise(each)
    y = F.when(held, each).otherwise(F.pmod(F.xxhash64("node"), "blocks"))
    return rows.join(mixed, "region").withColumn("each", F.explode(F.sequence(F.lit(0).cast("long"), tiles - 1))).select(
        F.xxhash64("region", x, y).alias("tile"), "node", "root", held.alias("held")
    )


def classes_apart(classes: DataFrame, roots: DataFrame, similarity: float) -> DataFrame:
    """Classes that may still link two components: ``node``, ``root``, and their ``cluster`` of components."""
    sizes = roots.join(roots.groupBy("root").agg(F.count("*").alias("size")), "root")
    rows = _regions(classes).select("node", "region").join(sizes, "node", "left").select(
        "node", "region", F.coalesce("root", "node").alias("root"), F.coalesce("size", F.lit(1)).alias("size")
    )
    ordered = region_tiles(rows).join(classes.select("node", "bits"), "node").repartition("tile").sortWithinPartitions("tile", F.desc("held"))
    found = stored(ordered.select("tile", "node", "root", "held", "bits").mapInArrow(_sweep(similarity - SLACK), "node binary, root binary, other binary"), "apart")
    clusters = connected(found.where("node is null").select(F.col("root").alias("a"), F.col("other").alias("b")))
    clusters = clusters.select(F.col("node").alias("root"), F.col("root").alias("cluster"))
    return stored(found.where("node is not null").select("node", "root").distinct().join(clusters, "root"), "apart")


def links_apart(apart: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Confirm links within each cluster on full sets.

    Classes outside a cluster's largest component are held against all of its
    classes.  Large clusters are cut into tiles of a bounded size.
    """
    main = apart.groupBy("cluster", "root").agg(F.count("*").alias("n")).groupBy("cluster").agg(F.max(F.struct("n", "root"))["root"].alias("main"), F.sum("n").alias("n"))
    blocks = (F.col("n") / TOGETHER).cast("int") + 1
    rows = apart.join(main, "cluster").withColumn("blocks", blocks).withColumn("own", F.pmod(F.xxhash64("node"), "blocks"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("each")
    columns = ["node", "root", "cluster", "own", every]
    held = rows.where("root != main").select(*columns).select("node", "root", F.lit(True).alias("held"), F.struct("cluster", F.col("own").cast("int").alias("x"), F.col("each").alias("y")).alias("tile"))
    others = rows.select(*columns).select("node", "root", F.lit(False).alias("held"), F.struct("cluster", F.col("each").alias("x"), F.col("own").cast("int").alias("y")).alias("tile"))
    tiles = held.union(others).join(sets, "node").repartition("tile").sortWithinPartitions("tile")
    return tiles.select("tile", "node", "root", "held", "shingles").mapInArrow(_link_tiles(percent), "a binary, b binary")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose full sets are at least ``percent`` per cent alike."""
    one, two = (sets.select(F.col("node").alias(n), F.col("shingles").alias(f"set_{n}")) for n in "ab")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    both = pairs.select("a", "b").join(one, "a").join(two, "b")
    return both.where(100 * shared >= percent * (F.size("set_a") + F.size("set_b") - shared)).select("a", "b")


def _numbered(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as ``document``, with a number ``row`` that is written and so stays the same."""
    return stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")), "numbered")


def _linked(numbered: DataFrame, words: int, percent: int) -> DataFrame:
    """``row``, ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of each numbered document."""
    texts = numbered.select("row", "document.doc_id", text_or_empty("document.text").alias("text"))
    sketches = stored(texts.mapInArrow(_sketch(words), "row bigint, doc_id bigint, n_shingles bigint, node binary, signature binary, bits binary"), "signatures")
    classes = stored(
        sketches.where("node is not null").groupBy("node")
        .agg(F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "row")).alias("first"), F.max("signature").alias("signature"), F.max("bits").alias("bits")),
        "classes",
    )
    def sets_of(nodes: DataFrame) -> DataFrame:
        first = classes.join(nodes, "node", "left_semi").select("first.row")
        chosen = texts.join(first, "row", "left_semi")
        return stored(chosen.mapInArrow(_sets(words), "node binary, shingles array<bigint>"), "shingle_sets")

    pairs = stored(candidates(classes, percent / 100), "candidates")
    ends = pairs.select(F.col("a").alias("end"), "*").union(pairs.select(F.col("b").alias("end"), "*"))
    place = F.row_number().over(Window.partitionBy("end").orderBy(F.desc("agree"), "a", "b"))
    best = stored(ends.withColumn("place", place).where(F.col("place") <= BEST).select("a", "b").distinct(), "candidates")
    best_sets = sets_of(best.select(F.col("a").alias("node")).union(best.select("b")))
    links = stored(_confirmed(best, best_sets, percent), "confirmed")
    roots = connected(links)
    apart = classes_apart(classes, roots, percent / 100)
    more = stored(links_apart(apart, sets_of(apart.select("node")), percent), "confirmed")
    # What was apart links whole components, so only their roots are connected anew.
    root_a, root_b = (apart.select(F.col("node").alias(n), F.col("root").alias(f"root_{n}")) for n in "ab")
    joined = connected(more.join(root_a, "a").join(root_b, "b").select(F.col("root_a").alias("a"), F.col("root_b").alias("b")))

    ids = classes.select("node", "first").join(roots, "node", "left").withColumn("below", F.coalesce("root", "node")).drop("root")
    ids = ids.join(joined.select(F.col("node").alias("below"), "root"), "below", "left").withColumn("root", F.coalesce("root", "below"))
    lowest = ids.groupBy("root").agg(F.min("first").alias("first"))
    found = ids.select("node", "root").join(lowest, "root").select("node", F.col("first.doc_id").alias("component_id"), F.col("first.row").alias("kept_row"))
    alone = F.col("node").isNull()
    return (
        sketches.select("row", "doc_id", "n_shingles", "node").join(found, "node", "left")
        .withColumn("component_id", F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")))
        .select("row", "doc_id", "n_shingles", "component_id", (alone | (F.col("row") == F.col("kept_row"))).alias("kept"))
    )


def link_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row for each document: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    Documents are linked if the sets of their ``words``-word shingles share
    ``percent`` per cent of their union.  ``component_id`` is the smallest id
    that links lead to, and the first row with that id is ``kept``.
    """
    return _linked(_numbered(docs.select("doc_id", "text")), words, percent).drop("row")


def unique_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near duplicates; columns stay."""
    numbered = _numbered(docs)
    gone = _linked(numbered, words, percent).where("not kept").select("row")
    return numbered.join(gone, "row", "left_anti").select("document.*")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles are 85 per cent alike."""
    return link_near_duplicates(read_table(spark, data_dir, "documents"), words=3, percent=85)
