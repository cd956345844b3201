"""Long byte strings that occur more than once anywhere in a corpus.

A byte goes if it lies in a string of ``length`` bytes that also starts at
another place, in the same document or in another one.

Each such string is a suffix cut at ``length`` bytes.  Sorting all suffixes of
a corpus in one place doesn't scale, so they are dealt out by content first.
Every suffix has an anchor: the 100-byte string inside it with the smallest
hash.  Equal strings have equal anchors at the same place, and neighbouring
suffixes share theirs, so a document falls into stretches of some 150 suffixes
with one anchor each.  Three cases remain:

* an anchor that occurs once: none of its suffixes repeats;
* a whole stretch that occurs again: all of its suffixes repeat;
* an anchor with different stretches: these are sorted together.

That is a mergesort of the suffixes that begin at the anchors.  Two of them are
compared by their longest common extension, which binary search finds over
hashes from prefix polynomials.  The bytes before the anchors are sorted alike,
read backwards.  A string that starts some bytes before its anchor occurs again
if another stretch shares as much on either side.  Neighbours in the finished
order are verified byte by byte; should hashes have collided, bytes decide.

The places before an anchor with very many different stretches fall into ranges.
All strings of one range share a core, and only stretches with equal cores meet.

Null texts count as empty; texts shorter than ``length`` stay whole.  Rows that
repeat an id and a text are two occurrences of that text.
"""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.llm.common import per_batch, read_table, stored, text_or_empty
from panelwright.shipping import ship_by_value

ship_by_value(__name__)

LENGTH = 400
ANCHOR = 100
#: Different stretches of one anchor from which on its places fall into several ranges.
TOGETHER = 4_000
#: Bytes of stretches that are sorted at a time, all with one core at least.
CHUNK_BYTES = 2_000_000

_BASE = 0x9E3779B97F4A7C15
_PLACE = np.uint64(2**28 - 1)


class Polynomials:
    """Hashes of substrings from prefix sums, modulo 2**64."""

    def __init__(self):
        self.powers = self.inverse = np.ones(1, np.uint64)

    def prefixes(self, data: np.ndarray) -> np.ndarray:
        """Sums up to every place; any substring's hash follows from two of them."""
        if len(self.powers) <= len(data):
            size = max(len(data) + 1, 2 * len(self.powers))
            for name, base in (("powers", _BASE), ("inverse", pow(_BASE, -1, 2**64))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * self.powers[: len(data)], out=sums[1:])
        return sums

    def hashes(self, data: np.ndarray, length: int) -> np.ndarray:
        """Hashes of all substrings of one length."""
        sums = self.prefixes(data)
        found = (sums[length:] - sums[:-length]) * self.inverse[: len(data) - length + 1]
        found ^= found >> np.uint64(32)
        found *= np.uint64(0xD6E8FEB86659FD93)
        return found ^ (found >> np.uint64(32))

    def equal(self, sums: np.ndarray, left: np.ndarray, right: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Whether the substrings from ``left`` and ``right`` on have equal hashes."""
        return (sums[left + sizes] - sums[left]) * self.inverse[left] == (sums[right + sizes] - sums[right]) * self.inverse[right]


class SortedStrings:
    """Substrings of ``data`` in order of their group, then of their bytes.

    ``order`` lists them; ``shared`` has the bytes that each has in common with
    the next one, which is none across groups.
    """

    def __init__(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, groups: np.ndarray, polynomials: Polynomials):
        self.data, self.starts, self.sizes, self.groups = data, starts, sizes, groups
        self.polynomials, self.sums = polynomials, polynomials.prefixes(data)
        self.order = self._mergesort()
        self.shared = self._common(self.order[:-1], self.order[1:])
        if not self._verified():
            strings = [data[a : a + n].tobytes() for a, n in zip(starts.tolist(), sizes.tolist(), strict=True)]
            self.order = np.array(sorted(range(len(strings)), key=lambda i: (groups[i], strings[i])), np.int64)
            pairs = zip(self.order[:-1].tolist(), self.order[1:].tolist(), strict=True)
            self.shared = np.array([len(os.path.commonprefix([strings[a], strings[b]])) if groups[a] == groups[b] else 0 for a, b in pairs], np.int64)

    def _common(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Longest common extensions of pairs, by binary search over prefix hashes."""
        low, high = np.zeros(len(left), np.int64), np.minimum(self.sizes[left], self.sizes[right])
        high[self.groups[left] != self.groups[right]] = 0
        while len(going := np.flatnonzero(low < high)):
            middle = (low[going] + high[going] + 1) // 2
            same = self.polynomials.equal(self.sums, self.starts[left[going]], self.starts[right[going]], middle)
            low[going[same]] = middle[same]
            high[going[~same]] = middle[~same] - 1
        return low

    def _at_most(self, left: np.ndarray, right: np.ndarray, shared: np.ndarray) -> np.ndarray:
        """Whether ``left`` comes before ``right`` or equals it, given their common extension."""
        end = len(self.data) - 1
        a, b = (self.data[np.minimum(self.starts[x] + shared, end)] for x in (left, right))
        by_bytes = (shared == self.sizes[left]) | (shared < self.sizes[right]) & (a < b)
        return np.where(self.groups[left] == self.groups[right], by_bytes, self.groups[left] < self.groups[right])

    def _mergesort(self) -> np.ndarray:
        """Merge neighbouring runs, all at once: each member looks up its place in the other run."""
        order, width = np.arange(len(self.starts)), 1
        while width < len(order):
            place = np.arange(len(order))
            run = place // width
            begin = np.minimum((run ^ 1) * width, len(order))
            low, high, first = begin.copy(), np.minimum(begin + width, len(order)), run % 2 == 0
            while len(going := np.flatnonzero(low < high)):
                middle = (low[going] + high[going]) // 2
                own, other = order[going], order[middle]
                left, right = np.where(first[going], own, other), np.where(first[going], other, own)
                other_first = self._at_most(left, right, self._common(left, right)) != first[going]
                low[going[other_first]] = middle[other_first] + 1
                high[going[~other_first]] = middle[~other_first]
            merged = np.empty_like(order)
            merged[run // 2 * 2 * width + place % width + low - begin] = order
            order, width = merged, 2 * width
        return order

    def _verified(self) -> bool:
        """Whether the bytes of all neighbours confirm their order and what they share."""
        end = len(self.data) - 1
        for at in range(0, len(self.shared), 5_000):
            left, right, shared = (x[at : at + 5_000] for x in (self.order[:-1], self.order[1:], self.shared))
            window = np.arange(shared.max())
            a, b = (self.data[np.minimum(self.starts[x][:, None] + window, end)] for x in (left, right))
            if not ((a == b) | (window >= shared[:, None])).all() or not self._at_most(left, right, shared).all():
                return False
        return True

    def classes(self, size: int) -> np.ndarray:
        """A number for each string; those that share their first ``size`` bytes have the same."""
        found = np.zeros(len(self.order), np.int64)
        found[self.order[1:]] = np.cumsum(self.shared < size)
        return found


def stretches(text: bytes, length: int, polynomials: Polynomials):
    """Anchor hash, first and last suffix start, and anchor place of every stretch."""
    data = np.frombuffer(text, np.uint8)
    hashes = polynomials.hashes(data, min(ANCHOR, length))
    lowest = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
    reach, size = length - min(ANCHOR, length) + 1, 1
    while size * 2 <= reach:
        lowest, size = np.minimum(lowest[:-size], lowest[size:]), size * 2
    if size < reach:
        lowest = np.minimum(lowest[: size - reach], lowest[reach - size :])
    at = (lowest & _PLACE).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    last = np.concatenate([first[1:] - 1, [len(at) - 1]])
    return hashes[at[first]].view(np.int64), first, last, at[first]


def _list_stretches(length: int):
    def start():
        polynomials = Polynomials()

        def work(batch):
            for doc, key, text in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                data = (text or "").encode("utf-8", "replace")
                if len(data) < length:
                    continue
                anchor, first, last, at = stretches(data, length, polynomials)
                whole = np.fromiter((xxhash.xxh3_64_intdigest(data[a : b + length]) for a, b in zip(first.tolist(), last.tolist(), strict=True)), np.uint64, len(first))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([doc] * len(first), pa.int64()), pa.array([key] * len(first), pa.int64()), pa.array(anchor), pa.array(whole.view(np.int64)),
                     *(pa.array(x.astype(np.int32)) for x in (first, last, at))],
                    ["doc_id", "text_hash", "anchor", "whole", "first", "last", "at"],
                )

        return work

    return per_batch(start)


def _cut_stretches(length: int):
    """The bytes of the wanted stretches of each document, one row for each range of places."""
    most = length - min(ANCHOR, length)

    def work(batch):
        for doc, key, text, wanted in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text_hash", "text", "wanted")), strict=True):
            data, rows = (text or "").encode("utf-8", "replace"), []
            for w in wanted:
                at, width = w["at"], most // w["parts"] + 1
                for nearest in range(0, most + 1, width):
                    farthest = min(nearest + width - 1, most)
                    low, high = max(nearest, at - w["last"]), min(farthest, at - w["first"])
                    if low <= high:
                        core = xxhash.xxh3_64_intdigest(data[at - nearest : at + length - farthest], seed=nearest)
                        rows.append((core, w["single"], at - high, high, data[at - high : at - low + length]))
            core, single, first, before, cut = zip(*rows, strict=True)
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array([doc] * len(rows), pa.int64()), "text_hash": pa.array([key] * len(rows), pa.int64()),
                "core": pa.array(np.array(core, np.uint64).view(np.int64)), "single": pa.array(single, pa.bool_()),
                "first": pa.array(first, pa.int32()), "before": pa.array(before, pa.int32()), "bytes": pa.array(cut, pa.binary()),
            })

    return per_batch(lambda: work)


def repeated_places(texts: list[bytes], before: np.ndarray, groups: np.ndarray, length: int, polynomials: Polynomials) -> tuple[np.ndarray, np.ndarray]:
    """Where strings begin that another text of the group has at the same place.

    Every text has its anchor after ``before`` bytes.  Returned are the smallest and
    the largest number of bytes before the anchor; the largest is -1 if there are none.
    """
    data, sizes = np.frombuffer(b"".join(texts), np.uint8), np.fromiter(map(len, texts), np.int64, len(texts))
    anchors, after = np.cumsum(sizes) - sizes + before, sizes - before
    forward = SortedStrings(data, anchors, after, groups, polynomials)
    backward = SortedStrings(data[::-1], len(data) - anchors, before, groups, polynomials)
    lowest, highest = np.full(len(texts), length), np.full(len(texts), -1)
    for place in range(int((length - after).min()), int(before.max()) + 1):
        here = np.flatnonzero((length - after <= place) & (place <= before))
        both = forward.classes(length - place)[here] * len(texts) + backward.classes(place)[here]
        _, which, count = np.unique(both, return_inverse=True, return_counts=True)
        again = here[count[which] > 1]
        lowest[again], highest[again] = np.minimum(lowest[again], place), place
    return lowest, highest


def _sort_stretches(length: int):
    """Spans of repeated strings in stretches that occur once; rows come sorted by core."""

    def run(batches):
        polynomials = Polynomials()

        def solve(rows):
            met = Counter(r["core"] for r in rows)
            rows, out = [r for r in rows if met[r["core"]] > 1], []
            if rows:
                before, groups = np.array([r["before"] for r in rows], np.int64), np.array([r["core"] for r in rows], np.int64)
                for r, low, high in zip(rows, *repeated_places([r["bytes"] for r in rows], before, groups, length, polynomials), strict=True):
                    if r["single"] and high >= 0:
                        # The anchor lies in all of these strings, so they leave no gap.
                        anchor = r["first"] + r["before"]
                        out.append((r["doc_id"], r["text_hash"], anchor - int(high), anchor - int(low) + length))
            columns = list(zip(*out, strict=True)) or [()] * 4
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32())
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["doc_id", "text_hash", "start", "stop"])

        held, size, core = [], 0, None
        for batch in batches:
            for row in batch.to_pylist():
                if size > CHUNK_BYTES and row["core"] != core:
                    yield solve(held)
                    held, size = [], 0
                core = row["core"]
                held.append(row)
                size += len(row["bytes"])
        if held:
            yield solve(held)

    return run


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Byte spans (``start``, ``stop``) of repeated strings; they may overlap.

    ``docs`` has ``doc_id``, ``text_hash`` and ``text``.
    """
    runs = stored(docs.mapInArrow(_list_stretches(length), "doc_id bigint, text_hash bigint, anchor bigint, whole bigint, first int, last int, at int"), "stretches")
    one = F.min(F.struct("doc_id", "text_hash", "first", "last", "at")).alias("one")
    kinds = stored(runs.groupBy("anchor", "whole").agg(F.count("*").alias("n"), one), "stretch_kinds")
    again = runs.join(kinds.where("n > 1").select("anchor", "whole"), ["anchor", "whole"], "left_semi")
    spans = again.select("doc_id", "text_hash", F.col("first").alias("start"), (F.col("last") + length).alias("stop")).distinct()

    several = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    parts = F.least((F.col("kinds") / TOGETHER).cast("int") + 1, F.lit(length)).alias("parts")
    wanted = (
        kinds.join(several, "anchor").select("anchor", "one.*", parts, (F.col("n") == 1).alias("single"))
        .groupBy(F.col("doc_id").alias("of_id"), F.col("text_hash").alias("of_hash"))
        .agg(F.collect_list(F.struct("anchor", "parts", "single", "first", "last", "at")).alias("wanted"))
    )
    joined = docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.col("text_hash") == F.col("of_hash")))
    cut = joined.select("doc_id", "text_hash", "text", "wanted").mapInArrow(
        _cut_stretches(length), "doc_id bigint, text_hash bigint, core bigint, single boolean, first int, before int, bytes binary"
    )
    dealt = cut.repartition("core").sortWithinPartitions("core")
    return spans.union(dealt.mapInArrow(_sort_stretches(length), "doc_id bigint, text_hash bigint, start int, stop int"))


def _remove_spans(batch: pa.RecordBatch) -> pa.RecordBatch:
    kept, sizes, removed, spans = [], [], [], []
    for text, found in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
        data, parts, at, runs = (text or "").encode("utf-8", "replace"), [], 0, 0
        for start, stop in sorted((s["start"], s["stop"]) for s in found or ()):
            if start > at or not runs:
                parts.append(data[at:start])
                runs += 1
            at = max(at, stop)
        parts.append(data[at:])
        kept.append(b"".join(parts))
        sizes.append(len(data))
        removed.append(len(data) - len(kept[-1]))
        spans.append(runs)
    columns = [batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in (sizes, removed, spans)), pa.array(kept, pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """One row for each document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept`` bytes."""
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")).withColumn("text_hash", F.xxhash64("text")).select("doc_id", "text_hash", "text")
    spans = (
        repeated_spans(texts, length).groupBy(F.col("doc_id").alias("of_id"), F.col("text_hash").alias("of_hash"))
        .agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    )
    joined = texts.join(spans, F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.col("text_hash") == F.col("of_hash")), "left")
    return joined.select("doc_id", "text", "spans").mapInArrow(
        per_batch(lambda: _remove_spans), "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    )


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without its repeated passages: a digest of the bytes, and the text.

    A cut may run through a character; what is left of it reads as the replacement character.
    """
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
    )
