"""Byte-level byte-pair encoding (BPE) of documents, and decoding.

Encoding works on distinct words.  A word is one match of the split pattern.
The corpus' frequent words are encoded once, by Spark's higher-order functions:
an ``aggregate`` folds over the bytes of the word and merges, at each step, the
adjacent pair with the lowest rank, which it looks up in a literal rank map.
The resulting word table has a bounded size and is sent to all tasks, where the
documents are put together from it.  Words that the table has no room for are
merged in the task by the same rule, so the size of the table never changes a
result.  Decoding concatenates the byte strings of the ids.

Null texts count as empty; empty texts give no ids.
"""

from __future__ import annotations

import base64
import heapq
import json
import os
import re
import struct
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.llm.common import read_table, slices, stored, text_or_empty
from panelwright.shipping import ship_by_value

ship_by_value(__name__)

#: How a text is split into words before merging; each match is encoded by itself.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space after any white space: only there can a word reach over a single space.
SPACE_AFTER_SPACE = r"[\t-\r \x85\xa0  -     　] "
#: Most words in the table that tasks receive, and the longest word in it.
TABLE_WORDS = 200_000
TABLE_WORD_CHARS = 40
#: Up to this many bytes, searching all pairs of a word beats keeping a heap.
SHORT_WORD = 100
#: Word encodings that one task remembers before it starts afresh.
MEMO_WORDS = 200_000
#: Distinct pieces of text that a task counts before it passes their words on.
COUNTED_PIECES = 300_000

NO_RANK = 2**31 - 1
_BUCKETS = 16_384


def read_ranks(path: str) -> dict[bytes, int]:
    """Rank file of one base64 piece and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in (line.split() for line in lines if line.strip())}


def pieces_of_text(text: str) -> list[str]:
    """Cut a text before single spaces; no word crosses such a cut.

    The first piece stands as it is, each further one follows a space.  White
    space before the space could join it, so such a text stays one piece.
    """
    return [text] if re.search(SPACE_AFTER_SPACE, text) else text.split(" ")


def _is_plain(piece: str) -> bool:
    """ASCII letters alone are one word, together with a space before them."""
    return piece.isascii() and piece.isalpha()


def _bind(value: Column, body) -> Column:
    """Evaluate ``value`` once and use it in ``body``."""
    return F.element_at(F.transform(F.array(value), body), 1)


def rank_map(ranks: dict[bytes, int]) -> Column:
    """The ranks as one literal: small maps from hexadecimal bytes to rank, by checksum."""
    buckets: list[dict[str, int]] = [{} for _ in range(_BUCKETS)]
    for piece, rank in ranks.items():
        key = piece.hex().upper()
        buckets[zlib.crc32(key.encode()) % _BUCKETS][key] = rank
    return F.from_json(F.lit(json.dumps(buckets)), "array<map<string,int>>")


def merged_ids(word: Column, table: Column) -> Column:
    """The ids of one word: fold the lowest-ranked merge over its bytes until none is left."""

    def rank(ranks: Column, piece: Column) -> Column:
        bucket = F.element_at(ranks, (F.crc32(piece.cast("binary")) % _BUCKETS + 1).cast("int"))
        return F.coalesce(F.element_at(bucket, piece), F.lit(NO_RANK))

    def fold(ranks: Column) -> Column:
        def start(parts: Column) -> Column:
            pairs = F.zip_with(
                F.slice(parts, 1, F.size(parts) - 1), F.slice(parts, 2, F.size(parts) - 1),
                lambda left, right: rank(ranks, F.concat(left, right)),
            )
            return F.struct(parts.alias("parts"), pairs.alias("pairs"))

        def merge(state: Column, at: Column) -> Column:
            parts, pairs = state["parts"], state["pairs"]

            def put(joined: Column) -> Column:
                before = F.when(at > 1, F.array(rank(ranks, F.concat(F.get(parts, at - 2), joined))))
                after = F.when(at + 1 < F.size(parts), F.array(rank(ranks, F.concat(joined, F.get(parts, at + 1)))))
                none = F.slice(pairs, 1, 0)
                return F.struct(
                    F.concat(F.slice(parts, 1, at - 1), F.array(joined), F.slice(parts, at + 2, F.size(parts))).alias("parts"),
                    F.concat(
                        F.slice(pairs, 1, F.greatest(at - 2, F.lit(0))), F.coalesce(before, none),
                        F.coalesce(after, none), F.slice(pairs, at + 2, F.size(parts)),
                    ).alias("pairs"),
                )

            return _bind(F.concat(F.element_at(parts, at), F.element_at(parts, at + 1)), put)

        def step(state: Column, _: Column) -> Column:
            lowest = F.coalesce(F.array_min(state["pairs"]), F.lit(NO_RANK))
            return _bind(lowest, lambda low: F.when(low == NO_RANK, state).otherwise(
                _bind(F.array_position(state["pairs"], low).cast("int"), lambda at: merge(state, at))
            ))

        digits = F.hex(F.encode(word, "UTF-8"))
        parts = F.transform(F.sequence(F.lit(1), F.length(digits), F.lit(2)), lambda i: F.substring(digits, i, F.lit(2)))
        steps = F.sequence(F.lit(1), F.octet_length(word))
        return F.transform(F.aggregate(steps, _bind(parts, start), step)["parts"], lambda piece: rank(ranks, piece))

    return _bind(table, fold)


def _count_words(batches):
    """Words of the texts with their number; a word may come several times."""
    first, others = Counter(), Counter()
    split = regex.compile(SPLIT_PATTERN)

    def counts():
        words: Counter = Counter()
        for lead, pieces in (("", first), (" ", others)):
            for piece, n in pieces.items():
                for word in (lead + piece,) if _is_plain(piece) else split.findall(lead + piece):
                    if len(word) <= TABLE_WORD_CHARS:
                        words[word] += n
            pieces.clear()
        return pa.RecordBatch.from_pydict({"word": pa.array(words.keys(), pa.string()), "n": pa.array(words.values(), pa.int64())})

    for batch in batches:
        for part in slices(batch):
            for text in part.column(0).to_pylist():
                head, *rest = pieces_of_text(text)
                first[head] += 1
                others.update(rest)
            if len(first) + len(others) > COUNTED_PIECES:
                yield counts()
    yield counts()


def frequent_words(docs: DataFrame, most: int = TABLE_WORDS) -> DataFrame:
    """The distinct words of all texts that occur most often, ``most`` at the most."""
    counts = docs.select(text_or_empty().alias("text")).mapInArrow(_count_words, "word string, n bigint")
    words = stored(counts.groupBy("word").agg(F.sum("n").alias("n")), "word_counts")
    sizes = words.groupBy(F.least("n", F.lit(1_000_000)).alias("n")).count().orderBy(F.desc("n")).collect()
    total, least = 0, 1_000_001
    for row in sizes:
        total += row["count"]
        if total > most:
            break
        least = row["n"]
    return words.where(F.col("n") >= least).select("word")


def word_table(docs: DataFrame, ranks: dict[bytes, int], most: int = TABLE_WORDS) -> pa.Table:
    """Frequent words (``word``) with their ``ids``, packed as little-endian unsigned 32-bit integers.

    It stays a table of two columns until a task looks words up, because hundreds
    of thousands of Python objects would take the driver several times its size.
    """
    spark = docs.sparkSession
    words = frequent_words(docs, most).repartition(max(spark.sparkContext.defaultParallelism * 2, 8))
    encoded = stored(words.select("word", merged_ids(F.col("word"), rank_map(ranks)).alias("ids")), "word_ids").toArrow()
    ids = encoded.column("ids").combine_chunks()
    flat = ids.flatten().to_numpy(zero_copy_only=False).astype("<u4")
    ends = np.cumsum(ids.value_lengths().to_numpy(zero_copy_only=False).astype(np.int32) * 4, dtype=np.int32)
    places = np.concatenate(([0], ends)).astype(np.int32)
    packed = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(places), pa.py_buffer(flat)])
    return pa.table({"word": encoded.column("word"), "ids": packed})


def merge_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same merges for one word outside the table: lowest rank first, then leftmost."""
    if word in ranks:
        return [ranks[word]]
    return _merge_short(word, ranks) if len(word) <= SHORT_WORD else _merge_long(word, ranks)


def _merge_short(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Search all pairs for the lowest rank at every step."""
    cuts = list(range(len(word) + 1))
    pairs = [ranks.get(word[i : i + 2], NO_RANK) for i in range(len(word) - 1)]
    while pairs and (low := min(pairs)) < NO_RANK:
        at = pairs.index(low)
        del cuts[at + 1], pairs[at]
        if at:
            pairs[at - 1] = ranks.get(word[cuts[at - 1] : cuts[at + 1]], NO_RANK)
        if at < len(pairs):
            pairs[at] = ranks.get(word[cuts[at] : cuts[at + 2]], NO_RANK)
    return [ranks[word[i:j]] for i, j in pairwise(cuts)]


def _merge_long(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Keep the pairs in a heap, so that very long words take no square time."""
    n = len(word)
    end, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(r, i, i + 1, i + 2) for i in range(n - 1) if (r := ranks.get(word[i : i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, left, middle, right = heapq.heappop(heap)
        if end[left] != middle or middle >= n or end[middle] != right:
            continue
        end[left], end[middle] = right, -1
        if right < n:
            before[right] = left
            if (r := ranks.get(word[left : end[right]])) is not None:
                heapq.heappush(heap, (r, left, right, end[right]))
        if (prior := before[left]) >= 0 and (r := ranks.get(word[prior:right])) is not None:
            heapq.heappush(heap, (r, prior, left, right))
    out, at = [], 0
    while at < n:
        out.append(ranks[word[at : end[at]]])
        at = end[at]
    return out


class _Encoder(dict):
    """Ids of what follows a space, filled as pieces come up."""

    def __init__(self, ranks, table):
        super().__init__()
        self.ranks, self.table, self.split = ranks, table, regex.compile(SPLIT_PATTERN)

    def word(self, word: str) -> bytes:
        found = self.table.get(word)
        if found is None:
            ids = merge_word(word.encode(), self.ranks)
            found = struct.pack(f"<{len(ids)}I", *ids)
        return found

    def ids(self, piece: str) -> bytes:
        return b"".join(map(self.word, self.split.findall(piece)))

    def __missing__(self, piece: str) -> bytes:
        out = self.word(" " + piece) if _is_plain(piece) else self.ids(" " + piece)
        if len(piece) <= TABLE_WORD_CHARS:
            self[piece] = out
        return out

    def text(self, text: str) -> bytes:
        if len(self) > MEMO_WORDS:
            self.clear()
        head, *rest = pieces_of_text(text)
        return self.ids(head) + b"".join(map(self.__getitem__, rest))


def _encode_batch(encoder: _Encoder, batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = batch.column(batch.schema.get_field_index("text")).to_pylist()
    ids = pa.array([encoder.text(text or "") for text in texts], pa.binary())
    return pa.RecordBatch.from_arrays([*batch.columns, ids], [*batch.schema.names, "token_ids"])


def _decode_batch(pieces: dict[int, bytes], batch: pa.RecordBatch) -> pa.RecordBatch:
    found = batch.column(batch.schema.get_field_index("token_ids")).to_pylist()
    texts = pa.array([b"".join(map(pieces.__getitem__, np.frombuffer(ids or b"", "<u4").tolist())) for ids in found], pa.binary())
    return pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "decoded"])


def encode(docs: DataFrame, ranks_path: str, most: int = TABLE_WORDS, decoded: bool = False) -> DataFrame:
    """Add ``token_ids``: the ids of each text as little-endian unsigned 32-bit integers.

    With ``decoded``, the ids are decoded in the same pass, as :func:`decode` does.
    Columns of these names that ``docs`` already has are replaced.
    """
    ranks = read_ranks(ranks_path)
    shared = docs.sparkSession.sparkContext.broadcast((ranks, word_table(docs, ranks, most)))
    docs = docs.drop("token_ids", *(["decoded"] if decoded else []))
    result = docs.withColumn("token_ids", F.lit(b""))

    def run(batches):
        ranks, words = shared.value
        encoder = _Encoder(ranks, dict(zip(*(column.to_pylist() for column in words.columns), strict=True)))
        pieces = {rank: piece for piece, rank in encoder.ranks.items()} if decoded else {}
        for batch in batches:
            for part in slices(batch):
                part = _encode_batch(encoder, part)
                yield _decode_batch(pieces, part) if decoded else part

    return docs.mapInArrow(run, (result.withColumn("decoded", F.lit(b"")) if decoded else result).schema)


def decode(tokens: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded``: the bytes that ``token_ids`` stand for."""
    shared = tokens.sparkSession.sparkContext.broadcast({rank: piece for piece, rank in read_ranks(ranks_path).items()})
    tokens = tokens.drop("decoded")

    def run(batches):
        for batch in batches:
            for part in slices(batch):
                yield _decode_batch(shared.value, part)

    return tokens.mapInArrow(run, tokens.withColumn("decoded", F.lit(b"")).schema)


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_digests(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded bytes."""
    path = ranks_path or vocabulary_path("byte_bpe_multi_50k.tiktoken")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    tokens = encode(docs, path, decoded=True)
    return tokens.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
